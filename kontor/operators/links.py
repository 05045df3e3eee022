"""Markdown corpus link audit over a ``(path, text)`` table; nothing touches a file system.

Each document is one row, so per-document work (splitting lines, tracking code
fences) stays inside one task as column expressions, and documents spread over
the cluster. Links, anchors and paths are then matched by equi-joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kontor.functions.text import slug

FENCE_OPEN = r"^ {0,3}(`{3,}|~{3,})"
LINK = r"\[([^\]]*)\]\(([^)]*)\)"
HEADING = r"^#+[ \t](.+)$"
EXPLICIT_ID = r"^(.*)\{#([^}]*)\}\s*$"
ID_ATTR = r'id="([^"]*)"'
URL_PREFIXES = ("http://", "https://", "ftp://", "mailto:")


def markdown_docs(files: DataFrame) -> DataFrame:
    """Markdown documents with text: ``(path, lines)``, lines split on newline."""
    return (files.where(F.col("path").endswith(".md") & F.col("text").isNotNull())
            .select("path", F.split(F.col("text"), "\n", -1).alias("lines")))


def _fenced_intervals(lines: Column) -> Column:
    """``array<struct<open:int, close:int>>`` of fenced line ranges (1-based, inclusive).

    Folds only over lines that start like a fence, so the sequential part is
    as short as the number of fence markers in the document.
    """
    idx = F.sequence(F.lit(1), F.size(lines))
    cands = F.filter(F.transform(idx, lambda i: F.struct(i.alias("i"), F.element_at(lines, i).alias("l"))),
                     lambda x: x["l"].rlike(FENCE_OPEN))
    state_t = "struct<ch:string,n:int,open:int,out:array<struct<open:int,close:int>>>"
    init = F.struct(F.lit(None).cast("string").alias("ch"), F.lit(None).cast("int").alias("n"),
                    F.lit(None).cast("int").alias("open"),
                    F.array().cast("array<struct<open:int,close:int>>").alias("out")).cast(state_t)

    def step(acc, x):
        run = F.regexp_extract(x["l"], FENCE_OPEN, 1)
        close_re = F.concat(F.lit("^ {0,3}"), F.when(acc["ch"] == "`", F.lit("`")).otherwise(F.lit("~")),
                            F.lit("{"), acc["n"].cast("string"), F.lit(",} *$"))
        opened = F.struct(F.substring(run, 1, 1).alias("ch"), F.length(run).alias("n"), x["i"].alias("open"),
                          acc["out"].alias("out")).cast(state_t)
        closed = F.struct(F.lit(None).cast("string").alias("ch"), F.lit(None).cast("int").alias("n"),
                          F.lit(None).cast("int").alias("open"),
                          F.concat(acc["out"], F.array(F.struct(acc["open"].alias("open"), x["i"].alias("close"))))
                          .alias("out")).cast(state_t)
        return (F.when(acc["ch"].isNull(), opened)
                .when(F.regexp_like(x["l"], close_re), closed)
                .otherwise(acc))

    def finish(acc):
        tail = F.array(F.struct(acc["open"].alias("open"), F.size(lines).alias("close")))
        return F.when(acc["ch"].isNull(), acc["out"]).otherwise(F.concat(acc["out"], tail))

    return F.aggregate(cands, init, step, finish)


def document_lines(files: DataFrame) -> DataFrame:
    """``(path, line, text, fenced)``, one row per line of every Markdown document."""
    docs = markdown_docs(files).withColumn("fences", _fenced_intervals(F.col("lines")))
    exploded = docs.select("path", "fences", F.posexplode("lines").alias("pos", "text"))
    line = (F.col("pos") + 1).cast("int")
    fenced = F.exists("fences", lambda iv: line.between(iv["open"], iv["close"]))
    return exploded.select("path", line.alias("line"), "text", fenced.alias("fenced"))


def is_url(target: Column) -> Column:
    cond = None
    for p in URL_PREFIXES:
        c = target.startswith(p)
        cond = c if cond is None else cond | c
    return cond


def extract_links(files: DataFrame) -> DataFrame:
    """``(path, line, pos, target, is_url)`` for every inline link outside fenced and inline code."""
    lines = document_lines(files).where(~F.col("fenced"))
    code_free = F.regexp_replace(F.col("text"), "`[^`]*`", "")
    targets = F.filter(F.regexp_extract_all(code_free, F.lit(LINK), 2), lambda t: t != "")
    links = lines.select("path", "line", F.posexplode(targets).alias("p", "target"))
    return links.select("path", "line", (F.col("p") + 1).cast("int").alias("pos"), "target",
                        is_url(F.col("target")).alias("is_url"))


def anchor_index(files: DataFrame) -> DataFrame:
    """Distinct ``(path, anchor)`` from headings (fenced or not), ``{#id}`` suffixes and ``id="..."`` attributes."""
    lines = document_lines(files)
    h = F.regexp_extract(F.col("text"), HEADING, 1)
    heading = lines.where(F.col("text").rlike(HEADING)).select("path", h.alias("h"))
    has_id = F.col("h").rlike(EXPLICIT_ID)
    from_headings = heading.select("path", F.explode(F.when(
        has_id, F.array(F.regexp_extract("h", EXPLICIT_ID, 2), F.regexp_extract("h", EXPLICIT_ID, 1)))
        .otherwise(F.array(F.col("h")))).alias("raw"))
    docs = files.where(F.col("path").endswith(".md") & F.col("text").isNotNull())
    from_ids = docs.select("path", F.explode(F.regexp_extract_all("text", F.lit(ID_ATTR), 1)).alias("raw"))
    anchors = from_headings.unionByName(from_ids).select("path", slug(F.col("raw")).alias("anchor"))
    return anchors.where(F.col("anchor") != "").distinct()


def _normalise(path: Column) -> Column:
    """Resolve '.' and '..' segments of a '/'-separated path ('..' at the top stays at the top)."""
    segs = F.split(path, "/")
    folded = F.aggregate(
        segs, F.array().cast("array<string>"),
        lambda acc, s: F.when((s == "") | (s == "."), acc)
                        .when(s == "..", F.slice(acc, 1, F.greatest(F.size(acc) - 1, F.lit(0))))
                        .otherwise(F.concat(acc, F.array(s))))
    return F.array_join(folded, "/")


def _area(path: Column) -> Column:
    return F.array_join(F.slice(F.split(path, "/"), 1, 3), "/")


def audit_links(links: DataFrame, anchors: DataFrame, files: DataFrame) -> DataFrame:
    """Classify every non-URL link as valid, broken or warning (cross-file anchor missing).

    Anchors match exactly, as ``25-x`` against ``2-5-x``, or as ``x`` against
    ``n-m-x``; all three are equi-joins on expanded keys.
    """
    internal = links.where(~F.col("is_url"))
    t = F.col("target")
    file_part = F.substring_index(t, "#", 1)
    anchor_raw = F.when(F.instr(t, "#") > 0, F.expr("substring(target, instr(target, '#') + 1)"))
    folder = F.regexp_replace(F.col("path"), "/[^/]*$", "")
    root = F.substring_index(F.col("path"), "/", 1)
    joined_path = (F.when(file_part == "", F.col("path"))
                   .when(file_part.startswith("/"), F.concat(root, file_part))
                   .when(F.instr("path", "/") == 0, file_part)
                   .otherwise(F.concat(folder, F.lit("/"), file_part)))
    resolved = internal.select(
        "path", "line", "pos", "target",
        (file_part == "").alias("same_file"),
        _normalise(joined_path).alias("resolved"),
        slug(anchor_raw).alias("a"),
    )
    exists = files.select(F.col("path").alias("resolved"), F.lit(True).alias("file_exists")).distinct()
    idx = (anchors.select("path", F.col("anchor").alias("key"), F.lit("exact").alias("kind"))
           .unionByName(anchors.where(F.col("anchor").rlike(r"^\d+-\d+-"))
                        .select("path", F.regexp_replace("anchor", r"^\d+-\d+-", "").alias("key"),
                                F.lit("strip").alias("kind")))
           .withColumnRenamed("path", "resolved").distinct())
    a = F.col("a")
    probes = F.filter(F.array(
        F.struct(a.alias("key"), F.lit("exact").alias("kind")),
        F.struct(F.when(a.rlike(r"^\d\d+-"), F.regexp_replace(a, r"^(\d)(\d+)-", "$1-$2-")).alias("key"),
                 F.lit("exact").alias("kind")),
        F.struct(F.when(~a.rlike(r"^\d+-\d+-"), a).alias("key"), F.lit("strip").alias("kind")),
    ), lambda p: p["key"].isNotNull())
    keys = ["path", "line", "pos"]
    matched = (resolved.where(a.isNotNull()).select(*keys, "resolved", F.explode(probes).alias("p"))
               .select(*keys, "resolved", "p.key", "p.kind")
               .join(idx, ["resolved", "key", "kind"], "left_semi")
               .select(*keys, F.lit(True).alias("anchor_ok")).distinct())
    out = resolved.join(exists, "resolved", "left").join(matched, keys, "left")
    anchor_ok = F.col("a").isNull() | F.col("anchor_ok").isNotNull()
    status = (F.when(F.col("file_exists").isNull(), F.lit("broken"))
              .when(F.col("same_file") & ~anchor_ok, F.lit("broken"))
              .when(~anchor_ok, F.lit("warning"))
              .otherwise(F.lit("valid")))
    outside = ~F.col("resolved").startswith(F.concat(_area(F.col("path")), F.lit("/")))
    deep = (F.size(F.split(t, r"\.\./", -1)) - 1) > 5
    return out.select(*keys, "target", status.alias("status"), outside.alias("outside_area"), deep.alias("too_deep"))


def link_summary(audit: DataFrame, links: DataFrame) -> DataFrame:
    """Totals per file, per area (first three path segments) and overall, in one rollup."""
    rows = (audit.select("path", "status", F.lit(False).alias("url"))
            .unionByName(links.where(F.col("is_url")).select("path", F.lit(None).cast("string").alias("status"),
                                                              F.lit(True).alias("url"))))
    agg = rows.withColumn("area", _area(F.col("path"))).rollup("area", "path").agg(
        F.count_if(F.col("status").isNotNull()).alias("links"),
        F.count_if(F.col("status").isin("valid", "warning")).alias("valid"),
        F.count_if(F.col("status") == "broken").alias("broken"),
        F.count_if(F.col("status") == "warning").alias("warnings"),
        F.count_if(F.col("url")).alias("urls"),
        F.grouping_id().alias("g"),
    )
    level = F.when(F.col("g") == 0, F.lit("file")).when(F.col("g") == 1, F.lit("area")).otherwise(F.lit("all"))
    name = F.when(F.col("g") == 0, F.col("path")).when(F.col("g") == 1, F.col("area")).otherwise(F.lit("all"))
    pct = F.when(F.col("links") > 0, F.floor(F.col("valid") * 100 / F.col("links")).cast("int"))
    return agg.select(level.alias("level"), name.alias("name"), "links", "valid", "broken", "warnings", "urls",
                      pct.alias("success_pct"))
