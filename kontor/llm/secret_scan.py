"""Credentials in texts, told from examples by who else has them.

A key that stands in texts of many owners was copied from a manual; one that a single owner has looks
live. The scan finds candidates by pattern, counts the distinct owners of each value over the whole
corpus, and marks every candidate as live or as an example. All of it runs as SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kontor.llm.storage import saved

#: Kind, pattern, group that holds the value, fewest characters of the value.
PATTERNS = {
    "assign": (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    "access": (r"AKIA[A-Z0-9]+", 0, 18),
    "hex": (r"[0-9a-f]{16,}", 0, 16),
    "opaque": (r"[A-Za-z0-9_-]{24,}", 0, 24),
}
BASE_KINDS = ("assign", "access", "hex")
#: A value that at least so many owners have is an example.
EXAMPLE_OWNERS = 3
REPLACEMENT = "[secret]"


def matches(text: Column, kind: str) -> Column:
    """The pattern's matches in order: array of (kind, gap, size, value).

    What lies between the matches comes from splitting by the same pattern; gap and size are the
    lengths of that stretch and of the match, so running sums give each place.
    """
    pattern, group, _ = PATTERNS[kind]
    regex = F.lit(pattern)
    found = F.arrays_zip(
        F.transform(F.split(text, pattern, -1), F.length).alias("gap"),
        F.transform(F.regexp_extract_all(text, regex, F.lit(0)), F.length).alias("size"),
        F.regexp_extract_all(text, regex, F.lit(group)).alias("value"),
    )
    hits = F.transform(F.filter(found, lambda f: f["size"].isNotNull()), lambda f: F.struct(F.lit(kind).alias("kind"), f["gap"].alias("gap"), f["size"].alias("size"), f["value"].alias("value")))
    return F.when(text.rlike(pattern), hits).otherwise(F.array().cast("array<struct<kind:string,gap:int,size:int,value:string>>"))


def _counts(kind: Column, value: Column) -> Column:
    """Whether a match is a candidate: long enough, and of the long words only those that mix digits and both cases."""
    least = F.create_map(*(F.lit(x) for name, (_, _, n) in PATTERNS.items() for x in (name, n)))
    mixed = value.rlike("[0-9]") & value.rlike("[A-Z]") & value.rlike("[a-z]")
    return (F.length(value) >= least[kind]) & ((kind != "opaque") | mixed)


def _random_looking(value: Column) -> Column:
    """Whether a value can be a key: ordinary words have no digit and no capital after a small letter."""
    return value.rlike("[0-9]|[a-z][A-Z]")


def _spans(found: DataFrame) -> DataFrame:
    """One row for each candidate of (row, owner, hits): row, owner, kind, start, end and value."""
    hits = found.select("row", "owner", F.posexplode("hits").alias("at", "hit")).select("row", "owner", "at", "hit.*")
    so_far = Window.partitionBy("row", "kind").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    placed = hits.withColumn("end", F.sum(F.col("gap") + F.col("size")).over(so_far).cast("int"))
    return placed.filter(_counts(F.col("kind"), F.col("value"))).select("row", "owner", "kind", (F.col("end") - F.col("size")).alias("start"), "end", "value")


def find_secrets(docs: DataFrame) -> DataFrame:
    """Candidates and verdicts for each of (doc_id, text, source): (doc_id, spans).

    spans is an array of (start, kind, end, value, live), ordered by start and then kind: assign,
    access, hex, opaque. live says that the value looks random and that fewer than EXAMPLE_OWNERS
    distinct sources have it; a null source counts as one owner. A null or empty text has no spans.
    Rows that share a doc_id return one row each. Extra columns are ignored. Time grows with the
    length of a text, however many matches it has.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    hits = F.concat(*(matches(text, kind) for kind in PATTERNS))
    owner = F.coalesce(F.col("source").cast("string"), F.lit(""))
    found = saved(docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"), owner.alias("owner"), hits.alias("hits")))
    spans = _spans(found).withColumn("hash", F.xxhash64("value"))
    examples = spans.select("hash", "owner").distinct().groupBy("hash").count().filter(F.col("count") >= EXAMPLE_OWNERS).select("hash", F.lit(True).alias("copied"))
    live = F.col("copied").isNull() & _random_looking(F.col("value"))
    rank = F.create_map(*(F.lit(x) for i, kind in enumerate(PATTERNS) for x in (kind, i)))
    every = F.array_sort(F.collect_list(F.struct("start", rank[F.col("kind")].alias("rank"), "kind", "end", "value", live.alias("live"))))
    judged = spans.join(examples, "hash", "left").groupBy("row").agg(every.alias("spans"))
    plain = F.transform("spans", lambda s: F.struct(*(s[c].alias(c) for c in ("start", "kind", "end", "value", "live"))))
    none = F.array().cast("array<struct<start:int,kind:string,end:int,value:string,live:boolean>>")
    return found.join(judged, "row", "left").select("doc_id", F.coalesce(plain, none).alias("spans"))


def written(spans: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def mask_secrets(docs: DataFrame) -> DataFrame:
    """Replace every live credential in the texts of a document table, and leave examples and the rest.

    Only the places where credentials stand are replaced, so the same letters elsewhere stay. Rows are
    told apart by a hash of doc_id and text, so those with a null or repeated doc_id are masked too.
    """
    key = F.xxhash64("doc_id", "text")
    found = find_secrets(docs.select(key.alias("doc_id"), "text", "source"))
    values = found.select("doc_id", F.explode(F.filter("spans", lambda s: s["live"])).alias("span"))
    places = values.select(F.col("doc_id").alias("secret_key"), (F.col("span.end") - F.length("span.value")).alias("start"), F.col("span.end").alias("end")).distinct()
    in_order = Window.partitionBy("secret_key").orderBy("start", "end")
    apart = F.coalesce(F.col("start") > F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(True))
    merged = places.withColumn("apart", apart).withColumn("part", F.sum(F.col("apart").cast("int")).over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    merged = merged.groupBy("secret_key", "part").agg(F.min("start").alias("start"), F.max("end").alias("end"))
    hidden = merged.groupBy("secret_key").agg(F.array_sort(F.collect_list(F.struct("start", "end"))).alias("hidden"))
    masked = docs.join(hidden, key == F.col("secret_key"), "left")
    return masked.withColumn("text", F.when(F.col("hidden").isNull(), F.col("text")).otherwise(_without_spans(F.col("text"), F.col("hidden")))).select(docs.columns)


def _without_spans(text: Column, hidden: Column) -> Column:
    """The text with REPLACEMENT in place of each of the given spans, which are in order and apart.

    Four bytes a character let each piece be cut out without counting from the start of the text; a
    letter put before each piece keeps decoding from taking its first character for a byte-order mark.
    """
    fixed = F.encode(text, "UTF-32")
    edges = F.arrays_zip(
        F.concat(F.array(F.lit(0)), F.transform(hidden, lambda h: h["end"])).alias("start"),
        F.concat(F.transform(hidden, lambda h: h["start"]), F.array(F.length(text))).alias("end"),
    )
    letter = F.encode(F.lit("x"), "UTF-32")
    pieces = F.transform(edges, lambda e: F.substring(F.decode(F.concat(letter, F.substring(fixed, 4 * e["start"] + 1, 4 * (e["end"] - e["start"]))), "UTF-32"), F.lit(2), F.lit(2**31 - 1)))
    return F.array_join(pieces, REPLACEMENT)


def secret_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Credentials in the whole document table."""
    found = find_secrets(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    base = F.filter("spans", lambda s: s["kind"].isin(*BASE_KINDS))
    return found.select(
        "doc_id",
        *(count(kind).alias(f"n_{kind}") for kind in BASE_KINDS),
        F.sha2(written(base), 256).alias("base_sha256"),
        written(F.filter("spans", lambda s: s["kind"].isin(*BASE_KINDS) | s["live"])).alias("spans"),
        F.size(F.filter("spans", lambda s: s["live"])).cast("long").alias("n_live"),
    )
