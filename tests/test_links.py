"""Link audit against a line-by-line Python model of the same rules, on real and hand-made corpora."""

from __future__ import annotations

import math
import os
import re

import pyarrow.parquet as pq

from kontor.operators import links

FENCE = re.compile(r"^ {0,3}(`{3,}|~{3,})")
LINK = re.compile(r"\[([^\]]*)\]\(([^)]*)\)")


def model_lines(text):
    out, ch, n = [], None, 0
    for i, line in enumerate(text.split("\n"), 1):
        if ch is None:
            m = FENCE.match(line)
            if m:
                ch, n = m.group(1)[0], len(m.group(1))
                out.append((i, line, True))
            else:
                out.append((i, line, False))
        else:
            if re.match(r"^ {0,3}" + re.escape(ch) + "{" + str(n) + r",} *$", line):
                ch = None
            out.append((i, line, True))
    return out


def model_links(files):
    rows = []
    for path, text in files:
        if not path.endswith(".md") or text is None:
            continue
        for i, line, fenced in model_lines(text):
            if fenced:
                continue
            clean = re.sub(r"`[^`]*`", "", line)
            targets = [m.group(2) for m in LINK.finditer(clean) if m.group(2) != ""]
            for pos, t in enumerate(targets, 1):
                rows.append((path, i, pos, t, t.startswith(("http://", "https://", "ftp://", "mailto:"))))
    return rows


def model_slug(s):
    s = s[1:] if s.startswith("#") else s
    s = s.replace("Ä", "a").replace("Ö", "o").replace("Ü", "u").replace("ẞ", "ss").lower()
    s = s.replace("ß", "ss").replace("ü", "u").replace("ö", "o").replace("ä", "a")
    s = re.sub("-+", "-", re.sub("[^a-z0-9]", "-", s))
    return s.strip("-") if not s.startswith("--") else s.strip("-")


def model_anchors(files):
    out = set()
    for path, text in files:
        if not path.endswith(".md") or text is None:
            continue
        for _, line, _ in model_lines(text):
            m = re.match(r"^#+[ \t](.+)$", line)
            if m:
                h = m.group(1)
                e = re.match(r"^(.*)\{#([^}]*)\}\s*$", h)
                raws = [e.group(2), e.group(1)] if e else [h]
                out.update((path, model_slug(r)) for r in raws)
        out.update((path, model_slug(v)) for v in re.findall(r'id="([^"]*)"', text))
    return {(p, a) for p, a in out if a}


def resolve(path, file_part):
    if file_part == "":
        joined = path
    elif file_part.startswith("/"):
        joined = path.split("/")[0] + file_part
    else:
        joined = path.rsplit("/", 1)[0] + "/" + file_part
    stack = []
    for s in joined.split("/"):
        if s in ("", "."):
            continue
        if s == "..":
            stack = stack[:-1]
        else:
            stack.append(s)
    return "/".join(stack)


def model_audit(files):
    paths = {p for p, _ in files}
    idx = {}
    for p, a in model_anchors(files):
        idx.setdefault(p, set()).add(a)
    out = []
    for path, line, pos, target, url in model_links(files):
        if url:
            continue
        fp, _, anc = target.partition("#")
        a = model_slug(anc) if "#" in target else None
        res = resolve(path, fp)
        have = idx.get(res, set())
        ok = True
        if a is not None:
            ok = a in have
            m = re.match(r"^(\d)(\d+)-(.*)$", a)
            if not ok and m:
                ok = f"{m.group(1)}-{m.group(2)}-{m.group(3)}" in have
            if not ok and not re.match(r"^\d+-\d+-", a):
                ok = any(re.sub(r"^\d+-\d+-", "", h) == a for h in have if re.match(r"^\d+-\d+-", h))
        if res not in paths or (fp == "" and not ok):
            status = "broken"
        elif not ok:
            status = "warning"
        else:
            status = "valid"
        area = "/".join(path.split("/")[:3])
        out.append((path, line, pos, target, status, not res.startswith(area + "/"), target.count("../") > 5))
    return out


def _files(location):
    t = pq.read_table(os.path.join(location, "doc_files.parquet")).to_pylist()
    return [(r["path"], r["text"]) for r in t]


# A small corpus with planted faults; all content is made up for the test.
HAND = [
    ("kb01/docs/a/start.md", "# Start {#begin}\n## 2.5 Größe & Ziele\n[ok](other.md#ziele)\n[dead](missing.md)\n"
                             "[anchor](#nirgendwo)\n[self](#begin)\n~~~~\n```\n[in code](nope.md)\n```\n~~~~\n"
                             "[sh](../../scripts/run.sh) `[x](y.md)` [w](other.md#nope) [u](https://x.org)\n"
                             "[num](#25-grosse-ziele) [short](#grosse-ziele) [root](/docs/a/other.md)"),
    ("kb01/docs/a/other.md", "# 1.2 Ziele\n<a id=\"Top Anchor\"></a>\n~~~\n# fenced heading\n[x](gone.md)\n"),
    ("kb01/scripts/run.sh", "echo hi"),
]


def test_hand_corpus_finds_planted_faults(spark):
    df = spark.createDataFrame(HAND, "path string, text string")
    found = links.extract_links(df)
    got = sorted(tuple(r) for r in links.audit_links(found, links.anchor_index(df), df).collect())
    assert got == sorted(model_audit(HAND))
    status = {r[3]: r[4] for r in got}
    assert status["missing.md"] == "broken" and status["#nirgendwo"] == "broken"
    assert status["other.md#nope"] == "warning" and status["#begin"] == "valid"
    assert status["#25-grosse-ziele"] == "valid" and status["#grosse-ziele"] == "valid"
    assert status["other.md#ziele"] == "valid" and status["../../scripts/run.sh"] == "valid"
    assert "nope.md" not in status and "y.md" not in status
    anchors = {r.anchor for r in links.anchor_index(df).collect()}
    assert {"begin", "start", "2-5-grosse-ziele", "top-anchor", "fenced-heading"} <= anchors


def _check_corpus(spark, location):
    files = _files(location)
    df = spark.read.parquet(os.path.join(location, "doc_files.parquet"))
    found = links.extract_links(df)
    assert sorted(tuple(r) for r in found.collect()) == sorted(model_links(files))
    assert {tuple(r) for r in links.anchor_index(df).collect()} == model_anchors(files)
    audit = links.audit_links(found, links.anchor_index(df), df)
    expected = model_audit(files)
    assert sorted(tuple(r) for r in audit.collect()) == sorted(expected)
    summary = {(r.level, r.name): r for r in links.link_summary(audit, found).collect()}
    total = summary[("all", "all")]
    assert total.links == len(expected)
    assert total.broken == sum(1 for e in expected if e[4] == "broken")
    if total.links:
        assert total.success_pct == math.floor(100 * total.valid / total.links)


def test_real_corpus_matches_model(spark, sf001):
    _check_corpus(spark, sf001)


def test_odd_corpus_matches_model(spark, odd):
    _check_corpus(spark, odd)
