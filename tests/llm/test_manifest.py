"""The Merkle manifest against a plain recursive build. All records are made up."""

import hashlib

import pytest
from pyspark.sql import functions as F

from kontor.llm import manifest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, place string, tree string, received string"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def record(doc_id, text, lang, source, n_chars):
    shown = [None if v is None else str(v) for v in (doc_id, source, lang, n_chars, text)]
    return sha("".join("-" if v is None else f"{len(v.encode())}:{v}" for v in shown))


def build(digests):
    """Root of a list of digests, and for each of them its siblings (before, after) on the way up."""
    paths, spot = [[] for _ in digests], list(range(len(digests)))
    while len(digests) > 1:
        runs = [digests[i : i + 8] for i in range(0, len(digests), 8)]
        for path, at in zip(paths, spot, strict=True):
            run = runs[at // 8]
            path.append(("".join(run[: at % 8]), "".join(run[at % 8 + 1 :])))
        digests, spot = [sha("".join(run)) for run in runs], [at // 8 for at in spot]
    return digests[0], paths


@pytest.mark.parametrize("size", [700, 3 * manifest.BLOCK])
def test_manifest_equals_a_plain_build(spark, size):
    langs = [None, "", "de", "é", "one", *(f"x{i}" for i in range(9))]
    rows = [(i, f"Text é {i}" * (i % 3), langs[min(i % 23, 13)] if i % 23 < 14 else "de", "s" if i % 5 else None, i) for i in range(size)]
    rows += [(None, None, "de", None, None), (None, "x", None, "s", 1), (5, "again", "de", "s", 1), (5, "again", "de", "s", 1), (6, "x" * 200_000, "de", "s", 1)]
    rows = [(*r, "extra", "extra", r[1].lower() if r[1] and (r[0] or 1) % 3 == 0 else r[1]) for r in rows]
    trees = {}
    for doc_id, text, lang, source, n_chars, _, _, received in rows:
        leaf = (doc_id is not None, doc_id or 0, record(doc_id, text, lang, source, n_chars), record(doc_id, received, lang, source, n_chars))
        trees.setdefault(lang, []).append(leaf)
    order = sorted(trees, key=lambda lang: (lang is not None, (lang or "").encode()))
    built = [build([leaf[2] for leaf in sorted(trees[lang])]) for lang in order]
    root, tops = build([subroot for subroot, _ in built])
    want = []
    for lang, (subroot, paths), top in zip(order, built, tops, strict=True):
        for (known, doc_id, leaf, shown), path in zip(sorted(trees[lang]), paths, strict=True):
            folded = shown
            for before, after in path + top:
                folded = sha(before + folded + after)
            want.append((doc_id if known else None, leaf, subroot, root, sha("".join(a + b for a, b in path + top)), folded, leaf == shown))
    got = [tuple(r) for r in manifest.prove_records(spark.createDataFrame(rows, SCHEMA).repartition(5), "received").collect()]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_manifest_of_one_record_and_of_none(spark):
    one = spark.createDataFrame([(1, "a", "de", "s", 1, "", "", "a")], SCHEMA)
    row = manifest.prove_records(one).first()
    assert row.leaf == row.subroot == row.root == row.folded_root and row.proof_sha256 == sha("") and row.verified
    assert manifest.prove_records(one.filter(F.lit(False))).count() == 0
