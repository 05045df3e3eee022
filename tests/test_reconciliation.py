"""Correction families and content differences against plain Python, on made-up rows."""

from __future__ import annotations

import random

from kontor.operators import families, quality


def test_families_equal_a_plain_search(spark):
    rng = random.Random(3)
    ids = rng.sample(range(1, 3_000), 900)
    # a chain of 300 orders, a circle, one order named by many, and odd references
    rows = {i: (None, 0) for i in ids}
    for a, b in zip(ids[:299], ids[1:300], strict=True):
        rows[a] = (b, None)
    rows |= {ids[300]: (ids[301], 0), ids[301]: (ids[302], 0), ids[302]: (0, ids[300]), ids[303]: (ids[303], 9_999)}
    rows |= {i: (0, ids[400]) for i in ids[401:500]} | {i: (rng.choice(ids[500:]), 0) for i in ids[500:600]}
    root = {i: i for i in ids}

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, others in rows.items():
        for other in others:
            if other in root:
                low, high = sorted((top(i), top(other)))
                root[high] = low
    members = {}
    for i in ids:
        members.setdefault(top(i), []).append(i)
    want = {i: (min(own), max(own), len(own)) for own in members.values() for i in own}
    table = spark.createDataFrame([(i, *r) for i, r in rows.items()], "order_id long, correction_id long, order_id_deleted long")
    assert {r.order_id: tuple(r)[1:] for r in families.correction_families(table).collect()} == want


def test_every_difference_is_named(spark):
    rows = {i: (i, f"name {i}", None if i % 3 else i) for i in range(0, 1_000, 2)}
    other = dict(rows)
    del other[10]
    other |= {11: (11, "new", 1), -5: (-5, None, None), 200: (200, "name 200 ", None), 500: (500, None, 7), 502: (502, "name 502", None)}
    left, right = (spark.createDataFrame(list(r.values()), "id long, name string, n int") for r in (rows, other))
    got = {tuple(r) for r in quality.content_differences({"t": left}, {"t": right}, size=100).collect()}
    assert got == {("t", 10, "missing", "id"), ("t", 11, "extra", "id"), ("t", -5, "extra", "id"), ("t", 200, "changed", "name"),
                   ("t", 500, "changed", "name"), ("t", 500, "changed", "n")}
    assert {r.part for r in quality.differing_ranges(left, right, "id", 100).collect()} == {-1, 0, 2, 5}
