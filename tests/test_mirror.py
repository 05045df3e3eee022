"""The nightly sync: the copy equals the tables, the queue names what changed, and failures leave no trace."""

from __future__ import annotations

import datetime as dt

import pytest

from kontor.operators.facts import fact_expiry, fact_order
from kontor.plans import nightly
from kontor.session import new_run_dir
from kontor.sources import expiry_store
from kontor.sources.mirror import SourceMirror, row_changes
from kontor.sources.tables import SOURCE_SCHEMAS, Sources

AS_OF = dt.date(2025, 4, 16)


def tables(spark, **rows) -> Sources:
    return Sources(**{name: spark.createDataFrame(rows.get(name, []), ", ".join(f"{c} {t}" for c, t in schema))
                      for name, schema in SOURCE_SCHEMAS.items()})


def order(number, provider=1, deleted=0):
    return (number, provider, 1, None, 1, None, None, dt.date(2025, 4, 17), None, 0, 0, 0, deleted, None, None, 0)


def stamp(day):
    return dt.datetime(2025, 3, day, 10)


def contents(sources: Sources) -> dict:
    return {name: sorted(map(repr, rows.collect())) for name, rows in sources.items()}


@pytest.fixture(scope="module")
def before(spark):
    return {"order_doc": [order(n) for n in range(1, 9)], "order_line": [(10 * n, n) for n in range(1, 9)] + [(99, None)],
            "appointment": [(n, 10 * n, stamp(n)) for n in range(1, 9)] + [(50, 99, stamp(1))],
            "importfehler": [(7, None, None), (7, None, None), (8, "x", None)], "provider": [(1, "K1", "Alpha", None, 50, None, 0)]}


@pytest.fixture(scope="module")
def after(before):
    return before | {
        "order_doc": [order(1, deleted=1), *before["order_doc"][2:], order(20)],  # 1 changed, 2 gone, 20 new
        "order_line": [*before["order_line"][:2], (30, 4), *before["order_line"][3:]],  # line 30 moves from order 3 to 4
        "appointment": [*before["appointment"][:4], (5, 50, None), *before["appointment"][5:-1], (50, 99, stamp(2))],
        "importfehler": [(7, None, None), (8, "x", None), (777, None, None)]}  # one of two equal rows gone, an unknown order new


def test_sync_queues_changed_orders_and_levels_copy_and_store(spark, before, after):
    run = new_run_dir(spark, "test-sync")
    places = f"{run}/copy", f"{run}/store"
    nightly.sync_sources(spark, tables(spark, **before), *places, AS_OF)
    today = tables(spark, **after)
    queue = nightly.sync_sources(spark, today, *places, AS_OF)
    assert sorted(map(tuple, queue.collect())) == [
        (1, "order_doc"), (2, "order_doc"), (3, "order_line"), (4, "order_line"), (5, "appointment"), (7, "importfehler"),
        (20, "order_doc"), (777, "importfehler")]
    mirror = SourceMirror(spark, places[0])
    assert contents(mirror.read()) == contents(today)
    assert {r[0]: tuple(r)[1:] for r in mirror.report().collect()} == {
        "order_doc": (1, 1, 1), "order_line": (0, 0, 1), "appointment": (0, 0, 2), "importfehler": (1, 1, 0)}
    live = fact_expiry(fact_order(today.order_doc, today.importfehler, AS_OF), today.order_line, today.appointment, today.counterparty, AS_OF)
    stored = expiry_store.read_expiry_for(spark, places[1], AS_OF)
    assert {r.order_id for r in live.collect()} == {4, 6}  # all others are deleted, faulty or without a dated appointment
    assert sorted(map(repr, stored.select(*live.columns).collect())) == sorted(map(repr, live.collect()))
    assert nightly.sync_sources(spark, today, *places, AS_OF).count() == 0
    assert contents(mirror.read()) == contents(today)


def test_failed_sync_keeps_the_copy_and_is_made_up_for(spark, before, after, monkeypatch):
    run = new_run_dir(spark, "test-sync")
    places = f"{run}/copy", f"{run}/store"
    nightly.sync_sources(spark, tables(spark, **before), *places, AS_OF)
    stored = expiry_store.read_expiry(spark, places[1])[0].count()

    def fail(*_):
        raise OSError("disk full")

    with monkeypatch.context() as patch:
        patch.setattr(expiry_store, "merge_and_publish", fail)
        with pytest.raises(OSError, match="disk full"):
            nightly.sync_sources(spark, tables(spark, **after), *places, AS_OF)
    assert contents(SourceMirror(spark, places[0]).read()) == contents(tables(spark, **before))
    assert expiry_store.read_expiry(spark, places[1])[0].count() == stored
    assert nightly.sync_sources(spark, tables(spark, **after), *places, AS_OF).count() == 8


def test_row_changes_count_repeats_and_treat_nulls_as_equal(spark):
    old = spark.createDataFrame([(1, None), (1, None), (2, "a"), (None, "b")], "k int, v string")
    new = spark.createDataFrame([(1, None), (2, None), (None, "b")], "k int, v string")
    assert sorted(map(tuple, row_changes(old, new).collect()), key=str) == [(1, None, -1), (2, "a", -1), (2, None, 1)]
