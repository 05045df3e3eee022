"""Versioned stores, KPI history rules and streaming jobs, on small hand-made inputs and the odd tables."""

from __future__ import annotations

import datetime as dt
import os
import re

import pytest
from pyspark.sql import functions as F

from kontor.plans import jobs
from kontor.plans.warehouse import Warehouse
from kontor.session import new_run_dir
from kontor.sources import expiry_store
from kontor.sources.history import DuplicateSnapshotError, HistoryStore, empty_history
from kontor.sources.versioned import VersionedTable
from kontor.streaming import alerts as alert_stream

AS_OF = dt.date(2026, 3, 18)
NOW = dt.datetime(2026, 3, 18, 6, 0)


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_versions_publish_only_complete_writes(spark):
    table = VersionedTable(spark, new_run_dir(spark, "t") + "/v")
    assert table.read() is None
    first = table.publish(spark.range(5), note="a")
    second = table.publish(spark.range(3), note="b")
    assert (first.version, second.version, second.row_count) == (1, 2, 3)
    assert table.read().count() == 3
    with pytest.raises(Exception):
        table.publish(spark.range(4).select((F.col("id") / F.lit(0)).cast("int").alias("x")))
    assert table.read().count() == 3


def test_expiry_store_refresh_is_idempotent_and_rejects_repeated_orders(spark, sf001):
    wh = Warehouse.open(spark, sf001, AS_OF, NOW)
    path = new_run_dir(spark, "store") + "/s"
    expiry_store.refresh_expiry(spark, wh.sources, path, AS_OF)
    once = _rows(expiry_store.read_expiry(spark, path)[0])
    expiry_store.refresh_expiry(spark, wh.sources, path, AS_OF)
    stored, as_of = expiry_store.read_expiry(spark, path)
    assert as_of == AS_OF and _rows(stored) == once == _rows(wh.live_expiry)
    assert once
    doubled = stored.unionByName(stored.limit(1))
    with pytest.raises(expiry_store.DuplicateOrderError):
        expiry_store.publish_expiry(spark, path, doubled, AS_OF)
    assert _rows(expiry_store.read_expiry(spark, path)[0]) == once


@pytest.mark.parametrize("days_back", [7, 400])
def test_merge_equals_full_refresh(spark, sf001, days_back):
    wh = Warehouse.open(spark, sf001, AS_OF, NOW)
    prev = AS_OF - dt.timedelta(days=days_back)
    changed = F.col("order_id") % 7 == 2
    altered = wh.sources.replace(order_doc=wh.sources.order_doc.withColumn(
        "in_progress", F.when(changed, F.lit(1) - F.coalesce(F.col("in_progress"), F.lit(0)))
        .otherwise(F.col("in_progress"))))
    path = new_run_dir(spark, "merge") + "/s"
    expiry_store.refresh_expiry(spark, altered, path, prev)
    ids = wh.sources.order_doc.where(changed).select("order_id")
    expiry_store.merge_and_publish(spark, path, ids, wh.sources, AS_OF)
    assert _rows(expiry_store.read_expiry(spark, path)[0]) == _rows(wh.live_expiry)


def test_merge_rewrites_only_the_buckets_it_touches(spark, sf001):
    wh = Warehouse.open(spark, sf001, AS_OF, NOW)
    path = new_run_dir(spark, "merge") + "/s"
    expiry_store.refresh_expiry(spark, wh.sources, path, AS_OF)
    before = expiry_store._folders(spark, VersionedTable(spark, path).current())
    gone = wh.live_expiry.select("order_id").orderBy("order_id").limit(1)
    without = wh.sources.replace(order_doc=wh.sources.order_doc.join(gone, "order_id", "left_anti"))
    expiry_store.merge_and_publish(spark, path, gone.union(gone), without, AS_OF)
    after = expiry_store._folders(spark, VersionedTable(spark, path).current())
    assert len(before) == expiry_store.BUCKETS and sum(a != b for a, b in zip(before, after, strict=True)) == 1
    left = {r.order_id for r in wh.live_expiry.collect()} - {r.order_id for r in gone.collect()}
    assert {r.order_id for r in expiry_store.read_expiry(spark, path)[0].collect()} == left


def test_change_stream_stopped_midway_equals_a_refresh(spark, sf0001, tmp_path):
    from kontor.streaming.expiry import start_expiry_change_stream, stream_ids

    wh = Warehouse.open(spark, sf0001, AS_OF, NOW)
    changed = F.col("order_id") % 5 == 1
    altered = wh.sources.order_doc.withColumn("exported", F.when(changed, 1 - F.col("exported")).otherwise(F.col("exported")))
    store, ids = f"{tmp_path}/store", [r.order_id for r in wh.sources.order_doc.where(changed).collect()]
    expiry_store.refresh_expiry(spark, wh.sources.replace(order_doc=altered), store, AS_OF - dt.timedelta(days=3))
    # the job ends after the first half and starts again for the second, which repeats some ids
    for number, part in enumerate((ids[: len(ids) // 2], ids[len(ids) // 2 - 5 :] + ids[:5])):
        spark.createDataFrame([(i,) for i in part], "order_id long").coalesce(1).write.mode("append").parquet(f"{tmp_path}/ids")
        start_expiry_change_stream(spark, stream_ids(spark, f"{tmp_path}/ids", 1), store, wh.sources, AS_OF, f"{tmp_path}/cp").awaitTermination()
        assert VersionedTable(spark, store).current()["version"] == number + 2
    assert _rows(expiry_store.read_expiry(spark, store)[0]) == _rows(wh.live_expiry)


def test_history_upsert_keeps_creation_time(spark, sf0001):
    hist = HistoryStore(spark, new_run_dir(spark, "h") + "/h")
    wh = Warehouse.open(spark, sf0001, AS_OF, NOW)
    later = NOW + dt.timedelta(hours=2)
    assert hist.snapshot(wh.dashboard, AS_OF, NOW) == "INSERT"
    assert hist.snapshot(Warehouse.open(spark, sf0001, AS_OF, later).dashboard, AS_OF, later) == "UPDATE"
    rows = hist.read().collect()
    assert len(rows) == 1 and rows[0].erstellt_am == NOW and rows[0].aktualisiert_am == later


def test_history_prune_and_legacy_import(spark):
    hist = HistoryStore(spark, new_run_dir(spark, "h") + "/h")
    legacy = spark.createDataFrame([(dt.date(2024, 1, 2), 5), (dt.date(2025, 6, 1), 7)], "snapshot_date date, e1 int")
    hist.import_legacy(legacy, NOW)
    got = hist.read().collect()
    assert {r.snapshot_date for r in got} == {dt.date(2024, 1, 2), dt.date(2025, 6, 1)}
    assert all(r.erstellt_am == NOW == r.aktualisiert_am for r in got)
    with pytest.raises(DuplicateSnapshotError):
        hist.import_legacy(legacy.limit(1), NOW)
    with pytest.raises(DuplicateSnapshotError):
        hist.import_legacy(spark.createDataFrame([(dt.date(2020, 1, 1), 1)] * 2, "snapshot_date date, e1 int"), NOW)
    assert hist.read().count() == 2
    assert hist.prune(dt.date(2025, 7, 1), 12) == 1
    assert [r.snapshot_date for r in hist.read().collect()] == [dt.date(2025, 6, 1)]
    assert empty_history(spark).count() == 0


def _split_log(spark, src, dst, parts):
    """Copy the host log into ``parts`` files in stored row order (one micro-batch each)."""
    df = spark.read.parquet(os.path.join(src, "metrics_log.parquet"))
    pdf = df.toPandas()
    size = -(-len(pdf) // parts)
    os.makedirs(dst, exist_ok=True)
    for i in range(parts):
        chunk = pdf.iloc[i * size:(i + 1) * size]
        spark.createDataFrame(chunk, df.schema).coalesce(1).write.parquet(f"{dst}/metrics_log.parquet.part{i:03d}")


def test_alert_stream_survives_restart_and_matches_arrival_order_model(spark, sf001, tmp_path):
    src = str(tmp_path / "log")
    _split_log(spark, sf001, src, 4)
    batch_alerts = jobs.threshold_alerts(spark, sf001).where(F.col("level") == "ALERT").collect()
    lines = spark.read.parquet(os.path.join(sf001, "metrics_log.parquet")).toPandas()
    first_pos = {}
    for i, (h, n) in enumerate(zip(lines.host, lines.line_no)):
        first_pos.setdefault((h, n), i)
    state, expected = {}, set()
    for a in sorted(batch_alerts, key=lambda a: first_pos[(a.host, a.line_no)]):
        key = (a.host, a.alert_key)
        s = (a.ts - dt.datetime(1970, 1, 1)).total_seconds()
        if key not in state or s < state[key] or s - state[key] >= 3600:
            expected.add((a.host, a.alert_key, a.ts, a.line_no, a.value))
            state[key] = s
    run = str(tmp_path / "run")
    stream = alert_stream.stream_log(spark, src, files_per_trigger=1)
    q = alert_stream.start_alert_stream(stream, f"{run}/alerts", f"{run}/cp", 3600)
    q.awaitTermination()
    got = {tuple(r) for r in alert_stream.read_batches(spark, f"{run}/alerts").collect()}
    assert got == expected
    # a restart from the same checkpoint neither loses nor repeats alerts
    q = alert_stream.start_alert_stream(alert_stream.stream_log(spark, src, files_per_trigger=1), f"{run}/alerts",
                                        f"{run}/cp", 3600)
    q.awaitTermination()
    again = [tuple(r) for r in alert_stream.read_batches(spark, f"{run}/alerts").collect()]
    assert len(again) == len(set(again)) and set(again) == expected


def test_late_lines_are_judged_and_copies_are_not_between_restarts(spark, tmp_path):
    # made-up log: (line number, time); line 3 arrives late, line 5 arrives three times
    arriving = [[(5, "10:00"), (3, "09:30"), (5, "10:00")], [(6, "10:10"), (5, "10:00"), (7, "10:30")], [(4, "08:00")]]
    src, run = str(tmp_path / "log"), str(tmp_path / "run")
    for i, lines in enumerate(arriving):
        rows = [("h", n, f"[2026-01-01 {t}:00] CPU_LOAD=99%") for n, t in lines]
        spark.createDataFrame(rows, "host string, line_no long, line string").coalesce(1).write.parquet(
            f"{src}/metrics_log.parquet.part{i}")
        alert_stream.start_alert_stream(alert_stream.stream_log(spark, src), f"{run}/alerts", f"{run}/cp", 3600).awaitTermination()
    assert sorted(r.line_no for r in alert_stream.read_batches(spark, f"{run}/alerts").collect()) == [3, 4, 5, 7]


def test_appointments_by_year_round_trip(spark, odd):
    out = jobs.write_appointments_by_year(spark, odd)
    src = spark.read.parquet(os.path.join(odd, "appointment.parquet"))
    assert _rows(out.select("event_id", "order_line_id", "datum")) == _rows(src.select("event_id", "order_line_id", "datum"))
    assert out.where(F.col("datum").isNull() & F.col("year").isNotNull()).count() == 0
    # the year filter reaches the scan as a partition filter
    out.createOrReplaceTempView("appointments_by_year")
    plan = spark.sql("EXPLAIN FORMATTED SELECT * FROM appointments_by_year WHERE year = 2025").collect()[0][0]
    assert re.search(r"PartitionFilters: \[[^\]]*year#\d+ = 2025\)", plan), plan


def test_dashboard_reads_the_store_published_for_its_date(spark, sf0001):
    from kontor.plans import nightly
    from kontor.session import default_store_path
    live = jobs.kpi_dashboard(spark, sf0001, AS_OF, NOW, expiry_store=new_run_dir(spark, "none") + "/s").collect()
    nightly.nightly_kpi_refresh(spark, sf0001, AS_OF, NOW)
    assert expiry_store.read_expiry_for(spark, default_store_path(spark, sf0001), AS_OF) is not None
    assert jobs.kpi_dashboard(spark, sf0001, AS_OF, NOW).collect() == live


def test_snapshot_twice_is_idempotent_and_bands_add_up(spark, sf001):
    wh = Warehouse.open(spark, sf001, AS_OF, NOW)
    c = wh.controlling.collect()[0]
    bands = ("0_14", "15_30", "31_60", "61_90", "ueber_90")
    assert sum(getattr(c, f"summe_{b}_tage") for b in bands) == c.c1_nettosumme_unbestaetigte_kr
    assert sum(getattr(c, f"count_{b}_tage") for b in bands) == c.c2_count_unbestaetigte_kr
    hist = HistoryStore(spark, new_run_dir(spark, "h") + "/h")
    hist.snapshot(wh.dashboard, AS_OF, NOW)
    once = _rows(hist.read())
    hist.snapshot(wh.dashboard, AS_OF, NOW)
    assert _rows(hist.read()) == once


def test_nightly_runs_leave_a_report(spark, sf0001):
    from kontor.plans import nightly

    run = new_run_dir(spark, "reports")
    wh = Warehouse.open(spark, sf0001, AS_OF, NOW)
    for _ in range(2):
        nightly.run_nightly(wh, f"{run}/store", f"{run}/history")
    reports = nightly.nightly_reports(spark, f"{run}/history").collect()
    assert sorted(r.action for r in reports) == ["INSERT", "UPDATE"]
    assert {(r.as_of, r.run_at, r.pruned) for r in reports} == {(AS_OF, NOW, 0)}
