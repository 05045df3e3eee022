"""Scheduled jobs: the nightly refresh and the history back-fill."""

from __future__ import annotations

import datetime as dt
from dataclasses import astuple, dataclass

from pyspark.sql import DataFrame, SparkSession

from kontor.plans.backfill import LONGEST_SWEEP, dashboards
from kontor.plans.warehouse import Warehouse
from kontor.sources import expiry_store
from kontor.sources.history import HistoryStore, snapshot_row, upsert
from kontor.sources.mirror import SourceMirror
from kontor.sources.tables import Sources
from kontor.session import default_store_path, new_run_dir


REPORT_SCHEMA = ("as_of date, run_at timestamp_ntz, action string, expiry_rows long, expiry_seconds double, "
                 "pruned long")


@dataclass(frozen=True)
class NightlyReport:
    action: str
    expiry_rows: int
    expiry_seconds: float
    pruned: int


def run_nightly(wh: Warehouse, store_path: str, history_path: str, months: int | None = None) -> NightlyReport:
    """Refresh the expiry store, compute the dashboard over it, upsert the snapshot, prune old snapshots.

    Each step publishes a new version only when it completed, so a failure
    leaves the previous store and history readable. The report is also appended
    to the history's folder, see :func:`nightly_reports`.
    """
    spark = wh.spark
    published = expiry_store.refresh_expiry(spark, wh.sources, store_path, wh.as_of, wh.rules)
    stored = expiry_store.read_expiry_for(spark, store_path, wh.as_of)
    dashboard = wh.at(wh.as_of, expiry=stored).dashboard
    history = HistoryStore(spark, history_path)
    action = history.snapshot(dashboard, wh.as_of, wh.now)
    pruned = history.prune(wh.as_of, months if months is not None else wh.rules.history_months)
    report = NightlyReport(action, published.row_count, published.duration_s, pruned)
    row = spark.createDataFrame([(wh.as_of, wh.now, *astuple(report))], REPORT_SCHEMA)
    row.coalesce(1).write.mode("append").parquet(f"{history_path}/_reports")
    return report


def nightly_reports(spark: SparkSession, history_path: str) -> DataFrame:
    """What each nightly run did to the history in ``history_path``, one row a run."""
    return spark.read.schema(REPORT_SCHEMA).parquet(f"{history_path}/_reports")


def nightly_kpi_refresh(spark: SparkSession, location: str | None, as_of=None, now=None,
                        store_path: str | None = None, history_path: str | None = None) -> DataFrame:
    """The nightly job; returns the history after the run (a fresh one unless ``history_path`` is given).

    The expiry store defaults to the location's standing store, which the
    dashboard job reads.
    """
    run = new_run_dir(spark, "nightly")
    store_path = store_path or default_store_path(spark, location)
    history_path = history_path or f"{run}/history"
    wh = Warehouse.open(spark, location, as_of, now)
    run_nightly(wh, store_path, history_path)
    return HistoryStore(spark, history_path).read()


def sync_sources(spark: SparkSession, today: Sources, mirror_path: str, store_path: str, as_of: dt.date) -> DataFrame:
    """Bring the stored copy of the source tables and the expiry store level with today's tables.

    Returns the queue: (order_id, table_name) for each order whose expiry may have changed and the table that
    says so. The store is brought up to date for these orders before the copy is published. So a run that
    fails leaves the previous copy and a complete store, and the next run queues the same orders again.
    A change of counterparties can concern any order; then the whole store is computed anew.
    """
    sync = SourceMirror(spark, mirror_path).prepare(today)
    if "counterparty" in sync.changed:
        expiry_store.refresh_expiry(spark, sync.tables, store_path, as_of)
    else:
        expiry_store.merge_and_publish(spark, store_path, sync.queue.select("order_id"), sync.tables, as_of)
    sync.publish(as_of)
    return sync.queue


def dashboard_history_backfill(spark: SparkSession, location: str | None, from_date=None, to_date=None, now=None,
                               history_path: str | None = None) -> DataFrame:
    """Back-fill the history with the dashboard of every working day in ``[from_date, to_date]``.

    Every day uses its own ``as_of`` for all date rules. The days are computed together, see
    :mod:`kontor.plans.backfill`; only ranges of more than four years take several sweeps.
    """
    base = Warehouse.open(spark, location, to_date, now)
    start = dt.date.fromisoformat(str(from_date)) if from_date else base.as_of - dt.timedelta(days=14)
    history = HistoryStore(spark, history_path or f"{new_run_dir(spark, 'backfill')}/history")
    while start <= base.as_of:
        end = min(base.as_of, start + LONGEST_SWEEP)
        history.write(upsert(history.read(), snapshot_row(dashboards(base.at(end), start), base.now), base.now), note="backfill")
        start = end + dt.timedelta(days=1)
    return history.read()
