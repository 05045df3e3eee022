"""The stored per-order expiry fact: full refresh, incremental merge and reads.

The store is cut into buckets by a hash of ``order_id``. A version lists one folder for each bucket, and a
merge writes new folders only for the buckets that its orders are in; all others are shared with the
version before. What depends on the reference date, the countdown and the status, isn't stored but derived
on reading, so moving the date rewrites nothing. Rows are sorted by ``expired_at`` within files, so range
filters on the expiry date skip row groups.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kontor.operators.facts import EXPIRY_COLUMNS, expiry_status, fact_expiry, fact_order
from kontor.rules import DEFAULT_RULES, Rules
from kontor.sources.tables import Sources
from kontor.sources.versioned import Published, VersionedTable


class DuplicateOrderError(ValueError):
    """The expiry rows to publish repeat an order id."""


#: Buckets of a new store; choose it so that a bucket of a large warehouse stays within a few gigabytes.
BUCKETS = 16
#: A merge sends the touched order lines to all tasks up to this number of them (16 bytes each).
BROADCAST_LINES = 4_000_000
DERIVED = ("days_until_expiry", "expiry_status")
STORED_SCHEMA = (
    "order_id bigint, provider_id bigint, customer_id bigint, counterparty_id bigint, invoice_insurer_id bigint, "
    "capture_date date, payout_date date, last_service_date date, event_count bigint, expired_at date, deleted int, "
    "order_id_deleted bigint, exported int, correction_id bigint, import_type int, ohne_insurer_invoice int"
)


def _check_unique(df: DataFrame) -> None:
    dup = df.groupBy("order_id").count().where(F.col("count") > 1).limit(1).collect()
    if dup:
        raise DuplicateOrderError(f"order_id {dup[0]['order_id']} repeats in the expiry rows")


def _bucket(buckets: int) -> Column:
    return F.pmod(F.xxhash64("order_id"), F.lit(buckets)).cast("int")


def _folders(spark: SparkSession, version: dict) -> list[str | None]:
    """The folder of each bucket of a published version; None for an empty bucket."""
    listed = spark.read.schema("bucket int, folder string").parquet(f"{version['location']}/_buckets").collect()
    return [r["folder"] for r in sorted(listed)]


def _open(spark: SparkSession, folders: list[str], as_of: dt.date, rules: Rules = DEFAULT_RULES) -> DataFrame:
    days = F.datediff(F.col("expired_at"), F.lit(as_of))
    stored = spark.read.schema(STORED_SCHEMA)
    rows = stored.parquet(*folders) if folders else spark.createDataFrame([], STORED_SCHEMA)
    return rows.withColumn("days_until_expiry", days.cast("int")).withColumn("expiry_status", expiry_status(days, rules)).select(*EXPIRY_COLUMNS)


def publish_expiry(spark: SparkSession, path: str, rows: DataFrame, as_of: dt.date, note: str = "",
                   kept: list[str | None] | None = None) -> Published:
    """Write ``rows`` as a new version, check ``order_id`` is unique there, then publish it for ``as_of``.

    ``kept`` gives the folders of the previous version's buckets; buckets that are not None there are taken
    over, and ``rows`` must be in the others. The check reads the written files, so the computation runs
    once and its lineage ends at the version folder. A failed check publishes nothing.
    """
    table = VersionedTable(spark, path)
    started = time.monotonic()
    folders = list(kept) if kept else [None] * BUCKETS
    version, location = table.next_version()
    placed = rows.drop(*DERIVED).withColumn("bucket", _bucket(len(folders))).hint("rebalance", "bucket")
    placed.sortWithinPartitions("bucket", "expired_at").write.partitionBy("bucket").parquet(f"{location}/rows")
    written = spark.read.schema(f"{STORED_SCHEMA}, bucket int").parquet(f"{location}/rows")
    _check_unique(written)
    for r in written.select("bucket").distinct().collect():
        folders[r["bucket"]] = f"{location}/rows/bucket={r['bucket']}"
    spark.createDataFrame(list(enumerate(folders)), "bucket int, folder string").coalesce(1).write.parquet(f"{location}/_buckets")
    count = _open(spark, [f for f in folders if f], as_of).count()
    return table.commit(version, location, count, as_of, started, note)


def refresh_expiry(spark: SparkSession, sources: Sources, path: str, as_of: dt.date,
                   rules: Rules = DEFAULT_RULES) -> Published:
    """Recompute the expiry fact for ``as_of`` and publish it."""
    orders = fact_order(sources.order_doc, sources.importfehler, as_of, rules)
    rows = fact_expiry(orders, sources.order_line, sources.appointment, sources.counterparty, as_of, rules)
    return publish_expiry(spark, path, rows, as_of, note="refresh")


def read_expiry(spark: SparkSession, path: str) -> tuple[DataFrame, dt.date] | None:
    """The newest published version and its ``as_of``, or None."""
    cur = VersionedTable(spark, path).current()
    if cur is None:
        return None
    return _open(spark, [f for f in _folders(spark, cur) if f], cur["as_of"]), cur["as_of"]


def read_expiry_for(spark: SparkSession, path: str, as_of: dt.date) -> DataFrame | None:
    """The newest version when it was computed for ``as_of``, else None (callers fall back to the live fact)."""
    got = read_expiry(spark, path)
    if got is None or got[1] != as_of:
        return None
    return got[0]


def affected_orders(sources: Sources, prev_as_of: dt.date, as_of: dt.date, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Order ids whose expiry row can change only because the reference date moved.

    Those with appointments stamped between the two dates (they enter or leave
    the counted window) and those with raw payout or capture dates between the
    two plausibility limits (their cleaned dates appear or vanish).
    """
    lo, hi = sorted([prev_as_of, as_of])
    if lo == hi:
        return sources.order_doc.select("order_id").limit(0)
    lo_ts, hi_ts = dt.datetime.combine(lo, dt.time()), dt.datetime.combine(hi, dt.time())
    by_appointment = (sources.appointment
                      .where((F.col("datum") > F.lit(lo_ts)) & (F.col("datum") <= F.lit(hi_ts)))
                      .select("order_line_id").distinct()
                      .join(sources.order_line, "order_line_id").select("order_id"))
    limit_lo = F.add_months(F.lit(lo), rules.plausible_months_ahead)
    limit_hi = F.add_months(F.lit(hi), rules.plausible_months_ahead)

    def moved(c: str):
        return (F.col(c) > limit_lo) & (F.col(c) <= limit_hi)

    by_dates = sources.order_doc.where(moved("payout_date") | moved("capture_date")).select("order_id")
    return by_appointment.unionByName(by_dates).where(F.col("order_id").isNotNull())


def recomputed(touched: DataFrame, sources: Sources, as_of: dt.date, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The expiry rows of the touched orders for ``as_of``; orders that aren't eligible have none.

    Few order lines are sent to all tasks, so that the appointments are narrowed where they are read. More
    are joined after the appointments are reduced to one row for each line, so no busy line meets one task.
    """
    lines = sources.order_line.join(touched, "order_id", "left_semi")
    appointment = sources.appointment
    if touched.count() <= BROADCAST_LINES and lines.limit(BROADCAST_LINES + 1).count() <= BROADCAST_LINES:
        appointment = appointment.join(F.broadcast(lines.select("order_line_id")), "order_line_id", "left_semi")
    orders = fact_order(sources.order_doc.join(touched, "order_id", "left_semi"), sources.importfehler, as_of, rules)
    return fact_expiry(orders, lines, appointment, sources.counterparty, as_of, rules)


def merge_and_publish(spark: SparkSession, path: str, changed_ids: DataFrame, sources: Sources, as_of: dt.date,
                      rules: Rules = DEFAULT_RULES) -> Published:
    """Bring the store to ``as_of``, recomputing only the orders that can have changed, and publish it.

    These are the orders of ``changed_ids`` and those that the move of the reference date affects. Their ids
    are written down once, their buckets are rewritten, and all other buckets stay as they are. The result
    equals a full refresh provided every data change is listed in ``changed_ids``.
    """
    cur = VersionedTable(spark, path).current()
    if cur is None:
        return refresh_expiry(spark, sources, path, as_of, rules)
    folders = _folders(spark, cur)
    ids = changed_ids.select("order_id").unionByName(affected_orders(sources, cur["as_of"], as_of, rules))
    place = f"{path.rstrip('/')}/touched/{uuid.uuid4().hex}"
    ids.where(F.col("order_id").isNotNull()).distinct().write.parquet(place)
    touched = spark.read.schema("order_id long").parquet(place)
    buckets = {r["bucket"] for r in touched.select(_bucket(len(folders)).alias("bucket")).distinct().collect()}
    previous = _open(spark, [f for i, f in enumerate(folders) if f and i in buckets], as_of, rules)
    rows = previous.join(touched, "order_id", "left_anti").select(*EXPIRY_COLUMNS)
    rows = rows.unionByName(recomputed(touched, sources, as_of, rules).select(*EXPIRY_COLUMNS))
    return publish_expiry(spark, path, rows, as_of, "merge", [None if i in buckets else f for i, f in enumerate(folders)])
