"""The daily KPI history: one row per snapshot date, upserted from the dashboard.

The history holds one row per day (a few hundred rows per year), so each
change is published as a whole new version of the small table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kontor.sources.versioned import VersionedTable

HISTORY_SCHEMA = (
    "snapshot_date date not null, e1 int, e2 int, s1 int, s2 int, s3 int, d0 int, d1 int, d2 int, d3 int, d4 int, "
    "c1 decimal(18,2), c2 int, estimated_gross_sum decimal(18,2), working_days_to_month_end int, "
    "expiringe_vo_gesamt int, erstellt_am timestamp_ntz, aktualisiert_am timestamp_ntz"
)

# History measure <- dashboard column.
MEASURES = (
    ("e1", "e1_last_working_day", "int"), ("e2", "e2_letzte_3_working_days", "int"),
    ("s1", "s1_naechste_3_tage", "int"), ("s2", "s2_naechste_6_tage", "int"), ("s3", "s3_gesamt", "int"),
    ("d0", "d0_heute", "int"), ("d1", "d1_naechste_3_tage", "int"), ("d2", "d2_naechste_6_tage", "int"),
    ("d3", "d3_gesamt", "int"), ("d4", "d4_expiringe_vo_ohne_kr", "int"),
    ("c1", "c1_nettosumme_unbestaetigte_kr", "decimal(18,2)"), ("c2", "c2_count_unbestaetigte_kr", "int"),
    ("estimated_gross_sum", "estimated_gross_sum", "decimal(18,2)"),
    ("working_days_to_month_end", "working_days_to_month_end", "int"),
    ("expiringe_vo_gesamt", "expiringe_vo_gesamt", "int"),
)
COLUMNS = ("snapshot_date",) + tuple(m for m, _, _ in MEASURES) + ("erstellt_am", "aktualisiert_am")


class DuplicateSnapshotError(ValueError):
    """A snapshot date would appear twice in the history."""


def empty_history(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], HISTORY_SCHEMA)


def conform(df: DataFrame) -> DataFrame:
    types = dict((m, t) for m, _, t in MEASURES)
    cols = [F.col("snapshot_date").cast("date")]
    cols += [F.col(m).cast(types[m]).alias(m) for m, _, _ in MEASURES]
    cols += [F.col("erstellt_am").cast("timestamp_ntz"), F.col("aktualisiert_am").cast("timestamp_ntz")]
    return df.select(*cols)


def snapshot_row(dashboard: DataFrame, now: dt.datetime) -> DataFrame:
    """The dashboard's one row as a history row stamped ``now``."""
    ts = F.lit(now).cast("timestamp_ntz")
    return dashboard.select(F.col("datum").alias("snapshot_date"),
                            *[F.col(src).cast(t).alias(m) for m, src, t in MEASURES],
                            ts.alias("erstellt_am"), ts.alias("aktualisiert_am"))


def upsert(history: DataFrame, rows: DataFrame, now: dt.datetime) -> DataFrame:
    """Insert new dates, update existing ones: measures replaced, ``erstellt_am`` kept, ``aktualisiert_am = now``."""
    old = history.select("snapshot_date", F.col("erstellt_am").alias("__created"))
    merged = rows.join(old, "snapshot_date", "left").withColumn(
        "erstellt_am", F.coalesce(F.col("__created"), F.col("erstellt_am"))).withColumn(
        "aktualisiert_am", F.lit(now).cast("timestamp_ntz")).drop("__created")
    untouched = history.join(rows.select("snapshot_date"), "snapshot_date", "left_anti")
    return conform(untouched.unionByName(conform(merged)))


def prune(history: DataFrame, as_of: dt.date, months: int = 12) -> DataFrame:
    """Rows with ``snapshot_date`` on or after ``as_of`` minus ``months``."""
    return history.where(F.col("snapshot_date") >= F.add_months(F.lit(as_of), -months))


def import_legacy(history: DataFrame, legacy: DataFrame, now: dt.datetime) -> DataFrame:
    """Append old snapshots with default audit times; a repeated or existing date raises before anything is written."""
    rep = legacy.groupBy("snapshot_date").count().where(F.col("count") > 1).limit(1).collect()
    if rep:
        raise DuplicateSnapshotError(f"legacy snapshots repeat {rep[0]['snapshot_date']}")
    clash = legacy.join(history, "snapshot_date", "left_semi").limit(1).collect()
    if clash:
        raise DuplicateSnapshotError(f"snapshot {clash[0]['snapshot_date']} already exists")
    ts = F.lit(now).cast("timestamp_ntz")
    filled = legacy.withColumn("erstellt_am", F.coalesce(F.col("erstellt_am"), ts) if "erstellt_am" in legacy.columns
                               else ts)
    filled = filled.withColumn("aktualisiert_am", F.coalesce(F.col("aktualisiert_am"), ts)
                               if "aktualisiert_am" in legacy.columns else ts)
    return conform(history).unionByName(conform(filled.unionByName(history.limit(0), allowMissingColumns=True)))


class HistoryStore:
    """The KPI history as a versioned table."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.table = VersionedTable(spark, path)

    def read(self) -> DataFrame:
        got = self.table.read()
        return conform(got) if got is not None else empty_history(self.spark)

    def write(self, df: DataFrame, note: str = ""):
        return self.table.publish(conform(df), note=note, partitions=1, sort_by=["snapshot_date"])

    def snapshot(self, dashboard: DataFrame, as_of: dt.date, now: dt.datetime) -> str:
        """Upsert the dashboard row for ``as_of``; returns INSERT or UPDATE."""
        current = self.read()
        existed = bool(current.where(F.col("snapshot_date") == F.lit(as_of)).limit(1).collect())
        self.write(upsert(current, snapshot_row(dashboard, now), now), note="snapshot")
        return "UPDATE" if existed else "INSERT"

    def prune(self, as_of: dt.date, months: int = 12) -> int:
        """Delete snapshots older than ``months`` before ``as_of``; returns how many were removed.

        The new version's note names the cut-off date and the number of deleted rows.
        """
        current = self.read()
        removed, cutoff = current.where(F.col("snapshot_date") < F.add_months(F.lit(as_of), -months)).agg(
            F.count("*"), F.add_months(F.lit(as_of), -months)).first()
        if removed:
            self.write(prune(current, as_of, months), note=f"deleted {removed} snapshots before {cutoff}")
        return removed

    def import_legacy(self, legacy: DataFrame, now: dt.datetime) -> int:
        current = self.read()
        self.write(import_legacy(current, legacy, now), note="import")
        return legacy.count()
