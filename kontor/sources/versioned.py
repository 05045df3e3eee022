"""A table stored as immutable versions with an append-only publication log.

Layout under ``path``::

    versions/v<seq>-<token>/   parquet data of one version
    _log/                      one parquet row per published version

A version is written completely before its log row is appended, so readers
see either the previous complete version or the new one, never a mixture. A
failed write leaves only an unreferenced folder behind. A single writer per
table is assumed.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LOG_SCHEMA = ("version long, location string, as_of date, row_count long, published_at timestamp_ntz, "
              "duration_s double, note string")


@dataclass(frozen=True)
class Published:
    """Outcome of one publication."""

    version: int
    location: str
    as_of: dt.date | None
    row_count: int
    duration_s: float


class VersionedTable:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.log_path = f"{self.path}/_log"

    def log(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(LOG_SCHEMA).parquet(self.log_path)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise  # a log that can't be read now is not an empty one
            return None

    def current(self) -> dict | None:
        """The newest log row as a dict, or None when nothing is published (one row reaches the driver)."""
        log = self.log()
        if log is None:
            return None
        rows = log.orderBy(F.col("version").desc()).limit(1).collect()
        return rows[0].asDict() if rows else None

    def read(self) -> DataFrame | None:
        cur = self.current()
        return None if cur is None else self.spark.read.parquet(cur["location"])

    def next_version(self) -> tuple[int, str]:
        """Number and folder for the version after the current one."""
        cur = self.current()
        version = (cur["version"] + 1) if cur else 1
        return version, f"{self.path}/versions/v{version:08d}-{uuid.uuid4().hex[:8]}"

    def write_version(self, df: DataFrame, sort_by: list[str] | None = None,
                      partitions: int | None = None) -> tuple[int, str, int]:
        """Write ``df`` as the next, not yet published version: (version, location, row count)."""
        version, location = self.next_version()
        out = df
        if partitions:
            out = out.repartition(partitions)
        if sort_by:
            out = out.sortWithinPartitions(*sort_by)
        out.write.mode("errorifexists").parquet(location)
        # the count of written files comes from parquet footers, without re-running the plan
        return version, location, self.spark.read.parquet(location).count()

    def commit(self, version: int, location: str, rows: int, as_of: dt.date | None, started: float,
               note: str = "") -> Published:
        """Publish a written version by appending its log row."""
        duration = time.monotonic() - started
        entry = self.spark.createDataFrame(
            [(version, location, as_of, rows, dt.datetime.now().replace(microsecond=0), duration, note)], LOG_SCHEMA)
        entry.coalesce(1).write.mode("append").parquet(self.log_path)
        return Published(version, location, as_of, rows, duration)

    def publish(self, df: DataFrame, as_of: dt.date | None = None, note: str = "",
                sort_by: list[str] | None = None, partitions: int | None = None) -> Published:
        """Write ``df`` as a new version, then publish it; returns its row count and duration."""
        started = time.monotonic()
        version, location, rows = self.write_version(df, sort_by, partitions)
        return self.commit(version, location, rows, as_of, started, note)
