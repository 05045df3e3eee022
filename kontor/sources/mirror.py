"""The stored copy of the source tables, kept level with them by a nightly sync.

The copy is cut into buckets by a hash of each table's first column. A version lists, for every bucket, its
folder and a fingerprint of its rows, so a sync reads today's tables once to find the buckets that differ
and then touches only those: it copies them, compares them with the rows stored before, and takes all other
buckets over. From the rows that differ follow the orders whose expiry may have changed.
"""

from __future__ import annotations

import time
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kontor.sources.tables import SOURCE_SCHEMAS, Sources
from kontor.sources.versioned import VersionedTable

#: Buckets of each table; choose it so that a bucket of the largest table stays within a few gigabytes.
BUCKETS = 16
#: Tables that are copied side by side, so that small ones don't wait for large ones.
TABLES_AT_ONCE = 5
INDEX_SCHEMA = "table_name string, bucket int, folder string, n long, first_sum decimal(38,0), second_sum decimal(38,0)"
REPORT_SCHEMA = "table_name string, new_rows long, gone_rows long, changed_rows long"
#: Tables whose rows name the order that they belong to.
TABLES_OF_ORDERS = ("order_doc", "order_line", "importfehler")


class SourceChangedError(RuntimeError):
    """The copied rows aren't those that were compared; the source changed during the sync."""


def _schema(name: str) -> str:
    return ", ".join(f"{column} {kind}" for column, kind in SOURCE_SCHEMAS[name])


def _bucket(name: str) -> Column:
    return F.pmod(F.xxhash64(SOURCE_SCHEMAS[name][0][0]), F.lit(BUCKETS)).cast("int")


def fingerprints(tables: dict[str, DataFrame]) -> dict[tuple[str, int], tuple]:
    """Row count and two sums of row hashes for each table and bucket; at most BUCKETS rows a table."""
    def prints(name: str, rows: DataFrame) -> DataFrame:
        # hashing skips NULLs, so their places are hashed as well
        columns = [c for column, _ in SOURCE_SCHEMAS[name] for c in (F.col(column), F.isnull(column))]
        sums = [F.sum(F.xxhash64(F.lit(seed), *columns).cast("decimal(20,0)")).cast("decimal(38,0)") for seed in (1, 2)]
        return rows.groupBy(_bucket(name).alias("bucket")).agg(F.count("*"), *sums).select(F.lit(name), "*")

    if not tables:
        return {}
    found = reduce(DataFrame.union, [prints(name, rows) for name, rows in tables.items()]).collect()
    return {(r[0], r[1]): tuple(r[2:]) for r in found}


def row_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """The rows that two tables don't hold equally often, with ``surplus``: copies in new less copies in old."""
    both = old.withColumn("surplus", F.lit(-1)).unionByName(new.withColumn("surplus", F.lit(1)))
    return both.groupBy(*old.columns).agg(F.sum("surplus").alias("surplus")).where("surplus <> 0")


def _summary(name: str, changes: DataFrame) -> DataFrame:
    """New, gone and changed rows: a row that goes and one that comes under the same first column are one change."""
    by_key = changes.groupBy(SOURCE_SCHEMAS[name][0][0]).agg(F.sum(F.greatest("surplus", F.lit(0))).alias("come"), F.sum(F.greatest(-F.col("surplus"), F.lit(0))).alias("go"))
    changed = F.least("come", "go")
    counts = [F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(alias) for c, alias in ((F.col("come") - changed, "new_rows"), (F.col("go") - changed, "gone_rows"), (changed, "changed_rows"))]
    return by_key.agg(*counts).select(F.lit(name).alias("table_name"), "*")


class SourceMirror:
    """The copy under ``path``: read it, or prepare its next version and publish that when all else is done."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.table = VersionedTable(spark, path)

    def _index(self) -> dict[tuple[str, int], tuple]:
        version = self.table.current()
        if version is None:
            return {}
        rows = self.spark.read.schema(INDEX_SCHEMA).parquet(f"{version['location']}/index").collect()
        return {(r[0], r[1]): tuple(r[2:]) for r in rows}

    def _rows(self, name: str, folders: list[str]) -> DataFrame:
        reader = self.spark.read.schema(_schema(name))
        return reader.parquet(*folders) if folders else self.spark.createDataFrame([], _schema(name))

    def _sources(self, index: dict[tuple[str, int], tuple]) -> Sources:
        return Sources(**{name: self._rows(name, [entry[0] for (table, _), entry in index.items() if table == name]) for name in SOURCE_SCHEMAS})

    def read(self) -> Sources:
        """The stored copy of all source tables; empty tables before the first sync."""
        return self._sources(self._index())

    def report(self) -> DataFrame:
        """New, gone and changed rows per table, as the latest sync found them."""
        return self.spark.read.schema(REPORT_SCHEMA).parquet(f"{self.table.current()['location']}/report")

    def _copy(self, name: str, today: DataFrame, buckets: list[int], stored: list[str], location: str) -> tuple[DataFrame, DataFrame]:
        """Write today's rows of some buckets; return them and how they differ from the stored folders."""
        chosen = today.withColumn("bucket", _bucket(name)).where(F.col("bucket").isin(buckets))
        chosen.hint("rebalance", "bucket").write.partitionBy("bucket").parquet(f"{location}/{name}")
        copied = self.spark.read.schema(f"{_schema(name)}, bucket int").parquet(f"{location}/{name}").drop("bucket")
        if not stored:
            return copied, copied.withColumn("surplus", F.lit(1).cast("long"))
        row_changes(self._rows(name, stored), copied).write.parquet(f"{location}/changes/{name}")
        return copied, self.spark.read.schema(f"{_schema(name)}, surplus long").parquet(f"{location}/changes/{name}")

    def prepare(self, today: Sources) -> "PreparedSync":
        """Copy the buckets that differ from today's tables and work out what changed; publishes nothing."""
        started = time.monotonic()
        version, location = self.table.next_version()
        before = self._index()
        prints = fingerprints(dict(today.items()))
        differing = {key for key in before.keys() | prints.keys() if before.get(key, (None,))[1:] != prints.get(key, ())}
        index = {key: entry for key, entry in before.items() if key not in differing}
        index |= {key: (f"{location}/{key[0]}/bucket={key[1]}", *prints[key]) for key in differing if key in prints}
        buckets = {name: sorted(b for table, b in differing if table == name) for name in SOURCE_SCHEMAS}

        def copy(name: str) -> tuple[DataFrame, DataFrame]:
            stored = [before[name, b][0] for b in buckets[name] if (name, b) in before]
            return self._copy(name, getattr(today, name), buckets[name], stored, location)

        names = [name for name in SOURCE_SCHEMAS if buckets[name]]
        with ThreadPoolExecutor(TABLES_AT_ONCE) as pool:
            pairs = dict(zip(names, pool.map(copy, names), strict=True))
        copied, changes = ({name: pair[side] for name, pair in pairs.items()} for side in (0, 1))
        if fingerprints(copied) != {key: prints[key] for key in differing if key in prints}:
            raise SourceChangedError("the source tables changed while they were copied; run the sync again")
        summaries = [_summary(name, rows) for name, rows in changes.items()] or [self.spark.createDataFrame([], REPORT_SCHEMA)]
        reduce(DataFrame.unionByName, summaries).coalesce(1).write.parquet(f"{location}/report")
        entries = [(*key, *entry) for key, entry in index.items()]
        self.spark.createDataFrame(entries, INDEX_SCHEMA).coalesce(1).write.parquet(f"{location}/index")
        tables = self._sources(index)
        _queue(self.spark, changes, self._sources(before), tables).write.parquet(f"{location}/queue")
        queue = self.spark.read.schema("order_id long, table_name string").parquet(f"{location}/queue")
        return PreparedSync(self.table, version, location, sum(entry[1] for entry in index.values()), started, set(changes), tables, queue)


class PreparedSync:
    """A complete but unpublished version: its ``tables``, the ``changed`` table names and the ``queue`` of orders."""

    def __init__(self, table: VersionedTable, version: int, location: str, rows: int, started: float, changed: set[str], tables: Sources, queue: DataFrame):
        self._publication = (version, location, rows)
        self._table, self._started = table, started
        self.changed, self.tables, self.queue = changed, tables, queue

    def publish(self, as_of) -> None:
        self._table.commit(*self._publication, as_of, self._started, "sync")


def _queue(spark: SparkSession, changes: dict[str, DataFrame], old: Sources, new: Sources) -> DataFrame:
    """(order_id, table_name) of each order that a changed row belongs to, before or after the change.

    Appointments name their order line only. The lines of changed appointments are reduced to distinct ids
    before they meet the order lines, so a busy line is one row of the join.
    """
    found = [changes[name].select("order_id", F.lit(name).alias("table_name")) for name in TABLES_OF_ORDERS if name in changes]
    if "appointment" in changes:
        lines = changes["appointment"].select("order_line_id").distinct()
        found += [side.order_line.join(lines, "order_line_id", "left_semi").select("order_id", F.lit("appointment").alias("table_name")) for side in (old, new)]
    if not found:
        return spark.createDataFrame([], "order_id long, table_name string")
    return reduce(DataFrame.unionByName, found).where("order_id IS NOT NULL").distinct()
