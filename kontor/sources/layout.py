"""Physical layouts of the large tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_events_by_year(appointment: DataFrame, path: str, partitions: int | None = None) -> None:
    """Write appointments partitioned by calendar year, rows ordered by order line and stamp within files.

    Range partitioning on ``(year, order_line_id, datum)`` samples the key
    distribution, so a year, or one order line holding a large share of all
    rows, is cut into several evenly sized tasks instead of landing in one.
    Rows with a NULL stamp go to the NULL-year partition.
    """
    staged = appointment.withColumn("year", F.year("datum"))
    ranged = (staged.repartitionByRange(partitions, "year", "order_line_id", "datum") if partitions
              else staged.repartitionByRange("year", "order_line_id", "datum"))
    (ranged.sortWithinPartitions("year", "order_line_id", "datum")
     .write.mode("errorifexists").partitionBy("year").parquet(path))
