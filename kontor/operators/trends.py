"""Trend measures over the daily KPI history (one row per snapshot date).

The history holds one row per day, so its windows are bounded by the number of
days kept (a year by default) and run unpartitioned over calendar-day ranges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _by_day() -> Window:
    return Window.orderBy(F.unix_date(F.col("snapshot_date")))


def history_trends(history: DataFrame, measure: str = "e1") -> DataFrame:
    """Day-over-day change (NULL when the previous calendar day is missing) and seven-day mean."""
    prev = F.first(measure).over(_by_day().rangeBetween(-1, -1))
    return history.select(
        "snapshot_date", F.col(measure),
        (F.col(measure) - prev).alias(f"{measure}_delta"),
        F.avg(measure).over(_by_day().rangeBetween(-6, 0)).cast("double").alias(f"{measure}_mean_7d"),
    )


def week_over_week(history: DataFrame, measure: str = "e1") -> DataFrame:
    """Relative change against the value exactly seven days earlier; NULL unless that value is above 0."""
    ago = F.first(measure).over(_by_day().rangeBetween(-7, -7))
    cur = F.col(measure)
    return history.select("snapshot_date", cur, ago.alias(f"{measure}_week_ago")).select(
        "snapshot_date", measure, f"{measure}_week_ago",
        F.when((F.col(f"{measure}_week_ago") > 0) & cur.isNotNull(),
               (cur - F.col(f"{measure}_week_ago")).cast("double") / F.col(f"{measure}_week_ago"))
         .alias("wow_change"),
    )


def history_gaps(history: DataFrame) -> DataFrame:
    """Snapshots more than one day after their predecessor, with the gap in days."""
    prev = F.lag("snapshot_date").over(Window.orderBy("snapshot_date"))
    return (history.select("snapshot_date", prev.alias("previous_date"))
            .withColumn("gap_days", F.datediff("snapshot_date", "previous_date").cast("int"))
            .where(F.col("gap_days") > 1))


def latest_snapshots(history: DataFrame, n: int = 7, columns: tuple[str, ...] | None = None) -> DataFrame:
    """The ``n`` newest snapshots (a top-k report)."""
    out = history.orderBy(F.col("snapshot_date").desc()).limit(n)
    return out.select(*columns) if columns else out


def last_working_day_value(series: DataFrame, date_col: str, measure: str, calendar: DataFrame) -> DataFrame:
    """Sum of ``measure`` on the working day with offset -1 (one row, 0 when absent)."""
    day = calendar.where(F.col("working_days_relative_to_today") == -1).select(F.col("datum"))
    vals = series.join(F.broadcast(day), F.col(date_col) == F.col("datum"), "left_semi")
    return F.broadcast(day).join(vals.groupBy(F.col(date_col).alias("datum")).agg(F.sum(measure).alias(measure)),
                                 "datum", "left").select("datum", F.coalesce(measure, F.lit(0)).alias(measure))
