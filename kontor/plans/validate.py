"""Post-deployment validation: calendar, expiry store, dashboard date and history."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kontor.functions.calendar import easter_sunday, with_working_days_between, working_day_calendar
from kontor.plans.nightly import run_nightly
from kontor.plans.warehouse import Warehouse
from kontor.session import new_run_dir
from kontor.sources.expiry_store import read_expiry_for
from kontor.sources.history import HistoryStore


def validate_warehouse(spark: SparkSession, location: str | None, as_of=None, now=None) -> DataFrame:
    """One ``(check, value, status)`` row per post-deployment check.

    The calendar checks use their own calendar (reference date 2025-06-30).
    The history checks run the nightly job into a fresh history.
    """
    wh = Warehouse.open(spark, location, as_of, now)
    one = spark.range(1)
    easter = one.select(F.lit("easter_2025").alias("check"),
                        F.date_format(easter_sunday(F.lit(2025)), "yyyy-MM-dd").alias("value"))
    easter = easter.withColumn("status", F.when(F.col("value") == "2025-04-20", "OK").otherwise("FEHLER"))

    ref = dt.date(2025, 6, 30)
    cal = working_day_calendar(spark, ref, wh.rules)
    jan = with_working_days_between(
        spark, one.select(F.lit(dt.date(2025, 1, 1)).alias("a"), F.lit(dt.date(2025, 1, 31)).alias("b")),
        "a", "b", "n", ref, cal, wh.rules).select(F.lit("working_days_jan_2025").alias("check"),
                                                   F.col("n").cast("string").alias("value"),
                                                   F.when(F.col("n").between(20, 23), "OK").otherwise("FEHLER")
                                                   .alias("status"))
    year = cal.where(F.col("jahr") == 2025).agg(F.count(F.lit(1)).alias("n")).select(
        F.lit("working_days_2025").alias("check"), F.col("n").cast("string").alias("value"),
        F.when(F.col("n").between(250, 252), "OK").otherwise("WARNUNG").alias("status"))

    run = new_run_dir(spark, "validate")
    run_nightly(wh, f"{run}/expiry_store", f"{run}/history")
    wh = wh.at(wh.as_of, expiry=read_expiry_for(spark, f"{run}/expiry_store", wh.as_of))
    expiry_n = wh.expiry.agg(F.count(F.lit(1)).alias("n")).select(
        F.lit("expiry_rows").alias("check"), F.col("n").cast("string").alias("value"),
        F.when(F.col("n") > 0, "OK (gefuellt)").otherwise("WARNUNG (leer)").alias("status"))
    dash = wh.dashboard.select(F.lit("dashboard_date").alias("check"),
                               F.date_format("datum", "yyyy-MM-dd").alias("value"),
                               F.when(F.col("datum") == F.lit(wh.as_of), "OK").otherwise("WARNUNG (nicht heute)")
                               .alias("status"))
    hist = HistoryStore(spark, f"{run}/history").read()
    hist_rows = hist.agg(F.count(F.lit(1)).alias("n")).select(
        F.lit("history_rows").alias("check"), F.col("n").cast("string").alias("value"),
        F.when(F.col("n") > 0, "OK").otherwise("INFO").alias("status"))
    hist_range = hist.agg(F.min("snapshot_date").alias("a"), F.max("snapshot_date").alias("b")).select(
        F.lit("history_range").alias("check"),
        F.concat_ws("..", F.date_format("a", "yyyy-MM-dd"), F.date_format("b", "yyyy-MM-dd")).alias("value"),
        F.lit("OK").alias("status"))
    out = easter
    for part in (jan, year, expiry_n, dash, hist_rows, hist_range):
        out = out.unionByName(part)
    return out
