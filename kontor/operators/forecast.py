"""Forecast of the order intake for staffing.

Intake follows the weekday: most orders come in at the start of the week. A day is therefore forecast by the
median of the same weekday over the working days before its span, which a single extreme day hardly moves.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Working days that are forecast, and as many last ones that are forecast in hindsight.
SPAN = 10
#: Working days before a span from which it is forecast.
HISTORY = 60


def intake_start(as_of: dt.date) -> dt.date:
    """A date before the first working day that the forecast needs; holidays never take up half of all days."""
    return as_of - dt.timedelta(days=2 * (SPAN + HISTORY))


def intake_forecast(intake: DataFrame, calendar: DataFrame, as_of: dt.date) -> DataFrame:
    """Expected intake of the next SPAN working days from ``as_of`` on, and of the last SPAN before it.

    Returns (datum, is_backtest, forecast, eingang); the actual intake ``eingang`` is given for the past span
    only. ``intake`` holds cleansed batches. Each span is forecast from days before its first day alone.
    Days without intake count as 0, and a weekday without any earlier working day is forecast as 0.
    """
    past, place, weekday = F.col("datum") < F.lit(as_of), F.col("place"), F.weekday("datum").alias("weekday")
    nearest = Window.partitionBy("past").orderBy(F.abs(F.datediff("datum", F.lit(as_of))))
    days = calendar.select("datum", weekday, past.alias("past")).withColumn("place", F.row_number().over(nearest))
    daily = intake.where(F.col("intake_date") < F.lit(as_of)).groupBy(F.col("intake_date").alias("datum")).agg(F.sum("count_orders").alias("orders"))
    days = days.where(place <= F.when(F.col("past"), SPAN + HISTORY).otherwise(SPAN)).join(daily, "datum", "left")
    days = days.withColumn("orders", F.coalesce("orders", F.lit(0)).cast("long"))
    usual = days.where("past").groupBy("weekday").agg(
        F.median(F.when(place <= HISTORY, F.col("orders"))).alias("ahead"),
        F.median(F.when(place > SPAN, F.col("orders"))).alias("behind"))
    forecast = F.when(F.col("past"), F.col("behind")).otherwise(F.col("ahead"))
    return days.where(place <= SPAN).join(usual, "weekday", "left").select(
        "datum", F.col("past").alias("is_backtest"), F.coalesce(forecast, F.lit(0.0)).cast("double").alias("forecast"),
        F.when(F.col("past"), F.col("orders")).alias("eingang"))
