"""Holiday-aware working-day calendar.

The calendar is generated from the reference date alone: 3,651 days from
1 January five years before ``as_of``, minus weekends and public holidays. It
holds about 2,530 rows whatever the size of the warehouse, so it is generated
on a single partition (its windows and de-duplication then need no shuffle)
and joins against it broadcast it explicitly.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kontor.rules import DEFAULT_RULES, FIXED_HOLIDAYS, MOVABLE_HOLIDAYS, WEEKDAY_NAMES, Rules


def _div(a: Column, b: int) -> Column:
    return F.floor(a / b).cast("int")


def with_easter_sunday(years: DataFrame, year_col: str = "jahr", out_col: str = "easter") -> DataFrame:
    """Adds Easter Sunday of ``year_col`` (Gregorian computus in integer arithmetic).

    The intermediates are materialised as columns stage by stage, so every
    term is computed once instead of being re-inlined into the final date.
    """
    y = F.col(year_col).cast("int")
    stages = [
        {"__a": y % 19, "__b": _div(y, 100), "__c": y % 100},
        {"__d": _div(F.col("__b"), 4), "__e": F.col("__b") % 4, "__f": _div(F.col("__b") + 8, 25),
         "__i": _div(F.col("__c"), 4), "__k": F.col("__c") % 4},
        {"__g": _div(F.col("__b") - F.col("__f") + 1, 3)},
        {"__h": (19 * F.col("__a") + F.col("__b") - F.col("__d") - F.col("__g") + 15) % 30},
        {"__l": (32 + 2 * F.col("__e") + 2 * F.col("__i") - F.col("__h") - F.col("__k")) % 7},
        {"__m": _div(F.col("__a") + 11 * F.col("__h") + 22 * F.col("__l"), 451)},
        {"__n": F.col("__h") + F.col("__l") - 7 * F.col("__m") + 114},
    ]
    out = years
    for stage in stages:
        out = out.withColumns(stage)
    out = out.withColumn(out_col, F.make_date(y, _div(F.col("__n"), 31), (F.col("__n") % 31) + 1))
    return out.drop(*[c for stage in stages for c in stage])


def easter_sunday(year: Column) -> Column:
    """Easter Sunday of a year column as one expression (for a handful of rows, e.g. checks)."""
    y = year.cast("int")
    a, b, c = y % 19, _div(y, 100), y % 100
    d, e, f = _div(b, 4), b % 4, _div(b + 8, 25)
    g = _div(b - f + 1, 3)
    h = (19 * a + b - d - g + 15) % 30
    i, k = _div(c, 4), c % 4
    l_ = (32 + 2 * e + 2 * i - h - k) % 7
    m = _div(a + 11 * h + 22 * l_, 451)
    n = h + l_ - 7 * m + 114
    return F.make_date(y, _div(n, 31), (n % 31) + 1)


def holidays(years: DataFrame, year_col: str = "jahr") -> DataFrame:
    """``(jahr, datum, holiday)``, ten rows per year; two holidays may share a date."""
    staged = with_easter_sunday(years.select(F.col(year_col).cast("int").alias("jahr")), "jahr", "__easter")
    easter = F.col("__easter")
    entries = [F.struct(F.make_date(F.col("jahr"), F.lit(mo), F.lit(da)).alias("datum"), F.lit(name).alias("holiday"))
               for mo, da, name in FIXED_HOLIDAYS]
    entries += [F.struct(F.date_add(easter, off).alias("datum"), F.lit(name).alias("holiday"))
                for off, name in MOVABLE_HOLIDAYS]
    return staged.select("jahr", F.explode(F.array(*entries)).alias("h")).select("jahr", "h.datum", "h.holiday")


def calendar_start(as_of: dt.date, rules: Rules = DEFAULT_RULES) -> dt.date:
    return dt.date(as_of.year - rules.calendar_years_back, 1, 1)


def calendar_days(spark: SparkSession, as_of: dt.date, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Every day of the calendar range, one row each: ``datum``."""
    start = calendar_start(as_of, rules)
    return spark.range(0, rules.calendar_days, 1, 1).select(
        F.date_add(F.lit(start), F.col("id").cast("int")).alias("datum"))


def holiday_calendar(spark: SparkSession, as_of: dt.date, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Holidays of every year the calendar range touches."""
    start = calendar_start(as_of, rules)
    last = start + dt.timedelta(days=rules.calendar_days - 1)
    years = spark.range(start.year, last.year + 1, 1, 1).select(F.col("id").alias("jahr"))
    return holidays(years)


# Built calendar plans per (session, reference date, rules). A calendar reads no
# files, so its plan can be shared by every job of a session; this saves the
# repeated analysis of its staged expressions.
_CALENDARS: dict[tuple, DataFrame] = {}


def working_day_calendar(spark: SparkSession, as_of: dt.date, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The working-day calendar for ``as_of`` (see :func:`build_working_day_calendar`), built once per session."""
    key = (id(spark), as_of, rules)
    cal = _CALENDARS.get(key)
    if cal is None or cal.sparkSession is not spark:
        cal = _CALENDARS[key] = build_working_day_calendar(spark, as_of, rules)
    return cal


def build_working_day_calendar(spark: SparkSession, as_of: dt.date, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """One row per Monday-to-Friday non-holiday of the calendar range, with offsets relative to ``as_of``.

    ``working_days_relative_to_today`` is -1 for the last working day before
    ``as_of``, 0 for ``as_of`` itself and +1 for the first one after it.
    ``working_days_to_month_end`` counts the working days after the row up to
    the end of its month.
    """
    ref = F.lit(as_of)
    days = calendar_days(spark, as_of, rules)
    off = holiday_calendar(spark, as_of, rules).select("datum").distinct()
    wd = (days.where(F.weekday("datum") < 5)
          .join(F.broadcast(off), "datum", "left_anti"))
    side = F.signum(F.datediff(F.col("datum"), ref))
    month = Window.partitionBy(F.year("datum"), F.month("datum")).orderBy("datum")
    isodow = F.weekday("datum") + 1
    names = F.array(*[F.lit(n) for n in WEEKDAY_NAMES])
    return (wd.select(
        "datum",
        F.date_format("datum", "yyyyMMdd").cast("int").alias("date_key"),
        F.year("datum").alias("jahr"),
        F.month("datum").alias("monat"),
        F.dayofmonth("datum").alias("tag"),
        F.quarter("datum").alias("quartal"),
        F.weekofyear("datum").alias("kalenderwoche"),
        F.element_at(names, isodow).alias("wochentag"),
        ((isodow % 7) + 1).alias("wochentag_nr"),
        F.row_number().over(Window.orderBy("datum")).cast("int").alias("working_days_nr"),
        F.when(side < 0, -F.row_number().over(Window.partitionBy(side).orderBy(F.col("datum").desc())))
         .when(side == 0, F.lit(0))
         .otherwise(F.row_number().over(Window.partitionBy(side).orderBy("datum")))
         .cast("int").alias("working_days_relative_to_today"),
        (side < 0).cast("int").alias("is_vergangen"),
        (side == 0).cast("int").alias("is_heute"),
        (side > 0).cast("int").alias("is_zukunft"),
        F.last_day("datum").alias("monatsende"),
        (F.col("datum") == F.last_day("datum")).cast("int").alias("is_monatsende"),
        F.count(F.lit(1)).over(month.rowsBetween(1, Window.unboundedFollowing)).cast("int")
         .alias("working_days_to_month_end"),
    ))


def running_counts(spark: SparkSession, calendar: DataFrame, as_of: dt.date, rules: Rules) -> DataFrame:
    """``(day, cum)``: working days on or before ``day``, for the day before the range through its end."""
    start = calendar_start(as_of, rules)
    days = spark.range(-1, rules.calendar_days, 1, 1).select(
        F.date_add(F.lit(start), F.col("id").cast("int")).alias("day"))
    flagged = days.join(F.broadcast(calendar.select(F.col("datum").alias("day"), F.lit(1).alias("wd"))), "day", "left")
    return flagged.select("day", F.sum(F.coalesce("wd", F.lit(0))).over(Window.orderBy("day")).alias("cum"))


def _clamp(col: Column, lo: dt.date, hi: dt.date) -> Column:
    # when() rather than greatest/least, which would skip NULLs
    return F.when(col < F.lit(lo), F.lit(lo)).when(col > F.lit(hi), F.lit(hi)).otherwise(col)


def with_working_days_between(spark: SparkSession, df: DataFrame, from_col: str, to_col: str, out_col: str,
                              as_of: dt.date, calendar: DataFrame | None = None,
                              rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Adds ``out_col`` = number of calendar working days in ``(from, to]``.

    A NULL or reversed range gives 0; days outside the calendar never count.
    Computed as the difference of two running counts looked up by equi-join on
    dates clamped into the calendar range, so no range join is needed.
    """
    if calendar is None:
        calendar = working_day_calendar(spark, as_of, rules)
    start = calendar_start(as_of, rules)
    lo = start - dt.timedelta(days=1)
    hi = start + dt.timedelta(days=rules.calendar_days - 1)
    cum = F.broadcast(running_counts(spark, calendar, as_of, rules))
    key_from, key_to = f"__{out_col}_from", f"__{out_col}_to"
    joined = (df.withColumn(key_from, _clamp(F.col(from_col), lo, hi))
              .withColumn(key_to, _clamp(F.col(to_col), lo, hi))
              .join(cum.select(F.col("day").alias(key_from), F.col("cum").alias("__cum_from")), key_from, "left")
              .join(cum.select(F.col("day").alias(key_to), F.col("cum").alias("__cum_to")), key_to, "left"))
    diff = F.col("__cum_to") - F.col("__cum_from")
    return (joined.withColumn(out_col, F.when(diff > 0, diff).otherwise(F.lit(0)).cast("int"))
            .drop(key_from, key_to, "__cum_from", "__cum_to"))


def with_working_day_offset(df: DataFrame, date_col: str, calendar: DataFrame, as_of: dt.date,
                            out_col: str = "working_days_relative") -> DataFrame:
    """Adds the working-day offset of ``date_col`` from ``as_of``.

    Dates that are calendar rows get their ``working_days_relative_to_today``;
    other dates get -999 before ``as_of``, 0 on it and 999 after it or when NULL.
    """
    key = f"__{out_col}_day"
    lookup = F.broadcast(calendar.select(F.col("datum").alias(key), F.col("working_days_relative_to_today").alias("__rel")))
    d = F.col(date_col)
    ref = F.lit(as_of)
    fallback = F.when(d < ref, F.lit(-999)).when(d == ref, F.lit(0)).otherwise(F.lit(999))
    return (df.join(lookup, d == F.col(key), "left")
            .withColumn(out_col, F.coalesce(F.col("__rel"), fallback).cast("int"))
            .drop(key, "__rel"))
