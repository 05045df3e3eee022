"""Working-day calendar: Easter dates, holiday rows, counts, offsets and the (a, b] counting law."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from kontor.functions.calendar import (holidays, with_working_day_offset, with_working_days_between,
                                       working_day_calendar)

AS_OF = dt.date(2025, 4, 16)


def test_easter_sundays(spark):
    years = spark.range(2020, 2027).select(F.col("id").alias("jahr"))
    got = {r.jahr: r.datum for r in holidays(years).where(F.col("holiday") == "Karfreitag").collect()}
    easter = {y: d + dt.timedelta(days=2) for y, d in got.items()}
    assert [easter[y].strftime("%m-%d") for y in range(2020, 2027)] == [
        "04-12", "04-04", "04-17", "04-09", "03-31", "04-20", "04-05"]


def test_two_holidays_can_share_a_date(spark):
    rows = holidays(spark.range(2008, 2009).select(F.col("id").alias("jahr"))).collect()
    assert len(rows) == 10 and len({r.datum for r in rows}) == 9


def test_calendar_extent_and_fields(spark):
    cal = working_day_calendar(spark, AS_OF)
    rows = cal.orderBy("datum").collect()
    assert len(rows) == 2529
    assert rows[0].datum == dt.date(2020, 1, 2) and rows[-1].datum <= dt.date(2029, 12, 29)
    by_date = {r.datum: r for r in rows}
    assert dt.date(2025, 4, 21) not in by_date
    assert [by_date[dt.date(2025, 1, d)].wochentag_nr for d in range(6, 11)] == [2, 3, 4, 5, 6]
    assert by_date[dt.date(2025, 1, 6)].wochentag == "Montag" and by_date[dt.date(2025, 1, 10)].wochentag == "Freitag"
    assert by_date[AS_OF].working_days_relative_to_today == 0
    assert by_date[dt.date(2025, 4, 15)].working_days_relative_to_today == -1
    assert by_date[dt.date(2025, 4, 17)].working_days_relative_to_today == 1
    assert by_date[dt.date(2025, 4, 22)].working_days_relative_to_today == 2
    assert by_date[AS_OF].working_days_to_month_end == 8
    counts = {}
    for r in rows:
        counts[r.jahr] = counts.get(r.jahr, 0) + 1
    assert (counts[2024], counts[2025], counts[2026]) == (252, 251, 254)


def _between(spark, pairs, as_of=AS_OF):
    df = spark.createDataFrame([(i, a, b) for i, (a, b) in enumerate(pairs)], "i int, a date, b date")
    out = with_working_days_between(spark, df, "a", "b", "n", as_of)
    return [r.n for r in out.orderBy("i").collect()]


def test_working_days_between_examples(spark):
    d = dt.date
    assert _between(spark, [(d(2025, 1, 6), d(2025, 1, 10)), (d(2025, 1, 10), d(2025, 1, 13)),
                            (d(2025, 1, 1), d(2025, 1, 31)), (d(2025, 1, 31), d(2025, 1, 1)),
                            (None, d(2025, 1, 31)), (d(1990, 1, 1), d(2020, 1, 3)),
                            (d(2029, 12, 1), d(2040, 1, 1))]) == [4, 1, 22, 0, 0, 2, 18]


dates = st.dates(min_value=dt.date(2018, 6, 1), max_value=dt.date(2031, 6, 1))


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(dates, dates, dates), min_size=1, max_size=8))
def test_working_days_between_is_additive(spark, triples):
    pairs = []
    for t in triples:
        a, b, c = sorted(t)
        pairs += [(a, b), (b, c), (a, c)]
    n = _between(spark, pairs)
    for k in range(0, len(n), 3):
        assert n[k] + n[k + 1] == n[k + 2]


def test_offsets_of_days_off(spark):
    cal = working_day_calendar(spark, AS_OF)
    d = dt.date
    df = spark.createDataFrame([(1, d(2025, 4, 18)), (2, d(2025, 4, 12)), (3, AS_OF), (4, None), (5, d(2025, 4, 23))],
                               "i int, p date")
    got = {r.i: r.working_days_relative for r in with_working_day_offset(df, "p", cal, AS_OF).collect()}
    assert got == {1: 999, 2: -999, 3: 0, 4: 999, 5: 3}
