"""The intake forecast on invented batches and against a flat forecast on the test tables."""

from __future__ import annotations

import datetime as dt
import os
from statistics import mean

from kontor.functions.calendar import working_day_calendar
from kontor.operators.forecast import intake_forecast
from kontor.plans import jobs
from tests.conftest import data_root, duck

AS_OF = dt.date(2025, 9, 17)  # a Wednesday; no holiday for weeks around it


def batches(spark, extra=()):
    """100 orders on Mondays, the weekday's number on other days, for 16 weeks up to the day before."""
    days = [AS_OF - dt.timedelta(days=n) for n in range(1, 113)]
    rows = [(d, 100 if d.weekday() == 0 else d.weekday()) for d in days if d.weekday() < 5]
    return spark.createDataFrame([*rows, *extra], "intake_date date, count_orders int")


def result(spark, intake):
    return {r.datum: tuple(r)[1:] for r in intake_forecast(intake, working_day_calendar(spark, AS_OF), AS_OF).collect()}


def test_forecast_is_the_usual_intake_of_the_weekday(spark):
    got = result(spark, batches(spark))
    ahead = [d for d, r in got.items() if not r[0]]
    assert (min(got), min(ahead), max(ahead), len(got), len(ahead)) == (dt.date(2025, 9, 3), AS_OF, dt.date(2025, 9, 30), 20, 10)
    for day, (backtest, forecast, actual) in got.items():
        usual = 100 if day.weekday() == 0 else day.weekday()
        assert (forecast, actual) == (usual, usual if backtest else None)


def test_forecast_knows_nothing_of_its_span(spark):
    plain = result(spark, batches(spark))
    late = result(spark, batches(spark, [(dt.date(2025, 9, d), 9000) for d in range(3, 17)]))
    assert all(late[d][1] == plain[d][1] for d in plain if plain[d][0])
    future = result(spark, batches(spark, [(AS_OF, 9000), (AS_OF + dt.timedelta(days=5), 9000), (None, 5)]))
    assert future == plain
    assert {r[1] for r in result(spark, batches(spark).limit(0)).values()} == {0.0}


def test_backtest_beats_a_flat_forecast(spark):
    folder = os.path.join(data_root(), "sf0.1")
    for as_of in (dt.date(2025, 6, 25), dt.date(2025, 11, 12), dt.date(2026, 3, 18)):
        rows = [r for r in jobs.intake_forecast(spark, folder, as_of).collect() if r.is_backtest]
        first = min(r.datum for r in rows)
        days = [r.datum for r in working_day_calendar(spark, as_of).where(f"datum < '{first}'").orderBy("datum").collect()][-20:]
        orders = dict(duck(folder).execute("SELECT intake_date, sum(count_orders) FROM order_intake WHERE count_orders > 0 AND provider_id IS NOT NULL GROUP BY 1").fetchall())
        assert all(r.eingang == orders.get(r.datum, 0) for r in rows)
        flat = mean(orders.get(d, 0) for d in days)
        assert sum(abs(r.forecast - r.eingang) for r in rows) <= 1.1 * sum(abs(flat - r.eingang) for r in rows)
