"""The sweep over many days equals the dashboard of each single day."""

from __future__ import annotations

import datetime as dt

import pytest

from kontor.plans import nightly
from kontor.plans.backfill import dashboards
from kontor.plans.warehouse import Warehouse
from kontor.sources.history import snapshot_row

NOW = dt.datetime(2026, 3, 18, 6, 0)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_sweep_equals_single_dashboards(spark, request, which):
    wh = Warehouse.open(spark, request.getfixturevalue(which), dt.date(2026, 3, 31), NOW)
    swept = {r.snapshot_date: tuple(r) for r in snapshot_row(dashboards(wh, dt.date(2025, 3, 3)), NOW).collect()}
    for day in (dt.date(2025, 3, 3), dt.date(2025, 12, 29), dt.date(2026, 1, 30), dt.date(2026, 3, 31)):
        assert swept[day] == tuple(snapshot_row(wh.at(day).dashboard, NOW).first())
    assert dt.date(2025, 4, 18) not in swept and dt.date(2025, 3, 8) not in swept and len(swept) == 272


def test_backfill_leaves_other_days_alone(spark, sf0001, tmp_path):
    path = f"{tmp_path}/history"
    nightly.dashboard_history_backfill(spark, sf0001, "2026-03-12", "2026-03-16", NOW, path)
    later = nightly.dashboard_history_backfill(spark, sf0001, "2026-03-16", "2026-03-18", NOW + dt.timedelta(hours=1), path)
    got = {r.snapshot_date.day: (r.erstellt_am.hour, r.aktualisiert_am.hour) for r in later.collect()}
    assert got == {12: (6, 6), 13: (6, 6), 16: (6, 7), 17: (7, 7), 18: (7, 7)}
