"""Plan shape of the batch jobs: built-in expressions only, no nested-loop or cartesian joins."""

from __future__ import annotations

import datetime as dt

import pytest

from kontor.plans import jobs, views
from kontor.plans.warehouse import Warehouse
from kontor.session import new_run_dir
from kontor.sources.history import HistoryStore

BATCH_JOBS = ["kpi_dashboard", "fact_expiry", "capture_status", "controlling_kpis", "expiry_detail",
              "order_sorting_basis", "parse_metrics_log", "audit_links", "working_days_between"]


def _plan(spark, df) -> str:
    df.createOrReplaceTempView("plan_under_test")
    return "\n".join(r[0] for r in spark.sql("EXPLAIN EXTENDED SELECT * FROM plan_under_test").collect())


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_no_python_and_no_nested_loops(spark, sf0001, name):
    plan = _plan(spark, getattr(jobs, name)(spark, sf0001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "CartesianProduct",
                "BroadcastNestedLoopJoin"):
        assert bad not in plan, f"{name} plans {bad}"


def test_expiry_scan_is_pruned_and_filtered(spark, sf0001):
    plan = _plan(spark, jobs.fact_expiry(spark, sf0001))
    line = next(ln for ln in plan.splitlines() if "appointment.parquet" in ln)
    pushed = line[line.index("PushedFilters:"):]
    assert "GreaterThanOrEqual(datum" in pushed and "LessThanOrEqual(datum" in pushed
    assert "ReadSchema: struct<event_id:bigint,order_line_id:bigint,datum:timestamp_ntz>" in line


def test_views_of_missing_billing_tables_are_left_out(spark, sf0001, tmp_path):
    wh = Warehouse.open(spark, sf0001)
    assert [n for n, _ in views.billing_frames(spark, sf0001, wh)] == [
        "vw_dim_customer", "vw_dim_service_type", "vw_fact_invoice_provider"]
    assert views.billing_frames(spark, str(tmp_path), wh) == []


def test_sql_function_counts_working_days(spark, sf0001):
    views.register_working_days_function(Warehouse.open(spark, sf0001, dt.date(2026, 3, 18)))
    ranges = [("2026-03-13", "2026-03-18", 3), ("2026-04-02", "2026-04-07", 1), ("2026-03-18", "2026-03-13", 0),
              ("2026-03-18", "2026-03-18", 0), (None, "2026-03-18", 0), ("2026-03-18", None, 0), ("1900-01-01", "1999-01-01", 0)]
    spark.createDataFrame(ranges, "a string, b string, n int").createOrReplaceTempView("ranges")
    rows = spark.sql("SELECT n, fn_working_days_between(CAST(a AS DATE), CAST(b AS DATE)) AS got FROM ranges").collect()
    assert [r.got for r in rows] == [r.n for r in rows]


def test_history_is_a_view_where_its_path_is_given(spark, sf0001):
    path = new_run_dir(spark, "history") + "/h"
    wh = Warehouse.open(spark, sf0001, dt.date(2026, 3, 18))
    HistoryStore(spark, path).snapshot(wh.dashboard, wh.as_of, wh.now)
    names = {r.view_name: r.row_count for r in views.register_sql_views(spark, sf0001, wh.as_of, history_path=path).collect()}
    assert names["kpi_historie"] == 1 and names["vw_kpi_dashboard"] == 1
