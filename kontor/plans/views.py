"""SQL access: every dimension, fact and KPI of a reference date as a temporary view."""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kontor.functions.calendar import calendar_start, running_counts
from kontor.operators import dimensions, facts, kpis
from kontor.plans.warehouse import Warehouse
from kontor.sources.history import HistoryStore
from kontor.sources.tables import SourceSchemaError, read_table


def view_frames(wh: Warehouse) -> list[tuple[str, DataFrame]]:
    """``(view name, frame)`` in dependency order: dimensions, facts, then KPIs."""
    return [
        ("vw_dim_working_days", wh.calendar),
        ("vw_dim_provider", wh.providers),
        ("vw_dim_invoice_insurer", wh.invoices),
        ("vw_fact_order", wh.orders),
        ("vw_fact_order_intake", wh.intake),
        ("vw_fact_expiry_calculation", wh.live_expiry),
        ("vw_fact_expiry", wh.expiry),
        ("vw_kpi_order_sorting", wh.sorting_daily),
        ("vw_kpi_order_sorting_basis", kpis.order_sorting_basis(wh.intake, wh.providers, wh.orders, wh.as_of, wh.rules)),
        ("vw_kpi_order_intake_kpis", wh.intake_kpis),
        ("vw_kpi_capture_status_complete", wh.capture_status),
        ("vw_kpi_scanning_aggregated", kpis.scanning_backlog(wh.capture_status, wh.as_of)),
        ("vw_kpi_capture_aggregated", kpis.capture_backlog(wh.capture_status, wh.as_of)),
        ("vw_kpi_expiry", wh.expiry_kpis),
        ("vw_kpi_expiry_detail", kpis.expiry_detail(wh.expiry, wh.providers, wh.rules)),
        ("vw_kpi_controlling", wh.controlling),
        ("vw_kpi_dashboard", wh.dashboard),
    ]


def billing_frames(spark: SparkSession, location: str | None, wh: Warehouse) -> list[tuple[str, DataFrame]]:
    """``(view name, frame)`` of the customers, service types and provider invoices, where their tables exist."""
    views = (("vw_dim_customer", "customer_master", dimensions.dim_customer),
             ("vw_dim_service_type", "service_type", lambda t: dimensions.dim_service_type(t, wh.rules)),
             ("vw_fact_invoice_provider", "invoice_provider", lambda t: facts.fact_invoice_provider(t, wh.sources.order_doc)))
    frames = []
    for view, table, derive in views:
        try:
            frames.append((view, derive(read_table(spark, location, table))))
        except SourceSchemaError as error:
            cause = error.__cause__
            if not isinstance(cause, AnalysisException) or cause.getCondition() not in ("PATH_NOT_FOUND", "TABLE_OR_VIEW_NOT_FOUND"):
                raise
    return frames


def register_views(frames: list[tuple[str, DataFrame]], prefix: str = "") -> list[str]:
    """Register every view (optionally prefixed, e.g. a namespace) and return the names in order."""
    names = []
    for name, frame in frames:
        frame.createOrReplaceTempView(prefix + name)
        names.append(prefix + name)
    return names


def register_working_days_function(wh: Warehouse) -> None:
    """Let SQL call ``fn_working_days_between(from_date, to_date)``: working days in ``(from_date, to_date]``.

    A NULL or reversed range gives 0; days outside the calendar never count. The running counts of the
    calendar, one number a day, are read once for each query, so a call costs two look-ups.
    """
    running_counts(wh.spark, wh.calendar, wh.as_of, wh.rules).createOrReplaceTempView("working_day_counts")
    before = calendar_start(wh.as_of, wh.rules) - dt.timedelta(days=1)
    counts = "(SELECT transform(array_sort(collect_list(struct(day, cum))), c -> c.cum) FROM working_day_counts)"

    def count_to(day: str) -> str:
        return f"get({counts}, least(greatest(datediff({day}, DATE'{before}'), 0), {wh.rules.calendar_days}))"

    wh.spark.sql("CREATE OR REPLACE TEMPORARY FUNCTION fn_working_days_between(from_date DATE, to_date DATE) RETURNS INT "
                 f"RETURN CASE WHEN from_date < to_date THEN {count_to('to_date')} - {count_to('from_date')} ELSE 0 END")


def register_sql_views(spark: SparkSession, location: str | None, as_of=None, now=None,
                       history_path: str | None = None) -> DataFrame:
    """Register the views for ``as_of`` and return ``(position, view_name, row_count)``, counted through SQL.

    With ``history_path`` the KPI history stored there is registered as ``kpi_historie``. The SQL function
    ``fn_working_days_between`` is registered as well.
    """
    wh = Warehouse.open(spark, location, as_of, now)
    history = [("kpi_historie", HistoryStore(spark, history_path).read())] if history_path else []
    register_working_days_function(wh)
    names = register_views(billing_frames(spark, location, wh) + view_frames(wh) + history)
    parts = [spark.sql(f"SELECT {i} AS position, '{n}' AS view_name, count(*) AS row_count FROM {n}")
             for i, n in enumerate(names, 1)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(F.col("position").cast("int"), "view_name", "row_count")
