"""Packaged jobs over a warehouse location, one per KPI, dimension, fact and report.

Every job takes ``(spark, location)``; ``location`` is a folder holding one
``<table>.parquet`` dataset per source table, or None to read catalog tables.
``as_of`` and ``now`` default to the session settings ``kontor.as_of`` and
``kontor.now`` (see :mod:`kontor.session`).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kontor.functions.calendar import with_working_day_offset, with_working_days_between
from kontor.operators import facts, families, forecast, kpis, links, logs, quality, reports
from kontor.plans.warehouse import Warehouse
from kontor.session import default_store_path, new_run_dir
from kontor.sources.expiry_store import read_expiry, read_expiry_for, refresh_expiry
from kontor.sources.layout import write_events_by_year
from kontor.sources.tables import BILLING_SCHEMAS, load_sources, read_table, source_row_counts
from kontor.streaming import alerts as alert_streams


def load_sources_report(spark: SparkSession, location: str | None) -> DataFrame:
    """Row count of each typed source table; fails naming a missing table or column."""
    return source_row_counts(load_sources(spark, location))


def working_days_between(spark: SparkSession, location: str | None, as_of=None) -> DataFrame:
    """Working days in (intake date, print date] of every intake batch, on the raw dates."""
    wh = Warehouse.open(spark, location, as_of)
    batches = wh.sources.order_intake.select("order_intakeid", "intake_date", "invoice_print_date")
    out = with_working_days_between(spark, batches, "intake_date", "invoice_print_date", "working_days", wh.as_of,
                                    wh.calendar, wh.rules)
    return out.select("order_intakeid", "working_days")


def working_day_offset(spark: SparkSession, location: str | None, as_of=None) -> DataFrame:
    """Working-day offset of every intake batch's raw print date from the reference date."""
    wh = Warehouse.open(spark, location, as_of)
    batches = wh.sources.order_intake.select("order_intakeid", "invoice_print_date")
    return with_working_day_offset(batches, "invoice_print_date", wh.calendar, wh.as_of).select(
        "order_intakeid", "working_days_relative")


def intake_forecast(spark: SparkSession, location: str | None, as_of=None) -> DataFrame:
    """Forecast of the next ten working days' intake, with a backtest on the last ten; older intake isn't read."""
    wh = Warehouse.open(spark, location, as_of)
    recent = wh.sources.order_intake.where(F.col("intake_date").between(F.lit(forecast.intake_start(wh.as_of)), F.lit(wh.as_of)))
    return forecast.intake_forecast(facts.fact_order_intake(recent, wh.as_of, wh.rules), wh.calendar, wh.as_of)


def dim_provider(spark: SparkSession, location: str | None, as_of=None, now=None) -> DataFrame:
    return Warehouse.open(spark, location, as_of, now).providers


def dim_invoice_insurer(spark: SparkSession, location: str | None, as_of=None) -> DataFrame:
    return Warehouse.open(spark, location, as_of).invoices


def fact_order(spark: SparkSession, location: str | None, as_of=None) -> DataFrame:
    return Warehouse.open(spark, location, as_of).orders


def fact_order_intake(spark: SparkSession, location: str | None, as_of=None) -> DataFrame:
    return Warehouse.open(spark, location, as_of).intake


def fact_expiry(spark: SparkSession, location: str | None, as_of=None) -> DataFrame:
    return Warehouse.open(spark, location, as_of).live_expiry


def order_sorting_daily(spark: SparkSession, location: str | None, as_of=None) -> DataFrame:
    return Warehouse.open(spark, location, as_of).sorting_daily


def order_sorting_basis(spark: SparkSession, location: str | None, as_of=None, now=None) -> DataFrame:
    wh = Warehouse.open(spark, location, as_of, now)
    return kpis.order_sorting_basis(wh.intake, wh.providers, wh.orders, wh.as_of, wh.rules)


def intake_kpis(spark: SparkSession, location: str | None, as_of=None) -> DataFrame:
    return Warehouse.open(spark, location, as_of).intake_kpis


def capture_status(spark: SparkSession, location: str | None, as_of=None) -> DataFrame:
    return Warehouse.open(spark, location, as_of).capture_status


def scanning_backlog(spark: SparkSession, location: str | None, as_of=None) -> DataFrame:
    wh = Warehouse.open(spark, location, as_of)
    return kpis.scanning_backlog(wh.upcoming_capture_status, wh.as_of)


def capture_backlog(spark: SparkSession, location: str | None, as_of=None) -> DataFrame:
    wh = Warehouse.open(spark, location, as_of)
    return kpis.capture_backlog(wh.upcoming_capture_status, wh.as_of)


def expiry_kpis(spark: SparkSession, location: str | None, as_of=None) -> DataFrame:
    return Warehouse.open(spark, location, as_of).expiry_kpis


def expiry_detail(spark: SparkSession, location: str | None, as_of=None) -> DataFrame:
    wh = Warehouse.open(spark, location, as_of)
    return kpis.expiry_detail(wh.expiry, wh.providers, wh.rules)


def expiring_without_invoice_this_month(spark: SparkSession, location: str | None, as_of=None) -> DataFrame:
    """Orders whose retention ends later this month and that still lack an insurer invoice."""
    wh = Warehouse.open(spark, location, as_of)
    return kpis.expiring_without_invoice(wh.expiry, wh.providers, wh.as_of)


def controlling_kpis(spark: SparkSession, location: str | None, as_of=None) -> DataFrame:
    return Warehouse.open(spark, location, as_of).controlling


def kpi_dashboard(spark: SparkSession, location: str | None, as_of=None, now=None,
                  expiry_store: str | None = None) -> DataFrame:
    """The one-row dashboard.

    Expiry rows come from ``expiry_store`` (default: the location's standing
    store) when its newest version was computed for ``as_of``; otherwise the
    expiry fact is computed live.
    """
    wh = Warehouse.open(spark, location, as_of, now)
    stored = read_expiry_for(spark, expiry_store or default_store_path(spark, location), wh.as_of)
    if stored is not None:
        wh = wh.at(wh.as_of, expiry=stored)
    return wh.dashboard


def last_working_day_value(spark: SparkSession, location: str | None, as_of=None) -> DataFrame:
    """Intake and manual-sorting volume on working day -1 (the documented last-working-day value)."""
    wh = Warehouse.open(spark, location, as_of)
    day = wh.calendar.where(F.col("working_days_relative_to_today") == -1).select("datum")
    recent = wh.recent_intake.join(F.broadcast(day), F.col("intake_date") == F.col("datum"), "left_semi")
    intake = recent.groupBy(F.col("intake_date").alias("datum")).agg(F.sum("count_orders").alias("eingang"))
    sorting = wh.recent_sorting_daily.select(F.col("intake_date").alias("datum"), "sorting")
    return (F.broadcast(day).join(intake, "datum", "left").join(sorting, "datum", "left")
            .select("datum", F.coalesce("eingang", F.lit(0)).cast("bigint").alias("eingang"),
                    F.coalesce("sorting", F.lit(0)).cast("bigint").alias("sorting")))


def kpi_status(spark: SparkSession, location: str | None, as_of=None, now=None, measure: str = "s3_gesamt",
               warn: int = 500, critical: int = 1000) -> DataFrame:
    """Traffic light of a dashboard measure (default: total scan backlog against 500 and 1000)."""
    return reports.kpi_status(Warehouse.open(spark, location, as_of, now).dashboard, measure, warn, critical)


def kpi_long(spark: SparkSession, location: str | None, as_of=None, days: int = 365) -> DataFrame:
    """Daily intake and manual-sorting volume in long form over the last year."""
    wh = Warehouse.open(spark, location, as_of)
    return reports.kpi_long(wh.sorting_daily, "intake_date", ["eingang", "sorting"], wh.as_of, days)


def daily_order_rollup(spark: SparkSession, location: str | None, as_of=None, days: int = 90) -> DataFrame:
    """Per capture date and provider over the trailing ``days``: orders, mean processing days, invoiced."""
    wh = Warehouse.open(spark, location, as_of)
    return reports.daily_rollup(wh.orders, wh.as_of, wh.as_of - dt.timedelta(days=days))


def provider_analysis(spark: SparkSession, location: str | None, as_of=None, now=None) -> DataFrame:
    wh = Warehouse.open(spark, location, as_of, now)
    return reports.provider_analysis(wh.orders, wh.providers)


def auto_processing_candidates(spark: SparkSession, location: str | None, as_of=None, now=None) -> DataFrame:
    wh = Warehouse.open(spark, location, as_of, now)
    return reports.auto_processing_candidates(wh.orders, wh.providers, wh.rules)


def provider_workload(spark: SparkSession, location: str | None) -> DataFrame:
    wh = Warehouse.open(spark, location)
    return reports.provider_workload(wh.sources.provider, wh.sources.order_doc)


def expiry_outlook(spark: SparkSession, location: str | None, as_of=None, days: int = 30) -> DataFrame:
    wh = Warehouse.open(spark, location, as_of)
    return reports.expiry_outlook(wh.expiry, wh.as_of, days)


def check_ranges(spark: SparkSession, location: str | None, as_of=None, now=None) -> DataFrame:
    """Dashboard measures against their plausible inclusive ranges."""
    return quality.check_ranges(Warehouse.open(spark, location, as_of, now).dashboard)


def _metrics_log(spark: SparkSession, location: str | None) -> DataFrame:
    return read_table(spark, location, "metrics_log")


def redact_logs(spark: SparkSession, location: str | None, mask_ips: bool = False, escape: bool = True) -> DataFrame:
    """Every host log line with credentials removed and markup escaped."""
    return logs.redact_logs(_metrics_log(spark, location), "line", mask_ips, escape)


def redact_logs_masked_ips(spark: SparkSession, location: str | None) -> DataFrame:
    """As :func:`redact_logs`, also masking the last two octets of IPv4 addresses."""
    return redact_logs(spark, location, mask_ips=True, escape=True)


def parse_metrics_log(spark: SparkSession, location: str | None) -> DataFrame:
    return logs.parse_metrics_log(_metrics_log(spark, location))


def metrics_quarantine(spark: SparkSession, location: str | None) -> DataFrame:
    """Host log lines that are not metric records, redacted."""
    return logs.quarantine_lines(_metrics_log(spark, location)).select("host", "line_no", "line")


def threshold_alerts(spark: SparkSession, location: str | None) -> DataFrame:
    return logs.threshold_alerts(logs.parse_metrics_log(_metrics_log(spark, location)))


def alert_cooldown(spark: SparkSession, location: str | None, cooldown: int = 3600) -> DataFrame:
    """ALERT-level threshold alerts per (host, alert key) after the cooldown."""
    alerts = threshold_alerts(spark, location).where(F.col("level") == "ALERT")
    return logs.apply_cooldown(alerts, ["host", "alert_key"], cooldown).select("host", "alert_key", "ts", "line_no", "value")


def top_consumers(spark: SparkSession, location: str | None, k: int = 10) -> DataFrame:
    """The ``k`` heaviest processes of each host and monitor run, by CPU and by memory."""
    return logs.heaviest_processes(read_table(spark, location, "process_samples"), k)


def alert_report(spark: SparkSession, location: str | None, cooldown: int = 3600, k: int = 10) -> DataFrame:
    """Every alert sent, with the heaviest processes of the same monitor run."""
    return logs.alert_report(alert_cooldown(spark, location, cooldown), top_consumers(spark, location, k))


def host_outages(spark: SparkSession, location: str | None) -> DataFrame:
    """When the database, the container service or a disk array of each host was at fault, and for how long."""
    return logs.host_outages(parse_metrics_log(spark, location))


def derived_host_measures(spark: SparkSession, location: str | None) -> DataFrame:
    """CPU and memory shares worked out from the host log's raw values, with lines flagged that state others."""
    return logs.derived_host_measures(parse_metrics_log(spark, location))


def daily_health_check(spark: SparkSession, location: str | None) -> DataFrame:
    """One row of green, yellow and red flags for each host and day."""
    return logs.daily_health(parse_metrics_log(spark, location))


def order_correction_families(spark: SparkSession, location: str | None) -> DataFrame:
    """Every order with the original and the latest version of its correction family."""
    return families.correction_families(read_table(spark, location, "order_doc"))


def gross_backlog_estimate(spark: SparkSession, location: str | None, as_of=None) -> DataFrame:
    """Estimated gross value of the orders that wait for capture."""
    wh = Warehouse.open(spark, location, as_of)
    invoices = facts.fact_invoice_provider(read_table(spark, location, "invoice_provider"), wh.sources.order_doc)
    return kpis.gross_backlog_estimate(kpis.capture_backlog(wh.upcoming_capture_status, wh.as_of), invoices)


def warehouse_quality_report(spark: SparkSession, location: str | None, as_of=None) -> DataFrame:
    """Dangling references and implausible dates of all warehouse tables, per column."""
    wh = Warehouse.open(spark, location, as_of)
    billing = {name: read_table(spark, location, name) for name in BILLING_SCHEMAS}
    return quality.warehouse_quality(dict(wh.sources.items()) | billing, wh.as_of)


def _doc_files(spark: SparkSession, location: str | None) -> DataFrame:
    return read_table(spark, location, "doc_files")


def extract_links(spark: SparkSession, location: str | None) -> DataFrame:
    return links.extract_links(_doc_files(spark, location))


def anchor_index(spark: SparkSession, location: str | None) -> DataFrame:
    return links.anchor_index(_doc_files(spark, location))


def audit_links(spark: SparkSession, location: str | None) -> DataFrame:
    files = _doc_files(spark, location)
    return links.audit_links(links.extract_links(files), links.anchor_index(files), files)


def link_summary(spark: SparkSession, location: str | None) -> DataFrame:
    files = _doc_files(spark, location)
    found = links.extract_links(files)
    return links.link_summary(links.audit_links(found, links.anchor_index(files), files), found)


def corpus_link_audit(spark: SparkSession, location: str | None, out_dir: str | None = None) -> DataFrame:
    """Whole link audit: writes findings, summaries and a status row; returns the findings read back.

    The status row holds the number of broken links and ``ok`` (false when any
    link is broken), so a scheduler can fail the run on it.
    """
    out_dir = out_dir or new_run_dir(spark, "link-audit")
    files = _doc_files(spark, location)
    found = links.extract_links(files)
    audit = links.audit_links(found, links.anchor_index(files), files)
    audit.write.mode("overwrite").parquet(f"{out_dir}/audit")
    audit = spark.read.parquet(f"{out_dir}/audit")
    findings = audit.where(F.col("status").isin("broken", "warning")).select("path", "line", "pos", "target", "status")
    findings.write.mode("overwrite").parquet(f"{out_dir}/findings")
    links.link_summary(audit, found).write.mode("overwrite").parquet(f"{out_dir}/summary")
    (audit.agg(F.count_if(F.col("status") == "broken").alias("broken"))
     .withColumn("ok", F.col("broken") == 0).write.mode("overwrite").parquet(f"{out_dir}/status"))
    return spark.read.parquet(f"{out_dir}/findings")


def refresh_expiry_store(spark: SparkSession, location: str | None, as_of=None,
                         store_path: str | None = None) -> DataFrame:
    """Recompute the expiry fact, publish it as the store's new version, return the store read back."""
    wh = Warehouse.open(spark, location, as_of)
    store_path = store_path or f"{new_run_dir(spark, 'expiry')}/store"
    refresh_expiry(spark, wh.sources, store_path, wh.as_of, wh.rules)
    return read_expiry(spark, store_path)[0]


def write_appointments_by_year(spark: SparkSession, location: str | None, path: str | None = None) -> DataFrame:
    """Lay out the appointments by year and return the written dataset read back."""
    path = path or f"{new_run_dir(spark, 'appointments')}/by_year"
    write_events_by_year(Warehouse.open(spark, location).sources.appointment, path)
    return spark.read.parquet(path).select("event_id", "order_line_id", "datum", F.col("year").cast("int"))


def alert_cooldown_stream(spark: SparkSession, location: str, cooldown: int = 3600, run_dir: str | None = None,
                          files_per_trigger: int | None = None) -> DataFrame:
    """Run the cooldown stream over the host log to the end and return every emitted alert."""
    run = run_dir or new_run_dir(spark, "alert-stream")
    lines = alert_streams.stream_log(spark, location, files_per_trigger=files_per_trigger)
    alert_streams.start_alert_stream(lines, f"{run}/alerts", f"{run}/checkpoints/alerts", cooldown).awaitTermination()
    return alert_streams.read_batches(spark, f"{run}/alerts")


def metrics_alert_stream(spark: SparkSession, location: str, cooldown: int = 3600, run_dir: str | None = None,
                         files_per_trigger: int | None = None) -> DataFrame:
    """Streaming monitor: alerts (returned) plus a redacted quarantine of non-metric lines."""
    run = run_dir or new_run_dir(spark, "monitor")
    lines = alert_streams.stream_log(spark, location, files_per_trigger=files_per_trigger)
    q1 = alert_streams.start_alert_stream(lines, f"{run}/alerts", f"{run}/checkpoints/alerts", cooldown)
    q2 = alert_streams.start_quarantine_stream(lines, f"{run}/quarantine", f"{run}/checkpoints/quarantine")
    q1.awaitTermination()
    q2.awaitTermination()
    return alert_streams.read_batches(spark, f"{run}/alerts")
