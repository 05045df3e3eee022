"""BI reports: status lights, long-format KPIs, rollups and provider analyses."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kontor.rules import DEFAULT_RULES, Rules

STATUS_COLORS = {"Kritisch": "#dc3545", "Warnung": "#ffc107", "OK": "#28a745"}


def kpi_status(df: DataFrame, measure: str, warn: int, critical: int) -> DataFrame:
    """Traffic light of one measure: Kritisch above ``critical``, Warnung above ``warn``, else OK."""
    v = F.col(measure).cast("bigint")
    status = F.when(v > critical, F.lit("Kritisch")).when(v > warn, F.lit("Warnung")).otherwise(F.lit("OK"))
    color = (F.when(status == "Kritisch", F.lit(STATUS_COLORS["Kritisch"]))
             .when(status == "Warnung", F.lit(STATUS_COLORS["Warnung"])).otherwise(F.lit(STATUS_COLORS["OK"])))
    return df.select(F.lit(measure).alias("measure"), v.alias("value"), status.alias("status"),
                     color.alias("color"), F.format_number(v, 0).alias("value_text"))


def kpi_long(df: DataFrame, date_col: str, measures: list[str], as_of: dt.date, days: int = 365) -> DataFrame:
    """Long form ``(datum, kategorie, kpi_wert)`` over ``[as_of - days, as_of]``, values as decimal(10,2)."""
    recent = df.where(F.col(date_col).between(F.date_sub(F.lit(as_of), days), F.lit(as_of)))
    long = recent.select(F.col(date_col).alias("datum"), *[F.col(m).cast("decimal(10,2)").alias(m) for m in measures])
    return long.unpivot("datum", measures, "kategorie", "kpi_wert")


def daily_rollup(orders: DataFrame, as_of: dt.date, since: dt.date) -> DataFrame:
    """Per capture date and provider: live orders, mean processing days, invoiced orders."""
    rows = orders.where((F.col("deleted") == 0) & F.col("capture_date").between(F.lit(since), F.lit(as_of)))
    return rows.groupBy("capture_date", "provider_id").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.avg(F.when(F.col("payout_date").isNotNull(), F.datediff("payout_date", "capture_date")))
         .cast("double").alias("processing_days_mean"),
        F.count_if(F.col("invoice_insurer_id").isNotNull()).alias("invoiced_orders"),
    )


def provider_analysis(orders: DataFrame, providers: DataFrame) -> DataFrame:
    """Orders and distinct providers of sentinel against standard providers.

    Orders are first reduced per provider (one shuffle, combined map-side), so
    the join and the final grouping see one row per provider.
    """
    per_provider = orders.groupBy("provider_id").agg(F.count(F.lit(1)).alias("n"))
    typed = per_provider.join(providers.select("provider_id", "is_sentinel"), "provider_id")
    kind = F.when(F.col("is_sentinel") == 1, F.lit("Sentinel")).otherwise(F.lit("Standard"))
    return typed.groupBy(kind.alias("provider_typ")).agg(
        F.sum("n").cast("bigint").alias("count_orders"), F.count(F.lit(1)).alias("provider_count"))


def auto_processing_candidates(orders: DataFrame, providers: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Each order of a known provider labelled by the first rule that excludes automatic processing."""
    joined = orders.select("order_id", "provider_id", "import_type").join(
        providers.select("provider_id", "service_type_id", "has_source_system"), "provider_id")
    status = (F.when(F.col("service_type_id").isin(*rules.automatic_service_types), F.lit("ServiceType ausgeschlossen"))
              .when(F.col("has_source_system") == 1, F.lit("SourceSystem vorhanden"))
              .when(F.col("import_type").isin(*rules.electronic_import_types), F.lit("Bereits elektronisch"))
              .otherwise(F.lit("Auto-Processing möglich")))
    return joined.select("order_id", "provider_id", status.alias("auto_processing_status"))


def provider_workload(providers: DataFrame, order_doc: DataFrame) -> DataFrame:
    """Per provider, also without orders: live orders and how many lack a capture or payout date."""
    per = (order_doc.where(F.col("deleted") == 0).groupBy("provider_id").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.count_if(F.col("capture_date").isNull()).alias("without_capture_date"),
        F.count_if(F.col("payout_date").isNull()).alias("without_payout_date")))
    def z(c):
        return F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)

    return providers.select("provider_id", "company_name").join(per, "provider_id", "left").select(
        "provider_id", "company_name", z("order_count"), z("without_capture_date"), z("without_payout_date"))


def expiry_outlook(expiry: DataFrame, as_of: dt.date, days: int = 30) -> DataFrame:
    """Orders per expiry status, largest first, with those expiring within ``days``."""
    window = F.col("expired_at").between(F.lit(as_of), F.date_add(F.lit(as_of), days))
    return (expiry.groupBy("expiry_status")
            .agg(F.count(F.lit(1)).alias("order_count"), F.count_if(window).alias("expiring_in_window"))
            .orderBy(F.col("order_count").desc(), F.col("expiry_status").asc()))
