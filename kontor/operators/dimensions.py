"""Dimension operators: projections and classifications of reference tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kontor.rules import AGE_BANDS, DEFAULT_RULES, STATUS_LABELS, Rules


def _category_label(code: Column, rules: Rules, other: Column) -> Column:
    label = F.when(code.isin(*rules.automatic_service_types), F.concat(F.lit("Category"), code.cast("string")))
    return label.otherwise(other)


def dim_customer(customer: DataFrame) -> DataFrame:
    """Display fields of customers: ``full_name`` "last, first", ``leading_letter`` and ``customer_code``.

    The code pads the id to six digits and cuts longer ids to six, so codes of
    long ids can collide.
    """
    return customer.select(
        F.col("customer_id").cast("bigint"),
        "last_name",
        "first_name",
        F.concat(F.col("last_name"), F.lit(", "), F.col("first_name")).alias("full_name"),
        F.upper(F.substring("last_name", 1, 1)).alias("leading_letter"),
        F.concat(F.lit("CUST-"), F.lpad(F.col("customer_id").cast("string"), 6, "0")).alias("customer_code"),
    )


def dim_service_type(service_type: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Service-type labels; automatic types read ``Category<n>``, others ``ServiceType <n>``."""
    n = F.col("nummer")
    return service_type.select(
        F.col("service_type_id").cast("int"),
        n.cast("int").alias("nummer"),
        _category_label(n, rules, F.concat(F.lit("ServiceType "), n.cast("string"))).alias("label"),
        F.when(n.isin(*rules.automatic_service_types), F.lit("Automatic")).otherwise(F.lit("Manual"))
         .alias("verarbeitungsart"),
    )


def sentinel_providers(groups: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Distinct provider ids assigned to a sentinel group (one row each)."""
    return (groups.where(F.col("provider_group_id").isin(*rules.sentinel_groups) & F.col("provider_id").isNotNull())
            .select("provider_id").distinct())


def dim_provider(provider: DataFrame, groups: DataFrame, now: dt.datetime, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Providers classified for sorting.

    ``sorting_category`` is the first match of Automatic (service type 10-40),
    Sentinel, SourceSystem, DoNotCapture, else Manual; NULL values match no rule.
    The sentinel flag comes from a left join to the distinct sentinel ids, so
    repeated assignment rows cannot multiply providers.
    """
    st = F.col("service_type_id")
    src = F.coalesce(F.col("source_system_id"), F.lit(0))
    has_src = (src > 0).cast("int")
    sentinel = F.col("__sentinel").isNotNull().cast("int")
    category = (F.when(st.isin(*rules.automatic_service_types), F.lit("Automatic"))
                .when(sentinel == 1, F.lit("Sentinel"))
                .when(has_src == 1, F.lit("SourceSystem"))
                .when(F.col("do_not_capture_flag") == 1, F.lit("DoNotCapture"))
                .otherwise(F.lit("Manual")))
    flags = sentinel_providers(groups, rules).select("provider_id", F.lit(1).alias("__sentinel"))
    return (provider.join(flags, "provider_id", "left").select(
        "provider_id", "customer_no", "company_name", "contact_person",
        st.cast("int").alias("service_type_id"),
        _category_label(st, rules, F.concat(F.lit("Other (ID: "), st.cast("string"), F.lit(")"))).alias("service_type_label"),
        src.cast("int").alias("source_system_id"),
        has_src.alias("has_source_system"),
        F.col("do_not_capture_flag").cast("int"),
        sentinel.alias("is_sentinel"),
        category.alias("sorting_category"),
        (category == "Manual").cast("int").alias("must_be_manually_sorted"),
        F.lit(now).cast("timestamp_ntz").alias("last_update"),
    ))


def age_band(days_old: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """Age band label; NULL ages fall in the oldest band."""
    expr = None
    for limit, (label, _) in zip(rules.age_band_limits, AGE_BANDS):
        expr = F.when(days_old <= limit, F.lit(label)) if expr is None else expr.when(days_old <= limit, F.lit(label))
    return expr.otherwise(F.lit(AGE_BANDS[-1][0]))


def dim_invoice_insurer(invoice: DataFrame, as_of: dt.date, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Insurer invoices with date parts, status label, correction flag, age in days and age band."""
    d = F.to_date("datum")
    status = F.col("status")
    label = None
    for code, text in STATUS_LABELS.items():
        label = F.when(status == code, F.lit(text)) if label is None else label.when(status == code, F.lit(text))
    label = label.otherwise(F.concat(F.lit("Status "), status.cast("string")))
    corr = F.coalesce(F.col("correction_id"), F.lit(0)).cast("bigint")
    days_old = F.datediff(F.lit(as_of), d)
    return invoice.select(
        "invoice_insurer_id",
        F.col("rnr").alias("invoicesnummer"),
        d.alias("invoice_date"),
        F.year(d).alias("invoice_jahr"),
        F.month(d).alias("invoice_month"),
        F.quarter(d).alias("invoice_quartal"),
        status.cast("int").alias("status"),
        label.alias("status_label"),
        F.col("net_amount").cast("decimal(18,2)"),
        F.col("istdeleted").cast("int"),
        corr.alias("correction_id"),
        (corr > 0).cast("int").alias("is_correction"),
        days_old.cast("int").alias("days_old"),
        age_band(days_old, rules).alias("altersgruppe"),
    )
