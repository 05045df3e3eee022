"""Fact operators: cleansing, validity, and the per-order retention fact."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kontor.functions.dates import cleaned, date_key, faulty
from kontor.rules import CRITICAL, DEFAULT_RULES, EXPIRED, IMPORT_TYPE_LABELS, UNCRITICAL, WARNING, WATCH, Rules

EXPIRY_COLUMNS = (
    "order_id", "provider_id", "customer_id", "counterparty_id", "invoice_insurer_id", "capture_date",
    "payout_date", "last_service_date", "event_count", "expired_at", "days_until_expiry", "expiry_status",
    "deleted", "order_id_deleted", "exported", "correction_id", "import_type", "ohne_insurer_invoice",
)


def import_type_label(code: Column) -> Column:
    expr = None
    for i, text in enumerate(IMPORT_TYPE_LABELS):
        expr = F.when(code == i, F.lit(text)) if expr is None else expr.when(code == i, F.lit(text))
    return expr.otherwise(F.concat(F.lit("Unknown ("), code.cast("string"), F.lit(")")))


def not_in_keys(col: Column, keys: DataFrame, key: str) -> tuple[DataFrame, Column]:
    """Null-aware NOT IN against a key column: (distinct non-NULL keys, any-NULL scalar).

    SQL's ``x NOT IN (subquery)`` is false for every row once the subquery
    yields a NULL. Callers left-join the distinct keys and AND the negated
    scalar, which Spark evaluates once as an uncorrelated scalar subquery.
    """
    distinct = keys.where(F.col(key).isNotNull()).select(F.col(key)).distinct()
    any_null = F.coalesce(keys.select(F.max(F.col(key).isNull().cast("int"))).scalar(), F.lit(0)) == 1
    return distinct, any_null


def fact_order(order_doc: DataFrame, importfehler: DataFrame, as_of: dt.date, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Cleansed orders of known providers (``provider_id > 0``).

    Adds plausible dates and their keys, import-type label, correction and
    deleted-version flags, ``order_status`` (first match of Deleted, Hat deleted
    Version, Correction, In progress, exported, Aktiv) and ``is_gueltiges_order``
    (live, uncorrected, not in progress, no import error). A NULL order id among
    the import errors invalidates every order, as SQL's NOT IN would.
    """
    errors, any_null = not_in_keys(F.col("order_id"), importfehler, "order_id")
    flagged = (order_doc.where(F.col("provider_id") > 0)
               .join(errors.select("order_id", F.lit(1).alias("__has_error")), "order_id", "left"))
    corr = F.coalesce(F.col("correction_id"), F.lit(0))
    deleted_version = F.col("order_id_deleted") > 0
    status = (F.when(F.col("deleted") == 1, F.lit("Deleted"))
              .when(deleted_version, F.lit("Hat deleted Version"))
              .when(corr > 0, F.lit("Correction"))
              .when(F.col("in_progress") == 1, F.lit("In progress"))
              .when(F.col("exported") == 1, F.lit("exported"))
              .otherwise(F.lit("Aktiv")))
    valid = ((F.col("deleted") == 0) & (corr == 0) & (F.col("in_progress") == 0)
             & F.col("__has_error").isNull() & ~any_null)
    pay, cap = F.col("payout_date"), F.col("capture_date")
    return flagged.select(
        "order_id", "provider_id", "customer_id", "counterparty_id", "invoice_provider_id", "invoice_insurer_id",
        "invoice_customer_id",
        cleaned(pay, as_of, rules).alias("payout_date"),
        cleaned(cap, as_of, rules).alias("capture_date"),
        date_key(pay, as_of, rules).alias("auszahlungsdate_key"),
        date_key(cap, as_of, rules).alias("capture_date_key"),
        "import_type",
        import_type_label(F.col("import_type")).alias("import_type_label"),
        "exported", "in_progress", "deleted",
        corr.cast("bigint").alias("correction_id"),
        (corr > 0).cast("int").alias("is_correction"),
        "altid", "order_id_deleted",
        F.when(deleted_version, F.lit(1)).otherwise(F.lit(0)).alias("has_deleted_version"),
        status.alias("order_status"),
        F.when(valid, F.lit(1)).otherwise(F.lit(0)).alias("is_gueltiges_order"),
    )


def fact_order_intake(order_intake: DataFrame, as_of: dt.date, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Intake batches with orders and a provider; implausible dates nulled and flagged."""
    i, p = F.col("intake_date"), F.col("invoice_print_date")
    return (order_intake.where((F.col("count_orders") > 0) & F.col("provider_id").isNotNull()).select(
        "order_intakeid", "provider_id", "count_orders",
        cleaned(i, as_of, rules).alias("intake_date"),
        cleaned(p, as_of, rules).alias("invoice_print_date"),
        date_key(i, as_of, rules).alias("intake_date_key"),
        date_key(p, as_of, rules).alias("invoice_print_date_key"),
        faulty(i, as_of, rules).alias("intake_date_fehlerhaft"),
        faulty(p, as_of, rules).alias("invoice_print_date_fehlerhaft"),
        F.datediff(p, i).cast("int").alias("tage_zwischen_eingang_und_druck"),
    ))


def fact_invoice_provider(invoice_provider: DataFrame, order_doc: DataFrame) -> DataFrame:
    """Provider invoices with a positive gross amount: live uncorrected orders and gross per order.

    Orders are counted once per invoice in a pre-aggregate, then joined, so the
    correlated count becomes one shuffle of the order table.
    """
    live = (order_doc.where((F.col("deleted") == 0) & (F.coalesce(F.col("correction_id"), F.lit(0)) == 0)
                            & F.col("invoice_provider_id").isNotNull())
            .groupBy("invoice_provider_id").agg(F.count(F.lit(1)).alias("count_orders")))
    n = F.coalesce(F.col("count_orders"), F.lit(0))
    gross = F.col("gross_amount")
    return (invoice_provider.where(gross > 0).join(live, "invoice_provider_id", "left").select(
        "invoice_provider_id", "provider_id", gross.cast("decimal(18,2)").alias("gross_amount"),
        n.alias("count_orders"),
        F.when(n > 0, (gross / n).cast("decimal(18,2)")).otherwise(F.lit(0).cast("decimal(18,2)"))
         .alias("durchschnitt_pro_order"),
    ))


def expiry_status(days: Column, rules: Rules = DEFAULT_RULES) -> Column:
    return (F.when(days < 0, F.lit(EXPIRED))
            .when(days <= rules.critical_days, F.lit(CRITICAL))
            .when(days <= rules.warning_days, F.lit(WARNING))
            .when(days <= rules.watch_days, F.lit(WATCH))
            .otherwise(F.lit(UNCRITICAL)))


def last_appointments(order_line: DataFrame, appointment: DataFrame, as_of: dt.date,
                      rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per order: latest counted appointment stamp and count of counted event ids.

    Counted stamps lie from the plausibility floor to ``as_of`` midnight. The
    appointments are reduced per order line before the join (partial aggregation
    absorbs hot lines map-side), so the join to the unique line ids is 1:1 and
    the second aggregation sees at most one row per line.
    """
    lo = dt.datetime.combine(rules.plausible_from, dt.time())
    hi = dt.datetime.combine(as_of, dt.time())
    per_line = (appointment
                .where((F.col("datum") >= F.lit(lo)) & (F.col("datum") <= F.lit(hi)) & F.col("order_line_id").isNotNull())
                .groupBy("order_line_id")
                .agg(F.max("datum").alias("last_ts"), F.count("event_id").alias("n")))
    return (per_line.join(order_line.where(F.col("order_id").isNotNull()), "order_line_id")
            .groupBy("order_id")
            .agg(F.max("last_ts").alias("last_ts"), F.sum("n").alias("event_count")))


def retail_filter(orders: DataFrame, counterparty: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Orders whose counterparty is NULL or not of the retail class (exact match), NOT IN semantics."""
    retail = counterparty.where(F.col("account_class") == rules.retail_class)
    keys, any_null = not_in_keys(F.col("counterparty_id"), retail, "counterparty_id")
    kept = orders.join(keys, "counterparty_id", "left_anti")
    return kept.where(F.col("counterparty_id").isNull() | ~any_null)


def eligible_orders(fact_orders: DataFrame, counterparty: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Valid, unexported orders whose counterparty is not retail: those whose retention is watched."""
    return retail_filter(fact_orders.where((F.col("is_gueltiges_order") == 1) & (F.col("exported") == 0)), counterparty, rules)


def appointment_days(order_line: DataFrame, appointment: DataFrame, until: dt.date,
                     rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Appointments reduced to ``(order_id, effective_day, last_ts, n)`` for reference dates up to ``until``.

    An appointment counts for a reference date ``d`` when its stamp is at most
    ``d`` 00:00, i.e. from its own day on when stamped exactly at midnight and
    from the next day otherwise: that day is its effective day. The row with the
    latest effective day up to ``d`` has the ``last_ts`` that
    :func:`last_appointments` gives for ``d``, for any ``d`` up to ``until``.
    """
    lo = dt.datetime.combine(rules.plausible_from, dt.time())
    hi = dt.datetime.combine(until, dt.time())
    day = F.to_date("datum")
    effective = F.when(F.col("datum") == day.cast("timestamp_ntz"), day).otherwise(F.date_add(day, 1))
    per_line = (appointment
                .where((F.col("datum") >= F.lit(lo)) & (F.col("datum") <= F.lit(hi)) & F.col("order_line_id").isNotNull())
                .groupBy("order_line_id", effective.alias("effective_day"))
                .agg(F.max("datum").alias("last_ts"), F.count("event_id").alias("n")))
    return (per_line.join(order_line.where(F.col("order_id").isNotNull()), "order_line_id")
            .groupBy("order_id", "effective_day")
            .agg(F.max("last_ts").alias("last_ts"), F.sum("n").alias("n")))


def fact_expiry(fact_orders: DataFrame, order_line: DataFrame, appointment: DataFrame, counterparty: DataFrame,
                as_of: dt.date, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per eligible order: last service date, 180-day expiry, days left and expiry status.

    Eligible: valid, unexported orders whose counterparty is not retail and that
    have at least one counted appointment.
    """
    last = last_appointments(order_line, appointment, as_of, rules)
    eligible = eligible_orders(fact_orders, counterparty, rules)
    service = F.to_date("last_ts")
    expired_at = F.date_add(service, rules.retention_days)
    days = F.datediff(expired_at, F.lit(as_of))
    return eligible.join(last, "order_id").select(
        "order_id", "provider_id", "customer_id", "counterparty_id", "invoice_insurer_id", "capture_date",
        "payout_date",
        service.alias("last_service_date"),
        F.col("event_count").cast("bigint"),
        expired_at.alias("expired_at"),
        days.cast("int").alias("days_until_expiry"),
        expiry_status(days, rules).alias("expiry_status"),
        "deleted", "order_id_deleted", "exported", "correction_id", "import_type",
        F.col("invoice_insurer_id").isNull().cast("int").alias("ohne_insurer_invoice"),
    )
