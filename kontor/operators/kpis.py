"""KPI operators: intake sorting (E), scan and capture backlog (S, D), expiry (V), controlling (C).

Three different rules decide what counts as "manual work"; they are kept apart
on purpose:

* ``order_sorting_daily``: automatic type, electronic raw order, sentinel or
  source system exempt a batch; do-not-capture providers still count.
* ``order_sorting_basis``: the provider's sorting category (which includes
  do-not-capture) or an electronic *valid* order exempt a batch.
* ``capture_status``: as the first, plus do-not-capture, and electronic orders
  must also pass the invoice test.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kontor.functions.calendar import with_working_day_offset
from kontor.rules import AGE_BANDS, CRITICAL, DEFAULT_RULES, SORT_REASONS, WEEKDAY_NAMES, Rules


def _count_if(cond: Column) -> Column:
    return F.count_if(cond)


def _sum_if(cond: Column, value: Column) -> Column:
    return F.sum(F.when(cond, value).otherwise(F.lit(0)))


def _floor0(col: Column) -> Column:
    # NULL (no rows) and negative values both become 0
    return F.when(col > 0, col).otherwise(F.lit(0)).cast("bigint")


def _live(correction: Column) -> Column:
    return F.coalesce(correction, F.lit(0)) == 0


def electronic_order_keys(order_doc: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Distinct ``(provider_id, payout_date)`` of electronic, live, undeleted raw orders."""
    return (order_doc
            .where(F.col("import_type").isin(*rules.electronic_import_types) & _live(F.col("correction_id"))
                   & (F.col("deleted") == 0) & F.col("provider_id").isNotNull() & F.col("payout_date").isNotNull())
            .select("provider_id", "payout_date").distinct())


def _intake_with_provider(intake_fact: DataFrame, providers: DataFrame) -> DataFrame:
    cols = ["provider_id", "is_sentinel", "service_type_id", "source_system_id", "has_source_system",
            "do_not_capture_flag", "must_be_manually_sorted", "sorting_category", "customer_no", "company_name"]
    return intake_fact.join(providers.select(*cols), "provider_id")


def order_sorting_daily(intake_fact: DataFrame, providers: DataFrame, order_doc: DataFrame,
                        rules: Rules = DEFAULT_RULES, by: tuple[str, ...] = ("intake_date",)) -> DataFrame:
    """Per cleaned intake date (or ``by``): ``eingang``, ``of_which_sentinel`` and ``sorting`` (manual volume)."""
    elec = electronic_order_keys(order_doc, rules).select(
        "provider_id", F.col("payout_date").alias("invoice_print_date"), F.lit(1).alias("__electronic"))
    base = _intake_with_provider(intake_fact, providers).join(elec, ["provider_id", "invoice_print_date"], "left")
    # CASE semantics: a NULL test does not exempt, so a NULL service type still counts as manual
    exempt = (F.col("service_type_id").isin(*rules.automatic_service_types) | F.col("__electronic").isNotNull()
              | (F.col("is_sentinel") == 1) | (F.col("source_system_id") > 0))
    manual = F.when(exempt, F.lit(False)).otherwise(F.lit(True))
    n = F.col("count_orders").cast("bigint")
    return base.groupBy(*by).agg(
        F.sum(n).alias("eingang"),
        _sum_if(F.col("is_sentinel") == 1, n).cast("bigint").alias("of_which_sentinel"),
        _sum_if(manual, n).cast("bigint").alias("sorting"),
    )


def order_sorting_basis(intake_fact: DataFrame, providers: DataFrame, fact_orders: DataFrame, as_of: dt.date,
                        rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Recent intake batches (cleaned intake date from ``as_of`` minus 3 months) with manual volume and reason."""
    elec = (fact_orders
            .where((F.col("is_gueltiges_order") == 1) & F.col("import_type").isin(*rules.electronic_import_types)
                   & (F.col("correction_id") == 0) & (F.col("deleted") == 0)
                   & F.col("payout_date").isNotNull())
            .select("provider_id", F.col("payout_date").alias("invoice_print_date")).distinct()
            .withColumn("__electronic", F.lit(1)))
    recent = intake_fact.where(F.col("intake_date") >= F.add_months(F.lit(as_of), -rules.sorting_lookback_months))
    base = _intake_with_provider(recent, providers).join(elec, ["provider_id", "invoice_print_date"], "left")
    electronic = F.col("__electronic").isNotNull()
    reason = (F.when(F.col("service_type_id").isin(*rules.automatic_service_types), F.lit(SORT_REASONS[0]))
              .when(F.col("is_sentinel") == 1, F.lit(SORT_REASONS[1]))
              .when(F.col("has_source_system") == 1, F.lit(SORT_REASONS[2]))
              .when(F.col("do_not_capture_flag") == 1, F.lit(SORT_REASONS[3]))
              .when(electronic, F.lit(SORT_REASONS[4]))
              .otherwise(F.lit(SORT_REASONS[5])))
    return base.select(
        "order_intakeid", "intake_date", "provider_id", "customer_no", "company_name", "count_orders",
        "is_sentinel", "service_type_id", "sorting_category",
        F.when((F.col("must_be_manually_sorted") == 0) | electronic, F.lit(0))
         .otherwise(F.col("count_orders")).cast("int").alias("count_zu_sorting"),
        reason.alias("sortier_grund"),
    )


def intake_kpis(sorting_daily: DataFrame, calendar: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Zero-filled manual-sorting series over working days -30..-1 with previous-day value and 3-day sum.

    The window runs over the 30 filtered calendar rows only (a bounded, tiny input).
    """
    days = calendar.where(F.col("working_days_relative_to_today").between(-rules.intake_lookback_working_days, -1))
    series = (F.broadcast(days.select("datum", "working_days_relative_to_today"))
              .join(sorting_daily.select(F.col("intake_date").alias("datum"), "sorting"), "datum", "left")
              .withColumn("sorting", F.coalesce(F.col("sorting"), F.lit(0)).cast("bigint")))
    w = Window.orderBy("datum")
    return series.select(
        "datum", "working_days_relative_to_today", "sorting",
        F.lag("sorting", 1, 0).over(w).cast("bigint").alias("e1_vorheriger_tag"),
        F.sum("sorting").over(w.rowsBetween(-2, 0)).cast("bigint").alias("e2_letzte_3_tage"),
    )


def order_counters(order_doc: DataFrame, counterparty: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """One row per ``(provider_id, payout_date)`` of raw orders with the four capture counters.

    Replaces four correlated subqueries by one conditional aggregation (one
    shuffle of the order table, combined map-side). The retail counterparty is
    the lowest id of that class, taken by an uncorrelated scalar subquery.
    """
    retail_id = counterparty.where(F.col("account_class") == rules.retail_class).select(F.min("counterparty_id")).scalar()
    passing = F.when(F.col("counterparty_id") == retail_id,
                     F.coalesce(F.col("invoice_customer_id"), F.lit(0)) != 1) \
               .otherwise(F.coalesce(F.col("invoice_insurer_id"), F.lit(0)) != 1)
    live = _live(F.col("correction_id"))
    undeleted = F.col("deleted") == 0
    return (order_doc.where(F.col("provider_id").isNotNull() & F.col("payout_date").isNotNull())
            .groupBy("provider_id", "payout_date").agg(
                F.max((F.col("import_type").isin(*rules.electronic_import_types) & live & undeleted & passing)
                      .cast("int")).alias("electronic"),
                _count_if((F.col("in_progress") == 0) & undeleted & live & passing).alias("fertig"),
                _count_if((F.col("deleted") == 1) & live).alias("returned"),
                _count_if(F.col("import_type").isin(*rules.scanned_import_types) & undeleted).alias("scanned"),
            ))


def capture_status(intake_fact: DataFrame, providers: DataFrame, order_doc: DataFrame, counterparty: DataFrame,
                   calendar: DataFrame, as_of: dt.date, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per print date: intake, manual capture volume, finished, returned, and the capture and scan backlogs.

    Counters are attached to every intake row before the final aggregation, so
    two batches sharing provider and print date count the same orders twice,
    as the KPI definition does. Callers needing only some print dates filter
    the raw ``invoice_print_date`` and ``payout_date`` columns of the inputs,
    which reaches the Parquet scans.
    """
    counters = order_counters(order_doc, counterparty, rules).withColumnRenamed("payout_date", "invoice_print_date")
    base = (_intake_with_provider(intake_fact.where(F.col("invoice_print_date_fehlerhaft") == 0), providers)
            .join(counters, ["provider_id", "invoice_print_date"], "left"))
    n = F.col("count_orders").cast("bigint")
    exempt = (F.col("service_type_id").isin(*rules.automatic_service_types) | (F.col("electronic") == 1)
              | (F.col("is_sentinel") == 1) | (F.col("source_system_id") > 0) | (F.col("do_not_capture_flag") == 1))
    manual = F.when(exempt, F.lit(0)).otherwise(n)
    agg = base.groupBy("invoice_print_date").agg(
        F.min("intake_date").alias("from_date"),
        F.max("intake_date").alias("__max_intake"),
        F.sum(n).alias("eingang"),
        _sum_if(F.col("is_sentinel") == 1, n).cast("bigint").alias("of_which_sentinel"),
        F.sum(manual).cast("bigint").alias("manual_capture"),
        F.sum(F.coalesce(F.col("fertig"), F.lit(0))).cast("bigint").alias("fertig"),
        F.sum(F.coalesce(F.col("returned"), F.lit(0))).cast("bigint").alias("returned"),
        F.sum(F.coalesce(F.col("scanned"), F.lit(0))).cast("bigint").alias("__scanned"),
    )
    shaped = agg.select(
        "invoice_print_date", "from_date",
        F.when(F.col("from_date") != F.col("__max_intake"), F.col("__max_intake")).alias("to_date"),
        "eingang", "of_which_sentinel", "manual_capture", "fertig", "returned",
        (F.col("manual_capture") - F.col("returned") - F.col("fertig")).alias("rest"),
        (F.col("manual_capture") - F.col("returned") - F.col("__scanned")).alias("pending_scan"),
    )
    return with_working_day_offset(shaped, "invoice_print_date", calendar, as_of)


def backlog_measures(as_of: dt.date | Column) -> dict[str, Column]:
    """S1-S3 and D0-D3 as aggregates over the capture status; ``as_of`` may be a column that is grouped by."""
    rel = F.col("working_days_relative")
    future = F.col("invoice_print_date") > F.lit(as_of)
    from_today = F.col("invoice_print_date") >= F.lit(as_of)
    scan, rest = F.col("pending_scan"), F.col("rest")
    return {
        "s1_naechste_3_tage": _floor0(F.sum(F.when(future & rel.between(1, 3), scan))),
        "s2_naechste_6_tage": _floor0(F.sum(F.when(future & rel.between(1, 6), scan))),
        "s3_gesamt": F.coalesce(F.sum(F.when(future & (scan > 0), scan)), F.lit(0)).cast("bigint"),
        "d0_heute": _floor0(F.max(F.when(F.col("invoice_print_date") == F.lit(as_of), rest))),
        "d1_naechste_3_tage": _floor0(F.sum(F.when(from_today & rel.between(0, 2), rest))),
        "d2_naechste_6_tage": _floor0(F.sum(F.when(from_today & rel.between(0, 5), rest))),
        "d3_gesamt": F.coalesce(F.sum(F.when(from_today & (rest > 0), rest)), F.lit(0)).cast("bigint"),
    }


def scanning_backlog(status: DataFrame, as_of: dt.date) -> DataFrame:
    """S1-S3 in exactly one row; days off after ``as_of`` (offset 999) count in S3 only."""
    m = backlog_measures(as_of)
    return status.agg(*[m[k].alias(k) for k in ("s1_naechste_3_tage", "s2_naechste_6_tage", "s3_gesamt")],
                      F.lit(0).alias("erster_tag_mit_backlog"), F.lit(0).alias("count_tage_mit_backlog"))


def capture_backlog(status: DataFrame, as_of: dt.date) -> DataFrame:
    """D0-D3 in exactly one row."""
    m = backlog_measures(as_of)
    return status.agg(*[m[k].alias(k) for k in ("d0_heute", "d1_naechste_3_tage", "d2_naechste_6_tage", "d3_gesamt")],
                      F.lit(0).alias("estimated_gross_sum"), F.lit(0).alias("durchschnitt_pro_order"))


def expiry_base(expiry: DataFrame) -> DataFrame:
    """Stored or live expiry rows that count for the V KPIs: unexported, undeleted, uncorrected, no deleted version."""
    return expiry.where((F.col("exported") == 0) & (F.col("deleted") == 0) & (F.col("order_id_deleted") == 0)
                        & _live(F.col("correction_id")))


def expiry_kpis(expiry: DataFrame, calendar: DataFrame, as_of: dt.date, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Expiry KPIs in exactly one row; counts are 0 on an empty base."""
    ref = F.lit(as_of)
    month_end = F.last_day(ref)
    wd_left = calendar.where((F.col("datum") > ref) & (F.col("datum") <= month_end)).agg(F.count(F.lit(1))).scalar()
    days = F.col("days_until_expiry")
    in_month = (F.col("expired_at") > ref) & (F.col("expired_at") <= month_end)
    without = F.col("ohne_insurer_invoice") == 1
    return expiry_base(expiry).agg(
        ref.alias("abfragedatum"),
        month_end.alias("monatsende"),
        wd_left.cast("bigint").alias("working_days_to_month_end"),
        _count_if(in_month).alias("expiringe_vo_gesamt"),
        _count_if(in_month & without).alias("d4_expiringe_vo_ohne_kr"),
        _count_if(days.between(0, rules.critical_days)).alias("kritisch_naechste_20_tage"),
        _count_if(days.between(rules.critical_days + 1, rules.warning_days)).alias("warnung_naechste_30_tage"),
        _count_if((F.col("expiry_status") == CRITICAL) & without).alias("kritisch_ohne_kr"),
        _count_if(days < 0).alias("bereits_expired"),
        F.avg(F.when(days >= 0, days)).cast("double").alias("durchschnitt_days_until_expiry"),
    )


def expiring_without_invoice(expiry: DataFrame, providers: DataFrame, as_of: dt.date) -> DataFrame:
    """Orders of the expiry base expiring after ``as_of`` within its month and lacking an insurer invoice."""
    ref = F.lit(as_of)
    rows = expiry_base(expiry).where((F.col("expired_at") > ref) & (F.col("expired_at") <= F.last_day(ref))
                                     & (F.col("ohne_insurer_invoice") == 1))
    return (rows.join(providers.select("provider_id", "company_name"), "provider_id", "left")
            .select("order_id", "provider_id", "company_name", "expired_at", "days_until_expiry"))


#: Width of the ranges of order ids that expiry lists are first made for.
LISTED_TOGETHER = 100_000


def expiry_detail(expiry: DataFrame, providers: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per provider and status, orders 0-30 days from expiry; most urgent ids (<= 10 days) listed.

    Aggregates by ``(provider_id, expiry_status)`` first and joins the provider
    names afterwards, so the join sees one row per group. The id list is
    ordered by days left, then order id. It is put together from the lists of
    single days and ranges of ids, so the orders of a large provider never
    meet in one task.
    """
    rows = expiry.where(F.col("days_until_expiry").between(0, rules.detail_window_days)
                        & (F.col("exported") == 0) & (F.col("deleted") == 0))
    days, urgent = F.col("days_until_expiry"), int(rules.detail_list_days)
    block = F.floor(F.col("order_id") / LISTED_TOGETHER).alias("block")
    parts = rows.groupBy("provider_id", "expiry_status", days, block).agg(
        F.count(F.lit(1)).alias("orders"),
        _count_if(F.col("ohne_insurer_invoice") == 1).alias("without"),
        F.expr(f"listagg(CASE WHEN days_until_expiry <= {urgent} THEN CAST(order_id AS STRING) END, ', ') WITHIN GROUP (ORDER BY order_id)").alias("ids"),
    )
    agg = parts.groupBy("provider_id", "expiry_status").agg(
        F.sum("orders").alias("count_orders"),
        F.min(days).alias("min_days_until_expiry"),
        F.max(days).alias("max_days_until_expiry"),
        F.sum("without").alias("without_insurer_invoice_count"),
        F.expr("listagg(ids, ', ') WITHIN GROUP (ORDER BY days_until_expiry, block)").alias("kritische_order_ids"),
    )
    return agg.join(providers.select("provider_id", "customer_no", "company_name"), "provider_id").select(
        "provider_id", "customer_no", "company_name", "expiry_status", "count_orders", "min_days_until_expiry",
        "max_days_until_expiry", "without_insurer_invoice_count", "kritische_order_ids")


def controlling_kpis(invoices_dim: DataFrame, fact_orders: DataFrame, zusatzposition: DataFrame,
                     rules: Rules = DEFAULT_RULES) -> DataFrame:
    """C1/C2 over unconfirmed, undeleted, uncorrected invoices that carry a valid order or an extra line.

    The two EXISTS tests become one semi join against the union of both key
    sets, made distinct first since one invoice can hold very many orders.
    Invoice ids are unique, so the distinct count is a plain count.
    """
    keys = (fact_orders.where(F.col("is_gueltiges_order") == 1).select("invoice_insurer_id")
            .unionByName(zusatzposition.select("invoice_insurer_id"))
            .where(F.col("invoice_insurer_id").isNotNull()).distinct())
    base = (invoices_dim.where((F.col("status") == rules.unconfirmed_status) & (F.col("istdeleted") == 0)
                               & (F.col("correction_id") == 0))
            .join(keys, "invoice_insurer_id", "left_semi"))
    amount = F.col("net_amount")
    band = F.col("altersgruppe")
    sums = [F.sum(F.when(band == label, amount).otherwise(F.lit(0))).cast("decimal(18,2)").alias(f"summe_{sfx}_tage")
            for label, sfx in AGE_BANDS]
    counts = [_count_if(band == label).alias(f"count_{sfx}_tage") for label, sfx in AGE_BANDS]
    return base.agg(
        F.sum(amount).cast("decimal(18,2)").alias("c1_nettosumme_unbestaetigte_kr"),
        F.count(F.lit(1)).alias("c2_count_unbestaetigte_kr"),
        F.count(F.lit(1)).alias("count_unbestaetigte_kr"),
        *sums, *counts,
        (F.sum(amount).cast("double") / F.count(amount)).alias("durchschnitt_pro_invoice"),
        F.avg("days_old").cast("double").alias("durchschnittliches_alter"),
        F.min("invoice_date").alias("aelteste_invoice"),
        F.max("invoice_date").alias("neueste_invoice"),
    )


DASHBOARD_COLUMNS = (
    "datum", "wochentag", "date_formatiert", "e1_last_working_day", "e2_letzte_3_working_days",
    "s1_naechste_3_tage", "s2_naechste_6_tage", "s3_gesamt", "d0_heute", "d1_naechste_3_tage",
    "d2_naechste_6_tage", "d3_gesamt", "estimated_gross_sum", "working_days_to_month_end", "expiringe_vo_gesamt",
    "d4_expiringe_vo_ohne_kr", "c1_nettosumme_unbestaetigte_kr", "c2_count_unbestaetigte_kr", "last_update",
)


def dashboard(spark: SparkSession, intake: DataFrame, status: DataFrame, expiry_one_row: DataFrame,
              controlling_one_row: DataFrame, as_of: dt.date, now: dt.datetime) -> DataFrame:
    """Exactly one row combining E, S, D, V and C; every missing measure becomes 0.

    Each family is a one-row aggregate fetched as a struct-valued scalar
    subquery, so the families run as independent jobs and nothing is joined.
    S and D share one aggregation pass over the capture status.
    """
    latest = intake.agg(F.max_by(F.struct("e1_vorheriger_tag", "e2_letzte_3_tage"), F.col("datum")).alias("e")).scalar()
    m = backlog_measures(as_of)
    sd = status.agg(F.struct(*[v.alias(k) for k, v in m.items()]).alias("sd")).scalar()
    v = expiry_one_row.select(F.struct("working_days_to_month_end", "expiringe_vo_gesamt",
                                       "d4_expiringe_vo_ohne_kr").alias("v")).scalar()
    c = controlling_one_row.select(F.struct("c1_nettosumme_unbestaetigte_kr",
                                            "c2_count_unbestaetigte_kr").alias("c")).scalar()
    ref = F.lit(as_of)

    def z(col: Column, typ: str = "bigint") -> Column:
        return F.coalesce(col.cast(typ), F.lit(0).cast(typ))

    names = F.array(*[F.lit(n) for n in WEEKDAY_NAMES])
    return spark.range(1).select(
        ref.alias("datum"),
        F.element_at(names, F.weekday(ref) + 1).alias("wochentag"),
        F.date_format(ref, "dd.MM.yyyy").alias("date_formatiert"),
        z(latest.getField("e1_vorheriger_tag")).alias("e1_last_working_day"),
        z(latest.getField("e2_letzte_3_tage")).alias("e2_letzte_3_working_days"),
        *[z(sd.getField(k)).alias(k) for k in ("s1_naechste_3_tage", "s2_naechste_6_tage", "s3_gesamt", "d0_heute",
                                               "d1_naechste_3_tage", "d2_naechste_6_tage", "d3_gesamt")],
        F.lit(0).alias("estimated_gross_sum"),
        z(v.getField("working_days_to_month_end")).alias("working_days_to_month_end"),
        z(v.getField("expiringe_vo_gesamt")).alias("expiringe_vo_gesamt"),
        z(v.getField("d4_expiringe_vo_ohne_kr")).alias("d4_expiringe_vo_ohne_kr"),
        z(c.getField("c1_nettosumme_unbestaetigte_kr"), "decimal(18,2)").alias("c1_nettosumme_unbestaetigte_kr"),
        z(c.getField("c2_count_unbestaetigte_kr")).alias("c2_count_unbestaetigte_kr"),
        F.lit(now).cast("timestamp_ntz").alias("last_update"),
    )


def gross_backlog_estimate(capture: DataFrame, invoices: DataFrame) -> DataFrame:
    """Orders that wait for capture, valued at the mean gross amount of an invoiced order, in one row.

    Takes the capture backlog and the provider invoices with their order counts. An invoice weighs by
    its orders; without any invoiced order both amounts are NULL.
    """
    mean = (invoices.where("count_orders > 0").groupBy("invoice_provider_id")
            .agg(F.max("gross_amount").alias("gross"), F.max("count_orders").alias("n"))
            .agg((F.sum("gross").cast("double") / F.sum("n")).alias("mean")).scalar())
    return (capture.select(F.col("d3_gesamt").cast("bigint"), mean.alias("durchschnitt_pro_order"))
            .withColumn("estimated_gross_sum", F.col("d3_gesamt") * F.col("durchschnitt_pro_order")))
