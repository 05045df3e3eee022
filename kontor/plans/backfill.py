"""The dashboard measures of many days at once, for filling in the history.

Each source table is read a fixed number of times, whatever the number of days. Intake and capture are
reduced to sums per date, of which every day picks its own. An order counts as expiring from one day to
another, so it adds one on the first day and takes one off after the last; running sums give every count.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kontor.operators import facts, kpis
from kontor.plans.warehouse import Warehouse

#: Days that one sweep covers at most; the working-day calendar reaches a little further.
LONGEST_SWEEP = dt.timedelta(days=4 * 365)
#: Three working days never span more days than this.
THREE_WORKING_DAYS = dt.timedelta(days=20)


def _known(day: Column, wh: Warehouse) -> Column:
    """The last date that is plausible on a day."""
    return F.add_months(day, wh.rules.plausible_months_ahead)


def _sorting(wh: Warehouse, days: DataFrame, first: dt.date) -> DataFrame:
    """E1 and E2 of each day: manual sorting two working days ago, and over the last three.

    A print date that isn't plausible yet on a day matches no electronic order then. So the volume is
    summed up per print date both ways, with the match and without.
    """
    raw = wh.sources.order_intake.where(F.col("intake_date").between(F.lit(first - THREE_WORKING_DAYS), F.lit(wh.as_of)))
    printed = F.when(F.col("invoice_print_date") >= F.lit(wh.rules.plausible_from), F.col("invoice_print_date"))
    views = F.array(F.struct(F.lit(True).alias("seen"), printed.alias("on")), F.struct(F.lit(False).alias("seen"), F.lit(None).cast("date").alias("on")))
    intake = (raw.where("count_orders > 0 AND provider_id IS NOT NULL")
              .select("provider_id", "count_orders", "intake_date", printed.alias("printed"), F.explode(views).alias("view"))
              .select("provider_id", "count_orders", "intake_date", "printed", "view.seen", F.col("view.on").alias("invoice_print_date")))
    earliest, latest = (intake.select(f("printed")).scalar() for f in (F.min, F.max))
    orders = wh.sources.order_doc.where(F.col("payout_date").between(earliest, latest))
    sums = kpis.order_sorting_daily(intake, wh.providers, orders, wh.rules, by=("intake_date", "printed", "seen"))
    numbered = wh.calendar.select(F.col("datum").alias("intake_date"), F.col("working_days_nr").alias("intake_nr"))
    later = (sums.join(numbered, "intake_date").withColumn("ago", F.explode(F.array(*map(F.lit, (1, 2, 3)))))
             .withColumn("nr", F.col("intake_nr") + F.col("ago")).join(days, "nr"))
    later = later.where(F.col("seen") == F.coalesce(F.col("printed") <= _known(F.col("datum"), wh), F.lit(True)))
    return later.groupBy("datum").agg(F.sum(F.when(F.col("ago") == 2, F.col("sorting"))).alias("e1_last_working_day"),
                                      F.sum("sorting").alias("e2_letzte_3_working_days"))


def _backlog(wh: Warehouse, days: DataFrame, first: dt.date) -> DataFrame:
    """The scan and capture backlog of each day, from the capture status of the print dates ahead of it."""
    s = wh.sources
    intake = facts.fact_order_intake(s.order_intake.where(F.col("invoice_print_date") >= F.lit(first)), wh.as_of, wh.rules)
    orders = s.order_doc.where(F.col("payout_date") >= F.lit(first))
    status = kpis.capture_status(intake, wh.providers, orders, s.counterparty, wh.calendar, wh.as_of, wh.rules)
    printed = F.col("invoice_print_date")
    since = F.greatest(F.lit(first), F.date_sub(F.add_months(printed, -wh.rules.plausible_months_ahead), 3))
    until = F.least(printed, F.lit(wh.as_of))
    ahead = (status.where(since <= until).select(printed, "rest", "pending_scan", F.explode(F.sequence(since, until)).alias("datum"))
             .join(days, "datum").where(printed <= _known(F.col("datum"), wh)))
    numbered = wh.calendar.select(F.col("datum").alias("invoice_print_date"), F.col("working_days_nr").alias("print_nr"))
    ahead = ahead.join(numbered, "invoice_print_date", "left").withColumn("working_days_relative", F.coalesce(F.col("print_nr") - F.col("nr"), F.lit(999)))
    return ahead.groupBy("datum").agg(*(m.alias(name) for name, m in kpis.backlog_measures(F.col("datum")).items()))


def _expiring(wh: Warehouse, days: DataFrame, first: dt.date) -> DataFrame:
    """How many orders expire after each day within its month, in all and without an insurer invoice.

    An order's expiry date holds from the day on which its last appointment counts until a later one does.
    Within that time, the order is expiring from the start of the expiry date's month to the day before it.
    """
    s = wh.sources
    orders = kpis.expiry_base(facts.eligible_orders(wh.orders, s.counterparty, wh.rules))
    dates = facts.appointment_days(s.order_line, s.appointment, wh.as_of, wh.rules)
    expired = F.date_add(F.to_date("last_ts"), wh.rules.retention_days)
    replaced = F.lead("effective_day").over(Window.partitionBy("order_id").orderBy("effective_day"))
    spans = dates.select("order_id", F.greatest("effective_day", F.trunc(expired, "month")).alias("start"), F.least(replaced, expired).alias("stop"))
    spans = (spans.where((F.col("start") < F.col("stop")) & (F.col("stop") > F.lit(first)))
             .join(orders.select("order_id", F.col("invoice_insurer_id").isNull().cast("int").alias("without")), "order_id"))
    steps = F.array(F.struct(F.col("start").alias("datum"), F.lit(1).alias("step")), F.struct(F.col("stop").alias("datum"), F.lit(-1).alias("step")))
    changes = (spans.select("without", F.explode(steps).alias("s"))
               .select("s.datum", F.col("s.step").alias("n"), (F.col("s.step") * F.col("without")).alias("n_without")))
    every = changes.union(days.select("datum", F.lit(0), F.lit(0))).groupBy("datum").agg(F.sum("n").alias("n"), F.sum("n_without").alias("n_without"))
    so_far = Window.orderBy("datum")
    return every.select("datum", F.sum("n").over(so_far).alias("expiringe_vo_gesamt"), F.sum("n_without").over(so_far).alias("d4_expiringe_vo_ohne_kr"))


def dashboards(wh: Warehouse, first: dt.date) -> DataFrame:
    """The dashboard measures of every working day from ``first`` to the warehouse's date, one row a day.

    Each row holds what the dashboard of that day shows, with the source tables as they are now.
    """
    if wh.as_of - first > LONGEST_SWEEP:
        raise ValueError(f"sweep at most {LONGEST_SWEEP.days} days at once")
    calendar = wh.calendar.where(F.col("datum").between(F.lit(first), F.lit(wh.as_of)))
    days = calendar.select("datum", F.col("working_days_nr").alias("nr"))
    rows = calendar.select("datum", "working_days_to_month_end")
    for part in (_sorting, _backlog, _expiring):
        rows = rows.join(part(wh, days, first), "datum", "left")
    controlling = wh.controlling.select(F.struct("c1_nettosumme_unbestaetigte_kr", "c2_count_unbestaetigte_kr")).scalar()
    names = [c for c in rows.columns if c != "datum"]
    return rows.select("datum", *(F.coalesce(F.col(c), F.lit(0)).alias(c) for c in names), F.lit(0).alias("estimated_gross_sum"),
                       *(F.coalesce(controlling[c], F.lit(0)).alias(c) for c in ("c1_nettosumme_unbestaetigte_kr", "c2_count_unbestaetigte_kr")))
