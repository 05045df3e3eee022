"""The warehouse for one reference date: typed sources plus the shared derived frames.

Derived frames are built lazily and at most once per ``Warehouse``, so a job
that needs the calendar, the provider dimension and the order fact in several
places composes one logical plan instead of re-deriving them.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kontor.functions.calendar import working_day_calendar
from kontor.operators import dimensions, facts, kpis
from kontor.rules import DEFAULT_RULES, Rules
from kontor.session import resolve_as_of, resolve_now
from kontor.sources.tables import Sources, open_sources


class Warehouse:
    """Sources and derived dimensions, facts and KPIs for one ``as_of``."""

    def __init__(self, spark: SparkSession, sources: Sources, as_of: dt.date, now: dt.datetime,
                 rules: Rules = DEFAULT_RULES, expiry: DataFrame | None = None):
        self.spark = spark
        self.sources = sources
        self.as_of = as_of
        self.now = now
        self.rules = rules
        self._expiry = expiry

    @classmethod
    def open(cls, spark: SparkSession, location: str | None, as_of=None, now=None,
             rules: Rules = DEFAULT_RULES) -> "Warehouse":
        return cls(spark, open_sources(spark, location), resolve_as_of(spark, as_of), resolve_now(spark, now), rules)

    def at(self, as_of: dt.date, expiry: DataFrame | None = None) -> "Warehouse":
        """The same sources seen from another reference date."""
        return Warehouse(self.spark, self.sources, as_of, self.now, self.rules, expiry)

    @cached_property
    def calendar(self) -> DataFrame:
        return working_day_calendar(self.spark, self.as_of, self.rules)

    @cached_property
    def providers(self) -> DataFrame:
        s = self.sources
        return dimensions.dim_provider(s.provider, s.provider_group_assignment, self.now, self.rules)

    @cached_property
    def invoices(self) -> DataFrame:
        return dimensions.dim_invoice_insurer(self.sources.invoice_insurer, self.as_of, self.rules)

    @cached_property
    def orders(self) -> DataFrame:
        return facts.fact_order(self.sources.order_doc, self.sources.importfehler, self.as_of, self.rules)

    @cached_property
    def intake(self) -> DataFrame:
        return facts.fact_order_intake(self.sources.order_intake, self.as_of, self.rules)

    @cached_property
    def live_expiry(self) -> DataFrame:
        s = self.sources
        return facts.fact_expiry(self.orders, s.order_line, s.appointment, s.counterparty, self.as_of, self.rules)

    @property
    def expiry(self) -> DataFrame:
        """Stored expiry rows when a store version for this date was attached, else the live fact."""
        return self._expiry if self._expiry is not None else self.live_expiry

    @cached_property
    def sorting_daily(self) -> DataFrame:
        return kpis.order_sorting_daily(self.intake, self.providers, self.sources.order_doc, self.rules)

    @cached_property
    def intake_kpis(self) -> DataFrame:
        return kpis.intake_kpis(self.recent_sorting_daily, self.calendar, self.rules)

    @cached_property
    def recent_intake(self) -> DataFrame:
        """Cleansed intake batches of the days that the intake series looks back on.

        Weekends and holidays never take up half of the days, so twice the look-back, with
        some days to spare for the series' first values, holds that many working days.
        Filtering the raw date (plausible there, so equal to the cleaned one) lets the scan
        skip older row groups.
        """
        lo = self.as_of - dt.timedelta(days=2 * self.rules.intake_lookback_working_days + 20)
        raw = self.sources.order_intake.where((F.col("intake_date") >= F.lit(lo))
                                              & (F.col("intake_date") < F.lit(self.as_of)))
        return facts.fact_order_intake(raw, self.as_of, self.rules)

    @cached_property
    def recent_sorting_daily(self) -> DataFrame:
        """Sorting volume of the recent intake dates (see :attr:`recent_intake`).

        Only orders paid out on a print date of that intake matter. The first and last of these dates are
        found at run time and bound the scan of the order table.
        """
        printed = self.recent_intake.where("invoice_print_date IS NOT NULL")
        first, last = (printed.select(f("invoice_print_date")).scalar() for f in (F.min, F.max))
        orders = self.sources.order_doc.where(F.col("payout_date").between(first, last))
        return kpis.order_sorting_daily(self.recent_intake, self.providers, orders, self.rules)

    @cached_property
    def upcoming_capture_status(self) -> DataFrame:
        """Capture status of print dates from ``as_of`` on, all the backlog measures need.

        Raw print and payout dates from ``as_of`` to the plausibility limit equal
        their cleaned values, so filtering the raw columns is exact and pushed
        down to the scans of both tables.
        """
        s = self.sources
        intake = facts.fact_order_intake(s.order_intake.where(F.col("invoice_print_date") >= F.lit(self.as_of)),
                                         self.as_of, self.rules)
        orders = s.order_doc.where(F.col("payout_date") >= F.lit(self.as_of))
        return kpis.capture_status(intake, self.providers, orders, s.counterparty, self.calendar, self.as_of, self.rules)

    @cached_property
    def capture_status(self) -> DataFrame:
        s = self.sources
        return kpis.capture_status(self.intake, self.providers, s.order_doc, s.counterparty, self.calendar,
                                   self.as_of, self.rules)

    @cached_property
    def expiry_kpis(self) -> DataFrame:
        return kpis.expiry_kpis(self.expiry, self.calendar, self.as_of, self.rules)

    @cached_property
    def controlling(self) -> DataFrame:
        return kpis.controlling_kpis(self.invoices, self.orders, self.sources.zusatzposition, self.rules)

    @cached_property
    def dashboard(self) -> DataFrame:
        return kpis.dashboard(self.spark, self.intake_kpis, self.upcoming_capture_status, self.expiry_kpis,
                              self.controlling, self.as_of, self.now)
