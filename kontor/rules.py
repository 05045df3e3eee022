"""Business constants of the back-office warehouse, held in one frozen dataclass.

Every operator takes an optional ``rules`` argument; the defaults below are the
values the KPI definitions were written against.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

# Reference date and run time used by the packaged jobs when the session sets
# neither ``kontor.as_of`` nor ``kontor.now``: a weekday inside the business period
# of the bundled warehouse, so results are reproducible.
DEFAULT_AS_OF = dt.date(2026, 3, 18)
DEFAULT_NOW = dt.datetime(2026, 3, 18, 6, 0, 0)

# German weekday names, Monday first.
WEEKDAY_NAMES = ("Montag", "Dienstag", "Mittwoch", "Donnerstag", "Freitag", "Samstag", "Sonntag")

# Import-type labels for codes 0 to 7; other codes read "Unknown (n)".
IMPORT_TYPE_LABELS = ("Manual", "Scan", "Correction", "Legacy", "Channel_B", "Historic", "Channel_C", "Channel_D")

# Insurer-invoice status labels; other codes read "Status n".
STATUS_LABELS = {1: "Neu/Unbestaetigt", 2: "Bestaetigt", 3: "Bezahlt"}

# Expiry status labels, from most to least urgent.
EXPIRED = "Bereits expired"
CRITICAL = "Kritisch (<=20 Tage)"
WARNING = "Warnung (<=30 Tage)"
WATCH = "Beobachten (<=60 Tage)"
UNCRITICAL = "Unkritisch"

# Invoice age bands (label, column suffix), youngest first.
AGE_BANDS = (
    ("0-14 Tage", "0_14"),
    ("15-30 Tage", "15_30"),
    ("31-60 Tage", "31_60"),
    ("61-90 Tage", "61_90"),
    ("Ueber 90 Tage", "ueber_90"),
)

# Reasons an intake batch needs no manual sorting, in rule order.
SORT_REASONS = (
    "Automatischer ServiceType",
    "Sentinel",
    "Hat SourceSystem",
    "DoNotCapture",
    "Bereits elektronisch",
    "Manuell sorting",
)

# Fixed public holidays as (month, day, name).
FIXED_HOLIDAYS = (
    (1, 1, "Neujahr"),
    (5, 1, "Tag der Arbeit"),
    (10, 3, "Tag der Deutschen Einheit"),
    (10, 31, "Reformationstag"),
    (12, 25, "1. Weihnachtstag"),
    (12, 26, "2. Weihnachtstag"),
)

# Movable holidays as (days from Easter Sunday, name).
MOVABLE_HOLIDAYS = (
    (-2, "Karfreitag"),
    (1, "Ostermontag"),
    (39, "Christi Himmelfahrt"),
    (50, "Pfingstmontag"),
)


@dataclass(frozen=True)
class Rules:
    """Thresholds and code lists shared by the KPI operators."""

    plausible_from: dt.date = dt.date(2000, 1, 1)
    plausible_months_ahead: int = 12
    faulty_date_key: int = 19000101
    automatic_service_types: tuple[int, ...] = (10, 20, 30, 40)
    sentinel_groups: tuple[int, ...] = (1, 2)
    electronic_import_types: tuple[int, ...] = (1, 2)
    scanned_import_types: tuple[int, ...] = (0, 1)
    retention_days: int = 180
    critical_days: int = 20
    warning_days: int = 30
    watch_days: int = 60
    age_band_limits: tuple[int, ...] = (14, 30, 60, 90)
    unconfirmed_status: int = 1
    retail_class: str = "retail"
    calendar_years_back: int = 5
    calendar_days: int = 3651
    intake_lookback_working_days: int = 30
    sorting_lookback_months: int = 3
    history_months: int = 12
    detail_window_days: int = 30
    detail_list_days: int = 10


DEFAULT_RULES = Rules()
