"""A small hand-built warehouse with hand-computed KPI values (reference date Wednesday 2025-04-16)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from kontor.operators import facts, kpis, quality, reports
from kontor.plans import jobs, validate
from kontor.plans.warehouse import Warehouse
from kontor.sources.tables import SOURCE_SCHEMAS, Sources

AS_OF = dt.date(2025, 4, 16)
NOW = dt.datetime(2025, 4, 16, 6, 0)


def d(md: str, year: int = 2025) -> dt.date:
    m, day = md.split("-")
    return dt.date(year, int(m), int(day))


def _schema(name):
    return ", ".join(f"{c} {t}" for c, t in SOURCE_SCHEMAS[name])


@pytest.fixture(scope="module")
def wh(spark):
    # provider 1 manual, 2 automatic type, 3 sentinel, 4 source system, 5 do-not-capture; names invented
    provider = [(1, "K1", "Alpha", "A", 50, None, 0), (2, "K2", "Beta", "B", 10, 0, 0), (3, "K3", "Gamma", "C", 50, 0, 0),
                (4, "K4", "Delta", "D", 50, 7, 0), (5, "K5", "Eps", "E", 50, 0, 1)]
    intake = [(1, 1, 10, d("04-11"), d("04-16")), (2, 1, 30, d("04-14"), d("04-17")), (3, 1, 5, d("04-15"), d("04-17")),
              (4, 5, 7, d("04-15"), d("04-22")), (5, 3, 4, d("04-15"), d("04-22")), (6, 1, 8, d("04-15"), d("04-18")),
              (7, 1, 6, d("04-14"), d("04-23")), (8, 1, 9, d("04-11"), d("04-28")),
              (9, 2, 3, dt.date(1999, 12, 31), dt.date(1999, 12, 31)), (10, 1, 0, d("04-15"), d("04-17"))]
    orders = [(101, 1, 2, 11, d("04-16"), 0, 0), (102, 1, 2, None, d("04-17"), 0, 0), (103, 1, 2, None, d("04-17"), 0, 1),
              (104, 1, None, None, d("04-23"), 2, 0), (105, 2, 1, None, d("03-03"), 0, 0),
              (106, 2, 2, 12, d("03-03"), 0, 0), (107, 2, 2, None, d("03-03"), 0, 0)]
    order_doc = [(o, p, 1, cp, 1, inv, None, pay, None, it, 0, 0, dl, None, None, 0) for o, p, cp, inv, pay, it, dl in orders]
    stamps = {101: ["2024-10-18"], 102: ["2024-10-01", "2024-10-25", "2025-05-01"], 103: ["2024-10-25"],
              104: ["2024-11-12"], 105: ["2024-10-25"], 106: ["2024-10-25"], 107: ["2024-10-17"]}
    appointment, n = [], 0
    for o, days in stamps.items():
        for s in days:
            n += 1
            appointment.append((n, o, dt.datetime.fromisoformat(s + " 10:00:00")))
    invoices = [(11, "R11", dt.datetime(2025, 4, 2), 1, Decimal("100.00"), 0, None),
                (12, "R12", dt.datetime(2025, 4, 1), 1, Decimal("200.00"), 0, None),
                (13, "R13", dt.datetime(2025, 1, 15), 1, Decimal("50.50"), 0, None),
                (14, "R14", dt.datetime(2025, 4, 1), 2, Decimal("999.00"), 0, None)]
    frames = {
        "order_doc": order_doc, "order_intake": intake, "order_line": [(o, o) for o in stamps],
        "appointment": appointment, "provider": provider,
        "provider_group_assignment": [(3, 1), (3, 2), (1, 9)],
        "counterparty": [(1, "retail", "R"), (2, "business", "B")], "invoice_insurer": invoices,
        "importfehler": [(106, "x", None)], "zusatzposition": [(13, "p", None), (14, "q", None)],
    }
    sources = Sources(**{k: spark.createDataFrame(v, _schema(k)) for k, v in frames.items()})
    return Warehouse(spark, sources, AS_OF, NOW)


@pytest.fixture(scope="module")
def stored(wh, tmp_path_factory):
    """The same warehouse as Parquet files, for jobs that open it by path."""
    path = str(tmp_path_factory.mktemp("warehouse"))
    for name, frame in wh.sources.items():
        frame.write.parquet(f"{path}/{name}.parquet")
    return path


def test_dimensions_and_intake(wh):
    providers = {r.provider_id: (r.service_type_label, r.source_system_id, r.has_source_system, r.is_sentinel, r.sorting_category, r.must_be_manually_sorted)
                 for r in wh.providers.collect()}
    assert providers == {1: ("Other (ID: 50)", 0, 0, 0, "Manual", 1), 2: ("Category10", 0, 0, 0, "Automatic", 0), 3: ("Other (ID: 50)", 0, 0, 1, "Sentinel", 0),
                         4: ("Other (ID: 50)", 7, 1, 0, "SourceSystem", 0), 5: ("Other (ID: 50)", 0, 0, 0, "DoNotCapture", 0)}
    invoices = {r.invoice_insurer_id: (r.invoicesnummer, r.invoice_date, r.invoice_quartal, r.status_label, r.is_correction, r.days_old, r.altersgruppe)
                for r in wh.invoices.collect()}
    assert invoices == {11: ("R11", d("04-02"), 2, "Neu/Unbestaetigt", 0, 14, "0-14 Tage"), 12: ("R12", d("04-01"), 2, "Neu/Unbestaetigt", 0, 15, "15-30 Tage"),
                        13: ("R13", d("01-15"), 1, "Neu/Unbestaetigt", 0, 91, "Ueber 90 Tage"), 14: ("R14", d("04-01"), 2, "Bestaetigt", 0, 15, "15-30 Tage")}
    intake = {r.order_intakeid: tuple(r)[3:] for r in wh.intake.collect()}
    assert set(intake) == set(range(1, 10))
    assert intake[1] == (d("04-11"), d("04-16"), 20250411, 20250416, 0, 0, 5) and intake[9] == (None, None, 19000101, 19000101, 1, 1, 0)


def test_sorting_basis_and_last_working_day(spark, stored):
    basis = {r.order_intakeid: (r.count_zu_sorting, r.sortier_grund) for r in jobs.order_sorting_basis(spark, stored, AS_OF, NOW).collect()}
    manual = "Manuell sorting"
    assert basis == {1: (10, manual), 2: (30, manual), 3: (5, manual), 4: (0, "DoNotCapture"), 5: (0, "Sentinel"), 6: (8, manual), 7: (0, "Bereits elektronisch"), 8: (9, manual)}
    assert [tuple(r) for r in jobs.last_working_day_value(spark, stored, AS_OF).collect()] == [(d("04-15"), 24, 20)]


def test_reports(spark, stored):
    assert [tuple(r) for r in jobs.kpi_status(spark, stored, AS_OF, NOW, warn=47, critical=48).collect()] == [("s3_gesamt", 48, "Warnung", "#ffc107", "48")]
    long = {(r.datum, r.kategorie): int(r.kpi_wert) for r in jobs.kpi_long(spark, stored, AS_OF).collect()}
    assert long == {(d("04-11"), "eingang"): 19, (d("04-11"), "sorting"): 19, (d("04-14"), "eingang"): 36, (d("04-14"), "sorting"): 30,
                    (d("04-15"), "eingang"): 24, (d("04-15"), "sorting"): 20}
    assert [tuple(r) for r in jobs.provider_analysis(spark, stored, AS_OF, NOW).collect()] == [("Standard", 7, 2)]
    auto = {r.order_id: r.auto_processing_status for r in jobs.auto_processing_candidates(spark, stored, AS_OF, NOW).collect()}
    assert auto == dict.fromkeys((101, 102, 103), "Auto-Processing möglich") | {104: "Bereits elektronisch"} | dict.fromkeys((105, 106, 107), "ServiceType ausgeschlossen")
    outlook = [tuple(r)[1:] for r in jobs.expiry_outlook(spark, stored, AS_OF).collect()]
    assert outlook[0] == (2, 2) and sorted(outlook[1:]) == [(1, 0), (1, 1)]
    assert [tuple(r) for r in jobs.expiring_without_invoice_this_month(spark, stored, AS_OF).collect()] == [(102, 1, "Alpha", d("04-23"), 7)]


def test_daily_rollup(spark):
    # (provider, captured, paid out, insurer invoice, deleted)
    rows = [(1, d("04-10"), d("04-14"), 5, 0), (1, d("04-10"), d("04-12"), None, 0), (1, d("04-10"), None, None, 0), (1, d("04-10"), None, None, 1),
            (2, d("04-10"), None, 5, 0), (1, d("04-17"), None, 5, 0), (1, d("01-10"), None, 5, 0)]
    orders = spark.createDataFrame(rows, "provider_id long, capture_date date, payout_date date, invoice_insurer_id long, deleted int")
    got = sorted(tuple(r) for r in reports.daily_rollup(orders, AS_OF, d("02-01")).collect())
    assert got == [(d("04-10"), 1, 3, 3.0, 1), (d("04-10"), 2, 1, None, 1)]


def test_ranges_drift_and_acceptance(spark, stored):
    assert [r.status for r in jobs.check_ranges(spark, stored, AS_OF, NOW).collect()] == ["PASS", "PASS"]
    ranges = quality.check_ranges(spark.createDataFrame([(None, 50001)], "e1_last_working_day int, s3_gesamt int"))
    assert [r.status for r in ranges.collect()] == ["FAIL", "FAIL"]
    days = [(100, 100), (100, 97), (100, 88), (100, 80), (100, None), (0, 5), (0, 0)]
    old, new = (spark.createDataFrame([(d(f"04-0{i}"), pair[side]) for i, pair in enumerate(days, 1) if pair[side] is not None], "day date, n int") for side in (0, 1))
    drift = quality.kpi_drift(old, new, "day", ["n"])
    assert [(r.drift_pct, r.status, r.rollback) for r in drift.orderBy("day").collect()] == [
        (0.0, "OK", False), (3.0, "WATCH", False), (12.0, "ALERT", False), (20.0, "ALERT", True), (None, "ALERT", False), (None, "ALERT", False), (None, "OK", False)]
    counts = quality.reconcile_counts({"a": old, "b": old}, {"a": old, "b": new})
    report = {r.check: (r.failures, r.status) for r in quality.acceptance_report(counts, drift, ranges.limit(1)).collect()}
    assert report == {"row_counts": (1, "FAIL"), "kpi_agreement": (5, "FAIL"), "ranges": (1, "FAIL")}


def test_validation(spark, stored):
    got = {r.check: (r.value, r.status) for r in validate.validate_warehouse(spark, stored, AS_OF, NOW).collect()}
    assert got == {"easter_2025": ("2025-04-20", "OK"), "working_days_jan_2025": ("22", "OK"), "working_days_2025": ("251", "OK"), "expiry_rows": ("4", "OK (gefuellt)"),
                   "dashboard_date": ("2025-04-16", "OK"), "history_rows": ("1", "OK"), "history_range": ("2025-04-16..2025-04-16", "OK")}


def test_capture_status(wh):
    rows = {r.invoice_print_date: r for r in wh.capture_status.collect()}
    want = {d("04-16"): (10, 10, 1, 0, 9, 9, 0), d("04-17"): (35, 35, 2, 2, 31, 31, 1),
            d("04-18"): (8, 8, 0, 0, 8, 8, 999), d("04-22"): (11, 0, 0, 0, 0, 0, 2),
            d("04-23"): (6, 0, 1, 0, -1, 0, 3), d("04-28"): (9, 9, 0, 0, 9, 9, 6)}
    for day, exp in want.items():
        r = rows[day]
        assert (r.eingang, r.manual_capture, r.fertig, r.returned, r.rest, r.pending_scan,
                r.working_days_relative) == exp, day


def test_sorting_and_expiry(wh):
    sorting = {r.intake_date: r.sorting for r in wh.sorting_daily.collect()}
    assert sorting == {d("04-11"): 19, d("04-14"): 30, d("04-15"): 20, None: 0}
    days = {r.order_id: r.days_until_expiry for r in wh.live_expiry.collect()}
    assert days == {101: 0, 102: 7, 104: 25, 107: -1}
    e = wh.expiry_kpis.collect()[0]
    assert (e.kritisch_naechste_20_tage, e.warnung_naechste_30_tage, e.kritisch_ohne_kr, e.bereits_expired) == (2, 1, 1, 1)
    assert e.durchschnitt_days_until_expiry == pytest.approx(32 / 3)
    detail = {(r.provider_id, r.expiry_status): r for r in kpis.expiry_detail(wh.expiry, wh.providers).collect()}
    assert detail[(1, "Kritisch (<=20 Tage)")].kritische_order_ids == "101, 102"
    assert detail[(1, "Warnung (<=30 Tage)")].kritische_order_ids is None


def test_orders(spark):
    # made-up orders, one for each way to lose validity; the last one's dates are implausible
    base = dict.fromkeys(c for c, _ in SOURCE_SCHEMAS["order_doc"]) | {"provider_id": 1, "exported": 0, "in_progress": 0, "deleted": 0, "order_id_deleted": 0, "import_type": 1}
    changes = [{}, {"deleted": 1, "exported": 1}, {"order_id_deleted": 1}, {"correction_id": 1}, {"in_progress": 1}, {"exported": 1}, {},
               {"provider_id": 0}, {"payout_date": d("01-01", 1999), "capture_date": d("04-16", 2026), "import_type": 12}]
    rows = [tuple((base | {"order_id": i} | c)[name] for name, _ in SOURCE_SCHEMAS["order_doc"]) for i, c in enumerate(changes, 1)]
    orders = spark.createDataFrame(rows, _schema("order_doc"))
    errors = spark.createDataFrame([(7, "x", None)], _schema("importfehler"))
    got = {r.order_id: r for r in facts.fact_order(orders, errors, AS_OF).collect()}
    assert {i: (r.order_status, r.is_gueltiges_order) for i, r in got.items()} == {
        1: ("Aktiv", 1), 2: ("Deleted", 0), 3: ("Hat deleted Version", 1), 4: ("Correction", 0), 5: ("In progress", 0),
        6: ("exported", 1), 7: ("Aktiv", 0), 9: ("Aktiv", 1)}
    last = got[9]
    assert (last.payout_date, last.auszahlungsdate_key, last.capture_date, last.capture_date_key) == (None, 19000101, d("04-16", 2026), 20260416)
    assert (got[1].import_type_label, last.import_type_label, got[1].correction_id) == ("Scan", "Unknown (12)", 0)


def test_controlling(wh):
    c = wh.controlling.collect()[0]
    assert c.c1_nettosumme_unbestaetigte_kr == Decimal("150.50") and c.c2_count_unbestaetigte_kr == 2
    assert c.summe_0_14_tage == Decimal("100.00") and c.summe_ueber_90_tage == Decimal("50.50")
    assert c.durchschnitt_pro_invoice == 75.25
    assert c.durchschnittliches_alter == pytest.approx(52.5)


def test_dashboard(wh):
    r = wh.dashboard.collect()[0]
    assert (r.wochentag, r.date_formatiert) == ("Mittwoch", "16.04.2025")
    got = (r.e1_last_working_day, r.e2_letzte_3_working_days, r.s1_naechste_3_tage, r.s2_naechste_6_tage, r.s3_gesamt,
           r.d0_heute, r.d1_naechste_3_tage, r.d2_naechste_6_tage, r.d3_gesamt, r.working_days_to_month_end,
           r.expiringe_vo_gesamt, r.d4_expiringe_vo_ohne_kr, r.c1_nettosumme_unbestaetigte_kr,
           r.c2_count_unbestaetigte_kr)
    assert got == (30, 69, 31, 40, 48, 9, 40, 39, 57, 8, 1, 1, Decimal("150.50"), 2)


def test_clean_dates(spark):
    from kontor.functions.dates import clean_dates
    df = spark.createDataFrame([(1, dt.date(1999, 1, 1), dt.date(2025, 1, 2)), (2, None, dt.date(2025, 1, 2)),
                                (3, dt.date(2025, 1, 1), dt.date(2027, 1, 1))], "k int, a date, b date")
    out = {r.k: r for r in clean_dates(df, {"a": "a", "b": "b"}, AS_OF).collect()}
    assert (out[1].a, out[1].a_key, out[1].a_fehlerhaft) == (None, 19000101, 1)
    assert (out[2].a, out[2].a_key, out[2].a_fehlerhaft) == (None, None, 0)
    assert (out[3].b, out[3].b_key, out[3].b_fehlerhaft, out[3].a_key) == (None, 19000101, 1, 20250101)
