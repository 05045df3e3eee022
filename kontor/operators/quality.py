"""Data quality and migration reconciliation: range checks, count reconciliation, KPI drift, legacy casts."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Plausible inclusive ranges of dashboard measures.
DEFAULT_RANGES = (("e1_last_working_day", 0, 10000), ("s3_gesamt", 0, 50000))


def check_ranges(df: DataFrame, bounds=DEFAULT_RANGES) -> DataFrame:
    """PASS or FAIL per measure of a one-row frame against inclusive bounds; NULL fails."""
    rows = [F.struct(F.lit(m).alias("measure"), F.col(m).cast("bigint").alias("value"),
                     F.lit(lo).cast("bigint").alias("lower"), F.lit(hi).cast("bigint").alias("upper"))
            for m, lo, hi in bounds]
    out = df.select(F.explode(F.array(*rows)).alias("r")).select("r.*")
    ok = F.col("value").between(F.col("lower"), F.col("upper"))
    return out.withColumn("status", F.when(ok, F.lit("PASS")).otherwise(F.lit("FAIL")))


def table_counts(frames: dict[str, DataFrame]) -> DataFrame:
    """``(table_name, row_count)`` of several frames, computed in one union of global counts."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
             for name, df in frames.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def reconcile_counts(left: dict[str, DataFrame], right: dict[str, DataFrame]) -> DataFrame:
    """Row counts per table in two systems side by side; one-sided tables get NULLs."""
    lc = table_counts(left).withColumnRenamed("row_count", "left_count")
    rc = table_counts(right).withColumnRenamed("row_count", "right_count")
    return (lc.join(rc, "table_name", "full_outer")
            .withColumn("difference", F.col("left_count") - F.col("right_count")))


def differing_ranges(left: DataFrame, right: DataFrame, key: str, size: int = 100_000) -> DataFrame:
    """Ranges of ``size`` key values in which two tables with the same columns differ: (part), numbered by key.

    Each range is reduced to its row count and two sums of row hashes, which don't depend on the order of rows.
    """
    def prints(df: DataFrame, side: str) -> DataFrame:
        # hashing skips NULLs, so their places are hashed as well
        columns = [c for name in sorted(df.columns) for c in (F.col(name), F.isnull(name))]
        sums = [F.sum(F.xxhash64(F.lit(seed), *columns).cast("decimal(38,0)")) for seed in (1, 2)]
        return df.groupBy(F.floor(F.col(key) / size).alias("part")).agg(F.struct(F.count("*"), *sums).alias(side))

    both = prints(left, "left_print").join(prints(right, "right_print"), "part", "full_outer")
    return both.where(~F.col("left_print").eqNullSafe(F.col("right_print"))).select("part")


def content_differences(left: dict[str, DataFrame], right: dict[str, DataFrame], size: int = 100_000) -> DataFrame:
    """Every row and column that differs between two systems: (table_name, row_key, difference, column_name).

    Rows pair by their table's first column, whose values are unique. ``difference`` is ``missing`` (only left),
    ``extra`` (only right) or ``changed``, with one row for each differing column. NULL equals NULL. Fingerprints
    find the key ranges that differ, and only these are compared row by row.
    """
    parts = []
    for name, old in left.items():
        new, (key, *columns) = right[name].select(*old.columns), old.columns
        ranges = differing_ranges(old, new, key, size)
        place = F.floor(F.col(key) / size)
        a, b = (df.withColumn("part", place).join(ranges, "part", "left_semi").select(F.col(key).alias("row_key"), F.struct(*columns).alias(side))
                for df, side in ((old, "old"), (new, "new")))
        changed = F.array_compact(F.array(*(F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), F.lit(c)) for c in columns)))
        kind = F.when(F.col("new").isNull(), "missing").when(F.col("old").isNull(), "extra").otherwise("changed")
        rows = a.join(b, "row_key", "full_outer").select("row_key", kind.alias("difference"), changed.alias("changed"))
        named = F.explode(F.when(F.col("difference") == "changed", F.col("changed")).otherwise(F.array(F.lit(key))))
        parts.append(rows.select(F.lit(name).alias("table_name"), F.col("row_key").cast("bigint"), "difference", named.alias("column_name")))
    return reduce(DataFrame.unionByName, parts)


def _long(df: DataFrame, date_col: str, measures: list[str], value: str) -> DataFrame:
    return (df.where(F.col(date_col).isNotNull())
            .select(F.col(date_col), *[F.col(m).cast("bigint").alias(m) for m in measures])
            .unpivot(date_col, measures, "kpi", value))


def kpi_drift(old: DataFrame, new: DataFrame, date_col: str, measures: list[str],
              watch: float = 2.0, alert: float = 5.0, rollback: float = 10.0) -> DataFrame:
    """Percentage drift per day and KPI between an old and a new system.

    ``drift_pct = 100 * |new - old| / |old|``; ALERT when a side is missing, when
    old is 0 and new is not, or above ``alert``; WATCH above ``watch``; else OK.
    ``rollback`` is set when the drift exceeds ``rollback`` on this day and on
    the previous day present for the same KPI. The window is partitioned by KPI
    and holds one row per day.
    """
    j = _long(old, date_col, measures, "old_value").join(_long(new, date_col, measures, "new_value"),
                                                          [date_col, "kpi"], "full_outer")
    o, n = F.col("old_value"), F.col("new_value")
    drift = F.when(o.isNotNull() & n.isNotNull() & (o != 0), 100.0 * F.abs(n - o) / F.abs(o))
    missing = o.isNull() | n.isNull()
    status = (F.when(missing | ((o == 0) & (n != 0)) | (F.col("drift_pct") > alert), F.lit("ALERT"))
              .when(F.col("drift_pct") > watch, F.lit("WATCH")).otherwise(F.lit("OK")))
    high = F.coalesce(F.col("drift_pct") > rollback, F.lit(False))
    prev_high = F.lag(high, 1, False).over(Window.partitionBy("kpi").orderBy(date_col))
    return (j.withColumn("drift_pct", drift.cast("double"))
            .select(date_col, "kpi", "old_value", "new_value", "drift_pct", status.alias("status"),
                    (high & prev_high).alias("rollback")))


def money_text_to_decimal(col: Column, precision: int = 19, scale: int = 4) -> Column:
    """Money text such as ``-$1,234.50`` as a decimal: currency signs and group separators removed."""
    return F.translate(col, "$,", "").cast(f"decimal({precision},{scale})")


def conform_legacy(df: DataFrame, type_map: dict[str, str], money_cols: tuple[str, ...] = ()) -> DataFrame:
    """Cast an imported legacy table to target types; money columns are cleaned first.

    ``type_map`` maps output column to ``source_column:type``.
    """
    cols = []
    for out, spec in type_map.items():
        src, typ = spec.split(":", 1)
        if src in money_cols:
            cols.append(F.translate(F.col(src), "$,", "").cast(typ).alias(out))
        else:
            cols.append(F.col(src).cast(typ).alias(out))
    return df.select(*cols)


def acceptance_report(counts: DataFrame, drift: DataFrame, ranges: DataFrame) -> DataFrame:
    """Migration acceptance: failures of the count, KPI-agreement and range checks, PASS when 0."""
    parts = [
        counts.agg(F.count_if(F.coalesce(F.col("difference") != 0, F.lit(True))).alias("failures"))
        .select(F.lit("row_counts").alias("check"), "failures"),
        drift.agg(F.count_if(F.col("status") != "OK").alias("failures"))
        .select(F.lit("kpi_agreement").alias("check"), "failures"),
        ranges.agg(F.count_if(F.col("status") == "FAIL").alias("failures"))
        .select(F.lit("ranges").alias("check"), "failures"),
    ]
    out = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return out.withColumn("status", F.when(F.col("failures") == 0, F.lit("PASS")).otherwise(F.lit("FAIL")))


#: Parent table and key, with the columns that refer to it.
REFERENCES = {
    ("provider", "provider_id"): (("order_doc", "provider_id"), ("order_intake", "provider_id"),
                                  ("provider_group_assignment", "provider_id"), ("invoice_provider", "provider_id")),
    ("counterparty", "counterparty_id"): (("order_doc", "counterparty_id"),),
    ("customer_master", "customer_id"): (("order_doc", "customer_id"),),
    ("invoice_provider", "invoice_provider_id"): (("order_doc", "invoice_provider_id"),),
    ("invoice_insurer", "invoice_insurer_id"): (("order_doc", "invoice_insurer_id"), ("zusatzposition", "invoice_insurer_id")),
    ("order_doc", "order_id"): (("order_line", "order_id"), ("importfehler", "order_id")),
    ("order_line", "order_line_id"): (("appointment", "order_line_id"),),
    ("service_type", "service_type_id"): (("provider", "service_type_id"),),
}
BUSINESS_DATES = (("order_doc", "payout_date"), ("order_doc", "capture_date"),
                  ("order_intake", "intake_date"), ("order_intake", "invoice_print_date"))


def warehouse_quality(tables: dict[str, DataFrame], as_of: dt.date) -> DataFrame:
    """Dangling references and implausible dates: one row per column with its NULL, checked and bad rows.

    References are counted per value before they meet the parent's keys, so a frequent value is one
    row of the join. Dates are plausible from 2000-01-01 to a year after ``as_of``.
    """
    def report(table: str, column: str, check: str, rows: DataFrame, bad: Column) -> DataFrame:
        def total(condition: Column) -> Column:
            return F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0)).cast("bigint")

        value = F.col("value")
        return rows.agg(total(value.isNull()).alias("null_rows"), total(value.isNotNull()).alias("checked_rows"),
                        total(value.isNotNull() & bad).alias("bad_rows")).select(
            F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), F.lit(check).alias("check"),
            "null_rows", "checked_rows", "bad_rows")

    def counted(table: str, column: str) -> DataFrame:
        return tables[table].groupBy(F.col(column).alias("value")).agg(F.count("*").alias("n"))

    reports = []
    for (parent, key), columns in REFERENCES.items():
        keys = tables[parent].select(F.col(key).alias("value"), F.lit(True).alias("known")).distinct()
        reports += [report(t, c, "orphan", counted(t, c).join(keys, "value", "left"), F.col("known").isNull()) for t, c in columns]
    plausible = F.col("value").between(F.lit(dt.date(2000, 1, 1)), F.add_months(F.lit(as_of), 12))
    reports += [report(t, c, "implausible_date", counted(t, c), ~plausible) for t, c in BUSINESS_DATES]
    return reduce(DataFrame.unionByName, reports)
