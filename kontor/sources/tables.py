"""The input schema of the warehouse and the reader that enforces it.

Each source table is read by name from a location (a folder of ``<name>.parquet``
datasets) or from the session catalog, every expected column is cast to its
expected type, and a missing table or column fails with an error naming it.
Extra columns are dropped, so later scans prune them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column types of the ten source tables, in schema order.
SOURCE_SCHEMAS: dict[str, tuple[tuple[str, str], ...]] = {
    "order_doc": (
        ("order_id", "bigint"), ("provider_id", "bigint"), ("customer_id", "bigint"),
        ("counterparty_id", "bigint"), ("invoice_provider_id", "bigint"), ("invoice_insurer_id", "bigint"),
        ("invoice_customer_id", "bigint"), ("payout_date", "date"), ("capture_date", "date"),
        ("import_type", "int"), ("exported", "int"), ("in_progress", "int"), ("deleted", "int"),
        ("correction_id", "bigint"), ("altid", "bigint"), ("order_id_deleted", "bigint"),
    ),
    "order_intake": (
        ("order_intakeid", "bigint"), ("provider_id", "bigint"), ("count_orders", "int"),
        ("intake_date", "date"), ("invoice_print_date", "date"),
    ),
    "order_line": (("order_line_id", "bigint"), ("order_id", "bigint")),
    "appointment": (("event_id", "bigint"), ("order_line_id", "bigint"), ("datum", "timestamp_ntz")),
    "provider": (
        ("provider_id", "bigint"), ("customer_no", "string"), ("company_name", "string"),
        ("contact_person", "string"), ("service_type_id", "int"), ("source_system_id", "int"),
        ("do_not_capture_flag", "int"),
    ),
    "provider_group_assignment": (("provider_id", "bigint"), ("provider_group_id", "int")),
    "counterparty": (("counterparty_id", "bigint"), ("account_class", "string"), ("name", "string")),
    "invoice_insurer": (
        ("invoice_insurer_id", "bigint"), ("rnr", "string"), ("datum", "timestamp_ntz"), ("status", "int"),
        ("net_amount", "decimal(18,2)"), ("istdeleted", "int"), ("correction_id", "bigint"),
    ),
    "importfehler": (("order_id", "bigint"), ("error_text", "string"), ("logged_at", "timestamp_ntz")),
    "zusatzposition": (("invoice_insurer_id", "bigint"), ("position_text", "string"), ("amount", "decimal(18,2)")),
}

# Operations tables read by the log and link jobs.
OPS_SCHEMAS: dict[str, tuple[tuple[str, str], ...]] = {
    "metrics_log": (("host", "string"), ("line_no", "bigint"), ("line", "string")),
    "process_samples": (("host", "string"), ("ts", "timestamp_ntz"), ("pid", "bigint"), ("process", "string"),
                        ("cpu", "double"), ("mem", "double")),
    "doc_files": (("path", "string"), ("text", "string")),
}

# Billing tables that the dashboard does without; jobs that need one read it by name.
BILLING_SCHEMAS: dict[str, tuple[tuple[str, str], ...]] = {
    "invoice_provider": (("invoice_provider_id", "bigint"), ("provider_id", "bigint"), ("gross_amount", "decimal(18,2)")),
    "customer_master": (("customer_id", "bigint"), ("last_name", "string"), ("first_name", "string")),
    "service_type": (("service_type_id", "int"), ("nummer", "int")),
}


class SourceSchemaError(ValueError):
    """A source table or one of its expected columns is missing."""


def table_path(location: str, name: str) -> str:
    return f"{location.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, location: str | None, name: str) -> DataFrame:
    """One table as stored: ``<location>/<name>.parquet``, or the catalog table when location is None."""
    try:
        if location is None:
            return spark.table(name)
        return spark.read.parquet(table_path(location, name))
    except Exception as exc:  # the reader raises several exception types for a missing path
        raise SourceSchemaError(f"source table {name!r} cannot be read: {exc}") from exc


def conform(df: DataFrame, name: str, schema: tuple[tuple[str, str], ...]) -> DataFrame:
    """Cast the expected columns to their types; fail naming any missing column.

    One ``selectExpr`` call builds the whole projection, and columns already
    stored with the expected type are passed through uncast.
    """
    stored = {f.name.lower(): f for f in df.schema.fields}
    missing = [col for col, _ in schema if col not in stored]
    if missing:
        raise SourceSchemaError(f"source table {name!r} lacks column(s): {', '.join(missing)}")
    exprs = []
    for col, typ in schema:
        field = stored[col]
        same = field.dataType.simpleString() == typ
        exprs.append(f"`{field.name}` AS `{col}`" if same else f"CAST(`{field.name}` AS {typ}) AS `{col}`")
    return df.selectExpr(*exprs)


def read_table(spark: SparkSession, location: str | None, name: str) -> DataFrame:
    """A source, operations or billing table, typed to its schema."""
    schema = (SOURCE_SCHEMAS | OPS_SCHEMAS | BILLING_SCHEMAS).get(name)
    if schema is None:
        raise SourceSchemaError(f"no schema for table {name!r}")
    return conform(read_raw(spark, location, name), name, schema)


class Sources:
    """The ten typed source tables of the warehouse; those that aren't given are read when first used."""

    def __init__(self, read: Callable[[str], DataFrame] | None = None, **frames: DataFrame):
        self._read = read
        self._frames = frames

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SOURCE_SCHEMAS:
            raise AttributeError(name)
        if name not in self._frames:
            if self._read is None:
                raise SourceSchemaError(f"source table {name!r} is missing")
            self._frames[name] = self._read(name)
        return self._frames[name]

    def items(self):
        return [(name, getattr(self, name)) for name in SOURCE_SCHEMAS]

    def replace(self, **frames: DataFrame) -> "Sources":
        return Sources(self._read, **(self._frames | frames))


def open_sources(spark: SparkSession, location: str | None) -> Sources:
    """The source tables of a location, each read and typed when it is first used."""
    return Sources(lambda name: read_table(spark, location, name))


def load_sources(spark: SparkSession, location: str | None) -> Sources:
    """Read and type all ten source tables; fails on the first missing table or column."""
    return Sources(**{name: read_table(spark, location, name) for name in SOURCE_SCHEMAS})


def source_row_counts(sources: Sources) -> DataFrame:
    """One row per source table: ``table_name`` and ``row_count`` (every stored row).

    The counts come from one union of per-table global counts, so Spark runs the
    ten scans in a single job and each count only reads parquet footers/row groups.
    """
    frames = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
              for name, df in sources.items()]
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out
