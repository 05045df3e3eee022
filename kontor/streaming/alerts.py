"""Streaming host monitor: parse metric lines, raise threshold alerts, apply a per-key cooldown.

The cooldown is the only stateful step. Its state per ``(host, alert_key)`` is the
stamp of the last emitted alert and the numbers of the lines judged so far: eight
bytes for each alert, by which re-shipped copies are told from lines that arrive late.

Sinks write each micro-batch to its own ``batch=<id>`` folder with overwrite,
so a batch replayed after a restart replaces its earlier output instead of
adding to it: together with the checkpoint, every alert lands exactly once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from kontor.operators.logs import epoch_seconds, parse_metrics_log, quarantine_lines, threshold_alerts
from kontor.sources.tables import OPS_SCHEMAS

ALERT_SCHEMA = "host string, alert_key string, ts timestamp_ntz, line_no long, value double"
STATE_SCHEMA = "last_s long, judged binary"
#: Where a line is stored; lines arrive in this order.
ARRIVAL = "_metadata.file_modification_time", "_metadata.file_path", "_metadata.row_index"


def stream_log(spark: SparkSession, location: str, name: str = "metrics_log",
               files_per_trigger: int | None = None) -> DataFrame:
    """A table's parquet files as a stream with the expected schema, oldest file first, and each row's place as ``arrival``."""
    schema = ", ".join(f"{c} {t}" for c, t in OPS_SCHEMAS[name])
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(f"{location.rstrip('/')}/{name}.parquet*").select("*", F.struct(*ARRIVAL).alias("arrival"))


def _cooldown_fn(cooldown: int):
    def judge(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        last_s, judged = state.get if state.exists else (None, b"")
        pdf = pd.concat(list(batches), ignore_index=True).sort_values(["__time", "__file", "__row"])
        pdf = pdf.drop_duplicates("line_no")
        earlier = np.frombuffer(judged, np.int64)
        pdf = pdf[~pdf["line_no"].isin(earlier)]
        keep = []
        for i, s in enumerate(pdf["__s"].tolist()):
            if last_s is None or s < last_s or s - last_s >= cooldown:
                keep.append(i)
                last_s = s
        state.update((last_s, bytes(judged) + pdf["line_no"].to_numpy(np.int64).tobytes()))
        yield pdf.iloc[keep][["host", "alert_key", "ts", "line_no", "value"]]
    return judge


def cooldown_stream(alerts: DataFrame, cooldown: int) -> DataFrame:
    """Emitted alerts of a streaming alert frame, judged per ``(host, alert_key)`` in order of ``arrival``.

    An alert is emitted when its key has no state, when it is older than the
    last emitted one (state from the future fails open and moves back), or
    when ``cooldown`` seconds have passed since the last emitted alert. Of
    alerts with one ``line_no`` only the first to arrive is judged.
    """
    staged = alerts.select("host", "alert_key", "ts", "line_no", "value", epoch_seconds(F.col("ts")).alias("__s"),
                           F.unix_micros("arrival.file_modification_time").alias("__time"),
                           F.col("arrival.file_path").alias("__file"), F.col("arrival.row_index").alias("__row"))
    return staged.groupBy("host", "alert_key").applyInPandasWithState(
        _cooldown_fn(cooldown), ALERT_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout)


def _batch_sink(path: str):
    def write(df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")
    return write


def start_alert_stream(lines: DataFrame, alerts_path: str, checkpoint: str, cooldown: int = 3600) -> StreamingQuery:
    """Parse, threshold and cool down a stream of log lines; append emitted alerts to ``alerts_path``."""
    alerts = threshold_alerts(parse_metrics_log_stream(lines), keep=("arrival",)).where(F.col("level") == "ALERT")
    return (cooldown_stream(alerts, cooldown).writeStream.foreachBatch(_batch_sink(alerts_path))
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def start_quarantine_stream(lines: DataFrame, quarantine_path: str, checkpoint: str) -> StreamingQuery:
    """Append non-metric lines, redacted, to ``quarantine_path``."""
    bad = quarantine_lines(lines).select("host", "line_no", "line")
    return (bad.writeStream.foreachBatch(_batch_sink(quarantine_path))
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def parse_metrics_log_stream(lines: DataFrame) -> DataFrame:
    """:func:`parse_metrics_log` for streams: copies are left to the cooldown state, which skips them."""
    return parse_metrics_log(lines, dedupe=False, keep=("arrival",))


def read_batches(spark: SparkSession, path: str, schema: str = ALERT_SCHEMA) -> DataFrame:
    """Everything a batch sink has written, without its ``batch`` folder column."""
    cols = [c.split()[0] for c in schema.split(",")]
    try:
        return spark.read.schema(schema).parquet(path).select(*cols)
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        # nothing written yet
        return spark.createDataFrame([], schema)
