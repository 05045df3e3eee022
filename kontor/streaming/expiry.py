"""Expiry change feed: merge streamed order ids into the stored expiry fact, batch by batch.

Each micro-batch of changed ids is merged into the current store version and
published as a new version. A batch replayed after a restart merges the same
ids into a store that already holds their recomputed rows, so it changes
nothing; ids delivered twice are recomputed twice with the same result.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from kontor.rules import DEFAULT_RULES, Rules
from kontor.sources.expiry_store import merge_and_publish
from kontor.sources.tables import Sources


def stream_ids(spark: SparkSession, folder: str, files_per_trigger: int | None = None) -> DataFrame:
    """Changed order ids arriving as parquet files in ``folder``."""
    reader = spark.readStream.schema("order_id long")
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(folder)


def start_expiry_change_stream(spark: SparkSession, ids: DataFrame, store_path: str, sources: Sources,
                               as_of: dt.date, checkpoint: str, rules: Rules = DEFAULT_RULES,
                               available_now: bool = True) -> StreamingQuery:
    """Start the feed; each micro-batch publishes one merged store version for ``as_of``."""
    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        merge_and_publish(spark, store_path, batch.select("order_id"), sources, as_of, rules)

    writer = ids.writeStream.foreachBatch(merge_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
