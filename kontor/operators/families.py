"""Correction families: orders that are connected by corrections, however long the chain."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kontor.session import new_run_dir


def correction_links(order_doc: DataFrame) -> DataFrame:
    """Pairs (low, high) of orders of which one names the other as corrected or as its deleted version."""
    named = F.explode(F.array("correction_id", "order_id_deleted"))
    pairs = order_doc.select("order_id", named.alias("other")).where("other <> 0 AND other <> order_id")
    known = pairs.join(order_doc.select(F.col("order_id").alias("other")), "other", "left_semi")
    return known.select(F.least("order_id", "other").alias("low"), F.greatest("order_id", "other").alias("high")).distinct()


def lowest_reachable(links: DataFrame) -> DataFrame:
    """The lowest id that each id reaches over links (low, high): (id, lowest), for ids above their lowest one.

    In turns, each id hands its lowest neighbour to all higher neighbours, and then to all lower ones. This
    shortens every path at once, so the rounds grow with the logarithm of the longest chain. Each round is
    written to the shared work folder.
    """
    spark = links.sparkSession
    run = new_run_dir(spark, "families")

    def stored(df: DataFrame) -> DataFrame:
        path = f"{run}/{uuid.uuid4().hex}"
        df.write.parquet(path)
        return spark.read.parquet(path)

    links, before = stored(links), None
    while True:
        both = links.union(links.select("high", "low")).toDF("id", "other")
        lowest = both.groupBy("id").agg(F.min("other").alias("lowest")).withColumn("lowest", F.least("id", "lowest"))
        raised = both.where("other > id").join(lowest, "id").select(F.col("lowest").alias("low"), F.col("other").alias("high")).distinct()
        under = raised.groupBy("high").agg(F.min("low").alias("lowest"))
        hung = raised.join(under, "high")
        links = stored(hung.select(F.col("lowest").alias("low"), "high").union(hung.where("low > lowest").select("lowest", "low")).distinct())
        state = links.agg(F.count("*"), F.sum(F.xxhash64("low", "high").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("high").alias("id"), F.col("low").alias("lowest"))
        before = state


def correction_families(order_doc: DataFrame) -> DataFrame:
    """Every order with the original and the latest version of its family, and how many orders that has.

    Orders are linked where one names the other in ``correction_id`` or ``order_id_deleted``; 0, NULL, an
    order's own id and unknown ids link nothing. An order without links is a family of its own.
    """
    reached = lowest_reachable(correction_links(order_doc)).withColumnRenamed("id", "order_id")
    orders = order_doc.select("order_id").join(reached, "order_id", "left").select("order_id", F.coalesce("lowest", "order_id").alias("original_id"))
    families = orders.groupBy("original_id").agg(F.max("order_id").alias("latest_id"), F.count("*").alias("family_size"))
    return orders.join(families, "original_id").select("order_id", "original_id", "latest_id", "family_size")
