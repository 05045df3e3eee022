"""Connected components of a link table, by DataFrame joins and aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kontor.llm.storage import saved


def connected_components(links: DataFrame) -> DataFrame:
    """Label each node of links (a, b) with the smallest node that it reaches: (node, component).

    Every round lets each node point at the smallest neighbour it knows of and passes that on to
    its other neighbours, which shortens all paths at once; rounds grow with the logarithm of the
    longest path. Minima are pre-aggregated, so a node with very many links is no bottleneck.
    Links with a null end are ignored; an empty table gives an empty result.
    """
    links = saved(links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        links = saved(_star(_star(links, upward=True), upward=False))
        now = tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % F.lit(1 << 40))).first())
        if now == before:
            break
        before = now
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(links.select("b", "b").distinct())


def _star(links: DataFrame, upward: bool) -> DataFrame:
    """Hang the larger (upward) or smaller neighbours of each node, and itself, under its smallest neighbour."""
    sides = links.union(links.select("b", "a")) if upward else links
    least = sides.groupBy("a").agg(F.min("b").alias("least")).select(F.col("a").alias("node"), F.least("a", "least").alias("least"))
    hung = sides.join(least, sides["a"] == least["node"])
    moved = hung.filter("b > a").select("b", "least") if upward else hung.select("b", "least").union(least)
    return moved.toDF("a", "b").filter("a <> b").distinct()
