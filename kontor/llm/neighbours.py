"""Approximate nearest neighbours: a neighbour graph by NN-descent, searched greedily.

Neighbours of neighbours are likely neighbours. So every node lets the vectors that are linked with it
meet each other, each keeps its best acquaintances, and the lists get better from round to round. A
search does the same for a few vectors only: it visits the best nodes that it knows of, meets their
neighbours, and ends when none of its best nodes is left to visit.

Both are rounds of Spark joins. Nodes are dealt to tasks in chunks; a chunk gets each vector that any of
its nodes needs once, and returns only meetings that improve somebody's list. While all vectors fit in a
task, a few chunks do; beyond that a chunk has as many nodes as their neighbours' vectors allow.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kontor.llm.storage import written

#: Neighbours that a query returns, links of a node, and nodes that a search keeps in view.
NEAREST = 20
LINKS = 32
BEAM = 128
#: Links towards a node that it follows back; of more, a random part is taken each round.
LINKS_BACK = 64
#: The descent ends when a round changes less than this share of all links.
SETTLED = 0.1
#: Numbers that the vectors of one task hold in all, and chunks while every task can have all vectors.
TASK_NUMBERS = 12_000_000
LEAST_CHUNKS = 8
#: Nodes that are compared with each other for the first lists.
START_NODES = 3_000
#: Meetings that a task remembers before it drops all but the best of each vector.
REMEMBERED = 2_000_000
LINK = "a long, b long, score float, fresh boolean"


def best_links(a: np.ndarray, b: np.ndarray, score: np.ndarray, fresh: np.ndarray, most: int) -> tuple[np.ndarray, ...]:
    """The best `most` links of each a, best first; a repeated link counts once, and as seen if any copy was."""
    order = np.lexsort((fresh, b, a))
    a, b, score, fresh = a[order], b[order], score[order], fresh[order]
    once = np.ones(len(a), bool)
    once[1:] = (a[1:] != a[:-1]) | (b[1:] != b[:-1])
    a, b, score, fresh = a[once], b[once], score[once], fresh[once]
    order = np.lexsort((b, -score, a))
    a, b, score, fresh = a[order], b[order], score[order], fresh[order]
    first = np.searchsorted(a, a)
    keep = np.arange(len(a)) - first < most
    return a[keep], b[keep], score[keep], fresh[keep]


def _links(a: np.ndarray, b: np.ndarray, score: np.ndarray, fresh: np.ndarray) -> pa.Table:
    return pa.table({"a": a.astype(np.int64), "b": b.astype(np.int64), "score": score.astype(np.float32), "fresh": fresh.astype(bool)})


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    flat = pa.concat_arrays([c.flatten() for c in column.chunks])
    return flat.to_numpy().reshape(len(column), -1)


def _start(table: pa.Table) -> pa.Table:
    """First lists: the best links among the vectors of a random group."""
    ids, vectors = table["node"].to_numpy(), _matrix(table["vector"]).astype(np.float32)
    parts = []
    for at in range(0, len(ids), 500):
        scores = vectors[at : at + 500] @ vectors.T
        scores[np.arange(len(scores)), at + np.arange(len(scores))] = -np.inf
        most = min(LINKS, len(ids) - 1)
        near = np.argpartition(-scores, most - 1, axis=1)[:, :most] if most else np.zeros((len(scores), 0), int)
        parts.append((np.repeat(ids[at : at + 500], most), ids[near.ravel()], np.take_along_axis(scores, near, axis=1).ravel()))
    a, b, score = (np.concatenate(part) for part in zip(*parts, strict=True))
    return _links(a, b, score, np.ones(len(a)))


def _meet(most: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Let the guests of each node meet: those that ask, with all others, unless both have been there before."""

    def meet(guests: pa.Table, known: pa.Table) -> pa.Table:
        known = known.sort_by("node")
        ids, least = known["node"].to_numpy(), known["least"].to_numpy().copy()
        vectors = _matrix(known["vector"]).astype(np.float32)
        guests = guests.sort_by("hub")
        hub, asks, fresh = (guests[c].to_numpy() for c in ("hub", "asks", "fresh"))
        guest = np.searchsorted(ids, guests["guest"].to_numpy())
        edges = np.append(np.flatnonzero(np.diff(hub, prepend=hub[0] - 1)), len(hub)).tolist()
        found, kept, size = [], [np.zeros(0, np.int64)] * 2 + [np.zeros(0, np.float32)], 0

        def settle() -> None:
            nonlocal kept, found, size
            a, b, score = (np.concatenate([k, *part]) for k, part in zip(kept, zip(*found, strict=True), strict=True)) if found else kept
            a, b, score, _ = best_links(a, b, score, np.ones(len(a), bool), most)
            full = np.flatnonzero(np.arange(len(a)) - np.searchsorted(a, a) == most - 1)
            least[a[full]] = np.maximum(least[a[full]], score[full])
            kept, found, size = [a, b, score], [], 0

        for first, last in zip(edges[:-1], edges[1:], strict=True):
            here, new = guest[first:last], fresh[first:last]
            asking = np.flatnonzero(asks[first:last])
            scores = vectors[here[asking]] @ vectors[here].T
            better = (scores > least[here[asking], None]) & (new[asking, None] | new)
            better &= here[asking, None] != here
            i, j = np.nonzero(better)
            found.append((here[asking[i]], here[j], scores[i, j]))
            size += len(i)
            if size > REMEMBERED:
                settle()
        settle()
        a, b, score = kept
        return _links(ids[a], ids[b], score, np.ones(len(a)))

    return meet


def _keep_best(most: int) -> Callable[[pa.Table], pa.Table]:
    return lambda table: _links(*best_links(*(table[c].to_numpy() for c in ("a", "b", "score", "fresh")), most))


def _dealt(node: str, chunks: int, way: int = 0) -> Column:
    return F.pmod(F.xxhash64(node, F.lit(way)), F.lit(chunks))


def _met(guests: DataFrame, vectors: DataFrame, lists: DataFrame, chunks: int, most: int) -> DataFrame:
    """Links that meetings of guests (hub, guest, asks, fresh) add to the lists (a, b, score, fresh) of those who ask."""
    guests = guests.withColumn("chunk", _dealt("hub", chunks))
    least = lists.groupBy("a").agg(F.when(F.count("*") >= most, F.min("score")).alias("least")).withColumnRenamed("a", "node")
    state = vectors.join(least, "node", "left").withColumn("least", F.coalesce("least", F.lit(float("-inf")).cast("float")))
    needed = guests.select(F.col("chunk").alias("asker"), F.col("guest").alias("node")).distinct().join(state, "node")
    return guests.groupBy("chunk").cogroup(needed.groupBy("asker")).applyInArrow(_meet(most), LINK)


def _improved(lists: DataFrame, met: DataFrame, chunks: int, most: int) -> DataFrame:
    every = lists.withColumn("fresh", F.lit(False)).unionByName(met)
    return written(every.groupBy(_dealt("a", chunks)).applyInArrow(_keep_best(most), LINK))


def _both_ways(graph: DataFrame, turn: int) -> DataFrame:
    """Each node with the nodes that it links to and those that link to it: (hub, guest, fresh)."""
    crowded = graph.groupBy("b").agg(F.count("*").alias("n")).filter(F.col("n") > LINKS_BACK)
    drawn = F.shiftrightunsigned(F.xxhash64("a", "b", F.lit(turn)), 11) / float(1 << 53)
    back = graph.join(crowded, "b", "left").filter(F.col("n").isNull() | (drawn * F.col("n") < LINKS_BACK))
    return graph.select(F.col("a").alias("hub"), F.col("b").alias("guest"), "fresh").union(back.select("b", "a", "fresh"))


def _chunks(vectors: DataFrame) -> tuple[int, int]:
    """How many vectors (node, vector) there are, and into how many chunks their nodes are dealt."""
    nodes, numbers = vectors.agg(F.count("*"), F.sum(F.size("vector"))).first()
    if (numbers or 0) <= TASK_NUMBERS:
        return nodes, LEAST_CHUNKS
    return nodes, 1 + numbers * (LINKS + LINKS_BACK) // TASK_NUMBERS


def neighbour_graph(vectors: DataFrame) -> DataFrame:
    """Link each of the distinct vectors (node, vector) with about its LINKS nearest by inner product: (a, b, score, fresh)."""
    nodes, chunks = _chunks(vectors)
    groups = 1 + nodes // START_NODES
    # two ways of grouping, so that links lead from each group into others
    first = [vectors.groupBy(_dealt("node", groups, way)).applyInArrow(_start, LINK) for way in (1, 2)]
    graph = written(first[0].union(first[1]).groupBy(_dealt("a", chunks)).applyInArrow(_keep_best(LINKS), LINK))
    turn, changed = 0, nodes * LINKS if groups > 1 else 0
    while changed > SETTLED * nodes * LINKS:
        turn += 1
        guests = _both_ways(graph, turn).withColumn("asks", F.lit(True))
        graph = _improved(graph, _met(guests, vectors, graph, chunks, LINKS), chunks, LINKS)
        changed = graph.filter("fresh").count()
    return graph


def search(queries: DataFrame, vectors: DataFrame, graph: DataFrame) -> DataFrame:
    """The best nodes that a greedy search from each of the queries (node) finds, BEAM at most: (a, b, score, fresh)."""
    _, chunks = _chunks(vectors)
    around = written(_both_ways(graph, 0))
    lists = written(graph.join(queries.select(F.col("node").alias("a")), "a", "left_semi").withColumn("fresh", F.lit(True)))
    while not (visits := lists.filter("fresh")).isEmpty():
        visits = visits.select(F.col("b").alias("hub"), F.col("a").alias("guest"))
        hosts = around.join(visits.select("hub").distinct(), "hub", "left_semi").select("hub", "guest", F.lit(False).alias("asks"), F.lit(False).alias("fresh"))
        guests = visits.select("hub", "guest", F.lit(True).alias("asks"), F.lit(True).alias("fresh")).union(hosts)
        lists = _improved(lists, _met(guests, vectors, lists, chunks, BEAM), chunks, BEAM)
    return lists


def nearest_neighbours(vectors: DataFrame, is_query: Column, nearest: int = NEAREST) -> DataFrame:
    """The nearest other rows of each query among vectors (vec_id, embedding), by inner product.

    Returns (query_id, rank, vec_id, score), nearest first and ties by vec_id; score is exact, computed in
    double precision. is_query says which rows are searched for. At least nine in ten of the true
    neighbours are found; all of them in tables of up to START_NODES distinct vectors.

    Vectors that are null, empty or zero, or hold a null or non-finite component, take no part, and neither
    do rows with a null vec_id. A shorter vector counts as having zeros at its end. Repeated vectors are
    searched once and returned under each of their ids. Extra columns are ignored.
    """
    usable = "vec_id is not null and size(vector) > 0 and forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('Infinity')) and exists(vector, x -> x <> 0)"
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vector"), is_query.alias("is_query")).filter(usable)
    longest = rows.agg(F.max(F.size("vector"))).first()[0] or 0
    rows = rows.withColumn("vector", F.concat("vector", F.array_repeat(F.lit(0.0), F.lit(longest) - F.size("vector"))))
    # a row needs one copy more than it returns, since it may be among them itself
    in_order = Window.partitionBy("vector").orderBy("vec_id")
    rows = written(rows.withColumn("node", F.min("vec_id").over(Window.partitionBy("vector"))).withColumn("copy", F.row_number().over(in_order)))
    nodes = rows.filter("copy = 1").select("node", "vector")
    asking = rows.filter("is_query").select("node", F.col("vec_id").alias("query_id"))
    queries = written(asking.select("node").distinct())
    # scores in view are rounded, so twice as many as needed are scored again
    likely = F.row_number().over(Window.partitionBy("a").orderBy(F.desc("score"), "b"))
    short = nodes.select("node", F.col("vector").cast("array<float>").alias("vector"))
    found = search(queries, short, neighbour_graph(short)).withColumn("place", likely).filter(F.col("place") <= 2 * nearest)
    found = found.select("a", "b").union(queries.select("node", "node"))
    left, right = nodes.toDF("a", "left"), nodes.toDF("b", "right")
    product = F.aggregate(F.zip_with("left", "right", lambda x, y: x * y), F.lit(0.0), lambda total, x: total + x)
    scored = found.join(left, "a").join(right, "b").select("a", "b", product.alias("score"))
    copies = rows.filter(F.col("copy") <= nearest + 1).select(F.col("node").alias("b"), "vec_id")
    best = Window.partitionBy("a").orderBy(F.desc("score"), "vec_id")
    scored = scored.join(copies, "b").withColumn("place", F.row_number().over(best)).filter(F.col("place") <= nearest + 1)
    answers = asking.join(scored.withColumnRenamed("a", "node"), "node").filter("vec_id <> query_id")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("place"))
    return answers.withColumn("rank", rank).filter(F.col("rank") <= nearest).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Nearest neighbours of every twentieth embedding among all others."""
    return nearest_neighbours(spark.read.parquet(f"{sf_dir}/embeddings.parquet"), F.col("vec_id") % 20 == 0)
