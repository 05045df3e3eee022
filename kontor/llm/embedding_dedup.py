"""Near-equal embeddings, found by spherical-cap filters.

A filter is a direction; it holds the vectors that lean towards it by more than a threshold. The
directions come from a random product code: the space is turned at random and cut into a few blocks,
each with its own short list of directions, and every choice of one from each block is a filter. So
very many filters exist, yet all that a vector exceeds are listed quickly, best directions first.
Vectors that share a filter are compared exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kontor.llm.components import connected_components
from kontor.llm.storage import saved

LINKED_COSINE = 0.98
BLOCKS = 3
#: Filters for each vector of the most common label; from this follows how many directions a block has.
FILTERS_FOR_VECTOR = 50
#: How many filters a random vector passes on average, and how many of its best it joins at least.
FILTERS = 24
LEAST_FILTERS = 12
#: Random vectors from which the threshold of the filters is set.
TRIALS = 50
#: Vectors that are compared at once; a filter with more is cut into parts that meet pair by pair.
PART_ROWS = 1_000


class ProductCode:
    """Random filter directions for vectors of one dimension; the same for every task."""

    def __init__(self, dimension: int, directions: int):
        self.directions = directions
        rng = np.random.default_rng(dimension)
        self.turn = np.linalg.qr(rng.normal(size=(dimension, dimension)))[0]
        self.cuts = np.linspace(0, dimension, min(BLOCKS, dimension) + 1).astype(int)
        self.codes = []
        for a, b in zip(self.cuts[:-1], self.cuts[1:], strict=True):
            code = rng.normal(size=(directions, b - a))
            self.codes.append(code / np.linalg.norm(code, axis=1, keepdims=True))
        trial = rng.normal(size=(TRIALS, dimension))
        leanings = self._leanings(trial / np.linalg.norm(trial, axis=1, keepdims=True))
        most = TRIALS * FILTERS
        best = np.concatenate([self._best([part[row] for part in leanings], most)[1] for row in range(TRIALS)])
        self.threshold = np.sort(best)[-min(most, len(best))]

    def _leanings(self, unit: np.ndarray) -> list[np.ndarray]:
        turned = unit @ self.turn
        return [turned[:, a:b] @ code.T for a, b, code in zip(self.cuts[:-1], self.cuts[1:], self.codes, strict=True)]

    def _best(self, own: list[np.ndarray], count: int) -> tuple[np.ndarray, np.ndarray]:
        """The filters that one vector leans towards most, and its sums for them.

        The best choices over some blocks extend the best choices over fewer, so only these are kept.
        """
        ids, sums = np.zeros(1, np.int64), np.zeros(1)
        for part in own:
            top = np.argsort(-part, kind="stable")[:count]
            sums = (sums[:, None] + part[top][None, :]).ravel()
            ids = (ids[:, None] * self.directions + top[None, :]).ravel()
            if len(sums) > count:
                kept = np.argpartition(-sums, count - 1)[:count]
                ids, sums = ids[kept], sums[kept]
        return ids, sums

    def _exceeded(self, own: list[np.ndarray]) -> np.ndarray:
        """All filters that one vector exceeds.

        Block by block, each choice is extended by just those directions with which the best remaining
        ones still lift it over the threshold. They are a head of the sorted directions, so the work
        follows the number of choices kept, not the number of filters.
        """
        ids, sums = np.zeros(1, np.int64), np.zeros(1)
        for k, part in enumerate(own):
            order = np.argsort(-part, kind="stable")
            least = self.threshold - sum(rest.max() for rest in own[k + 1 :]) - sums
            heads = np.searchsorted(-part[order], -least, side="right")
            source = np.repeat(np.arange(len(sums)), heads)
            place = np.arange(len(source)) - np.repeat(np.cumsum(heads) - heads, heads)
            sums = sums[source] + part[order][place]
            ids = ids[source] * self.directions + order[place]
        return ids

    def decode(self, unit: np.ndarray) -> list[np.ndarray]:
        """The sorted filters that each vector exceeds, and at any rate its LEAST_FILTERS best ones."""
        leanings, out = self._leanings(unit), []
        for row in range(len(unit)):
            own = [part[row] for part in leanings]
            ids = self._exceeded(own)
            if len(ids) < LEAST_FILTERS:
                ids = self._best(own, LEAST_FILTERS)[0]
            out.append(np.sort(ids))
        return out


def _units(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    vectors = flat.reshape(len(column), -1)
    return vectors, vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _filters(batches: Iterator[pa.RecordBatch], directions: int) -> Iterator[pa.RecordBatch]:
    codes: dict[int, ProductCode] = {}
    for batch in batches:
        sizes = np.array([len(v) for v in batch["embedding"]])
        for size in np.unique(sizes):
            rows = batch.filter(pa.array(sizes == size))
            if int(size) not in codes:
                codes[int(size)] = ProductCode(int(size), directions)
            code = codes[int(size)]
            for at in range(0, len(rows), 2_000):
                part = rows.slice(at, 2_000)
                found = code.decode(_units(part["embedding"])[1])
                yield pa.RecordBatch.from_arrays([*(part[c] for c in ("label", "vec_id", "copies", "embedding")), pa.array(found, pa.list_(pa.int64()))], ["label", "vec_id", "copies", "embedding", "filters"])


def _compare(table: pa.Table) -> pa.Table:
    """Links among the vectors of one filter, or between two parts of it.

    A pair that shares several filters counts in the first of them alone. Returned are each vector's
    number of links, and enough of the links to keep linked vectors connected.
    """
    key, left_part, right_part = (table[c][0].as_py() for c in ("filter", "low", "high"))
    rows = table.combine_chunks()
    part = rows["part"].to_numpy()
    _, unit = _units(rows["embedding"].combine_chunks())
    ids, copies = rows["vec_id"].to_numpy(), rows["copies"].to_numpy()
    left, right = np.flatnonzero(part == left_part), np.flatnonzero(part == right_part)
    close = unit[left] @ unit[right].T >= LINKED_COSINE
    if left_part == right_part:
        close = np.triu(close, 1)
    earlier = _earlier(rows["filters"].combine_chunks(), key)
    first = close & ~(earlier[left] @ earlier[right].T > 0)
    a, b = (side[at] for side, at in zip((left, right), np.nonzero(close), strict=True))
    links = np.zeros(len(ids), np.int64)
    links[left] += first @ copies[right]
    links[right] += copies[left] @ first
    root = np.arange(len(ids))
    while len(a):
        least = np.minimum(root[a], root[b])
        before = root.copy()
        np.minimum.at(root, a, least)
        np.minimum.at(root, b, least)
        if (root == before).all():
            break
    tied = np.flatnonzero((links > 0) | (root != np.arange(len(ids))))
    return pa.table({"vec_id": ids[tied], "links": links[tied], "near": ids[root[tied]]})


def _earlier(filters: pa.ListArray, key: int) -> np.ndarray:
    """Which filters before this one each vector passes; only those that several of them pass matter."""
    owner = np.repeat(np.arange(len(filters)), filters.value_lengths().to_numpy())
    passed = filters.flatten().to_numpy()
    known, place, count = np.unique(passed, return_inverse=True, return_counts=True)
    shared = (count > 1) & (known < key)
    number = np.cumsum(shared) - 1
    out = np.zeros((len(filters), int(shared.sum())), np.float32)
    out[owner[shared[place]], number[place[shared[place]]]] = 1
    return out


def near_embeddings(vectors: DataFrame) -> DataFrame:
    """Link vectors (vec_id, embedding, label) of equal label and a cosine of 0.98 or more.

    Returns (vec_id, n_links, component_id, kept): how many other vectors are linked directly, the
    smallest vec_id reachable by links, and whether that is the vector itself. Vectors that are null,
    empty or zero, hold a null or non-finite component, or have no label, link with nothing. Rows with
    a null vec_id are left out; vectors of different lengths are never linked; repeated rows count as vectors of their own. Extra columns are ignored.

    Exact copies are compared once. About one linked pair in many thousands shares no filter and
    would be missed; links that are returned are exact.
    """
    vectors = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"), F.col("label").cast("string").alias("label")).filter("vec_id is not null")
    vectors = vectors.withColumn("label", F.concat(F.size("embedding").cast("string"), F.lit(" "), "label"))
    usable = F.expr("label is not null and size(embedding) > 0 and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('Infinity')) and exists(embedding, x -> x <> 0)")
    sound = vectors.filter(usable)
    groups = saved(sound.groupBy("label", "embedding").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies")))
    most = groups.groupBy("label").count().agg(F.max("count")).first()[0] or 1
    directions = max(8, math.ceil((FILTERS_FOR_VECTOR * most) ** (1 / BLOCKS)))
    filtered = saved(groups.mapInArrow(lambda batches: _filters(batches, directions), "label string, vec_id long, copies long, embedding array<double>, filters array<long>"))
    members = filtered.select("label", "vec_id", F.explode("filters").alias("filter"))
    parts = members.groupBy("label", "filter").agg(F.count("*").alias("n")).filter("n > 1").withColumn("parts", F.ceil(F.col("n") / PART_ROWS))
    placed = members.join(parts, ["label", "filter"]).withColumn("part", F.pmod(F.xxhash64("vec_id"), "parts"))
    meets = F.explode(F.transform(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1), lambda other: F.struct(F.least("part", other).alias("low"), F.greatest("part", other).alias("high"))))
    placed = placed.withColumn("pair", meets).select("label", "vec_id", "filter", "part", "pair.low", "pair.high")
    compared = placed.join(filtered.drop("label"), "vec_id").groupBy("label", "filter", "low", "high").applyInArrow(_compare, "vec_id long, links long, near long")
    found = saved(compared.groupBy("vec_id", "near").agg(F.sum("links").alias("links")))
    components = connected_components(found.select(F.col("vec_id").alias("a"), F.col("near").alias("b")))
    links = found.groupBy("vec_id").agg(F.sum("links").alias("links"))
    groups = groups.join(links, "vec_id", "left").join(components.withColumnRenamed("node", "vec_id"), "vec_id", "left")
    groups = groups.select("label", "embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "vec_id").alias("component_id"))
    joined = sound.join(groups, ["label", "embedding"]).select("vec_id", "n_links", "component_id")
    alone = vectors.filter(~F.coalesce(usable, F.lit(False))).select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return joined.union(alone).withColumn("kept", F.col("vec_id") == F.col("component_id"))


def embedding_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate groups of the whole embedding table."""
    return near_embeddings(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
