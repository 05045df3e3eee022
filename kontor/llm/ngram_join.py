"""Documents whose word shingles overlap: an exact, size-aware Jaccard join.

Shingle sets are joined in two ways, by size. Small sets are light: every subset of the size that a
partner must share is enumerated, and equal subsets meet. Large sets are heavy: they scan the
inverted lists of their rarest shingles, of which a partner must share at least one. The boundary
between them is the size up to which subsets cost fewer rows than lists.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kontor.llm import exchange
from kontor.llm.components import connected_components
from kontor.llm.spans import PLACES, block_words, mix, shingle_sets, text_blocks
from kontor.llm.storage import saved

#: Sets above this size have too many subsets to be light at any price.
LARGEST_LIGHT = 12
BUCKET_CHUNKS = 2
SETS = "doc_id long, n_shingles long, own long, content long, grams array<long>, rare array<long>, scan_cost long"


def shared_at_least(size: int) -> int:
    """Shingles that any partner of a set of this size has in common with it: three quarters, rounded up."""
    return (3 * size + 3) // 4


def _key(grams: np.ndarray, buckets: int) -> np.ndarray:
    return (grams >> np.uint64(32)) | ((grams & np.uint64(0xFFFFFFFF)) % np.uint64(buckets) << np.uint64(32))


def _count(table: pa.Table, buckets: int) -> pa.Table:
    """Send in how many documents of this chunk each shingle occurs."""
    grams = [s for _, _, data, offsets in text_blocks(table["text"]) for s in shingle_sets(block_words(data, offsets))]
    keys, counts = np.unique(_key(np.concatenate(grams), buckets), return_counts=True)
    return exchange.send(table["chunk"][0].as_py(), keys.astype(np.uint32), counts, (keys >> np.uint64(32)).astype(np.int64))


def _select(docs: pa.Table, answers: pa.Table, buckets: int) -> pa.Table:
    """Keep the shingle sets that can have a partner, each with its rarest shingles.

    Shingles of one document alone can't be shared, so a set with more than a quarter of them is out.
    """
    known, totals = exchange.answered(answers, "uint32")
    rows = []
    for first, _, data, offsets in text_blocks(docs["text"]):
        for at, grams in enumerate(shingle_sets(block_words(data, offsets)), first):
            found = exchange.look_up(_key(grams, buckets), known, totals, 1)
            need, size = shared_at_least(len(grams)), len(grams)
            own = int((found == 1).sum())
            if not size or size - own < need:
                rows.append((at, size, own, None, None, None, None))
                continue
            order = np.lexsort((grams, found))[own : size - need + 1]
            content = int(mix(grams).sum(dtype=np.uint64).astype(np.int64))
            rows.append((at, size, own, content, grams.view(np.int64), grams[order].view(np.int64), int(found[order].sum())))
    at, *columns = zip(*rows, strict=True) if rows else [[]] * 7
    types = [pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.int64()]
    names = ["n_shingles", "own", "content", "grams", "rare", "scan_cost"]
    arrays = {name: pa.array(list(column), kind) for name, column, kind in zip(names, columns, types, strict=True)}
    return pa.table({"doc_id": docs["doc_id"].take(pa.array(at, pa.int64()))} | arrays)


def shingle_table(docs: DataFrame) -> DataFrame:
    """One row per document of (doc_id, text): its set size, and its set if it can have a partner."""
    chunked, chunks = exchange.with_chunks(docs)
    buckets = 1 + chunks // BUCKET_CHUNKS
    sent = chunked.groupBy("chunk").applyInArrow(lambda docs: _count(docs, buckets), exchange.SENT)
    both = chunked.groupBy("chunk").cogroup(exchange.totals(sent, "uint32").groupBy("chunk"))
    return both.applyInArrow(lambda docs, answers: _select(docs, answers, buckets), SETS)


def light_subset_rows(size: int) -> int:
    """How many subsets a set of this size enumerates."""
    return sum(1 for need in _subset_sizes(size) for _ in combinations(range(size), need))


def _subset_sizes(size: int) -> list[int]:
    """What the set shares with a partner of its own size or of any larger size that can be one."""
    return sorted({shared_at_least(larger) for larger in range(size, 4 * size // 3 + 1)})


def light_boundary(sets: DataFrame) -> int:
    """The set size up to which subsets cost fewer rows than inverted lists do."""
    small = sets.filter(F.col("n_shingles") <= LARGEST_LIGHT).groupBy("n_shingles")
    cost = {r["n_shingles"]: (r["sets"], r["scan"]) for r in small.agg(F.count("*").alias("sets"), F.sum("scan_cost").alias("scan")).collect()}
    saving, total = {0: 0}, 0
    for size in range(1, LARGEST_LIGHT + 1):
        sets_of_size, scan = cost.get(size, (0, 0))
        total += scan - sets_of_size * light_subset_rows(size)
        saving[size] = total
    return max(saving, key=lambda size: (saving[size], -size))


def _subsets(batches):
    for batch in batches:
        ids, keys = [], []
        for doc, grams in zip(batch["doc_id"].to_pylist(), batch["grams"].to_pylist(), strict=True):
            values = np.array(grams, np.int64).view(np.uint64)
            for need in _subset_sizes(len(values)):
                chosen = np.array(list(combinations(range(len(values)), need)))
                places = np.resize(PLACES, need) + np.arange(need, dtype=np.uint64)
                keys.append(mix((mix(values[chosen]) * places).sum(axis=1, dtype=np.uint64)))
                ids.append(np.full(len(chosen), doc))
        if ids:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(keys).view(np.int64)), pa.array(np.concatenate(ids))], ["key", "doc"])


def linked(left: str, right: str) -> Column:
    """Whether 100 times the intersection reaches 75 times the union of two shingle arrays."""
    return F.expr(f"7 * size(array_intersect({left}, {right})) >= 3 * (size({left}) + size({right}))")


def _verified(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs (a, b) that are truly linked; sizes are compared before any set is fetched."""
    right = sets.select(F.col("doc_id").alias("b"), F.col("grams").alias("grams_b"))
    left = sets.select(F.col("doc_id").alias("a"), F.col("grams").alias("grams_a"))
    return pairs.join(right, "b").join(left, "a").filter(linked("grams_a", "grams_b")).select("a", "b")


def _comparable() -> Column:
    """Whether two sets whose first common shingle is this one still have enough left to share.

    `left` counts a set's shingles from this one on, rarest first. A linked pair passes in the list
    of its first common shingle; sets that share one long passage and little else don't.
    """
    return F.expr("7 * least(left_a, left_b) >= 3 * (size_a + size_b)")


def jaccard_components(docs: DataFrame) -> DataFrame:
    """Group the documents of (doc_id, text) that are linked by shingle similarity of 0.75 or more.

    Returns (doc_id, n_shingles, component_id): component_id is the smallest doc_id reachable by
    links. A document without words, with null or empty text, is linked with nothing. Repeated rows
    of a doc_id each return a row; rows with a null doc_id are left out. Extra columns are ignored.

    Equal sets are joined once, through their smallest doc_id. In each inverted list all sets are
    first compared with one leader, which gathers groups of copies in linear time. What then still
    lies apart from the leader's component is compared with the rest of its list.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").filter("doc_id is not null")
    table = saved(shingle_table(docs))
    copies = table.filter("content is not null").groupBy("content", "n_shingles").agg(F.min("doc_id").alias("first"))
    copies = saved(copies)
    sets = table.filter("content is not null").join(copies.select(F.col("first").alias("doc_id")), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    boundary = light_boundary(sets)
    heavy = sets.filter(F.col("n_shingles") >= shared_at_least(boundary + 1)).select("doc_id", "n_shingles", "own", F.posexplode("rare"))
    heavy = heavy.select(F.col("col").alias("key"), F.lit(False).alias("light"), F.struct(F.expr("own / n_shingles").alias("share"), F.col("doc_id").alias("doc"), F.col("n_shingles").alias("size"), F.expr("n_shingles - own - pos").alias("left")).alias("set"))
    small = sets.filter(F.col("n_shingles") <= boundary)
    light = small.select("doc_id", "grams").mapInArrow(_subsets, "key long, doc long").join(small.select(F.col("doc_id").alias("doc"), F.col("n_shingles").alias("size")), "doc")
    light = light.select("key", F.lit(True).alias("light"), F.struct(F.lit(0.0).alias("share"), "doc", "size", F.col("size").alias("left")).alias("set"))
    lists = heavy.union(light) if boundary else heavy
    leaders = lists.groupBy("key", "light").agg(F.min("set").alias("lead"), F.count("*").alias("n")).filter("n > 1").select("key", "light", "lead")
    lists = saved(lists.join(leaders, ["key", "light"]).select("key", "light", F.col("lead.doc").alias("leader"), F.col("lead.size").alias("size_a"), F.col("lead.left").alias("left_a"), "set.*"))
    led = lists.withColumnsRenamed({"leader": "a", "doc": "b", "size": "size_b", "left": "left_b"})
    links = saved(_verified(led.filter("a <> b").filter(_comparable()).select("a", "b").distinct(), sets))
    groups = connected_components(links)
    links = links.union(_verified(_apart(lists, groups), sets))
    groups = connected_components(links)
    copies = copies.join(groups, copies["first"] == groups["node"], "left").select("content", "n_shingles", F.coalesce("component", "first").alias("component_id"))
    return table.join(copies, ["content", "n_shingles"], "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def _apart(lists: DataFrame, groups: DataFrame) -> DataFrame:
    """Pairs of a list that lie in different components, none of them the list's leader."""
    groups = groups.select(F.col("node").alias("doc"), "component")
    lead = groups.select(F.col("doc").alias("leader"), F.col("component").alias("lead_component"))
    placed = lists.filter("doc <> leader").join(groups, "doc", "left").join(lead, "leader", "left")
    placed = placed.select("key", "light", "doc", "size", "left", F.coalesce("component", "doc").alias("component"), F.coalesce("lead_component", "leader").alias("lead_component"))
    outside = placed.filter("component <> lead_component").select("key", "light", *(F.col(c).alias(f"{c}_a") for c in ("doc", "size", "left", "component")))
    rest = placed.select("key", "light", *(F.col(c).alias(f"{c}_b") for c in ("doc", "size", "left", "component")))
    pairs = outside.join(rest, ["key", "light"]).filter("component_a <> component_b").filter(_comparable()).withColumnsRenamed({"doc_a": "a", "doc_b": "b"})
    return pairs.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def ngram_jaccard(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate groups of the whole document table."""
    return jaccard_components(spark.read.parquet(f"{sf_dir}/documents.parquet"))
