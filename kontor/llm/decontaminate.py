"""Benchmark passages inside training documents, found by spaced seeds.

A seed hashes some words of a short window and ignores the others, as a fixed mask says. Two texts
that differ in a few words still agree on some seed. Every hit fixes an alignment of the document
with a benchmark item, along which word by word comparison finds the overlap.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kontor.llm.spans import PLACES, Words, block_words, mix, text_blocks

#: Which words of a window each seed reads (1) and which it ignores (0), for items of at least so many
#: words. Every overlap that the two thresholds below allow agrees on one of these seeds, wherever its
#: changed words stand; short items need shorter seeds for that.
MASKS = {12: ("111011", "11111"), 3: ("111", "1101"), 1: ("1",)}
#: Fewest equal words of an overlap, or 80 % of an item's words if that is less; and how many equal words
#: each changed one needs, so that 80 % of the overlap are equal.
LEAST_SAME = 12
SAME_PER_CHANGE = 4
#: Benchmark text that is held in memory at a time; a larger benchmark is searched in blocks.
BLOCK_CHARS = 8_000_000
FOUND = "doc_id long, item_id long, first_word long, n_words long, n_same long"


def seeds(words: Words, mask: str) -> np.ndarray:
    """The seed of each window of the block; windows may cross texts, which the caller sorts out."""
    out = np.zeros(max(0, len(words.hashes) - len(mask) + 1), np.uint64)
    for place, at in enumerate(i for i, bit in enumerate(mask) if bit == "1"):
        out += words.hashes[at : at + len(out)] * PLACES[place]
    return mix(out)


class Benchmark(NamedTuple):
    """Words of the items, and for each mask their sorted seeds with the word where each begins."""

    ids: np.ndarray
    words: Words
    seeds: list[tuple[str, np.ndarray, np.ndarray]]
    maybe: np.ndarray


def index_items(ids: list[int], texts: list[str]) -> Benchmark:
    data = pa.array(texts, pa.string())
    (_, _, content, offsets), *_ = text_blocks(pc.utf8_lower(data), limit=1 << 62)
    words = block_words(content, offsets)
    text = np.searchsorted(words.bounds, np.arange(len(words.hashes)), side="right") - 1
    size = np.diff(words.bounds)[text]
    tables, maybe, below = [], np.zeros(1 << 22, bool), np.inf
    for least, masks in MASKS.items():
        for mask in masks:
            found = seeds(words, mask)
            n = len(found)
            at = np.flatnonzero((text[:n] == text[len(mask) - 1 :]) & (size[:n] >= least) & (size[:n] < below)) if n else np.zeros(0, np.int64)
            at = at[np.argsort(found[at], kind="stable")]
            maybe[(found[at] >> np.uint64(42)).astype(np.int64)] = True
            if len(at):
                tables.append((mask, found[at], at))
        below = least
    return Benchmark(np.array(ids, np.int64), words, tables, maybe)


def overlap(document: np.ndarray, item: np.ndarray, shift: int) -> tuple[int, int, int] | None:
    """The stretch of an alignment with most equal words: first document word, length and equal words.

    Item word i stands beside document word i + shift. An equal word gains 1 and another costs
    SAME_PER_CHANGE, so exactly the stretches of gain 0 or more have enough equal words. For each end,
    the first start from which the gain is not negative gives the longest one.
    """
    first = max(0, -shift)
    same = document[first + shift : shift + len(item)] == item[first : len(document) - shift]
    gain = np.concatenate([[0], np.cumsum(np.where(same, 1, -SAME_PER_CHANGE))])
    equal = np.concatenate([[0], np.cumsum(same)])
    starts = np.searchsorted(-np.minimum.accumulate(gain), -gain)
    end = int(np.argmax(equal - equal[starts]))
    start, n_same = int(starts[end]), int(equal[end] - equal[starts[end]])
    if n_same < min(LEAST_SAME, len(item) - len(item) // (SAME_PER_CHANGE + 1)):
        return None
    start += int(np.argmax(same[start:end]))
    return first + shift + start, end - start, n_same


def search_block(words: Words, benchmark: Benchmark) -> Iterator[tuple[int, int, int, int, int]]:
    """Overlaps of a block of documents: document number, item id, first word, words, equal words."""
    tried, best = set(), {}
    for mask, known, begins in benchmark.seeds:
        found = seeds(words, mask)
        at = np.flatnonzero(benchmark.maybe[(found >> np.uint64(42)).astype(np.int64)])
        low, high = np.searchsorted(known, found[at]), np.searchsorted(known, found[at], side="right")
        for place, a, b in zip(at[low < high].tolist(), low[low < high].tolist(), high[low < high].tolist(), strict=True):
            document = int(np.searchsorted(words.bounds, place, side="right")) - 1
            first, last = words.bounds[document : document + 2]
            if place + len(mask) > last:
                continue
            for begin in begins[a:b].tolist():
                item = int(np.searchsorted(benchmark.words.bounds, begin, side="right")) - 1
                start, end = benchmark.words.bounds[item : item + 2]
                shift = (place - first) - (begin - start)
                if (document, item, shift) in tried:
                    continue
                tried.add((document, item, shift))
                hit = overlap(words.hashes[first:last], benchmark.words.hashes[start:end], int(shift))
                if hit and hit[2] > best.get((document, item), (0, 0, 0))[2]:
                    best[document, item] = hit
    for (document, item), hit in best.items():
        yield document, int(benchmark.ids[item]), *hit


def find_overlaps(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Where documents (doc_id, text) contain passages of benchmark items (item_id, text).

    Returns one row for each document and item that overlap, with the longest overlap: doc_id,
    item_id, first_word (from 0), n_words and n_same, how many of them are equal. Words are compared
    without regard to case. The rule is the same for all items, so one of a single word is found wherever
    that word is; callers that drop documents leave such items out. Null or empty texts overlap with
    nothing. Repeated rows are each searched; extra columns are ignored.
    """
    items = items.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text")).filter("text is not null and item_id is not null")
    blocks = 1 + (items.agg(F.sum(F.length("text"))).first()[0] or 0) // BLOCK_CHARS
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return reduce(DataFrame.union, [_search(docs, items.filter(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block)) for block in range(blocks)])


def with_words(items: DataFrame, least: int) -> DataFrame:
    """The benchmark items that have at least so many words."""
    return items.filter(F.size(F.split(F.trim(F.regexp_replace("text", r"[\x20\x09-\x0D]+", " ")), " ")) >= least)


def _search(docs: DataFrame, items: DataFrame) -> DataFrame:
    rows = items.distinct().collect()
    shared = docs.sparkSession.sparkContext.broadcast((([r["item_id"] for r in rows]), [r["text"] for r in rows]))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        benchmark = index_items(*shared.value) if shared.value[0] else None
        for batch in batches if benchmark else ():
            for first, _, data, offsets in text_blocks(pc.utf8_lower(batch["text"])):
                found = [(batch["doc_id"][first + document].as_py(), *rest) for document, *rest in search_block(block_words(data, offsets), benchmark)]
                if found:
                    names = [part.split()[0] for part in FOUND.split(", ")]
                    yield pa.RecordBatch.from_arrays([pa.array(column, pa.int64()) for column in zip(*found, strict=True)], names)

    return docs.mapInArrow(search, FOUND)


def benchmark_overlaps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Benchmark passages in the whole document table."""
    return find_overlaps(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
