"""Long strings that occur more than once in a corpus, removed wherever they stand.

Repeats are found by anchors and window hashes; no suffix is sorted or compared with its neighbour.
Every window of WINDOW bytes is represented by an anchor, the string inside it with the smallest hash;
equal windows have equal anchors. Windows in a row that share an anchor form a run. Whole runs are
compared first, by hash over the corpus. Single windows are then taken only from runs whose anchor also
stands in a different run: their leading bytes choose a bucket by sampled splitters, and each bucket
counts the 64-bit hashes of its windows. Equal windows have equal leading bytes, so they share a bucket.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kontor.llm import exchange
from kontor.llm.spans import mix, prefix_hashes, powers, text_blocks

WINDOW = 200
ANCHOR = 100
#: Anchors that fit in a window.
PLACES_IN_WINDOW = WINDOW - ANCHOR + 1
#: What the corpus says of a run: its string stands elsewhere too; its anchor stands in other runs too.
REPEATED, CONTESTED, PUBLISHER = 1, 2, 4
SAMPLED_SUFFIXES = 20_000
CLEANED = "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary, kept_sha256 string"


def _hash_spans(sums: np.ndarray, start: np.ndarray | slice, end: np.ndarray | slice, back: np.ndarray) -> np.ndarray:
    return mix((sums[end] - sums[start]) * back)


def _sliding(values: np.ndarray, width: int, extreme: np.ufunc, fill: int) -> np.ndarray:
    """Smallest or largest of each `width` values in a row, from running extremes of fixed blocks."""
    n = len(values) - width + 1
    if n <= 0:
        return values[:0]
    padded = np.full(-(-len(values) // width) * width, fill, values.dtype)
    padded[: len(values)] = values
    blocks = padded.reshape(-1, width)
    ahead = extreme.accumulate(blocks, axis=1).reshape(-1)
    behind = extreme.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].reshape(-1)
    return extreme(behind[:n], ahead[width - 1 : width - 1 + n])


class Runs:
    """Runs of windows with one anchor in a block of texts: first window, end window, anchor, string hash."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        sums, back = prefix_hashes(data), powers(len(data) + 1, inverse=True)
        inside = np.repeat(np.maximum(np.diff(offsets) - WINDOW + 1, 0), 1)
        usable = np.zeros(len(data) + 1, np.int8)
        np.add.at(usable, offsets[:-1][inside > 0], 1)
        np.add.at(usable, (offsets[:-1] + inside)[inside > 0], -1)
        count = max(0, len(data) - WINDOW + 1)
        valid = np.cumsum(usable, dtype=np.int8)[:count] > 0
        strings = _hash_spans(sums, slice(0, max(0, len(data) - ANCHOR + 1)), slice(ANCHOR, None), back[: max(0, len(data) - ANCHOR + 1)])
        least = _sliding(strings, PLACES_IN_WINDOW, np.minimum, 2**64 - 1)
        edge = np.ones(count + 1, bool)
        edge[1:count] = (least[1:] != least[:-1]) | (valid[1:] != valid[:-1])
        edge[offsets[offsets <= count]] = True
        at = np.flatnonzero(edge)
        first, last = at[:-1], at[1:]
        own = valid[first] if count else np.zeros(0, bool)
        self.first, self.last = first[own], last[own]
        self.anchor = least[self.first]
        self.string = _hash_spans(sums, self.first, self.last - 1 + WINDOW, back[self.first]) ^ mix((self.last - self.first).astype(np.uint64))
        # an anchor twice in one run means that the run may repeat itself
        most = _sliding(np.concatenate([np.zeros(PLACES_IN_WINDOW - 1, np.uint64), np.where(valid, least, 0), np.zeros(PLACES_IN_WINDOW - 1, np.uint64)]), PLACES_IN_WINDOW, np.maximum, 0)
        anchors = np.flatnonzero(strings == most[: len(strings)]) if count else np.zeros(0, np.int64)
        twice = anchors[:-1][(strings[anchors[1:]] == strings[anchors[:-1]]) & (np.diff(anchors) <= PLACES_IN_WINDOW)]
        run = np.searchsorted(self.first, twice, side="right") - 1
        self.loops = np.zeros(len(self.first), bool)
        for near in (run, run - 1, run + 1):
            near = near[(near >= 0) & (near < len(self.first))]
            self.loops[near] = True
        self.sums, self.back, self.data = sums, back, data

    def suffixes(self, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Every window of the chosen runs: its place, its leading bytes as a number, its hash."""
        size = (self.last - self.first)[chosen]
        at = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size) + np.repeat(self.first[chosen], size)
        leading = np.zeros(len(at), np.uint64)
        for k in range(8):
            leading = (leading << np.uint64(8)) | self.data[at + k].astype(np.uint64)
        return at, leading, _hash_spans(self.sums, at, at + WINDOW, self.back[at])


def _send_runs(docs: pa.Table, buckets: int) -> pa.Table:
    """One entry for each distinct run of a chunk: anchor, string, and how often it occurs there (2: more than once)."""
    found = [(r.anchor, r.string, 1 + r.loops) for r in (Runs(d, o) for _, _, d, o in text_blocks(docs["text"]))]
    anchor, string, times = (np.concatenate(x) for x in zip(*found, strict=True))
    order = np.lexsort((string, anchor))
    anchor, string, times = anchor[order], string[order], times[order]
    new = np.flatnonzero(np.append(True, (anchor[1:] != anchor[:-1]) | (string[1:] != string[:-1]))) if len(anchor) else np.zeros(0, np.int64)
    loops = np.maximum.reduceat(times, new) > 1 if len(new) else np.zeros(0, bool)
    counts = np.minimum(np.diff(np.append(new, len(anchor))), 2) + 4 * loops
    keys = np.stack([anchor[new], string[new]], axis=1).view("V16").reshape(-1)
    return exchange.send(docs["chunk"][0].as_py(), keys, counts, (anchor[new] % np.uint64(buckets)).astype(np.int64))


def _judge_runs(sent: pa.Table) -> pa.Table:
    """Tell each chunk which of its runs may hold repeated windows, and which it has to publish."""
    parts = [np.frombuffer(k, np.uint64).reshape(-1, 2) for k in sent["keys"].to_pylist()]
    counts = np.concatenate([np.frombuffer(c, np.uint32) for c in sent["counts"].to_pylist()])
    anchor, string = np.concatenate(parts).T
    order = np.lexsort((string, anchor))
    a, s, n, loops = anchor[order], string[order], counts[order] & 3, counts[order] >= 4
    new_anchor = np.append(True, a[1:] != a[:-1])
    new_run = new_anchor | np.append(True, s[1:] != s[:-1])
    run, group = np.cumsum(new_run) - 1, np.cumsum(new_anchor) - 1
    repeated = (np.bincount(run, n) > 1)[run]
    contested = (np.bincount(group, new_run) > 1)[group] | (np.bincount(group, loops) > 0)[group]
    verdict = np.zeros(len(order), np.uint8)
    verdict[order] = repeated * REPEATED + contested * CONTESTED + (contested & new_run) * PUBLISHER
    keys, totals, at = [], [], 0
    for part in parts:
        own = verdict[at : at + len(part)]
        at += len(part)
        told = own > 0
        keys.append(part[told].tobytes())
        totals.append(own[told].tobytes())
    return pa.table({"chunk": sent["chunk"], "bucket": sent["bucket"], "keys": pa.array(keys, pa.binary()), "totals": pa.array(totals, pa.binary())})


def _verdicts(answers: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    pairs = np.concatenate([np.zeros((0, 2), np.uint64), *(np.frombuffer(k, np.uint64).reshape(-1, 2) for k in answers["keys"].to_pylist())])
    told = np.concatenate([np.zeros(0, np.uint8), *(np.frombuffer(t, np.uint8) for t in answers["totals"].to_pylist())])
    keys = mix(pairs[:, 0] + mix(pairs[:, 1]))
    order = np.argsort(keys)
    return keys[order], told[order]


def _told(runs: Runs, known: np.ndarray, verdicts: np.ndarray) -> np.ndarray:
    return exchange.look_up(mix(runs.anchor + mix(runs.string)), known, verdicts, 0)


def _send_suffixes(docs: pa.Table, answers: pa.Table, splitters: np.ndarray) -> pa.Table:
    """Suffixes of contested runs; a repeated run's are sent by one chunk alone, as if from two places."""
    known, verdicts = _verdicts(answers)
    leading, window, weight = [np.zeros(0, np.uint64)], [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for _, _, data, offsets in text_blocks(docs["text"]) if len(known) else ():
        runs = Runs(data, offsets)
        told = _told(runs, known, verdicts)
        sure = (told & REPEATED) > 0
        chosen = ((told & CONTESTED) > 0) & (~sure | ((told & PUBLISHER) > 0))
        _, first, hashes = runs.suffixes(chosen)
        leading.append(first)
        window.append(hashes)
        weight.append(np.repeat(1 + sure[chosen], (runs.last - runs.first)[chosen]))
    keys, place, inverse = np.unique(np.concatenate(window), return_index=True, return_inverse=True)
    counts = np.minimum(np.bincount(inverse, np.concatenate(weight), minlength=len(keys)), 2)
    bucket = np.searchsorted(splitters, np.concatenate(leading)[place], side="right")
    return exchange.send(docs["chunk"][0].as_py(), keys, counts, bucket)


def _clean(docs: pa.Table, answers: pa.Table, again: pa.Table) -> pa.Table:
    """Mark the windows that repeat, and cut every byte that one of them covers."""
    known, verdicts = _verdicts(answers)
    windows, _ = exchange.answered(again)
    rows = []
    for first, last, data, offsets in text_blocks(docs["text"]):
        edges = np.zeros(len(data) + 1, np.int32)
        if len(known) and len(data) >= WINDOW:
            runs = Runs(data, offsets)
            told = _told(runs, known, verdicts)
            sure = (told & REPEATED) > 0
            np.add.at(edges, runs.first[sure], 1)
            np.add.at(edges, runs.last[sure] - 1 + WINDOW, -1)
            at, _, hashes = runs.suffixes(((told & CONTESTED) > 0) & ~sure)
            at = at[exchange.look_up(hashes, windows, np.ones(len(windows), np.int64), 0) > 0]
            np.add.at(edges, at, 1)
            np.add.at(edges, at + WINDOW, -1)
        cut = np.cumsum(edges[:-1]) > 0
        for row, a, b in zip(range(first, last), offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
            own = cut[a:b]
            kept = data[a:b][~own].tobytes()
            spans = int(own[:1].sum() + (own[1:] & ~own[:-1]).sum())
            rows.append((row, b - a, int(own.sum()), spans, kept, hashlib.sha256(kept).hexdigest()))
    row, *columns = zip(*rows, strict=True)
    types = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.string()]
    names = [part.split()[0] for part in CLEANED.split(", ")]
    return pa.table([docs["doc_id"].take(pa.array(row)), *(pa.array(c, t) for c, t in zip(columns, types, strict=True))], names)


def sampled_splitters(docs: DataFrame, buckets: int) -> np.ndarray:
    """Leading bytes that cut the corpus's suffixes into buckets of about equal size, from a bounded sample."""
    rows = docs.count()
    part = docs.filter(F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(1_000_000)) < min(1.0, SAMPLED_SUFFIXES / 20 / max(rows, 1)) * 1_000_000)
    places = [F.encode(F.substring("text", F.pmod(F.xxhash64("doc_id", F.lit(k)), F.greatest(F.length("text"), F.lit(1))).cast("int") + 1, F.lit(8)), "UTF-8") for k in range(20)]
    found = np.sort([int.from_bytes(bytes(s)[:8].ljust(8, b"\0")) for r in part.select(F.array(*places).alias("s")).collect() for s in r["s"] if s]).astype(np.uint64)
    return found[np.linspace(0, len(found) - 1, buckets + 1).astype(int)[1:-1]] if len(found) else found


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Remove each byte of (doc_id, text) that a repeated string of WINDOW bytes covers.

    Returns (doc_id, n_bytes, n_removed, n_spans, kept, kept_sha256): kept has the bytes that are left.
    Texts are judged as they came, each on its own: no string crosses from one into the next, though it
    may repeat within one. A null text counts as empty. Repeated rows are copies of each other and lose
    all their long strings. Rows with a null doc_id are treated like others. Extra columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    chunked, chunks = exchange.with_chunks(docs)
    splitters = sampled_splitters(docs.filter("text <> ''"), 2 * chunks)
    sent = chunked.groupBy("chunk").applyInArrow(lambda docs: _send_runs(docs, chunks), exchange.SENT)
    judged = sent.groupBy("bucket").applyInArrow(_judge_runs, exchange.ANSWERS).filter(F.octet_length("keys") > 0)
    suffixes = chunked.groupBy("chunk").cogroup(judged.groupBy("chunk")).applyInArrow(lambda docs, answers: _send_suffixes(docs, answers, splitters) if len(docs) else exchange.send(0, np.zeros(0, np.uint64), np.zeros(0), np.zeros(0, np.int64)), exchange.SENT)
    again = exchange.totals(suffixes)
    told = judged.withColumn("final", F.lit(False)).union(again.withColumn("final", F.lit(True)))
    both = chunked.groupBy("chunk").cogroup(told.groupBy("chunk"))
    return both.applyInArrow(lambda docs, told: _clean(docs, told.filter(pc.invert(told["final"])), told.filter(told["final"])), CLEANED)


def repeated_strings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of the whole document table without strings that repeat."""
    return remove_repeats(spark.read.parquet(f"{sf_dir}/documents.parquet")).drop("kept")
