"""Corpus-wide counts of hashed keys, looked up from every text without a row for each key.

Texts are grouped into chunks of a few megabytes. A chunk sends its distinct keys once, packed by
bucket of the key space; each bucket adds the counts of all chunks and answers every chunk that
asked. A key found in a third of all texts thus costs one entry for each chunk, not for each text.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHUNK_BYTES = 4_000_000
SENT = "bucket int, chunk long, keys binary, counts binary"
ANSWERS = "chunk long, bucket int, keys binary, totals binary"


def with_chunks(docs: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> tuple[DataFrame, int]:
    """Add to (doc_id, text) the number of the chunk that a text belongs to; also return how many there are."""
    size = docs.agg(F.sum(F.octet_length("text")).alias("size")).first()["size"] or 0
    chunks = 1 + size // chunk_bytes
    return docs.withColumn("chunk", F.pmod(F.xxhash64("doc_id"), F.lit(chunks))), chunks


def send(chunk: int, keys: np.ndarray, counts: np.ndarray, bucket: np.ndarray) -> pa.Table:
    """Pack a chunk's distinct keys and their counts, one row for each bucket."""
    order = np.argsort(bucket, kind="stable")
    keys, counts, bucket = keys[order], counts[order].astype(np.uint32), bucket[order]
    at = np.flatnonzero(np.diff(bucket, prepend=-1))
    spans = list(zip(at.tolist(), [*at[1:].tolist(), len(keys)], strict=True)) if len(keys) else []
    return pa.table(
        {
            "bucket": pa.array(bucket[at].astype(np.int32)),
            "chunk": pa.array([chunk] * len(spans), pa.int64()),
            "keys": pa.array([keys[a:b].tobytes() for a, b in spans], pa.binary()),
            "counts": pa.array([counts[a:b].tobytes() for a, b in spans], pa.binary()),
        }
    )


def add_up(sent: pa.Table, dtype: str, least: int) -> pa.Table:
    """Answer the chunks that sent one bucket's keys with the totals that reach `least`."""
    parts = [np.frombuffer(k, dtype) for k in sent["keys"].to_pylist()]
    counts = np.concatenate([np.frombuffer(c, np.uint32) for c in sent["counts"].to_pylist()])
    _, place = np.unique(np.concatenate(parts), return_inverse=True)
    totals = np.bincount(place, counts).astype(np.int64)[place]
    out, at = [], 0
    for keys in parts:
        own = totals[at : at + len(keys)]
        at += len(keys)
        out.append((keys[own >= least].tobytes(), own[own >= least].tobytes()))
    return pa.table(
        {
            "chunk": sent["chunk"],
            "bucket": sent["bucket"],
            "keys": pa.array([k for k, _ in out], pa.binary()),
            "totals": pa.array([t for _, t in out], pa.binary()),
        }
    )


def totals(sent: DataFrame, dtype: str = "uint64", least: int = 2) -> DataFrame:
    """Answer each chunk with the corpus-wide totals of its keys that reach `least`."""
    return sent.groupBy("bucket").applyInArrow(lambda sent: add_up(sent, dtype, least), ANSWERS).filter(F.octet_length("keys") > 0)


def answered(answers: pa.Table, dtype: str = "uint64") -> tuple[np.ndarray, np.ndarray]:
    """Sorted keys and totals out of a chunk's answers; 32-bit keys get their bucket as the upper half."""
    keys = [np.zeros(0, np.uint64)]
    for bucket, packed in zip(answers["bucket"].to_pylist(), answers["keys"].to_pylist(), strict=True):
        own = np.frombuffer(packed, dtype).astype(np.uint64)
        keys.append(own | np.uint64(bucket << 32) if dtype == "uint32" else own)
    found = np.concatenate(keys)
    counts = np.concatenate([np.zeros(0, np.int64), *(np.frombuffer(t, np.int64) for t in answers["totals"].to_pylist())])
    order = np.argsort(found)
    return found[order], counts[order]


def look_up(keys: np.ndarray, known: np.ndarray, values: np.ndarray, default: int) -> np.ndarray:
    """Values of the keys that are known, `default` for the others."""
    if not len(known):
        return np.full(len(keys), default, values.dtype)
    at = np.minimum(np.searchsorted(known, keys), len(known) - 1)
    return np.where(known[at] == keys, values[at], default)
