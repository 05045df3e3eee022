"""Vectorised word and shingle hashing over Arrow text columns.

Texts are handled as UTF-8 bytes. A word is a run of bytes other than space and 0x09-0x0D, with
A-Z lower-cased; every hash has 64 bits and depends on the text alone, so tasks agree on it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1_000_000
SHINGLE_WORDS = 5
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
SPACE = np.zeros(256, bool)
SPACE[[32, *range(9, 14)]] = True
_random = np.random.default_rng(20240229)
BYTE_CODES = _random.integers(1, 2**63, 256, dtype=np.uint64)
PLACES = _random.integers(1, 2**63, 2 * SHINGLE_WORDS, dtype=np.uint64) | np.uint64(1)
BASE = 0x9E3779B97F4A7C15


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=2)
def _powers(n: int, inverse: bool) -> np.ndarray:
    out = np.full(n, pow(BASE, -1, 2**64) if inverse else BASE, np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


def powers(n: int, inverse: bool = False) -> np.ndarray:
    """The first n powers of the hash base, or of its inverse, modulo 2**64."""
    return _powers(1 << max(20, int(n).bit_length()), inverse)[:n]


def text_blocks(texts: pa.Array | pa.ChunkedArray, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a text column into blocks of whole texts: first row, end row, bytes, text offsets.

    A block holds about `limit` bytes, or one longer text. Null texts count as empty.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if isinstance(texts, pa.ChunkedArray):
        texts = pa.concat_arrays(texts.chunks) if texts.num_chunks else pa.array([], pa.string())
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return
    _, places, content = texts.buffers()
    offsets = np.frombuffer(places, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(content, np.uint8) if content is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1)
        yield first, last, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


class Words(NamedTuple):
    """Words of a block: byte spans, 64-bit hashes, and for each text its first word's number."""

    start: np.ndarray
    end: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray


def prefix_hashes(data: np.ndarray) -> np.ndarray:
    """Running sums from which span_hashes() gets the hash of any byte span."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_CODES[data] * powers(len(data)), out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    return mix((sums[end] - sums[start]) * powers(len(sums), inverse=True)[start] + (end - start).astype(np.uint64))


def block_words(data: np.ndarray, offsets: np.ndarray) -> Words:
    """Find and hash the words of a block; no word crosses from one text into the next."""
    cut = np.zeros(len(data) + 1, bool)
    cut[offsets] = True
    word = ~SPACE[data]
    before, after = cut[:-1].copy(), cut[1:].copy()
    before[1:] |= ~word[:-1]
    after[:-1] |= ~word[1:]
    start, end = np.flatnonzero(word & before), np.flatnonzero(word & after) + 1
    hashes = span_hashes(prefix_hashes(LOWER[data]), start, end)
    return Words(start, end, hashes, np.searchsorted(start, offsets))


def shingle_sets(words: Words, size: int = SHINGLE_WORDS) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text.

    A text with fewer words has its whole word sequence as one shingle; one without words has none.
    """
    n = len(words.hashes)
    sums = np.zeros(max(0, n - size + 1), np.uint64)
    for k in range(size):
        sums += words.hashes[k : k + len(sums)] * PLACES[k]
    sums = mix(sums)
    sets = []
    for first, last in zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist(), strict=True):
        if last - first >= size:
            sets.append(np.unique(sums[first : last - size + 1]))
        elif last > first:
            whole = (words.hashes[first:last] * PLACES[: last - first]).sum(dtype=np.uint64, keepdims=True)
            sets.append(mix(whole + PLACES[size + last - first - 1]))
        else:
            sets.append(np.zeros(0, np.uint64))
    return sets
