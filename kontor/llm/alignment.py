"""How two tokenizers cut the same texts, and which of their tokens stand for each other.

Both tokenizers spell the same bytes, so tokens are linked wherever their byte ranges overlap. For each
pair of ids an inverted list says which documents link it: as compressed bitmaps, one for each binary
digit of how often. Merged by OR and counted bit by bit, they give the documents of a pair; weighted by
their digit, its links. Corpus-wide counts then flow back along the same bitmaps to every document.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from hashlib import sha256
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kontor.llm.spans import text_blocks
from kontor.llm.storage import written

BYTE_VOCABULARY = "byte_bpe_50k.tiktoken"
PIECE_VOCABULARY = "piece_bpe_32k.model"
#: How the byte-level tokenizer splits texts before it merges.
SPLITS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Text whose bitmaps are kept together, and documents at most.
CHUNK_BYTES = 16_000_000
CHUNK_DOCUMENTS = 1 << 17
#: Bits that hold a piece id in a pair; the byte-level id stands before them.
PIECE_BITS = 20
COUNTS = ("n_a", "n_b", "n_groups", "n_links")
ENCODED = f"chunk long, doc_id array<long>, {', '.join(f'{c} array<long>' for c in COUNTS)}, groups_sha256 array<string>, pairs array<long>, n_docs array<long>, pair_links array<long>, places binary, bits binary"
ALIGNED = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"


class Tokenizers:
    """Both tokenizers, with the bytes of every token."""

    def __init__(self, ranks: bytes, model: bytes):
        known = {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in ranks.splitlines() if line)}
        self.a = tiktoken.Encoding("bytes", pat_str=SPLITS, mergeable_ranks=known, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.a_bytes = [b""] * (max(known.values()) + 1)
        for token, rank in known.items():
            self.a_bytes[rank] = token
        piece = self.b.id_to_piece
        self.b_bytes = [bytes([int(piece(i)[3:-1], 16)]) if self.b.is_byte(i) else piece(i).replace("▁", " ").encode() for i in range(self.b.get_piece_size())]
        self.a_size, self.b_size = (np.array([len(t) for t in side]) for side in (self.a_bytes, self.b_bytes))
        # how an id is written before another one, and at the end of its side of a group
        write = lambda n, ends: np.array([f"{i}{end}" for end in ends for i in range(n)], object)
        self.a_written, self.b_written = write(len(self.a_bytes), ",|"), write(len(self.b_bytes), ",;")

    def encode(self, text: str) -> tuple[list[int], list[int]]:
        """Ids of both tokenizers; none where either doesn't spell a space and the text."""
        if not text:
            return [], []
        a, b, whole = self.a.encode_ordinary(" " + text), self.b.encode(text, num_threads=1), b" " + text.encode()
        spelt = b"".join([self.a_bytes[i] for i in a]) == whole == b"".join([self.b_bytes[i] for i in b])
        return (a, b) if spelt else ([], [])


class Aligned(NamedTuple):
    """A block of documents: counts for each, digests of their groups, and the linked pair and document of each link."""

    counts: np.ndarray
    digests: list[str]
    pair: np.ndarray
    document: np.ndarray


def align(texts: list[str], tokenizers: Tokenizers) -> Aligned:
    encoded = [tokenizers.encode(text) for text in texts]
    a, b = (np.fromiter((i for ids in encoded for i in ids[side]), np.int64) for side in (0, 1))
    a_end, b_end = np.cumsum(tokenizers.a_size[a]), np.cumsum(tokenizers.b_size[b])
    # a link is a stretch between neighbouring ends, and both texts end where the next ones begin
    ends = np.union1d(a_end, b_end)
    of_a, of_b = np.searchsorted(a_end, ends), np.searchsorted(b_end, ends)
    a_last, b_last = np.isin(a_end, b_end), np.isin(b_end, a_end)
    a_group, b_group = np.cumsum(a_last) - a_last, np.cumsum(b_last) - b_last
    written = np.empty(len(a) + len(b), object)
    written[np.arange(len(a)) + np.searchsorted(b_group, a_group)] = tokenizers.a_written[a + a_last * len(tokenizers.a_bytes)]
    written[np.arange(len(b)) + np.searchsorted(a_group, b_group, side="right")] = tokenizers.b_written[b + b_last * len(tokenizers.b_bytes)]
    n_a, n_b = (np.array([len(ids[side]) for ids in encoded], np.int64) for side in (0, 1))
    owner = np.repeat(np.arange(len(texts)), n_a)
    document = owner[of_a]
    counts = np.stack([n_a, n_b, np.bincount(owner[a_last], minlength=len(texts)), np.bincount(document, minlength=len(texts))])
    every, digests, at = written.tolist(), [], 0
    for size in (n_a + n_b).tolist():
        digests.append(sha256("".join(every[at : at + size])[:-1].encode()).hexdigest() if size else "")
        at += size
    return Aligned(counts, digests, a[of_a] << PIECE_BITS | b[of_b], document)


def merge_bitmaps(keys: np.ndarray, bits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """OR the words of bitmaps that stand at the same place."""
    order = np.argsort(keys, kind="stable")
    keys, bits = keys[order], bits[order]
    first = np.flatnonzero(np.diff(keys, prepend=-1))
    return keys[first], np.bitwise_or.reduceat(bits, first) if len(first) else bits


class Bitmaps:
    """Bitmaps over the documents of a chunk: for each pair, one for each binary digit of its number of links.

    Only words with a bit set are kept. A place is a number in the order of pair, word and digit.
    """

    DIGIT_BITS, WORD_BITS = 5, 11

    def __init__(self) -> None:
        self.parts: list[tuple[np.ndarray, np.ndarray]] = []

    def add(self, pair: np.ndarray, document: np.ndarray) -> None:
        both, times = np.unique(pair << 17 | document, return_counts=True)
        pair, document = both >> 17, both & (1 << 17) - 1
        word, bit = pair << self.WORD_BITS | document >> 6, np.uint64(1) << (document & 63).astype(np.uint64)
        for digit in range(int(times.max(initial=0)).bit_length()):
            has = (times >> digit & 1).astype(bool)
            self.parts.append(merge_bitmaps(word[has] << self.DIGIT_BITS | digit, bit[has]))

    def merged(self) -> tuple[np.ndarray, np.ndarray]:
        keys, bits = (np.concatenate(side) for side in zip((np.zeros(0, np.int64), np.zeros(0, np.uint64)), *self.parts, strict=True))
        return merge_bitmaps(keys, bits)


def count_pairs(places: np.ndarray, bits: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct pairs, and in how many documents and how often each is linked."""
    words, either = merge_bitmaps(places >> Bitmaps.DIGIT_BITS, bits)
    pairs, owner = np.unique(words >> Bitmaps.WORD_BITS, return_inverse=True)
    n_docs = np.bincount(owner, np.bitwise_count(either), minlength=len(pairs))
    of = np.searchsorted(pairs, places >> Bitmaps.DIGIT_BITS + Bitmaps.WORD_BITS)
    links = np.bincount(of, np.bitwise_count(bits) * 2.0 ** (places & 31), minlength=len(pairs))
    return pairs, n_docs.astype(np.int64), links.astype(np.int64)


def add_along(places: np.ndarray, bits: np.ndarray, scores: np.ndarray, documents: int) -> np.ndarray:
    """Sum over each document's links of their scores, which are given for each word of the bitmaps."""
    total = np.zeros(documents)
    worth = scores * 2.0 ** (places & 31)
    first = (places >> Bitmaps.DIGIT_BITS & (1 << Bitmaps.WORD_BITS) - 1) << 6
    for at in range(0, len(places), 100_000):
        part = slice(at, at + 100_000)
        word, bit = np.nonzero(np.unpackbits(bits[part].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
        total += np.bincount(first[part][word] + bit, worth[part][word], minlength=documents)
    return total.astype(np.int64)


def encode_documents(docs: DataFrame, folder: str | None = None) -> DataFrame:
    """Align the texts of (doc_id, text) and keep their bitmaps: one row for each chunk of documents."""
    place = Path(folder or os.environ["TOKENIZER_DIR"])
    shared = docs.sparkSession.sparkContext.broadcast(((place / BYTE_VOCABULARY).read_bytes(), (place / PIECE_VOCABULARY).read_bytes()))

    def pack(number: int, ids: list[pa.Array], blocks: list[tuple[np.ndarray, list[str]]], bitmaps: Bitmaps) -> pa.RecordBatch:
        places, bits = bitmaps.merged()
        counts = np.concatenate([c for c, _ in blocks], axis=1)
        digests = [d for _, own in blocks for d in own]
        values = [number, pa.concat_arrays(ids), *counts, digests, *count_pairs(places, bits), places.tobytes(), bits.tobytes()]
        schema = pa.schema([(c, t) for c, t in zip([p.split()[0] for p in ENCODED.split(", ")], [pa.int64(), *[pa.list_(pa.int64())] * 5, pa.list_(pa.string()), *[pa.list_(pa.int64())] * 3, pa.binary(), pa.binary()], strict=True)])
        return pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(values, schema, strict=True)], schema=schema)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers, number = Tokenizers(*shared.value), 0
        ids, blocks, bitmaps, size, documents = [], [], Bitmaps(), 0, 0
        for batch in batches:
            for first, last, data, _ in text_blocks(batch["text"]):
                if ids and (size + len(data) > CHUNK_BYTES or documents + last - first > CHUNK_DOCUMENTS):
                    yield pack(number, ids, blocks, bitmaps)
                    ids, blocks, bitmaps, size, documents, number = [], [], Bitmaps(), 0, 0, number + 1
                done = align([t or "" for t in batch["text"].slice(first, last - first).to_pylist()], tokenizers)
                bitmaps.add(done.pair, done.document + documents)
                ids.append(batch["doc_id"].slice(first, last - first))
                blocks.append((done.counts, done.digests))
                size, documents = size + len(data), documents + last - first
        if ids:
            yield pack(number, ids, blocks, bitmaps)

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    chunk = F.shiftleft(F.spark_partition_id().cast("long"), 32) + F.col("chunk")
    return written(rows.mapInArrow(encode, ENCODED).withColumn("chunk", chunk))


def pair_counts(encoded: DataFrame) -> DataFrame:
    """Corpus-wide counts of linked ids: (pair, a, b, n_docs, n_links, best), best being whether no other b has more documents with a."""
    listed = encoded.select(F.explode(F.arrays_zip("pairs", "n_docs", "pair_links")).alias("p")).groupBy(F.col("p.pairs").alias("pair"))
    counts = listed.agg(F.sum("p.n_docs").alias("n_docs"), F.sum("p.pair_links").alias("n_links"))
    counts = counts.withColumn("a", F.shiftright("pair", PIECE_BITS)).withColumn("b", F.col("pair") % (1 << PIECE_BITS))
    best = F.col("n_docs") == F.max("n_docs").over(Window.partitionBy("a"))
    return counts.select("pair", "a", "b", "n_docs", "n_links", best.alias("best"))


def _score(chunk: pa.Table, counts: pa.Table) -> pa.Table:
    """Hand the corpus-wide counts of a chunk's pairs to its documents."""
    row = {name: chunk[name][0] for name in chunk.column_names}
    columns = {name: row[name].values for name in ("doc_id", *COUNTS, "groups_sha256")}
    places, bits = np.frombuffer(row["places"].as_buffer(), np.int64), np.frombuffer(row["bits"].as_buffer(), np.uint64)
    counts = counts.sort_by("pair")
    at = np.searchsorted(counts["pair"].to_numpy(), places >> Bitmaps.DIGIT_BITS + Bitmaps.WORD_BITS)
    documents = len(columns["doc_id"])
    for name, value in (("n_best", "best"), ("count_sum", "n_docs")):
        scores = counts[value].to_numpy().astype(float)
        columns[name] = pa.array(add_along(places, bits, scores[at], documents))
    return pa.table({name: columns[name] for name in (part.split()[0] for part in ALIGNED.split(", "))})


def align_documents(docs: DataFrame, folder: str | None = None) -> DataFrame:
    """Align both tokenizers' tokens in every text of (doc_id, text), and score the links by corpus-wide counts.

    Returns for each row doc_id, n_a and n_b (tokens), n_groups (stretches after which both tokenizers
    end a token), n_links (pairs of overlapping tokens), n_best (links to the b that most documents link
    with their a, ties included), count_sum (over all links, how many documents have the pair) and
    groups_sha256 (digest of the ids of all groups).

    A text that is null or empty, or that a tokenizer doesn't spell as it is, has no tokens: zeros and an
    empty digest. Repeated rows each count as a document. Extra columns are ignored. folder holds the
    vocabulary files; by default TOKENIZER_DIR names it.
    """
    encoded = encode_documents(docs, folder)
    counts = pair_counts(encoded)
    asked = encoded.select(F.col("chunk").alias("asker"), F.explode("pairs").alias("pair")).join(counts.select("pair", "n_docs", "best"), "pair")
    kept = encoded.drop("pairs", "n_docs", "pair_links")
    return kept.groupBy("chunk").cogroup(asked.groupBy("asker")).applyInArrow(_score, ALIGNED)


def token_alignments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token alignment of the whole document table."""
    return align_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"))
