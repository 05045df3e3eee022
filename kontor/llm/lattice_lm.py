"""Probability of texts under a subword model that sums over all segmentations.

The pieces of an existing vocabulary span a lattice over each word; the forward recursion adds up, in
log space, every way to cut the word into pieces. The vocabulary's order gives first piece scores, and
one expectation step over the words of all training texts turns them into piece probabilities. A word
seen in training is also one arc of its own, as likely as its discounted count says; what the discount
leaves goes to the lattice, so that new words get their share. As a text goes on, the words that it has
used so far become likelier, as a Dirichlet prior of fixed strength says.
"""

from __future__ import annotations

import json
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kontor.llm import exchange
from kontor.llm.bpe import WORD_END, read_definition
from kontor.llm.spans import LOWER, block_words, prefix_hashes, span_hashes, text_blocks
from kontor.llm.storage import saved

DISCOUNT = 0.6
#: How many words of a text weigh as much as what the corpus says.
PRIOR_WORDS = 150
#: Chunks whose use of pieces is added up at a time.
ADDED_CHUNKS = 32
SCORED = "doc_id long, held_out boolean, n_tokens long, n_known long, known_log double, score double"
#: Numbers of rows that hold sums instead of a chunk's answers: words and tokens, and the use of pieces.
STATISTICS, PIECE_USE = -1, -2


class Pieces(NamedTuple):
    """Sorted piece hashes, their log probabilities, the log chance that a piece ends a word, and the hashes of all that pieces begin with."""

    hashes: np.ndarray
    logs: np.ndarray
    stop: float
    prefixes: np.ndarray


def read_pieces(tokenizer_dir: str | None = None) -> Pieces:
    """All pieces of the vocabulary and all single bytes, scored by the vocabulary's order."""
    definition = json.loads(read_definition(tokenizer_dir))
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {chr(b): b for b in visible} | {chr(256 + n): b for n, b in enumerate(b for b in range(256) if b not in visible)}
    special = {t["content"] for t in definition["added_tokens"]}
    ranked = sorted((i, token.removesuffix(WORD_END)) for token, i in definition["model"]["vocab"].items() if token not in special)
    pieces = dict.fromkeys(bytes([b]) for b in range(256))
    pieces |= dict.fromkeys(bytes(letters[c] for c in token) for _, token in ranked)
    known = [p for p in pieces if p]
    data, size = np.frombuffer(b"".join(known), np.uint8), np.array([len(p) for p in known])
    sums, ends = prefix_hashes(LOWER[data]), np.cumsum(size)
    hashes, first = np.unique(span_hashes(sums, ends - size, ends), return_index=True)
    prefixes = np.unique(span_hashes(sums, np.repeat(ends - size, size), np.arange(len(data)) + 1))
    weight = 1 / (first + 10.0)
    return Pieces(hashes, np.log(weight / weight.sum()), np.log(0.3), prefixes)


def _filter(hashes: np.ndarray) -> np.ndarray:
    """A table that tells by their upper bits which hashes may be among the given ones."""
    maybe = np.zeros(1 << 22, bool)
    maybe[(hashes >> np.uint64(42)).astype(np.int64)] = True
    return maybe


def _arcs(sums: np.ndarray, start: np.ndarray, end: np.ndarray, pieces: Pieces) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Every piece at every place of every word: number of the word, place in it, length and number of the piece.

    A place is read on only as long as some piece begins like what was read.
    """
    begins, maybe = _filter(pieces.prefixes), _filter(pieces.hashes)
    size = end - start
    word = np.repeat(np.arange(len(start)), size)
    at = np.arange(len(word)) - np.repeat(np.cumsum(size) - size, size) + start[word]
    found, n = [(np.zeros(0, np.int64),) * 4], 0
    while len(at):
        n += 1
        hashes = span_hashes(sums, at, at + n)
        upper = (hashes >> np.uint64(42)).astype(np.int64)
        own = np.flatnonzero(maybe[upper])
        piece = np.minimum(np.searchsorted(pieces.hashes, hashes[own]), len(pieces.hashes) - 1)
        same = pieces.hashes[piece] == hashes[own]
        own, piece = own[same], piece[same]
        found.append((word[own], at[own] - start[word[own]], np.full(len(own), n), piece))
        on = begins[upper] & (at + n < end[word])
        word, at = word[on], at[on]
    return tuple(np.concatenate(column) for column in zip(*found, strict=True))


def word_lattices(sums: np.ndarray, start: np.ndarray, end: np.ndarray, pieces: Pieces, counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Log probability of each word over all its segmentations, and with counts the expected use of each piece.

    All words step on together: arcs are taken by the place where they end, and then by length, so that
    no two of a step end at the same node.
    """
    used, size = np.zeros(len(pieces.hashes) + 1), end - start
    word, place, n, piece = _arcs(sums, start, end, pieces)
    step = (place + n) * (n.max(initial=0) + 1) + n
    order = np.argsort(step, kind="stable")
    step, word, place, n, piece = (x[order] for x in (step, word, place, n, piece))
    first = np.cumsum(size + 1) - size - 1
    cost = pieces.logs[piece] + np.where(place + n == size[word], pieces.stop, np.log1p(-np.exp(pieces.stop)))
    begin = first[word] + place
    stop = begin + n
    cuts = np.flatnonzero(np.diff(step, prepend=-1)).tolist()
    steps = [slice(a, b) for a, b in zip(cuts, [*cuts[1:], len(step)], strict=True)]
    forward = np.full(int((size + 1).sum()), -np.inf)
    forward[first] = 0
    for own in steps:
        forward[stop[own]] = np.logaddexp(forward[stop[own]], forward[begin[own]] + cost[own])
    out = forward[first + size]
    if counts is not None:
        backward = np.full_like(forward, -np.inf)
        backward[first + size] = 0
        for own in reversed(steps):
            backward[begin[own]] = np.logaddexp(backward[begin[own]], cost[own] + backward[stop[own]])
        share = np.exp(forward[begin] + cost + backward[stop] - out[word]) * counts[word]
        used += np.bincount(piece, share, minlength=len(used))
        used[-1] += counts.sum()
    return out, used


def _train_words(docs: pa.Table, pieces: Pieces, buckets: int) -> tuple[pa.Table, np.ndarray]:
    """A chunk's distinct words with their training counts, and how often these words use each piece.

    Each distinct word counts once in a block, since the pieces have to explain new words.
    """
    keys, counts, used = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], np.zeros(len(pieces.hashes) + 1)
    learn = ~docs["held_out"].to_numpy()
    for first, last, data, offsets in text_blocks(docs["text"]):
        words = block_words(data, offsets)
        known, at, place = np.unique(words.hashes, return_index=True, return_inverse=True)
        own = np.bincount(place, np.repeat(learn[first:last], np.diff(words.bounds)), minlength=len(known))
        trained = at[own > 0]
        used += word_lattices(prefix_hashes(LOWER[data]), words.start[trained], words.end[trained], pieces, np.ones(len(trained)))[1]
        keys.append(known)
        counts.append(own.astype(np.int64))
    keys, place = np.unique(np.concatenate(keys), return_inverse=True)
    counts = np.bincount(place, np.concatenate(counts), minlength=len(keys))
    sent = exchange.send(docs["chunk"][0].as_py(), keys, counts, (keys % np.uint64(buckets)).astype(np.int64))
    return sent, used


def _send(docs: pa.Table, pieces: Pieces, buckets: int) -> pa.Table:
    sent, used = _train_words(docs, pieces, buckets)
    extra = pa.table({"bucket": pa.array([-1 - docs["chunk"][0].as_py() // ADDED_CHUNKS], pa.int32()), "chunk": pa.array([PIECE_USE], pa.int64()), "keys": pa.array([used.tobytes()]), "counts": pa.array([b""])})
    return pa.concat_tables([sent, extra.cast(sent.schema)])


def _add(sent: pa.Table) -> pa.Table:
    """Corpus-wide training counts for every chunk, and for each bucket how many words and tokens it holds.

    Buckets below 0 hold the use of pieces in up to ADDED_CHUNKS chunks.
    """
    if sent["bucket"][0].as_py() < 0:
        used = np.sum([np.frombuffer(k, float) for k in sent["keys"].to_pylist()], axis=0)
        return pa.table({"chunk": sent["chunk"].slice(0, 1), "bucket": sent["bucket"].slice(0, 1), "keys": pa.array([used.tobytes()]), "totals": pa.array([b""])})
    keys = np.concatenate([np.frombuffer(k, np.uint64) for k in sent["keys"].to_pylist()])
    counts = np.concatenate([np.frombuffer(c, np.uint32) for c in sent["counts"].to_pylist()])
    known = np.unique(keys[counts > 0])
    answers = exchange.add_up(sent, "uint64", 1)
    extra = {"chunk": pa.array([STATISTICS], pa.int64()), "bucket": sent["bucket"].slice(0, 1), "keys": pa.array([b"."]), "totals": pa.array([np.array([len(known), counts.sum()], np.int64).tobytes()])}
    return pa.concat_tables([answers, pa.table(extra).cast(answers.schema)])


def _score(docs: pa.Table, answers: pa.Table, pieces: Pieces, tokens: int, distinct: int, texts: int) -> pa.Table:
    known, totals = exchange.answered(answers)
    left = np.log(max(DISCOUNT * (distinct - 1), 0.5) / max(tokens, 1))
    rows = []
    for first, _, data, offsets in text_blocks(docs["text"]):
        words = block_words(data, offsets)
        _, at, place = np.unique(words.hashes, return_index=True, return_inverse=True)
        count = exchange.look_up(words.hashes[at], known, totals, 0)
        new = word_lattices(prefix_hashes(LOWER[data]), words.start[at], words.end[at], pieces)[0] + left
        with np.errstate(divide="ignore"):
            log = np.logaddexp(np.log(np.maximum(count - DISCOUNT, 0) / max(tokens, 1)), new)
        low, high = words.bounds[:-1], words.bounds[1:]
        values = (count > 0)[place], np.log10(count + 0.5)[place], _adapted(np.exp(log)[place], log[place], place, low, high, texts / max(tokens, 1))
        sums = [np.concatenate([[0], np.cumsum(v)]) for v in values]
        seen, base, score = (s[high] - s[low] for s in sums)
        ends = np.log10(max(texts, 0.5) / max(tokens, 1))
        rows.append((np.arange(first, first + len(low)), high - low + 1, seen + (texts > 0), base + np.log10(texts + 0.5), score + ends))
    at, *columns = (np.concatenate(c) for c in zip(*rows, strict=True))
    names = [part.split()[0] for part in SCORED.split(", ")]
    return pa.table([docs["doc_id"].take(pa.array(at)), docs["held_out"].take(pa.array(at)), *map(pa.array, columns)], names)


def _adapted(chance: np.ndarray, log: np.ndarray, word: np.ndarray, low: np.ndarray, high: np.ndarray, end: float) -> np.ndarray:
    """Log10 probability of each word, given how often its text has used it before.

    Where a word is new to its text, the logarithm is taken as it came, since a very long word's
    chance may be too small to write down.
    """
    text, at = np.repeat(np.arange(len(low)), high - low), np.arange(len(word))
    order = np.lexsort((word, text))
    new = np.append(True, (np.diff(word[order]) != 0) | (np.diff(text[order]) != 0))[: len(order)]
    before = np.zeros(len(word), np.int64)
    before[order] = at - np.maximum.accumulate(np.where(new, at, 0))
    ahead = np.log10(at - low[text] + PRIOR_WORDS)
    used = np.log10(np.where(before > 0, before * (1 - end) + PRIOR_WORDS * chance, 1))
    return np.where(before > 0, used, log / np.log(10) + np.log10(PRIOR_WORDS)) - ahead


def score_texts(docs: DataFrame, held_out: Column, tokenizer_dir: str | None = None) -> DataFrame:
    """Log10 probability of every text of (doc_id, text), learned from the rows that are not held out.

    Returns (doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score). Tokens are words,
    with A-Z lowered, and one end for each text; a null text has its end alone. n_known counts tokens
    that training texts hold. base_score is the score of a plain word model that adds one half to every
    count. Every row returns one row, also repeated ones and those with a null doc_id, which count as
    held out. Extra columns are ignored.
    """
    held = F.coalesce(held_out, F.lit(True))
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"), held.alias("held_out"))
    chunked, chunks = exchange.with_chunks(docs)
    texts = docs.filter("not held_out").count()
    pieces = read_pieces(tokenizer_dir)
    first = pieces
    sent = chunked.groupBy("chunk").applyInArrow(lambda docs: _send(docs, first, chunks), exchange.SENT)
    answers = saved(sent.groupBy("bucket").applyInArrow(_add, exchange.ANSWERS).filter(F.octet_length("keys") > 0))
    pieces = _learned(answers.filter(F.col("chunk") == PIECE_USE), pieces)
    totals = [np.frombuffer(r["totals"], np.int64) for r in answers.filter(F.col("chunk") == STATISTICS).select("totals").collect()]
    distinct, tokens = np.sum(totals, axis=0).tolist() if totals else (0, 0)
    tokens, distinct = tokens + texts, distinct + (texts > 0)
    both = chunked.groupBy("chunk").cogroup(answers.filter(F.col("chunk") >= 0).groupBy("chunk"))
    scored = both.applyInArrow(lambda docs, answers: _score(docs, answers, pieces, tokens, distinct, texts), SCORED)
    base = F.col("known_log") - F.col("n_tokens") * F.log10(F.lit(tokens + 0.5 * (distinct + 1)))
    return scored.select("doc_id", "held_out", "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"), base.alias("base_score"), "score")


def _learned(use: DataFrame, pieces: Pieces) -> Pieces:
    """Piece probabilities from their expected use, which tasks add up until a few rows are left."""

    def add(rows: pa.Table) -> pa.Table:
        return pa.table({"keys": pa.array([np.sum([np.frombuffer(k, float) for k in rows["keys"].to_pylist()], axis=0).tobytes()])})

    use, groups = use.select("keys"), use.count() // ADDED_CHUNKS
    while groups:
        use = use.groupBy(F.pmod(F.xxhash64("keys"), F.lit(groups))).applyInArrow(add, "keys binary")
        groups //= ADDED_CHUNKS
    used = np.sum([np.frombuffer(r["keys"], float) for r in use.collect()] or [np.zeros(len(pieces.hashes) + 1)], axis=0)
    share = (used[:-1] + 0.01) / (used[:-1] + 0.01).sum()
    return pieces._replace(logs=np.log(share), stop=float(np.log(np.clip(used[-1] / max(used[:-1].sum(), 1), 0.01, 0.99))))


def held_out() -> Column:
    """Whether a document is kept back from learning."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(5)) == 1


def document_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Scores of the whole document table."""
    return score_texts(spark.read.parquet(f"{sf_dir}/documents.parquet"), held_out())
