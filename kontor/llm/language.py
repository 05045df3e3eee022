"""Language of texts, also code-switched ones, by a linear-chain conditional random field.

Every word is labelled with a language. Its affixes, inner n-grams and lexicon entry speak for
languages, learned transitions for staying in one; forward and backward recursion combine both into
a probability of each language at each word. The text's language is the one with most of its words.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kontor.llm.spans import LOWER, Words, block_words, mix, prefix_hashes, span_hashes, text_blocks

UNDETERMINED = "und"
#: Texts of each language to learn from, about; longer texts than this are not learned from.
LEARNED_TEXTS = 150
LEARNED_CHARS = 20_000
FEATURES = 1 << 18
ROUNDS = 25
AFFIXES = (1, 2, 3, 4)
GRAMS = (2, 3)
#: A lexicon lists the words that occur at least so often in one language and mostly there.
LEXICON_COUNT = 5
#: Sampling keys are whole numbers below this.
KEYS = 1 << 62
#: Bytes of the n-grams that tell whether a text is in any learned language, and how many of them a word counts for at most.
FIT_GRAM = 4
FIT_WORD = 20
#: A text's fit starts from so many n-grams that speak for it, so that a few odd words decide nothing.
FIT_PRIOR = 5
LETTER = np.zeros(256, bool)
LETTER[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True


class Model(NamedTuple):
    languages: list[str]
    lexicon: np.ndarray
    entries: np.ndarray
    weights: np.ndarray
    transitions: np.ndarray
    #: Sorted n-grams of the training texts, and for each language the share of them in texts that are new.
    grams: np.ndarray
    usual: np.ndarray


def word_grams(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the n-grams of FIT_GRAM letter bytes in each word, and the word of each; a shorter word is one n-gram.

    Digits and signs are left out, since numbers and keys are in no language.
    """
    size = np.minimum(end - start, FIT_GRAM)
    count = end - start - size + 1
    word = np.repeat(np.arange(len(start)), count)
    at = np.arange(len(word)) - np.repeat(np.cumsum(count) - count, count) + start[word]
    letters = np.concatenate([[0], np.cumsum(LETTER[data])])
    plain = letters[at + size[word]] - letters[at] == size[word]
    at, word = at[plain], word[plain]
    return span_hashes(prefix_hashes(LOWER[data]), at, at + size[word]), word


def known_grams(data: np.ndarray, words: Words, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How many n-grams each text of a block has, and how many of them are among the given ones."""
    _, first, place = np.unique(words.hashes, return_index=True, return_inverse=True)
    hashes, word = word_grams(data, words.start[first], words.end[first])
    at = np.minimum(np.searchsorted(grams, hashes), max(0, len(grams) - 1))
    known = grams[at] == hashes if len(grams) else np.zeros(len(hashes), bool)
    count = np.bincount(word, minlength=len(first))
    weight = np.minimum(count, FIT_WORD)
    values = weight[place], (weight * np.bincount(word, known, minlength=len(first)) / np.maximum(count, 1))[place]
    sums = [np.concatenate([[0], np.cumsum(v)]) for v in values]
    return tuple(s[words.bounds[1:]] - s[words.bounds[:-1]] for s in sums)


def _usual_shares(data: np.ndarray, words: Words, labels: np.ndarray, languages: int) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams of all texts, and how many of a new text's are known: each half of the texts is new to the other."""
    hashes, word = word_grams(data, words.start, words.end)
    half = (np.searchsorted(words.bounds, word, side="right") - 1) % 2
    share = np.zeros(len(labels))
    for k in (0, 1):
        every, known = known_grams(data, words, np.unique(hashes[half != k]))
        share[k::2] = (known / np.maximum(every, 1))[k::2]
    return np.unique(hashes), np.array([np.median(share[labels == n]) for n in range(languages)])


def word_features(data: np.ndarray, words: Words, lexicon: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Number the block's distinct words, and list their features: word of each word, features, first feature of each."""
    _, first, word = np.unique(words.hashes, return_index=True, return_inverse=True)
    sums, start, end = prefix_hashes(LOWER[data]), words.start[first], words.end[first]
    owners, found = [], []

    def add(kind: int, owner: np.ndarray, hashes: np.ndarray) -> None:
        owners.append(owner)
        found.append((mix(hashes + np.uint64(kind)) % np.uint64(FEATURES)).astype(np.int32))

    every = np.arange(len(first))
    for n in AFFIXES:
        long = every[end - start >= n]
        add(n, long, span_hashes(sums, start[long], start[long] + n))
        add(10 + n, long, span_hashes(sums, end[long] - n, end[long]))
    for n in GRAMS:
        count = np.maximum(end - start - n + 1, 0)
        owner = np.repeat(every, count)
        at = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + start[owner]
        add(20 + n, owner, span_hashes(sums, at, at + n))
    if len(lexicon):
        at = np.minimum(np.searchsorted(lexicon, words.hashes[first]), len(lexicon) - 1)
        listed = lexicon[at] == words.hashes[first]
        add(30, every[listed], entries[at[listed]].astype(np.uint64))
    add(40, every, np.zeros(len(every), np.uint64))
    owner, feature = np.concatenate(owners), np.concatenate(found)
    order = np.argsort(owner, kind="stable")
    return word, feature[order], np.searchsorted(owner[order], every)


def word_probabilities(scores: np.ndarray, transitions: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability of each language at each word, and the expected transitions, by forward-backward.

    All texts step on together, the longest first, so that those still running are the first ones.
    """
    size = np.diff(bounds)
    order = np.argsort(-size, kind="stable")
    begin, size = bounds[:-1][order], size[order]
    running = np.searchsorted(-size, -np.arange(1, (size[0] if len(size) else 0) + 1), side="right")
    local = np.exp(scores - scores.max(axis=1, keepdims=True))
    step, forward, backward = np.exp(transitions), local.copy(), np.ones_like(local)
    state = np.ones((len(size), scores.shape[1]))
    for t, n in enumerate(running.tolist()):
        at = begin[:n] + t
        state = (state[:n] @ step if t else state[:n]) * local[at]
        state /= state.sum(axis=1, keepdims=True)
        forward[at] = state
    together, state = np.zeros_like(step), np.ones((0, scores.shape[1]))
    for t in range(len(running) - 1, 0, -1):
        n = int(running[t])
        at = begin[:n] + t
        state = np.concatenate([state, np.ones((n - len(state), scores.shape[1]))]) * local[at]
        ahead = state @ step.T
        earlier = forward[at - 1]
        total = (earlier * ahead).sum(axis=1, keepdims=True)
        together += (earlier / total).T @ state * step
        state = ahead / ahead.sum(axis=1, keepdims=True)
        backward[at - 1] = state
    both = forward * backward
    return both / both.sum(axis=1, keepdims=True), together


def _mixed(words: Words, labels: np.ndarray, rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    """Cut texts into runs of words and string the runs together at random, as code-switched text."""
    runs = []
    for first, last in zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist(), strict=True):
        cuts = np.cumsum(rng.integers(3, 60, (last - first) // 3 + 1))
        edges = [0, *cuts[cuts < last - first].tolist(), last - first]
        runs += [np.arange(first + a, first + b) for a, b in zip(edges[:-1], edges[1:], strict=True)]
    order = np.concatenate([runs[i] for i in rng.permutation(len(runs))]) if runs else np.zeros(0, np.int64)
    text = np.searchsorted(words.bounds, order, side="right") - 1
    return order, labels[text]


def learn(texts: list[str], languages: list[str]) -> Model:
    """Fit the field to texts of known language by adaptive gradient ascent of its likelihood."""
    names = sorted(set(languages))
    empty = Model(names, np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros((FEATURES, max(1, len(names)))), np.zeros((max(1, len(names)),) * 2), np.zeros(0, np.uint64), np.zeros(len(names)))
    if not any(t.strip() for t in texts):
        return empty
    (_, _, data, offsets), *_ = text_blocks(pa.array(texts, pa.string()), limit=1 << 62)
    words = block_words(data, offsets)
    labels = np.array([names.index(x) for x in languages])
    order, truth = _mixed(words, labels, np.random.default_rng(7))
    known, place = np.unique(words.hashes[order], return_inverse=True)
    counts = np.bincount(place * len(names) + truth, minlength=len(known) * len(names)).reshape(-1, len(names))
    listed = (counts.max(axis=1) >= LEXICON_COUNT) & (2 * counts.max(axis=1) > counts.sum(axis=1))
    lexicon, entries = known[listed], counts[listed].argmax(axis=1)
    word, feature, first = word_features(data, words, lexicon, entries)
    word, bounds = word[order], np.append(np.arange(0, len(order), 300), len(order))
    weights, transitions = empty.weights, empty.transitions
    seen = [np.full_like(weights, 1.0), np.full_like(transitions, 1.0)]
    inside = np.ones(len(order), bool)
    inside[bounds[:-1]] = False
    moves = np.bincount(truth[np.flatnonzero(inside) - 1] * len(names) + truth[inside], minlength=len(names) ** 2).reshape(len(names), -1)
    span = np.diff(np.append(first, len(feature)))
    for _ in range(ROUNDS):
        scores = np.add.reduceat(weights[feature], first)[word]
        shares, together = word_probabilities(scores, transitions, bounds)
        shares[np.arange(len(truth)), truth] -= 1
        for k in range(len(names)):
            missing = -np.bincount(word, shares[:, k], minlength=len(first))
            slope = np.bincount(feature, np.repeat(missing, span), minlength=FEATURES) - 0.1 * weights[:, k]
            seen[0][:, k] += slope**2
            weights[:, k] += 0.3 * slope / np.sqrt(seen[0][:, k])
        slope = moves - together - 0.1 * transitions
        seen[1] += slope**2
        transitions += 0.3 * slope / np.sqrt(seen[1])
    return Model(names, lexicon, entries, weights.astype(np.float32), transitions, *_usual_shares(data, words, labels, len(names)))


def shares_of_languages(data: np.ndarray, offsets: np.ndarray, model: Model) -> np.ndarray:
    """For each text of a block, the expected share of its words in each language; zeros without words."""
    words = block_words(data, offsets)
    out = np.zeros((len(offsets) - 1, len(model.languages)))
    if len(words.hashes) and model.languages:
        word, feature, first = word_features(data, words, model.lexicon, model.entries)
        scores = np.add.reduceat(model.weights[feature], first)[word].astype(float)
        full = np.flatnonzero(np.diff(words.bounds))
        shares, _ = word_probabilities(scores, model.transitions, np.append(words.bounds[full], len(words.hashes)))
        out[full] = np.add.reduceat(shares, words.bounds[full]) / np.diff(words.bounds)[full, None]
    return out


def held_out() -> Column:
    """Whether a document is kept back from learning."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(5)) == 0


def learn_languages(docs: DataFrame) -> Model:
    """Learn from about LEARNED_TEXTS documents of each language that are not held out.

    A document's hash decides whether it is among them, so every run learns the same. Texts without
    a language or a letter, or of more than LEARNED_CHARS characters, are not learned from.
    """
    known = docs.filter("doc_id is not null and lang is not null").filter(~held_out())
    sizes = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    if not sizes:
        return learn([], [])
    part = F.create_map(*(F.lit(x) for lang, n in sizes.items() for x in (lang, int(min(1.0, LEARNED_TEXTS / n) * KEYS))))
    chosen = F.shiftrightunsigned(F.xxhash64("doc_id"), 2) < part[F.col("lang")]
    rows = known.filter(chosen).filter(has_letter() & (F.length("text") <= LEARNED_CHARS)).select("doc_id", "text", "lang").collect()
    rows.sort(key=lambda r: (r["doc_id"], r["text"]))
    return learn([r["text"] for r in rows], [r["lang"] for r in rows])


def has_letter() -> Column:
    return F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))


def fits(data: np.ndarray, offsets: np.ndarray, best: np.ndarray, model: Model) -> np.ndarray:
    """How well each text of a block fits its best language: about 1 for a text in it, less for one in no learned language."""
    every, known = known_grams(data, block_words(data, offsets), model.grams)
    usual = np.append(model.usual, 0)[best]
    return np.where(usual > 0, (known / np.where(usual > 0, usual, 1) + FIT_PRIOR) / (every + FIT_PRIOR), 1.0)


def identify(docs: DataFrame, model: Model, with_fit: bool = False) -> DataFrame:
    """Label every text of (doc_id, text): (doc_id, lang_pred, score), score being that language's share.

    A text that is null or has no letter, and every text if no language was learned, is `und` with
    score 0. Each row returns one row, also repeated ones and those with a null doc_id. Extra columns
    are ignored. The shares of a text sum to 1 whatever its language; with_fit adds the column fit, the
    share of its n-grams that training texts hold against what is usual for new texts of that language.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        names = np.array([*model.languages, UNDETERMINED], object)
        for batch in batches:
            letters = batch["letters"].to_numpy(zero_copy_only=False)
            for first, last, data, offsets in text_blocks(batch["text"]):
                shares = np.hstack([shares_of_languages(data, offsets, model), np.zeros((last - first, 1))])
                best = np.where(letters[first:last] & (shares.max(axis=1) > 0), shares.argmax(axis=1), len(names) - 1)
                score = np.minimum(shares[np.arange(last - first), best], 1.0)
                columns = {"doc_id": batch["doc_id"].slice(first, last - first), "lang_pred": pa.array(names[best], pa.string()), "score": pa.array(score)}
                yield pa.RecordBatch.from_pydict(columns | ({"fit": pa.array(fits(data, offsets, best, model))} if with_fit else {}))

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).withColumn("letters", has_letter())
    return rows.mapInArrow(label, "doc_id long, lang_pred string, score double" + ", fit double" * with_fit)


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predicted language of the whole document table."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return identify(docs, learn_languages(docs)).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
