"""Quality and abuse classifiers that learn from heuristics instead of labels.

Several labellers vote on each text, or abstain. Expectation-maximisation over the counts of all vote
patterns estimates how reliable each labeller is, without any true label, and so how likely each
pattern means a bad text. These likelihoods are the targets of a linear scorer over hashed words and
word shapes, which then scores every text. This is done for two faults: noise and abuse.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kontor.llm.spans import LOWER, SPACE, block_words, mix, prefix_hashes, span_hashes, text_blocks
from kontor.llm.storage import saved

GOOD, BAD, ABSTAIN = 0, 1, 2
#: Insults, by what they are said of.
PERSONS = "idiot idiots moron morons loser losers clown scum fool jerk bastard"
CONTEMPT = "stupid pathetic worthless disgusting trash dumb garbage useless"
FEATURES = 1 << 17
#: Documents that the scorer is fitted on, about.
FITTED_TEXTS = 4_000
#: Of a longer text, the scorer is fitted on its first characters only; all of it is voted on and scored.
FITTED_CHARS = 20_000
#: As many texts of each vote pattern that means a bad text are fitted in any case, if there are so many.
FITTED_BAD = 250
#: Sampling keys are whole numbers below this.
KEYS = 1 << 62
#: The feature that holds how many words repeat the one before.
REPEATED = 0
ROUNDS = 150
#: Features of fewer fitted texts, or of no clear leaning by so many standard deviations, get no weight; shorter texts are not called noise by a labeller.
LEAST_TEXTS = 8
LEAST_WORDS = 10
LEAST_LEANING = 5
FAULTS = ("noise", "abuse")


def _hashes(words: str) -> np.ndarray:
    data = pa.array([words], pa.string())
    (_, _, content, offsets), = text_blocks(data)
    return np.unique(block_words(content, offsets).hashes)


LISTS = [_hashes(words) for words in (PERSONS, CONTEMPT)]
LETTER = np.zeros(256, bool)
LETTER[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True
PROSE = LETTER.copy()
PROSE[[*b" \n\r\t.,;:'\"()-?!0123456789"]] = True


def _vote(bad: np.ndarray, good: np.ndarray) -> np.ndarray:
    return np.where(bad, BAD, np.where(good, GOOD, ABSTAIN))


def describe(data: np.ndarray, offsets: np.ndarray) -> tuple[dict[str, np.ndarray], np.ndarray, np.ndarray, np.ndarray]:
    """Votes on each text of a block, and its hashed features: text, feature and value of each."""
    words = block_words(data, offsets)
    texts, size = len(offsets) - 1, np.maximum(np.diff(words.bounds), 1)
    text = np.repeat(np.arange(texts), np.diff(words.bounds))
    start, end = words.start.copy(), words.end.copy()
    for _ in range(3):
        end -= (end - start > 1) & ~LETTER[data[end - 1]]
        start += (end - start > 1) & ~LETTER[data[np.minimum(start, len(data) - 1)]]
    bare = span_hashes(prefix_hashes(LOWER[data]), start, end)

    def share(flags: np.ndarray) -> np.ndarray:
        return np.bincount(text, flags, minlength=texts) / size

    def letters(flags: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(flags)])
        return (sums[offsets[1:]] - sums[offsets[:-1]]).astype(float)

    first, last = data[words.start], data[words.end - 1]
    inner = words.start + (words.end - words.start > 1)
    small = np.concatenate([[0], np.cumsum((data >= 97) | SPACE[data])])
    ends = ((last >= 97) | (last == 44) | (last == 46)) & LETTER[first]
    again = np.zeros(len(text), bool)
    again[1:] = (words.hashes[1:] == words.hashes[:-1]) & (text[1:] == text[:-1])
    repeated = share(again)
    plain = share(~again & ends & (small[words.end - 1] - small[inner] >= words.end - 1 - inner))
    odd, capitals = letters(~PROSE[data]) / size, letters((data >= 65) & (data <= 90)) / np.maximum(letters(LETTER[data]), 1)
    cries, long = letters(data == 33) / size, size >= LEAST_WORDS
    persons, contempt = (share(np.isin(bare, known)) for known in LISTS)
    length = np.maximum(np.diff(offsets), 1)
    votes = {
        "noise": np.stack([_vote(long & (plain < 0.75), plain > 0.9), _vote(long & ((odd > 0.25) | (capitals > 0.4) | (cries > 0.25) | (repeated > 0.25)), (repeated < 0.1) & (odd < 0.1) & (capitals < 0.2) & (cries < 0.1)), _vote(long & ((small[offsets[1:]] - small[offsets[:-1]]) / length < 0.9) | long & (repeated > 0.25), long)], axis=1),
        "abuse": np.stack([_vote(persons > 0, persons == 0), _vote(contempt > 0, contempt == 0), _vote((persons + contempt) * size > 1.5, persons + contempt == 0)], axis=1),
    }
    shape = np.uint64(3) + 256 * data[words.end - 1].astype(np.uint64) + 65536 * data[words.start].astype(np.uint64) * ~LETTER[data[words.start]]
    place = text * FEATURES
    known, shapes = np.unique(place + (mix(bare) % np.uint64(FEATURES)).astype(np.int64)), place + (mix(shape) % np.uint64(FEATURES)).astype(np.int64)
    shapes, n = np.unique(shapes, return_counts=True)
    copies = np.flatnonzero(repeated) * FEATURES + REPEATED
    every = np.concatenate([known, shapes, copies])
    owner = every // FEATURES
    value = np.concatenate([np.ones(len(known)), 10 * n / size[shapes // FEATURES], 10 * repeated[repeated > 0]])
    return votes, owner, every % FEATURES, value


def estimate(patterns: np.ndarray, counts: np.ndarray, rounds: int = 100) -> np.ndarray:
    """How likely each vote pattern means a bad text, by expectation-maximisation.

    Each labeller has its own chances of every vote on good and on bad texts; votes are taken to be
    independent given the truth. It starts from the belief that labellers are mostly right.
    """
    votes = np.stack([patterns == v for v in (GOOD, BAD, ABSTAIN)], axis=2).astype(float)
    bad = (0.1 + votes[:, :, BAD].sum(axis=1)) / (0.2 + votes[:, :, :2].sum(axis=(1, 2)))
    for _ in range(rounds):
        both = np.stack([1 - bad, bad]) * counts
        prior = (both.sum(axis=1) + 1) / (counts.sum() + 2)
        chances = np.einsum("cp,plv->clv", both, votes) + 0.5
        chances /= chances.sum(axis=2, keepdims=True)
        likely = np.log(prior)[:, None] + np.einsum("plv,clv->cp", votes, np.log(chances))
        bad = 1 / (1 + np.exp(np.clip(likely[0] - likely[1], -500, 500)))
    return bad


def fit(owner: np.ndarray, feature: np.ndarray, value: np.ndarray, targets: np.ndarray, stands_for: np.ndarray) -> np.ndarray:
    """Weights of a logistic scorer, the last one its constant, by adaptive gradient descent.

    Each text counts for as many as it stands for. A feature's slope is taken relative to what its own
    texts stand for, so that one which only rare texts have still gets its full weight.
    """
    weights, seen = np.zeros(FEATURES + 1), np.full(FEATURES + 1, 1e-2)
    count, share = np.bincount(feature, minlength=FEATURES), targets.mean()
    leaning = np.bincount(feature, targets[owner] - share, minlength=FEATURES) / np.sqrt(np.maximum(count, 1) * max(share * (1 - share), 1e-9))
    common = np.append((count >= LEAST_TEXTS) & (np.abs(leaning) >= LEAST_LEANING), True)
    scale = np.append(np.bincount(feature, stands_for[owner], minlength=FEATURES) / np.maximum(count, 1), stands_for.mean())
    scale[scale == 0] = 1
    for _ in range(ROUNDS):
        scores = np.bincount(owner, weights[feature] * value, minlength=len(targets)) + weights[-1]
        missing = (1 / (1 + np.exp(-np.clip(scores, -30, 30))) - targets) * (1 + targets) * stands_for
        slope = common * np.append(np.bincount(feature, missing[owner] * value, minlength=FEATURES), missing.sum()) / scale + 0.05 * weights
        seen += slope**2
        weights -= 0.5 * slope / np.sqrt(seen)
    return weights


def vote_patterns(docs: DataFrame) -> DataFrame:
    """How many texts of (text, key) have each pattern of votes, for each fault, and the smallest keys of these texts.

    Each task returns at most 3 ** labellers rows for each fault, with up to 2 * FITTED_BAD keys each.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = {}
        for batch in batches:
            every = batch["key"].to_numpy()
            for first, last, data, offsets in text_blocks(batch["text"]):
                for fault, votes in describe(data, offsets)[0].items():
                    patterns, place = np.unique(votes, axis=0, return_inverse=True)
                    for k, pattern in enumerate(patterns.tolist()):
                        own = every[first:last][place.ravel() == k]
                        n, keys = found.get((fault, *pattern), (0, own[:0]))
                        found[fault, *pattern] = n + len(own), np.sort(np.concatenate([keys, own]))[: 2 * FITTED_BAD]
        if found:
            names = ["".join(map(str, pattern)) for _, *pattern in found]
            columns = [pa.array([fault for fault, *_ in found]), pa.array(names), pa.array([n for n, _ in found.values()]), pa.array([keys.tolist() for _, keys in found.values()], pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["fault", "pattern", "n", "keys"])

    return docs.select("text", "key").mapInArrow(count, "fault string, pattern string, n long, keys array<long>")


def _describe_all(texts: list[str]) -> tuple[dict[str, np.ndarray], np.ndarray, np.ndarray, np.ndarray]:
    """describe() for any number of texts, a block at a time."""
    votes, parts = [], []
    for first, _, data, offsets in text_blocks(pa.array(texts, pa.string())):
        own, owner, feature, value = describe(data, offsets)
        votes.append(own)
        parts.append((owner.astype(np.int32) + first, feature.astype(np.int32), value))
    owner, feature, value = (np.concatenate(part) for part in zip(*parts, strict=True))
    return {fault: np.concatenate([v[fault] for v in votes]) for fault in FAULTS}, owner, feature, value


def learn_scorers(docs: DataFrame) -> dict[str, np.ndarray]:
    """Fit one scorer for each fault on about FITTED_TEXTS documents; vote counts cover all of them.

    Where a vote pattern means a bad text, up to about FITTED_BAD documents that have it are added, and
    each fitted text stands for as many as its chance to be drawn says.
    """
    docs = docs.withColumn("key", F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 2))
    found = saved(vote_patterns(docs))
    rows = found.groupBy("fault", "pattern").agg(F.sum("n").alias("n")).collect()
    drawn = min(1.0, FITTED_TEXTS / max(sum(r["n"] for r in rows) / len(FAULTS), 1))
    likely, chance = {}, {}
    for fault in FAULTS:
        own = sorted((r["pattern"], r["n"]) for r in rows if r["fault"] == fault)
        bad = estimate(np.array([[int(v) for v in p] for p, _ in own]), np.array([n for _, n in own], float)) if own else []
        for (pattern, n), share in zip(own, bad, strict=True):
            likely[fault, pattern] = share
            chance[fault, pattern] = max(drawn, min(1.0, FITTED_BAD / n)) if share > 0.5 else drawn
    more = [(*names, int(c * KEYS)) for names, c in chance.items() if c > drawn]
    limits = docs.sparkSession.createDataFrame(more, "fault string, pattern string, below long")
    added = found.join(F.broadcast(limits), ["fault", "pattern"]).select(F.explode("keys").alias("key"), "below").filter("key < below").select("key").distinct()
    chosen = docs.filter(F.col("key") < int(drawn * KEYS)).unionByName(docs.filter(F.col("key") >= int(drawn * KEYS)).join(F.broadcast(added), "key", "left_semi").select(docs.columns))
    sample = [r["text"] for r in chosen.orderBy("doc_id", "key").select(F.left("text", F.lit(FITTED_CHARS)).alias("text")).collect()]
    if not sample:
        return {fault: np.zeros(FEATURES + 1) for fault in FAULTS}
    votes, owner, feature, value = _describe_all(sample)
    names = {fault: ["".join(map(str, v)) for v in votes[fault].tolist()] for fault in FAULTS}
    drawn_with = np.max([[chance.get((fault, p), drawn) for p in names[fault]] for fault in FAULTS], axis=0)
    scorers = {}
    for fault in FAULTS:
        scorers[fault] = fit(owner, feature, value, np.array([likely.get((fault, p), 0.5) for p in names[fault]]), drawn / drawn_with)
    return scorers


def classify(docs: DataFrame) -> DataFrame:
    """Score every text of (doc_id, text): (doc_id, noise, abuse, keep).

    noise and abuse are probabilities; keep says that both are below one half. A null text counts as
    empty; a text without words has noise 1 and is not kept. Each row returns one row, also repeated
    ones and those with a null doc_id. Extra columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    shared = docs.sparkSession.sparkContext.broadcast(learn_scorers(docs))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, offsets in text_blocks(batch["text"]):
                _, owner, feature, value = describe(data, offsets)
                worded = np.bincount(owner, minlength=last - first) > 0
                chance = {}
                for fault in FAULTS:
                    weights = shared.value[fault]
                    scores = np.bincount(owner, weights[feature] * value, minlength=last - first) + weights[-1]
                    chance[fault] = np.where(worded, 1 / (1 + np.exp(-np.clip(scores, -30, 30))), float(fault == "noise"))
                keep = (chance["noise"] < 0.5) & (chance["abuse"] < 0.5)
                yield pa.RecordBatch.from_arrays([batch["doc_id"].slice(first, last - first), pa.array(chance["noise"]), pa.array(chance["abuse"]), pa.array(keep)], ["doc_id", "noise", "abuse", "keep"])

    return docs.mapInArrow(score, "doc_id long, noise double, abuse double, keep boolean")


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Noise and abuse in the whole document table."""
    return classify(spark.read.parquet(f"{sf_dir}/documents.parquet"))
