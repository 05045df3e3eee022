"""Exact byte-pair encoding and decoding in linear time, by longest matches and backtracking.

An Aho-Corasick automaton finds the longest token at each place of a word. Taken left to right,
tokens are kept while each pair of neighbours is compatible: had the merges run on both together,
no merge would have crossed the border. Where a pair is not, the encoder tries the next shorter
token or steps back. Decoding reads token strings out of one buffer by a table of offsets.
"""

from __future__ import annotations

import gc
import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

VOCABULARY = "word_bpe_49k.json"
WORD_END = "</w>"
#: Stands for the word-end suffix inside the automaton; tokens hold byte letters only, never this.
END = ""
#: Encoded words that a task remembers before it starts afresh.
REMEMBERED_WORDS = 300_000
#: Pairs of neighbouring tokens whose borders are remembered.
REMEMBERED_PAIRS = 1_000_000


class PairEncoder:
    """Encodes single words and decodes ids with the vocabulary and merges of a tokenizer file."""

    def __init__(self, definition: str):
        model = json.loads(definition)["model"]
        ids = {token.removesuffix(WORD_END) + END if token.endswith(WORD_END) else token: i for token, i in model["vocab"].items()}
        shown = lambda token: token.removesuffix(WORD_END) + END if token.endswith(WORD_END) else token
        self.merges, self.parts, self.rank = {}, {}, {}
        for rank, pair in enumerate(model["merges"]):
            left, right = (shown(t) for t in (pair if isinstance(pair, list) else pair.split(" ")))
            whole = ids[left + right]
            self.merges[ids[left], ids[right]] = rank
            if whole not in self.parts:
                self.parts[whole], self.rank[whole] = (ids[left], ids[right]), rank
        self.ids, self.length = ids, {i: len(token) for token, i in ids.items()}
        self.matches = ahocorasick.Automaton()
        for token, i in ids.items():
            self.matches.add_word(token, i)
        self.matches.make_automaton()
        self.shorter = {i: next((ids[token[:n]] for n in range(len(token) - 1, 0, -1) if token[:n] in ids), None) for token, i in ids.items()}
        self.compatible: dict[tuple[int, int], bool] = {}
        strings = sorted((i, token) for token, i in model["vocab"].items())
        self.letters = "".join(token for _, token in strings)
        self.offsets, at = {}, 0
        for i, token in strings:
            self.offsets[i] = (at, at := at + len(token))

    def fits(self, left: int, right: int) -> bool:
        """Whether the merges leave a border between these two neighbours, looked up or worked out once."""
        known = self.compatible.get((left, right))
        if known is None:
            if len(self.compatible) >= REMEMBERED_PAIRS:
                self.compatible.clear()
            known = self.compatible[left, right] = self._stays_apart(left, right)
        return known

    def _stays_apart(self, left: int, right: int) -> bool:
        """Undo the latest merge on either side of the border, step by step.

        While both sides were that far merged, a merge across the border must not have come first.
        """
        bound = len(self.rank) + 1
        while True:
            across = self.merges.get((left, right))
            if across is not None and across < bound:
                return False
            left_rank, right_rank = self.rank.get(left, -1), self.rank.get(right, -1)
            if left_rank < 0 and right_rank < 0:
                return True
            if left_rank > right_rank:
                # the pair (left part, right) existed before this merge, up to and including its rank
                bound, left = left_rank, self.parts[left][1]
            else:
                bound, right = right_rank + 1, self.parts[right][0]

    def encode(self, word: str) -> list[int]:
        """Ids of one word, given as byte letters.

        Most words are the longest matches in a row; neighbours that all fit are the exact merges.
        """
        text, out, at = word + END, [], 0
        for end, token in self.matches.iter_long(text):
            if end + 1 - self.length[token] != at or (out and not self.fits(out[-1], token)):
                break
            out.append(token)
            at = end + 1
        return out if at == len(text) else self._step_back(text)

    def _step_back(self, text: str) -> list[int]:
        """Ids of a word whose longest matches don't all fit: shorter tokens are tried, from the right."""
        length, compatible = self.length, self.compatible
        longest = [None] * (len(text) + 1)
        for end, token in self.matches.iter(text):
            # ends only grow, so the last match from a place is its longest
            longest[end + 1 - length[token]] = token
        out, at, token, dead = [], 0, longest[0], set()
        while at < len(text):
            if token is None:
                if not out:
                    raise ValueError(f"the vocabulary can't spell {text.removesuffix(END)!r}")
                dead.add(at)
                token = out.pop()
                at -= self.length[token]
                token = self.shorter[token]
                continue
            end, pair = at + length[token], (out[-1] if out else None, token)
            if end not in dead and (not out or (compatible[pair] if pair in compatible else self.fits(*pair))):
                out.append(token)
                at, token = end, longest[end]
            else:
                token = self.shorter[token]
        return out

    def decode(self, ids: list[int]) -> str:
        """Token strings joined by a space, as a tokenizer without a decoder returns them."""
        return " ".join([self.letters[slice(*self.offsets[i])] for i in ids])


class TextEncoder:
    """Encodes whole texts; words are found by the tokenizer file's own normaliser and splitter."""

    def __init__(self, definition: str):
        self.pairs = PairEncoder(definition)
        rules = Tokenizer.from_str(definition)
        self.normalise, self.split = rules.normalizer.normalize_str, rules.pre_tokenizer.pre_tokenize_str
        self.special = {t["content"]: t["id"] for t in json.loads(definition)["added_tokens"]}
        for token, i in self.special.items():
            self.pairs.offsets[i] = (len(self.pairs.letters), len(self.pairs.letters) + len(token))
            self.pairs.letters += token
        self.cut = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self.plain = plain_splitter(json.loads(definition))
        self.known: dict[str, tuple[str, str]] = {}
        self.spelled: dict[str, tuple[str, str]] = {}

    def words(self, text: str) -> list[str]:
        """The words of a text, in byte letters, as the tokenizer file's rules split it."""
        if self.plain and text.isascii() and text.isprintable():
            return self.plain.findall(text.lower())
        return [word for word, _ in self.split(self.normalise(text))]

    def word(self, word: str) -> tuple[str, str]:
        """Ids, joined by a space, and decoded text of one word, remembered."""
        ids = self.pairs.encode(word)
        found = self.spelled[word] = " ".join(map(str, ids)), self.pairs.decode(ids)
        return found

    def piece(self, text: str) -> tuple[str, str]:
        """Ids, joined by a space, and decoded text of a piece without spaces around it, remembered."""
        found = []
        for part in self.cut.split(text) if self.cut else [text]:
            if part in self.special:
                found.append((str(self.special[part]), part))
            elif part:
                found += [self.spelled.get(word) or self.word(word) for word in self.words(part)]
        whole = self.known[text] = found[0] if len(found) == 1 else (" ".join([ids for ids, _ in found]), " ".join([back for _, back in found]))
        return whole

    def encode(self, text: str) -> tuple[str, str]:
        """Ids, joined by a space, and decoded text of a whole text."""
        if len(self.known) > REMEMBERED_WORDS:
            self.known.clear()
            self.spelled.clear()
        known = self.known.get
        found = [known(piece) or self.piece(piece) for piece in text.replace("\n", " ").split(" ")]
        return " ".join([ids for ids, _ in found if ids]), " ".join([back for ids, back in found if ids])


def plain_splitter(definition: dict) -> regex.Pattern | None:
    """The word pattern of a file whose rules do no more to printable ASCII than lower and split it."""
    rules = (definition["pre_tokenizer"] or {}).get("pretokenizers", [])
    changes = [n["type"] for n in (definition["normalizer"] or {}).get("normalizers", [])]
    if changes != ["NFC", "Replace", "Lowercase"] or [r["type"] for r in rules] != ["Split", "ByteLevel"] or rules[1]["use_regex"] or rules[1]["add_prefix_space"]:
        return None
    return regex.compile(rules[0]["pattern"]["Regex"]) if rules[0]["behavior"] == "Removed" and rules[0]["invert"] else None


@lru_cache(maxsize=2)
def text_encoder(definition: str) -> TextEncoder:
    encoder = TextEncoder(definition)
    # the tables stay for good, so garbage collection needn't walk through them again and again
    gc.freeze()
    return encoder


def read_definition(tokenizer_dir: str | None = None, name: str = VOCABULARY) -> str:
    """A tokenizer file's content; the folder defaults to the environment's TOKENIZER_DIR."""
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def encode_texts(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode and decode every text of (doc_id, text): (doc_id, ids, decoded), ids joined by a space.

    A null text counts as empty and has no ids. Every row returns one row, also repeated ones and
    those with a null doc_id. Extra columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(read_definition(tokenizer_dir))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(shared.value)
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                found = [encoder.encode(text or "") for text in part["text"].to_pylist()]
                ids, decoded = zip(*found, strict=True)
                yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(ids, pa.string()), pa.array(decoded, pa.string())], ["doc_id", "ids", "decoded"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(encode, "doc_id long, ids string, decoded string")


def bpe_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token count and digests of ids and decoded text for the whole document table."""
    coded = encode_texts(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    tokens = F.when(F.col("ids") == "", 0).otherwise(F.length("ids") - F.length(F.replace("ids", F.lit(" "))) + 1)
    return coded.select("doc_id", tokens.cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
