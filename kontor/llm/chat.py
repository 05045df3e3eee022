"""Conversations as training text with a loss mask that is aligned to tokens.

A conversation is rendered as one string and encoded once, with the offsets of each token. The
assistant's turns are known as spans of the string; binary search among the sorted token offsets
finds the tokens under each. Marks are special tokens, so no token reaches over a turn's border.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer, processors

from kontor.llm.bpe import read_definition

VOCABULARY = "byte_bpe_50k.json"
TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
LEARNED_ROLE = "assistant"
#: What could begin a mark. Escaping adds a backslash before the bar; undoing it takes one away.
MARK = re.compile(r"<(\\*)\|")
FORMATTED = "conv_id long, formatted string, ids array<int>, starts array<int>, ends array<int>, loss array<boolean>, loss_spans array<struct<start:int,end:int>>"


def escape(text: str) -> str:
    return MARK.sub(r"<\1\\|", text)


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\\\|", r"<$1|")


def render(turns: list[dict]) -> tuple[str, np.ndarray]:
    """The conversation as text, and the spans that hold what the assistant says."""
    parts, spans, at = [], [], 0
    for turn in turns:
        head, body = f"{TURN}{escape(turn['role'] or '')}{TEXT}", escape(turn["text"] or "")
        if turn["role"] == LEARNED_ROLE and body:
            spans.append((at + len(head), at + len(head) + len(body)))
        parts += [head, body, END]
        at += len(head) + len(body) + len(END)
    return "".join(parts), np.array(spans, np.int64).reshape(-1, 2)


def tokens_under(spans: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First token and end token of each span, by binary search in the sorted offsets."""
    return np.searchsorted(ends, spans[:, 0], side="right"), np.searchsorted(starts, spans[:, 1], side="left")


def load_tokenizer(definition: str) -> Tokenizer:
    """The byte-level tokenizer with the marks added; offsets keep the blanks that belong to a token."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.add_special_tokens([TURN, TEXT, END])
    tokenizer.post_processor = processors.ByteLevel(trim_offsets=False)
    return tokenizer


def format_conversations(turns: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Format and encode conversations given as rows (conv_id, turn, role, text).

    Returns for each conversation: formatted, the rendered string; ids, starts and ends of its
    tokens; loss, whether a token is learned from; and loss_spans, the characters that those tokens
    cover, one span for each assistant turn that says something. Rows are ordered by turn, a null
    turn first, and equal turns by role and text; repeated rows stay. A null role or text is empty.
    Rows with a null conv_id form one conversation. Extra columns are ignored.
    """
    shared = turns.sparkSession.sparkContext.broadcast(read_definition(tokenizer_dir, VOCABULARY))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load_tokenizer(shared.value)
        for batch in batches:
            for at in range(0, len(batch), 100):
                part = batch.slice(at, 100)
                rendered = [render(turns) for turns in part["turns"].to_pylist()]
                rows = []
                for (text, spans), coded in zip(rendered, tokenizer.encode_batch([text for text, _ in rendered], add_special_tokens=False), strict=True):
                    starts, ends = np.array(coded.offsets, np.int32).reshape(-1, 2).T
                    loss = np.zeros(len(starts), bool)
                    first, last = tokens_under(spans, starts, ends)
                    for a, b in zip(first.tolist(), last.tolist(), strict=True):
                        loss[a:b] = True
                    covered = [{"start": int(starts[a]), "end": int(ends[b - 1])} for a, b in zip(first, last, strict=True)]
                    rows.append((text, coded.ids, starts, ends, loss, covered))
                columns = list(zip(*rows, strict=True))
                types = [pa.string(), *[pa.list_(pa.int32())] * 3, pa.list_(pa.bool_()), pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))]
                yield pa.RecordBatch.from_arrays([part["conv_id"], *(pa.array(c, t) for c, t in zip(columns, types, strict=True))], [f.split()[0] for f in FORMATTED.split(", ")])

    row = F.struct(F.col("turn").cast("long").alias("turn"), F.col("role").cast("string").alias("role"), F.col("text").cast("string").alias("text"))
    grouped = turns.select(F.col("conv_id").cast("long").alias("conv_id"), row.alias("row")).groupBy("conv_id")
    return grouped.agg(F.sort_array(F.collect_list("row")).alias("turns")).mapInArrow(encode, FORMATTED)


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Read turns and learned text back out of formatted conversations, as counts and digests."""
    text = F.col("formatted")
    said = unescaped(F.replace(F.replace(F.replace(text, F.lit(TURN), F.lit("")), F.lit(TEXT), F.lit("\n")), F.lit(END), F.lit("\n")))
    learned = F.array_join(F.transform("loss_spans", lambda s: unescaped(F.substring(text, s["start"] + 1, s["end"] - s["start"]))), "")
    turns = (F.length(text) - F.length(F.replace(text, F.lit(END), F.lit("")))) / len(END)
    return formatted.select(
        "conv_id",
        turns.cast("long").alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"),
        F.length(learned).cast("long").alias("loss_chars"),
        F.sha2(learned, 256).alias("loss_sha256"),
        F.length(text).cast("long").alias("formatted_chars"),
        F.size("ids").cast("long").alias("n_tokens"),
        F.size(F.filter("loss", lambda x: x)).cast("long").alias("n_loss_tokens"),
    )
