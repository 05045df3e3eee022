"""Token alignment against the public tokenizers and a plain count. All texts are made up."""

import hashlib
import os
import random
from collections import defaultdict

import sentencepiece
from tokenizers import Tokenizer

from kontor.llm import alignment

SCHEMA = "doc_id long, text string, chunk string, pair string, n_docs int"


def tokens(text):
    """Ids and byte ranges by both tokenizers, or nothing where they don't spell the text."""
    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {chr(i): i for i in printable} | {chr(256 + n): i for n, i in enumerate(i for i in range(256) if i not in printable)}
    for t in text:
        sides = []
        for ids, spell in (
            (a.encode(" " + t, add_special_tokens=False).ids, lambda i: bytes(letters[c] for c in a.id_to_token(i))),
            (b.encode(t), lambda i: bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()),
        ):
            at, own = 0, []
            for i in ids:
                own.append((i, at, at := at + len(spell(i))))
            sides.append((own, b"".join(map(spell, ids))))
        yield [own if t and sides[0][1] == sides[1][1] == b" " + t.encode() else [] for own, _ in sides]


def test_alignment_equals_a_plain_count(spark):
    rng = random.Random(1)
    texts = [None, "", " ", "a", "</s><|endoftext|> <s>", "a▁b", "  two  spaces\n\n\n", "é🙂 日本語 \u0000x", "ab" * 3_000, " " * 5_000, "x" * 400_000]
    words = ["international", " it's", "é", "日本", " 123", "\n", "  ", "The", "unbelievable", "<0x0A>", "don't"]
    texts += ["".join(rng.choices(words, k=rng.randint(1, 40))) for _ in range(150)] + ["The end"] * 3
    links, docs, want = [], defaultdict(set), {}
    for number, (a, b) in enumerate(tokens([t or "" for t in texts])):
        own, j = [], 0
        for i, start, end in a:
            while j < len(b) and b[j][2] <= start:
                j += 1
            k = j
            while k < len(b) and b[k][1] < end:
                own.append((i, b[k][0]))
                docs[own[-1]].add(number)
                k += 1
        links.append(own)
        ends = sorted({end for *_, end in a} & {end for *_, end in b})
        sides = [[[] for _ in ends] for _ in "ab"]
        for groups, side in zip(sides, (a, b), strict=True):
            group = 0
            for i, _, end in side:
                groups[group].append(str(i))
                group += end == ends[group]
        written = ";".join(f"{','.join(x)}|{','.join(y)}" for x, y in zip(*sides, strict=True))
        want[number] = (len(a), len(b), len(ends), len(own), hashlib.sha256(written.encode()).hexdigest() if a else "")
    best = defaultdict(int)
    for (a, _), own in docs.items():
        best[a] = max(best[a], len(own))
    table = spark.createDataFrame([(i, t, "x", "x", 1) for i, t in enumerate(texts)], SCHEMA).repartition(3)
    rows = alignment.align_documents(table).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert (r.n_a, r.n_b, r.n_groups, r.n_links, r.groups_sha256) == want[r.doc_id]
        assert r.count_sum == sum(len(docs[pair]) for pair in links[r.doc_id])
        assert r.n_best == sum(len(docs[pair]) == best[pair[0]] for pair in links[r.doc_id])
    every = [pair for own in links for pair in own]
    counted = {(r.a, r.b): (r.n_docs, r.n_links) for r in alignment.pair_counts(alignment.encode_documents(table)).collect()}
    assert counted == {pair: (len(own), every.count(pair)) for pair, own in docs.items()}


def test_alignment_of_no_documents_and_of_repeated_rows(spark):
    table = spark.createDataFrame([(None, "a b", "x", "x", 1)] * 2, SCHEMA)
    assert alignment.align_documents(table.limit(0)).count() == 0
    rows = alignment.align_documents(table).collect()
    assert [(r.doc_id, r.n_links, r.n_best, r.count_sum) for r in rows] == [(None, 2, 2, 4)] * 2
