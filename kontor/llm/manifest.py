"""A Merkle manifest of a dataset: one root digest, and for each record a proof that it belongs to it.

The records of a language form a tree of their own, eight children to a node, in the order of their
ids; the roots of all languages form the tree above. The trees are worked through by time-forward
processing: nodes are labelled so that children come before parents, every node sends its digest to the
label of its parent, and a priority queue hands the messages out by label. A sweep the other way sends
each node's siblings down to its leaves. A task holds the queue for one block of a tree; what leaves a
block is shuffled to the block above, so no task ever sees a whole tree.
"""

from __future__ import annotations

from hashlib import sha256
from heapq import heapify, heappop, heappush

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kontor.llm.storage import saved

FAN = 8
#: Levels of a block, and the leaves that it has at most.
HEIGHT = 4
BLOCK = FAN**HEIGHT
RECORD = ("doc_id", "source", "lang", "n_chars", "text")
SIBLINGS = "array<struct<before:string,after:string>>"
ABOVE = f"tree string, place long, above {SIBLINGS}, subroot string"
PROVED = "doc_id long, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean"


def record_digest(*fields: Column) -> Column:
    """Digest of a record: each field as its length in bytes, a colon and its value; a null is a dash."""
    texts = [field.cast("string") for field in fields]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def _digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def _climb(leaves: list[str], height: int) -> tuple[str, dict[int, list[str]]]:
    """The digest at the top of a block, and the digests of each inner node's children.

    A node's label is its level times BLOCK plus its place, so children have smaller labels.
    """
    if not height:
        return leaves[0], {}
    queue = [(BLOCK + i // FAN, i, leaf) for i, leaf in enumerate(leaves)]
    heapify(queue)
    children, own = {}, ""
    while queue:
        label, _, digest = heappop(queue)
        children.setdefault(label, []).append(digest)
        if not queue or queue[0][0] != label:
            own, (level, place) = _digest("".join(children[label])), divmod(label, BLOCK)
            if level < height:
                heappush(queue, ((level + 1) * BLOCK + place // FAN, label, own))
    return own, children


def _descend(children: dict[int, list[str]], height: int, above: tuple) -> list[tuple]:
    """For each leaf of a block the siblings on its way up, nearest first, as a chain ((before, after), rest)."""
    queue, out = [(-height * BLOCK, above)], []
    while queue:
        label, chain = heappop(queue)
        level, place = divmod(-label, BLOCK)
        if not level:
            out.append(chain)
            continue
        digests = children[-label]
        for k in range(len(digests)):
            heappush(queue, (-((level - 1) * BLOCK + place * FAN + k), (("".join(digests[:k]), "".join(digests[k + 1 :])), chain)))
    return out[::-1]


def _height(block: int, leaves: int) -> int:
    """A first block that isn't full is a whole tree, which ends where one node remains; others are full height."""
    if block:
        return HEIGHT
    return next(h for h in range(HEIGHT + 1) if leaves <= FAN**h)


def _block(table: pa.Table) -> tuple[pa.Table, int, int]:
    table = table.sort_by("place")
    block = table["place"][0].as_py() // BLOCK
    return table, block, _height(block, len(table))


def _top(table: pa.Table) -> pa.Table:
    table, block, height = _block(table)
    digest, _ = _climb(table["digest"].to_pylist(), height)
    return pa.table({"tree": table["tree"][:1], "place": pa.array([block], pa.int64()), "digest": [digest]})


def _chains(table: pa.Table, height: int, above: pa.Table) -> list[tuple]:
    chain: tuple = ()
    for step in reversed(above["above"][0].as_py()):
        chain = (step["before"], step["after"]), chain
    return _descend(_climb(table["digest"].to_pylist(), height)[1], height, chain)


def _steps(chain: tuple) -> list[tuple[str, str]]:
    steps = []
    while chain:
        step, chain = chain
        steps.append(step)
    return steps


def _pass_down(table: pa.Table, above: pa.Table) -> pa.Table:
    table, _, height = _block(table)
    steps = [[{"before": a, "after": b} for a, b in _steps(chain)] for chain in _chains(table, height, above)]
    kind = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))
    return pa.table({"tree": table["tree"], "place": table["place"], "above": pa.array(steps, kind), "subroot": pa.array([above["subroot"][0].as_py()] * len(table), pa.string())})


def _prove(table: pa.Table, above: pa.Table, root: str) -> pa.Table:
    table, _, height = _block(table)
    proofs, folded = [], []
    for digest, chain in zip(table["shown"].to_pylist(), _chains(table, height, above), strict=True):
        steps = _steps(chain)
        proofs.append(_digest("".join(before + after for before, after in steps)))
        for before, after in steps:
            digest = _digest(before + digest + after)
        folded.append(digest)
    same = lambda value: pa.array([value] * len(table), pa.string())
    columns = [table["doc_id"], table["digest"], same(above["subroot"][0].as_py()), same(root), pa.array(proofs, pa.string()), pa.array(folded, pa.string()), pa.array([f == root for f in folded], pa.bool_())]
    return pa.table(columns, names=[part.split()[0] for part in PROVED.split(", ")])


def _numbered(nodes: DataFrame, *order: str) -> DataFrame:
    """Add each node's place in its tree, from 0, without bringing a tree into one task."""
    spread = nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    spread = saved(spread.withColumn("at", F.monotonically_increasing_id())).withColumn("part", F.shiftright("at", 33))
    runs = spread.groupBy("tree", "part").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    earlier = F.sum("n").over(Window.partitionBy("tree").orderBy("part")) - F.col("n")
    runs = runs.select("tree", "part", (earlier - F.col("first")).alias("shift"))
    return spread.join(runs, ["tree", "part"]).withColumn("place", F.col("at") + F.col("shift")).drop("at", "part", "shift")


def _in_blocks(nodes: DataFrame) -> DataFrame:
    return nodes.withColumn("block", F.floor(F.col("place") / BLOCK))


def _levels(nodes: DataFrame) -> list[DataFrame]:
    """The nodes (tree, place, digest), then the tops of their blocks, and so on up to one for each tree."""
    levels = [nodes]
    while True:
        tops = saved(_in_blocks(levels[-1].select("tree", "place", "digest")).groupBy("tree", "block").applyInArrow(_top, "tree string, place long, digest string"))
        levels.append(tops)
        if tops.filter("place > 0").isEmpty():
            return levels


def _lowered(levels: list[DataFrame], above: DataFrame) -> DataFrame:
    """Send the siblings above each tree down to the blocks of its lowest level."""
    for nodes in reversed(levels[1:-1]):
        above = _in_blocks(nodes).groupBy("tree", "block").cogroup(above.groupBy("tree", "place")).applyInArrow(_pass_down, ABOVE)
    return above


def prove_records(docs: DataFrame, received_text: str = "text") -> DataFrame:
    """Build the manifest of a document table and check records against it as they were received.

    docs has the columns of RECORD, and received_text names the column with each text as received. The
    result has one row for each record: doc_id, leaf (digest of the record), subroot (of its language),
    root, proof_sha256 (digest of the siblings on the way from leaf to root), folded_root (what the
    received record and these siblings give) and verified (whether that is the root).

    A null field is a value of its own, a null language a tree of its own that comes first. Records that
    share a doc_id are ordered by their digests. An empty table gives an empty result. Extra columns are
    ignored.
    """
    received = [F.col(received_text) if name == "text" else F.col(name) for name in RECORD]
    tree = F.coalesce(F.concat(F.lit("="), F.col("lang").cast("string")), F.lit(""))
    leaves = docs.select(F.col("doc_id").cast("long").alias("doc_id"), tree.alias("tree"), record_digest(*map(F.col, RECORD)).alias("digest"), record_digest(*received).alias("shown"))
    leaves = saved(_numbered(saved(leaves), "doc_id", "digest", "shown"))
    trees = _levels(leaves)
    subroots = saved(_numbered(trees[-1].select(F.lit("").alias("tree"), F.col("tree").alias("own"), "digest"), "own"))
    top = _levels(subroots)
    root = top[-1].first()
    if root is None:
        return docs.sparkSession.createDataFrame([], PROVED)
    above = _lowered(top, top[-1].select("tree", "place", F.array().cast(SIBLINGS).alias("above"), F.lit("").alias("subroot")))
    above = _in_blocks(subroots).groupBy("tree", "block").cogroup(above.groupBy("tree", "place")).applyInArrow(_pass_down, ABOVE)
    above = subroots.join(above.select("place", "above"), "place").select(F.col("own").alias("tree"), F.lit(0).cast("long").alias("place"), "above", F.col("digest").alias("subroot"))
    above = _lowered(trees, above)
    return _in_blocks(leaves).groupBy("tree", "block").cogroup(above.groupBy("tree", "place")).applyInArrow(lambda table, above: _prove(table, above, root["digest"]), PROVED)
