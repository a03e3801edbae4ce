"""A hash tree over a dataset, which shows for single rows whether they are still what was recorded.

The rows of each language are the leaves of a tree in which every inner node is the hash of up to
eight children; the roots of the languages are the leaves of one more tree. An inner node keeps a copy
of its hash state before each child. To check a row that was received again, the state before the
row's slot is resumed with the received digest and the siblings to its right, level by level up to
the root; nothing to its left is hashed again.

At scale: a task builds four levels over 4096 neighbouring nodes at once, and the next stage goes on
with their roots, so twelve billion rows take three stages. The way from such a block up to the root
is one short row, which meets the block's rows in a task of their own.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .tables import cut, stored

CHILDREN = 8
#: Levels that one task builds at once, and the neighbouring nodes under them.
LEVELS = 4
BLOCK = CHILDREN**LEVELS
#: The columns of a document that its digest covers.
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
#: Characters of a digest.
DIGEST = 64

NODES = "tree string, position long, size long, digest string"
PATHS = "tree string, position long, slots array<int>, runs array<string>"
CHECKED = "leaf string, subroot string, root string, proof_sha256 string, folded_root string"


def row_digest(*fields: str | Column) -> Column:
    """Digest of a row: each field as `-` if null, else as its length in bytes, a colon and its text."""
    texts = [(F.col(f) if isinstance(f, str) else f).cast("string") for f in fields]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


class Node:
    """An inner node with its children's digests and the hash state before each of them."""

    def __init__(self, children: list[bytes]):
        state, self.children, self.before = sha256(), children, []
        for child in children:
            self.before.append(state.copy())
            state.update(child)
        self.digest = state.hexdigest().encode()

    def folded(self, slot: int, child: bytes) -> bytes:
        """The node's digest if `child` stood in `slot`."""
        state = self.before[slot].copy()
        state.update(child + b"".join(self.children[slot + 1:]))
        return state.hexdigest().encode()

    def siblings(self, slot: int) -> bytes:
        return b"".join(self.children[:slot] + self.children[slot + 1:])


def height(size: int) -> int:
    """Levels above `size` nodes until one is left."""
    levels = 0
    while size > 1:
        size, levels = -(-size // CHILDREN), levels + 1
    return levels


def grown(digests: list[bytes], size: int) -> list[list[Node]]:
    """The levels above a block of nodes, whose level has `size` nodes in the whole tree."""
    levels = []
    for _ in range(min(LEVELS, height(size))):
        levels.append([Node(digests[i: i + CHILDREN]) for i in range(0, len(digests), CHILDREN)])
        digests = [node.digest for node in levels[-1]]
    return levels


def ascent(levels: list[list[Node]], at: int) -> Iterator[tuple[int, Node]]:
    """The ancestors of the block's node `at`, each with the slot through which it is reached."""
    for nodes in levels:
        yield at % CHILDREN, nodes[at // CHILDREN]
        at //= CHILDREN


def _block(table: pa.Table, column: str = "digest") -> tuple[pa.Table, list[list[Node]]]:
    table = table.sort_by("position")
    return table, grown([d.encode() for d in table.column(column).to_pylist()], table.column("size")[0].as_py())


def _lifted(table: pa.Table) -> pa.Table:
    """The one node that a block of nodes ends in."""
    table, levels = _block(table)
    first = table.slice(0, 1).to_pylist()[0]
    digest = levels[-1][0].digest.decode() if levels else first["digest"]
    return pa.table({"tree": [first["tree"]], "position": [first["position"] // BLOCK], "size": [-(-first["size"] // BLOCK)], "digest": [digest]})


def _lowered(table: pa.Table, above: pa.Table) -> pa.Table:
    """The way from every node of a block to the root: per ancestor the slot and all children's digests."""
    table, levels = _block(table)
    rest = above.to_pylist()[0]
    slots, runs = [], []
    for at in range(table.num_rows):
        steps = list(ascent(levels, at))
        slots.append([slot for slot, _ in steps] + rest["slots"])
        runs.append([b"".join(node.children).decode() for _, node in steps] + rest["runs"])
    return pa.table({"tree": table.column("tree"), "position": table.column("position"),
                     "slots": pa.array(slots, pa.list_(pa.int32())), "runs": pa.array(runs, pa.list_(pa.string()))})


def _checked(table: pa.Table, above: pa.Table) -> pa.Table:
    """Proof and recomputed root of every leaf of a block."""
    table, levels = _block(table, "leaf")
    rest = above.to_pylist()[0]
    upper = [(slot, Node([run[i: i + DIGEST].encode() for i in range(0, len(run), DIGEST)])) for slot, run in zip(rest["slots"], rest["runs"])]
    shared = b"".join(node.siblings(slot) for slot, node in upper)
    language = height(table.column("size")[0].as_py())
    rows = []
    for at, (leaf, received) in enumerate(zip(table.column("leaf").to_pylist(), table.column("received").to_pylist())):
        own = list(ascent(levels, at))
        proof = sha256(b"".join(node.siblings(slot) for slot, node in own) + shared).hexdigest()
        digest, steps = received and received.encode(), own + upper
        if digest:
            for slot, node in steps:
                digest = node.folded(slot, digest)
        tops = [leaf, *(node.digest.decode() for _, node in steps)]
        rows.append((leaf, tops[language], tops[-1], proof, digest and digest.decode()))
    names = ["leaf", "subroot", "root", "proof_sha256", "folded_root"]
    return pa.table({"doc_id": table.column("doc_id"), **{name: pa.array(column, pa.string()) for name, column in zip(names, zip(*rows))}})


def numbered(nodes: DataFrame, *order: str) -> DataFrame:
    """`nodes` with their position in their tree by `order`, and the tree's size. No tree is gathered in one task."""
    ordered = stored(nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
                     .withColumn("row", F.monotonically_increasing_id()), "leaves").withColumn("part", F.shiftright("row", 33))
    parts = ordered.groupBy("tree", "part").agg(F.min("row").alias("first"), F.count("*").alias("n"))  # a row for each task and tree
    tree = Window.partitionBy("tree")
    before = F.sum("n").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    parts = parts.select("tree", "part", "first", F.coalesce(before, F.lit(0)).alias("before"), F.sum("n").over(tree).alias("size"))
    return ordered.join(parts, ["tree", "part"]).withColumn("position", F.col("row") - F.col("first") + F.col("before")).drop("row", "part", "first", "before")


def _by_block(nodes: DataFrame):
    return nodes.groupBy("tree", F.floor(F.col("position") / BLOCK).alias("block"))


def stages(nodes: DataFrame) -> list[DataFrame]:
    """`nodes` and the roots of their blocks, stage by stage, until every tree has one node."""
    found = [nodes]
    while not found[-1].where("size > 1").isEmpty():
        found.append(cut(_by_block(found[-1].select("tree", "position", "size", "digest")).applyInArrow(_lifted, NODES)))
    return found


def descended(found: list[DataFrame], above: DataFrame) -> DataFrame:
    """The ways to the root of the nodes of the first stage, from those of the last one."""
    for nodes in reversed(found[:-1]):
        above = _by_block(nodes.select("tree", "position", "size", "digest")).cogroup(above.groupBy("tree", "position")).applyInArrow(_lowered, PATHS)
    return above


def verify(rows: DataFrame) -> DataFrame:
    """Check received rows against the tree over the recorded ones.

    `rows` has doc_id, lang, leaf (the recorded digest, see row_digest) and received (the digest of
    the row as received now); other columns are ignored. Returns doc_id, leaf, subroot (of the
    language), root, proof_sha256 (hash of all siblings on the way up), folded_root (the root that
    the received digest leads to) and verified. Rows that were not received (null) are not verified.
    Null languages form a tree of their own. Rows that repeat an id are ordered by their digest.
    """
    kind = rows.schema["doc_id"].dataType.simpleString()
    tree = F.coalesce(F.concat(F.lit("="), "lang"), F.lit(""))
    leaves = numbered(stored(rows.select(tree.alias("tree"), "doc_id", "leaf", "received"), "digests"), "doc_id", "leaf")
    languages = stages(leaves.withColumn("digest", F.col("leaf")))
    subroots = numbered(languages[-1].select(F.lit("").alias("tree"), F.col("tree").alias("language"), "digest"), "language")
    whole = stages(subroots)
    top = whole[-1].select("tree", "position", F.array().cast("array<int>").alias("slots"), F.array().cast("array<string>").alias("runs"))
    above = descended(whole, top).join(subroots.select("position", "language"), "position")
    above = above.select(F.col("language").alias("tree"), F.lit(0).cast("long").alias("position"), "slots", "runs")
    # The leaves themselves come last: their blocks end in the nodes of the second stage.
    above = cut(descended(languages[1:], above))
    checked = _by_block(leaves).cogroup(above.groupBy("tree", "position")).applyInArrow(_checked, f"doc_id {kind}, {CHECKED}")
    return checked.withColumn("verified", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False)))
