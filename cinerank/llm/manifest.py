"""A Merkle manifest of a data set, and versions of it that share what they keep.

Each group of rows (a source, say) has a tree over its rows' digests; a tree over
the roots of all groups gives the root of the data set. Trees are persistent: a
changed leaf gives a new version that copies the leaf's ancestors only and shares
all other nodes with the version before.

A tree of any size is cut into aligned blocks, of 2,187 leaves by default. A task
builds the lower levels of one block; the roots of the blocks are the leaves of
the next blocks above, until one node is left. A version copies the ancestors
within its block, and goes on above it with the nodes that its block's root has
beside its way up.
"""

from __future__ import annotations

import hashlib
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinerank.llm.places import with_places

# Nodes that become one node above them.
RUN = 3

# Levels that one task builds.
LEVELS = 7

_NODES = "tree long, place long, members long, digest string"
_WAY = "left array<string>, right array<string>, subroot string, root string"


def digest(columns: list[Column]) -> Column:
    """The sha256 of a row's values, each with its length in bytes; null is ``-``."""
    texts = [c.cast("string") for c in columns]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


class Node(NamedTuple):
    """A node with its digest; versions of a tree share nodes."""

    digest: str
    children: tuple[Node, ...] = ()


def _above(children: tuple[Node, ...]) -> Node:
    return Node(_joined(*(c.digest for c in children)), children)


def _joined(*digests: str) -> str:
    return hashlib.sha256("".join(digests).encode()).hexdigest()


def levels(members: int, most: int) -> int:
    """The levels of a block, ``most`` or fewer, in a tree level of so many nodes."""
    return next((n for n in range(most) if RUN**n >= members), most)


def grow(digests: list[str], height: int) -> Node:
    """The root of a tree over the digests, ``height`` levels above them."""
    nodes = [Node(d) for d in digests]
    for _ in range(height):
        nodes = [_above(tuple(nodes[n : n + RUN])) for n in range(0, len(nodes), RUN)]
    return nodes[0]


def turns(place: int, height: int) -> list[int]:
    """Which child to take at each level, from the root down to a leaf."""
    return [place // RUN**n % RUN for n in reversed(range(height))]


def revise(node: Node, way: list[int], leaf: str) -> Node:
    """A version with another leaf; all nodes but its ancestors are those of ``node``."""
    if not way:
        return Node(leaf)
    before, own, after = node.children[: way[0]], node.children[way[0]], node.children[way[0] + 1 :]
    return _above((*before, revise(own, way[1:], leaf), *after))


def beside(node: Node, way: list[int]) -> tuple[list[str], list[str]]:
    """The digests on the left and on the right of a leaf and its ancestors, from the leaf up."""
    left, right = [], []
    for turn in way:
        left.append("".join(c.digest for c in node.children[:turn]))
        right.append("".join(c.digest for c in node.children[turn + 1 :]))
        node = node.children[turn]
    return left[::-1], right[::-1]


def _root_of_block(most: int, key: tuple, block: pa.Table) -> pa.Table:
    block = block.sort_by("place")
    members = block["members"][0].as_py()
    root = grow(block["digest"].to_pylist(), levels(members, most))
    row = {"tree": key[0].as_py(), "place": key[1].as_py(), "members": -(-members // RUN**most), "digest": root.digest}
    return pa.Table.from_pylist([row])


def _ways_in_block(most: int, block: pa.Table, above: pa.Table) -> pa.Table:
    # Each leaf's siblings up to the root of all, and that root in the leaf's own version.
    block, (up,) = block.sort_by("place"), above.to_pylist()
    height = levels(block["members"][0].as_py(), most)
    tree = grow(block["digest"].to_pylist(), height)
    ways, versions = [], []
    for place, revised in zip(block["place"].to_pylist(), block["revised"].to_pylist()):
        way = turns(place, height)
        left, right = beside(tree, way)
        ways.append({"left": left + up["left"], "right": right + up["right"], "subroot": up["subroot"], "root": up["root"]})
        version = up["root"]
        if revised is not None:
            version = revise(tree, way, revised).digest
            for before, after in zip(up["left"], up["right"]):
                version = _joined(before, version, after)
        versions.append(version)
    found = pa.Table.from_pylist(ways, pa.schema(
        [("left", pa.list_(pa.string())), ("right", pa.list_(pa.string())), ("subroot", pa.string()), ("root", pa.string())]))
    for name in found.column_names:
        block = block.append_column(name, found[name])
    return block.append_column("version", pa.array(versions, pa.string()))


def _block(most: int) -> Column:
    return F.floor(F.col("place") / RUN**most).alias("block")


def _rounds(nodes: DataFrame, most: int) -> list[DataFrame]:
    # The nodes that tasks build on, from the leaves to one node for each tree.
    rounds, members = [nodes], nodes.agg(F.max("members")).first()[0] or 0
    while len(rounds) == 1 or members > 1:
        roots = rounds[-1].select("tree", "place", "members", "digest").groupBy("tree", _block(most)).applyInArrow(
            lambda key, block: _root_of_block(most, key, block), _NODES)
        rounds.append(roots.checkpoint())
        members = -(-members // RUN**most)
    return rounds


def _down(rounds: list[DataFrame], ways: DataFrame, most: int) -> DataFrame:
    # From the ways of the trees' roots to those of their leaves.
    for nodes in reversed(rounds[:-1]):
        if "revised" not in nodes.columns:
            nodes = nodes.withColumn("revised", F.lit(None).cast("string"))
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in nodes.schema)
        above = ways.select("tree", "place", "left", "right", "subroot", "root").groupBy("tree", "place")
        ways = nodes.groupBy("tree", _block(most)).cogroup(above).applyInArrow(
            lambda block, up: _ways_in_block(most, block, up), f"{columns}, {_WAY}, version string")
    return ways


def trace(leaves: DataFrame, most: int = LEVELS) -> DataFrame:
    """``key, digest, left, right, subroot, root, version`` for every leaf.

    ``leaves`` has ``key, group, digest, revised``. The leaves of a group stand in
    ascending order of ``key``, then ``digest``; the groups' roots in that of
    ``group``; nulls come first in both. ``left`` and ``right`` are the proof: for
    each level up to ``root`` the digests on either side, joined, with which
    :func:`fold` gets from a leaf to the root. ``subroot`` is the group's root.
    ``version`` is the root of the version in which this leaf alone is ``revised``,
    and the old one where that is null. A tree with one leaf is that leaf. Without
    leaves there are no rows. A task builds ``most`` levels.
    """
    placed = with_places(leaves.select("key", "group", "digest", "revised").checkpoint(), "group", "key", "digest", "revised")
    trees = _rounds(placed.select("key", "digest", "revised", "place", "members", F.col("first").alias("tree")).checkpoint(), most)
    # The roots of the groups are the leaves of one more tree.
    roots = with_places(trees[-1].select("digest", F.col("tree").alias("of"), F.lit(0).cast("long").alias("tree")), "tree", "of")
    top = _rounds(roots.drop("first").checkpoint(), most)
    none = F.array().cast("array<string>")
    root = top[-1].select("tree", "place", none.alias("left"), none.alias("right"), F.lit("").alias("subroot"), F.col("digest").alias("root"))
    subroots = _down(top, root, most).select(
        F.col("of").alias("tree"), F.lit(0).cast("long").alias("place"), "left", "right", F.col("digest").alias("subroot"), "root")
    return _down(trees, subroots.checkpoint(), most).select("key", "digest", "left", "right", "subroot", "root", "version")


def fold(leaf: Column, left: Column, right: Column) -> Column:
    """The root that a leaf leads to with the digests of a proof."""
    steps = F.arrays_zip(left.alias("left"), right.alias("right"))
    return F.aggregate(steps, leaf, lambda node, s: F.sha2(F.concat(s["left"], node, s["right"]), 256))
