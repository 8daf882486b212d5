"""Merkle manifest of a documents table: one digest that stands for all of it.

Each document is a leaf. The leaves of one language, in the order of their ids,
form a tree in which every node is the digest of up to ``FANOUT`` nodes below it;
the tops of these trees, ordered by language, form one more tree. A document's
proof holds the digests that stand beside its way to the root, so one document can
be checked without the others.

Trees are built in blocks of ``BLOCK`` consecutive nodes. On the way up, each
block gives one node, until a tree has a single one. On the way down, every block
meets the one row that says how its top is joined to the root, and finishes its
documents' proofs. No task holds more than a block, however large a language is.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tideline.llm.tables import written

FANOUT = 8
BLOCK = FANOUT**3
COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def leaf_digest(columns: Mapping[str, Column]) -> Column:
    """Digest of ``COLUMNS``: each value with its length in bytes before it, or ``-`` for null."""
    parts = [F.coalesce(F.concat(F.octet_length(text), F.lit(":"), text), F.lit("-"))
             for text in (columns[name].cast("string") for name in COLUMNS)]
    return F.sha2(F.concat(*parts), 256)


def _numbered(nodes: DataFrame, *order: str) -> DataFrame:
    """``nodes`` with ``position``, from 0 in each ``tree`` by ``order``, and ``size``, the tree's number of nodes."""
    placed = written(nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
                     .withColumn("place", F.monotonically_increasing_id())
                     .withColumn("part", F.spark_partition_id()))
    tree = Window.partitionBy("tree")
    starts = (placed.groupBy("tree", "part").agg(F.min("place").alias("first"), F.count("*").alias("n"))
              .select("tree", "part", F.sum("n").over(tree).alias("size"),
                      (F.sum("n").over(tree.orderBy("part")) - F.col("n") - F.col("first")).alias("shift")))
    return (placed.join(starts, ["tree", "part"])
            .select(*nodes.columns, (F.col("place") + F.col("shift")).alias("position"), "size"))


def _runs(nodes: list[str]) -> list[list[str]]:
    return [nodes[i:i + FANOUT] for i in range(0, len(nodes), FANOUT)]


def _levels(size: int) -> range:
    """The levels that a block climbs in a tree of ``size`` nodes: to the tree's top, or to that of a full block."""
    return range(next(n for n in range(BLOCK) if FANOUT**n >= min(size, BLOCK)))


def _top(block: pd.DataFrame) -> pd.DataFrame:
    """The block as one node of the next, smaller level."""
    first = block.iloc[0]
    nodes = block.sort_values("position")["node"].tolist()
    for _ in _levels(first["size"]):
        nodes = [digest("".join(run)) for run in _runs(nodes)]
    return pd.DataFrame({"tree": [first["tree"]], "position": [first["position"] // BLOCK],
                         "size": [-(-first["size"] // BLOCK)], "node": nodes})


def _ways(nodes: list[str], levels: range) -> list[str]:
    """For each node its steps to the top of the block: the digests joined there, ``*`` for the node itself."""
    ways = [[] for _ in nodes]
    for level in levels:
        runs = _runs(nodes)
        steps = ["".join([*run[:i], "*", *run[i + 1:]]) for run in runs for i in range(len(run))]
        for i, way in enumerate(ways):
            way.append(steps[i // FANOUT**level])
        nodes = [digest("".join(run)) for run in runs]
    return [",".join(way) for way in ways]


def folded(leaf: str, proof: str) -> str:
    """The root that follows from a leaf and its proof."""
    for step in filter(None, proof.split(",")):
        leaf = digest(step.replace("*", leaf))
    return leaf


def _joined(block: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
    """Finish a block: the proofs of its nodes, and the root that each one's received digest leads to."""
    block, outer = block.sort_values("position"), above.iloc[0]
    proofs = [",".join(filter(None, (way, outer["proof"])))
              for way in _ways(block["node"].tolist(), _levels(block["size"].iloc[0]))]
    return block.drop(columns="size").assign(
        proof=proofs, subroot=outer["subroot"], root=outer["root"],
        folded_root=[folded(leaf, proof) for leaf, proof in zip(block["received"], proofs)])


def _proved(nodes: DataFrame, crown: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``nodes`` with their proofs and roots.

    ``crown`` gets one row for each tree, its top ``node``, and returns it with the
    ``proof``, ``subroot`` and ``root`` that hold there.
    """
    levels = [nodes]
    while levels[-1].where("size > 1").limit(1).count():
        block = F.expr(f"position div {BLOCK}")
        levels.append(written(levels[-1].select("tree", "position", "size", "node").groupBy("tree", block)
                              .applyInPandas(_top, "tree string, position long, size long, node string")))
    above, outer = crown(levels[-1]), ["tree", "position", "proof", "subroot", "root"]
    for level in reversed(levels[:-1] or levels):
        if "received" not in level.columns:
            level = level.withColumn("received", F.col("node"))
        fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in level.schema if f.name != "size")
        above = (level.groupBy("tree", F.expr(f"position div {BLOCK}"))
                 .cogroup(above.select(outer).toDF(*outer).groupBy("tree", "position"))
                 .applyInPandas(_joined, f"{fields}, proof string, subroot string, root string, folded_root string"))
    return above


def _root(tops: DataFrame) -> DataFrame:
    return tops.select("tree", "position", F.lit("").alias("proof"), F.col("node").alias("subroot"), F.col("node").alias("root"))


def _joined_trees(tops: DataFrame) -> DataFrame:
    """The trees' tops as the nodes of one last tree."""
    tops = tops.select(F.lit("").alias("tree"), F.col("tree").alias("name"), "node")
    return (_proved(_numbered(tops, "name"), _root)
            .select(F.col("name").alias("tree"), F.lit(0).cast("long").alias("position"), "proof",
                    F.col("node").alias("subroot"), "root"))


def manifest(docs: DataFrame, received: Mapping[str, Column] | None = None) -> DataFrame:
    """Digest, proof and roots of each document, and whether a received copy still fits.

    ``docs`` needs ``COLUMNS``; others are ignored. ``received`` has, by column,
    what the copy to be checked holds in place of the document's own value; by
    default it is the same. Returns one row per row of ``docs``: ``doc_id``,
    ``leaf``, ``proof`` (one step per level, parted by commas: the digests that are
    joined there, ``*`` for the one from below), ``subroot`` (of the language),
    ``root``, ``folded_root`` (what the copy's digest and the proof lead to) and
    ``verified``. Nulls are values of their own: a null language is the first tree,
    a null id the first leaf. Rows with equal ids stand in the order of their
    digests. An empty table gives an empty result.
    """
    own = {name: F.col(name) for name in COLUMNS}
    leaves = written(docs.select(
        F.coalesce(F.concat(F.lit("="), "lang"), F.lit("")).alias("tree"), F.col("doc_id").cast("long"),
        leaf_digest(own).alias("node"), leaf_digest({**own, **(received or {})}).alias("received")))
    return (_proved(_numbered(leaves, "doc_id", "node"), _joined_trees)
            .select("doc_id", F.col("node").alias("leaf"), "proof", "subroot", "root", "folded_root",
                    (F.col("folded_root") == F.col("root")).alias("verified")))
