"""A Merkle tree over a dataset: one digest that any changed, lost or moved row would change.

Rows are leaves of their group's tree, in the order of their ids, and the groups' digests are
leaves of one tree above. Nodes are reduced a superblock at a time, so a tier has a few
thousandth of the nodes of the tier below. On the way down, the nodes of a superblock are
cogrouped with the outer node that they hang from, which carries the siblings between it and
the root: each task finishes its own reduction, joins both parts of every proof, and folds
the rows' present digests up to the root.
"""

from __future__ import annotations

from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcraft.llm.positions import sorted_with_places
from panelcraft.sources.tables import cut_lineage

FAN = 16
# Levels of a superblock: it has up to 4,096 nodes.
LEVELS = 3

NODES = "tree long, n long, at long, digest string"
OUTER = "tree long, at long, lefts array<string>, rights array<string>, subroot string, root string"
PROVEN = "id string, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean"


def row_digest(*values: Column) -> Column:
    """Hex SHA-256 of a row's values: each as its length in bytes, ``:`` and its text, or ``-`` if null."""
    texts = [value.cast("string") for value in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def reduce_block(block: pd.DataFrame, height: int) -> list[list[str]]:
    """The levels of one superblock, from its nodes to the one above them all.

    A block that is a whole tree ends at its root. Other blocks rise by ``height`` levels
    each, however few nodes the last one has.
    """
    levels, whole = [block["digest"].to_list()], block["n"].iloc[0] <= FAN**height
    while len(levels[-1]) > 1 or not whole and len(levels) <= height:
        levels.append([digest("".join(levels[-1][i:i + FAN])) for i in range(0, len(levels[-1]), FAN)])
    return levels


def siblings(levels: list[list[str]], at: int) -> tuple[list[str], list[str]]:
    """What stands left and right of a node's path on every level below the block's top."""
    lefts, rights = [], []
    for nodes in levels[:-1]:
        first = at - at % FAN
        lefts.append("".join(nodes[first:at]))
        rights.append("".join(nodes[at + 1:first + FAN]))
        at //= FAN
    return lefts, rights


def fold(leaf: str, lefts: list[str], rights: list[str]) -> str:
    """The root that a leaf and the siblings along its path lead to."""
    for left, right in zip(lefts, rights):
        leaf = digest(left + leaf + right)
    return leaf


def _blocks(nodes: DataFrame, height: int):
    return nodes.groupBy("tree", F.floor(F.col("at") / FAN**height).alias("block"))


def _tiers(nodes: DataFrame, height: int) -> list[DataFrame]:
    """The nodes, and the stored tiers of superblocks above them until every tree has one node."""

    def reduce(key: tuple, block: pd.DataFrame) -> pd.DataFrame:
        top = reduce_block(block.sort_values("at"), height)[-1]
        return pd.DataFrame({"tree": [key[0]], "n": -(-block["n"].iloc[0] // FAN**height), "at": [key[1]], "digest": top})

    tiers = [nodes]
    while (tiers[-1].agg(F.max("n")).first()[0] or 0) > 1:
        below = tiers[-1].select("tree", "n", "at", "digest")
        tiers.append(cut_lineage(_blocks(below, height).applyInPandas(reduce, NODES), "merkle-tier"))
    return tiers


def _joined(block: pd.DataFrame, outer: pd.DataFrame, height: int):
    """Nodes of a superblock in order, the outer node above them, and the siblings of each node up to the root."""
    block, above = block.sort_values("at", ignore_index=True), outer.iloc[0]
    levels = reduce_block(block, height)
    paths = [siblings(levels, i) for i in range(len(block))]
    return block, above, [(lefts + list(above["lefts"]), rights + list(above["rights"])) for lefts, rights in paths]


def _descend(tiers: list[DataFrame], outer: DataFrame, height: int) -> DataFrame:
    """Siblings up to the root for every node of the lowest given tier; ``outer`` has those of the highest."""

    def join(block: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
        block, above, paths = _joined(block, outer, height)
        return block[["tree", "at"]].assign(
            lefts=[p[0] for p in paths], rights=[p[1] for p in paths], subroot=above["subroot"], root=above["root"])

    for nodes in reversed(tiers[:-1]):
        outer = _blocks(nodes, height).cogroup(outer.groupBy("tree", "at")).applyInPandas(join, OUTER)
    return outer


def merkle_manifest(rows: DataFrame, row_id: str, group: str, leaf: Column, present: Column | None = None,
                    height: int = LEVELS) -> DataFrame:
    """One row per row of the table, with its place in the tree proven.

    ``leaf`` is the recorded digest of a row (see ``row_digest``) and ``present`` its digest now,
    the same unless given. Returns the id, ``leaf``, ``subroot`` (of its group), ``root`` (of all),
    ``proof_sha256`` (digest of all siblings on the path, level by level, left to right),
    ``folded_root`` (what the present digest and the siblings lead to) and ``verified`` (whether
    that is the root).

    Every sixteen nodes in order make one above them, the last run of a level with fewer, until
    one is left; a lone leaf is its group's digest as it is. Groups are ordered by name, a null
    one first; rows by id, null ids first and repeated ids by digest. Repeated rows are leaves of
    their own. An empty table gives no rows.
    """
    leaves = rows.select(
        F.col(group).alias("name"), F.col(row_id).alias("id"), leaf.alias("digest"), (leaf if present is None else present).alias("present"))
    placed = sorted_with_places(leaves, "place", "name", "id", "digest")
    groups = sorted_with_places(placed.groupBy("name").agg(
        F.count("*").alias("n"), F.min("place").alias("first")), "tree", "name").withColumnRenamed("name", "group")
    nodes = cut_lineage(placed.join(groups, F.col("name").eqNullSafe(F.col("group"))).select(
        "tree", "n", (F.col("place") - F.col("first")).alias("at"), "digest", F.col("id").cast("string"), "present"), "merkle-leaves")

    tiers = _tiers(nodes, height)
    subroots = tiers[-1].select(F.lit(0).cast("long").alias("tree"), F.lit(groups.count()).cast("long").alias("n"),
                                F.col("tree").alias("at"), "digest")
    above = _tiers(subroots, height)
    nothing = F.array().cast("array<string>")
    top = above[-1].select("tree", "at", nothing.alias("lefts"), nothing.alias("rights"),
                           F.lit(None).cast("string").alias("subroot"), F.col("digest").alias("root"))
    outer = _descend(above, top, height).drop("subroot", "tree").join(subroots.select("at", F.col("digest").alias("subroot")), "at").select(
        F.col("at").alias("tree"), F.lit(0).cast("long").alias("at"), "lefts", "rights", "subroot", "root")
    outer = _descend(tiers[1:], outer, height)

    def finish(block: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
        block, above, paths = _joined(block, outer, height)
        folded = [fold(leaf, *path) for leaf, path in zip(block["present"], paths)]
        return pd.DataFrame({
            "id": block["id"], "leaf": block["digest"], "subroot": above["subroot"], "root": above["root"],
            "proof_sha256": [digest("".join(map("".join, zip(*path)))) for path in paths],
            "folded_root": folded, "verified": [f == above["root"] for f in folded]})

    proven = _blocks(nodes, height).cogroup(outer.groupBy("tree", "at")).applyInPandas(finish, PROVEN)
    return proven.select(F.col("id").cast(rows.schema[row_id].dataType).alias(row_id), *proven.columns[1:])
