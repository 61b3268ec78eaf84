"""Merkle manifest of a table, and the check of a copy against it.

Every record is a leaf. The leaves of a group, in the order of their key, form
a tree whose nodes are digests of up to ``RUN`` nodes below; the groups' tops
form one more tree, whose top is the root of the table. A record's proof is
what stands beside it on the way to the root, so a single record can be
checked without the others.

Trees are built by superblocks of ``RUN ** BLOCK_LEVELS`` consecutive leaves. A first pass
climbs: each superblock becomes one node, until trees are single nodes. Then
the nodes come back down. A superblock's leaves meet the proof of its own top
in one cogrouped task, which reduces the block again, joins inner and outer
proofs and folds each record found in the copy up to the root. So no task
holds more than a superblock, however large a group is.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

from lakeforge.operators.keys import sequence_ids
from lakeforge.session import cut_lineage

#: Nodes under one node.
RUN = 3
#: Levels that one task reduces; it holds up to 6,561 leaves for them.
BLOCK_LEVELS = 8

NODE = "tree long, place long, size long, digest string"
PROVED = f"{NODE}, id string, group string, before array<string>, after array<string>, subroot string, root string, folded_root string"


def record_digest(columns: Sequence[Column]) -> Column:
    """SHA-256 of the values, each as its length in bytes, a colon and its text; null is ``-``."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[
        F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts
    ]), 256)


def digest_of(nodes: Sequence[str]) -> str:
    return hashlib.sha256("".join(nodes).encode()).hexdigest()


def reduced(nodes: list[str], size: int, most: int) -> list[list[str]]:
    """The nodes of a superblock and up to ``most`` levels above them.

    ``size`` counts the whole tree's nodes: reduction ends when one is left of
    the tree, not of the block.
    """
    levels = [nodes]
    while size > 1 and len(levels) <= most:
        below = levels[-1]
        levels.append([digest_of(below[i : i + RUN]) for i in range(0, len(below), RUN)])
        size = -(-size // RUN)
    return levels


def climb(nodes: DataFrame, levels: int) -> DataFrame:
    """One node for each superblock."""
    block_size = RUN**levels

    def top(block: pd.DataFrame) -> pd.DataFrame:
        first = block.iloc[0]
        node = reduced(block.sort_values("place")["digest"].tolist(), first["size"], levels)[-1][0]
        return pd.DataFrame({
            "tree": [first["tree"]], "place": [first["place"] // block_size], "size": [-(-first["size"] // block_size)], "digest": [node],
        })

    blocks = nodes.select("tree", "place", "size", "digest").groupBy("tree", F.expr(f"place div {block_size}"))
    return cut_lineage(blocks.applyInPandas(top, NODE))


def descend(nodes: DataFrame, tops: DataFrame, levels: int) -> DataFrame:
    """Proofs of all nodes up to the root, from the proofs of their superblocks' tops."""

    def prove(block: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
        top, block = outer.iloc[0], block.sort_values("place").reset_index(drop=True)
        own = reduced(block["digest"].tolist(), block["size"].iloc[0], levels)
        before, after = [list(top["before"])], [list(top["after"])]
        for level in reversed(own[:-1]):
            runs = [(i - i % RUN, i) for i in range(len(level))]
            before = [["".join(level[start:i]), *before[i // RUN]] for start, i in runs]
            after = [["".join(level[i + 1 : start + RUN]), *after[i // RUN]] for start, i in runs]
        folded = []
        for node, lefts, rights in zip(block["found"], before, after, strict=True):
            for left, right in zip(lefts, rights, strict=True):
                node = digest_of((left, node, right))
            folded.append(node)
        return block.drop(columns=["found"]).assign(
            before=before, after=after, subroot=top["subroot"], root=top["root"], folded_root=folded
        )

    return (
        nodes.groupBy("tree", F.expr(f"place div {RUN**levels}").alias("block"))
        .cogroup(tops.select("tree", F.col("place").alias("block"), "before", "after", "subroot", "root").groupBy("tree", "block"))
        .applyInPandas(prove, PROVED)
    )


def check_copy(
    records: DataFrame,
    columns: Sequence[str],
    found: dict[str, str],
    key: str = "doc_id",
    group: str = "source",
    levels: int = BLOCK_LEVELS,
) -> DataFrame:
    """One row per record: its leaf, its proof and whether the copy's record leads to the root.

    A leaf digests ``columns``. ``found`` names, for columns that the copy
    holds too, the column with the copy's values. ``levels`` sets the size of
    superblocks and leaves results as they are. Returned are ``key``,
    ``group``, ``leaf``, ``subroot`` (top of the group's tree), ``root``,
    ``before`` and ``after`` (the proof: what stands left and right of the
    way, level by level), ``folded_root`` and ``verified``.

    Records without a group form a group of their own, which comes first, as
    do records without a key within their group. Records that share a key
    follow each other by their digests, so equal rows are separate leaves. An
    empty table gives no rows. Texts of any length are digested by the
    executors' JVMs; only digests are shuffled.
    """
    leaves = cut_lineage(records.select(
        F.col(key).alias("id"),
        F.col(group).alias("group"),
        record_digest([F.col(c) for c in columns]).alias("digest"),
        record_digest([F.col(found.get(c, c)) for c in columns]).alias("found"),
    ))
    leaves = sequence_ids(leaves, ["group", "id", "digest"], "place", start=0)
    groups = leaves.groupBy(F.col("group").alias("of")).agg(F.min("place").alias("start"), F.count("*").alias("size"))
    groups = sequence_ids(groups, ["of"], "tree", start=0)
    trees, largest = groups.agg(F.count("*"), F.coalesce(F.max("size"), F.lit(0))).first()
    leaves = leaves.join(groups, F.col("group").eqNullSafe(F.col("of"))).select(
        "tree", (F.col("place") - F.col("start")).alias("place"), "size", "digest", "found",
        F.col("id").cast("string").alias("id"), F.col("group").cast("string").alias("group"),
    )

    block = RUN**levels
    in_groups = [leaves, climb(leaves, levels)]
    while largest > block:
        largest = -(-largest // block)
        in_groups.append(climb(in_groups[-1], levels))
    above = [in_groups.pop().select(
        F.lit(0).cast("long").alias("tree"), F.col("tree").alias("place"), F.lit(trees).cast("long").alias("size"), "digest"
    )]
    while trees > 1:
        trees = -(-trees // block)
        above.append(climb(above[-1], levels))

    none = F.array().cast("array<string>")
    proved = above.pop().select("*", none.alias("before"), none.alias("after"), F.col("digest").alias("root"))
    for nodes in reversed(above):
        proved = descend(inner(nodes), proved.withColumn("subroot", F.lit("")), levels)
    proved = proved.withColumns({"tree": F.col("place"), "place": F.lit(0).cast("long"), "subroot": F.col("digest")})
    for nodes in reversed(in_groups[1:]):
        proved = descend(inner(nodes), proved, levels)
    return descend(leaves, proved, levels).select(
        F.col("id").cast(records.schema[key].dataType).alias(key),
        F.col("group").cast(records.schema[group].dataType).alias(group),
        F.col("digest").alias("leaf"), "subroot", "root", "before", "after", "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"),
    )


def inner(nodes: DataFrame) -> DataFrame:
    """Nodes above the leaves, which no copy is compared with."""
    nothing = F.lit(None).cast("string")
    return nodes.withColumns({"found": F.col("digest"), "id": nothing, "group": nothing})


def proof_digest() -> Column:
    """SHA-256 of a proof's nodes, level by level and from left to right."""
    return F.sha2(F.array_join(F.transform(F.arrays_zip("before", "after"), lambda n: F.concat(n["before"], n["after"])), ""), 256)
