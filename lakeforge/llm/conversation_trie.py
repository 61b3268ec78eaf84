"""Prefix trie of conversations: which beginnings they share, and what sharing them saves.

Conversations are ordered by the digests of their turns and cut into range
shards of equal size. Each shard numbers its turns by a dictionary of its own
and holds them in a ternary search tree, which stays balanced because medians
are inserted first. Walking the tree from its latest node back to its root
adds up members, leaves and savings without recursion.

Only nodes on the way to a shard's first or last conversation can lie in
several shards. A shard also knows the conversation before its first, so it
counts just what is new, and the parts of such a boundary node add up.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame, functions as F

from lakeforge.operators.keys import sequence_ids
from lakeforge.session import cut_lineage

#: Conversations of one shard.
SHARD_SIZE = 4096

FIGURES = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
NODE_PARTS = ["path", "parent_path", "conv_id", "depth", "parent_conv_id", *FIGURES, "ends", "ends_sha256", "shard"]
NODE = (
    f"path binary, parent_path binary, conv_id long, depth long, parent_conv_id long, {' long, '.join(FIGURES)} long, "
    "ends string, ends_sha256 string, shard long"
)


class TernaryTree:
    """Sequences of numbers; node 0 is the root, and nodes come after their parents.

    ``same`` leads on to what follows a node's number, ``lower`` and
    ``higher`` to other numbers in its place.
    """

    def __init__(self) -> None:
        self.code, self.parent, self.depth = [-1], [0], [0]
        self.same, self.lower, self.higher = [0], [0], [0]

    def _add(self, code: int, parent: int) -> int:
        self.code.append(code)
        self.parent.append(parent)
        self.depth.append(self.depth[parent] + 1)
        for links in (self.same, self.lower, self.higher):
            links.append(0)
        return len(self.code) - 1

    def insert(self, codes: Iterable[int]) -> int:
        """The node where the sequence ends."""
        end = 0
        for code in codes:
            links, node = self.same, end
            while (found := links[node]) and self.code[found] != code:
                links, node = (self.lower if code < self.code[found] else self.higher), found
            if not found:
                found = links[node] = self._add(code, end)
            end = found
        return end

    def way_to(self, node: int) -> list[int]:
        """The nodes from the root to this one."""
        way = [node]
        while node:
            node = self.parent[node]
            way.append(node)
        return way[::-1]


def medians_first(count: int) -> Iterator[int]:
    """0 ... count - 1 such that each comes before the others of its half."""
    spans = [(0, count)]
    for low, high in spans:
        if low < high:
            middle = (low + high) // 2
            yield middle
            spans += [(low, middle), (middle + 1, high)]


def joined_ids(ids: Iterable[int]) -> str:
    return ",".join(map(str, ids))


def shard_nodes(shard: int, before: int, ids: Sequence[int], turns: Sequence[Sequence[bytes]], chars: Sequence[Sequence[int]]) -> pd.DataFrame:
    """All nodes of a shard's conversations, which are in order.

    The first ``before`` (0 or 1) conversations end the shard before. Nodes
    known from there count here only as far as this shard adds to them.
    """
    texts = {key: n for t, c in zip(turns, chars, strict=True) for key, n in zip(t, c, strict=True)}
    keys = sorted(texts)
    codes = {key: code for code, key in enumerate(keys)}
    tree, ends = TernaryTree(), [0] * len(ids)
    for i in medians_first(len(ids)):
        ends[i] = tree.insert(map(codes.__getitem__, turns[i]))

    size = len(tree.code)
    first, members, ending = [max(ids)] * size, [0] * size, {}
    for i, end in enumerate(ends):
        first[end] = min(first[end], ids[i])
        if i >= before:
            members[end] += 1
            ending.setdefault(end, []).append(ids[i])
    earlier = set(tree.way_to(ends[0])) if before else set()
    paths = {}
    for end in (ends[0], ends[-1]):
        path = b""
        for node in tree.way_to(end):
            path = paths[node] = hashlib.md5(path + keys[tree.code[node]]).digest() if node else b"root"

    children, leaves, saved = [0] * size, [0] * size, [0] * size
    for node in reversed(range(size)):
        parent, is_new = tree.parent[node], node not in earlier
        if is_new and not tree.same[node]:
            leaves[node] = 1
        elif before and node == ends[0] and tree.same[node]:
            leaves[node] -= 1  # it ended the shard before as a leaf
        if node:
            saved[node] += (members[node] - is_new) * texts[keys[tree.code[node]]]
            first[parent] = min(first[parent], first[node])
            children[parent] += is_new
            members[parent] += members[node]
            leaves[parent] += leaves[node]
            saved[parent] += saved[node]

    def row(node: int) -> tuple:
        path, parent, own = paths.get(node), tree.parent[node], joined_ids(sorted(ending.get(node, ())))
        above = (paths.get(parent), first[parent]) if node else (None, None)
        figures = (members[node], children[node], leaves[node], saved[node])
        digest = None if path else hashlib.sha256(own.encode()).hexdigest()
        return path, above[0], first[node], tree.depth[node], above[1], *figures, own if path else None, digest, shard

    return pd.DataFrame(map(row, range(size)), columns=NODE_PARTS, dtype=object)


def merge_boundaries(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Add up the parts of each boundary node, which follow each other by shard.

    Ids of conversations that end at a node are digested as they come, so
    memory doesn't grow with their number.
    """
    node, digest, some = None, hashlib.sha256(), False

    def whole() -> dict:
        return node | {"ends": None, "ends_sha256": digest.hexdigest()}

    for batch in parts:
        done = []
        for part in batch.to_dict("records"):
            if node and part["path"] == node["path"]:
                node["conv_id"] = min(node["conv_id"], part["conv_id"])
                for figure in FIGURES:
                    node[figure] += part[figure]
            else:
                if node:
                    done.append(whole())
                node, digest, some = part, hashlib.sha256(), False
            if part["ends"]:
                digest.update(("," * some + part["ends"]).encode())
                some = True
        yield pd.DataFrame(done, columns=NODE_PARTS, dtype=object)
    if node:
        yield pd.DataFrame([whole()], columns=NODE_PARTS, dtype=object)


def prefix_nodes(turns: DataFrame, members: DataFrame | None = None, shard_size: int = SHARD_SIZE) -> DataFrame:
    """One row per distinct beginning of conversations, from the root without turns on.

    ``turns`` has the columns ``conv_id``, ``turn``, ``role`` and ``text``;
    others are ignored. Two turns are equal if role and text are. Returned
    are, as long: ``conv_id``, the smallest id among the conversations that
    begin so (with ``depth``, the number of turns, it names the node),
    ``parent_conv_id``, the same of the node above, ``n_convs``,
    ``n_children``, ``n_leaves`` (nodes without children at or below this
    one) and ``saved_tokens`` (characters that needn't be stored or computed
    again, at or below this node). ``ends_sha256`` digests the ids of the
    conversations that end here, ascending and joined by commas.

    A null role or text is empty. Turns come in the order of ``turn``, null
    first; of equal ones the order is that of their digests, and repeated
    rows are turns of their own. Turns without a ``conv_id`` belong to no
    conversation. Ids in ``members`` count as conversations even if they have
    no turns. Without conversations there are no nodes. A conversation is
    held as 20 bytes a turn, however long its texts are.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    key = F.unhex(F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text)))
    taken = turns.select("conv_id", F.struct("turn", key.alias("key"), F.char_length(text).alias("chars")).alias("taken"))
    if members is not None:
        taken = taken.unionByName(members.select("conv_id"), allowMissingColumns=True)
    conversations = taken.where(F.col("conv_id").isNotNull()).groupBy("conv_id").agg(F.sort_array(F.collect_list("taken")).alias("taken"))
    placed = sequence_ids(
        conversations.select("conv_id", F.col("taken.key").alias("keys"), F.col("taken.chars").alias("chars")),
        ["keys", "conv_id"], "place", start=0,
    )

    def nodes_of(key: tuple[int], rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("place")
        before = int(rows["place"].iloc[0] < key[0] * shard_size)
        return shard_nodes(key[0], before, rows["conv_id"].tolist(), rows["keys"].tolist(), rows["chars"].tolist())

    shard = F.expr(f"place div {shard_size}")
    last = (F.col("place") + 1) % shard_size == 0
    sharded = placed.withColumn("shard", F.explode(F.when(last, F.array(shard, shard + 1)).otherwise(F.array(shard))))
    nodes = cut_lineage(sharded.groupBy("shard").applyInPandas(nodes_of, NODE))
    boundary = nodes.where("path IS NOT NULL").repartition("path").sortWithinPartitions("path", "shard")
    merged = cut_lineage(boundary.mapInPandas(merge_boundaries, NODE))
    above = merged.select(F.col("path").alias("parent_path"), F.col("conv_id").alias("_above"))
    every = nodes.where("path IS NULL").unionByName(merged)
    return every.join(above, "parent_path", "left").select(
        "conv_id", "depth", F.coalesce("_above", "parent_conv_id").alias("parent_conv_id"), *FIGURES, "ends_sha256"
    )
