"""The conversation trie against plain sets of beginnings, with shards of one, three and many conversations."""

from __future__ import annotations

import hashlib

import pytest

from lakeforge.llm import conversation_trie

SCHEMA = "conv_id long, turn long, role string, text string, path string, shard string"


def expected(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members: dict[tuple, list[int]] = {}
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv_id)
    rows = set()
    for node, ids in members.items():
        below = [n for n in members if n[: len(node)] == node]
        parents = {n[:-1] for n in members if n}
        ends = ",".join(map(str, sorted(c for c in ids if len(conversations[c]) == len(node))))
        rows.add((
            min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids),
            sum(len(n) == len(node) + 1 for n in below), sum(n not in parents for n in below),
            sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n), hashlib.sha256(ends.encode()).hexdigest(),
        ))
    return rows


@pytest.mark.parametrize("shard_size", [1, 3, 1000])
def test_nodes_equal_sets_of_beginnings(spark, shard_size):
    # Made-up turns: shared beginnings, copies, one conversation that begins another, one long one, none at all.
    hello, long_text = ("user", "hello é"), ("assistant", "word " * 30_000)
    conversations = {i: [hello, ("assistant", "yes" if i % 2 else "no"), *[("user", str(i % 5))] * (i % 4)] for i in range(40)}
    conversations |= {i: [hello] for i in range(40, 50)} | {50: [hello, ("assistant", "yes"), long_text], 51: [("", "")], 52: []}
    conversations |= {60: [hello] * 300, -1: [("user", ""), ("", "user")], 61: []}
    rows = [(c, t, role or None, text or None, "x", "y") for c, turns in conversations.items() for t, (role, text) in enumerate(turns)]
    rows += [(None, 0, "user", "of no conversation", "x", "y")]
    ids = spark.createDataFrame([(c, "x") for c in conversations], "conv_id long, turn string")
    nodes = conversation_trie.prefix_nodes(spark.createDataFrame(rows, SCHEMA), ids.select("conv_id"), shard_size).collect()
    assert len(nodes) == len(set(nodes))
    assert set(map(tuple, nodes)) == expected(conversations)


def test_odd_places_and_empty_table(spark):
    rows = [(1, 2, "b", "b"), (1, None, "a", "a"), (1, 2, "b", "b")]
    nodes = conversation_trie.prefix_nodes(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    assert set(map(tuple, nodes)) == expected({1: [("a", "a"), ("b", "b"), ("b", "b")]})
    assert conversation_trie.prefix_nodes(spark.createDataFrame([], SCHEMA)).collect() == []


def test_medians_come_first():
    assert sorted(conversation_trie.medians_first(10)) == list(range(10))
    assert next(conversation_trie.medians_first(9)) == 4
