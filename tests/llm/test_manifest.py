"""The manifest against a plain recursive tree, with superblocks of nine leaves."""

from __future__ import annotations

import hashlib

from lakeforge.llm import merkle_manifest

SCHEMA = "doc_id long, source string, text string, copied string, tree string"
COLUMNS = ["doc_id", "source", "text"]


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(*values) -> str:
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def top(nodes: list[str]) -> str:
    while len(nodes) > 1:
        nodes = [digest(*nodes[i : i + 3]) for i in range(0, len(nodes), 3)]
    return nodes[0]


def checked(spark, rows):
    df = spark.createDataFrame([(*row, "clashing name") for row in rows], SCHEMA)
    return merkle_manifest.check_copy(df, COLUMNS, {"text": "copied"}, levels=2)


def test_roots_proofs_and_changed_records(spark):
    # Made-up records: one group over several superblocks, some of a single record, repeated rows, nulls.
    rows = [(i, "large", f"text {i}", f"text {i}" if i % 5 else "changed") for i in range(100)]
    rows += [(i, f"s{i % 12}", "é" * i, "é" * i) for i in range(100, 130)]
    rows += [(7, None, None, None), (None, None, "x" * 100_000, "x" * 100_000), (3, "twice", "", ""), (3, "twice", "", "")]
    groups: dict = {}
    for doc_id, source, text, _ in rows:
        groups.setdefault(source, []).append((doc_id is not None, doc_id or 0, leaf(doc_id, source, text)))
    subroots = {s: top([node for *_, node in sorted(own)]) for s, own in groups.items()}
    root = top([subroots[s] for s in sorted(subroots, key=lambda s: (s is not None, s or ""))])

    got = checked(spark, rows).collect()
    assert sorted(r.leaf for r in got) == sorted(leaf(*row[:3]) for row in rows)
    for r in got:
        assert (r.subroot, r.root) == (subroots[r.source], root)
        changed = r.source == "large" and r.doc_id % 5 == 0
        assert r.verified == (not changed) == (r.folded_root == root)
        node = r.leaf
        for before, after in zip(r.before, r.after, strict=True):
            node = digest(before, node, after)
        assert node == root


def test_single_record_is_its_own_root_and_empty_tables_stay_empty(spark):
    one = checked(spark, [(1, "a", "text", "text")]).first()
    assert one.leaf == one.subroot == one.root and one.before == [] and one.verified
    assert checked(spark, []).collect() == []
