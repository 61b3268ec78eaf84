"""Near-duplicate groups against all pairs, and the pipeline as a whole."""

from __future__ import annotations

import random
import re

import corpus_pipeline
from lakeforge.llm import near_dedup
from lakeforge.llm.components import components

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_groups(texts: dict[int, str | None], words: int) -> dict[int, int]:
    def shingles(text):
        own = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
        return {tuple(own[i : i + words]) for i in range(max(1, len(own) - words + 1))} if own else set()

    sets, group = {i: shingles(t) for i, t in texts.items()}, {i: i for i in texts}
    for i in sorted(sets):
        for j in sorted(sets):
            if j < i and sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                old, new = sorted((group[i], group[j]), reverse=True)
                group = {k: new if g == old else g for k, g in group.items()}
    return group


def test_groups_equal_those_of_all_pairs(spark):
    rng = random.Random(5)
    prose = lambda n: [rng.choice(["of", "the", "to"]) if rng.random() < 0.3 else f"w{rng.randrange(4000)}" for _ in range(n)]
    texts: dict[int, str | None] = {0: None, 1: "", 2: " \n", 3: "one", 4: "ONE", 5: "One two", 6: "one\ttwo", 7: "É é", 8: "é é"}
    for family in range(25):
        base = prose(rng.randint(30, 200))
        for _ in range(rng.choice([1, 2, 3, 40])):
            copy = list(base)
            for _ in range(rng.randint(0, len(base) // 12)):
                copy[rng.randrange(len(copy))] = f"x{rng.randrange(9999)}"
            texts[len(texts)] = " ".join(copy)
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").selectExpr("*", "'mine' node", "'mine' kept")
    for words in (2, 5):
        expected = plain_groups(texts, words)
        found = near_dedup.group_near_duplicates(docs, words=words).collect()
        assert {r.doc_id: r.component_id for r in found} == expected
        assert all(r.kept == (r.doc_id == r.component_id) and r.node == "mine" for r in found) and len(found) == len(texts)


def test_pairs_in_a_crowd_of_templated_texts(spark):
    """Thousands of made-up texts share a template and are about 0.75 alike; a few pairs among them are just similar."""
    rng = random.Random(7)
    template = [f"t{i}" for i in range(300)]
    own = lambda i, n: [f"o{i}x{k}" for k in range(n)]
    texts = {i: template + own(i, 50) for i in range(4000)}
    pairs = {}
    for i in range(0, 400, 2):
        shared = own(f"p{i}", 14)
        texts[i], texts[i + 1] = (template + shared + own(f"q{i + k}", 35) for k in (0, 1))
        pairs[i + 1] = i
    order = list(texts)
    rng.shuffle(order)
    expected = plain_groups({i: " ".join(texts[i]) for i in range(40)}, 2)
    assert {i: g for i, g in expected.items() if i != g} == {i: g for i, g in pairs.items() if i < 40}
    docs = spark.createDataFrame([(i, " ".join(texts[i])) for i in order], "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in near_dedup.group_near_duplicates(docs, words=2).collect()}
    assert {i: g for i, g in found.items() if i != g} == pairs


def test_a_large_group_is_tied_together_by_few_pairs(spark):
    """All nodes share every region, and still each meets only the next one, the first and itself."""
    nodes = spark.range(300).selectExpr("encode(lpad(id, 3, '0'), 'utf-8') node", "encode(repeat('s', 240), 'utf-8') signature")
    pairs = near_dedup.neighbours(nodes)
    assert pairs.count() <= 3 * 300
    assert components(pairs).groupBy("root").count().collect() == [(b"000", 299)]


def test_estimates_take_one_python_worker_of_a_task(spark, capsys):
    nodes = spark.createDataFrame([(b"a", b"s" * 240), (b"b", b"s" * 240)], "node binary, signature binary")
    found = near_dedup.estimated(spark.createDataFrame([(b"a", b"b")], "a binary, b binary"), nodes)
    assert [r.estimate for r in found.collect()] == [1.0]
    found.explain()
    assert len(re.findall(r"- (?:\*\(\d+\) )?ArrowEvalPython", capsys.readouterr().out.split("Initial Plan")[0])) == 1


def test_repeated_and_missing_ids(spark):
    rows = [(None, "a b c"), (4, "a b c"), (4, "a b c"), (4, "other words"), (None, "alone"), (None, None)]
    found = near_dedup.group_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.text or "", r.doc_id or 0, r.component_id or 0, r.kept) for r in found) == [
        ("", 0, 0, True), ("a b c", 0, 4, False), ("a b c", 4, 4, True), ("a b c", 4, 4, True), ("alone", 0, 0, True), ("other words", 4, 4, True),
    ]
    assert near_dedup.group_near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_pipeline(spark, odd, sf001):
    for folder in (sf001, odd):
        docs = spark.read.parquet(f"{folder}/documents.parquet")
        done = corpus_pipeline.run(spark, folder)
        assert 0 < done.count() < docs.count()
        assert done.where("n_tokens <> size(token_ids)").count() == 0
    empty = docs.limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty, folder).count() == 0
