"""Quality rules and toxicity: exact statistics, held-out accuracy, odd rows."""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from lakeforge.llm import quality_rules, text_arrays, toxicity

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_statistics(text: str) -> tuple[int, ...]:
    words = WORD.findall(text)
    places: dict[tuple[str, ...], list[int]] = {}
    for i in range(len(words) - 2):
        places.setdefault(tuple(words[i : i + 3]), []).append(i)
    covered = {i + k for at in places.values() if len(at) > 1 for i in at for k in range(3)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    symbols = len(re.findall(r"[#*$%&|<>]", text))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered)


@settings(max_examples=200, deadline=None)
@given(st.lists(st.text(alphabet="ab é#|\n\t\x0b中", max_size=60), min_size=1, max_size=6))
def test_statistics_equal_a_plain_count(texts):
    parts = [pd.DataFrame(quality_rules.block_statistics(*b)) for b in text_arrays.blocks(pd.Series(texts))]
    rows = pd.concat(parts)[quality_rules.STATISTICS]
    assert [tuple(r) for r in rows.to_numpy()] == [plain_statistics(t) for t in texts]


@pytest.fixture(scope="module")
def tables(spark, data_dir):
    read = lambda name: spark.read.parquet(f"{data_dir}/sf0.1/{name}.parquet")
    labels = read("labels").toPandas()
    return read("documents"), labels[labels.doc_id % 2 == 0], labels[labels.doc_id % 2 == 1]


def test_quality_on_held_out_labels(spark, tables):
    docs, known, held_out = tables
    kept = quality_rules.judge(docs, spark.createDataFrame(known)).select("doc_id", "kept", "base_failed").toPandas()
    rows = held_out.merge(kept, on="doc_id")
    rows = rows[~rows.base_failed]
    assert rows.kept[rows.quality == 1].mean() > 0.99
    assert rows.kept[rows.quality == 0].mean() < 0.1


def test_forest_counts_every_good_row(spark):
    kinds = F.when(F.col("id") < 60_000, 0.1).otherwise(0.9)
    rows = spark.range(60_003).select(
        (F.col("id") != 60_002).cast("int").alias("quality"),
        F.struct(*[kinds.alias(s) for s in quality_rules.SHARES]).alias("shares"),
    )
    nodes = np.zeros(1, dtype=quality_rules.NODE)
    nodes["column"], nodes["low"], nodes["high"] = -1, 0.1, 0.9
    nodes = quality_rules.split(nodes, np.array([0]), np.random.default_rng(0))
    nodes["rows"] = quality_rules.count_rows(rows.where("quality = 1").select("shares.*"), nodes, 1)
    assert quality_rules.prune(nodes, 0)["rows"].tolist() == [60_002, 60_000, 2]
    forest = quality_rules.grow(rows)
    common, rare = quality_rules.anomaly(forest, np.array([[0.1] * 6, [0.9] * 6]))
    assert common < 0.5 < rare


def test_threshold_counts_every_labelled_row():
    scores, good, bad = np.array([0.3, 0.4, 0.5, 0.6]), np.array([99_700, 200, 100, 0]), np.array([0, 0, 50, 50])
    assert quality_rules.best_threshold(scores, good, bad) == pytest.approx(0.45)


def test_toxicity_on_held_out_labels(spark, tables):
    docs, known, held_out = tables
    known = spark.createDataFrame(known.assign(low_quality=1 - known.quality))
    chain = toxicity.train(docs, known, ["low_quality", "toxic"])
    found = toxicity.classify(docs, chain).select("doc_id", "is_toxic").toPandas()
    rows = held_out.merge(found, on="doc_id")
    assert rows.is_toxic[rows.toxic == 1].mean() > 0.9
    assert rows.is_toxic[rows.toxic == 0].mean() < 0.01


def test_later_links_use_earlier_probabilities():
    rng = np.random.default_rng(0)
    rows = rng.integers(0, 2, (400, 3)).astype(np.float32)
    first = rows[:, 0]
    chain = toxicity.fit_chain(np.arange(3, dtype=np.uint64), rows, {"a": first, "b": first})
    assert [len(link.weights) for link in chain.links] == [4, 5]
    assert chain.links[1].weights[3] > 0.5
    assert ((toxicity.predict(chain, rows)["b"] > 0.5) == (first == 1)).all()


def test_odd_rows(spark):
    rows = [(1, None), (1, None), (None, "a b c"), (2, ""), (3, "word " * 100), (4, "x" * 200_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'mine' kept", "'mine' p_toxic")
    labels = spark.createDataFrame([(1, 1, 0), (None, 1, 1), (3, None, None)], "doc_id long, quality int, toxic int")
    judged = quality_rules.judge(docs, labels).collect()
    assert len(judged) == 6 and not any(r.kept for r in judged)
    chain = toxicity.train(docs, labels, ["toxic"])
    assert toxicity.classify(docs, chain).where("is_toxic").count() == 0
    assert toxicity.train(docs, labels.limit(0), ["toxic"]) is None
    assert quality_rules.judge(docs, labels.limit(0)).count() == 6
    assert quality_rules.judge(docs.limit(0), labels).count() == 0
