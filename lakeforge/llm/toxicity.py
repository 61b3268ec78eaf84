"""Toxicity by a chain of linear classifiers.

The chain predicts one labelled category after another. Each classifier is a
logistic regression on which words and word beginnings a text has, and on the
probabilities of the categories before it. It is fitted on out-of-fold
probabilities, that is, from models that had not seen the row, as those are
what it will meet in new texts.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F

from lakeforge.llm import text_arrays
from lakeforge.session import cut_lineage

#: The chain is fitted on at most this many labelled rows, those whose ids hash lowest.
FIT_ROWS = 12_000
#: Words and word beginnings that each category adds to the features.
TERMS = 400
#: Bytes of the word beginnings that count as terms beside the words themselves.
BEGINNINGS = (4, 5, 6)
FOLDS = 4

#: ASCII characters other than letters and digits part terms.
NO_LETTER = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


class Link(NamedTuple):
    """One classifier of the chain. Weights: terms, earlier categories, constant."""

    category: str
    weights: np.ndarray
    threshold: float


class Chain(NamedTuple):
    terms: np.ndarray
    links: list[Link]


def block_terms(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of all words and word beginnings, and the text each is in."""
    data = text_arrays.lower_ascii(data)
    starts, ends = text_arrays.word_spans(data, offsets, NO_LETTER)
    sums = text_arrays.running_sums(data)
    owner = np.searchsorted(offsets, starts, "right") - 1
    terms, owners = [text_arrays.fingerprints(sums, starts, ends)], [owner]
    for size in BEGINNINGS:
        longer = ends - starts > size
        terms.append(text_arrays.fingerprints(sums, starts[longer], starts[longer] + size))
        owners.append(owner[longer])
    return np.concatenate(terms), np.concatenate(owners)


def distinct_terms(texts: pd.Series) -> pd.Series:
    """The distinct terms of each text."""
    found = []
    for data, offsets in text_arrays.blocks(texts):
        terms, owners = block_terms(data, offsets)
        order = np.argsort(owners, kind="stable")
        parts = np.split(terms[order], np.searchsorted(owners[order], np.arange(1, len(offsets) - 1)))
        found += [np.unique(part).view(np.int64) for part in parts]
    return pd.Series(found, dtype=object)


def presence(texts: pd.Series, terms: np.ndarray) -> np.ndarray:
    """For each text, which of the sorted ``terms`` it has (rows by columns, 0 or 1)."""
    near = np.zeros(1 << 16, dtype=bool)
    near[(terms >> np.uint64(48)).astype(np.int64)] = True
    parts = []
    for data, offsets in text_arrays.blocks(texts):
        found, owners = block_terms(data, offsets)
        likely = np.flatnonzero(near[(found >> np.uint64(48)).astype(np.int64)])
        found, owners = found[likely], owners[likely]
        column = np.minimum(np.searchsorted(terms, found), max(len(terms) - 1, 0))
        hit = terms[column] == found if len(terms) else np.zeros(0, dtype=bool)
        part = np.zeros((len(offsets) - 1, len(terms)), dtype=np.float32)
        part[owners[hit], column[hit]] = 1
        parts.append(part)
    return np.concatenate(parts) if parts else np.zeros((0, len(terms)), dtype=np.float32)


def probability(rows: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(rows @ weights[:-1] + weights[-1], -30, 30)))


def fit_logistic(rows: np.ndarray, truth: np.ndarray, penalty: float = 1e-3, steps: int = 200) -> np.ndarray:
    """Logistic regression with an L2 penalty, by accelerated gradient steps.

    Columns are scaled by how strongly they speak for either side, so that the
    penalty spares the telling ones.
    """
    positive, every = truth @ rows, rows.sum(axis=0)
    odds = (positive + 0.5) / (truth.sum() + 1) / ((every - positive + 0.5) / (len(truth) - truth.sum() + 1))
    scale = np.abs(np.log(np.maximum(odds, 1e-6))).astype(np.float32)
    rows = rows * scale
    step = 4 / (np.mean(np.sum(rows * rows, axis=1)) + 1 + 4 * penalty)
    weights = ahead = np.zeros(rows.shape[1] + 1, dtype=np.float32)
    for k in range(steps):
        wrong = (probability(rows, ahead) - truth).astype(np.float32)
        slope = np.append(wrong @ rows, wrong.sum()) / len(rows) + penalty * np.append(ahead[:-1], 0)
        moved = (ahead - step * slope).astype(np.float32)
        ahead = moved + np.float32(k / (k + 3)) * (moved - weights)
        weights = moved
    return np.append(weights[:-1] * scale, weights[-1])


def best_threshold(scores: np.ndarray, truth: np.ndarray) -> float:
    """The probability from which on F1 is highest; 0.5 if nothing is positive."""
    order = np.argsort(-scores, kind="stable")
    right = np.cumsum(truth[order])
    if not len(right) or not right[-1]:
        return 0.5
    last = np.append(scores[order][1:] < scores[order][:-1], True)
    f1 = np.where(last, 2 * right / (np.arange(1, len(right) + 1) + right[-1]), 0)
    at = int(np.argmax(f1))
    below = scores[order][at + 1] if at + 1 < len(right) else 0.0
    return float((scores[order][at] + below) / 2)


def fit_chain(terms: np.ndarray, rows: np.ndarray, truths: dict[str, np.ndarray], folds: int = FOLDS) -> Chain:
    """Fit the categories in order; ``rows`` tells which terms each text has."""
    fold = np.arange(len(rows)) % folds
    links = []
    for category, truth in truths.items():
        held_out = np.full(len(rows), truth.mean(), dtype=np.float32)
        for k in range(folds if len(rows) >= 2 * folds else 0):
            held_out[fold == k] = probability(rows[fold == k], fit_logistic(rows[fold != k], truth[fold != k]))
        links.append(Link(category, fit_logistic(rows, truth), best_threshold(held_out, truth)))
        rows = np.column_stack([rows, held_out])
    return Chain(terms, links)


def predict(chain: Chain, rows: np.ndarray) -> dict[str, np.ndarray]:
    """Probabilities of all categories, each fed to those after it."""
    found = {}
    for link in chain.links:
        found[link.category] = probability(rows, link.weights)
        rows = np.column_stack([rows, found[link.category].astype(np.float32)])
    return found


def train(docs: DataFrame, labels: DataFrame, categories: list[str]) -> Chain | None:
    """Fit the chain on labelled documents; None if there are none.

    Both tables have ``doc_id``, ``docs`` has ``text`` and ``labels`` a column
    of 0 and 1 for each category. Rows with a null among them are left out.
    """
    known = labels.dropna(subset=["doc_id", *categories]).groupBy("doc_id").agg(*[F.max(c).alias(c) for c in categories])
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(FIT_ROWS)
    fitting = cut_lineage(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"))
    total = fitting.agg(F.count("*").alias("n"), *[F.sum(c).alias(c) for c in categories]).first()
    if not total.n:
        return None
    counts = cut_lineage(
        fitting.select(F.explode(F.pandas_udf(distinct_terms, "array<long>")("text")).alias("term"), *categories)
        .groupBy("term")
        .agg(F.count("*").alias("n"), *[F.sum(c).alias(c) for c in categories])
        .where("n >= 3")
    )
    terms: set[int] = set()
    for c in categories:
        share = total[c] / total.n
        surprise = (F.col(c) - F.col("n") * share) / F.sqrt(F.col("n") * share + 1)
        terms |= {r.term for r in counts.orderBy(F.abs(surprise).desc(), "term").limit(TERMS).collect()}
    picked = np.sort(np.array(sorted(terms), dtype=np.int64).view(np.uint64))

    def columns(texts: pd.Series) -> pd.Series:
        return pd.Series([np.flatnonzero(row) for row in presence(texts, picked)], dtype=object)

    sample = (
        fitting.select("doc_id", *categories, F.pandas_udf(columns, "array<int>")("text").alias("columns"))
        .groupBy("doc_id")
        .agg(F.min(F.struct(*categories, "columns")).alias("row"))
        .orderBy("doc_id")
        .select("row.*")
        .toPandas()
    )
    rows = np.zeros((len(sample), len(picked)), dtype=np.float32)
    for i, own in enumerate(sample["columns"]):
        rows[i, np.asarray(own, dtype=np.int64)] = 1
    return fit_chain(picked, rows, {c: sample[c].to_numpy(np.float32) for c in categories})


def classify(docs: DataFrame, chain: Chain | None, text: str = "text") -> DataFrame:
    """Add ``p_<category>`` and ``is_<category>`` for each category of the chain.

    The whole text counts; null and empty texts have no terms and get what the
    chain says of those. Without a chain nothing is added. Columns already
    named so are replaced; repeated rows get the same values.
    """
    if chain is None:
        return docs
    names = [link.category for link in chain.links]

    def probabilities(texts: pd.Series) -> pd.DataFrame:
        step = 2_000
        parts = [predict(chain, presence(texts[i : i + step], chain.terms)) for i in range(0, len(texts), step)]
        return pd.DataFrame({n: np.concatenate([p[n] for p in parts]) if parts else [] for n in names}, dtype=float)

    kind = "struct<" + ",".join(f"`{n}`:double" for n in names) + ">"
    scored = docs.withColumn("_chain", F.pandas_udf(probabilities, kind)(F.col(text)))
    for link in chain.links:
        p = F.col("_chain")[link.category]
        scored = scored.withColumn(f"p_{link.category}", p).withColumn(f"is_{link.category}", p >= link.threshold)
    return scored.drop("_chain")


def run_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Probability and verdict of every document, by a chain over bad quality and toxicity."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{folder}/labels.parquet").withColumn("low_quality", 1 - F.col("quality"))
    chain = train(docs, labels, ["low_quality", "toxic"])
    if chain is None:
        return docs.select("doc_id", F.lit(None).cast("double").alias("p_toxic"), F.lit(False).alias("is_toxic"))
    return classify(docs, chain).select("doc_id", "p_toxic", "is_toxic", "p_low_quality")
