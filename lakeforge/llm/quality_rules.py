"""Quality rules: statistics of each text, judged by an isolation forest.

Each document gets counts that quality rules look at. Documents that fail the
base rules are rejected. An isolation forest then judges the others: random
splits of the statistics part an anomalous document from the rest early, so
its path is short. Every leaf on the way is calibrated by the labelled rows:
a document is rejected if its score is beyond the threshold that parts the
labelled good from the labelled bad rows best.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F

from lakeforge.llm import text_arrays
from lakeforge.session import cut_lineage

STATISTICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
MORE_STATISTICS = ["n_upper", "n_lone"]
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

#: What the forest splits on, see ``shares``.
SHARES = ["word_length", "symbols", "dup_lines", "repeats", "upper", "lone"]
TREES = 200
#: A part of a tree is split while it has more than one in so many of the good rows.
TREE_ROWS = 256
#: Splits on a path, at most.
DEPTH = 14
#: Levels that are added to all trees before rows are counted again.
LEVELS = 3
#: Nodes whose counts make one row.
COUNTED_TOGETHER = 4096
#: Of the labelled good rows, this share at most may be beyond the threshold.
GOOD_LOSS = 0.002

#: A node while trees grow: its split, and the box and number of good rows that it holds.
NODE = np.dtype([
    ("column", np.int64), ("value", float), ("left", np.int64), ("depth", np.int64), ("rows", np.int64),
    ("low", float, len(SHARES)), ("high", float, len(SHARES)),
])


def repeated(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which keys occur twice or more, and which equal an earlier one."""
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    later = np.zeros(len(keys), dtype=bool)
    any_ = np.zeros(len(keys), dtype=bool)
    later[order[1:]] = same
    any_[order[1:]] = same
    any_[order[:-1]] |= same
    return any_, later


def block_statistics(data: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
    """The statistics of all texts of a block; see ``with_statistics``."""
    n = len(offsets) - 1
    text_of = lambda places: np.searchsorted(offsets, places, "right") - 1
    count = lambda places: np.bincount(text_of(places), minlength=n).astype(np.int64)
    salt = text_arrays.mix(np.arange(1, n + 1, dtype=np.uint64))
    sums = text_arrays.running_sums(data)
    starts, ends = text_arrays.word_spans(data, offsets)
    owner = text_of(starts)
    word = text_arrays.fingerprints(sums, starts, ends)

    # Windows of three words, told apart by text, that occur again cover their words.
    covered = np.zeros(len(word), dtype=bool)
    if len(word) > 2:
        whole = np.flatnonzero(owner[2:] == owner[:-2])
        windows = text_arrays.mix(text_arrays.mix(word[whole] + salt[owner[whole]]) + word[whole + 1]) + word[whole + 2]
        again = whole[repeated(windows)[0]]
        for step in range(3):
            covered[again + step] = True

    # Lines end at line feeds and at the text's end; those without a word don't count.
    feeds = np.flatnonzero(data == 10)
    line_starts = np.unique(np.concatenate([offsets[:-1], feeds + 1]))
    line_starts = line_starts[line_starts < len(data)]
    next_feed = np.append(feeds, len(data))[np.searchsorted(feeds, line_starts, "left")]
    line_ends = np.minimum(next_feed, offsets[text_of(line_starts) + 1])
    with_word = np.searchsorted(starts, line_ends, "left") > np.searchsorted(starts, line_starts, "left")
    line_starts, line_ends = line_starts[with_word], line_ends[with_word]
    lines = text_arrays.fingerprints(sums, line_starts, line_ends) + salt[text_of(line_starts)]

    inside = ~text_arrays.WHITE[data]
    lone = ends - starts == 1
    return {
        "n_words": np.bincount(owner, minlength=n).astype(np.int64),
        "word_chars": count(np.flatnonzero(inside & ((data & 0xC0) != 0x80))),
        "n_symbols": count(np.flatnonzero(np.isin(data, np.frombuffer(b"#*$%&|<>", np.uint8)))),
        "n_dup_lines": count(line_starts[repeated(lines)[1]]),
        "n_repeat_words": np.bincount(owner[covered], minlength=n).astype(np.int64),
        "n_upper": count(np.flatnonzero((data >= 65) & (data <= 90))),
        "n_lone": np.bincount(owner[lone], minlength=n).astype(np.int64),
    }


def with_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add a struct column ``statistics`` of counts over the whole text.

    n_words, word_chars (characters in words), n_symbols (of ``#*$%&|<>``),
    n_dup_lines (lines with a word that equal an earlier line),
    n_repeat_words (words in runs of three that occur again), n_upper (A-Z),
    n_lone (words of one byte). All are 0 for null and empty texts.
    """
    names = STATISTICS + MORE_STATISTICS

    def statistics(texts: pd.Series) -> pd.DataFrame:
        parts = [pd.DataFrame(block_statistics(*block)) for block in text_arrays.blocks(texts)]
        return pd.concat(parts, ignore_index=True)[names] if parts else pd.DataFrame({n: [] for n in names}, dtype="int64")

    kind = "struct<" + ",".join(f"{n}:long" for n in names) + ">"
    return docs.withColumn("statistics", F.pandas_udf(statistics, kind)(F.col(text)))


def shares(rows: pd.DataFrame) -> np.ndarray:
    """What the forest splits on: shares, which don't grow with a text's length."""
    words = np.maximum(rows["n_words"].to_numpy(float), 1)
    chars = np.maximum(rows["word_chars"].to_numpy(float), 1)
    return np.column_stack([
        chars / words,
        rows["n_symbols"] / words,
        rows["n_dup_lines"] / words,
        rows["n_repeat_words"] / words,
        rows["n_upper"] / chars,
        rows["n_lone"] / words,
    ])


class Forest(NamedTuple):
    """Trees as arrays: the split's column (-1: a leaf), its value, the first of
    two children next to each other, and at leaves the path length. The roots
    come first; ``size`` is the mean path that scores are measured by."""

    column: np.ndarray
    value: np.ndarray
    left: np.ndarray
    length: np.ndarray
    size: float


def mean_path(n: int) -> float:
    """Mean path length of an unsuccessful search among n rows."""
    return 0.0 if n < 2 else 2 * (np.log(n - 1) + np.euler_gamma) - 2 * (n - 1) / n if n > 2 else 1.0


def split(nodes: np.ndarray, parents: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Cut the parents' boxes in two, at uniform places along columns drawn at random; children are put last.

    A box without extent stays whole.
    """
    wide = nodes["high"][parents] > nodes["low"][parents]
    parents, wide = parents[wide.any(axis=1)], wide[wide.any(axis=1)]
    column = np.argmax(rng.random(wide.shape) * wide, axis=1)
    value = rng.uniform(nodes["low"][parents, column], nodes["high"][parents, column])
    first = 2 * np.arange(len(parents))
    nodes["column"][parents], nodes["value"][parents], nodes["left"][parents] = column, value, len(nodes) + first
    children = np.repeat(nodes[parents], 2)
    children["column"] = -1
    children["depth"] += 1
    children["high"][first, column] = children["low"][first + 1, column] = value
    return np.concatenate([nodes, children])


def prune(nodes: np.ndarray, least: float) -> np.ndarray:
    """Sum the leaves' rows up to the roots and drop what is below nodes of at most ``least`` rows."""
    for depth in range(nodes["depth"].max(), -1, -1):
        inner = np.flatnonzero((nodes["depth"] == depth) & (nodes["column"] >= 0))
        nodes["rows"][inner] = nodes["rows"][nodes["left"][inner]] + nodes["rows"][nodes["left"][inner] + 1]
    nodes["column"][nodes["rows"] <= least] = -1
    held = nodes["depth"] == 0
    for depth in range(nodes["depth"].max()):
        inner = np.flatnonzero((nodes["depth"] == depth) & (nodes["column"] >= 0) & held)
        held[nodes["left"][inner]] = held[nodes["left"][inner] + 1] = True
    nodes["left"] = (np.cumsum(held) - 1)[nodes["left"]]
    return nodes[held]


def leaves(column: np.ndarray, value: np.ndarray, left: np.ndarray, rows: np.ndarray, root: int) -> np.ndarray:
    """The leaf of one tree that each row ends in."""
    node = np.full(len(rows), root)
    inner = np.arange(len(rows))
    while len(inner := inner[column[node[inner]] >= 0]):
        at = node[inner]
        node[inner] = left[at] + (rows[inner, column[at]] > value[at])
    return node


def count_rows(good: DataFrame, nodes: np.ndarray, trees: int) -> np.ndarray:
    """How many rows of ``good`` end in each leaf."""
    column, value, left = (nodes[name].copy() for name in ("column", "value", "left"))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(-(-len(column) // COUNTED_TOGETHER) * COUNTED_TOGETHER, dtype=np.int64)
        for batch in batches:
            rows = batch.to_numpy()
            ends = [leaves(column, value, left, rows, root) for root in range(trees)]
            total += np.bincount(np.concatenate(ends), minlength=len(total))
        if total.any():
            counts = total.reshape(-1, COUNTED_TOGETHER)
            yield pd.DataFrame({"part": range(len(counts)), "n": list(counts)})

    # Each task sends a few long arrays of counts, so that many tasks don't make many rows.
    none = F.array_repeat(F.lit(0).cast("long"), COUNTED_TOGETHER)
    summed = F.reduce(F.collect_list("n"), none, lambda a, b: F.zip_with(a, b, lambda x, y: x + y))
    counted = good.mapInPandas(count, "part long, n array<long>").groupBy("part").agg(summed.alias("n")).orderBy("part")
    return np.concatenate([row.n for row in counted.collect()])[: len(nodes)]


def grow(labelled: DataFrame, trees: int = TREES, tree_rows: int = TREE_ROWS, seed: int = 7) -> Forest | None:
    """Fit the trees on all good rows of ``labelled`` (quality, shares); None without any.

    Splits cut the box that holds all labelled rows at uniform places, so a row
    far from the good ones soon is in a part without any, on a short path. A
    part is split until it has at most one in ``tree_rows`` of the good rows.
    Some levels are added at a time, and then the rows in each part counted.
    """
    box = labelled.agg(
        F.count_if(F.col("quality") == 1).alias("good"),
        F.array(*[F.min(f"shares.{s}") for s in SHARES]).alias("low"),
        F.array(*[F.max(f"shares.{s}") for s in SHARES]).alias("high"),
    ).first()
    if not box.good:
        return None
    good, rng = labelled.where("quality = 1").select("shares.*"), np.random.default_rng(seed)
    size = min(tree_rows, box.good)
    nodes = np.zeros(trees, dtype=NODE)
    nodes["column"], nodes["low"], nodes["high"], nodes["rows"] = -1, box.low, box.high, box.good
    for depth in range(0, DEPTH, LEVELS):
        below = np.flatnonzero((nodes["column"] < 0) & (nodes["rows"] * size > box.good))
        for _ in range(min(LEVELS, DEPTH - depth)):
            before = len(nodes)
            nodes = split(nodes, below, rng)
            below = np.arange(before, len(nodes))
        nodes["rows"] = count_rows(good, nodes, trees)
        nodes = prune(nodes, box.good / size)
    length = nodes["depth"] + np.log2(np.maximum(nodes["rows"] * size / box.good, 1))
    return Forest(*(nodes[name].copy() for name in ("column", "value", "left")), length, max(mean_path(size), 1.0))


def anomaly(forest: Forest, rows: np.ndarray, trees: int = TREES) -> np.ndarray:
    """2 ** -(mean path / expected path) to four places: near 1 for rows that part early."""
    total = np.zeros(len(rows))
    for root in range(trees):
        total += forest.length[leaves(forest.column, forest.value, forest.left, rows, root)]
    return np.round(2.0 ** (-total / trees / forest.size), 4)


def best_threshold(scores: np.ndarray, good: np.ndarray, bad: np.ndarray) -> float:
    """Where the share of bad rows beyond it less that of good rows is largest.

    ``scores`` ascend, with the numbers of good and bad rows that have each. At
    most ``GOOD_LOSS`` of the good rows are beyond.
    """
    beyond = lambda n: (n.sum() - np.cumsum(n)) / max(n.sum(), 1)
    best = int(np.argmax(np.where(beyond(good) <= GOOD_LOSS, beyond(bad) - beyond(good), -np.inf)))
    return float(scores[best : best + 2].mean())


def judge(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Add ``statistics``, ``base_failed``, ``anomaly`` and ``kept`` to every document.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad) for some of them;
    the forest and its threshold are fitted on all that pass the base rules.
    Base rules: at least ``MIN_WORDS`` words, and at most
    ``MAX_REPEAT_PERCENT`` percent of the words repeated; null and empty texts
    fail. Without labelled good rows that pass, the base rules decide alone.
    Columns already named so are replaced; repeated rows get the same verdict.
    """
    words, repeats = F.col("statistics.n_words"), F.col("statistics.n_repeat_words")
    failed = (words < MIN_WORDS) | (100 * repeats > MAX_REPEAT_PERCENT * words)
    measured = with_statistics(docs, text).withColumn("base_failed", failed)
    known = (
        labels.where("quality IS NOT NULL AND doc_id IS NOT NULL").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    )
    # Statistics come before the join, so that no texts are shuffled.
    texts = with_statistics(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))).select("doc_id", "statistics")
    shares_of = F.pandas_udf(lambda rows: pd.DataFrame(shares(rows), columns=SHARES), ",".join(f"{s} double" for s in SHARES))
    labelled = cut_lineage(
        texts.join(known, "doc_id")
        .groupBy("doc_id")
        .agg(F.min(F.struct("quality", "statistics")).alias("row"))
        .select("row.*")
        .where(~failed)
        .select("quality", shares_of("statistics").alias("shares"))
    )
    forest = grow(labelled)
    if forest is None:
        return measured.withColumn("anomaly", F.lit(None).cast("double")).withColumn("kept", ~F.col("base_failed"))
    scores = F.pandas_udf(lambda rows: pd.Series(anomaly(forest, rows.to_numpy())), "double")
    known_scores = (
        labelled.groupBy(scores("shares").alias("score"))
        .agg(F.count_if(F.col("quality") == 1).alias("good"), F.count_if(F.col("quality") != 1).alias("bad"))
        .toPandas()
        .sort_values("score")
    )
    threshold = best_threshold(*(known_scores[c].to_numpy() for c in ("score", "good", "bad")))
    return measured.withColumn("anomaly", scores(shares_of("statistics"))).withColumn(
        "kept", ~F.col("base_failed") & (F.col("anomaly") <= threshold)
    )


def run_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics and verdict of every document, judged by the labelled ones."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    judged = judge(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return judged.select("doc_id", *[f"statistics.{n}" for n in STATISTICS], "base_failed", "kept", "anomaly")
