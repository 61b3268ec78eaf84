"""Near-duplicates by an LSH forest of MinHash signatures.

Each text becomes its set of word shingles, and each distinct set a node with
a MinHash signature. The signature is cut into the keys of several trees. A
tree is a sorted order of the nodes, and the neighbours there have the longest
common prefixes with a node. From ``LEAST_DEPTH`` common values on they are
candidates. Where few nodes share so much, all of them meet. Where many do,
each meets the next one in the order and the region's first, which ties a
large group together by few pairs.

Candidates are estimated from whole signatures and confirmed on the full sets.
The most similar pairs of each node go first; of the rest only those are left to
confirm that would join two groups. Where a region holds many nodes, links may
be missed so far. So the nodes there are joined across groups by their rarest
shingles, which finds every link that is left.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from lakeforge.llm import text_arrays
from lakeforge.llm.components import components
from lakeforge.llm.text_keys import TEXT_KEY, with_text_key
from lakeforge.session import cut_lineage, prepare

SHINGLE_WORDS = 5
#: Links need 100 * intersection >= SIMILAR_PERCENT * union.
SIMILAR_PERCENT = 80

TREES = 20
#: MinHash values in a tree's key, of two bytes each.
DEPTH = 6
#: Values that candidates share from the key's start, at least.
LEAST_DEPTH = 4
#: Other nodes that a region holds at most for all its nodes to meet.
NEIGHBOURS = 6
#: Pairs estimated below this are no candidates: four standard errors under the threshold.
LEAST_ESTIMATE = SIMILAR_PERCENT / 100 - 4 * (0.16 / (TREES * DEPTH)) ** 0.5
#: Counters that tell common shingles from rare ones; they hold 8 MB whatever the corpus.
COUNTERS = 1 << 20
#: Pairs per node that are confirmed before any groups are formed.
FIRST_PAIRS = 3

_seeds = np.random.default_rng(11).integers(1, 1 << 32, size=(2, TREES * DEPTH), dtype=np.uint32)
FACTORS, SHIFTS = _seeds[0] | np.uint32(1), _seeds[1]


def shingle_sets(texts: pd.Series, words: int) -> list[np.ndarray]:
    """For each text the sorted fingerprints of its distinct shingles, A-Z in lower case.

    A text of fewer words is one shingle; one without words has none.
    """
    found = []
    for data, offsets in text_arrays.blocks(texts):
        data = text_arrays.lower_ascii(data)
        starts, ends = text_arrays.word_spans(data, offsets)
        word = text_arrays.fingerprints(text_arrays.running_sums(data), starts, ends)
        borders = np.searchsorted(starts, offsets)
        for first, last in zip(borders[:-1], borders[1:], strict=True):
            count = last - first
            size = min(words, count)
            shingles = np.zeros(count - size + 1 if count else 0, dtype=np.uint64)
            for k in range(size):
                shingles = text_arrays.mix(shingles * np.uint64(text_arrays.BASE) + word[first + k : first + k + len(shingles)])
            found.append(np.unique(shingles))
    return found


def signature(shingles: np.ndarray) -> bytes:
    """The least value of each hash function over the set, two bytes each."""
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(len(FACTORS), 0xFFFFFFFF, dtype=np.uint32)
    for i in range(0, len(short), 4096):
        least = np.minimum(least, (short[i : i + 4096, None] * FACTORS + SHIFTS).min(axis=0))
    return ((least * np.uint32(0x9E3779B1)) >> np.uint32(16)).astype(">u2").tobytes()


def describe(texts: pd.Series, words: int) -> pd.DataFrame:
    """Node (a 128-bit digest of the set), number of shingles and signature of each text."""
    rows = []
    for own in shingle_sets(texts, words):
        halves = (np.sum(own, dtype=np.uint64), np.sum(text_arrays.mix(own ^ np.uint64(text_arrays.BASE)), dtype=np.uint64))
        rows.append((b"".join(int(h).to_bytes(8, "big") for h in halves), len(own), signature(own)))
    return pd.DataFrame(rows, columns=["node", "n_shingles", "signature"])


def neighbours(nodes: DataFrame) -> DataFrame:
    """Pairs (a, b) of nodes that share a region of some tree.

    Nodes of large regions are also paired with themselves.
    """
    bytes_each = 2 * DEPTH
    trees = F.explode(F.array(*[
        F.struct(F.lit(t).alias("tree"), F.substring("signature", t * bytes_each + 1, bytes_each).alias("key")) for t in range(TREES)
    ]))
    regions = nodes.select("node", trees.alias("at")).select("node", "at.*").withColumn("region", F.substring("key", 1, 2 * LEAST_DEPTH))
    order = Window.partitionBy("tree", "region").orderBy("key", "node")
    whole = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    after = [F.lead("node", k).over(order) for k in range(1, NEIGHBOURS + 1)]
    large = F.count("*").over(whole) > NEIGHBOURS + 1
    following = F.filter(
        F.when(large, F.array(F.first("node").over(whole), after[0], "node")).otherwise(F.array(*after)), lambda n: n.isNotNull()
    )
    return (
        regions.withColumn("following", following)
        .select("node", F.explode("following").alias("other"))
        .select(F.least("node", "other").alias("a"), F.greatest("node", "other").alias("b"))
        .distinct()
    )


def estimated(pairs: DataFrame, nodes: DataFrame) -> DataFrame:
    """Pairs whose signatures agree in enough values, with the share that agree."""

    def agreement(a: pd.Series, b: pd.Series) -> pd.Series:
        if not len(a):
            return pd.Series([], dtype=float)
        left, right = (np.frombuffer(b"".join(x), dtype=np.uint16).reshape(len(x), -1) for x in (a, b))
        return pd.Series((left == right).mean(axis=1))

    own = lambda side: nodes.select(F.col("node").alias(side), F.col("signature").alias(f"signature_{side}"))
    # Else the filter would compute the estimate a second time, in a second Python worker of each task.
    once = F.pandas_udf(agreement, "double").asNondeterministic()
    return (
        pairs.join(own("a"), "a")
        .join(own("b"), "b")
        .select("a", "b", once("signature_a", "signature_b").alias("estimate"))
        .where(F.col("estimate") >= LEAST_ESTIMATE)
    )


def confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs that are similar by their full sets."""

    def similar(a: pd.Series, b: pd.Series) -> pd.Series:
        found = []
        for x, y in zip(a, b, strict=True):
            left, right = np.frombuffer(x, dtype=np.uint64), np.frombuffer(y, dtype=np.uint64)
            both = len(np.intersect1d(left, right, assume_unique=True))
            found.append(100 * both >= SIMILAR_PERCENT * (len(left) + len(right) - both))
        return pd.Series(found, dtype=bool)

    own = lambda side: sets.select(F.col("node").alias(side), F.col("shingles").alias(f"shingles_{side}"))
    return (
        pairs.select("a", "b")
        .join(own("a"), "a")
        .join(own("b"), "b")
        .where(F.pandas_udf(similar, "boolean")("shingles_a", "shingles_b"))
        .select("a", "b")
    )


def group_nodes(texts: DataFrame, described: DataFrame, words: int) -> DataFrame:
    """Columns ``node`` and ``root`` for all nodes with a link but the roots."""
    nodes = described.groupBy("node").agg(F.min(F.struct("doc_id", *TEXT_KEY)).alias("one"), F.first("signature").alias("signature"))
    nodes = cut_lineage(nodes)
    candidates = cut_lineage(estimated(neighbours(nodes), nodes))
    pairs, crowded = candidates.where("a <> b"), candidates.where("a = b").select(F.col("a").alias("node"))

    # Full sets of the nodes with candidates, each from one of its documents.
    paired = candidates.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    ones = nodes.join(paired, "node", "left_semi").select("node", F.col("one.doc_id").alias("one_id"), *[f"one.{k}" for k in TEXT_KEY])

    def sets_of(column: pd.Series) -> pd.Series:
        return pd.Series([own.tobytes() for own in shingle_sets(column, words)], dtype=object)

    sets = cut_lineage(
        texts.join(ones, TEXT_KEY)
        .where(F.col("doc_id").eqNullSafe(F.col("one_id")))
        .select("node", F.pandas_udf(sets_of, "binary")("text").alias("shingles"))
        .dropDuplicates(["node"])
    )

    ends = pairs.select("*", F.explode(F.array("a", "b")).alias("end"))
    best = Window.partitionBy("end").orderBy(F.desc("estimate"), "a", "b")
    first = ends.withColumn("place", F.row_number().over(best)).where(F.col("place") <= FIRST_PAIRS).select("a", "b").distinct()
    groups = components(confirmed(first, sets))
    rest = across(pairs.join(first, ["a", "b"], "left_anti"), groups).select("a", "b")
    late = cut_lineage(across_groups(sets.join(crowded, "node", "left_semi"), groups).union(rest).distinct())
    return components(groups.select(F.col("node").alias("a"), F.col("root").alias("b")).unionByName(confirmed(late, sets)))


def counted_shingles(sets: DataFrame) -> np.ndarray:
    """How often shingles occur, in ``COUNTERS`` counters that they share."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            own = np.frombuffer(b"".join(batch["shingles"]), dtype=np.uint64)
            counter, times = np.unique(own % np.uint64(COUNTERS), return_counts=True)
            yield pd.DataFrame({"counter": counter.astype(np.int64), "times": times})

    counted = sets.select("shingles").mapInPandas(count, "counter long, times long").groupBy("counter").agg(F.sum("times").alias("times"))
    rows = counted.toPandas()
    counts = np.zeros(COUNTERS, dtype=np.int64)
    counts[rows["counter"]] = rows["times"]
    return counts


def rare_shingles(sets: DataFrame) -> DataFrame:
    """The rarest shingles of each set, one of which it shares with any similar set.

    ``place`` is a shingle's place in the set from the rarest on, in an order
    that is the same for all sets.
    """
    counts = counted_shingles(sets)

    def rarest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            own = [np.frombuffer(s, dtype=np.uint64) for s in batch["shingles"]]
            taken = [s[np.lexsort((s, counts[s % np.uint64(COUNTERS)]))[: len(s) * (100 - SIMILAR_PERCENT) // 100 + 1]] for s in own]
            lengths = list(map(len, taken))
            yield pd.DataFrame({
                "node": np.repeat(batch["node"].to_numpy(dtype=object), lengths),
                "size": np.repeat(np.array(list(map(len, own)), dtype=np.int64), lengths),
                "place": np.concatenate([*map(np.arange, lengths), np.zeros(0, dtype=np.int64)]).astype(np.int64),
                "shingle": np.concatenate([*taken, np.zeros(0, dtype=np.uint64)]).view(np.int64),
            })

    return sets.select("node", "shingles").mapInPandas(rarest, "node binary, size long, place long, shingle long")


def across_groups(sets: DataFrame, groups: DataFrame) -> DataFrame:
    """All pairs of sets in different groups that can be similar by where they share a rare shingle, some repeated.

    The smaller set of a similar pair has such a shingle even among fewer of
    its rarest. Most sets with a common shingle are of one group, its main
    one, and these don't meet each other: sets of the main group only meet
    those of other groups.
    """
    rare = cut_lineage(
        rare_shingles(sets).join(groups, "node", "left").withColumn("root", F.coalesce("root", "node"))
    )
    fewer = rare.where(F.expr(f"place <= size * {100 - SIMILAR_PERCENT} div {100 + SIMILAR_PERCENT}"))
    main = fewer.groupBy("shingle", "root").count().groupBy("shingle").agg(F.max(F.struct("count", "root"))["root"].alias("main"))
    of_main = F.col("root") == F.col("main")
    larger = rare.join(main, "shingle").withColumn("by_main", of_main).drop("main")
    smaller = fewer.join(main, "shingle").select(
        *[F.col(c).alias(f"{c}_b") for c in fewer.columns],
        F.explode(F.when(of_main, F.array(F.lit(False))).otherwise(F.array(F.lit(False), F.lit(True)))).alias("by_main_b"),
    )
    most_common = F.least(F.col("size") - F.col("place"), F.col("size_b") - F.col("place_b"))
    return larger.join(
        smaller,
        (F.col("shingle") == F.col("shingle_b")) & (F.col("by_main") == F.col("by_main_b")) & (F.col("root") != F.col("root_b"))
        & (F.col("size_b") <= F.col("size"))
        & ((100 + SIMILAR_PERCENT) * most_common >= SIMILAR_PERCENT * (F.col("size") + F.col("size_b"))),
    ).select(F.least("node", "node_b").alias("a"), F.greatest("node", "node_b").alias("b"))


def across(pairs: DataFrame, groups: DataFrame) -> DataFrame:
    """The pairs whose nodes are in different groups, with the groups' roots."""
    root = lambda side: groups.select(F.col("node").alias(side), F.col("root").alias(f"root_{side}"))
    return (
        pairs.join(root("a"), "a", "left")
        .join(root("b"), "b", "left")
        .select("a", "b", F.coalesce("root_a", "a").alias("root_a"), F.coalesce("root_b", "b").alias("root_b"))
        .where("root_a <> root_b")
    )


def group_near_duplicates(docs: DataFrame, text: str = "text", words: int = SHINGLE_WORDS) -> DataFrame:
    """Add ``n_shingles``, ``component_id`` and ``kept`` to every document.

    ``docs`` has ``doc_id``. ``component_id`` is the least id that links lead
    to, the document's own included, and ``kept`` tells whether it is the
    document's own. Null texts and those without words have no shingles and
    no links. Documents without an id never lend theirs, and are kept only if
    their whole group has none. Repeated rows get equal results. Columns
    already named so are replaced.
    """
    prepare(docs.sparkSession)
    keyed = with_text_key(docs, text)
    texts = keyed.select("doc_id", *TEXT_KEY, F.col(text).alias("text"))
    made = F.pandas_udf(lambda column: describe(column, words), "struct<node:binary,n_shingles:long,signature:binary>")
    described = cut_lineage(texts.withColumn("set", made("text")).select("doc_id", *TEXT_KEY, "set.*"))
    groups = group_nodes(texts, described.where("n_shingles > 0"), words)
    rooted = described.where("n_shingles > 0").join(groups, "node", "left").withColumn("root", F.coalesce("root", "node"))
    least = rooted.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    by_text = rooted.select(*TEXT_KEY, "n_shingles", "root").distinct().join(least, "root").drop("root")
    return (
        keyed.drop("n_shingles", "component_id", "kept")
        .join(by_text, TEXT_KEY, "left")
        .withColumn("component_id", F.when(F.col("n_shingles").isNull(), F.col("doc_id")).otherwise(F.col("component_id")))
        .withColumn("n_shingles", F.coalesce("n_shingles", F.lit(0).cast("long")))
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
        .drop(*TEXT_KEY)
    )


def run_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group of every document by similar sets of word pairs."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return group_near_duplicates(docs, words=2).select("doc_id", "n_shingles", "component_id", "kept")
