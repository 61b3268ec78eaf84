"""Generated keys and keyed loads (insert-if-missing, upserts).

Parquet tables have no identity columns and no MERGE, so keyed loads compute
the new table state as a DataFrame; the caller writes it to a new location.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, functions as F

from lakeforge.operators.ordering import Term, pick_per_key, sort_exprs
from lakeforge.session import cut_lineage


def sequence_ids(
    df: DataFrame,
    order: Sequence[Term],
    name: str,
    start: int = 1,
    partitions: int | None = None,
) -> DataFrame:
    """Number rows ``start, start+1, …`` in ``order`` without a single-task window.

    Rows are range-partitioned on the order, sorted within partitions and
    checkpointed to the shared folder, which fixes each row's partition and
    position. A row's number is its position in its partition plus the row
    count of all earlier partitions; only one count per partition meets on
    one task, so the numbering scales with the data. (Two separate passes
    over an unpinned range shuffle would sample different range bounds, so
    the checkpoint is what makes counts and positions agree.) Rows that tie
    on the whole order take consecutive numbers in an unspecified order.
    """
    exprs = sort_exprs(order)
    if partitions is None:
        partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(partitions, *exprs).sortWithinPartitions(*exprs)
    fixed = cut_lineage(ranged)
    return _number_fixed(fixed, name, start)


def _number_fixed(fixed: DataFrame, name: str, start: int) -> DataFrame:
    """Number the rows of a checkpointed frame in partition, then row, order."""
    tagged = fixed.withColumn("_pid", F.spark_partition_id()).withColumn(
        "_pos", F.monotonically_increasing_id()
    )
    # Position within the partition: the id's low 33 bits count rows.
    tagged = tagged.withColumn("_pos", F.col("_pos") - F.shiftleft(F.col("_pid").cast("bigint"), 33))
    counts = fixed.groupBy(F.spark_partition_id().alias("_pid")).agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_pid",
        (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"),
    )
    # One row per partition: bounded by the partition count, safe to broadcast.
    numbered = tagged.join(F.broadcast(offsets), "_pid", "left")
    numbered = numbered.withColumn(
        name, (F.coalesce(F.col("_off"), F.lit(0)) + F.col("_pos") + F.lit(start)).cast("bigint")
    )
    return numbered.drop("_pid", "_pos", "_off")


def consecutive_ids(df: DataFrame, name: str, start: int = 0) -> DataFrame:
    """Number rows ``start, start+1, …`` in no particular order.

    Like ``sequence_ids`` but without the sort: the rows are checkpointed as
    they are partitioned, then numbered by partition offset plus position.
    """
    return _number_fixed(cut_lineage(df), name, start)


def dimension_ids(df: DataFrame, order: Sequence[Term], name: str, start: int = 1) -> DataFrame:
    """Distinct rows of ``df`` numbered ``start, …`` in ``order`` (NULL first)."""
    return sequence_ids(df.distinct(), order, name, start)


def without_keys_in(df: DataFrame, other: DataFrame, key: Sequence[str]) -> DataFrame:
    """Rows of ``df`` whose key does not occur in ``other``, NULL equal to NULL,
    so a row with a NULL key part is recognised as already present."""
    renamed = other.select(*[F.col(k).alias(f"_o_{k}") for k in key])
    same = [F.col(k).eqNullSafe(F.col(f"_o_{k}")) for k in key]
    return df.join(renamed, same, "left_anti")


def missing_rows(target: DataFrame, batch: DataFrame, key: Sequence[str], order: Sequence[Term]) -> DataFrame:
    """Rows of ``batch`` whose key ``target`` doesn't have, one per key: the first under ``order``."""
    return without_keys_in(pick_per_key(batch, key, order).select(*target.columns), target, key)


def insert_missing(target: DataFrame, batch: DataFrame, key: Sequence[str], order: Sequence[Term]) -> DataFrame:
    """On conflict do nothing: keys already in ``target`` keep their row; a new
    key takes the batch row that comes first under ``order``."""
    return target.unionByName(missing_rows(target, batch, key, order))


def upsert_columns(
    target: DataFrame,
    batch: DataFrame,
    key: Sequence[str],
    keep: Sequence[str],
    update: Sequence[str],
    order: Sequence[str],
) -> DataFrame:
    """On conflict update only ``update``; ``keep`` columns stay as first stored.

    ``order`` names columns that both sides have, NULL first. A new key takes
    ``keep`` from its first batch row, the smallest values if rows tie. Every
    key takes ``update`` from its last row, the stored one included, the
    greatest values if rows tie; so a batch that comes late doesn't undo later
    ones. One aggregation does both.
    """
    both = target.withColumn("_src", F.lit(0)).unionByName(batch.select(*target.columns).withColumn("_src", F.lit(1)))
    both = both.groupBy(*key).agg(
        F.min(F.struct("_src", *order, *[c for c in keep if c not in order])).alias("_first"),
        F.max(F.struct(*order, *[c for c in update if c not in order])).alias("_last"),
    )
    taken = {c: F.col(c) for c in key} | {c: F.col(f"_first.{c}") for c in keep} | {c: F.col(f"_last.{c}") for c in update}
    return both.select(*[taken[c].alias(c) for c in target.columns])


def upsert_rows(target: DataFrame, batch: DataFrame, key: Sequence[str], order: Sequence[Term]) -> DataFrame:
    """Last write wins: each key takes the batch row that comes last under ``order``,
    and target rows whose key is not in the batch stay."""
    last_order = [
        (term[0], "desc" if term[1] == "asc" else "asc", *term[2:]) if isinstance(term, tuple) else (term, "desc")
        for term in order
    ]
    newest = pick_per_key(batch, key, last_order).select(*target.columns)
    return without_keys_in(target, newest, key).unionByName(newest)
