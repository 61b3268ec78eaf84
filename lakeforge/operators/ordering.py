"""Orderings and picks of one row per key.

An ordering is a list of terms; each term is a column (name or Column), or a
tuple ``(column, "asc" | "desc")`` optionally followed by ``"nulls_first"`` or
``"nulls_last"``. The default is ascending with NULL first, Spark's default.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

Term = str | Column | tuple


def sort_exprs(order: Sequence[Term]) -> list[Column]:
    """Spark sort expressions for an ordering."""
    out = []
    for term in order:
        if isinstance(term, tuple):
            c, direction, *rest = term
            nulls = rest[0] if rest else None
        else:
            c, direction, nulls = term, "asc", None
        col = F.col(c) if isinstance(c, str) else c
        if direction == "asc":
            out.append(col.asc_nulls_last() if nulls == "nulls_last" else col.asc_nulls_first())
        elif direction == "desc":
            out.append(col.desc_nulls_first() if nulls == "nulls_first" else col.desc_nulls_last())
        else:
            raise ValueError(f"unknown direction {direction!r}")
    return out


def pick_per_key(
    df: DataFrame, key: Sequence[str], order: Sequence[Term], rank_col: str | None = None
) -> DataFrame:
    """One row per ``key``: the row that sorts first under ``order``.

    Planned as ``row_number() == 1``; Spark inserts a partial group limit
    before the shuffle, so a hot key sends at most one row per map task
    across the network instead of all its rows.
    """
    name = rank_col or "_pick_rank"
    w = Window.partitionBy(*key).orderBy(*sort_exprs(order))
    ranked = df.withColumn(name, F.row_number().over(w)).where(F.col(name) == 1)
    return ranked if rank_col else ranked.drop(name)

