"""Unions of tables with differing column orders."""

from __future__ import annotations

from pyspark.sql import DataFrame


def union_aligned(a: DataFrame, b: DataFrame) -> DataFrame:
    """Union-all of differing schemas by name; gaps are NULL, columns sorted by name."""
    u = a.unionByName(b, allowMissingColumns=True)
    return u.select(*sorted(u.columns))
