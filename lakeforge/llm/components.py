"""Connected components of links between keys, without gathering any of them."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from lakeforge.session import cut_lineage


def components(links: DataFrame) -> DataFrame:
    """Columns ``node`` and ``root`` for every node of ``links`` (a, b) but the roots.

    The root is the least node of a component. Each round ties the larger
    neighbours of every node to its least one, then its smaller ones, until
    all components are stars. Least neighbours are found by partial
    aggregation, so a node with very many links is no single task's work.
    """
    tied = cut_lineage(
        links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct()
    )
    while not are_stars(tied):
        ends = tied.select("node", "root").union(tied.select("root", "node"))
        least = ends.groupBy("node").agg(F.min("root").alias("least")).select(F.col("node").alias("root"), "least")
        large = tied.join(least, "root").select("node", F.least("least", "root").alias("root"))
        least = large.groupBy("node").agg(F.min("root").alias("least"))
        small = large.join(least, "node").where("root <> least").select(F.col("root").alias("node"), F.col("least").alias("root"))
        tied = cut_lineage(small.unionByName(least.withColumnRenamed("least", "root")).distinct())
    return tied


def are_stars(tied: DataFrame) -> bool:
    """Whether every node has one root, and no root has one itself."""
    ends = tied.select("node", F.lit(1).alias("roots")).union(tied.select("root", F.lit(0)))
    each = ends.groupBy("node").agg(F.sum("roots").alias("roots"), F.min("roots").alias("least"))
    return each.where("roots > 1 OR roots = 1 AND least = 0").isEmpty()
