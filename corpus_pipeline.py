"""A corpus pipeline for language-model training, stage by stage.

Documents that fail the quality rules go, then lines that recur across
documents, then all but one document of each group of near-duplicates, then
documents that hold benchmark items. What is left is encoded to token ids.
Each stage reads what the one before has written.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, functions as F

from lakeforge.llm import bpe_codec, decontamination, line_dedup, near_dedup, quality_rules
from lakeforge.session import prepare, scratch_path

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality rules keep."""
    judged = quality_rules.judge(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return judged.where("kept").select(docs.columns)


def lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the lines whose templates recur; ``n_chars`` follows the text."""
    left = line_dedup.drop_recurring_lines(docs)
    return left.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    grouped = near_dedup.group_near_duplicates(docs)
    return grouped.where("kept").select(docs.columns)


def benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    found = decontamination.find_items(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    return found.where(F.size("benchmark_items") == 0).select(docs.columns)


def tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each document, with digests of the ids and of the text decoded from them."""
    return bpe_codec.with_digests(docs).select("doc_id", "token_ids", "n_tokens", "ids_sha256", "decoded_sha256")


STAGES: list[tuple[str, Stage]] = [
    ("quality rules", quality),
    ("line dedup", lines),
    ("near-duplicates", near_duplicates),
    ("benchmark decontamination", benchmark),
    ("token ids", tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each is written to the shared folder and read again."""
    prepare(spark)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
