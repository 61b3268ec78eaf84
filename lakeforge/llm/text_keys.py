"""A 128-bit key for each text, so that results for texts find their documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

TEXT_KEY = ["_text_a", "_text_b"]


def with_text_key(docs: DataFrame, text: str) -> DataFrame:
    """Add the columns of ``TEXT_KEY``; equal texts have equal keys."""
    first, second = F.xxhash64(F.col(text)), F.xxhash64(F.lit(1), F.col(text))
    return docs.withColumns(dict(zip(TEXT_KEY, (first, second), strict=True)))
