"""One code book from the headerless dictionary files, in which any code can be looked up."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from lakeforge.session import prepare
from lakeforge.sources.readers import read_code_lines
from lakeforge.sources.sinks import write_and_reload


def unquoted(text: Column) -> Column:
    """Text without apostrophes, then without outer spaces and tabs."""
    return F.btrim(F.replace(text, F.lit("'"), F.lit("")), F.lit(" \t"))


def code_book(lines: DataFrame) -> DataFrame:
    """Dictionary, code and label of every line that has an ``=``; labels stay as they are otherwise."""
    at = F.instr("line", "=")
    return lines.where(at > 0).select(
        "dictionary",
        unquoted(F.substring("line", F.lit(1), at - 1)).alias("code"),
        unquoted(F.substring("line", at + 1, F.length("line"))).alias("label"),
    )


def code_book_job(spark: SparkSession, files: str | Sequence[str], out: str) -> DataFrame:
    """Write the code book of the dictionary files, replacing an earlier one, and return it as stored."""
    prepare(spark)
    return write_and_reload(code_book(read_code_lines(spark, files)), out)
