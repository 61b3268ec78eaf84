"""Data-quality gates and table profiles.

Each check returns a report DataFrame; ``enforce`` turns a report into a
failed run, naming every failed item. Profiles aggregate in Spark and return
one row per column or pattern, never the column values themselves.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F, types as T

from lakeforge.functions.columns import looks_numeric


class QualityCheckError(ValueError):
    """Raised when a quality gate fails; the message names every failed item."""


def enforce(report: DataFrame, name_col: str, what: str) -> DataFrame:
    """Raise unless every row of ``report`` has ``passed`` true.

    A report holds one row per checked item (table, period, dataset), so it
    is collected once and returned as a local frame: checking it and
    returning it cost one job, and a rerun that replaces the checked tables
    can never see a stale cached report.
    """
    rows = report.collect()
    failed = sorted(str(r[name_col]) for r in rows if not r["passed"])
    if failed:
        raise QualityCheckError(f"{what} failed: {', '.join(failed)}")
    return report.sparkSession.createDataFrame(rows, report.schema)


def count_rows(
    tables: Mapping[str, DataFrame | None], name_col: str = "table_name", spark: SparkSession | None = None
) -> DataFrame:
    """One row per table: its row count and whether it has rows.

    A table given as None (it does not exist) reports 0 rows. The counts are
    one union of per-table aggregates, planned as a single job.
    """
    spark = spark or SparkSession.getActiveSession()
    parts = []
    for name, df in tables.items():
        if df is None:
            parts.append(spark.range(1).select(F.lit(name).alias(name_col), F.lit(0).cast("bigint").alias("rows")))
        else:
            parts.append(df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias(name_col), "rows"))
    report = reduce(lambda a, b: a.unionByName(b), parts)
    return report.withColumn("passed", F.col("rows") > 0)


def check_not_empty(tables: Mapping[str, DataFrame | None]) -> DataFrame:
    """Row counts of the listed tables; raises if any is empty or missing."""
    return enforce(count_rows(tables), "table_name", "empty or missing tables")


def check_periods(
    df: DataFrame, periods: Sequence[str], period_expr: Column, name: str = "i94dt"
) -> DataFrame:
    """Rows per expected period, including periods without rows.

    The table is filtered to the expected periods before counting, so a table
    partitioned by period reads only those partitions.
    """
    spark = df.sparkSession
    expected = spark.createDataFrame([(p,) for p in periods], f"{name} string")
    counts = (
        df.select(period_expr.alias(name))
        .where(F.col(name).isin(list(periods)))
        .groupBy(name)
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    report = expected.join(F.broadcast(counts), name, "left").select(
        name, F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows")
    )
    return report.withColumn("passed", F.col("rows") > 0)


def row_digest(columns: Mapping[str, T.DataType]) -> Column:
    """The first 128 bits of the SHA-256 of the row's values, NULL equal to NULL.

    Each value goes in as its length and text, a NULL as a dash.
    """
    def part(name: str, kind: T.DataType) -> Column:
        value = F.col(f"`{name}`")
        if isinstance(kind, (T.FloatType, T.DoubleType)):
            value = value + F.lit(0).cast(kind)  # 0.0 and -0.0 are equal
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.substring(F.unhex(F.sha2(F.concat(*[part(*c) for c in columns.items()]), 256)), 1, 16)


def duplicate_keys(df: DataFrame, key: Mapping[str, Column], compare: Sequence[str]) -> DataFrame:
    """Keys held by two or more rows, with how many rows and distinct rows.

    Rows are told apart by a digest of the ``compare`` columns (numbers, text,
    dates), so only keys and digests are shuffled, however wide the rows are.
    Equal rows are combined before the shuffle. Key parts may be NULL.
    """
    kinds = {f.name: f.dataType for f in df.schema.fields}
    rows = df.select(*[c.alias(n) for n, c in key.items()], row_digest({c: kinds[c] for c in compare}).alias("_row"))
    whole = rows.groupBy(*key, "_row").agg(F.count(F.lit(1)).alias("_n"))
    return whole.groupBy(*key).agg(
        F.sum("_n").cast("bigint").alias("rows"), F.count(F.lit(1)).cast("bigint").alias("distinct_rows")
    ).where(F.col("rows") > 1)


def _missing(c: str, data_type: T.DataType) -> Column:
    col = F.col(f"`{c}`")
    if isinstance(data_type, (T.DoubleType, T.FloatType)):
        return col.isNull() | F.isnan(col)
    return col.isNull()


def table_summary(df: DataFrame) -> DataFrame:
    """One row per column: position, name, lower-case type name, row and column counts."""
    fields = [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)]
    described = F.array(
        *[
            F.struct(F.lit(p).alias("position"), F.lit(n).alias("column_name"), F.lit(t).alias("data_type"))
            for p, n, t in fields
        ]
    )
    total = df.agg(F.count(F.lit(1)).alias("rows"))
    return total.select(F.explode(described).alias("c"), "rows").select(
        F.col("c.position").cast("int").alias("position"),
        "c.column_name",
        "c.data_type",
        F.col("rows").cast("bigint"),
        F.lit(len(fields)).cast("int").alias("columns"),
    )


def null_rates(df: DataFrame) -> DataFrame:
    """Percent of NULL or NaN values per column, in one aggregation pass."""
    aggs = [F.count_if(_missing(f.name, f.dataType)).alias(f"m{i}") for i, f in enumerate(df.schema.fields)]
    counts = df.agg(F.count(F.lit(1)).alias("_rows"), *aggs)
    stack = F.stack(
        F.lit(len(df.columns)),
        *[x for i, f in enumerate(df.schema.fields) for x in (F.lit(f.name), F.col(f"m{i}"))],
    ).alias("column_name", "missing")
    long = counts.select("_rows", stack)
    pct = F.when(F.col("_rows") == 0, F.lit(0.0)).otherwise(F.col("missing") * 100.0 / F.col("_rows"))
    return long.select("column_name", pct.cast("double").alias("missing_percent"))


def null_patterns(df: DataFrame) -> DataFrame:
    """Row counts per combination of missing columns (an empty list for complete rows)."""
    flags = [F.when(_missing(f.name, f.dataType), F.lit(f.name)) for f in sorted(df.schema.fields, key=lambda f: f.name)]
    pattern = F.filter(F.array(*flags), lambda x: x.isNotNull())
    grouped = df.select(pattern.alias("missing_columns")).groupBy("missing_columns").agg(
        F.count(F.lit(1)).alias("rows")
    )
    return grouped.select(
        "missing_columns", F.size("missing_columns").cast("int").alias("columns_missing"), "rows"
    )


def profile_columns(df: DataFrame, samples: int = 10) -> DataFrame:
    """Per column: distinct values (NULL counts once), missing values, a
    non-numeric flag and up to ``samples`` distinct values as text.

    The table is unpivoted once into (column, value) pairs and reduced to
    one row per distinct pair; every figure is then an aggregate of those
    pairs, so no column's values are ever collected.
    """
    fields = df.schema.fields
    numeric = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)

    def entry(f: T.StructField) -> Column:
        col = F.col(f"`{f.name}`")
        is_num = isinstance(f.dataType, numeric)
        if is_num:
            odd = col < 0
        elif isinstance(f.dataType, T.StringType):
            odd = ~looks_numeric(col)
        else:
            odd = F.lit(True)
        return F.struct(
            F.lit(f.name).alias("c"),
            col.cast("string").alias("v"),
            _missing(f.name, f.dataType).alias("m"),
            (col.isNotNull() & odd).alias("o"),
        )

    pairs = df.select(F.explode(F.array(*[entry(f) for f in fields])).alias("e")).select("e.*")
    distinct_pairs = pairs.groupBy("c", "v", "m", "o").agg(F.count(F.lit(1)).alias("n"))
    per_value = distinct_pairs.groupBy("c", "v").agg(
        F.sum(F.when(F.col("m"), F.col("n")).otherwise(0)).alias("missing"),
        F.max("o").alias("odd"),
    )
    # Samples: the first few distinct values per column. The rank filter is
    # applied on the map side first, so each column sends at most ``samples``
    # values per task to the final pick.
    w = Window.partitionBy("c").orderBy("v")
    picked = (
        per_value.where(F.col("v").isNotNull())
        .withColumn("_r", F.row_number().over(w))
        .where(F.col("_r") <= samples)
        .groupBy("c")
        .agg(F.sort_array(F.collect_list("v")).alias("samples"))
    )
    out = per_value.groupBy("c").agg(
        F.count(F.lit(1)).cast("bigint").alias("distinct_values"),
        F.sum("missing").cast("bigint").alias("missing"),
        F.coalesce(F.max("odd"), F.lit(False)).alias("non_numeric"),
    )
    # Columns of an empty table have no pairs, but a row all the same.
    columns = df.sparkSession.createDataFrame([(f.name,) for f in fields], "c string")
    out = columns.join(out, "c", "left").join(picked, "c", "left").select(
        F.col("c").alias("column_name"),
        *[F.coalesce(n, F.lit(0)).alias(n) for n in ("distinct_values", "missing")],
        F.coalesce("non_numeric", F.lit(False)).alias("non_numeric"),
        F.coalesce("samples", F.array().cast("array<string>")).alias("samples"),
    )
    return out
