"""Profiles and checks of the raw arrival records.

Every figure is an aggregate computed in Spark; the reports hold one row per
group, column or code, never the records themselves.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, functions as F, types as T

from lakeforge.functions.columns import CAPITALS_AND_DIGITS, keep_chars, text_of_number
from lakeforge.operators.quality import duplicate_keys
from lakeforge.plans.arrivals.codes import (
    COUNTRY_CODES_SQL,
    MODE_CODES_SQL,
    PORTS,
    STATE_CODES_SQL,
    VISA_CODES_SQL,
    code_pairs,
    country_codes,
    mode_codes,
    state_codes,
    visa_codes,
)
from lakeforge.session import prepare
from lakeforge.sources.readers import read_table
from lakeforge.sources.schemas import I94_ARRIVALS

VALUE_COUNT_COLUMNS = ["i94mode", "i94visa", "i94addr", "gender", "visatype"]
# Visa types of students, and of the visa-waiver programme.
STUDENT_VISA_TYPES = ("F1", "F2", "F3")
VISA_WAIVER_TYPE = "WT"
DURATION_OF_STATUS = "D/S"


def mode_summary(arrivals: DataFrame) -> DataFrame:
    """Per travel mode: non-NULL counts, age range and distinct ages, and the
    distinct visa types. Distinct figures come from pre-grouped pairs, so no
    aggregation has to hold a group's raw values."""
    rows = arrivals.where(F.col("i94mode").isNotNull())
    base = rows.groupBy("i94mode").agg(
        F.count("cicid").alias("cicid_count"),
        F.min("i94bir").alias("i94bir_min"),
        F.max("i94bir").alias("i94bir_max"),
        F.count("i94visa").alias("i94visa_count"),
        F.count("gender").alias("gender_count"),
    )
    ages = (
        rows.where(F.col("i94bir").isNotNull()).select("i94mode", "i94bir").distinct()
        .groupBy("i94mode").agg(F.count(F.lit(1)).alias("i94bir_nunique"))
    )
    types = (
        rows.where(F.col("visatype").isNotNull()).select("i94mode", "visatype").distinct()
        .groupBy("i94mode").agg(
            F.count(F.lit(1)).alias("visatype_nunique"),
            F.sort_array(F.collect_list("visatype")).alias("visatype_unique"),
        )
    )
    out = base.join(ages, "i94mode", "left").join(types, "i94mode", "left")
    return out.select(
        "i94mode", "cicid_count", "i94bir_min", "i94bir_max",
        F.coalesce("i94bir_nunique", F.lit(0)).cast("bigint").alias("i94bir_nunique"),
        "i94visa_count", "gender_count",
        F.coalesce("visatype_nunique", F.lit(0)).cast("bigint").alias("visatype_nunique"),
        F.coalesce("visatype_unique", F.array().cast("array<string>")).alias("visatype_unique"),
    )


def plain_text(c: str, data_type: T.DataType):
    """A value as text; doubles in plain decimal form with at least one decimal."""
    col = F.col(c)
    if isinstance(data_type, (T.DoubleType, T.FloatType)):
        whole = (col == F.floor(col)) & (F.abs(col) < 1e18)
        fraction = F.regexp_replace(col.cast("decimal(38,18)").cast("string"), "0+$", "")
        return F.when(whole, F.concat(col.cast("bigint").cast("string"), F.lit(".0"))).otherwise(fraction)
    return col.cast("string")


def value_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Frequency of every non-NULL value of each listed column, in one long table."""
    types = {f.name: f.dataType for f in df.schema.fields}
    stack = F.stack(
        F.lit(len(cols)), *[x for c in cols for x in (F.lit(c), plain_text(c, types[c]))]
    ).alias("column_name", "value")
    long = df.select(stack).where(F.col("value").isNotNull())
    return long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows"))


def conditional_counts(arrivals: DataFrame) -> DataFrame:
    """Counts of duration-of-status stays, student visas and visa-waiver arrivals."""
    return arrivals.agg(
        F.count_if(F.col("dtaddto") == DURATION_OF_STATUS).alias("duration_of_status"),
        F.count_if(F.col("visatype").isin(list(STUDENT_VISA_TYPES))).alias("student_visas"),
        F.count_if(F.col("visatype") == VISA_WAIVER_TYPE).alias("visa_waiver"),
    )


def arrival_duplicate_keys(arrivals: DataFrame) -> DataFrame:
    """Record keys (cicid, year, month) held by several rows, with distinct rows."""
    key = {
        "cicid": F.col("cicid").try_cast("bigint"),
        "year": F.col("i94yr").try_cast("int"),
        "month": F.col("i94mon").try_cast("int"),
    }
    return duplicate_keys(arrivals, key, [f.name for f in I94_ARRIVALS.fields])


def arrival_codes() -> dict[str, Column]:
    """The codes of an arrival record that have a dictionary, as text."""
    return {
        "birth_country": text_of_number("i94cit"),
        "residence_country": text_of_number("i94res"),
        "address_state": F.col("i94addr"),
        "port": F.col("i94port"),
        "mode": text_of_number("i94mode"),
        "visa": text_of_number("i94visa"),
    }


def known_codes(lines: DataFrame) -> DataFrame:
    """Every code of the dictionaries under the names of ``arrival_codes``, once."""
    countries = country_codes(lines).select(F.col("country_code").cast("string"))
    ports = code_pairs(lines, PORTS).select(keep_chars("code_text", CAPITALS_AND_DIGITS))
    entries = {
        "birth_country": countries,
        "residence_country": countries,
        "address_state": state_codes(lines).select("state_code"),
        "port": ports,
        "mode": mode_codes(lines).select(F.col("mode_code").cast("string")),
        "visa": visa_codes(lines).select(F.col("visa_code").cast("string")),
    }
    known = [codes.toDF("code").select(F.lit(name).alias("code_type"), "code") for name, codes in entries.items()]
    return reduce(DataFrame.unionByName, known).where(F.col("code").isNotNull()).distinct()


def unknown_codes(arrivals: DataFrame, lines: DataFrame) -> DataFrame:
    """Arrival codes with no dictionary entry, per code type, with row counts.

    Codes are counted per (type, code) first; only the distinct codes meet
    the dictionaries in the anti join. NULL codes pass.
    """
    codes = arrival_codes()
    stack = F.stack(F.lit(len(codes)), *[x for name, c in codes.items() for x in (F.lit(name), c)]).alias("code_type", "code")
    counted = (
        arrivals.select(stack).where(F.col("code").isNotNull())
        .groupBy("code_type", "code").agg(F.count(F.lit(1)).alias("rows"))
    )
    return counted.join(known_codes(lines), ["code_type", "code"], "left_anti")


def _arrivals(spark: SparkSession, folder: str) -> DataFrame:
    prepare(spark)
    return read_table(spark, folder, "i94_arrivals")


def run_mode_summary(spark: SparkSession, folder: str) -> DataFrame:
    return mode_summary(_arrivals(spark, folder))


def run_value_counts(spark: SparkSession, folder: str, cols: Sequence[str] = tuple(VALUE_COUNT_COLUMNS)) -> DataFrame:
    return value_counts(_arrivals(spark, folder), list(cols))


def run_conditional_counts(spark: SparkSession, folder: str) -> DataFrame:
    return conditional_counts(_arrivals(spark, folder))


def run_arrival_duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    return arrival_duplicate_keys(_arrivals(spark, folder))


def run_unknown_codes(spark: SparkSession, folder: str) -> DataFrame:
    return unknown_codes(_arrivals(spark, folder), read_table(spark, folder, "code_lines"))


# ------------------------------------------------ plain-SQL statements (DuckDB)


_ARRIVAL_COLUMNS = ", ".join(f.name for f in I94_ARRIVALS.fields)

MODE_SUMMARY_SQL = """
SELECT i94mode, count(cicid) AS cicid_count, min(i94bir) AS i94bir_min, max(i94bir) AS i94bir_max,
       count(DISTINCT i94bir) AS i94bir_nunique, count(i94visa) AS i94visa_count, count(gender) AS gender_count,
       count(DISTINCT visatype) AS visatype_nunique,
       coalesce(list_sort(list(DISTINCT visatype) FILTER (WHERE visatype IS NOT NULL)), []) AS visatype_unique
FROM i94_arrivals WHERE i94mode IS NOT NULL GROUP BY i94mode
"""


def _text_sql(c: str, is_double: bool) -> str:
    if is_double:
        return f"CASE WHEN {c} = floor({c}) THEN CAST(CAST({c} AS BIGINT) AS VARCHAR) || '.0' ELSE CAST({c} AS VARCHAR) END"
    return f"CAST({c} AS VARCHAR)"


ARRIVAL_VALUE_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, {_text_sql(c, c in ('i94mode', 'i94visa'))} AS value, count(*) AS rows "
    f"FROM i94_arrivals WHERE {c} IS NOT NULL GROUP BY 2"
    for c in VALUE_COUNT_COLUMNS
)

ARRIVAL_CONDITIONAL_COUNTS_SQL = """
SELECT count(*) FILTER (WHERE dtaddto = 'D/S') AS duration_of_status,
       count(*) FILTER (WHERE visatype IN ('F1', 'F2', 'F3')) AS student_visas,
       count(*) FILTER (WHERE visatype = 'WT') AS visa_waiver
FROM i94_arrivals
"""

ARRIVAL_DUPLICATE_KEYS_SQL = f"""
SELECT cicid, year, month, sum(n) AS rows, count(*) AS distinct_rows FROM (
  SELECT CAST(trunc(cicid) AS BIGINT) AS cicid, CAST(trunc(i94yr) AS INTEGER) AS year,
         CAST(trunc(i94mon) AS INTEGER) AS month, count(*) AS n
  FROM i94_arrivals GROUP BY {_ARRIVAL_COLUMNS})
GROUP BY cicid, year, month HAVING sum(n) > 1
"""


def _code_text_sql(c: str) -> str:
    return f"CASE WHEN {c} = floor({c}) THEN CAST(CAST(floor({c}) AS BIGINT) AS VARCHAR) ELSE CAST({c} AS VARCHAR) END"


ARRIVAL_CODES_SQL = {
    "birth_country": _code_text_sql("i94cit"),
    "residence_country": _code_text_sql("i94res"),
    "address_state": "i94addr",
    "port": "i94port",
    "mode": _code_text_sql("i94mode"),
    "visa": _code_text_sql("i94visa"),
}
_EACH_CODE = " UNION ALL ".join(f"SELECT '{name}' AS code_type, {code} AS code FROM i94_arrivals" for name, code in ARRIVAL_CODES_SQL.items())
UNKNOWN_ARRIVAL_CODES_SQL = f"""
WITH codes AS ({_EACH_CODE}),
known AS (
  SELECT 'birth_country' AS code_type, CAST(country_code AS VARCHAR) AS code FROM ({COUNTRY_CODES_SQL})
  UNION ALL SELECT 'residence_country', CAST(country_code AS VARCHAR) FROM ({COUNTRY_CODES_SQL})
  UNION ALL SELECT 'address_state', state_code FROM ({STATE_CODES_SQL})
  UNION ALL SELECT 'port', regexp_replace(split_part(line, '=', 1), '[^A-Z0-9]', '', 'g')
            FROM code_lines WHERE dictionary = 'i94prtl' AND strpos(line, '=') > 0
  UNION ALL SELECT 'mode', CAST(mode_code AS VARCHAR) FROM ({MODE_CODES_SQL})
  UNION ALL SELECT 'visa', CAST(visa_code AS VARCHAR) FROM ({VISA_CODES_SQL})
)
SELECT code_type, code, count(*) AS rows FROM codes c
WHERE code IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM known k WHERE k.code_type = c.code_type AND k.code = c.code)
GROUP BY code_type, code
"""
