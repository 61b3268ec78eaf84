"""Quality gates and profiles over the raw input tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from lakeforge.operators.quality import (
    check_not_empty,
    check_periods,
    enforce,
    null_patterns,
    null_rates,
    profile_columns,
    table_summary,
)
from lakeforge.plans.arrivals.monthly import YEAR_2016, period_of
from lakeforge.session import prepare
from lakeforge.sources.readers import read_table, table_exists, table_path

# The raw inputs every run expects to find.
INPUT_TABLES = [
    "song_records", "listen_log", "event_csv_rows", "i94_arrivals",
    "code_lines", "airport_rows", "city_demographics", "city_temperatures",
]


def run_tables_not_empty(spark: SparkSession, folder: str, tables: Sequence[str] = tuple(INPUT_TABLES)) -> DataFrame:
    """Row counts of the listed tables; fails naming every empty or missing one."""
    prepare(spark)
    found = {
        name: read_table(spark, folder, name) if table_exists(spark, table_path(folder, name)) else None
        for name in tables
    }
    return check_not_empty(found)


def run_period_present(spark: SparkSession, folder: str, periods: Sequence[str] = tuple(YEAR_2016)) -> DataFrame:
    """Arrival rows per expected period; fails naming every period without rows."""
    prepare(spark)
    arrivals = read_table(spark, folder, "i94_arrivals")
    report = check_periods(arrivals, list(periods), period_of())
    return enforce(report, "i94dt", "periods without rows")


def run_table_summary(spark: SparkSession, folder: str, table: str = "i94_arrivals") -> DataFrame:
    prepare(spark)
    return table_summary(read_table(spark, folder, table))


def run_column_profile(spark: SparkSession, folder: str, table: str = "i94_arrivals") -> DataFrame:
    prepare(spark)
    return profile_columns(read_table(spark, folder, table))


def run_null_rates(spark: SparkSession, folder: str, table: str = "i94_arrivals") -> DataFrame:
    prepare(spark)
    return null_rates(read_table(spark, folder, table))


def run_null_patterns(spark: SparkSession, folder: str, table: str = "i94_arrivals") -> DataFrame:
    prepare(spark)
    return null_patterns(read_table(spark, folder, table))


# ------------------------------------------------ plain-SQL statements (DuckDB)

TABLES_NOT_EMPTY_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS rows, count(*) > 0 AS passed FROM {t}" for t in INPUT_TABLES
)

PERIOD_PRESENT_SQL = f"""
SELECT p.i94dt, coalesce(c.rows, 0) AS rows, coalesce(c.rows, 0) > 0 AS passed
FROM (VALUES {', '.join(f"('{p}')" for p in YEAR_2016)}) p(i94dt)
LEFT JOIN (
  SELECT printf('%04d%02d', CAST(i94yr AS INTEGER), CAST(i94mon AS INTEGER)) AS i94dt, count(*) AS rows
  FROM i94_arrivals GROUP BY 1) c ON c.i94dt = p.i94dt
"""

# DuckDB type names of the arrival columns, spelled the way Spark names them.
TABLE_SUMMARY_SQL = """
SELECT CAST(c.ordinal_position AS INTEGER) AS position, c.column_name,
       CASE c.data_type WHEN 'DOUBLE' THEN 'double' WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int'
                        WHEN 'BIGINT' THEN 'bigint' WHEN 'DATE' THEN 'date' ELSE lower(c.data_type) END AS data_type,
       (SELECT count(*) FROM i94_arrivals) AS rows,
       CAST((SELECT count(*) FROM information_schema.columns WHERE table_name = 'i94_arrivals') AS INTEGER) AS columns
FROM information_schema.columns c WHERE c.table_name = 'i94_arrivals'
"""


def _missing_sql(name: str, is_double: bool) -> str:
    return f"({name} IS NULL OR isnan({name}))" if is_double else f"({name} IS NULL)"


def _arrival_fields():
    from lakeforge.sources.schemas import I94_ARRIVALS

    return [(f.name, f.dataType.simpleString() == "double") for f in I94_ARRIVALS.fields]


NULL_RATES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{n}' AS column_name, CASE WHEN count(*) = 0 THEN 0.0 "
    f"ELSE 100.0 * count(*) FILTER (WHERE {_missing_sql(n, d)}) / count(*) END AS missing_percent FROM i94_arrivals"
    for n, d in _arrival_fields()
)

NULL_PATTERNS_SQL = f"""
SELECT missing_columns, CAST(len(missing_columns) AS INTEGER) AS columns_missing, count(*) AS rows
FROM (SELECT list_filter([{', '.join(f"CASE WHEN {_missing_sql(n, d)} THEN '{n}' END" for n, d in sorted(_arrival_fields()))}],
                         lambda x: x IS NOT NULL) AS missing_columns
      FROM i94_arrivals)
GROUP BY missing_columns
"""
