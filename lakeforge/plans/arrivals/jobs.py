"""Whole arrivals jobs: dictionaries, reference data, the monthly load, the
backfill over many months, the output audit and the arrivals star.

Jobs take their inputs as DataFrames (``ArrivalInputs``) and an output
folder; each writes Parquet and returns a small report read back from what
it wrote.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession, functions as F

from lakeforge.operators.quality import count_rows, enforce, table_summary
from lakeforge.plans.arrivals.codes import (
    COUNTRY_CODES_SQL,
    MODE_CODES_SQL,
    PORT_CODES_SQL,
    STATE_CODES_SQL,
    VISA_CODES_SQL,
    country_codes,
    mode_codes,
    port_codes,
    state_codes,
    visa_codes,
)
from lakeforge.plans.arrivals.demographics import STATE_DEMOGRAPHICS_SQL, state_demographics
from lakeforge.plans.arrivals.monthly import (
    DEFAULT_PERIOD,
    YEAR_2016,
    ArrivalInputs,
    DecodeTables,
    decode_tables_from,
    decoded_arrivals,
    destinations_of,
    entries,
    entries_sql,
    visitors,
    visitors_by_city,
    visitors_by_city_sql,
    visitors_sql,
)
from lakeforge.plans.arrivals.reference import (
    CITY_TABLE_SQL,
    PORT_AIRPORTS_SQL,
    US_WEATHER_SQL,
    city_table,
    port_airports,
    us_weather,
)
from lakeforge.plans.arrivals.star import (
    AIRPORT_DIMENSION_SQL,
    ARRIVAL_DATES_SQL,
    COUNTRY_DIMENSION_SQL,
    PERSON_DIMENSION_SQL,
    PORT_DIMENSION_SQL,
    STATUS_DIMENSION_SQL,
    airport_dimension,
    arrival_dates,
    arrival_fact,
    clean_arrivals,
    country_dimension,
    person_dimension,
    port_dimension,
    status_dimension,
)
from lakeforge.session import cut_lineage, prepare, run_together, scratch_path
from lakeforge.sources.readers import table_exists
from lakeforge.sources.sinks import write_partitioned, replace_period, write_table

MONTHLY_TABLES = ("immigrant", "immigration", "immigration_demographics")


def _sizes(spark: SparkSession, written: dict[str, str]) -> DataFrame:
    tables = {name: spark.read.parquet(path) for name, path in written.items()}
    return count_rows(tables, spark=spark).select("table_name", "rows")


# ------------------------------------------------------------- dictionaries

def code_dictionaries_job(spark: SparkSession, code_lines: DataFrame, out: str) -> DataFrame:
    """Parse the five code files and write the state, country, port, mode and
    visa tables; the port table is built from the written state table."""
    prepare(spark)
    written = {"us_state": write_table(state_codes(code_lines), f"{out}/us_state")}
    states = spark.read.parquet(written["us_state"])
    written["country"] = write_table(country_codes(code_lines), f"{out}/country")
    written["us_ports"] = write_table(port_codes(code_lines, states), f"{out}/us_ports")
    written["i94mode"] = write_table(mode_codes(code_lines), f"{out}/i94mode")
    written["i94visa"] = write_table(visa_codes(code_lines), f"{out}/i94visa")
    return _sizes(spark, written)


# ----------------------------------------------------------- reference data

def arrivals_reference_job(spark: SparkSession, inputs: ArrivalInputs, out: str) -> DataFrame:
    """Build and write port airports, cities and weather (by month).

    The three builds are independent, so they are submitted together and run
    as concurrent Spark jobs sharing the cluster.
    """
    prepare(spark)
    lines = inputs.code_lines
    builds = {
        "airports": lambda: write_table(port_airports(inputs.airports, port_codes(lines)), f"{out}/airports"),
        "city": lambda: write_table(city_table(inputs.demographics, state_codes(lines)), f"{out}/city"),
        "weather": lambda: write_partitioned(us_weather(inputs.temperatures), f"{out}/weather", ["month"]),
    }
    return _sizes(spark, run_together(builds))


# ------------------------------------------------------------------ monthly

def arrivals_monthly_job(
    spark: SparkSession,
    inputs: ArrivalInputs,
    out: str,
    period: str = DEFAULT_PERIOD,
    tables: DecodeTables | None = None,
    destinations: DataFrame | None = None,
    dictionaries: str | None = None,
) -> DataFrame:
    """Decode one month of arrivals and replace that period in the person,
    travel and city-enriched tables; other periods stay untouched.

    Only month ``period`` of the arrivals is read (the year and month filter
    reaches the scan). The decoded month is checkpointed once and feeds both
    the person, the travel and the city-enriched table. Codes are decoded
    through the dictionary tables in ``dictionaries`` (as written by the
    dictionary job) when given, else through dictionaries parsed from the
    code lines. ``tables`` and ``destinations`` may be passed in when several
    months share them. Fails
    unless every table has rows for the period. Returns each table's row
    count for the period.
    """
    prepare(spark)
    if tables is None:
        tables = decode_tables_from(spark, dictionaries) if dictionaries else DecodeTables.from_lines(inputs.code_lines)
    destinations = destinations if destinations is not None else destinations_of(inputs)
    decoded = cut_lineage(decoded_arrivals(inputs.arrivals, tables, [period]))
    paths = {name: f"{out}/{name}" for name in MONTHLY_TABLES}
    v, e = visitors(decoded), entries(decoded)
    replace_period(v, paths["immigrant"], "i94dt", period)
    replace_period(e, paths["immigration"], "i94dt", period)
    replace_period(visitors_by_city(v, e, destinations=destinations), paths["immigration_demographics"], "i94dt", period)
    report = period_sizes(spark, paths, period).withColumn("passed", F.col("rows") > 0)
    return enforce(report, "table_name", f"period {period} missing from").drop("passed")


def read_period(spark: SparkSession, path: str, period: str, col: str = "i94dt") -> DataFrame:
    """One period of a period-partitioned table, listing only its folder."""
    return spark.read.option("basePath", path).parquet(f"{path}/{col}={period}").withColumn(
        col, F.lit(period)
    )


def period_sizes(spark: SparkSession, paths: dict[str, str], period: str) -> DataFrame:
    """Rows of each table for one period (only the period's folder is read)."""
    tables = {
        name: read_period(spark, path, period) if table_exists(spark, f"{path}/i94dt={period}") else None
        for name, path in paths.items()
    }
    return count_rows(tables, spark=spark).select("table_name", "rows")


def arrivals_backfill(
    spark: SparkSession,
    inputs: ArrivalInputs,
    out: str,
    periods: Sequence[str] = tuple(YEAR_2016),
    run_id: str | None = None,
    concurrent: int = 1,
) -> DataFrame:
    """Catch up a list of months, each loaded as its own period.

    Months are independent (each reads only its own month and replaces only
    its own period). By default they run one after another; ``concurrent``
    above 1 runs several at once, which is only safe where the file system
    commits concurrent writes to different partitions of one table reliably.
    A period listed twice is loaded once.
    Each finished period is recorded in a ledger under ``out`` keyed by
    ``run_id`` (by default derived from the period list), so calling the
    backfill again after a stop resumes with the periods not yet done. Once
    all are done, the next call loads them all anew.
    Reloading a period replaces it, so the final tables equal one run of each.
    """
    prepare(spark)
    wanted = list(dict.fromkeys(periods))
    run_id = run_id or hashlib.sha1(",".join(sorted(wanted)).encode()).hexdigest()[:12]
    ledger = f"{out}/_backfill_runs"
    turn, done = 1, set()
    if table_exists(spark, ledger):
        entries_of_run = spark.read.parquet(ledger).where(F.col("run_id") == run_id).select("turn", "i94dt").collect()
        turn = max((r.turn for r in entries_of_run), default=1)
        done = {r.i94dt for r in entries_of_run if r.turn == turn}
        if done.issuperset(wanted):
            turn, done = turn + 1, set()
    tables = DecodeTables.from_lines(inputs.code_lines)
    destinations = destinations_of(inputs)
    todo = [p for p in wanted if p not in done]
    with ThreadPoolExecutor(max_workers=max(1, concurrent)) as pool:
        futures = {
            p: pool.submit(arrivals_monthly_job, spark, inputs, out, p, tables, destinations) for p in todo
        }
        for period, future in futures.items():
            future.result()
            spark.createDataFrame([(run_id, turn, period)], "run_id string, turn int, i94dt string").write.mode("append").parquet(ledger)
    expected = spark.createDataFrame([(p,) for p in wanted], "i94dt string")
    counts = None
    for name, col in zip(MONTHLY_TABLES, ("immigrant_rows", "immigration_rows", "demographics_rows")):
        c = (
            spark.read.parquet(f"{out}/{name}")
            .where(F.col("i94dt").isin(wanted))
            .groupBy("i94dt")
            .agg(F.count(F.lit(1)).alias(col))
        )
        counts = c if counts is None else counts.join(c, "i94dt", "full")
    report = expected.join(counts, "i94dt", "left")
    return report.select(
        "i94dt",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("immigrant_rows", "immigration_rows", "demographics_rows")],
    )


def output_audit(spark: SparkSession, out: str, period: str = DEFAULT_PERIOD) -> DataFrame:
    """Rows and data files per monthly dataset for one period.

    Counts come from the data itself (rows and distinct data files of the
    period's partition), never from marker files. A missing dataset or an
    empty period fails the audit, naming every failed dataset.
    """
    parts = []
    for name in MONTHLY_TABLES:
        path = f"{out}/{name}"
        if table_exists(spark, path):
            rows = spark.read.parquet(path).where(F.col("i94dt") == period)
            parts.append(
                rows.agg(
                    F.count(F.lit(1)).alias("rows"),
                    F.count_distinct(F.col("_metadata.file_path")).alias("files"),
                ).select(F.lit(name).alias("dataset"), "rows", "files", F.lit(True).alias("exists"))
            )
        else:
            parts.append(
                spark.range(1).select(
                    F.lit(name).alias("dataset"), F.lit(0).cast("bigint").alias("rows"),
                    F.lit(0).cast("bigint").alias("files"), F.lit(False).alias("exists"),
                )
            )
    report = parts[0]
    for p in parts[1:]:
        report = report.unionByName(p)
    report = report.select(
        "dataset", "rows", "files", (F.col("exists") & (F.col("rows") > 0)).alias("passed")
    )
    return enforce(report, "dataset", "output audit")


# --------------------------------------------------------------------- star

STAR_DIMENSIONS = ("time", "person", "country", "arrival_port", "status", "airport", "state_demographics")


def arrivals_star_job(spark: SparkSession, inputs: ArrivalInputs, out: str, show: bool = True) -> DataFrame:
    """Clean the arrivals, write the seven dimensions and the fact (partitioned
    by two-digit arrival day) and report the dimension sizes.

    The cleaned arrivals are checkpointed once and feed every dimension and
    the fact. With ``show`` each table's schema and row and column counts
    are printed.
    """
    prepare(spark)
    clean = cut_lineage(clean_arrivals(inputs.arrivals))
    builds = {
        "time": arrival_dates(clean),
        "person": person_dimension(clean),
        "country": country_dimension(clean),
        "arrival_port": port_dimension(clean),
        "status": status_dimension(clean),
        "airport": airport_dimension(inputs.airports),
        "state_demographics": state_demographics(inputs.demographics),
    }
    written = {name: write_table(df, f"{out}/{name}") for name, df in builds.items()}
    dims = {name: spark.read.parquet(path) for name, path in written.items()}
    fact = arrival_fact(
        clean, dims["status"], dims["arrival_port"], dims["country"], dims["person"],
        dims["airport"], dims["state_demographics"],
    )
    fact_path = write_partitioned(fact, f"{out}/fact", ["arrival_day"])
    if show:
        for name, df in [*dims.items(), ("fact", spark.read.parquet(fact_path))]:
            summary = table_summary(df).select("rows", "columns").first()
            print(f"{name}: {summary['rows']} rows, {summary['columns']} columns")
            df.printSchema()
    return _sizes(spark, written)


# ------------------------------------------------------- runs over a folder

def _inputs(spark: SparkSession, folder: str) -> ArrivalInputs:
    prepare(spark)
    return ArrivalInputs.from_folder(spark, folder)


def run_code_dictionaries_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    return code_dictionaries_job(spark, _inputs(spark, folder).code_lines, out or scratch_path(spark, "dictionaries"))


def run_arrivals_reference_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    return arrivals_reference_job(spark, _inputs(spark, folder), out or scratch_path(spark, "reference"))


def run_arrivals_monthly_job(spark: SparkSession, folder: str, out: str | None = None, period: str = DEFAULT_PERIOD) -> DataFrame:
    return arrivals_monthly_job(spark, _inputs(spark, folder), out or scratch_path(spark, "arrivals"), period)


def run_arrivals_backfill(
    spark: SparkSession, folder: str, out: str | None = None, periods: Sequence[str] = tuple(YEAR_2016)
) -> DataFrame:
    return arrivals_backfill(spark, _inputs(spark, folder), out or scratch_path(spark, "arrivals"), periods)


def run_output_audit(spark: SparkSession, folder: str, out: str | None = None, period: str = DEFAULT_PERIOD) -> DataFrame:
    out = out or scratch_path(spark, "arrivals")
    arrivals_monthly_job(spark, _inputs(spark, folder), out, period)
    return output_audit(spark, out, period)


def run_arrivals_star_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    return arrivals_star_job(spark, _inputs(spark, folder), out or scratch_path(spark, "arrivals_star"))


# ------------------------------------------------ plain-SQL statements (DuckDB)


ARRIVALS_MONTHLY_JOB_SQL = f"""
SELECT 'immigrant' AS table_name, count(*) AS rows FROM ({visitors_sql([DEFAULT_PERIOD])})
UNION ALL SELECT 'immigration', count(*) FROM ({entries_sql([DEFAULT_PERIOD])})
UNION ALL SELECT 'immigration_demographics', count(*) FROM ({visitors_by_city_sql([DEFAULT_PERIOD])})
"""

ARRIVALS_BACKFILL_SQL = f"""
SELECT p.i94dt, coalesce(v.n, 0) AS immigrant_rows, coalesce(e.n, 0) AS immigration_rows,
       coalesce(c.n, 0) AS demographics_rows
FROM (VALUES {', '.join(f"('{p}')" for p in YEAR_2016)}) p(i94dt)
LEFT JOIN (SELECT i94dt, count(*) AS n FROM ({visitors_sql(YEAR_2016)}) GROUP BY i94dt) v ON v.i94dt = p.i94dt
LEFT JOIN (SELECT i94dt, count(*) AS n FROM ({entries_sql(YEAR_2016)}) GROUP BY i94dt) e ON e.i94dt = p.i94dt
LEFT JOIN (SELECT i94dt, count(*) AS n FROM ({visitors_by_city_sql(YEAR_2016)}) GROUP BY i94dt) c ON c.i94dt = p.i94dt
"""

ARRIVALS_STAR_JOB_SQL = f"""
SELECT 'time' AS table_name, count(*) AS rows FROM ({ARRIVAL_DATES_SQL})
UNION ALL SELECT 'person', count(*) FROM ({PERSON_DIMENSION_SQL})
UNION ALL SELECT 'country', count(*) FROM ({COUNTRY_DIMENSION_SQL})
UNION ALL SELECT 'arrival_port', count(*) FROM ({PORT_DIMENSION_SQL})
UNION ALL SELECT 'status', count(*) FROM ({STATUS_DIMENSION_SQL})
UNION ALL SELECT 'airport', count(*) FROM ({AIRPORT_DIMENSION_SQL})
UNION ALL SELECT 'state_demographics', count(*) FROM ({STATE_DEMOGRAPHICS_SQL})
"""

CODE_DICTIONARIES_JOB_SQL = f"""
SELECT 'us_state' AS table_name, count(*) AS rows FROM ({STATE_CODES_SQL})
UNION ALL SELECT 'country', count(*) FROM ({COUNTRY_CODES_SQL})
UNION ALL SELECT 'us_ports', count(*) FROM ({PORT_CODES_SQL})
UNION ALL SELECT 'i94mode', count(*) FROM ({MODE_CODES_SQL})
UNION ALL SELECT 'i94visa', count(*) FROM ({VISA_CODES_SQL})
"""

ARRIVALS_REFERENCE_JOB_SQL = f"""
SELECT 'airports' AS table_name, count(*) AS rows FROM ({PORT_AIRPORTS_SQL})
UNION ALL SELECT 'city', count(*) FROM ({CITY_TABLE_SQL})
UNION ALL SELECT 'weather', count(*) FROM ({US_WEATHER_SQL})
"""
