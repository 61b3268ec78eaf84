"""Arrivals star: cleaned arrivals, date, person, country, port, status and
airport dimensions, and the fact linked to them by surrogate keys.

Dimension ids are repeatable: rows are numbered in the order of their
natural key, so the same input always yields the same ids.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, functions as F

from lakeforge.functions.columns import (
    CAPITALS_AND_DIGITS,
    assign_category,
    calendar_parts,
    day_label,
    from_sas_days,
    keep_chars,
    region_suffix,
    weekday,
)
from lakeforge.operators.keys import dimension_ids
from lakeforge.operators.ordering import pick_per_key
from lakeforge.plans.arrivals.codes import STATES, code_pairs
from lakeforge.plans.arrivals.demographics import state_demographics
from lakeforge.session import cut_lineage, prepare, scratch_path
from lakeforge.sources.readers import read_table
from lakeforge.sources.schemas import I94_ARRIVALS
from lakeforge.sources.sinks import write_and_reload

AIRPORT_TYPES = ("large_airport", "medium_airport", "small_airport")
# What an arrival record must have to be in the fact.
FACT_REQUIRED = [
    "cicid", "arrival_date", "departure_date", "mode", "born_country", "airline",
    "flight_number", "visa", "visa_type", "gender", "arrival_port", "match_flag",
]
STATUS_FLAGS = ["arrival_flag", "departure_flag", "update_flag", "match_flag"]


# Columns that decide between records which agree in all else that matters.
REMAINING = [f.name for f in I94_ARRIVALS.fields if f.name not in ("cicid", "i94yr", "i94mon", "depdate", "admnum", "i94port")]


def clean_arrivals(arrivals: DataFrame) -> DataFrame:
    """Typed, renamed arrivals of all modes, one row per (cicid, year, month).

    Rows need an id and an age of at least 0. Among rows sharing a key, the
    kept one has the latest departure (NULL lowest), then the smallest
    admission number, then the smallest port, then the greatest values in
    the remaining columns.
    """
    rows = arrivals.where(F.col("cicid").isNotNull() & (F.col("i94bir") >= 0))
    rows = rows.withColumn("_year", F.col("i94yr").try_cast("int")).withColumn(
        "_month", F.col("i94mon").try_cast("int")
    ).withColumn("_cicid", F.col("cicid").try_cast("int"))
    kept = pick_per_key(
        rows,
        ["_cicid", "_year", "_month"],
        [("depdate", "desc"), "admnum", "i94port", *[(c, "desc") for c in REMAINING]],
    )
    def as_int(c: str):
        return F.col(c).try_cast("int")

    return kept.select(
        F.col("_cicid").alias("cicid"),
        F.col("_year").alias("year"),
        F.col("_month").alias("month"),
        as_int("i94cit").alias("born_country"),
        as_int("i94res").alias("resident_country"),
        F.col("i94port").alias("arrival_port"),
        as_int("i94mode").alias("mode"),
        F.col("i94addr").alias("arrival_address"),
        as_int("i94bir").alias("age"),
        as_int("i94visa").alias("visa"),
        F.col("entdepa").alias("arrival_flag"),
        F.col("entdepd").alias("departure_flag"),
        F.col("entdepu").alias("update_flag"),
        F.col("matflag").alias("match_flag"),
        as_int("biryear").alias("birth_year"),
        "gender",
        "airline",
        F.col("fltno").alias("flight_number"),
        F.col("visatype").alias("visa_type"),
        from_sas_days("arrdate").alias("arrival_date"),
        from_sas_days("depdate").alias("departure_date"),
    )


def arrival_dates(clean: DataFrame) -> DataFrame:
    """Calendar parts of every distinct arrival date (weekday Sunday=1)."""
    dates = clean.select(F.col("arrival_date").alias("time")).distinct()
    parts = calendar_parts("time")
    return dates.select(
        "time",
        parts["day"].alias("day"),
        parts["month"].alias("month"),
        parts["year"].alias("year"),
        parts["week"].alias("week"),
        weekday("time", "sunday1").alias("weekday"),
    )


def person_dimension(clean: DataFrame) -> DataFrame:
    """Distinct (birth_year, gender) pairs, NULLs kept, numbered in key order."""
    pairs = clean.select("birth_year", "gender").distinct()
    return dimension_ids(pairs, ["birth_year", "gender"], "person_id").select("person_id", "birth_year", "gender")


def country_dimension(clean: DataFrame) -> DataFrame:
    """Distinct birth-country codes, NULL kept, numbered in code order."""
    codes = clean.select(F.col("born_country").alias("country")).distinct()
    return dimension_ids(codes, ["country"], "country_id").select("country_id", "country")


def port_dimension(clean: DataFrame) -> DataFrame:
    """Ports with their number of distinct visitor address states."""
    ports = (
        clean.where(F.col("arrival_port").isNotNull())
        .groupBy("arrival_port")
        .agg(F.count_distinct("arrival_address").alias("num_arrival_address"))
    )
    return dimension_ids(ports, ["arrival_port"], "arrival_port_id").select(
        "arrival_port_id", "arrival_port", "num_arrival_address"
    )


def status_dimension(clean: DataFrame) -> DataFrame:
    """Distinct complete combinations of the four admission flags."""
    flags = clean.select(*STATUS_FLAGS).dropna(how="any").distinct()
    return dimension_ids(flags, STATUS_FLAGS, "status_flag_id").select("status_flag_id", *STATUS_FLAGS)


def airport_dimension(airports: DataFrame) -> DataFrame:
    """Complete, distinct records of US large, medium and small airports with
    an IATA code; the region is reduced to its state letters."""
    us = airports.where(
        (F.col("iso_country") == "US")
        & F.col("iata_code").isNotNull()
        & F.col("type").isin(list(AIRPORT_TYPES))
    )
    cols = us.select(
        "ident", "type", "name",
        region_suffix("iso_region", width=2).alias("iso_region"),
        "municipality", "gps_code", "iata_code", "iso_country", "coordinates",
    )
    return cols.dropna(how="any").distinct()


def arrival_fact(
    clean: DataFrame,
    status: DataFrame,
    ports: DataFrame,
    countries: DataFrame,
    persons: DataFrame,
    airports: DataFrame,
    states: DataFrame,
) -> DataFrame:
    """Complete arrival records with surrogate keys of every dimension.

    A record is complete when it has all of ``FACT_REQUIRED``. Each link is a
    left join on the dimension's full natural key, and every dimension is
    unique on that key, so no arrival is multiplied or lost; a record whose
    key the dimension leaves out (such as a status with a missing flag) has a
    NULL there.
    The state is the visitor's address state when the state table knows it;
    the airport is the port's airport (the lowest ident for that IATA code).
    """
    complete = clean.dropna(how="any", subset=FACT_REQUIRED)
    people = persons.select(F.col("birth_year").alias("_birth_year"), F.col("gender").alias("_gender"), "person_id")
    same_person = F.col("birth_year").eqNullSafe(F.col("_birth_year")) & (F.col("gender") == F.col("_gender"))
    port_airport = pick_per_key(airports.select("iata_code", "ident"), ["iata_code"], [("ident", "asc")])
    # Dimensions are small (bounded by their natural keys); adaptive execution
    # broadcasts each once its real size is known, so the fact is not shuffled.
    fact = (
        complete.join(status, STATUS_FLAGS, "left")
        .join(ports.select("arrival_port", "arrival_port_id"), "arrival_port", "left")
        .join(countries.select(F.col("country").alias("born_country"), "country_id"), "born_country", "left")
        .join(people, same_person, "left")
        .join(port_airport.withColumnRenamed("iata_code", "arrival_port"), "arrival_port", "left")
        .join(
            states.select(F.col("state_code").alias("arrival_address")).distinct().withColumn("_known", F.lit(True)),
            "arrival_address",
            "left",
        )
    )
    return fact.select(
        "cicid",
        F.col("arrival_date").alias("time"),
        "departure_date",
        "mode",
        "airline",
        "flight_number",
        "visa",
        "visa_type",
        F.when(F.col("_known"), F.col("arrival_address")).alias("state_code"),
        "ident",
        "status_flag_id",
        "arrival_port_id",
        "country_id",
        "person_id",
        day_label("arrival_date").alias("arrival_day"),
    )


def category_assignment(clean: DataFrame, labels: Sequence[str], seed: int = 0) -> DataFrame:
    """Each cleaned record's category: a repeatable, uniform pick from ``labels``."""
    return clean.select(
        "cicid", "year", "month",
        assign_category(["cicid", "year", "month"], list(labels), seed).alias("category"),
    )


def first_state_codes(lines: DataFrame, n: int = 3) -> list[str]:
    """The first ``n`` state codes of the state dictionary, in file order."""
    pairs = code_pairs(lines, STATES).orderBy("line_no").limit(n)
    return [r[0] for r in pairs.select(keep_chars("code_text", CAPITALS_AND_DIGITS)).collect()]


# ------------------------------------------------------- runs over a folder

def _clean(spark: SparkSession, folder: str) -> DataFrame:
    prepare(spark)
    return clean_arrivals(read_table(spark, folder, "i94_arrivals"))


def run_clean_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    return _clean(spark, folder)


def run_arrival_dates(spark: SparkSession, folder: str) -> DataFrame:
    return arrival_dates(_clean(spark, folder))


def run_person_dimension(spark: SparkSession, folder: str) -> DataFrame:
    return person_dimension(_clean(spark, folder))


def run_country_dimension(spark: SparkSession, folder: str) -> DataFrame:
    return country_dimension(_clean(spark, folder))


def run_port_dimension(spark: SparkSession, folder: str) -> DataFrame:
    return port_dimension(_clean(spark, folder))


def run_status_dimension(spark: SparkSession, folder: str) -> DataFrame:
    return status_dimension(_clean(spark, folder))


def run_airport_dimension(spark: SparkSession, folder: str) -> DataFrame:
    prepare(spark)
    return airport_dimension(read_table(spark, folder, "airport_rows"))


def run_arrival_fact(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Build the fact, write it partitioned by arrival day, and return it as stored."""
    # The cleaned arrivals feed four dimensions and the fact: computed once.
    clean = cut_lineage(_clean(spark, folder))
    fact = arrival_fact(
        clean,
        status_dimension(clean),
        port_dimension(clean),
        country_dimension(clean),
        person_dimension(clean),
        airport_dimension(read_table(spark, folder, "airport_rows")),
        state_demographics(read_table(spark, folder, "city_demographics")),
    )
    return write_and_reload(fact, out or scratch_path(spark, "arrival_fact"), ["arrival_day"])


def run_category_assignment(
    spark: SparkSession, folder: str, labels: Sequence[str] | None = None, seed: int = 0
) -> DataFrame:
    clean = _clean(spark, folder)
    if labels is None:
        labels = first_state_codes(read_table(spark, folder, "code_lines"))
    return category_assignment(clean, labels, seed)


# ------------------------------------------------ plain-SQL statements (DuckDB)

CLEAN_ARRIVALS_SQL = f"""
WITH ranked AS (
  SELECT *, row_number() OVER (
           PARTITION BY CAST(trunc(cicid) AS INTEGER), CAST(trunc(i94yr) AS INTEGER), CAST(trunc(i94mon) AS INTEGER)
           ORDER BY depdate DESC NULLS LAST, admnum ASC NULLS FIRST, i94port ASC NULLS FIRST,
                    {', '.join(f'"{c}" DESC NULLS LAST' for c in REMAINING)}) AS rn
  FROM i94_arrivals WHERE cicid IS NOT NULL AND i94bir >= 0
)
SELECT CAST(trunc(cicid) AS INTEGER) AS cicid, CAST(trunc(i94yr) AS INTEGER) AS year,
       CAST(trunc(i94mon) AS INTEGER) AS month, CAST(trunc(i94cit) AS INTEGER) AS born_country,
       CAST(trunc(i94res) AS INTEGER) AS resident_country, i94port AS arrival_port,
       CAST(trunc(i94mode) AS INTEGER) AS mode, i94addr AS arrival_address, CAST(trunc(i94bir) AS INTEGER) AS age,
       CAST(trunc(i94visa) AS INTEGER) AS visa, entdepa AS arrival_flag, entdepd AS departure_flag,
       entdepu AS update_flag, matflag AS match_flag, CAST(trunc(biryear) AS INTEGER) AS birth_year,
       gender, airline, fltno AS flight_number, visatype AS visa_type,
       DATE '1960-01-01' + CAST(trunc(arrdate) AS INTEGER) AS arrival_date,
       DATE '1960-01-01' + CAST(trunc(depdate) AS INTEGER) AS departure_date
FROM ranked WHERE rn = 1
"""

ARRIVAL_DATES_SQL = f"""
SELECT time, CAST(day(time) AS INTEGER) AS day, CAST(month(time) AS INTEGER) AS month,
       CAST(year(time) AS INTEGER) AS year, CAST(weekofyear(time) AS INTEGER) AS week,
       CAST(dayofweek(time) + 1 AS INTEGER) AS weekday
FROM (SELECT DISTINCT arrival_date AS time FROM ({CLEAN_ARRIVALS_SQL}))
"""

PERSON_DIMENSION_SQL = f"""
SELECT row_number() OVER (ORDER BY birth_year ASC NULLS FIRST, gender ASC NULLS FIRST) AS person_id,
       birth_year, gender
FROM (SELECT DISTINCT birth_year, gender FROM ({CLEAN_ARRIVALS_SQL}))
"""

COUNTRY_DIMENSION_SQL = f"""
SELECT row_number() OVER (ORDER BY country ASC NULLS FIRST) AS country_id, country
FROM (SELECT DISTINCT born_country AS country FROM ({CLEAN_ARRIVALS_SQL}))
"""

PORT_DIMENSION_SQL = f"""
SELECT row_number() OVER (ORDER BY arrival_port) AS arrival_port_id, arrival_port, num_arrival_address
FROM (SELECT arrival_port, count(DISTINCT arrival_address) AS num_arrival_address
      FROM ({CLEAN_ARRIVALS_SQL}) WHERE arrival_port IS NOT NULL GROUP BY arrival_port)
"""

STATUS_DIMENSION_SQL = f"""
SELECT row_number() OVER (ORDER BY arrival_flag, departure_flag, update_flag, match_flag) AS status_flag_id,
       arrival_flag, departure_flag, update_flag, match_flag
FROM (SELECT DISTINCT arrival_flag, departure_flag, update_flag, match_flag FROM ({CLEAN_ARRIVALS_SQL})
      WHERE arrival_flag IS NOT NULL AND departure_flag IS NOT NULL
        AND update_flag IS NOT NULL AND match_flag IS NOT NULL)
"""

AIRPORT_DIMENSION_SQL = """
SELECT DISTINCT * FROM (
  SELECT ident, type, name, substr(iso_region, 4, 2) AS iso_region, municipality, gps_code, iata_code,
         iso_country, coordinates
  FROM airport_rows
  WHERE iso_country = 'US' AND iata_code IS NOT NULL
    AND type IN ('large_airport', 'medium_airport', 'small_airport')
) WHERE ident IS NOT NULL AND type IS NOT NULL AND name IS NOT NULL AND iso_region IS NOT NULL
    AND municipality IS NOT NULL AND gps_code IS NOT NULL AND iata_code IS NOT NULL
    AND iso_country IS NOT NULL AND coordinates IS NOT NULL
"""
