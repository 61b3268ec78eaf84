"""Monthly arrivals: decode one period of arrival records into the person
(``immigrant``), travel (``immigration``) and city-enriched
(``immigration_demographics``) tables, plus the visitor reports.

A period is 'yyyyMM'. Decoding keeps air arrivals whose visa, address state,
residence and birth country all occur in their dictionaries; the dictionary
joins are broadcast, so the arrival rows are never shuffled for them.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, functions as F

from lakeforge.functions.columns import from_sas_days
from lakeforge.plans.arrivals.codes import (
    COUNTRY_CODES_SQL,
    MODE_CODES_SQL,
    STATE_CODES_SQL,
    VISA_CODES_SQL,
    country_codes,
    mode_codes,
    port_codes,
    state_codes,
    visa_codes,
)
from lakeforge.plans.arrivals.reference import (
    CITY_TABLE_SQL,
    PORT_AIRPORTS_SQL,
    city_table,
    monthly_city_temperature,
    port_airports,
)
from lakeforge.session import prepare
from lakeforge.sources.readers import read_table

AIR_MODE = "Air"
DEFAULT_PERIOD = "201604"
# The twelve periods of the arrivals year the reports cover.
YEAR_2016 = [f"2016{m:02d}" for m in range(1, 13)]

VISITOR_COLUMNS = [
    "cicid", "age", "occup", "birth_year", "birth_country", "residence_country",
    "gender", "visapost", "visa", "visatype", "i94dt",
]
ENTRY_COLUMNS = [
    "cicid", "year", "month", "port_of_entry", "arrival_date", "departure_date",
    "dtadfile", "entdepa", "entdepd", "entdepu", "matflag", "dtaddto", "insnum",
    "airline", "admnum", "admnuml", "fltno", "state_code", "state_name", "i94dt",
]
BY_CITY_COLUMNS = [
    "cicid", "age", "birth_country", "residence_country", "gender", "visatype", "visa",
    "i94dt", "arrival_date", "departure_date", "airport_code", "name", "city",
    "state_code", "state_name", "population", "median_age",
]


@dataclass
class ArrivalInputs:
    """The raw inputs of the arrivals jobs."""

    arrivals: DataFrame
    code_lines: DataFrame
    airports: DataFrame
    demographics: DataFrame
    temperatures: DataFrame | None = None

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> "ArrivalInputs":
        return cls(
            arrivals=read_table(spark, folder, "i94_arrivals"),
            code_lines=read_table(spark, folder, "code_lines"),
            airports=read_table(spark, folder, "airport_rows"),
            demographics=read_table(spark, folder, "city_demographics"),
            temperatures=read_table(spark, folder, "city_temperatures"),
        )


def period_of(year_col: str = "i94yr", month_col: str = "i94mon"):
    """'yyyyMM' of a row's arrival year and month."""
    return F.concat(
        F.lpad(F.col(year_col).cast("int").cast("string"), 4, "0"),
        F.lpad(F.col(month_col).cast("int").cast("string"), 2, "0"),
    )


def in_periods(arrivals: DataFrame, periods: Sequence[str]) -> DataFrame:
    """Rows of the given periods, with the period as ``i94dt``.

    The year and month tests are plain comparisons on the stored columns, so
    they reach the Parquet scan and skip row groups of other months.
    """
    pairs = sorted({(int(p[:4]), int(p[4:6])) for p in periods})
    cond = None
    for y, m in pairs:
        c = (F.col("i94yr") == float(y)) & (F.col("i94mon") == float(m))
        cond = c if cond is None else cond | c
    return arrivals.where(cond).withColumn("i94dt", period_of())


@dataclass
class DecodeTables:
    """The dictionaries that decode arrivals.

    They derive from the code dictionary lines alone, so their size does not
    grow with the arrivals; the planner broadcasts them under its size
    threshold (re-checked at run time by adaptive execution) and the
    arrival rows are never shuffled for decoding. Built once per job or
    backfill and shared by every month.
    """

    air_modes: DataFrame
    visas: DataFrame
    states: DataFrame
    residence: DataFrame
    birth: DataFrame

    @classmethod
    def from_lines(cls, lines: DataFrame) -> "DecodeTables":
        countries = country_codes(lines)
        return cls(
            air_modes=mode_codes(lines).where(F.col("mode") == AIR_MODE).select("mode_code"),
            visas=visa_codes(lines),
            states=state_codes(lines),
            residence=countries.select(F.col("country_code").alias("_res"), F.col("country_name").alias("residence_country")),
            birth=countries.select(F.col("country_code").alias("_cit"), F.col("country_name").alias("birth_country")),
        )


def decode_tables_from(spark: SparkSession, folder: str) -> DecodeTables:
    """Decode tables read from the dictionary tables written by the
    dictionary job (``us_state``, ``country``, ``i94mode``, ``i94visa``)."""
    def read(name: str) -> DataFrame:
        return spark.read.parquet(f"{folder.rstrip('/')}/{name}")

    countries = read("country")
    return DecodeTables(
        air_modes=read("i94mode").where(F.col("mode") == AIR_MODE).select("mode_code"),
        visas=read("i94visa"),
        states=read("us_state"),
        residence=countries.select(F.col("country_code").alias("_res"), F.col("country_name").alias("residence_country")),
        birth=countries.select(F.col("country_code").alias("_cit"), F.col("country_name").alias("birth_country")),
    )


def decoded_arrivals(
    arrivals: DataFrame, lines: DataFrame | DecodeTables, periods: Sequence[str]
) -> DataFrame:
    """Air arrivals of ``periods`` with visa, state and both countries decoded."""
    tables = lines if isinstance(lines, DecodeTables) else DecodeTables.from_lines(lines)
    rows = in_periods(arrivals, periods)
    out = (
        rows.join(tables.air_modes, F.col("i94mode") == F.col("mode_code"), "left_semi")
        .join(tables.visas, F.col("i94visa") == F.col("visa_code"))
        .join(tables.states, F.col("i94addr") == F.col("state_code"))
        .join(tables.residence, F.col("i94res") == F.col("_res"))
        .join(tables.birth, F.col("i94cit") == F.col("_cit"))
    )
    return out.drop("visa_code", "_res", "_cit")


def visitors(decoded: DataFrame) -> DataFrame:
    """Person columns of decoded arrivals, codes replaced by labels."""
    return decoded.select(
        F.col("cicid").try_cast("int").alias("cicid"),
        F.col("i94bir").try_cast("int").alias("age"),
        "occup",
        F.col("biryear").try_cast("int").alias("birth_year"),
        "birth_country",
        "residence_country",
        "gender",
        "visapost",
        "visa",
        "visatype",
        "i94dt",
    )


def entries(decoded: DataFrame) -> DataFrame:
    """Travel columns of decoded arrivals: entry, departure and flight details."""
    return decoded.select(
        F.col("cicid").try_cast("int").alias("cicid"),
        F.col("i94yr").try_cast("int").alias("year"),
        F.col("i94mon").try_cast("int").alias("month"),
        F.col("i94port").alias("port_of_entry"),
        from_sas_days("arrdate").alias("arrival_date"),
        from_sas_days("depdate").alias("departure_date"),
        "dtadfile", "entdepa", "entdepd", "entdepu", "matflag", "dtaddto", "insnum", "airline",
        "admnum",
        F.col("admnum").try_cast("bigint").alias("admnuml"),
        "fltno",
        F.col("i94addr").alias("state_code"),
        "state_name",
        "i94dt",
    )


def port_destinations(airports: DataFrame, cities: DataFrame) -> DataFrame:
    """Port airports with the demographics of the port's city (both small)."""
    a = airports.select("airport_code", "name", "city", F.col("state_code").alias("_state"))
    c = cities.select("city", F.col("state_code").alias("_state"), "population", "median_age")
    return a.join(c, ["city", "_state"]).drop("_state")


def visitors_by_city(
    visitors_df: DataFrame,
    entries_df: DataFrame,
    airports: DataFrame | None = None,
    cities: DataFrame | None = None,
    destinations: DataFrame | None = None,
) -> DataFrame:
    """Visitors with their entry airport and the demographics of the port's city.

    Entries meet airports and cities through the small destination table
    (``destinations``, or built from ``airports`` and ``cities``), which
    adaptive execution broadcasts once its real size is known; each side is
    reduced to distinct rows before the (cicid, period) join, so repeated
    records never multiply.
    """
    v = visitors_df.select(
        "cicid", "i94dt", "age", "birth_country", "residence_country", "gender", "visatype", "visa"
    ).distinct()
    e = entries_df.select(
        "cicid", "i94dt", "port_of_entry", "arrival_date", "departure_date", "state_code", "state_name"
    ).distinct()
    dest = destinations if destinations is not None else port_destinations(airports, cities)
    ea = e.join(dest, F.col("port_of_entry") == F.col("airport_code")).drop("port_of_entry")
    return ea.join(v, ["cicid", "i94dt"]).select(*BY_CITY_COLUMNS).distinct()


def reference_tables(inputs: ArrivalInputs) -> tuple[DataFrame, DataFrame]:
    """Port airports and the city table derived from the raw inputs."""
    lines = inputs.code_lines
    return (
        port_airports(inputs.airports, port_codes(lines)),
        city_table(inputs.demographics, state_codes(lines)),
    )


def destinations_of(inputs: ArrivalInputs) -> DataFrame:
    """Port airports with their city's demographics (one row per port airport
    and city, bounded by the airport list), checked small and broadcast."""
    airports, cities = reference_tables(inputs)
    return port_destinations(airports, cities)


def visitors_by_city_for(inputs: ArrivalInputs, periods: Sequence[str]) -> DataFrame:
    decoded = decoded_arrivals(inputs.arrivals, inputs.code_lines, periods)
    airports, cities = reference_tables(inputs)
    return visitors_by_city(visitors(decoded), entries(decoded), airports, cities)


# ------------------------------------------------------------------ reports

def visitors_by_type(visitors_df: DataFrame) -> DataFrame:
    """Distinct visitors (cicid, period) per visa category and visa type."""
    return visitors_df.groupBy("visa", "visatype").agg(
        F.count_distinct("cicid", "i94dt").alias("visitors")
    )


def visitors_by_country(visitors_df: DataFrame, role: str = "residence") -> DataFrame:
    """Distinct visitors per residence (or birth) country name."""
    col = {"residence": "residence_country", "birth": "birth_country"}[role]
    return visitors_df.groupBy(F.col(col).alias("country")).agg(
        F.count_distinct("cicid", "i94dt").alias("visitors")
    )


def visitors_by_destination(by_city: DataFrame) -> DataFrame:
    """Distinct visitors per entry airport and port city."""
    return by_city.groupBy("airport_code", "city").agg(
        F.count_distinct("cicid", "i94dt").alias("visitors")
    )


def destination_climate(by_city: DataFrame, temperatures: DataFrame) -> DataFrame:
    """Visitors per destination city and arrival month beside that city's
    long-run mean temperature for the month (NULL without readings)."""
    counts = by_city.groupBy("city", F.month("arrival_date").alias("month")).agg(
        F.count_distinct("cicid", "i94dt").alias("visitors")
    )
    climate = monthly_city_temperature(temperatures)
    return counts.join(climate, ["city", "month"], "left").select(
        "city", "month", "visitors", "avg_temperature"
    )


def stay_lengths(decoded: DataFrame) -> DataFrame:
    """Length of stay per visa category: arrival rows, rows with a departure
    on or after arrival, and the mean and longest stay in days."""
    days = F.datediff(from_sas_days("depdate"), from_sas_days("arrdate"))
    known = days.isNotNull() & (days >= 0)
    return decoded.groupBy("visa").agg(
        F.count(F.lit(1)).alias("arrivals"),
        F.count_if(known).alias("known_stays"),
        F.avg(F.when(known, days)).alias("avg_stay_days"),
        F.max(F.when(known, days)).alias("max_stay_days"),
    )


# ------------------------------------------------------- runs over a folder

def _inputs(spark: SparkSession, folder: str) -> ArrivalInputs:
    prepare(spark)
    return ArrivalInputs.from_folder(spark, folder)


def run_visitors(spark: SparkSession, folder: str, period: str = DEFAULT_PERIOD) -> DataFrame:
    i = _inputs(spark, folder)
    return visitors(decoded_arrivals(i.arrivals, i.code_lines, [period]))


def run_entries(spark: SparkSession, folder: str, period: str = DEFAULT_PERIOD) -> DataFrame:
    i = _inputs(spark, folder)
    return entries(decoded_arrivals(i.arrivals, i.code_lines, [period]))


def run_visitors_by_city(spark: SparkSession, folder: str, period: str = DEFAULT_PERIOD) -> DataFrame:
    return visitors_by_city_for(_inputs(spark, folder), [period])


def run_visitors_by_type(spark: SparkSession, folder: str) -> DataFrame:
    i = _inputs(spark, folder)
    return visitors_by_type(visitors(decoded_arrivals(i.arrivals, i.code_lines, YEAR_2016)))


def run_visitors_by_country(spark: SparkSession, folder: str, role: str = "residence") -> DataFrame:
    i = _inputs(spark, folder)
    return visitors_by_country(visitors(decoded_arrivals(i.arrivals, i.code_lines, YEAR_2016)), role)


def run_visitors_by_destination(spark: SparkSession, folder: str) -> DataFrame:
    return visitors_by_destination(visitors_by_city_for(_inputs(spark, folder), YEAR_2016))


def run_stay_lengths(spark: SparkSession, folder: str) -> DataFrame:
    i = _inputs(spark, folder)
    return stay_lengths(decoded_arrivals(i.arrivals, i.code_lines, YEAR_2016))


def run_destination_climate(spark: SparkSession, folder: str) -> DataFrame:
    i = _inputs(spark, folder)
    return destination_climate(visitors_by_city_for(i, YEAR_2016), i.temperatures)


# ------------------------------------------------ plain-SQL statements (DuckDB)



def _int(c: str, t: str = "INTEGER") -> str:
    return f"CAST(trunc({c}) AS {t})"


def decoded_sql(periods: Sequence[str]) -> str:
    """Decoded air arrivals of ``periods`` with their period as ``i94dt``."""
    months = ", ".join(f"({int(p[:4])}, {int(p[4:6])})" for p in periods)
    return f"""
SELECT a.*, v.visa, s.state_name, cr.country_name AS residence_country, cb.country_name AS birth_country,
       printf('%04d%02d', CAST(a.i94yr AS INTEGER), CAST(a.i94mon AS INTEGER)) AS i94dt
FROM i94_arrivals a
JOIN ({VISA_CODES_SQL}) v ON a.i94visa = v.visa_code
JOIN ({STATE_CODES_SQL}) s ON a.i94addr = s.state_code
JOIN ({COUNTRY_CODES_SQL}) cr ON a.i94res = cr.country_code
JOIN ({COUNTRY_CODES_SQL}) cb ON a.i94cit = cb.country_code
WHERE (a.i94yr, a.i94mon) IN (SELECT (y, m) FROM (VALUES {months}) t(y, m))
  AND a.i94mode IN (SELECT mode_code FROM ({MODE_CODES_SQL}) WHERE mode = 'Air')
"""


def visitors_sql(periods: Sequence[str]) -> str:
    return f"""
SELECT {_int('cicid')} AS cicid, {_int('i94bir')} AS age, occup, {_int('biryear')} AS birth_year,
       birth_country, residence_country, gender, visapost, visa, visatype, i94dt
FROM ({decoded_sql(periods)})
"""


def entries_sql(periods: Sequence[str]) -> str:
    return f"""
SELECT {_int('cicid')} AS cicid, {_int('i94yr')} AS year, {_int('i94mon')} AS month, i94port AS port_of_entry,
       DATE '1960-01-01' + {_int('arrdate')} AS arrival_date,
       DATE '1960-01-01' + {_int('depdate')} AS departure_date,
       dtadfile, entdepa, entdepd, entdepu, matflag, dtaddto, insnum, airline,
       admnum, {_int('admnum', 'BIGINT')} AS admnuml, fltno, i94addr AS state_code, state_name, i94dt
FROM ({decoded_sql(periods)})
"""


def visitors_by_city_sql(periods: Sequence[str]) -> str:
    return f"""
SELECT DISTINCT v.cicid, v.age, v.birth_country, v.residence_country, v.gender, v.visatype, v.visa, v.i94dt,
       e.arrival_date, e.departure_date, a.airport_code, a.name, a.city, e.state_code, e.state_name,
       c.population, c.median_age
FROM ({entries_sql(periods)}) e
JOIN ({visitors_sql(periods)}) v ON v.cicid = e.cicid AND v.i94dt = e.i94dt
JOIN ({PORT_AIRPORTS_SQL}) a ON a.airport_code = e.port_of_entry
JOIN ({CITY_TABLE_SQL}) c ON c.city = a.city AND c.state_code = a.state_code
"""


VISITORS_SQL = visitors_sql([DEFAULT_PERIOD])
ENTRIES_SQL = entries_sql([DEFAULT_PERIOD])
VISITORS_BY_CITY_SQL = visitors_by_city_sql([DEFAULT_PERIOD])

VISITORS_BY_TYPE_SQL = f"""
SELECT visa, visatype, count(*) AS visitors
FROM (SELECT DISTINCT visa, visatype, cicid, i94dt FROM ({visitors_sql(YEAR_2016)}))
GROUP BY visa, visatype
"""

VISITORS_BY_COUNTRY_SQL = f"""
SELECT country, count(*) AS visitors
FROM (SELECT DISTINCT residence_country AS country, cicid, i94dt FROM ({visitors_sql(YEAR_2016)}))
GROUP BY country
"""

VISITORS_BY_DESTINATION_SQL = f"""
SELECT airport_code, city, count(*) AS visitors
FROM (SELECT DISTINCT airport_code, city, cicid, i94dt FROM ({visitors_by_city_sql(YEAR_2016)}))
GROUP BY airport_code, city
"""

DESTINATION_CLIMATE_SQL = f"""
WITH counts AS (
  SELECT city, month, count(*) AS visitors
  FROM (SELECT DISTINCT city, CAST(month(arrival_date) AS INTEGER) AS month, cicid, i94dt
        FROM ({visitors_by_city_sql(YEAR_2016)}))
  GROUP BY city, month
),
climate AS (
  SELECT trim(lower(replace(City, chr(9), ''))) AS city, CAST(month(dt) AS INTEGER) AS month,
         avg(AverageTemperature) AS avg_temperature
  FROM (SELECT DISTINCT * FROM city_temperatures WHERE Country = 'United States')
  GROUP BY 1, 2
)
SELECT c.city, c.month, c.visitors, t.avg_temperature
FROM counts c LEFT JOIN climate t ON t.city = c.city AND t.month = c.month
"""

STAY_LENGTHS_SQL = f"""
SELECT visa, count(*) AS arrivals, count(*) FILTER (WHERE d >= 0) AS known_stays,
       avg(d) FILTER (WHERE d >= 0) AS avg_stay_days, CAST(max(d) FILTER (WHERE d >= 0) AS INTEGER) AS max_stay_days
FROM (SELECT visa, CAST(trunc(depdate) AS INTEGER) - CAST(trunc(arrdate) AS INTEGER) AS d
      FROM ({decoded_sql(YEAR_2016)}))
GROUP BY visa
"""
