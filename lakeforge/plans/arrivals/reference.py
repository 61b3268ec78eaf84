"""Reference data of the arrivals domain: port airports, cities, weather.

Cities are joined across sources through ``city_key`` (tabs removed, lower
case, trimmed) because each source spells them with its own case and spacing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from lakeforge.functions.columns import city_key, coordinates, sentence_case
from lakeforge.operators.ordering import pick_per_key
from lakeforge.plans.arrivals.codes import PORT_CODES_SQL, STATE_CODES_SQL, port_codes, state_codes
from lakeforge.session import prepare, scratch_path
from lakeforge.sources.readers import read_table
from lakeforge.sources.sinks import write_and_reload

US_COUNTRY = "United States"


def port_airports(airports: DataFrame, ports: DataFrame) -> DataFrame:
    """Open US airports whose IATA code is a port of entry.

    City and state come from the port dictionary, not from the airport row.
    """
    open_us = airports.where(
        (F.col("iso_country") == "US")
        & (F.col("type") != "closed")
        & F.col("iata_code").isNotNull()
        & (F.col("iata_code") != "null")
    )
    p = ports.select(
        F.col("port_code").alias("iata_code"),
        F.col("city").alias("port_city"),
        F.col("state_code"),
        F.col("state_name"),
    )
    joined = open_us.join(p, "iata_code")
    xy = coordinates("coordinates", ("latitude", "longitude"))
    return joined.select(
        "ident",
        F.col("iata_code").alias("airport_code"),
        "type",
        "name",
        "gps_code",
        "local_code",
        xy["latitude"].alias("latitude"),
        xy["longitude"].alias("longitude"),
        "state_code",
        city_key("port_city").alias("city"),
        "state_name",
    )


# City measures by which one of a city's race rows is picked, in this order.
CITY_MEASURES = [
    "total_population", "median_age", "male_population", "female_population",
    "number_of_veterans", "foreign_born", "average_household_size",
]


def city_rows(demographics: DataFrame, key: list[str]) -> DataFrame:
    """One demographics row per city ``key``: its race row with the greatest
    total population, then the greatest median age and other measures. A NULL
    measure comes last, so the pick doesn't depend on the order of the rows."""
    return pick_per_key(demographics, key, [(measure, "desc") for measure in CITY_MEASURES])


def city_table(demographics: DataFrame, states: DataFrame) -> DataFrame:
    """US cities in known states with median age and population, one row per
    (state_code, city), race rows collapsed."""
    known = states.select("state_code", F.col("state_name").alias("dict_state_name"))
    rows = demographics.join(known, "state_code").withColumn("city", city_key("city_name"))
    one = city_rows(rows, ["state_code", "city"])
    return one.select(
        "state_code",
        "city",
        "median_age",
        F.col("total_population").alias("population"),
        F.col("dict_state_name").alias("state_name"),
    )


def us_weather(temperatures: DataFrame) -> DataFrame:
    """United States monthly readings with date parts; repeats and NULL readings kept."""
    us = temperatures.where(F.col("Country") == US_COUNTRY)
    return us.select(
        F.col("dt").alias("date"),
        F.year("dt").alias("year"),
        F.month("dt").alias("month"),
        F.dayofmonth("dt").alias("day_of_month"),
        F.col("AverageTemperature").alias("average_temperature"),
        F.col("AverageTemperatureUncertainty").alias("average_temperature_uncertainty"),
        sentence_case("City").alias("city"),
        F.col("Latitude").alias("latitude"),
        F.col("Longitude").alias("longitude"),
    )


def distinct_us_readings(temperatures: DataFrame) -> DataFrame:
    """United States readings with identical repeated rows counted once."""
    return temperatures.where(F.col("Country") == US_COUNTRY).distinct()


def city_climate(temperatures: DataFrame) -> DataFrame:
    """Mean temperature per US city location and calendar month over all years."""
    us = distinct_us_readings(temperatures)
    return us.groupBy(
        city_key("City").alias("city_key"),
        F.col("Latitude").alias("latitude"),
        F.col("Longitude").alias("longitude"),
        F.month("dt").alias("month"),
    ).agg(
        F.avg("AverageTemperature").alias("avg_temperature"),
        F.avg("AverageTemperatureUncertainty").alias("avg_uncertainty"),
        F.count("AverageTemperature").alias("readings"),
    )


def monthly_city_temperature(temperatures: DataFrame) -> DataFrame:
    """Mean temperature per US city key and calendar month, all locations and years."""
    us = distinct_us_readings(temperatures)
    return us.groupBy(city_key("City").alias("city"), F.month("dt").alias("month")).agg(
        F.avg("AverageTemperature").alias("avg_temperature")
    )


# ------------------------------------------------------- runs over a folder

def run_port_airports(spark: SparkSession, folder: str) -> DataFrame:
    prepare(spark)
    lines = read_table(spark, folder, "code_lines")
    return port_airports(read_table(spark, folder, "airport_rows"), port_codes(lines))


def run_city_table(spark: SparkSession, folder: str) -> DataFrame:
    prepare(spark)
    lines = read_table(spark, folder, "code_lines")
    return city_table(read_table(spark, folder, "city_demographics"), state_codes(lines))


def run_us_weather(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """US weather rows, written partitioned by month (replacing an earlier
    version) and read back."""
    prepare(spark)
    out = out or scratch_path(spark, "weather")
    return write_and_reload(us_weather(read_table(spark, folder, "city_temperatures")), out, ["month"])


def run_city_climate(spark: SparkSession, folder: str) -> DataFrame:
    prepare(spark)
    return city_climate(read_table(spark, folder, "city_temperatures"))


# ------------------------------------------------ plain-SQL statements (DuckDB)



def _city_key_sql(c: str) -> str:
    return f"trim(lower(replace({c}, chr(9), '')))"


PORT_AIRPORTS_SQL = f"""
WITH ports AS ({PORT_CODES_SQL})
SELECT a.ident, a.iata_code AS airport_code, a.type, a.name, a.gps_code, a.local_code,
       TRY_CAST(trim(split_part(a.coordinates, ',', 1)) AS DOUBLE) AS latitude,
       TRY_CAST(trim(CASE WHEN strpos(a.coordinates, ',') > 0
                          THEN substr(a.coordinates, strpos(a.coordinates, ',') + 1) END) AS DOUBLE) AS longitude,
       p.state_code, {_city_key_sql('p.city')} AS city, p.state_name
FROM airport_rows a JOIN ports p ON p.port_code = a.iata_code
WHERE a.iso_country = 'US' AND a.type <> 'closed' AND a.iata_code IS NOT NULL AND a.iata_code <> 'null'
"""

CITY_TABLE_SQL = f"""
WITH states AS ({STATE_CODES_SQL}),
rows AS (
  SELECT d.*, s.state_name AS dict_state_name, {_city_key_sql('d.city_name')} AS city
  FROM city_demographics d JOIN states s ON s.state_code = d.state_code
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY state_code, city
                               ORDER BY total_population DESC NULLS LAST, median_age DESC NULLS LAST,
                                 male_population DESC NULLS LAST, female_population DESC NULLS LAST,
                                 number_of_veterans DESC NULLS LAST, foreign_born DESC NULLS LAST,
                                 average_household_size DESC NULLS LAST) AS rn
  FROM rows
)
SELECT state_code, city, median_age, total_population AS population, dict_state_name AS state_name
FROM ranked WHERE rn = 1
"""

US_WEATHER_SQL = """
SELECT dt AS date, CAST(year(dt) AS INTEGER) AS year, CAST(month(dt) AS INTEGER) AS month,
       CAST(day(dt) AS INTEGER) AS day_of_month,
       AverageTemperature AS average_temperature,
       AverageTemperatureUncertainty AS average_temperature_uncertainty,
       upper(substr(City, 1, 1)) || lower(substr(City, 2)) AS city,
       Latitude AS latitude, Longitude AS longitude
FROM city_temperatures WHERE Country = 'United States'
"""

CITY_CLIMATE_SQL = f"""
SELECT {_city_key_sql('City')} AS city_key, Latitude AS latitude, Longitude AS longitude,
       CAST(month(dt) AS INTEGER) AS month,
       avg(AverageTemperature) AS avg_temperature,
       avg(AverageTemperatureUncertainty) AS avg_uncertainty,
       count(AverageTemperature) AS readings
FROM (SELECT DISTINCT * FROM city_temperatures WHERE Country = 'United States')
GROUP BY 1, 2, 3, 4
"""
