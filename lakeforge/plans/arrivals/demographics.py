"""State-level demographics from per-city, per-race rows.

City measures repeat on every race row of a city; both summaries first
reduce them to one row per city so a city is counted once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from lakeforge.plans.arrivals.reference import city_rows
from lakeforge.session import prepare
from lakeforge.sources.readers import read_table

POPULATIONS = ["total_population", "male_population", "female_population", "number_of_veterans", "foreign_born"]


def _cities(demographics: DataFrame, key: list[str], grain: str) -> DataFrame:
    if grain == "city":
        return city_rows(demographics, key)
    if grain == "row":
        return demographics
    raise ValueError(f"unknown grain {grain!r}; use 'city' or 'row'")


def state_demographics(demographics: DataFrame, grain: str = "city") -> DataFrame:
    """Per state: population sums and mean median age and household size
    (2 places); states with an all-NULL measure are dropped.

    ``grain="city"`` counts each city once; ``grain="row"`` sums every race
    row as it stands, which counts a city's measures once per race row.
    """
    cities = _cities(demographics, ["city_name", "state_code", "state_name"], grain)
    per_state = cities.groupBy("state_code", F.col("state_name").alias("state")).agg(
        F.round(F.avg("median_age"), 2).alias("median_age"),
        *[F.sum(c).cast("bigint").alias(c) for c in POPULATIONS],
        F.round(F.avg("average_household_size"), 2).alias("average_household_size"),
    )
    return per_state.dropna(how="any").select(
        "state_code", "state", "median_age", *POPULATIONS, "average_household_size"
    )


def state_summary(demographics: DataFrame, grain: str = "city") -> DataFrame:
    """Per state name: exact median of city median ages, population sums,
    mean household size, race count total and sorted race and city lists.
    ``grain`` is as for ``state_demographics``."""
    cities = _cities(demographics, ["city_name", "state_name"], grain)
    per_city = cities.groupBy(F.col("state_name").alias("state")).agg(
        F.median("median_age").alias("median_age"),
        *[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in POPULATIONS],
        F.avg("average_household_size").alias("average_household_size"),
    )
    per_row = demographics.groupBy(F.col("state_name").alias("state")).agg(
        F.coalesce(F.sum("race_count"), F.lit(0)).cast("bigint").alias("race_count"),
        F.sort_array(F.collect_list("race")).alias("races"),
        F.sort_array(F.collect_list("city_name")).alias("cities"),
    )
    return per_city.join(per_row, "state").select(
        "state", "median_age", "male_population", "female_population", "total_population",
        "number_of_veterans", "foreign_born", "average_household_size", "race_count", "races", "cities",
    )


def run_state_demographics(spark: SparkSession, folder: str) -> DataFrame:
    prepare(spark)
    return state_demographics(read_table(spark, folder, "city_demographics"))


def run_state_summary(spark: SparkSession, folder: str) -> DataFrame:
    prepare(spark)
    return state_summary(read_table(spark, folder, "city_demographics"))


# ------------------------------------------------ plain-SQL statements (DuckDB)

def _city_rows_sql(key: str) -> str:
    return f"""
SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY {key}
                               ORDER BY total_population DESC NULLS LAST, median_age DESC NULLS LAST,
                                 male_population DESC NULLS LAST, female_population DESC NULLS LAST,
                                 number_of_veterans DESC NULLS LAST, foreign_born DESC NULLS LAST,
                                 average_household_size DESC NULLS LAST) AS rn
  FROM city_demographics) WHERE rn = 1
"""


STATE_DEMOGRAPHICS_SQL = f"""
SELECT * FROM (
  SELECT state_code, state_name AS state, round(avg(median_age), 2) AS median_age,
         CAST(sum(total_population) AS BIGINT) AS total_population,
         CAST(sum(male_population) AS BIGINT) AS male_population,
         CAST(sum(female_population) AS BIGINT) AS female_population,
         CAST(sum(number_of_veterans) AS BIGINT) AS number_of_veterans,
         CAST(sum(foreign_born) AS BIGINT) AS foreign_born,
         round(avg(average_household_size), 2) AS average_household_size
  FROM ({_city_rows_sql('city_name, state_code, state_name')})
  GROUP BY state_code, state_name)
WHERE state_code IS NOT NULL AND state IS NOT NULL AND median_age IS NOT NULL AND total_population IS NOT NULL
  AND male_population IS NOT NULL AND female_population IS NOT NULL AND number_of_veterans IS NOT NULL
  AND foreign_born IS NOT NULL AND average_household_size IS NOT NULL
"""

STATE_SUMMARY_SQL = f"""
WITH cities AS (
  SELECT state_name AS state, median(median_age) AS median_age,
         CAST(coalesce(sum(male_population), 0) AS BIGINT) AS male_population,
         CAST(coalesce(sum(female_population), 0) AS BIGINT) AS female_population,
         CAST(coalesce(sum(total_population), 0) AS BIGINT) AS total_population,
         CAST(coalesce(sum(number_of_veterans), 0) AS BIGINT) AS number_of_veterans,
         CAST(coalesce(sum(foreign_born), 0) AS BIGINT) AS foreign_born,
         avg(average_household_size) AS average_household_size
  FROM ({_city_rows_sql('city_name, state_name')}) GROUP BY state_name
),
all_rows AS (
  SELECT state_name AS state, CAST(coalesce(sum(race_count), 0) AS BIGINT) AS race_count,
         list_sort(list(race) FILTER (WHERE race IS NOT NULL)) AS races,
         list_sort(list(city_name) FILTER (WHERE city_name IS NOT NULL)) AS cities
  FROM city_demographics GROUP BY state_name
)
SELECT c.state, c.median_age, c.male_population, c.female_population, c.total_population,
       c.number_of_veterans, c.foreign_born, c.average_household_size, r.race_count, r.races, r.cities
FROM cities c JOIN all_rows r ON r.state = c.state
"""
