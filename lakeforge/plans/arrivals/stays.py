"""Who is in the country: visitors present per day and state, and those who stay too long."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from lakeforge.functions.columns import from_sas_days
from lakeforge.operators.ordering import pick_per_key
from lakeforge.plans.arrivals.codes import COUNTRY_CODES_SQL, country_codes
from lakeforge.plans.arrivals.star import CLEAN_ARRIVALS_SQL, clean_arrivals
from lakeforge.session import prepare
from lakeforge.sources.readers import read_table

AIR = 1


def overstays(arrivals: DataFrame, lines: DataFrame) -> DataFrame:
    """Visitors who left late or have no departure, per country of residence and visa type.

    The last permitted day is ``dtaddto`` where it is a date (MMDDYYYY);
    records without one are left out. Of several records of one arrival the
    one that departs last counts.
    """
    last = pick_per_key(arrivals, ["cicid", "i94yr", "i94mon"], [("depdate", "desc"), "dtaddto", "i94res", "visatype"])
    until = F.when(F.col("dtaddto").rlike("^[0-9]{8}$"), F.try_to_timestamp("dtaddto", F.lit("MMddyyyy"))).cast("date")
    names = country_codes(lines).groupBy(F.col("country_code").alias("resident_country")).agg(F.min("country_name").alias("country_name"))
    return (
        last.withColumn("_until", until)
        .where(F.col("_until").isNotNull())
        .groupBy(F.col("i94res").try_cast("int").alias("resident_country"), F.col("visatype").alias("visa_type"))
        .agg(
            F.count(F.lit(1)).alias("admitted"),
            F.count_if(from_sas_days("depdate") > F.col("_until")).alias("left_late"),
            F.count_if(F.col("depdate").isNull()).alias("no_departure"),
        )
        .join(names, "resident_country", "left")
        .select("resident_country", "country_name", "visa_type", "admitted", "left_late", "no_departure")
    )


def visitors_present(clean: DataFrame) -> DataFrame:
    """Air visitors in each state on every day, arrival and departure days included.

    Stays aren't spread over their days. Arrivals and departures are counted
    per state and day; running totals over these give who is present, also on
    the days up to the next change.
    """
    stays = clean.where((F.col("mode") == AIR) & (F.col("departure_date") >= F.col("arrival_date")))
    state, one, none = F.col("arrival_address").alias("state"), F.lit(1), F.lit(0)
    changes = stays.select(state, F.col("arrival_date").alias("day"), one.alias("came"), none.alias("left")).unionByName(
        stays.select(state, F.col("departure_date").alias("day"), none.alias("came"), one.alias("left"))
    )
    daily = changes.groupBy("state", "day").agg(F.sum("came").alias("arrivals"), F.sum("left").alias("departures"))
    in_order = Window.partitionBy("state").orderBy("day")
    present = F.sum(F.col("arrivals") - F.col("departures")).over(in_order) + F.col("departures")
    until = F.coalesce(F.date_sub(F.lead("day").over(in_order), 1), "day")
    known = daily.select("state", "day", until.alias("_until"), present.alias("present"), "arrivals", "departures")
    days = known.withColumn("_day", F.explode(F.sequence("day", "_until")))
    changed = F.col("_day") == F.col("day")
    return days.select(
        F.col("_day").alias("day"), "state",
        F.when(changed, F.col("present")).otherwise(F.col("present") - F.col("departures")).alias("present"),
        *[F.when(changed, F.col(c)).otherwise(F.lit(0)).cast("bigint").alias(c) for c in ("arrivals", "departures")],
    ).where("present > 0")


def run_overstays(spark: SparkSession, folder: str) -> DataFrame:
    prepare(spark)
    return overstays(read_table(spark, folder, "i94_arrivals"), read_table(spark, folder, "code_lines"))


def run_visitors_present(spark: SparkSession, folder: str) -> DataFrame:
    prepare(spark)
    return visitors_present(clean_arrivals(read_table(spark, folder, "i94_arrivals")))


# ------------------------------------------------ plain-SQL statements (DuckDB)

OVERSTAYS_SQL = f"""
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY cicid, i94yr, i94mon ORDER BY depdate DESC NULLS LAST, dtaddto ASC NULLS FIRST,
                               i94res ASC NULLS FIRST, visatype ASC NULLS FIRST) AS rn FROM i94_arrivals),
d AS (
  SELECT CAST(trunc(i94res) AS INTEGER) AS resident_country, visatype AS visa_type, depdate,
         CASE WHEN regexp_full_match(dtaddto, '[0-9]{{8}}') THEN CAST(try_strptime(dtaddto, '%m%d%Y') AS DATE) END AS last_day
  FROM r WHERE rn = 1)
SELECT d.resident_country, any_value(c.country_name) AS country_name, visa_type, count(*) AS admitted,
       count(*) FILTER (WHERE DATE '1960-01-01' + CAST(trunc(depdate) AS INTEGER) > last_day) AS left_late,
       count(*) FILTER (WHERE depdate IS NULL) AS no_departure
FROM d LEFT JOIN (SELECT country_code, min(country_name) AS country_name FROM ({COUNTRY_CODES_SQL}) GROUP BY 1) c
  ON c.country_code = d.resident_country
WHERE last_day IS NOT NULL GROUP BY d.resident_country, visa_type
"""

VISITORS_PRESENT_SQL = f"""
WITH s AS (
  SELECT arrival_address AS state, arrival_date AS a, departure_date AS d FROM ({CLEAN_ARRIVALS_SQL})
  WHERE mode = 1 AND departure_date >= arrival_date),
days AS (SELECT state, a, d, CAST(unnest(generate_series(a, d, INTERVAL 1 DAY)) AS DATE) AS day FROM s)
SELECT day, state, count(*) AS present, count(*) FILTER (WHERE a = day) AS arrivals, count(*) FILTER (WHERE d = day) AS departures
FROM days GROUP BY day, state
"""
