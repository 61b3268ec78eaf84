"""Quality job on arrivals: records with a fault are set apart with all their reasons."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from lakeforge.plans.arrivals.monthly import period_of
from lakeforge.plans.arrivals.profile import ARRIVAL_CODES_SQL, UNKNOWN_ARRIVAL_CODES_SQL, arrival_codes, known_codes
from lakeforge.session import cut_lineage, prepare, scratch_path
from lakeforge.sources.readers import read_table
from lakeforge.sources.sinks import write_partitioned, write_table

KEY = ["cicid", "i94yr", "i94mon"]


def with_reasons(arrivals: DataFrame, lines: DataFrame) -> DataFrame:
    """Distinct arrival records with the ``reasons`` to doubt them, in ascending order.

    ``superseded``: another record with the key departs later, or at all.
    ``conflict``: another record with the key has the same departure. The
    others name codes without an entry in their dictionary. Departures are
    counted per key first, so only the few keys with several records are
    joined back.
    """
    records = arrivals.distinct()
    latest = F.max("depdate").over(Window.partitionBy(*KEY))
    departures = records.groupBy(*KEY, "depdate").agg(F.count(F.lit(1)).alias("_n")).select(
        *[F.col(c).alias(f"_{c}") for c in (*KEY, "depdate")],
        (F.col("_n") > 1).alias("_conflict"),
        (latest.isNotNull() & (F.col("depdate").isNull() | (F.col("depdate") < latest))).alias("_superseded"),
    )
    repeated = departures.where("_conflict OR _superseded")
    judged = records.join(repeated, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in (*KEY, "depdate")], "left")
    reasons = [F.when(F.col(f"_{name}"), name) for name in ("conflict", "superseded")]
    known = known_codes(lines)
    for name, code in arrival_codes().items():
        entries = known.where(F.col("code_type") == name).select(F.col("code").alias(f"_{name}"))
        judged = judged.join(entries, code == F.col(f"_{name}"), "left")
        reasons.append(F.when(code.isNotNull() & F.col(f"_{name}").isNull(), name))
    return judged.select(*arrivals.columns, F.array_sort(F.array_compact(F.array(*reasons))).alias("reasons"))


def arrivals_quality_job(arrivals: DataFrame, lines: DataFrame, out: str) -> DataFrame:
    """Write accepted and quarantined records under ``out``; returns the quarantined ones with their reasons."""
    judged = cut_lineage(with_reasons(arrivals, lines))
    sound = F.size("reasons") == 0
    write_partitioned(judged.where(sound).drop("reasons").withColumn("period", period_of()), f"{out}/accepted", ["period"])
    quarantined = write_table(judged.where(~sound), f"{out}/quarantined")
    return arrivals.sparkSession.read.parquet(quarantined).select(
        F.col("cicid").cast("int").alias("cicid"), F.col("i94yr").cast("int").alias("year"), F.col("i94mon").cast("int").alias("month"), "reasons"
    )


def run_arrivals_quality_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    prepare(spark)
    arrivals, lines = (read_table(spark, folder, name) for name in ("i94_arrivals", "code_lines"))
    return arrivals_quality_job(arrivals, lines, out or scratch_path(spark, "arrivals_quality"))


_CODE_REASONS = ", ".join(
    f"CASE WHEN {code} IN (SELECT code FROM unknown WHERE code_type = '{name}') THEN '{name}' END" for name, code in ARRIVAL_CODES_SQL.items()
)
ARRIVALS_QUALITY_JOB_SQL = f"""
WITH unknown AS ({UNKNOWN_ARRIVAL_CODES_SQL}),
judged AS (
  SELECT *, count(*) OVER (PARTITION BY cicid, i94yr, i94mon, depdate) AS same,
         max(depdate) OVER (PARTITION BY cicid, i94yr, i94mon) AS latest
  FROM (SELECT DISTINCT * FROM i94_arrivals)),
reasoned AS (
  SELECT CAST(cicid AS INTEGER) AS cicid, CAST(i94yr AS INTEGER) AS year, CAST(i94mon AS INTEGER) AS month,
         list_sort(list_filter([CASE WHEN same > 1 THEN 'conflict' END,
           CASE WHEN depdate < latest OR (depdate IS NULL AND latest IS NOT NULL) THEN 'superseded' END, {_CODE_REASONS}],
           lambda x: x IS NOT NULL)) AS reasons
  FROM judged)
SELECT * FROM reasoned WHERE len(reasons) > 0
"""
