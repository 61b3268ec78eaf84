"""Running usage figures per clock hour, kept up to date from the activity log.

The log is read as a file stream. Each micro-batch leaves its events and plays
per hour and user in ``counts``, in a folder of its own for every day it has
rows of. The hourly table is then written anew for these days only, from all
that batches have counted there. So exact user counts need no growing stream
state, a row counts in its hour however late it comes, and a batch that runs
again after a stop replaces what it had written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from lakeforge.functions.columns import from_epoch_ms
from lakeforge.plans.music.star import PLAY_PAGE
from lakeforge.session import prepare, scratch_path
from lakeforge.sources.readers import stream_table, table_exists
from lakeforge.sources.schemas import LISTEN_LOG
from lakeforge.sources.sinks import write_period

COUNTS = "hour_start timestamp, user_id string, events bigint, plays bigint, day date, batch bigint"
USAGE = "hour_start timestamp, events bigint, plays bigint, users bigint"


def counts_by_user(log: DataFrame) -> DataFrame:
    """Events and plays of each user in each hour; events without a time have no hour and are left out."""
    hour = F.date_trunc("hour", from_epoch_ms("ts")).alias("hour_start")
    return log.where(F.col("ts").isNotNull()).groupBy(hour, F.col("userId").alias("user_id")).agg(
        F.count(F.lit(1)).alias("events"), F.count_if(F.col("page") == PLAY_PAGE).alias("plays")
    )


def hourly_usage(counts: DataFrame) -> DataFrame:
    """Events, plays and distinct users per hour; logged-out events have no user."""
    user = F.when(F.col("user_id") != "", F.col("user_id"))
    return counts.groupBy("hour_start").agg(
        F.sum("events").alias("events"), F.sum("plays").alias("plays"), F.count_distinct(user).alias("users")
    )


def hourly_usage_stream(
    spark: SparkSession, log: DataFrame, out: str, checkpoint: str
) -> DataFrame:
    """Count what the stream ``log`` brings, then stop; returns the hourly table.

    The next run with the same ``out`` and ``checkpoint`` goes on where this
    one ended, also after a failure.
    """
    prepare(spark)

    def count_batch(batch: DataFrame, number: int) -> None:
        new = counts_by_user(batch).withColumns({"day": F.to_date("hour_start"), "batch": F.lit(number).cast("long")}).persist()
        days = [str(row.day) for row in new.select("day").distinct().collect()]
        if days:
            write_period(new, f"{out}/counts", ["day", "batch"])
            touched = spark.read.schema(COUNTS).option("basePath", f"{out}/counts").parquet(*[f"{out}/counts/day={d}" for d in days])
            write_period(hourly_usage(touched).withColumn("day", F.to_date("hour_start")), f"{out}/usage", "day")
        new.unpersist()

    query = log.writeStream.foreachBatch(count_batch).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if not table_exists(spark, f"{out}/usage"):
        return spark.createDataFrame([], USAGE)
    return spark.read.schema(f"{USAGE}, day date").parquet(f"{out}/usage").drop("day")


def run_hourly_usage_stream(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Usage figures of the whole activity log of ``folder``, read as a stream."""
    out = out or scratch_path(spark, "hourly_usage")
    return hourly_usage_stream(spark, stream_table(spark, folder, "listen_log", LISTEN_LOG), out, f"{out}/_checkpoint")


HOURLY_USAGE_SQL = """
SELECT date_trunc('hour', make_timestamp(ts * 1000)) AS hour_start, count(*) AS events,
       count(*) FILTER (WHERE page = 'NextSong') AS plays, count(DISTINCT nullif(userId, '')) AS users
FROM listen_log GROUP BY 1
"""
