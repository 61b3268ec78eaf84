"""What users' listening looks like over time: subscription spells, and which song follows which."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from lakeforge.functions.columns import from_epoch_ms
from lakeforge.plans.music.star import PLAY_PAGE, plays, user_id_int
from lakeforge.session import prepare
from lakeforge.sources.readers import read_table

#: Places of a session that are put in order together, so that a very long session is many tasks' work.
STRETCH = 1000


def level_runs(states: DataFrame, within: Sequence[str]) -> DataFrame:
    """Merge neighbouring rows of equal ``level`` in the order of ``ts``, adding up their plays."""
    in_order = Window.partitionBy(*within).orderBy("ts")
    begins = ~F.col("level").eqNullSafe(F.lag("level").over(in_order))
    runs = states.withColumn("_run", F.sum(begins.cast("long")).over(in_order)).groupBy(*within, "_run")
    return runs.agg(F.min("ts").alias("ts"), F.max("level").alias("level"), F.sum("plays").alias("plays")).drop("_run")


def user_level_history(log: DataFrame) -> DataFrame:
    """Each user's successive free and paid spells, with their start, their end and the plays in between.

    Levels are merged per user and day first, so only the days' few changes
    of a busy user meet in one place. The last spell has no end.
    """
    states = (
        log.where(F.col("userId") != "")
        .groupBy("userId", "ts")
        .agg(F.max("level").alias("level"), F.count_if(F.col("page") == PLAY_PAGE).alias("plays"))
        .withColumn("_day", F.to_date(from_epoch_ms("ts")))
    )
    spells = level_runs(level_runs(states, ["userId", "_day"]).drop("_day"), ["userId"])
    until = F.lead("ts").over(Window.partitionBy("userId").orderBy("ts"))
    return spells.select(
        user_id_int().alias("user_id"), "level", from_epoch_ms("ts").alias("valid_from"), from_epoch_ms(until).alias("valid_to"), "plays"
    )


def next_songs(log: DataFrame) -> DataFrame:
    """How often each song was directly followed by another one, over all sessions.

    A session is a user's plays under one session id, each counted once
    however often it was delivered. Sessions are ordered in stretches; the
    last play of a stretch is followed by the first one of the next.
    """
    session, order = ["userId", "sessionId"], ["itemInSession", "ts", "song", "artist"]
    played = (
        plays(log)
        .where((F.col("userId") != "") & F.col("song").isNotNull() & F.col("artist").isNotNull())
        .select(*session, *order)
        .distinct()
        .withColumn("_stretch", F.floor(F.col("itemInSession") / STRETCH))
    )
    play, stretch = F.struct(*order), [*session, "_stretch"]
    inside = played.select(play.alias("one"), F.lead(play).over(Window.partitionBy(*stretch).orderBy(*order)).alias("next"))
    ends = played.groupBy(*stretch).agg(F.min(play).alias("first"), F.max(play).alias("one"))
    across = ends.select("one", F.lead("first").over(Window.partitionBy(*session).orderBy("_stretch")).alias("next"))
    pairs = inside.unionByName(across).where(F.col("next").isNotNull())
    return pairs.groupBy(
        F.col("one.song").alias("song"), F.col("one.artist").alias("artist"),
        F.col("next.song").alias("next_song"), F.col("next.artist").alias("next_artist"),
    ).agg(F.count(F.lit(1)).alias("times"))


def run_user_level_history(spark: SparkSession, folder: str) -> DataFrame:
    prepare(spark)
    return user_level_history(read_table(spark, folder, "listen_log"))


def run_next_songs(spark: SparkSession, folder: str) -> DataFrame:
    prepare(spark)
    return next_songs(read_table(spark, folder, "listen_log"))


# ------------------------------------------------ plain-SQL statements (DuckDB)

USER_LEVEL_HISTORY_SQL = """
WITH s AS (
  SELECT userId, ts, max(level) AS level, count(*) FILTER (WHERE page = 'NextSong') AS plays
  FROM listen_log WHERE userId <> '' GROUP BY userId, ts),
marked AS (SELECT *, level IS DISTINCT FROM lag(level) OVER (PARTITION BY userId ORDER BY ts) AS begins FROM s),
numbered AS (SELECT *, sum(CAST(begins AS INTEGER)) OVER (PARTITION BY userId ORDER BY ts) AS run FROM marked),
spells AS (
  SELECT userId, run, min(ts) AS ts, any_value(level) AS level, CAST(sum(plays) AS BIGINT) AS plays
  FROM numbered GROUP BY userId, run)
SELECT TRY_CAST(userId AS INTEGER) AS user_id, level, make_timestamp(ts * 1000) AS valid_from,
       make_timestamp(lead(ts) OVER (PARTITION BY userId ORDER BY ts) * 1000) AS valid_to, plays
FROM spells
"""

NEXT_SONGS_SQL = """
WITH p AS (
  SELECT DISTINCT userId, sessionId, itemInSession, ts, song, artist FROM listen_log
  WHERE page = 'NextSong' AND userId <> '' AND song IS NOT NULL AND artist IS NOT NULL),
pairs AS (
  SELECT song, artist, lead(song) OVER w AS next_song, lead(artist) OVER w AS next_artist
  FROM p WINDOW w AS (PARTITION BY userId, sessionId ORDER BY itemInSession, ts, song, artist))
SELECT song, artist, next_song, next_artist, count(*) AS times
FROM pairs WHERE next_song IS NOT NULL GROUP BY ALL
"""
