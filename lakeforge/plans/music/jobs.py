"""Whole music jobs: read the raw sources, build the star, write, check.

Three whole loads are offered. ``default`` is the sound build (one matched song per
play, repeatable ids). ``lake`` writes a partitioned Parquet lake with a
fanning left join. ``warehouse`` stages typed tables first and joins events
to songs on title and artist only. Loads that merge into standing tables are
in ``standing_star``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from lakeforge.functions.columns import from_epoch_ms
from lakeforge.operators.keys import consecutive_ids
from lakeforge.operators.quality import check_not_empty, count_rows, enforce
from lakeforge.plans.music.star import (
    ARTISTS_DIMENSION_SQL,
    SONGPLAY_COLUMNS,
    SONGPLAYS_FACT_SQL,
    SONGS_DIMENSION_SQL,
    TIME_DIMENSION_SQL,
    USERS_DIMENSION_SQL,
    artists_dimension,
    log_staging,
    plays,
    song_staging,
    songplays_fact,
    songs_dimension,
    time_dimension,
    time_rows,
    user_id_int,
    users_dimension,
)
from lakeforge.session import prepare, run_together, scratch_path
from lakeforge.sources.readers import scan_tree, table_path
from lakeforge.sources.schemas import LISTEN_LOG, SONG_RECORDS
from lakeforge.sources.sinks import write_partitioned, write_small_folders, write_table


def read_source(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "json") -> DataFrame:
    """Every ``fmt`` file under ``path`` at any depth, read with ``schema``."""
    return scan_tree(spark, path, f"*.{fmt}", fmt=fmt, schema=schema)


def _report(spark: SparkSession, written: dict[str, str]) -> DataFrame:
    """Row counts of written tables, read back; fails if any is empty."""
    tables = {name: spark.read.parquet(path) for name, path in written.items()}
    return check_not_empty(tables).select("table_name", "rows")


def _song_plays_out(fact: DataFrame) -> DataFrame:
    return fact.select(*SONGPLAY_COLUMNS)


# ------------------------------------------------------------------ default

def music_star_default_job(
    spark: SparkSession, song_source: str, log_source: str, out: str, fmt: str = "json"
) -> DataFrame:
    """Build and write songs, artists, users, time and songplays; check them.

    Returns one row per written table with its row count. Every table is a
    whole replacement and every id is derived from the data, so running the
    job twice on the same input leaves the same tables.
    """
    prepare(spark)
    records = read_source(spark, song_source, SONG_RECORDS, fmt)
    log = read_source(spark, log_source, LISTEN_LOG, fmt)
    written = run_together({
        "songs": lambda: write_partitioned(songs_dimension(records), f"{out}/songs", ["year"]),
        "artists": lambda: write_table(artists_dimension(records), f"{out}/artists"),
        "users": lambda: write_table(users_dimension(log), f"{out}/users"),
        "time": lambda: write_partitioned(time_dimension(log), f"{out}/time", ["year", "month"]),
        "songplays": lambda: write_partitioned(
            _song_plays_out(songplays_fact(log, records)), f"{out}/songplays", ["year", "month"]
        ),
    })
    return _report(spark, written)


# --------------------------------------------------------------------- lake

def lake_users(log: DataFrame) -> DataFrame:
    """Users of all plays at a time that is some user's latest, repeats included."""
    user_plays = plays(log).where(F.col("userId") != "")
    latest = user_plays.groupBy("userId").agg(F.max("ts").alias("ts"))
    return user_plays.join(latest.select("ts"), "ts", "left_semi").select(
        user_id_int().alias("user_id"),
        F.col("firstName").alias("first_name"),
        F.col("lastName").alias("last_name"),
        "gender",
        "level",
    )


def lake_songplays(log: DataFrame, records: DataFrame) -> DataFrame:
    """Plays left-joined to every distinct catalog record with equal title,
    artist name and duration; ids are unique, values open."""
    catalog = records.select("song_id", "artist_id", "title", "artist_name", "duration").distinct()
    p = plays(log)
    joined = p.join(
        catalog,
        (p.song == catalog.title) & (p.artist == catalog.artist_name) & (p.length == catalog.duration),
        "left",
    )
    start = from_epoch_ms("ts")
    return joined.select(
        F.monotonically_increasing_id().alias("songplay_id"),
        start.alias("start_time"),
        user_id_int().alias("user_id"),
        "level", "song_id", "artist_id",
        F.col("sessionId").alias("session_id"),
        "location",
        F.col("userAgent").alias("user_agent"),
        F.year(start).alias("year"),
        F.month(start).alias("month"),
    )


def write_music_star_lake(
    spark: SparkSession, song_source: str, log_source: str, out: str, fmt: str = "json"
) -> DataFrame:
    """Write the five star tables as a partitioned Parquet lake; returns the
    row count of each table as written, and fails if one is empty."""
    prepare(spark)
    records = read_source(spark, song_source, SONG_RECORDS, fmt)
    log = read_source(spark, log_source, LISTEN_LOG, fmt)
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Written one after another: the songs layout (one directory per year and
    # artist, many tiny files) needs every task slot for its parallel writers.
    songs = write_small_folders(songs_dimension(records), f"{out}/songs", ["year", "artist_id"], tasks)
    written = {
        "artists": write_table(artists_dimension(records), f"{out}/artists"),
        "users": write_table(lake_users(log), f"{out}/users"),
        "time": write_partitioned(time_rows(plays(log).select(from_epoch_ms("ts").alias("start_time"))), f"{out}/time", ["year", "month"]),
        "songplays": write_partitioned(lake_songplays(log, records), f"{out}/songplays", ["year", "month"]),
    }
    counted = spark.createDataFrame([("songs", songs, songs > 0)], "table_name string, rows long, passed boolean")
    others = count_rows({name: spark.read.parquet(path) for name, path in written.items()})
    return enforce(counted.unionByName(others), "table_name", "empty or missing tables").select("table_name", "rows")


def music_star_lake_job(
    spark: SparkSession, song_source: str, log_source: str, out: str, fmt: str = "json"
) -> DataFrame:
    """Write the lake and return the play fact as written."""
    write_music_star_lake(spark, song_source, log_source, out, fmt)
    fact = spark.read.parquet(f"{out}/songplays")
    return fact.select(
        *[F.col(c).cast("int").alias(c) if c in ("year", "month") else F.col(c) for c in SONGPLAY_COLUMNS]
    )


# ---------------------------------------------------------------- warehouse

def warehouse_songplays(events: DataFrame, songs: DataFrame) -> DataFrame:
    """Every staged event (any page) joined to every distinct staged song with
    equal title and artist name; unmatched events are dropped."""
    catalog = songs.select("song_id", "artist_id", "title", "artist_name").distinct()
    joined = events.join(
        catalog, (events.song == catalog.title) & (events.artist == catalog.artist_name), "inner"
    )
    rows = joined.select(
        "start_time", "user_id", "level", "song_id", "artist_id", "session_id", "location", "user_agent"
    )
    numbered = consecutive_ids(rows, "songplay_id", start=0)
    return numbered.select(
        "songplay_id", "start_time", "user_id", "level", "song_id", "artist_id",
        "session_id", "location", "user_agent",
    )


def music_star_warehouse_job(
    spark: SparkSession, song_source: str, log_source: str, out: str, fmt: str = "json"
) -> DataFrame:
    """Stage the log and songs into typed tables, then build the star set-wise
    from staging. Returns the play fact as written."""
    prepare(spark)
    staged_events = write_table(log_staging(read_source(spark, log_source, LISTEN_LOG, fmt)), f"{out}/staging_events")
    staged_songs = write_table(song_staging(read_source(spark, song_source, SONG_RECORDS, fmt)), f"{out}/staging_songs")
    events = spark.read.parquet(staged_events)
    songs = spark.read.parquet(staged_songs)
    event_users = events.where(F.col("page") == "NextSong")
    latest_ts = event_users.groupBy("user_id").agg(F.max("ts").alias("ts"))
    users = (
        event_users.join(latest_ts, ["user_id", "ts"], "left_semi")
        .where(F.col("user_id").isNotNull())
        .select("user_id", "first_name", "last_name", "gender", "level")
        .distinct()
    )
    times = time_rows(events.select("start_time").distinct(), convention="sunday0")
    song_rows = songs.where(F.col("song_id").isNotNull()).select("song_id", "title", "artist_id", "year", "duration")
    written = run_together({
        "songs": lambda: write_table(song_rows.distinct(), f"{out}/songs"),
        "artists": lambda: write_table(artists_dimension(songs), f"{out}/artists"),
        "users": lambda: write_table(users, f"{out}/users"),
        "time": lambda: write_table(times, f"{out}/time"),
        "songplays": lambda: write_table(warehouse_songplays(events, songs), f"{out}/songplays"),
    })
    _report(spark, written)
    return spark.read.parquet(written["songplays"])


# ------------------------------------------------------- runs over a folder

def run_music_star_default_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    out = out or scratch_path(spark, "music_star_default")
    return music_star_default_job(
        spark, table_path(folder, "song_records"), table_path(folder, "listen_log"), out, fmt="parquet"
    )


def run_music_star_lake_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    out = out or scratch_path(spark, "music_star_lake")
    return music_star_lake_job(
        spark, table_path(folder, "song_records"), table_path(folder, "listen_log"), out, fmt="parquet"
    )


def run_music_star_lake_job_tables(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Row counts of the five tables that the lake job has written."""
    out = out or scratch_path(spark, "music_star_lake")
    return write_music_star_lake(
        spark, table_path(folder, "song_records"), table_path(folder, "listen_log"), out, fmt="parquet"
    )


def run_music_star_warehouse_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    out = out or scratch_path(spark, "music_star_warehouse")
    return music_star_warehouse_job(
        spark, table_path(folder, "song_records"), table_path(folder, "listen_log"), out, fmt="parquet"
    )


def run_song_staging(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Compact the song records into one typed Parquet table and return it."""
    prepare(spark)
    out = out or scratch_path(spark, "song_staging")
    records = read_source(spark, table_path(folder, "song_records"), SONG_RECORDS, "parquet")
    # The rebalance hint lets adaptive execution pack rows into a few files of
    # the advisory size instead of one file per input file.
    path = write_table(song_staging(records).hint("rebalance"), out)
    return spark.read.parquet(path)


# ------------------------------------------------ plain-SQL statements (DuckDB)


SONG_STAGING_SQL = f"SELECT {', '.join(f.name for f in SONG_RECORDS.fields)} FROM song_records"

MUSIC_STAR_LAKE_JOB_TABLES_SQL = """
WITH p AS (SELECT * FROM listen_log WHERE page = 'NextSong'),
latest AS (SELECT max(ts) AS ts FROM p WHERE userId <> '' GROUP BY userId),
catalog AS (SELECT DISTINCT song_id, artist_id, title, artist_name, duration FROM song_records)
SELECT 'songs' AS table_name, count(DISTINCT song_id) AS rows FROM song_records
UNION ALL SELECT 'artists', count(DISTINCT artist_id) FROM song_records
UNION ALL SELECT 'users', count(*) FROM p WHERE userId <> '' AND ts IN (SELECT ts FROM latest)
UNION ALL SELECT 'time', count(*) FROM p
UNION ALL SELECT 'songplays', count(*) FROM p LEFT JOIN catalog c
  ON c.title = p.song AND c.artist_name = p.artist AND c.duration = p.length
"""

MUSIC_STAR_DEFAULT_JOB_SQL = f"""
SELECT 'songs' AS table_name, count(*) AS rows FROM ({SONGS_DIMENSION_SQL})
UNION ALL SELECT 'artists', count(*) FROM ({ARTISTS_DIMENSION_SQL})
UNION ALL SELECT 'users', count(*) FROM ({USERS_DIMENSION_SQL})
UNION ALL SELECT 'time', count(*) FROM ({TIME_DIMENSION_SQL})
UNION ALL SELECT 'songplays', count(*) FROM ({SONGPLAYS_FACT_SQL})
"""
