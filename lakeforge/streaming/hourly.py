"""Hourly incremental load of the play fact on Structured Streaming.

New activity-log files are read as a file stream with a declared schema.
Each micro-batch matches its plays to the catalog on title, artist name and
whole-second duration (a stream-static join), writes them into its own
``batch=<id>`` folder of the songplays table and refreshes the user, song,
artist and time tables from that batch alone, so an hourly run costs in
proportion to its new rows, not to everything loaded before. The checkpoint records which files each batch read;
a batch that is replayed after a stop rewrites only its own folder, so every
input row lands in the fact exactly once across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from lakeforge.functions.columns import calendar_parts, from_epoch_ms_seconds, weekday
from lakeforge.operators.keys import consecutive_ids
from lakeforge.operators.quality import QualityCheckError
from lakeforge.plans.music.star import PLAY_PAGE, artists_dimension, user_id_int
from lakeforge.session import prepare, scratch_path
from lakeforge.sources.readers import is_folder, read_table, table_exists
from lakeforge.sources.schemas import LISTEN_LOG
from lakeforge.sources.sinks import write_table

# Ids of a batch's plays start at its number times this; a batch's rows are
# numbered without gaps, so a trillion of them fit.
BATCH_IDS = 1 << 40

#: A batch takes log files of about this many bytes, so a long log needs no more memory than a short one.
BATCH_BYTES = 512 << 20

HOURLY_FACT_COLUMNS = [
    "songplay_id", "start_time", "user_id", "level", "song_id", "artist_id",
    "session_id", "location", "user_agent",
]


def whole_seconds(c):
    """Seconds rounded to a whole number, halves away from zero."""
    return F.round(c, 0)


def match_whole_seconds(plays: DataFrame, catalog: DataFrame) -> DataFrame:
    """Left join plays to every distinct catalog record with equal title and
    artist name and equal duration in whole seconds."""
    songs = catalog.select(
        "song_id", "artist_id", "title", "artist_name", whole_seconds(F.col("duration")).alias("_secs")
    ).distinct()
    cond = (
        (plays.song == songs.title)
        & (plays.artist == songs.artist_name)
        & (whole_seconds(plays.length) == songs._secs)
    )
    return plays.join(songs, cond, "left")


def hourly_fact_rows(plays: DataFrame, catalog: DataFrame, batch_id: int) -> DataFrame:
    """One micro-batch's fact rows, with ids unique across batches."""
    used = ["ts", "userId", "level", "sessionId", "location", "userAgent", "song", "artist", "length"]
    matched = match_whole_seconds(plays.select(*used), catalog).select(*used[:6], "song_id", "artist_id")
    return consecutive_ids(matched, "songplay_id", start=batch_id * BATCH_IDS).select(
        "songplay_id",
        from_epoch_ms_seconds("ts").alias("start_time"),
        user_id_int().alias("user_id"),
        "level", "song_id", "artist_id",
        F.col("sessionId").alias("session_id"),
        "location",
        F.col("userAgent").alias("user_agent"),
    )


def batch_dimensions(
    spark: SparkSession, out: str, plays: DataFrame, fact_rows: DataFrame, batch_id: int
) -> None:
    """Refresh the dimensions after one micro-batch, touching only that batch.

    Users and time rows of the batch are written into the batch's own folder
    (a replayed batch rewrites only its folder); rows already stored by
    earlier batches are left out, so both tables stay distinct.
    """
    users_root, time_root = f"{out}/users", f"{out}/time"
    users = (
        plays.where(F.col("userId") != "")
        .select(
            user_id_int().alias("user_id"),
            F.col("firstName").alias("first_name"),
            F.col("lastName").alias("last_name"),
            "gender",
            "level",
        )
        .distinct()
    )
    if table_exists(spark, users_root):
        earlier = spark.read.parquet(users_root).where(F.col("batch") != batch_id).drop("batch")
        same = [users[c].eqNullSafe(earlier[c]) for c in users.columns]
        users = users.join(earlier, same, "left_anti")
    write_table(users, f"{users_root}/batch={batch_id}")
    parts = calendar_parts("start_time")
    times = fact_rows.select("start_time").distinct().select(
        "start_time",
        *[parts[p].alias(p) for p in ("hour", "day", "week", "month", "year")],
        weekday("start_time", "sunday0").alias("weekday"),
    )
    if table_exists(spark, time_root):
        earlier = spark.read.parquet(time_root).where(F.col("batch") != batch_id).select("start_time")
        times = times.join(earlier, "start_time", "left_anti")
    write_table(times, f"{time_root}/batch={batch_id}")


def catalog_dimensions(out: str, catalog: DataFrame) -> None:
    """Refresh songs and artists from the catalog."""
    songs = catalog.where(F.col("song_id").isNotNull()).select("song_id", "title", "artist_id", "year", "duration").distinct()
    write_table(songs, f"{out}/songs")
    write_table(artists_dimension(catalog), f"{out}/artists")


def has_rows(tables: dict[str, DataFrame]) -> None:
    """Fail naming every table without a single row (reads one row each)."""
    empty = sorted(name for name, df in tables.items() if df.isEmpty())
    if empty:
        raise QualityCheckError(f"empty tables: {', '.join(empty)}")


def hourly_stream_load(
    spark: SparkSession,
    log_source: str,
    catalog: DataFrame,
    out: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    pattern: str = "*.parquet",
) -> DataFrame:
    """One hourly run: load every log file not loaded before, then stop.

    ``log_source`` is a folder of Parquet log files; ``pattern`` selects the
    file names that belong to the log. The run processes what has arrived
    (in micro-batches of at most ``max_files_per_trigger`` files, or else of
    about ``BATCH_BYTES``) and stops;
    the next run picks up only files that arrived since. Fails if any table
    is empty after the load. Returns the play fact as stored.
    """
    prepare(spark)
    catalog = catalog.select("song_id", "artist_id", "title", "artist_name", "duration", "year",
                             "artist_location", "artist_latitude", "artist_longitude")
    reader = spark.readStream.schema(LISTEN_LOG).option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    else:
        reader = reader.option("maxBytesPerTrigger", BATCH_BYTES)
    stream = reader.parquet(log_source).where(F.col("page") == PLAY_PAGE)
    fact_root = f"{out}/songplays"

    def load_batch(batch: DataFrame, batch_id: int) -> None:
        plays = batch.persist()
        rows = hourly_fact_rows(plays, catalog, batch_id)
        write_table(rows, f"{fact_root}/batch={batch_id}")
        stored = spark.read.parquet(f"{fact_root}/batch={batch_id}")
        batch_dimensions(spark, out, plays, stored, batch_id)
        plays.unpersist()

    query = (
        stream.writeStream.foreachBatch(load_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    if not table_exists(spark, fact_root):
        raise QualityCheckError("the hourly load found no plays to load")
    catalog_dimensions(out, catalog)
    has_rows({name: spark.read.parquet(f"{out}/{name}") for name in ("songplays", "users", "time", "songs", "artists")})
    return spark.read.parquet(fact_root).select(*HOURLY_FACT_COLUMNS)


def run_music_hourly_stream_load(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Load the whole activity log of ``folder`` through the hourly stream.

    The log is a Parquet file, or a folder of them.
    """
    prepare(spark)
    out = out or scratch_path(spark, "hourly")
    many = is_folder(spark, f"{folder}/listen_log.parquet")
    return hourly_stream_load(
        spark,
        f"{folder}/listen_log.parquet" if many else folder,
        read_table(spark, folder, "song_records"),
        out,
        f"{out}/_checkpoint",
        pattern="*.parquet" if many else "listen_log.parquet",
    )
