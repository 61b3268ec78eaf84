"""Whole lookup job: consolidate the daily exports, load the three
query-shaped play tables and answer the three lookups from them.

Each table is a bucketed, sorted Parquet table in its own namespace: rows
are hashed on the partition key into a fixed number of buckets and sorted
by the clustering key inside each bucket, so a lookup by partition key reads
one bucket and needs no sort, and joins on the key need no shuffle.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from lakeforge.operators.keys import without_keys_in
from lakeforge.operators.quality import count_rows
from lakeforge.plans.music.lookups import (
    CONSOLIDATED_COLUMNS,
    EVENT_CSV_CONSOLIDATION_SQL,
    LOOKUP_LAYOUT,
    SESSION_SONG_TABLE_SQL,
    SONG_LISTENERS_TABLE_SQL,
    USER_SESSION_PLAYLIST_TABLE_SQL,
    consolidate_events,
    session_song_rows,
    song_listener_rows,
    user_session_rows,
)
from lakeforge.session import cut_lineage, prepare, scratch_path
from lakeforge.sources.readers import read_csv, read_table
from lakeforge.sources.sinks import reset_namespace, write_csv, write_table

# Typed columns of the three tables.
LOOKUP_DDL = {
    "song_info_by_session": "session_id BIGINT, item_in_session INT, user_id INT, artist_name STRING, "
    "song_title STRING, song_length DOUBLE, first_name STRING, last_name STRING",
    "artist_song_info_by_user": "user_id INT, session_id BIGINT, item_in_session INT, artist_name STRING, "
    "song_title STRING, song_length DOUBLE, first_name STRING, last_name STRING",
    "user_info_by_song": "song_title STRING, user_id INT, first_name STRING, last_name STRING",
}

LOOKUP_ROWS = {
    "song_info_by_session": session_song_rows,
    "artist_song_info_by_user": user_session_rows,
    "user_info_by_song": song_listener_rows,
}


def consolidate_to_csv(events: DataFrame, path: str) -> DataFrame:
    """Write the plays of the daily exports as one quoted CSV and read it back."""
    write_csv(consolidate_events(events), path)
    schema = T.StructType([T.StructField(c, T.StringType()) for c in CONSOLIDATED_COLUMNS])
    return read_csv(events.sparkSession, path, schema=schema)


def create_lookup_tables(spark: SparkSession, namespace: str, location: str, buckets: int) -> None:
    """Recreate the namespace and its three typed, bucketed, sorted tables."""
    reset_namespace(spark, namespace, location=location)
    for table, ddl in LOOKUP_DDL.items():
        hash_by, sort_by = LOOKUP_LAYOUT[table]
        spark.sql(
            f"CREATE TABLE `{namespace}`.`{table}` ({ddl}) USING parquet "
            f"CLUSTERED BY ({', '.join(hash_by)}) SORTED BY ({', '.join(hash_by + sort_by)}) "
            f"INTO {buckets} BUCKETS"
        )


def load_lookup_table(spark: SparkSession, namespace: str, table: str, rows: DataFrame) -> DataFrame:
    """Upsert ``rows`` into a lookup table: a key already stored takes the new
    row (the later insert wins); other stored keys stay.

    The new table state is checkpointed before it replaces the table, so the
    table is never overwritten while it is being read. Loading the same rows
    again leaves the table unchanged.
    """
    name = f"`{namespace}`.`{table}`"
    hash_by, sort_by = LOOKUP_LAYOUT[table]
    key = hash_by + sort_by
    current = spark.table(name)
    kept = without_keys_in(current, rows, key)
    state = cut_lineage(kept.unionByName(rows.select(*current.columns)))
    state.write.insertInto(name, overwrite=True)
    return spark.table(name)


def lookup_answers(
    spark: SparkSession,
    namespace: str,
    session: int = 5000001,
    item: int = 4,
    user: int = 7,
    title: str = "Lanterns Over Kessrow",
) -> dict[str, DataFrame]:
    """The three lookups, answered from the stored tables."""
    def t(name: str) -> DataFrame:
        return spark.table(f"`{namespace}`.`{name}`")

    return {
        "song_by_session": t("song_info_by_session")
        .where((F.col("session_id") == session) & (F.col("item_in_session") == item))
        .select("artist_name", "song_title", "song_length"),
        "session_playlist": t("artist_song_info_by_user")
        .where((F.col("user_id") == user) & (F.col("session_id") == session))
        .orderBy("item_in_session")
        .select("item_in_session", "artist_name", "song_title", "first_name", "last_name"),
        "song_listeners": t("user_info_by_song")
        .where(F.col("song_title") == title)
        .orderBy("user_id")
        .select("user_id", "first_name", "last_name"),
    }


def event_lookup_job(
    spark: SparkSession,
    events: DataFrame,
    out: str,
    namespace: str | None = None,
    buckets: int | None = None,
    drop: bool = False,
) -> DataFrame:
    """Consolidate the exports, (re)create and load the three tables, answer
    the lookups from them, and report each table's size. The answers are
    written under ``out``. With ``drop`` the tables and the namespace are
    removed at the end.

    Tables load from the same filtered rows as the consolidated file, with
    their timestamps, so the later-insert rule is decided by event time.
    """
    prepare(spark)
    namespace = namespace or f"music_lookups_{uuid.uuid4().hex[:8]}"
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    consolidate_to_csv(events, f"{out}/event_datafile_new")
    create_lookup_tables(spark, namespace, f"{out}/tables", buckets)
    loaded = {
        table: load_lookup_table(spark, namespace, table, build(events))
        for table, build in LOOKUP_ROWS.items()
    }
    report = count_rows(loaded).select("table_name", "rows")
    # One row per table: kept on the driver so dropping the tables later
    # cannot invalidate it.
    report = spark.createDataFrame(report.collect(), report.schema)
    for name, answer in lookup_answers(spark, namespace).items():
        write_table(answer, f"{out}/answers/{name}")
    if drop:
        reset_namespace(spark, namespace, drop=True)
    return report


# ------------------------------------------------------- runs over a folder

def _events(spark: SparkSession, folder: str) -> DataFrame:
    prepare(spark)
    return read_table(spark, folder, "event_csv_rows")


def run_event_lookup_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    return event_lookup_job(spark, _events(spark, folder), out or scratch_path(spark, "lookups"))


def run_event_csv_consolidation(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write the consolidated play CSV and return it as read back."""
    return consolidate_to_csv(_events(spark, folder), out or scratch_path(spark, "event_datafile_new"))


def _one_table(spark: SparkSession, folder: str, table: str, out: str | None) -> DataFrame:
    events = _events(spark, folder)
    out = out or scratch_path(spark, "lookups")
    namespace = f"music_lookups_{uuid.uuid4().hex[:8]}"
    create_lookup_tables(spark, namespace, f"{out}/tables", int(spark.conf.get("spark.sql.shuffle.partitions")))
    return load_lookup_table(spark, namespace, table, LOOKUP_ROWS[table](events))


def run_session_song_table(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    return _one_table(spark, folder, "song_info_by_session", out)


def run_user_session_playlist_table(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    return _one_table(spark, folder, "artist_song_info_by_user", out)


def run_song_listeners_table(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    return _one_table(spark, folder, "user_info_by_song", out)


# ------------------------------------------------ plain-SQL statements (DuckDB)


EVENT_LOOKUP_JOB_SQL = f"""
SELECT 'song_info_by_session' AS table_name, count(*) AS rows FROM ({SESSION_SONG_TABLE_SQL})
UNION ALL SELECT 'artist_song_info_by_user', count(*) FROM ({USER_SESSION_PLAYLIST_TABLE_SQL})
UNION ALL SELECT 'user_info_by_song', count(*) FROM ({SONG_LISTENERS_TABLE_SQL})
"""
