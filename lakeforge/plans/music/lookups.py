"""Daily event exports to query-shaped play tables and their lookups.

The exports arrive as CSV, every column text. Three tables answer three
questions: which song played at a session position, a user's playlist for
a session, and who played a song. Each table is unique on its primary key
(the later insert wins on conflict) and is stored hashed on its partition
key and sorted by its clustering key, so a lookup reads one bucket in order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from lakeforge.functions.columns import digits_only_int, number_text_to_long
from lakeforge.operators.ordering import pick_per_key
from lakeforge.operators.relational import union_aligned
from lakeforge.session import prepare
from lakeforge.sources.readers import read_table, to_type
from lakeforge.sources.schemas import EVENT_CSV_COLUMNS, LISTEN_LOG

# The columns the consolidated play file keeps, in file order.
CONSOLIDATED_COLUMNS = [
    "artist", "firstName", "gender", "itemInSession", "lastName", "length",
    "level", "location", "sessionId", "song", "userId",
]

# Table name -> (partition key, clustering key) of the three lookup tables.
LOOKUP_LAYOUT = {
    "song_info_by_session": (["session_id"], ["item_in_session"]),
    "artist_song_info_by_user": (["user_id", "session_id"], ["item_in_session"]),
    "user_info_by_song": (["song_title"], ["user_id"]),
}


def with_artist(events: DataFrame) -> DataFrame:
    """Rows that name an artist (neither NULL nor empty): the plays."""
    return events.where(F.col("artist").isNotNull() & (F.col("artist") != ""))


def consolidate_events(events: DataFrame) -> DataFrame:
    """Plays of the daily exports with the eleven kept columns, text unchanged."""
    return with_artist(events).select(*CONSOLIDATED_COLUMNS)


def event_csv_staging(events: DataFrame) -> DataFrame:
    """Typed exports: numbers parsed from text, scientific timestamps decoded,
    blank or non-digit user ids NULL; unparseable numbers give NULL."""
    return events.select(
        "artist", "auth",
        F.col("firstName").alias("first_name"),
        "gender",
        F.col("itemInSession").try_cast("int").alias("item_in_session"),
        F.col("lastName").alias("last_name"),
        F.col("length").try_cast("double").alias("length"),
        "level", "location", "method", "page",
        number_text_to_long("registration").alias("registration"),
        F.col("sessionId").try_cast("bigint").alias("session_id"),
        "song",
        F.col("status").try_cast("int").alias("status"),
        number_text_to_long("ts").alias("ts"),
        digits_only_int("userId").alias("user_id"),
    )


def combined_event_history(log: DataFrame, events: DataFrame) -> DataFrame:
    """The JSON log and the CSV exports as one history aligned by column name.

    Export values take the log's types; columns one side lacks are NULL.
    """
    log_types = {f.name: f.dataType for f in LISTEN_LOG.fields}
    typed = []
    for name in EVENT_CSV_COLUMNS:
        if name == "ts":
            typed.append(number_text_to_long(name).alias(name))
        else:
            typed.append(to_type(F.col(name), log_types[name]).alias(name))
    csv_rows = events.select(*typed).withColumn("source", F.lit("csv"))
    log_rows = log.withColumn("source", F.lit("log"))
    return union_aligned(log_rows, csv_rows)


def _typed_plays(events: DataFrame) -> DataFrame:
    return with_artist(events).select(
        F.col("sessionId").try_cast("bigint").alias("session_id"),
        F.col("itemInSession").try_cast("int").alias("item_in_session"),
        digits_only_int("userId").alias("user_id"),
        F.col("artist").alias("artist_name"),
        F.col("song").alias("song_title"),
        F.col("length").try_cast("double").alias("song_length"),
        F.col("firstName").alias("first_name"),
        F.col("lastName").alias("last_name"),
        F.col("ts").try_cast("double").alias("_ts"),
        F.col("userId").alias("_user_text"),
        F.col("length").alias("_length_text"),
    )


def session_song_rows(events: DataFrame) -> DataFrame:
    """One play per (session_id, item_in_session); the later insert wins."""
    plays = _typed_plays(events)
    latest = pick_per_key(
        plays,
        ["session_id", "item_in_session"],
        [("_ts", "desc"), ("_user_text", "desc"), ("song_title", "desc"), ("artist_name", "desc"), ("_length_text", "desc")],
    )
    return latest.select(
        "session_id", "item_in_session", "user_id", "artist_name", "song_title",
        "song_length", "first_name", "last_name",
    )


def user_session_rows(events: DataFrame) -> DataFrame:
    """One play per (user_id, session_id, item_in_session) of known users."""
    plays = _typed_plays(events).where(F.col("user_id").isNotNull())
    latest = pick_per_key(
        plays,
        ["user_id", "session_id", "item_in_session"],
        [("_ts", "desc"), ("song_title", "desc"), ("artist_name", "desc"), ("_length_text", "desc")],
    )
    return latest.select(
        "user_id", "session_id", "item_in_session", "artist_name", "song_title",
        "song_length", "first_name", "last_name",
    )


def song_listener_rows(events: DataFrame) -> DataFrame:
    """One row per (song_title, user_id) of known users, named by the user's
    latest play of the song."""
    plays = _typed_plays(events).where(F.col("user_id").isNotNull())
    latest = pick_per_key(
        plays,
        ["song_title", "user_id"],
        [("_ts", "desc"), ("first_name", "desc"), ("last_name", "desc")],
    )
    return latest.select("song_title", "user_id", "first_name", "last_name")


def _int_equals(text_col: str, value: int) -> Column:
    return F.col(text_col).try_cast("bigint") == F.lit(value)


def song_by_session(events: DataFrame, session: int = 5000001, item: int = 4) -> DataFrame:
    """Artist, title and length of the song at one position of one session."""
    rows = events.where(_int_equals("sessionId", session) & _int_equals("itemInSession", item))
    return session_song_rows(rows).select("artist_name", "song_title", "song_length")


def session_playlist(events: DataFrame, user: int = 7, session: int = 5000001) -> DataFrame:
    """One user's plays in one session, in play order."""
    rows = events.where(_int_equals("userId", user) & _int_equals("sessionId", session))
    plays = _typed_plays(rows)
    latest = pick_per_key(
        plays,
        ["item_in_session"],
        [("_ts", "desc"), ("song_title", "desc"), ("artist_name", "desc"), ("_length_text", "desc")],
    )
    return latest.select("item_in_session", "artist_name", "song_title", "first_name", "last_name").orderBy(
        "item_in_session"
    )


def song_listeners(events: DataFrame, title: str = "Lanterns Over Kessrow") -> DataFrame:
    """Everyone who played ``title``, once per user, ordered by user id."""
    rows = events.where(F.col("song") == title)
    return song_listener_rows(rows).select("user_id", "first_name", "last_name").orderBy("user_id")


# ------------------------------------------------------- runs over a folder

def _events(spark: SparkSession, folder: str) -> DataFrame:
    prepare(spark)
    return read_table(spark, folder, "event_csv_rows")


def run_event_csv_staging(spark: SparkSession, folder: str) -> DataFrame:
    return event_csv_staging(_events(spark, folder))


def run_combined_event_history(spark: SparkSession, folder: str) -> DataFrame:
    return combined_event_history(read_table(spark, folder, "listen_log"), _events(spark, folder))


def run_session_song_rows(spark: SparkSession, folder: str) -> DataFrame:
    return session_song_rows(_events(spark, folder))


def run_user_session_rows(spark: SparkSession, folder: str) -> DataFrame:
    return user_session_rows(_events(spark, folder))


def run_song_listener_rows(spark: SparkSession, folder: str) -> DataFrame:
    return song_listener_rows(_events(spark, folder))


def run_song_by_session(spark: SparkSession, folder: str, session: int = 5000001, item: int = 4) -> DataFrame:
    return song_by_session(_events(spark, folder), session, item)


def run_session_playlist(spark: SparkSession, folder: str, user: int = 7, session: int = 5000001) -> DataFrame:
    return session_playlist(_events(spark, folder), user, session)


def run_song_listeners(spark: SparkSession, folder: str, title: str = "Lanterns Over Kessrow") -> DataFrame:
    return song_listeners(_events(spark, folder), title)


# ------------------------------------------------ plain-SQL statements (DuckDB)

_WITH_ARTIST = "SELECT * FROM event_csv_rows WHERE artist IS NOT NULL AND artist <> ''"
_DIGIT_USER = "CASE WHEN regexp_full_match(userId, '[0-9]+') THEN TRY_CAST(userId AS INTEGER) END"

EVENT_CSV_STAGING_SQL = f"""
SELECT artist, auth, firstName AS first_name, gender, TRY_CAST(itemInSession AS INTEGER) AS item_in_session,
       lastName AS last_name, TRY_CAST(length AS DOUBLE) AS length, level, location, method, page,
       CAST(round(TRY_CAST(registration AS DOUBLE)) AS BIGINT) AS registration,
       TRY_CAST(sessionId AS BIGINT) AS session_id, song, TRY_CAST(status AS INTEGER) AS status,
       CAST(round(TRY_CAST(ts AS DOUBLE)) AS BIGINT) AS ts, {_DIGIT_USER} AS user_id
FROM event_csv_rows
"""

COMBINED_EVENT_HISTORY_SQL = """
SELECT artist, auth, firstName, gender, itemInSession, lastName, length, level, location, method, page,
       registration, sessionId, song, source, status, ts, userAgent, userId
FROM (
  SELECT *, 'log' AS source FROM listen_log
  UNION ALL BY NAME
  SELECT artist, auth, firstName, gender, TRY_CAST(itemInSession AS INTEGER) AS itemInSession, lastName,
         TRY_CAST(length AS DOUBLE) AS length, level, location, method, page,
         TRY_CAST(registration AS DOUBLE) AS registration, TRY_CAST(sessionId AS BIGINT) AS sessionId, song,
         TRY_CAST(status AS INTEGER) AS status, CAST(round(TRY_CAST(ts AS DOUBLE)) AS BIGINT) AS ts,
         CAST(NULL AS VARCHAR) AS userAgent, userId, 'csv' AS source
  FROM event_csv_rows)
"""

EVENT_CSV_CONSOLIDATION_SQL = f"""
SELECT artist, firstName, gender, itemInSession, lastName, length, level, location, sessionId, song, userId
FROM ({_WITH_ARTIST})
"""

_TYPED_PLAYS = f"""
SELECT TRY_CAST(sessionId AS BIGINT) AS session_id, TRY_CAST(itemInSession AS INTEGER) AS item_in_session,
       {_DIGIT_USER} AS user_id, artist AS artist_name, song AS song_title,
       TRY_CAST(length AS DOUBLE) AS song_length, firstName AS first_name, lastName AS last_name,
       TRY_CAST(ts AS DOUBLE) AS ts_num, userId AS user_text, length AS length_text
FROM ({_WITH_ARTIST})
"""

SESSION_SONG_TABLE_SQL = f"""
SELECT session_id, item_in_session, user_id, artist_name, song_title, song_length, first_name, last_name
FROM (SELECT *, row_number() OVER (PARTITION BY session_id, item_in_session
        ORDER BY ts_num DESC NULLS LAST, user_text DESC NULLS LAST, song_title DESC NULLS LAST,
                 artist_name DESC NULLS LAST, length_text DESC NULLS LAST) AS rn
      FROM ({_TYPED_PLAYS}))
WHERE rn = 1
"""

USER_SESSION_PLAYLIST_TABLE_SQL = f"""
SELECT user_id, session_id, item_in_session, artist_name, song_title, song_length, first_name, last_name
FROM (SELECT *, row_number() OVER (PARTITION BY user_id, session_id, item_in_session
        ORDER BY ts_num DESC NULLS LAST, song_title DESC NULLS LAST, artist_name DESC NULLS LAST,
                 length_text DESC NULLS LAST) AS rn
      FROM ({_TYPED_PLAYS}) WHERE user_id IS NOT NULL)
WHERE rn = 1
"""

SONG_LISTENERS_TABLE_SQL = f"""
SELECT song_title, user_id, first_name, last_name
FROM (SELECT *, row_number() OVER (PARTITION BY song_title, user_id
        ORDER BY ts_num DESC NULLS LAST, first_name DESC NULLS LAST, last_name DESC NULLS LAST) AS rn
      FROM ({_TYPED_PLAYS}) WHERE user_id IS NOT NULL)
WHERE rn = 1
"""

SONG_BY_SESSION_SQL = f"""
SELECT artist_name, song_title, song_length FROM ({SESSION_SONG_TABLE_SQL})
WHERE session_id = 5000001 AND item_in_session = 4
"""

SESSION_PLAYLIST_SQL = f"""
SELECT item_in_session, artist_name, song_title, first_name, last_name
FROM (SELECT *, row_number() OVER (PARTITION BY item_in_session
        ORDER BY ts_num DESC NULLS LAST, song_title DESC NULLS LAST, artist_name DESC NULLS LAST,
                 length_text DESC NULLS LAST) AS rn
      FROM ({_TYPED_PLAYS}) WHERE TRY_CAST(user_text AS BIGINT) = 7 AND session_id = 5000001)
WHERE rn = 1 ORDER BY item_in_session
"""

SONG_LISTENERS_SQL = f"""
SELECT user_id, first_name, last_name FROM ({SONG_LISTENERS_TABLE_SQL})
WHERE song_title = 'Lanterns Over Kessrow' ORDER BY user_id
"""
