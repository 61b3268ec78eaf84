"""Music star: staging, dimensions, the play fact and play reports.

Inputs are the song catalog (one record per song file) and the activity log
(one event per row). A play is an event on page ``NextSong``; repeated
deliveries of an event are kept as separate plays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from lakeforge.functions.columns import calendar_parts, from_epoch_ms, weekday
from lakeforge.operators.joins import match_first
from lakeforge.operators.keys import sequence_ids
from lakeforge.operators.ordering import pick_per_key, sort_exprs
from lakeforge.operators.quality import duplicate_keys
from lakeforge.session import prepare, scratch_path
from lakeforge.sources.readers import read_table
from lakeforge.sources.schemas import LISTEN_LOG, SONG_RECORDS
from lakeforge.sources.sinks import write_and_reload

PLAY_PAGE = "NextSong"

# Columns of the play fact, in table order.
SONGPLAY_COLUMNS = [
    "songplay_id", "start_time", "user_id", "level", "song_id", "artist_id",
    "session_id", "location", "user_agent", "year", "month",
]

# The order that numbers plays: time, then session position, then user. The
# remaining log columns break the rare ties between different events, so the
# numbering is the same in every run.
PLAY_TIEBREAK = [
    "artist", "auth", "firstName", "gender", "lastName", "length", "level", "location",
    "method", "page", "registration", "song", "status", "userAgent",
]
PLAY_ORDER = [("ts", "asc"), ("sessionId", "asc"), ("itemInSession", "asc"), ("user_id", "asc")] + [
    (c, "asc") for c in PLAY_TIEBREAK
]


def plays(log: DataFrame) -> DataFrame:
    """Play events only; the page filter reaches the Parquet scan."""
    return log.where(F.col("page") == PLAY_PAGE)


def user_id_int(c: str = "userId"):
    """Text user ids as int; empty or non-numeric text gives NULL."""
    return F.col(c).try_cast("int")


# ------------------------------------------------------------------ staging

def log_staging(log: DataFrame) -> DataFrame:
    """Typed, snake_case copy of the activity log, every row kept."""
    return log.select(
        "artist", "auth",
        F.col("firstName").alias("first_name"),
        "gender",
        F.col("itemInSession").alias("item_in_session"),
        F.col("lastName").alias("last_name"),
        "length", "level", "location", "method", "page",
        F.col("registration").try_cast("bigint").alias("registration"),
        F.col("sessionId").alias("session_id"),
        "song", "status", "ts",
        from_epoch_ms("ts").alias("start_time"),
        F.col("userAgent").alias("user_agent"),
        user_id_int().alias("user_id"),
    )


def song_staging(records: DataFrame) -> DataFrame:
    """The song records with their declared column types, every row kept."""
    return records.select(*[F.col(f.name).cast(f.dataType) for f in SONG_RECORDS.fields])


# --------------------------------------------------------------- dimensions

def songs_dimension(records: DataFrame) -> DataFrame:
    """One row per non-NULL song_id; copies of a song id are identical."""
    songs = records.where(F.col("song_id").isNotNull()).select(
        "song_id", "title", "artist_id", "year", "duration"
    )
    return songs.dropDuplicates(["song_id"])


def artists_dimension(records: DataFrame) -> DataFrame:
    """One row per artist, described by its record with the lowest year
    (0, unknown, first), then the lowest song_id."""
    rows = records.where(F.col("artist_id").isNotNull())
    first = pick_per_key(rows, ["artist_id"], [("year", "asc"), ("song_id", "asc")])
    return first.select(
        "artist_id",
        F.col("artist_name").alias("name"),
        F.col("artist_location").alias("location"),
        F.col("artist_latitude").alias("latitude"),
        F.col("artist_longitude").alias("longitude"),
    )


def _user_plays(log: DataFrame) -> DataFrame:
    return plays(log).where(F.col("userId") != "")


def users_dimension(log: DataFrame) -> DataFrame:
    """One row per listening user, described by the user's latest play."""
    latest = pick_per_key(
        _user_plays(log),
        ["userId"],
        [
            ("ts", "desc"), ("sessionId", "desc"), ("itemInSession", "desc"),
            ("level", "desc"), ("firstName", "desc"), ("lastName", "desc"), ("gender", "desc"),
        ],
    )
    return latest.select(
        user_id_int().alias("user_id"),
        F.col("firstName").alias("first_name"),
        F.col("lastName").alias("last_name"),
        "gender",
        "level",
    )


def users_distinct_rows(log: DataFrame) -> DataFrame:
    """Distinct user rows over plays: a user appears once per level held."""
    return (
        _user_plays(log)
        .select(
            user_id_int().alias("user_id"),
            F.col("firstName").alias("first_name"),
            F.col("lastName").alias("last_name"),
            "gender",
            "level",
        )
        .distinct()
    )


def time_rows(start_times: DataFrame, convention: str = "monday1") -> DataFrame:
    """Calendar parts of each ``start_time`` row."""
    parts = calendar_parts("start_time")
    return start_times.select(
        "start_time",
        *[parts[p].cast("int").alias(p) for p in ("hour", "day", "week", "month", "year")],
        weekday("start_time", convention).cast("int").alias("weekday"),
    )


def time_dimension(log: DataFrame) -> DataFrame:
    """Calendar parts of every distinct play time (UTC, milliseconds kept)."""
    times = plays(log).select(from_epoch_ms("ts").alias("start_time")).distinct()
    return time_rows(times)


# ---------------------------------------------------------------- the fact

def matched_plays(log: DataFrame, records: DataFrame) -> DataFrame:
    """Plays with at most one catalog match each, see ``match_songs``."""
    return match_songs(plays(log), records)


def counted_matches(log: DataFrame, records: DataFrame) -> DataFrame:
    """Matched songs as played, with their number of ``plays``. Plays are
    counted before they meet the catalog, so a popular song is one row there."""
    counted = plays(log).groupBy("song", "artist", "length").agg(F.count(F.lit(1)).alias("plays"))
    return match_songs(counted, records).where(F.col("song_id").isNotNull())


def match_songs(played: DataFrame, records: DataFrame) -> DataFrame:
    """Left join to one catalog song each: among records with equal title,
    artist name and duration, the one with the lowest song_id."""
    return match_first(
        played,
        records.where(F.col("song_id").isNotNull()),
        ["song", "artist", "length"],
        ["title", "artist_name", "duration"],
        prefer="song_id",
        take=["song_id", "artist_id"],
    )


def songplays_fact(log: DataFrame, records: DataFrame) -> DataFrame:
    """Every play with its user, session and matched song, numbered 1..N by
    time, session, position and user."""
    matched = matched_plays(log, records).withColumn("user_id", user_id_int())
    numbered = sequence_ids(matched, PLAY_ORDER, "songplay_id", start=1)
    start = from_epoch_ms("ts")
    return numbered.select(
        "songplay_id",
        start.alias("start_time"),
        "user_id",
        "level",
        "song_id",
        "artist_id",
        F.col("sessionId").alias("session_id"),
        "location",
        F.col("userAgent").alias("user_agent"),
        F.year(start).alias("year"),
        F.month(start).alias("month"),
    )


def songplays_preview(log: DataFrame, records: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` rows of the play fact in id order; only these plays are matched and numbered."""
    first = plays(log).withColumn("user_id", user_id_int()).orderBy(*sort_exprs(PLAY_ORDER)).limit(n)
    return songplays_fact(first, records).orderBy("songplay_id")


# ------------------------------------------------------------------ reports

def _ranked(top: DataFrame, order) -> DataFrame:
    # ``top`` holds at most k rows; numbering them needs no distribution.
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_songs(log: DataFrame, records: DataFrame, k: int = 10) -> DataFrame:
    """The k catalog songs with the most matched plays, ties by song_id."""
    counts = counted_matches(log, records).groupBy("song_id").agg(
        F.sum("plays").alias("plays"),
        F.first("song").alias("title"),
        F.first("artist").alias("artist_name"),
    )
    order = [F.col("plays").desc(), F.col("song_id").asc()]
    top = counts.orderBy(*order).limit(k)
    return _ranked(top, order).select("rank", "song_id", "title", "artist_name", "plays")


def top_artists(log: DataFrame, records: DataFrame, k: int = 10) -> DataFrame:
    """The k artists with the most matched plays, ties by artist_id; the name
    is that of the artist's earliest record."""
    counts = counted_matches(log, records).where(F.col("artist_id").isNotNull()).groupBy("artist_id").agg(F.sum("plays").alias("plays"))
    order = [F.col("plays").desc(), F.col("artist_id").asc()]
    top = counts.orderBy(*order).limit(k)
    named = top.join(artists_dimension(records).select("artist_id", "name"), "artist_id", "left")
    return _ranked(named, order).select("rank", "artist_id", "name", "plays")


def unmatched_plays(log: DataFrame, records: DataFrame) -> DataFrame:
    """Plays the catalog cannot match, per (song, artist, length) they name.

    Plays are counted per named value first, so the joins see one row per
    distinct (song, artist, length) however often a song was played.
    """
    named = plays(log).groupBy("song", "artist", "length").agg(F.count(F.lit(1)).alias("plays"))
    exact = records.select(
        F.col("title").alias("song"), F.col("artist_name").alias("artist"), F.col("duration").alias("length")
    ).distinct()
    missing = named.join(
        exact,
        (named.song == exact.song) & (named.artist == exact.artist) & (named.length == exact.length),
        "left_anti",
    )
    known = records.select(F.col("title").alias("_t"), F.col("artist_name").alias("_a")).distinct()
    flagged = missing.join(
        known, (missing.song == known._t) & (missing.artist == known._a), "left"
    ).select(
        missing.song, missing.artist, missing.length, missing.plays,
        F.col("_t").isNotNull().alias("title_and_artist_known"),
    )
    return flagged


def log_duplicate_keys(log: DataFrame) -> DataFrame:
    """Event keys held by several log rows, telling re-deliveries from conflicts."""
    key = {c: F.col(c) for c in ("userId", "sessionId", "itemInSession", "ts")}
    return duplicate_keys(log, key, [f.name for f in LISTEN_LOG.fields])


def catalog_duplicate_ids(records: DataFrame) -> DataFrame:
    """Song ids held by several records, and whether their copies differ."""
    return duplicate_keys(records, {"song_id": F.col("song_id")}, [f.name for f in SONG_RECORDS.fields])


def plays_by_hour(log: DataFrame) -> DataFrame:
    """Plays per UTC hour of day and subscription level, every copy counted."""
    return plays(log).groupBy(
        F.hour(from_epoch_ms("ts")).alias("hour"), "level"
    ).agg(F.count(F.lit(1)).alias("plays"))


def session_activity(log: DataFrame) -> DataFrame:
    """Per listening session: plays, first and last play time and the seconds
    between them. A session is a user and a session id together, because a
    session id can be reused by another user."""
    user_plays = plays(log).where(F.col("userId") != "")
    return user_plays.groupBy(user_id_int().alias("user_id"), F.col("sessionId").alias("session_id")).agg(
        F.count(F.lit(1)).alias("plays"),
        from_epoch_ms(F.min("ts")).alias("first_play"),
        from_epoch_ms(F.max("ts")).alias("last_play"),
        ((F.max("ts") - F.min("ts")) / 1000.0).alias("duration_seconds"),
    )


# ------------------------------------------------------- runs over a folder

def _inputs(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    prepare(spark)
    return read_table(spark, folder, "listen_log"), read_table(spark, folder, "song_records")


def run_songplays_fact(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The play fact, written partitioned by year and month and read back."""
    log, records = _inputs(spark, folder)
    out = out or scratch_path(spark, "songplays")
    return write_and_reload(songplays_fact(log, records), out, ["year", "month"])


def run_songplays_preview(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    log, records = _inputs(spark, folder)
    return songplays_preview(log, records, n)


def run_top_songs(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    log, records = _inputs(spark, folder)
    return top_songs(log, records, k)


def run_top_artists(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    log, records = _inputs(spark, folder)
    return top_artists(log, records, k)


def run_unmatched_plays(spark: SparkSession, folder: str) -> DataFrame:
    log, records = _inputs(spark, folder)
    return unmatched_plays(log, records)


def run_songs_dimension(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The song dimension, written partitioned by year and read back."""
    out = out or scratch_path(spark, "songs")
    return write_and_reload(songs_dimension(_inputs(spark, folder)[1]), out, ["year"])


def run_artists_dimension(spark: SparkSession, folder: str) -> DataFrame:
    return artists_dimension(_inputs(spark, folder)[1])


def run_users_dimension(spark: SparkSession, folder: str) -> DataFrame:
    return users_dimension(_inputs(spark, folder)[0])


def run_users_distinct_rows(spark: SparkSession, folder: str) -> DataFrame:
    return users_distinct_rows(_inputs(spark, folder)[0])


def run_time_dimension(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The time dimension, written partitioned by year and month and read back."""
    out = out or scratch_path(spark, "time")
    return write_and_reload(time_dimension(_inputs(spark, folder)[0]), out, ["year", "month"])


def run_log_staging(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The typed staging table of the activity log, written and read back."""
    out = out or scratch_path(spark, "staging_events")
    return write_and_reload(log_staging(_inputs(spark, folder)[0]), out)


def run_log_duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    return log_duplicate_keys(_inputs(spark, folder)[0])


def run_plays_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    return plays_by_hour(_inputs(spark, folder)[0])


def run_session_activity(spark: SparkSession, folder: str) -> DataFrame:
    return session_activity(_inputs(spark, folder)[0])


def run_catalog_duplicate_ids(spark: SparkSession, folder: str) -> DataFrame:
    return catalog_duplicate_ids(_inputs(spark, folder)[1])


# ------------------------------------------------ plain-SQL statements (DuckDB)

_PLAYS = "SELECT * FROM listen_log WHERE page = 'NextSong'"

# Each play with at most one match: the lowest song_id among records with
# equal title, artist name and duration.
MATCHED_PLAYS_SQL = f"""
SELECT p.*, m.song_id, m.artist_id
FROM ({_PLAYS}) p
LEFT JOIN (
  SELECT title, artist_name, duration, min(song_id) AS song_id, arg_min(artist_id, song_id) AS artist_id
  FROM song_records WHERE song_id IS NOT NULL GROUP BY title, artist_name, duration
) m ON m.title = p.song AND m.artist_name = p.artist AND m.duration = p.length
"""

SONGPLAYS_FACT_SQL = f"""
SELECT row_number() OVER (ORDER BY ts ASC NULLS FIRST, sessionId ASC NULLS FIRST, itemInSession ASC NULLS FIRST,
                                   TRY_CAST(userId AS INTEGER) ASC NULLS FIRST,
                                   {", ".join(f"{c} ASC NULLS FIRST" for c in PLAY_TIEBREAK)}) AS songplay_id,
       make_timestamp(ts * 1000) AS start_time, TRY_CAST(userId AS INTEGER) AS user_id, level, song_id, artist_id,
       sessionId AS session_id, location, userAgent AS user_agent,
       CAST(year(make_timestamp(ts * 1000)) AS INTEGER) AS year,
       CAST(month(make_timestamp(ts * 1000)) AS INTEGER) AS month
FROM ({MATCHED_PLAYS_SQL})
"""

SONGPLAYS_PREVIEW_SQL = f"SELECT * FROM ({SONGPLAYS_FACT_SQL}) WHERE songplay_id <= 5"

TOP_SONGS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY plays DESC, song_id) AS INTEGER) AS rank, song_id, title, artist_name, plays
FROM (
  SELECT song_id, any_value(song) AS title, any_value(artist) AS artist_name, count(*) AS plays
  FROM ({MATCHED_PLAYS_SQL}) WHERE song_id IS NOT NULL GROUP BY song_id
  ORDER BY plays DESC, song_id LIMIT 10)
"""

ARTISTS_DIMENSION_SQL = """
SELECT artist_id, artist_name AS name, artist_location AS location, artist_latitude AS latitude,
       artist_longitude AS longitude
FROM (SELECT *, row_number() OVER (PARTITION BY artist_id ORDER BY year ASC NULLS FIRST, song_id ASC NULLS FIRST) AS rn
      FROM song_records WHERE artist_id IS NOT NULL)
WHERE rn = 1
"""

TOP_ARTISTS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY t.plays DESC, t.artist_id) AS INTEGER) AS rank, t.artist_id, a.name, t.plays
FROM (
  SELECT artist_id, count(*) AS plays FROM ({MATCHED_PLAYS_SQL}) WHERE artist_id IS NOT NULL
  GROUP BY artist_id ORDER BY plays DESC, artist_id LIMIT 10) t
LEFT JOIN ({ARTISTS_DIMENSION_SQL}) a ON a.artist_id = t.artist_id
"""

UNMATCHED_PLAYS_SQL = f"""
SELECT song, artist, length, count(*) AS plays,
       EXISTS (SELECT 1 FROM song_records r WHERE r.title = p.song AND r.artist_name = p.artist)
         AS title_and_artist_known
FROM ({_PLAYS}) p
WHERE NOT EXISTS (SELECT 1 FROM song_records r
                  WHERE r.title = p.song AND r.artist_name = p.artist AND r.duration = p.length)
GROUP BY song, artist, length
"""

SONGS_DIMENSION_SQL = """
SELECT DISTINCT ON (song_id) song_id, title, artist_id, year, duration
FROM song_records WHERE song_id IS NOT NULL ORDER BY song_id, title, artist_id, year, duration
"""

USERS_DIMENSION_SQL = f"""
SELECT TRY_CAST(userId AS INTEGER) AS user_id, firstName AS first_name, lastName AS last_name, gender, level
FROM (SELECT *, row_number() OVER (PARTITION BY userId ORDER BY ts DESC NULLS LAST, sessionId DESC NULLS LAST,
        itemInSession DESC NULLS LAST, level DESC NULLS LAST, firstName DESC NULLS LAST,
        lastName DESC NULLS LAST, gender DESC NULLS LAST) AS rn
      FROM ({_PLAYS}) WHERE userId <> '')
WHERE rn = 1
"""

USERS_DISTINCT_ROWS_SQL = f"""
SELECT DISTINCT TRY_CAST(userId AS INTEGER) AS user_id, firstName AS first_name, lastName AS last_name,
       gender, level
FROM ({_PLAYS}) WHERE userId <> ''
"""

TIME_DIMENSION_SQL = f"""
SELECT start_time, CAST(hour(start_time) AS INTEGER) AS hour, CAST(day(start_time) AS INTEGER) AS day,
       CAST(weekofyear(start_time) AS INTEGER) AS week, CAST(month(start_time) AS INTEGER) AS month,
       CAST(year(start_time) AS INTEGER) AS year, CAST(isodow(start_time) AS INTEGER) AS weekday
FROM (SELECT DISTINCT make_timestamp(ts * 1000) AS start_time FROM ({_PLAYS}))
"""

LOG_STAGING_SQL = """
SELECT artist, auth, firstName AS first_name, gender, itemInSession AS item_in_session, lastName AS last_name,
       length, level, location, method, page, CAST(trunc(registration) AS BIGINT) AS registration,
       sessionId AS session_id, song, status, ts, make_timestamp(ts * 1000) AS start_time,
       userAgent AS user_agent, TRY_CAST(userId AS INTEGER) AS user_id
FROM listen_log
"""

_LOG_COLUMNS = ", ".join(f.name for f in LISTEN_LOG.fields)
_SONG_COLUMNS = ", ".join(f.name for f in SONG_RECORDS.fields)

LOG_DUPLICATE_KEYS_SQL = f"""
SELECT userId, sessionId, itemInSession, ts, sum(n) AS rows, count(*) AS distinct_rows
FROM (SELECT userId, sessionId, itemInSession, ts, count(*) AS n FROM listen_log GROUP BY {_LOG_COLUMNS})
GROUP BY userId, sessionId, itemInSession, ts HAVING sum(n) > 1
"""

CATALOG_DUPLICATE_IDS_SQL = f"""
SELECT song_id, sum(n) AS rows, count(*) AS distinct_rows
FROM (SELECT song_id, count(*) AS n FROM song_records GROUP BY {_SONG_COLUMNS})
GROUP BY song_id HAVING sum(n) > 1
"""

PLAYS_BY_HOUR_SQL = f"""
SELECT CAST(hour(make_timestamp(ts * 1000)) AS INTEGER) AS hour, level, count(*) AS plays
FROM ({_PLAYS}) GROUP BY 1, 2
"""

SESSION_ACTIVITY_SQL = f"""
SELECT TRY_CAST(userId AS INTEGER) AS user_id, sessionId AS session_id, count(*) AS plays,
       make_timestamp(min(ts) * 1000) AS first_play, make_timestamp(max(ts) * 1000) AS last_play,
       (max(ts) - min(ts)) / 1000.0 AS duration_seconds
FROM ({_PLAYS}) WHERE userId <> '' GROUP BY 1, 2
"""
