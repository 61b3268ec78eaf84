"""Music builds on small invented logs and catalogs: join variants, user
rules, reload safety and the streaming load."""

from __future__ import annotations

import os

from lakeforge.plans.music import jobs, lookup_job, lookups, star
from lakeforge.sources.readers import read_table
from lakeforge.sources.sinks import reset_namespace
from lakeforge.streaming import hourly
from lakeforge.sources.schemas import EVENT_CSV_COLUMNS, EVENT_CSV_ROWS
from tests.tables import log_row, song_row


def test_three_join_variants(spark):
    # One play matches two songs (same title, artist and duration), one none.
    log = spark.createDataFrame(
        [log_row(song="Tune", artist="Band", length=200.0, ts=1), log_row(song="Gone", artist="Band", length=1.0, ts=2)],
        star.LISTEN_LOG,
    )
    songs = spark.createDataFrame([song_row(song_id="SO2"), song_row(song_id="SO1", artist_id="AR2")], star.SONG_RECORDS)
    default = star.songplays_fact(log, songs).collect()
    assert sorted((r.songplay_id, r.song_id, r.artist_id) for r in default) == [(1, "SO1", "AR2"), (2, None, None)]
    lake = jobs.lake_songplays(log, songs).collect()
    assert sorted(str(r.song_id) for r in lake) == ["None", "SO1", "SO2"]
    staged_events = star.log_staging(log)
    warehouse = jobs.warehouse_songplays(staged_events, star.song_staging(songs)).collect()
    assert sorted(r.song_id for r in warehouse) == ["SO1", "SO2"]
    assert sorted(r.songplay_id for r in warehouse) == [0, 1]


def test_whole_second_durations(spark):
    log = spark.createDataFrame([log_row(song="Tune", artist="Band", length=200.2)], star.LISTEN_LOG)
    songs = spark.createDataFrame([song_row(duration=200.4)], star.SONG_RECORDS)
    assert hourly.match_whole_seconds(star.plays(log), songs).first().song_id == "SO1"
    assert star.matched_plays(log, songs).first().song_id is None


def test_user_rules(spark):
    # The same user first as (Ann, free), later as (Anna, paid).
    log = spark.createDataFrame(
        [log_row(firstName="Ann", level="free", ts=10), log_row(firstName="Anna", level="paid", ts=20)], star.LISTEN_LOG
    )
    latest = star.users_dimension(log).collect()
    assert [(r.first_name, r.level) for r in latest] == [("Anna", "paid")]
    distinct = star.users_distinct_rows(log).collect()
    assert sorted((r.first_name, r.level) for r in distinct) == [("Ann", "free"), ("Anna", "paid")]


def test_lake_users_play_at_any_users_latest_time(spark):
    log = spark.createDataFrame(
        [log_row(userId="1", ts=10, level="free"), log_row(userId="1", ts=20, level="paid"), log_row(userId="2", ts=10), log_row(userId="2", ts=5)],
        star.LISTEN_LOG,
    )
    assert sorted((r.user_id, r.level) for r in jobs.lake_users(log).collect()) == [(1, "free"), (1, "paid"), (2, "free")]


def test_time_dimension_weekday_is_iso(spark):
    sunday = 1541289600000  # 2018-11-04 00:00 UTC
    log = spark.createDataFrame([log_row(ts=sunday)], star.LISTEN_LOG)
    row = star.time_dimension(log).first()
    assert (row.weekday, row.day, row.week, row.hour) == (7, 4, 44, 0)


def test_default_job_reruns_to_same_tables(spark, sf001, out_dir):
    first = sorted(tuple(r) for r in jobs.run_music_star_default_job(spark, sf001, out_dir).collect())
    plays1 = sorted(tuple(r) for r in spark.read.parquet(f"{out_dir}/songplays").collect())
    second = sorted(tuple(r) for r in jobs.run_music_star_default_job(spark, sf001, out_dir).collect())
    plays2 = sorted(tuple(r) for r in spark.read.parquet(f"{out_dir}/songplays").collect())
    assert first == second and plays1 == plays2
    log = read_table(spark, sf001, "listen_log")
    assert dict(first)["songplays"] == log.where("page = 'NextSong'").count()


def test_lookup_table_reload_changes_nothing(spark, sf001, out_dir):
    events = read_table(spark, sf001, "event_csv_rows")
    report = lookup_job.event_lookup_job(spark, events, out_dir, namespace="reload_check")
    before = sorted(tuple(r) for r in spark.table("reload_check.song_info_by_session").collect())
    lookup_job.load_lookup_table(spark, "reload_check", "song_info_by_session", lookups.session_song_rows(events))
    after = sorted(tuple(r) for r in spark.table("reload_check.song_info_by_session").collect())
    assert before == after and dict(tuple(r) for r in report.collect())["song_info_by_session"] == len(after)
    answers = lookup_job.lookup_answers(spark, "reload_check")
    direct = lookups.song_listeners(events).collect()
    assert [tuple(r) for r in answers["song_listeners"].collect()] == [tuple(r) for r in direct]
    reset_namespace(spark, "reload_check", drop=True)
    assert not spark.catalog.databaseExists("reload_check")


def test_csv_round_trip_keeps_text(spark, out_dir):
    # Made-up export rows with quotes, commas, outer spaces and mis-encoded text.
    cols = ["artist", "firstName", "gender", "itemInSession", "lastName", "length", "level", "location",
            "sessionId", "song", "userId"]
    rows = [
        ("A \"quoted\" band", "Bo", "M", "1", "Ray", "12.5", "free", "Town, ST", "7", " song, with comma ", "3"),
        ("CafÃ©", None, None, "2", None, None, "paid", None, "7", "Ãœber", None),
        ("\\", "", "\n", "two\r\nlines", "'", "\\N", " ", "\t", "\"", "\"\"", "NULL"),
    ]
    events = spark.createDataFrame(
        [tuple(r[cols.index(c)] if c in cols else "x" for c in EVENT_CSV_COLUMNS) for r in rows],
        EVENT_CSV_ROWS,
    )
    back = lookup_job.consolidate_to_csv(events, f"{out_dir}/plays_csv")
    assert sorted(map(tuple, back.collect()), key=str) == sorted(rows, key=str)


def test_hourly_stream_resumes_without_loss_or_repeats(spark, sf001, out_dir):
    log = read_table(spark, sf001, "listen_log")
    catalog = read_table(spark, sf001, "song_records")
    # Split the log into four files: two arrive before the first run, two later.
    staged = f"{out_dir}/staged"
    log.repartition(4).write.parquet(staged)
    parts = sorted(f for f in os.listdir(staged) if f.endswith(".parquet"))
    source = f"{out_dir}/source"
    os.makedirs(source)
    for name in parts[:2]:
        os.rename(f"{staged}/{name}", f"{source}/{name}")
    out, ckpt = f"{out_dir}/hourly", f"{out_dir}/hourly_ckpt"
    first = hourly.hourly_stream_load(spark, source, catalog, out, ckpt, max_files_per_trigger=1).count()
    for name in parts[2:]:
        os.rename(f"{staged}/{name}", f"{source}/{name}")
    fact = hourly.hourly_stream_load(spark, source, catalog, out, ckpt, max_files_per_trigger=1)
    expected = hourly.match_whole_seconds(star.plays(log), catalog).count()
    assert 0 < first < expected
    assert fact.count() == expected
    assert fact.select("songplay_id").distinct().count() == expected
    again = hourly.hourly_stream_load(spark, source, catalog, out, ckpt, max_files_per_trigger=1)
    assert again.count() == expected
    users = spark.read.parquet(f"{out}/users").drop("batch")
    assert users.count() == users.distinct().count() == star.users_distinct_rows(log).count()
