"""Staging from raw JSON, and daily files whose fields change."""

from __future__ import annotations

import json

from lakeforge.plans.music import raw_logs
from tests.test_sources import write_lines


def test_staging_takes_fields_by_path_and_by_name(spark, out_dir):
    # Made-up lines: fields in another order, a user id that is no number, a song field in other case, a repeated line.
    events = [{"userId": "8", "page": "NextSong", "ts": 5, "song": 'a "b"\\\n'}, {"ts": 6, "userId": "", "artist": ""}, {"ts": 6, "userId": "", "artist": ""}]
    log = write_lines(out_dir, "log.json", list(map(json.dumps, events)))
    songs = write_lines(out_dir, "songs.json", [json.dumps({"Song_Id": "SO1", "duration": 200.25, "year": 0, "title": ""})])
    rows = raw_logs.music_json_staging_job(spark, log, songs, f"{out_dir}/out").collect()
    assert sorted((r.ts, r.user_id, r.song, r.artist, r.page) for r in rows[:1]) == [(5, 8, 'a "b"\\\n', None, "NextSong")]
    assert [(r.ts, r.user_id, r.artist) for r in rows[1:]] == [(6, None, "")] * 2
    song = spark.read.parquet(f"{out_dir}/out/staging_songs").first()
    assert (song.song_id, song.duration, song.year, song.title, song.artist_id) == ("SO1", 200.25, 0, "", None)


def test_later_days_widen_the_table(spark, out_dir):
    days = [[{"a": 1, "b": "x"}], [{"a": 2.5}], [{"a": "", "c": 7}], [{"a": 3, "b": "y"}, {"a": 3, "b": "y"}]]
    files = {f"2018-11-0{i}": write_lines(out_dir, f"{i}.json", list(map(json.dumps, day))) for i, day in enumerate(days, 1)}
    rows = lambda df: sorted(map(tuple, df.select("a", *[c for c in ("b", "c") if c in df.columns]).collect()), key=str)
    two = raw_logs.music_log_drift_job(spark, dict(list(files.items())[:2]), f"{out_dir}/out")
    assert dict(two.dtypes) == {"a": "double", "b": "string"} and rows(two) == [(1.0, "x"), (2.5, None)]
    whole = raw_logs.music_log_drift_job(spark, files, f"{out_dir}/out")
    assert dict(whole.dtypes) == {"a": "string", "b": "string", "c": "bigint"}
    assert rows(whole) == [("", None, 7), ("1", "x", None), ("2.5", None, None), ("3", "y", None), ("3", "y", None)]
