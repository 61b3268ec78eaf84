"""Readers and writers: each writes to a fresh folder and reads back."""

from __future__ import annotations

import json
import os

from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeforge.operators.relational import union_aligned
from lakeforge.sources import readers, sinks
from lakeforge.sources.schemas import LISTEN_LOG, SONG_RECORDS


def write_lines(folder: str, name: str, lines: list[str]) -> str:
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as f:
        f.write("\n".join(lines) + "\n")
    return path


def test_json_tree_with_declared_schema(spark, out_dir):
    # Made-up song files, one record each, at different depths.
    song = {"num_songs": 1, "artist_id": "AR1", "artist_latitude": None, "artist_longitude": None,
            "artist_location": "", "artist_name": "Band", "song_id": "SO1", "title": "Tune",
            "duration": 200.5, "year": 0}
    write_lines(f"{out_dir}/songs/A/B", "one.json", [json.dumps(song)])
    write_lines(f"{out_dir}/songs/A/B/C", "two.json", [json.dumps({**song, "song_id": "SO2"})])
    write_lines(f"{out_dir}/songs", "notes.txt", ["not a song"])
    df = readers.scan_tree(spark, f"{out_dir}/songs", "*.json", schema=SONG_RECORDS, with_source=True)
    rows = sorted(df.collect(), key=lambda r: r.song_id)
    assert [r.song_id for r in rows] == ["SO1", "SO2"]
    assert rows[0].artist_location == "" and rows[0].year == 0 and rows[1].source_file.endswith("two.json")


def test_json_staging_by_path_and_by_name(spark, out_dir):
    # Made-up log events; the text user id must become an integer.
    path = write_lines(out_dir, "log.json", [json.dumps({"userId": "8", "ts": 1541030000000, "page": "NextSong"}),
                                             json.dumps({"userId": "", "ts": 1541030000001, "page": "Home"})])
    schema = T.StructType([T.StructField("user_id", T.IntegerType()), T.StructField("ts", T.LongType())])
    by_path = readers.stage_json_paths(spark, path, ["$.userId", "$.ts"], schema).collect()
    assert [tuple(r) for r in by_path] == [(8, 1541030000000), (None, 1541030000001)]
    by_name = readers.stage_json_auto(
        spark, path, T.StructType([T.StructField("USERID", T.IntegerType()), T.StructField("page", T.StringType())])
    ).collect()
    assert [tuple(r) for r in by_name] == [(8, "NextSong"), (None, "Home")]
    typed = readers.read_json(spark, path, LISTEN_LOG).collect()
    assert typed[0].userId == "8" and typed[0].ts == 1541030000000


def test_code_lines_reader(spark, out_dir):
    lines = ["\t1 = 'Air'", "\t2 = 'Sea'", "\t9 = 'Not reported'"]
    path = write_lines(out_dir, "i94model.txt", lines)
    rows = readers.read_code_lines(spark, path).orderBy("line_no").collect()
    assert [tuple(r) for r in rows] == [("i94model", i + 1, line) for i, line in enumerate(lines)]


def test_semicolon_csv(spark, out_dir):
    # A made-up demographics export.
    path = write_lines(out_dir, "cities.csv", ["City;State;Count", "Alpha;\"Q; V\";3", "Beta;ZZ;"])
    rows = readers.read_csv(spark, path, sep=";").collect()
    assert [tuple(r) for r in rows] == [("Alpha", "Q; V", "3"), ("Beta", "ZZ", None)]


def test_period_writes_replace_only_their_period(spark, out_dir):
    path = f"{out_dir}/periods"
    sinks.write_period(spark.createDataFrame([(1, "201601"), (2, "201602")], "v int, i94dt string"), path, "i94dt")
    sinks.write_period(spark.createDataFrame([(3, "201602")], "v int, i94dt string"), path, "i94dt")
    got = sorted((r.v, str(r.i94dt)) for r in spark.read.parquet(path).collect())
    assert got == [(1, "201601"), (3, "201602")]


def test_union_by_name(spark):
    a = spark.createDataFrame([(1, "x")], "b int, a string")
    b = spark.createDataFrame([("y", 2.0)], "a string, c double")
    u = union_aligned(a, b)
    assert u.columns == ["a", "b", "c"] and u.count() == 2


def test_replacing_writes_spare_foreign_folders(spark, out_dir):
    foreign = f"{out_dir}/not_ours"
    os.makedirs(foreign)
    with open(f"{foreign}/keep.txt", "w") as f:
        f.write("made up file the library must not delete")
    df = spark.range(3)
    try:
        sinks.write_table(df, foreign)
    except ValueError as e:
        assert "not written by this library" in str(e)
    else:
        raise AssertionError("a folder the library did not write must not be replaced")
    assert os.path.exists(f"{foreign}/keep.txt")
    ours = sinks.write_table(df, f"{out_dir}/ours")
    sinks.write_table(spark.range(5), ours)
    assert spark.read.parquet(ours).count() == 5


def test_json_types_follow_the_values(spark, out_dir):
    # Made-up events whose fields are of one kind, of several, nested, or missing.
    lines = ['{"a": 1, "b": 1, "c": 8, "d": [1], "f": null}', '{"a": 2, "b": 2.5, "c": "", "d": "x\\ny", "e e": true}', "{}"]
    df = readers.read_json_inferred(spark, write_lines(out_dir, "log.json", lines))
    assert dict(df.dtypes) == {"a": "bigint", "b": "double", "c": "string", "d": "string", "e e": "boolean", "f": "string"}
    assert [tuple(r) for r in df.select("a", "b", "c", "d", "e e", "f").collect()] == [
        (1, 1.0, "8", "[1]", None, None), (2, 2.5, "", "x\ny", True, None), (None,) * 6
    ]


def test_small_folders_equal_those_of_sparks_writer(spark, out_dir):
    # Made-up keys with all that folder names escape; one folder's rows fill several batches.
    names = [None, "", "a b", "a/b=c%", "50%25", "x:y'\"#*?\\{[]^\n", "plain"]
    rows = [(i, n, year, float(i)) for i, (n, year) in enumerate((n, y) for n in names for y in (0, 1999))]
    df = spark.createDataFrame(rows + [(i, "large", 5, None) for i in range(25_000)], "id long, name string, year int, size double")
    layout = lambda path: {os.path.relpath(d, path): len([f for f in fs if f.startswith("part-")]) for d, _, fs in os.walk(path)}
    sinks.write_partitioned(df, f"{out_dir}/spark", ["year", "name"], tasks=3)
    for _ in range(2):
        assert sinks.write_small_folders(df, f"{out_dir}/small", ["year", "name"], 3) == len(rows) + 25_000
        assert layout(f"{out_dir}/small").keys() == layout(f"{out_dir}/spark").keys()
        assert sum(layout(f"{out_dir}/small").values()) == 13
    small, large = (spark.read.parquet(f"{out_dir}/{name}") for name in ("small", "spark"))
    assert small.schema == large.schema and small.exceptAll(large).isEmpty() and large.exceptAll(small).isEmpty()
    assert sinks.write_small_folders(df.limit(0), f"{out_dir}/small", ["year", "name"], 3) == 0
