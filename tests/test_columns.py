"""Column functions on small hand-made rows, including NULLs and odd text."""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F

from lakeforge.functions import columns as C


def one(spark, expr, value, ddl):
    return spark.createDataFrame([(value,)], ddl).select(expr.alias("r")).first()["r"]


def test_weekday_conventions(spark):
    df = spark.createDataFrame([(datetime.date(2018, 11, 4),)], "d date")  # a Sunday
    got = [df.select(C.weekday("d", c)).first()[0] for c in C.WEEKDAY_CONVENTIONS]
    assert got == [6, 0, 7, 1]


def test_iso_week_keeps_calendar_year(spark):
    df = spark.createDataFrame([(datetime.datetime(2016, 1, 1, 12, 0),)], "t timestamp")
    parts = C.calendar_parts("t")
    row = df.select(parts["week"].alias("w"), parts["year"].alias("y")).first()
    assert (row["w"], row["y"]) == (53, 2016)


def test_sas_days(spark):
    df = spark.createDataFrame([(20545.0,), (0.0,), (None,)], "d double")
    got = [r[0] for r in df.select(C.from_sas_days("d")).collect()]
    assert got == [datetime.date(2016, 4, 1), datetime.date(1960, 1, 1), None]


def test_epoch_milliseconds_keep_fraction(spark):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    df = spark.createDataFrame([(1541031750794,)], "ts bigint")
    row = df.select(C.from_epoch_ms("ts").alias("a"), C.from_epoch_ms_seconds("ts").alias("b")).first()
    assert row["a"] == datetime.datetime(2018, 11, 1, 0, 22, 30, 794000)
    assert row["b"] == datetime.datetime(2018, 11, 1, 0, 22, 30)


def test_text_cleaning(spark):
    assert one(spark, C.clean_label("s"), "\t 'NEW YORK, NY'  \t", "s string") == "NEW YORK, NY"
    assert one(spark, C.keep_chars("s", C.CAPITALS_AND_DIGITS), "\t'5K'", "s string") == "5K"
    assert one(spark, C.keep_chars("s", C.LETTERS), " 'Not reported'", "s string") == "Notreported"
    assert one(spark, C.city_key("s"), "\tNew York ", "s string") == "new york"
    assert one(spark, C.sentence_case("s"), "nEW yORK", "s string") == "New york"
    assert one(spark, C.sentence_case("s"), None, "s string") is None


def test_collapse_invalid(spark):
    df = spark.createDataFrame(
        [("INVALID: X",), ("Collapsed (1) 06/15",), ("No Country Code (5)",), ("MEXICO",), ("invalid",)], "s string"
    )
    got = [r[0] for r in df.select(C.collapse_invalid("s")).collect()]
    assert got == ["INVALID", "INVALID", "INVALID", "MEXICO", "invalid"]


def test_coordinates_and_region(spark):
    df = spark.createDataFrame([("-82.5, 58.1",), ("abc, 1",), ("7",)], "s string")
    xy = C.coordinates("s")
    got = [tuple(r) for r in df.select(xy["latitude"], xy["longitude"]).collect()]
    assert got == [(-82.5, 58.1), (None, 1.0), (7.0, None)]
    assert one(spark, C.region_suffix("s", width=2), "US-CA", "s string") == "CA"
    assert one(spark, C.region_suffix("s"), "US-CAL-X", "s string") == "CAL-X"


def test_looks_numeric(spark):
    df = spark.createDataFrame([("12",), ("1.5",), ("-3",), ("1.",), ("a1",)], "s string")
    assert [r[0] for r in df.select(C.looks_numeric("s")).collect()] == [True, True, False, False, False]


def test_number_text(spark):
    df = spark.createDataFrame([("1.54107E+12",), ("junk",), (None,)], "s string")
    assert [r[0] for r in df.select(C.number_text_to_long("s")).collect()] == [1541070000000, None, None]
    df = spark.createDataFrame([("1003",), ("",), (" 7",), (None,)], "s string")
    assert [r[0] for r in df.select(C.digits_only_int("s")).collect()] == [1003, None, None, None]
    df = spark.createDataFrame([(582.0,), (582.5,)], "d double")
    assert [r[0] for r in df.select(C.text_of_number("d")).collect()] == ["582", "582.5"]


def test_assign_category_is_repeatable_and_uniform(spark):
    labels = ["a", "b", "c"]
    df = spark.range(30000).withColumn("k2", F.col("id") % 7)
    first = {r[0]: r[1] for r in df.select("id", C.assign_category(["id", "k2"], labels, 3)).collect()}
    again = df.repartition(5).select("id", C.assign_category(["id", "k2"], labels, 3)).collect()
    assert all(first[r[0]] == r[1] for r in again)
    counts = df.groupBy(C.assign_category(["id", "k2"], labels, 3).alias("c")).count().collect()
    assert {r["c"] for r in counts} == set(labels)
    assert all(abs(r["count"] / 30000 - 1 / 3) < 0.02 for r in counts)
