"""Generic operators against brute-force answers on small invented rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from lakeforge.operators import keys, quality
from lakeforge.operators.ordering import pick_per_key


def test_pick_per_key_orders_and_nulls(spark):
    df = spark.createDataFrame(
        [(1, None, "x"), (1, 5, "y"), (1, 5, "a"), (2, 1, "z"), (2, None, None)], "k int, t int, s string"
    )
    latest = pick_per_key(df, ["k"], [("t", "desc"), ("s", "desc")]).orderBy("k").collect()
    assert [(r.k, r.t, r.s) for r in latest] == [(1, 5, "y"), (2, 1, "z")]
    first = pick_per_key(df, ["k"], [("t", "asc"), ("s", "asc")]).orderBy("k").collect()
    assert [(r.k, r.t) for r in first] == [(1, None), (2, None)]


def test_sequence_ids_match_sorting(spark):
    df = spark.range(0, 5000, numPartitions=5).select(
        (F.col("id") % 37).alias("a"), (F.col("id") * 7919 % 1013).alias("b"), "id"
    )
    got = sorted((r.sid, r.a, r.b, r.id) for r in keys.sequence_ids(df, ["a", ("b", "desc"), "id"], "sid", 10).collect())
    rows = sorted(df.collect(), key=lambda r: (r.a, -r.b, r.id))
    assert got == [(i + 10, r.a, r.b, r.id) for i, r in enumerate(rows)]


def test_dimension_ids_number_distinct_rows_in_order(spark):
    df = spark.range(0, 400, numPartitions=3).select((F.col("id") % 50).alias("a"), (F.col("id") % 3).alias("b"))
    rows = sorted({(r.a, r.b) for r in df.collect()})
    want = [(i + 1, a, b) for i, (a, b) in enumerate(rows)]
    assert sorted((r.n, r.a, r.b) for r in keys.dimension_ids(df, ["a", "b"], "n").collect()) == want


def test_consecutive_ids_are_dense(spark):
    df = spark.range(0, 3000, numPartitions=4)
    ids = sorted(r.n for r in keys.consecutive_ids(df, "n", 0).collect())
    assert ids == list(range(3000))


def test_keyed_loads_same_in_one_batch_or_two(spark):
    target = spark.createDataFrame([], "k int, name string, level string, t int")
    rows = [(1, "Ann", "free", 1), (1, "Anna", "paid", 2), (2, "Bo", "free", 3)]
    batch = spark.createDataFrame(rows, "k int, name string, level string, t int")
    b1 = spark.createDataFrame(rows[:1], "k int, name string, level string, t int")
    b2 = spark.createDataFrame(rows[1:], "k int, name string, level string, t int")

    def rows_of(df):
        return sorted(tuple(r) for r in df.collect())

    once = keys.insert_missing(target, batch, ["k"], [("t", "asc")])
    twice = keys.insert_missing(keys.insert_missing(target, b1, ["k"], [("t", "asc")]), b2, ["k"], [("t", "asc")])
    assert rows_of(once) == rows_of(twice) == [(1, "Ann", "free", 1), (2, "Bo", "free", 3)]
    up = keys.upsert_columns(target, batch, ["k"], ["name"], ["level", "t"], ["t"])
    assert rows_of(up) == [(1, "Ann", "paid", 2), (2, "Bo", "free", 3)]
    last = keys.upsert_rows(target, batch, ["k"], [("t", "asc")])
    assert rows_of(last) == [(1, "Anna", "paid", 2), (2, "Bo", "free", 3)]
    again = keys.upsert_rows(last, batch, ["k"], [("t", "asc")])
    assert rows_of(again) == rows_of(last)


def test_duplicate_keys_tell_repeats_from_conflicts(spark):
    df = spark.createDataFrame(
        [(1, "a", None), (1, "a", None), (2, "a", 1), (2, "b", 1), (3, "c", 2), (None, "x", None), (None, "x", None)],
        "k int, v string, w int",
    )
    got = {
        (r.k, r.rows, r.distinct_rows)
        for r in quality.duplicate_keys(df, {"k": F.col("k")}, ["k", "v", "w"]).collect()
    }
    assert got == {(1, 2, 1), (2, 2, 2), (None, 2, 1)}


def test_duplicate_keys_move_digests_instead_of_rows(spark):
    rows = [(1, 0.0, None, "-"), (1, -0.0, None, "-"), (2, 1.0, "a", "b"), (2, 1.0, "a1:", "b"), (3, 1.0, None, "-"), (3, 1.0, "-", None)]
    df = spark.createDataFrame(rows, "k int, x double, a string, b string")
    found = quality.duplicate_keys(df, {"k": F.col("k")}, df.columns)
    assert sorted(map(tuple, found.collect())) == [(1, 2, 1), (2, 2, 2), (3, 2, 2)]
    assert "Join" not in found._jdf.queryExecution().optimizedPlan().toString()


def test_profiles_against_python(spark):
    rows = [(1.0, "a", None), (float("nan"), "12", 3), (-2.0, None, 3), (None, "1.5", 4), (1.0, "a", None)]
    df = spark.createDataFrame(rows, "x double, s string, i int")
    prof = {r.column_name: r for r in quality.profile_columns(df).collect()}
    assert (prof["x"].distinct_values, prof["x"].missing, prof["x"].non_numeric) == (4, 2, True)
    assert (prof["s"].distinct_values, prof["s"].missing, prof["s"].non_numeric) == (4, 1, True)
    assert (prof["i"].distinct_values, prof["i"].missing, prof["i"].non_numeric) == (3, 2, False)
    assert prof["s"].samples == ["1.5", "12", "a"]
    rates = {r.column_name: r.missing_percent for r in quality.null_rates(df).collect()}
    assert rates == {"x": 40.0, "s": 20.0, "i": 40.0}
    patterns = {tuple(r.missing_columns): r.rows for r in quality.null_patterns(df).collect()}
    assert patterns == {("i",): 2, ("x",): 2, ("s",): 1}


def test_gates_fail_naming_items(spark):
    empty = spark.createDataFrame([], "a int")
    full = spark.range(3)
    try:
        quality.check_not_empty({"full": full, "empty": empty, "missing": None})
    except quality.QualityCheckError as e:
        assert "empty" in str(e) and "missing" in str(e) and "full" not in str(e).split(":", 1)[1]
    else:
        raise AssertionError("an empty table must fail the gate")
    report = quality.check_not_empty({"full": full})
    assert [tuple(r) for r in report.collect()] == [("full", 3, True)]


def test_keyed_loads_treat_null_keys_as_present(spark):
    rows = spark.createDataFrame([(None, "a", 1), (1, "b", 2)], "k int, v string, t int")
    once = keys.upsert_rows(spark.createDataFrame([], "k int, v string, t int"), rows, ["k"], [("t", "asc")])
    twice = keys.upsert_rows(once, rows, ["k"], [("t", "asc")])
    assert sorted(map(str, once.collect())) == sorted(map(str, twice.collect()))
    assert keys.insert_missing(once, rows, ["k"], [("t", "asc")]).count() == 2


def test_profile_of_an_empty_table_has_a_row_per_column(spark):
    rows = quality.profile_columns(spark.createDataFrame([], "a int, b string")).collect()
    assert sorted(map(tuple, rows)) == [("a", 0, 0, False, []), ("b", 0, 0, False, [])]
