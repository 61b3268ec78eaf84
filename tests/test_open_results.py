"""Queries whose ids or picks are open: checked by invariants and by plain
counts computed independently with DuckDB over the same tables."""

from __future__ import annotations

import dataclasses
import datetime
import os

import pytest
from pyspark.sql import functions as F

from lakeforge.operators.quality import QualityCheckError
from lakeforge.plans.arrivals import demographics, jobs as arrival_jobs, star as arrival_star
from lakeforge.plans.music import jobs
from lakeforge.streaming import hourly
from tests.oracle import run_sql

PLAYS = "(SELECT * FROM listen_log WHERE page = 'NextSong')"


def test_lake_job_fact_and_layout(spark, sf001, out_dir):
    fact = jobs.run_music_star_lake_job(spark, sf001, out_dir)
    [(expected,)], _ = run_sql(
        sf001,
        f"""SELECT count(*) FROM {PLAYS} p LEFT JOIN (SELECT DISTINCT song_id, artist_id, title, artist_name, duration
            FROM song_records) s ON s.title = p.song AND s.artist_name = p.artist AND s.duration = p.length""",
    )
    assert fact.count() == expected == fact.select("songplay_id").distinct().count()
    year_dirs = [d for d in os.listdir(f"{out_dir}/songs") if d.startswith("year=")]
    assert year_dirs and all(
        any(a.startswith("artist_id=") for a in os.listdir(f"{out_dir}/songs/{d}")) for d in year_dirs
    )


def test_warehouse_job_fact(spark, sf001, out_dir):
    fact = jobs.run_music_star_warehouse_job(spark, sf001, out_dir)
    [(expected,)], _ = run_sql(
        sf001,
        """SELECT count(*) FROM listen_log e JOIN (SELECT DISTINCT song_id, artist_id, title, artist_name
           FROM song_records) s ON s.title = e.song AND s.artist_name = e.artist""",
    )
    ids = sorted(r.songplay_id for r in fact.select("songplay_id").collect())
    assert ids == list(range(expected))


def test_arrival_fact_links_every_complete_record_once(spark, sf001):
    fact = arrival_star.run_arrival_fact(spark, sf001)
    clean = arrival_star.run_clean_arrivals(spark, sf001)
    required = [
        "cicid", "arrival_date", "departure_date", "mode", "born_country", "airline", "flight_number", "visa",
        "visa_type", "gender", "arrival_port", "match_flag",
    ]
    complete = clean.dropna(subset=required)
    assert fact.count() == complete.count() > 0.5 * clean.count()
    assert fact.where(F.col("arrival_port_id").isNull() | F.col("country_id").isNull() | F.col("person_id").isNull()).count() == 0
    flags = ["arrival_flag", "departure_flag", "update_flag"]
    assert fact.where("status_flag_id IS NOT NULL").count() == complete.dropna(subset=flags).count()
    assert fact.where(F.length("arrival_day") != 2).count() == 0


def test_arrival_fact_keeps_records_without_an_update_flag(spark, out_dir):
    columns = "cicid int, arrival_date date, departure_date date, mode int, born_country int, airline string, flight_number string, visa int, visa_type string, gender string, arrival_port string, arrival_address string, birth_year int, arrival_flag string, departure_flag string, update_flag string, match_flag string"
    day = datetime.date(2016, 1, 5)
    row = (1, day, day, 1, 582, "AA", "7", 2, "B2", "F", "NYC", "NY", 1980, "G", "O", None, "M")
    clean = spark.createDataFrame([row, (2, *row[1:15], "U", "M"), (3, *row[1:9], None, *row[10:]), (4, *row[1:12], None, *row[13:])], columns)
    fact = arrival_star.arrival_fact(
        clean, arrival_star.status_dimension(clean), arrival_star.port_dimension(clean), arrival_star.country_dimension(clean),
        arrival_star.person_dimension(clean), spark.createDataFrame([("KJFK", "NYC")], "ident string, iata_code string"),
        spark.createDataFrame([("NY",)], "state_code string"),
    )
    found = {r.cicid: (r.status_flag_id, r.person_id is not None, r.ident, r.state_code, r.arrival_day) for r in fact.collect()}
    assert found == {1: (None, True, "KJFK", "NY", "05"), 2: (1, True, "KJFK", "NY", "05"), 4: (None, True, "KJFK", "NY", "05")}


def test_an_emptied_month_keeps_no_old_rows(spark, sf001, out_dir):
    inputs = arrival_jobs.ArrivalInputs.from_folder(spark, sf001)
    first = {r.table_name: r.rows for r in arrival_jobs.arrivals_monthly_job(spark, inputs, out_dir, "201601").collect()}
    assert all(first.values())
    gone = dataclasses.replace(inputs, arrivals=inputs.arrivals.where("i94mon <> 1"))
    with pytest.raises(QualityCheckError):
        arrival_jobs.arrivals_monthly_job(spark, gone, out_dir, "201601")
    assert spark.read.parquet(f"{out_dir}/immigrant").where("i94dt = '201601'").count() == 0


def test_backfill_resumes_when_stopped_and_reloads_when_done(spark, sf001, out_dir):
    inputs = arrival_jobs.ArrivalInputs.from_folder(spark, sf001)
    months = ["201601", "201602"]
    load = lambda source: {r.i94dt: r.immigrant_rows for r in arrival_jobs.arrivals_backfill(spark, source, out_dir, months).collect()}
    stopped = dataclasses.replace(inputs, arrivals=inputs.arrivals.where("i94mon <> 2"))
    with pytest.raises(QualityCheckError):
        load(stopped)
    whole = load(inputs)
    assert all(whole.values())
    fewer = load(dataclasses.replace(inputs, arrivals=inputs.arrivals.where("cicid % 2 = 0")))
    assert all(0 < fewer[m] < whole[m] for m in months)


def test_hourly_load_reads_a_log_of_several_files(spark, sf001, out_dir):
    log = spark.read.parquet(f"{sf001}/listen_log.parquet")
    log.repartition(3).write.parquet(f"{out_dir}/listen_log.parquet")
    spark.read.parquet(f"{sf001}/song_records.parquet").write.parquet(f"{out_dir}/song_records.parquet")
    rows = lambda folder: sorted(map(str, hourly.run_music_hourly_stream_load(spark, folder).drop("songplay_id").collect()))
    assert rows(out_dir) == rows(sf001)


def test_hourly_load_takes_a_long_log_in_several_batches(spark, sf001, out_dir, monkeypatch):
    monkeypatch.setattr(hourly, "BATCH_BYTES", 1)
    spark.read.parquet(f"{sf001}/listen_log.parquet").repartition(3).write.parquet(f"{out_dir}/listen_log.parquet")
    spark.read.parquet(f"{sf001}/song_records.parquet").write.parquet(f"{out_dir}/song_records.parquet")
    hourly.run_music_hourly_stream_load(spark, out_dir, f"{out_dir}/out")
    assert len([d for d in os.listdir(f"{out_dir}/out/songplays") if d.startswith("batch=")]) == 3


def test_state_demographics_do_not_depend_on_row_order(spark):
    columns = "city_name string, state_name string, state_code string, median_age double, total_population long, male_population long, female_population long, number_of_veterans long, foreign_born long, average_household_size double"
    rows = [("A", "Ohio", "OH", 30.0, 9, None, 5, 1, 1, 2.0), ("A", "Ohio", "OH", 30.0, 9, 4, 5, 1, 1, 2.0), ("B", "Ohio", "OH", 40.0, 7, 3, 4, 1, 1, 3.0)]
    for order in (rows, rows[::-1]):
        state = demographics.state_demographics(spark.createDataFrame(order, columns).coalesce(1)).first()
        assert (state.total_population, state.male_population) == (16, 7)


def test_category_assignment_covers_every_record(spark, sf001):
    cats = arrival_star.run_category_assignment(spark, sf001)
    clean = arrival_star.run_clean_arrivals(spark, sf001)
    assert cats.count() == clean.count() == cats.select("cicid", "year", "month").distinct().count()
    again = arrival_star.run_category_assignment(spark, sf001)
    assert sorted(map(tuple, cats.collect())) == sorted(map(tuple, again.collect()))
    assert cats.select("category").distinct().count() == 3
