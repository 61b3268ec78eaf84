"""The visitor cube's subtotals and the quarantine on made-up arrival records."""

from __future__ import annotations

from lakeforge.plans.arrivals import quarantine
from lakeforge.sources.schemas import CODE_LINES, I94_ARRIVALS
from tests.tables import CODE_LINES as LINES, arrival_row


def test_every_record_is_accepted_or_quarantined_with_its_reasons(spark, out_dir):
    rows = [
        arrival_row(cicid=1.0), arrival_row(cicid=1.0),
        arrival_row(cicid=2.0, depdate=None), arrival_row(cicid=2.0, depdate=20551.0), arrival_row(cicid=2.0, depdate=20551.0, occup="x"),
        arrival_row(cicid=3.0, i94port="ZZZ", i94addr=None, i94cit=999.0), arrival_row(cicid=2.0, i94mon=5.0),
    ]
    arrivals, lines = spark.createDataFrame(rows, I94_ARRIVALS), spark.createDataFrame(LINES, CODE_LINES)
    got = quarantine.arrivals_quality_job(arrivals, lines, out_dir).collect()
    assert sorted((r.cicid, r.year, r.month, r.reasons) for r in got) == [
        (2, 2016, 4, ["conflict"]), (2, 2016, 4, ["conflict"]), (2, 2016, 4, ["superseded"]), (3, 2016, 4, ["birth_country", "port"]),
    ]
    accepted = spark.read.parquet(f"{out_dir}/accepted")
    assert sorted((r.cicid, str(r.period)) for r in accepted.collect()) == [(1.0, "201604"), (2.0, "201605")]
    stored = accepted.drop("period").unionByName(spark.read.parquet(f"{out_dir}/quarantined").drop("reasons"))
    assert sorted(map(str, stored.collect())) == sorted(map(str, arrivals.distinct().collect()))
