"""Arrivals builds on small invented dictionaries and records: parsing rules,
decoding losses, demographics grain, period reloads and quality gates."""

from __future__ import annotations

import pytest

from lakeforge.operators.quality import QualityCheckError
from lakeforge.plans import checks
from lakeforge.plans.arrivals import codes, demographics, jobs, monthly, profile
from lakeforge.plans.arrivals.monthly import ArrivalInputs
from lakeforge.sources.schemas import CITY_DEMOGRAPHICS, CODE_LINES as CODE_LINES_SCHEMA
from tests.tables import CODE_LINES, arrival_row, write_tables


@pytest.fixture(scope="module")
def lines(spark):
    return spark.createDataFrame(CODE_LINES, CODE_LINES_SCHEMA)


def test_port_parsing_keeps_digits_suffixes_and_two_commas(spark, lines):
    ports = {r.port_code: (r.city, r.state_code) for r in codes.port_codes(lines).collect()}
    assert ports == {
        "AAA": ("ALPHA CITY", "QV"),
        "5KE": ("KETCH", "QV"),
        "BPS": ("BORDER", "QV"),
        "TWO": ("TWIN", "QV"),
        "WAS": ("WASHINGTON", "DC"),
    }


def test_port_parsing_by_plain_split(spark, lines):
    ports = {r.port_code: (r.city, r.state_code) for r in codes.port_codes(lines, parse="split").collect()}
    assert ports == {"AAA": ("ALPHA CITY", "QV"), "KE": ("KETCH", "QV")}


def test_state_and_country_codes(spark, lines):
    states = {r.state_code: r.state_name for r in codes.state_codes(lines).collect()}
    assert states == {"QV": "QUIVER", "DC": "DISTRICT", "99": "OTHER CODES ;"}
    countries = {r.country_code: r.country_name for r in codes.country_codes(lines).collect()}
    assert countries == {101: "ALPHALAND", 102: "INVALID"}
    assert {r.mode_code: r.mode for r in codes.mode_codes(lines).collect()}[9] == "Notreported"


def test_decoding_drops_sea_and_unknown_country_and_reports_them(spark, lines):
    arrivals = spark.createDataFrame(
        [
            arrival_row(cicid=1.0),
            arrival_row(cicid=2.0, i94mode=2.0),
            arrival_row(cicid=3.0, i94cit=582.0),
            arrival_row(cicid=4.0, i94addr=None),
        ],
        profile.I94_ARRIVALS,
    )
    kept = monthly.visitors(monthly.decoded_arrivals(arrivals, lines, ["201604"])).collect()
    assert [r.cicid for r in kept] == [1]
    unknown = {(r.code_type, r.code): r.rows for r in profile.unknown_codes(arrivals, lines).collect()}
    assert unknown == {("birth_country", "582"): 1}


def test_city_counted_once_despite_race_rows(spark):
    # A made-up city of 100 people with three race rows.
    rows = [("Smallville", "Quiver", 30.0, 50, 50, 100, 5, 10, 2.5, "QV", race, 30) for race in ("A", "B", "C")]
    df = spark.createDataFrame(rows, CITY_DEMOGRAPHICS)
    state = demographics.state_demographics(df).first()
    assert state.total_population == 100
    summary = demographics.state_summary(df).first()
    assert (summary.total_population, summary.race_count, len(summary.cities)) == (100, 90, 3)
    assert demographics.state_demographics(df, grain="row").first().total_population == 300


def test_monthly_job_replaces_only_its_period(spark, sf01, out_dir):
    inputs = ArrivalInputs.from_folder(spark, sf01)
    april = sorted(tuple(r) for r in jobs.arrivals_monthly_job(spark, inputs, out_dir, "201604").collect())
    may = sorted(tuple(r) for r in jobs.arrivals_monthly_job(spark, inputs, out_dir, "201605").collect())
    again = sorted(tuple(r) for r in jobs.arrivals_monthly_job(spark, inputs, out_dir, "201604").collect())
    assert april == again
    assert sorted(tuple(r) for r in jobs.period_sizes(spark, {n: f"{out_dir}/{n}" for n in jobs.MONTHLY_TABLES}, "201605").collect()) == may
    expected = monthly.visitors(monthly.decoded_arrivals(inputs.arrivals, inputs.code_lines, ["201604"])).count()
    assert dict(april)["immigrant"] == expected
    audit = {r.dataset: (r.rows, r.files >= 1, r.passed) for r in jobs.output_audit(spark, out_dir, "201604").collect()}
    assert audit["immigrant"] == (expected, True, True)


def test_monthly_job_through_written_dictionaries(spark, sf01, out_dir):
    inputs = ArrivalInputs.from_folder(spark, sf01)
    jobs.code_dictionaries_job(spark, inputs.code_lines, f"{out_dir}/dictionaries")
    via_tables = jobs.arrivals_monthly_job(spark, inputs, f"{out_dir}/a", "201603", dictionaries=f"{out_dir}/dictionaries")
    via_lines = jobs.arrivals_monthly_job(spark, inputs, f"{out_dir}/b", "201603")
    assert sorted(map(tuple, via_tables.collect())) == sorted(map(tuple, via_lines.collect()))


def test_backfill_resumes_and_equals_single_runs(spark, sf01, out_dir):
    inputs = ArrivalInputs.from_folder(spark, sf01)
    periods = ["201602", "201601", "201602"]
    first = sorted(tuple(r) for r in jobs.arrivals_backfill(spark, inputs, out_dir, periods).collect())
    second = sorted(tuple(r) for r in jobs.arrivals_backfill(spark, inputs, out_dir, periods).collect())
    assert first == second and [r[0] for r in first] == ["201601", "201602"]
    single = jobs.arrivals_monthly_job(spark, inputs, f"{out_dir}/single", "201601").collect()
    assert dict((r.table_name, r.rows) for r in single)["immigrant"] == first[0][1]


def test_audit_and_gates_fail(spark, sf01, out_dir):
    with pytest.raises(QualityCheckError, match="immigrant"):
        jobs.output_audit(spark, f"{out_dir}/nothing", "201604")
    with pytest.raises(QualityCheckError, match="201701"):
        checks.run_period_present(spark, sf01, ["201601", "201701"])
    with pytest.raises(QualityCheckError, match="no_such_table"):
        checks.run_tables_not_empty(spark, sf01, ["code_lines", "no_such_table"])


def test_small_tables_written_by_test(spark):
    folder = write_tables(spark, {"code_lines": CODE_LINES})
    assert codes.run_state_codes(spark, folder).count() == 3
