"""The stream of usage figures: late rows, stops between and within batches."""

from __future__ import annotations

import datetime

import pytest

from lakeforge.sources.readers import stream_table
from lakeforge.sources.schemas import LISTEN_LOG
from lakeforge.streaming import usage
from tests.tables import log_row

HOUR = 3_600_000
START = 1541030400000  # 2018-11-01 00:00 UTC


def test_late_rows_and_stops_change_nothing(spark, out_dir, monkeypatch):
    # Made-up log files: users that return in later files, logged-out rows, a row two days late, a delivered copy.
    files = [
        [log_row(ts=START, userId="1"), log_row(ts=START + 1, userId="", page="Home"), log_row(ts=START + 48 * HOUR, userId="2")],
        [log_row(ts=START + HOUR - 1, userId="1"), log_row(ts=START + HOUR - 1, userId="3", page="Home"), log_row(ts=START + HOUR, userId="")],
        [log_row(ts=START, userId="1"), log_row(ts=START - 1, userId="9")],
    ]
    hour = lambda n: datetime.datetime(2018, 11, 1) + datetime.timedelta(hours=n)
    expected = [(hour(-1), 1, 1, 1), (hour(0), 5, 3, 2), (hour(1), 1, 1, 0), (hour(48), 1, 1, 1)]

    def add(rows):
        spark.createDataFrame(rows, LISTEN_LOG).coalesce(1).write.mode("append").parquet(f"{out_dir}/listen_log.parquet")

    def run():
        stream = stream_table(spark, out_dir, "listen_log", LISTEN_LOG, max_files=1)
        return sorted(map(tuple, usage.hourly_usage_stream(spark, stream, f"{out_dir}/out", f"{out_dir}/checkpoint").collect()))

    add(files[0])
    assert run() == [(hour(0), 2, 1, 1), (hour(48), 1, 1, 1)]
    add(files[1])
    add(files[2])
    write = usage.write_period
    with monkeypatch.context() as stopped:

        def stop_before_usage(df, path, by):
            if path.endswith("usage"):
                raise RuntimeError("stopped")
            write(df, path, by)

        stopped.setattr(usage, "write_period", stop_before_usage)
        with pytest.raises(Exception, match="stopped"):
            run()
    assert run() == run() == expected


def test_empty_log_gives_no_hours(spark, out_dir):
    spark.createDataFrame([], LISTEN_LOG).write.parquet(f"{out_dir}/listen_log.parquet")
    assert usage.run_hourly_usage_stream(spark, out_dir, f"{out_dir}/out").collect() == []
