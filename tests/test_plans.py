"""Plan shape: no Python in the hot path, broadcast dictionaries, filters
and column pruning reaching the scans, bounded top-k."""

from __future__ import annotations

import pytest

from lakeforge.plans.arrivals import monthly, profile, reference, star as arrival_star
from lakeforge.plans.music import lookups, star as music_star
from lakeforge.sources.readers import read_table


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


READ_ONLY_QUERIES = [
    music_star.run_top_songs, music_star.run_users_dimension, music_star.run_songplays_preview,
    music_star.run_unmatched_plays, lookups.run_session_song_rows, lookups.run_combined_event_history,
    monthly.run_visitors_by_city, monthly.run_destination_climate, reference.run_port_airports,
    arrival_star.run_clean_arrivals, profile.run_unknown_codes, profile.run_mode_summary,
]


@pytest.mark.parametrize("run", READ_ONLY_QUERIES, ids=lambda f: f.__name__)
def test_no_python_functions_in_plans(spark, sf001, run):
    plan = plan_of(run(spark, sf001))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_dictionaries_are_broadcast_and_period_filter_reaches_scan(spark, sf001):
    plan = plan_of(monthly.run_visitors(spark, sf001))
    assert plan.count("BroadcastHashJoin") + plan.count("BroadcastNestedLoopJoin") >= 4
    assert "EqualTo(i94mon,4.0)" in plan


def test_play_filter_and_pruning_reach_scan(spark, sf001):
    plan = plan_of(music_star.time_dimension(read_table(spark, sf001, "listen_log")))
    assert "EqualTo(page,NextSong)" in plan
    assert "ReadSchema: struct<page:string,ts:bigint>" in plan


def test_top_k_is_bounded(spark, sf001):
    plan = plan_of(music_star.run_top_songs(spark, sf001))
    assert "TakeOrderedAndProject" in plan or "limit=10" in plan.replace(" ", "")
