"""Subscription spells and successive songs on small made-up logs."""

from __future__ import annotations

from lakeforge.plans.music import listening
from lakeforge.sources.schemas import LISTEN_LOG
from tests.tables import log_row

DAY = 86_400_000


def test_spells_join_across_days_and_return(spark):
    # Free over two days, then paid, then free again; at one moment both levels are logged.
    levels = [(0, "free"), (5, "free"), (DAY, "free"), (DAY + 1, "free"), (DAY + 1, "paid"), (2 * DAY, "paid"), (5 * DAY, "free")]
    rows = [log_row(ts=ts, level=level, page="Home" if ts == 5 else "NextSong") for ts, level in reversed(levels)]
    rows += [log_row(ts=7, userId="2"), log_row(ts=7, userId="")]
    spells = listening.user_level_history(spark.createDataFrame(rows, LISTEN_LOG)).orderBy("user_id", "valid_from").collect()
    ms = lambda t: None if t is None else round(t.timestamp() * 1000)
    assert [(s.user_id, s.level, ms(s.valid_from), ms(s.valid_to), s.plays) for s in spells] == [
        (1, "free", 0, DAY + 1, 2), (1, "paid", DAY + 1, 5 * DAY, 3), (1, "free", 5 * DAY, None, 1), (2, "free", 7, None, 1),
    ]


def test_successors_cross_stretches_and_gaps(spark):
    # One session over several stretches, a play delivered twice, another user's session under the same id.
    plays = [(0, "a"), (0, "a"), (999, "b"), (1000, "a"), (5500, "b"), (5501, "b")]
    rows = [log_row(itemInSession=i, ts=i, song=s, artist="x") for i, s in plays] + [log_row(itemInSession=1, song="z", artist="x", userId="2")]
    rows += [log_row(itemInSession=1, song="no user", artist="x", userId=""), log_row(itemInSession=2, page="Home"), log_row(itemInSession=3)]
    got = listening.next_songs(spark.createDataFrame(rows, LISTEN_LOG)).collect()
    assert sorted((r.song, r.next_song, r.times) for r in got) == [("a", "b", 2), ("b", "a", 1), ("b", "b", 1)]
