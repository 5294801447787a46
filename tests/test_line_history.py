"""Shifts and daily summaries of spreads against exhaustive search and exact ranks."""

from __future__ import annotations

import bisect
import datetime as dt
import itertools
import math
from collections import defaultdict

import numpy as np
import pytest

from matchup_analytics.operators.shifts import level_stretches, stretch_starts
from matchup_analytics.plans import line_history
from matchup_analytics.sources.tables import read_table


def best_cut(values, cost):
    """All cuts compared: cost, then number of stretches, then starts."""
    found = []
    for inner in itertools.product([0, 1], repeat=len(values) - 1):
        starts = [0, *[i + 1 for i, cut in enumerate(inner) if cut]]
        total = sum(((values[a:b] - values[a:b].mean()) ** 2).sum() + cost
                    for a, b in zip(starts, [*starts[1:], len(values)]))
        found.append((total, len(starts), starts))
    least = min(found)[0]
    return min((count, starts) for total, count, starts in found if total <= least + 1e-9)[1]


def test_stretches_equal_exhaustive_search():
    pick = np.random.default_rng(1)
    several = 0
    for n in list(range(1, 10)) * 12:
        # few levels two points apart, so that cuts often cost the same
        values = pick.choice([-6.0, -4.0, -2.0, 0.5], n)
        starts = stretch_starts(values, 3.0)
        assert starts == best_cut(values, 3.0)
        several += len(starts) > 1
    assert several > 20
    assert stretch_starts(np.array([0.0, 2.0, 2.0, 2.0]), 3.0) == [0]  # one or two stretches cost 6


def test_stretches_of_made_up_games(spark):
    start = dt.datetime(2024, 9, 1)
    hours = [("A", start + dt.timedelta(hours=h), v) for h, v in
             [(0, -3.0), (5, -3.0), (6, -3.5), (30, 2.0), (31, 2.5), (40, 2.0)]]
    df = spark.createDataFrame(hours[::-1] + [("B", start, 1.0)],
                               "game_id string, hour timestamp_ntz, value double")
    got = sorted(map(tuple, level_stretches(df).collect()))
    low, high = -9.5 / 3, 6.5 / 3
    assert [r[:4] for r in got] == [("A", start, start + dt.timedelta(hours=6), 3),
                                    ("A", start + dt.timedelta(hours=30), start + dt.timedelta(hours=40), 3),
                                    ("B", start, start, 1)]
    assert [r[4] for r in got] == pytest.approx([low, high, 1.0])
    assert got[0][5] is None and got[1][5] == pytest.approx(high - low) and got[2][5] is None


def test_every_quoted_hour_lies_in_one_stretch(spark, odd_dir, duck_odd):
    from matchup_analytics.plans.market_sql import _QUOTES
    rows = duck_odd.sql(f"""WITH {_QUOTES} SELECT game_id, date_trunc('hour', quoted_at), avg(home_spread)
        FROM quotes WHERE game_id IS NOT NULL AND quoted_at < CAST(gameday AS TIMESTAMP)
        AND home_spread IS NOT NULL GROUP BY ALL""").fetchall()
    series = defaultdict(list)
    for game, hour, value in sorted(rows):
        series[game].append((hour, value))
    want = []
    for game, points in series.items():
        values = np.array([v for _, v in points])
        starts = stretch_starts(values, 3.0)
        for a, b in zip(starts, [*starts[1:], len(points)]):
            want.append((game, points[a][0], points[b - 1][0], b - a, round(values[a:b].mean(), 9)))
    got = [(r.game_id, r.start_hour, r.end_hour, r.hours, round(r.level, 9))
           for r in line_history.line_shift_points(spark, odd_dir).collect()]
    assert sorted(got) == sorted(want) and len(got) > len(series)


def test_summaries_of_days_answer_for_four_weeks(spark, small_dir):
    quotes = {r.quote_id: (r.quoted_at.date(), r.home_spread)
              for r in read_table(spark, small_dir, "lines").collect() if r.home_spread is not None}
    by_day = defaultdict(list)
    for day, spread in quotes.values():
        by_day[day].append(spread)
    got = line_history.daily_spread_sketches(spark, small_dir).collect()
    assert sorted(r.day for r in got) == sorted(by_day)
    for r in got:
        values = sorted(v for back in range(28) for v in by_day.get(r.day - dt.timedelta(days=back), ()))
        assert r.n == len(values)
        for share, value in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75)):
            target = math.ceil(share * r.n)
            first, last = bisect.bisect_left(values, value) + 1, bisect.bisect_right(values, value)
            assert first <= last
            assert first - 0.01 * r.n <= target <= last + 0.01 * r.n
