"""Elo ratings and scoring forecasts against plain loops over every game."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest

from matchup_analytics.plans import features, projections, ratings
from matchup_analytics.plans.market_sql import TOTALS_RESULTS_SQL


def test_elo_ratings_equal_a_plain_loop(spark, odd_dir):
    days = defaultdict(list)
    for g in features.upsert_games(spark, odd_dir).collect():
        if None not in (g.gameday, g.home_score, g.away_score):
            days[g.gameday].append(g)
    rating, want = defaultdict(lambda: 1500.0), {}
    for day in sorted(days):
        before = dict(rating)
        for g in days[day]:
            home, away = before.get(g.home_team, 1500.0), before.get(g.away_team, 1500.0)
            p = 1 / (1 + 10 ** ((away - home) / 400))
            change = 20 * ((g.home_score > g.away_score) + 0.5 * (g.home_score == g.away_score) - p)
            rating[g.home_team] += change
            rating[g.away_team] -= change
            want[g.game_id] = [home, away, p]
        for g in days[day]:
            want[g.game_id] += [rating[g.home_team], rating[g.away_team]]
    got = {r.game_id: r for r in ratings.elo_ratings(spark, odd_dir).collect()}
    assert sorted(got) == sorted(want)
    for game, r in got.items():
        assert [r.home_before, r.away_before, r.p_home, r.home_after, r.away_after] == pytest.approx(want[game])
    assert sum(rating.values()) / len(rating) == pytest.approx(1500)


def test_forecasts_minimise_the_penalised_error(spark, odd_dir, duck_odd):
    games = [g for g in features.upsert_games(spark, odd_dir).collect()
             if g.season is not None and g.week is not None and (g.game_type or "").strip(" ").upper() == "REG"]
    results = {r[0]: r for r in duck_odd.sql(
        f"SELECT game_id, total_line_median, result FROM ({TOTALS_RESULTS_SQL})").fetchall()}
    want = {}
    for season, week in {(g.season, g.week) for g in games}:
        known = [g for g in games if g.season == season and g.week < week
                 and g.home_score is not None and g.away_score is not None]
        if not known:
            continue
        scores = [s for g in known for s in ((g.home_team, g.away_team, g.home_score),
                                             (g.away_team, g.home_team, g.away_score))]
        now = [g for g in games if (g.season, g.week) == (season, week)]
        teams = sorted({t for g in [*known, *now] for t in (g.home_team, g.away_team)})
        place = {t: i for i, t in enumerate(teams)}
        mean = np.mean([s for _, _, s in scores])
        # one equation per score, and one per strength that pulls it towards 0
        rows = np.zeros((len(scores), 2 * len(teams)))
        for i, (team, other, _) in enumerate(scores):
            rows[i, place[team]] = rows[i, len(teams) + place[other]] = 1
        found = np.linalg.lstsq(np.vstack([rows, np.sqrt(10) * np.eye(2 * len(teams))]),
                                np.concatenate([[s - mean for _, _, s in scores], np.zeros(2 * len(teams))]))[0]
        attack, defence = found[:len(teams)], found[len(teams):]
        for g in now:
            h, a = place[g.home_team], place[g.away_team]
            want[g.game_id] = mean + attack[h] + defence[a], mean + attack[a] + defence[h]
    got = {r.game_id: r for r in projections.forecast_totals(spark, odd_dir).collect()}
    assert sorted(got) == sorted(want)
    for game, r in got.items():
        assert (r.home_points, r.away_points) == pytest.approx(want[game])
        assert r.total_points == pytest.approx(sum(want[game]))
        assert r.pick == (None if r.total_line is None else "over" if r.total_points > r.total_line else "under")
        if game in results:
            assert (r.total_line, r.result) == results[game][1:]
        else:
            assert r.result is None
    assert {r.pick for r in got.values()} == {None, "over", "under"}
