"""The replay of a season against a fit per week over rows picked by plain loops."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from matchup_analytics.plans import features, market, projections
from matchup_analytics.sources.games import ingest_games


def test_replay_knows_only_what_was_delivered(spark, small_dir):
    inputs = features.FORM_DIFFERENCES
    form = features.form_as_known(spark, small_dir).collect()
    delivered = ingest_games(spark, small_dir).select("game_id", "ingested_at", "home_score", "away_score").collect()
    spreads = {r.game_id: r.median_spread for r in market.consensus_closing_spread(spark, small_dir).collect()}
    results = {r.game_id: r.result for r in market.ats_results(spark, small_dir).collect()}
    slate = [r for r in form if r.season == 2024 and r.week is not None]
    got = {r.game_id: r for r in projections.replay_season(spark, small_dir).collect()}
    assert sorted(got) == sorted(r.game_id for r in slate)

    fitted = bets = 0
    for week in {r.week for r in slate}:
        now = [r for r in slate if r.week == week]
        cut_off = min(r.gameday for r in now)
        known = {}
        for d in sorted(delivered, key=lambda d: d.ingested_at):
            if d.ingested_at < dt.datetime.combine(cut_off, dt.time()):
                known[d.game_id] = None if None in (d.home_score, d.away_score) else d.home_score - d.away_score
        train = [r for r in form if r.gameday < cut_off and known.get(r.game_id) is not None]
        x = np.array([[r[c] or 0.0 for c in inputs] for r in train]).reshape(-1, len(inputs))
        y = np.array([known[r.game_id] for r in train])
        beta = np.linalg.lstsq(x - x.mean(axis=0), y - y.mean(), rcond=1e-10)[0]
        fitted += len(train)
        for r in now:
            row = got[r.game_id]
            margin = y.mean() + (np.array([r[c] or 0.0 for c in inputs]) - x.mean(axis=0)) @ beta
            assert row.n_train == len(train) and row.predicted_margin == pytest.approx(margin, rel=1e-6, abs=1e-6)
            spread = spreads.get(r.game_id)
            bet = "none" if spread is None or abs(margin + spread) <= 3 else "home" if margin + spread > 0 else "away"
            assert (row.median_spread, row.bet) == (spread, bet)
            result = results.get(r.game_id)
            settled = None if bet == "none" or result is None else (
                "push" if result == "push" else "won" if result == bet else "lost")
            assert row.outcome == settled
            bets += bet != "none"
    assert fitted and bets


def test_a_season_without_earlier_games_has_no_forecast(spark, small_dir):
    first = projections.replay_season(spark, small_dir, season=2018).where("week = 1").collect()
    assert first and {(r.n_train, r.predicted_margin, r.bet) for r in first} == {(0, None, "none")}
