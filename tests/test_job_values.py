"""Fitted and forecast jobs against NumPy over features that DuckDB worked out."""

from __future__ import annotations

import math

import numpy as np
import pytest

from matchup_analytics.config import MODEL_FEATURES
from matchup_analytics.plans import backtest, market, picks, projections
from matchup_analytics.plans.features_sql import (BUILD_FEATURES_LEAK_FREE_SQL, BUILD_FEATURES_SQL,
                                                  TYPED_GAMES_SQL)
from matchup_analytics.plans.market_sql import _LATEST, _QUOTES, CONSENSUS_CLOSING_SPREAD_SQL
from matchup_analytics.plans.picks_sql import PREDICT_WIN_SQL

from .test_models import newton_solution


def inputs_of(rows, features=MODEL_FEATURES):
    return rows[list(features)].astype(float).fillna(0.0).to_numpy()


def least_squares(x, y):
    """Smallest-norm coefficients and intercept."""
    beta = np.linalg.lstsq(x - x.mean(axis=0), y - y.mean(), rcond=1e-10)[0]
    return beta, y.mean() - beta @ x.mean(axis=0)


def played(duck, sql):
    rows = duck.sql(sql).df()
    rows = rows[rows.home_score.notna() & rows.away_score.notna()]
    return rows[rows.season <= 2023], rows[rows.season == 2024]


@pytest.fixture(scope="module")
def published(duck_odd):
    return played(duck_odd, BUILD_FEATURES_SQL)


@pytest.fixture(scope="module")
def leak_free(duck_odd):
    return played(duck_odd, BUILD_FEATURES_LEAK_FREE_SQL)


def test_fitted_weights(spark, odd_dir, published):
    train, _ = published
    x, margin = inputs_of(train), train.point_diff.to_numpy(float)
    beta, intercept = least_squares(x, margin)
    got = {r.term: r.weight for r in backtest.fit_margin_ols(spark, odd_dir).collect()}
    assert [got[t] for t in (*MODEL_FEATURES, "intercept")] == pytest.approx([*beta, intercept], rel=1e-4)
    want = newton_solution(x, (margin > 0).astype(float), 1.0)
    got = {r.term: r.weight for r in backtest.fit_win_logistic(spark, odd_dir).collect()}
    assert [got[t] for t in ("intercept", *MODEL_FEATURES)] == pytest.approx(want, rel=1e-4, abs=1e-7)


def test_leak_free_report(spark, odd_dir, leak_free):
    train, valid = leak_free
    beta, intercept = least_squares(inputs_of(train), train.point_diff.to_numpy(float))
    weights = newton_solution(inputs_of(train), (train.point_diff > 0).to_numpy(float), 1.0)
    report = backtest.backtest_leak_free(spark, odd_dir).first()
    for rows, split in ((train, "train"), (valid, "valid")):
        missed = rows.point_diff - (inputs_of(rows) @ beta + intercept)
        assert report.ols[f"{split}_mae"] == pytest.approx(abs(missed).mean(), rel=1e-4)
        assert report.ols[f"{split}_r2"] == pytest.approx(
            1 - (missed ** 2).mean() / rows.point_diff.var(ddof=0), rel=1e-4, abs=1e-6)
        p = 1 / (1 + np.exp(-(inputs_of(rows) @ weights[1:] + weights[0])))
        won = (rows.point_diff > 0).to_numpy()
        assert report.logistic[f"{split}_logloss"] == pytest.approx(-np.log(np.where(won, p, 1 - p)).mean(), rel=1e-4)
        assert report.logistic[f"{split}_acc"] == pytest.approx(((p >= 0.5) == won).mean())


def test_week_scored_with_fitted_weights(spark, odd_dir, duck_odd, published):
    beta, _ = least_squares(inputs_of(published[0]), published[0].point_diff.to_numpy(float))
    slate = duck_odd.sql(f"SELECT * FROM ({BUILD_FEATURES_SQL}) WHERE season = 2024 AND week = 10").df()
    want = sorted(zip(slate.game_id, inputs_of(slate) @ beta))
    got = sorted((r.game_id, r.model_spread, r.home_win_prob, r.pick_side, r.pick_confidence_0_1)
                 for r in picks.calibrate_then_pick(spark, odd_dir).collect())
    assert len(got) == len(want) > 0
    for (game, spread), (own, found, p, side, confidence) in zip(want, got):
        assert own == game and found == pytest.approx(spread, rel=1e-4, abs=1e-6)
        assert p == pytest.approx(1 / (1 + math.exp(-found)))
        assert (side, confidence) == ("HOME" if p >= 0.5 else "AWAY", pytest.approx(abs(p - 0.5) * 2))


def test_blend_of_form_and_market(spark, odd_dir, duck_odd, leak_free):
    spreads = duck_odd.sql(CONSENSUS_CLOSING_SPREAD_SQL).df().set_index("game_id").median_spread
    train, valid = (rows[rows.game_id.isin(spreads.index)].assign(market=lambda r: -r.game_id.map(spreads))
                    for rows in leak_free)
    got = {r.input_set: r for r in market.blend_model_with_market(spark, odd_dir).collect()}
    for name, columns in {"form": MODEL_FEATURES, "market": ["market"], "both": [*MODEL_FEATURES, "market"]}.items():
        beta, intercept = least_squares(inputs_of(train, columns), train.point_diff.to_numpy(float))
        r = got[name]
        assert (r.n_train, r.n_valid) == (len(train), len(valid))
        assert r.market_weight == (None if name == "form" else pytest.approx(beta[-1], rel=1e-4))
        for rows, mae in ((train, r.train_mae), (valid, r.valid_mae)):
            assert mae == pytest.approx(abs(rows.point_diff - inputs_of(rows, columns) @ beta - intercept).mean(), rel=1e-4)


def test_projected_records_add_up(spark, odd_dir, duck_odd):
    games = duck_odd.sql(f"""WITH typed AS (SELECT 1), {_LATEST}, p AS (
        SELECT game_id, avg(p_home_win) AS p FROM ({PREDICT_WIN_SQL}) GROUP BY game_id)
        SELECT l.home_team, l.away_team, l.home_score - l.away_score AS margin, coalesce(p, 0.5) AS p
        FROM latest l LEFT JOIN p USING (game_id) WHERE upper(trim(game_type)) = 'REG' AND season = 2025""").df()
    wins, expected, left = {}, {}, {}
    for g in games.itertuples():
        for team, won, p in ((g.home_team, g.margin > 0, g.p), (g.away_team, g.margin < 0, 1 - g.p)):
            open_game = g.margin != g.margin
            wins[team] = wins.get(team, 0) + bool(won)
            left[team] = left.get(team, 0) + open_game
            expected[team] = expected.get(team, 0) + (p if open_game else won)
    got = projections.project_final_records(spark, odd_dir).collect()
    assert {r.team for r in got} == set(wins) and any(left.values())
    for team in wins:
        own = [r for r in got if r.team == team]
        assert sorted(r.final_wins for r in own) == list(range(wins[team], wins[team] + left[team] + 1))
        assert sum(r.probability for r in own) == pytest.approx(1)
        assert sum(r.probability * r.final_wins for r in own) == pytest.approx(expected[team])


def test_approximate_weather_medians_are_near_the_middle(spark, odd_dir, duck_odd):
    got = {r.season: r for r in market.approx_season_weather_medians(spark, odd_dir).collect()}
    rows = duck_odd.sql(f"SELECT season, temp, wind FROM ({TYPED_GAMES_SQL}) WHERE game_type = 'REG'").df()
    for season, own in rows.dropna(subset=["season"]).groupby("season"):
        for column in ("temp", "wind"):
            values = own[column].dropna().sort_values().to_numpy()
            value = got[season][f"{column}_median"]
            target = math.ceil(len(values) / 2)
            assert (values < value).sum() + 1 - 0.01 * len(values) <= target <= (values <= value).sum() + 0.01 * len(values)
            assert value in values


def test_arbitrage_windows_use_linked_quotes_from_before_the_game(spark, odd_dir, duck_odd):
    quotes = duck_odd.sql(f"""WITH {_QUOTES} SELECT game_id, gameday, book, quoted_at, quote_id, home_moneyline,
        away_moneyline FROM quotes WHERE game_id IS NOT NULL AND quoted_at < CAST(gameday AS TIMESTAMP)""").fetchall()
    linked = spark.createDataFrame(quotes, "game_id string, gameday date, book string, quoted_at timestamp_ntz, "
                                           "quote_id long, home_moneyline int, away_moneyline int")
    got = sorted(map(tuple, market.arbitrage_windows(spark, odd_dir).collect()))
    assert got and got == sorted(map(tuple, market.price_windows(linked).collect()))
