"""Every job that plain SQL can state, against its check SQL.

Runs on the small folder of odd rows (NULLs, repeats, repeated keys, dirty
text) and compares whole results, order-free, with doubles rounded.
"""

from __future__ import annotations

import pytest

from matchup_analytics.plans import backtest, features, line_history, market, picks, ratings, reports
from matchup_analytics.plans import market_sql as M
from matchup_analytics.plans import picks_sql as K

from .compare import assert_same_rows

CASES = [
    (features.ingest_games_table, K.INGEST_GAMES_SQL),
    (features.regular_season_games, K.REGULAR_SEASON_GAMES_SQL),
    (features.played_games, K.PLAYED_GAMES_SQL),
    (features.game_outcomes, K.GAME_OUTCOMES_SQL),
    (features.dome_flags, K.DOME_FLAGS_SQL),
    (features.impute_weather, K.IMPUTE_WEATHER_SQL),
    (features.weather_buckets, K.WEATHER_BUCKETS_SQL),
    (features.team_games, K.TEAM_GAMES_SQL),
    (features.team_rolling_form, K.TEAM_ROLLING_FORM_SQL),
    (features.team_form_leak_free, K.TEAM_FORM_LEAK_FREE_SQL),
    (features.matchup_form, K.MATCHUP_FORM_SQL),
    (backtest.model_inputs, K.MODEL_INPUTS_SQL),
    (backtest.temporal_split, K.TEMPORAL_SPLIT_SQL),
    (backtest.predict_margin, K.PREDICT_MARGIN_SQL),
    (backtest.predict_win, K.PREDICT_WIN_SQL),
    (backtest.regression_metrics, K.REGRESSION_METRICS_SQL),
    (backtest.classification_metrics, K.CLASSIFICATION_METRICS_SQL),
    (picks.week_picks, K.WEEK_PICKS_SQL),
    (picks.week_picks_no_odds, K.WEEK_PICKS_NO_ODDS_SQL),
    (picks.week_picks_with_intercept, K.WEEK_PICKS_WITH_INTERCEPT_SQL),
    (picks.week_picks_logistic, K.WEEK_PICKS_LOGISTIC_SQL),
    (picks.week_picks_match_season, K.WEEK_PICKS_MATCH_SEASON_SQL),
    (picks.score_all_games, K.SCORE_ALL_GAMES_SQL),
    (picks.odds_edges, K.ODDS_EDGES_SQL),
    (picks.ingest_odds, K.INGEST_ODDS_SQL),
    (reports.pick_accuracy_by_week, K.PICK_ACCURACY_BY_WEEK_SQL),
    (reports.confidence_tiers, K.CONFIDENCE_TIERS_SQL),
    (reports.win_probability_calibration, K.WIN_PROBABILITY_CALIBRATION_SQL),
    (reports.weather_scoring_summary, K.WEATHER_SCORING_SUMMARY_SQL),
    (reports.feature_drift_by_season, K.FEATURE_DRIFT_BY_SEASON_SQL),
    (ratings.latest_team_form, K.LATEST_TEAM_FORM_SQL),
    (market.ingest_lines, M.INGEST_LINES_SQL),
    (market.closing_lines, M.CLOSING_LINES_SQL),
    (market.consensus_closing_spread, M.CONSENSUS_CLOSING_SPREAD_SQL),
    (market.line_movement, M.LINE_MOVEMENT_SQL),
    (line_history.book_lead_lag, M.BOOK_LEAD_LAG_SQL),
    (market.ats_results, M.ATS_RESULTS_SQL),
    (market.team_ats_records, M.TEAM_ATS_RECORDS_SQL),
    (market.market_vs_model_backtest, K.MARKET_VS_MODEL_SQL),
    (market.totals_results, M.TOTALS_RESULTS_SQL),
    (market.moneyline_implied_probabilities, M.MONEYLINE_IMPLIED_PROBABILITIES_SQL),
    (market.book_feed_quality, M.BOOK_FEED_QUALITY_SQL),
    (market.book_activity, M.BOOK_ACTIVITY_SQL),
    (market.heavy_hitter_matchups, M.HEAVY_HITTER_MATCHUPS_SQL),
    (ratings.team_season_records, M.TEAM_SEASON_RECORDS_SQL),
    (ratings.strength_of_schedule, M.STRENGTH_OF_SCHEDULE_SQL),
    (ratings.team_head_to_head, M.TEAM_HEAD_TO_HEAD_SQL),
    (ratings.home_field_advantage, M.HOME_FIELD_ADVANTAGE_SQL),
    (ratings.quarterback_records, M.QUARTERBACK_RECORDS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_check_sql(spark, odd_dir, duck_odd, job, sql):
    assert_same_rows(job(spark, odd_dir), duck_odd.sql(sql).df())
