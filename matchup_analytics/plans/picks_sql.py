"""Check SQL (DuckDB dialect) for the scoring, picks, model and report jobs.

Standalone queries over the raw tables registered as views (``games``,
``odds``, ``lines``); weights come from the package constants.  Tests run
them next to the Spark jobs and compare results.
"""

from __future__ import annotations

from ..config import (LOG_LOSS_EPS, MODEL_FEATURES, PUBLISHED_MARGIN_INTERCEPT,
                      PUBLISHED_MARGIN_WEIGHTS, PUBLISHED_WIN_INTERCEPT, PUBLISHED_WIN_WEIGHTS)
from .features_sql import BUILD_FEATURES_SQL, FILLED_GAMES_SQL, TYPED_GAMES_SQL
from .market_sql import _QUOTES


def _score(weights, intercept=0.0) -> str:
    return " + ".join([repr(float(intercept))] + [f"({weights[f]!r}) * {f}" for f in MODEL_FEATURES])


_MARGIN = _score(PUBLISHED_MARGIN_WEIGHTS)
_WIN = _score(PUBLISHED_WIN_WEIGHTS, PUBLISHED_WIN_INTERCEPT)

_FILLS = ", ".join(f"coalesce({f}, 0.0) AS {f}" for f in MODEL_FEATURES if f != "is_dome")

# Feature rows with the model inputs filled (is_dome as integer 0/1).
_FILLED = f"""
f AS ({BUILD_FEATURES_SQL}),
filled AS (SELECT * REPLACE ({_FILLS}, CAST(coalesce(is_dome, false) AS INTEGER) AS is_dome)
           FROM f)
"""

_SCORED = f"""{_FILLED},
scored AS (
  SELECT *, {_MARGIN} AS model_spread, 1.0 / (1.0 + exp(-({_MARGIN}))) AS home_win_prob,
         CASE WHEN 1.0 / (1.0 + exp(-({_MARGIN}))) >= 0.5 THEN 'HOME' ELSE 'AWAY' END AS pick_side,
         abs(1.0 / (1.0 + exp(-({_MARGIN}))) - 0.5) * 2 AS pick_confidence_0_1
  FROM filled
)
"""

SCORE_ALL_GAMES_SQL = f"""WITH {_SCORED}
SELECT game_id, season, week, home_team, away_team, model_spread, home_win_prob, pick_side,
       pick_confidence_0_1 FROM scored"""

WEEK_PICKS_NO_ODDS_SQL = f"""WITH {_SCORED}
SELECT * FROM scored WHERE season = 2024 AND week = 10"""


def _week_picks(spread: str, prob: str, match_season: bool = False) -> str:
    season_cond = " AND s.season IS NOT DISTINCT FROM o.season" if match_season else ""
    season_cols = "" if match_season else ", o.season AS season_y"
    return f"""WITH {_FILLED},
s AS (
  SELECT *, {spread} AS model_spread, {prob} AS home_win_prob FROM filled
  WHERE season = 2024 AND week = 10
)
SELECT {'s.*' if match_season else 's.* RENAME (season AS season_x)'},
       CASE WHEN s.home_win_prob >= 0.5 THEN 'HOME' ELSE 'AWAY' END AS pick_side,
       abs(s.home_win_prob - 0.5) * 2 AS pick_confidence_0_1,
       o.home_spread{season_cols}, o.book, o.posted_at,
       s.model_spread - o.home_spread AS spread_edge_pts
FROM s LEFT JOIN odds o ON s.week IS NOT DISTINCT FROM o.week
     AND s.home_team IS NOT DISTINCT FROM o.home_team
     AND s.away_team IS NOT DISTINCT FROM o.away_team{season_cond}"""


_MARGIN_I = _score(PUBLISHED_MARGIN_WEIGHTS, PUBLISHED_MARGIN_INTERCEPT)
WEEK_PICKS_SQL = _week_picks(_MARGIN, f"1.0 / (1.0 + exp(-({_MARGIN})))")
WEEK_PICKS_WITH_INTERCEPT_SQL = _week_picks(_MARGIN_I, f"1.0 / (1.0 + exp(-({_MARGIN_I})))")
WEEK_PICKS_LOGISTIC_SQL = _week_picks(_MARGIN, f"1.0 / (1.0 + exp(-({_WIN})))")
WEEK_PICKS_MATCH_SEASON_SQL = _week_picks(_MARGIN, f"1.0 / (1.0 + exp(-({_MARGIN})))", True)

ODDS_EDGES_SQL = f"""WITH {_SCORED}
SELECT s.game_id, s.season, s.week, s.home_team, s.away_team, s.model_spread, o.home_spread,
       o.season AS odds_season, o.book, s.model_spread - o.home_spread AS spread_edge_pts
FROM scored s LEFT JOIN odds o ON s.week IS NOT DISTINCT FROM o.week
     AND s.home_team IS NOT DISTINCT FROM o.home_team
     AND s.away_team IS NOT DISTINCT FROM o.away_team"""

MODEL_INPUTS_SQL = f"""WITH {_FILLED}
SELECT game_id, season, week, point_diff, home_win, {", ".join(
    "CAST(is_dome AS DOUBLE) AS is_dome" if f == "is_dome" else f for f in MODEL_FEATURES)}
FROM filled"""

TEMPORAL_SPLIT_SQL = f"""WITH f AS ({BUILD_FEATURES_SQL})
SELECT game_id, season, week, CASE WHEN season <= 2023 THEN 'train' ELSE 'valid' END AS split
FROM f WHERE home_score IS NOT NULL AND away_score IS NOT NULL
     AND (season <= 2023 OR season = 2024)"""

PREDICT_MARGIN_SQL = f"""WITH {_FILLED}
SELECT game_id, season, week, {_MARGIN_I} AS pred_margin FROM filled"""

PREDICT_WIN_SQL = f"""WITH {_FILLED}
SELECT game_id, season, week, 1.0 / (1.0 + exp(-({_WIN}))) AS p_home_win,
       CASE WHEN 1.0 / (1.0 + exp(-({_WIN}))) >= 0.5 THEN 1 ELSE 0 END AS pred_class
FROM filled"""

_SPLIT = f"""{_FILLED},
rows AS (
  SELECT CASE WHEN season <= 2023 THEN 'train' ELSE 'valid' END AS split,
         home_score - away_score AS y, CASE WHEN home_score > away_score THEN 1 ELSE 0 END AS c,
         {_MARGIN_I} AS pred, 1.0 / (1.0 + exp(-({_WIN}))) AS p
  FROM filled WHERE home_score IS NOT NULL AND away_score IS NOT NULL
       AND (season <= 2023 OR season = 2024)
)
"""

REGRESSION_METRICS_SQL = f"""WITH {_SPLIT}
SELECT split, count(*) AS n, avg(abs(pred - y)) AS mae,
       CASE WHEN var_pop(y) = 0 THEN CASE WHEN avg((pred - y) ^ 2) = 0 THEN 1.0 ELSE 0.0 END
            ELSE 1 - avg((pred - y) ^ 2) / var_pop(y) END AS r2
FROM rows GROUP BY split"""

CLASSIFICATION_METRICS_SQL = f"""WITH {_SPLIT},
ranked AS (
  SELECT *, rank() OVER (PARTITION BY split ORDER BY p)
              + (count(*) OVER (PARTITION BY split, p) - 1) / 2.0 AS r
  FROM rows
)
SELECT split, count(*) AS n,
       avg(CASE WHEN (p >= 0.5)::INTEGER = c THEN 1.0 ELSE 0.0 END) AS accuracy,
       -avg(c * ln(least(greatest(p, {LOG_LOSS_EPS!r}), 1 - {LOG_LOSS_EPS!r}))
            + (1 - c) * ln(1 - least(greatest(p, {LOG_LOSS_EPS!r}), 1 - {LOG_LOSS_EPS!r})))
         AS log_loss,
       CASE WHEN sum(c) > 0 AND sum(1 - c) > 0
            THEN (sum(r * c) - sum(c) * (sum(c) + 1) / 2.0) / (sum(c) * sum(1 - c)) END
         AS roc_auc
FROM ranked GROUP BY split"""

_DECIDED = f"""{_SCORED},
decided AS (
  SELECT *, CASE WHEN (pick_side = 'HOME' AND home_score > away_score)
                   OR (pick_side = 'AWAY' AND away_score > home_score) THEN 1 ELSE 0 END AS ok
  FROM scored WHERE home_score IS NOT NULL AND away_score IS NOT NULL
       AND home_score <> away_score
)
"""

PICK_ACCURACY_BY_WEEK_SQL = f"""WITH {_DECIDED}
SELECT season, week, count(*) AS n_games, sum(ok) AS n_correct, sum(ok) / count(*) AS accuracy
FROM decided GROUP BY season, week"""

CONFIDENCE_TIERS_SQL = f"""WITH {_DECIDED}
SELECT CASE WHEN pick_confidence_0_1 < 0.25 THEN 'low' WHEN pick_confidence_0_1 < 0.5
            THEN 'medium' WHEN pick_confidence_0_1 < 0.75 THEN 'high' ELSE 'very_high' END
         AS tier,
       count(*) AS n_games, sum(ok) AS n_correct, sum(ok) / count(*) AS accuracy,
       avg(pick_confidence_0_1) AS mean_confidence
FROM decided GROUP BY tier"""

WIN_PROBABILITY_CALIBRATION_SQL = f"""WITH {_FILLED},
p AS (SELECT 1.0 / (1.0 + exp(-({_WIN}))) AS p,
             CASE WHEN home_score > away_score THEN 1.0 ELSE 0.0 END AS y
      FROM filled WHERE home_score IS NOT NULL AND away_score IS NOT NULL)
SELECT least(floor(p * 10), 9)::INTEGER AS band, count(*) AS n, avg(p) AS mean_p,
       avg(y) AS win_rate, avg((p - y) ^ 2) AS brier
FROM p GROUP BY band"""

WEATHER_SCORING_SUMMARY_SQL = f"""WITH f AS ({BUILD_FEATURES_SQL})
SELECT temp_bucket, wind_bucket, count(*) AS games, avg(total_points) AS mean_total_points,
       avg(home_win) AS home_win_rate, avg(is_dome::INTEGER) AS dome_share
FROM f WHERE home_score IS NOT NULL AND away_score IS NOT NULL
GROUP BY temp_bucket, wind_bucket"""

FEATURE_DRIFT_BY_SEASON_SQL = f"""WITH {_FILLED},
long AS (UNPIVOT (SELECT season, {", ".join(
    f"CAST({f} AS DOUBLE) AS {f}" for f in MODEL_FEATURES)} FROM filled)
         ON {", ".join(MODEL_FEATURES)} INTO NAME feature VALUE v)
SELECT season, feature, count(*) AS n, avg(v) AS mean, stddev_samp(v) AS stddev,
       avg(CASE WHEN v = 0 THEN 1.0 ELSE 0.0 END) AS share_zero
FROM long GROUP BY season, feature"""

INGEST_ODDS_SQL = """
SELECT o.*, count(*) OVER (PARTITION BY week, home_team, away_team) AS key_rows,
       count(*) OVER (PARTITION BY week, home_team, away_team, season) AS season_rows
FROM odds o"""

INGEST_GAMES_SQL = TYPED_GAMES_SQL

REGULAR_SEASON_GAMES_SQL = f"SELECT * FROM ({TYPED_GAMES_SQL}) WHERE game_type = 'REG'"

PLAYED_GAMES_SQL = (f"SELECT * FROM ({TYPED_GAMES_SQL}) "
                    "WHERE home_score IS NOT NULL AND away_score IS NOT NULL")

GAME_OUTCOMES_SQL = f"""
SELECT game_id, ingested_at, home_score - away_score AS point_diff,
       home_score + away_score AS total_points,
       CASE WHEN home_score - away_score > 0 THEN 1 ELSE 0 END AS home_win,
       CASE WHEN home_score - away_score < 0 THEN 1 ELSE 0 END AS home_loss,
       CASE WHEN home_score - away_score = 0 THEN 1 ELSE 0 END AS home_tie
FROM ({TYPED_GAMES_SQL})"""

DOME_FLAGS_SQL = f"""
SELECT game_id, ingested_at, stadium_id,
       coalesce(stadium_id IN ('ATL97','ARI02','HOU02','IND02','MIN02','NO01',
                               'DET02','DAL02','LAR30','LAC30','LV01'), false) AS is_dome
FROM ({TYPED_GAMES_SQL})"""

IMPUTE_WEATHER_SQL = f"""
SELECT game_id, ingested_at, season, is_dome, temp, wind FROM ({FILLED_GAMES_SQL})"""

WEATHER_BUCKETS_SQL = f"""
SELECT game_id, ingested_at, temp, wind,
  CASE WHEN temp > -10 AND temp <= 32 THEN 'frigid' WHEN temp > 32 AND temp <= 50 THEN 'cold'
       WHEN temp > 50 AND temp <= 70 THEN 'mild' WHEN temp > 70 AND temp <= 85 THEN 'warm'
       WHEN temp > 85 AND temp <= 200 THEN 'hot' END AS temp_bucket,
  CASE WHEN wind > -1 AND wind <= 3 THEN 'calm' WHEN wind > 3 AND wind <= 10 THEN 'breeze'
       WHEN wind > 10 AND wind <= 18 THEN 'windy' WHEN wind > 18 AND wind <= 100 THEN 'gusty'
       END AS wind_bucket
FROM ({FILLED_GAMES_SQL})"""

_LONG = f"""
filled AS ({FILLED_GAMES_SQL}),
long AS (
  SELECT game_id, ingested_at, season, week, gameday, stadium_id, is_dome, temp, wind,
         home_team AS team, away_team AS opponent, true AS is_home,
         home_score AS points_for, away_score AS points_against, home_qb_name AS team_qb,
         away_qb_name AS opp_qb, home_score - away_score AS point_diff
  FROM filled
  UNION ALL
  SELECT game_id, ingested_at, season, week, gameday, stadium_id, is_dome, temp, wind,
         away_team, home_team, false, away_score, home_score, away_qb_name, home_qb_name,
         away_score - home_score
  FROM filled
)
"""

TEAM_GAMES_SQL = f"WITH {_LONG} SELECT * FROM long"


def _form(frame3: str, frame5: str) -> str:
    return f"""WITH {_LONG}
SELECT season, team,
       CAST(row_number() OVER w AS INTEGER) AS position, game_id, ingested_at, gameday, week,
       avg(points_for) OVER (w ROWS BETWEEN {frame3}) AS roll3_pf,
       avg(points_against) OVER (w ROWS BETWEEN {frame3}) AS roll3_pa,
       avg(point_diff) OVER (w ROWS BETWEEN {frame3}) AS roll3_pd,
       avg(point_diff) OVER (w ROWS BETWEEN {frame5}) AS roll5_pd
FROM long
WINDOW w AS (PARTITION BY season, team ORDER BY gameday ASC NULLS LAST, week ASC NULLS LAST,
             is_home DESC, game_id ASC NULLS LAST, opponent ASC NULLS LAST,
             ingested_at ASC NULLS LAST)"""


TEAM_ROLLING_FORM_SQL = _form("2 PRECEDING AND CURRENT ROW", "4 PRECEDING AND CURRENT ROW")
TEAM_FORM_LEAK_FREE_SQL = _form("3 PRECEDING AND 1 PRECEDING", "5 PRECEDING AND 1 PRECEDING")

MATCHUP_FORM_SQL = f"""WITH f AS ({BUILD_FEATURES_SQL})
SELECT game_id, ingested_at, home_roll3_pd, away_roll3_pd, home_roll3_pf, away_roll3_pf,
       home_roll3_pa, away_roll3_pa, home_roll5_pd, away_roll5_pd, roll3_pd_diff,
       roll5_pd_diff, roll3_pf_diff, roll3_pa_diff
FROM f"""

LATEST_TEAM_FORM_SQL = f"""WITH {_LONG},
form AS (
  SELECT team, season, gameday, points_for, points_against,
         CAST(row_number() OVER w AS INTEGER) AS position,
         avg(points_for) OVER (w ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS roll3_pf,
         avg(points_against) OVER (w ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS roll3_pa,
         avg(point_diff) OVER (w ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS roll3_pd,
         avg(point_diff) OVER (w ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS roll5_pd
  FROM long
  WINDOW w AS (PARTITION BY season, team ORDER BY gameday ASC NULLS LAST, week ASC NULLS LAST,
               is_home DESC, game_id ASC NULLS LAST, opponent ASC NULLS LAST,
               ingested_at ASC NULLS LAST)
)
SELECT DISTINCT ON (team) team, position, gameday, roll3_pf, roll3_pa, roll3_pd, roll5_pd
FROM form WHERE season = 2025 AND gameday IS NOT NULL AND gameday <= DATE '2025-11-30'
     AND (points_for IS NOT NULL OR points_against IS NOT NULL)
ORDER BY team, position DESC"""

UPCOMING_EDGES_SQL = f"""WITH {_QUOTES},
scored AS ({SCORE_ALL_GAMES_SQL}),
model AS (SELECT game_id, avg(model_spread) AS model_spread FROM scored GROUP BY game_id),
standing AS (
  SELECT game_id, book, arg_max_null(home_spread, (quoted_at, quote_id)) AS spread
  FROM quotes WHERE game_id IS NOT NULL GROUP BY game_id, book
),
market AS (SELECT game_id, count(*) AS n_books, median(spread) AS market_spread
           FROM standing WHERE spread IS NOT NULL GROUP BY game_id)
SELECT l.game_id, l.season, l.week, l.home_team, l.away_team, m.model_spread,
       coalesce(k.n_books, 0) AS n_books, k.market_spread, m.model_spread + k.market_spread AS edge
FROM latest l JOIN model m USING (game_id) LEFT JOIN market k USING (game_id)
WHERE l.home_score IS NULL AND l.away_score IS NULL"""

MARKET_VS_MODEL_SQL = f"""WITH {_QUOTES},
scored AS ({SCORE_ALL_GAMES_SQL}),
model AS (SELECT game_id, avg(model_spread) AS model_spread FROM scored GROUP BY game_id),
bets AS (
  SELECT season, result, CASE WHEN model_spread + median_spread > 3 THEN 'home' ELSE 'away' END AS bet
  FROM ats JOIN model USING (game_id) WHERE abs(model_spread + median_spread) > 3
)
SELECT season, count(*) AS bets, count_if(result = bet) AS wins,
       count_if(result NOT IN (bet, 'push')) AS losses, count_if(result = 'push') AS pushes,
       count_if(result = bet) / nullif(count_if(result <> 'push'), 0) AS win_rate
FROM bets GROUP BY season"""
