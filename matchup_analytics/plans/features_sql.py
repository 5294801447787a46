"""Check SQL (DuckDB dialect) for the feature job and its parts.

Each constant is a standalone query over the raw tables registered as views
(``games``, ``stadiums``).  Tests run them next to the Spark jobs and compare
results; they state what the jobs compute in plain SQL.
"""

from __future__ import annotations

# Typed games: ISO dates and plain numerals only, every raw row kept.
TYPED_GAMES_SQL = r"""
SELECT game_id, season, game_type, week,
       CASE WHEN regexp_full_match(gameday, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN TRY_CAST(gameday AS DATE) END AS gameday,
       home_team, away_team, home_score, away_score, stadium_id,
       CASE WHEN regexp_full_match(temp, '-?[0-9]+(\.[0-9]+)?') THEN CAST(temp AS DOUBLE) END AS temp,
       CASE WHEN regexp_full_match(wind, '-?[0-9]+(\.[0-9]+)?') THEN CAST(wind AS DOUBLE) END AS wind,
       home_qb_name, away_qb_name, notes, ingested_at
FROM games
"""

# Regular-season rows with outcomes, dome flag and filled weather.
FILLED_GAMES_SQL = f"""
WITH typed AS ({TYPED_GAMES_SQL}),
kept AS (
  SELECT *, home_score - away_score AS point_diff, home_score + away_score AS total_points,
         CASE WHEN home_score - away_score > 0 THEN 1 ELSE 0 END AS home_win,
         CASE WHEN home_score - away_score < 0 THEN 1 ELSE 0 END AS home_loss,
         CASE WHEN home_score - away_score = 0 THEN 1 ELSE 0 END AS home_tie,
         coalesce(stadium_id IN ('ATL97','ARI02','HOU02','IND02','MIN02','NO01',
                                 'DET02','DAL02','LAR30','LAC30','LV01'), false) AS is_dome
  FROM typed WHERE game_type = 'REG' AND season IS NOT NULL
),
med AS (SELECT season, median(temp) AS temp_median, median(wind) AS wind_median
        FROM kept GROUP BY season)
SELECT k.* REPLACE (
         coalesce(k.temp, CASE WHEN k.is_dome THEN 70.0 END, m.temp_median) AS temp,
         coalesce(k.wind, CASE WHEN k.is_dome THEN 0.0 END, m.wind_median) AS wind)
FROM kept k LEFT JOIN med m ON k.season = m.season
"""

SEASON_WEATHER_MEDIANS_SQL = f"""
WITH typed AS ({TYPED_GAMES_SQL})
SELECT season, median(temp) AS temp_median, median(wind) AS wind_median
FROM typed WHERE game_type = 'REG' AND season IS NOT NULL GROUP BY season
"""

_BANDS = """
  CASE WHEN temp > -10 AND temp <= 32 THEN 'frigid' WHEN temp > 32 AND temp <= 50 THEN 'cold'
       WHEN temp > 50 AND temp <= 70 THEN 'mild' WHEN temp > 70 AND temp <= 85 THEN 'warm'
       WHEN temp > 85 AND temp <= 200 THEN 'hot' END AS temp_bucket,
  CASE WHEN wind > -1 AND wind <= 3 THEN 'calm' WHEN wind > 3 AND wind <= 10 THEN 'breeze'
       WHEN wind > 10 AND wind <= 18 THEN 'windy' WHEN wind > 18 AND wind <= 100 THEN 'gusty'
       END AS wind_bucket
"""


def _features_sql(pf3: str, pd5: str) -> str:
    return f"""
WITH filled AS ({FILLED_GAMES_SQL}),
banded AS (SELECT *, {_BANDS} FROM filled),
long AS (
  SELECT game_id, ingested_at, season, week, gameday, home_team AS team, away_team AS opponent,
         true AS is_home, home_score AS pf, away_score AS pa, home_score - away_score AS pd
  FROM banded
  UNION ALL
  SELECT game_id, ingested_at, season, week, gameday, away_team, home_team,
         false, away_score, home_score, away_score - home_score
  FROM banded
),
form AS (
  SELECT season, team, gameday, week,
         avg(pf) OVER (w ROWS BETWEEN {pf3}) AS roll3_pf,
         avg(pa) OVER (w ROWS BETWEEN {pf3}) AS roll3_pa,
         avg(pd) OVER (w ROWS BETWEEN {pf3}) AS roll3_pd,
         avg(pd) OVER (w ROWS BETWEEN {pd5}) AS roll5_pd
  FROM long
  WINDOW w AS (PARTITION BY season, team ORDER BY gameday ASC NULLS LAST, week ASC NULLS LAST,
               is_home DESC, game_id ASC NULLS LAST, opponent ASC NULLS LAST,
               ingested_at ASC NULLS LAST)
)
SELECT b.game_id, b.season, b.week, b.gameday, b.home_team, b.away_team, b.home_score,
       b.away_score, b.point_diff, b.total_points, b.home_win, b.is_dome, b.temp, b.wind,
       b.temp_bucket, b.wind_bucket,
       h.roll3_pd AS home_roll3_pd, a.roll3_pd AS away_roll3_pd,
       h.roll3_pd - a.roll3_pd AS roll3_pd_diff, h.roll5_pd - a.roll5_pd AS roll5_pd_diff,
       h.roll3_pf AS home_roll3_pf, a.roll3_pf AS away_roll3_pf,
       h.roll3_pa AS home_roll3_pa, a.roll3_pa AS away_roll3_pa,
       h.roll3_pf - a.roll3_pf AS roll3_pf_diff, h.roll3_pa - a.roll3_pa AS roll3_pa_diff,
       b.home_qb_name, b.away_qb_name, b.stadium_id, b.game_type, b.notes, b.ingested_at,
       b.home_loss, b.home_tie, h.roll5_pd AS home_roll5_pd, a.roll5_pd AS away_roll5_pd
FROM banded b
LEFT JOIN form h ON b.season = h.season AND b.home_team = h.team
     AND b.gameday IS NOT DISTINCT FROM h.gameday AND b.week IS NOT DISTINCT FROM h.week
LEFT JOIN form a ON b.season = a.season AND b.away_team = a.team
     AND b.gameday IS NOT DISTINCT FROM a.gameday AND b.week IS NOT DISTINCT FROM a.week
"""


# The feature table with form including the current game.
BUILD_FEATURES_SQL = _features_sql("2 PRECEDING AND CURRENT ROW", "4 PRECEDING AND CURRENT ROW")
# The feature table with form from earlier games only.
BUILD_FEATURES_LEAK_FREE_SQL = _features_sql("3 PRECEDING AND 1 PRECEDING",
                                             "5 PRECEDING AND 1 PRECEDING")

WEEK_SLATE_SQL = f"SELECT * FROM ({BUILD_FEATURES_SQL}) WHERE season = 2024 AND week = 10"

TEAM_TIMELINE_SQL = f"""
WITH filled AS ({FILLED_GAMES_SQL}),
long AS (
  SELECT season, home_team AS team, game_id, ingested_at, gameday, week, true AS is_home,
         away_team AS opponent FROM filled
  UNION ALL
  SELECT season, away_team, game_id, ingested_at, gameday, week, false, home_team FROM filled
)
SELECT season, team,
       CAST(row_number() OVER (PARTITION BY season, team ORDER BY gameday ASC NULLS LAST,
            week ASC NULLS LAST, is_home DESC, game_id ASC NULLS LAST,
            opponent ASC NULLS LAST, ingested_at ASC NULLS LAST) AS INTEGER) AS position,
       game_id, ingested_at, gameday, week, is_home, opponent
FROM long
"""

# Form over each team's previous three games started by its most frequent
# starting quarterback of the season (ties to the smaller name).
STARTER_FORM_SQL = f"""
WITH filled AS ({FILLED_GAMES_SQL}),
long AS (
  SELECT season, home_team AS team, game_id, ingested_at, gameday, week, true AS is_home,
         away_team AS opponent, home_qb_name AS team_qb,
         CAST(home_score AS DOUBLE) - CAST(away_score AS DOUBLE) AS point_diff,
         CAST(home_score AS DOUBLE) AS points_for, CAST(away_score AS DOUBLE) AS points_against
  FROM filled
  UNION ALL
  SELECT season, away_team, game_id, ingested_at, gameday, week, false, home_team, away_qb_name,
         CAST(away_score AS DOUBLE) - CAST(home_score AS DOUBLE),
         CAST(away_score AS DOUBLE), CAST(home_score AS DOUBLE)
  FROM filled
),
timeline AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY season, team ORDER BY gameday ASC NULLS LAST,
              week ASC NULLS LAST, is_home DESC, game_id ASC NULLS LAST,
              opponent ASC NULLS LAST, ingested_at ASC NULLS LAST) AS INTEGER) AS position
  FROM long WHERE team IS NOT NULL
),
starts AS (
  SELECT season, team, team_qb, count(*) AS n FROM timeline
  WHERE team_qb IS NOT NULL GROUP BY season, team, team_qb
),
starters AS (
  SELECT season, team, arg_min(team_qb, (-n, team_qb)) AS starter_qb
  FROM starts GROUP BY season, team
),
flagged AS (
  SELECT t.*, s.starter_qb, coalesce(t.team_qb = s.starter_qb, false) AS by_starter
  FROM timeline t LEFT JOIN starters s ON t.season = s.season AND t.team = s.team
),
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY season, team, by_starter ORDER BY position) AS k
  FROM flagged
),
prior AS (
  SELECT a.season, a.team, a.position,
         count(b.position) AS prior_starter_games,
         avg(b.points_for) FILTER (WHERE b.k >= a.last_k - 2) AS starter_roll3_pf,
         avg(b.points_against) FILTER (WHERE b.k >= a.last_k - 2) AS starter_roll3_pa,
         avg(b.point_diff) FILTER (WHERE b.k >= a.last_k - 2) AS starter_roll3_pd
  FROM (SELECT f.*, (SELECT count(*) FROM flagged g WHERE g.season = f.season
                     AND g.team = f.team AND g.by_starter AND g.position < f.position) AS last_k
        FROM flagged f) a
  LEFT JOIN numbered b ON b.season = a.season AND b.team = a.team AND b.by_starter
       AND b.position < a.position
  GROUP BY a.season, a.team, a.position
)
SELECT f.season, f.team, f.position, f.game_id, f.gameday, f.week, f.team_qb, f.starter_qb,
       f.by_starter, f.point_diff, p.prior_starter_games,
       p.starter_roll3_pf, p.starter_roll3_pa, p.starter_roll3_pd
FROM flagged f JOIN prior p ON f.season = p.season AND f.team = p.team
     AND f.position = p.position
"""

QUARANTINE_GAMES_SQL = r"""
WITH r AS (
  SELECT g.game_id, g.ingested_at, unnest([
    CASE WHEN g.season IS NULL THEN 'no_season' END,
    CASE WHEN g.week IS NULL THEN 'no_week' END,
    CASE WHEN g.gameday IS NULL
              OR NOT regexp_full_match(g.gameday, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              OR TRY_CAST(g.gameday AS DATE) IS NULL THEN 'bad_gameday' END,
    CASE WHEN g.game_type IS NULL OR g.game_type NOT IN ('REG', 'POST') THEN 'bad_game_type' END,
    CASE WHEN g.temp IS NOT NULL AND NOT regexp_full_match(g.temp, '-?[0-9]+(\.[0-9]+)?')
         THEN 'bad_temp' END,
    CASE WHEN g.wind IS NOT NULL AND NOT regexp_full_match(g.wind, '-?[0-9]+(\.[0-9]+)?')
         THEN 'bad_wind' END,
    CASE WHEN (g.home_score IS NULL) <> (g.away_score IS NULL) THEN 'one_score' END,
    CASE WHEN g.stadium_id IS NOT NULL
              AND g.stadium_id NOT IN (SELECT stadium_id FROM stadiums WHERE stadium_id IS NOT NULL)
         THEN 'bad_stadium' END
  ]) AS reason
  FROM games g
)
SELECT DISTINCT game_id, ingested_at, reason FROM r WHERE reason IS NOT NULL
"""

UPSERT_GAMES_SQL = f"""
WITH typed AS ({TYPED_GAMES_SQL})
SELECT DISTINCT ON (game_id) * FROM typed ORDER BY game_id, ingested_at DESC
"""
