"""Check SQL (DuckDB dialect) for the quote-feed and ratings jobs.

Standalone queries over the raw tables registered as views (``games``,
``lines``).  Tests run them next to the Spark jobs and compare results.
"""

from __future__ import annotations

from .features_sql import TYPED_GAMES_SQL

# Latest delivered version of each game.
_LATEST = f"""
latest AS (SELECT DISTINCT ON (game_id) * FROM ({TYPED_GAMES_SQL}) t
           ORDER BY game_id, ingested_at DESC)
"""

# Distinct quotes with normalised teams, game link, gameday and lateness.
_QUOTES = f"""
typed AS ({TYPED_GAMES_SQL}),
{_LATEST},
links AS (
  SELECT k.season, k.week, k.home_team, k.away_team, k.game_id, l.gameday
  FROM (SELECT season, week, home_team, away_team, min(game_id) AS game_id FROM typed
        WHERE season IS NOT NULL AND week IS NOT NULL GROUP BY ALL) k
  LEFT JOIN latest l ON l.game_id = k.game_id
),
q AS (
  SELECT quote_id, book, season, week, upper(trim(home_team)) AS home_team,
         upper(trim(away_team)) AS away_team, home_spread, total_line, home_moneyline,
         away_moneyline, quoted_at, received_at
  FROM (SELECT DISTINCT ON (quote_id) * FROM lines ORDER BY quote_id)
),
quotes AS (
  SELECT q.*, links.game_id, links.gameday,
         q.received_at > q.quoted_at + INTERVAL 1 HOUR AS is_late
  FROM q LEFT JOIN links USING (season, week, home_team, away_team)
),
closing AS (
  SELECT game_id, book,
         arg_max_null(quote_id, (quoted_at, quote_id)) AS quote_id,
         arg_max_null(home_spread, (quoted_at, quote_id)) AS home_spread,
         arg_max_null(total_line, (quoted_at, quote_id)) AS total_line,
         arg_max_null(home_moneyline, (quoted_at, quote_id)) AS home_moneyline,
         arg_max_null(away_moneyline, (quoted_at, quote_id)) AS away_moneyline,
         max(quoted_at) AS quoted_at
  FROM quotes
  WHERE game_id IS NOT NULL AND gameday IS NOT NULL AND quoted_at < CAST(gameday AS TIMESTAMP)
        AND home_spread IS NOT NULL
  GROUP BY game_id, book
),
consensus AS (
  SELECT game_id, count(*) AS n_books, median(home_spread) AS median_spread,
         min(home_spread) AS min_spread, max(home_spread) AS max_spread
  FROM closing GROUP BY game_id
),
ats AS (
  SELECT l.game_id, l.season, l.home_team, l.away_team,
         l.home_score - l.away_score AS point_diff, c.median_spread,
         l.home_score - l.away_score + c.median_spread AS ats_margin,
         CASE WHEN l.home_score - l.away_score + c.median_spread > 0 THEN 'home'
              WHEN l.home_score - l.away_score + c.median_spread < 0 THEN 'away'
              ELSE 'push' END AS result
  FROM latest l JOIN consensus c USING (game_id)
  WHERE l.home_score IS NOT NULL AND l.away_score IS NOT NULL
)
"""

INGEST_LINES_SQL = f"""WITH {_QUOTES}
SELECT quote_id, book, season, week, home_team, away_team, home_spread, total_line,
       home_moneyline, away_moneyline, quoted_at, received_at, game_id, is_late FROM quotes"""

CLOSING_LINES_SQL = f"WITH {_QUOTES} SELECT * FROM closing"

CONSENSUS_CLOSING_SPREAD_SQL = f"WITH {_QUOTES} SELECT * FROM consensus"

LINE_MOVEMENT_SQL = f"""WITH {_QUOTES}
SELECT game_id, book, arg_min_null(home_spread, (quoted_at, quote_id)) AS open_spread,
       arg_max_null(home_spread, (quoted_at, quote_id)) AS close_spread,
       arg_max_null(home_spread, (quoted_at, quote_id))
         - arg_min_null(home_spread, (quoted_at, quote_id)) AS movement,
       count(*) AS n_quotes
FROM quotes
WHERE game_id IS NOT NULL AND gameday IS NOT NULL AND quoted_at < CAST(gameday AS TIMESTAMP)
      AND home_spread IS NOT NULL
GROUP BY game_id, book"""

ATS_RESULTS_SQL = f"WITH {_QUOTES} SELECT * FROM ats"

TEAM_ATS_RECORDS_SQL = f"""WITH {_QUOTES},
sides AS (
  SELECT season, home_team AS team, 'home' AS side, result FROM ats WHERE season IS NOT NULL
  UNION ALL
  SELECT season, away_team, 'away', result FROM ats WHERE season IS NOT NULL
)
SELECT season, team,
       count(*) FILTER (WHERE result = side) AS covers,
       count(*) FILTER (WHERE result <> side AND result <> 'push') AS fails,
       count(*) FILTER (WHERE result = 'push') AS pushes,
       CASE WHEN count(*) FILTER (WHERE result <> 'push') > 0
            THEN (count(*) FILTER (WHERE result = side))::DOUBLE
                 / count(*) FILTER (WHERE result <> 'push') END AS cover_rate
FROM sides GROUP BY season, team"""

TOTALS_RESULTS_SQL = f"""WITH {_QUOTES},
med AS (SELECT game_id, median(total_line) AS total_line_median FROM closing
        WHERE total_line IS NOT NULL GROUP BY game_id)
SELECT l.game_id, l.home_score + l.away_score AS total_points, m.total_line_median,
       CASE WHEN l.home_score + l.away_score > m.total_line_median THEN 'over'
            WHEN l.home_score + l.away_score < m.total_line_median THEN 'under'
            ELSE 'push' END AS result
FROM latest l JOIN med m USING (game_id)
WHERE l.home_score IS NOT NULL AND l.away_score IS NOT NULL"""

MONEYLINE_IMPLIED_PROBABILITIES_SQL = f"""WITH {_QUOTES},
p AS (
  SELECT game_id, book,
         CASE WHEN home_moneyline < 0 THEN -home_moneyline / (100.0 - home_moneyline)
              ELSE 100.0 / (home_moneyline + 100.0) END AS p_home_raw,
         CASE WHEN away_moneyline < 0 THEN -away_moneyline / (100.0 - away_moneyline)
              ELSE 100.0 / (away_moneyline + 100.0) END AS p_away_raw
  FROM closing WHERE home_moneyline IS NOT NULL AND away_moneyline IS NOT NULL
)
SELECT game_id, book, p_home_raw, p_away_raw, p_home_raw + p_away_raw - 1 AS overround,
       p_home_raw / (p_home_raw + p_away_raw) AS p_home
FROM p"""

BOOK_FEED_QUALITY_SQL = f"""WITH {_QUOTES},
keys AS (SELECT DISTINCT season, week, home_team, away_team FROM typed
         WHERE season IS NOT NULL AND week IS NOT NULL),
raw AS (SELECT book, count(*) AS rows FROM lines GROUP BY book),
per AS (
  SELECT book, count(*) AS quotes, count(*) FILTER (WHERE is_late) AS late,
         count(*) FILTER (WHERE game_id IS NULL) AS unmatched,
         count(*) FILTER (WHERE game_id IS NOT NULL AND gameday IS NOT NULL
                          AND quoted_at >= CAST(gameday + INTERVAL 1 DAY AS TIMESTAMP))
           AS after_gameday
  FROM quotes GROUP BY book
),
rev AS (
  SELECT q.book, count(*) AS reversed FROM quotes q
  WHERE q.game_id IS NULL AND EXISTS (
    SELECT 1 FROM keys k WHERE k.season = q.season AND k.week = q.week
      AND k.home_team = q.away_team AND k.away_team = q.home_team)
  GROUP BY q.book
)
SELECT raw.book, raw.rows, coalesce(per.quotes, 0) AS quotes,
       raw.rows - coalesce(per.quotes, 0) AS redelivered, coalesce(per.late, 0) AS late,
       coalesce(per.unmatched, 0) AS unmatched, coalesce(rev.reversed, 0) AS reversed,
       coalesce(per.after_gameday, 0) AS after_gameday
FROM raw LEFT JOIN per USING (book) LEFT JOIN rev USING (book)"""

BOOK_ACTIVITY_SQL = """
WITH q AS (SELECT DISTINCT ON (quote_id) book, season, week, upper(trim(home_team)) AS h,
                  upper(trim(away_team)) AS a FROM lines ORDER BY quote_id)
SELECT book, season, count(*) AS quotes, count(DISTINCT (week, h, a)) AS matchups,
       count(*) / count(DISTINCT (week, h, a)) AS quotes_per_matchup
FROM q GROUP BY book, season"""

HEAVY_HITTER_MATCHUPS_SQL = """
WITH n AS (SELECT season, week, upper(trim(home_team)) AS home_team,
                  upper(trim(away_team)) AS away_team FROM lines),
c AS (SELECT season, week, home_team, away_team, count(*) AS rows FROM n GROUP BY ALL)
SELECT *, rows / (SELECT count(*) FROM lines) AS share FROM c
WHERE rows >= 0.01 * (SELECT count(*) FROM lines)"""

# Played regular-season games (latest version, game type normalised).
_REGULAR = f"""
{_LATEST},
reg AS (SELECT * FROM latest WHERE season IS NOT NULL AND upper(trim(game_type)) = 'REG'
        AND home_score IS NOT NULL AND away_score IS NOT NULL),
sides AS (
  SELECT season, home_team AS team, away_team AS opponent, home_score AS pf, away_score AS pa
  FROM reg
  UNION ALL
  SELECT season, away_team, home_team, away_score, home_score FROM reg
),
rec AS (
  SELECT season, team, count(*)::INTEGER AS games,
         count(*) FILTER (WHERE pf > pa)::INTEGER AS wins,
         count(*) FILTER (WHERE pf < pa)::INTEGER AS losses,
         count(*) FILTER (WHERE pf = pa)::INTEGER AS ties,
         sum(pf) AS points_for, sum(pa) AS points_against,
         (count(*) FILTER (WHERE pf > pa) + count(*) FILTER (WHERE pf = pa) / 2.0) / count(*)
           AS win_pct
  FROM sides GROUP BY season, team
)
"""

TEAM_SEASON_RECORDS_SQL = f"WITH {_REGULAR} SELECT * FROM rec"

STRENGTH_OF_SCHEDULE_SQL = f"""WITH {_REGULAR}
SELECT s.season, s.team, count(*)::INTEGER AS games, avg(r.win_pct) AS sos
FROM sides s LEFT JOIN rec r ON r.season = s.season AND r.team = s.opponent
GROUP BY s.season, s.team"""

TEAM_HEAD_TO_HEAD_SQL = f"""WITH {_REGULAR},
p AS (SELECT least(home_team, away_team) AS team_a, greatest(home_team, away_team) AS team_b,
             CASE WHEN home_team < away_team THEN home_score - away_score
                  ELSE away_score - home_score END AS m FROM reg)
SELECT team_a, team_b, count(*) AS games, count(*) FILTER (WHERE m > 0) AS a_wins,
       count(*) FILTER (WHERE m < 0) AS b_wins, count(*) FILTER (WHERE m = 0) AS ties,
       avg(m) AS mean_margin
FROM p GROUP BY team_a, team_b"""

HOME_FIELD_ADVANTAGE_SQL = f"""WITH {_REGULAR}
SELECT season, count(*) AS games, avg(home_score - away_score) AS mean_margin,
       avg(CASE WHEN home_score > away_score THEN 1.0 ELSE 0.0 END) AS home_win_share,
       avg(CASE WHEN home_score = away_score THEN 1.0 ELSE 0.0 END) AS tie_share
FROM reg GROUP BY season"""

QUARTERBACK_RECORDS_SQL = f"""WITH {_REGULAR},
s AS (
  SELECT home_qb_name AS qb, home_team AS team, home_score AS pf, away_score AS pa FROM reg
  UNION ALL
  SELECT away_qb_name, away_team, away_score, home_score FROM reg
)
SELECT nfc_normalize(trim(qb)) AS qb_name, count(*) AS starts,
       count(*) FILTER (WHERE pf > pa) AS wins, count(*) FILTER (WHERE pf < pa) AS losses,
       count(*) FILTER (WHERE pf = pa) AS ties, count(DISTINCT team) AS teams
FROM s WHERE qb IS NOT NULL GROUP BY ALL"""

CLOSING_LINE_VALUE_SQL = f"""WITH {_QUOTES},
moves AS (
  SELECT game_id, book, arg_min_null(home_spread, (quoted_at, quote_id)) AS open_spread,
         arg_max_null(home_spread, (quoted_at, quote_id)) AS close_spread
  FROM quotes
  WHERE game_id IS NOT NULL AND gameday IS NOT NULL AND quoted_at < CAST(gameday AS TIMESTAMP)
        AND home_spread IS NOT NULL
  GROUP BY game_id, book
),
gaps AS (
  SELECT m.book, abs(m.open_spread - c.median_spread) AS open_gap,
         abs(m.close_spread - c.median_spread) AS close_gap
  FROM moves m JOIN consensus c USING (game_id)
)
SELECT book, count(*) AS games, avg(open_gap) AS mean_open_gap,
       avg(close_gap) AS mean_close_gap, avg(open_gap - close_gap) AS mean_gap_closed,
       count(*) FILTER (WHERE close_gap < open_gap) AS moved_toward,
       count(*) FILTER (WHERE close_gap > open_gap) AS moved_away,
       count(*) FILTER (WHERE open_gap = 0) AS opened_at_consensus
FROM gaps GROUP BY book"""

BOOK_LEAD_LAG_SQL = f"""WITH {_QUOTES},
pre AS (
  SELECT *, lag(home_spread) OVER (PARTITION BY game_id, book ORDER BY quoted_at, quote_id) AS before
  FROM quotes WHERE game_id IS NOT NULL AND quoted_at < CAST(gameday AS TIMESTAMP)
                    AND home_spread IS NOT NULL
),
moves AS (SELECT quote_id, game_id, book, quoted_at, home_spread > before AS rose
          FROM pre WHERE home_spread <> before),
answered AS (
  SELECT m.book AS leader, b.book AS follower, m.quote_id,
         epoch_us(min(f.quoted_at)) - epoch_us(any_value(m.quoted_at)) AS lag_us
  FROM moves m
  JOIN (SELECT DISTINCT game_id, book FROM pre) b ON b.game_id = m.game_id AND b.book <> m.book
  LEFT JOIN moves f ON f.game_id = m.game_id AND f.book = b.book AND f.rose = m.rose
       AND f.quoted_at > m.quoted_at AND f.quoted_at <= m.quoted_at + INTERVAL 3600 SECONDS
  GROUP BY ALL
)
SELECT leader, follower, count(*) AS moves, count(lag_us) AS followed,
       count(lag_us) / count(*) AS follow_rate, avg(lag_us / 1e6) AS mean_lag_s
FROM answered GROUP BY leader, follower"""

STEAM_MOVES_SQL = f"""WITH {_QUOTES},
spreads AS (
  SELECT *, lag(home_spread) OVER (PARTITION BY season, week, home_team, away_team, book
                                   ORDER BY quoted_at, quote_id) AS before
  FROM quotes WHERE home_spread IS NOT NULL
),
moves AS (SELECT quote_id, season, week, home_team, away_team, book, quoted_at,
                 CASE WHEN home_spread < before THEN 'home' ELSE 'away' END AS side
          FROM spreads WHERE home_spread <> before),
hot AS (
  SELECT m.quote_id, m.season, m.week, m.home_team, m.away_team, m.side, m.quoted_at,
         count(DISTINCT o.book) AS books
  FROM moves m JOIN moves o
    ON o.season = m.season AND o.week = m.week AND o.home_team = m.home_team
       AND o.away_team = m.away_team AND o.side = m.side
       AND o.quoted_at BETWEEN m.quoted_at - INTERVAL 10 MINUTES AND m.quoted_at
  GROUP BY ALL HAVING count(DISTINCT o.book) >= 3
),
turns AS (
  SELECT *, quoted_at > lag(quoted_at) OVER w + INTERVAL 10 MINUTES AS apart
  FROM hot WINDOW w AS (PARTITION BY season, week, home_team, away_team, side ORDER BY quoted_at, quote_id)
),
runs AS (
  SELECT *, count_if(coalesce(apart, true)) OVER (PARTITION BY season, week, home_team, away_team, side
                                  ORDER BY quoted_at, quote_id ROWS UNBOUNDED PRECEDING) AS run
  FROM turns
)
SELECT season, week, home_team, away_team, side, min(quoted_at) AS start_at,
       max(quoted_at) AS end_at, count(*) AS hot_moves, max(books) AS max_books
FROM runs GROUP BY season, week, home_team, away_team, side, run"""
