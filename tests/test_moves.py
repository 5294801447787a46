"""Spread moves against plain loops.  All quotes here are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict
from pathlib import Path

import pyarrow.parquet as pq

from matchup_analytics.operators.moves import lead_lag, steam_moves
from matchup_analytics.plans.line_history import book_lead_lag
from matchup_analytics.plans.market import pre_game_quotes
from matchup_analytics.plans.market_sql import STEAM_MOVES_SQL
from matchup_analytics.session import checkpoint_root
from matchup_analytics.sources.games import ingest_games
from matchup_analytics.sources.lines import MATCHUP, distinct_quotes
from matchup_analytics.sources.tables import read_table

from .compare import assert_same_rows

START = dt.datetime(2024, 9, 1, 22)
SCHEMA = "quote_id long, book string, game_id string, home_spread double, quoted_at timestamp_ntz"


def made_up(seed, n=500, minutes=400, step=300):
    """Quotes at few distinct moments, many of them exactly five minutes apart."""
    rng = random.Random(seed)
    return [(i, rng.choice("abcde"), rng.choice(["G1", "G1", "G2"]), rng.choice([-3.0, -2.5, -2.0]),
             START + dt.timedelta(seconds=rng.randrange(minutes * 60 // step) * step)) for i in range(n)]


def moves_of(quotes):
    """game, book, time and direction of every move, and the books quoting each game."""
    last, moves, books = {}, [], defaultdict(set)
    for quote_id, book, game, spread, at in sorted(quotes, key=lambda q: (q[4], q[0])):
        before = last.get((game, book))
        if before is not None and before != spread:
            moves.append((game, book, at, spread > before))
        last[game, book] = spread
        books[game].add(book)
    return moves, books


def expected_lead_lag(quotes):
    moves, books = moves_of(quotes)
    found = defaultdict(lambda: [0, []])
    for game, leader, at, up in moves:
        for follower in books[game] - {leader}:
            found[leader, follower][0] += 1
            lags = [(t - at).total_seconds() for g, b, t, u in moves
                    if (g, b, u) == (game, follower, up) and 0 < (t - at).total_seconds() <= 3600]
            if lags:
                found[leader, follower][1].append(min(lags))
    return {pair: (n, len(lags), len(lags) / n, sum(lags) / len(lags) if lags else None)
            for pair, (n, lags) in found.items()}


def rounded(rows):
    return {k: tuple(None if x is None else round(x, 9) for x in v) for k, v in rows.items()}


def test_lead_lag_equals_a_double_loop(spark):
    for seed, step in ((1, 300), (2, 1), (3, 1800)):
        quotes = made_up(seed, step=step) + [(9999, "z", "G2", 1.0, START)]
        got = {(r.leader, r.follower): tuple(r)[2:] for r in
               lead_lag(spark.createDataFrame(quotes, SCHEMA)).collect()}
        assert rounded(got) == rounded(expected_lead_lag(quotes))
        # copies change nothing, nor does cutting the games into hours
        again = lead_lag(spark.createDataFrame(quotes + quotes[:99], SCHEMA), busy=1).collect()
        assert rounded({(r.leader, r.follower): tuple(r)[2:] for r in again}) == rounded(got)


def test_lead_lag_of_a_feed_stores_no_quotes(spark, tmp_path):
    quotes = made_up(4, n=3000, minutes=2000)
    day = dt.date(2024, 9, 3)
    # G1 was moved to another week, and is quoted under both
    lines = [(i, book, 2024, 3 if game == "G2" else 1 + i % 2, game.lower() + " ", "AWAY", spread, at)
             for i, book, game, spread, at in quotes]
    games = [("G1", 2024, 1, "G1", "AWAY", "2024-09-02", START), ("G2", 2024, 3, "G2", "AWAY", str(day), START),
             ("G1", 2024, 2, "G1", "AWAY", str(day), START + dt.timedelta(hours=1))]
    spark.createDataFrame(lines + lines[:99], "quote_id long, book string, season int, week int, home_team string, "
                          "away_team string, home_spread double, quoted_at timestamp_ntz"
                          ).write.parquet(f"{tmp_path}/lines.parquet")
    spark.createDataFrame(games, "game_id string, season int, week int, home_team string, away_team string, "
                          "gameday string, ingested_at timestamp_ntz").write.parquet(f"{tmp_path}/games.parquet")
    before = [q for q in quotes if q[4].date() < day]
    assert 0 < len(before) < len(quotes)
    want = rounded(expected_lead_lag(before))

    folder = Path(checkpoint_root(spark).removeprefix("file:"))
    known = set(folder.rglob("*.parquet"))
    got = book_lead_lag(spark, str(tmp_path)).collect()
    assert rounded({(r.leader, r.follower): tuple(r)[2:] for r in got}) == want
    assert sum(pq.read_metadata(f).num_rows for f in set(folder.rglob("*.parquet")) - known) < len(quotes) / 10

    # the same with both games cut into hours
    feed, days = pre_game_quotes(read_table(spark, str(tmp_path), "lines"), ingest_games(spark, str(tmp_path)),
                                 ["home_spread"])
    cut = lead_lag(feed, MATCHUP, busy=1, games=days).collect()
    assert rounded({(r.leader, r.follower): tuple(r)[2:] for r in cut}) == want


def expected_steam(quotes, books=3, minutes=10):
    moves, _ = moves_of(quotes)
    span = dt.timedelta(minutes=minutes)
    hot = defaultdict(list)
    for game, _, at, up in moves:
        together = {b for g, b, t, u in moves if (g, u) == (game, up) and at - span <= t <= at}
        if len(together) >= books:
            hot[game, "away" if up else "home"].append((at, len(together)))
    runs = []
    for key, found in hot.items():
        for at, n in sorted(found):
            if runs and runs[-1][0] == key and at - runs[-1][2] <= span:
                runs[-1][2:] = [at, runs[-1][3] + 1, max(runs[-1][4], n)]
            else:
                runs.append([key, at, at, 1, n])
    return sorted((*key, *rest) for key, *rest in runs)


def test_steam_moves_equal_a_double_loop(spark):
    for seed, step, n in ((1, 300, 250), (2, 7, 400), (3, 600, 250), (4, 300, 250)):
        quotes = made_up(seed, n=n, minutes=900, step=step)
        got = steam_moves(spark.createDataFrame(quotes, SCHEMA), ["game_id"])
        want = expected_steam(quotes)
        assert sorted(map(tuple, got.select("game_id", "side", "start_at", "end_at", "hot_moves",
                                            "max_books").collect())) == want
        assert want
        again = steam_moves(spark.createDataFrame(quotes + quotes[:99], SCHEMA), ["game_id"], busy=1)
        assert sorted(map(tuple, again.select("game_id", "side", "start_at", "end_at", "hot_moves",
                                              "max_books").collect())) == want


def test_steam_moves_of_a_feed_match_check_sql(spark, odd_dir, duck_odd):
    quotes = distinct_quotes(read_table(spark, odd_dir, "lines")).where("home_spread IS NOT NULL")
    assert_same_rows(steam_moves(quotes, MATCHUP), duck_odd.sql(STEAM_MOVES_SQL).df())


def test_no_quotes_give_no_rows(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert lead_lag(none).count() == 0 and steam_moves(none, ["game_id"]).count() == 0
