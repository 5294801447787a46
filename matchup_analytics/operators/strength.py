"""Strengths of teams that grow out of their games one after another."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def elo_ratings(games: DataFrame, leagues: DataFrame, step: float = 20.0, start: float = 1500.0) -> DataFrame:
    """Ratings of both sides before and after each game day, and the home win chance they gave.

    ``games`` has one played game per row with its ``gameday``, and ``leagues`` the
    ``league`` of each ``team``: teams of different leagues never meet.  A day's games
    all use the ratings from before it.  A league's games stream through one task
    in playing order, which keeps one number per team in memory.
    """
    def play(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        league, ratings, today = None, {}, []

        def close_day() -> list[tuple]:
            changes, out = defaultdict(float), []
            for game in today:
                home, away = ratings.get(game.home_team, start), ratings.get(game.away_team, start)
                chance = 1 / (1 + 10 ** ((away - home) / 400))
                outcome = (game.home_score > game.away_score) + (game.home_score == game.away_score) / 2
                changes[game.home_team] += step * (outcome - chance)
                changes[game.away_team] -= step * (outcome - chance)
                out.append((game.game_id, game.gameday, game.home_team, game.away_team, home, away, chance))
            for team, change in changes.items():
                ratings[team] = ratings.get(team, start) + change
            today.clear()
            return [(*row, ratings[row[2]], ratings[row[3]]) for row in out]

        columns = ["game_id", "gameday", "home_team", "away_team", "home_before", "away_before", "p_home",
                   "home_after", "away_after"]
        for batch in batches:
            rows = []
            for game in batch.itertuples(index=False):
                if today and (game.league, game.gameday) != (league, today[0].gameday):
                    rows += close_day()
                if game.league != league:
                    league, ratings = game.league, {}
                today.append(game)
            yield pd.DataFrame(rows, columns=columns)
        yield pd.DataFrame(close_day(), columns=columns)

    home = leagues.select(F.col("team").alias("home_team"), "league")
    return (games.select("game_id", "gameday", "home_team", "away_team", "home_score", "away_score")
            .join(home, "home_team").repartition("league").sortWithinPartitions("league", "gameday", "game_id")
            .mapInPandas(play, "game_id string, gameday date, home_team string, away_team string, "
                               "home_before double, away_before double, p_home double, home_after double, "
                               "away_after double"))


def scoring_strengths(games: DataFrame, leagues: DataFrame, penalty: float = 10.0) -> DataFrame:
    """Attack and defence of each team before each week, from the season's earlier weeks.

    ``games`` has one row per game with ``season``, ``week``, teams and scores, which are
    NULL until played; ``leagues`` has the ``league`` of each ``team`` and ``season``.  A
    score is expected to be the ``mean`` of all known scores of the season, plus the
    scoring side's ``attack``, plus its opponent's ``defence``; these minimise the squared
    error plus ``penalty`` times their own squares.  Weeks without known games before
    them are absent.  A league's games are summed up per week and pair of teams
    before one task solves its weeks.
    """
    scores = games.select("season", "week", F.inline(F.array(
        F.struct(F.col("home_team").alias("team"), F.col("away_team").alias("other"),
                 F.when(F.col("away_score").isNotNull(), F.col("home_score")).alias("score")),
        F.struct(F.col("away_team").alias("team"), F.col("home_team").alias("other"),
                 F.when(F.col("home_score").isNotNull(), F.col("away_score")).alias("score")))))
    sums = scores.groupBy("season", "week", "team", "other").agg(
        F.count("score").alias("n"), F.coalesce(F.sum("score"), F.lit(0.0)).alias("total"))
    earlier = Window.partitionBy("season").orderBy("week").rowsBetween(Window.unboundedPreceding, -1)
    means = (sums.groupBy("season", "week").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
             .select("season", "week", F.try_divide(F.sum("total").over(earlier), F.sum("n").over(earlier))
                     .alias("mean")))

    def solve(rows: pd.DataFrame) -> pd.DataFrame:
        teams = sorted(set(rows["team"]))
        place = {t: i for i, t in enumerate(teams)}
        size = len(teams)
        count, total, out = np.zeros((size, size)), np.zeros((size, size)), []
        for week, now in rows.groupby("week"):
            mean = now["mean"].iloc[0]
            if not np.isnan(mean):
                missed = total - mean * count
                left = np.block([[np.diag(count.sum(axis=1)), count], [count.T, np.diag(count.sum(axis=0))]])
                found = np.linalg.solve(left + penalty * np.eye(2 * size),
                                        np.concatenate([missed.sum(axis=1), missed.sum(axis=0)]))
                out.append(pd.DataFrame({"season": rows["season"].iloc[0], "week": week, "team": teams,
                                         "mean": mean, "attack": found[:size], "defence": found[size:]}))
            at = now["team"].map(place), now["other"].map(place)
            np.add.at(count, at, now["n"])
            np.add.at(total, at, now["total"])
        return pd.concat(out) if out else pd.DataFrame(
            columns=["season", "week", "team", "mean", "attack", "defence"])

    return (sums.join(F.broadcast(means), ["season", "week"])  # one row per week
            .join(leagues, ["season", "team"]).groupBy("season", "league")
            .applyInPandas(solve, "season int, week int, team string, mean double, attack double, defence double"))
