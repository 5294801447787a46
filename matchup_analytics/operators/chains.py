"""Shortest chains of wins between teams."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_root


def victory_chains(games: DataFrame) -> DataFrame:
    """The shortest chain of wins from each team to every other one, per season.

    ``games`` has one row per played game with a season.  A chain names its
    teams in order, each of which beat the next; of several shortest ones the first
    by text order counts.  Each round makes the newest chains one win longer and
    keeps those that reach a team for the first time, so there are as many rounds as
    wins in the longest shortest chain.
    """
    margin = F.col("home_score") - F.col("away_score")
    wins = games.where(margin != 0).select(
        "season", F.when(margin > 0, F.col("home_team")).otherwise(F.col("away_team")).alias("winner"),
        F.when(margin > 0, F.col("away_team")).otherwise(F.col("home_team")).alias("loser")).where(
        "winner <> loser").distinct()
    checkpoint_root(games.sparkSession)
    wins = wins.checkpoint()
    pair = ["season", "winner", "loser"]
    newest = wins.select(*pair, F.lit(1).alias("wins"), F.array("winner", "loser").alias("chain"))
    found = newest
    step = wins.select("season", F.col("winner").alias("_through"), F.col("loser").alias("_next"))
    while not newest.isEmpty():
        through = newest.withColumnRenamed("loser", "_through")
        longer = through.join(step, ["season", "_through"]).where("winner <> _next").select(
            "season", "winner", F.col("_next").alias("loser"), (F.col("wins") + 1).alias("wins"),
            F.array_append("chain", F.col("_next")).alias("chain"))
        newest = (longer.join(found.select(*pair), pair, "left_anti").groupBy(*pair, "wins")
                  .agg(F.min("chain").alias("chain")).checkpoint())
        found = found.unionByName(newest)
    return found
