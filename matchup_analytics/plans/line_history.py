"""Jobs over how spreads moved before games: leaders and followers, shifts, daily summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.moves import lead_lag
from ..operators.shifts import level_stretches
from ..operators.sketches import daily_summaries, trailing_quantiles
from ..session import scratch_dir
from ..sources.games import ingest_games
from ..sources.lines import MATCHUP, before_gameday, distinct_quotes
from ..sources.tables import read_table
from .market import pre_game_quotes


def _spreads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quotes with a spread, each once."""
    return distinct_quotes(read_table(spark, data_dir, "lines")).where(F.col("home_spread").isNotNull())


def book_lead_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which sportsbooks move their spread first, and which follow within the hour."""
    lines = read_table(spark, data_dir, "lines").where(F.col("home_spread").isNotNull())
    quotes, games = pre_game_quotes(lines, ingest_games(spark, data_dir), ["home_spread"])
    return lead_lag(quotes, MATCHUP, games=games)


def line_shift_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """When the market settled on a new spread for a game.

    Quotes are summed up per matchup and hour before they meet the games, so a
    heavily quoted game is a short series like any other.
    """
    hour = F.date_trunc("hour", "quoted_at").cast("timestamp_ntz")
    sums = (_spreads(spark, data_dir).groupBy(*MATCHUP, hour.alias("hour"))
            .agg(F.sum("home_spread").alias("total"), F.count(F.lit(1)).alias("n"))
            .withColumn("quote_day", F.to_date("hour")))
    hourly = (before_gameday(sums, ingest_games(spark, data_dir)).groupBy("game_id", "hour")
              .agg((F.sum("total") / F.sum("n")).alias("value")))
    return level_stretches(hourly)


def daily_spread_sketches(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Quartiles of quoted spreads over the four weeks that end with each day.

    Writes one small summary per day and answers from the summaries alone.
    """
    target = out_path or scratch_dir(spark, "daily-spreads")
    values = _spreads(spark, data_dir).select(F.to_date("quoted_at").alias("day"),
                                              F.col("home_spread").alias("value"))
    daily_summaries(values).write.parquet(target)
    return trailing_quantiles(spark.read.parquet(target), 28, {"p25": 0.25, "p50": 0.5, "p75": 0.75})
