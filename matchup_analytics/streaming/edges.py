"""The model's edge over the market for every upcoming game, while both feeds stream in."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..config import PUBLISHED_MARGIN_WEIGHTS
from ..operators.picks import score_games
from ..plans.features import featurise
from ..sources.games import TYPED_GAME_COLUMNS, latest_games, type_games
from ..sources.lines import MATCHUP, normalise_team
from .games import _run
from .lines import LATEST_COLUMNS, _week, latest_per_matchup
from .tables import merge_keyed, part_name, read_parts, replace_parts

EDGES = ("game_id string, season int, week int, home_team string, away_team string, model_spread double, "
         "n_books long, market_spread double, edge double")


def market_of(quotes: DataFrame, matchups: DataFrame) -> DataFrame:
    """``n_books`` and the median ``market_spread`` of what the books quote now, per game.

    ``quotes`` has each book's latest quote per matchup, and ``matchups`` the ``game_id``
    of each matchup.  A book whose latest quote has no spread is left out.
    """
    now = quotes.join(matchups, list(MATCHUP)).groupBy("game_id", "book").agg(
        F.max(F.struct("quoted_at", "quote_id", "home_spread")).alias("_quote"))
    return (now.where("_quote.home_spread IS NOT NULL").groupBy("game_id")
            .agg(F.count(F.lit(1)).alias("n_books"), F.median("_quote.home_spread").alias("market_spread")))


def upcoming_edges_stream(spark: SparkSession, games_dir: str, games_schema: StructType, lines_dir: str,
                          lines_schema: StructType, work_dir: str, checkpoint_dir: str,
                          available_now: bool = True, max_files_per_trigger: int | None = None):
    """Keep the edge of every game without a score up to date as results and quotes arrive.

    Both feeds are read by one query, so there is one writer and one place to restart
    from.  A batch with results scores the unplayed games of their seasons again, since a
    late result changes the form of later games; a batch with quotes updates the books'
    latest ones.  Then the table of edges is written anew: it only holds
    unplayed games, and only the quotes of their weeks are read.
    """
    def feed(folder: str, schema: StructType) -> DataFrame:
        reader = spark.readStream.schema(schema)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        return reader.parquet(folder)

    games = type_games(feed(games_dir, games_schema)).select(F.struct(*TYPED_GAME_COLUMNS).alias("game"))
    quotes = feed(lines_dir, lines_schema).withColumns(
        {c: normalise_team(F.col(c)) for c in ("home_team", "away_team")}).select(
        F.struct(*LATEST_COLUMNS).alias("quote"))
    both = games.unionByName(quotes, allowMissingColumns=True)
    log, table, model, latest, edges = (os.path.join(work_dir, n) for n in ("log", "games", "model", "quotes", "edges"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        results = batch.where("game IS NOT NULL").select("game.*")
        merge_keyed(batch.where("quote IS NOT NULL").select("quote.*"), latest, _week(), latest_per_matchup)
        if merge_keyed(results, table, part_name(F.substring("game_id", 1, 7)), latest_games):
            placed = results.withColumn("batch", F.lit(batch_id))
            (placed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("season", "batch").parquet(log))
            seasons = [r[0] for r in results.select("season").dropna().distinct().collect()]
            rows = session.read.schema(placed.schema).parquet(log).where(F.col("season").isin(seasons))
            scored = score_games(featurise(rows.select(*TYPED_GAME_COLUMNS)), PUBLISHED_MARGIN_WEIGHTS)
            replace_parts(scored.groupBy("season", "game_id").agg(F.avg("model_spread").alias("model_spread")),
                          model, part_name(F.col("season")), [str(s) for s in seasons])
        refresh(session)

    def refresh(session: SparkSession) -> None:
        known, spreads = read_parts(session, table), read_parts(session, model)
        if known is None or spreads is None:
            return
        open_games = (known.where("home_score IS NULL AND away_score IS NULL")
                      .select("game_id", "season", "week", "home_team", "away_team")
                      .join(spreads.select("game_id", "model_spread"), "game_id"))
        delivered = session.read.schema(games_log_schema).parquet(log).where("season IS NOT NULL AND week IS NOT NULL")
        matchups = delivered.groupBy(*MATCHUP).agg(F.min("game_id").alias("game_id")).join(
            open_games.select("game_id"), "game_id", "left_semi")
        weeks = [r[0] for r in matchups.select(_week()).distinct().collect()]
        current = read_parts(session, latest, weeks)
        market = (session.createDataFrame([], "game_id string, n_books long, market_spread double")
                  if current is None else market_of(current, matchups))
        rows = open_games.join(market, "game_id", "left").select(
            "game_id", "season", "week", "home_team", "away_team", "model_spread",
            F.coalesce("n_books", F.lit(0)).alias("n_books"), "market_spread",
            (F.col("model_spread") + F.col("market_spread")).alias("edge"))
        replace_parts(rows, edges, F.lit("all"), ["all"])

    games_log_schema = StructType([f for f in games.schema["game"].dataType if f.name in ("game_id", *MATCHUP)])
    return _run(both, handle, checkpoint_dir, available_now)


def read_upcoming_edges(spark: SparkSession, work_dir: str) -> DataFrame:
    """The edges kept by :func:`upcoming_edges_stream`."""
    rows = read_parts(spark, os.path.join(work_dir, "edges"))
    return spark.createDataFrame([], EDGES) if rows is None else rows
