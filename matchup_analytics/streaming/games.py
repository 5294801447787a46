"""Streaming jobs over the results feed.

Both jobs read a folder where the feed lands Parquet files, and keep their
progress in a checkpoint location, so a stopped query restarts where it
left off: files already processed are never read again, and a batch that
was cut short is replayed.  Every batch is merged with an idempotent
operation, so a replay changes nothing.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..operators.games import regular_season
from ..operators.weather import season_weather_medians
from ..plans.features import featurise
from ..sources import files
from ..sources.games import TYPED_GAME_COLUMNS, latest_games, type_games
from .tables import merge_keyed, part_name, read_parts, read_table_rows, replace_parts


def _run(stream: DataFrame, handler, checkpoint_dir: str, available_now: bool = True):
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="10 seconds")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def upsert_games_stream(spark: SparkSession, source_dir: str, schema: StructType,
                        table_dir: str, checkpoint_dir: str, available_now: bool = True,
                        max_files_per_trigger: int | None = None):
    """Apply the landing results feed as upserts into the game table.

    Each batch is typed and merged by game_id keeping the row with the
    greatest ``ingested_at``, so an older row arriving after a newer one
    never replaces it.  The table is split by the start of the game id, which
    names the season and week, so a week's results touch that week only.  With ``available_now`` the query processes what has
    landed and stops; otherwise it keeps running.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = type_games(reader.parquet(source_dir))

    def handle(batch: DataFrame, batch_id: int) -> None:
        merge_keyed(batch, table_dir, part_name(F.substring("game_id", 1, 7)), latest_games)

    return _run(stream, handle, checkpoint_dir, available_now)


def read_game_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The game table maintained by :func:`upsert_games_stream`."""
    return read_table_rows(spark, table_dir).select(*TYPED_GAME_COLUMNS)


def features_stream(spark: SparkSession, source_dir: str, schema: StructType,
                    work_dir: str, checkpoint_dir: str, available_now: bool = True,
                    max_files_per_trigger: int | None = None):
    """Maintain the feature table while game rows stream in.

    Each batch is appended to a raw log partitioned by season and batch id
    (re-writing a replayed batch's partition is idempotent).  A late or corrected
    row changes the form of its two teams for the rest of its season, so only
    games of the teams in the batch are worked out again.  If the row also moves a
    weather median of its season, all games of that season are.
    """
    log_dir = os.path.join(work_dir, "log")
    out_dir = os.path.join(work_dir, "features")
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = type_games(reader.parquet(source_dir))

    def handle(batch: DataFrame, batch_id: int) -> None:
        seasons = [r[0] for r in batch.select("season").where(F.col("season").isNotNull())
                   .distinct().collect()]
        placed = batch.withColumn("_batch", F.lit(batch_id))
        (placed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("season", "_batch").parquet(log_dir))
        if not seasons:
            return
        log = spark.read.schema(placed.schema).parquet(log_dir).where(F.col("season").isin(seasons))
        medians = season_weather_medians(regular_season(log))
        before = season_weather_medians(regular_season(log.where(F.col("_batch") != batch_id)))
        moved = medians.exceptAll(before).select("season")
        # a batch's teams, and every team of a season whose medians moved
        touched = _teams(batch).union(_teams(log.join(moved, "season", "left_semi"))).distinct()
        games = log.select(*TYPED_GAME_COLUMNS)
        changed = _playing(games, touched)
        features = _playing(featurise(_playing(games, _teams(changed).distinct()), medians=medians), touched)
        known, parts = read_parts(spark, out_dir, map(str, seasons)), part_name(F.col("season"))
        if known is not None:
            features = features.unionByName(_playing(known, touched, playing=False))
        replace_parts(features, out_dir, parts, [str(s) for s in seasons])

    return _run(stream, handle, checkpoint_dir, available_now)


def _teams(games: DataFrame) -> DataFrame:
    """Season and team of both sides of every game."""
    return games.select("season", F.explode(F.array("home_team", "away_team")).alias("team"))


def _playing(games: DataFrame, teams: DataFrame, playing: bool = True) -> DataFrame:
    """The games in which one of the ``teams`` plays, or those without any of them."""
    out = games
    for side in ("home", "away"):
        own = teams.select("season", F.col("team").alias(f"{side}_team"), F.lit(True).alias(f"_{side}"))
        out = out.join(own, ["season", f"{side}_team"], "left")
    found = F.coalesce("_home", "_away", F.lit(False))
    return out.where(found if playing else ~found).select(*games.columns)


def read_stream_features(spark: SparkSession, work_dir: str) -> DataFrame:
    """The feature table maintained by :func:`features_stream`."""
    return files.conform_features(read_table_rows(spark, os.path.join(work_dir, "features")))

