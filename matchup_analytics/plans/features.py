"""The feature job and the intermediate tables it is made of.

``featurise`` is one lazy plan: regular-season filter, outcomes, dome flag,
weather fill with per-season medians, bands, the team timeline with trailing
form, and the join of both teams' form back onto each game.  The only eager
step is collecting the per-season medians (one row per season, size-checked)
so they reach every task as a broadcast instead of a shuffle on season.

Functions taking ``(spark, data_dir)`` read the tables of a data folder and
return the named table of the job.
"""

from __future__ import annotations

import os
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import DOME_STADIUMS, PICK_SEASON, PICK_WEEK, REGULAR_SEASON
from ..operators import form as form_ops
from ..operators import games as game_ops
from ..operators import weather as weather_ops
from ..operators.neighbours import nearest_earlier
from ..session import scratch_dir
from ..sources import files
from ..sources.games import (complete_versions, ingest_games, merge_latest, next_version,
                             quarantine_reasons, type_games, write_typed_games)
from ..sources.tables import read_table


def featurisable(games: DataFrame) -> DataFrame:
    """Regular-season rows with a season, with outcomes and the dome flag."""
    kept = game_ops.regular_season(games, REGULAR_SEASON).where(F.col("season").isNotNull())
    return game_ops.with_dome_flag(game_ops.with_outcomes(kept), DOME_STADIUMS)


def filled_weather(games: DataFrame) -> DataFrame:
    """Featurisable rows with temp and wind filled (no bands yet)."""
    kept = featurisable(games)
    return weather_ops.fill_weather(kept, weather_ops.season_weather_medians(kept))


def team_form(filled: DataFrame, include_current: bool = True) -> DataFrame:
    """Timeline rows of every team with their trailing form."""
    return form_ops.with_rolling_form(form_ops.team_games(filled), include_current)


def featurise(games: DataFrame, include_current: bool = True,
              dome_ids: Iterable[str] = DOME_STADIUMS, medians: DataFrame | None = None) -> DataFrame:
    """The per-game feature table of typed games, in feature-column order.

    With ``include_current`` true each game's form includes its own result,
    as the published features do; false gives form from earlier games only.
    ``medians`` gives the weather medians when ``games`` are not all of their season.
    """
    kept = game_ops.regular_season(games).where(F.col("season").isNotNull())
    kept = game_ops.with_dome_flag(game_ops.with_outcomes(kept), dome_ids)
    if medians is None:
        medians = weather_ops.season_weather_medians(kept)
    filled = weather_ops.with_weather_buckets(weather_ops.fill_weather(kept, medians))
    form = form_ops.with_rolling_form(form_ops.team_games(filled), include_current)
    joined = form_ops.attach_form(filled, form)
    known = [c for c in files.FEATURE_COLUMNS if c in joined.columns]
    rest = [c for c in joined.columns if c not in files.FEATURE_COLUMNS]
    return joined.select(*known, *rest)


def features_of(spark: SparkSession, data_dir: str, include_current: bool = True) -> DataFrame:
    """The feature table of a data folder, computed lazily (nothing written)."""
    return featurise(ingest_games(spark, data_dir), include_current)


def build_and_write_features(games: DataFrame, out_dir: str, include_current: bool = True,
                             csv: bool = True) -> DataFrame:
    """Compute the features, write them (Parquet by season, and CSV) and
    return the table read back from the Parquet copy.

    Reading back cuts the lineage: later steps start from the written files
    instead of recomputing windows and joins.
    """
    features = featurise(games, include_current)
    files.write_features(features, out_dir, csv=csv)
    return files.read_features_parquet(games.sparkSession, out_dir)


# ---------------------------------------------------------------------------
# Jobs over a data folder.


def build_features(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Feature table of the games feed, written as Parquet and CSV.

    Output goes to ``out_dir`` or, if none is given, to a new folder under
    the session's checkpoint folder.
    """
    target = out_dir or scratch_dir(spark, "features")
    return build_and_write_features(ingest_games(spark, data_dir), target)


def build_features_leak_free(spark: SparkSession, data_dir: str,
                             out_dir: str | None = None) -> DataFrame:
    """Feature table whose form uses only each team's earlier games."""
    target = out_dir or scratch_dir(spark, "features-leak-free")
    return build_and_write_features(ingest_games(spark, data_dir), target,
                                    include_current=False, csv=False)


def export_features_csv(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """The feature table as CSV from first week to last, read back with each row's position."""
    target = out_path or scratch_dir(spark, "ordered-features")
    features = features_of(spark, data_dir)
    files.write_ordered_csv(features, target)
    return files.read_in_file_order(spark, target, features.schema).select(
        "position", *files.FEATURE_ORDER, "game_id")


def form_as_known(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both teams' form before each game, from results delivered by that day.

    Late results and corrections would otherwise flatter a backtest.
    """
    return form_ops.form_as_known(ingest_games(spark, data_dir))


FORM_DIFFERENCES = ("roll3_pd_diff", "roll5_pd_diff", "roll3_pf_diff", "roll3_pa_diff")


def similar_past_games(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """For every game, the earlier games whose teams came in with the most similar form."""
    path = scratch_dir(spark, "form-as-known")
    form_as_known(spark, data_dir).select(
        "game_id", F.unix_date("gameday").alias("day"), "point_diff",
        *FORM_DIFFERENCES).dropna(subset=FORM_DIFFERENCES).write.parquet(path)
    games = spark.read.parquet(path)
    near = nearest_earlier(games.withColumnsRenamed({"game_id": "id"})
                           .withColumn("offered", F.col("point_diff").isNotNull()), FORM_DIFFERENCES, k)
    margins = games.select(F.col("game_id").alias("match"), F.col("point_diff").alias("similar_margin"))
    return near.join(margins, "match").select(
        F.col("id").alias("game_id"), "rank", F.col("match").alias("similar_game_id"), "distance",
        "similar_margin")


def regular_season_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed games whose game type is exactly REG."""
    return game_ops.regular_season(ingest_games(spark, data_dir))


def played_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed games with both scores known."""
    return game_ops.played(ingest_games(spark, data_dir))


def game_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Margin, total and outcome flags of every typed game row."""
    return game_ops.with_outcomes(ingest_games(spark, data_dir)).select(
        "game_id", "ingested_at", "point_diff", "total_points",
        "home_win", "home_loss", "home_tie")


def dome_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indoor flag of every typed game row."""
    return game_ops.with_dome_flag(ingest_games(spark, data_dir)).select(
        "game_id", "ingested_at", "stadium_id", "is_dome")


def season_weather_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact per-season medians of observed weather over regular-season rows."""
    kept = game_ops.regular_season(ingest_games(spark, data_dir))
    return weather_ops.season_weather_medians(kept.where(F.col("season").isNotNull()))


def impute_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regular-season rows with temp and wind filled."""
    return filled_weather(ingest_games(spark, data_dir)).select(
        "game_id", "ingested_at", "season", "is_dome", "temp", "wind")


def weather_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filled weather with its temperature and wind bands."""
    return weather_ops.with_weather_buckets(filled_weather(ingest_games(spark, data_dir))).select(
        "game_id", "ingested_at", "temp", "wind", "temp_bucket", "wind_bucket")


def team_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two team-perspective rows per regular-season game row."""
    return form_ops.team_games(filled_weather(ingest_games(spark, data_dir))).select(
        "game_id", "ingested_at", "season", "week", "gameday", "stadium_id", "is_dome",
        "temp", "wind", "team", "opponent", "is_home", "points_for", "points_against",
        "team_qb", "opp_qb", "point_diff")


def team_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each team's games numbered in playing order within a season."""
    long = form_ops.team_games(filled_weather(ingest_games(spark, data_dir)))
    return form_ops.with_timeline(long).select(
        "season", "team", "position", "game_id", "ingested_at", "gameday", "week",
        "is_home", "opponent")


_FORM_OUT = ("season", "team", "position", "game_id", "ingested_at", "gameday", "week",
             "roll3_pf", "roll3_pa", "roll3_pd", "roll5_pd")


def team_rolling_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing 3- and 5-game form of every team, current game included."""
    return team_form(filled_weather(ingest_games(spark, data_dir)), True).select(*_FORM_OUT)


def team_form_leak_free(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing form of every team from earlier games of the season only."""
    return team_form(filled_weather(ingest_games(spark, data_dir)), False).select(*_FORM_OUT)


def starter_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each team's trailing form over games its regular starter started.

    A backup quarterback's games say little about how the team plays with
    its starter back, so for every team game this gives the mean points
    for, against and difference over the team's previous three games started
    by the season's most frequent starter (earlier games only).  Like the
    other form jobs it covers regular-season games with a season.
    """
    long = form_ops.team_games(featurisable(ingest_games(spark, data_dir)))
    return form_ops.with_starter_form(long).select(
        "season", "team", "position", "game_id", "gameday", "week", "team_qb", "starter_qb",
        "by_starter", "point_diff", "prior_starter_games",
        "starter_roll3_pf", "starter_roll3_pa", "starter_roll3_pd")


def matchup_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both teams' form on each game row, with home-minus-away differences."""
    filled = filled_weather(ingest_games(spark, data_dir))
    joined = form_ops.attach_form(filled, team_form(filled, True))
    return joined.select(
        "game_id", "ingested_at", "home_roll3_pd", "away_roll3_pd", "home_roll3_pf",
        "away_roll3_pf", "home_roll3_pa", "away_roll3_pa", "home_roll5_pd", "away_roll5_pd",
        "roll3_pd_diff", "roll5_pd_diff", "roll3_pf_diff", "roll3_pa_diff")


def week_slate(spark: SparkSession, data_dir: str, season: int = PICK_SEASON,
               week: int = PICK_WEEK) -> DataFrame:
    """One week's feature rows, played or not.

    The filter comes after the features, since medians and form need the
    rest of the season.
    """
    return features_of(spark, data_dir).where(
        (F.col("season") == season) & (F.col("week") == week))


def quarantine_games(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Raw game rows failing validation, one row per failed rule.

    Writes them to ``quarantine`` under ``out_dir``, and the rows that pass
    every rule, typed, to ``games``.
    """
    target = out_dir or scratch_dir(spark, "quarantine")
    raw = read_table(spark, data_dir, "games")
    path = os.path.join(target, "quarantine")
    quarantine_reasons(raw, read_table(spark, data_dir, "stadiums")).write.mode(
        "overwrite").parquet(path)
    failed = spark.read.parquet(path)
    # rows equal in id and delivery time are copies, so they pass or fail together
    passing = type_games(raw).join(failed.select("game_id", "ingested_at").distinct(),
                                   ["game_id", "ingested_at"], "left_anti")
    write_typed_games(passing, os.path.join(target, "games"))
    return failed


def upsert_games(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Merge the games feed into the game table at ``target``: the latest version of each game.

    A merge writes a new version next to the old ones and reads the newest
    complete one, so a stopped run leaves the table as it was, and merging the
    same feed again changes nothing.  Versions other than the newest may be removed.
    """
    target = target or scratch_dir(spark, "game-table")
    updates = ingest_games(spark, data_dir)
    versions = complete_versions(spark, target)
    current = spark.read.parquet(versions[-1]) if versions else None
    path = os.path.join(target, next_version(versions))
    merge_latest(current, updates).write.parquet(path)
    return spark.read.parquet(path)


def ingest_games_table(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """The typed games feed, every raw row kept, written as Parquet and read back."""
    target = out_path or scratch_dir(spark, "typed-games")
    typed = type_games(read_table(spark, data_dir, "games"))
    write_typed_games(typed, target)
    return spark.read.schema(typed.schema).parquet(target).select(*typed.columns)
