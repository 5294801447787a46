"""Weekly picks, scoring of every game, and the betting-lines file.

Scoring uses weights as literals inside one generated expression, so picks
cost a scan of the features plus, when lines are attached, one join.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import (MODEL_FEATURES, PICK_SEASON, PICK_WEEK, PUBLISHED_MARGIN_INTERCEPT,
                      PUBLISHED_MARGIN_WEIGHTS, PUBLISHED_WIN_INTERCEPT, PUBLISHED_WIN_WEIGHTS)
from ..functions.parse import lenient_double, lenient_int
from ..operators import models as model_ops
from ..operators.picks import ODDS_KEYS, attach_odds, score_games
from ..session import scratch_dir
from ..sources import files
from ..sources.games import ingest_games
from ..sources.tables import read_table
from .features import build_and_write_features, features_of

SCORE_COLUMNS = ("model_spread", "home_win_prob", "pick_side", "pick_confidence_0_1")


def slate_picks(features: DataFrame, odds: DataFrame | None, season: int, week: int,
                weights: Mapping[str, float] = PUBLISHED_MARGIN_WEIGHTS, intercept: float = 0.0,
                win_weights: Mapping[str, float] | None = None, win_intercept: float = 0.0,
                match_season: bool = False) -> DataFrame:
    """Score one (season, week) slate and optionally attach its betting lines.

    The slate is selected after the features are built, so medians and form
    use the whole season.  Without odds the output is the scored slate.
    """
    slate = features.where((F.col("season") == season) & (F.col("week") == week))
    picks = score_games(slate, weights, intercept, win_weights, win_intercept)
    if odds is None:
        return picks
    out = attach_odds(picks, odds, match_season=match_season, week=week)
    if match_season:
        cols = [c for c in out.columns if c != "season"] + ["season"]
        out = out.select(*cols)
    return out


def _write_picks(picks: DataFrame, out_path: str | None, spark: SparkSession) -> DataFrame:
    """Write the slate as CSV and return the same rows.

    The picks are computed once, into a typed Parquet copy; the CSV is
    written from it and the caller reads it, so nothing stays cached.
    """
    typed = scratch_dir(spark, "picks-typed")
    picks.write.parquet(typed)
    picks = spark.read.parquet(typed)
    files.write_csv(picks, out_path or scratch_dir(spark, "picks"))
    return picks


def week_picks(spark: SparkSession, data_dir: str, season: int = PICK_SEASON,
               week: int = PICK_WEEK, out_path: str | None = None) -> DataFrame:
    """One week scored with the published margin weights (no intercept),
    betting lines attached on week and teams, written as CSV."""
    picks = slate_picks(features_of(spark, data_dir), read_table(spark, data_dir, "odds"),
                        season, week)
    return _write_picks(picks, out_path, spark)


def week_picks_no_odds(spark: SparkSession, data_dir: str, season: int = PICK_SEASON,
                       week: int = PICK_WEEK, out_path: str | None = None) -> DataFrame:
    """One week scored with the published margin weights, without lines."""
    picks = slate_picks(features_of(spark, data_dir), None, season, week)
    return _write_picks(picks, out_path, spark)


def week_picks_with_intercept(spark: SparkSession, data_dir: str, season: int = PICK_SEASON,
                              week: int = PICK_WEEK) -> DataFrame:
    """Weekly picks whose spread includes the published margin intercept."""
    return slate_picks(features_of(spark, data_dir), read_table(spark, data_dir, "odds"),
                       season, week, intercept=PUBLISHED_MARGIN_INTERCEPT)


def week_picks_logistic(spark: SparkSession, data_dir: str, season: int = PICK_SEASON,
                        week: int = PICK_WEEK) -> DataFrame:
    """Weekly picks whose probability comes from the published win model."""
    return slate_picks(features_of(spark, data_dir), read_table(spark, data_dir, "odds"),
                       season, week, win_weights=PUBLISHED_WIN_WEIGHTS,
                       win_intercept=PUBLISHED_WIN_INTERCEPT)


def week_picks_match_season(spark: SparkSession, data_dir: str, season: int = PICK_SEASON,
                            week: int = PICK_WEEK) -> DataFrame:
    """Weekly picks with lines matched on season as well as week and teams."""
    return slate_picks(features_of(spark, data_dir), read_table(spark, data_dir, "odds"),
                       season, week, match_season=True)


def calibrate_then_pick(spark: SparkSession, data_dir: str, season: int = PICK_SEASON,
                        week: int = PICK_WEEK) -> DataFrame:
    """Fit the margin model on the training seasons, then score one week
    with the fitted coefficients (no intercept, as the picks step reads them)."""
    from .backtest import training_rows

    features = build_and_write_features(ingest_games(spark, data_dir),
                                        scratch_dir(spark, "pick-features"), csv=False)
    fit = model_ops.fit_least_squares(training_rows(features), "point_diff", MODEL_FEATURES,
                                      {"train": F.col("split") == "train"})["train"]
    return slate_picks(features, None, season, week, weights=fit.coefficients)


def scored_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every feature row with its filled inputs and published-weight scores."""
    return score_games(features_of(spark, data_dir), PUBLISHED_MARGIN_WEIGHTS)


def score_all_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spread, probability, side and confidence for every feature row."""
    return scored_games(spark, data_dir).select(
        "game_id", "season", "week", "home_team", "away_team", *SCORE_COLUMNS)


def odds_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model spread against the posted spread for every game, lines matched
    on week and teams only (as published)."""
    scores = score_all_games(spark, data_dir)
    odds = read_table(spark, data_dir, "odds")
    joined = attach_odds(scores, odds)
    return joined.select("game_id", F.col("season_x").alias("season"), "week", "home_team",
                         "away_team", "model_spread", "home_spread",
                         F.col("season_y").alias("odds_season"), "book", "spread_edge_pts")


def read_odds_csv(spark: SparkSession, path: str) -> DataFrame:
    """Betting lines of a CSV file, typed, one row per line of the file.

    Needs the week, both teams and the home spread.  Further columns are kept;
    text stays as it is, since picks match teams exactly.
    """
    raw = files.read_text_csv(spark, path, (*ODDS_KEYS, "home_spread"))
    types = {"week": lenient_int, "season": lenient_int, "home_spread": lenient_double,
             "posted_at": lambda c: c.try_cast("timestamp_ntz")}
    known = ("week", "home_team", "away_team", "home_spread", "season", "book", "posted_at")
    typed = raw.withColumns({c: types[c](F.col(c)) for c in types if c in raw.columns})
    return typed.select(*[c for c in known if c in raw.columns],
                        *[F.col(f"`{c}`") for c in raw.columns if c not in known])


def ingest_odds(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """The betting-lines file with counts of rows sharing its matchup key.

    ``key_rows`` counts odds rows with the same week and teams (NULL equal to
    NULL, all seasons) and ``season_rows`` the same within the season; a key
    listed more than once can attach several lines to one pick.  The counts
    are grouped aggregates joined back, which stays balanced when one key is
    very frequent (the aggregate is partial and adaptive execution splits a
    skewed join partition).  The typed file is written as Parquet.
    """
    odds = read_table(spark, data_dir, "odds")
    keys = list(ODDS_KEYS)
    per_key = odds.groupBy(*keys).agg(F.count(F.lit(1)).alias("key_rows"))
    per_season = odds.groupBy(*keys, "season").agg(F.count(F.lit(1)).alias("season_rows"))

    def null_safe(left: DataFrame, right: DataFrame, cols) -> DataFrame:
        r = right.select(*[F.col(c).alias(f"_r_{c}") for c in cols],
                         *[c for c in right.columns if c not in cols])
        cond = None
        for c in cols:
            e = left[c].eqNullSafe(r[f"_r_{c}"])
            cond = e if cond is None else cond & e
        return left.join(r, cond, "left").drop(*[f"_r_{c}" for c in cols])

    out = null_safe(null_safe(odds, per_key, keys), per_season, keys + ["season"])
    out = out.select("week", "home_team", "away_team", "home_spread", "season", "book",
                     "posted_at", "key_rows", "season_rows")
    target = out_path or scratch_dir(spark, "odds")
    out.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def reload_features(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the feature table as Parquet and CSV, read both back and compare.

    Empty text is NULL in CSV, so it counts as NULL here.  Rows that one form
    has and the other lacks raise an error.
    """
    target = out_dir or scratch_dir(spark, "reload-features")
    build_and_write_features(ingest_games(spark, data_dir), target, csv=True)
    typed, text = (read(spark, target) for read in (files.read_features_parquet,
                                                    files.read_features_csv))
    typed = typed.select(*[F.nullif(F.col(c), F.lit("")).alias(c) if kind == "string" else F.col(c)
                           for c, kind in typed.dtypes])
    sides = typed.withColumn("_n", F.lit(1)).unionByName(text.withColumn("_n", F.lit(-1)))
    if not sides.groupBy(*typed.columns).agg(F.sum("_n").alias("_n")).where("_n <> 0").isEmpty():
        raise ValueError(f"the CSV and Parquet features under {target} differ")
    return text
