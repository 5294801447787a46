"""Reports over the scored feature table: pick accuracy, reliability,
weather scoring, and per-column and per-season feature profiles.

Each report is a grouped aggregation; profiles that cover many columns
first unpivot them into (column, value) rows so one aggregation handles
every column, instead of one scan per column.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (ByteType, DecimalType, DoubleType, FloatType, IntegerType,
                               LongType, ShortType)

from ..config import MODEL_FEATURES, PUBLISHED_WIN_INTERCEPT, PUBLISHED_WIN_WEIGHTS
from ..functions.scoring import linear_score, sigmoid
from ..operators import models as model_ops
from .backtest import model_inputs_of
from .features import features_of
from .picks import scored_games

_NUMERIC = (ByteType, ShortType, IntegerType, LongType, FloatType, DoubleType, DecimalType)


def _decided(scored: DataFrame) -> DataFrame:
    """Played, untied rows with whether the pick named the winner."""
    rows = scored.where(F.col("home_score").isNotNull() & F.col("away_score").isNotNull()
                        & (F.col("home_score") != F.col("away_score")))
    correct = (((F.col("pick_side") == "HOME") & (F.col("home_score") > F.col("away_score")))
               | ((F.col("pick_side") == "AWAY") & (F.col("away_score") > F.col("home_score"))))
    return rows.withColumn("_correct", F.when(correct, F.lit(1)).otherwise(F.lit(0)))


def pick_accuracy_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of published-weight picks that named the winner, per season and week."""
    rows = _decided(scored_games(spark, data_dir))
    return rows.groupBy("season", "week").agg(
        F.count(F.lit(1)).alias("n_games"), F.sum("_correct").cast("long").alias("n_correct"),
    ).withColumn("accuracy", F.col("n_correct") / F.col("n_games"))


def confidence_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pick accuracy by confidence band: [0, .25) low, [.25, .5) medium,
    [.5, .75) high, [.75, 1] very_high."""
    rows = _decided(scored_games(spark, data_dir))
    c = F.col("pick_confidence_0_1")
    tier = (F.when(c < 0.25, F.lit("low")).when(c < 0.5, F.lit("medium"))
            .when(c < 0.75, F.lit("high")).otherwise(F.lit("very_high")))
    return rows.withColumn("tier", tier).groupBy("tier").agg(
        F.count(F.lit(1)).alias("n_games"), F.sum("_correct").cast("long").alias("n_correct"),
        F.avg(c).alias("mean_confidence"),
    ).withColumn("accuracy", F.col("n_correct") / F.col("n_games")).select(
        "tier", "n_games", "n_correct", "accuracy", "mean_confidence")


def win_probability_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reliability table of the published win model by probability decile."""
    feats = features_of(spark, data_dir)
    rows = model_ops.with_model_inputs(
        feats.where(F.col("home_score").isNotNull() & F.col("away_score").isNotNull()))
    p = sigmoid(linear_score(PUBLISHED_WIN_WEIGHTS, PUBLISHED_WIN_INTERCEPT, MODEL_FEATURES))
    won = F.when(F.col("home_score") > F.col("away_score"), F.lit(1.0)).otherwise(F.lit(0.0))
    rows = rows.select(p.alias("p"), won.alias("y"))
    band = F.least(F.floor(F.col("p") * 10), F.lit(9)).cast("int")
    return rows.groupBy(band.alias("band")).agg(
        F.count(F.lit(1)).alias("n"), F.avg("p").alias("mean_p"), F.avg("y").alias("win_rate"),
        F.avg((F.col("p") - F.col("y")) ** 2).alias("brier"))


def weather_scoring_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scoring and home results by temperature and wind band."""
    rows = features_of(spark, data_dir).where(
        F.col("home_score").isNotNull() & F.col("away_score").isNotNull())
    return rows.groupBy("temp_bucket", "wind_bucket").agg(
        F.count(F.lit(1)).alias("games"),
        F.avg("total_points").alias("mean_total_points"),
        F.avg(F.col("home_win").cast("double")).alias("home_win_rate"),
        F.avg(F.col("is_dome").cast("int").cast("double")).alias("dome_share"))


def _shortest_decimal(v) -> str | None:
    if v is None:
        return None
    return np.format_float_positional(float(v), unique=True, trim="-")


def profile_columns(df: DataFrame) -> DataFrame:
    """Completeness and range of every column of ``df``.

    Columns are unpivoted to (column, text, number) rows and reduced per
    (column, text) first, so a column with few values collapses on the map
    side; a second aggregation per column gives rows, nulls, distinct values
    and the numeric range.  The result has one row per column, so it is
    collected and formatted on the driver.
    """
    numeric = {f.name for f in df.schema.fields if isinstance(f.dataType, _NUMERIC)}
    cells = F.array(*[
        F.struct(F.lit(f.name).alias("column_name"),
                 F.col(f"`{f.name}`").cast("string").alias("text"),
                 (F.col(f"`{f.name}`").cast("double") if f.name in numeric
                  else F.lit(None).cast("double")).alias("number"))
        for f in df.schema.fields])
    long = df.select(F.inline(cells))
    per_value = long.groupBy("column_name", "text").agg(
        F.count(F.lit(1)).alias("c"), F.min("number").alias("lo"), F.max("number").alias("hi"))
    per_col = per_value.groupBy("column_name").agg(
        F.sum("c").alias("rows"),
        F.sum(F.when(F.col("text").isNull(), F.col("c")).otherwise(F.lit(0))).alias("nulls"),
        F.count("text").alias("distinct"),
        F.min("lo").alias("lo"), F.max("hi").alias("hi"))
    got = {r["column_name"]: r for r in per_col.collect()}
    out = []
    for f in df.schema.fields:
        r = got.get(f.name)
        rows = 0 if r is None else int(r["rows"])
        nulls = 0 if r is None else int(r["nulls"])
        distinct = 0 if r is None else int(r["distinct"])
        lo = hi = None
        if r is not None and f.name in numeric:
            lo, hi = _shortest_decimal(r["lo"]), _shortest_decimal(r["hi"])
        out.append((f.name, rows, nulls, distinct, lo, hi))
    return df.sparkSession.createDataFrame(
        out, "column_name string, rows bigint, nulls bigint, distinct bigint, "
             "min_value string, max_value string")


def feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column-by-column completeness and range of the feature table."""
    return profile_columns(features_of(spark, data_dir))


def feature_drift_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-season mean, sample deviation and share of zeros of each model input."""
    inputs = model_inputs_of(features_of(spark, data_dir))
    long = inputs.select("season", F.inline(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("v"))
        for f in MODEL_FEATURES])))
    return long.groupBy("season", "feature").agg(
        F.count(F.lit(1)).alias("n"), F.avg("v").alias("mean"),
        F.stddev_samp("v").alias("stddev"),
        F.avg(F.when(F.col("v") == 0, F.lit(1.0)).otherwise(F.lit(0.0))).alias("share_zero"))
