"""Model jobs: inputs, fits, predictions, metrics and the calibration report.

What the models need of the played games (season, labels and the seven inputs)
is written once to the shared checkpoint folder, and all fitting passes and
metrics read that one narrow copy.  Only model-sized numbers reach the driver.
"""

from __future__ import annotations

import json
import os
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, DoubleType, MapType, StringType, StructField,
                               StructType)

from ..config import (CALIBRATION_NOTE, MODEL_FEATURES, PUBLISHED_MARGIN_INTERCEPT,
                      PUBLISHED_MARGIN_WEIGHTS, PUBLISHED_WIN_INTERCEPT, PUBLISHED_WIN_WEIGHTS,
                      TRAIN_LAST_SEASON, VALID_SEASON, WIN_MODEL_C)
from ..functions.scoring import linear_score, pick_confidence, pick_side, sigmoid
from ..operators import metrics as metric_ops
from ..operators import models as model_ops
from ..operators import trees as tree_ops
from ..session import scratch_dir
from .features import features_of

REPORT_SCHEMA = StructType([
    StructField("features", ArrayType(StringType())),
    StructField("ols", StructType([
        StructField("train_mae", DoubleType()), StructField("valid_mae", DoubleType()),
        StructField("train_r2", DoubleType()), StructField("valid_r2", DoubleType()),
        StructField("coefficients", MapType(StringType(), DoubleType())),
        StructField("intercept", DoubleType()),
    ])),
    StructField("logistic", StructType([
        StructField("train_acc", DoubleType()), StructField("valid_acc", DoubleType()),
        StructField("train_logloss", DoubleType()), StructField("valid_logloss", DoubleType()),
        StructField("train_roc_auc", DoubleType()), StructField("valid_roc_auc", DoubleType()),
        StructField("coefficients", MapType(StringType(), DoubleType())),
        StructField("intercept", DoubleType()),
    ])),
    StructField("note", StringType()),
])


def model_inputs_of(features: DataFrame, features_list: Sequence[str] = MODEL_FEATURES) -> DataFrame:
    """Identity columns and the seven filled inputs of every feature row."""
    filled = model_ops.with_model_inputs(features, features_list, dome_type="double")
    return filled.select("game_id", "season", "week", "point_diff", "home_win", *features_list)


def training_rows(features: DataFrame, features_list: Sequence[str] = MODEL_FEATURES,
                  train_last: int = TRAIN_LAST_SEASON, valid_season: int = VALID_SEASON) -> DataFrame:
    """Played feature rows with labels, filled inputs and the split label."""
    rows = model_ops.with_split(features, train_last, valid_season)
    rows = model_ops.with_labels(rows)
    rows = model_ops.with_model_inputs(rows, features_list, dome_type="double")
    return rows.select("game_id", "season", "week", "split", "point_diff", "home_win",
                       "home_score", "away_score", *features_list)


def played_inputs(features: DataFrame, features_list: Sequence[str] = MODEL_FEATURES) -> DataFrame:
    """Played rows of every season with labels and filled inputs (no split)."""
    played = features.where(F.col("home_score").isNotNull() & F.col("away_score").isNotNull())
    rows = model_ops.with_model_inputs(model_ops.with_labels(played), features_list, "double")
    return rows.select("game_id", "season", "week", "point_diff", "home_win",
                       "home_score", "away_score", *features_list)


def stored_inputs(spark: SparkSession, data_dir: str, include_current: bool = True,
                  also: Sequence[str] = ()) -> DataFrame:
    """Season, labels and filled inputs of every played game, written and read back.

    ``also`` names further columns of the feature table to keep.
    """
    path = scratch_dir(spark, "model-inputs")
    (played_inputs(features_of(spark, data_dir, include_current))
     .select(*also, "season", "point_diff", "home_win", *MODEL_FEATURES).write.parquet(path))
    return spark.read.parquet(path)


def split_inputs(rows: DataFrame) -> DataFrame:
    """The stored rows of the training and holdout seasons, labelled ``split``."""
    return rows.withColumn("split", model_ops.split_label()).where(F.col("split").isNotNull())


def _weights_frame(spark: SparkSession, coefficients: Mapping[str, float], intercept: float,
                   features_list: Sequence[str] = MODEL_FEATURES) -> DataFrame:
    rows = [(f, float(coefficients[f])) for f in features_list] + [("intercept", float(intercept))]
    return spark.createDataFrame(rows, "term string, weight double")


def calibration_report(rows: DataFrame, features_list: Sequence[str] = MODEL_FEATURES,
                       c: float = WIN_MODEL_C, note: str = CALIBRATION_NOTE) -> tuple[dict, DataFrame]:
    """Fit both models on the ``train`` rows and evaluate on both splits.

    ``rows`` has ``split``, both labels and the inputs; it is read once per fitting
    step, so it should be stored or cached.  Returns the report as a dict and as
    a one-row DataFrame.  Fails with a clear error when there are no training rows.
    """
    spark = rows.sparkSession
    train = F.col("split") == "train"
    ols = model_ops.fit_least_squares(rows, "point_diff", features_list, {"train": train})["train"]
    logit = model_ops.fit_logistic(rows, "home_win", features_list, {"train": (train, c)})["train"]
    scored = rows.withColumns({
        "_pred": linear_score(ols.coefficients, ols.intercept, features_list),
        "_prob": sigmoid(linear_score(logit.coefficients, logit.intercept, features_list)),
    })
    reg = {r["split"]: r for r in
           metric_ops.regression_metrics(scored, "point_diff", "_pred").collect()}
    cls = {r["split"]: r for r in
           metric_ops.classification_metrics(scored, "home_win", "_prob").collect()}

    def get(table, split, key):
        r = table.get(split)
        return None if r is None or r[key] is None else float(r[key])

    report = {
        "features": list(features_list),
        "ols": {
            "train_mae": get(reg, "train", "mae"), "valid_mae": get(reg, "valid", "mae"),
            "train_r2": get(reg, "train", "r2"), "valid_r2": get(reg, "valid", "r2"),
            "coefficients": ols.coefficients, "intercept": ols.intercept,
        },
        "logistic": {
            "train_acc": get(cls, "train", "accuracy"), "valid_acc": get(cls, "valid", "accuracy"),
            "train_logloss": get(cls, "train", "log_loss"),
            "valid_logloss": get(cls, "valid", "log_loss"),
            "train_roc_auc": get(cls, "train", "roc_auc"),
            "valid_roc_auc": get(cls, "valid", "roc_auc"),
            "coefficients": logit.coefficients, "intercept": logit.intercept,
        },
        "note": note,
    }
    frame = spark.createDataFrame([report], REPORT_SCHEMA)
    return report, frame


def write_report(report: DataFrame, path: str) -> None:
    """Write the one-row report as a single JSON document (nulls kept)."""
    report.coalesce(1).write.mode("overwrite").option("ignoreNullFields", "false").json(path)


def read_weights(spark: SparkSession, path: str,
                 features_list: Sequence[str] = MODEL_FEATURES) -> DataFrame:
    """The margin weights of a calibration document, one row per feature.

    A report with ``ols.coefficients`` gives those; any other document is
    read as a flat mapping of feature name to weight.  Absent names give
    NULL.  The intercept and the logistic model are not read.
    """
    doc = spark.read.option("multiLine", "true").json(path)
    schema = doc.schema
    nested = False
    if "ols" in doc.columns and isinstance(schema["ols"].dataType, StructType):
        nested = "coefficients" in schema["ols"].dataType.fieldNames()
    pairs = []
    for f in features_list:
        if nested:
            fields = schema["ols"].dataType["coefficients"].dataType
            has = isinstance(fields, StructType) and f in fields.fieldNames()
            value = F.col(f"ols.coefficients.`{f}`") if has else F.lit(None)
        else:
            value = F.col(f"`{f}`") if f in doc.columns else F.lit(None)
        pairs.append(F.struct(F.lit(f).alias("feature"), value.cast("double").alias("weight")))
    return doc.select(F.inline(F.array(*pairs)))


# ---------------------------------------------------------------------------
# Jobs over a data folder.


def model_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seven filled model inputs of every feature row."""
    return model_inputs_of(features_of(spark, data_dir))


def temporal_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Played feature rows labelled train or valid by season."""
    return model_ops.with_split(features_of(spark, data_dir)).select(
        "game_id", "season", "week", "split")


def predict_margin(spark: SparkSession, data_dir: str,
                   weights: Mapping[str, float] = PUBLISHED_MARGIN_WEIGHTS,
                   intercept: float = PUBLISHED_MARGIN_INTERCEPT) -> DataFrame:
    """Predicted home margin of every feature row with given weights."""
    inputs = model_inputs_of(features_of(spark, data_dir))
    return inputs.select("game_id", "season", "week",
                         linear_score(weights, intercept, MODEL_FEATURES).alias("pred_margin"))


def predict_win(spark: SparkSession, data_dir: str,
                weights: Mapping[str, float] = PUBLISHED_WIN_WEIGHTS,
                intercept: float = PUBLISHED_WIN_INTERCEPT) -> DataFrame:
    """Home-win probability and class of every feature row."""
    inputs = model_inputs_of(features_of(spark, data_dir))
    p = sigmoid(linear_score(weights, intercept, MODEL_FEATURES))
    return inputs.select("game_id", "season", "week", p.alias("p_home_win")).withColumn(
        "pred_class", F.when(F.col("p_home_win") >= 0.5, F.lit(1)).otherwise(F.lit(0)))


def regression_metrics(spark: SparkSession, data_dir: str,
                       weights: Mapping[str, float] = PUBLISHED_MARGIN_WEIGHTS,
                       intercept: float = PUBLISHED_MARGIN_INTERCEPT) -> DataFrame:
    """MAE and R^2 of margin predictions on the train and valid splits."""
    rows = training_rows(features_of(spark, data_dir))
    scored = rows.withColumn("_pred", linear_score(weights, intercept, MODEL_FEATURES))
    return metric_ops.regression_metrics(scored, "point_diff", "_pred").select(
        "split", "n", "mae", "r2")


def classification_metrics(spark: SparkSession, data_dir: str,
                           weights: Mapping[str, float] = PUBLISHED_WIN_WEIGHTS,
                           intercept: float = PUBLISHED_WIN_INTERCEPT) -> DataFrame:
    """Accuracy, log loss and AUC of win probabilities on both splits."""
    rows = training_rows(features_of(spark, data_dir))
    scored = rows.withColumn("_prob", sigmoid(linear_score(weights, intercept, MODEL_FEATURES)))
    return metric_ops.classification_metrics(scored, "home_win", "_prob")


def fit_margin_ols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weights of the least-squares margin model fitted on the train split.

    The fit is one aggregation pass, so the feature plan is read once as it
    is, without first writing the feature table.
    """
    rows = training_rows(features_of(spark, data_dir))
    fit = model_ops.fit_least_squares(rows, "point_diff", MODEL_FEATURES,
                                      {"train": F.col("split") == "train"})["train"]
    return _weights_frame(spark, fit.coefficients, fit.intercept)


def fit_win_logistic(spark: SparkSession, data_dir: str, c: float = WIN_MODEL_C) -> DataFrame:
    """Weights of the penalised logistic win model fitted on the train split."""
    rows = split_inputs(stored_inputs(spark, data_dir))
    fit = model_ops.fit_logistic(rows, "home_win", MODEL_FEATURES,
                                 {"train": (F.col("split") == "train", c)})["train"]
    return _weights_frame(spark, fit.coefficients, fit.intercept)


def backtest_calibrate(spark: SparkSession, data_dir: str, out_path: str | None = None,
                       include_current: bool = True) -> DataFrame:
    """Fit both models on earlier seasons, evaluate on the holdout season and
    write the report as one JSON document (to ``out_path`` or a new folder
    under the checkpoint folder)."""
    rows = split_inputs(stored_inputs(spark, data_dir, include_current))
    _, frame = calibration_report(rows)
    write_report(frame, out_path or scratch_dir(spark, "calibration"))
    return frame


def backtest_leak_free(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """The calibration report with form from earlier games only."""
    return backtest_calibrate(spark, data_dir, out_path, include_current=False)


def read_calibration_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weights the picks step reads from the report written by the calibration."""
    path = scratch_dir(spark, "calibration")
    backtest_calibrate(spark, data_dir, out_path=path)
    return read_weights(spark, path)


def write_flat_weights(spark: SparkSession, weights: Mapping[str, float], path: str) -> None:
    """Write a flat ``{feature: weight}`` JSON document."""
    spark.createDataFrame([(json.dumps(dict(weights)),)], "value string") \
        .coalesce(1).write.mode("overwrite").text(os.path.join(path))


def walk_forward_backtest(spark: SparkSession, data_dir: str,
                          first: int = 2019, last: int = 2024, c: float = WIN_MODEL_C) -> DataFrame:
    """Refit both models for each season v on all earlier seasons and score v.

    All folds are fitted together: one aggregation pass for the least-squares
    fits and one pass per Newton step for the logistic fits.  Each played row
    of season v is then scored with fold v's weights, and metrics are grouped
    by season.  Folds without training rows are skipped.
    """
    rows = stored_inputs(spark, data_dir, include_current=False)
    counts = {r["season"]: r["n"] for r in rows.groupBy("season").agg(
        F.count(F.lit(1)).alias("n")).collect()}
    folds = [v for v in range(first, last + 1)
             if sum(n for s, n in counts.items() if s is not None and s < v) > 0]
    if not folds:
        return spark.createDataFrame([], "season int, n_train bigint, n_valid bigint, "
                                         "mae double, r2 double, accuracy double, "
                                         "log_loss double, roc_auc double")
    conds = {str(v): F.col("season") < v for v in folds}
    ols = model_ops.fit_least_squares(rows, "point_diff", MODEL_FEATURES, conds)
    logit = model_ops.fit_logistic(rows, "home_win", MODEL_FEATURES,
                                   {k: (cond, c) for k, cond in conds.items()})
    pred = prob = None
    for v in folds:
        o, lg = ols[str(v)], logit[str(v)]
        p_expr = linear_score(o.coefficients, o.intercept, MODEL_FEATURES)
        q_expr = sigmoid(linear_score(lg.coefficients, lg.intercept, MODEL_FEATURES))
        pred = F.when(F.col("season") == v, p_expr) if pred is None else pred.when(
            F.col("season") == v, p_expr)
        prob = F.when(F.col("season") == v, q_expr) if prob is None else prob.when(
            F.col("season") == v, q_expr)
    scored = (rows.where(F.col("season").isin(folds))
              .withColumns({"_pred": pred, "_prob": prob}))
    reg = metric_ops.regression_metrics(scored, "point_diff", "_pred", ("season",))
    cls = metric_ops.classification_metrics(scored, "home_win", "_prob", ("season",))
    metrics = {r["season"]: r for r in reg.join(cls.drop("n"), "season").collect()}
    out = []
    for v in folds:
        m = metrics.get(v)
        out.append((v, ols[str(v)].n, int(counts.get(v, 0)),
                    None if m is None else m["mae"], None if m is None else m["r2"],
                    None if m is None else m["accuracy"], None if m is None else m["log_loss"],
                    None if m is None else m["roc_auc"]))
    return spark.createDataFrame(out, "season int, n_train bigint, n_valid bigint, mae double, "
                                      "r2 double, accuracy double, log_loss double, roc_auc double")


def margin_trees(spark: SparkSession, data_dir: str, out_path: str | None = None,
                 trees: int = 100) -> DataFrame:
    """Errors of boosted margin trees after each tree, next to those of least squares.

    Form comes from earlier games only.  The fitted trees are written (to
    ``out_path`` or a new folder), so that :func:`score_trees` can forecast later games.
    """
    rows = split_inputs(stored_inputs(spark, data_dir, include_current=False))
    train = F.col("split") == "train"
    target = out_path or scratch_dir(spark, "margin-trees")
    tree_ops.fit_trees(rows.where(train), "point_diff", MODEL_FEATURES, trees).write.parquet(target)
    ols = model_ops.fit_least_squares(rows, "point_diff", MODEL_FEATURES, {"train": train})["train"]
    missed = F.abs(linear_score(ols.coefficients, ols.intercept, MODEL_FEATURES) - F.col("point_diff"))
    ols_mae = rows.where(F.col("split") == "valid").agg(F.avg(missed)).first()[0]

    def of(split: str, value: str) -> Column:
        return F.max(F.when(F.col("split") == split, F.col(value)))

    errors = tree_ops.stage_errors(rows, spark.read.parquet(target), "point_diff", MODEL_FEATURES)
    return errors.groupBy("trees").agg(
        of("train", "mse").alias("train_mse"), of("valid", "mae").alias("valid_mae"),
        F.lit(ols_mae).cast("double").alias("ols_valid_mae"))


REGULARIZATION_CS = (0.001, 0.01, 0.1, 1.0, 10.0, 100.0)


def regularization_path(spark: SparkSession, data_dir: str,
                        cs: Sequence[float] = REGULARIZATION_CS) -> DataFrame:
    """Win model refitted for each penalty strength C, with holdout metrics.

    The fits share their aggregation passes; holdout log loss and AUC of all
    of them come from one grouped aggregation over the valid rows, each row
    repeated once per C.
    """
    rows = split_inputs(stored_inputs(spark, data_dir))
    train = F.col("split") == "train"
    fits = model_ops.fit_logistic(rows, "home_win", MODEL_FEATURES,
                                  {repr(float(c)): (train, float(c)) for c in cs})
    per_c = F.array(*[
        F.struct(F.lit(float(c)).alias("c"),
                 sigmoid(linear_score(fits[repr(float(c))].coefficients,
                                      fits[repr(float(c))].intercept,
                                      MODEL_FEATURES)).alias("_prob"))
        for c in cs])
    valid = rows.where(F.col("split") == "valid").select(
        "home_win", F.inline(per_c))
    metrics = {r["c"]: r for r in
               metric_ops.classification_metrics(valid, "home_win", "_prob", ("c",)).collect()}
    out = []
    for c in cs:
        fit = fits[repr(float(c))]
        m = metrics.get(float(c))
        weights = dict(fit.coefficients)
        weights["intercept"] = fit.intercept
        out.append((float(c), None if m is None else m["log_loss"],
                    None if m is None else m["roc_auc"], weights))
    return spark.createDataFrame(out, "c double, valid_logloss double, valid_roc_auc double, "
                                      "weights map<string,double>")


def _poisson_one(u):
    """Inverse CDF of a Poisson(1) draw for a uniform ``u`` of 53 bits.

    Such a draw never exceeds 18: what is left beyond is smaller than its last bit.
    """
    import math

    expr = None
    cdf = 0.0
    for k in range(18):
        cdf += math.exp(-1.0) / math.factorial(k)
        expr = F.when(u < cdf, F.lit(k)) if expr is None else expr.when(u < cdf, F.lit(k))
    return expr.otherwise(F.lit(18))


def bootstrap_metric_intervals(spark: SparkSession, data_dir: str, replicates: int = 200,
                               level: float = 0.95, seed: int = 17) -> DataFrame:
    """Bootstrap intervals of holdout MAE (margin model) and accuracy (win model).

    Both models are fitted on the train split.  Each holdout row gets a
    Poisson(1) weight per replicate, drawn from a hash of the row's identity,
    the replicate number and ``seed`` (so a re-run, or a recomputed task,
    draws the same weights).  Replicates are one grouped aggregation over the
    rows repeated per replicate; percentiles come from a second, tiny one.
    """
    rows = split_inputs(stored_inputs(spark, data_dir, also=("game_id", "week")))
    train = F.col("split") == "train"
    ols = model_ops.fit_least_squares(rows, "point_diff", MODEL_FEATURES, {"train": train})["train"]
    lg = model_ops.fit_logistic(rows, "home_win", MODEL_FEATURES,
                                {"train": (train, WIN_MODEL_C)})["train"]
    valid = rows.where(F.col("split") == "valid").withColumns({
        "_err": F.abs(linear_score(ols.coefficients, ols.intercept, MODEL_FEATURES)
                      - F.col("point_diff")),
        "_hit": F.when((sigmoid(linear_score(lg.coefficients, lg.intercept, MODEL_FEATURES))
                        >= 0.5).cast("int") == F.col("home_win"), F.lit(1.0))
                 .otherwise(F.lit(0.0)),
    })
    point = valid.agg(F.avg("_err").alias("mae"), F.avg("_hit").alias("acc"),
                      F.count(F.lit(1)).alias("n")).collect()[0]
    rep = valid.select("_err", "_hit", "game_id", "week", "season",
                       F.explode(F.sequence(F.lit(0), F.lit(replicates - 1))).alias("rep"))
    h = F.xxhash64(F.col("game_id"), F.col("week"), F.col("season"), F.col("_err"),
                   F.col("rep"), F.lit(seed))
    u = (F.col("_h").bitwiseAND(F.lit((1 << 53) - 1)).cast("double") / F.lit(float(1 << 53)))
    rep = rep.withColumn("_h", h).withColumn("_w", _poisson_one(u))
    per_rep = rep.groupBy("rep").agg(
        (F.sum(F.col("_w") * F.col("_err")) / F.sum("_w")).alias("mae"),
        (F.sum(F.col("_w") * F.col("_hit")) / F.sum("_w")).alias("accuracy"))
    lo, hi = (1 - level) / 2, 1 - (1 - level) / 2
    q = per_rep.agg(
        F.percentile("mae", [lo, hi]).alias("mae_q"),
        F.percentile("accuracy", [lo, hi]).alias("acc_q")).collect()[0]
    out = [("valid_mae", point["mae"], q["mae_q"][0] if q["mae_q"] else None,
            q["mae_q"][1] if q["mae_q"] else None, replicates, int(point["n"])),
           ("valid_accuracy", point["acc"], q["acc_q"][0] if q["acc_q"] else None,
            q["acc_q"][1] if q["acc_q"] else None, replicates, int(point["n"]))]
    return spark.createDataFrame(out, "metric string, estimate double, lower double, "
                                      "upper double, replicates int, n bigint")
