"""Model-quality metrics as grouped aggregations.

Every metric is computed per group (for example the ``split`` column) in one
distributed aggregation; nothing is collected to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..config import LOG_LOSS_EPS


def _cols(names: Sequence[str]) -> list[Column]:
    return [F.col(c) for c in names]


def regression_metrics(df: DataFrame, label: str, pred: str,
                       group_cols: Sequence[str] = ("split",)) -> DataFrame:
    """Row count, mean absolute error and R^2 per group.

    R^2 = 1 - SSE/SST about the group's own mean; when the target is constant
    it is 1 for a perfect fit and 0 otherwise.
    """
    err = F.col(pred) - F.col(label)
    out = df.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.abs(err)).alias("mae"),
        F.avg(err * err).alias("_mse"),
        F.var_pop(F.col(label)).alias("_var"),
    )
    r2 = (F.when(F.col("_var") == 0, F.when(F.col("_mse") == 0, F.lit(1.0)).otherwise(F.lit(0.0)))
          .otherwise(F.lit(1.0) - F.col("_mse") / F.col("_var")))
    return out.withColumn("r2", r2).drop("_mse", "_var")


def _clipped(p: Column, eps: float = LOG_LOSS_EPS) -> Column:
    return F.least(F.greatest(p, F.lit(eps)), F.lit(1.0 - eps))


def log_loss_term(label: Column, prob: Column, eps: float = LOG_LOSS_EPS) -> Column:
    """Per-row cross-entropy with the probability clipped to [eps, 1 - eps]."""
    p = _clipped(prob, eps)
    return -(label * F.log(p) + (F.lit(1.0) - label) * F.log(F.lit(1.0) - p))


def roc_auc(df: DataFrame, label: str, score: str,
            group_cols: Sequence[str] = ("split",), buckets: int = 4096) -> DataFrame:
    """Exact ROC AUC per group, tied scores counting one half.

    AUC = sum over positives of (negatives scored lower + half the negatives
    tied with it) / (P * N).  Rows are first reduced to one row per distinct
    score, so a score shared by many rows is a single row.  The running count
    of lower-scored negatives is split in two levels to stay distributed:
    scores in [0, 1] fall into ``buckets`` fixed-width buckets; a bucket's
    offset is a running sum over at most ``buckets`` rows per group, and the
    count within a bucket is a window over that bucket only.  The result is
    NULL unless both classes occur.
    """
    y = F.col(label).cast("int")
    per_score = df.groupBy(*group_cols, score).agg(
        F.sum(F.when(y == 1, F.lit(1)).otherwise(F.lit(0))).cast("double").alias("_pos"),
        F.sum(F.when(y == 0, F.lit(1)).otherwise(F.lit(0))).cast("double").alias("_neg"),
    ).withColumn("_bucket", F.least(F.greatest(
        F.floor(F.col(score) * F.lit(buckets)), F.lit(0)), F.lit(buckets - 1)).cast("int"))

    per_bucket = per_score.groupBy(*group_cols, "_bucket").agg(F.sum("_neg").alias("_bneg"))
    before = Window.partitionBy(*group_cols).orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, -1)
    per_bucket = per_bucket.withColumn(
        "_offset", F.coalesce(F.sum("_bneg").over(before), F.lit(0.0))).drop("_bneg")

    within = Window.partitionBy(*group_cols, "_bucket").orderBy(score).rowsBetween(
        Window.unboundedPreceding, -1)
    ranked = (per_score.join(per_bucket, [*group_cols, "_bucket"])
              .withColumn("_below", F.col("_offset")
                          + F.coalesce(F.sum("_neg").over(within), F.lit(0.0))))
    totals = ranked.groupBy(*group_cols).agg(
        F.sum(F.col("_pos") * (F.col("_below") + F.col("_neg") / 2)).alias("_num"),
        F.sum("_pos").alias("_p"), F.sum("_neg").alias("_n"))
    return totals.select(
        *group_cols,
        F.when((F.col("_p") > 0) & (F.col("_n") > 0),
               F.col("_num") / (F.col("_p") * F.col("_n"))).alias("roc_auc"))


def classification_metrics(df: DataFrame, label: str, prob: str,
                           group_cols: Sequence[str] = ("split",),
                           threshold: float = 0.5) -> DataFrame:
    """Row count, accuracy (class 1 when p >= threshold), log loss and AUC per group."""
    if not group_cols:
        out = classification_metrics(df.withColumn("_all", F.lit(0)), label, prob,
                                     ("_all",), threshold)
        return out.drop("_all")
    y = F.col(label).cast("double")
    cls = F.when(F.col(prob) >= threshold, F.lit(1.0)).otherwise(F.lit(0.0))
    base = df.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.when(cls == y, F.lit(1.0)).otherwise(F.lit(0.0))).alias("accuracy"),
        F.avg(log_loss_term(y, F.col(prob))).alias("log_loss"),
    )
    auc = roc_auc(df, label, prob, group_cols)
    cond = [base[c].eqNullSafe(auc[c]) for c in group_cols]
    joined = base.join(auc, cond, "left")
    return joined.select(*[base[c] for c in group_cols], "n", "accuracy", "log_loss", "roc_auc")
