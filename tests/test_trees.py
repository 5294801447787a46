"""Boosted trees against a plain version that tries every threshold."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from matchup_analytics.config import MODEL_FEATURES
from matchup_analytics.operators.trees import fit_trees, score_trees, stage_errors
from matchup_analytics.plans import backtest


def grow(x, y, depth, least):
    """Leaf means of a tree with the best split of every node, as a forecast function."""
    best = None
    for f in range(x.shape[1]) if depth else ():
        for t in np.unique(x[:, f])[:-1]:
            left = x[:, f] <= t
            if least <= left.sum() <= len(y) - least:
                gain = y[left].sum() ** 2 / left.sum() + y[~left].sum() ** 2 / (~left).sum()
                if best is None or gain > best[0] + 1e-9:
                    best = gain, f, t
    if best is None:
        mean = y.mean()
        return lambda rows: np.full(len(rows), mean)
    _, f, t = best
    left = x[:, f] <= t
    low, high = grow(x[left], y[left], depth - 1, least), grow(x[~left], y[~left], depth - 1, least)

    def forecast(rows):
        goes_left = rows[:, f] <= t
        out = np.empty(len(rows))
        out[goes_left], out[~goes_left] = low(rows[goes_left]), high(rows[~goes_left])
        return out
    return forecast


def boosted(x, y, trees):
    """Training error after each tree, and the forecast of the last."""
    total = np.full(len(y), y.mean())
    errors = [((y - total) ** 2).mean()]
    for _ in range(trees):
        total = total + 0.1 * grow(x, y - total, 3, 20)(x)
        errors.append(((y - total) ** 2).mean())
    return errors, total


@pytest.fixture(scope="module")
def made_up(spark):
    pick = np.random.default_rng(1)
    x = np.column_stack([pick.integers(-40, 40, 900) / 4, pick.integers(0, 2, 900), pick.integers(0, 90, 900)])
    y = np.where(x[:, 0] > 2, 9.0, -4.0) + 3 * x[:, 1] + x[:, 2] / 10 + pick.normal(size=900)
    df = spark.createDataFrame([(*map(float, a), float(b), "train") for a, b in zip(x, y)],
                               "a double, b double, c double, y double, split string").repartition(3)
    return x, y, df


def test_trees_equal_those_of_all_thresholds(made_up):
    x, y, df = made_up
    fitted = fit_trees(df, "y", ["a", "b", "c"], trees=6).cache()
    want, forecast = boosted(x, y, 6)
    got = {r.trees: r.mse for r in stage_errors(df, fitted, "y", ["a", "b", "c"]).collect()}
    assert [got[n] for n in range(7)] == pytest.approx(want, rel=1e-9)
    scored = score_trees(df, fitted, ["a", "b", "c"]).agg(F.sum(F.col("forecast") ** 2)).first()[0]
    assert scored == pytest.approx((forecast ** 2).sum(), rel=1e-9)


def test_few_bins_stay_close(made_up):
    x, y, df = made_up
    fitted = fit_trees(df, "y", ["a", "b", "c"], trees=6, bins=16)
    got = {r.trees: r.mse for r in stage_errors(df, fitted, "y", ["a", "b", "c"]).collect()}
    assert got[6] == pytest.approx(boosted(x, y, 6)[0][6], rel=0.1)


def test_margin_trees_of_a_feed(spark, odd_dir):
    rows = backtest.training_rows(backtest.features_of(spark, odd_dir, include_current=False)).toPandas()
    train = rows[rows.split == "train"]
    want, _ = boosted(train[list(MODEL_FEATURES)].to_numpy(float), train.point_diff.to_numpy(float), 10)
    got = {r.trees: r for r in backtest.margin_trees(spark, odd_dir, trees=10).collect()}
    errors = [got[n].train_mse for n in range(11)]
    assert errors == sorted(errors, reverse=True) and errors == pytest.approx(want, rel=0.02)
    valid = rows[rows.split == "valid"]
    assert got[0].valid_mae == pytest.approx(abs(valid.point_diff - train.point_diff.mean()).mean())
    report = backtest.backtest_leak_free(spark, odd_dir).first()
    assert got[5].ols_valid_mae == pytest.approx(report.ols.valid_mae, rel=1e-6)


def test_no_training_rows_fail_clearly(made_up):
    with pytest.raises(ValueError, match="no training rows"):
        fit_trees(made_up[2].where("a > 1000"), "y", ["a"])
