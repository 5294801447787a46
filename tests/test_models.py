"""Model fits and metrics against NumPy and brute force on rows the tests build."""

from __future__ import annotations

import itertools
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from matchup_analytics.config import MODEL_FEATURES
from matchup_analytics.operators import metrics as M
from matchup_analytics.operators import models as fits
from matchup_analytics.plans import backtest


def newton_solution(x, y, c, iters=100):
    """Penalised logistic regression by plain NumPy Newton steps."""
    a = np.column_stack([np.ones(len(x)), x])
    b = np.zeros(a.shape[1])
    pen = np.full(a.shape[1], 1.0 / c)
    pen[0] = 0.0
    for _ in range(iters):
        p = 1 / (1 + np.exp(-(a @ b)))
        g = a.T @ (p - y) + pen * b
        h = (a * (p * (1 - p))[:, None]).T @ a + np.diag(pen)
        step = np.linalg.lstsq(h, g, rcond=None)[0]
        b -= step
        if np.max(np.abs(step)) < 1e-13:
            break
    return b


def test_regression_metrics_worked_example(spark):
    df = spark.createDataFrame([(7.0, 5.0), (0.0, 2.0), (-21.0, -15.0), (-7.0, -9.0)], "y double, p double")
    r = M.regression_metrics(df.withColumn("split", F.lit("s")), "y", "p").collect()[0]
    assert r["mae"] == pytest.approx(3.0)
    assert r["r2"] == pytest.approx(0.888047, abs=1e-6)


def test_constant_target_r2(spark):
    df = spark.createDataFrame([(1.0, 1.0, "a"), (1.0, 1.0, "a"), (2.0, 2.0, "b"), (2.0, 3.0, "b")],
                               "y double, p double, split string")
    got = {r["split"]: r["r2"] for r in M.regression_metrics(df, "y", "p").collect()}
    assert got == {"a": 1.0, "b": 0.0}


def test_classification_metrics_worked_example(spark):
    rows = [(1, 0.9), (1, 0.5), (1, 0.5), (0, 0.5), (0, 0.2)]
    df = spark.createDataFrame(rows, "y int, p double").withColumn("split", F.lit("s"))
    r = M.classification_metrics(df, "y", "p").collect()[0]
    assert r["accuracy"] == pytest.approx(0.8)
    assert r["log_loss"] == pytest.approx(0.481589, abs=1e-6)
    assert r["roc_auc"] == pytest.approx(0.833333, abs=1e-6)


def brute_auc(pairs):
    pos = [p for y, p in pairs if y == 1]
    neg = [p for y, p in pairs if y == 0]
    if not pos or not neg:
        return None
    s = sum(1.0 if a > b else 0.5 if a == b else 0.0 for a, b in itertools.product(pos, neg))
    return s / (len(pos) * len(neg))


def test_exact_auc_matches_all_pairs(spark):
    rng = np.random.default_rng(3)
    rows = []
    for g in ("a", "b", "c"):
        # scores rounded to few values so ties are common; group c has one class only
        for _ in range(300):
            p = float(np.round(rng.random(), 2))
            y = int(rng.random() < p) if g != "c" else 1
            rows.append((g, y, p))
    rows += [("a", 1, 0.0), ("a", 0, 1.0), ("b", 1, 1.0)]
    df = spark.createDataFrame(rows, "split string, y int, p double")
    got = {r["split"]: r["roc_auc"] for r in M.roc_auc(df, "y", "p", buckets=16).collect()}
    for g in ("a", "b", "c"):
        want = brute_auc([(y, p) for gg, y, p in rows if gg == g])
        if want is None:
            assert got[g] is None
        else:
            assert got[g] == pytest.approx(want, abs=1e-12)


def test_min_norm_least_squares_worked_example(spark):
    pf = [1, 0, 2, 1]
    pa = [0, 1, 1, 3]
    rows = [(float(a - b), float(a), float(b), 3.0 * (a - b) + 1) for a, b in zip(pf, pa)]
    df = spark.createDataFrame(rows, "pd double, pf double, pa double, y double")
    fit = fits.fit_least_squares(df, "y", ["pd", "pf", "pa"])["all"]
    assert fit.coefficients["pd"] == pytest.approx(2.0, abs=1e-9)
    assert fit.coefficients["pf"] == pytest.approx(1.0, abs=1e-9)
    assert fit.coefficients["pa"] == pytest.approx(-1.0, abs=1e-9)
    assert fit.intercept == pytest.approx(1.0, abs=1e-9)


@pytest.fixture(scope="module")
def train_rows(spark, odd_dir):
    rows = backtest.training_rows(backtest.features_of(spark, odd_dir)).cache()
    pdf = rows.toPandas()
    return rows, pdf


def test_least_squares_matches_numpy_min_norm(train_rows):
    rows, pdf = train_rows
    fit = fits.fit_least_squares(rows, "point_diff", MODEL_FEATURES,
                                 {"train": F.col("split") == "train"})["train"]
    t = pdf[pdf.split == "train"]
    x = t[list(MODEL_FEATURES)].to_numpy(float)
    xc = x - x.mean(axis=0)
    yc = t.point_diff.to_numpy(float) - t.point_diff.mean()
    beta = np.linalg.lstsq(xc, yc, rcond=1e-10)[0]
    got = np.array([fit.coefficients[f] for f in MODEL_FEATURES])
    assert np.allclose(got, beta, rtol=1e-4, atol=1e-8)
    assert fit.intercept == pytest.approx(t.point_diff.mean() - beta @ x.mean(axis=0), rel=1e-4)


@pytest.mark.parametrize("c", [0.01, 1.0, 100.0])
def test_logistic_matches_numpy_newton(train_rows, c):
    rows, pdf = train_rows
    fit = fits.fit_logistic(rows, "home_win", MODEL_FEATURES,
                            {"train": (F.col("split") == "train", c)})["train"]
    t = pdf[pdf.split == "train"]
    want = newton_solution(t[list(MODEL_FEATURES)].to_numpy(float), t.home_win.to_numpy(float), c)
    got = np.array([fit.intercept] + [fit.coefficients[f] for f in MODEL_FEATURES])
    assert np.allclose(got, want, rtol=1e-4, atol=1e-7)
    assert fit.converged


def test_many_groups_in_one_fit_equal_separate_fits(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(400, 2))
    y = (rng.random(400) < 1 / (1 + np.exp(-(x[:, 0] - 0.5 * x[:, 1])))).astype(int)
    g = rng.integers(0, 3, 400)
    df = spark.createDataFrame([(float(a), float(b), int(c), int(d)) for (a, b), c, d in zip(x, y, g)],
                               "a double, b double, y int, g int")
    both = fits.fit_logistic(df, "y", ["a", "b"], {"g0": (F.col("g") == 0, 1.0),
                                                   "g12": (F.col("g") >= 1, 0.5)})
    for name, mask, c in (("g0", g == 0, 1.0), ("g12", g >= 1, 0.5)):
        want = newton_solution(x[mask], y[mask].astype(float), c)
        got = np.array([both[name].intercept, both[name].coefficients["a"], both[name].coefficients["b"]])
        assert np.allclose(got, want, rtol=1e-6, atol=1e-9)


def test_empty_training_set_fails_clearly(spark):
    df = spark.createDataFrame([(1.0, 2.0, "valid")], "x double, y double, split string")
    with pytest.raises(ValueError, match="no training rows"):
        fits.fit_least_squares(df, "y", ["x"], {"train": F.col("split") == "train"})


def test_report_metrics_are_those_of_its_own_weights(spark, odd_dir, train_rows):
    rows, pdf = train_rows
    report, _ = backtest.calibration_report(rows)
    v = pdf[pdf.split == "valid"]
    x = v[list(MODEL_FEATURES)].to_numpy(float)
    ols = report["ols"]
    pred = ols["intercept"] + x @ np.array([ols["coefficients"][f] for f in MODEL_FEATURES])
    assert ols["valid_mae"] == pytest.approx(np.mean(np.abs(pred - v.point_diff)), rel=1e-9)
    lg = report["logistic"]
    p = 1 / (1 + np.exp(-(lg["intercept"] + x @ np.array([lg["coefficients"][f] for f in MODEL_FEATURES]))))
    assert lg["valid_acc"] == pytest.approx(np.mean((p >= 0.5) == (v.home_win == 1)), rel=1e-9)
    assert report["note"] == "Trained on 2020-2023, validated on 2024."


def test_regularization_path_matches_numpy(spark, odd_dir, train_rows):
    _, pdf = train_rows
    t = pdf[pdf.split == "train"]
    out = {r["c"]: r for r in backtest.regularization_path(spark, odd_dir, cs=(0.1, 10.0)).collect()}
    for c in (0.1, 10.0):
        want = newton_solution(t[list(MODEL_FEATURES)].to_numpy(float), t.home_win.to_numpy(float), c)
        w = out[c]["weights"]
        got = np.array([w["intercept"]] + [w[f] for f in MODEL_FEATURES])
        assert np.allclose(got, want, rtol=1e-4, atol=1e-7)


def test_walk_forward_fold_matches_numpy(spark, odd_dir):
    feats = backtest.features_of(spark, odd_dir, include_current=False)
    pdf = backtest.played_inputs(feats).toPandas()
    out = {r["season"]: r for r in backtest.walk_forward_backtest(spark, odd_dir).collect()}
    v = 2022
    tr, va = pdf[pdf.season < v], pdf[pdf.season == v]
    x, xv = tr[list(MODEL_FEATURES)].to_numpy(float), va[list(MODEL_FEATURES)].to_numpy(float)
    xc = x - x.mean(axis=0)
    beta = np.linalg.lstsq(xc, tr.point_diff - tr.point_diff.mean(), rcond=1e-10)[0]
    pred = tr.point_diff.mean() - beta @ x.mean(axis=0) + xv @ beta
    assert out[v]["n_train"] == len(tr) and out[v]["n_valid"] == len(va)
    assert out[v]["mae"] == pytest.approx(np.mean(np.abs(pred - va.point_diff)), rel=1e-4)
    b = newton_solution(x, tr.home_win.to_numpy(float), 1.0)
    p = 1 / (1 + np.exp(-(b[0] + xv @ b[1:])))
    assert out[v]["accuracy"] == pytest.approx(np.mean((p >= 0.5) == (va.home_win == 1)), rel=1e-9)


def test_bootstrap_intervals_bracket_the_estimate_and_repeat(spark, odd_dir):
    a = {r["metric"]: r for r in backtest.bootstrap_metric_intervals(spark, odd_dir, replicates=50).collect()}
    b = {r["metric"]: r for r in backtest.bootstrap_metric_intervals(spark, odd_dir, replicates=50).collect()}
    for m in ("valid_mae", "valid_accuracy"):
        assert a[m]["lower"] <= a[m]["estimate"] <= a[m]["upper"]
        assert a[m]["lower"] == b[m]["lower"] and a[m]["upper"] == b[m]["upper"]
        assert not math.isnan(a[m]["estimate"])
