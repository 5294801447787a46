"""Model inputs, the holdout split, and the two model fits.

Both fits are a few distributed aggregations: only model-sized numbers
(a handful of means and covariances, or a gradient and Hessian of nine
terms) reach the driver, where a small dense solve turns them into weights.

* Margin model: least squares with intercept.  One pass computes means and
  population covariances; the coefficients are ``pinv(Cov(X)) Cov(X, y)``,
  which is the smallest-norm solution when the inputs are collinear (they
  usually are: roll3_pd_diff = roll3_pf_diff - roll3_pa_diff).
* Win model: logistic regression with an L2 penalty ``|w|^2 / (2C)`` on the
  coefficients, intercept unpenalised, inputs unscaled.  Newton's method;
  each iteration is one aggregation pass that returns loss, gradient and
  Hessian.  Many models (folds, penalty values) share each pass through
  conditional aggregates, so a path of six fits costs the same number of
  scans as one.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import MODEL_FEATURES, TRAIN_LAST_SEASON, VALID_SEASON


def with_model_inputs(df: DataFrame, features: Sequence[str] = MODEL_FEATURES,
                      dome_type: str = "double") -> DataFrame:
    """Fill the model inputs: NULL becomes 0 and ``is_dome`` becomes 0/1.

    A feature column the table lacks is added as 0.  ``dome_type`` is the type
    of the filled indoor flag (``double`` for fitting, ``int`` for picks).
    """
    cols = {}
    for name in features:
        if name not in df.columns:
            cols[name] = F.lit(0.0)
        elif name == "is_dome":
            cols[name] = F.coalesce(F.col(name).cast("int"), F.lit(0)).cast(dome_type)
        else:
            cols[name] = F.coalesce(F.col(name).cast("double"), F.lit(0.0))
    return df.withColumns(cols)


def split_label(season: Column | None = None, train_last: int = TRAIN_LAST_SEASON,
                valid_season: int = VALID_SEASON) -> Column:
    """``train`` up to ``train_last`` (no lower bound), ``valid`` for the holdout."""
    season = F.col("season") if season is None else season
    return (F.when(season <= train_last, F.lit("train"))
            .when(season == valid_season, F.lit("valid")))


def with_split(df: DataFrame, train_last: int = TRAIN_LAST_SEASON,
               valid_season: int = VALID_SEASON) -> DataFrame:
    """Played rows labelled ``train`` or ``valid``; other seasons are dropped."""
    played = df.where(F.col("home_score").isNotNull() & F.col("away_score").isNotNull())
    return (played.withColumn("split", split_label(F.col("season"), train_last, valid_season))
            .where(F.col("split").isNotNull()))


def with_labels(df: DataFrame) -> DataFrame:
    """Margin label and the home-win class (a tie is class 0)."""
    margin = F.col("home_score") - F.col("away_score")
    return df.withColumns({
        "point_diff": margin,
        "home_win": F.when(margin > 0, F.lit(1)).otherwise(F.lit(0)),
    })


# ---------------------------------------------------------------------------
# Least squares.


@dataclass
class LinearFit:
    coefficients: dict[str, float]
    intercept: float
    n: int


def _numbered_inputs(df: DataFrame, label: str, feats: Sequence[str],
                     conds: Sequence[Column]) -> DataFrame:
    """Project the label, the inputs and one 0/1 column per row group.

    The fitting passes then refer to short column names in SQL text, so each
    pass is planned from one expression list instead of hundreds of Column
    objects built one call at a time.
    """
    return df.select(
        F.col(label).cast("double").alias("_y"),
        *[F.col(f).cast("double").alias(f"_x{i + 1}") for i, f in enumerate(feats)],
        *[F.when(c, F.lit(1.0)).otherwise(F.lit(0.0)).alias(f"_g{k}")
          for k, c in enumerate(conds)])


def fit_least_squares(df: DataFrame, label: str, features: Sequence[str] = MODEL_FEATURES,
                      groups: Mapping[str, Column] | None = None,
                      rcond: float = 1e-10) -> dict[str, LinearFit]:
    """Fit ``label ~ intercept + features`` for each named row group.

    ``groups`` maps a name to a boolean condition selecting that group's
    rows (all rows when omitted, under the name ``all``).  Every group is
    fitted from the same single aggregation pass of means and population
    covariances (Spark's covariance aggregate is numerically stable and
    merges partial results across tasks).  ``rcond`` is the cut-off, relative
    to the largest eigenvalue of the covariance matrix, below which
    directions count as collinear and get no weight.
    """
    groups = dict(groups or {"all": F.lit(True)})
    feats = list(features)
    k = len(feats)
    base = _numbered_inputs(df, label, feats, list(groups.values()))
    xcol = [f"_x{i}" for i in range(1, k + 1)]
    # Rows are repeated once per group they belong to and the moments are
    # grouped by group index: the same aggregate for any number of groups.
    member = ", ".join(f"struct({gi} AS _k, _g{gi} AS _in)" for gi in range(len(groups)))
    rows = (base.selectExpr("_y", *xcol, f"inline(array({member}))").where("_in = 1.0"))
    got = _moments(rows, k)
    fits = {}
    for gi, name in enumerate(groups):
        if gi not in got:
            raise ValueError(f"no training rows for the margin model ({name})")
        fits[name] = _least_squares(got[gi], feats, rcond)
    return fits


def fit_each(df: DataFrame, by: str, label: str, features: Sequence[str],
             rcond: float = 1e-10) -> dict[object, LinearFit]:
    """Fit ``label ~ intercept + features`` for every value of the column ``by``.

    As :func:`fit_least_squares`, for groups that the rows carry themselves.
    """
    feats = list(features)
    rows = df.select(F.col(by).alias("_k"), F.col(label).cast("double").alias("_y"),
                     *[F.col(f).cast("double").alias(f"_x{i + 1}") for i, f in enumerate(feats)])
    return {k: _least_squares(row, feats, rcond) for k, row in _moments(rows, len(feats)).items()}


def _moments(rows: DataFrame, k: int) -> dict:
    """Means and covariances of ``_y`` and ``_x1`` to ``_xk``, for every ``_k`` with rows."""
    exprs = ["count(_y) AS n", "avg(_y) AS my"]
    for i in range(k):
        exprs += [f"avg(_x{i + 1}) AS mx_{i}", f"covar_pop(_x{i + 1}, _y) AS cxy_{i}"]
        for j in range(i, k):
            exprs.append(f"covar_pop(_x{i + 1}, _x{j + 1}) AS cxx_{i}_{j}")
    return {r["_k"]: r for r in rows.groupBy("_k").agg(*[F.expr(e) for e in exprs]).collect() if r["n"]}


def _least_squares(row, feats: list[str], rcond: float) -> LinearFit:
    k = len(feats)
    cxx, cxy, mx = np.zeros((k, k)), np.zeros(k), np.zeros(k)
    for i in range(k):
        mx[i], cxy[i] = row[f"mx_{i}"], row[f"cxy_{i}"]
        for j in range(i, k):
            cxx[i, j] = cxx[j, i] = row[f"cxx_{i}_{j}"]
    beta = np.linalg.pinv(cxx, rcond=rcond, hermitian=True) @ cxy
    return LinearFit(dict(zip(feats, map(float, beta))), float(row["my"] - beta @ mx), int(row["n"]))


# ---------------------------------------------------------------------------
# Penalised logistic regression.


@dataclass
class LogisticFit:
    coefficients: dict[str, float]
    intercept: float
    n: int
    iterations: int
    converged: bool


@dataclass
class _NewtonState:
    cond: Column
    inv_c: float
    beta: np.ndarray
    prev_beta: np.ndarray | None = None
    prev_obj: float = float("inf")
    n: int = 0
    iterations: int = 0
    done: bool = False
    converged: bool = False
    halvings: int = 0
    extra: dict = field(default_factory=dict)


def _logit_sql(beta: np.ndarray) -> str:
    terms = [f"({float(beta[0])!r})"] + [f"({float(b)!r}) * _x{i + 1}"
                                          for i, b in enumerate(beta[1:])]
    return "(" + " + ".join(terms) + ")"


def fit_logistic(df: DataFrame, label: str, features: Sequence[str] = MODEL_FEATURES,
                 groups: Mapping[str, tuple[Column, float]] | None = None,
                 max_iter: int = 100, tol: float = 1e-10) -> dict[str, LogisticFit]:
    """Fit L2-penalised logistic regressions, one per named group.

    ``groups`` maps a name to ``(row condition, C)``; the objective of a group
    is the summed log loss of its rows plus ``|w|^2 / (2C)`` (intercept free).
    All unfinished groups share each aggregation pass.  A step that raises
    the objective is halved, so the iteration always descends.  Every pass reads
    ``df`` again, so hand in stored or cached rows.
    """
    groups = dict(groups or {"all": (F.lit(True), 1.0)})
    feats = list(features)
    d = len(feats) + 1
    names = list(groups)
    states = {name: _NewtonState(cond, 1.0 / c, np.zeros(d)) for name, (cond, c) in groups.items()}
    base = _numbered_inputs(df, label, feats, [cond for cond, _ in groups.values()])
    xcol = ["1.0"] + [f"_x{i}" for i in range(1, d)]
    return _newton(base, names, states, feats, d, xcol, max_iter, tol)


def _newton(base: DataFrame, names, states, feats, d, xcol, max_iter, tol) -> dict[str, LogisticFit]:
    for _ in range(max_iter * 2):
        active = [(name, states[name]) for name in names if not states[name].done]
        if not active:
            break
        # Each row is repeated once per unfinished model (with that model's
        # logit), kept only where it belongs to the model's rows, and the
        # sums are grouped by model.  The aggregate is the same 47 sums for
        # any number of models, so planning and generated code stay small.
        models = ", ".join(
            f"struct({gi} AS _k, {_logit_sql(st.beta)} AS _z, _g{names.index(name)} AS _in)"
            for gi, (name, st) in enumerate(active))
        terms = (base.selectExpr("_y", *xcol[1:], f"inline(array({models}))")
                 .where("_in = 1.0")
                 .selectExpr("_k", "_y", *xcol[1:],
                             "1.0 / (1.0 + exp(-_z)) AS _p",
                             # log(1 + e^z) - y z, written to stay finite for large |z|
                             "greatest(_z, 0.0) + log1p(exp(-abs(_z))) - _y * _z AS _l"))
        terms = terms.selectExpr("_k", *xcol[1:], "_l", "_p - _y AS _r", "_p * (1.0 - _p) AS _w")
        exprs = ["count(1) AS n", "sum(_l) AS l"]
        for i in range(d):
            exprs.append(f"sum(_r * {xcol[i]}) AS g_{i}")
            for j in range(i, d):
                exprs.append(f"sum(_w * {xcol[i]} * {xcol[j]}) AS h_{i}_{j}")
        got = {r["_k"]: r for r in
               terms.groupBy("_k").agg(*[F.expr(e) for e in exprs]).collect()}
        for gi, (name, st) in enumerate(active):
            row = got.get(gi)
            n = 0 if row is None else int(row["n"])
            if n == 0:
                raise ValueError(f"no training rows for the win model ({name})")
            st.n = int(n)
            penalty = np.ones(d) * st.inv_c
            penalty[0] = 0.0
            obj = float(row["l"]) + 0.5 * float(np.sum(penalty * st.beta ** 2))
            # sums over many tasks differ in their last digits from pass to pass
            if obj > st.prev_obj * (1 + 1e-12) and st.prev_beta is not None and st.halvings < 40:
                st.beta = st.prev_beta + 0.5 * (st.beta - st.prev_beta)
                st.halvings += 1
                continue
            st.halvings = 0
            g = np.array([row[f"g_{i}"] for i in range(d)], dtype=float) + penalty * st.beta
            h = np.zeros((d, d))
            for i in range(d):
                for j in range(i, d):
                    h[i, j] = h[j, i] = row[f"h_{i}_{j}"]
            h += np.diag(penalty)
            step = np.linalg.lstsq(h, g, rcond=None)[0]
            st.prev_beta, st.prev_obj = st.beta.copy(), obj
            st.beta = st.beta - step
            st.iterations += 1
            if np.max(np.abs(step)) <= tol * (1.0 + np.max(np.abs(st.beta))):
                st.done = st.converged = True
            elif st.iterations >= max_iter:
                raise ArithmeticError(f"logistic fit {name!r} has not converged in {max_iter} steps")
    return {
        name: LogisticFit(dict(zip(feats, map(float, st.beta[1:]))), float(st.beta[0]),
                          st.n, st.iterations, st.converged)
        for name, st in states.items()
    }
