"""Column expressions for linear scores, probabilities and prices."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def linear_score(weights: Mapping[str, float], intercept: float = 0.0,
                 features: Sequence[str] | None = None) -> Column:
    """``intercept + sum(weight * column)`` over the named columns.

    Weights are literals, so the whole score folds into one generated
    expression; nothing is joined or broadcast.
    """
    names = list(features) if features is not None else list(weights)
    expr = F.lit(float(intercept))
    for name in names:
        expr = expr + F.lit(float(weights[name])) * F.col(name)
    return expr


def sigmoid(c: Column) -> Column:
    """Logistic function ``1 / (1 + exp(-x))``."""
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-c))


def pick_side(prob: Column) -> Column:
    """``HOME`` when the home-win probability is at least one half."""
    return F.when(prob >= 0.5, F.lit("HOME")).otherwise(F.lit("AWAY"))


def pick_confidence(prob: Column) -> Column:
    """Twice the distance of the probability from one half, in [0, 1]."""
    return F.abs(prob - F.lit(0.5)) * F.lit(2.0)


def implied_probability(moneyline: Column) -> Column:
    """Win probability implied by an American price.

    A favourite's price m < 0 implies -m / (100 - m); an underdog's price
    m >= 0 implies 100 / (m + 100).
    """
    m = moneyline.cast("double")
    return F.when(m < 0, -m / (F.lit(100.0) - m)).otherwise(F.lit(100.0) / (m + F.lit(100.0)))
