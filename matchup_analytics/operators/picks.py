"""Scoring games with a set of weights and attaching betting lines."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import MODEL_FEATURES
from ..functions.scoring import linear_score, pick_confidence, pick_side, sigmoid
from .models import with_model_inputs

ODDS_KEYS = ("week", "home_team", "away_team")


def score_games(features: DataFrame, weights: Mapping[str, float], intercept: float = 0.0,
                win_weights: Mapping[str, float] | None = None, win_intercept: float = 0.0,
                model_features: Sequence[str] = MODEL_FEATURES) -> DataFrame:
    """Add model_spread, home_win_prob, pick_side and pick_confidence_0_1.

    The model inputs are filled first (NULL -> 0, ``is_dome`` as 0/1 integer)
    and the filled values replace the originals in the output.
    ``model_spread`` is the weighted sum plus ``intercept`` (0 by default, as
    the published picks drop it).  The probability is the sigmoid of the
    spread unless ``win_weights`` are given, in which case it comes from that
    logistic model.  A weight missing from ``weights`` counts as 0.
    """
    filled = with_model_inputs(features, model_features, dome_type="int")
    w = {f: float(weights.get(f) or 0.0) for f in model_features}
    spread = linear_score(w, intercept, model_features)
    if win_weights is None:
        prob = sigmoid(F.col("model_spread"))
    else:
        ww = {f: float(win_weights.get(f) or 0.0) for f in model_features}
        prob = sigmoid(linear_score(ww, win_intercept, model_features))
    return (filled.withColumn("model_spread", spread)
            .withColumn("home_win_prob", prob)
            .withColumns({
                "pick_side": pick_side(F.col("home_win_prob")),
                "pick_confidence_0_1": pick_confidence(F.col("home_win_prob")),
            }))


def attach_odds(picks: DataFrame, odds: DataFrame, match_season: bool = False,
                week: int | None = None) -> DataFrame:
    """Left-join betting lines on (week, home_team, away_team) and add the edge.

    Keys compare exactly, NULL equal to NULL; every matching odds row gives an
    output row.  Without ``match_season`` the season is not part of the key
    (as published), so both season columns survive as ``season_x`` (game) and
    ``season_y`` (odds); with it, only the game's ``season`` remains.  When the
    picks cover a single ``week``, the odds are filtered to it before the join
    so the scan reads only that week.  ``spread_edge_pts = model_spread -
    home_spread``.
    """
    keys = list(ODDS_KEYS) + (["season"] if match_season else [])
    if week is not None:
        odds = odds.where(F.col("week") == week)
    extra = [c for c in odds.columns if c not in keys]
    o = odds.select(*[F.col(k).alias(f"_o_{k}") for k in keys],
                    *[F.col(c).alias(f"_o_{c}") for c in extra])
    cond = None
    for k in keys:
        c = picks[k].eqNullSafe(o[f"_o_{k}"])
        cond = c if cond is None else cond & c
    joined = picks.join(o, cond, "left")
    shared = set(picks.columns)
    out = []
    for c in picks.columns:
        if c == "season" and not match_season and "season" in extra:
            out.append(F.col("season").alias("season_x"))
        else:
            out.append(F.col(c))
    for c in extra:
        name = f"{c}_y" if c in shared else c
        out.append(F.col(f"_o_{c}").alias(name))
    result = joined.select(*out)
    return result.withColumn("spread_edge_pts", F.col("model_spread") - F.col("home_spread"))
