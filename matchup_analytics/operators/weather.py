"""Weather: per-season medians, dome defaults, gap filling and bands.

Filling order for a missing reading: the observed value, then the dome
default (70 degrees, 0 mph), then the season's exact median of observed
values, else NULL.  The median is taken before any dome default is applied
and over the rows being featurised.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import DOME_TEMP, DOME_WIND, TEMP_BANDS, WIND_BANDS
from ..session import small_side


def season_weather_medians(games: DataFrame) -> DataFrame:
    """Exact (interpolated) median of observed temp and wind per season.

    Spark's exact percentile keeps a value -> count map per group and merges
    it across tasks, so its state grows with the number of distinct readings
    (a few thousand at most), not with the number of games.
    """
    aggs = []
    for name in ("temp", "wind"):
        if name in games.columns:
            aggs.append(F.median(F.col(name)).alias(f"{name}_median"))
        else:
            aggs.append(F.lit(None).cast("double").alias(f"{name}_median"))
    return games.where(F.col("season").isNotNull()).groupBy("season").agg(*aggs)


def fill_weather(games: DataFrame, medians: DataFrame,
                 dome_temp: float = DOME_TEMP, dome_wind: float = DOME_WIND) -> DataFrame:
    """Fill ``temp`` and ``wind`` by observed value, dome default, season median.

    ``medians`` has one row per season, so it is broadcast once its size is
    proven; a shuffle join on ``season`` would put a whole season in one task.
    Rows without a season never match a median.
    """
    med = small_side(medians.select(
        F.col("season").alias("_med_season"), "temp_median", "wind_median"))
    joined = games.join(med, games["season"] == med["_med_season"], "left")
    fills = {}
    for name, default in (("temp", dome_temp), ("wind", dome_wind)):
        if name in games.columns:
            fills[name] = F.coalesce(
                F.col(name),
                F.when(F.col("is_dome"), F.lit(float(default))),
                F.col(f"{name}_median"))
    return joined.withColumns(fills).drop("_med_season", "temp_median", "wind_median")


def band(value: Column, bands: Sequence[tuple[float, float, str]]) -> Column:
    """Label of the right-closed band ``(lower, upper]`` holding ``value``."""
    expr = None
    for lower, upper, label in bands:
        cond = (value > F.lit(lower)) & (value <= F.lit(upper))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def with_weather_buckets(games: DataFrame,
                         temp_bands: Sequence[tuple[float, float, str]] = TEMP_BANDS,
                         wind_bands: Sequence[tuple[float, float, str]] = WIND_BANDS) -> DataFrame:
    """Add ``temp_bucket`` and ``wind_bucket`` for the columns present."""
    cols = {}
    if "temp" in games.columns:
        cols["temp_bucket"] = band(F.col("temp"), temp_bands)
    if "wind" in games.columns:
        cols["wind_bucket"] = band(F.col("wind"), wind_bands)
    return games.withColumns(cols) if cols else games
