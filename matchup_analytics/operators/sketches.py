"""Small summaries of many values that can be merged later, with quantiles to a stated error."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Sketch size: a merged sketch's ranks are off by 0.35 % of all values at 99 %
# confidence, and a summary holds some 20 kB at most.
SKETCH_K = 800


def daily_summaries(values: DataFrame, k: int = SKETCH_K) -> DataFrame:
    """One row per ``day``: the number of values ``n`` and a quantile sketch of them."""
    return values.groupBy("day").agg(F.count("value").alias("n"),
                                     F.kll_sketch_agg_double("value", F.lit(k)).alias("sketch"))


def trailing_quantiles(summaries: DataFrame, days: int, quantiles: Mapping[str, float]) -> DataFrame:
    """Number of values and quantiles over the ``days`` days that end with each summarised day.

    ``quantiles`` maps a column name to the share of values at or below it.  Only
    summaries are read, however many values they stand for.
    """
    spans = summaries.select(F.explode(F.sequence("day", F.date_add("day", days - 1))).alias("day"),
                             "n", "sketch")
    merged = (spans.join(summaries.select("day"), "day", "left_semi").groupBy("day")
              .agg(F.sum("n").alias("n"), F.kll_merge_agg_double("sketch").alias("sketch")))
    return merged.select("day", "n", *[
        F.kll_sketch_get_quantile_double("sketch", F.lit(share)).alias(name)
        for name, share in quantiles.items()])
