"""Joins that stay balanced when a few keys carry much of the data.

A shuffle join sends every row of a key to one task.  When one key holds a
large share of the left side (a heavily quoted game, say), that task does a
large share of the work.  ``split_hot_join`` finds such keys exactly and
joins their rows by broadcast, so they spread over all tasks; every other
row goes through the ordinary shuffle join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import collect_bounded


def hot_keys(df: DataFrame, keys: Sequence[str], share: float) -> DataFrame | None:
    """Keys holding at least ``share`` of the rows of ``df``, as a DataFrame.

    One grouping-sets aggregate (partial on the map side) yields the count
    of every key and the grand total; ordering by count and taking the
    first ``1 / share + 1`` rows returns the total and every key that can
    qualify, since at most ``1 / share`` keys hold that share.  Rows with a
    NULL key are never hot.  Returns ``None`` when no key is hot.
    """
    not_null = None
    for k in keys:
        c = F.col(k).isNotNull()
        not_null = c if not_null is None else not_null & c
    limit = int(1 / share) + 1
    counts = (df.where(not_null).groupingSets([list(keys), []], *keys)
              .agg(F.count(F.lit(1)).alias("_rows"), F.grouping_id().alias("_gid"))
              .orderBy(F.col("_rows").desc()).limit(limit + 1))
    rows = counts.collect()
    totals = [r["_rows"] for r in rows if r["_gid"] != 0]
    if not totals:
        return None
    threshold = max(1, share * totals[0])
    hot = [tuple(r[k] for k in keys) for r in rows if r["_gid"] == 0 and r["_rows"] >= threshold]
    if not hot:
        return None
    schema = df.select(*keys).schema
    return df.sparkSession.createDataFrame(hot, schema=schema)


def split_hot_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left",
                   share: float = 0.01, max_broadcast_rows: int = 100_000,
                   hot: DataFrame | None = None, right_unique: bool = False) -> DataFrame:
    """Equi-join on ``keys`` that handles hot left-side keys separately.

    Left rows whose key is hot are joined to the matching right rows by
    broadcast (those right rows are checked to number at most
    ``max_broadcast_rows``); all other rows use a plain join, which Spark
    shuffles or broadcasts after measuring.  The union of both parts is
    exactly the plain join.  ``how`` must keep every left row at most as
    often as a plain join would: ``inner`` or ``left``.  ``hot`` may give the
    hot keys when the caller can find them more cheaply (for example from a
    narrow projection of the raw input); otherwise they are counted on
    ``left``.  With ``right_unique`` the caller guarantees one right row
    per key, which bounds the broadcast part by the number of hot keys
    without counting it.
    """
    if how not in ("inner", "left"):
        raise ValueError("split_hot_join supports inner and left joins")
    if hot is None:
        hot = hot_keys(left, keys, share)
    if hot is None:
        return left.join(right, list(keys), how)
    marks = F.broadcast(hot)
    right_hot = right.join(marks, list(keys), "left_semi")
    if right_unique:
        right_small = F.broadcast(right_hot)
    else:
        bounded = collect_bounded(right_hot, max_broadcast_rows)
        if bounded is None:
            return left.join(right, list(keys), how)
        right_small = F.broadcast(
            left.sparkSession.createDataFrame(bounded, schema=right_hot.schema))
    left_hot = left.join(marks, list(keys), "left_semi")
    left_cold = left.join(marks, list(keys), "left_anti")
    hot_part = left_hot.join(right_small, list(keys), how)
    cold_part = left_cold.join(right, list(keys), how)
    return hot_part.unionByName(cold_part)
