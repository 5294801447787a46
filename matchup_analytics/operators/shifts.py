"""Cutting a series into stretches of one level, to tell shifts from noise."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def stretch_starts(values: np.ndarray, cost: float) -> list[int]:
    """Where the stretches begin that make squared error plus ``cost`` per stretch smallest.

    The error is measured from each stretch's own mean.  Totals within 1e-9 are
    equal; ties go to fewer stretches, then to the earlier start where two
    cuts first differ.  The best cut of every tail is found from the last value
    back to the first.
    """
    n = len(values)
    centred = values - values.mean()
    sums = np.concatenate([[0.0], np.cumsum(centred)])
    squares = np.concatenate([[0.0], np.cumsum(centred ** 2)])
    total, count, following = np.zeros(n + 1), np.zeros(n + 1, int), np.zeros(n + 1, int)
    for start in range(n - 1, -1, -1):
        error = squares[start + 1:] - squares[start] - (
            (sums[start + 1:] - sums[start]) ** 2 / np.arange(1, n - start + 1))
        totals = error + total[start + 1:] + cost
        tied = np.flatnonzero(totals <= totals.min() + 1e-9)
        pick = tied[count[start + 1:][tied].argmin()]  # the first of the fewest
        total[start], count[start] = totals[pick], count[start + 1 + pick] + 1
        following[start] = start + 1 + pick
    starts = [0]
    while following[starts[-1]] < n:
        starts.append(int(following[starts[-1]]))
    return starts


def _cut(cost: float):
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            series = batch.column("series")
            ends = series.offsets.to_numpy()
            hours, values = series.flatten().flatten()
            rows, first, last, level, shift = [], [], [], [], []
            for row, (begin, end) in enumerate(zip(ends, ends[1:])):
                own = values[begin:end].to_numpy()
                starts = stretch_starts(own, cost)
                levels = [float(own[a:b].mean()) for a, b in zip(starts, [*starts[1:], len(own)])]
                rows += [row] * len(starts)
                first += [begin + s for s in starts]
                last += [begin + s - 1 for s in starts[1:]] + [end - 1]
                level += levels
                shift += [None] + [b - a for a, b in zip(levels, levels[1:])]
            hours_in = np.array(last, np.int64) - np.array(first, np.int64) + 1
            yield pa.RecordBatch.from_arrays(
                [batch.column("game_id").take(pa.array(rows, pa.int64())),
                 hours.take(pa.array(first, pa.int64())), hours.take(pa.array(last, pa.int64())),
                 pa.array(hours_in), pa.array(level, pa.float64()), pa.array(shift, pa.float64())],
                ["game_id", "start_hour", "end_hour", "hours", "level", "shift"])
    return work


def level_stretches(hourly: DataFrame, cost: float = 3.0) -> DataFrame:
    """The stretches of one level in every game's series of hourly values.

    ``hourly`` has one ``value`` per ``game_id`` and ``hour``.  A series is worked on
    as a whole, in time that grows with the square of its length; it holds at
    most one value for each hour before a game, however many quotes there are.
    """
    series = hourly.groupBy("game_id").agg(
        F.sort_array(F.collect_list(F.struct("hour", "value"))).alias("series"))
    return series.mapInArrow(_cut(cost), "game_id string, start_hour timestamp_ntz, "
                                         "end_hour timestamp_ntz, hours long, level double, shift double")
