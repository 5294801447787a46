"""Vectors as whole numbers, so that distances and scores are exact on every machine."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Scaled components this large or larger count as unusable: squares summed over
# thousands of them would no longer fit a long integer.
LARGEST = 2 ** 24


def integer_vectors(embeddings: DataFrame, scale: int, *columns: Column | str,
                    largest: int = LARGEST) -> DataFrame:
    """``vec_id``, ``vector`` and further columns of every row with a usable vector.

    Each component x becomes ``floor(scale * x)``.  Rows are left out if the
    vector is NULL or holds a component that is NULL, not finite, or of size
    ``largest`` or more after scaling.
    """
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    usable = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x.cast("double") * scale) < largest))
    return (embeddings.where(F.col("embedding").isNotNull() & usable)
            .select("vec_id", scaled.cast("array<int>").alias("vector"), *columns))


def matrix(vectors: pa.ListArray, width: int) -> np.ndarray:
    """The vectors as rows of long integers; shorter ones end in zeros."""
    lengths = np.diff(vectors.offsets.to_numpy())
    values = vectors.flatten().to_numpy()
    if (lengths == width).all():
        return values.astype(np.int64).reshape(-1, width)
    rows = np.zeros((len(vectors), width), np.int64)
    rows[np.arange(width) < lengths[:, None]] = values
    return rows


def floor_means(groups: DataFrame, means: np.ndarray) -> np.ndarray:
    """``means`` with every group's row replaced by its members' mean, rounded down.

    ``groups`` holds partial sums: ``group``, ``position`` in the vector,
    ``total`` and ``members``.  Groups without members keep their row.  Only one
    number per group and position reaches the driver.
    """
    sums = groups.groupBy("group", "position").agg(F.sum("total").alias("total"),
                                                   F.sum("members").alias("members"))
    means = means.copy()
    for row in sums.collect():
        means[row.group, row.position] = row.total // row.members
    return means


SUMS = "group int, position int, total long, members long"


def partial_sums(totals: np.ndarray, members: np.ndarray) -> pa.RecordBatch:
    """One task's sums per group and position, as rows of ``SUMS``."""
    group = np.flatnonzero(members)
    width = totals.shape[1]
    return pa.RecordBatch.from_arrays(
        [pa.array(np.repeat(group, width), pa.int32()),
         pa.array(np.tile(np.arange(width), len(group)), pa.int32()),
         pa.array(totals[group].ravel(), pa.int64()),
         pa.array(np.repeat(members[group], width), pa.int64())],
        ["group", "position", "total", "members"])
