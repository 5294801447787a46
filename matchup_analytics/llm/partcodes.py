"""Short codes for vectors: each part of a vector is replaced by its nearest codebook entry.

The nearest entry is found with the help of a few fixed pivots.  The distance
of every part to the pivots is worked out once and stored.  In each round only
the distances between pivots and entries are new, and the difference of two
distances to one pivot is a lower bound for the distance between part and
entry.  Entries are tried in the order of their bounds, until the next bound
exceeds the best distance found.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import scratch_dir
from .graph import look_up
from .vectors import SUMS, floor_means, integer_vectors, matrix, partial_sums


def _distances(parts: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Distances from each part (rows) to each point (columns)."""
    squares = [((parts - point) ** 2).sum(axis=1) for point in points]
    return np.sqrt(np.stack(squares, axis=1).astype(float))


def nearest(parts: np.ndarray, to_pivots: np.ndarray, entries: np.ndarray,
            pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of the entry nearest to each part, and the squared distance.

    ``to_pivots`` holds the parts' distances to the pivots as single-precision
    numbers.  Ties go to the lower index.
    """
    from_entries = _distances(entries, pivots)
    bounds = np.zeros((len(parts), len(entries)))
    for own, other in zip(to_pivots.astype(float).T, from_entries.T):
        # single precision keeps 24 bits, so this much of a distance may be rounding
        gap = np.abs(own[:, None] - other) - own[:, None] * 2.0 ** -23
        np.maximum(bounds, gap, out=bounds)
    bounds = (bounds * (1 - 1e-9)) ** 2
    order = np.argsort(bounds, axis=1, kind="stable")

    best = np.full(len(parts), np.iinfo(np.int64).max)
    found = np.full(len(parts), len(entries))
    rows = np.arange(len(parts))
    for turn in range(len(entries)):
        index = order[rows, turn]
        within = bounds[rows, index] <= best[rows]  # later entries have larger bounds
        rows, index = rows[within], index[within]
        if not len(rows):
            break
        distance = ((parts[rows] - entries[index]) ** 2).sum(axis=1)
        better = (distance < best[rows]) | ((distance == best[rows]) & (index < found[rows]))
        best[rows[better]] = distance[better]
        found[rows[better]] = index[better]
    return found, best


class _Codebooks:
    """The entries of every part position, and the fixed pivots."""

    def __init__(self, entries: np.ndarray, pivots: np.ndarray):
        self.entries, self.pivots = entries, pivots  # (parts, entries, components)

    def measure(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Add the distances to the pivots to every row."""
        for batch in batches:
            parts = self._parts(batch)
            found = [_distances(parts[:, p], self.pivots[p]) for p in range(len(self.pivots))]
            flat = np.concatenate(found, axis=1).astype(np.float32)
            ends = np.arange(len(flat) + 1, dtype=np.int32) * flat.shape[1]
            stored = pa.ListArray.from_arrays(pa.array(ends), pa.array(flat.ravel()))
            yield pa.RecordBatch.from_arrays([*batch.columns, stored],
                                             [*batch.schema.names, "to_pivots"])

    def sums(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Sums of the parts nearest to each entry; entries are numbered across parts."""
        n_parts, n_entries, width = self.entries.shape
        totals = np.zeros((n_parts * n_entries, width), np.int64)
        members = np.zeros(n_parts * n_entries, np.int64)
        for batch in batches:
            parts = self._parts(batch)
            codes, _ = self._codes(batch, parts)
            group = codes + np.arange(n_parts) * n_entries
            np.add.at(totals, group.ravel(), parts.reshape(-1, width))
            members += np.bincount(group.ravel(), minlength=len(members))
        yield partial_sums(totals, members)

    def encode(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Code and error of every row."""
        for batch in batches:
            codes, errors = self._codes(batch, self._parts(batch))
            text = [row.tobytes().hex() for row in codes.astype(np.uint8)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("label"), pa.array(text, pa.string()),
                 pa.array(errors.sum(axis=1), pa.int64())], ["vec_id", "label", "code", "error"])

    def _parts(self, batch: pa.RecordBatch) -> np.ndarray:
        n_parts, _, width = self.entries.shape
        return matrix(batch.column("vector"), n_parts * width).reshape(-1, n_parts, width)

    def _codes(self, batch: pa.RecordBatch, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        stored = batch.column("to_pivots").flatten().to_numpy().reshape(*parts.shape[:2], -1)
        found = [nearest(parts[:, p], stored[:, p], self.entries[p], self.pivots[p])
                 for p in range(parts.shape[1])]
        return np.stack([f[0] for f in found], axis=1), np.stack([f[1] for f in found], axis=1)


def part_codes(embeddings: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6,
               scale: int = 4096, pivots: int = 4) -> DataFrame:
    """Code and squared error of every vector, with the error summed over its label.

    Vectors are cut into ``parts`` equal parts.  Each position has a codebook of
    up to 256 ``entries``, which starts as that part of the vectors with the
    smallest ids.  Each round moves every entry to the mean of its parts,
    rounded down; unused entries stay.  A code holds two hex digits per part.

    Rows with an unusable vector (see ``integer_vectors``) are left out.
    Shorter vectors count as ending in zeros, up to the longest one's length
    and on to a multiple of ``parts``.  With fewer rows than ``entries``, each
    row gives one.  Repeated rows count each time; a NULL ``vec_id`` is kept and
    comes first among the ids; NULL labels form one group.  An empty table gives
    no rows, and further columns are ignored.
    """
    if not 1 <= entries <= 256:
        raise ValueError("a code has two hex digits per part, so a codebook holds 1 to 256 entries")
    spark = embeddings.sparkSession
    path = scratch_dir(spark, "coded-vectors")
    label = F.coalesce(F.concat(F.lit("="), F.col("label").cast("string")), F.lit("none"))
    whole = integer_vectors(embeddings, scale, label.alias("label"))
    first = whole.orderBy("vec_id", "vector").limit(entries).collect()
    longest = whole.agg(F.max(F.size("vector"))).first()[0] or 1
    width = -(-longest // parts)
    start = np.zeros((max(len(first), 1), parts * width), np.int64)
    for row, known in zip(start, first):
        row[:len(known.vector)] = known.vector
    start = start.reshape(-1, parts, width).transpose(1, 0, 2)
    books = _Codebooks(start, start[:, :pivots])

    whole.mapInArrow(books.measure, "vec_id long, vector array<int>, label string, "
                                    "to_pivots array<float>").write.parquet(f"{path}/measured")
    measured = spark.read.parquet(f"{path}/measured")
    for _ in range(rounds):
        means = floor_means(measured.mapInArrow(books.sums, SUMS), books.entries.reshape(-1, width))
        books = _Codebooks(means.reshape(books.entries.shape), books.pivots)

    measured.mapInArrow(books.encode, "vec_id long, label string, code string, error long"
                        ).write.parquet(f"{path}/codes")
    codes = spark.read.parquet(f"{path}/codes")
    by_label = codes.groupBy("label").agg(F.sum("error").alias("label_error"),
                                          F.count(F.lit(1)).alias("label_rows"))
    digest = hashlib.sha256(",".join(map(str, books.entries.ravel())).encode()).hexdigest()
    return look_up(codes, by_label, "label", "label_rows").select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
