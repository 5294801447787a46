"""Exact nearest earlier rows, without comparing all pairs.

Rows are dealt into cells of the value space.  Each row first looks in its own
cell; its k-th best distance there then tells which other cells could hold
something nearer, and only those are searched.  Inside a cell, rows stand in
small blocks with known bounds, and blocks out of reach are skipped.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import scratch_dir

CELL_ROWS = 16_384
BLOCK_ROWS = 64
DIGITS = 10 ** 6  # distances are compared to six decimals
FARTHEST = 2 ** 62


def _blocks(points: np.ndarray) -> list[np.ndarray]:
    """Row numbers halved at the median of the widest column until the blocks are small."""
    whole, done = [np.arange(len(points))], []
    while whole:
        rows = whole.pop()
        if len(rows) <= BLOCK_ROWS:
            done.append(rows)
            continue
        widest = np.ptp(points[rows], axis=0).argmax()
        half = len(rows) // 2
        halves = np.argpartition(points[rows, widest], half)
        whole += [rows[halves[:half]], rows[halves[half:]]]
    return done


class _Cell:
    """The candidates of one cell, in order of preference among equal distances."""

    def __init__(self, ids: pa.Array, days: np.ndarray, points: np.ndarray):
        self.ids, self.days, self.points = ids, days, points
        # days are a further column here: blocks of one time are skipped by earlier rows
        spread = points.std() / (days.std() or 1)
        self.blocks = _blocks(np.column_stack([points, days * spread])) if len(days) else []
        self.low = np.array([points[b].min(axis=0) for b in self.blocks])
        self.high = np.array([points[b].max(axis=0) for b in self.blocks])
        self.first = np.array([days[b].min() for b in self.blocks])

    def nearest(self, days: np.ndarray, points: np.ndarray, reach: np.ndarray, k: int) -> np.ndarray:
        """For each row its ``k`` best matches as distance * rows + place; FARTHEST if missing.

        ``reach`` is a distance, in steps of the last digit, beyond which matches
        are of no use.
        """
        found = np.full((len(days), k), FARTHEST)
        if not self.blocks:
            return found
        for rows in _blocks(points):
            own = points[rows]
            gap = np.maximum(self.low - own.max(axis=0), own.min(axis=0) - self.high).clip(0)
            bound = np.sqrt((gap ** 2).sum(axis=1)) * DIGITS - 1
            top = found[rows]
            for b in np.argsort(bound):
                limit = np.minimum(top.max(axis=1) // len(self.days), reach[rows]).max()
                if bound[b] > limit:
                    break
                if self.first[b] >= days[rows].max():
                    continue
                block = self.blocks[b]
                distance = np.sqrt(((own[:, None] - self.points[block]) ** 2).sum(axis=2))
                match = np.rint(distance * DIGITS).astype(np.int64) * len(self.days) + block
                match[self.days[block] >= days[rows][:, None]] = FARTHEST
                top = np.partition(np.concatenate([top, match], axis=1), k - 1, axis=1)[:, :k]
            found[rows] = top
        return found


def _search(columns: Sequence[str], k: int):
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # rows come sorted by cell, candidates before the rows that ask
        number, kept, cell = None, [], None
        for batch in batches:
            numbers = batch.column("cell").to_numpy()
            asks = batch.column("asks").to_numpy(zero_copy_only=False)
            days = batch.column("day").to_numpy()
            points = np.column_stack([batch.column(c).to_numpy() for c in columns])
            turns = np.flatnonzero((numbers[1:] != numbers[:-1]) | (asks[1:] != asks[:-1])) + 1
            for run in np.split(np.arange(len(numbers)), turns):
                if numbers[run[0]] != number:
                    number, kept, cell = numbers[run[0]], [], _Cell(pa.array([], pa.string()), days[:0], points[:0])
                ids = batch.column("id").slice(run[0], len(run))
                if not asks[run[0]]:
                    kept.append((ids, days[run], points[run]))
                    continue
                if kept:
                    cell = _Cell(pa.concat_arrays([i for i, _, _ in kept]),
                                 *(np.concatenate(c) for c in list(zip(*kept))[1:]))
                    kept = []
                reach = batch.column("reach").to_numpy()[run]
                match = cell.nearest(days[run], points[run], reach, k)
                row, column = np.nonzero(match < FARTHEST)
                distance, place = np.divmod(match[row, column], max(len(cell.days), 1))
                yield pa.RecordBatch.from_arrays(
                    [ids.take(pa.array(row)), cell.ids.take(pa.array(place)),
                     pa.array(cell.days[place]), pa.array(distance)], ["id", "match", "match_day", "steps"])
    return work


def _visit(columns: Sequence[str], boxes: list):
    """Send every row to the other cells that may hold something within its reach."""
    low = np.array([[box[f"low_{c}"] for c in columns] for box in boxes])
    high = np.array([[box[f"high_{c}"] for c in columns] for box in boxes])
    first, cells = np.array([box.first for box in boxes]), np.array([box.cell for box in boxes], np.int32)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = np.column_stack([batch.column(c).to_numpy() for c in columns])
            squares = np.zeros((len(points), len(cells)))
            for value, lowest, highest in zip(points.T[:, :, None], low.T, high.T):
                squares += np.maximum(lowest - value, value - highest).clip(0) ** 2
            near = np.sqrt(squares) * DIGITS - 1 <= batch.column("reach").to_numpy()[:, None]
            near &= (first < batch.column("day").to_numpy()[:, None])
            near &= cells != batch.column("cell").to_numpy()[:, None]
            row, cell = np.nonzero(near)
            sent = batch.take(pa.array(row))
            yield sent.set_column(batch.schema.get_field_index("cell"), "cell", pa.array(cells[cell]))
    return work


def _cells(rows: DataFrame, columns: Sequence[str], side: int) -> DataFrame:
    """Add the ``cell`` of each row: ``side`` ranges of one column, each cut into ``side`` of another."""
    shares = [i / side for i in range(1, side)]
    if not shares:
        return rows.withColumn("cell", F.lit(0))

    def place(value: str, cuts: Column) -> Column:
        return F.size(F.filter(cuts, lambda c: c < F.col(value)))

    cuts = rows.agg(F.percentile_approx(columns[0], shares)).first()[0]
    slabs = rows.withColumn("_slab", place(columns[0], F.lit(cuts)))
    inner = slabs.groupBy("_slab").agg(F.percentile_approx(columns[1], shares).alias("_cuts"))
    return (slabs.join(F.broadcast(inner), "_slab")  # one row per range
            .withColumn("cell", F.col("_slab") * side + place(columns[1], F.col("_cuts")))
            .drop("_slab", "_cuts"))


def nearest_earlier(rows: DataFrame, columns: Sequence[str], k: int = 10,
                    cell_rows: int = CELL_ROWS) -> DataFrame:
    """The ``k`` nearest rows of an earlier day for every row.

    ``rows`` has an ``id``, each once, a ``day`` (a number), a flag ``offered`` that
    says whether others may find it, and at least two number ``columns`` that the
    Euclidean distance is taken over, none of them NULL.  Gives ``id``, ``rank`` from
    1, ``match`` and ``distance``.  Distances are compared after rounding to six
    decimals; ties go to the later day, then to the smaller id.  Rows without
    earlier ones are absent.  Only the bounds of the cells reach the driver, one
    row for about every ``cell_rows``.
    """
    spark = rows.sparkSession
    path = scratch_dir(spark, "nearest-earlier")
    side = math.ceil(math.sqrt(math.ceil(rows.count() / cell_rows))) or 1
    _cells(rows.select("id", "day", "offered", *columns), columns, side).write.parquet(f"{path}/rows")
    placed = spark.read.parquet(f"{path}/rows").select("id", F.col("day").cast("long").alias("day"), "offered",
                                                       "cell", *columns)
    offers = placed.where("offered").withColumns({"asks": F.lit(False), "reach": F.lit(0).cast("long")})

    def search(asking: DataFrame) -> DataFrame:
        return (offers.unionByName(asking).repartitionById(side * side, "cell")
                .sortWithinPartitions("cell", "asks", F.desc("day"), "id")
                .mapInArrow(_search(columns, k), "id string, match string, match_day long, steps long"))

    search(placed.withColumns({"asks": F.lit(True), "reach": F.lit(FARTHEST)})).write.parquet(f"{path}/own")
    found = spark.read.parquet(f"{path}/own")
    if side > 1:
        boxes = placed.where("offered").groupBy("cell").agg(
            F.min("day").alias("first"), *[f(c).alias(f"{name}_{c}") for c in columns
                                           for name, f in (("low", F.min), ("high", F.max))]).collect()
        kth = found.groupBy("id").agg(F.count(F.lit(1)).alias("_n"), F.max("steps").alias("_steps"))
        reach = F.when(F.col("_n") >= k, F.col("_steps")).otherwise(F.lit(FARTHEST))
        asking = placed.join(kth, "id", "left").withColumn("reach", reach).drop("_n", "_steps")
        others = asking.mapInArrow(_visit(columns, boxes), asking.schema).withColumn("asks", F.lit(True))
        found = found.unionByName(search(others))
    best = Window.partitionBy("id").orderBy("steps", F.desc("match_day"), "match")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "id", "rank", "match", (F.col("steps") / DIGITS).alias("distance"))
