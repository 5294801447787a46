"""Exact search for the highest inner products, pruned block by block.

Vectors are ordered so that similar ones stand together and cut into blocks.
A block knows the largest and smallest value of each component, which bounds
the score that any of its vectors can reach.  A query goes through the blocks
from the highest bound down, scores all vectors of a block at once, and stops
when no bound reaches its k-th best score.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .vectors import integer_vectors, matrix

BLOCK_ROWS = 128
SHARD_ROWS = 2 ** 18  # vectors one task keeps in memory
SLICE_ROWS = 1024     # queries that are bounded against all blocks at a time


def _blocks(vectors: np.ndarray) -> list[np.ndarray]:
    """Row numbers in blocks: halved at the median of the widest component until small."""
    whole, done = [np.arange(len(vectors))], []
    while whole:
        rows = whole.pop()
        if len(rows) <= BLOCK_ROWS:
            done.append(np.sort(rows))
            continue
        widest = vectors[rows].var(axis=0).argmax()
        half = len(rows) // 2
        halves = np.argpartition(vectors[rows, widest], half)
        whole += [rows[halves[:half]], rows[halves[half:]]]
    return done


class _Shard:
    """The vectors of one task, in blocks.

    A match is one number: the score, then the place of the id counted from
    the largest, so that of equal scores the smaller id is the higher match.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids = ids  # ascending, each once
        self.floats = vectors.astype(float)  # products stay exact below 2 ** 53
        self.blocks = _blocks(self.floats)
        self.high = np.array([self.floats[rows].max(axis=0) for rows in self.blocks])
        self.low = np.array([self.floats[rows].min(axis=0) for rows in self.blocks])
        self.base = 1 << len(ids).bit_length()

    def search(self, ids: np.ndarray, queries: np.ndarray, k: int) -> pa.RecordBatch:
        """The ``k`` highest scores of each query, its own id left out."""
        queries = queries.astype(float)
        bounds = np.maximum(queries, 0) @ self.high.T + np.minimum(queries, 0) @ self.low.T
        order = np.argsort(-bounds, axis=1)
        nothing = np.iinfo(np.int64).min
        top = np.full((len(ids), k), nothing)
        active, done, width = np.arange(len(ids)), 0, 1
        while len(active) and done < len(self.blocks):
            chosen = order[active, done:done + width]
            worst = top[active].min(axis=1)
            needed = (worst == nothing)[:, None] | (
                bounds[active[:, None], chosen] >= (worst // self.base)[:, None])
            active = active[needed[:, 0]]  # bounds fall from left to right
            chosen, needed = chosen[needed[:, 0]], needed[needed[:, 0]]
            who, block = np.repeat(active, needed.sum(axis=1)), chosen[needed]
            by_block = np.argsort(block, kind="stable")
            starts = np.flatnonzero(np.diff(block[by_block], prepend=-1))
            for rows in np.split(by_block, starts[1:]) if len(starts) else []:
                self._score(self.blocks[block[rows[0]]], who[rows], ids, queries, top)
            done, width = done + width, width * 2
        row, column = np.nonzero(top != nothing)
        found = top[row, column]
        return pa.RecordBatch.from_arrays(
            [pa.array(ids[row]), pa.array(self.ids[self.base - 1 - found % self.base]),
             pa.array(found // self.base)], ["query_id", "vec_id", "score"])

    def _score(self, rows: np.ndarray, who: np.ndarray, ids: np.ndarray, queries: np.ndarray,
               top: np.ndarray) -> None:
        """Score one block's vectors for some queries and keep the best matches."""
        scores = (queries[who] @ self.floats[rows].T).astype(np.int64)
        matches = scores * self.base + (self.base - 1 - rows)
        matches[self.ids[rows] == ids[who][:, None]] = np.iinfo(np.int64).min
        better = matches.max(axis=1) > top[who].min(axis=1)
        merged = np.concatenate([top[who[better]], matches[better]], axis=1)
        top[who[better]] = np.partition(merged, -top.shape[1], axis=1)[:, -top.shape[1]:]


def _search(k: int, width: int):
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # rows come sorted by cell, vectors before queries, then by id
        cell, kept, shard, last = None, [], None, None
        for batch in batches:
            cells = batch.column("cell").to_numpy()
            asks = batch.column("asks").to_numpy(zero_copy_only=False)
            ids = batch.column("vec_id").to_numpy()
            vectors = matrix(batch.column("vector"), width)
            turn = (cells[1:] != cells[:-1]) | (asks[1:] != asks[:-1])
            again = np.concatenate([[(cells[0], asks[0], ids[0]) == last], ~turn & (ids[1:] == ids[:-1])])
            last = cells[-1], asks[-1], ids[-1]
            for run in np.split(np.arange(len(ids)), np.flatnonzero(turn) + 1):
                if cells[run[0]] != cell:
                    cell, kept, shard = cells[run[0]], [], None
                asking, run = asks[run[0]], run[~again[run]]
                if not asking:
                    kept.append((ids[run], vectors[run]))
                    continue
                if kept:
                    shard = _Shard(*(np.concatenate(column) for column in zip(*kept)))
                    kept = []
                for at in range(0, len(run) if shard else 0, SLICE_ROWS):
                    rows = run[at:at + SLICE_ROWS]
                    yield shard.search(ids[rows], vectors[rows], k)
    return work


def _grid(vectors: int, queries: int) -> tuple[int, int]:
    """Into how many shards to cut the vectors, and into how many parts the queries.

    Number and size of the tasks both grow with the root of the work.  Sending a
    query to one more shard costs about five times what sending a vector to one
    more part does, since its matches come back.
    """
    tasks = math.ceil(math.sqrt(vectors * queries) / 1024)
    shards = max(math.ceil(vectors / SHARD_ROWS), math.ceil(math.sqrt(tasks * vectors / queries / 5)))
    return shards, math.ceil(tasks / shards)


def top_matches(embeddings: DataFrame, is_query: Column, k: int = 20, scale: int = 64) -> DataFrame:
    """The ``k`` vectors with the highest inner product for every row that ``is_query`` selects.

    Gives ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; ties go to
    the smaller id.  ``is_query`` is a condition on ``vec_id``.  Every other
    vector is a candidate, and a query with fewer than ``k`` of them returns all.

    Rows without an id, or with an unusable vector (see ``integer_vectors``;
    components may reach 2 ** 16 after scaling), take no part.  Shorter vectors
    count as ending in zeros.  Of rows that share an id, the one with the smallest
    vector counts.  An empty table gives no rows, and further columns are
    ignored.  Each query meets each shard of the vectors in exactly one task,
    which holds the shard in memory and lets the queries pass by.
    """
    vectors = integer_vectors(embeddings, scale, largest=2 ** 16).where(F.col("vec_id").isNotNull())
    size = vectors.agg(F.count(F.lit(1)).alias("vectors"), F.count_if(is_query).alias("queries"),
                       F.max(F.size("vector")).alias("width")).first()
    if size.width and size.width > 1024:
        raise ValueError("scores of more than 1,024 components may not fit a long integer")
    shards, parts = _grid(size.vectors, size.queries) if size.queries else (1, 1)
    shard = F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int")
    part = F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int")

    def sent(rows: DataFrame, asks: bool, cells: Column) -> DataFrame:
        return rows.select(F.explode(cells).alias("cell"), F.lit(asks).alias("asks"), "vec_id", "vector")

    kept = sent(vectors, False, F.transform(F.sequence(F.lit(0), F.lit(parts - 1)), lambda p: shard * parts + p))
    asked = sent(vectors.where(is_query), True,
                 F.transform(F.sequence(F.lit(0), F.lit(shards - 1)), lambda s: s * parts + part))
    found = (kept.union(asked).repartitionById(shards * parts, "cell")
             .sortWithinPartitions("cell", "asks", "vec_id", "vector")
             .mapInArrow(_search(k, size.width or 1), "query_id long, vec_id long, score long"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
