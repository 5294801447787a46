"""Boosted regression trees from histograms that Spark sums up.

Inputs are sorted into bins once.  For each level of a tree, every task adds up
what the forecast still misses per node, input and bin; the summed histograms are
small, and the best split of every node follows from them.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import scratch_dir

LEVELS = 3
NODES = 2 ** LEVELS - 1
TREES_SCHEMA = "tree int, node int, feature string, threshold double, value double"


@dataclass
class Tree:
    """A full tree in level order: node n has the children 2n + 1 and 2n + 2.

    A row goes left if its input is at most ``limit``.  A node that is not split has
    an infinite limit.
    """

    feature: np.ndarray = field(default_factory=lambda: np.zeros(NODES, int))
    limit: np.ndarray = field(default_factory=lambda: np.full(NODES, np.inf))
    value: np.ndarray = field(default_factory=lambda: np.zeros(NODES + 1))

    def node(self, inputs: np.ndarray, levels: int = LEVELS) -> np.ndarray:
        """The node each row reaches after ``levels`` levels, counted within its level."""
        at, every = np.zeros(len(inputs), int), np.arange(len(inputs))
        for _ in range(levels):
            at = 2 * at + 1 + (inputs[every, self.feature[at]] > self.limit[at])
        return at - (2 ** levels - 1)


def _inputs(batch: pa.RecordBatch, features: Sequence[str]) -> np.ndarray:
    return np.column_stack([batch.column(f).to_numpy() for f in features])


def _bins(features: Sequence[str], cuts: Sequence[np.ndarray], label: str):
    """Every input replaced by the number of cuts below it."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            binned = [pa.array(np.searchsorted(c, batch.column(f).to_numpy()), pa.int32())
                      for f, c in zip(features, cuts)]
            yield pa.RecordBatch.from_arrays([batch.column(label), *binned], [label, *features])
    return work


def _histograms(start: float, trees: Sequence[Tree], growing: Tree, level: int,
                features: Sequence[str], label: str, bins: int):
    """Per task: sum and number of what is still missed, by node, input and bin."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = 2 ** level * len(features) * bins
        totals, rows = np.zeros(size), np.zeros(size, np.int64)
        for batch in batches:
            binned = _inputs(batch, features)
            missed = batch.column(label).to_numpy() - start
            for tree in trees:
                missed -= tree.value[tree.node(binned)]
            cell = (growing.node(binned, level)[:, None] * len(features) + np.arange(len(features))) * bins + binned
            totals += np.bincount(cell.ravel(), np.repeat(missed, len(features)), size)
            rows += np.bincount(cell.ravel(), minlength=size)
        cells = np.flatnonzero(rows)
        yield pa.RecordBatch.from_arrays([pa.array(cells, pa.int32()), pa.array(totals[cells]),
                                          pa.array(rows[cells])], ["cell", "total", "n"])
    return work


def _split(totals: np.ndarray, rows: np.ndarray, least: int) -> tuple[int, float, np.ndarray]:
    """Best input and bin limit of a node, and the mean of each side.

    ``totals`` and ``rows`` are by input and bin.  If no split leaves ``least``
    rows on both sides, everything goes left.
    """
    total, n = totals[0].sum(), rows[0].sum()
    left, n_left = totals.cumsum(axis=1), rows.cumsum(axis=1)
    n_right = n - n_left
    allowed = (n_left >= least) & (n_right >= least)
    if not allowed.any():
        return 0, np.inf, np.array([total / max(n, 1), 0.0])
    gain = np.where(allowed, left ** 2 / np.maximum(n_left, 1)
                    + (total - left) ** 2 / np.maximum(n_right, 1), -np.inf)
    feature, limit = np.unravel_index(gain.argmax(), gain.shape)
    means = [left[feature, limit] / n_left[feature, limit],
             (total - left[feature, limit]) / n_right[feature, limit]]
    return int(feature), float(limit), np.array(means)


def fit_trees(train: DataFrame, label: str, features: Sequence[str], trees: int = 100, rate: float = 0.1,
              least: int = 20, bins: int = 256) -> DataFrame:
    """Boosted trees of three levels for ``label``, as rows that :func:`stage_errors` reads.

    The forecast starts as the mean label.  Each tree is fitted to what the forecast
    misses and adds ``rate`` of its leaf means.  Thresholds are those of about
    ``bins`` quantiles of each input, so splits are close to the best of all.  Row
    ``tree`` 0 holds the mean; a node has a ``feature`` and ``threshold``, a leaf a
    ``value``.  Labels and inputs are never NULL.
    """
    features = list(features)
    shares = [i / bins for i in range(1, bins)]
    first = train.agg(F.avg(label), *[F.percentile_approx(f, shares, 100 * bins) for f in features]).first()
    if first[0] is None:
        raise ValueError("no training rows for the margin trees")
    cuts = [np.unique(c) for c in first[1:]]
    path = scratch_dir(train.sparkSession, "binned-inputs")
    train.select(F.col(label).cast("double").alias(label), *features).mapInArrow(
        _bins(features, cuts, label), ", ".join([f"{label} double", *[f"{f} int" for f in features]])
    ).write.parquet(path)
    binned = train.sparkSession.read.parquet(path)

    grown: list[Tree] = []
    for _ in range(trees):
        tree = Tree()
        for level in range(LEVELS):
            shape = (2 ** level, len(features), bins)
            totals, rows = np.zeros(shape), np.zeros(shape, np.int64)
            work = _histograms(first[0], grown, tree, level, features, label, bins)
            for r in (binned.mapInArrow(work, "cell int, total double, n long").groupBy("cell")
                      .agg(F.sum("total").alias("total"), F.sum("n").alias("n")).collect()):
                totals.ravel()[r.cell], rows.ravel()[r.cell] = r.total, r.n
            for place in range(2 ** level):
                node = 2 ** level - 1 + place
                tree.feature[node], tree.limit[node], means = _split(totals[place], rows[place], least)
                if level == LEVELS - 1:
                    tree.value[2 * place:2 * place + 2] = rate * means
        grown.append(tree)

    out = [(0, 0, None, None, float(first[0]))]
    for number, tree in enumerate(grown, 1):
        for node in range(NODES):
            limit = tree.limit[node]
            threshold = float(cuts[tree.feature[node]][int(limit)]) if np.isfinite(limit) else float("inf")
            out.append((number, node, features[tree.feature[node]], threshold, None))
        out += [(number, NODES + leaf, None, None, float(v)) for leaf, v in enumerate(tree.value)]
    return train.sparkSession.createDataFrame(out, TREES_SCHEMA)


def _read(rows: DataFrame, features: Sequence[str]) -> tuple[float, list[Tree]]:
    start, trees = 0.0, {}
    for r in rows.collect():  # 15 rows a tree
        if r.tree == 0:
            start = r.value
            continue
        tree = trees.setdefault(r.tree, Tree())
        if r.feature is None:
            tree.value[r.node - NODES] = r.value
        else:
            tree.feature[r.node], tree.limit[r.node] = features.index(r.feature), r.threshold
    return start, [trees[n] for n in sorted(trees)]


def score_trees(rows: DataFrame, fitted: DataFrame, features: Sequence[str], name: str = "forecast") -> DataFrame:
    """``rows`` with the forecast of all ``fitted`` trees."""
    features = list(features)
    start, trees = _read(fitted, features)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            inputs = _inputs(batch, features)
            total = start + sum((t.value[t.node(inputs)] for t in trees), np.zeros(len(inputs)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(total)], [*batch.schema.names, name])

    schema = rows.withColumn(name, F.lit(0.0)).schema
    return rows.mapInArrow(work, schema)


def stage_errors(rows: DataFrame, fitted: DataFrame, label: str, features: Sequence[str],
                 group: str = "split") -> DataFrame:
    """Mean squared and mean absolute error per ``group`` after 0, 1, 2, ... trees."""
    features = list(features)
    start, trees = _read(fitted, features)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            inputs, groups = _inputs(batch, features), batch.column(group).to_numpy(zero_copy_only=False)
            missed = batch.column(label).to_numpy() - start
            names = np.unique(groups)
            for stage in range(len(trees) + 1):
                if stage:
                    missed = missed - trees[stage - 1].value[trees[stage - 1].node(inputs)]
                for name in names:
                    own = missed[groups == name]
                    into = sums.setdefault(name, np.zeros((len(trees) + 1, 3)))
                    into[stage] += len(own), (own ** 2).sum(), np.abs(own).sum()
        for name, found in sums.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * len(found)), pa.array(np.arange(len(found)), pa.int32()),
                 *map(pa.array, found.T)], [group, "trees", "n", "squared", "absolute"])

    sums = rows.select(group, F.col(label).cast("double").alias(label), *features).mapInArrow(
        work, f"{group} string, trees int, n double, squared double, absolute double")
    return sums.groupBy(group, "trees").agg((F.sum("squared") / F.sum("n")).alias("mse"),
                                            (F.sum("absolute") / F.sum("n")).alias("mae"))
