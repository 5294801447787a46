"""Near duplicates by SetSketch registers.

A document is the set of its word shingles.  A SetSketch register keeps the
smallest of the set's exponentially distributed hash values, truncated to
exponentially spaced steps.  Registers of a union are the larger registers of
its parts, so sketches merge, and similar sets have many equal registers.

1. Bands of registers put documents into buckets.  A bucket only links its
   members to its smallest id, and linked buckets form clusters.  Two similar
   documents share a cluster if any chain of buckets connects them.
2. Within a cluster, the joint likelihood of two sketches tells which pairs
   can reach the threshold.
3. Those pairs are confirmed on their full shingle sets.

Equal sets are represented by one document, so copies are never compared.
Clusters are compared in blocks of bounded size, and a block reports the
groups it found, not its pairs.

Defined results for odd input: a text without words (or NULL) is linked with
nothing and is its own component; rows with a NULL id are ignored; repeated
ids are one document if their texts agree, else each text keeps its own row;
other columns are ignored; an empty table gives an empty result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import scratch_dir
from .graph import components, free_name, look_up
from .shingles import mix, shingle_sets

REGISTERS = 144
# Register scale: b, a and the largest value of the published sketch.
BASE, RATE, TOP = 1.001, 20.0, (1 << 16) - 1
# Members compared with each other in one task.
BLOCK = 2048
# Batches of rows handed to Python are cut to this many texts.
ROWS = 256

_random = np.random.default_rng(7_919)
_FLIP = _random.integers(0, 1 << 32, (REGISTERS, 1), dtype=np.uint32)
_SCALE = _random.integers(0, 1 << 32, (REGISTERS, 1), dtype=np.uint32) | np.uint32(1)


def sketch(shingles: np.ndarray) -> np.ndarray:
    """The registers of a non-empty set of 64-bit hashes."""
    low = shingles.astype(np.uint32)
    least = np.full(REGISTERS, np.iinfo(np.uint32).max)
    for i in range(0, len(low), 1024):
        np.minimum(least, ((low[i:i + 1024] ^ _FLIP) * _SCALE).min(axis=1), out=least)
    waits = -np.log1p(-(least + 0.5) / 2.0 ** 32) / RATE
    return np.clip(np.floor(1 - np.log(waits) / math.log(BASE)), 0, TOP).astype(np.uint16)


def band_rows(threshold: float, least_recall: float = 0.999) -> int:
    """The most registers per band that still find a pair at the threshold that surely."""
    for rows in range(16, 1, -1):
        if REGISTERS % rows == 0 and (1 - threshold ** rows) ** (REGISTERS // rows) <= 1 - least_recall:
            return rows
    return 1


def can_reach(threshold: float, one: np.ndarray, n_one: int, many: np.ndarray,
              n_many: np.ndarray) -> np.ndarray:
    """Which of ``many`` sketches may have a similarity of ``threshold`` with ``one``.

    The joint likelihood of the registers that are larger, smaller and equal
    is concave in the similarity, so its slope at a point tells on which side
    the best estimate lies.  The point is four standard errors below the
    threshold.
    """
    at = threshold - 4 * math.sqrt(threshold * (1 - threshold) / REGISTERS)
    larger = (one > many).sum(axis=1)
    equal = (one == many).sum(axis=1)
    smaller = REGISTERS - larger - equal
    u = n_one / (n_one + n_many)
    v = 1 - u
    c = (BASE - 1) / BASE
    x, y = np.maximum(u - v * at, 1e-9), np.maximum(v - u * at, 1e-9)
    p, q = -np.log1p(-x * c) / math.log(BASE), -np.log1p(-y * c) / math.log(BASE)
    dp = c / (math.log(BASE) * (1 - x * c))
    dq = c / (math.log(BASE) * (1 - y * c))
    slope = (equal * (v * dp + u * dq) / np.maximum(1 - p - q, 1e-9)
             - larger * v * dp / p - smaller * u * dq / q)
    return slope >= 0


def linked_groups(sets: list[np.ndarray], percent: int, other: np.ndarray | None = None) -> np.ndarray:
    """Group number of each set; sets are linked at ``percent`` of similarity or more.

    With ``other`` only pairs that differ in it are compared.  The links are
    confirmed on the full sets; pairs already in one group are skipped.
    """
    order = np.argsort([len(s) for s in sets], kind="stable")
    sizes = np.array([len(sets[i]) for i in order])
    sketches = np.array([sketch(sets[i]) for i in order])
    ids, flat = np.unique(np.concatenate([sets[i] for i in order]), return_inverse=True)
    ends = np.cumsum(sizes)
    mark = np.zeros(len(ids), dtype=bool)
    group = np.arange(len(sets))
    side = None if other is None else other[order]
    for i in range(len(sets) - 1):
        # larger sets than this cannot be similar enough
        stop = int(np.searchsorted(sizes, sizes[i] * 100 // percent, side="right"))
        open_ = group[i + 1:stop] != group[i]
        if side is not None:
            open_ &= side[i + 1:stop] != side[i]
        near = i + 1 + np.flatnonzero(open_)
        if len(near):
            near = near[can_reach(percent / 100, sketches[i], sizes[i], sketches[near], sizes[near])]
        if not len(near):
            continue
        own = flat[ends[i] - sizes[i]:ends[i]]
        mark[own] = True
        both = np.add.reduceat(mark[np.concatenate([flat[ends[j] - sizes[j]:ends[j]] for j in near])],
                               np.append(0, np.cumsum(sizes[near])[:-1]), dtype=np.int64)
        mark[own] = False
        linked = near[100 * both >= percent * (sizes[i] + sizes[near] - both)]
        if len(linked):
            group[np.isin(group, group[linked])] = group[i]
    out = np.empty(len(sets), dtype=np.int64)
    out[order] = group
    return out


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(0, batch.num_rows, ROWS):
            yield batch.slice(i, ROWS)


def sketches_of(docs: DataFrame, words: int, rows: int) -> DataFrame:
    """``doc_id, n_shingles, set_key, bands``: equal sets have equal keys."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places = mix(np.arange(1, REGISTERS + 1, dtype=np.uint64)).reshape(-1, rows)
        for batch in _texts(batches):
            sets = shingle_sets(batch.column(1), words)
            keys = [f"{len(s)} {int(s.sum(dtype=np.uint64)):x} {int(np.bitwise_xor.reduce(mix(s))):x}"
                    if len(s) else "" for s in sets]
            bands = [mix((sketch(s).reshape(-1, rows) * places).sum(axis=1, dtype=np.uint64))
                     .view(np.int64) if len(s) else [] for s in sets]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(s) for s in sets], pa.int64()),
                 pa.array(keys), pa.array(bands, pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "set_key", "bands"])

    return docs.mapInArrow(run, "doc_id long, n_shingles long, set_key string, bands array<long>")


def _clusters(first: DataFrame) -> DataFrame:
    """``node, component``: documents connected through shared buckets."""
    rows = first.select("rep", F.explode("bands").alias("bucket"))
    buckets = (rows.groupBy("bucket").agg(F.min("rep").alias("a"), F.max("rep").alias("_last"))
               .where("a < _last").drop("_last"))
    return components(rows.join(buckets, "bucket").select("a", F.col("rep").alias("b")))


def _confirmed(docs: DataFrame, clusters: DataFrame, words: int, percent: int) -> DataFrame:
    """Links ``a, b`` that connect each group of similar documents in a cluster."""
    sizes = clusters.groupBy("component").agg(F.count(F.lit(1)).alias("_n"))
    blocks = F.ceil(F.col("_n") / BLOCK)
    members = (clusters.join(sizes, "component")
               .select(F.col("node").alias("doc_id"), "component", blocks.alias("blocks"),
                       F.pmod(F.xxhash64("node"), blocks).alias("block")))

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _texts(batches):
            found = [s.tobytes() for s in shingle_sets(batch.column("text"), words)]
            kept = batch.select(["doc_id", "component", "blocks", "block"])
            yield pa.RecordBatch.from_arrays([*kept.columns, pa.array(found, pa.binary())],
                                             [*kept.schema.names, "shingles"])

    rows = docs.join(members.hint("shuffle_hash"), "doc_id").select(
        "doc_id", "component", "blocks", "block", "text")
    rows = rows.mapInArrow(sets, "doc_id long, component long, blocks long, block long, shingles binary")
    # every two blocks of a cluster meet in one task
    partner = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    units = (rows.withColumn("_other", partner)
             .select("doc_id", "component", "block", "shingles",
                     F.least("block", "_other").alias("i"), F.greatest("block", "_other").alias("j")))

    def compare(table: pa.Table) -> pa.Table:
        ids = table.column("doc_id").to_numpy()
        found = [np.frombuffer(s.as_py(), np.uint64) for s in table.column("shingles")]
        one_block = table.column("i")[0].as_py() == table.column("j")[0].as_py()
        group = linked_groups(found, percent,
                              None if one_block else table.column("block").to_numpy())
        smallest = np.full(len(ids), np.iinfo(np.int64).max)
        np.minimum.at(smallest, group, ids)
        return pa.table({"a": smallest[group], "b": ids})

    return units.groupBy("component", "i", "j").applyInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80, doc_id: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` of every document.

    ``component_id`` is the smallest id that links lead to; its document is
    the one that is kept.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"),
                       F.coalesce(F.col(text), F.lit("")).alias("text")).where("doc_id is not null")
    path = scratch_dir(spark, "set-sketches")
    sketches_of(docs, words, band_rows(percent / 100)).write.parquet(path)
    rows = spark.read.parquet(path)
    full = rows.where("n_shingles > 0")
    classes = full.groupBy("set_key").agg(F.min("doc_id").alias("rep"),
                                          F.count(F.lit(1)).alias("copies")).checkpoint()
    own = classes.select(F.col("rep").alias("doc_id"), "set_key")
    first = full.join(own, ["doc_id", "set_key"]).select(F.col("doc_id").alias("rep"), "bands")
    links = _confirmed(docs, _clusters(first), words, percent)
    groups = components(links)
    classes = (classes.join(groups, F.col("rep") == F.col("node"), "left")
               .select("set_key", "copies", F.coalesce("component", "rep").alias("component_id")))
    found = look_up(rows.select("doc_id", "n_shingles", "set_key"), classes, "set_key", "copies")
    component = F.coalesce("component_id", "doc_id")
    return found.select("doc_id", "n_shingles", component.alias("component_id"),
                        (F.col("doc_id") == component).alias("kept"))


def one_of_each(docs: DataFrame, words: int = 5, percent: int = 80, doc_id: str = "doc_id",
                text: str = "text") -> DataFrame:
    """The rows of ``docs`` that stay: one document per group, all columns kept.

    Rows with a NULL id cannot be named as duplicates, so they stay.
    """
    name = free_name(docs, "_dropped")
    dropped = (near_duplicates(docs, words, percent, doc_id, text).where("not kept")
               .select(F.col("doc_id").alias(name)))
    return docs.join(dropped.hint("shuffle_hash"), F.col(doc_id) == F.col(name), "left_anti")
