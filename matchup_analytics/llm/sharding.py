"""Shards that each hold the corpus mixture, by proportional interleaving.

Rows of a source are put into a seeded random order and get the fraction of
the source that stands before them.  Sorting all rows by that fraction
interleaves the sources in proportion, so equal cuts of the sorted list each
have the corpus mixture, and their row counts differ by one at most.

No rank is taken over a whole source or table in one task.  Rows are dealt
into cells of bounded size, ranked inside their cell, and shifted by the
number of rows in earlier cells.

Defined results for odd input:

* rows with a NULL source form one source of their own;
* a NULL text has no bytes, so its size is 1 (sizes count one byte more than
  the text, for the separator in a written shard);
* repeated rows each take a slot of their own, and ties in the shuffled order
  are broken by id and text checksum, so only interchangeable rows can swap;
* an empty table gives empty shards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows ranked together in one window, on average.
CELL_ROWS = 20_000
MIN_CELLS = 256


def _cell(share: Column, cells: int) -> Column:
    return F.least(F.floor(share * cells), F.lit(cells - 1)).cast("long")


def _shifted_rank(df: DataFrame, group: list[str], order: list[str], out: str) -> DataFrame:
    """Zero-based rank within ``group`` of rows already dealt into ordered ``_cell``s.

    Also adds ``_n``, the rows of the group.  The counts of earlier cells are
    a running sum over the small table of cells.
    """
    cells = df.groupBy(*group, "_cell").agg(F.count(F.lit(1)).alias("_rows"))
    whole = Window.partitionBy(*group)
    before = whole.orderBy("_cell").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cells = cells.select(*[F.col(g).alias(f"_g{i}") for i, g in enumerate(group)],
                         F.col("_cell").alias("_c"),
                         (F.sum("_rows").over(before) - F.col("_rows")).alias("_before"),
                         F.sum("_rows").over(whole).alias("_n"))
    ranked = df.withColumn("_in_cell", F.row_number().over(
        Window.partitionBy(*group, "_cell").orderBy(*order)) - 1)
    match = F.col("_cell") == F.col("_c")
    for i, g in enumerate(group):
        match = match & F.col(g).eqNullSafe(F.col(f"_g{i}"))
    return (ranked.join(cells, match)
            .withColumn(out, F.col("_before") + F.col("_in_cell"))
            .drop("_c", "_before", "_in_cell", "_rows", *[f"_g{i}" for i in range(len(group))]))


def interleaved_shards(docs: DataFrame, shards: int, seed: int = 17, doc_id: str = "doc_id",
                       text: str = "text", source: str = "source") -> DataFrame:
    """One row per input row: its shard and its slot in the shard.

    Returns ``doc_id, source, size, text_crc32, shard, slot``; the texts
    themselves are read once and never shuffled.
    """
    body = F.coalesce(F.col(text), F.lit("")).cast("binary")
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(source).alias("source"),
                       (F.octet_length(body) + 1).cast("long").alias("size"),
                       F.crc32(body).alias("text_crc32"))
    cells = max(MIN_CELLS, -(-docs.count() // CELL_ROWS))
    # a uniform draw in [0, 1) that depends on the seed and the row alone; rows without an id
    # draw by their text, so that they spread over the cells too
    unnamed = F.when(F.col("doc_id").isNull(), F.col("text_crc32"))
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "source", unnamed), 11) / F.lit(2.0 ** 53)
    rows = rows.withColumn("_draw", draw).withColumn("_cell", _cell(F.col("_draw"), cells))
    tie = ["_draw", "doc_id", "text_crc32", "size"]
    rows = _shifted_rank(rows, ["source"], tie, "_rank")
    rows = (rows.withColumn("_share", (F.col("_rank") + 0.5) / F.col("_n"))
            .drop("_cell", "_n", "_rank").withColumn("_cell", _cell(F.col("_share"), cells)))
    rows = rows.withColumn("_all", F.lit(0))
    rows = _shifted_rank(rows, ["_all"], ["_share", *tie, "source"], "_place")
    # shard s starts at the first place p with p * shards >= s * n
    shard = F.expr(f"cast(_place * {int(shards)} div _n as int)")
    start = F.expr(f"(shard * _n + {int(shards) - 1}) div {int(shards)}")
    return (rows.withColumn("shard", shard)
            .withColumn("slot", (F.col("_place") - start).cast("long"))
            .select("doc_id", "source", "size", "text_crc32", "shard", "slot"))
