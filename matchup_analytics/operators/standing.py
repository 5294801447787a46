"""What every sportsbook offers at a moment: a book's quote stands until its next one.

Quotes are followed matchup by matchup in order of time.  Each crosses the network
once, however many sportsbooks it is compared with: the comparison is made where
the quotes of the matchup lie.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: A matchup with so many quotes is cut into hours.
BUSY = 20_000


def hour_of(time: Column | str) -> Column:
    return F.date_trunc("hour", time).cast("timestamp_ntz")


def whole_time() -> Column:
    """The ``slot`` of matchups that are not cut."""
    return F.lit("1970-01-01").cast("timestamp_ntz")


def _place(slot: Column, own: bool) -> Column:
    return F.struct(slot.alias("slot"), F.lit(own).alias("own"))


def in_slots(quotes: DataFrame, keys: Sequence[str], values: Sequence[str], busy: int = BUSY,
             games: DataFrame | None = None, ahead: bool = False) -> DataFrame:
    """Quotes and their copies, with all of a matchup's ``slot`` in one partition.

    A matchup with at least ``busy`` quotes is cut into hours, so that many tasks
    work on it.  Each of its hours also gets the quotes standing when it begins and,
    with ``ahead``, those of the hour after it; ``own`` is false for both.  ``keys``
    name the matchup.  ``quotes`` is read several times and should be stored.

    ``games`` has one row per matchup with its ``gameday``.  If given, its columns are
    added, and only quotes from before that day are kept.  Games are sent to where the
    quotes lie, so a quote does not cross the network once more to find its game.
    """
    keys, quote = list(keys), ["quoted_at", "quote_id", *values]
    hour = hour_of("quoted_at")
    quotes = quotes.select(*keys, "book", *quote)
    # at most one matchup for every `busy` quotes
    marks = F.broadcast(quotes.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= busy)
                        .select(*keys, F.lit(True).alias("_busy")))
    places = [(hour, True), (hour - F.expr("INTERVAL 1 HOUR"), False)][:2 if ahead else 1]
    at = F.when(F.col("_busy"), F.array(*[_place(*p) for p in places])).otherwise(F.array(_place(whole_time(), True)))
    placed = quotes.join(marks, keys, "left").select(*keys, "book", *quote, F.inline(at)).select(
        *keys, "slot", "book", *quote, "own")

    last = (quotes.join(marks, keys).groupBy(*keys, hour.alias("slot"), "book")
            .agg(F.max(F.struct(*quote)).alias("_last")))
    slots, books = last.select(*keys, "slot").distinct(), last.select(*keys, "book").distinct()
    before = Window.partitionBy(*keys, "book").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    carried = (slots.join(books, keys).join(last, [*keys, "slot", "book"], "left")
               .withColumn("_quote", F.last("_last", ignorenulls=True).over(before))
               .where(F.col("_quote").isNotNull())
               .select(*keys, "slot", "book", "_quote.*", F.lit(False).alias("own")))
    rows = placed.unionByName(carried).repartition(*keys, "slot")
    if games is None:
        return rows
    hours = F.broadcast(quotes.join(marks, keys).groupBy(*keys).agg(F.collect_set(hour).alias("_hours")))
    there = games.join(hours, keys, "left").select(
        *games.columns, F.explode(F.coalesce("_hours", F.array(whole_time()))).alias("slot"))
    return rows.join(there.hint("shuffle_hash"), [*keys, "slot"]).where(
        (F.to_date("quoted_at") < F.col("gameday")) & (F.to_date("slot") < F.col("gameday")))


class Timeline:
    """Rows of whole groups in order of time, as arrays.

    ``start`` and ``end`` bound the group of each row, and ``upto`` is the last row of
    its moment.  ``book`` numbers the sportsbooks in ``books``.
    """

    def __init__(self, table: pa.Table, starts: np.ndarray):
        n = table.num_rows
        self.table, self.rows = table, np.arange(n)
        ends = np.append(starts[1:], n)
        self.start, self.end = np.repeat(starts, ends - starts), np.repeat(ends, ends - starts)
        self.time = table["quoted_at"].cast("int64").to_numpy()
        lasts = np.flatnonzero(np.append((np.diff(self.time) != 0) | (np.diff(self.start) != 0), True))
        self.upto = np.repeat(lasts, np.diff(lasts, prepend=-1))
        coded = table["book"].combine_chunks().dictionary_encode()
        self.books, self.book = coded.dictionary, coded.indices.to_numpy(zero_copy_only=False)

    def numbers(self, name: str) -> np.ndarray:
        """A column as doubles, NaN where it is NULL."""
        return self.table[name].cast("float64").to_numpy()

    def standing(self, book: int) -> tuple[np.ndarray, np.ndarray]:
        """The row of the book's quote standing at each moment, and whether there is one."""
        row = np.maximum.accumulate(np.where(self.book == book, self.rows, -1))[self.upto]
        return row, row >= self.start


def _timelines(batches: Iterable[pa.RecordBatch], keys: Sequence[str], least: int = 50_000) -> Iterator[Timeline]:
    """Sorted batches put together so that no group of equal ``keys`` is cut."""
    held, rows, enough = [], 0, least

    def starts_of(table: pa.Table) -> np.ndarray:
        new = np.ones(table.num_rows, dtype=bool)
        new[1:] = False
        for key in keys:
            column = table[key].combine_chunks()
            new[1:] |= pc.not_equal(column[1:], column[:-1]).fill_null(True).to_numpy(zero_copy_only=False)
        return np.flatnonzero(new)

    for batch in batches:
        held.append(batch)
        rows += batch.num_rows
        if rows >= enough:
            table = pa.Table.from_batches(held)
            starts = starts_of(table)
            if len(starts) > 1:
                yield Timeline(table.slice(0, starts[-1]), starts[:-1])
            table = table.slice(starts[-1])
            held, rows = table.to_batches(), table.num_rows
            enough = max(least, 2 * rows)
    if rows:
        table = pa.Table.from_batches(held)
        yield Timeline(table, starts_of(table))


def follow(rows: DataFrame, keys: Sequence[str], work: Callable[[Timeline], pa.Table], schema: str) -> DataFrame:
    """What ``work`` makes of the rows of each group of equal ``keys``, in order of time.

    ``work`` gets several whole groups at once.  ``rows`` has no NULL in ``keys``, and
    all rows of a group lie in one partition.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for timeline in _timelines(batches, keys):
            yield from work(timeline).to_batches()

    order = [*keys, "quoted_at", *[c for c in ("quote_id",) if c in rows.columns]]
    return rows.sortWithinPartitions(*order).mapInArrow(run, schema)
