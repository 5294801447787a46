"""Moves of sportsbooks' spreads: who moves first, who follows, and who moves together.

A quote is a move when its spread differs from the same book's quote before it.
A heavily quoted matchup is cut into hours, so that many tasks work on it (see
:func:`in_slots`).
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructType

from ..session import scratch_dir
from .standing import BUSY, Timeline, follow, hour_of, in_slots


def _seconds(n: float) -> Column:
    return F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(n).cast("decimal(18,6)"))


def spread_changes(quotes: DataFrame, keys: Sequence[str], busy: int = BUSY, games: DataFrame | None = None,
                   ahead: bool = False) -> DataFrame:
    """Each book's first quote of a matchup and all its moves.

    ``rose`` tells the direction of a move and is NULL for the first quote.  A
    book's quotes stand in order of ``quoted_at``, then ``quote_id``.  All
    ``quotes`` have a spread, and rows with the same quote_id are copies; ``keys``
    name the matchup.  For ``slot``, ``own`` and the other arguments see :func:`in_slots`.
    """
    in_time = Window.partitionBy(*keys, "slot", "book").orderBy("quoted_at", "quote_id")
    before, now = F.col("_before"), F.col("home_spread")
    # a copy stands right after its quote, so it is no move
    return (in_slots(quotes, keys, ["home_spread"], busy, games, ahead)
            .withColumn("_before", F.lag("home_spread").over(in_time))
            .where((before.isNull() & F.col("own")) | (before != now))
            .select(*keys, "slot", "book", "quoted_at", "quote_id", "own", (now > before).alias("rose")))


def lead_lag(quotes: DataFrame, game: str | Sequence[str] = "game_id", busy: int = BUSY,
             games: DataFrame | None = None) -> DataFrame:
    """How often each book's moves were followed by each other book within an hour.

    One row per ordered pair of books where ``leader`` moved a game that
    ``follower`` quoted too.  A move is followed when the other book moves the
    same way later, by an hour at most; the first such move counts.  ``game`` names
    the game's columns; for ``busy`` and ``games`` see :func:`in_slots`.
    """
    spark = quotes.sparkSession
    keys = [game] if isinstance(game, str) else list(game)
    # a move can be followed in its own hour and in the next one
    changes = spread_changes(quotes, keys, busy, games, ahead=True).drop("quote_id")

    def answers(rows: Timeline) -> pa.Table:
        own, rose, book, n = rows.table["own"].to_numpy(), rows.numbers("rose"), rows.book, len(rows.rows)
        starts, group = np.unique(rows.start, return_inverse=True)
        size = (len(rows.books), len(rows.books))
        moves, quoted = np.zeros((2, len(starts), len(rows.books)), dtype="int64")
        np.add.at(moves, (group[own], book[own]), ~np.isnan(rose[own]))
        quoted[group[own], book[own]] = 1
        whole = rows.table["slot"].cast("int64").to_numpy()[starts] == 0
        shared, followed, lags = moves[whole].T @ quoted[whole], np.zeros(size, dtype="int64"), np.zeros(size)
        for follower, up in np.ndindex(len(rows.books), 2):
            at = np.where((book == follower) & (rose == up), rows.rows, n)
            # the follower's first move after each moment
            first = np.append(np.minimum.accumulate(at[::-1])[::-1], n)[rows.upto + 1]
            lag = rows.time[np.minimum(first, n - 1)] - rows.time
            counts = own & (rose == up) & (first < rows.end) & (lag <= 3_600_000_000)
            followed[:, follower] += np.bincount(book[counts], minlength=size[0])
            lags[:, follower] += np.bincount(book[counts], lag[counts] / 1e6, minlength=size[0])
        leader, follower = np.nonzero((shared + followed) * (1 - np.eye(size[0], dtype="int64")))
        # who else quotes a game that was cut is known only when its hours are put together
        part, alone = np.nonzero(quoted * ~whole[:, None])
        none = np.zeros(len(part), dtype="int64")
        followers = pa.concat_arrays([rows.books.take(pa.array(follower)), pa.nulls(len(part), rows.books.type)])
        table = rows.table.select(keys).take(np.append(np.zeros(len(leader), dtype="int64"), starts[part]))
        for name, column in (
                ("leader", rows.books.take(pa.array(np.append(leader, alone)))), ("follower", followers),
                ("moves", pa.array(np.append(shared[leader, follower], moves[part, alone]))),
                ("followed", pa.array(np.append(followed[leader, follower], none))),
                ("lag", pa.array(np.append(lags[leader, follower], none)))):
            table = table.append_column(name, column)
        return table

    schema = StructType([changes.schema[k] for k in keys])
    for name, kind in (("leader", StringType()), ("follower", StringType()), ("moves", LongType()),
                       ("followed", LongType()), ("lag", DoubleType())):
        schema = schema.add(name, kind)
    path = scratch_dir(spark, "book-moves")
    follow(changes, [*keys, "slot"], answers, schema).write.parquet(path)
    found = spark.read.parquet(path)

    books = found.where(F.col("follower").isNull()).groupBy(*keys, "leader").agg(F.sum("moves").alias("moves"))
    in_cut_games = (books.groupBy(*keys).agg(F.collect_list(F.struct("leader", "moves")).alias("_books"))
                    .select("_books", F.inline("_books"))
                    .select("leader", F.explode("_books.leader").alias("follower"), "moves",
                            F.lit(0).cast("long").alias("followed"), F.lit(0.0).alias("lag"))
                    .where("leader <> follower"))
    pairs = found.where(F.col("follower").isNotNull()).select(*in_cut_games.columns).unionByName(in_cut_games)
    return (pairs.groupBy("leader", "follower").agg(*[F.sum(c).alias(c) for c in ("moves", "followed", "lag")])
            .where("moves > 0")
            .select("leader", "follower", "moves", "followed",
                    (F.col("followed") / F.col("moves")).alias("follow_rate"),
                    F.when(F.col("followed") > 0, F.col("lag") / F.col("followed")).alias("mean_lag_s")))


def _joined(runs: DataFrame, keys: Sequence[str], gap: Column) -> DataFrame:
    """Runs that start at most ``gap`` after the end of the ones before, made into one."""
    in_time = Window.partitionBy(*keys).orderBy("start_at", "end_at")
    before = F.max("end_at").over(in_time.rowsBetween(Window.unboundedPreceding, -1))
    return (runs.withColumn("_new", F.coalesce(F.col("start_at") > before + gap, F.lit(True)).cast("int"))
            .withColumn("_run", F.sum("_new").over(in_time))
            .groupBy(*keys, "_run")
            .agg(F.min("start_at").alias("start_at"), F.max("end_at").alias("end_at"),
                 F.sum("hot_moves").alias("hot_moves"), F.max("max_books").alias("max_books"))
            .drop("_run"))


def steam_moves(quotes: DataFrame, keys: Sequence[str], books: int = 3, minutes: int = 10,
                busy: int = BUSY) -> DataFrame:
    """Spans in which several books moved a matchup's spread to the same side.

    A move is hot when at least ``books`` books, its own included, moved that
    way in the ``minutes`` up to it.  Hot moves at most ``minutes`` apart form
    one steam move.  ``side`` is the side the books made the stronger favourite.
    """
    side = [*keys, "side"]
    span = _seconds(minutes * 60)
    moves = spread_changes(quotes, keys, busy).where(F.col("rose").isNotNull()).select(
        *side[:-1], F.when(F.col("rose"), "away").otherwise("home").alias("side"), "book", "quoted_at")
    # every hour also gets the moves that still count when it begins
    hours = F.array_distinct(F.array(hour_of("quoted_at"), hour_of(F.col("quoted_at") + span)))
    placed = moves.select("*", F.explode(hours).alias("hour"))

    # a book counts from its move until `minutes` after it; moves within that time prolong it
    in_hour = Window.partitionBy(*side, "hour", "book").orderBy("quoted_at")
    starts = F.coalesce(F.lag("quoted_at").over(in_hour) + span < F.col("quoted_at"), F.lit(True))
    ends = F.coalesce(F.lead("quoted_at").over(in_hour) > F.col("quoted_at") + span, F.lit(True))
    steps = placed.withColumns({"_starts": starts, "_ends": ends}).select(*side, "hour", F.inline(F.array(
        F.struct(F.col("quoted_at").alias("at"), F.col("_starts").cast("int").alias("step"),
                 F.lit(True).alias("is_move")),
        F.struct((F.col("quoted_at") + span + _seconds(0.000001)).alias("at"),
                 (-F.col("_ends").cast("int")).alias("step"), F.lit(False).alias("is_move")))))
    counted = F.sum("step").over(Window.partitionBy(*side, "hour").orderBy("at")
                                 .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    hot = (steps.withColumn("max_books", counted)
           .where(F.col("is_move") & (hour_of("at") == F.col("hour")) & (F.col("max_books") >= books))
           .select(*side, "hour", F.col("at").alias("start_at"), F.col("at").alias("end_at"),
                   F.lit(1).alias("hot_moves"), "max_books"))
    in_hours = _joined(hot, [*side, "hour"], span).drop("hour")
    return _joined(in_hours, side, span)
