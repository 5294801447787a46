"""Quotes whose spread strays from what the other sportsbooks offer."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, LongType, StructType

from ..sources.lines import MATCHUP
from .standing import BUSY, Timeline, follow, in_slots


def outlier_quotes(quotes: DataFrame, points: float = 3.0, busy: int = BUSY) -> DataFrame:
    """Quotes more than ``points`` away from the median of the other books' spreads.

    The other books' spreads are those standing when the quote was set.  A book
    whose standing quote has no spread is left out, and so is a quote that no
    other book can be compared with.  Rows with the same quote_id are copies and
    count once.  For ``busy`` see :func:`in_slots`.
    """
    kept = ["quote_id", "book", *MATCHUP, "quoted_at", "home_spread"]
    rows = in_slots(quotes, MATCHUP, ["home_spread"], busy).distinct()

    def stray(quotes: Timeline) -> pa.Table:
        spread = quotes.numbers("home_spread")
        asked = np.flatnonzero(quotes.table["own"].to_numpy() & ~np.isnan(spread))
        others = np.full((len(quotes.books), len(asked)), np.nan)
        for book in range(len(quotes.books)):
            row, found = (x[asked] for x in quotes.standing(book))
            others[book] = np.where(found & (quotes.book[asked] != book), spread[row], np.nan)
        others.sort(axis=0)  # NaN comes last
        n = np.count_nonzero(~np.isnan(others), axis=0)
        at = np.arange(len(asked))
        market = (others[np.maximum(n - 1, 0) // 2, at] + others[n // 2, at]) / 2
        gap = spread[asked] - market
        out = np.abs(gap) > points
        table = quotes.table.select(kept).take(asked[out])
        for name, column in (("market_spread", market), ("gap", gap), ("n_books", n.astype("int64"))):
            table = table.append_column(name, pa.array(column[out]))
        return table

    schema = StructType([rows.schema[c] for c in kept]).add("market_spread", DoubleType()).add(
        "gap", DoubleType()).add("n_books", LongType())
    return follow(rows, [*MATCHUP, "slot"], stray, schema)
