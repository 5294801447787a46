"""Row filters and per-game derived columns.

Each function is a narrow transformation (no shuffle), so a chain of them
fuses into one generated stage over the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import DOME_STADIUMS, REGULAR_SEASON


def regular_season(games: DataFrame, game_type: str = REGULAR_SEASON) -> DataFrame:
    """Rows whose ``game_type`` is exactly ``REG``; case and blanks matter.

    Without a ``game_type`` column nothing is filtered.
    """
    if "game_type" not in games.columns:
        return games
    return games.where(F.col("game_type") == F.lit(game_type))


def played(games: DataFrame) -> DataFrame:
    """Rows with both scores known, whatever the game type."""
    return games.where(F.col("home_score").isNotNull() & F.col("away_score").isNotNull())


def normalised_regular_season(games: DataFrame) -> DataFrame:
    """Played regular-season rows with a season, game type compared after
    trimming blanks and upper-casing (``reg`` and `` REG`` count)."""
    return played(games.where(
        F.col("season").isNotNull()
        & (F.upper(F.trim(F.col("game_type"))) == F.lit(REGULAR_SEASON))))


def point_diff(home: str = "home_score", away: str = "away_score") -> Column:
    return F.col(home) - F.col(away)


def _flag(cond: Column) -> Column:
    return F.when(cond, F.lit(1)).otherwise(F.lit(0))


def with_outcomes(games: DataFrame) -> DataFrame:
    """Add margin, total and the three outcome flags.

    ``point_diff`` and ``total_points`` are NULL when either score is; the
    flags are never NULL, so an unplayed game has all three at 0.
    """
    pd_ = point_diff()
    return games.withColumns({
        "point_diff": pd_,
        "total_points": F.col("home_score") + F.col("away_score"),
        "home_win": _flag(pd_ > 0),
        "home_loss": _flag(pd_ < 0),
        "home_tie": _flag(pd_ == 0),
    })


def dome_flag(stadium: Column, dome_ids: Iterable[str] = DOME_STADIUMS) -> Column:
    """True when the venue id is exactly one of ``dome_ids``; NULL gives false."""
    return F.coalesce(stadium.isin(list(dome_ids)), F.lit(False))


def with_dome_flag(games: DataFrame, dome_ids: Iterable[str] = DOME_STADIUMS) -> DataFrame:
    """Add ``is_dome``; without a ``stadium_id`` column every game is outdoors."""
    if "stadium_id" not in games.columns:
        return games.withColumn("is_dome", F.lit(False))
    return games.withColumn("is_dome", dome_flag(F.col("stadium_id"), dome_ids))
