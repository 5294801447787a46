"""The sportsbook quote feed: de-duplication, normalisation and game links.

Quotes are re-delivered under the same ``quote_id`` (exact copies), some
team codes arrive lower-case or with blanks, and a few list the matchup the
other way round.  A validated quote keeps one row per ``quote_id``, has
normalised team codes, and carries the ``game_id`` of the game it prices.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.joins import hot_keys, split_hot_join
from .games import latest_games

MATCHUP = ("season", "week", "home_team", "away_team")

QUOTE_COLUMNS = ("quote_id", "book", "season", "week", "home_team", "away_team",
                 "home_spread", "total_line", "home_moneyline", "away_moneyline",
                 "quoted_at", "received_at")


def normalise_team(c: Column) -> Column:
    """Team code with surrounding blanks removed, upper-cased."""
    return F.upper(F.trim(c))


def distinct_quotes(lines: DataFrame) -> DataFrame:
    """One row per quote_id with normalised team codes.

    Rows sharing a quote_id are copies (equal in every column), so a
    distinct over the feed's columns keeps exactly one row per quote_id.
    It runs as a hash aggregate with a map-side partial step, so a quote
    re-sent many times costs one row per task before the shuffle.
    """
    return (lines.select(*QUOTE_COLUMNS).distinct()
            .withColumns({"home_team": normalise_team(F.col("home_team")),
                          "away_team": normalise_team(F.col("away_team"))}))


def matchup_games(games: DataFrame) -> DataFrame:
    """Matchup key -> game_id, for every matchup under which a game was delivered."""
    return (games.where(F.col("season").isNotNull() & F.col("week").isNotNull())
            .groupBy(*MATCHUP).agg(F.min("game_id").alias("game_id")))


def game_links(games: DataFrame) -> DataFrame:
    """Matchup key -> game_id, and the gameday of the game's latest version.

    Any delivered row of a game links its matchup (values used as they are);
    the gameday comes from the latest delivery of that game.  One row per
    matchup key.
    """
    days = latest_games(games).select("game_id", "gameday")
    return matchup_games(games).join(days, "game_id", "left")


def hot_matchups(lines: DataFrame, share: float = 0.01) -> DataFrame | None:
    """Matchups holding at least ``share`` of the raw quote rows.

    Counted on the four key columns of the raw feed (the scan reads nothing
    else); re-deliveries only add to a matchup's count, which is harmless
    for deciding which keys to join by broadcast.
    """
    keys = lines.select("season", "week", normalise_team(F.col("home_team")).alias("home_team"),
                        normalise_team(F.col("away_team")).alias("away_team"))
    return hot_keys(keys, list(MATCHUP), share)


def link_quotes(quotes: DataFrame, links: DataFrame, hot: DataFrame | None = None,
                hot_share: float = 0.01) -> DataFrame:
    """Attach game_id and gameday to each quote by its matchup key.

    A matchup drawing a large share of all quotes would make a shuffle join
    unbalanced, so hot matchups are joined by broadcast (see
    ``split_hot_join``); ``links`` has one row per matchup key, so the
    broadcast part holds at most one row per hot matchup.  A reversed
    matchup does not match.
    """
    return split_hot_join(quotes, links, list(MATCHUP), "left", share=hot_share, hot=hot,
                          right_unique=True)


def with_lateness(quotes: DataFrame, hours: int = 1) -> DataFrame:
    """``is_late``: delivered more than ``hours`` after the quote was set."""
    return quotes.withColumn(
        "is_late", F.col("received_at") > F.col("quoted_at") + F.expr(f"INTERVAL {hours} HOURS"))


def validated_quotes(lines: DataFrame, games: DataFrame) -> DataFrame:
    """Distinct quotes with normalised teams, game link, gameday and lateness.

    Every quote gets its game, so this joins the whole feed.  Matchups drawing
    a large share of it are joined by broadcast (see :func:`link_quotes`).
    Jobs that need only sums or extremes reduce the feed with :func:`per_day`
    and join the result instead.
    """
    quotes, links = distinct_quotes(lines), game_links(games)
    hot = hot_matchups(lines)
    linked = (quotes.join(links, list(MATCHUP), "left") if hot is None
              else link_quotes(quotes, links, hot=hot))
    return with_lateness(linked).select(*QUOTE_COLUMNS, "game_id", "gameday", "is_late")


def per_day(quotes: DataFrame, *aggregates: Column) -> DataFrame:
    """Quotes reduced to one row per matchup, book and day they were set.

    Whether a quote came before its game's day depends on that day alone, so
    the reduced rows can be linked to games in place of the quotes.  The
    aggregate is partial on the map side: a matchup drawing much of the feed
    reaches the join as one row per book and day.
    """
    keys = [normalise_team(F.col(c)).alias(c) if c.endswith("_team") else F.col(c)
            for c in MATCHUP]
    return quotes.groupBy(*keys, "book", F.to_date("quoted_at").alias("quote_day")).agg(*aggregates)


def before_gameday(daily: DataFrame, games: DataFrame) -> DataFrame:
    """The daily rows of linked matchups from before the game's day."""
    return (daily.join(game_links(games), list(MATCHUP))
            .where(F.col("quote_day") < F.col("gameday")))
