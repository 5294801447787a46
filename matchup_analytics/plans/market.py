"""Market jobs over the quote feed: closing lines, consensus, movement,
results against the spread and totals, implied probabilities, feed quality,
and approximate summaries.

Per-(game, book) picks such as "the last pre-game quote" are reductions of
a struct ordered by time (``max``/``min`` of ``struct(quoted_at, quote_id,
...)``), not window row numbers: the aggregate is partial on the map side,
so the heavily quoted games never pile up in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, StructType

from ..config import MODEL_FEATURES, PUBLISHED_MARGIN_WEIGHTS
from ..functions.scoring import implied_probability, linear_score
from ..operators.games import normalised_regular_season
from ..operators.metrics import regression_metrics
from ..operators.models import fit_least_squares
from ..operators.picks import score_games
from ..operators.standing import BUSY, Timeline, follow, in_slots
from ..sources.games import ingest_games, latest_games
from ..sources.lines import (MATCHUP, QUOTE_COLUMNS, before_gameday, distinct_quotes, game_links, matchup_games,
                             normalise_team, per_day, validated_quotes, with_lateness)
from ..sources.tables import read_table
from ..session import scratch_dir, small_side
from .backtest import training_rows
from .features import features_of
from .picks import score_all_games

_PRICE_FIELDS = ("home_spread", "total_line", "home_moneyline", "away_moneyline")


def quotes_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validated quotes of a data folder (one row per quote_id)."""
    return validated_quotes(read_table(spark, data_dir, "lines"), ingest_games(spark, data_dir))


def closing_of(lines: DataFrame, games: DataFrame) -> DataFrame:
    """Each book's last pre-game spread quote per game (latest quoted_at,
    then highest quote_id)."""
    latest = F.max(F.struct("quoted_at", "quote_id", *_PRICE_FIELDS)).alias("_q")
    daily = per_day(lines.where(F.col("home_spread").isNotNull()), latest)
    last = before_gameday(daily, games).groupBy("game_id", "book").agg(F.max("_q").alias("_q"))
    return last.select("game_id", "book", "_q.quote_id", *[f"_q.{c}" for c in _PRICE_FIELDS],
                       "_q.quoted_at")


def consensus_of(closing: DataFrame) -> DataFrame:
    """Per game: number of books and the exact median, min and max spread."""
    return closing.groupBy("game_id").agg(
        F.count(F.lit(1)).alias("n_books"), F.median("home_spread").alias("median_spread"),
        F.min("home_spread").alias("min_spread"), F.max("home_spread").alias("max_spread"))


def played_latest(games: DataFrame) -> DataFrame:
    latest = latest_games(games)
    return latest.where(F.col("home_score").isNotNull() & F.col("away_score").isNotNull())


def ats_of(games: DataFrame, consensus: DataFrame) -> DataFrame:
    """Home result against the consensus closing spread, per played game."""
    played = played_latest(games)
    joined = played.join(consensus.select("game_id", "median_spread"), "game_id")
    margin = F.col("home_score") - F.col("away_score")
    ats = margin + F.col("median_spread")
    return joined.select(
        "game_id", "season", "home_team", "away_team", margin.alias("point_diff"),
        "median_spread", ats.alias("ats_margin"),
        F.when(ats > 0, F.lit("home")).when(ats < 0, F.lit("away")).otherwise(F.lit("push"))
        .alias("result"))


# ---------------------------------------------------------------------------
# Jobs over a data folder.


def ingest_lines(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validated quotes; written with unmatched quotes also written apart."""
    quotes = quotes_of(spark, data_dir).drop("gameday")
    target = out_dir or scratch_dir(spark, "quotes")
    quotes.write.mode("overwrite").partitionBy("season").parquet(f"{target}/validated")
    written = spark.read.parquet(f"{target}/validated").select(*quotes.columns)
    written.where(F.col("game_id").isNull()).write.mode("overwrite").parquet(f"{target}/unmatched")
    return written


def closing_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sportsbook's last pre-game spread quote for every game."""
    return closing_of(read_table(spark, data_dir, "lines"), ingest_games(spark, data_dir))


def consensus_closing_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Market consensus closing spread per game."""
    return consensus_of(closing_lines(spark, data_dir))


def open_close_of(lines: DataFrame, games: DataFrame) -> DataFrame:
    """Each book's first and last pre-game spread per game, and its quote count.

    First and last are by (quoted_at, quote_id), so the last is the closing
    spread of ``closing_of``.
    """
    quote = F.struct("quoted_at", "quote_id", "home_spread")
    daily = per_day(distinct_quotes(lines).where(F.col("home_spread").isNotNull()),
                    F.min(quote).alias("_open"), F.max(quote).alias("_close"),
                    F.count(F.lit(1)).alias("_n"))
    agg = before_gameday(daily, games).groupBy("game_id", "book").agg(
        F.min("_open").alias("_open"), F.max("_close").alias("_close"),
        F.sum("_n").alias("n_quotes"))
    return agg.select("game_id", "book", F.col("_open.home_spread").alias("open_spread"),
                      F.col("_close.home_spread").alias("close_spread"), "n_quotes")


def line_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Opening and closing pre-game spread of each book per game."""
    moves = open_close_of(read_table(spark, data_dir, "lines"), ingest_games(spark, data_dir))
    return moves.select("game_id", "book", "open_spread", "close_spread",
                        (F.col("close_spread") - F.col("open_spread")).alias("movement"),
                        "n_quotes")


def closing_line_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """How close each book's opening lines sit to the market's consensus close,
    and how much of the gap its own moves close before the game.

    Per game the consensus close is the exact median of the books' closing
    spreads (as in ``consensus_closing_spread``).  A book's opening gap is
    |open - consensus| and its closing gap |close - consensus|; a book that
    opens near where the market settles is sharp, one that has to move a lot
    is following.  After the per-(game, book) reduction a game has at most
    one row per book, so the median is a window over a handful of rows per
    game, even for the most heavily quoted game.
    """
    moves = open_close_of(read_table(spark, data_dir, "lines"), ingest_games(spark, data_dir))
    consensus = F.median("close_spread").over(Window.partitionBy("game_id"))
    gaps = moves.withColumn("_consensus", consensus).select(
        "game_id", "book",
        F.abs(F.col("open_spread") - F.col("_consensus")).alias("open_gap"),
        F.abs(F.col("close_spread") - F.col("_consensus")).alias("close_gap"))
    return gaps.groupBy("book").agg(
        F.count(F.lit(1)).alias("games"),
        F.avg("open_gap").alias("mean_open_gap"),
        F.avg("close_gap").alias("mean_close_gap"),
        F.avg(F.col("open_gap") - F.col("close_gap")).alias("mean_gap_closed"),
        F.sum(F.when(F.col("close_gap") < F.col("open_gap"), 1).otherwise(0)).cast("long")
        .alias("moved_toward"),
        F.sum(F.when(F.col("close_gap") > F.col("open_gap"), 1).otherwise(0)).cast("long")
        .alias("moved_away"),
        F.sum(F.when(F.col("open_gap") == 0, 1).otherwise(0)).cast("long")
        .alias("opened_at_consensus"))


def ats_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the home side covered the consensus closing spread."""
    games = ingest_games(spark, data_dir)
    consensus = consensus_of(closing_of(read_table(spark, data_dir, "lines"), games))
    return ats_of(games, consensus)


def team_ats_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each team's record against the spread per season."""
    ats = ats_results(spark, data_dir).where(F.col("season").isNotNull())
    sides = ats.select("season", F.inline(F.array(
        F.struct(F.col("home_team").alias("team"), F.lit("home").alias("side"), "result"),
        F.struct(F.col("away_team").alias("team"), F.lit("away").alias("side"), "result"))))
    won = F.col("result") == F.col("side")
    push = F.col("result") == "push"
    out = sides.groupBy("season", "team").agg(
        F.sum(F.when(won, 1).otherwise(0)).cast("long").alias("covers"),
        F.sum(F.when(~won & ~push, 1).otherwise(0)).cast("long").alias("fails"),
        F.sum(F.when(push, 1).otherwise(0)).cast("long").alias("pushes"))
    decided = F.col("covers") + F.col("fails")
    return out.withColumn("cover_rate", F.when(decided > 0, F.col("covers") / decided))


def totals_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each game went over or under the consensus closing total."""
    games = ingest_games(spark, data_dir)
    closing = closing_of(read_table(spark, data_dir, "lines"), games)
    med = (closing.where(F.col("total_line").isNotNull()).groupBy("game_id")
           .agg(F.median("total_line").alias("total_line_median")))
    played = played_latest(games).join(med, "game_id")
    total = F.col("home_score") + F.col("away_score")
    return played.select(
        "game_id", total.alias("total_points"), "total_line_median",
        F.when(total > F.col("total_line_median"), F.lit("over"))
        .when(total < F.col("total_line_median"), F.lit("under")).otherwise(F.lit("push"))
        .alias("result"))


def moneyline_implied_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """No-vig home-win probability implied by each book's closing prices."""
    closing = closing_lines(spark, data_dir).where(
        F.col("home_moneyline").isNotNull() & F.col("away_moneyline").isNotNull())
    ph = implied_probability(F.col("home_moneyline"))
    pa = implied_probability(F.col("away_moneyline"))
    return closing.select("game_id", "book", ph.alias("p_home_raw"), pa.alias("p_away_raw")) \
        .withColumns({
            "overround": F.col("p_home_raw") + F.col("p_away_raw") - F.lit(1.0),
            "p_home": F.col("p_home_raw") / (F.col("p_home_raw") + F.col("p_away_raw")),
        })


def market_vs_model_backtest(spark: SparkSession, data_dir: str, threshold: float = 3.0) -> DataFrame:
    """Against-the-spread results of betting where the published-weight model
    disagrees with the market by more than ``threshold`` points."""
    ats = ats_results(spark, data_dir)
    model = score_all_games(spark, data_dir).groupBy("game_id").agg(
        F.avg("model_spread").alias("model_spread"))
    edge = F.col("model_spread") + F.col("median_spread")
    bets = (ats.join(model, "game_id")
            .withColumn("bet", F.when(edge > threshold, F.lit("home"))
                        .when(edge < -threshold, F.lit("away")))
            .where(F.col("bet").isNotNull()))
    out = bets.groupBy("season").agg(
        F.count(F.lit(1)).alias("bets"),
        F.sum(F.when(F.col("result") == F.col("bet"), 1).otherwise(0)).cast("long").alias("wins"),
        F.sum(F.when((F.col("result") != F.col("bet")) & (F.col("result") != "push"), 1)
              .otherwise(0)).cast("long").alias("losses"),
        F.sum(F.when(F.col("result") == "push", 1).otherwise(0)).cast("long").alias("pushes"))
    decided = F.col("wins") + F.col("losses")
    return out.withColumn("win_rate", F.when(decided > 0, F.col("wins") / decided))


def _runs(totals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Neighbouring rows with the same ``is_open``, joined into one."""
    in_time = Window.partitionBy(*keys).orderBy("start_at")
    turns = F.coalesce(F.col("is_open") != F.lag("is_open").over(in_time), F.lit(True))
    return (totals.withColumn("_turn", turns.cast("int"))
            .withColumn("_run", F.sum("_turn").over(in_time))
            .groupBy(*keys, "_run", "is_open")
            .agg(F.min("start_at").alias("start_at"), F.min("min_total").alias("min_total")))


def price_windows(quotes: DataFrame, busy: int = BUSY, games: DataFrame | None = None) -> DataFrame:
    """Spans in which the books' best prices guaranteed a profit whichever side won.

    ``quotes`` are linked quotes from before the gameday, or the quotes of matchups if
    ``games`` are given (see :func:`pre_game_quotes`).  The lowest implied
    probabilities of the two sides are added up after every quote; below 1,
    stakes on both sides return more than they cost.  Runs are joined where a game's
    quotes lie, so few rows of a heavily quoted game meet.  For ``busy`` see
    :func:`in_slots`.
    """
    game = ["game_id", "gameday"]
    priced = F.col("home_moneyline").isNotNull() & F.col("away_moneyline").isNotNull()
    keys = game if games is None else MATCHUP
    rows = in_slots(quotes.select(
        *keys, "book", "quoted_at", "quote_id",
        F.when(priced, implied_probability(F.col("home_moneyline"))).alias("home"),
        F.when(priced, implied_probability(F.col("away_moneyline"))).alias("away")),
        keys, ["home", "away"], busy, games)

    def runs(quotes: Timeline) -> pa.Table:
        best = {}
        for side in ("home", "away"):
            chance = quotes.numbers(side)
            best[side] = np.full(len(chance), np.nan)
            for book in range(len(quotes.books)):
                row, found = quotes.standing(book)
                best[side] = np.fmin(best[side], np.where(found, chance[row], np.nan))
        moments = np.flatnonzero((quotes.upto == quotes.rows) & quotes.table["own"].to_numpy())
        total = (best["home"] + best["away"])[moments]
        is_open, start = total < 1 - 1e-9, quotes.start[moments]
        turns = np.flatnonzero(np.append(True, (np.diff(start) != 0) | (np.diff(is_open) != 0))[:len(moments)])
        lowest = np.fmin.reduceat(total, turns) if len(turns) else total
        table = quotes.table.select([*game, "quoted_at"]).take(moments[turns])
        return table.append_column("is_open", pa.array(is_open[turns])).append_column("min_total", pa.array(lowest))

    schema = StructType([rows.schema[c] for c in game]).add("start_at", rows.schema["quoted_at"].dataType).add(
        "is_open", BooleanType()).add("min_total", DoubleType())
    spans = _runs(follow(rows, [*game, "slot"], runs, schema), game)
    next_start = F.lead("start_at").over(Window.partitionBy(*game).orderBy("start_at"))
    end = F.coalesce(next_start, F.col("gameday").cast("timestamp_ntz"))
    return spans.withColumn("end_at", end).where("is_open").select(
        "game_id", "start_at", "end_at", "min_total", (1 / F.col("min_total") - 1).alias("max_return"))


def pre_game_quotes(lines: DataFrame, games: DataFrame, values: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Quotes with the ``values`` by matchup, and each matchup's game and gameday.

    :func:`in_slots` brings the two together and keeps the quotes set before the
    gameday.  A game delivered under several matchups goes by the first of them in both.
    """
    known = matchup_games(games).groupBy("game_id").agg(F.collect_list(F.struct(*MATCHUP)).alias("_all"))
    # corrections seldom change a game's teams or week
    renamed = small_side(known.where(F.size("_all") > 1).select(F.array_min("_all").alias("_first"), F.inline("_all")))
    quotes = lines.select("quote_id", "book", "season", "week", *[
        normalise_team(F.col(c)).alias(c) for c in ("home_team", "away_team")], *values, "quoted_at")
    quotes = quotes.join(renamed, list(MATCHUP), "left").select("quote_id", "book", *[
        F.coalesce(f"_first.{c}", c).alias(c) for c in MATCHUP], *values, "quoted_at")
    links = game_links(games).join(renamed, list(MATCHUP), "left").where(
        F.col("_first").isNull() | (F.col("_first") == F.struct(*MATCHUP)))
    return quotes, links.select(*MATCHUP, "game_id", "gameday")


def arbitrage_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every span of time before a game in which betting both sides could not lose."""
    quotes, games = pre_game_quotes(read_table(spark, data_dir, "lines"), ingest_games(spark, data_dir),
                                    ["home_moneyline", "away_moneyline"])
    return price_windows(quotes, games=games)


def blend_model_with_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Margin models on form, on the closing market and on both, compared.

    If form adds to what the market knows, the model on both beats the market
    alone on the holdout season.  The market's input is the home margin its
    consensus closing spread expects.  Form uses earlier games only.
    """
    games = ingest_games(spark, data_dir)
    closing = consensus_of(closing_of(read_table(spark, data_dir, "lines"), games)).select(
        "game_id", (-F.col("median_spread")).alias("market"))
    path = scratch_dir(spark, "market-blend")
    (training_rows(features_of(spark, data_dir, include_current=False)).join(closing, "game_id")
     .select("split", "point_diff", *MODEL_FEATURES, "market").write.parquet(path))
    rows = spark.read.parquet(path)
    train = {"train": F.col("split") == "train"}
    sets = {"form": MODEL_FEATURES, "market": ("market",), "both": (*MODEL_FEATURES, "market")}
    fits = {name: fit_least_squares(rows, "point_diff", inputs, train)["train"]
            for name, inputs in sets.items()}
    scored = rows.select("split", "point_diff", F.inline(F.array(*[
        F.struct(F.lit(name).alias("input_set"),
                 linear_score(fit.coefficients, fit.intercept).alias("_pred"),
                 F.lit(fit.coefficients.get("market")).cast("double").alias("market_weight"))
        for name, fit in fits.items()])))
    by_split = regression_metrics(scored, "point_diff", "_pred", ("input_set", "market_weight", "split"))

    def of(split: str, value: str) -> Column:
        return F.max(F.when(F.col("split") == split, F.col(value)))

    return by_split.groupBy("input_set", "market_weight").agg(
        of("train", "n").alias("n_train"), F.coalesce(of("valid", "n"), F.lit(0)).alias("n_valid"),
        of("train", "mae").alias("train_mae"), of("valid", "mae").alias("valid_mae"),
        of("train", "r2").alias("train_r2"), of("valid", "r2").alias("valid_r2")).select(
        "input_set", "n_train", "n_valid", "train_mae", "valid_mae", "train_r2", "valid_r2",
        "market_weight")


def win_payout(moneyline: Column) -> Column:
    """Profit per unit staked on a winning bet at an American price.

    An underdog's price m > 0 pays m / 100; a favourite's price m < 0 pays
    100 / -m.  A price of 0 is not a price and gives NULL.
    """
    m = moneyline.cast("double")
    return F.when(m > 0, m / F.lit(100.0)).when(m < 0, F.lit(100.0) / -m)


def pick_roi_by_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return on staking one unit on the model's side of every played game at
    each book's closing moneyline, per season and book.

    The model's side is HOME when the game's mean published-weight spread
    is at least 0 (home-win probability at least one half), else AWAY.  The
    spread is computed from leak-free features (form from each team's
    earlier games only): the published features fold the game's own result
    into its form, which a bettor could not know and which would make any
    staking plan look profitable.  The
    price is the moneyline on that side in the book's closing quote (games
    whose closing quote has no price on the side are not bet).  A win earns
    the price's payout, a loss costs the stake and a tie returns it.
    """
    games = ingest_games(spark, data_dir)
    closing = closing_of(read_table(spark, data_dir, "lines"), games)
    features = features_of(spark, data_dir, include_current=False)
    model = score_games(features, PUBLISHED_MARGIN_WEIGHTS).groupBy("game_id").agg(
        F.avg("model_spread").alias("model_spread"))
    played = played_latest(games).select(
        "game_id", "season", (F.col("home_score") - F.col("away_score")).alias("_margin"))
    home = F.col("model_spread") >= 0
    bets = (closing.join(model, "game_id").join(played, "game_id")
            .select("season", "book", "_margin", home.alias("_home"),
                    win_payout(F.when(home, F.col("home_moneyline"))
                               .otherwise(F.col("away_moneyline"))).alias("_payout"))
            .where(F.col("_payout").isNotNull()))
    won = F.when(F.col("_home"), F.col("_margin") > 0).otherwise(F.col("_margin") < 0)
    lost = F.when(F.col("_home"), F.col("_margin") < 0).otherwise(F.col("_margin") > 0)
    units = F.when(won, F.col("_payout")).when(lost, F.lit(-1.0)).otherwise(F.lit(0.0))
    out = bets.groupBy("season", "book").agg(
        F.count(F.lit(1)).alias("bets"),
        F.sum(F.when(won, 1).otherwise(0)).cast("long").alias("wins"),
        F.sum(F.when(lost, 1).otherwise(0)).cast("long").alias("losses"),
        F.sum(F.when(F.col("_margin") == 0, 1).otherwise(0)).cast("long").alias("pushes"),
        F.sum(units).alias("units"))
    return out.withColumn("roi", F.col("units") / F.col("bets"))


def book_feed_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-book quality of the quote feed: repeats, lateness, unmatched and
    reversed matchups, and quotes set after the game's day.

    Copies are counted while they are removed, and the counts are summed per
    matchup, book and day before they meet the games.
    """
    games = ingest_games(spark, data_dir)
    quotes = (read_table(spark, data_dir, "lines").groupBy(*QUOTE_COLUMNS)
              .agg(F.count(F.lit(1)).alias("_copies")))
    daily = per_day(with_lateness(quotes), F.sum("_copies").alias("_rows"),
                    F.count(F.lit(1)).alias("_quotes"), F.count_if("is_late").alias("_late"))
    links = game_links(games)
    exchanged = links.select("season", "week", F.col("home_team").alias("away_team"),
                             F.col("away_team").alias("home_team"), F.lit(True).alias("_exchanged"))
    linked = daily.join(links, list(MATCHUP), "left").join(exchanged, list(MATCHUP), "left")

    def total(count: str, where: Column | None = None) -> Column:
        value = F.col(count) if where is None else F.when(where, F.col(count)).otherwise(0)
        return F.sum(value)

    unmatched = F.col("game_id").isNull()
    return linked.groupBy("book").agg(
        total("_rows").alias("rows"), total("_quotes").alias("quotes"),
        (total("_rows") - total("_quotes")).alias("redelivered"), total("_late").alias("late"),
        total("_quotes", unmatched).alias("unmatched"),
        total("_quotes", unmatched & F.col("_exchanged")).alias("reversed"),
        total("_quotes", ~unmatched & (F.col("quote_day") > F.col("gameday")))
        .alias("after_gameday"))


def book_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quote volume and distinct matchups per sportsbook and season."""
    quotes = distinct_quotes(read_table(spark, data_dir, "lines"))
    out = quotes.groupBy("book", "season").agg(
        F.count(F.lit(1)).alias("quotes"),
        F.count_distinct("week", "home_team", "away_team").alias("matchups"))
    return out.withColumn("quotes_per_matchup", F.col("quotes") / F.col("matchups"))


# ---------------------------------------------------------------------------
# Approximate and heavy-hitter summaries.


def approx_spread_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles of quoted spreads per season (exact counts).

    ``percentile_approx`` keeps a mergeable quantile summary per group whose
    rank error is at most n / ``accuracy``.
    """
    quotes = distinct_quotes(read_table(spark, data_dir, "lines")).where(
        F.col("home_spread").isNotNull())
    out = quotes.groupBy("season").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("home_spread", [0.25, 0.5, 0.75], accuracy).alias("_q"))
    return out.select("season", "n", F.col("_q")[0].alias("p25"), F.col("_q")[1].alias("p50"),
                      F.col("_q")[2].alias("p75"))


def approx_matchups_per_book(spark: SparkSession, data_dir: str, rsd: float = 0.005) -> DataFrame:
    """HyperLogLog estimate of the distinct matchups each book quoted."""
    lines = read_table(spark, data_dir, "lines")
    key = F.xxhash64(F.col("season"), F.col("week"), normalise_team(F.col("home_team")),
                     normalise_team(F.col("away_team")))
    return lines.groupBy("book").agg(F.approx_count_distinct(key, rsd).alias("matchups"))


def heavy_hitter_matchups(spark: SparkSession, data_dir: str, share: float = 0.01) -> DataFrame:
    """Matchups with at least ``share`` of all raw quote rows, counted exactly.

    The per-matchup count is a partial aggregate, so even the hottest
    matchup is pre-counted in every task before the shuffle; at most
    ``1 / share`` matchups qualify.
    """
    lines = read_table(spark, data_dir, "lines")
    total = lines.count()
    norm = lines.select("season", "week", normalise_team(F.col("home_team")).alias("home_team"),
                        normalise_team(F.col("away_team")).alias("away_team"))
    counts = norm.groupBy(*MATCHUP).agg(F.count(F.lit(1)).alias("rows"))
    return (counts.where(F.col("rows") >= F.lit(share * total))
            .withColumn("share", F.col("rows") / F.lit(float(max(total, 1)))))


def approx_season_weather_medians(spark: SparkSession, data_dir: str,
                                  accuracy: int = 10_000) -> DataFrame:
    """Approximate per-season medians of observed temperature and wind."""
    games = ingest_games(spark, data_dir).where(
        (F.col("game_type") == "REG") & F.col("season").isNotNull())
    return games.groupBy("season").agg(
        F.percentile_approx("temp", 0.5, accuracy).alias("temp_median"),
        F.percentile_approx("wind", 0.5, accuracy).alias("wind_median"))


def regular_played_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest version of each played regular-season game with a season."""
    return normalised_regular_season(latest_games(ingest_games(spark, data_dir)))
