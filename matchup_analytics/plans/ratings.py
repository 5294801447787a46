"""Team and player records: season records, strength of schedule, simple
ratings, head-to-head records, quarterback records and home advantage.

All of them start from the latest version of each played regular-season
game (game type compared after trimming and upper-casing).
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

from .features import filled_weather, team_form
from .market import played_latest, regular_played_games
from ..operators import chains, names, strength
from ..session import checkpoint_root, small_side
from ..sources.games import ingest_games, latest_games


def team_sides(games: DataFrame) -> DataFrame:
    """Two rows per game: each team's points for and against and opponent."""
    return games.select("game_id", "season", F.inline(F.array(
        F.struct(F.col("home_team").alias("team"), F.col("away_team").alias("opponent"),
                 F.col("home_score").alias("pf"), F.col("away_score").alias("pa")),
        F.struct(F.col("away_team").alias("team"), F.col("home_team").alias("opponent"),
                 F.col("away_score").alias("pf"), F.col("home_score").alias("pa")))))


def records_of(games: DataFrame) -> DataFrame:
    """Won-lost-tied record and points per (season, team)."""
    sides = team_sides(games)
    out = sides.groupBy("season", "team").agg(
        F.count(F.lit(1)).cast("int").alias("games"),
        F.sum(F.when(F.col("pf") > F.col("pa"), 1).otherwise(0)).cast("int").alias("wins"),
        F.sum(F.when(F.col("pf") < F.col("pa"), 1).otherwise(0)).cast("int").alias("losses"),
        F.sum(F.when(F.col("pf") == F.col("pa"), 1).otherwise(0)).cast("int").alias("ties"),
        F.sum("pf").alias("points_for"), F.sum("pa").alias("points_against"))
    return out.withColumn("win_pct", (F.col("wins") + F.col("ties") / 2) / F.col("games"))


def team_season_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Won-lost-tied record and points of each team per regular season."""
    return records_of(regular_played_games(spark, data_dir))


def strength_of_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean season win rate of each team's opponents (a repeat meeting counts twice)."""
    games = regular_played_games(spark, data_dir)
    sides = team_sides(games)
    rec = records_of(games).select(F.col("season").alias("_s"), F.col("team").alias("_opp"),
                                   F.col("win_pct").alias("_opp_pct"))
    joined = sides.join(rec, (sides["season"] == rec["_s"]) & (sides["opponent"] == rec["_opp"]),
                        "left")
    return joined.groupBy("season", "team").agg(
        F.count(F.lit(1)).cast("int").alias("games"), F.avg("_opp_pct").alias("sos"))


def schedule_components(edges: DataFrame) -> DataFrame:
    """Label each (season, team) with the smallest team code it is linked to.

    ``edges`` holds (season, a, b) pairs of teams that met.  Each round every
    team takes the smallest label among itself and its opponents, then jumps
    to its label's own label (pointer jumping), so the rounds grow with the
    logarithm of the longest shortest path in a season's schedule graph, not
    with the path itself.  Labels only ever decrease and are team codes of
    the same linked group, so the loop always ends, at the group's smallest
    code; there is no round limit.  Each round is a join, a grouped minimum
    and a join of the small label table; the labels are checkpointed every
    round so the lineage stays short, and the grouped minimum keeps each
    team's label of the previous round, so checking for change reads only
    the checkpoint.  The edges are reduced to distinct directed pairs (at
    most teams x teams per season) and checkpointed once, so no round
    computes them again from the games.
    """
    both = (edges.select("season", F.col("a").alias("src"), F.col("b").alias("dst"))
            .unionByName(edges.select("season", F.col("b").alias("src"), F.col("a").alias("dst")))
            .distinct().checkpoint())
    labels = both.select("season", F.col("src").alias("team")).distinct() \
        .withColumn("label", F.col("team"))
    while True:
        spread = (both.join(labels.withColumnRenamed("team", "src"), ["season", "src"])
                  .select("season", F.col("dst").alias("team"), "label",
                          F.lit(None).cast("string").alias("_old")))
        step = (labels.select("season", "team", "label", F.col("label").alias("_old"))
                .unionByName(spread).groupBy("season", "team")
                .agg(F.min("label").alias("label"), F.min("_old").alias("_old")))
        hops = step.select("season", F.col("team").alias("label"), F.col("label").alias("_hop"))
        new = (step.join(hops, ["season", "label"], "left")
               .select("season", "team",
                       F.least("label", F.coalesce("_hop", "label")).alias("label"),
                       "_old")).checkpoint()
        changed = new.where(F.col("label") != F.col("_old")).limit(1).count()
        labels = new.drop("_old")
        if changed == 0:
            return labels


def matchup_totals(games: DataFrame, keys: tuple[str, ...] = ("season",)) -> DataFrame:
    """Games and summed home margin per ``keys`` and (home_team, away_team).

    The ratings depend on the games only through these sums, so this
    map-side-combined aggregate is all the solver has to see: its size is
    bounded by the pairs of teams that met, whatever the number of games or
    re-sent copies.
    """
    return games.groupBy(*keys, "home_team", "away_team").agg(
        F.count(F.lit(1)).alias("n"), F.sum("margin").alias("margin_sum"))


def laplacian_ratings(home: np.ndarray, away: np.ndarray, n: np.ndarray,
                      margin_sum: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Least-squares ratings of one linked group of ``size`` teams from pair sums.

    The normal equations are L r = b, with L the schedule's graph Laplacian
    (games played on the diagonal, minus games between two teams off it) and
    b each team's home margins minus its away margins.  L of a linked group
    has the constant vector as its only null direction, so adding the
    all-ones matrix over ``size`` pins the ratings to sum to zero and
    leaves a regular system whose solution is the smallest-norm one.
    Returns (ratings, b, games played).
    """
    lap = np.zeros((size, size))
    np.add.at(lap, (home, away), -n)
    np.add.at(lap, (away, home), -n)
    played = np.bincount(home, weights=n, minlength=size) + np.bincount(away, weights=n,
                                                                         minlength=size)
    lap[np.arange(size), np.arange(size)] += played
    b = (np.bincount(home, weights=margin_sum, minlength=size)
         - np.bincount(away, weights=margin_sum, minlength=size))
    r = np.linalg.solve(lap + np.full((size, size), 1.0 / size), b)
    return r - r.mean(), b, played


def srs_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simple rating system per season.

    Ratings r minimise the sum over games of (home margin - r_home + r_away)^2
    and sum to zero within each group of teams linked by games: the
    smallest-norm least-squares solution, found per linked group.  Games are
    first summed per (season, home, away) pair; groups are found with
    distributed label propagation over those pairs, and each group's small
    system (one league's schedule, at most teams x teams entries) is solved
    by NumPy inside one task.  ``mov`` is the team's mean margin from its
    own side, and ``sos_srs`` the part of the rating owed to opponents.
    """
    games = regular_played_games(spark, data_dir).select(
        "season", "home_team", "away_team",
        (F.col("home_score") - F.col("away_score")).alias("margin"))
    pairs = matchup_totals(games)
    labels = schedule_components(pairs.select("season", F.col("home_team").alias("a"),
                                              F.col("away_team").alias("b")))
    grouped = pairs.join(labels.select("season", F.col("team").alias("home_team"), "label"),
                         ["season", "home_team"])

    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        teams = sorted(set(pdf["home_team"]) | set(pdf["away_team"]))
        index = {t: i for i, t in enumerate(teams)}
        r, b, played = laplacian_ratings(
            pdf["home_team"].map(index).to_numpy(), pdf["away_team"].map(index).to_numpy(),
            pdf["n"].to_numpy(dtype=float), pdf["margin_sum"].to_numpy(dtype=float), len(teams))
        mov = b / played
        return pd.DataFrame({"season": pdf["season"].iloc[0], "team": teams, "srs": r,
                             "mov": mov, "sos_srs": r - mov})

    return grouped.groupBy("season", "label").applyInPandas(
        solve, "season int, team string, srs double, mov double, sos_srs double")


def weekly_power_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simple ratings as of every week of each season, and each team's rank.

    For each (season, week) the ratings use only the season's games played
    in that week or earlier, so they show how the table looked at the time.
    Games are first summed per (season, week, home, away) pair and tagged
    with their league (the linked group of teams of the whole season, named
    by its smallest team code).  Each (season, league) goes to one task with
    its pair sums (bounded by the schedule, whatever the data volume) and
    the season's calendar of weeks with games; the task adds each week's
    pairs to the running Laplacian system (at most teams x teams numbers)
    and solves it by NumPy for every week from the league's first game on.
    The smallest-norm solution makes the ratings sum to zero within each
    group of teams already linked by that week.  ``rank`` orders a league's
    teams by rating (1 is best; equal ratings share a rank) and ``games``
    counts a team's games so far.
    """
    games = regular_played_games(spark, data_dir).where(F.col("week").isNotNull()).select(
        "season", "week", "home_team", "away_team",
        (F.col("home_score") - F.col("away_score")).alias("margin"))
    pairs = matchup_totals(games, ("season", "week"))
    labels = schedule_components(pairs.select("season", F.col("home_team").alias("a"),
                                              F.col("away_team").alias("b")))
    # One row per season with the sorted weeks that have games: bounded by
    # seasons times weeks, and its size is checked before broadcast.
    calendar = small_side(pairs.groupBy(F.col("season").alias("_s"))
                          .agg(F.array_sort(F.collect_set("week")).alias("_weeks")))
    tagged = pairs.join(labels.select("season", F.col("team").alias("home_team"),
                                      F.col("label").alias("league")),
                        ["season", "home_team"])
    tagged = tagged.join(calendar, tagged["season"] == calendar["_s"]).drop("_s")

    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        teams = np.array(sorted(set(pdf["home_team"]) | set(pdf["away_team"])), dtype=object)
        index = {t: i for i, t in enumerate(teams)}
        size = len(teams)
        home = pdf["home_team"].map(index).to_numpy()
        away = pdf["away_team"].map(index).to_numpy()
        n = pdf["n"].to_numpy(dtype=float)
        margin_sum = pdf["margin_sum"].to_numpy(dtype=float)
        week = pdf["week"].to_numpy()
        lap = np.zeros((size, size))
        b = np.zeros(size)
        played = np.zeros(size)
        frames = []
        for as_of in pdf["_weeks"].iloc[0]:
            now = week == as_of
            if now.any():
                h, a, k, m = home[now], away[now], n[now], margin_sum[now]
                np.add.at(lap, (h, a), -k)
                np.add.at(lap, (a, h), -k)
                np.add.at(lap, (h, h), k)
                np.add.at(lap, (a, a), k)
                np.add.at(played, h, k)
                np.add.at(played, a, k)
                np.add.at(b, h, m)
                np.add.at(b, a, -m)
            seen = played > 0
            if not seen.any():
                continue
            # teams of a league may not all be linked yet: the smallest-norm
            # solution of the normal equations sums to zero in each linked group
            r = np.linalg.lstsq(lap[np.ix_(seen, seen)], b[seen], rcond=1e-10)[0]
            out = pd.DataFrame({"season": pdf["season"].iloc[0], "week": as_of,
                                "league": pdf["league"].iloc[0], "team": teams[seen],
                                "games": played[seen].astype("int32"), "srs": r})
            # ratings equal up to rounding noise of the solve share a rank
            out["rank"] = out["srs"].round(9).rank(method="min", ascending=False).astype("int32")
            frames.append(out)
        return pd.concat(frames, ignore_index=True)

    return tagged.groupBy("season", "league").applyInPandas(
        solve, "season int, week int, league string, team string, games int, srs double, "
               "rank int")


def latest_team_form(spark: SparkSession, data_dir: str, cutoff: str = "2025-11-30",
                     season: int = 2025) -> DataFrame:
    """Each team's latest rolling form on or before ``cutoff`` in ``season``."""
    filled = filled_weather(ingest_games(spark, data_dir))
    rows = team_form(filled, True).where(
        (F.col("season") == season) & F.col("gameday").isNotNull()
        & (F.col("gameday") <= F.lit(dt.date.fromisoformat(cutoff)))
        & (F.col("points_for").isNotNull() | F.col("points_against").isNotNull()))
    best = rows.groupBy("team").agg(F.max(F.struct(
        "position", "gameday", "roll3_pf", "roll3_pa", "roll3_pd", "roll5_pd")).alias("_r"))
    return best.select("team", "_r.position", "_r.gameday", "_r.roll3_pf", "_r.roll3_pa",
                       "_r.roll3_pd", "_r.roll5_pd")


def team_head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-time record of every pair of teams that met (team_a < team_b)."""
    g = regular_played_games(spark, data_dir)
    a_home = F.col("home_team") < F.col("away_team")
    a_margin = F.when(a_home, F.col("home_score") - F.col("away_score")).otherwise(
        F.col("away_score") - F.col("home_score"))
    pairs = g.select(F.least("home_team", "away_team").alias("team_a"),
                     F.greatest("home_team", "away_team").alias("team_b"),
                     a_margin.alias("m"))
    return pairs.groupBy("team_a", "team_b").agg(
        F.count(F.lit(1)).alias("games"),
        F.sum(F.when(F.col("m") > 0, 1).otherwise(0)).cast("long").alias("a_wins"),
        F.sum(F.when(F.col("m") < 0, 1).otherwise(0)).cast("long").alias("b_wins"),
        F.sum(F.when(F.col("m") == 0, 1).otherwise(0)).cast("long").alias("ties"),
        F.avg("m").alias("mean_margin"))


@pandas_udf(StringType())
def nfc(names: pd.Series) -> pd.Series:
    """Unicode NFC form of each name (NULL stays NULL)."""
    import unicodedata

    return names.map(lambda s: None if s is None else unicodedata.normalize("NFC", s))


def quarterback_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Starts and results of each starting quarterback.

    Results are first reduced per (raw name, team), so the name clean-up
    (trim, Unicode NFC) runs once per distinct spelling rather than per game.
    """
    g = regular_played_games(spark, data_dir)
    starts = g.select(F.inline(F.array(
        F.struct(F.col("home_qb_name").alias("qb"), F.col("home_team").alias("team"),
                 F.col("home_score").alias("pf"), F.col("away_score").alias("pa")),
        F.struct(F.col("away_qb_name").alias("qb"), F.col("away_team").alias("team"),
                 F.col("away_score").alias("pf"), F.col("home_score").alias("pa")))))
    per_spelling = starts.where(F.col("qb").isNotNull()).groupBy("qb", "team").agg(
        F.count(F.lit(1)).alias("starts"),
        F.sum(F.when(F.col("pf") > F.col("pa"), 1).otherwise(0)).alias("wins"),
        F.sum(F.when(F.col("pf") < F.col("pa"), 1).otherwise(0)).alias("losses"),
        F.sum(F.when(F.col("pf") == F.col("pa"), 1).otherwise(0)).alias("ties"))
    named = per_spelling.withColumn("qb_name", nfc(F.trim(F.col("qb"))))
    return named.groupBy("qb_name").agg(
        F.sum("starts").cast("long").alias("starts"), F.sum("wins").cast("long").alias("wins"),
        F.sum("losses").cast("long").alias("losses"), F.sum("ties").cast("long").alias("ties"),
        F.count_distinct("team").alias("teams"))


def home_field_advantage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average home margin and home win and tie shares per season."""
    g = regular_played_games(spark, data_dir)
    m = F.col("home_score") - F.col("away_score")
    return g.groupBy("season").agg(
        F.count(F.lit(1)).alias("games"), F.avg(m).alias("mean_margin"),
        F.avg(F.when(m > 0, 1.0).otherwise(0.0)).alias("home_win_share"),
        F.avg(F.when(m == 0, 1.0).otherwise(0.0)).alias("tie_share"))


def quarterback_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarterback names that may be spellings of one name, to review before counting starts."""
    return names.quarterback_spellings(latest_games(ingest_games(spark, data_dir)))


def victory_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shortest chain of wins that links each two teams of a season."""
    return chains.victory_chains(
        played_latest(ingest_games(spark, data_dir)).where(F.col("season").isNotNull()))


def leagues_of(games: DataFrame) -> DataFrame:
    """The ``league`` of each ``season`` and ``team``: the group of teams that games link."""
    checkpoint_root(games.sparkSession)
    edges = games.select("season", F.col("home_team").alias("a"), F.col("away_team").alias("b"))
    return schedule_components(edges).withColumnRenamed("label", "league")


def elo_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Elo ratings of both teams around each game, carried on from season to season."""
    games = played_latest(ingest_games(spark, data_dir)).where(F.col("gameday").isNotNull())
    # ratings outlast a season, so teams linked in any season belong together
    leagues = leagues_of(games.withColumn("season", F.lit(0))).drop("season")
    return strength.elo_ratings(games, leagues)
