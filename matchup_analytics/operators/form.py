"""Team form: the team-perspective reshape, the season timeline, trailing
means over it, and the join back onto games.

The timeline is a window partitioned by (season, team).  A team plays 17-19
games a season, so every window partition is small and the work spreads over
as many tasks as there are team-seasons.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Columns copied from the game row onto both team rows, when present.
_SHARED = ("game_id", "ingested_at", "season", "week", "gameday",
           "stadium_id", "is_dome", "temp", "wind")

FORM_COLUMNS = ("roll3_pf", "roll3_pa", "roll3_pd", "roll5_pd")


def team_games(games: DataFrame, also: Sequence[str] = ()) -> DataFrame:
    """Two rows per game row: the home side's view and the mirrored away view.

    Built with one ``inline`` over a two-element array, so the input is read
    once (a UNION ALL would scan it twice).  ``point_diff`` is from the
    team's side and NULL if either score is.  ``also`` names further game
    columns to copy onto both rows.
    """
    shared = [c for c in (*_SHARED, *also) if c in games.columns]
    has_qb = "home_qb_name" in games.columns and "away_qb_name" in games.columns

    def side(team: str, opp: str, is_home: bool, pf: str, pa: str, qb: str, oqb: str) -> Column:
        fields = [F.col(c).alias(c) for c in shared] + [
            F.col(team).alias("team"), F.col(opp).alias("opponent"),
            F.lit(is_home).alias("is_home"),
            F.col(pf).cast("double").alias("points_for"),
            F.col(pa).cast("double").alias("points_against"),
        ]
        if has_qb:
            fields += [F.col(qb).alias("team_qb"), F.col(oqb).alias("opp_qb")]
        return F.struct(*fields)

    home = side("home_team", "away_team", True, "home_score", "away_score",
                "home_qb_name", "away_qb_name")
    away = side("away_team", "home_team", False, "away_score", "home_score",
                "away_qb_name", "home_qb_name")
    long = games.select(F.inline(F.array(home, away)))
    return long.withColumn("point_diff", F.col("points_for") - F.col("points_against"))


def timeline_window() -> Window:
    """Playing order of a team's season.

    Date then week (missing last), home row first, then game id, opponent and
    delivery time; only exact repeats tie, and those are interchangeable.
    """
    order = [F.col("gameday").asc_nulls_last(), F.col("week").asc_nulls_last(),
             F.col("is_home").desc()]
    for c in ("game_id", "opponent", "ingested_at"):
        order.append(F.col(c).asc_nulls_last())
    return Window.partitionBy("season", "team").orderBy(*order)


def with_timeline(long: DataFrame) -> DataFrame:
    """Number each team's games 1, 2, ... within its season.

    Rows without a season or team have no timeline and are dropped.
    """
    return (long.where(F.col("season").isNotNull() & F.col("team").isNotNull())
            .withColumn("position", F.row_number().over(timeline_window())))


def with_rolling_form(long: DataFrame, include_current: bool = True) -> DataFrame:
    """Add the trailing means of the team's scoring within a season.

    ``roll3_*`` average the last three games and ``roll5_pd`` the last five,
    counting the current game when ``include_current`` is true; otherwise the
    frames end at the previous game, so a game's own result never feeds its
    own form.  Means skip NULLs: an unplayed game takes a slot but adds no
    value, and a frame with no values gives NULL.  All five window columns
    share one sort of each (season, team) partition.
    """
    w = timeline_window()
    end = 0 if include_current else -1
    w3 = w.rowsBetween(-3 + (1 if include_current else 0), end)
    w5 = w.rowsBetween(-5 + (1 if include_current else 0), end)
    return (long.where(F.col("season").isNotNull() & F.col("team").isNotNull())
            .withColumns({
                "position": F.row_number().over(w),
                "roll3_pf": F.avg("points_for").over(w3),
                "roll3_pa": F.avg("points_against").over(w3),
                "roll3_pd": F.avg("point_diff").over(w3),
                "roll5_pd": F.avg("point_diff").over(w5),
            }))


def _side_form(form: DataFrame, prefix: str) -> DataFrame:
    return form.select(
        F.col("season").alias(f"_{prefix}_season"),
        F.col("team").alias(f"_{prefix}_team"),
        F.col("gameday").alias(f"_{prefix}_gameday"),
        F.col("week").alias(f"_{prefix}_week"),
        *[F.col(c).alias(f"{prefix}_{c}") for c in FORM_COLUMNS])


def attach_form(games: DataFrame, form: DataFrame) -> DataFrame:
    """Join both teams' form rows onto each game row and take differences.

    A form row matches on season, team, and on gameday and week compared
    null-safely (missing equals missing), exactly as the timeline keys them.
    Every matching row gives an output row, so a game listed twice yields
    eight rows.  Both joins are equi-joins on the full key; Spark shuffles
    them or broadcasts a side it has measured to be small.
    """
    out = games
    for prefix, team_col in (("home", "home_team"), ("away", "away_team")):
        side = _side_form(form, prefix)
        cond = ((out["season"] == side[f"_{prefix}_season"])
                & (out[team_col] == side[f"_{prefix}_team"])
                & out["gameday"].eqNullSafe(side[f"_{prefix}_gameday"])
                & out["week"].eqNullSafe(side[f"_{prefix}_week"]))
        out = out.join(side, cond, "left").drop(
            f"_{prefix}_season", f"_{prefix}_team", f"_{prefix}_gameday", f"_{prefix}_week")
    return out.withColumns({
        "roll3_pd_diff": F.col("home_roll3_pd") - F.col("away_roll3_pd"),
        "roll5_pd_diff": F.col("home_roll5_pd") - F.col("away_roll5_pd"),
        "roll3_pf_diff": F.col("home_roll3_pf") - F.col("away_roll3_pf"),
        "roll3_pa_diff": F.col("home_roll3_pa") - F.col("away_roll3_pa"),
    })


def season_starters(long: DataFrame) -> DataFrame:
    """Each team-season's regular starting quarterback.

    The quarterback listed as the team's starter in the most of its game
    rows; ties go to the alphabetically first name.  One grouped count per
    (season, team, quarterback) and one grouped minimum, both with a
    map-side partial step, so no team-season is sorted whole.
    """
    starts = (long.where(F.col("season").isNotNull() & F.col("team").isNotNull()
                         & F.col("team_qb").isNotNull())
              .groupBy("season", "team", "team_qb").agg(F.count(F.lit(1)).alias("_starts")))
    best = starts.groupBy("season", "team").agg(
        F.min(F.struct((-F.col("_starts")).alias("_rank"), F.col("team_qb"))).alias("_best"))
    return best.select("season", "team", F.col("_best.team_qb").alias("starter_qb"))


def with_starter_form(long: DataFrame) -> DataFrame:
    """Form from the team's previous three games started by its regular starter.

    ``by_starter`` marks games the season's regular starter started (see
    :func:`season_starters`); games with a backup or no listed quarterback
    are left out of the frame but still get the form of the starter games
    before them.  A running count of earlier starter games, ``K``, numbers
    the starter games 1, 2, ... in playing order, so a RANGE frame of 3 to 1
    preceding values of ``K + 1`` covers exactly the three previous starter
    games; backup games in that range add NULLs, which means skip.  Both
    windows are partitioned by (season, team) like the timeline.
    """
    starters = season_starters(long)
    rows = (with_timeline(long).join(starters, ["season", "team"], "left")
            .withColumn("by_starter", F.coalesce(F.col("team_qb") == F.col("starter_qb"),
                                                 F.lit(False))))
    before = timeline_window().rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn(
        "prior_starter_games",
        F.coalesce(F.sum(F.col("by_starter").cast("int")).over(before), F.lit(0)))
    by_key = (Window.partitionBy("season", "team")
              .orderBy(F.col("prior_starter_games") + 1).rangeBetween(-3, -1))

    def starter_mean(c: str) -> Column:
        return F.avg(F.when(F.col("by_starter"), F.col(c))).over(by_key)

    return rows.withColumns({
        "starter_roll3_pf": starter_mean("points_for"),
        "starter_roll3_pa": starter_mean("points_against"),
        "starter_roll3_pd": starter_mean("point_diff"),
    })


def known_versions(games: DataFrame) -> DataFrame:
    """Every version of a game with the days on which it was the latest one known.

    A version delivered on one day is known from the next midnight
    (``known_from``) until a later delivery replaces it (``known_until``,
    NULL while it stands).
    """
    others = [c for c in games.columns if c not in ("game_id", "ingested_at")]
    daily = games.groupBy("game_id", F.date_add(F.to_date("ingested_at"), 1).alias("known_from")).agg(
        F.max(F.struct("ingested_at", *others)).alias("_row"))
    replaced = F.lead("known_from").over(Window.partitionBy("game_id").orderBy("known_from"))
    return daily.select("game_id", "_row.*", "known_from", replaced.alias("known_until"))


def form_as_known(games: DataFrame) -> DataFrame:
    """Form of both sides of each regular-season game as it stood at 00:00 of its day.

    Only results delivered before that moment count, in the version known
    then.  Each side's earlier games come from a join on (season, team); a
    team-season is one short schedule, however often its games were sent.
    """
    versions = known_versions(games)
    regular = (F.col("game_type") == "REG") & F.col("season").isNotNull() & F.col("gameday").isNotNull()
    subjects = versions.where(F.col("known_until").isNull() & regular).select(
        "game_id", "season", "week", "gameday", "home_team", "away_team",
        (F.col("home_score") - F.col("away_score")).alias("point_diff"))
    sides = subjects.select("*", F.inline(F.array(
        F.struct(F.lit("home").alias("side"), F.col("home_team").alias("team")),
        F.struct(F.lit("away").alias("side"), F.col("away_team").alias("team")))))

    earlier = team_games(versions.where(regular), also=("known_from", "known_until")).select(
        "season", "team", "points_for", "points_against", F.col("point_diff").alias("margin"),
        "known_from", "known_until",
        F.struct("gameday", F.coalesce("week", F.lit(2**31 - 1)), ~F.col("is_home"), "game_id",
                 "opponent").alias("played"))
    day = F.col("s.gameday")
    rows = sides.alias("s").join(
        earlier.alias("e"),
        (F.col("s.season") == F.col("e.season")) & (F.col("s.team") == F.col("e.team"))
        & (F.col("e.played.gameday") < day) & (F.col("e.known_from") <= day)
        & (F.col("e.known_until").isNull() | (F.col("e.known_until") > day)), "left")
    latest_first = Window.partitionBy("s.game_id", "side").orderBy(F.col("played").desc_nulls_last())
    rows = rows.select("s.*", "points_for", "points_against", "margin", "played",
                       F.row_number().over(latest_first).alias("_back"))

    def mean(side: str, value: str, last: int) -> Column:
        return F.avg(F.when((F.col("side") == side) & (F.col("_back") <= last), F.col(value)))

    def difference(value: str, last: int) -> Column:
        return mean("home", value, last) - mean("away", value, last)

    out = rows.groupBy("game_id", "season", "week", "gameday", "home_team", "away_team", "point_diff").agg(
        F.count_if((F.col("side") == "home") & F.col("played").isNotNull()).alias("home_known"),
        F.count_if((F.col("side") == "away") & F.col("played").isNotNull()).alias("away_known"),
        difference("margin", 3).alias("roll3_pd_diff"), difference("margin", 5).alias("roll5_pd_diff"),
        difference("points_for", 3).alias("roll3_pf_diff"),
        difference("points_against", 3).alias("roll3_pa_diff"))
    return out.select("game_id", "season", "week", "gameday", "home_team", "away_team", "home_known",
                      "away_known", "roll3_pd_diff", "roll5_pd_diff", "roll3_pf_diff", "roll3_pa_diff",
                      "point_diff")
