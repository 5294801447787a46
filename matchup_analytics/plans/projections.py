"""Forecasts of how games and seasons end."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import PICK_SEASON
from ..operators.form import form_as_known, known_versions
from ..operators.models import fit_each
from ..operators.strength import scoring_strengths
from ..session import scratch_dir
from ..sources.games import ingest_games, latest_games
from ..sources.tables import read_table
from .backtest import predict_win
from .features import FORM_DIFFERENCES
from .market import ats_of, closing_of, consensus_of
from .ratings import leagues_of

PROJECTED_SEASON = 2025


def final_records(games: DataFrame, chances: DataFrame) -> DataFrame:
    """Probability of every final win count each team can still reach.

    ``games`` has one row per game of a season and ``chances`` the home side's
    win probability (``p``) by ``game_id``; a game without one counts as even.
    Games left are independent and none ends tied.  Each one shifts a team's
    distribution by at most one win, so a fold over the team's schedule, which
    is a few dozen games, gives the exact result.
    """
    left = F.col("home_score").isNull() | F.col("away_score").isNull()
    margin = F.col("home_score") - F.col("away_score")
    p = F.coalesce("p", F.lit(0.5))
    sides = games.join(chances, "game_id", "left").select(F.inline(F.array(
        F.struct(F.col("home_team").alias("team"), F.when(left, p).alias("p"),
                 (~left & (margin > 0)).alias("won")),
        F.struct(F.col("away_team").alias("team"), F.when(left, 1 - p).alias("p"),
                 (~left & (margin < 0)).alias("won")))))
    teams = sides.groupBy("team").agg(
        F.count_if("won").cast("int").alias("wins"), F.count("p").cast("int").alias("games_left"),
        F.sort_array(F.collect_list("p")).alias("_p"))

    def play(spread, p):
        lost = F.transform(F.concat(spread, F.array(F.lit(0.0))), lambda x: x * (1 - p))
        won = F.transform(F.concat(F.array(F.lit(0.0)), spread), lambda x: x * p)
        return F.zip_with(lost, won, lambda a, b: a + b)

    spread = F.aggregate("_p", F.array(F.lit(1.0)), play)
    return teams.select("team", "wins", "games_left", F.posexplode(spread).alias("_more", "probability")) \
        .select("team", (F.col("wins") + F.col("_more")).alias("final_wins"), "wins", "games_left",
                "probability")


def project_final_records(spark: SparkSession, data_dir: str,
                          season: int = PROJECTED_SEASON) -> DataFrame:
    """How many regular-season games each team will end up winning, by the win model."""
    latest = latest_games(ingest_games(spark, data_dir)).where(
        (F.upper(F.trim("game_type")) == "REG") & (F.col("season") == season))
    chances = predict_win(spark, data_dir).groupBy("game_id").agg(F.avg("p_home_win").alias("p"))
    return final_records(latest, chances)


def forecast_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both sides' expected points before each game, and the pick against the closing total.

    Uses results of the season's earlier weeks only.
    """
    typed = ingest_games(spark, data_dir)
    games = latest_games(typed).where(
        (F.upper(F.trim("game_type")) == "REG") & F.col("season").isNotNull() & F.col("week").isNotNull())
    strengths = scoring_strengths(games, leagues_of(games))
    key = ["season", "week"]
    home = strengths.select(*key, F.col("team").alias("home_team"), "mean",
                            F.col("attack").alias("_home_attack"), F.col("defence").alias("_home_defence"))
    away = strengths.select(*key, F.col("team").alias("away_team"),
                            F.col("attack").alias("_away_attack"), F.col("defence").alias("_away_defence"))
    lines = (closing_of(read_table(spark, data_dir, "lines"), typed).where("total_line IS NOT NULL")
             .groupBy("game_id").agg(F.median("total_line").alias("total_line")))
    points, actual = F.col("total_points"), F.col("home_score") + F.col("away_score")
    return (games.join(home, [*key, "home_team"]).join(away, [*key, "away_team"]).join(lines, "game_id", "left")
            .withColumns({"home_points": F.col("mean") + F.col("_home_attack") + F.col("_away_defence"),
                          "away_points": F.col("mean") + F.col("_away_attack") + F.col("_home_defence")})
            .withColumn("total_points", F.col("home_points") + F.col("away_points"))
            .select("game_id", *key, "home_points", "away_points", "total_points", "total_line",
                    F.when(points > F.col("total_line"), "over").when(points < F.col("total_line"), "under")
                    .alias("pick"),
                    F.when(actual > F.col("total_line"), "over").when(actual < F.col("total_line"), "under")
                    .when(actual == F.col("total_line"), "push").alias("result")))


def replay_season(spark: SparkSession, data_dir: str, season: int = PICK_SEASON, edge: float = 3.0) -> DataFrame:
    """A season's picks as they would have been made: each week fits on what was known by then.

    A week's model learns from every earlier game whose result had been delivered before
    the week began, in the version known then.  A bet is made where the forecast
    and the closing spread differ by more than ``edge`` points.
    """
    typed = ingest_games(spark, data_dir)
    path = scratch_dir(spark, "season-replay")
    inputs = [F.coalesce(c, F.lit(0.0)).alias(c) for c in FORM_DIFFERENCES]
    form_as_known(typed).select("game_id", "season", "week", "gameday", *inputs).write.parquet(path)
    form = spark.read.parquet(path)
    slate = form.where((F.col("season") == season) & F.col("week").isNotNull())
    # one row per week of one season
    weeks = F.broadcast(slate.groupBy(F.col("week").alias("for_week")).agg(F.min("gameday").alias("cut_off")))

    known = known_versions(typed).select(
        "game_id", "known_from", "known_until", (F.col("home_score") - F.col("away_score")).alias("margin"))
    standing = (F.col("known_from") <= F.col("cut_off")) & (
        F.col("known_until").isNull() | (F.col("known_until") > F.col("cut_off")))
    train = (form.join(known.where("margin IS NOT NULL"), "game_id")
             .join(weeks, (F.col("gameday") < F.col("cut_off")) & standing))
    fits = fit_each(train, "for_week", "margin", FORM_DIFFERENCES)
    models = spark.createDataFrame(
        [(week, fit.n, fit.intercept, *(fit.coefficients[f] for f in FORM_DIFFERENCES)) for week, fit in fits.items()],
        ", ".join(["week int", "n_train long", "_intercept double", *[f"_{f} double" for f in FORM_DIFFERENCES]]))
    margin = sum((F.col(f) * F.col(f"_{f}") for f in FORM_DIFFERENCES), F.col("_intercept"))

    # stored, since both the bets and their results need it and the quotes are many
    spreads = scratch_dir(spark, "closing-consensus")
    consensus_of(closing_of(read_table(spark, data_dir, "lines"), typed)).select(
        "game_id", "median_spread").write.parquet(spreads)
    consensus = spark.read.parquet(spreads)
    results = ats_of(typed, consensus).select("game_id", "result")
    difference = F.col("predicted_margin") + F.col("median_spread")
    won = F.when(F.col("result") == "push", "push").when(F.col("result") == F.col("bet"), "won").otherwise("lost")
    return (slate.join(F.broadcast(models), "week", "left").withColumn("predicted_margin", margin)
            .join(consensus, "game_id", "left").join(results, "game_id", "left")
            .withColumn("bet", F.when(difference > edge, "home").when(difference < -edge, "away").otherwise("none"))
            .select("game_id", "week", F.coalesce("n_train", F.lit(0)).alias("n_train"), "predicted_margin",
                    "median_spread", "bet",
                    F.when((F.col("bet") != "none") & F.col("result").isNotNull(), won).alias("outcome")))
