"""Jobs that look at what was known or offered at a moment, against plain Python.

The games, quotes and odd texts here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import itertools
import random
import statistics

import pytest
from pyspark.sql import functions as F

from matchup_analytics.operators.form import form_as_known
from matchup_analytics.operators.outliers import outlier_quotes
from matchup_analytics.plans import features, picks
from matchup_analytics.plans.market import price_windows
from matchup_analytics.plans.projections import final_records
from matchup_analytics.sources import files
from matchup_analytics.sources.games import read_games_csv

START = dt.datetime(2024, 9, 1)
GAMEDAY = dt.date(2024, 9, 5)


def made_up_quotes(seed: int, n: int = 150) -> list[dict]:
    rng = random.Random(seed)
    return [{
        "quote_id": i, "book": rng.choice("abcd"), "season": 2024, "week": 1, "home_team": "H",
        "away_team": rng.choice("XY"), "home_spread": rng.choice([None, -9.0, -3.5, 0.0, 1.0, 7.0]),
        "home_moneyline": rng.choice([None, -120, 105, 130]),
        "away_moneyline": rng.choice([None, -115, 110, 125]),
        # few distinct moments, so that quotes tie
        "quoted_at": START + dt.timedelta(hours=rng.randrange(90))} for i in range(n)]


QUOTES = ("quote_id long, book string, season int, week int, home_team string, away_team string, "
          "home_spread double, home_moneyline int, away_moneyline int, quoted_at timestamp_ntz")


def standing(quotes, at):
    """Each book's quote standing at a moment."""
    found = {}
    for q in sorted(quotes, key=lambda q: (q["quoted_at"], q["quote_id"])):
        if q["quoted_at"] <= at:
            found[q["book"]] = q
    return found


def test_outlier_quotes_against_plain_python(spark):
    quotes = made_up_quotes(1)
    want = {}
    for q in quotes:
        same = [o for o in quotes if o["away_team"] == q["away_team"]]
        others = [o["home_spread"] for b, o in standing(same, q["quoted_at"]).items()
                  if b != q["book"] and o["home_spread"] is not None]
        if others and q["home_spread"] is not None:
            gap = q["home_spread"] - statistics.median(others)
            if abs(gap) > 3:
                want[q["quote_id"]] = (gap, len(others))
    got = outlier_quotes(spark.createDataFrame(quotes, QUOTES)).collect()
    assert want and {r.quote_id: (r.gap, r.n_books) for r in got} == want and len(got) == len(want)
    # copies change nothing, nor does cutting the matchups into hours
    again = outlier_quotes(spark.createDataFrame(quotes + quotes[:50], QUOTES), busy=1).collect()
    assert sorted(again) == sorted(got)


def test_price_windows_against_plain_python(spark):
    quotes = made_up_quotes(2)

    def implied(m):
        return -m / (100 - m) if m < 0 else 100 / (m + 100)

    want = []
    for team in "XY":
        mine = [q for q in quotes if q["away_team"] == team]
        opened = None
        for at in sorted({q["quoted_at"] for q in mine}) + [dt.datetime(2024, 9, 5)]:
            priced = [q for q in standing(mine, at).values()
                      if q["home_moneyline"] is not None and q["away_moneyline"] is not None]
            total = (min(implied(q["home_moneyline"]) for q in priced)
                     + min(implied(q["away_moneyline"]) for q in priced)) if priced else 9
            if at.date() == GAMEDAY or total >= 1 - 1e-9:
                if opened:
                    want.append((team, opened[0], at, round(opened[1], 9)))
                opened = None
            else:
                opened = (opened[0], min(opened[1], total)) if opened else (at, total)
    df = spark.createDataFrame(quotes, QUOTES).withColumns(
        {"game_id": F.col("away_team"), "gameday": F.lit(GAMEDAY)})
    got = [(r.game_id, r.start_at, r.end_at, round(r.min_total, 9)) for r in price_windows(df).collect()]
    assert len(want) > 3 and sorted(got) == sorted(want)
    assert sorted(price_windows(df.union(df), busy=1).collect()) == sorted(price_windows(df).collect())


def shuffled_rows(df, spark):
    """Rows that cross the network when ``df`` is worked out."""
    df.write.format("noop").mode("overwrite").save()
    df.collect()
    plans, rows = [df._jdf.queryExecution().executedPlan()], 0
    while plans:
        plan = plans.pop()
        name = plan.getClass().getSimpleName()
        if name == "AdaptiveSparkPlanExec":
            plans.append(plan.executedPlan())
        elif name.endswith("QueryStageExec"):
            plans.append(plan.plan())
        if name == "ShuffleExchangeExec":
            rows += plan.metrics().apply("shuffleRecordsWritten").value()
        plans += [plan.children().apply(i) for i in range(plan.children().size())]
    return rows


def test_quotes_are_not_shuffled_once_per_sportsbook(spark):
    quotes = spark.range(4000).selectExpr(
        "id AS quote_id", "concat('b', id % 40) AS book", "2024 AS season", "1 AS week", "'H' AS home_team",
        "'A' AS away_team", "double(id % 7) AS home_spread", "-110 AS home_moneyline", "-110 AS away_moneyline",
        "timestamp_ntz'2024-09-01' + make_dt_interval(0, 0, 0, id) AS quoted_at", "'G' AS game_id",
        "date'2024-09-05' AS gameday")
    for job in (outlier_quotes, price_windows):
        assert 4000 <= shuffled_rows(job(quotes), spark) < 3 * 4000


def test_form_as_known_against_plain_python(spark, odd_dir):
    games = features.ingest_games(spark, odd_dir).where("season in (2019, 2024)")
    got = {r.game_id: r for r in form_as_known(games).collect()}
    rows = sorted({tuple(r): r for r in games.collect()}.values(), key=lambda r: r.ingested_at)

    def ok(r):
        return r.game_type == "REG" and r.gameday is not None

    subjects = {r.game_id: r for r in rows}
    subjects = {k: r for k, r in subjects.items() if ok(r)}
    assert subjects and set(subjects) == set(got)
    for key, s in subjects.items():
        midnight = dt.datetime.combine(s.gameday, dt.time())
        known = {r.game_id: r for r in rows if r.ingested_at < midnight}
        sides = []
        for team in (s.home_team, s.away_team):
            mine = [(r.gameday, 99 if r.week is None else r.week, not home, r.game_id, r, home)
                    for r in known.values() if ok(r) and r.season == s.season and r.gameday < s.gameday
                    for home in (True, False) if team == (r.home_team if home else r.away_team)]
            mine.sort(key=lambda m: m[:4])
            last = [(r.home_score - r.away_score) * (1 if home else -1) for *_, r, home in mine[-3:]
                    if r.home_score is not None and r.away_score is not None]
            sides.append((len(mine), sum(last) / len(last) if last else None))
        (home_n, home), (away_n, away) = sides
        assert (got[key].home_known, got[key].away_known) == (home_n, away_n)
        want = None if home is None or away is None else home - away
        assert got[key].roll3_pd_diff == (None if want is None else pytest.approx(want))


def test_final_records_against_every_outcome(spark):
    games = [("g1", "A", "B", 7.0, 3.0), ("g2", "A", "B", 3.0, 3.0), ("g3", "B", "A", None, None),
             ("g4", "A", "C", None, 1.0), ("g5", "C", "A", None, None)]
    chance = {"g3": 0.3, "g4": 0.9}
    df = spark.createDataFrame(games, "game_id string, home_team string, away_team string, "
                                      "home_score double, away_score double")
    got = {(r.team, r.final_wins): r.probability for r in final_records(
        df, spark.createDataFrame(list(chance.items()), "game_id string, p double")).collect()}
    want = {}
    for g3, g4, g5 in itertools.product((True, False), repeat=3):
        p = (0.3 if g3 else 0.7) * (0.9 if g4 else 0.1) * 0.5
        wins = {"A": 1 + (not g3) + g4 + (not g5), "B": int(g3), "C": (not g4) + g5}
        for team, n in wins.items():
            want[team, n] = want.get((team, n), 0) + p
    assert got == {k: pytest.approx(v) for k, v in want.items()}


def test_csv_games_keep_their_text(spark, tmp_path):
    notes = ['a, "b" \\ c', " blank ends ", "two\nlines", "NA", "é", "None "]
    raw = spark.createDataFrame([(n, 7.5, "B", "A", "2024-09-05", 1, 2024, 3.0, "x") for n in notes],
                                "notes string, away_score double, away_team string, home_team string, "
                                "gameday string, week int, season int, home_score double, own string")
    files.write_csv(raw, str(tmp_path / "games"))
    got = read_games_csv(spark, str(tmp_path / "games")).collect()
    assert {r.notes for r in got} == {*notes, None} - {"NA"}
    assert {(r.season, r.week, r.gameday, r.away_score, r.game_id, r.own) for r in got} == {
        (2024, 1, GAMEDAY, 7.5, None, "x")}
    files.write_csv(raw.drop("week"), str(tmp_path / "short"))
    for read in (read_games_csv, picks.read_odds_csv):
        with pytest.raises(ValueError, match="week"):
            read(spark, str(tmp_path / "short"))


def test_exported_features_read_from_first_week_to_last(spark, odd_dir):
    got = features.export_features_csv(spark, odd_dir).orderBy("position").collect()
    assert [r.position for r in got] == list(range(1, len(got) + 1))
    order = [tuple((v is None, v) for v in r[1:5]) for r in got]
    assert all(a <= b for a, b in zip(order, order[1:]) if None not in [v for _, v in (*a, *b)])
    want = features.features_of(spark, odd_dir).select("game_id").collect()
    assert sorted(r.game_id for r in got) == sorted(r.game_id for r in want)
