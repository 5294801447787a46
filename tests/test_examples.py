"""Hand-worked examples, edge cases and jobs checked by brute force or round trip."""

from __future__ import annotations

import json
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from matchup_analytics.operators.joins import split_hot_join
from matchup_analytics.plans import backtest, features, market, picks, ratings, reports
from matchup_analytics.plans.features import featurise
from matchup_analytics.plans.picks import slate_picks
from matchup_analytics.session import scratch_dir
from matchup_analytics.sources import files
from matchup_analytics.sources.games import ingest_games, type_games
from matchup_analytics.sources.lines import (MATCHUP, distinct_quotes, game_links, hot_matchups,
                                             validated_quotes, with_lateness)
from matchup_analytics.sources.tables import read_table

RAW_SCHEMA = ("game_id string, season int, game_type string, week int, gameday string, "
              "home_team string, away_team string, home_score double, away_score double, "
              "stadium_id string, temp string, wind string")

# Seven invented games of four teams: a dome game without weather, a text
# reading that is not a number, an unplayed game and a postseason game.
EXAMPLE = [
    ("g1", 2024, "REG", 1, "2024-09-08", "A", "B", 24.0, 17.0, "OUT1", "50", "10"),
    ("g2", 2024, "REG", 1, "2024-09-08", "C", "D", 20.0, 20.0, "ATL97", None, None),
    ("g3", 2024, "REG", 2, "2024-09-15", "B", "C", 10.0, 31.0, "OUT2", "32", "3"),
    ("g4", 2024, "REG", 2, "2024-09-15", "D", "A", 14.0, 21.0, None, "unknown", None),
    ("g5", 2024, "REG", 3, "2024-09-22", "A", "C", 30.0, 27.0, "OUT1", "-10", "18"),
    ("g6", 2024, "REG", 4, "2024-09-29", "B", "A", None, None, "OUT2", "86", "19"),
    ("g7", 2024, "POST", 19, "2025-01-12", "A", "D", 35.0, 3.0, "OUT1", "20", "25"),
]

EXPECTED = {
    # game: (win, loss, tie, temp, temp_bucket, wind, wind_bucket, r3pd, r5pd, r3pf, r3pa)
    "g1": (1, 0, 0, 50, "cold", 10, "breeze", 14, 14, 7, -7),
    "g2": (0, 0, 1, 70, "mild", 0, "calm", 0, 0, 0, 0),
    "g3": (0, 1, 0, 32, "frigid", 3, "calm", -24.5, -24.5, -12, 12.5),
    "g4": (0, 1, 0, 41, "cold", 14, "windy", -10.5, -10.5, -5.5, 5),
    "g5": (1, 0, 0, -10, None, 18, "windy", -1 / 3, -1 / 3, -1, -2 / 3),
    "g6": (0, 0, 0, 86, "hot", 19, "gusty", -19, -59 / 3, -12, 7),
}


@pytest.fixture(scope="module")
def example_games(spark):
    return type_games(spark.createDataFrame(EXAMPLE, RAW_SCHEMA))


def test_worked_feature_example(example_games):
    rows = {r["game_id"]: r for r in featurise(example_games).collect()}
    assert set(rows) == set(EXPECTED)
    for g, want in EXPECTED.items():
        r = rows[g]
        got = (r["home_win"], r["home_loss"], r["home_tie"], r["temp"], r["temp_bucket"], r["wind"],
               r["wind_bucket"], r["roll3_pd_diff"], r["roll5_pd_diff"], r["roll3_pf_diff"],
               r["roll3_pa_diff"])
        assert got[:3] == want[:3] and got[4] == want[4] and got[6] == want[6], g
        assert np.allclose([got[3], got[5], *got[7:]], [want[3], want[5], *want[7:]], atol=1e-9), g


def test_worked_picks_example(spark, example_games):
    feats = featurise(example_games)
    odds = spark.createDataFrame([(1, "A", "B", -3.5)],
                                 "week int, home_team string, away_team string, home_spread double")
    weights = {"roll3_pd_diff": 0.1}
    got = {}
    for week in (1, 4):
        for r in slate_picks(feats, odds, 2024, week, weights=weights).collect():
            got[r["game_id"]] = r
    assert got["g1"]["model_spread"] == pytest.approx(1.4)
    assert got["g1"]["home_win_prob"] == pytest.approx(0.802184, abs=1e-6)
    assert got["g1"]["pick_side"] == "HOME"
    assert got["g1"]["pick_confidence_0_1"] == pytest.approx(0.604368, abs=1e-6)
    assert got["g1"]["spread_edge_pts"] == pytest.approx(4.9)
    assert got["g2"]["home_win_prob"] == 0.5 and got["g2"]["pick_side"] == "HOME"
    assert got["g2"]["spread_edge_pts"] is None
    assert got["g6"]["model_spread"] == pytest.approx(-1.9)
    assert got["g6"]["pick_side"] == "AWAY"
    assert got["g6"]["pick_confidence_0_1"] == pytest.approx(0.739783, abs=1e-6)


def test_repeated_game_gives_eight_rows(spark):
    rows = EXAMPLE[:1] * 2
    out = featurise(type_games(spark.createDataFrame(rows, RAW_SCHEMA)))
    assert out.count() == 8


def test_missing_optional_columns(spark):
    raw = spark.createDataFrame([r[:9] for r in EXAMPLE], RAW_SCHEMA.rsplit(", stadium_id", 1)[0])
    out = featurise(type_games(raw))
    assert out.where(F.col("is_dome")).count() == 0
    assert out.where(F.col("game_type") == "POST").count() == 0


def test_season_without_readings_leaves_outdoor_games_missing(spark):
    rows = [r[:10] + (None, None) for r in EXAMPLE]
    got = {r["game_id"]: (r["temp"], r["wind"]) for r in featurise(
        type_games(spark.createDataFrame(rows, RAW_SCHEMA))).collect()}
    assert got["g2"] == (70.0, 0.0)
    assert got["g1"] == (None, None)


def test_form_without_current_game_ignores_own_score(spark):
    changed = [r if r[0] != "g3" else r[:7] + (99.0, 0.0) + r[9:] for r in EXAMPLE]
    a = {r["game_id"]: r for r in featurise(type_games(spark.createDataFrame(EXAMPLE, RAW_SCHEMA)),
                                            include_current=False).collect()}
    b = {r["game_id"]: r for r in featurise(type_games(spark.createDataFrame(changed, RAW_SCHEMA)),
                                            include_current=False).collect()}
    for col in ("home_roll3_pd", "away_roll3_pd", "roll5_pd_diff"):
        assert a["g3"][col] == b["g3"][col]


def test_swapping_sides_negates_differentials(spark):
    swapped = [(g, s, t, w, d, away, home, as_, hs, st, tp, wd)
               for g, s, t, w, d, home, away, hs, as_, st, tp, wd in EXAMPLE]
    a = {r["game_id"]: r for r in featurise(type_games(spark.createDataFrame(EXAMPLE, RAW_SCHEMA))).collect()}
    b = {r["game_id"]: r for r in featurise(type_games(spark.createDataFrame(swapped, RAW_SCHEMA))).collect()}
    for g in a:
        for col in ("roll3_pd_diff", "roll3_pf_diff"):
            assert a[g][col] == pytest.approx(-b[g][col])


def test_results_do_not_depend_on_partitioning(spark, odd_dir):
    base = features.features_of(spark, odd_dir)
    raw = spark.read.parquet(os.path.join(odd_dir, "games.parquet")).repartition(7)
    other = featurise(type_games(raw))
    assert sorted(map(tuple, base.collect()), key=repr) == sorted(map(tuple, other.collect()), key=repr)


def test_features_round_trip_through_csv_and_parquet(spark, odd_dir):
    out = scratch_dir(spark, "test-round-trip")
    built = features.build_features(spark, odd_dir, out_dir=out)
    csv = files.read_features_csv(spark, out)
    parquet = files.read_features_parquet(spark, out)
    want = sorted(map(tuple, features.features_of(spark, odd_dir).collect()), key=repr)
    assert sorted(map(tuple, csv.collect()), key=repr) == want
    assert sorted(map(tuple, parquet.collect()), key=repr) == want
    assert sorted(map(tuple, built.collect()), key=repr) == want


def test_reader_fails_on_missing_required_column(spark):
    df = spark.createDataFrame([("x",)], "game_id string")
    with pytest.raises(ValueError, match="required"):
        files.conform_features(df)


def test_calibration_weights_from_both_document_shapes(spark, odd_dir):
    nested = {r["feature"]: r["weight"] for r in backtest.read_calibration_weights(spark, odd_dir).collect()}
    assert set(nested) == set(backtest.MODEL_FEATURES) and all(v is not None for v in nested.values())
    path = scratch_dir(spark, "test-flat-weights")
    backtest.write_flat_weights(spark, {"roll3_pd_diff": 0.5, "temp": -1.0}, path)
    flat = {r["feature"]: r["weight"] for r in backtest.read_weights(spark, path).collect()}
    assert flat["roll3_pd_diff"] == 0.5 and flat["temp"] == -1.0 and flat["wind"] is None


def test_report_is_written_as_one_json_document(spark, odd_dir):
    path = scratch_dir(spark, "test-report")
    backtest.backtest_calibrate(spark, odd_dir, out_path=path)
    parts = [p for p in os.listdir(path) if p.endswith(".json")]
    assert len(parts) == 1
    with open(os.path.join(path, parts[0])) as fh:
        doc = json.loads(fh.read())
    assert doc["features"] == list(backtest.MODEL_FEATURES) and "coefficients" in doc["ols"]


def test_split_hot_join_equals_plain_join(spark):
    # one key holds most rows, some keys are missing on the right, some NULL
    left = spark.createDataFrame([(1 if i % 3 else (i % 11), i) for i in range(3000)] + [(None, -1)],
                                 "k int, v int")
    right = spark.createDataFrame([(k, f"r{k}") for k in range(0, 9)], "k int, name string")
    got = sorted(map(tuple, split_hot_join(left, right, ["k"], "left", share=0.05)
                     .select("k", "v", "name").collect()), key=repr)
    want = sorted(map(tuple, left.join(right, ["k"], "left").select("k", "v", "name").collect()), key=repr)
    assert got == want


def test_quote_links_equal_a_plain_join(spark, odd_dir):
    # hot matchups are joined apart from the rest; together they are the plain join
    lines = read_table(spark, odd_dir, "lines")
    games = ingest_games(spark, odd_dir)
    assert hot_matchups(lines) is not None
    got = validated_quotes(lines, games)
    want = with_lateness(distinct_quotes(lines).join(game_links(games), list(MATCHUP), "left"))
    want = sorted(map(tuple, want.select(*got.columns).collect()), key=repr)
    assert sorted(map(tuple, got.collect()), key=repr) == want and len(want) > 0


def test_srs_matches_whole_season_least_squares(spark, odd_dir):
    games = market.regular_played_games(spark, odd_dir).toPandas()
    got = {(r["season"], r["team"]): r for r in ratings.srs_ratings(spark, odd_dir).collect()}
    for season, g in games.groupby("season"):
        teams = sorted(set(g.home_team) | set(g.away_team))
        idx = {t: i for i, t in enumerate(teams)}
        a = np.zeros((len(g), len(teams)))
        a[np.arange(len(g)), g.home_team.map(idx)] += 1
        a[np.arange(len(g)), g.away_team.map(idx)] -= 1
        r = np.linalg.lstsq(a, (g.home_score - g.away_score).to_numpy(float), rcond=None)[0]
        for t in teams:
            assert got[(season, t)]["srs"] == pytest.approx(r[idx[t]], abs=1e-6)


def test_feature_profile_matches_brute_force(spark, odd_dir):
    pdf = features.features_of(spark, odd_dir).toPandas()
    got = {r["column_name"]: r for r in reports.feature_profile(spark, odd_dir).collect()}
    assert list(got) == list(pdf.columns) or set(got) == set(pdf.columns)
    for c in ("temp", "home_roll3_pd", "season", "home_team", "is_dome"):
        s = pdf[c]
        assert got[c]["rows"] == len(s) and got[c]["nulls"] == int(s.isna().sum())
        assert got[c]["distinct"] == s.dropna().nunique()
    assert float(got["temp"]["min_value"]) == pdf["temp"].min()
    assert got["home_team"]["min_value"] is None
    assert got["season"]["max_value"] == str(int(pdf["season"].max()))


def test_approximate_summaries_are_within_their_bounds(spark, odd_dir, duck_odd):
    exact = {r[0]: r[1] for r in duck_odd.sql(
        "SELECT book, count(DISTINCT (season, week, upper(trim(home_team)), upper(trim(away_team)))) "
        "FROM lines GROUP BY book").fetchall()}
    for r in market.approx_matchups_per_book(spark, odd_dir).collect():
        assert abs(r["matchups"] - exact[r["book"]]) <= 0.02 * exact[r["book"]]
    spreads = duck_odd.sql(
        "SELECT season, list(home_spread ORDER BY home_spread) FROM (SELECT DISTINCT ON (quote_id) * "
        "FROM lines ORDER BY quote_id) WHERE home_spread IS NOT NULL GROUP BY season").fetchall()
    values = {s: v for s, v in spreads}
    for r in market.approx_spread_quantiles(spark, odd_dir).collect():
        v = values[r["season"]]
        n = len(v)
        assert r["n"] == n
        for q, col in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75")):
            target = int(np.ceil(q * n))
            ranks = [i + 1 for i, x in enumerate(v) if x == r[col]]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n


def test_heavy_hitters_find_the_hot_matchup(spark, odd_dir):
    rows = market.heavy_hitter_matchups(spark, odd_dir).collect()
    assert rows and all(r["share"] >= 0.01 for r in rows)


def test_schedule_components_follow_long_chains(spark):
    # season 1: a chain T09-T08-...-T00 and a separate pair X1-X2; season 2 reuses codes
    chain = [(1, f"T{i:02d}", f"T{i - 1:02d}") for i in range(9, 0, -1)]
    edges = spark.createDataFrame(chain + [(1, "X2", "X1"), (2, "T05", "X1")],
                                  "season int, a string, b string")
    got = {(r["season"], r["team"]): r["label"]
           for r in ratings.schedule_components(edges).collect()}
    want = {(1, f"T{i:02d}"): "T00" for i in range(10)}
    want.update({(1, "X1"): "X1", (1, "X2"): "X1", (2, "T05"): "T05", (2, "X1"): "T05"})
    assert got == want


def test_schedule_components_have_no_round_limit(spark):
    # a 150-team path with the smallest code in the middle, plus random extra links,
    # checked against a union-find over the same edges
    import random

    rng = random.Random(7)
    codes = [f"C{i:03d}" for i in range(150)]
    order = codes[75:] + codes[:75]
    edges = [(3, order[i], order[i + 1]) for i in range(len(order) - 1)]
    edges += [(4, rng.choice(codes[:40]), rng.choice(codes[:40])) for _ in range(30)]
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for s, a, b in edges:
        ra, rb = find((s, a)), find((s, b))
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    df = spark.createDataFrame(edges, "season int, a string, b string")
    got = {(r["season"], r["team"]): r["label"]
           for r in ratings.schedule_components(df).collect()}
    assert got == {k: find(k)[1] for k in parent}


def test_laplacian_ratings_match_game_level_least_squares():
    # invented pair sums of five teams; pair (0, 1) met three times
    home = np.array([0, 1, 2, 3, 4, 0])
    away = np.array([1, 2, 3, 4, 0, 2])
    n = np.array([3.0, 1.0, 1.0, 2.0, 1.0, 1.0])
    margin_sum = np.array([12.0, -3.0, 7.0, 1.0, -10.0, 4.0])
    r, b, played = ratings.laplacian_ratings(home, away, n, margin_sum, 5)
    rows, ys = [], []
    for h, a, k, m in zip(home, away, n, margin_sum):
        for _ in range(int(k)):
            row = np.zeros(5)
            row[h], row[a] = 1.0, -1.0
            rows.append(row)
            ys.append(m / k)
    want = np.linalg.lstsq(np.array(rows), np.array(ys), rcond=None)[0]
    assert np.allclose(r, want - want.mean(), atol=1e-10) and abs(r.sum()) < 1e-10
    assert played.tolist() == [5.0, 4.0, 3.0, 3.0, 3.0]
