"""Closing-line value, pick returns by book, weekly power rankings and
starter form.

Closing-line value is compared with its check SQL.  Pick returns are
recomputed in pandas from the jobs they combine (leak-free scores, closing
quotes and played games), and the payout rule is checked on hand-made
prices.  Weekly ratings are re-solved with NumPy per week and per linked
group of teams, with the zero-sum condition imposed as an extra equation.
Starter form is compared with its check SQL, recomputed per team in pandas
and checked on a hand-made schedule.
"""

from __future__ import annotations

import numpy as np
import pandas as pd

from matchup_analytics.config import PUBLISHED_MARGIN_WEIGHTS
from matchup_analytics.operators import form as form_ops
from matchup_analytics.operators.picks import score_games
from matchup_analytics.plans import features, market, ratings
from matchup_analytics.plans import features_sql as FS
from matchup_analytics.plans import market_sql as M

from .compare import assert_same_rows


def test_closing_line_value_matches_check_sql(spark, odd_dir, duck_odd):
    assert_same_rows(market.closing_line_value(spark, odd_dir),
                     duck_odd.sql(M.CLOSING_LINE_VALUE_SQL).df())


def test_win_payout_of_american_prices(spark):
    prices = spark.createDataFrame([(150,), (-150,), (100,), (-100,), (0,), (None,)], "m int")
    got = [r[0] for r in prices.select(market.win_payout(prices["m"])).collect()]
    assert got[:4] == [1.5, 100 / 150, 1.0, 1.0]
    assert got[4] is None and got[5] is None


def test_pick_roi_by_book_against_pandas(spark, odd_dir):
    scored = score_games(features.features_of(spark, odd_dir, include_current=False),
                         PUBLISHED_MARGIN_WEIGHTS).select("game_id", "model_spread").toPandas()
    model = scored.groupby("game_id", as_index=False)["model_spread"].mean()
    closing = market.closing_lines(spark, odd_dir).toPandas()
    played = features.upsert_games(spark, odd_dir).toPandas()
    played = played[played.home_score.notna() & played.away_score.notna()]
    played = played.assign(margin=played.home_score - played.away_score)[
        ["game_id", "season", "margin"]]
    bets = closing.merge(model, on="game_id").merge(played, on="game_id")

    def payout(m):
        if m is None or pd.isna(m) or m == 0:
            return None
        return m / 100.0 if m > 0 else 100.0 / -m

    rows = []
    for b in bets.itertuples():
        home = b.model_spread >= 0
        p = payout(b.home_moneyline if home else b.away_moneyline)
        if p is None:
            continue
        won = b.margin > 0 if home else b.margin < 0
        lost = b.margin < 0 if home else b.margin > 0
        rows.append((b.season, b.book, won, lost, b.margin == 0,
                     p if won else (-1.0 if lost else 0.0)))
    t = pd.DataFrame(rows, columns=["season", "book", "won", "lost", "push", "units"])
    want = t.groupby(["season", "book"], as_index=False, dropna=False).agg(
        bets=("units", "size"), wins=("won", "sum"), losses=("lost", "sum"),
        pushes=("push", "sum"), units=("units", "sum"))
    want["roi"] = want.units / want.bets
    assert len(want) > 0
    assert_same_rows(market.pick_roi_by_book(spark, odd_dir), want)


def _components(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        parent[find(a)] = find(b)
    groups = {}
    for t in list(parent):
        groups.setdefault(find(t), []).append(t)
    return list(groups.values())


def test_weekly_power_rankings_against_numpy(spark, odd_dir):
    g = market.regular_played_games(spark, odd_dir).toPandas()
    g = g[g.week.notna()].assign(margin=g.home_score - g.away_score)
    rows = []
    for season, sg in g.groupby("season"):
        league_of = {}
        for comp in _components(zip(sg.home_team, sg.away_team)):
            for t in comp:
                league_of[t] = min(comp)
        for week in sorted(sg.week.unique()):
            upto = sg[sg.week <= week]
            for comp in _components(zip(upto.home_team, upto.away_team)):
                teams = sorted(comp)
                idx = {t: i for i, t in enumerate(teams)}
                cg = upto[upto.home_team.isin(comp)]
                a = np.zeros((len(cg) + 1, len(teams)))
                for i, (h, w) in enumerate(zip(cg.home_team, cg.away_team)):
                    a[i, idx[h]] += 1.0
                    a[i, idx[w]] -= 1.0
                a[-1, :] = 1.0  # ratings of a linked group sum to zero
                y = np.append(cg.margin.to_numpy(float), 0.0)
                r = np.linalg.lstsq(a, y, rcond=None)[0]
                for t in teams:
                    n = int((cg.home_team == t).sum() + (cg.away_team == t).sum())
                    rows.append((int(season), int(week), league_of[t], t, n, r[idx[t]]))
    want = pd.DataFrame(rows, columns=["season", "week", "league", "team", "games", "srs"])
    # ratings equal up to the solver's rounding noise tie
    want["rank"] = (want.assign(r=want.srs.round(9)).groupby(["season", "week", "league"])["r"]
                    .rank(method="min", ascending=False).astype(int))
    assert len(want) > 0
    got = ratings.weekly_power_rankings(spark, odd_dir)
    assert_same_rows(got, want, digits=6)


def _starter_form_by_brute_force(pdf: pd.DataFrame) -> dict:
    """Starter and previous-three-starter-games means from each team's rows."""
    want = {}
    for (season, team), g in pdf.groupby(["season", "team"]):
        g = g.sort_values("position")
        counts = g["team_qb"].dropna().value_counts()
        starter = (min(q for q, n in counts.items() if n == counts.max())
                   if len(counts) else None)
        done = []
        for r in g.itertuples():
            last = [x for x in done[-3:] if not pd.isna(x)]
            want[(season, team, r.position)] = (
                starter, len(done), float(np.mean(last)) if last else None)
            if starter is not None and r.team_qb == starter:
                done.append(r.point_diff)
    return want


def test_starter_form_matches_brute_force(spark, odd_dir, sf_dir):
    for folder in (odd_dir, sf_dir):
        got = features.starter_form(spark, folder).toPandas()
        want = _starter_form_by_brute_force(got)
        assert len(want) == len(got)
        for r in got.itertuples():
            starter, prior, mean = want[(r.season, r.team, r.position)]
            assert r.starter_qb == starter and r.prior_starter_games == prior
            assert r.by_starter == (starter is not None and r.team_qb == starter)
            if mean is None:
                assert pd.isna(r.starter_roll3_pd)
            else:
                assert abs(r.starter_roll3_pd - mean) < 1e-9


def test_starter_form_matches_check_sql(spark, odd_dir, duck_odd):
    assert_same_rows(features.starter_form(spark, odd_dir),
                     duck_odd.sql(FS.STARTER_FORM_SQL).df())


def test_starter_form_skips_backup_starts(spark):
    # made-up schedule of one team: A starts games 1, 2, 4, 5; backup B starts game 3
    rows = [("g1", 1, "2020-09-01", "A", 7.0, 0.0), ("g2", 2, "2020-09-08", "A", 14.0, 0.0),
            ("g3", 3, "2020-09-15", "B", 0.0, 30.0), ("g4", 4, "2020-09-22", "A", 21.0, 0.0),
            ("g5", 5, "2020-09-29", "A", 3.0, 0.0)]
    games = spark.createDataFrame(
        [(g, 2020, w, day, "T1", "T2", home, away, qb, "Q") for g, w, day, qb, home, away in rows],
        "game_id string, season int, week int, day string, home_team string, away_team string, "
        "home_score double, away_score double, home_qb_name string, away_qb_name string",
    ).selectExpr("*", "to_date(day) AS gameday", "TIMESTAMP_NTZ'2021-01-01 00:00:00' AS ingested_at")
    out = {r["game_id"]: r for r in form_ops.with_starter_form(form_ops.team_games(games))
           .where("team = 'T1'").collect()}
    assert out["g1"]["starter_roll3_pd"] is None
    assert not out["g3"]["by_starter"] and out["g3"]["starter_qb"] == "A"
    assert out["g4"]["starter_roll3_pd"] == (7.0 + 14.0) / 2
    assert out["g5"]["starter_roll3_pd"] == (7.0 + 14.0 + 21.0) / 3
