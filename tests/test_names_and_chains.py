"""Spellings of names and chains of wins against plain Python.

Names and results here are made up for the tests.
"""

from __future__ import annotations

import itertools
import random
import unicodedata
from collections import defaultdict

from pyspark.sql import functions as F

from matchup_analytics.operators.chains import victory_chains
from matchup_analytics.operators.names import plain_form, quarterback_spellings
from matchup_analytics.plans import features, ratings


def edits(a, b):
    """0 or 1 edits between two texts, None if more."""
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        different = sum(x != y for x, y in zip(a, b))
        return different if different < 2 else None
    return 1 if any(b[:i] + b[i + 1:] == a for i in range(len(b))) else None


def all_spellings(games):
    seen, teams = defaultdict(set), defaultdict(set)
    for game, home_qb, away_qb, home, away in games:
        for raw, team in ((home_qb, home), (away_qb, away)):
            name = unicodedata.normalize("NFC", (raw or "").strip(" "))
            if name:
                seen[name].add(game)
                teams[name].add(team)
    out = []
    for a, b in itertools.combinations(sorted(seen), 2):
        n = edits(plain_form(a), plain_form(b))
        if n is not None:
            out.append((a, b, n, len(seen[a]), len(seen[b]), len(teams[a] & teams[b])))
    return sorted(out)


COLUMNS = ["game_id", "home_qb_name", "away_qb_name", "home_team", "away_team"]


def test_spellings_of_made_up_names(spark):
    rng = random.Random(1)
    typed = ["José Vega", "Jose Vega", "José Vega", " JOSE VEGA", "Jose Vegas", "ose Vega", "Hose Vega",
             "Jøse Vega", "J", "K", "Jo", "", "  ", None, "José  Vega", "Vega Jose", "한글", "한길"]
    typed += ["".join(rng.choice("abé") for _ in range(rng.randrange(1, 5))) for _ in range(60)]
    games = [(f"g{i}", rng.choice(typed), rng.choice(typed), rng.choice("XYZ"), rng.choice("XYZ"))
             for i in range(400)]
    df = spark.createDataFrame(games, ", ".join(f"{c} string" for c in COLUMNS))
    got = sorted(map(tuple, quarterback_spellings(df).collect()))
    assert got == all_spellings(games) and {r[2] for r in got} == {0, 1}


def test_spellings_of_a_feed(spark, odd_dir):
    games = features.upsert_games(spark, odd_dir).select(*COLUMNS).collect()
    got = ratings.quarterback_spellings(spark, odd_dir).collect()
    assert sorted(map(tuple, got)) == all_spellings(games)


def search_chains(games):
    """Breadth first from every team; among shortest chains the first by text order."""
    beat = defaultdict(set)
    for season, home, away, home_score, away_score in games:
        if home_score != away_score:
            winner, loser = (home, away) if home_score > away_score else (away, home)
            beat[season, winner].add(loser)
    out = []
    for season, start in beat:
        best, level = {start: (start,)}, [(start,)]
        while level:
            longer = sorted((*chain, team) for chain in level for team in beat.get((season, chain[-1]), ()))
            level = []
            for chain in longer:
                if chain[-1] not in best:
                    best[chain[-1]] = chain
                    level.append(chain)
        out += [(season, start, end, len(chain) - 1, list(chain)) for end, chain in best.items() if end != start]
    return sorted(out)


def test_chains_equal_breadth_first_search(spark, odd_dir):
    rng = random.Random(2)
    played = [(season, *rng.sample([f"T{i}" for i in range(14)], 2), rng.randrange(4), rng.randrange(4))
              for season in (1, 2) for _ in range(22)]
    df = spark.createDataFrame([(s, h, a, float(x), float(y)) for s, h, a, x, y in played],
                               "season int, home_team string, away_team string, home_score double, away_score double")
    got = sorted((r.season, r.winner, r.loser, r.wins, r.chain) for r in victory_chains(df).collect())
    assert got == search_chains(played) and max(r[3] for r in got) > 3

    games = features.upsert_games(spark, odd_dir).where(
        "season IS NOT NULL AND home_score IS NOT NULL AND away_score IS NOT NULL").select(
        "season", "home_team", "away_team", "home_score", "away_score").collect()
    got = ratings.victory_chains(spark, odd_dir)
    assert sorted(map(tuple, got.collect())) == search_chains(games)
    assert victory_chains(df.where(F.lit(False))).count() == 0
