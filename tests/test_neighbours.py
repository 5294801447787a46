"""Nearest earlier games against a comparison of all pairs."""

from __future__ import annotations

import random

import numpy as np
import pytest

from matchup_analytics.operators.neighbours import nearest_earlier
from matchup_analytics.plans import features

COLUMNS = ["a", "b", "c"]
SCHEMA = "id string, day int, offered boolean, a double, b double, c double"


def all_pairs(rows, k=10):
    """(id, rank, match, distance) by looking at every earlier row."""
    names = [r[0] for r in rows]
    days = np.array([r[1] for r in rows])
    offered = np.array([r[2] for r in rows])
    points = np.array([r[3:] for r in rows])
    out = []
    for i, name in enumerate(names):
        distance = np.round(np.sqrt(((points - points[i]) ** 2).sum(axis=1)), 6)
        earlier = np.flatnonzero((days < days[i]) & offered)
        best = sorted(earlier, key=lambda j: (distance[j], -days[j], names[j]))[:k]
        out += [(name, n + 1, names[j], distance[j]) for n, j in enumerate(best)]
    return sorted(out)


@pytest.mark.parametrize("cell_rows", [10_000, 150])
def test_nearest_earlier_equals_all_pairs(spark, cell_rows):
    rng = random.Random(5)
    # made-up form on a coarse grid, so that many distances tie
    rows = [(f"g{i:04d}", rng.randrange(60), rng.random() < 0.9, *[rng.gauss(0, 12) // 3 * 3 / s for s in (1, 3, 5)])
            for i in range(1500)]
    got = nearest_earlier(spark.createDataFrame(rows, SCHEMA), COLUMNS, 10, cell_rows)
    want = all_pairs(rows)
    assert sorted((*r[:3], round(r.distance, 6)) for r in got.collect()) == want


def test_similar_games_of_a_feed(spark, small_dir):
    form = features.form_as_known(spark, small_dir).dropna(subset=features.FORM_DIFFERENCES).collect()
    rows = [(r.game_id, r.gameday.toordinal(), r.point_diff is not None,
             *[r[c] for c in features.FORM_DIFFERENCES]) for r in form]
    margins = {r.game_id: r.point_diff for r in form}
    got = features.similar_past_games(spark, small_dir).collect()
    assert sorted((r.game_id, r.rank, r.similar_game_id, round(r.distance, 6)) for r in got) == all_pairs(rows)
    assert all(r.similar_margin == margins[r.similar_game_id] for r in got)


def test_no_rows_have_no_neighbours(spark):
    assert nearest_earlier(spark.createDataFrame([], SCHEMA), COLUMNS).count() == 0
