"""The feature job and its parts against check SQL over the same tables."""

from __future__ import annotations

import pytest

from matchup_analytics.plans import features as P
from matchup_analytics.plans import features_sql as S

from .compare import assert_same_rows

CASES = [
    (P.build_features, S.BUILD_FEATURES_SQL),
    (P.build_features_leak_free, S.BUILD_FEATURES_LEAK_FREE_SQL),
    (P.season_weather_medians, S.SEASON_WEATHER_MEDIANS_SQL),
    (P.team_timeline, S.TEAM_TIMELINE_SQL),
    (P.quarantine_games, S.QUARANTINE_GAMES_SQL),
    (P.upsert_games, S.UPSERT_GAMES_SQL),
    (P.week_slate, S.WEEK_SLATE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_check_sql_on_odd_rows(spark, odd_dir, duck_odd, job, sql):
    assert_same_rows(job(spark, odd_dir), duck_odd.sql(sql).df())


@pytest.mark.parametrize("job,sql", CASES[:2], ids=[c[0].__name__ for c in CASES[:2]])
def test_matches_check_sql_at_scale(spark, sf_dir, duck_sf, job, sql):
    assert_same_rows(job(spark, sf_dir), duck_sf.sql(sql).df())
