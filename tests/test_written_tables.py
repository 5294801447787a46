"""Jobs that write or merge tables: what they leave behind is read back."""

from __future__ import annotations

import datetime as dt
import os
import shutil

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchup_analytics.functions.parse import iso_date, numeral
from matchup_analytics.plans import features, picks
from matchup_analytics.sources import files
from matchup_analytics.sources.games import ingest_games


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_typed_games_are_written(spark, odd_dir, tmp_path):
    path = str(tmp_path / "typed")
    out = features.ingest_games_table(spark, odd_dir, path)
    typed = ingest_games(spark, odd_dir)
    assert out.dtypes == typed.dtypes and rows(out) == rows(typed)


def test_quarantine_leaves_the_passing_games(spark, odd_dir, tmp_path):
    failed = features.quarantine_games(spark, odd_dir, str(tmp_path))
    passing = spark.read.parquet(str(tmp_path / "games"))
    typed = ingest_games(spark, odd_dir)
    bad = {(r.game_id, r.ingested_at) for r in failed.collect()}
    want = [r for r in typed.select("game_id", "ingested_at").collect() if tuple(r) not in bad]
    assert bad and sorted(map(tuple, want), key=repr) == rows(passing.select("game_id", "ingested_at"))


def test_merging_games_twice_changes_nothing(spark, odd_dir, small_dir, tmp_path):
    one, two = str(tmp_path / "one"), str(tmp_path / "two")
    first = rows(features.upsert_games(spark, odd_dir, one))
    assert rows(features.upsert_games(spark, odd_dir, one)) == first
    both = rows(features.upsert_games(spark, small_dir, one))
    features.upsert_games(spark, small_dir, two)
    assert rows(features.upsert_games(spark, odd_dir, two)) == both


def newest_only(folder, target):
    """A copy of a folder of versions in which only the newest is left."""
    newest = max(os.listdir(folder))
    shutil.copytree(os.path.join(folder, newest), os.path.join(target, newest))


def test_merges_go_on_when_only_the_newest_version_is_left(spark, odd_dir, small_dir, tmp_path):
    full, bare = str(tmp_path / "full"), str(tmp_path / "bare")
    features.upsert_games(spark, odd_dir, full)
    features.upsert_games(spark, odd_dir, full)
    newest_only(full, bare)
    both = rows(features.upsert_games(spark, small_dir, bare))
    assert rows(features.upsert_games(spark, small_dir, bare)) == both
    assert both == rows(features.upsert_games(spark, small_dir, full))


def test_text_with_a_final_line_break_is_no_number_or_date(spark):
    df = spark.createDataFrame([("70\n",), ("70",), ("2024-01-02\n",)], "t string")
    assert [r[0] for r in df.select(numeral(F.col("t"))).collect()] == [None, 70.0, None]
    assert df.select(iso_date(F.col("t")).alias("d")).where("d is not null").count() == 0


def test_both_feature_forms_keep_microseconds(spark, odd_dir, tmp_path):
    table = features.features_of(spark, odd_dir).limit(20).withColumn(
        "ingested_at", F.lit(dt.datetime(2024, 1, 2, 3, 4, 5, 123456)).cast("timestamp_ntz"))
    files.write_features(table, str(tmp_path))
    for read in (files.read_features_csv, files.read_features_parquet):
        back = read(spark, str(tmp_path)).select("ingested_at").distinct().collect()
        assert [r[0].microsecond for r in back] == [123456]


def test_reloading_features_compares_both_forms(spark, odd_dir, monkeypatch):
    assert picks.reload_features(spark, odd_dir).count() == features.features_of(spark, odd_dir).count()
    read = files.read_features_csv
    monkeypatch.setattr(files, "read_features_csv",
                        lambda *a: read(*a).withColumn("home_score", F.col("home_score") + 1))
    with pytest.raises(ValueError):
        picks.reload_features(spark, odd_dir)
