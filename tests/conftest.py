"""Shared fixtures: one local Spark session and DuckDB views of the tables.

The folder holding the sf0.001, sf0.01 and sf0.1 data folders comes from
the TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import os

import duckdb
import pytest

from matchup_analytics.session import build_session, checkpoint_root

TABLES = ("games", "lines", "odds", "stadiums")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", shuffle_partitions=4, app_name="matchup-tests")
    # the cluster's checkpoint folder, or a fresh local one when unset
    checkpoint_root(session)
    yield session


def _duck(folder: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.fixture(scope="session")
def sf_dir() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return os.path.join(data_root(), "odd")


@pytest.fixture(scope="session")
def duck_sf(sf_dir):
    return _duck(sf_dir)


@pytest.fixture(scope="session")
def duck_odd(odd_dir):
    return _duck(odd_dir)
