"""Reading the input tables of a data folder.

A data folder holds one Parquet dataset per table (``games.parquet``,
``lines.parquet``, ``odds.parquet``, ``stadiums.parquet``).  Reading is lazy:
Spark prunes columns and pushes filters into the Parquet scan once a plan
uses the table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The raw Parquet table ``name`` of ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))
