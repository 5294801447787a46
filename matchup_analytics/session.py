"""Spark session settings and a few helpers every job shares."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "matchup-analytics") -> SparkSession:
    """Create (or return) a session configured the way the jobs expect.

    Adaptive execution is on so Spark can coalesce small shuffles, split
    skewed join partitions and turn a join into a broadcast once it has
    measured the smaller side.  Time is pinned to UTC so dates derived from
    timestamps do not depend on the machine.
    """
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("WARN")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and job outputs.

    It comes from ``spark.checkpoint.dir``.  Only a local session without one
    gets a fresh temporary folder, because on a cluster a machine-local folder
    is invisible to the other executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder every executor can reach")
        # spark.checkpoint.dir is a core setting a running session cannot
        # change, so the folder is given to the context only.
        root = tempfile.mkdtemp(prefix="matchup-checkpoints-")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared checkpoint folder for one run."""
    return os.path.join(checkpoint_root(spark), "matchup-analytics", name,
                        uuid.uuid4().hex)


def collect_bounded(df: DataFrame, max_rows: int) -> list | None:
    """Collect ``df`` only if it has at most ``max_rows`` rows.

    Pulls at most ``max_rows + 1`` rows to the driver, so the size bound is
    enforced by the query itself rather than assumed.  Returns ``None`` when
    the result is larger; the caller then keeps the work distributed.
    """
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        return None
    return rows


def small_side(df: DataFrame, max_rows: int = 100_000) -> DataFrame:
    """Broadcast ``df`` when it provably has at most ``max_rows`` rows.

    The rows are collected under :func:`collect_bounded` and turned back into
    a broadcast DataFrame with the same schema, so the bound is checked, not
    estimated.  Larger inputs come back unchanged and Spark shuffles them.
    """
    from pyspark.sql import functions as F

    rows = collect_bounded(df, max_rows)
    if rows is None:
        return df
    spark = df.sparkSession
    return F.broadcast(spark.createDataFrame(rows, schema=df.schema))
