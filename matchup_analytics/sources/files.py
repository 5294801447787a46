"""Writing job outputs and reading them back.

The feature table is written twice, as Parquet partitioned by season (for
Spark readers, with partition pruning on season) and as CSV with a header
(for anything else).  Readers bind columns by header name and cast them to
the feature schema, so a file written by another tool reads the same way.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (BooleanType, DateType, DoubleType, IntegerType,
                               StringType, StructField, StructType, TimestampNTZType)

from ..functions.parse import lenient_double, lenient_int

# The feature table: column order and types.
FEATURE_SCHEMA = StructType([
    StructField("game_id", StringType()),
    StructField("season", IntegerType()),
    StructField("week", IntegerType()),
    StructField("gameday", DateType()),
    StructField("home_team", StringType()),
    StructField("away_team", StringType()),
    StructField("home_score", DoubleType()),
    StructField("away_score", DoubleType()),
    StructField("point_diff", DoubleType()),
    StructField("total_points", DoubleType()),
    StructField("home_win", IntegerType()),
    StructField("is_dome", BooleanType()),
    StructField("temp", DoubleType()),
    StructField("wind", DoubleType()),
    StructField("temp_bucket", StringType()),
    StructField("wind_bucket", StringType()),
    StructField("home_roll3_pd", DoubleType()),
    StructField("away_roll3_pd", DoubleType()),
    StructField("roll3_pd_diff", DoubleType()),
    StructField("roll5_pd_diff", DoubleType()),
    StructField("home_roll3_pf", DoubleType()),
    StructField("away_roll3_pf", DoubleType()),
    StructField("home_roll3_pa", DoubleType()),
    StructField("away_roll3_pa", DoubleType()),
    StructField("roll3_pf_diff", DoubleType()),
    StructField("roll3_pa_diff", DoubleType()),
    StructField("home_qb_name", StringType()),
    StructField("away_qb_name", StringType()),
    StructField("stadium_id", StringType()),
    StructField("game_type", StringType()),
    StructField("notes", StringType()),
    StructField("ingested_at", TimestampNTZType()),
    StructField("home_loss", IntegerType()),
    StructField("home_tie", IntegerType()),
    StructField("home_roll5_pd", DoubleType()),
    StructField("away_roll5_pd", DoubleType()),
])
FEATURE_COLUMNS = tuple(f.name for f in FEATURE_SCHEMA.fields)

# The published row order, by name; missing values come last.
FEATURE_ORDER = ("season", "week", "gameday", "home_team")

# Columns without which the fitting and picks steps cannot run.
REQUIRED_FEATURE_COLUMNS = ("season", "week", "home_team", "away_team",
                            "home_score", "away_score")

# Text is kept exactly: Spark's CSV writer would otherwise trim blanks, and
# times keep their microseconds.
_CSV_OPTIONS = {"header": "true", "escape": '"', "multiLine": "true",
                "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
                "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
                "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def parquet_dir(out_dir: str) -> str:
    return os.path.join(out_dir, "parquet")


def csv_dir(out_dir: str) -> str:
    return os.path.join(out_dir, "csv")


def write_features(features: DataFrame, out_dir: str, csv: bool = True) -> None:
    """Write the feature table under ``out_dir``, replacing earlier output.

    The features are computed once: the CSV is written from the Parquet form.
    Rows of a file are sorted by season, week, gameday and home team; the
    order does not hold from one file to the next (see :func:`write_ordered_csv`).
    """
    (features.sortWithinPartitions(*[F.col(c).asc_nulls_last() for c in FEATURE_ORDER]).write.mode("overwrite").partitionBy("season")
     .parquet(parquet_dir(out_dir)))
    if csv:
        written = read_features_parquet(features.sparkSession, out_dir)
        write_csv(written.select(*features.columns).sortWithinPartitions(*[F.col(c).asc_nulls_last() for c in FEATURE_ORDER]), csv_dir(out_dir))


def conform_features(df: DataFrame, required=REQUIRED_FEATURE_COLUMNS) -> DataFrame:
    """Cast a read-back feature table to the feature schema, by column name.

    Fails when a required column is missing; optional missing columns come
    back as NULL and unknown columns are kept, as text, after the known ones.
    """
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise ValueError(f"feature table lacks required columns: {missing}")
    out = []
    for field in FEATURE_SCHEMA.fields:
        name, dtype = field.name, field.dataType
        if name not in df.columns:
            out.append(F.lit(None).cast(dtype).alias(name))
            continue
        src = df.schema[name].dataType
        c = F.col(name)
        if src == dtype:
            out.append(c.alias(name))
        elif isinstance(src, StringType) and isinstance(dtype, DoubleType):
            out.append(lenient_double(c).alias(name))
        elif isinstance(src, StringType) and isinstance(dtype, IntegerType):
            out.append(lenient_int(c).alias(name))
        elif isinstance(src, StringType) and isinstance(dtype, BooleanType):
            text = F.lower(F.trim(c))
            out.append(F.when(text.isin("true", "1"), F.lit(True))
                       .when(text.isin("false", "0"), F.lit(False)).alias(name))
        elif isinstance(src, StringType):
            out.append(c.try_cast(dtype).alias(name))
        else:
            out.append(c.cast(dtype).alias(name))
    extra = [F.col(c) for c in df.columns if c not in FEATURE_COLUMNS]
    return df.select(*out, *extra)


def read_features_parquet(spark: SparkSession, out_dir: str) -> DataFrame:
    """Read the Parquet form of the feature table written by write_features."""
    return conform_features(spark.read.parquet(parquet_dir(out_dir)))


def read_features_csv(spark: SparkSession, out_dir: str) -> DataFrame:
    """Read the CSV form: every column as text, then typed by header name."""
    raw = spark.read.options(**_CSV_OPTIONS).csv(csv_dir(out_dir))
    return conform_features(raw)


def write_csv(df: DataFrame, path: str) -> None:
    """Write a table as CSV with a header, replacing earlier output."""
    df.write.mode("overwrite").options(**_CSV_OPTIONS).csv(path)


def write_ordered_csv(features: DataFrame, path: str) -> None:
    """Write features as CSV that reads from first week to last.

    Spark sorts by range, so file names and the lines of each file follow
    season, week, gameday and home team (missing last).
    """
    write_csv(features.orderBy(*[F.col(c).asc_nulls_last() for c in FEATURE_ORDER]), path)


def read_in_file_order(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Rows of a CSV folder with their ``position``: files by name, then lines from the top.

    A file with quoted line breaks is never split, so its rows follow each
    other in one task and their running ids differ by one.  Only one row per
    file goes into the running total of file sizes.
    """
    rows = spark.read.options(**_CSV_OPTIONS).schema(schema).csv(path).select(
        "*", F.col("_metadata.file_name").alias("_file"), F.monotonically_increasing_id().alias("_id"))
    sizes = rows.groupBy("_file").agg(F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("_file", (F.coalesce(F.sum("_n").over(before), F.lit(0))
                                    - F.col("_first") + 1).alias("_shift"))
    return rows.join(starts, "_file").select((F.col("_id") + F.col("_shift")).alias("position"),
                                             *schema.fieldNames())


# Words that stand for a missing value in the CSV files users hold.
MISSING_WORDS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "1.#IND", "1.#QNAN", "-NaN", "-nan",
    "NaN", "nan", "<NA>", "N/A", "n/a", "NA", "NULL", "null", "None",
)


def read_text_csv(spark: SparkSession, path: str, required: Sequence[str]) -> DataFrame:
    """A user's CSV file with every column as text and missing-value words as NULL.

    Columns are found by header name.  All other text is kept as it is,
    blanks and line breaks included.  Fails when a required column is absent.
    """
    raw = spark.read.options(**_CSV_OPTIONS).csv(path)
    missing = [c for c in required if c not in raw.columns]
    if missing:
        raise ValueError(f"{path} lacks required columns: {missing}")
    return raw.select(*[F.when(~F.col(f"`{c}`").isin(*MISSING_WORDS), F.col(f"`{c}`")).alias(c)
                        for c in raw.columns])
