"""The results feed: typing, validation and the latest version of each game.

The feed may send a game more than once (exact re-sends) and may later send
a corrected version with a newer ``ingested_at``.  Typing keeps every row;
validation lists what is wrong with a row; the upsert keeps, per game, the
version delivered last.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, TimestampNTZType, TimestampType

from ..config import POSTSEASON, REGULAR_SEASON
from ..functions.parse import is_numeral, iso_date, lenient_double, lenient_int, numeral
from ..session import small_side
from .files import read_text_csv
from .tables import read_table

# Columns of the typed games table, in order.
TYPED_GAME_COLUMNS = (
    "game_id", "season", "game_type", "week", "gameday", "home_team", "away_team",
    "home_score", "away_score", "stadium_id", "temp", "wind",
    "home_qb_name", "away_qb_name", "notes", "ingested_at",
)

QUARANTINE_REASONS = (
    "no_season", "no_week", "bad_gameday", "bad_game_type",
    "bad_temp", "bad_wind", "one_score", "bad_stadium",
)


def _as_int(df: DataFrame, name: str) -> Column:
    dtype = df.schema[name].dataType
    if isinstance(dtype, StringType):
        return lenient_int(F.col(name)).alias(name)
    return F.col(name).cast("int").alias(name)


def _as_double(df: DataFrame, name: str) -> Column:
    dtype = df.schema[name].dataType
    if isinstance(dtype, StringType):
        return lenient_double(F.col(name)).alias(name)
    return F.col(name).cast("double").alias(name)


def _as_reading(df: DataFrame, name: str) -> Column:
    """Weather readings: the value of a plain numeral, else NULL."""
    dtype = df.schema[name].dataType
    if isinstance(dtype, StringType):
        return numeral(F.col(name)).alias(name)
    return F.col(name).cast("double").alias(name)


def _as_date(df: DataFrame, name: str) -> Column:
    dtype = df.schema[name].dataType
    if isinstance(dtype, DateType):
        return F.col(name).alias(name)
    if isinstance(dtype, (TimestampType, TimestampNTZType)):
        return F.to_date(F.col(name)).alias(name)
    return iso_date(F.col(name).cast("string")).alias(name)


def type_games(raw: DataFrame, keep_others: bool = False) -> DataFrame:
    """Type the raw feed leniently, one output row per input row.

    ``gameday`` becomes a date only when the whole text is a valid ISO date;
    ``temp`` and ``wind`` become numbers only when the whole text is a plain
    decimal numeral.  Text columns pass through untouched (no trimming or
    re-casing), and columns the feed does not carry come out as NULL.  Columns
    that are not part of the games table are dropped unless ``keep_others``.
    """
    cols = set(raw.columns)
    out = []
    for name in TYPED_GAME_COLUMNS:
        if name not in cols:
            dtype = {"season": "int", "week": "int", "gameday": "date",
                     "home_score": "double", "away_score": "double",
                     "temp": "double", "wind": "double",
                     "ingested_at": "timestamp_ntz"}.get(name, "string")
            out.append(F.lit(None).cast(dtype).alias(name))
        elif name in ("season", "week"):
            out.append(_as_int(raw, name))
        elif name in ("home_score", "away_score"):
            out.append(_as_double(raw, name))
        elif name in ("temp", "wind"):
            out.append(_as_reading(raw, name))
        elif name == "gameday":
            out.append(_as_date(raw, name))
        else:
            out.append(F.col(name))
    if keep_others:
        out += [F.col(f"`{c}`") for c in raw.columns if c not in TYPED_GAME_COLUMNS]
    return raw.select(*out)


def ingest_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed games table of a data folder (every raw row kept)."""
    return type_games(read_table(spark, data_dir, "games"))


# Columns a CSV file of games must have; the others may be absent.
REQUIRED_GAME_COLUMNS = ("season", "week", "gameday", "home_team", "away_team",
                         "home_score", "away_score")


def read_games_csv(spark: SparkSession, path: str) -> DataFrame:
    """The typed games of a CSV file, one row per line of the file.

    Columns the games table does not know are kept after the known ones, as text.
    """
    raw = read_text_csv(spark, path, REQUIRED_GAME_COLUMNS)
    if "ingested_at" in raw.columns:
        raw = raw.withColumn("ingested_at", F.col("ingested_at").try_cast("timestamp_ntz"))
    return type_games(raw, keep_others=True)


def write_typed_games(games: DataFrame, path: str) -> None:
    """Write the typed games table as Parquet, partitioned by season."""
    games.write.mode("overwrite").partitionBy("season").parquet(path)


def quarantine_reasons(raw: DataFrame, stadium_ids: DataFrame) -> DataFrame:
    """One row per distinct (game_id, ingested_at, reason) a raw row fails.

    Rules are checked on the raw values.  ``stadium_ids`` is a one-column
    DataFrame of known venue ids.  It is a lookup table of a few dozen
    rows: it is broadcast when its size is proven small, since a shuffle join
    on a venue id would put every game of a venue into one task.
    """
    venues = small_side(stadium_ids.select(F.col("stadium_id").alias("_known_stadium"))
                        .where(F.col("_known_stadium").isNotNull()).distinct())
    s = raw.join(venues, raw["stadium_id"] == venues["_known_stadium"], "left")

    def text(name: str) -> Column:
        return F.col(name).cast("string")

    rules = [
        ("no_season", F.col("season").isNull()),
        ("no_week", F.col("week").isNull()),
        ("bad_gameday", iso_date(text("gameday")).isNull()),
        ("bad_game_type", F.coalesce(~F.col("game_type").isin(REGULAR_SEASON, POSTSEASON),
                                     F.lit(True))),
        ("bad_temp", F.col("temp").isNotNull() & ~F.coalesce(is_numeral(text("temp")), F.lit(False))),
        ("bad_wind", F.col("wind").isNotNull() & ~F.coalesce(is_numeral(text("wind")), F.lit(False))),
        ("one_score", F.col("home_score").isNull() != F.col("away_score").isNull()),
        ("bad_stadium", F.col("stadium_id").isNotNull() & F.col("_known_stadium").isNull()),
    ]
    reasons = F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in rules]),
                       lambda r: r.isNotNull())
    return (s.select("game_id", "ingested_at", F.explode(reasons).alias("reason"))
            .distinct())


def latest_games(games: DataFrame) -> DataFrame:
    """Keep, per ``game_id``, the row with the greatest ``ingested_at``.

    Rows equal in (game_id, ingested_at) are equal in every column, so taking
    the maximum of a struct led by ``ingested_at`` is exact.  The aggregate is
    partial on the map side, so a game re-sent many times costs one row per
    task before the shuffle.
    """
    others = [c for c in games.columns if c not in ("game_id", "ingested_at")]
    latest = (games.groupBy("game_id")
              .agg(F.max(F.struct("ingested_at", *others)).alias("_row")))
    return latest.select(
        *[F.col("game_id") if c == "game_id" else F.col(f"_row.{c}").alias(c)
          for c in games.columns])


def merge_latest(target: DataFrame | None, updates: DataFrame) -> DataFrame:
    """Merge ``updates`` into ``target`` keeping the latest row per game_id.

    The merge is a commutative, idempotent reduction, so applying the same
    batch twice or in any split gives the same table.
    """
    combined = updates if target is None else target.unionByName(updates)
    return latest_games(combined)


def complete_versions(spark: SparkSession, target: str) -> list[str]:
    """The finished versions of a merged table, oldest first.

    Spark puts a ``_SUCCESS`` file into a folder once all of it is written.
    """
    folder = spark._jvm.org.apache.hadoop.fs.Path(os.path.join(target, "version-*", "_SUCCESS"))
    found = folder.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(folder)
    return sorted(f.getPath().getParent().toString() for f in found or ())


def next_version(versions: list[str]) -> str:
    """A new version's name, which sorts after all ``versions`` even if older ones are gone."""
    number = int(os.path.basename(versions[-1]).split("-")[1]) + 1 if versions else 0
    return f"version-{number:08d}-{uuid.uuid4().hex}"
