"""Names that may be spellings of one name."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def plain_form(name: str) -> str:
    """The name in lower case without accents: those that canonical decomposition splits off."""
    parts = unicodedata.normalize("NFD", name.lower())
    return unicodedata.normalize("NFC", "".join(c for c in parts if not unicodedata.combining(c)))


def _forms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        raw = batch.column("raw")
        names = [unicodedata.normalize("NFC", r.as_py().strip(" ")) for r in raw]
        yield pa.RecordBatch.from_arrays(
            [raw, pa.array(names, pa.string()), pa.array(map(plain_form, names), pa.string())],
            ["raw", "name", "form"])


def name_forms(raw: DataFrame) -> DataFrame:
    """``raw``, ``name`` and plain ``form`` of every distinct name; blank ones are left out.

    ``raw`` has one column of names as they were typed.
    """
    names = raw.toDF("raw").where("raw IS NOT NULL").distinct()
    return names.mapInArrow(_forms, "raw string, name string, form string").where("name <> ''")


def alike_names(names: DataFrame) -> DataFrame:
    """Pairs of different names whose plain forms are equal or one edit apart.

    ``names`` has a ``name`` and its ``form``, each name once.  An edit inserts,
    deletes or replaces one character.  Two forms within one edit are equal after
    at most one character is left out of each, so names meet on what such
    omissions leave; no name is compared with all others.  Gives ``name_a``, the
    smaller one by text order, ``name_b`` and ``edits``.
    """
    length = F.length("form")
    left_out = F.transform(F.sequence(F.lit(1), length), lambda i: F.concat(
        F.substring("form", F.lit(1), i - 1), F.substring("form", i + 1, length)))
    left_out = F.when(length > 0, left_out).otherwise(F.array(F.lit("")))
    keyed = names.select("name", "form", F.explode(F.array_distinct(
        F.array_append(left_out, F.col("form")))).alias("key"))
    other = keyed.select("key", F.col("name").alias("name_b"), F.col("form").alias("form_b"))
    pairs = keyed.join(other, "key").where("name < name_b").select(
        F.col("name").alias("name_a"), "name_b", F.levenshtein("form", "form_b", 1).alias("edits"))
    return pairs.where("edits >= 0").distinct()


def quarterback_spellings(games: DataFrame) -> DataFrame:
    """Quarterback names that may be spellings of one name, with the games and teams of each.

    ``games`` has one row per game.
    """
    starts = games.select("game_id", F.inline(F.array(
        F.struct(F.col("home_qb_name").alias("raw"), F.col("home_team").alias("team")),
        F.struct(F.col("away_qb_name").alias("raw"), F.col("away_team").alias("team")))))
    forms = name_forms(starts.select("raw"))
    named = starts.join(forms, "raw").groupBy("name", "form").agg(
        F.count_distinct("game_id").alias("games"), F.collect_set("team").alias("teams"))
    a = named.select(F.col("name").alias("name_a"), F.col("games").alias("games_a"), F.col("teams").alias("_a"))
    b = named.select(F.col("name").alias("name_b"), F.col("games").alias("games_b"), F.col("teams").alias("_b"))
    shared = F.size(F.array_intersect("_a", "_b")).cast("long")
    return alike_names(named.select("name", "form")).join(a, "name_a").join(b, "name_b").select(
        F.col("name_a").alias("qb_a"), F.col("name_b").alias("qb_b"), "edits", "games_a", "games_b",
        shared.alias("shared_teams"))
