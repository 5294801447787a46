"""Exact duplicates, combined in three stages that all compare whole texts.

1. Each task combines equal texts among the rows it reads.
2. What is left is merged in salted groups, so that a text copied across the
   whole corpus is spread over many tasks.
3. The winners of the salts are merged into one winner per text.

Every stage groups by digest and text together: the digest spreads the rows,
the text decides.  Rows then learn their winner through the digest alone,
after a check that no two different texts share one; should that happen, the
rows concerned are matched by text.

Defined results for odd input:

* a NULL text counts as empty, so NULL and empty texts are copies;
* of equal texts the row with the largest id stays; NULL ids come last, and a
  group with only NULL ids has a NULL ``keep_id``;
* fully repeated rows share one id: each is listed, and each is marked as
  kept if its id is the winner's (``one_of_each`` keeps a single row);
* an empty table gives an empty result, and columns besides id and text are
  not looked at.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import scratch_dir
from .graph import free_name, look_up

# Each text is merged in this many salted groups before its salts are combined.
SALTS = 16


def sha256(text: Column) -> Column:
    """Lower-case hex SHA-256 of the UTF-8 bytes."""
    return F.sha2(text.cast("binary"), 256)


def text_winners(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                 digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """One row per distinct text: ``digest, body, keep_id, group_size``."""
    body = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(F.col(doc_id).alias("id"), body.alias("body"))
    # the partition number is constant in a task: equal texts of a task meet there
    rows = rows.select("id", "body", digest(F.col("body")).alias("digest"),
                       (F.spark_partition_id() % SALTS).alias("salt"))
    salted = (rows.groupBy("digest", "salt", "body")
              .agg(F.max("id").alias("id"), F.count(F.lit(1)).alias("n")))
    return (salted.groupBy("digest", "body")
            .agg(F.max("id").alias("keep_id"), F.sum("n").alias("group_size")))


def exact_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                 digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """Every row's ``doc_id, digest, keep_id, group_size, kept``."""
    spark = docs.sparkSession
    path = scratch_dir(spark, "exact-winners")
    text_winners(docs, doc_id, text, digest).drop("body").write.parquet(path)
    winners = spark.read.parquet(path)
    clashes = winners.groupBy("digest").count().where("count > 1").select("digest")
    body = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(F.col(doc_id).alias("doc_id"), body.alias("body"))
    rows = rows.withColumn("digest", digest(F.col("body")))
    if clashes.isEmpty():
        out = look_up(rows.drop("body"), winners, "digest", "group_size")
    else:
        plain = look_up(rows.join(clashes, "digest", "left_anti").drop("body"),
                        winners.join(clashes, "digest", "left_anti"), "digest", "group_size")
        texts = text_winners(docs, doc_id, text, digest).join(clashes, "digest", "left_semi")
        out = plain.unionByName(rows.join(clashes, "digest", "left_semi")
                                .join(texts, ["digest", "body"]).drop("body"))
    return out.select("doc_id", "digest", "keep_id", "group_size",
                      F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"))


def one_of_each(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` that stay: one per distinct text, all columns kept.

    Rows that repeat the winner's id and text are reduced to one of them.
    """
    keep, own_digest, whole = (free_name(docs, name) for name in ("_keep", "_digest", "_body"))
    kept = (exact_groups(docs, doc_id, text).where("kept")
            .select(F.col("doc_id").alias(keep), F.col("digest").alias(own_digest)).distinct())
    body = F.coalesce(F.col(text), F.lit(""))
    # the winners' ids are the small side: hashing them leaves the texts unsorted
    rows = docs.join(kept.hint("shuffle_hash"),
                     F.col(doc_id).eqNullSafe(F.col(keep))
                     & (sha256(body) == F.col(own_digest)), "left_semi")
    if docs.groupBy(doc_id).count().where("count > 1").isEmpty():
        return rows
    return rows.withColumn(whole, body).dropDuplicates([doc_id, whole]).drop(whole)
