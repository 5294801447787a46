"""Joins and linked groups for operators whose groups may be very large."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_root

# A key held by more than one row in HOT_SHARE is looked up by broadcast, so
# at most HOT_SHARE keys are ever broadcast.
HOT_SHARE = 1000


def free_name(table: DataFrame, name: str) -> str:
    """``name``, or a longer one if ``table`` has a column of that name."""
    taken = {c.lower() for c in table.columns}
    while name.lower() in taken:
        name += "_"
    return name


def look_up(rows: DataFrame, table: DataFrame, key: str, size: str) -> DataFrame:
    """Add the columns of ``table`` to ``rows`` by ``key`` without gathering a hot key.

    ``table`` has one row per key and tells in ``size`` how many rows hold
    it.  Very frequent keys are looked up by broadcast; their rows then carry
    a key of their own into the ordinary join, which spreads them.
    """
    total = table.agg(F.sum(size)).first()[0] or 0
    values = [c for c in table.columns if c != key]
    hot = (table.where(F.col(size) > max(1, total // HOT_SHARE))
           .select(F.col(key).alias("_hot"), F.struct(*values).alias("_hot_values")))
    marked = rows.join(F.broadcast(hot), F.col(key) == F.col("_hot"), "left")
    own = F.concat(F.lit("hot "), F.monotonically_increasing_id().cast("string"))
    marked = marked.withColumn("_key", F.when(F.col("_hot").isNull(), F.col(key)).otherwise(own))
    plain = table.select(F.col(key).alias("_key"), F.struct(*values).alias("_values"))
    found = marked.join(plain, "_key", "left").withColumn(
        "_values", F.coalesce("_hot_values", "_values"))
    return found.select(*rows.columns, *[F.col(f"_values.{v}").alias(v) for v in values])


def components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of the links ``a, b``.

    A component is named by its smallest node.  Each round gives every node
    its smallest neighbour as label and contracts the links to labels, until
    no link is left; the labels of the rounds are then applied one after
    another.  Nodes are compared by their hash, which is a one-to-one mapping
    of long integers: in that random order even a long chain loses a fixed
    share of its nodes in every round.  Nodes are never NULL.
    """
    checkpoint_root(links.sparkSession)
    links = links.where("a <> b").select("a", "b").distinct().checkpoint()
    nodes = links.select(F.col("a").alias("node")).union(links.select("b")).distinct()
    nodes = nodes.select("node", F.xxhash64("node").alias("code"))
    links = links.select(F.xxhash64("a").alias("a"), F.xxhash64("b").alias("b"))
    labels = None
    while not links.isEmpty():
        low, high = F.least("a", "b"), F.greatest("a", "b")
        ends = links.select(F.explode(F.array("a", "b")).alias("code"), low.alias("label"))
        step = ends.groupBy("code").agg(F.min("label").alias("label")).checkpoint()
        a = step.select(F.col("code").alias("a"), F.col("label").alias("_a"))
        b = step.select(F.col("code").alias("b"), F.col("label").alias("_b"))
        links = (links.select(low.alias("a"), high.alias("b")).join(a, "a").join(b, "b")
                 .where("_a <> _b").select(F.least("_a", "_b").alias("a"),
                                           F.greatest("_a", "_b").alias("b"))
                 .distinct().checkpoint())
        if labels is None:
            labels = step
        else:
            later = step.select(F.col("code").alias("label"), F.col("label").alias("_next"))
            labels = labels.join(later, "label", "left").select(
                "code", F.coalesce("_next", "label").alias("label")).checkpoint()
    if labels is None:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    labels = nodes.join(labels, "code").select("node", "label")
    names = labels.groupBy("label").agg(F.min("node").alias("component"))
    return labels.join(names, "label").select("node", "component").checkpoint()
