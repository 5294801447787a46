"""Allow and block rules for web addresses, by host and path.

Each address is expanded into the expressions a rule could have: the suffixes
of its host with as many labels as some rule's host, with every path start as
long as some rule's path.  Expressions meet the rules in an equi-join on four bytes of their
digest, full digests confirm the match, and the longest rule wins.

Defined results for odd input:

* an address that is NULL or has no ``://`` has an empty host and path and
  matches no rule, so it gets the default verdict;
* between rules of equal length the one with the longer host wins, then the
  one that blocks;
* repeated rows are all returned; other columns are ignored; an empty table
  gives an empty result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# (verdict, host, path start)
Rule = tuple[str, str, str]
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Rules are collected lines of a list; more than this many are joined by shuffle.
MAX_BROADCAST_RULES = 100_000


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host with A-Z lower-cased, and the path up to a query or fragment."""
    rest = F.when(F.instr(url, "://") > 0,
                  F.expr("substring(_url, instr(_url, '://') + 3)")).otherwise("")
    rest = F.coalesce(rest, F.lit(""))
    place = F.regexp_extract(rest, r"^([^/?#]*)([^?#]*)", 1)
    return F.translate(place, UPPER, LOWER), F.regexp_extract(rest, r"^([^/?#]*)([^?#]*)", 2)


def _digest(expression: Column) -> Column:
    return F.sha2(expression, 256)


def _short(digest: Column) -> Column:
    return F.substring(digest, 1, 8)


def url_verdicts(pages: DataFrame, rules: Sequence[Rule], default: str = "allow",
                 page_id: str = "page_id", url: str = "url") -> DataFrame:
    """``page_id, host, path, rule, verdict`` of every page.

    ``rule`` is the winning rule's host and path, or NULL; ``verdict`` is then
    ``default``.
    """
    spark = pages.sparkSession
    table = spark.createDataFrame([(v, h, p) for v, h, p in rules],
                                  "rule_verdict string, rule_host string, rule_path string")
    table = table.select(
        "rule_verdict", F.concat("rule_host", "rule_path").alias("rule_text"),
        F.length("rule_host").alias("host_length"),
        _digest(F.concat_ws("\n", "rule_host", "rule_path")).alias("rule_digest"))
    table = table.withColumn("short", _short(F.col("rule_digest")))
    if len(rules) <= MAX_BROADCAST_RULES:
        table = F.broadcast(table)
    lengths = F.array(*[F.lit(n) for n in sorted({len(p) for _, _, p in rules})]).cast("array<int>")
    sizes = F.array(*[F.lit(n) for n in sorted({h.count(".") + 1 for _, h, _ in rules})]).cast("array<int>")

    host, path = host_and_path(F.col("_url"))
    rows = (pages.select(F.col(page_id).alias("page_id"), F.col(url).alias("_url"))
            .select("page_id", host.alias("host"), path.alias("path")))
    labels = F.split("host", r"\.")
    suffixes = F.transform(F.filter(sizes, lambda n: n <= F.size(labels)),
                           lambda n: F.array_join(F.slice(labels, -n, n), "."))
    starts = F.transform(F.filter(lengths, lambda n: n <= F.length("path")),
                         lambda n: F.substring(F.col("path"), F.lit(1), n))
    pairs = F.flatten(F.transform(suffixes, lambda h: F.transform(
        starts, lambda p: F.concat_ws("\n", h, p))))
    # the first expression only counts the row, so rows without a path start stay too
    each = rows.select("*", F.posexplode(F.concat(F.array(F.lit(None).cast("string")), pairs)).alias("n", "expr"))
    # that one meets no rule; its own key keeps these rows apart in a shuffle
    each = each.withColumn("digest", _digest(F.col("expr"))).withColumn(
        "short", F.coalesce(_short(F.col("digest")), F.xxhash64("page_id", "host", "path").cast("string")))
    found = each.join(table, "short", "left")
    rank = F.struct(F.length("rule_text").alias("length"), "host_length",
                    (F.col("rule_verdict") == "block").alias("blocks"), "rule_text", "rule_verdict")
    best = F.max(F.when(F.col("digest") == F.col("rule_digest"), rank))
    # equal rows fall together and are counted, then dealt out again
    return (found.groupBy("page_id", "host", "path")
            .agg(best.alias("best"), F.count_if(F.col("n") == 0).cast("int").alias("copies"))
            .withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))
            .select("page_id", "host", "path", F.col("best.rule_text").alias("rule"),
                    F.coalesce("best.rule_verdict", F.lit(default)).alias("verdict")))
