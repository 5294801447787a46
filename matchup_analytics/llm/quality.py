"""Quality rules kept as a bitmask ledger.

``rule_ledger`` measures every document once and stores, next to the
measurements, one bit per failed rule.  A policy is a named set of rules: a
mask over those bits.  Changing a policy, or asking what one rule costs, then
reads the ledger and never the texts again.

Everything is built-in column expressions, so no text leaves the JVM.

Defined results for odd input:

* a NULL or blank text has no words and fails the ``few_words`` rule;
* repeated rows are judged one by one and all come back;
* ``keep`` names the columns to carry into the ledger, and those may not have
  the name of a measurement; ``passing`` returns rows with any column names;
* an empty table gives an empty ledger.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Characters that separate words: tab, line feed, vertical tab, form feed,
# carriage return and blank.
BLANKS = "\t\n\x0b\f\r "
SYMBOLS = "#*$%&|<>"
MEASURES = ("n_words", "word_chars", "n_symbols", "n_upper", "n_lines", "n_dup_lines",
            "n_repeat_words")


@dataclass(frozen=True)
class Rule:
    """A rule and the test over the measurements that is true when it fails."""

    name: str
    fails: Callable[[], Column]


# The position of a rule is its bit, so new rules go to the end.
RULES = (
    Rule("few_words", lambda: F.col("n_words") < 50),
    Rule("repeated_passages", lambda: 100 * F.col("n_repeat_words") > 50 * F.col("n_words")),
    Rule("symbols", lambda: 10 * F.col("n_symbols") > 3 * F.col("n_words")),
    Rule("repeated_lines", lambda: 2 * F.col("n_dup_lines") > F.col("n_lines")),
    Rule("capitals", lambda: 2 * F.col("n_upper") > F.col("word_chars")),
    Rule("word_length", lambda: ~F.col("word_chars").between(2 * F.col("n_words"),
                                                             20 * F.col("n_words"))),
)

# Policies by version.  A published version never changes; a new one is added.
POLICIES = {
    "length-and-repeats-1": ("few_words", "repeated_passages"),
    "web-text-1": tuple(r.name for r in RULES),
}
CURRENT_POLICY = "web-text-1"


def mask_of(names: Sequence[str], rules: Sequence[Rule] = RULES) -> int:
    """The bits of the named rules."""
    bits = {r.name: 1 << i for i, r in enumerate(rules)}
    return sum(bits[n] for n in set(names))


def _repeat_words(words: Column) -> Column:
    """Words inside 3-word windows that occur twice or more in the text.

    Windows are sorted together with their positions, so equal windows stand
    side by side.  A repeated window at position p covers p, p+1 and p+2;
    summing min(3, distance to the next repeated window) counts every
    covered word once.
    """
    windows = F.when(F.size(words) >= 3, F.transform(
        F.sequence(F.lit(0), F.size(words) - 3),
        lambda i: F.struct(F.concat_ws(" ", F.get(words, i), F.get(words, i + 1),
                                       F.get(words, i + 2)).alias("w"), i.alias("p"))))
    return F.sort_array(windows)


def measure(docs: DataFrame, keep: Sequence[str] = ("doc_id",), text: str = "text") -> DataFrame:
    """The columns ``keep`` and the measurements of every whole text."""
    body = F.coalesce(F.col(text), F.lit(""))
    words = F.array_remove(F.split(F.translate(body, BLANKS, " " * len(BLANKS)), " "), "")
    lines = F.filter(F.split(body, "\n"), lambda x: F.translate(x, BLANKS, "") != "")
    packed = F.translate(body, BLANKS, "")
    step = docs.select(*keep, words.alias("_words"), lines.alias("_lines"),
                       F.length(packed).cast("long").alias("word_chars"),
                       (F.length(body) - F.length(F.translate(body, SYMBOLS, "")))
                       .cast("long").alias("n_symbols"),
                       F.length(F.regexp_replace(packed, r"\P{Lu}+", "")).cast("long")
                       .alias("n_upper"))
    step = step.select(*keep, "word_chars", "n_symbols", "n_upper",
                       F.size("_words").cast("long").alias("n_words"),
                       F.size("_lines").cast("long").alias("n_lines"),
                       (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long")
                       .alias("n_dup_lines"), _repeat_words(F.col("_words")).alias("_windows"))
    w = F.col("_windows")
    repeated = F.filter(w, lambda x, i: (x["w"] == F.get(w, i - 1)["w"])
                        | (x["w"] == F.get(w, i + 1)["w"]))
    step = step.withColumn("_at", F.sort_array(F.transform(repeated, lambda x: x["p"])))
    at = F.col("_at")
    covered = F.aggregate(F.transform(at, lambda p, i: F.least(
        F.lit(3), F.coalesce(F.get(at, i + 1) - p, F.lit(3)))), F.lit(0), lambda a, x: a + x)
    measured = F.struct(*MEASURES[:-1],
                        F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"))
    # unpacking the figures from an array keeps a later filter from measuring again
    return step.select(*keep, F.inline(F.array(measured)))


def rule_ledger(docs: DataFrame, keep: Sequence[str] = ("doc_id",), text: str = "text",
                rules: Sequence[Rule] = RULES) -> DataFrame:
    """Measurements plus ``failed``: one bit for each rule the text fails."""
    clashing = set(keep) & {*MEASURES, "failed"}
    if clashing:
        raise ValueError(f"columns clash with the ledger's own: {sorted(clashing)}")
    bits = F.lit(0).cast("long")
    for i, rule in enumerate(rules):
        bits = bits.bitwiseOR(F.when(rule.fails(), F.lit(1 << i)).otherwise(0).cast("long"))
    return measure(docs, keep, text).withColumn("failed", bits)


def passes(policy: str = CURRENT_POLICY, rules: Sequence[Rule] = RULES) -> Column:
    """Whether a ledger row fails no rule of the policy."""
    return F.col("failed").bitwiseAND(F.lit(mask_of(POLICIES[policy], rules))) == 0


def passing(docs: DataFrame, policy: str = CURRENT_POLICY, text: str = "text") -> DataFrame:
    """The rows of ``docs`` that pass the policy, with all their columns, whatever their names."""
    rows = docs.select(F.struct("*").alias("_row"), F.col(text).alias("_text"))
    return rule_ledger(rows, ["_row"], "_text").where(passes(policy)).select("_row.*")


def ablation(ledger: DataFrame, policy: str = CURRENT_POLICY,
             rules: Sequence[Rule] = RULES) -> DataFrame:
    """Per rule of the policy: how many documents fail it, and how many fail only it.

    The second figure is what dropping the rule would bring back.  Rows are
    first counted by their bit pattern, so the work after the ledger scan
    grows with the patterns that occur and not with the documents.
    """
    mask = mask_of(POLICIES[policy], rules)
    patterns = (ledger.groupBy(F.col("failed").bitwiseAND(F.lit(mask)).alias("bits"))
                .agg(F.count(F.lit(1)).alias("n")))
    chosen = [(r.name, 1 << i) for i, r in enumerate(rules) if r.name in POLICIES[policy]]
    each = F.explode(F.array(*[F.struct(F.lit(n).alias("rule"), F.lit(b).cast("long").alias("bit"))
                               for n, b in chosen]))
    hit = F.col("bits").bitwiseAND(F.col("r.bit")) != 0
    return (patterns.select("bits", "n", each.alias("r"))
            .groupBy(F.col("r.rule").alias("rule"))
            .agg(F.sum(F.when(hit, F.col("n")).otherwise(0)).alias("n_failed"),
                 F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("n")).otherwise(0))
                 .alias("n_only_this_rule")))
