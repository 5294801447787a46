"""Tool calls and their results as canonical JSON messages in a valid order.

A call names a tool and its arguments; a result repeats the call's
identifier.  The first use of each identifier is hash-joined on it, so a conversation of any length is spread over many tasks.

Calls may cite results of other calls in their arguments, as
``{"$result": "<call id>"}``.  Edges run from a call to its result and from a
result to the calls that cite it, and ``(turn, step)`` is a topological order
of them.  Most messages keep their recorded turn, with the call at step 0 and
the result at step 1.  A result that was delivered early moves to its call's
turn, and a call that cites a result of its own or a later turn moves behind
that result, at a higher step.  Only calls linked by citations are ordered
together, by identifiers and turns alone.  Calls that cite each other in a
circle, or wait for such calls, have no valid order: they keep their recorded
turn and are reported, like calls that cite a result that does not exist.

Defined results for odd input:

* a call without a result, a result without a call, an unknown tool, text
  that is not a JSON object (or holds ``NaN`` or over 100 levels) and arguments against the schema each have a
  status of their own, and the row is kept;
* fully equal rows count once; of several rows with one identifier the
  earliest (and then the smallest text) is linked, and the others are returned
  where they stand as "repeated identifier";
* rows with a NULL conversation or identifier cannot be linked and are
  returned as "no identifier"; a call's own faults are named first;
* other columns are ignored; empty tables give no messages.
"""

from __future__ import annotations

import json
import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_root
from .graph import components

# JSON type names and the Python values they admit.
TYPES = {"string": str, "integer": int, "number": (int, float), "boolean": bool, "array": list,
         "object": dict, "null": type(None)}
# Schema keywords that are checked, and those that only describe.
KEYWORDS = {"type", "enum", "properties", "required", "items", "additionalProperties"}
REMARKS = {"$schema", "$comment", "title", "description", "default", "examples"}
# Arguments nested more deeply count as unreadable.
MAX_DEPTH = 100
# Stands for a NULL turn, before all others.
NO_TURN = -(1 << 63)


def printable(text: str) -> str:
    """Halves of surrogate pairs, which no UTF-8 text can hold, written as JSON escapes."""
    return re.sub("[\ud800-\udfff]", lambda half: f"\\u{ord(half[0]):04x}", text)


def canonical(value) -> str:
    """JSON with sorted keys and no spare blanks: equal values give equal text."""
    return printable(json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False,
                                allow_nan=False))


def read_json(text: str | None):
    """The value of a JSON text.

    A ``ValueError`` says that it is none, that a number in it is not finite, or that
    it is nested in more than ``MAX_DEPTH`` levels.
    """
    try:
        value = json.loads(text or "")
    except RecursionError:
        raise ValueError("nested too deeply") from None
    level, depth = [value], 0
    while level:
        depth += 1
        if depth > MAX_DEPTH or any(isinstance(v, float) and not math.isfinite(v) for v in level):
            raise ValueError("nested too deeply, or not finite")
        level = [inner for v in level if isinstance(v, (dict, list))
                 for inner in (v.values() if isinstance(v, dict) else v)]
    return value


def check_schema(schema: Mapping) -> None:
    """Raise an error for a schema that ``follows`` would not check completely."""
    if not isinstance(schema, Mapping):
        raise ValueError(f"a schema must be an object, not {schema!r}")
    if unknown := set(schema) - KEYWORDS - REMARKS:
        raise ValueError(f"schema keywords not supported: {', '.join(sorted(unknown))}")
    if unknown := set(_kinds(schema)) - set(TYPES):
        raise ValueError(f"types not supported: {', '.join(sorted(unknown))}")
    parts = [schema[k] for k in ("items", "additionalProperties") if k in schema]
    for part in (*schema.get("properties", {}).values(), *parts):
        if not isinstance(part, bool):
            check_schema(part)


def _kinds(schema: Mapping) -> list[str]:
    kinds = schema.get("type", [])
    return [kinds] if isinstance(kinds, str) else kinds


def follows(value, schema: Mapping) -> bool:
    """Whether a value meets a schema.  A citation inside it may stand for any value."""
    kinds = _kinds(schema)
    if kinds and not any(isinstance(value, TYPES[k]) and (k == "boolean" or not isinstance(value, bool))
                         for k in kinds):
        return False
    if "enum" in schema and value not in schema["enum"]:
        return False
    fits = lambda v, rule: (rule if isinstance(rule, bool)
                            else isinstance(v, dict) and set(v) == {"$result"} or follows(v, rule))
    if isinstance(value, dict):
        known, extra = schema.get("properties", {}), schema.get("additionalProperties", True)
        return (all(k in value for k in schema.get("required", ()))
                and all(fits(v, known.get(k, extra)) for k, v in value.items()))
    return not isinstance(value, list) or all(fits(v, schema.get("items", {})) for v in value)


def cited(value) -> list[str]:
    """Identifiers of the results that arguments cite."""
    if isinstance(value, dict):
        if set(value) == {"$result"}:
            return [printable(str(value["$result"]))]
        value = list(value.values())
    return [c for v in value for c in cited(v)] if isinstance(value, list) else []


def _checked(tools: Mapping[str, Mapping]):
    def check(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            status, arguments, cites = [], [], []
            for name, text in zip(rows["name"], rows["arguments"]):
                try:
                    value = read_json(text)
                except ValueError:
                    value = None
                if not isinstance(value, dict):
                    state = "not an object"
                elif name not in tools:
                    state = "unknown tool"
                else:
                    state = "ok" if follows(value, tools[name]) else "against schema"
                status.append(state)
                arguments.append(text if value is None else canonical(value))
                cites.append(cited(value))
            yield rows.assign(status=status, arguments=arguments, cites=cites)

    return check


def _uses(rows: DataFrame, *values: str) -> tuple[DataFrame, DataFrame]:
    """The earliest row of each identifier, and all rows that cannot be linked.

    The latter tell in ``fault`` why.
    """
    rows = rows.select("conv_id", "call_id", "turn", *values).distinct()
    named = F.col("conv_id").isNotNull() & F.col("call_id").isNotNull()
    # a row without a turn comes last
    use = F.struct(F.col("turn").isNull().alias("late"), "turn", *values)
    first = rows.where(named).groupBy("conv_id", "call_id").agg(F.min(use).alias("_first"))
    again = (rows.where(named).withColumn("_use", use).join(first, ["conv_id", "call_id"])
             .where(~F.col("_use").eqNullSafe(F.col("_first"))).select(*rows.columns))
    rest = again.withColumn("fault", F.lit("repeated identifier")).union(
        rows.where(~named).withColumn("fault", F.lit("no identifier")))
    return first.select("conv_id", "call_id", "_first.*").drop("late"), rest


def _in_order(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Places of calls and results behind all results they need, from whole groups of citations."""
    turns, needs, cited_by = {}, Counter(), defaultdict(list)
    for rows in batches:
        rows = rows.astype(object).where(rows.notna(), None)
        for conv, call, turn, answer, other, other_turn, other_answer in rows.itertuples(index=False):
            turns[conv, call] = turn, answer
            turns[conv, other] = other_turn, other_answer
            needs[conv, call] += 1
            cited_by[conv, other].append((conv, call))
    # a call without a turn may stand anywhere
    number = lambda turn: NO_TURN if turn is None else int(turn)
    called = {k: (number(turn), 0) for k, (turn, _) in turns.items()}
    ready, out = [k for k in turns if not needs[k]], []
    for k in ready:
        turn, step = called[k]
        answered = max((turn, step + 1), (number(turns[k][1]), 1))
        out.append((*k, turn, step, *answered))
        for c in cited_by[k]:
            called[c] = max(called[c], (answered[0], answered[1] + 1))
            needs[c] -= 1
            if not needs[c]:
                ready.append(c)
    out += [(*k, None, None, None, None) for k in turns if needs[k]]
    out = pd.DataFrame(out, columns=["conv_id", "call_id", "call_turn", "call_step", "answer_turn",
                                     "answer_step"], dtype=object)
    yield out.astype({c: "Int64" for c in out.columns if c != "call_id"}).replace({NO_TURN: pd.NA})


def _places(both: DataFrame) -> DataFrame:
    """``conv_id, call_id, missing, tangled`` and places of the calls that cite results.

    ``missing`` tells that a cited result does not exist.  Places are given
    where turns alone do not order the calls; without a step there is none.
    """
    checkpoint_root(both.sparkSession)
    key = ["conv_id", "call_id"]
    known = both.where("_called and _answered").select(
        "conv_id", F.col("call_id").alias("cited"), F.col("turn").alias("cited_turn"),
        F.col("result_turn").alias("cited_answer"), F.lit(True).alias("known"))
    edges = (both.where("_called").select(*key, "turn", "result_turn",
                                          F.explode(F.array_distinct("cites")).alias("cited"))
             .join(known, ["conv_id", "cited"], "left").checkpoint())
    missing = edges.groupBy(*key).agg(F.max(F.col("known").isNull()).alias("missing"))
    late = F.coalesce(F.greatest("cited_turn", "cited_answer") >= F.col("turn"), F.lit(True))
    # citations of earlier turns only are in order already
    loose = edges.where(F.col("known") & late).select("conv_id").distinct()
    edges = edges.where("known").join(loose, "conv_id", "left_semi").withColumn(
        "a", F.xxhash64("conv_id", "call_id"))
    groups = components(edges.select("a", F.xxhash64("conv_id", "cited").alias("b")))
    # a call that cites only itself has no group
    edges = edges.join(groups, F.col("a") == F.col("node"), "left").repartition(
        F.coalesce("component", "a"))
    places = edges.select(*key, "turn", "result_turn", "cited", "cited_turn", "cited_answer").mapInPandas(
        _in_order, "conv_id long, call_id string, call_turn long, call_step int, answer_turn long, "
                   "answer_step int").withColumn("tangled", F.lit(True))
    return missing.join(places, key, "full")


def linked_messages(calls: DataFrame, results: DataFrame, tools: Mapping[str, Mapping]) -> DataFrame:
    """``conv_id, turn, step, call_id, status, message`` for every call and result.

    ``calls`` has ``conv_id, turn, call_id, name, arguments`` and ``results``
    has ``conv_id, turn, call_id, content``.  Sort a conversation by ``turn``,
    ``step`` and ``call_id`` to replay it.
    """
    for schema in tools.values():
        check_schema(schema)
    columns = "conv_id long, call_id string, turn long, name string, arguments string, "
    checked = "status string, cites array<string>"
    calls, other_calls = _uses(calls, "name", "arguments")
    calls = calls.mapInPandas(_checked(tools), columns + checked)
    other_calls = other_calls.mapInPandas(_checked(tools), columns + "fault string, " + checked)
    results, other_results = _uses(results, "content")
    results = results.withColumnRenamed("turn", "result_turn")
    both = calls.withColumn("_called", F.lit(True)).join(
        results.withColumn("_answered", F.lit(True)), ["conv_id", "call_id"], "full")
    both = both.join(_places(both), ["conv_id", "call_id"], "left")
    placed = F.col("call_step").isNotNull()
    status = (F.when(F.col("_called").isNull(), "no call").when(F.col("status") != "ok", F.col("status"))
              .when(F.col("missing"), "cites no result")
              .when(F.col("tangled") & ~placed, "circular citation")
              .when(F.col("_answered").isNull(), "no result").otherwise("ok"))
    both = both.select(
        "conv_id", "call_id", F.when(placed, F.col("call_turn")).otherwise(F.col("turn")).alias("turn"),
        F.coalesce("call_step", F.lit(0)).alias("step"),
        F.when(placed, F.col("answer_turn")).otherwise(F.greatest("turn", "result_turn")).alias("ready"),
        F.coalesce("answer_step", F.lit(1)).alias("ready_step"), "name", "arguments", "content",
        status.alias("status"), F.col("_called").alias("called"), F.col("_answered").alias("answered"))
    own = F.when(F.col("status") != "ok", F.col("status")).otherwise(F.col("fault"))
    both = both.unionByName(
        other_calls.select("conv_id", "call_id", "turn", F.lit(0).alias("step"), "name", "arguments",
                           own.alias("status"), F.lit(True).alias("called")), allowMissingColumns=True).unionByName(
        other_results.select("conv_id", "call_id", F.col("turn").alias("ready"),
                             F.lit(1).alias("ready_step"), "content", F.col("fault").alias("status"),
                             F.lit(True).alias("answered")),
        allowMissingColumns=True)
    return both.mapInPandas(_messages, "conv_id long, turn long, step int, call_id string, "
                                       "status string, message string")


def _messages(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Write a linked pair as one message for the call and one for the result."""
    for pairs in batches:
        rows = []
        for p in pairs.astype(object).where(pairs.notna(), None).itertuples(index=False):
            if p.called:
                try:
                    arguments = read_json(p.arguments)
                except ValueError:
                    arguments = p.arguments
                rows.append((p.conv_id, p.turn, p.step, p.call_id, p.status, canonical(
                    {"role": "call", "id": p.call_id, "name": p.name, "arguments": arguments})))
            if p.answered:
                rows.append((p.conv_id, p.ready, p.ready_step, p.call_id, p.status, canonical(
                    {"role": "result", "id": p.call_id, "content": p.content})))
        out = pd.DataFrame(rows, columns=["conv_id", "turn", "step", "call_id", "status", "message"])
        yield out.astype({"conv_id": "Int64", "turn": "Int64", "step": "int32"})
