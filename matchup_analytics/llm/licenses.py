"""License notices in texts, found by diagonal voting.

All texts and the notices are cut into rolling hashes of two words.  Spark
joins the hashes of the texts to their places in the notices.  A notice that
stands in a text hits places one after another, so its hits agree in text
position minus notice position: they vote for one diagonal.  An inserted or
missing word moves the later votes to a neighbouring diagonal, which is
merged.  A span is a candidate if its votes cover enough of the notice; short
phrases must be covered completely, so their words stand one after another.

Licenses of one family differ in a word or two, which votes cannot weigh.  Each
candidate is therefore read again: its votes must follow the notice in order,
and its version numbers and variant words (NC, SA, Lesser) must be the notice's.

Defined results for odd input: a NULL text is empty and has no words;
repeated rows give one result row per id; a NULL id is a group like any
other; other columns are ignored; an empty table gives an empty result.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .shingles import SIGNS, mix, word_hashes, word_places

# Phrases that name a license: all their words must follow each other.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
# Sentences by which texts and programs state a license.
NOTICES = {
    "Licensed under the Apache License, Version 2.0": "apache-2.0",
    "licensed under the GNU General Public License, version 3": "gpl-3.0",
    "licensed under the GNU General Public License, version 2": "gpl-2.0",
    "Licensed under CC BY-NC 4.0": "cc-by-nc-4.0",
    "Licensed under CC BY-SA 4.0": "cc-by-sa-4.0",
    "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0": "mpl-2.0",
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
    "software and associated documentation files": "mit-text",
    "Redistribution and use in source and binary forms, with or without modification, are "
    "permitted provided that the following conditions are met": "bsd-text",
}
# Share of a notice's word pairs that a span must cover.
COVERED = 0.8
# Words that may be missing or added between two parts of a notice.
SHIFT = 3
# Words that make another license of the same family; version numbers do so too.
VARIANTS = {"nc", "sa", "nd", "lesser", "library", "affero"}
# The hash that carries a text's number of words through the join.
_COUNT = -1


def _pairs(words: np.ndarray) -> np.ndarray:
    return mix(words[:-1] * np.uint64(3) + words[1:]).view(np.int64) | np.int64(1 << 62)


def _places(texts: Mapping[str, str], exact: bool) -> list[tuple]:
    out = []
    for text, label in texts.items():
        words, _ = word_hashes(pa.array([text]), SIGNS)
        pairs = _pairs(words).tolist()
        out += [(g, text, label, exact, len(pairs), i) for i, g in enumerate(pairs)]
    return out


_VERSION = re.compile(r"v?\.?[0-9]+(\.[0-9]+)*").fullmatch
_GAP = re.compile("[\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def _plain(text: str) -> str:
    """Lower-case words with one blank between them, or a dot where only a dot stood."""
    return _GAP.sub(lambda gap: "." if gap[0] == "." else " ", text.lower()).strip(" .")


def _marks(text: str, words: int) -> list[set[str]]:
    """The variant words and version numbers in the first words of a plain text, in order.

    Versions joined by "or" or "and" are one mark with several values, and
    2.0 is the same version as 2.
    """
    marks, at, after = [], 0, ""
    for word in text.split(" "):
        if _VERSION(word):
            version = re.sub(r"(\.0+)+$", "", word.lstrip("v."))
            if after == "or":
                marks[-1].add(version)
            elif at < words:
                marks.append({version})
            else:
                break
            after = "version"
        elif word in ("or", "and") and after:
            after = "or"
        elif word not in ("version", "versions", "v"):
            after = ""
            if at < words:
                marks += [{part} for part in word.split(".") if part in VARIANTS]
        at += word.count(".") + 1
    return marks


def _slack(pairs: int) -> int:
    """How many of a notice's word pairs may be missing."""
    return pairs - math.ceil(COVERED * pairs - 1e-9)


def _read_again(notice: str, pairs: int, hits: list) -> tuple[int, int, float] | None:
    """First and last place and coverage of the best run of hits that says what the notice says.

    ``hits`` are ``place, at, near``.  A run follows text and notice in order.
    """
    own = _marks(_plain(notice), pairs + 1)
    hits = sorted(hits, key=lambda h: (h[0], h[1]))
    runs, best = [], None
    for i, (place, at, _) in enumerate(hits):
        length, first = 1, i
        for j in range(i - 1, -1, -1):
            gap, step = place - hits[j][0], at - hits[j][1]
            if gap > pairs + SHIFT:
                break
            if gap > 0 and step > 0 and abs(gap - step) <= SHIFT and runs[j][0] >= length:
                length, first = runs[j][0] + 1, runs[j][1]
        runs.append((length, first))
        if length < pairs - _slack(pairs) or best and length / pairs <= best[2]:
            continue
        start, missing = hits[first][0], pairs - 1 - at
        found = _marks(hits[first][2], place + 2 - start + (missing and missing + SHIFT))
        if len(found) >= len(own) and all(o <= f for o, f in zip(own, found)):
            best = start, place, length / pairs
    return best


def rolling_pairs(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                  shown: Iterable[int] = (), reach: int = 0) -> DataFrame:
    """``doc_id, place, pair, near``: each text's word pairs, and one row with its word count.

    ``near`` holds the ``reach`` words from the pair on, for the pairs in ``shown``.
    """
    shown = np.array(sorted(shown), np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for i in range(0, whole.num_rows, 256):
                batch = whole.slice(i, 256)
                words, counts, starts, ends = word_places(batch.column(1), SIGNS)
                rows = np.repeat(np.arange(len(counts)), counts)
                first = np.cumsum(counts) - counts
                place = np.arange(len(words)) - first[rows]
                inside = rows[:-1] == rows[1:]
                pairs = _pairs(words)[inside] if len(words) > 1 else np.empty(0, np.int64)
                near = np.full(len(pairs) + len(counts), None, object)
                data, at = batch.column(1).buffers()[2], np.flatnonzero(inside)
                for k in np.flatnonzero(np.isin(pairs, shown)):
                    row, stop = rows[at[k]], at[k] + reach
                    end = starts[stop] if stop < first[row] + counts[row] else ends[row + 1]
                    near[k] = _plain(data[int(starts[at[k]]):int(end)].to_pybytes().decode())
                of = np.concatenate([rows[:-1][inside], np.arange(len(counts))])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(of)),
                     pa.array(np.concatenate([place[:-1][inside], counts])),
                     pa.array(np.concatenate([pairs, np.full(len(counts), _COUNT)])),
                     pa.array(near, pa.string())],
                    ["doc_id", "place", "pair", "near"])

    kind = docs.schema[doc_id].dataType.simpleString()
    rows = docs.select(F.col(doc_id), F.coalesce(F.col(text), F.lit("")).alias("text"))
    return rows.mapInArrow(run, f"doc_id {kind}, place long, pair long, near string")


def license_spans(docs: DataFrame, phrases: Mapping[str, str] = PHRASES,
                  notices: Mapping[str, str] = NOTICES, doc_id: str = "doc_id",
                  text: str = "text") -> DataFrame:
    """``doc_id, label, exact, first_word, last_word, covered`` of each span.

    ``exact`` tells phrases from notices; words count from 0.  One more row
    per document has a NULL label and its number of words in ``last_word``.
    """
    known = _places(phrases, True) + _places(notices, False) + [(_COUNT, "", None, True, 1, 0)]
    table = docs.sparkSession.createDataFrame(
        known, "pair long, notice string, label string, exact boolean, pairs int, at int")
    # the notices are a fixed list of sentences
    # a span that covers enough of a notice starts with one of its first pairs
    opening = {g for g, _, _, exact, pairs, at in known if not exact and at <= _slack(pairs)}
    longest = max((pairs for _, _, _, exact, pairs, _ in known if not exact), default=0)
    reach = longest + SHIFT * (_slack(longest) + 2) + 8
    hits = rolling_pairs(docs, doc_id, text, opening, reach).join(F.broadcast(table), "pair")
    group = ["doc_id", "notice", "label", "exact", "pairs"]
    near = F.when(F.col("at") <= F.col("pairs") * (1 - COVERED) + 1e-9, F.col("near")).alias("near")
    diagonals = (hits.groupBy(*group, (F.col("place") - F.col("at")).alias("diagonal"))
                 .agg(F.collect_set("at").alias("at"), F.min("place").alias("first_word"),
                      F.max("place").alias("last_word"),
                      F.collect_set(F.when(~F.col("exact"), F.struct("place", "at", near))).alias("hits")))
    complete = diagonals.where(F.col("exact") & (F.size("at") == F.col("pairs")))
    order = Window.partitionBy("doc_id", "notice").orderBy("diagonal")
    apart = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(order) > SHIFT, F.lit(True))
    merged = (diagonals.where("not exact").withColumn("_new", apart.cast("int"))
              .withColumn("_span", F.sum("_new").over(order))
              .groupBy(*group, "_span")
              .agg(F.array_distinct(F.flatten(F.collect_list("at"))).alias("at"),
                   F.flatten(F.collect_list("hits")).alias("hits"))
              .where(F.size("at") / F.col("pairs") >= COVERED))
    again = F.udf(lambda *span: _read_again(*span), "first_word long, last_word long, covered double")
    read = merged.withColumn("_read", again("notice", "pairs", "hits")).where("_read is not null")
    spans = (complete.select("doc_id", "label", "exact", "first_word", "last_word",
                             F.lit(1.0).alias("covered"))
             .unionByName(read.select("doc_id", "label", "exact", "_read.*")))
    return spans.withColumn(
        "last_word", F.col("last_word") + F.col("label").isNotNull().cast("int"))


def license_labels(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its phrases' places, all labels and a score.

    The score is the best coverage of any span, 0 without one.
    """
    spans = license_spans(docs, doc_id=doc_id, text=text)
    phrase = F.col("exact") & F.col("label").isNotNull()
    joined = lambda c: F.array_join(F.sort_array(F.collect_set(c)), ",")
    return spans.groupBy("doc_id").agg(
        F.max(F.when(F.col("label").isNull(), F.col("last_word"))).alias("n_words"),
        F.count_if(phrase).alias("n_base"),
        F.min(F.when(phrase, F.col("first_word"))).alias("first_word"),
        F.max(F.when(phrase, F.col("first_word"))).alias("last_word"),
        joined(F.when(phrase, F.col("label"))).alias("base_labels"),
        joined(F.col("label")).alias("labels"),
        F.max(F.when(F.col("label").isNotNull(), F.col("covered")).otherwise(0.0)).alias("score"))
