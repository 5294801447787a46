"""Operators against brute force, round trips and odd rows."""

from __future__ import annotations

import json
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from matchup_analytics.llm import (exact, licenses, packing, pieces, quality, setsketch, sharding,
                                   shingles, tokenfile, toolcalls, urls)
from matchup_analytics.llm.graph import components
from matchup_analytics.llm.tokens import Encoder

from .rows import documents, empty, odd_texts, prose

BPE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
BLANK_WORDS = re.compile("[^\x20\x09-\x0d]+")


def measured(text: str | None) -> tuple:
    """n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words by plain loops."""
    text = text or ""
    words = BLANK_WORDS.findall(text)
    lines = [x for x in text.split("\n") if BLANK_WORDS.search(x)]
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    return (len(words), sum(map(len, words)), sum(text.count(c) for c in quality.SYMBOLS),
            len(lines) - len(set(lines)), len(repeated))


def test_quality_measures_equal_plain_loops(spark):
    texts = odd_texts() + ["a b c a b c a b", "x x x x x", "# | <b> 100% $ & *\n# | <b>", "a b c d a b c"]
    ledger = quality.rule_ledger(documents(spark, texts)).collect()
    assert len(ledger) == len(texts) + 1
    for r in ledger:
        assert measured(texts[r.doc_id]) == (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines,
                                             r.n_repeat_words)
        assert (r.failed & 1 == 1) == (r.n_words < 50)


def test_quality_policies_and_ablation_read_the_ledger(spark):
    ledger = quality.rule_ledger(documents(spark)).cache()
    found = {r.rule: (r.n_failed, r.n_only_this_rule) for r in quality.ablation(ledger).collect()}
    rows = ledger.collect()
    for i, rule in enumerate(quality.RULES):
        assert found[rule.name] == (sum(r.failed >> i & 1 for r in rows),
                                    sum(r.failed == 1 << i for r in rows))
    kept = quality.passing(documents(spark))
    assert kept.columns == documents(spark).columns
    assert kept.count() == ledger.where(quality.passes()).count() > 0


def test_license_phrases_stand_word_by_word(spark):
    # license lines made up for the test
    texts = ["Released under the MIT License. mit, LICENSE", "cc bye cc-by 4.0", "MIT is a license",
             "GNU General\nPublic License v3; the Apache  License", None, "mit license" * 2,
             "Permission is hereby kindly granted, free of charge, to any person obtaining a copy "
             "of this software and associated documentation files"]
    rows = {r.doc_id: r for r in licenses.license_labels(documents(spark, texts)).collect()}
    words = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
    for i, text in enumerate(texts):
        own = words.findall((text or "").lower())
        places = [(at, label) for phrase, label in licenses.PHRASES.items()
                  for at in range(len(own)) if own[at:at + len(phrase.split())] == phrase.split()]
        r = rows[i]
        assert (r.n_words, r.n_base) == (len(own), len(places))
        assert r.base_labels == ",".join(sorted({label for _, label in places}))
        assert (r.first_word, r.last_word) == ((min(places)[0], max(places)[0]) if places else (None, None))
    assert rows[6].labels == "mit-text" and 0.8 <= rows[6].score < 1


def test_license_notices_tell_versions_and_variants_apart(spark):
    gnu = "licensed under the GNU General Public License, version "
    # license lines made up for the test
    wanted = {gnu + "3": "gpl,gpl-3.0", gnu + "2 of the License": "gpl,gpl-2.0",
              gnu + "2 or version 3.": "gpl,gpl-2.0,gpl-3.0", gnu + "3.0\n2024 A. Name": "gpl,gpl-3.0",
              gnu + "2. See version 3": "gpl,gpl-2.0", gnu + "1": "gpl", gnu + "number 3": "gpl,gpl-3.0",
              gnu.replace("General", "Lesser General") + "2.1": "",
              gnu.replace("General", "Affero General") + "3": "",
              "Licensed under CC BY-NC-SA 4.0": "cc-by", "Licensed under CC BY-NC 4.0": "cc-by,cc-by-nc-4.0",
              "Licensed under CC BY-SA 4.0 now": "cc-by,cc-by-sa-4.0",
              "Licensed under the Apache License, Version 2": "apache,apache-2.0",
              "Licensed under the Apache License, Version 2.1": "apache",
              "é the GNU. " * 9 + gnu + "3": "gpl,gpl-3.0",
              gnu + "3 " + "x " * 9 + gnu + "2": "gpl,gpl-2.0,gpl-3.0"}
    rows = licenses.license_labels(documents(spark, list(wanted))).collect()
    assert {list(wanted)[r.doc_id]: r.labels for r in rows} == wanted


def test_url_rules_prefer_the_longest(spark):
    rules = [("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"),
             ("allow", "org", "/fr/")]
    addresses = ["http://A.Example.NET/en/1?x", "https://example.net/enx", "http://net/", "http://net",
                 "http://xexample.com/de/", "ftp://b.example.com/de/#a", "org/fr/", None, "://o.org/fr/"]
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate([*addresses, addresses[0]])],
                                  "page_id long, url string, host string")
    rows = sorted(urls.url_verdicts(pages.unionAll(pages.where("page_id = 0")), rules).collect())
    assert len(rows) == len(addresses) + 2
    verdicts = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in rows}
    assert verdicts[0] == ("a.example.net", "/en/1", "example.net/en/", "allow")
    assert verdicts[1][2:] == ("net/", "block") and verdicts[2][2:] == ("net/", "block")
    assert verdicts[3] == ("net", "", None, "allow") and verdicts[4][2] is None
    assert verdicts[5][2:] == ("example.com/de/", "block")
    assert verdicts[6] == verdicts[7] == ("", "", None, "allow")
    assert verdicts[8][2] == "org/fr/"


@pytest.mark.parametrize("most_broadcast", [100_000, 1])
def test_url_rules_equal_a_plain_loop(spark, monkeypatch, most_broadcast):
    monkeypatch.setattr(urls, "MAX_BROADCAST_RULES", most_broadcast)
    pick = random.Random(3)
    hosts = [".".join(pick.choice(["a", "b", "com"]) for _ in range(pick.randrange(1, 5))) for _ in range(60)]
    paths = ["/", "/x", "/x/", "/x/y", "/y"]
    rules = list({(h, p): (pick.choice(["block", "allow"]), h, p) for h, p in
                  [(pick.choice(hosts), pick.choice(paths)) for _ in range(40)]}.values())
    addresses = [f"http://{pick.choice(hosts)}{pick.choice(paths)}{pick.choice(['', '?q', 'z'])}" for _ in range(400)]
    addresses.append("http://" + "a." * 20_000 + "com/x")  # must not take time by the square of its labels
    want = []
    for i, address in enumerate(addresses):
        host, path = re.match("http://([^/?]*)([^?]*)", address).groups()
        fits = [(len(h + p), len(h), v == "block", h + p, v) for v, h, p in rules
                if ("." + host).endswith("." + h) and path.startswith(p)]
        want.append((i, host, path, *(max(fits)[3:] if fits else (None, "allow"))))
    pages = spark.createDataFrame(list(enumerate(addresses)), "page_id long, url string")
    assert sorted(map(tuple, urls.url_verdicts(pages, rules).collect())) == want


def test_one_document_stays_whatever_columns_are_called(spark):
    extra = {"n_words": "_keep", "rep": "_dropped", "source": "_digest"}
    docs = documents(spark).withColumnsRenamed(extra).withColumn("_body", F.lit(1))
    assert exact.one_of_each(docs).columns == docs.columns
    assert exact.one_of_each(docs).count() == exact.one_of_each(documents(spark)).count()
    assert setsketch.one_of_each(docs).count() == setsketch.one_of_each(documents(spark)).count()


def test_unreadable_arguments_are_kept(spark):
    # arguments made up for the test
    texts = ['{"a": "\\ud800"}', '{"a": {"$result": "\\udfff"}}', '{"a":' + "[" * 50_000 + "]" * 50_000 + "}",
             '{"a":' + "[" * 300 + "]" * 300 + "}", '{"a": NaN}', '{"a": 1e999}', '{"a": 1' + "0" * 5000 + "}"]
    calls = spark.createDataFrame([(1, i, str(i), "add", t) for i, t in enumerate(texts)], CALLS)
    got = toolcalls.linked_messages(calls, spark.createDataFrame([], RESULTS), {"add": {}}).collect()
    assert {int(r.call_id): r.status for r in got} == {
        0: "no result", 1: "cites no result", **dict.fromkeys(range(2, 7), "not an object")}
    messages = {int(r.call_id): json.loads(r.message)["arguments"] for r in got}
    assert messages[0] == {"a": "\ud800"} and all(messages[i] == texts[i] for i in range(2, 7))


def test_tool_messages_are_ordered_and_checked(spark):
    tools = {"add": {"type": "object", "required": ["a"], "properties": {"a": {"type": "integer"}}}}
    # chat turns made up for the test
    calls = [(1, 3, "x", "add", '{"b": 2, "a": 1}'), (1, 5, "y", "add", '{"a": {"$result": "x"}}'),
             (1, 5, "z", "add", '{"a": {"$result": "y"}}'), (1, 6, "w", "add", '{"a": "1"}'),
             (1, 7, "v", "none", "{}"), (2, 1, "x", "add", "broken"), (1, 3, "x", "add", '{"b": 2, "a": 1}'),
             (None, 1, None, "add", None)]
    results = [(1, 2, "x", "3"), (1, 6, "y", None), (3, 1, "q", "lost")]
    rows = toolcalls.linked_messages(
        spark.createDataFrame(calls, "conv_id long, turn long, call_id string, name string, arguments string"),
        spark.createDataFrame(results, "conv_id long, turn long, call_id string, content string"),
        tools).collect()
    status = {(r.conv_id, r.call_id, r.step): r.status for r in rows}
    assert status == {(1, "x", 0): "ok", (1, "x", 1): "ok", (1, "y", 0): "ok", (1, "y", 1): "ok",
                      (1, "z", 2): "no result", (1, "w", 0): "against schema",
                      (1, "v", 0): "unknown tool", (2, "x", 0): "not an object", (3, "q", 1): "no call",
                      (None, None, 0): "not an object"}
    order = sorted((r.turn, r.step, r.call_id) for r in rows if r.conv_id == 1)
    assert order.index((3, 0, "x")) < order.index((3, 1, "x")) < order.index((5, 0, "y"))
    assert next(r.message for r in rows if r.call_id == "x" and r.conv_id == 1 and r.step == 0) == \
        '{"arguments":{"a":1,"b":2},"id":"x","name":"add","role":"call"}'


CALLS = "conv_id long, turn long, call_id string, name string, arguments string"
RESULTS = "conv_id long, turn long, call_id string, content string"


def test_tool_messages_keep_every_distinct_row(spark):
    # chat turns made up for the test
    calls = [(1, 1, "x", "add", "{}"), (1, 1, "x", "add", "{}"), (1, 2, "x", "add", '{"a":1}'),
             (1, None, "x", "add", "{}"), (1, 3, None, "add", "{}"), (1, 4, None, "add", "{}"),
             (None, 4, "x", "add", "{}"), (None, 5, "x", "sub", "{}")]
    results = [(1, 2, "x", "3"), (1, 2, "x", "4"), (1, 2, None, "5"), (1, 2, None, "6"), (1, 2, None, None)]
    rows = toolcalls.linked_messages(spark.createDataFrame(calls, CALLS),
                                     spark.createDataFrame(results, RESULTS), {"add": {}}).collect()
    assert Counter((r.conv_id, r.turn, r.step, r.call_id, r.status) for r in rows) == {
        (1, 1, 0, "x", "ok"): 1, (1, 2, 1, "x", "ok"): 1, (1, 2, 0, "x", "repeated identifier"): 1,
        (1, None, 0, "x", "repeated identifier"): 1, (1, 2, 1, "x", "repeated identifier"): 1,
        (1, 3, 0, None, "no identifier"): 1, (1, 4, 0, None, "no identifier"): 1,
        (None, 4, 0, "x", "no identifier"): 1, (None, 5, 0, "x", "unknown tool"): 1,
        (1, 2, 1, None, "no identifier"): 3}


def test_tool_messages_stand_behind_the_results_they_cite(spark):
    uses = lambda *ids: str([{"$result": i} for i in ids]).replace("'", '"').join(['{"a":', "}"])
    # chat turns made up for the test: c, b and a are planned in one turn, p and q need each other
    calls = [(1, 1, "a", "add", uses("b", "c")), (1, 1, "b", "add", uses("c")), (1, 1, "c", "add", "{}"),
             (1, 2, "d", "add", uses("a")), (1, 9, "e", "add", uses("d")), (1, 5, "p", "add", uses("q")),
             (1, 6, "q", "add", uses("p")), (1, 7, "r", "add", uses("q")), (1, 8, "s", "add", uses("s")),
             (1, 8, "t", "add", uses("lost")), (1, None, "n", "add", uses("d"))]
    results = [(1, 3 if c[2] == "b" else c[1], c[2], "") for c in calls]
    rows = toolcalls.linked_messages(spark.createDataFrame(calls, CALLS),
                                     spark.createDataFrame(results, RESULTS), {"add": {}}).collect()
    assert len(rows) == 2 * len(calls)
    place = {(r.call_id, "result" in r.message[-9:]): (r.turn, r.step) for r in rows}
    assert {r.call_id: r.status for r in rows} == {
        **dict.fromkeys("abcden", "ok"), **dict.fromkeys("pqrs", "circular citation"), "t": "cites no result"}
    for later, earlier in ("ab", "ac", "bc", "da", "ed", "nd"):
        assert place[earlier, False] < place[earlier, True] < place[later, False]
    assert place["c", False] == (1, 0) and place["e", False] == (9, 0) and place["p", False] == (5, 0)


def test_schemas_check_all_but_the_cited_values():
    numbers = {"type": "object", "additionalProperties": False, "required": ["a"], "properties": {
        "a": {"type": "array", "items": {"type": ["integer", "null"]}}}}
    use = {"$result": "x"}
    toolcalls.check_schema(numbers)
    assert toolcalls.follows({"a": [1, None, use]}, numbers) and toolcalls.follows({"a": use}, numbers)
    for wrong in ({"a": ["1", use]}, {"a": use, "b": use}, {"b": use}, {"a": {"c": use}}, {"a": [True]}):
        assert not toolcalls.follows(wrong, numbers)
    assert not toolcalls.follows({"b": "1"}, {"additionalProperties": {"type": "integer"}})
    for schema in ({"minimum": 1}, {"properties": {"a": {"pattern": "x"}}}, {"items": {"anyOf": []}},
                   {"additionalProperties": {"type": "date"}}):
        with pytest.raises(ValueError):
            toolcalls.check_schema(schema)


@pytest.mark.parametrize("digest", [exact.sha256, lambda text: F.substring(exact.sha256(text), 1, 1)])
def test_exact_groups_compare_texts_and_not_only_digests(spark, digest):
    texts = odd_texts() + ["one"] * 5
    groups = defaultdict(list)
    for i, t in enumerate(texts):
        groups[t or ""].append(i)
    groups[texts[5]].append(5)  # the repeated row
    rows = exact.exact_groups(documents(spark, texts), digest=digest).collect()
    assert len(rows) == len(texts) + 1
    for r in rows:
        own = groups[texts[r.doc_id] or ""]
        assert (r.keep_id, r.group_size, r.kept) == (max(own), len(own), r.doc_id == max(own))
    kept = exact.one_of_each(documents(spark, texts)).collect()
    assert sorted(r.doc_id for r in kept) == sorted(max(g) for g in groups.values())


def test_packing_keeps_every_id_once_without_padding(spark):
    texts = odd_texts()
    encode = Encoder(BPE)
    whole = {i: [*encode.encode(t or "").tolist(), 1] for i, t in enumerate(texts)}
    rows = packing.pack_documents(documents(spark, texts), BPE, end_id=1).collect()
    filled, covered = defaultdict(list), Counter()
    for r in rows:
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert ids == whole[r.doc_id][r.start:r.start + r.length] and r.doc_tokens == len(whole[r.doc_id])
        filled[r.sequence_id].append((r.offset, r.length, r.context))
        covered.update((r.doc_id, r.start + k) for k in range(r.length))
    for parts in filled.values():
        parts.sort()
        assert [p[0] for p in parts] == [sum(q[1] for q in parts[:i]) for i in range(len(parts))]
        size = sum(p[1] for p in parts)
        assert size == parts[0][2] <= 2048 and size & (size - 1) == 0
    assert covered == Counter((i, k) for i, ids in whole.items() for k in range(len(ids))
                              for _ in range(1 + (i == 5)))


def test_shards_match_the_mixture(spark):
    texts = [f"t{i}" for i in range(1000)]
    rows = sharding.interleaved_shards(documents(spark, texts), shards=8).collect()
    assert len(rows) == 1001
    counts = Counter(r.shard for r in rows)
    assert set(counts) == set(range(8)) and max(counts.values()) - min(counts.values()) <= 1
    for shard in range(8):
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(counts[shard]))
    by_source = Counter((r.source, r.shard) for r in rows)
    for source, n in Counter(r.source for r in rows).items():
        assert all(abs(by_source[source, s] - n / 8) <= 2 for s in range(8))
    assert all(r.size == len(texts[r.doc_id]) + 1 and r.text_crc32 == zlib.crc32(texts[r.doc_id].encode())
               for r in rows)


def shingle_truth(texts, k, percent):
    """Sizes and smallest linked ids, from all pairs."""
    sets = []
    for t in texts:
        w = BLANK_WORDS.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets.append({tuple(w[i:i + k]) for i in range(len(w) - k + 1)} if len(w) >= k else {tuple(w)} - {()})
    label = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                label = [min(label[a], label[b]) if x in (label[a], label[b]) else x for x in label]
    return [len(s) for s in sets], label


def test_rows_without_ids_spread_over_the_shards(spark):
    docs = documents(spark, [prose(5, i) for i in range(400)]).withColumn("doc_id", F.lit(None).cast("long"))
    rows = sharding.interleaved_shards(docs.withColumn("source", F.lit("one")), shards=4)
    # the shuffled order follows the texts, so no shard gets one stretch of checksums
    found = rows.groupBy("shard").agg(F.count(F.lit(1)).alias("n"), F.min("text_crc32").alias("low"),
                                      F.max("text_crc32").alias("high")).collect()
    assert sorted(r.n for r in found) == [100, 100, 100, 101]
    assert all(r.low < 2 ** 30 and r.high > 3 * 2 ** 30 for r in found)


@pytest.mark.parametrize("words,percent", [(3, 85), (5, 80)])
def test_near_duplicates_equal_all_pairs(spark, monkeypatch, words, percent):
    monkeypatch.setattr(setsketch, "BLOCK", 8)  # so that a cluster takes several blocks
    base = prose(100, 5).split()
    texts = odd_texts()
    for i in range(40):  # copies with a growing number of changed words
        own = list(base)
        for k in range(i % 8):
            own[(13 * k + i) % 100] = f"new{i}x{k}"
        texts.append(" ".join(own))
    sizes, label = shingle_truth(texts, words, percent)
    rows = setsketch.near_duplicates(documents(spark, texts), words, percent).collect()
    assert len(rows) == len(texts) + 1
    for r in rows:
        assert (r.n_shingles, r.component_id, r.kept) == (
            sizes[r.doc_id], label[r.doc_id], label[r.doc_id] == r.doc_id)
    kept = setsketch.one_of_each(documents(spark, texts), words, percent)
    assert {r.doc_id for r in kept.collect()} == set(label)


def test_sketch_registers_merge_and_words_span_blocks(monkeypatch):
    a, b = (np.random.default_rng(i).integers(0, 1 << 63, 500, dtype=np.uint64) for i in (1, 2))
    assert (np.maximum(setsketch.sketch(a), setsketch.sketch(b)) == setsketch.sketch(np.append(a, b))).all()
    texts = pa.array([prose(200, 1), None or "", "A b", prose(50, 2) + "é"])
    whole = shingles.word_hashes(texts)
    monkeypatch.setattr(shingles, "SPAN", 17)
    assert all((x == y).all() for x, y in zip(whole, shingles.word_hashes(texts)))


def test_components_follow_long_chains(spark):
    chain = [(i, i + 1) for i in range(60)] + [(100, 101), (5, 5)]
    rows = components(spark.createDataFrame(chain, "a long, b long")).collect()
    assert {(r.node, r.component) for r in rows} == {(i, 0) for i in range(61)} | {(100, 100), (101, 100)}


def test_sampled_pieces_decode_to_the_text_and_repeat(spark):
    texts = odd_texts() + ["literal ▁ mark", "x" * 3000]
    docs = documents(spark, texts)
    found = pieces.sample_pieces(docs, PIECES)
    again = {r.doc_id: r.pieces for r in pieces.sample_pieces(docs.repartition(3), PIECES).collect()}
    assert {r.doc_id: r.pieces for r in found.collect()} == again
    assert {r.doc_id: r.text for r in pieces.decode_pieces(found, PIECES).collect()} == {
        i: t or "" for i, t in enumerate(texts)}


def test_sampled_pieces_follow_the_lattice_weights():
    model = pieces.Lattice(PIECES, 1.0)

    def all_ways(s):
        if not s:
            yield (), 1.0
        for k in range(1, len(s) + 1):
            if s[:k] in model.weights:
                piece, weight = model.weights[s[:k]]
                yield from (((piece, *rest), weight * w) for rest, w in all_ways(s[k:]))

    ways = dict(all_ways("there"))
    n = 20_000
    drawn = Counter(tuple(x) for x in model.sample(["there"] * n, np.arange(n, dtype=np.uint64)))
    for way, weight in ways.items():
        assert abs(drawn[way] / n - weight / sum(ways.values())) < 0.02


def test_token_files_round_trip(spark, tmp_path):
    texts = odd_texts()
    path = str(tmp_path / "tokens")
    tokenfile.write_token_files(documents(spark, texts), path, BPE, end_id=2, files=3)
    rows = sorted(tokenfile.read_token_files(spark, path).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in rows] == sorted([*range(len(texts)), 5])
    encode, start = Encoder(BPE), 0
    for r in rows:
        ids = np.append(encode.encode(texts[r.doc_id] or ""), 2)
        assert (r.start, r.n_tokens) == (start, len(ids))
        assert np.frombuffer(r.ids, "<u4").tolist() == ids.tolist()
        start += len(ids)


def test_single_documents_are_found_in_many_small_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tokenfile, "FILE_BLOCKS", 2)
    texts = [prose(20 + i % 7, i) for i in range(300)]
    rows = [(None, "no id")] + [((i // 2 - 70) * 10 ** 15, t) for i, t in enumerate(texts)]  # ids twice each
    path = str(tmp_path / "tokens")

    docs = spark.createDataFrame(rows, "doc_id long, text string")
    tokenfile.write_token_files(docs, path, BPE, end_id=2, files=2, block_ids=500)
    encode = Encoder(BPE).encode
    wanted = [-70 * 10 ** 15, 0, 79 * 10 ** 15, 5, 10 ** 18]
    found = sorted((r.doc_id, bytes(r.ids)) for r in tokenfile.find_documents(spark, path, wanted).collect())
    assert found == sorted((d, np.append(encode(t), 2).astype("<u4").tobytes()) for d, t in rows if d in wanted)
    assert len(found) == 6 and len(list((tmp_path / "tokens").glob("part-*"))) > 10
    back = sorted(tokenfile.read_token_files(spark, path).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in back] == [d for d, _ in rows]
    assert [r.start for r in back] == np.cumsum([0] + [r.n_tokens for r in back])[:-1].tolist()


@pytest.mark.parametrize("values", [[], [0], [1, 1, 1, 900_000], list(range(0, 90_000, 7)), [0, 0, 5],
                                    [0, 3, 2 ** 64 - 1]])
def test_elias_fano_selects_every_value(values):
    code = tokenfile.EliasFano.encode(np.array(values, dtype=np.uint64))
    read = tokenfile.EliasFano(code)
    assert read.all().tolist() == values
    assert [read.select(i) for i in range(0, len(values), 1 + len(values) // 50)] == values[::1 + len(values) // 50]


def test_encoder_equals_the_library():
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(BPE)
    plain.encode_special_tokens = True
    pick = np.random.default_rng(3)
    parts = np.array([" ", "  ", "\n", "a", "the", "'s", "é", "日", "12", ".", "!!", "\x85", "🙂", "<|endoftext|>",
                      "\r\n", "Ab", ",", "\t"])
    encode = Encoder(BPE)
    for _ in range(3000):
        text = "".join(pick.choice(parts, pick.integers(0, 14)))
        assert encode.encode(text).tolist() == plain.encode(text, add_special_tokens=False).ids


def test_special_tokens_give_their_own_id_on_request(spark, tmp_path):
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(BPE)
    encode = Encoder(BPE, encode_special_tokens=False)
    # texts made up for the test
    texts = ["a  <|endoftext|> b", "<|endoftext|>", "x<|endoftext|>\n y", "a <|endoftext| b", "plain words"]
    wanted = [plain.encode(t, add_special_tokens=False).ids for t in texts]
    assert [encode.encode(t).tolist() for t in texts] == wanted and wanted[1] == [50256]
    docs = documents(spark, texts)
    path = str(tmp_path / "special")
    tokenfile.write_token_files(docs, path, BPE, end_id=2, files=2, encode_special_tokens=False)
    packed = packing.pack_documents(docs, BPE, end_id=2, encode_special_tokens=False)
    assert {r.doc_id: r.n_tokens - 1 for r in tokenfile.read_token_files(spark, path).collect()} == {
        r.doc_id: r.doc_tokens - 1 for r in packed.collect()} == {i: len(w) for i, w in enumerate(wanted)}


def test_empty_tables_give_empty_results(spark, tmp_path):
    docs = empty(spark)
    tokenfile.write_token_files(docs, str(tmp_path / "none"), BPE, end_id=2, files=2)
    results = [quality.rule_ledger(docs), quality.passing(docs), licenses.license_labels(docs),
               urls.url_verdicts(docs.withColumnRenamed("text", "url"), [("block", "a", "/")], page_id="doc_id"),
               exact.exact_groups(docs), exact.one_of_each(docs), packing.pack_documents(docs, BPE, 1),
               sharding.interleaved_shards(docs, 8), setsketch.near_duplicates(docs),
               setsketch.one_of_each(docs), pieces.sample_pieces(docs, PIECES),
               tokenfile.read_token_files(spark, str(tmp_path / "none"))]
    assert [r.count() for r in results] == [0] * len(results)


def test_null_ids_are_carried(spark, tmp_path):
    docs = documents(spark, ["a b", "c"]).select(F.lit(None).cast("long").alias("doc_id"), "text", "source")
    assert quality.rule_ledger(docs).count() == 2
    assert exact.exact_groups(docs).where("keep_id is null and kept").count() == 2
    assert packing.pack_documents(docs, BPE, 1).where("doc_id is null").count() >= 2
    assert sharding.interleaved_shards(docs, 2).count() == 2
    assert setsketch.near_duplicates(docs).count() == 0 and setsketch.one_of_each(docs).count() == 2
    assert pieces.sample_pieces(docs, PIECES).count() == 2
    tokenfile.write_token_files(docs, str(tmp_path / "ids"), BPE, end_id=2, files=2)
    assert tokenfile.read_token_files(spark, str(tmp_path / "ids")).where("doc_id is null").count() == 2
