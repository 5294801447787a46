"""What the corpus pipeline keeps of a small corpus, and that its ids are those of the kept texts."""

from __future__ import annotations

import os
from collections import defaultdict

import numpy as np

import corpus_pipeline
from matchup_analytics.llm.tokens import Encoder
from matchup_analytics.session import checkpoint_root

from .rows import prose

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int"


def test_pipeline_keeps_one_of_each_good_text(spark, tmp_path):
    checkpoint_root(spark)
    good, other = prose(300, 1), prose(300, 2)
    # documents made up for the test: copies, a near copy, junk and empty ones
    texts = {1: good, 2: good, 3: good + " more words", 4: other, 5: "a b c " * 200, 6: "short", 7: "", 8: None,
             9: prose(5000, 3)}
    rows = [(i, t, "en", "web", len(t or "")) for i, t in texts.items()]
    spark.createDataFrame(rows, SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    encode = Encoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")).encode

    pieces, sequences = defaultdict(dict), defaultdict(int)
    for r in corpus_pipeline.run(spark, str(tmp_path)).collect():
        pieces[r.doc_id][r.start] = np.frombuffer(r.ids, "<u4")
        sequences[r.sequence_id] += r.length
    # of equal texts the largest id stays, of near copies the smallest
    assert sorted(pieces) == [2, 4, 9]
    for doc, parts in pieces.items():
        ids = np.concatenate([parts[start] for start in sorted(parts)])
        assert ids.tolist() == [*encode(texts[doc]).tolist(), corpus_pipeline.END_ID]
    assert all(n & (n - 1) == 0 and n <= 2048 for n in sequences.values())


def test_pipeline_of_an_empty_corpus_is_empty(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
