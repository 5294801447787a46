"""Vector operators against brute force on small tables with odd rows."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from matchup_analytics.llm import blocksearch, centroids, partcodes

SCHEMA = "vec_id long, embedding array<float>, label int, cluster int, error string, rank int"


def table(spark, n=400, width=64, seed=1):
    """Clustered made-up vectors with copies, ties and rows no operator can use."""
    pick = np.random.default_rng(seed)
    middles = pick.normal(size=(6, width))
    vectors = [(middles[i % 6] + pick.normal(size=width) * 0.3).tolist() for i in range(n)]
    vectors[30:60] = [vectors[29]] * 30  # exact copies
    vectors[70] = [0.0] * width
    rows = [(i, v, None if i % 7 == 0 else i % 3, 5, "x", 9) for i, v in enumerate(vectors)]
    bad = [None, [None] * width, [float("nan")] * width, [float("inf")] * width, [1e30] * width]
    rows += [(n + i, v, 1, 5, "x", 9) for i, v in enumerate(bad)]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


def usable(df, scale, width=None):
    """Plain integer vectors of the rows an operator keeps."""
    kept = {}
    for r in df.collect():
        v = r.embedding
        if v is not None and all(x is not None and abs(x) < 1e4 for x in v) and len(v) == (width or len(v)):
            kept[r.vec_id] = np.floor(np.array(v, float) * scale).astype(int)
    return kept


def lloyd(vectors, centres, rounds):
    """Plain k-means with rounded-down means: codes, distances and centres."""
    centres = [list(map(int, c)) for c in centres]

    def assign():
        d = ((vectors[:, None] - np.array(centres)[None]) ** 2).sum(axis=2)
        return d.argmin(axis=1), d.min(axis=1)

    for _ in range(rounds):
        code, _ = assign()
        for c in set(code.tolist()):
            mine = vectors[code == c]
            centres[c] = [int(t) // len(mine) for t in mine.sum(axis=0)]
    return *assign(), centres


def test_clusters_equal_plain_k_means(spark):
    df = table(spark)
    kept = usable(df, 64, 64)
    ids = sorted(kept)
    by_hash = sorted(ids, key=lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest())
    vectors = np.array([kept[i] for i in ids])
    code, distance, centres = lloyd(vectors, [kept[i] for i in by_hash[:16]], 3)
    got = {r.vec_id: r for r in centroids.cluster_vectors(df).collect()}
    assert sorted(got) == ids
    for i, c, d in zip(ids, code, distance):
        r = got[i]
        assert (r.cluster, r.distance) == (c, d)
        assert r.cluster_inertia == distance[code == c].sum() and r.inertia == distance.sum()
        assert r.centroid_sha256 == hashlib.sha256(",".join(map(str, centres[c])).encode()).hexdigest()


def test_nearest_centroid_is_exact_with_ties_and_equal_means():
    pick = np.random.default_rng(3)
    for spread in (1, 3, 200, 2 ** 23):
        centres = pick.integers(-spread, spread + 1, (40, 5))
        centres[7] = centres[3]
        vectors = np.concatenate([pick.integers(-spread, spread + 1, (500, 5)), centres])
        distance = ((vectors[:, None] - centres[None]) ** 2).sum(axis=2)
        code, best = centroids.nearest(vectors, centres)
        assert (code == distance.argmin(axis=1)).all() and (best == distance.min(axis=1)).all()


def test_nearest_entry_is_exact_with_ties():
    pick = np.random.default_rng(4)
    for spread in (1, 3, 200, 2 ** 23):
        entries = pick.integers(-spread, spread + 1, (16, 8))
        entries[9] = entries[2]
        parts = np.concatenate([pick.integers(-spread, spread + 1, (500, 8)), entries])
        pivots = entries[:4]
        stored = partcodes._distances(parts, pivots).astype(np.float32)
        distance = ((parts[:, None] - entries[None]) ** 2).sum(axis=2)
        code, best = partcodes.nearest(parts, stored, entries, pivots)
        assert (code == distance.argmin(axis=1)).all() and (best == distance.min(axis=1)).all()


def test_part_codes_equal_plain_k_means_per_part(spark):
    df = table(spark, seed=2)
    kept = usable(df, 4096)
    ids = sorted(kept)
    vectors = np.array([kept[i] for i in ids]).reshape(len(ids), 8, 8)
    fits = [lloyd(vectors[:, p], vectors[:16, p], 6) for p in range(8)]
    numbers = [str(x) for _, _, entries in fits for entry in entries for x in entry]
    labels = {r.vec_id: r.label for r in df.collect()}
    errors = dict(zip(ids, np.sum([f[1] for f in fits], axis=0).tolist()))
    by_label = defaultdict(int)
    for i in ids:
        by_label[labels[i]] += errors[i]
    got = {r.vec_id: r for r in partcodes.part_codes(df).collect()}
    assert sorted(got) == ids
    for n, i in enumerate(ids):
        assert got[i].code == "".join(f"{f[0][n]:02x}" for f in fits)
        assert (got[i].error, got[i].label_error) == (errors[i], by_label[labels[i]])
        assert got[i].codebooks_sha256 == hashlib.sha256(",".join(numbers).encode()).hexdigest()


def expected_matches(kept, k, is_query):
    rows = []
    for q in filter(is_query, kept):
        scores = sorted((-int(kept[q] @ v), i) for i, v in kept.items() if i != q)[:k]
        rows += [(q, n + 1, i, -s) for n, (s, i) in enumerate(scores)]
    return sorted(rows)


@pytest.mark.parametrize("grid", [(1, 1), (3, 2), (500, 1)])
def test_matches_equal_all_scores(spark, monkeypatch, grid):
    monkeypatch.setattr(blocksearch, "_grid", lambda vectors, queries: grid)
    df = table(spark)
    got = blocksearch.top_matches(df, F.col("vec_id") % 10 == 0, k=20).collect()
    assert sorted(map(tuple, got)) == expected_matches(usable(df, 64), 20, lambda i: i % 10 == 0)


def test_blocks_are_skipped_without_losing_a_match(monkeypatch):
    monkeypatch.setattr(blocksearch, "BLOCK_ROWS", 8)
    pick = np.random.default_rng(5)
    middles = pick.integers(-90, 90, (50, 16))
    vectors = np.repeat(middles, 40, axis=0) + pick.integers(-3, 4, (2000, 16))
    ids = np.arange(2000)
    shard = blocksearch._Shard(ids, vectors)
    scored = []
    plain = blocksearch._Shard._score
    monkeypatch.setattr(blocksearch._Shard, "_score",
                        lambda self, rows, who, *rest: (scored.append(len(rows) * len(who)),
                                                        plain(self, rows, who, *rest)))
    got = shard.search(ids[::100], vectors[::100], 5).to_pylist()
    found = sorted(((r["query_id"], -r["score"], r["vec_id"]) for r in got))
    want = sorted((q, s, i) for q, _, i, s in expected_matches(dict(enumerate(vectors)), 5, lambda i: i % 100 == 0))
    assert sorted((q, -s, i) for q, s, i in found) == want
    assert sum(scored) < 20 * 2000 / 2


def test_repeated_ids_short_vectors_and_few_rows(spark):
    rows = [(20, [1.0, 2.0]), (20, [1.0, 2.0]), (20, [3.0, 3.0]), (1, [1.0]), (2, [1.0, 1.0, 5.0]),
            (3, []), (None, [1.0])]
    df = spark.createDataFrame([(i, v, 1, 1, "", 1) for i, v in rows], SCHEMA)
    got = blocksearch.top_matches(df, F.col("vec_id") % 20 == 0).collect()
    assert sorted(map(tuple, got)) == [(20, 1, 2, 3 * 64 * 64), (20, 2, 1, 64 * 64), (20, 3, 3, 0)]
    codes = partcodes.part_codes(df, parts=2).collect()
    assert len(codes) == 7 and {r.error for r in codes} == {0}
    clusters = centroids.cluster_vectors(df, width=2).collect()
    assert [r.distance for r in clusters] == [0, 0, 0]


def test_empty_tables_give_no_rows(spark):
    df = spark.createDataFrame([], SCHEMA)
    assert blocksearch.top_matches(df, F.col("vec_id") % 20 == 0).count() == 0
    assert centroids.cluster_vectors(df).count() == 0
    assert partcodes.part_codes(df).count() == 0
    with pytest.raises(ValueError):
        partcodes.part_codes(df, entries=257)
