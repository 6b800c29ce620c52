"""The exact k-NN join against NumPy brute force, on both strategies."""

from __future__ import annotations

import numpy as np
import pytest

from payscope.functions.models import HashingEncoder
from payscope.operators import knn
from payscope.operators.knn import knn_join, near_cells


def brute(qids, q, ids, x, k, exclude_self=False):
    out = []
    for qi, qv in zip(qids, q):
        d = []
        for xi, xv in zip(ids, x):
            if exclude_self and xi == qi:
                continue
            diff = qv.astype(np.float64) - xv.astype(np.float64)
            s = 0.0
            for t in diff:
                s += t * t
            d.append((s, xi))
        d.sort()
        out += [(int(qi), r + 1, int(xi), s) for r, (s, xi) in enumerate(d[:k])]
    return sorted(out)


def frames(spark, q, x, qids, ids):
    qdf = spark.createDataFrame([(int(i), [float(v) for v in row]) for i, row in zip(qids, q)], "query_id bigint, qvec array<float>")
    xdf = spark.createDataFrame([(int(i), [float(v) for v in row]) for i, row in zip(ids, x)],
                                "transaction_id bigint, embedding array<float>").repartition(5)
    return qdf, xdf


def rows(df):
    return sorted((r["query_id"], r["rank"], r["transaction_id"], r["distance"]) for r in df.collect())


@pytest.mark.parametrize("strategy", ["broadcast", "sharded"])
def test_knn_equals_brute_force(spark, strategy):
    rng = np.random.default_rng(3)
    width = 8
    x = rng.standard_normal((200, width)).astype(np.float32)
    x[50] = x[10]  # an exact duplicate vector under another id
    x[60] = x[10]
    ids = np.arange(200, dtype=np.int64)
    ids[70] = 5  # a repeated id with another vector
    q = np.vstack([rng.standard_normal((12, width)), x[10:11]]).astype(np.float32)
    qids = np.arange(100, 113)
    qdf, xdf = frames(spark, q, x, qids, ids)
    cap = 200 if strategy == "sharded" else 1 << 20
    got = rows(knn_join(qdf, xdf, k=5, width=width, strategy=strategy, max_broadcast_bytes=cap))
    want = brute(qids, q, ids, x, 5)
    assert [g[:3] for g in got] == [w[:3] for w in want]
    assert np.allclose([g[3] for g in got], [w[3] for w in want], rtol=0, atol=0)


def test_knn_ties_fewer_rows_and_self_exclusion(spark):
    x = np.array([[0, 0], [3, 4], [3, 4], [0, 0]], dtype=np.float32)
    ids = np.array([4, 2, 3, 1])
    q = np.array([[0, 0]], dtype=np.float32)
    qdf, xdf = frames(spark, q, x, [1], ids)
    got = rows(knn_join(qdf, xdf, k=5, width=2))
    assert got == [(1, 1, 1, 0.0), (1, 2, 4, 0.0), (1, 3, 2, 25.0), (1, 4, 3, 25.0)]
    got = rows(knn_join(qdf, xdf, k=2, width=2, exclude_self=True))
    assert got == [(1, 1, 4, 0.0), (1, 2, 2, 25.0)]


@pytest.mark.parametrize("strategy", ["broadcast", "sharded"])
def test_self_join_excludes_own_id(spark, strategy):
    rng = np.random.default_rng(5)
    x = rng.standard_normal((40, 4)).astype(np.float32)
    ids = np.arange(40)
    qdf, xdf = frames(spark, x, x, ids, ids)
    cap = 100 if strategy == "sharded" else 1 << 20
    got = rows(knn_join(qdf, xdf, k=3, width=4, exclude_self=True, strategy=strategy, max_broadcast_bytes=cap))
    want = brute(ids, x, ids, x, 3, exclude_self=True)
    assert [g[:3] for g in got] == [w[:3] for w in want]


def test_results_do_not_depend_on_partitioning_or_batch_size(spark):
    rng = np.random.default_rng(11)
    x = rng.standard_normal((500, 6)).astype(np.float32)
    x[100:120] = x[0]  # a block of equal vectors: ties everywhere
    ids = rng.permutation(500)
    q = rng.standard_normal((9, 6)).astype(np.float32)
    qdf, xdf = frames(spark, q, x, np.arange(9), ids)
    base = rows(knn_join(qdf, xdf, k=7, width=6))
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "13")
    try:
        other = rows(knn_join(qdf, xdf.repartition(11), k=7, width=6))
        single = rows(knn_join(qdf, xdf.coalesce(1), k=7, width=6))
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert base == other == single
    assert base == brute(np.arange(9), q, ids, x, 7)


def test_both_strategies_agree_over_many_partitions(spark):
    """Query blocks and index shards must meet in the same task however finely rows are dealt."""
    rng = np.random.default_rng(8)
    x, q = rng.standard_normal((600, 4)).astype(np.float32), rng.standard_normal((90, 4)).astype(np.float32)
    qdf, xdf = frames(spark, q, x, np.arange(90), np.arange(600))
    before = {key: spark.conf.get(key) for key in ("spark.sql.adaptive.enabled", "spark.sql.shuffle.partitions")}
    try:
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        spark.conf.set("spark.sql.shuffle.partitions", "16")
        sharded = rows(knn_join(qdf, xdf, k=5, width=4, strategy="sharded", max_broadcast_bytes=24 * 20))
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert len(sharded) == 90 * 5
    assert sharded == rows(knn_join(qdf, xdf, k=5, width=4, strategy="broadcast"))


def test_thousands_of_equal_vectors_tie_to_smaller_ids(spark):
    x = np.ones((5000, 4), np.float32)
    qdf, xdf = frames(spark, np.ones((3, 4), np.float32), x, np.arange(3), np.arange(5000))
    got = rows(knn_join(qdf, xdf, k=3, width=4))
    assert [g[:3] for g in got] == [(q, r + 1, r) for q in range(3) for r in range(3)]


def test_cells_too_far_away_are_skipped_and_results_stay_exact(spark):
    rng = np.random.default_rng(12)
    centres = rng.standard_normal((10, 6)) * 50
    x = (centres[np.arange(1_500) % 10] + rng.standard_normal((1_500, 6))).astype(np.float32)
    pivots = x[:10].astype(np.float64)
    apart = np.sqrt(((x[:, None] - pivots) ** 2).sum(2))
    reach = {c: float(apart[apart.argmin(1) == c].min(1).max()) for c in range(10)}
    pairs = near_cells(pivots, reach, {c: (r, 150) for c, r in reach.items()}, 5)
    assert {(c, c) for c in range(10)} <= set(pairs) and len(pairs) < 30  # of 100
    qdf, xdf = frames(spark, x[:200], x, np.arange(200), np.arange(1_500))
    sharded = rows(knn_join(qdf, xdf, k=5, width=6, exclude_self=True, strategy="sharded", max_broadcast_bytes=32 * 60))
    assert sharded == rows(knn_join(qdf, xdf, k=5, width=6, exclude_self=True, strategy="broadcast"))


def test_rows_that_meet_many_blocks_are_stored_once(spark):
    rng = np.random.default_rng(21)
    x = rng.standard_normal((300, 4)).astype(np.float32)
    _, xdf = frames(spark, x[:1], x, [0], np.arange(300))
    found = knn_join(None, xdf, k=3, width=4, exclude_self=True, strategy="sharded", max_broadcast_bytes=24 * 50)
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "Generate" not in plan and "CoGroup" not in plan  # no copies of vectors for each block they meet
    assert rows(found) == brute(np.arange(300), x, np.arange(300), x, 3, exclude_self=True)


def test_large_and_tiny_vectors_keep_exact_order(spark):
    rng = np.random.default_rng(22)
    for scale in (1e18, 1e-21):
        x = (rng.standard_normal((60, 4)) * scale).astype(np.float32)
        qdf, xdf = frames(spark, x[:5], x, np.arange(5), np.arange(60))
        assert rows(knn_join(qdf, xdf, k=4, width=4)) == brute(np.arange(5), x[:5], np.arange(60), x, 4)


def test_texts_that_share_words_tie_in_blocks_as_in_one_scan(spark):
    """Vectors of few distinct words have thousands of equal distances; the smaller id must win in every block."""
    words = ["food", "travel", "US", "UK", "mobile", "desktop"]
    texts = [f"{i % 40} {words[i % 2]} {words[2 + i // 2 % 2]} {words[4 + i // 4 % 2]}" for i in range(1_200)]
    x = HashingEncoder(dim=32).encode(texts)
    qdf, xdf = frames(spark, x[:90], x, np.arange(90), np.arange(1_200))
    blocks = rows(knn_join(qdf, xdf, k=5, width=32, strategy="sharded", max_broadcast_bytes=136 * 200))
    assert blocks == rows(knn_join(qdf, xdf, k=5, width=32)) == brute(np.arange(90), x[:90], np.arange(1_200), x, 5)


@pytest.mark.parametrize("words", [5, 200])
def test_a_sample_of_the_index_spares_exact_distances(monkeypatch, words):
    rng = np.random.default_rng(11)
    q, x = (HashingEncoder().encode([" ".join(map(str, rng.integers(0, 40 * words, words))) for _ in range(n)]) for n in (60, 3000))
    ranked, select = [], knn._select
    monkeypatch.setattr(knn, "_select", lambda rows, *rest: (ranked.append(len(rows)), select(rows, *rest))[1])

    def found(expected: bool) -> list:
        top = knn.TopK(np.arange(60), q, 5)
        if expected:
            top.expect(x[::2], 5)
        for at in range(0, 3000, 100):
            top.offer(np.arange(at, at + 100), x[at : at + 100])
        return list(top.result().itertuples(index=False, name=None))

    without = found(False)
    before = sum(ranked)
    assert found(True) == without
    assert sum(ranked) - before < before
    assert [hit for hit in without if hit[0] < 3] == [(a, c, d) for a, _rank, c, d in brute(range(3), q[:3], range(3000), x, 5)]


def test_distances_of_sparse_vectors_are_those_of_whole_ones():
    rng = np.random.default_rng(5)
    q, x = (np.where(rng.random((500, 40)) < 0.1, rng.standard_normal((500, 40)), 0).astype(np.float32) for _ in range(2))
    q[0] = x[1] = 0
    for rows in (slice(None), slice(0, 1), slice(1, 2), slice(2, 3)):
        assert (knn._filled_distances(knn._filled(q[rows]), knn._filled(x[rows])) == knn._exact_distances(q[rows], x[rows])).all()
    assert knn._filled(np.ones((2, 40), np.float32)) is None
