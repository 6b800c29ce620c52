"""Approximate search: true distances and the stated recall against exact search."""

from __future__ import annotations

import pytest

from payscope.plans import search
from tests.conftest import sf_dir


@pytest.mark.parametrize(
    "exact_job, approx_job, key",
    [
        (search.knn_search, search.approx_knn_search, "query_id"),
        (search.index_neighbours, search.approx_index_neighbours, "transaction_id"),
    ],
)
def test_recall_at_least_ninety_percent(spark, exact_job, approx_job, key):
    data = sf_dir("sf0.01")
    exact = exact_job(spark, data).toPandas()
    approx = approx_job(spark, data).toPandas()
    kth = exact.groupby(key)["distance"].max()
    found = (approx["distance"] <= approx[key].map(kth) * (1 + 1e-12)).sum()
    assert found / len(exact) >= 0.9
    other = "transaction_id" if key == "query_id" else "neighbour_id"
    true = dict(zip(zip(exact[key], exact[other]), exact["distance"]))
    for a, b, d in zip(approx[key], approx[other], approx["distance"]):
        if (a, b) in true:
            assert abs(true[(a, b)] - d) <= 1e-6 * max(1.0, abs(d))
    assert approx.groupby(key)["rank"].apply(lambda r: sorted(r) == list(range(1, len(r) + 1))).all()


def test_queries_probing_small_lists_still_get_k_rows(spark):
    import tempfile

    import numpy as np

    from payscope.operators.ann import build_ivf, ivf_search

    rng = np.random.default_rng(2)
    x = rng.standard_normal((60, 4)).astype(np.float32)
    index = spark.createDataFrame([(i, [float(v) for v in row]) for i, row in enumerate(x)],
                                  "transaction_id bigint, embedding array<float>")
    root = tempfile.mkdtemp(prefix="ivf-")
    build_ivf(index, root, n_lists=30, width=4)
    queries = spark.createDataFrame([(i, [float(v) for v in rng.standard_normal(4)]) for i in range(10)],
                                    "query_id bigint, qvec array<float>")
    out = ivf_search(queries, root, k=5, n_probe=1, width=4).toPandas()
    assert len(out) == 50 and (out.groupby("query_id")["rank"].max() == 5).all()


def test_recall_when_few_lists_are_probed_and_groups_are_cut(spark):
    import tempfile

    from payscope.operators.ann import build_ivf, ivf_search

    data, root = sf_dir("sf0.1"), tempfile.mkdtemp(prefix="ivf-")
    exact = search.knn_search(spark, data).toPandas()
    assert build_ivf(search.search_index(spark, data), root, n_lists=64, max_group_rows=40) == 64
    found = ivf_search(search.search_queries(spark, data), root, n_probe=12, max_group_queries=30).toPandas()
    assert len(found) == len(exact)
    kth = exact.groupby("query_id")["distance"].max()
    assert (found["distance"] <= found["query_id"].map(kth) * (1 + 1e-12)).sum() / len(exact) >= 0.9


def test_codes_keep_vectors_within_half_a_step():
    import numpy as np

    from payscope.functions.codes import pack, unpack

    rng = np.random.default_rng(5)
    for width in (1, 7, 384):
        x = rng.standard_normal((50, width)) * 10.0 ** rng.integers(-3, 4, (50, 1))
        x[0] = 0
        packed = pack(x)
        back = unpack([row.tobytes() for row in packed], width)
        assert packed.shape[1] == 4 + (width + 1) // 2
        assert (np.abs(back - x) <= np.abs(x).max(1, keepdims=True) / 14 * (1 + 1e-5)).all()


def test_rows_that_share_an_id_are_found_one_by_one_and_never_as_their_own_neighbours(spark):
    import tempfile

    import numpy as np

    from payscope.operators.ann import build_ivf, ivf_search

    rng = np.random.default_rng(6)
    x = rng.standard_normal((90, 8)).astype(np.float32)
    rows = [(i % 30, [float(v) for v in row]) for i, row in enumerate(x)]
    root = tempfile.mkdtemp(prefix="ivf-")
    build_ivf(spark.createDataFrame(rows, "transaction_id bigint, embedding array<float>"), root, n_lists=4, width=8)
    queries = spark.createDataFrame(rows[:30], "query_id bigint, qvec array<float>")
    found = ivf_search(queries, root, k=5, n_probe=4, width=8, exclude_self=True).toPandas()
    assert len(found) == 150 and (found["query_id"] != found["transaction_id"]).all()
    apart = ((x[:30, None].astype(float) - x[None].astype(float)) ** 2).sum(2)
    apart[np.arange(30)[:, None] == np.arange(90)[None] % 30] = np.inf
    exact = np.sort(apart, 1)[:, :5]
    got = found.sort_values(["query_id", "rank"])["distance"].to_numpy().reshape(30, 5)
    assert np.isclose(got, exact).mean() >= 0.95
