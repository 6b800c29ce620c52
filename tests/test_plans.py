"""Physical plans: pushed filters, pruned scans, map-side aggregation, no broadcast of the index."""

from __future__ import annotations

from payscope.operators import explore
from payscope.operators.knn import knn_join
from payscope.plans import search
from payscope.sources.tables import read_table
from tests.conftest import sf_dir


def plan_of(df) -> str:
    """The executed plan; for adaptive plans, the final one only."""
    return df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]


def test_id_range_bounds_reach_the_scan(spark):
    df = explore.select_id_range(read_table(spark, sf_dir("sf0.01"), "transactions"), 10, 20)
    text = plan_of(df)
    assert "GreaterThanOrEqual(transaction_id,10)" in text and "LessThan(transaction_id,20)" in text
    assert "timestamp" not in text.split("ReadSchema:")[1].split("\n")[0]


def test_counts_aggregate_before_the_shuffle(spark):
    df = explore.category_counts(read_table(spark, sf_dir("sf0.01"), "transactions"))
    df.collect()
    text = plan_of(df)
    assert "partial_count" in text
    assert "ReadSchema: struct<category:string>" in text


def test_knn_scans_the_index_once_without_broadcasting_it(spark):
    data = sf_dir("sf0.01")
    hits = knn_join(search.search_queries(spark, data), search.search_index(spark, data))
    hits.collect()
    text = plan_of(hits)
    assert "MapInArrow" in text
    assert "BroadcastExchange" not in text and "BroadcastNestedLoopJoin" not in text and "CartesianProduct" not in text
    assert text.count("Exchange hashpartitioning") == 1
    assert "WindowGroupLimit" in text


def test_text_map_is_restricted_to_hits(spark):
    data = sf_dir("sf0.01")
    queries, hits = search.searched(spark, data)
    mapping = search.hit_texts(spark, data, hits)
    mapping.collect()
    text = plan_of(mapping)
    assert "LeftSemi" in text
    assert "embedding" not in text.split("ReadSchema:")[1].split("\n")[0]


def test_validity_filter_and_projection_reach_the_batch_scan(spark):
    from payscope.plans import search

    idx = search.search_index(spark, sf_dir("sf0.01"))
    idx.collect()
    text = plan_of(idx)
    assert "PushedFilters: [IsNotNull(embedding)]" in text
    assert "ReadSchema: struct<transaction_id:bigint,embedding:array<double>>" in text
