"""Every job with a SQL statement of its result equals DuckDB running that statement, at two scales."""

from __future__ import annotations

import pytest

from payscope.operators import clean, examples, explore, index, log, queries as query_ops, training
from payscope.plans import explain, profile, search, store, train, velocity
from tests.conftest import assert_same_rows, duck, sf_dir

CASES = {
    "preview_transactions": (profile.preview_transactions, explore.PREVIEW_TRANSACTIONS_SQL),
    "category_counts": (profile.category_counts, explore.CATEGORY_COUNTS_SQL),
    "fraud_counts": (profile.fraud_counts, explore.FRAUD_COUNTS_SQL),
    "category_fraud_counts": (profile.category_fraud_counts, explore.CATEGORY_FRAUD_COUNTS_SQL),
    "dedupe_transactions": (profile.dedupe_transactions, explore.DEDUPE_TRANSACTIONS_SQL),
    "conflicting_transaction_ids": (profile.conflicting_transaction_ids, explore.CONFLICTING_TRANSACTION_IDS_SQL),
    "transactions_in_id_range": (profile.transactions_in_id_range, explore.TRANSACTIONS_IN_ID_RANGE_SQL),
    "transactions_in_bucket": (profile.transactions_in_bucket, explore.TRANSACTIONS_IN_BUCKET_SQL),
    "user_velocity": (velocity.user_velocity, velocity.USER_VELOCITY_SQL),
    "incoming_against_history": (velocity.incoming_against_history, velocity.INCOMING_AGAINST_HISTORY_SQL),
    "backtest_velocity_rule": (velocity.backtest_velocity_rule, velocity.BACKTEST_VELOCITY_RULE_SQL),
    "clean_transactions": (profile.clean_transactions, clean.CLEAN_TRANSACTIONS_SQL),
    "search_with_built_index": (search.search_with_built_index, examples.SEARCH_WITH_BUILT_INDEX_SQL),
    "search_quality": (search.search_quality, examples.SEARCH_QUALITY_SQL),
    "row_text_full": (profile.row_text_full, explore.ROW_TEXT_FULL_SQL),
    "row_text_short": (profile.row_text_short, explore.ROW_TEXT_SHORT_SQL),
    "create_transactions_table": (profile.create_transactions_table, explore.ALL_TRANSACTIONS_SQL),
    "append_transactions": (profile.append_transactions, explore.ALL_TRANSACTIONS_SQL),
    "build_vector_index": (store.build_vector_index, index.BUILD_VECTOR_INDEX_SQL),
    "quarantine_bad_vectors": (store.quarantine_bad_vectors, index.QUARANTINE_BAD_VECTORS_SQL),
    "vector_quality_report": (store.vector_quality_report, index.VECTOR_QUALITY_REPORT_SQL),
    "index_stats": (store.index_stats, index.INDEX_STATS_SQL),
    "upsert_index": (store.upsert_index, index.UPSERT_INDEX_SQL),
    "export_id_to_text": (store.export_id_to_text, index.EXPORT_ID_TO_TEXT_SQL),
    "reindexed_texts": (store.reindexed_texts, index.REINDEXED_TEXTS_SQL),
    "duplicate_vectors": (store.duplicate_vectors, index.DUPLICATE_VECTORS_SQL),
    "unembedded_transactions": (store.unembedded_transactions, index.UNEMBEDDED_TRANSACTIONS_SQL),
    "stale_index_texts": (store.stale_index_texts, index.STALE_INDEX_TEXTS_SQL),
    "index_to_wide": (store.index_to_wide, index.INDEX_TO_WIDE_SQL),
    "wide_embeddings_roundtrip": (store.wide_embeddings_roundtrip, index.WIDE_EMBEDDINGS_ROUNDTRIP_SQL),
    "validate_queries": (search.validate_queries, query_ops.VALIDATE_QUERIES_SQL),
    "dedupe_queries": (search.dedupe_queries, query_ops.DEDUPE_QUERIES_SQL),
    "knn_search": (search.knn_search, query_ops.KNN_SEARCH_SQL),
    "knn_search_fraud_only": (search.knn_search_fraud_only, query_ops.KNN_SEARCH_FRAUD_ONLY_SQL),
    "lookup_examples": (search.lookup_examples, examples.LOOKUP_EXAMPLES_SQL),
    "collect_examples": (search.collect_examples, examples.COLLECT_EXAMPLES_SQL),
    "similar_transactions_prompt": (search.similar_transactions_prompt, examples.SIMILAR_TRANSACTIONS_PROMPT_SQL),
    "similar_fraud_prompt": (search.similar_fraud_prompt, examples.SIMILAR_FRAUD_PROMPT_SQL),
    "neighbour_fraud_share": (search.neighbour_fraud_share, examples.NEIGHBOUR_FRAUD_SHARE_SQL),
    "index_neighbours": (search.index_neighbours, index.INDEX_NEIGHBOURS_SQL),
    "fraud_neighbour_lift": (search.fraud_neighbour_lift, index.FRAUD_NEIGHBOUR_LIFT_SQL),
    "justification_drift": (explain.justification_drift, log.JUSTIFICATION_DRIFT_SQL),
    "neighbour_category_agreement": (search.neighbour_category_agreement, examples.NEIGHBOUR_CATEGORY_AGREEMENT_SQL),
    "render_prompt": (explain.render_prompt, log.RENDER_PROMPT_SQL),
    "strip_prompt": (explain.strip_prompt_job, log.STRIP_PROMPT_SQL),
    "latest_justification_per_query": (explain.latest_justification_per_query, log.LATEST_JUSTIFICATION_PER_QUERY_SQL),
    "justification_failures": (explain.justification_failures, log.JUSTIFICATION_FAILURES_SQL),
    "load_labeled_pairs": (train.load_labeled_pairs, training.LOAD_LABELED_PAIRS_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, name, scale):
    job, sql = CASES[name]
    data = sf_dir(scale)
    assert_same_rows(job(spark, data), duck(data), sql)
