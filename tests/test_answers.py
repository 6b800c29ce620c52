"""Answers from text alone, alerts, and the index kept in line with the transactions table."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from payscope.functions.text import is_blank
from payscope.operators import index as ix
from payscope.plans import answers, profile, search, velocity
from payscope.sources import store
from payscope.sources.tables import read_table
from tests.conftest import sf_dir


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_every_description_is_answered_from_its_text(spark, scale):
    data = sf_dir(scale)
    rows = answers.answer_from_text(spark, data).collect()
    asked = read_table(spark, data, "fraud_queries").where(~is_blank("transaction")).select("query_id").distinct()
    assert sorted(r.query_id for r in rows) == sorted(r.query_id for r in asked.collect())
    texts = {r.transaction_id: r.text for r in ix.id_to_text(read_table(spark, data, "embedding_batches")).where("text is not null").collect()}
    by_text = {}
    for r in rows:
        assert len(r.transaction_ids) == min(5, len(texts))
        assert [texts[i] for i in r.transaction_ids] == r.examples
        assert list(zip(r.distances, r.transaction_ids)) == sorted(zip(r.distances, r.transaction_ids))
        assert r.justification is not None and r.prompt not in r.justification
        assert by_text.setdefault(r.transaction, (r.transaction_ids, r.distances)) == (r.transaction_ids, r.distances)
        if r.transaction in texts.values():
            assert r.distances[0] == 0
    with pytest.raises(ValueError):
        answers.answer_from_text(spark, data, "another-encoder")


def test_alerts_are_the_incoming_payments_that_complete_a_burst(spark):
    data = sf_dir("sf0.01")
    rows = answers.explain_velocity_alerts(spark, data).collect()
    ends = {(r.user_id, r.window_end) for r in velocity.user_velocity(spark, data).collect()}
    incoming = read_table(spark, data, "incoming_transactions").distinct().collect()
    assert sorted(r.transaction_id for r in rows) == sorted(r.transaction_id for r in incoming if (r.user_id, r.timestamp) in ends)
    assert rows and all(len(r.examples) == 5 and r.justification is not None for r in rows)


def store_folder(spark) -> str:
    from payscope.session import run_dir

    return run_dir(spark, "test_index")


def test_stored_index_of_another_encoder_is_refused_and_left_alone(spark):
    data, root = sf_dir("sf0.001"), store_folder(spark)
    store.build_index(read_table(spark, data, "embedding_batches"), root, encoder="other")
    with pytest.raises(ix.EncoderMismatchError):
        search.search_with_built_index(spark, data, root)


def test_generated_rows_are_appended_in_batches(spark):
    data = sf_dir("sf0.001")
    table = "generated_twice"
    once = profile.generate_transactions(spark, data, n=1_000_010, start_id=5, table=table)
    ids = once.agg(F.min("transaction_id"), F.max("transaction_id"), F.count_distinct("transaction_id"), F.count("*")).first()
    assert tuple(ids) == (5, 1_000_014, 1_000_010, 1_000_010)
    assert once.schema.names == profile.transactions(spark, data).schema.names
    assert profile.generate_transactions(spark, data, n=10, start_id=5, table=table).count() == 1_000_020


def test_encoders_are_compared_on_the_same_ratings(spark):
    base, tuned = sorted(answers.compare_encoders(spark, sf_dir("sf0.01")).collect(), key=lambda r: r.encoder)
    assert (base.encoder, tuned.encoder) == ("txt-enc-base-v1", "txt-enc-tuned-v2")
    assert (base.queries, base.relevant) == (tuned.queries, tuned.relevant) and base.queries > 0
    for row in (base, tuned):
        assert 0 <= row.found <= min(row.relevant, 5 * row.queries) and row.recall == row.found / row.relevant
