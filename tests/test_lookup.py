"""Stores laid out by id: lookups that read little, joins that move nothing."""

from __future__ import annotations

import uuid

from payscope.plans import store
from payscope.sources.lookup import texts_of, write_text_store
from payscope.sources.tables import bucketed_table
from tests.conftest import sf_dir


def rows_read(df) -> int:
    """Run a query of one scan; the rows that left the scan."""
    execution = df._jdf.queryExecution()
    execution.executedPlan().executeCollect()
    return execution.executedPlan().collectLeaves().apply(0).metrics().apply("numOutputRows").value()


def test_a_few_ids_read_few_rows(spark, tmp_path):
    path = str(tmp_path / "texts")
    # Even ids only, so that odd ones lie within the range of a row group without being there.
    write_text_store(spark.range(0, 400_000, 2).selectExpr("id AS transaction_id", "concat('text ', id) AS text"), path, 256 * 1024)
    ids = [2, 4, 399_998, *range(1000, 1040, 2)]
    found = {row.transaction_id: row.text for row in texts_of(spark, path, [*ids, 5, -1]).collect()}
    assert found == {i: f"text {i}" for i in ids}
    assert rows_read(texts_of(spark, path, [2, 399_998])) < 100_000
    assert rows_read(texts_of(spark, path, [200_001])) == 0
    assert texts_of(spark, path, []).count() == 0


def test_bucketed_tables_join_and_group_without_a_shuffle(spark, tmp_path):
    run = uuid.uuid4().hex[:8]
    left, right = (
        bucketed_table(spark.range(1000).selectExpr("id % 300 AS transaction_id", f"id AS {side}"), f"{side}_{run}", str(tmp_path / side), 4)
        for side in ("a", "b")
    )
    joined = left.join(right.hint("merge"), "transaction_id").groupBy("transaction_id").count()
    assert "Exchange" not in joined._jdf.queryExecution().executedPlan().toString()
    assert joined.count() == 300


def test_indexed_payments_equal_a_plain_join(spark):
    data = sf_dir("sf0.01")
    texts = store.export_id_to_text(spark, data)
    plain = spark.read.parquet(f"{data}/transactions.parquet").join(texts, "transaction_id")
    found = store.indexed_payments(spark, data, buckets=4)
    assert found.columns == plain.columns
    assert found.exceptAll(plain).count() == 0 and found.count() == plain.count()
