"""Loading from outside: deliveries, remote tables and batch files, each also after a stop."""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark import cloudpickle

from payscope.plans import answers, deliveries
from payscope.plans.velocity import all_payments, against_history
from payscope.sources.tables import read_table
from payscope.sources.warehouse import import_ranges, range_report
from tests.conftest import sf_dir

cloudpickle.register_pickle_by_value(sys.modules[__name__])  # tasks cannot import the tests


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_a_delivery_is_loaded_once(spark, scale, tmp_path):
    data, root = sf_dir(scale), str(tmp_path / "loads")
    incoming = read_table(spark, data, "incoming_transactions")
    first = {r.transaction_id: r for r in deliveries.load_delivery(spark, data, root).collect()}
    assert len(first) == incoming.select("transaction_id").distinct().count()
    assert {r.status for r in first.values()} == {"added"} and all(len(r.embedding) == 384 for r in first.values())
    table, batches = deliveries.loaded_transactions(spark, data, root), deliveries.loaded_batches(spark, data, root)
    assert table.count() == read_table(spark, data, "transactions").count() + len(first)
    assert read_table(spark, data, "transactions").exceptAll(table).isEmpty()
    second = {r.transaction_id: r for r in deliveries.load_delivery(spark, data, root).collect()}
    assert {r.status for r in second.values()} == {"present"}
    assert {i: r.embedding for i, r in second.items()} == {i: r.embedding for i, r in first.items()}
    assert deliveries.loaded_transactions(spark, data, root).count() == table.count()
    assert deliveries.loaded_batches(spark, data, root).count() == batches.count()


def test_ids_stored_with_other_values_are_conflicts(spark, sf0001):
    stored = read_table(spark, sf0001, "transactions").dropDuplicates(["transaction_id"]).limit(4).drop("is_fraud").collect()
    rows = [stored[0], stored[1].asDict() | {"amount": -1.5}, stored[2].asDict() | {"transaction_id": 10**12}]
    delivered = spark.createDataFrame([r if isinstance(r, dict) else r.asDict() for r in rows], read_table(spark, sf0001, "incoming_transactions").schema)
    got = {r.transaction_id: r.status for r in deliveries.judged(delivered, read_table(spark, sf0001, "transactions")).collect()}
    assert got == {stored[0].transaction_id: "present", stored[1].transaction_id: "conflict", 10**12: "added"}


class RemoteTable:
    """A made-up remote table of three columns; every request leaves a file, since tasks make them."""

    def __init__(self, ids, log, fail_at=None):
        self.ids, self.log, self.fail_at = ids, log, fail_at

    def occupied(self, size, lower, upper):
        return {i // size for i in self.ids if (lower is None or i >= lower) and (upper is None or i < upper)}

    def rows(self, start, end):
        if self.fail_at is not None and start <= self.fail_at < end:
            raise ConnectionError("the connection broke")
        (self.log / f"{start} {end} {np.random.default_rng().integers(10**9)}").touch()
        ids = [i for i in self.ids if start <= i < end]
        yield pa.RecordBatch.from_pydict({"transaction_id": ids, "amount": [i / 4 for i in ids]})


def test_an_interrupted_import_goes_on_with_the_ranges_it_lacks(spark, tmp_path):
    root, log = str(tmp_path / "copy"), tmp_path / "log"
    log.mkdir()
    ids = [-7, -1, 0, 3, 3, 9, 10, 4_000_000_000_000]
    schema = spark.createDataFrame([], "transaction_id bigint, amount double").schema

    def asked():
        return sorted(tuple(map(int, path.name.split()[:2])) for path in log.iterdir())

    with pytest.raises(Exception, match="connection broke"):
        import_ranges(spark, RemoteTable(ids, log, fail_at=10), root, 10, schema=schema, ranges_at_once=1)
    assert asked() == [(-10, 0), (0, 10)]
    copy = import_ranges(spark, RemoteTable(ids, log), root, 10, schema=schema, ranges_at_once=2)
    assert asked() == [(-10, 0), (0, 10), (10, 20), (4_000_000_000_000, 4_000_000_000_010)]
    assert sorted(r.transaction_id for r in copy.collect()) == sorted(ids)
    assert sorted(map(tuple, range_report(copy).collect()))[:2] == [(-1, 2, 2, -7, -1), (0, 4, 3, 0, 9)]


def test_only_the_wanted_ids_are_asked_for(spark, tmp_path):
    schema = spark.createDataFrame([], "transaction_id bigint, amount double").schema
    table = RemoteTable(range(100), tmp_path / "log")
    table.log.mkdir()
    copy = import_ranges(spark, table, str(tmp_path / "copy"), 10, lower=25, upper=42, schema=schema)
    assert sorted(r.transaction_id for r in copy.collect()) == list(range(25, 42))
    assert sorted(path.name.split()[0] for path in table.log.iterdir()) == ["25", "30", "40"]


def test_faulty_batch_files_are_skipped_and_reported(spark, tmp_path):
    files, root = tmp_path / "files", str(tmp_path / "index")
    vectors = pa.array(np.random.default_rng(0).random((3, 384)).tolist(), pa.list_(pa.float64()))
    for batch in range(3):
        (files / f"batch_id={batch}").mkdir(parents=True)
        table = pa.table({"transaction_id": [batch, batch, 9], "text": ["a", None, "b"], "embedding": vectors})
        pq.write_table(table.drop(["text"]) if batch == 1 else table, str(files / f"batch_id={batch}" / "part.parquet"))
    whole = (files / "batch_id=0" / "part.parquet").read_bytes()
    (files / "batch_id=0" / "cut.parquet").write_bytes(whole[: len(whole) // 2])  # made up: as a stopped run leaves it
    index = deliveries.index_batch_files(spark, str(files), root)
    assert sorted((r.batch_id, r.transaction_id) for r in index.collect()) == [(0, 0), (0, 0), (0, 9), (2, 2), (2, 2), (2, 9)]
    skipped = {r.path.rpartition("batch_id=")[2]: r.reason for r in spark.read.parquet(f"{root}/skipped_files").collect()}
    assert skipped.keys() == {"0/cut.parquet", "1/part.parquet"} and "text" in skipped["1/part.parquet"]
    with pytest.raises(FileNotFoundError):
        deliveries.index_batch_files(spark, str(files / "batch_id=1"), str(tmp_path / "none"))


def test_open_queries_are_answered_once(spark, tmp_path):
    data, root = sf_dir("sf0.01"), str(tmp_path / "log")
    all_answers = {r.query_id: r for r in answers.answer_from_text(spark, data).collect()}
    first = answers.answer_open_queries(spark, data, root).collect()
    before = answers.with_response(read_table(spark, data, "justification_log")).where("response != ''")
    assert {r.query_id for r in first} == set(all_answers) - {r.query_id for r in before.collect()} != set()
    assert all((r.examples, r.prompt, r.justification) == (all_answers[r.query_id].examples, all_answers[r.query_id].prompt, all_answers[r.query_id].justification) for r in first)
    assert answers.answer_open_queries(spark, data, root).isEmpty()


def test_ratings_train_an_encoder_that_fits_them_better(spark):
    rows = answers.retrain_from_ratings(spark, sf_dir("sf0.01"), "txt-enc-test").toPandas()
    assert set(rows.held_out) == {True, False} and (rows.groupby("text1").held_out.nunique() == 1).all()
    assert rows.groupby(["text1", "text2"])[["before", "after"]].nunique().max().max() <= 1
    trained = rows[~rows.held_out]
    assert ((trained.after - trained.label) ** 2).mean() <= ((trained.before - trained.label) ** 2).mean()


def test_history_is_filtered_before_it_is_summed(spark):
    data = sf_dir("sf0.001")
    new = read_table(spark, data, "incoming_transactions").distinct()
    plan = against_history(new, all_payments(spark, data))._jdf.queryExecution().optimizedPlan().toString()
    lines = plan.splitlines()
    sums = next(i for i, line in enumerate(lines) if "Aggregate" in line and "sum(" in line)
    assert any("LeftSemi" in line for line in lines[sums:])
