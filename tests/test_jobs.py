"""Job-level laws: reruns, appends, layouts and the written outputs."""

from __future__ import annotations

import glob
import os
import tempfile

import pyarrow.parquet as pq
from pyspark.sql import functions as F
from payscope.plans import profile
from payscope.schemas import TRANSACTIONS_DDL
from payscope.sources import store, tables as tb
from tests.conftest import sf_dir


def test_declared_table_is_external_and_idempotent(spark):
    data = sf_dir("odd")
    first = profile.create_transactions_table(spark, data)
    n = first.count()
    again = profile.create_transactions_table(spark, data)
    assert again.count() == n and [f.name for f in again.schema.fields][:2] == ["transaction_id", "user_id"]
    name = tb.table_name_for(tb.table_path(data, "transactions"))
    spark.sql(f"DROP TABLE {name}")
    assert os.path.exists(tb.table_path(data, "transactions"))
    assert profile.create_transactions_table(spark, data).count() == n


def test_append_by_name_keeps_every_row(spark):
    location = tempfile.mkdtemp(prefix="append-")
    name = "append_twice_test"
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({TRANSACTIONS_DDL}) USING parquet LOCATION '{location}'")
    batch = profile.transactions(spark, sf_dir("odd"))
    reordered = batch.select(*reversed(batch.columns))
    tb.append_transactions(reordered, name)
    tb.append_transactions(batch, name)
    out = spark.table(name)
    assert out.count() == 2 * batch.count()
    assert out.exceptAll(batch.unionAll(batch)).count() == 0


def store_root(spark, prefix: str) -> str:
    from payscope.session import shared_dir

    base = shared_dir(spark).replace("file:", "")
    roots = sorted(glob.glob(os.path.join(base, f"{prefix}-*")), key=os.path.getmtime)
    return roots[-1]


def test_batches_by_range_rerun_replaces_only_its_ranges(spark):
    root = tempfile.mkdtemp(prefix="ranges-")
    rows = spark.createDataFrame(
        [(1, 0, "a", [1.0]), (2, 0, "b", [2.0]), (200_001, 1, "c", [3.0])],
        "transaction_id bigint, batch_id bigint, text string, embedding array<float>",
    )
    store.write_batch_files(rows, root)
    store.write_batch_files(rows.where("batch_id = 1").withColumn("text", F.lit("c2")), root)
    back = {r["transaction_id"]: r["text"] for r in store.read_parts(spark, root, "batch_id").collect()}
    assert back == {1: "a", 2: "b", 200_001: "c2"}
