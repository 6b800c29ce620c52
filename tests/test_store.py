"""Batch files, the versioned index and the current-vector merge."""

from __future__ import annotations

import os
import tempfile

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from payscope.operators import index as ix
from payscope.schemas import EMBEDDING_BATCHES
from payscope.plans import store as store_jobs
from payscope.sources import store
from tests.conftest import sf_dir, spark_rows


def _vec(seed, width=384):
    return [float(v) for v in np.random.default_rng(seed).standard_normal(width)]


def test_batch_files_checked_and_read(spark):
    root = tempfile.mkdtemp(prefix="batches-")
    ids = pa.array([1, 2], pa.int64())
    texts = pa.array(["a", "b"])
    floats = pa.array([_vec(1), _vec(2)], pa.list_(pa.float32()))
    doubles = pa.array([_vec(3), _vec(4)], pa.list_(pa.float64()))
    os.makedirs(f"{root}/batch_id=1")
    os.makedirs(f"{root}/batch_id=2")
    os.makedirs(f"{root}/batch_id=3")
    os.makedirs(f"{root}/batch_id=4")
    pq.write_table(pa.table({"transaction_id": ids, "text": texts, "embedding": floats}), f"{root}/batch_id=1/a.parquet")
    pq.write_table(pa.table({"transaction_id": ids, "text": texts, "embedding": doubles}), f"{root}/batch_id=2/b.parquet")
    pq.write_table(pa.table({"transaction_id": ids, "embedding": doubles}), f"{root}/batch_id=3/c.parquet")
    with open(f"{root}/batch_id=4/d.parquet", "wb") as fh:  # made-up corrupt file
        fh.write(b"this is not parquet at all")
    checks = store.validate_batch_files(spark, root)
    status = {os.path.basename(r["path"]): (r["status"], r["rows"]) for r in checks.collect()}
    assert status["a.parquet"] == ("ok", 2) and status["b.parquet"] == ("ok", 2)
    assert status["c.parquet"][0] == "rejected" and status["d.parquet"][0] == "rejected"
    job = store_jobs.validate_batch_files(spark, "", root)
    assert sorted(map(tuple, job.collect())) == sorted(map(tuple, checks.collect()))
    merged = store.read_batch_files(spark, checks)
    assert merged.count() == 4
    assert sorted(r["batch_id"] for r in merged.collect()) == [1, 1, 2, 2]


def test_upsert_is_order_free_and_idempotent(spark):
    batches = spark.read.schema(EMBEDDING_BATCHES).parquet(os.path.join(sf_dir("odd"), "embedding_batches.parquet"))
    ids = sorted(r[0] for r in batches.select("batch_id").distinct().collect())
    together = tempfile.mkdtemp(prefix="idx-")
    store.upsert_index(spark, together, batches, buckets=4)
    want = spark_rows(store.read_index(spark, together))
    assert want == spark_rows(ix.current_vectors(ix.valid_rows(batches)))
    one_by_one = tempfile.mkdtemp(prefix="idx-")
    for b in reversed(ids):
        store.upsert_index(spark, one_by_one, batches.where(F.col("batch_id") == b), buckets=4)
    last = store.upsert_index(spark, one_by_one, batches.where(F.col("batch_id") == ids[0]))
    assert spark_rows(store.read_index(spark, one_by_one)) == want
    assert last == len(ids) + 1


def test_upsert_rewrites_only_touched_buckets(spark):
    rows = [(i, f"t{i}", [float(i)] * 384, 0) for i in range(40)]
    root = tempfile.mkdtemp(prefix="idx-")
    store.upsert_index(spark, root, spark.createDataFrame(rows, EMBEDDING_BATCHES), buckets=8)
    before = store.index_paths(spark, root)
    store.upsert_index(spark, root, spark.createDataFrame([(3, "new", [9.0] * 384, 1)], EMBEDDING_BATCHES))
    after = store.index_paths(spark, root)
    changed = [p for p in after if p not in before]
    assert len(before) == len(after) == 8 and len(changed) == 1
    current = {r["transaction_id"]: r["text"] for r in store.read_index(spark, root).collect()}
    assert len(current) == 40 and current[3] == "new"


def test_build_index_rejects_empty_and_other_encoders(spark):
    bad = spark.createDataFrame(
        [(1, "a", None, 0), (2, "b", [1.0, 2.0], 0), (3, "c", [float("nan")] * 384, 1)], EMBEDDING_BATCHES
    )
    with pytest.raises(ix.EmptyIndexError):
        store.build_index(bad, tempfile.mkdtemp(prefix="idx-"))
    good = spark.createDataFrame([(1, "a", _vec(1), 0), (2, None, _vec(2), 0)], EMBEDDING_BATCHES)
    root = tempfile.mkdtemp(prefix="idx-")
    built = store.build_index(good.unionByName(bad), root)
    assert built.count() == 2
    assert store.load_index(spark, root).count() == 2
    with pytest.raises(ix.EncoderMismatchError):
        store.load_index(spark, root, encoder="txt-enc-tuned-v2")
    reasons = {r["reason"]: r["rows"] for r in spark.read.parquet(f"{root}/rejected").collect()}
    assert reasons == {"null_vector": 1, "bad_width": 1, "non_finite": 1}


def test_quarantine_reasons_and_widths(spark):
    rows = [
        (1, "a", None, 0),
        (2, "b", [1.0] * 383, 0),
        (3, "c", [1.0] * 383 + [None], 0),
        (4, "d", [1.0] * 383 + [float("inf")], 0),
        (5, "e", [1.0] * 384, 0),
    ]
    q = ix.quarantine(spark.createDataFrame(rows, EMBEDDING_BATCHES))
    got = sorted((r["transaction_id"], r["width"], r["reason"]) for r in q.collect())
    assert got == [(1, None, "null_vector"), (2, 383, "bad_width"), (3, 384, "non_finite"), (4, 384, "non_finite")]


def test_id_to_text_latest_batch_wins_and_round_trips(spark):
    rows = [(1, "old", _vec(1), 0), (1, "new", _vec(1), 2), (1, None, _vec(1), 2), (2, None, None, 1), (3, "", None, 0)]
    df = spark.createDataFrame(rows, EMBEDDING_BATCHES)
    mapping = {r[0]: r[1] for r in ix.id_to_text(df).collect()}
    assert mapping == {1: "new", 2: None, 3: ""}
    path = tempfile.mkdtemp(prefix="map-") + "/m"
    ix.export_id_to_text(df, path, rows_per_shard=1)
    back = {r[0]: r[1] for r in ix.load_id_to_text(spark, path).collect()}
    assert back == mapping


def test_wide_round_trip_is_bit_exact(spark):
    batches = spark.read.schema(EMBEDDING_BATCHES).parquet(os.path.join(sf_dir("odd"), "embedding_batches.parquet"))
    path = tempfile.mkdtemp(prefix="wide-") + "/w"
    store.write_wide(ix.index_to_wide(batches), path)
    wide = spark.read.parquet(path)
    assert wide.columns[:4] == ["transaction_id", "batch_id", "emb_0", "emb_1"] and len(wide.columns) == 386
    back = store.read_wide(spark, path).select("transaction_id", "batch_id", "embedding")
    want = ix.valid_rows(batches).select("transaction_id", "batch_id", "embedding")
    assert back.exceptAll(want).count() == 0 and want.exceptAll(back).count() == 0


def test_search_over_a_built_index_checks_its_encoder(spark):
    from payscope.plans import search

    data = sf_dir("odd")
    root = tempfile.mkdtemp(prefix="built-")
    store.build_index(spark.read.schema(EMBEDDING_BATCHES).parquet(os.path.join(data, "embedding_batches.parquet")), root)
    from_built = search.search_index(spark, data, index_root=root)
    direct = search.search_index(spark, data)
    assert from_built.exceptAll(direct).count() == 0 and direct.exceptAll(from_built).count() == 0
    with pytest.raises(ix.EncoderMismatchError):
        search.search_index(spark, data, index_root=root, encoder="txt-enc-tuned-v2")


def test_nothing_stored_is_replaced(spark, tmp_path):
    from pyspark.errors import AnalysisException

    from payscope.operators.training import save_weights
    from payscope.streaming.common import read_batches, write_batch

    rows, root = spark.range(3), str(tmp_path / "versions")
    (tmp_path / "versions" / "v=00000001").mkdir(parents=True)  # as a stopped write leaves it
    (tmp_path / "versions" / "v=00000001" / "part").write_text("kept")
    assert store.committed_versions(spark, root) == []
    assert store.write_version(rows, root).endswith("v=00000002") and store.committed_versions(spark, root) == [2]
    assert (tmp_path / "versions" / "v=00000001" / "part").read_text() == "kept"

    batches = str(tmp_path / "batches")
    for epoch, ids in [(0, 3), (1, 5), (1, 5)]:  # the second micro-batch is replayed
        write_batch(spark.range(ids), batches, epoch)
    assert read_batches(spark, batches, "id bigint").count() == 8

    (tmp_path / "own").mkdir()
    for write in (lambda path: save_weights(spark, np.eye(2), path), lambda path: store.write_wide(rows, path)):
        with pytest.raises(AnalysisException):
            write(str(tmp_path / "own"))
