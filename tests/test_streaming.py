"""Streams: restarts neither lose nor repeat rows, and final results equal the batch jobs."""

from __future__ import annotations

import os
import tempfile
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from payscope.operators import explore, index as ix
from payscope.plans import streams
from payscope.schemas import EMBEDDING_BATCHES, TRANSACTIONS
from payscope.sources import store
from payscope.streaming import index as si
from payscope.streaming import queries as sq
from payscope.streaming import transactions as st
from tests.conftest import sf_dir, spark_rows


def _split(df, key, parts, folder):
    """Write ``df`` as ``parts`` separate Parquet files (arrivals) and return their paths in order."""
    paths = []
    for p in range(parts):
        out = tempfile.mkdtemp(prefix="part-")
        df.where(F.pmod(F.col(key), F.lit(parts)) == p).coalesce(1).write.mode("overwrite").parquet(out)
        name = next(f for f in os.listdir(out) if f.endswith(".parquet"))
        paths.append((os.path.join(out, name), os.path.join(folder, f"part-{p:03d}.parquet")))
    return paths


def _arrive(pairs):
    for src, dst in pairs:
        os.link(src, dst)


def test_append_and_counts_survive_restart(spark):
    rows = spark.read.schema(TRANSACTIONS).parquet(os.path.join(sf_dir("odd"), "transactions.parquet"))
    source = tempfile.mkdtemp(prefix="arrivals-")
    files = _split(rows, "transaction_id", 4, source)
    work = tempfile.mkdtemp(prefix="stream-")
    _arrive(files[:2])
    st.append_stream(spark, source, f"{work}/t", f"{work}/ck_t", max_files=1)
    st.category_count_stream(spark, source, f"{work}/c", f"{work}/ck_c", max_files=1)
    _arrive(files[2:])
    out = st.append_stream(spark, source, f"{work}/t", f"{work}/ck_t", max_files=1)
    again = st.append_stream(spark, source, f"{work}/t", f"{work}/ck_t")
    counts = st.category_count_stream(spark, source, f"{work}/c", f"{work}/ck_c", max_files=1)
    assert out.count() == rows.count() == again.count()
    assert out.exceptAll(rows).count() == 0 and rows.exceptAll(out).count() == 0
    assert spark_rows(counts) == spark_rows(explore.category_counts(rows))


def test_upsert_stream_matches_batch_merge(spark):
    batches = spark.read.schema(EMBEDDING_BATCHES).parquet(os.path.join(sf_dir("odd"), "embedding_batches.parquet"))
    source = tempfile.mkdtemp(prefix="arrivals-")
    files = _split(batches, "batch_id", 3, source)
    work = tempfile.mkdtemp(prefix="stream-")
    _arrive(files[2:])  # the newest batches arrive first
    si.upsert_stream(spark, source, work, f"{work}/ck", max_files=1)
    _arrive(files[:2])
    current = si.upsert_stream(spark, source, work, f"{work}/ck", max_files=1)
    want = ix.current_vectors(ix.valid_rows(batches))
    assert spark_rows(current) == spark_rows(want)
    arrived = spark.read.parquet(f"{work}/arrived")
    assert arrived.count() == ix.valid_rows(batches).count()  # every micro-batch wrote its own rows only
    quarantined = spark.read.parquet(f"{work}/quarantine")
    assert quarantined.count() == ix.quarantine(batches).count()
    si.compact(spark, work)
    assert spark_rows(si.read_upserted(spark, work)) == spark_rows(want)
    [(newer, _)] = _split(batches.withColumn("batch_id", F.col("batch_id") + 1000), "batch_id", 1, source)
    _arrive([(newer, os.path.join(source, "newer.parquet"))])
    later = si.upsert_stream(spark, source, work, f"{work}/ck")
    assert spark_rows(later.drop("batch_id")) == spark_rows(want.drop("batch_id")) and later.where("batch_id < 1000").isEmpty()


def test_query_stream_drops_later_retries(spark):
    from payscope.operators.queries import validate_queries
    from payscope.schemas import FRAUD_QUERIES

    queries = spark.read.schema(FRAUD_QUERIES).parquet(os.path.join(sf_dir("odd"), "fraud_queries.parquet"))
    source = tempfile.mkdtemp(prefix="arrivals-")
    first = _split(queries, "query_id", 2, source)
    work = tempfile.mkdtemp(prefix="stream-")
    _arrive(first)
    sq.validate_stream(spark, source, work, f"{work}/ck")
    # The same queries arrive again later, as client retries.
    retry_dir = tempfile.mkdtemp(prefix="retry-")
    queries.coalesce(1).write.mode("overwrite").parquet(retry_dir)
    name = next(f for f in os.listdir(retry_dir) if f.endswith(".parquet"))
    os.link(os.path.join(retry_dir, name), os.path.join(source, "retries.parquet"))
    checks = sq.validate_stream(spark, source, work, f"{work}/ck")
    assert spark_rows(checks) == spark_rows(validate_queries(queries))


def test_embed_stream_embeds_each_row_once_across_restarts(spark):
    rows = spark.read.schema(TRANSACTIONS).parquet(os.path.join(sf_dir("sf0.001"), "transactions.parquet"))
    source = tempfile.mkdtemp(prefix="arrivals-")
    files = _split(rows, "transaction_id", 3, source)
    work = tempfile.mkdtemp(prefix="stream-")
    _arrive(files[:1])
    st.embed_stream(spark, source, f"{work}/b", f"{work}/ck", max_files=1)
    _arrive(files[1:])
    out = st.embed_stream(spark, source, f"{work}/b", f"{work}/ck", max_files=1)
    out = st.embed_stream(spark, source, f"{work}/b", f"{work}/ck")
    assert out.count() == rows.count()
    assert out.select("transaction_id").exceptAll(rows.select("transaction_id")).count() == 0
    assert out.where(F.size("embedding") != 384).count() == 0


def test_justify_stream_answers_each_query_once(spark):
    from payscope.plans.search import search_index
    from payscope.schemas import FRAUD_QUERIES

    data = sf_dir("odd")
    queries = spark.read.schema(FRAUD_QUERIES).parquet(os.path.join(data, "fraud_queries.parquet"))
    source = tempfile.mkdtemp(prefix="arrivals-")
    files = _split(queries, "query_id", 2, source)
    work = tempfile.mkdtemp(prefix="stream-")
    index = search_index(spark, data)
    mapping = ix.id_to_text(spark.read.schema(EMBEDDING_BATCHES).parquet(os.path.join(data, "embedding_batches.parquet")))
    _arrive(files[:1])
    sq.justify_stream(spark, source, index, mapping, work, f"{work}/ck")
    _arrive(files[1:])
    answers = sq.justify_stream(spark, source, index, mapping, work, f"{work}/ck")
    got = answers.collect()
    ids = [r["query_id"] for r in got]
    assert len(ids) == len(set(ids))
    from payscope.operators.queries import valid_queries

    assert set(ids) == {r[0] for r in valid_queries(queries).select("query_id").collect()}
    for r in got:
        assert r["justification"] and r["prompt"] not in r["justification"]
        assert r["justification"] == r["justification"].strip()


@pytest.mark.parametrize("job", [streams.stream_category_counts, streams.stream_category_fraud_counts, streams.stream_embed_transactions])
def test_streams_read_tables_of_several_files(spark, tmp_path, job):
    """Made-up payments in a folder of files give what they give in one file."""
    rows = [(i, i % 3, float(i), "food" if i % 2 else "travel", datetime(2026, 1, 1), "US", "mobile", int(i % 5 == 0)) for i in range(40)]
    payments = spark.createDataFrame(rows, TRANSACTIONS)
    payments.repartition(3).write.parquet(f"{tmp_path}/folder/transactions.parquet")
    payments.coalesce(1).write.parquet(f"{tmp_path}/whole")
    os.mkdir(f"{tmp_path}/file")
    os.link(next(tmp_path.glob("whole/*.parquet")), f"{tmp_path}/file/transactions.parquet")
    found = spark_rows(job(spark, f"{tmp_path}/folder"))
    assert found and found == spark_rows(job(spark, f"{tmp_path}/file"))
