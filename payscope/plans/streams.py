"""Streaming jobs over a data folder: each table file is read as a stream of arriving rows.

Given the same `root` again, a job goes on where it stopped and returns all that was written there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from payscope.operators import index as ix
from payscope.plans.search import search_index
from payscope.session import run_dir
from payscope.sources.tables import read_table
from payscope.streaming import index as si
from payscope.streaming import queries as sq
from payscope.streaming import transactions as st


def _dirs(spark: SparkSession, name: str, root: str | None) -> tuple[str, str]:
    """Output and checkpoint folders: under `root`, where a stopped stream goes on, or new ones."""
    root = root or run_dir(spark, name)
    return f"{root}/out", f"{root}/checkpoint"


def stream_append_transactions(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Append arriving transactions to a table, exactly once across restarts."""
    out, ckpt = _dirs(spark, "stream_append", root)
    return st.append_stream(spark, data_dir, out, ckpt, name_glob="transactions.parquet")


def stream_category_counts(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Running per-category counts of arriving transactions."""
    out, ckpt = _dirs(spark, "stream_category_counts", root)
    return st.category_count_stream(spark, data_dir, out, ckpt, name_glob="transactions.parquet")


def stream_category_fraud_counts(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Running per-category rows, fraud rows and fraud share."""
    out, ckpt = _dirs(spark, "stream_category_fraud_counts", root)
    return st.category_fraud_count_stream(spark, data_dir, out, ckpt, name_glob="transactions.parquet")


def stream_embed_transactions(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Embed arriving transactions into stored batches, each row once."""
    out, ckpt = _dirs(spark, "stream_embed", root)
    return st.embed_stream(spark, data_dir, out, ckpt, name_glob="transactions.parquet")


def stream_upsert_index(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Merge arriving embedding batches into the index, one vector per id."""
    out, ckpt = _dirs(spark, "stream_upsert", root)
    return si.upsert_stream(spark, data_dir, out, ckpt, name_glob="embedding_batches.parquet")


def stream_validate_queries(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Check arriving queries; rejected ones go to a quarantine."""
    out, ckpt = _dirs(spark, "stream_validate", root)
    return sq.validate_stream(spark, data_dir, out, ckpt, name_glob="fraud_queries.parquet")


def stream_similar_transactions(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Answer each new valid query with its nearest examples and prompt."""
    out, ckpt = _dirs(spark, "stream_similar", root)
    mapping = ix.id_to_text(read_table(spark, data_dir, "embedding_batches"))
    return sq.similar_stream(spark, data_dir, search_index(spark, data_dir), mapping, out, ckpt, name_glob="fraud_queries.parquet")


def stream_justify_queries(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Answer each new valid query with a justification, once per query id."""
    out, ckpt = _dirs(spark, "stream_justify", root)
    mapping = ix.id_to_text(read_table(spark, data_dir, "embedding_batches"))
    return sq.justify_stream(spark, data_dir, search_index(spark, data_dir), mapping, out, ckpt, name_glob="fraud_queries.parquet")
