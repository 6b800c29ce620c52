"""Submitted queries: retries, validation and the search input."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payscope.functions.text import is_blank, is_blank_duck
from payscope.functions.vectors import vector_problem
from payscope.schemas import INDEX_ENCODER, INDEX_WIDTH

EMPTY_TEXT = "empty_text"
ENCODER_MISMATCH = "encoder_mismatch"


def dedupe_queries(queries: DataFrame) -> DataFrame:
    """One row per query_id.

    Rows sharing an id are identical client retries, so removing exact
    copies leaves one row per id; resubmissions under a new id stay. Grouping
    on whole rows is a hash aggregate combined map-side, so a heavily retried
    query collapses inside each task before the shuffle (picking one row per
    id with ``first`` would need a sort-based aggregate).
    """
    return queries.distinct()


def query_problem(encoder: str = INDEX_ENCODER, width: int = INDEX_WIDTH):
    """The first reason a query cannot be searched, or null."""
    return (
        F.when(is_blank("transaction"), F.lit(EMPTY_TEXT))
        .when(F.col("encoder").isNull() | (F.col("encoder") != F.lit(encoder)), F.lit(ENCODER_MISMATCH))
        .otherwise(vector_problem("embedding", width))
    )


def validate_queries(queries: DataFrame, encoder: str = INDEX_ENCODER, width: int = INDEX_WIDTH) -> DataFrame:
    """``(query_id, valid, reason)`` for every distinct query."""
    return (
        dedupe_queries(queries)
        .select("query_id", query_problem(encoder, width).alias("reason"))
        .select("query_id", F.col("reason").isNull().alias("valid"), "reason")
    )


def checked_queries(queries: DataFrame, encoder: str = INDEX_ENCODER, width: int = INDEX_WIDTH) -> DataFrame:
    """Distinct queries with their rejection reason (null when valid)."""
    return dedupe_queries(queries).withColumn("reason", query_problem(encoder, width))


def valid_queries(queries: DataFrame, encoder: str = INDEX_ENCODER, width: int = INDEX_WIDTH) -> DataFrame:
    """Distinct searchable queries, with their vector as ``qvec``."""
    return (
        checked_queries(queries, encoder, width)
        .where(F.col("reason").isNull())
        .drop("reason")
        .withColumn("qvec", F.col("embedding").cast("array<float>"))
    )


# ------------------------------------------------ result statements in SQL

_QREASON_DUCK = (
    f"(CASE WHEN {is_blank_duck('transaction')} THEN 'empty_text' "
    "WHEN encoder IS NULL OR encoder <> 'txt-enc-base-v1' THEN 'encoder_mismatch' "
    "WHEN embedding IS NULL THEN 'null_vector' WHEN len(embedding) <> 384 THEN 'bad_width' "
    "WHEN len(list_filter(embedding, lambda x: x IS NULL OR isnan(x) OR isinf(x))) > 0 THEN 'non_finite' END)"
)

DISTINCT_QUERIES_DUCK = "(SELECT DISTINCT ON (query_id) * FROM fraud_queries ORDER BY query_id)"

VALID_QUERIES_DUCK = f"(SELECT * FROM {DISTINCT_QUERIES_DUCK} WHERE {_QREASON_DUCK} IS NULL)"

VALIDATE_QUERIES_SQL = f"""
SELECT query_id, {_QREASON_DUCK} IS NULL AS valid, {_QREASON_DUCK} AS reason FROM {DISTINCT_QUERIES_DUCK}
"""

DEDUPE_QUERIES_SQL = f"SELECT * FROM {DISTINCT_QUERIES_DUCK}"

# The index as SQL states it: valid stored rows rounded to float.
INDEX_ROWS_DUCK = (
    "(SELECT transaction_id, CAST(embedding AS FLOAT[]) AS embedding FROM embedding_batches "
    "WHERE embedding IS NOT NULL AND len(embedding) = 384 AND "
    "len(list_filter(embedding, lambda x: x IS NULL OR isnan(x) OR isinf(x))) = 0)"
)


def knn_sql(index_rows: str = INDEX_ROWS_DUCK, k: int = 5) -> str:
    """Brute-force top-k in DuckDB: every valid query against every index row."""
    dist = (
        "list_reduce(list_transform(list_zip(q.embedding, x.embedding), "
        "lambda p: (CAST(p[1] AS DOUBLE) - CAST(p[2] AS DOUBLE)) * (CAST(p[1] AS DOUBLE) - CAST(p[2] AS DOUBLE))), "
        "lambda a, b: a + b)"
    )
    return f"""
SELECT query_id, CAST(rank AS INTEGER) AS rank, transaction_id, distance FROM (
  SELECT q.query_id, x.transaction_id, {dist} AS distance,
         row_number() OVER (PARTITION BY q.query_id ORDER BY {dist}, x.transaction_id) AS rank
  FROM {VALID_QUERIES_DUCK} q, {index_rows} x)
WHERE rank <= {k}
"""


KNN_SEARCH_SQL = knn_sql()

FRAUD_INDEX_ROWS_DUCK = (
    f"(SELECT * FROM {INDEX_ROWS_DUCK} WHERE transaction_id IN "
    "(SELECT transaction_id FROM transactions WHERE is_fraud = 1))"
)

KNN_SEARCH_FRAUD_ONLY_SQL = knn_sql(FRAUD_INDEX_ROWS_DUCK)
