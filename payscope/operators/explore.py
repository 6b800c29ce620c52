"""Profiling and hygiene of the transactions table.

Counts use hash aggregation with map-side partial aggregation, so a hot key
(one category or one id holding a large share of rows) is reduced inside each
task before the shuffle. Deduplication and conflict detection are
aggregations too; nothing here sorts the whole table except the bounded
preview, which Spark runs as a per-task top-n.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from payscope.schemas import TRANSACTION_COLUMNS
from payscope.functions.text import row_text_duck, with_row_text


def category_counts(df: DataFrame, limit: int | None = None) -> DataFrame:
    """Rows per category value as stored; ``limit`` counts an arbitrary sample instead."""
    src = df.limit(limit) if limit is not None else df
    return src.groupBy("category").agg(F.count(F.lit(1)).alias("count"))


def fraud_counts(df: DataFrame, limit: int | None = None) -> DataFrame:
    """Rows per fraud label; nulls form one group."""
    src = df.limit(limit) if limit is not None else df
    return src.groupBy("is_fraud").agg(F.count(F.lit(1)).alias("count"))


def category_fraud_counts(df: DataFrame) -> DataFrame:
    """Rows, fraud rows and fraud share per category."""
    return (
        df.groupBy("category")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count(F.when(F.col("is_fraud") == 1, F.lit(1))).alias("fraud_rows"),
        )
        .withColumn("fraud_rate", F.col("fraud_rows").cast("double") / F.col("rows"))
    )


def preview(df: DataFrame, n: int = 100) -> DataFrame:
    """The first ``n`` rows in a repeatable order, numbered from 1.

    Ordered by transaction_id, then the other columns in table order with
    nulls first. Spark plans this as a per-task top-n and one small merge.
    """
    order = [F.col(c).asc_nulls_first() for c in TRANSACTION_COLUMNS]
    top = df.select(*TRANSACTION_COLUMNS).orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"), *TRANSACTION_COLUMNS
    )


def dedupe_transactions(df: DataFrame) -> DataFrame:
    """One row per distinct row; rows sharing an id but differing anywhere all stay."""
    return df.select(*TRANSACTION_COLUMNS).distinct()


def conflicting_ids(df: DataFrame) -> DataFrame:
    """Ids stored with two or more distinct rows, with their row and version counts."""
    versions = df.groupBy(*TRANSACTION_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    return (
        versions.groupBy("transaction_id")
        .agg(F.sum("n").alias("rows"), F.count(F.lit(1)).alias("versions"))
        .where(F.col("versions") >= 2)
    )


def select_id_range(df: DataFrame, lo: int, hi: int, columns: list[str] | None = None) -> DataFrame:
    """Rows with ``lo <= transaction_id < hi``; both bounds reach the Parquet scan."""
    cols = columns or ["transaction_id", "user_id", "amount", "category", "country", "device_type"]
    return df.where((F.col("transaction_id") >= F.lit(lo)) & (F.col("transaction_id") < F.lit(hi))).select(*cols)


def bucket_of(id_col: str = "transaction_id", buckets: int = 10):
    """Non-negative remainder of the id by ``buckets`` (id -3 is in bucket 7 of 10)."""
    return F.pmod(F.col(id_col), F.lit(buckets)).cast("int")


def range_of(id_col: str, range_size: int):
    """Number of the id range, rounded down, in whole-number arithmetic: right for ids of any size."""
    size = F.lit(range_size).cast("bigint")
    whole = F.col(id_col) - F.pmod(F.col(id_col), size)
    return F.call_function("div", whole, size)


def select_bucket(df: DataFrame, bucket: int, buckets: int = 10) -> DataFrame:
    return df.where(bucket_of("transaction_id", buckets) == bucket)


def row_texts(df: DataFrame, with_device: bool = True) -> DataFrame:
    """``(transaction_id, text)`` for every stored row."""
    return with_row_text(df.select("transaction_id", "user_id", "amount", "category", "country", "device_type"), with_device).select("transaction_id", "text")


# ------------------------------------------------ result statements in SQL
# DuckDB statements over views named after the tables; tests compare each
# operator with its statement.

CATEGORY_COUNTS_SQL = "SELECT category, count(*) AS count FROM transactions GROUP BY category"

FRAUD_COUNTS_SQL = "SELECT is_fraud, count(*) AS count FROM transactions GROUP BY is_fraud"

CATEGORY_FRAUD_COUNTS_SQL = """
SELECT category, count(*) AS rows,
       count(*) FILTER (WHERE is_fraud = 1) AS fraud_rows,
       CAST(count(*) FILTER (WHERE is_fraud = 1) AS DOUBLE) / count(*) AS fraud_rate
FROM transactions GROUP BY category
"""

PREVIEW_TRANSACTIONS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY transaction_id NULLS FIRST, user_id NULLS FIRST, amount NULLS FIRST,
         category NULLS FIRST, timestamp NULLS FIRST, country NULLS FIRST, device_type NULLS FIRST,
         is_fraud NULLS FIRST) AS INTEGER) AS position, *
FROM transactions
ORDER BY position
LIMIT 100
"""

DEDUPE_TRANSACTIONS_SQL = "SELECT DISTINCT * FROM transactions"

CONFLICTING_TRANSACTION_IDS_SQL = """
SELECT transaction_id, sum(n)::BIGINT AS rows, count(*) AS versions
FROM (SELECT transaction_id, user_id, amount, category, timestamp, country, device_type, is_fraud, count(*) AS n
      FROM transactions GROUP BY ALL)
GROUP BY transaction_id HAVING count(*) >= 2
"""

TRANSACTIONS_IN_ID_RANGE_SQL = """
SELECT transaction_id, user_id, amount, category, country, device_type
FROM transactions WHERE transaction_id >= 0 AND transaction_id < 200000
"""

TRANSACTIONS_IN_BUCKET_SQL = "SELECT * FROM transactions WHERE ((transaction_id % 10) + 10) % 10 = 0"

ROW_TEXT_FULL_SQL = f"SELECT transaction_id, {row_text_duck(True)} AS text FROM transactions"

ROW_TEXT_SHORT_SQL = f"SELECT transaction_id, {row_text_duck(False)} AS text FROM transactions"

ALL_TRANSACTIONS_SQL = "SELECT * FROM transactions"
