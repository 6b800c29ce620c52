"""Jobs over the transactions table: declaring, appending, profiling and hygiene."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from payscope.operators import clean as cl
from payscope.operators import explore as xp
from payscope.operators.generate import BATCH_ROWS, transactions_frame
from payscope.schemas import TRANSACTIONS_DDL
from payscope.session import run_dir
from payscope.sources import tables as tb
from payscope.sources.store import write_version


def transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return tb.read_table(spark, data_dir, "transactions")


def create_transactions_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Declare the table over the stored transactions files and read it back by name."""
    location = tb.table_path(data_dir, "transactions")
    return tb.create_transactions_table(spark, tb.table_name_for(location), location)


def append_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the stored transactions as one batch to a new empty table, then read the table back."""
    location = run_dir(spark, "transactions_append")
    name = tb.table_name_for(location, "transactions_append")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({TRANSACTIONS_DDL}) USING parquet LOCATION '{location}'")
    tb.append_transactions(transactions(spark, data_dir), name)
    return spark.table(name)


def preview_transactions(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """The first ``n`` rows in a repeatable order, numbered."""
    return xp.preview(transactions(spark, data_dir), n)


def category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per category value as stored, over the whole table."""
    return xp.category_counts(transactions(spark, data_dir))


def category_counts_sampled(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """Category counts over an arbitrary sample of ``n`` rows."""
    return xp.category_counts(transactions(spark, data_dir), limit=n)


def fraud_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per fraud label, over the whole table."""
    return xp.fraud_counts(transactions(spark, data_dir))


def category_fraud_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, fraud rows and fraud share per category."""
    return xp.category_fraud_counts(transactions(spark, data_dir))


def dedupe_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the deduplicated table and read it back."""
    out = run_dir(spark, "transactions_dedup")
    xp.dedupe_transactions(transactions(spark, data_dir)).write.parquet(out)
    return spark.read.parquet(out)


def conflicting_transaction_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids stored with two or more distinct rows."""
    return xp.conflicting_ids(transactions(spark, data_dir))


def transactions_in_id_range(spark: SparkSession, data_dir: str, lo: int = 0, hi: int = 200_000) -> DataFrame:
    """Rows with ``lo <= transaction_id < hi``, projected for the indexing job."""
    return xp.select_id_range(transactions(spark, data_dir), lo, hi)


def transactions_in_bucket(spark: SparkSession, data_dir: str, bucket: int = 0, buckets: int = 10) -> DataFrame:
    """Rows of one id bucket (non-negative remainder of the id)."""
    return xp.select_bucket(transactions(spark, data_dir), bucket, buckets)


def row_text_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-field row text of every stored row (the text the index stores)."""
    return xp.row_texts(transactions(spark, data_dir), with_device=True)


def row_text_short(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four-field row text of every stored row (the wide embedding job's text)."""
    return xp.row_texts(transactions(spark, data_dir), with_device=False)


def generate_transactions(spark: SparkSession, data_dir: str, n: int = 1_000_000, start_id: int = 0, seed: int = 42,
                          end_time: dt.datetime | None = None, fraud_rate: float = 0.005, table: str | None = None) -> DataFrame:
    """Append `n` synthetic rows with ids from `start_id` to a table, a million at a time, and return the table.

    The stored transactions give only the column order and types. `table` is
    created if missing, and a rerun appends again; without it a new one is made.
    """
    schema = spark.read.parquet(tb.table_path(data_dir, "transactions")).schema
    if table is None:
        table = tb.table_name_for(run_dir(spark, "transactions_generated"), "transactions_generated")
    if not spark.catalog.tableExists(table):
        ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString().upper()}" for f in schema.fields)
        spark.sql(f"CREATE TABLE {table} ({ddl}) USING parquet LOCATION '{run_dir(spark, 'transactions_generated')}'")
    for first in range(start_id, start_id + n, BATCH_ROWS):
        rows = min(BATCH_ROWS, start_id + n - first)
        tb.append_transactions(transactions_frame(spark, rows, first, seed, end_time, fraud_rate), table)
    return spark.table(table)


def clean_transactions(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Publish one row per payment with every value in its domain; what cannot be settled is written aside with its reason.

    Given the same `root` again, both become its next version.
    """
    root = root or run_dir(spark, "transactions_clean")
    payments, aside = cl.clean(cl.checked(transactions(spark, data_dir)))
    write_version(aside, f"{root}/quarantine")
    return spark.read.parquet(write_version(payments, f"{root}/transactions"))
