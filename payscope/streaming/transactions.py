"""Streams over arriving transaction files: ingest, running counts and embedding."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payscope.functions.models import HashingEncoder
from payscope.operators.explore import category_counts, category_fraud_counts
from payscope.schemas import RANGE_SIZE, TRANSACTIONS
from payscope.sources.store import read_current, write_version
from payscope.streaming.common import drain, file_stream


def append_stream(spark: SparkSession, source: str, target: str, checkpoint: str, max_files: int | None = None, name_glob: str | None = None) -> DataFrame:
    """Append arriving transactions to a Parquet table, exactly once across restarts.

    The file sink records each committed batch in its metadata log, and the
    checkpoint records which source files were read, so a restart neither
    loses nor repeats rows. Runs until the available files are drained.
    """
    rows = file_stream(spark, source, TRANSACTIONS, max_files, name_glob)
    q = (
        rows.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start(target)
    )
    drain(q)
    return spark.read.schema(TRANSACTIONS).parquet(target)


def _complete_counts(agg: DataFrame, target: str, checkpoint: str) -> None:
    """Run a small keyed aggregate in complete mode, writing the result table as a new version each batch.

    The running counts live in the state store (checkpointed); the result is
    one row per key, so writing it anew per batch is cheap and replay-safe.
    """

    def publish(batch: DataFrame, epoch_id: int) -> None:
        write_version(batch, target)

    q = (
        agg.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(publish)
        .trigger(availableNow=True)
        .start()
    )
    drain(q)


def category_count_stream(spark: SparkSession, source: str, target: str, checkpoint: str,
                          max_files: int | None = None, name_glob: str | None = None) -> DataFrame:
    """Per-category counts of every arrived row, kept in streaming state."""
    rows = file_stream(spark, source, TRANSACTIONS, max_files, name_glob)
    _complete_counts(category_counts(rows), target, checkpoint)
    return read_current(spark, target).select("category", "count")


def category_fraud_count_stream(spark: SparkSession, source: str, target: str, checkpoint: str,
                                max_files: int | None = None, name_glob: str | None = None) -> DataFrame:
    """Per-category rows, fraud rows and fraud share of every arrived row."""
    rows = file_stream(spark, source, TRANSACTIONS, max_files, name_glob)
    _complete_counts(category_fraud_counts(rows), target, checkpoint)
    return read_current(spark, target).select("category", "rows", "fraud_rows", "fraud_rate")


def embed_stream(spark: SparkSession, source: str, target: str, checkpoint: str, encoder=HashingEncoder(),
                 range_size: int = RANGE_SIZE, max_files: int | None = None, name_glob: str | None = None) -> DataFrame:
    """Embed arriving rows and append them to the stored batches (one folder per id range), exactly once."""
    rows = file_stream(spark, source, TRANSACTIONS, max_files, name_glob)
    out = _stream_batches(rows, encoder, range_size)
    q = (
        out.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .partitionBy("batch_id")
        .outputMode("append")
        .trigger(availableNow=True)
        .start(target)
    )
    drain(q)
    return spark.read.parquet(target).select("transaction_id", F.col("batch_id").cast("bigint"), "text", "embedding")


def _stream_batches(rows: DataFrame, encoder, range_size: int) -> DataFrame:
    from payscope.functions import udfs
    from payscope.functions.text import with_row_text
    from payscope.operators.explore import range_of

    cores = rows.sparkSession.sparkContext.defaultParallelism
    return (
        with_row_text(rows)
        .select(
            "transaction_id",
            range_of("transaction_id", range_size).alias("batch_id"),
            "text",
        )
        .repartition(cores)
        .withColumn("embedding", udfs.embed("text", encoder))
    )
