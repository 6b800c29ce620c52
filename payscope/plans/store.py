"""Jobs over the stored embedding batches: the index, its hygiene and exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payscope.operators import index as ix
from payscope.session import cut_lineage, run_dir
from payscope.sources import store
from payscope.sources.tables import bucketed_table, read_table, table_path


def batches(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "embedding_batches")


def build_vector_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the index table (with width, encoder, rejections and id-to-text map) and read it back."""
    root = run_dir(spark, "vector_index")
    built = store.build_index(batches(spark, data_dir), root)
    return built.select("transaction_id", "batch_id", "text", "embedding")


def quarantine_bad_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the rows that cannot enter the index, with their reason, and read them back."""
    out = run_dir(spark, "quarantine")
    ix.quarantine(batches(spark, data_dir)).write.parquet(out)
    return spark.read.parquet(out)


def vector_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per batch: valid rows and each kind of bad vector."""
    return ix.quality_report(batches(spark, data_dir))


def index_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: vectors, distinct ids, batches, rejected rows, width and encoder."""
    return ix.index_stats(batches(spark, data_dir))


def upsert_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all stored batches into a fresh index table keyed by id, and read the current version."""
    root = run_dir(spark, "upsert_index")
    store.upsert_index(spark, root, batches(spark, data_dir))
    return store.read_index(spark, root)


def export_id_to_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the id-to-text map as JSON objects and read it back as rows."""
    out = run_dir(spark, "id_to_text")
    ix.export_id_to_text(batches(spark, data_dir), out)
    return ix.load_id_to_text(spark, out)


def reindexed_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids embedded with two or more distinct texts, with the current one."""
    return ix.reindexed_texts(batches(spark, data_dir))


def duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vectors held by two or more distinct ids."""
    return ix.duplicate_vectors(batches(spark, data_dir))


def unembedded_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transaction ids without a valid stored vector."""
    return ix.unembedded_ids(read_table(spark, data_dir, "transactions"), batches(spark, data_dir))


def stale_index_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indexed ids whose stored text matches none of their current row texts."""
    return ix.stale_texts(read_table(spark, data_dir, "transactions"), batches(spark, data_dir))


def indexed_payments(spark: SparkSession, data_dir: str, buckets: int = 64) -> DataFrame:
    """Every stored payment that has an index text, beside that text.

    Both sides become tables bucketed by id, so this join, and each later one of
    them by id, moves no rows.
    """
    root = run_dir(spark, "by_id")
    suffix = root.rsplit("-", 1)[1]
    payments = bucketed_table(read_table(spark, data_dir, "transactions"), f"payments_{suffix}", f"{root}/payments", buckets)
    texts = bucketed_table(
        ix.id_to_text(read_table(spark, data_dir, "embedding_batches")), f"index_texts_{suffix}", f"{root}/texts", buckets
    )
    return payments.join(texts, "transaction_id")


def index_to_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the wide export and return it, its columns gathered into vectors."""
    return wide_embeddings_roundtrip(spark, data_dir)


def wide_embeddings_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the wide export, read it back and gather the columns into vectors again."""
    out = run_dir(spark, "index_wide")
    store.write_wide(ix.index_to_wide(batches(spark, data_dir)), out)
    return store.read_wide(spark, out).select("transaction_id", "batch_id", "embedding")


def validate_batch_files(spark: SparkSession, data_dir: str, files: str | None = None) -> DataFrame:
    """Check every stored batch file before merging; the list of rejected files, with reasons, is written aside.

    `files` is the folder of batch files; by default the data folder's own.
    """
    checks = cut_lineage(store.validate_batch_files(spark, files or table_path(data_dir, "embedding_batches")))
    checks.where("status = 'rejected'").write.parquet(run_dir(spark, "rejected_files"))
    return checks


def random_placeholder_index(spark: SparkSession, data_dir: str, n: int = 1000, seed: int = 42) -> DataFrame:
    """A seeded placeholder index of ``n`` vectors with the stored batches' width."""
    from payscope.operators.generate import random_vectors

    widths = batches(spark, data_dir).where(F.col("embedding").isNotNull()).agg(
        F.mode(F.size("embedding")).alias("w")
    ).first()
    width = int(widths["w"]) if widths and widths["w"] is not None else 384
    return random_vectors(spark, n, width, seed)
