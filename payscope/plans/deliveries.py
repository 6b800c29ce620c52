"""Loading what arrives from outside: new payments, remote tables and batch files."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payscope.functions.text import with_row_text
from payscope.functions.vectors import to_float_vector
from payscope.plans.embed import with_vectors
from payscope.schemas import INDEX_ENCODER, INDEX_WIDTH, SCHEMAS, TRANSACTION_COLUMNS
from payscope.session import cut_lineage, run_dir
from payscope.sources import store
from payscope.sources.tables import read_table

ADDED, PRESENT, CONFLICT = "added", "present", "conflict"


def _loaded(spark: SparkSession, root: str) -> DataFrame | None:
    """The rows of all complete loads under `root`, with their `load` number."""
    versions = store.committed_versions(spark, root)
    paths = [store.version_path(root, version) for version in versions]
    return spark.read.option("basePath", root).parquet(*paths).withColumnRenamed("v", "load") if paths else None


def loaded_transactions(spark: SparkSession, data_dir: str, root: str) -> DataFrame:
    """The transactions table with the payments that loads under `root` have added; these have no fraud label yet."""
    table, loaded = read_table(spark, data_dir, "transactions"), _loaded(spark, root)
    if loaded is None:
        return table
    new = loaded.where(F.col("status") == ADDED).withColumn("is_fraud", F.lit(None).cast("int"))
    return table.unionByName(new.select(TRANSACTION_COLUMNS))


def loaded_batches(spark: SparkSession, data_dir: str, root: str) -> DataFrame:
    """The stored embedding batches with the vectors that loads under `root` have added, numbered after them."""
    batches, loaded = read_table(spark, data_dir, "embedding_batches"), _loaded(spark, root)
    if loaded is None:
        return batches
    last = batches.agg(F.max("batch_id")).first()[0] or 0
    new = loaded.where("not reused").select(
        "transaction_id", "text", F.col("embedding").cast("array<double>").alias("embedding"), (F.col("load") + last).cast("int").alias("batch_id")
    )
    return batches.unionByName(new)


def judged(delivered: DataFrame, table: DataFrame) -> DataFrame:
    """Add `status`: whether the payment is new to the table, stored there as delivered, or stored with other values only."""
    shared = [name for name in delivered.columns if name != "transaction_id"]
    ids = delivered.select("transaction_id").distinct()
    known = table.join(ids, "transaction_id", "left_semi").select("transaction_id", F.struct(*shared).alias("stored"))
    same = reduce(lambda a, b: a & b, (F.col(f"stored.{name}").eqNullSafe(F.col(f"delivered.{name}")) for name in shared))
    found = (
        known.join(delivered.select("transaction_id", F.struct(*shared).alias("delivered")), "transaction_id")
        .groupBy("transaction_id")
        .agg(F.max(same).alias("same"))
    )
    status = F.when(F.col("same"), PRESENT).when(~F.col("same"), CONFLICT).otherwise(ADDED)
    return delivered.join(found, "transaction_id", "left").withColumn("status", status).drop("same")


def load_delivery(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Load the delivered payments into the transactions table and the index exactly once; conflicting ids are set aside.

    What a run adds to both is one commit under `root`: `loaded_transactions`
    and `loaded_batches` read the table and the index with it. A stopped run
    leaves no trace in them, and a second one finds every payment present.
    """
    root = root or run_dir(spark, "deliveries")
    columns = SCHEMAS["incoming_transactions"].fieldNames()
    delivered = read_table(spark, data_dir, "incoming_transactions").select(columns).dropDuplicates(["transaction_id"])
    table = loaded_transactions(spark, data_dir, root)
    rows = cut_lineage(with_row_text(judged(delivered, table)).select(*columns, "status", "text"))
    conflicts = rows.where(F.col("status") == CONFLICT)
    store.write_version(conflicts, f"{root}/quarantine")

    pairs = rows.where(F.col("status") != CONFLICT).select("transaction_id", "text")
    present = loaded_batches(spark, data_dir, root).join(pairs.select("transaction_id"), "transaction_id", "left_semi")
    vectors = with_vectors(pairs, present)
    out = rows.join(vectors.drop("text"), "transaction_id", "left").withColumn("reused", F.coalesce("reused", F.lit(True)))
    return spark.read.parquet(store.write_version(out, root)).select("transaction_id", "status", "text", to_float_vector("embedding").alias("embedding"))


def index_batch_files(spark: SparkSession, files: str, root: str, width: int = INDEX_WIDTH, encoder: str = INDEX_ENCODER) -> DataFrame:
    """Build an index under `root` from a folder of batch files, without those that cannot be read or lack a column.

    Skipped files and their reasons are in ``root/skipped_files``. Files are
    judged by what they hold; a bad one costs no other file's rows. Without any
    accepted file, or any valid vector in them, this is an error.
    """
    checks = cut_lineage(store.validate_batch_files(spark, files))
    checks.where("status = 'rejected'").select("path", "reason").write.parquet(f"{root}/skipped_files")
    index = store.build_index(store.read_batch_files(spark, checks), root, width, encoder)
    return index.select("transaction_id", "batch_id", "text", "embedding")
