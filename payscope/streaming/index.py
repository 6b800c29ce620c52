"""Stream arriving embedding batches into the vector index.

Each micro-batch adds only its own rows. Readers pick the current row of every
id; `compact` now and then merges what has arrived into one version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payscope.operators.index import current_vectors, quarantine, valid_rows
from payscope.schemas import EMBEDDING_BATCHES
from payscope.sources.store import INDEX_SCHEMA
from payscope.streaming.common import committed_batches, drain, file_stream, read_batches, write_batch


def upsert_stream(spark: SparkSession, source: str, root: str, checkpoint: str, max_files: int | None = None, name_glob: str | None = None) -> DataFrame:
    """Add each arriving batch to ``<root>/arrived`` and set its bad vectors aside in ``<root>/quarantine``.

    Which row of an id is current does not depend on arrival order, so a batch
    that arrives after a later one never hides it. Output is written per
    micro-batch id, so a replay counts once.
    """
    rows = file_stream(spark, source, EMBEDDING_BATCHES, max_files, name_glob)

    def apply(batch: DataFrame, epoch_id: int) -> None:
        write_batch(quarantine(batch), f"{root}/quarantine", epoch_id)
        write_batch(valid_rows(batch).select(INDEX_SCHEMA.names), f"{root}/arrived", epoch_id)

    q = rows.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    drain(q)
    return read_upserted(spark, root)


def _rows(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """The newest merged version, and the batches that arrived after it."""
    merged = committed_batches(spark, f"{root}/merged")
    last = max(merged, default=0)
    old = spark.read.schema(INDEX_SCHEMA).parquet(merged[last]) if merged else spark.createDataFrame([], INDEX_SCHEMA)
    arrived = read_batches(spark, f"{root}/arrived", "transaction_id bigint, batch_id int, text string, embedding array<float>, epoch bigint")
    return old, arrived.where(F.col("epoch") >= last)


def read_upserted(spark: SparkSession, root: str) -> DataFrame:
    """One current row per id, from the last merged version and the batches that arrived since."""
    old, new = _rows(spark, root)
    return current_vectors(old.unionByName(new.drop("epoch")))


def compact(spark: SparkSession, root: str) -> None:
    """Merge the arrived batches into a new version; the old one stays readable until it is complete.

    Run it while no stream writes to `root`, or after one has ended.
    """
    old, new = _rows(spark, root)
    last = new.agg(F.max("epoch")).first()[0]
    if last is not None:  # filed under the number of the first batch not in it
        rows = old.unionByName(new.where(F.col("epoch") <= last).drop("epoch"))
        write_batch(current_vectors(rows), f"{root}/merged", last + 1)
