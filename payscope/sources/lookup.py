"""Stored texts that are looked up by a few ids at a time, without reading the whole store."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Spark passes lists of up to ten values to the Parquet reader one by one, longer ones only as a range.
_IDS_PER_FILTER = 10


def write_text_store(mapping: DataFrame, path: str, group_bytes: int = 16 * 1024 * 1024) -> None:
    """Write `transaction_id` and `text` to a new folder, in id order, with a Bloom filter of the ids in each row group."""
    (
        mapping.select("transaction_id", "text")
        .repartitionByRange("transaction_id")
        .sortWithinPartitions("transaction_id")
        .write.option("parquet.bloom.filter.enabled#transaction_id", "true")
        .option("parquet.bloom.filter.adaptive.enabled", "true")
        .option("parquet.block.size", str(group_bytes))
        .parquet(path)
    )


def texts_of(spark: SparkSession, path: str, ids: list[int]) -> DataFrame:
    """The stored rows of some ids; ids that aren't stored give none.

    Row groups whose range or Bloom filter rules out every id are skipped. For
    more than some hundred ids, join with the store instead.
    """
    store = spark.read.schema("transaction_id bigint, text string").parquet(path)
    wanted = sorted(set(ids))
    parts = [F.col("transaction_id").isin(wanted[at : at + _IDS_PER_FILTER]) for at in range(0, len(wanted), _IDS_PER_FILTER)]
    return store.where(reduce(lambda a, b: a | b, parts, F.lit(False)))
