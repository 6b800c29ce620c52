"""Shared stream plumbing: sources, triggers and idempotent per-batch writes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from payscope.sources.store import matching_paths, write_version


def file_stream(spark: SparkSession, path: str, schema: T.StructType, max_files: int | None = None,
                name_glob: str | None = None) -> DataFrame:
    """Arriving Parquet files in folder ``path`` as a stream with a fixed schema.

    ``name_glob`` keeps only the entries that match it (for a folder holding
    several tables): files, and folders with all the files in them.
    """
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    # In braces a plain name is a pattern too: as a path of its own, a stream would take it for a folder.
    return reader.parquet(f"{path.rstrip('/')}/{{{name_glob}}}" if name_glob else path)


def drain(query: StreamingQuery) -> None:
    """Wait for an available-now run to finish, raising its error if it failed."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def write_batch(df: DataFrame, root: str, epoch_id: int) -> None:
    """Write one micro-batch's output as the next version in its own folder; readers take the newest, so a replay counts once."""
    write_version(df, f"{root}/epoch={epoch_id:012d}")


def committed_batches(spark: SparkSession, root: str) -> dict[int, str]:
    """The folder of each micro-batch's newest complete output under ``root``, by its number."""
    found = sorted(path.removesuffix("/_SUCCESS") for path in matching_paths(spark, f"{root}/epoch=*/v=*/_SUCCESS"))
    return {int(path.rpartition("/epoch=")[2].partition("/")[0]): path for path in found}


def read_batches(spark: SparkSession, root: str, schema: T.StructType | str) -> DataFrame:
    """All per-batch outputs under ``root``; an empty result when no batch wrote anything."""
    empty = spark.createDataFrame([], schema)
    paths = committed_batches(spark, root)
    if not paths:
        return empty
    return spark.read.option("basePath", root).parquet(*paths.values()).select(*empty.columns)
