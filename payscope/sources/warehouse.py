"""Copying a remote table in id ranges, through a connection that the caller supplies."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import Protocol

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import LongType, StructField, StructType

from payscope.schemas import RANGE_SIZE, TRANSACTIONS
from payscope.session import ship_package
from payscope.sources.store import committed_versions, matching_paths, read_parts, version_path, write_version


class RangeConnection(Protocol):
    """What a remote table must offer. Connections are sent to tasks, so they open what they need there."""

    def occupied(self, size: int, lower: int | None, upper: int | None) -> Iterable[int]:
        """Numbers of the ranges of `size` ids that have rows with ``lower <= id < upper``."""

    def rows(self, start: int, end: int) -> Iterator[pa.RecordBatch]:
        """All rows with ``start <= id < end``."""


def imported_ranges(spark: SparkSession, root: str) -> set[int]:
    """Numbers of the ranges that are complete under `root`, from folder names alone."""
    found = (matching_paths(spark, f"{version_path(root, v)}/range_id=*") for v in committed_versions(spark, root))
    return {int(path.rpartition("=")[2]) for paths in found for path in paths}


def import_ranges(spark: SparkSession, connection: RangeConnection, root: str, size: int = RANGE_SIZE, lower: int | None = None,
                  upper: int | None = None, schema: StructType = TRANSACTIONS, ranges_at_once: int = 1024) -> DataFrame:
    """Copy a remote table to `root`, and return the copy with the `range_id` of each row.

    Range r holds the ids from ``r * size`` up to, but not including,
    ``(r + 1) * size``. Tasks fetch one range each, side by side. Ranges are
    complete once their step has committed; a later run with the same size and
    bounds fetches only the others. Nothing outside the bounds is asked for.
    """
    ship_package(spark)
    done = imported_ranges(spark, root)
    missing = sorted(set(connection.occupied(size, lower, upper)) - done)
    copied = StructType([*schema.fields, StructField("range_id", LongType())])

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        target = to_arrow_schema(schema)
        for number in (number for batch in batches for number in batch.column(0).to_pylist()):
            start, end = number * size, (number + 1) * size
            start, end = start if lower is None else max(start, lower), end if upper is None else min(end, upper)
            for rows in connection.rows(start, end):
                columns = [rows.column(f.name).cast(f.type) for f in target]
                yield pa.RecordBatch.from_arrays([*columns, pa.array([number] * rows.num_rows, pa.int64())], [*target.names, "range_id"])

    for first in range(0, len(missing), ranges_at_once):
        numbers = missing[first : first + ranges_at_once]
        asked = spark.createDataFrame([(n,) for n in numbers], "number bigint").repartitionByRange(len(numbers), "number")
        write_version(asked.mapInArrow(fetch, copied), root, by="range_id")
    if not done and not missing:
        return spark.createDataFrame([], copied)
    return read_parts(spark, root, "range_id").withColumn("range_id", F.col("range_id").cast("bigint"))


def range_report(copy: DataFrame) -> DataFrame:
    """Per imported range: its rows, distinct ids, and the lowest and highest id."""
    return copy.groupBy("range_id").agg(
        F.count("*").alias("rows"),
        F.count_distinct("transaction_id").alias("ids"),
        F.min("transaction_id").alias("first_id"),
        F.max("transaction_id").alias("last_id"),
    )
