"""Shared steps of the corpus operators: reading tables and running batch functions over rows."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from payscope.session import run_dir, ship_package
from payscope.sources.tables import read_table

# Rows per Arrow batch: texts can be long, and a batch is held whole by a Python worker.
ROWS_PER_BATCH = "500"


def prepare(spark: SparkSession) -> None:
    """Ship the package to Python workers and keep their Arrow batches small."""
    ship_package(spark)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", ROWS_PER_BATCH)


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One table of a data folder, with the session prepared for the corpus operators."""
    prepare(spark)
    return read_table(spark, data_dir, name)


def map_batches(df: DataFrame, schema: StructType | str, rows: Callable[[Iterator[pa.RecordBatch]], Iterator[dict]]) -> DataFrame:
    """Run `rows` over each partition's Arrow batches; it yields one dict of columns per output batch."""
    prepare(df.sparkSession)
    schema = _parsed(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        target = to_arrow_schema(schema)
        for columns in rows(batches):
            yield pa.RecordBatch.from_arrays([_array(columns[f.name], f.type) for f in target], schema=target)

    return df.mapInArrow(run, schema)


def add_columns(df: DataFrame, added: StructType | str, compute: Callable[[pa.RecordBatch], dict]) -> DataFrame:
    """Append computed columns to every row; columns of `df` with the same names are replaced."""
    added = _parsed(added)
    kept = [f for f in df.schema.fields if f.name not in added.names]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            yield {f.name: batch.column(f.name) for f in kept} | compute(batch)

    return map_batches(df, StructType([*kept, *added.fields]), rows)


def _parsed(schema: StructType | str) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def _array(values, kind: pa.DataType) -> pa.Array:
    if isinstance(values, pa.Array):
        return values if values.type == kind else values.cast(kind)
    return pa.array(values, kind)


def held_out(id_column: str, modulus: int, remainder: int):
    """Whether the CRC-32 of the id, as text, leaves `remainder`: a split that stays the same as data grows."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string")) % modulus == remainder, F.lit(False))


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared working folder, compressed, and read it back with its lineage cut."""
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
