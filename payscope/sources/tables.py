"""The project's tables: reading, declaring and appending.

Tables live as Parquet under a data folder, one ``<name>.parquet`` per table,
or as catalog tables. Readers pass the declared schema so that no inference
runs and the scan reads only the columns a job selects.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payscope.schemas import SCHEMAS, TRANSACTIONS, TRANSACTIONS_DDL


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC, the zone of every timestamp in the project's tables.

    Timestamps are instants either way; the pin makes them print, collect and
    convert as UTC wall-clock times whatever the machine's zone.
    """
    if spark.conf.get("spark.sql.session.timeZone", "UTC") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of a data folder with its declared schema (session pinned to UTC)."""
    use_utc(spark)
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))


def scan_transactions(spark: SparkSession, source: str, columns: list[str] | None = None) -> DataFrame:
    """The transactions table by catalog name or by Parquet path, optionally projected."""
    if "/" in source:
        df = spark.read.schema(TRANSACTIONS).parquet(source)
    else:
        df = spark.table(source)
    return df.select(*columns) if columns else df


def table_name_for(location: str, base: str = "transactions") -> str:
    """A stable catalog name for the table declared over one location."""
    return f"{base}_{hashlib.md5(location.encode()).hexdigest()[:10]}"


def create_transactions_table(spark: SparkSession, name: str, location: str) -> DataFrame:
    """Declare the eight-column Parquet table over existing files, if it does not exist.

    The table is external: it points at ``location`` and dropping it keeps the
    files. Declaring it again changes nothing.
    """
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({TRANSACTIONS_DDL}) USING parquet LOCATION '{location}'"
    )
    return spark.table(name)


def conform(df: DataFrame, schema=TRANSACTIONS) -> DataFrame:
    """Select a frame's columns by name in table order and cast them to the declared types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def append_transactions(df: DataFrame, table: str) -> None:
    """Append rows to a declared table, matching columns by name.

    ``insertInto`` matches by position, so the batch is first conformed to
    the table's column order and types. Nothing is merged or deduplicated.
    """
    target = df.sparkSession.table(table).schema
    conform(df, target).write.mode("append").insertInto(table)


def bucketed_table(df: DataFrame, name: str, location: str, buckets: int = 64, key: str = "transaction_id") -> DataFrame:
    """Write a frame as a new catalog table whose files are split and sorted by a hash of `key`.

    Tables with the same number of buckets join and group by the key without a
    shuffle. Choose the number so that a bucket fits a task's memory. The table
    is external: dropping it keeps the files.
    """
    (
        df.repartition(buckets, key)
        .write.bucketBy(buckets, key)
        .sortBy(key)
        .format("parquet")
        .option("path", location)
        .saveAsTable(name)
    )
    return df.sparkSession.table(name)
