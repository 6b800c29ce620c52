"""Seeded synthetic data: transactions and placeholder vectors.

Every random draw is a hash of (seed, column, row id) rather than a stream
from a generator, so the same arguments give the same rows whatever the
partitioning, the number of tasks or a task's retries.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payscope.schemas import TRANSACTIONS

# Domains of the generated columns.
CATEGORIES = ["electronics", "travel", "food", "clothing", "jewelry", "crypto"]
COUNTRIES = ["US", "UK", "JP", "ID", "DE", "SG", "NG"]
DEVICES = ["mobile", "desktop", "tablet"]

BATCH_ROWS = 1_000_000
_YEAR_MICROS = 365 * 24 * 3600 * 1_000_000
_MASK53 = (1 << 53) - 1


def uniform(seed: int, name: str, *ids: Column) -> Column:
    """A uniform double in [0, 1) determined by (seed, name, ids)."""
    h = F.xxhash64(F.lit(seed), F.lit(name), *ids)
    return h.bitwiseAND(F.lit(_MASK53)).cast("double") / F.lit(float(1 << 53))


def _pick(values: list[str], u: Column) -> Column:
    return F.element_at(F.array(*[F.lit(v) for v in values]), (F.floor(u * len(values)) + 1).cast("int"))


def transactions_frame(spark: SparkSession, n: int, start_id: int = 0, seed: int = 42,
                       end_time: dt.datetime | None = None, fraud_rate: float = 0.005,
                       batch_rows: int = BATCH_ROWS) -> DataFrame:
    """``n`` synthetic transactions with ids ``start_id .. start_id + n - 1``.

    user_id uniform in 1000..9999; amount uniform in whole cents from 10.00
    to 10000.00; category, country and device uniform over their domains;
    timestamp uniform within the year before ``end_time``; is_fraud 1 with
    probability ``fraud_rate``, independent of everything else. Each Spark
    partition holds one contiguous batch of at most ``batch_rows`` ids.
    """
    end = end_time or dt.datetime(2026, 12, 31, tzinfo=dt.timezone.utc)
    if end.tzinfo is None:
        end = end.replace(tzinfo=dt.timezone.utc)
    end_micros = int(round(end.timestamp() * 1_000_000))
    parts = max(1, -(-n // batch_rows))
    rid = F.col("id")

    def u(name: str) -> Column:
        return uniform(seed, name, rid)

    df = spark.range(start_id, start_id + n, 1, parts).select(
        rid.alias("transaction_id"),
        (F.lit(1000) + F.floor(u("user_id") * 9000)).cast("int").alias("user_id"),
        ((F.lit(1000) + F.floor(u("amount") * 999_001)) / F.lit(100.0)).alias("amount"),
        _pick(CATEGORIES, u("category")).alias("category"),
        F.timestamp_micros(F.lit(end_micros) - F.floor(u("timestamp") * _YEAR_MICROS).cast("bigint")).alias("timestamp"),
        _pick(COUNTRIES, u("country")).alias("country"),
        _pick(DEVICES, u("device_type")).alias("device_type"),
        (u("is_fraud") < F.lit(fraud_rate)).cast("int").alias("is_fraud"),
    )
    return df.select(*[F.col(f.name).cast(f.dataType) for f in TRANSACTIONS.fields])


def random_vectors(spark: SparkSession, n: int = 1000, width: int = 384, seed: int = 42) -> DataFrame:
    """Placeholder vectors ``(vector_id, embedding)`` with elements uniform in [0, 1).

    Elements are multiples of 2^-24, exactly representable as floats, so the
    cast never rounds up to 1.0.
    """
    mask24 = (1 << 24) - 1
    return spark.range(0, n).select(
        F.col("id").alias("vector_id"),
        F.transform(
            F.sequence(F.lit(0), F.lit(width - 1)),
            lambda j: (F.xxhash64(F.lit(seed), F.lit("vector"), F.col("id"), j).bitwiseAND(F.lit(mask24)).cast("double")
                       / F.lit(float(1 << 24))).cast("float"),
        ).alias("embedding"),
    )
