"""Batch numbering, resumed runs and encoders by name."""

from __future__ import annotations

import numpy as np
import pytest

from payscope.operators.explore import range_of
from payscope.sources.tables import scan_transactions, table_path


def test_range_numbers_are_whole_number_quotients(spark):
    ids = [0, 199_999, 200_000, -1, 2**53 + 1, 2**62 + 199_999, (2**62 // 200_000) * 200_000 - 1]
    got = spark.createDataFrame([(i,) for i in ids], "id bigint").select("id", range_of("id", 200_000).alias("r")).collect()
    assert {row.id: row.r for row in got} == {i: i // 200_000 for i in ids}


def in_order(df, column: str) -> bool:
    """Whether every task has its rows in the order of a column."""
    parts = [[row[0] for row in part] for part in df.select(column).rdd.glom().collect()]
    assert max(len(set(part)) for part in parts) > 1
    return all(part == sorted(part) for part in parts)


def payments(spark, n: int):
    columns = "cast(hash(id) as bigint) transaction_id", "7 user_id", "1.5D amount", "'food' category", "'US' country", "'web' device_type"
    return spark.range(n).selectExpr(*columns)


def test_transactions_scan_by_path(spark, sf0001):
    assert scan_transactions(spark, table_path(sf0001, "transactions"), ["transaction_id"]).columns == ["transaction_id"]
