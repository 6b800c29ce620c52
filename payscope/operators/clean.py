"""A clean transactions table: one row per payment, every value in its column's domain."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payscope.functions.text import strip_outer_whitespace, strip_outer_whitespace_duck
from payscope.operators.generate import CATEGORIES, COUNTRIES, DEVICES
from payscope.schemas import TRANSACTION_COLUMNS

DOMAINS = {"category": CATEGORIES, "country": COUNTRIES, "device_type": DEVICES}

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def as_listed(column: str, domain: list[str]) -> Column:
    """The listed spelling of a value, whatever its A-Z case and outer white space; null if it is not listed.

    Values that are spelt as listed need no clean-up, and others get it once,
    not once for every listed value.
    """
    plain = F.translate(strip_outer_whitespace(column), _UPPER, _LOWER)
    spelling = F.create_map(*(F.lit(text) for value in domain for text in (value.lower(), value)))
    return F.when(F.col(column).isin(domain), F.col(column)).otherwise(F.try_element_at(spelling, plain))


def row_problem() -> Column:
    """Why a row cannot be used; null if it can. Expects the columns of `DOMAINS` as `listed <name>`."""
    problem = F.coalesce(*(F.when(F.col(name).isNull(), f"null_{name}") for name in TRANSACTION_COLUMNS))
    amount = F.when(F.isnan("amount") | (F.abs("amount") == float("inf")), "bad_amount")
    unlisted = (F.when(F.col(f"listed {name}").isNull(), f"unlisted_{name}") for name in DOMAINS)
    return F.coalesce(problem, amount, F.when(~F.col("is_fraud").isin(0, 1), "bad_is_fraud"), *unlisted)


def checked(transactions: DataFrame) -> DataFrame:
    """Every row with its values as listed, and the `reason` why it cannot be used, if any."""
    rows = transactions.withColumns({f"listed {name}": as_listed(name, domain) for name, domain in DOMAINS.items()}).withColumn("reason", row_problem())
    listed = {name: F.when(F.col("reason").isNull(), F.col(f"listed {name}")).otherwise(F.col(name)) for name in DOMAINS}
    return rows.select(*(listed[name].alias(name) if name in DOMAINS else name for name in TRANSACTION_COLUMNS), "reason")


def clean(checked_rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """One row of each payment whose usable rows agree; and all rows set aside, with their `reason`.

    Usable rows that differ under one id are all set aside (`conflict`):
    nothing says which one is right.
    """
    usable = checked_rows.where("reason is null")
    row = F.struct(*TRANSACTION_COLUMNS)
    # The least and the greatest row of an id are equal only if all are.
    payments = usable.groupBy(F.col("transaction_id").alias("id")).agg(F.min(row).alias("least"), F.max(row).alias("greatest"))
    disputed = payments.where("least != greatest").select(F.col("id").alias("transaction_id"))
    conflicts = usable.join(disputed, "transaction_id", "left_semi").withColumn("reason", F.lit("conflict"))
    return payments.where("least = greatest").select("least.*"), checked_rows.where("reason is not null").unionByName(conflicts)


def _listed_duck(column: str, domain: list[str]) -> str:
    plain = f"translate({strip_outer_whitespace_duck(column)}, '{_UPPER}', '{_LOWER}')"
    return f"CASE {plain} " + " ".join(f"WHEN '{value.lower()}' THEN '{value}'" for value in domain) + " END"


CLEAN_TRANSACTIONS_SQL = f"""
WITH usable AS (
    SELECT DISTINCT transaction_id, user_id, amount, {_listed_duck('category', CATEGORIES)} AS category, timestamp,
           {_listed_duck('country', COUNTRIES)} AS country, {_listed_duck('device_type', DEVICES)} AS device_type, is_fraud
    FROM transactions WHERE isfinite(amount) AND is_fraud IN (0, 1)
), complete AS (
    SELECT * FROM usable WHERE {' AND '.join(f'{name} IS NOT NULL' for name in TRANSACTION_COLUMNS)}
)
SELECT * FROM complete QUALIFY count(*) OVER (PARTITION BY transaction_id) = 1
"""
