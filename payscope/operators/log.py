"""The explanation service's log: prompts sent, cleaned answers and failures."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payscope.functions.text import (
    join_examples,
    join_examples_duck,
    render_prompt,
    render_prompt_duck,
    strip_prompt,
    strip_prompt_duck,
)


def with_prompt(log: DataFrame, template: str = "inline") -> DataFrame:
    """Add the prompt each logged generation was given, rebuilt from its transaction and examples."""
    return log.withColumn("prompt", render_prompt("transaction", join_examples("examples"), template))


def with_response(log: DataFrame, template: str = "inline") -> DataFrame:
    """Add ``response``: the output with every copy of the prompt and outer whitespace removed."""
    return with_prompt(log, template).withColumn("response", strip_prompt("generated_text", "prompt"))


def logged_prompts(log: DataFrame) -> DataFrame:
    return with_prompt(log).select("query_id", "model", "created_at", "prompt")


def logged_responses(log: DataFrame) -> DataFrame:
    return with_response(log).select("query_id", "model", "created_at", "response")


def latest_answers(log: DataFrame) -> DataFrame:
    """One answer per query from its latest generation; ties to the greatest response, then model.

    A ``max`` over a struct in a hash aggregate: retries of one query combine
    map-side, so a heavily retried query costs no more than others.
    """
    best = F.max(F.struct("created_at", "response", "model", "transaction", "examples")).alias("b")
    return (
        with_response(log)
        .groupBy("query_id")
        .agg(best)
        .select(
            "query_id",
            F.col("b.transaction").alias("transaction"),
            F.col("b.examples").alias("examples"),
            F.col("b.response").alias("response"),
            F.col("b.model").alias("model"),
            F.col("b.created_at").alias("created_at"),
        )
    )


def failures(log: DataFrame) -> DataFrame:
    """Per model: attempts, failed (null output), empty (nothing left after clean-up), answered."""
    return (
        with_response(log)
        .groupBy("model")
        .agg(
            F.count(F.lit(1)).alias("attempts"),
            F.count(F.when(F.col("generated_text").isNull(), 1)).alias("failed"),
            F.count(F.when(F.col("response") == "", 1)).alias("empty"),
        )
        .withColumn("answered", F.col("attempts") - F.col("failed") - F.col("empty"))
    )


# ------------------------------------------------ result statements in SQL

_PROMPT_DUCK = render_prompt_duck("transaction", join_examples_duck("examples"))
_RESPONSE_DUCK = strip_prompt_duck("generated_text", _PROMPT_DUCK)

RENDER_PROMPT_SQL = f"SELECT query_id, model, created_at, {_PROMPT_DUCK} AS prompt FROM justification_log"

STRIP_PROMPT_SQL = f"SELECT query_id, model, created_at, {_RESPONSE_DUCK} AS response FROM justification_log"

LATEST_JUSTIFICATION_PER_QUERY_SQL = f"""
SELECT query_id, transaction, examples, response, model, created_at FROM (
  SELECT *, row_number() OVER (PARTITION BY query_id
           ORDER BY created_at DESC, response DESC NULLS LAST, model DESC NULLS LAST) AS rn
  FROM (SELECT *, {_RESPONSE_DUCK} AS response FROM justification_log)) WHERE rn = 1
"""

JUSTIFICATION_FAILURES_SQL = f"""
SELECT model, count(*) AS attempts,
       count(*) FILTER (WHERE generated_text IS NULL) AS failed,
       count(*) FILTER (WHERE response = '') AS empty,
       count(*) - count(*) FILTER (WHERE generated_text IS NULL) - count(*) FILTER (WHERE response = '') AS answered
FROM (SELECT *, {_RESPONSE_DUCK} AS response FROM justification_log) GROUP BY model
"""



def _drift_sql() -> str:
    from payscope.operators.examples import SIMILAR_TRANSACTIONS_PROMPT_SQL

    return f"""
SELECT l.query_id, CAST(len(l.examples) AS INTEGER) AS logged_examples, CAST(len(c.examples) AS INTEGER) AS current_examples,
       CAST(len(list_intersect(list_distinct(l.examples), list_distinct(c.examples))) AS INTEGER) AS shared,
       l.examples = c.examples AS unchanged
FROM ({LATEST_JUSTIFICATION_PER_QUERY_SQL}) l JOIN ({SIMILAR_TRANSACTIONS_PROMPT_SQL}) c USING (query_id)
"""


JUSTIFICATION_DRIFT_SQL = _drift_sql()
