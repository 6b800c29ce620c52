"""From nearest-neighbour hits to example lists and prompts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payscope.functions.text import join_examples, render_prompt


def lookup_examples(hits: DataFrame, mapping: DataFrame) -> DataFrame:
    """Attach the stored text of each hit; hits whose id has no text are dropped.

    ``mapping`` is the id-to-text map (one row per id). Ranks are kept as they
    are. Adaptive execution broadcasts the hits when they turn out small.
    """
    return hits.join(mapping.where(F.col("text").isNotNull()), "transaction_id", "inner").select(
        "query_id", "rank", "transaction_id", "distance", "text"
    )


def collect_examples(queries: DataFrame, examples: DataFrame, sep: str = "; ") -> DataFrame:
    """Per query: example texts in rank order and their joined string.

    Queries without examples get an empty list and an empty string.
    """
    lists = examples.groupBy("query_id").agg(
        F.array_sort(F.collect_list(F.struct("rank", "text"))).alias("ranked")
    )
    return (
        queries.select("query_id")
        .join(lists, "query_id", "left")
        .select(
            "query_id",
            F.coalesce(F.transform("ranked", lambda s: s["text"]), F.array().cast("array<string>")).alias("examples"),
        )
        .withColumn("examples_text", join_examples("examples", sep))
    )


def prompts(queries: DataFrame, collected: DataFrame, template: str = "inline") -> DataFrame:
    """``(query_id, transaction, examples, examples_text, prompt)`` per query."""
    return queries.select("query_id", "transaction").join(collected, "query_id", "inner").select(
        "query_id",
        "transaction",
        "examples",
        "examples_text",
        render_prompt("transaction", "examples_text", template).alias("prompt"),
    )


# ------------------------------------------------ result statements in SQL


def _examples_sql(hits_sql: str) -> dict[str, str]:
    from payscope.functions.text import render_prompt_duck
    from payscope.operators.index import EXPORT_ID_TO_TEXT_SQL
    from payscope.operators.queries import VALID_QUERIES_DUCK

    lookup = f"""
SELECT h.query_id, h.rank, h.transaction_id, h.distance, m.text
FROM ({hits_sql}) h JOIN ({EXPORT_ID_TO_TEXT_SQL}) m USING (transaction_id) WHERE m.text IS NOT NULL
"""
    collect = f"""
SELECT q.query_id, coalesce(list(e.text ORDER BY e.rank) FILTER (WHERE e.text IS NOT NULL), []::VARCHAR[]) AS examples,
       coalesce(array_to_string(list(e.text ORDER BY e.rank) FILTER (WHERE e.text IS NOT NULL), '; '), '') AS examples_text
FROM {VALID_QUERIES_DUCK} q LEFT JOIN ({lookup}) e USING (query_id) GROUP BY q.query_id
"""
    prompt = f"""
SELECT q.query_id, q.transaction, c.examples, c.examples_text,
       {render_prompt_duck('q.transaction', 'c.examples_text')} AS prompt
FROM {VALID_QUERIES_DUCK} q JOIN ({collect}) c USING (query_id)
"""
    return {"lookup": lookup, "collect": collect, "prompt": prompt}


def _build():
    from payscope.operators.queries import KNN_SEARCH_FRAUD_ONLY_SQL, KNN_SEARCH_SQL

    return _examples_sql(KNN_SEARCH_SQL), _examples_sql(KNN_SEARCH_FRAUD_ONLY_SQL)


_ALL, _FRAUD = _build()
LOOKUP_EXAMPLES_SQL = _ALL["lookup"]
COLLECT_EXAMPLES_SQL = _ALL["collect"]
SIMILAR_TRANSACTIONS_PROMPT_SQL = _ALL["prompt"]
SIMILAR_FRAUD_PROMPT_SQL = _FRAUD["prompt"]

def _share():
    from payscope.operators.queries import KNN_SEARCH_SQL, VALID_QUERIES_DUCK

    return f"""
SELECT q.query_id, CAST(count(h.transaction_id) AS INTEGER) AS neighbours,
       CAST(count(h.transaction_id) FILTER (WHERE h.transaction_id IN
            (SELECT transaction_id FROM transactions WHERE is_fraud = 1)) AS INTEGER) AS fraud_neighbours,
       CAST(count(h.transaction_id) FILTER (WHERE h.transaction_id IN
            (SELECT transaction_id FROM transactions WHERE is_fraud = 1)) AS DOUBLE) / count(h.transaction_id) AS fraud_share
FROM {VALID_QUERIES_DUCK} q LEFT JOIN ({KNN_SEARCH_SQL}) h USING (query_id) GROUP BY q.query_id
"""


NEIGHBOUR_FRAUD_SHARE_SQL = _share()



def _agreement_sql() -> str:
    from payscope.operators.generate import CATEGORIES
    from payscope.operators.queries import VALID_QUERIES_DUCK

    pattern = r"(?i)\b(" + "|".join(CATEGORIES) + r")\b"
    return f"""
SELECT q.query_id, q.category, count(e.example_category) AS examples,
       count(*) FILTER (WHERE e.example_category = q.category) AS same_category,
       CAST(count(*) FILTER (WHERE e.example_category = q.category) AS DOUBLE) / nullif(count(e.example_category), 0) AS share
FROM (SELECT query_id, lower(regexp_extract(transaction, '{pattern}', 1)) AS category FROM {VALID_QUERIES_DUCK}) q
LEFT JOIN (SELECT query_id, lower(regexp_extract(text, '{pattern}', 1)) AS example_category FROM ({LOOKUP_EXAMPLES_SQL})) e
  USING (query_id)
WHERE q.category <> ''
GROUP BY q.query_id, q.category
"""


NEIGHBOUR_CATEGORY_AGREEMENT_SQL = _agreement_sql()


def _stored_search_sql() -> tuple[str, str]:
    from payscope.operators.index import EXPORT_ID_TO_TEXT_SQL
    from payscope.operators.queries import KNN_SEARCH_SQL

    texts = f"""
SELECT h.query_id, h.rank, h.transaction_id, h.distance, m.text
FROM ({KNN_SEARCH_SQL}) h LEFT JOIN ({EXPORT_ID_TO_TEXT_SQL}) m USING (transaction_id)
"""
    quality = f"""
WITH rated AS (
    SELECT query_id, transaction_id, relevant FROM example_ratings
    WHERE relevant IN (0, 1) AND query_id IN (SELECT query_id FROM fraud_queries)
    QUALIFY row_number() OVER (PARTITION BY query_id, transaction_id ORDER BY rated_at DESC, relevant DESC) = 1
), hits AS (SELECT query_id, transaction_id, min(rank) AS rank FROM ({KNN_SEARCH_SQL}) GROUP BY ALL),
unrated AS (SELECT query_id, count(*) AS n FROM hits ANTI JOIN rated USING (query_id, transaction_id) GROUP BY query_id)
SELECT r.query_id, count(*) FILTER (WHERE r.relevant = 1) AS relevant,
       count(h.rank) FILTER (WHERE r.relevant = 1) AS found, coalesce(any_value(u.n), 0) AS unrated,
       count(h.rank) FILTER (WHERE r.relevant = 1) / nullif(count(*) FILTER (WHERE r.relevant = 1), 0) AS recall,
       min(h.rank) FILTER (WHERE r.relevant = 1) AS first_rank
FROM rated r LEFT JOIN hits h USING (query_id, transaction_id) LEFT JOIN unrated u ON u.query_id = r.query_id
GROUP BY r.query_id
"""
    return texts, quality


SEARCH_WITH_BUILT_INDEX_SQL, SEARCH_QUALITY_SQL = _stored_search_sql()
