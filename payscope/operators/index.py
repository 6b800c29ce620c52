"""The vector index: validation, merging, current vectors and exports.

The index is a Parquet table of ``(transaction_id, batch_id, text,
embedding array<float>)`` keyed by transaction id, never a matrix held in one
process. Validation is a projection; "one current vector per id" is a hash
aggregation of ``max(struct(...))``, which combines map-side and so stays
cheap when one id repeats many times.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payscope.functions.text import row_text_duck, with_row_text
from payscope.functions.vectors import (
    BAD_WIDTH,
    NON_FINITE,
    NULL_VECTOR,
    is_valid_vector,
    is_zero_vector,
    to_float_vector,
    to_wide,
    vector_problem,
)
from payscope.schemas import INDEX_ENCODER, INDEX_WIDTH, TRANSACTION_COLUMNS


class EmptyIndexError(ValueError):
    """Raised when a build finds no valid vector at all."""


class EncoderMismatchError(ValueError):
    """Raised when an index is read for an encoder it was not built with."""


def valid_rows(batches: DataFrame, width: int = INDEX_WIDTH) -> DataFrame:
    """Rows whose vector can enter the index, with elements rounded to float."""
    return batches.where(is_valid_vector("embedding", width)).withColumn("embedding", to_float_vector("embedding"))


def quarantine(batches: DataFrame, width: int = INDEX_WIDTH) -> DataFrame:
    """Rows whose vector cannot enter the index, with its width and the first reason."""
    return (
        batches.select(
            "transaction_id",
            "batch_id",
            "text",
            F.size("embedding").alias("width"),
            vector_problem("embedding", width).alias("reason"),
            F.col("embedding").isNull().alias("_null"),
        )
        .where(F.col("reason").isNotNull())
        .select(
            "transaction_id",
            "batch_id",
            "text",
            F.when(F.col("_null"), F.lit(None)).otherwise(F.col("width")).cast("int").alias("width"),
            "reason",
        )
    )


def quality_report(batches: DataFrame, width: int = INDEX_WIDTH) -> DataFrame:
    """Per batch: rows, valid rows and each kind of bad vector, zero vectors and null texts."""
    reason = vector_problem("embedding", width)
    return batches.select("batch_id", "text", "embedding", reason.alias("reason")).groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("reason").isNull(), 1)).alias("valid"),
        F.count(F.when(F.col("reason") == NULL_VECTOR, 1)).alias("null_vector"),
        F.count(F.when(F.col("reason") == BAD_WIDTH, 1)).alias("bad_width"),
        F.count(F.when(F.col("reason") == NON_FINITE, 1)).alias("non_finite"),
        F.count(F.when(F.col("reason").isNull() & is_zero_vector("embedding"), 1)).alias("zero_vector"),
        F.count(F.when(F.col("text").isNull(), 1)).alias("null_text"),
    )


def index_stats(batches: DataFrame, width: int = INDEX_WIDTH, encoder: str = INDEX_ENCODER) -> DataFrame:
    """One row: valid vectors, distinct valid ids, batches, rejected rows, width and encoder."""
    ok = is_valid_vector("embedding", width)
    return batches.agg(
        F.count(F.when(ok, 1)).alias("vectors"),
        F.count_distinct(F.when(ok, F.col("transaction_id"))).alias("distinct_ids"),
        F.count_distinct("batch_id").alias("batches"),
        F.count(F.when(~ok, 1)).alias("rejected"),
    ).select("vectors", "distinct_ids", "batches", "rejected", F.lit(width).alias("width"), F.lit(encoder).alias("encoder"))


def current_vectors(index_rows: DataFrame) -> DataFrame:
    """One current vector per id: highest batch, then greatest text (null lowest), then smallest vector.

    ``index_rows`` are valid float rows. The choice is a ``max`` over a struct,
    so applying batches in any order, one at a time or together, gives the
    same result and applying one twice changes nothing. The vector enters the
    struct negated, so that "greatest" picks the element-wise smallest one.
    """
    key = F.struct(
        F.col("batch_id"),
        F.col("text"),
        F.transform("embedding", lambda x: -x).alias("neg"),
    )
    return (
        index_rows.groupBy("transaction_id")
        .agg(F.max(key).alias("best"))
        .select(
            "transaction_id",
            F.col("best.batch_id").alias("batch_id"),
            F.col("best.text").alias("text"),
            F.transform("best.neg", lambda x: -x).alias("embedding"),
        )
    )


def id_to_text(batches: DataFrame) -> DataFrame:
    """Text of each id from its highest batch; ties to the greatest text, a null text losing."""
    return (
        batches.groupBy("transaction_id")
        .agg(F.max(F.struct("batch_id", "text")).alias("best"))
        .select("transaction_id", F.col("best.text").alias("text"))
    )


def id_to_text_json(mapping: DataFrame, shards: int) -> DataFrame:
    """The id-to-text map as JSON objects keyed by decimal id, one object per shard.

    Ids are spread over ``shards`` by hash, so no object grows with the table.
    """
    return (
        mapping.withColumn("shard", F.pmod(F.xxhash64("transaction_id"), F.lit(shards)))
        .groupBy("shard")
        .agg(F.map_from_entries(F.collect_list(F.struct(F.col("transaction_id").cast("string"), F.col("text")))).alias("m"))
        .select(F.to_json("m").alias("value"))
    )


def export_id_to_text(batches: DataFrame, path: str, rows_per_shard: int = 50_000) -> DataFrame:
    """Write the id-to-text map as JSON text files to a new folder; returns the map as rows."""
    mapping = id_to_text(batches)
    n = mapping.count()
    shards = max(1, -(-n // rows_per_shard))
    id_to_text_json(mapping, shards).write.text(path)
    return mapping


def load_id_to_text(spark: SparkSession, path: str) -> DataFrame:
    """Read JSON map files back into ``(transaction_id, text)`` rows."""
    raw = spark.read.text(path)
    return raw.select(F.explode(F.from_json("value", "map<string,string>")).alias("k", "text")).select(
        F.col("k").cast("bigint").alias("transaction_id"), "text"
    )


def reindexed_texts(batches: DataFrame) -> DataFrame:
    """Ids embedded with two or more distinct non-null texts, with the current map text."""
    stats = batches.groupBy("transaction_id").agg(
        F.count_distinct("text").alias("versions"),
        F.count_distinct("batch_id").alias("batches"),
        F.max(F.struct("batch_id", "text")).alias("best"),
    )
    return stats.where(F.col("versions") >= 2).select(
        "transaction_id", "versions", "batches", F.col("best.text").alias("current_text")
    )


def duplicate_vectors(batches: DataFrame, width: int = INDEX_WIDTH) -> DataFrame:
    """Distinct vectors held by two or more distinct ids (0.0 equals -0.0).

    One shuffle keyed by the vector; ``collect_set`` combines map-side, so
    repeated ids of a vector are dropped before they travel.
    """
    vec = F.transform(to_float_vector("embedding"), lambda x: x + F.lit(0.0).cast("float"))
    return (
        batches.where(is_valid_vector("embedding", width))
        .select(vec.alias("v"), "transaction_id")
        .groupBy("v")
        .agg(F.array_sort(F.collect_set("transaction_id")).alias("ids"))
        .where(F.size("ids") >= 2)
        .select(
            F.col("ids")[0].alias("min_transaction_id"),
            F.size("ids").cast("int").alias("n_ids"),
            F.col("ids").alias("transaction_ids"),
        )
    )


def unembedded_ids(transactions: DataFrame, batches: DataFrame, width: int = INDEX_WIDTH) -> DataFrame:
    """Distinct transaction ids with no valid vector in the stored batches."""
    have = batches.where(is_valid_vector("embedding", width)).select("transaction_id").distinct()
    return transactions.select("transaction_id").distinct().join(have, "transaction_id", "left_anti")


def stale_texts(transactions: DataFrame, batches: DataFrame) -> DataFrame:
    """Indexed ids whose map text matches none of the id's current five-field texts."""
    mapping = id_to_text(batches)
    transactions = transactions.join(batches.select("transaction_id").distinct(), "transaction_id", "left_semi")
    versions = (
        transactions.select(*TRANSACTION_COLUMNS)
        .distinct()
        .groupBy("transaction_id")
        .agg(F.count(F.lit(1)).alias("current_versions"))
    )
    texts = with_row_text(transactions.select("transaction_id", "user_id", "amount", "category", "country", "device_type")).select("transaction_id", "text").distinct()
    matched = mapping.join(texts, ["transaction_id", "text"], "left_semi").select("transaction_id")
    return (
        mapping.join(versions, "transaction_id", "inner")
        .join(matched, "transaction_id", "left_anti")
        .select("transaction_id", F.col("text").alias("stored_text"), "current_versions")
    )


def index_to_wide(batches: DataFrame, width: int = INDEX_WIDTH) -> DataFrame:
    """Valid rows in the wide layout: transaction_id, batch_id, emb_0 .. emb_{width-1}."""
    return to_wide(valid_rows(batches, width).select("transaction_id", "batch_id", "embedding"), "embedding", width)


# ------------------------------------------------ result statements in SQL

_VALID_DUCK = (
    "(embedding IS NOT NULL AND len(embedding) = 384 AND "
    "len(list_filter(embedding, lambda x: x IS NULL OR isnan(x) OR isinf(x))) = 0)"
)
_REASON_DUCK = (
    "(CASE WHEN embedding IS NULL THEN 'null_vector' WHEN len(embedding) <> 384 THEN 'bad_width' "
    "WHEN len(list_filter(embedding, lambda x: x IS NULL OR isnan(x) OR isinf(x))) > 0 THEN 'non_finite' END)"
)

BUILD_VECTOR_INDEX_SQL = f"""
SELECT transaction_id, batch_id, text, CAST(embedding AS FLOAT[]) AS embedding
FROM embedding_batches WHERE {_VALID_DUCK}
"""

QUARANTINE_BAD_VECTORS_SQL = f"""
SELECT transaction_id, batch_id, text, CAST(len(embedding) AS INTEGER) AS width, {_REASON_DUCK} AS reason
FROM embedding_batches WHERE NOT {_VALID_DUCK} OR embedding IS NULL
"""

VECTOR_QUALITY_REPORT_SQL = f"""
SELECT batch_id, count(*) AS rows,
  count(*) FILTER (WHERE {_REASON_DUCK} IS NULL) AS valid,
  count(*) FILTER (WHERE {_REASON_DUCK} = 'null_vector') AS null_vector,
  count(*) FILTER (WHERE {_REASON_DUCK} = 'bad_width') AS bad_width,
  count(*) FILTER (WHERE {_REASON_DUCK} = 'non_finite') AS non_finite,
  count(*) FILTER (WHERE {_REASON_DUCK} IS NULL AND len(list_filter(embedding, lambda x: x <> 0)) = 0) AS zero_vector,
  count(*) FILTER (WHERE text IS NULL) AS null_text
FROM embedding_batches GROUP BY batch_id
"""

INDEX_STATS_SQL = f"""
SELECT count(*) FILTER (WHERE {_VALID_DUCK}) AS vectors,
       count(DISTINCT transaction_id) FILTER (WHERE {_VALID_DUCK}) AS distinct_ids,
       count(DISTINCT batch_id) AS batches,
       count(*) FILTER (WHERE NOT {_VALID_DUCK} OR embedding IS NULL) AS rejected,
       384 AS width, 'txt-enc-base-v1' AS encoder
FROM embedding_batches
"""

_CURRENT_DUCK = f"""
SELECT transaction_id, batch_id, text, embedding FROM (
  SELECT transaction_id, batch_id, text, CAST(embedding AS FLOAT[]) AS embedding,
         row_number() OVER (PARTITION BY transaction_id
                            ORDER BY batch_id DESC, text DESC NULLS LAST, CAST(embedding AS FLOAT[]) ASC) AS rn
  FROM embedding_batches WHERE {_VALID_DUCK}) WHERE rn = 1
"""

UPSERT_INDEX_SQL = _CURRENT_DUCK

_MAP_DUCK = """
SELECT transaction_id, text FROM (
  SELECT transaction_id, text, row_number() OVER (PARTITION BY transaction_id
         ORDER BY batch_id DESC, text DESC NULLS LAST) AS rn FROM embedding_batches) WHERE rn = 1
"""

EXPORT_ID_TO_TEXT_SQL = _MAP_DUCK

REINDEXED_TEXTS_SQL = f"""
SELECT s.transaction_id, s.versions, s.batches, m.text AS current_text
FROM (SELECT transaction_id, count(DISTINCT text) AS versions, count(DISTINCT batch_id) AS batches
      FROM embedding_batches GROUP BY transaction_id HAVING count(DISTINCT text) >= 2) s
JOIN ({_MAP_DUCK}) m USING (transaction_id)
"""

DUPLICATE_VECTORS_SQL = f"""
SELECT list_min(ids) AS min_transaction_id, CAST(len(ids) AS INTEGER) AS n_ids, list_sort(ids) AS transaction_ids
FROM (SELECT v, list(DISTINCT transaction_id) AS ids
      FROM (SELECT list_transform(CAST(embedding AS FLOAT[]), lambda x: x + CAST(0.0 AS FLOAT)) AS v, transaction_id
            FROM embedding_batches WHERE {_VALID_DUCK})
      GROUP BY v)
WHERE len(ids) >= 2
"""

UNEMBEDDED_TRANSACTIONS_SQL = f"""
SELECT DISTINCT transaction_id FROM transactions
WHERE transaction_id NOT IN (SELECT transaction_id FROM embedding_batches WHERE {_VALID_DUCK})
"""

INDEX_TO_WIDE_SQL = f"""
SELECT transaction_id, batch_id, CAST(embedding AS FLOAT[]) AS embedding
FROM embedding_batches WHERE {_VALID_DUCK}
"""

WIDE_EMBEDDINGS_ROUNDTRIP_SQL = INDEX_TO_WIDE_SQL

STALE_INDEX_TEXTS_SQL = f"""
WITH m AS ({_MAP_DUCK}),
     v AS (SELECT transaction_id, count(*) AS current_versions
           FROM (SELECT DISTINCT * FROM transactions) GROUP BY transaction_id),
     t AS (SELECT DISTINCT transaction_id, {row_text_duck(True)} AS text FROM transactions)
SELECT m.transaction_id, m.text AS stored_text, v.current_versions
FROM m JOIN v USING (transaction_id)
WHERE m.text IS NULL OR NOT EXISTS (SELECT 1 FROM t WHERE t.transaction_id = m.transaction_id AND t.text = m.text)
"""


def index_neighbours_sql(k: int = 5) -> str:
    """Brute-force top-k other ids over the current vector per id, in DuckDB."""
    dist = (
        "list_reduce(list_transform(list_zip(a.embedding, b.embedding), "
        "lambda p: (CAST(p[1] AS DOUBLE) - CAST(p[2] AS DOUBLE)) * (CAST(p[1] AS DOUBLE) - CAST(p[2] AS DOUBLE))), "
        "lambda x, y: x + y)"
    )
    return f"""
WITH c AS ({_CURRENT_DUCK})
SELECT transaction_id, CAST(rank AS INTEGER) AS rank, neighbour_id, distance FROM (
  SELECT a.transaction_id, b.transaction_id AS neighbour_id, {dist} AS distance,
         row_number() OVER (PARTITION BY a.transaction_id ORDER BY {dist}, b.transaction_id) AS rank
  FROM c a JOIN c b ON a.transaction_id <> b.transaction_id)
WHERE rank <= {k}
"""


INDEX_NEIGHBOURS_SQL = index_neighbours_sql()


FRAUD_NEIGHBOUR_LIFT_SQL = f"""
WITH c AS ({_CURRENT_DUCK}),
     f AS (SELECT DISTINCT transaction_id FROM transactions WHERE is_fraud = 1),
     n AS ({index_neighbours_sql()}),
     h AS (SELECT n.neighbour_id IN (SELECT transaction_id FROM f) AS is_fraud FROM n
           WHERE n.transaction_id IN (SELECT transaction_id FROM f)),
     b AS (SELECT count(*) AS ids, count(*) FILTER (WHERE transaction_id IN (SELECT transaction_id FROM f)) AS fraud_ids FROM c)
SELECT b.fraud_ids, (SELECT count(*) FROM h) AS neighbours,
       (SELECT count(*) FILTER (WHERE is_fraud) FROM h) AS fraud_neighbours,
       CAST((SELECT count(*) FILTER (WHERE is_fraud) FROM h) AS DOUBLE) / nullif((SELECT count(*) FROM h), 0) AS neighbour_fraud_rate,
       CAST(b.fraud_ids AS DOUBLE) / nullif(b.ids, 0) AS base_fraud_rate,
       (CAST((SELECT count(*) FILTER (WHERE is_fraud) FROM h) AS DOUBLE) / nullif((SELECT count(*) FROM h), 0))
         / nullif(CAST(b.fraud_ids AS DOUBLE) / nullif(b.ids, 0), 0) AS lift
FROM b
"""
