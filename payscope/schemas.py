"""Table schemas and project-wide constants."""

from __future__ import annotations

from pyspark.sql import types as T

# The width of every index vector and the encoder the stored index was built with.
INDEX_WIDTH = 384
INDEX_ENCODER = "txt-enc-base-v1"
TUNED_ENCODER = "txt-enc-tuned-v2"

# Rows per stored embedding batch (one batch per id range) and id buckets of the wide export.
RANGE_SIZE = 200_000
BUCKETS = 10

TRANSACTION_COLUMNS = [
    "transaction_id",
    "user_id",
    "amount",
    "category",
    "timestamp",
    "country",
    "device_type",
    "is_fraud",
]

TRANSACTIONS = T.StructType(
    [
        T.StructField("transaction_id", T.LongType()),
        T.StructField("user_id", T.IntegerType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("category", T.StringType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("country", T.StringType()),
        T.StructField("device_type", T.StringType()),
        T.StructField("is_fraud", T.IntegerType()),
    ]
)

# DDL of the declared table, in table order.
TRANSACTIONS_DDL = ", ".join(
    f"`{f.name}` {f.dataType.simpleString().upper()}" for f in TRANSACTIONS.fields
)

EMBEDDING_BATCHES = T.StructType(
    [
        T.StructField("transaction_id", T.LongType()),
        T.StructField("text", T.StringType()),
        T.StructField("embedding", T.ArrayType(T.DoubleType())),
        T.StructField("batch_id", T.IntegerType()),
    ]
)

FRAUD_QUERIES = T.StructType(
    [
        T.StructField("query_id", T.LongType()),
        T.StructField("submitted_at", T.TimestampType()),
        T.StructField("transaction", T.StringType()),
        T.StructField("encoder", T.StringType()),
        T.StructField("embedding", T.ArrayType(T.FloatType())),
    ]
)

LABELED_PAIRS = T.StructType(
    [
        T.StructField("text1", T.StringType()),
        T.StructField("text2", T.StringType()),
        T.StructField("label", T.DoubleType()),
    ]
)

JUSTIFICATION_LOG = T.StructType(
    [
        T.StructField("query_id", T.LongType()),
        T.StructField("transaction", T.StringType()),
        T.StructField("examples", T.ArrayType(T.StringType())),
        T.StructField("generated_text", T.StringType()),
        T.StructField("model", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
    ]
)

EXAMPLE_RATINGS = T.StructType(
    [
        T.StructField("query_id", T.LongType()),
        T.StructField("transaction_id", T.LongType()),
        T.StructField("relevant", T.IntegerType()),
        T.StructField("rated_at", T.TimestampType()),
    ]
)

SCHEMAS = {
    "transactions": TRANSACTIONS,
    "incoming_transactions": T.StructType(TRANSACTIONS.fields[:-1]),
    "embedding_batches": EMBEDDING_BATCHES,
    "fraud_queries": FRAUD_QUERIES,
    "labeled_pairs": LABELED_PAIRS,
    "justification_log": JUSTIFICATION_LOG,
    "example_ratings": EXAMPLE_RATINGS,
}
