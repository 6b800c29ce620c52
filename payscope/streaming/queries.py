"""Streams over arriving queries: checks, prompts and written justifications.

Client retries repeat a query_id, possibly much later, so each stream drops
repeated ids with streaming deduplication over the whole stream (state
holds every id seen; no watermark would be safe). Each micro-batch is then
an ordinary DataFrame searched against the fixed index.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payscope.functions.models import EchoGenerator
from payscope.operators import examples as ex
from payscope.operators.knn import knn_join
from payscope.operators.queries import query_problem
from payscope.schemas import FRAUD_QUERIES
from payscope.session import cut_lineage
from payscope.streaming.common import drain, file_stream, read_batches, write_batch

CHECK_SCHEMA = "query_id bigint, valid boolean, reason string"
PROMPT_SCHEMA = "query_id bigint, transaction string, examples array<string>, examples_text string, prompt string"
ANSWER_SCHEMA = "query_id bigint, transaction string, examples array<string>, prompt string, justification string"


def _unique_queries(spark: SparkSession, source: str, max_files: int | None, name_glob: str | None) -> DataFrame:
    return file_stream(spark, source, FRAUD_QUERIES, max_files, name_glob).dropDuplicates(["query_id"])


def _run(stream: DataFrame, apply, checkpoint: str) -> None:
    def held(batch: DataFrame, epoch_id: int) -> None:
        batch.persist()  # read by several jobs
        try:
            apply(batch, epoch_id)
        finally:
            batch.unpersist()

    q = stream.writeStream.foreachBatch(held).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    drain(q)


def validate_stream(spark: SparkSession, source: str, root: str, checkpoint: str, max_files: int | None = None, name_glob: str | None = None) -> DataFrame:
    """Check each new query id; rejected queries also go to ``<root>/quarantine`` with the reason."""

    def apply(batch: DataFrame, epoch_id: int) -> None:
        checked = batch.withColumn("reason", query_problem())
        write_batch(checked.select("query_id", F.col("reason").isNull().alias("valid"), "reason"), f"{root}/checks", epoch_id)
        write_batch(checked.where(F.col("reason").isNotNull()).drop("embedding"), f"{root}/quarantine", epoch_id)

    _run(_unique_queries(spark, source, max_files, name_glob), apply, checkpoint)
    return read_batches(spark, f"{root}/checks", CHECK_SCHEMA)


def _prompts(batch: DataFrame, index: DataFrame, mapping: DataFrame, k: int) -> DataFrame:
    valid = batch.where(query_problem().isNull()).withColumn("qvec", F.col("embedding").cast("array<float>"))
    hits = cut_lineage(knn_join(valid, index, k=k))
    # Only the texts of hits are looked up: the filter goes below the mapping's own aggregation.
    texts = mapping.join(hits.select("transaction_id").distinct(), "transaction_id", "left_semi")
    return ex.prompts(valid, ex.collect_examples(valid, ex.lookup_examples(hits, texts)))


def similar_stream(spark: SparkSession, source: str, index: DataFrame, mapping: DataFrame, root: str, checkpoint: str,
                   k: int = 5, max_files: int | None = None, name_glob: str | None = None) -> DataFrame:
    """Answer each new valid query id with its k nearest examples and the prompt; rejections are reported."""

    def apply(batch: DataFrame, epoch_id: int) -> None:
        checked = batch.withColumn("reason", query_problem())
        write_batch(checked.where(F.col("reason").isNotNull()).select("query_id", "reason"), f"{root}/rejected", epoch_id)
        write_batch(_prompts(batch, index, mapping, k), f"{root}/prompts", epoch_id)

    _run(_unique_queries(spark, source, max_files, name_glob), apply, checkpoint)
    return read_batches(spark, f"{root}/prompts", PROMPT_SCHEMA)


def justify_stream(spark: SparkSession, source: str, index: DataFrame, mapping: DataFrame, root: str, checkpoint: str,
                   generator=EchoGenerator(), seed: int = 42, k: int = 5, max_files: int | None = None, name_glob: str | None = None) -> DataFrame:
    """Search, prompt and generate for each new valid query id, appending one answer per id."""
    from payscope.plans.explain import justify

    def apply(batch: DataFrame, epoch_id: int) -> None:
        answers = justify(batch, _prompts(batch, index, mapping, k), generator, seed)
        write_batch(answers, f"{root}/answers", epoch_id)

    _run(_unique_queries(spark, source, max_files, name_glob), apply, checkpoint)
    return read_batches(spark, f"{root}/answers", ANSWER_SCHEMA)
