"""Explanation jobs: generation, justification, classification and the service log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payscope.functions import udfs
from payscope.functions.models import EchoGenerator, LexiconClassifier
from payscope.functions.text import is_blank, strip_prompt
from payscope.operators import log as lg
from payscope.operators import queries as qs
from payscope.operators.writer import AnswerWriter
from payscope.plans.search import prompts_for
from payscope.session import run_dir
from payscope.sources.store import write_version
from payscope.sources.tables import read_table


def justification_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "justification_log")


def render_prompt(spark: SparkSession, data_dir: str) -> DataFrame:
    """The prompt each logged generation was given, rebuilt."""
    return lg.logged_prompts(justification_log(spark, data_dir))


def strip_prompt_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each logged output cleaned into the justification shown to the user."""
    return lg.logged_responses(justification_log(spark, data_dir))


def latest_justification_per_query(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Publish one answer per query as the next version of the answers table in `root`, and read it back."""
    root = root or run_dir(spark, "answers")
    path = write_version(lg.latest_answers(justification_log(spark, data_dir)), root)
    return spark.read.parquet(path)


def justification_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model: attempts, failed, empty and answered generations."""
    return lg.failures(justification_log(spark, data_dir))


def generated(prompts: DataFrame, generator=EchoGenerator(), seed: int = 42, max_new_tokens: int = 100,
              temperature: float = 0.7, do_sample: bool = True) -> DataFrame:
    """Add ``generated_text``: the raw model output for each prompt, seeded by (seed, query_id)."""
    return prompts.withColumn(
        "generated_text",
        udfs.generate("prompt", "query_id", generator, seed, max_new_tokens, temperature, do_sample),
    )


def generate_justification_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The generator's raw output for every prompt, seeded by query id."""
    return generated(prompts_for(spark, data_dir)).select("query_id", "prompt", "generated_text")


def justify(queries_checked: DataFrame, prompts: DataFrame, generator=EchoGenerator(), seed: int = 42) -> DataFrame:
    """Answers for the prompts: the generated continuation with every prompt copy and outer whitespace removed."""
    out = generated(prompts, generator, seed).withColumn("justification", strip_prompt("generated_text", "prompt"))
    return out.select("query_id", "transaction", "examples", "prompt", "justification")


def explain_queries(queries: DataFrame, index: DataFrame, texts: DataFrame, generator=EchoGenerator(), k: int = 5,
                    template: str = "inline", seed: int = 42) -> DataFrame:
    """The whole explanation flow over DataFrames, for callers with their own tables.

    ``queries``: fraud_queries rows (any copies); ``index``: ``transaction_id``
    and valid ``embedding``; ``texts``: the id-to-text map. Valid queries are
    searched (k nearest, exact), prompted with their example texts and
    answered by the generator; returns one answer per valid query.
    """
    from payscope.operators import examples as ex
    from payscope.operators.knn import knn_join

    valid = qs.valid_queries(queries)
    hits = knn_join(valid, index, k=k)
    prompts = ex.prompts(valid, ex.collect_examples(valid, ex.lookup_examples(hits, texts)), template)
    return justify(valid, prompts, generator, seed)


def justify_transactions(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Search, prompt and generate for every valid query; rejected queries are written with their reason.

    Given the same `root` again, the answers become its next version.
    """
    root = root or run_dir(spark, "justify")
    checked = qs.checked_queries(read_table(spark, data_dir, "fraud_queries"))
    write_version(checked.where(F.col("reason").isNotNull()).select("query_id", "submitted_at", "transaction", "reason"), f"{root}/rejected")
    answers = justify(checked, prompts_for(spark, data_dir))
    path = write_version(answers, f"{root}/answers")
    return spark.read.parquet(path)


def justify_like_logged_answers(spark: SparkSession, data_dir: str, temperature: float = 0.7) -> DataFrame:
    """Answers for every valid query, written word by word by a generator learned from all logged answers."""
    writer = AnswerWriter.learn(lg.with_response(justification_log(spark, data_dir)))
    written = generated(prompts_for(spark, data_dir), writer, temperature=temperature)
    return written.select("query_id", "transaction", "examples", "prompt", strip_prompt("generated_text", "prompt").alias("justification"))


def classify_transaction_text(spark: SparkSession, data_dir: str, classifier=LexiconClassifier()) -> DataFrame:
    """Label every distinct non-blank query text with the classifier's label and score."""
    queries = qs.dedupe_queries(read_table(spark, data_dir, "fraud_queries")).where(~is_blank("transaction"))
    return queries.select(
        "query_id", "transaction", udfs.classify("transaction", classifier).alias("c")
    ).select("query_id", "transaction", F.col("c.label").alias("label"), F.col("c.score").alias("score"))


def justification_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each query's latest logged examples are from today's nearest examples.

    The log's examples came from an older index. Per query that is both logged
    and valid today: the number of logged and current examples, how many
    distinct texts they share, and whether the lists are identical.
    """
    latest = lg.latest_answers(justification_log(spark, data_dir)).select("query_id", F.col("examples").alias("logged"))
    current = prompts_for(spark, data_dir).select("query_id", F.col("examples").alias("current"))
    return latest.join(current, "query_id", "inner").select(
        "query_id",
        F.size("logged").alias("logged_examples"),
        F.size("current").alias("current_examples"),
        F.size(F.array_intersect("logged", "current")).alias("shared"),
        (F.col("logged") == F.col("current")).alias("unchanged"),
    )
