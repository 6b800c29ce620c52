"""Explanations from text alone: queries and stored texts are encoded alike, so no vector from outside is needed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payscope.functions.models import EchoGenerator
from payscope.functions.text import is_blank, join_examples, render_prompt, with_row_text
from payscope.functions.udfs import pair_cosine
from payscope.operators import index as ix
from payscope.operators import queries as qs
from payscope.operators.knn import knn_join
from payscope.operators.log import with_response
from payscope.operators.training import fine_tune
from payscope.plans import train
from payscope.plans.embed import text_vectors
from payscope.plans.explain import justify
from payscope.plans.search import latest_ratings
from payscope.plans.velocity import all_payments, country_bursts, payments_near
from payscope.schemas import INDEX_ENCODER, TUNED_ENCODER
from payscope.session import cut_lineage, run_dir
from payscope.sources.encoders import load_encoder, save_encoder
from payscope.sources.store import committed_versions, version_path, write_version
from payscope.sources.tables import read_table


def nearest_texts(queries: DataFrame, mapping: DataFrame, encoder, k: int = 5) -> DataFrame:
    """Per query (`query_id`, `transaction`), the k ids of `mapping` whose texts are nearest.

    Returns `query_id`, `transaction` and, in rank order, `transaction_ids`,
    `distances` and `examples`. Equal query texts are searched for once. Ids
    without a text take no part; with none left, the lists are empty.
    """
    mapping = cut_lineage(mapping.where("text is not null"))
    texts = mapping.join(text_vectors(mapping, encoder), "text")
    first = queries.groupBy("transaction").agg(F.min("query_id").alias("text_key"))
    asked = cut_lineage(queries.join(first, "transaction").select("query_id", "transaction", "text_key"))
    unique = asked.where("query_id = text_key").select("query_id", F.col("transaction").alias("text"))
    vectors = unique.join(text_vectors(unique, encoder), "text")
    hits = knn_join(vectors.select("query_id", F.col("embedding").alias("qvec")), texts.select("transaction_id", "embedding"), k=k)
    ranked = (
        hits.join(mapping.select("transaction_id", "text"), "transaction_id")
        .groupBy(F.col("query_id").alias("text_key"))
        .agg(F.array_sort(F.collect_list(F.struct("rank", "transaction_id", "distance", "text"))).alias("hits"))
    )
    found = F.coalesce("hits", F.expr("array()").cast("array<struct<rank:int,transaction_id:bigint,distance:double,text:string>>"))
    return asked.join(ranked, "text_key", "left").withColumn("hits", found).select(
        "query_id",
        "transaction",
        F.col("hits.transaction_id").alias("transaction_ids"),
        F.col("hits.distance").alias("distances"),
        F.col("hits.text").alias("examples"),
    )


def answered(found: DataFrame, generator=EchoGenerator()) -> DataFrame:
    """Add the prompt about each query's examples and the generator's justification."""
    prompts = found.withColumn("prompt", render_prompt("transaction", join_examples("examples")))
    answers = justify(found, prompts, generator).select("query_id", "prompt", F.coalesce("justification", F.lit("")).alias("justification"))
    return found.join(answers, "query_id")


def answer_from_text(spark: SparkSession, data_dir: str, encoder_name: str = INDEX_ENCODER, weights: str | None = None,
                     k: int = 5) -> DataFrame:
    """Answer every non-blank description from its text: similar past transactions, the prompt and a justification.

    The clients' own vectors are ignored, so queries with a missing or foreign
    one are answered too. `weights` names the folder of a tuned encoder.
    """
    encoder = load_encoder(spark, encoder_name, weights)
    queries = qs.dedupe_queries(read_table(spark, data_dir, "fraud_queries")).where(~is_blank("transaction"))
    mapping = ix.id_to_text(read_table(spark, data_dir, "embedding_batches"))
    found = cut_lineage(nearest_texts(queries.select("query_id", "transaction"), mapping, encoder, k))
    return spark.read.parquet(write_version(answered(found), run_dir(spark, "text_answers")))


def explain_velocity_alerts(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Explain each newly delivered payment that completes a burst across countries."""
    incoming = read_table(spark, data_dir, "incoming_transactions").distinct()
    bursts = country_bursts(payments_near(all_payments(spark, data_dir), incoming)).select("user_id", F.col("window_end").alias("timestamp"))
    alerts = cut_lineage(with_row_text(incoming.join(bursts, ["user_id", "timestamp"], "left_semi")))
    mapping = ix.id_to_text(read_table(spark, data_dir, "embedding_batches"))
    queries = alerts.select(F.col("transaction_id").alias("query_id"), F.col("text").alias("transaction"))
    found = cut_lineage(nearest_texts(queries, mapping, load_encoder(spark, INDEX_ENCODER), k))
    explained = answered(found).withColumnRenamed("query_id", "transaction_id").join(
        alerts.select("transaction_id", "user_id", "timestamp"), "transaction_id"
    )
    columns = ["transaction_id", "user_id", "timestamp", "transaction", "examples", "prompt", "justification"]
    return spark.read.parquet(write_version(explained.select(columns), run_dir(spark, "alert_answers")))


def compare_encoders(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """How many of the examples that analysts rated relevant the base encoder finds, and how many a fine-tuned one.

    The tuned encoder is trained on the labelled pairs alone, saved, and loaded
    by name like any other. One row per encoder.
    """
    train.fine_tune_encoder(spark, data_dir)
    queries = qs.dedupe_queries(read_table(spark, data_dir, "fraud_queries")).where(~is_blank("transaction"))
    relevant = latest_ratings(read_table(spark, data_dir, "example_ratings")).where("relevant = 1")
    relevant = cut_lineage(relevant.join(queries.select("query_id"), "query_id", "left_semi").select("query_id", "transaction_id"))
    rated = queries.join(relevant, "query_id", "left_semi").select("query_id", "transaction")
    mapping = cut_lineage(ix.id_to_text(read_table(spark, data_dir, "embedding_batches")))
    totals = relevant.agg(F.count_distinct("query_id").alias("queries"), F.count("*").alias("relevant"))

    def row(encoder) -> DataFrame:
        hits = nearest_texts(rated, mapping, encoder, k).select("query_id", F.explode("transaction_ids").alias("transaction_id"))
        found = hits.join(relevant, ["query_id", "transaction_id"], "left_semi").agg(F.count("*").alias("found"))
        return totals.join(F.broadcast(found)).select(F.lit(encoder.name).alias("encoder"), "queries", "relevant", "found")

    both = row(load_encoder(spark, INDEX_ENCODER)).union(row(load_encoder(spark, TUNED_ENCODER)))
    return both.withColumn("recall", F.try_divide("found", "relevant"))


def logged_answers(spark: SparkSession, data_dir: str, root: str) -> DataFrame:
    """The service's log with the answers that `answer_open_queries` added under `root`."""
    log = read_table(spark, data_dir, "justification_log")
    added = [version_path(root, version) for version in committed_versions(spark, root)]
    return log.unionByName(spark.read.schema(log.schema).parquet(*added)) if added else log


def answer_open_queries(spark: SparkSession, data_dir: str, root: str | None = None, k: int = 5, generator=EchoGenerator()) -> DataFrame:
    """Answer only those descriptions that have no usable logged answer yet, and add the answers to the log.

    The log is the stored one and what earlier runs added under `root`; its
    rows are never changed. Of a query's answers one that holds more than the
    prompt is enough, whichever model gave it.
    """
    root = root or run_dir(spark, "answer_log")
    usable = with_response(logged_answers(spark, data_dir, root)).where("response != ''").select("query_id").distinct()
    queries = qs.dedupe_queries(read_table(spark, data_dir, "fraud_queries")).where(~is_blank("transaction"))
    unanswered = cut_lineage(queries.join(usable, "query_id", "left_anti").select("query_id", "transaction"))
    mapping = ix.id_to_text(read_table(spark, data_dir, "embedding_batches"))
    found = cut_lineage(nearest_texts(unanswered, mapping, load_encoder(spark, INDEX_ENCODER), k))
    rows = answered(found, generator).withColumns(
        {
            "generated_text": F.concat_ws(" ", "prompt", "justification"),
            "model": F.lit(generator.name),
            "created_at": F.current_timestamp(),
        }
    )
    added = spark.read.parquet(write_version(rows, root))
    return added.select("query_id", "transaction", "examples", "prompt", "justification")


RATINGS_ENCODER = "txt-enc-ratings-v1"


def rated_pairs(ratings: DataFrame, queries: DataFrame, mapping: DataFrame) -> DataFrame:
    """Each decided rating as a labelled pair of texts, with a tenth of the query texts held out.

    Equal query texts are on one side. If there are two or more, both sides
    have some: the texts with the least and the greatest hash settle that.
    """
    texts = queries.where(~is_blank("transaction")).select("query_id", F.col("transaction").alias("text1"))
    pairs = (
        latest_ratings(ratings)
        .join(texts, "query_id")
        .join(mapping.where("text is not null").withColumnRenamed("text", "text2"), "transaction_id")
        .select("query_id", "transaction_id", "text1", "text2", F.col("relevant").cast("double").alias("label"))
    )
    pairs = cut_lineage(pairs.withColumn("place", F.xxhash64("text1")))
    least, greatest = pairs.agg(F.min("place"), F.max("place")).first()
    held_out = ((F.pmod("place", F.lit(10)) == 0) | (F.col("place") == least)) & (F.col("place") != greatest)
    return pairs.withColumn("held_out", F.coalesce(held_out, F.lit(False))).drop("place")


def retrain_from_ratings(spark: SparkSession, data_dir: str, name: str = RATINGS_ENCODER, root: str | None = None) -> DataFrame:
    """Fine-tune the base encoder on analysts' ratings, save it as `name`, and score every rated pair before and after.

    The training pairs, their number and the scores are written under `root`.
    """
    root = root or run_dir(spark, "ratings_training")
    queries = qs.dedupe_queries(read_table(spark, data_dir, "fraud_queries"))
    mapping = ix.id_to_text(read_table(spark, data_dir, "embedding_batches"))
    pairs = cut_lineage(rated_pairs(read_table(spark, data_dir, "example_ratings"), queries, mapping))
    training = pairs.where("not held_out").select("text1", "text2", "label")
    write_version(training, f"{root}/pairs")
    tuned, summary = fine_tune(training, name=name, holdout_tenths=0)
    save_encoder(spark, tuned)
    write_version(summary, f"{root}/summary")
    # Equal pairs are scored once, so that their scores agree to the last digit.
    texts = cut_lineage(pairs.select("text1", "text2").distinct())
    scores = texts.withColumns(
        {
            "before": pair_cosine("text1", "text2", load_encoder(spark, INDEX_ENCODER)),
            "after": pair_cosine("text1", "text2", load_encoder(spark, name)),
        }
    )
    columns = ["query_id", "transaction_id", "text1", "text2", "label", "held_out", "before", "after"]
    return spark.read.parquet(write_version(pairs.join(scores, ["text1", "text2"]).select(columns), f"{root}/scores"))
