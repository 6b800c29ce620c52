"""Training jobs over the labelled pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payscope.functions.models import LexiconClassifier
from payscope.functions.text import with_row_text
from payscope.operators import classifier as cf
from payscope.operators import training as tr
from payscope.session import cut_lineage, run_dir
from payscope.sources.encoders import save_encoder
from payscope.sources.tables import read_table


def pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labeled_pairs")


def load_labeled_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid pairs with double labels; invalid rows are written with a reason and the sample count recorded."""
    root = run_dir(spark, "labeled_pairs")
    raw = pairs(spark, data_dir)
    tr.quarantined_pairs(raw).write.parquet(f"{root}/quarantine")
    valid = tr.valid_pairs(raw)
    valid.write.parquet(f"{root}/pairs")
    out = spark.read.parquet(f"{root}/pairs")
    out.agg(F.count(F.lit(1)).alias("samples")).write.parquet(f"{root}/samples")
    return out


def score_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cosine similarity and squared error of every valid pair."""
    return tr.score_pairs(tr.valid_pairs(pairs(spark, data_dir)))


def pair_loss_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair count, scored pairs and mean cosine-similarity loss of the encoder."""
    return tr.loss_summary(tr.score_pairs(tr.valid_pairs(pairs(spark, data_dir))))


def train_pair_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the similarity head; saves the weights and returns the loss per epoch."""
    w, history = tr.train_pair_head(tr.valid_pairs(pairs(spark, data_dir)))
    tr.save_weights(spark, w, run_dir(spark, "pair_head"))
    return history


def fine_tune_encoder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fine-tune the encoder, save it under its name and return the run summary."""
    tuned, summary = tr.fine_tune(tr.valid_pairs(pairs(spark, data_dir)))
    return summary.withColumn("model_path", F.lit(save_encoder(spark, tuned)))


def labelled_payment_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The text of every stored payment with its fraud label; rows appended twice count once."""
    rows = with_row_text(read_table(spark, data_dir, "transactions").where(F.col("is_fraud").isin(0, 1)).distinct())
    # Stored, since filters on the text would otherwise print every amount again.
    return cut_lineage(rows.select("text", F.col("is_fraud").alias("label")))


def score_incoming_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """The probability of fraud of each newly delivered payment, by a classifier trained on all labelled ones."""
    classifier = cf.train_classifier(labelled_payment_texts(spark, data_dir))
    rows = with_row_text(read_table(spark, data_dir, "incoming_transactions").dropDuplicates(["transaction_id"]))
    return rows.select("transaction_id", "text", cf.probability("text", classifier).alias("fraud_probability"))


def fraud_classifier_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Does a trained classifier of payment texts beat the built-in word list, and the mere share of fraud?

    Each is judged on a tenth of the texts that it was not trained on: the mean
    log loss, and the mean probability that it gives to fraud and to other payments.
    """
    texts = labelled_payment_texts(spark, data_dir).withColumn("held_out", cf.tenth(seed=7) == 0)
    trained = cf.train_classifier(texts.where("not held_out"))
    share = F.lit(texts.where("not held_out").agg(F.avg("label")).first()[0]).cast("double")
    # The word list's NEGATIVE stands for fraud.
    listed = 1 - cf.probability("text", LexiconClassifier())
    scored = texts.where("held_out").select(
        "label",
        F.explode(F.create_map(
            F.lit("trained"), cf.probability("text", trained), F.lit("word list"), listed, F.lit("share of fraud"), share
        )).alias("classifier", "chance"),
    )
    return scored.groupBy("classifier").agg(
        F.count("*").alias("texts"),
        F.avg(cf.log_loss(F.col("chance"), "label")).alias("log_loss"),
        F.avg(F.when(F.col("label") == 1, F.col("chance"))).alias("mean_for_fraud"),
        F.avg(F.when(F.col("label") == 0, F.col("chance"))).alias("mean_for_others"),
    )
