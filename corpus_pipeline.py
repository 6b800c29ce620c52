"""The corpus pipeline: from raw documents to token ids, stage by stage.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame. It is
written as Parquet and read again as the next stage's ``docs``, so a restart
can begin at any stage and no plan spans two of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from payscope.llm import bpe, decontamination, near_dedup, quality, suffixes
from payscope.llm.frames import read, stored


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality classifier, fitted on the labelled ones, rejects."""
    return quality.keep_good_documents(docs, read(spark, data_dir, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates (five-word shingles, similarity 0.8)."""
    return near_dedup.drop_near_duplicates(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages of 50 words or more that stand in an earlier document, or earlier in the same one."""
    return suffixes.drop_repeated_passages(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return decontamination.drop_contaminated(docs, read(spark, data_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every remaining text, checked by decoding them."""
    return bpe.encode_checked(docs, bpe.default_rank_path())


STAGES = [
    ("quality", keep_good_documents),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark leaks", drop_benchmark_leaks),
    ("tokens", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the `documents` table; returns the token table."""
    docs = read(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
