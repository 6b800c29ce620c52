"""Text quality by the votes of a document's nearest labelled neighbours.

A text is a bag of terms: trigrams of character shapes (letters by case,
digits and white space by class, every other ASCII character by itself) and
words that repeat the word before. Latent semantic analysis of a bounded
sample of labelled texts turns the bags into short vectors. The sample's
vectors are broadcast; every document is compared with all of them, in
blocks, and its nearest neighbours vote with their cosine similarity.
"""

from __future__ import annotations

from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from payscope.llm.frames import add_columns, held_out, read

MAX_LABELLED = 4096
KEEP_SCORE = 0.3
NEIGHBOURS = 15
TOPICS = 48

_TERMS = 1024  # the last one counts the characters of repeated words
_BLOCK = 256


def _shape_table() -> np.ndarray:
    """Shape of each byte: 0 white space, 1 lower case or not ASCII, 2 upper case, 3 digit, then one for each other character."""
    shapes = np.ones(256, np.uint32)
    others = 4
    for code in range(128):
        char = chr(code)
        if char.isspace():
            shapes[code] = 0
        elif char.isupper():
            shapes[code] = 2
        elif char.isdigit():
            shapes[code] = 3
        elif not char.islower():
            shapes[code] = others
            others += 1
    return shapes


_SHAPES = _shape_table()


def term_counts(text: str | None) -> np.ndarray:
    """How often each term occurs in a whole text."""
    text = text or ""
    shapes = _SHAPES[np.frombuffer(f" {text} ".encode("utf-8", "replace"), np.uint8)]
    trigrams = (shapes[:-2] << 14 | shapes[1:-1] << 7 | shapes[2:]) * np.uint32(2654435761)
    counts = np.bincount((trigrams >> np.uint32(8)) % np.uint32(_TERMS - 1), minlength=_TERMS).astype(np.float32)
    words = text.split()
    counts[-1] = sum(map(eq, words, words[1:])) * len(text) / max(len(words), 1)
    return counts


@dataclass
class NeighbourVotes:
    """Latent vectors of labelled texts, and what turns other texts into such vectors."""

    weights: np.ndarray
    topics: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    @classmethod
    def fit(cls, counts: np.ndarray, labels: np.ndarray) -> NeighbourVotes:
        """Learn term weights and topics from labelled term counts (rows in any order give the same model)."""
        present = (counts > 0).sum(0)
        weights = np.log((1 + len(counts)) / (1 + present)).astype(np.float32) + 1
        bags = _weighted(counts, weights)
        _, topics = np.linalg.eigh((bags.T @ bags).astype(np.float64))
        topics = topics[:, ::-1][:, :TOPICS].astype(np.float32)
        return cls(weights, topics, _unit(bags @ topics), labels.astype(np.float32))

    def scores(self, counts: np.ndarray) -> np.ndarray:
        """Similarity-weighted share of label 1 among each row's nearest neighbours; the overall share if none is similar."""
        prior = float(self.labels.mean()) if len(self.labels) else 1.0
        if not len(self.labels):
            return np.full(len(counts), prior)
        near = min(NEIGHBOURS, len(self.labels))
        out = np.empty(len(counts))
        for start in range(0, len(counts), _BLOCK):
            vectors = _unit(_weighted(counts[start : start + _BLOCK], self.weights) @ self.topics)
            cosines = vectors @ self.vectors.T
            nearest = np.argpartition(-cosines, near - 1, axis=1)[:, :near]
            votes = np.maximum(np.take_along_axis(cosines, nearest, 1), 0).astype(np.float64)
            total = votes.sum(1)
            share = (votes * self.labels[nearest]).sum(1) / np.maximum(total, 1e-9)
            out[start : start + _BLOCK] = np.where(total > 1e-6, share, prior)
        return np.clip(out, 0, 1)


def _weighted(counts: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return _unit(np.sqrt(counts / np.maximum(counts.sum(1, keepdims=True), 1)) * weights)


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


def fit_quality(documents: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> NeighbourVotes:
    """Fit on at most `max_labelled` labelled documents, picked by a hash of their id.

    `labels` has `doc_id` and `quality` (0 or 1); rows with a null in either
    are left out, and an id labelled twice counts with its lower label. Only
    the sample's term counts reach Spark's driver (4 KB each).
    """
    picked = (
        labels.where(F.col("doc_id").isNotNull() & F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_labelled)
    )
    texts = documents.select("doc_id", "text").join(F.broadcast(picked), "doc_id")

    def compute(batch: pa.RecordBatch) -> dict:
        return {"terms": [term_counts(text).tobytes() for text in batch.column("text").to_pylist()]}

    rows = add_columns(texts, "terms binary", compute).select("doc_id", "quality", "terms").toPandas()
    rows = rows.sort_values(["doc_id", "terms"])
    counts = np.frombuffer(b"".join(rows.terms), np.float32).reshape(-1, _TERMS)
    return NeighbourVotes.fit(counts, rows.quality.to_numpy())


def score_quality(documents: DataFrame, model: NeighbourVotes, into: str = "score") -> DataFrame:
    """Add a score (0 to 1, higher is better) to every row, from its whole `text` alone; null counts as empty.

    Other columns stay as they are; one named like the new column is replaced.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def compute(batch: pa.RecordBatch) -> dict:
        texts = batch.column("text").to_pylist()
        return {into: shared.value.scores(np.stack([term_counts(text) for text in texts])) if texts else []}

    return add_columns(documents, StructType([StructField(into, DoubleType())]), compute)


def keep_good_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that score at least 0.3, with their own columns unchanged."""
    mark = "quality score of this stage"
    scored = score_quality(documents, fit_quality(documents, labels), mark)
    return scored.where(F.col(mark) >= KEEP_SCORE).drop(mark)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of all documents, learnt from the labelled ones outside a held-out fifth."""
    documents = read(spark, data_dir, "documents").select("doc_id", "text")
    labels = read(spark, data_dir, "labels").where(~held_out("doc_id", 5, 0))
    return score_quality(documents, fit_quality(documents, labels)).select(
        "doc_id",
        held_out("doc_id", 5, 0).alias("held_out"),
        "score",
        (F.col("score") >= KEEP_SCORE).cast("int").alias("predicted"),
    )
