"""Toxicity by Kneser-Ney character models of toxic and of ordinary texts.

Both classes have a model of a letter after the three before it. What a class
has not seen, it takes from the shorter contexts that both classes share: their
counts are the numbers of different letters that a run follows (Kneser-Ney). A
text's evidence is the difference of its log-likelihoods by the two models, for
each character. A monotone curve turns it into the share of toxic texts. The
curve is calibrated on the labelled texts, each judged by the counts of the
others.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.core.broadcast import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from payscope.llm.frames import add_columns, held_out, map_batches, read, stored
from payscope.llm.language import ORDER, grams, letters

DISCOUNT = 0.75
TOXIC_SCORE = 0.7
PART_ENTRIES = 4_000_000  # runs and contexts that a worker holds at once

_STEP = 0.002  # of evidence, on the calibration curve
_SLOPE = 0.01  # of the score that keeps texts in order where the curve is level
_FIGURES = ["a", "b", "c", "d"]


@dataclass
class ToxicityModel:
    """Counts by run and context (`kind`, `gram`, `part` and four columns of figures), and the calibration curve."""

    entries: DataFrame | None
    parts: int = 1
    evidence: tuple[float, ...] = (0.0,)
    shares: tuple[float, ...] = (0.0,)
    prior: float = 0.0

    def part(self, number: int) -> ModelPart:
        found = self.entries.where(F.col("part") == number).drop("part").orderBy("gram").toPandas()
        return ModelPart(number, self.parts, *(Figures.of(found[found["kind"] == kind]) for kind in ("run", "context")))

    def score(self, total: float, characters: float) -> float:
        """The share of toxic texts among those with such evidence; the overall share for texts without letters."""
        if not characters:
            return self.prior
        evidence = total / characters
        share = np.interp(evidence, self.evidence, self.shares)
        return float((1 - _SLOPE) * share + _SLOPE / (1 + np.exp(-np.clip(20 * evidence, -50, 50))))


@dataclass
class Figures:
    """Rows of figures in the order of their keys."""

    keys: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, rows: pd.DataFrame) -> Figures:
        """The last row, of zeros, stands for all keys that are missing."""
        keys = np.append(rows["gram"].to_numpy(np.int64).view(np.uint64), np.uint64(2**64 - 1))
        order = np.argsort(keys)
        return cls(keys[order], np.vstack([rows[_FIGURES].to_numpy(np.float32), np.zeros((1, len(_FIGURES)), np.float32)])[order])

    def look_up(self, keys: np.ndarray) -> np.ndarray:
        at = np.searchsorted(self.keys, keys)
        return self.values[np.where(self.keys[at] == keys, at, -1)].astype(np.float64)


@dataclass
class ModelPart:
    """The counts of all runs whose contexts fall into one part."""

    number: int
    parts: int
    runs: Figures
    contexts: Figures

    def evidence(self, text: str | None, own: int | None = None) -> tuple[float, int]:
        """Summed log-ratios of the part's runs in a text, and their number; without the text's own counts in class `own`."""
        packed, counts = grams(letters(text))
        if self.parts > 1:
            here = _part(packed >> np.uint64(16), self.parts) == self.number
            packed, counts = packed[here], counts[here]
        if not len(packed):
            return 0.0, 0
        seen, shared = np.split(self.runs.look_up(packed)[:, :3], [2], axis=1)
        starts = np.flatnonzero(np.diff(packed >> np.uint64(16), prepend=np.uint64(2**64 - 1)))
        totals, kinds = np.split(self.contexts.look_up(packed[starts] >> np.uint64(16)), 2, axis=1)
        if own is not None:
            kinds[:, own] -= np.add.reduceat((seen[:, own] == counts).astype(float), starts)
            totals[:, own] -= np.add.reduceat(counts, starts)
            seen[:, own] -= counts
        # A class that never saw the context leaves all to the shared part, which cancels out where no class saw the run.
        left = np.where(totals > 0, DISCOUNT * kinds / np.maximum(totals, 1), 1.0)
        sizes = np.diff(np.append(starts, len(packed)))
        left, totals = np.repeat(left, sizes, axis=0), np.repeat(totals, sizes, axis=0)
        likely = np.maximum(seen - DISCOUNT, 0) / np.maximum(totals, 1) + left * np.where(shared > 0, shared, 1.0)
        return float((np.log(likely[:, 1] / likely[:, 0]) * counts).sum()), int(counts.sum())


def _part(context, parts: int):
    """The part that holds a context and its runs; for arrays and columns."""
    return context % 65_521 % parts


def _count(labelled: DataFrame) -> DataFrame:
    """How often toxic and ordinary texts hold each run of four characters: `run`, `toxic`, `ordinary`."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            found = [grams(letters(text)) for text in batch.column("text").to_pylist()]
            if not found:
                continue
            toxic = np.repeat(batch.column("toxic").to_numpy(), [len(packed) for packed, _ in found]) == 1
            runs, at = np.unique(np.concatenate([packed for packed, _ in found]), return_inverse=True)
            counts = np.concatenate([counts for _, counts in found])
            by_class = [np.bincount(at, counts * own, len(runs)).astype(np.int64) for own in (toxic, ~toxic)]
            yield {"run": runs.view(np.int64), "toxic": by_class[0], "ordinary": by_class[1]}

    counted = map_batches(labelled.select("text", "toxic"), "run bigint, toxic bigint, ordinary bigint", rows)
    return counted.groupBy("run").agg(F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary"))


def _last(length: int) -> Column:
    """The last `length` characters of `run`."""
    return F.col("run").bitwiseAND((1 << 16 * length) - 1)


def _shared_probabilities(runs: DataFrame) -> DataFrame:
    """Kneser-Ney probability of the last of three characters after the other two, from both classes: `run`, `shared`."""
    levels = {ORDER: runs.select("run")}
    for length in range(ORDER - 1, 0, -1):
        levels[length] = stored(levels[length + 1].groupBy(_last(length).alias("run")).agg(F.count("*").alias("n")), "shorter-runs")
    # A context is followed by 65,536 characters at most.
    after = Window.partitionBy(F.shiftrightunsigned("run", 16))
    shared = levels[1].select("run", (F.col("n") / F.sum("n").over(after)).alias("shared"))
    for length in range(2, ORDER):
        total, kinds = F.sum("n").over(after), F.count("*").over(after)
        weighed = levels[length].select("run", _last(length - 1).alias("rest"), ((F.col("n") - DISCOUNT) / total).alias("own"), (DISCOUNT * kinds / total).alias("left"))
        shared = weighed.join(shared.toDF("rest", "shared"), "rest").select("run", (F.col("own") + F.col("left") * F.col("shared")).alias("shared"))
    return shared


def _figures(runs: DataFrame) -> DataFrame:
    """The model's entries from the counted runs.

    A run has its counts in ordinary and toxic texts and its shared
    probability; a context has the counts of all runs that begin with it, and
    the number of different ones, by class.
    """
    counts = [F.col("ordinary"), F.col("toxic")]
    shared = runs.withColumn("rest", _last(ORDER - 1)).join(_shared_probabilities(runs).toDF("rest", "shared"), "rest")
    contexts = runs.groupBy(F.shiftrightunsigned("run", 16).alias("run")).agg(
        *(total.alias(name) for name, total in zip(_FIGURES, [*map(F.sum, counts), *(F.count_if(n > 0) for n in counts)]))
    )
    values = [*counts, F.col("shared"), F.lit(0)]
    by_run = shared.select(F.lit("run").alias("kind"), F.col("run").alias("gram"), *(v.cast("float").alias(name) for name, v in zip(_FIGURES, values)))
    return by_run.union(contexts.select(F.lit("context"), "run", *(F.col(name).cast("float") for name in _FIGURES)))


def fit_toxicity(documents: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learn from all documents (`doc_id`, `text`) that `labels` (`doc_id`, `toxic`, 0 or 1) marks.

    An id labelled twice counts as toxic if one label says so; null labels do
    not count. Without labels every text scores 0.
    """
    marked = labels.where(F.col("doc_id").isNotNull() & F.col("toxic").isin(0, 1)).groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    # Joined once, and alike at every size: labels are too many to broadcast.
    labelled = stored(documents.select("doc_id", "text").where("text is not null").join(marked.hint("merge"), "doc_id").drop("doc_id"), "labelled")
    entries = stored(_figures(stored(_count(labelled), "runs")), "toxicity-model")
    parts = max(1, -(-entries.count() // PART_ENTRIES))
    context = F.when(F.col("kind") == "run", F.shiftrightunsigned("gram", 16)).otherwise(F.col("gram"))
    model = ToxicityModel(entries.withColumn("part", _part(context, parts)), parts)

    judged = _with_evidence(labelled, model, own="toxic").where("`text characters` > 0")
    place = F.floor(F.col("text evidence") / F.col("text characters") / _STEP).alias("place")
    bins = judged.groupBy(place).agg(F.sum("toxic").alias("toxic"), F.count("*").alias("n")).orderBy("place").toPandas()
    if len(bins):
        model.prior = float(bins["toxic"].sum() / bins["n"].sum())
        model.evidence, model.shares = rising_shares(bins["place"].to_numpy(float) * _STEP, bins["toxic"].to_numpy(float), bins["n"].to_numpy(float))
    return model


def rising_shares(at: np.ndarray, toxic: np.ndarray, count: np.ndarray) -> tuple[tuple[float, ...], tuple[float, ...]]:
    """The closest curve of shares that never falls: neighbours out of order are pooled. Points and shares.

    Every pool counts one more text, of the overall share, so that a few texts give no certainty.
    """
    prior = toxic.sum() / count.sum()
    pools: list[tuple[float, float, float, float]] = []  # first and last point, toxic texts, all texts
    for pool in zip(at.tolist(), (at + _STEP).tolist(), toxic.tolist(), count.tolist()):
        while pools and pools[-1][2] * pool[3] >= pool[2] * pools[-1][3]:
            first, _, positive, n = pools.pop()
            pool = (first, pool[1], positive + pool[2], n + pool[3])
        pools.append(pool)
    shares = np.maximum.accumulate([(positive + prior) / (n + 1) for _, _, positive, n in pools])
    return tuple(x for pool in pools for x in pool[:2]), tuple(np.repeat(shares, 2).tolist())


def _with_evidence(documents: DataFrame, model: ToxicityModel, own: str | None = None) -> DataFrame:
    """Add `text evidence` and `text characters`, over all parts of the model; `own` names the column of each text's class in it."""
    context = documents.sparkSession.sparkContext
    added = "`text evidence` double, `text characters` bigint"

    def adding(part: Broadcast) -> Callable[[pa.RecordBatch], dict]:
        def compute(batch: pa.RecordBatch) -> dict:
            classes = batch.column(own).to_pylist() if own else [None] * batch.num_rows
            found = [part.value.evidence(*row) for row in zip(batch.column("text").to_pylist(), classes)]
            return dict(zip(("text evidence", "text characters"), zip(*found) if found else ((), ())))

        return compute

    if model.parts == 1:
        return add_columns(documents, added, adding(context.broadcast(model.part(0))))
    rows = stored(documents.withColumn("text row", F.monotonically_increasing_id()), "texts")
    passes = []
    for number in range(model.parts):
        part = context.broadcast(model.part(number))
        passes.append(stored(add_columns(rows.select("text row", "text", *filter(None, [own])), added, adding(part)).select("text row", "text evidence", "text characters"), "evidence"))
        part.unpersist()
    total = reduce(DataFrame.union, passes).groupBy("text row").agg(
        F.sum("text evidence").alias("text evidence"), F.sum("text characters").alias("text characters")
    )
    return rows.join(total, "text row").drop("text row")


def score_toxicity(documents: DataFrame, model: ToxicityModel, into: str = "score") -> DataFrame:
    """Add a score (0 to 1, higher is more toxic) to every row, from its whole `text` alone.

    Null texts and those without letters get the overall share of toxic texts.
    Other columns stay; one named like the new column is replaced.
    """
    decider = ToxicityModel(None, evidence=model.evidence, shares=model.shares, prior=model.prior)

    def compute(batch: pa.RecordBatch) -> dict:
        return {into: [decider.score(*row) for row in zip(*(batch.column(name).to_pylist() for name in ("text evidence", "text characters")))]}

    scored = add_columns(_with_evidence(documents, model), StructType([StructField(into, DoubleType())]), compute)
    return scored.drop("text evidence", "text characters")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of all documents, learnt from the labelled ones outside a held-out third."""
    documents = read(spark, data_dir, "documents").select("doc_id", "text")
    labels = read(spark, data_dir, "labels").where(~held_out("doc_id", 3, 1))
    return score_toxicity(documents, fit_toxicity(documents, labels)).select(
        "doc_id", held_out("doc_id", 3, 1).alias("held_out"), "score", (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted")
    )
