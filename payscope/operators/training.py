"""Labelled pairs, cosine scoring and encoder fine-tuning across the cluster.

The objective is the cosine-similarity loss: the mean of
``(cosine(f(text1), f(text2)) - label)^2``. Training keeps the base encoder
frozen and learns a linear map ``W`` on top of its vectors:

* the pairs are spread evenly and shuffled once; features (both texts' base
  vectors) are computed with the Arrow UDF and checkpointed to the shared folder;
* every epoch, each partition starts from the shared weights and takes an Adam
  step for each small batch of its pairs in ``mapInPandas``;
* what the partitions learned is averaged by their numbers of pairs, in slices
  of the model, so that the driver and each task hold a few copies of the model
  and never data of all pairs.

A lost task is simply run again: it gives the same weights, since the order of
the pairs and of the sums is fixed.

Pairs are split into training and held-out rows by a hash of the unordered
text pair, so a pair and its swapped copy never straddle the split.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payscope.functions import udfs
from payscope.functions.models import HashingEncoder, ProjectedEncoder
from payscope.schemas import TUNED_ENCODER
from payscope.session import cut_lineage, ship_package

NULL_TEXT1 = "null_text1"
NULL_TEXT2 = "null_text2"
NULL_LABEL = "null_label"
BAD_LABEL = "bad_label"


def pair_problem():
    label = F.col("label").cast("double")
    return (
        F.when(F.col("text1").isNull(), F.lit(NULL_TEXT1))
        .when(F.col("text2").isNull(), F.lit(NULL_TEXT2))
        .when(label.isNull(), F.lit(NULL_LABEL))
        .when(F.isnan(label) | (label < 0) | (label > 1), F.lit(BAD_LABEL))
        .otherwise(F.lit(None).cast("string"))
    )


def valid_pairs(pairs: DataFrame) -> DataFrame:
    """Usable pairs (both texts present, label finite in [0, 1]) with the label as double."""
    return pairs.where(pair_problem().isNull()).select("text1", "text2", F.col("label").cast("double").alias("label"))


def quarantined_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.withColumn("reason", pair_problem()).where(F.col("reason").isNotNull())


def score_pairs(pairs: DataFrame, encoder=HashingEncoder()) -> DataFrame:
    """Cosine of each valid pair's vectors and its squared error against the label."""
    cos = udfs.pair_cosine("text1", "text2", encoder)
    return pairs.withColumn("cosine", cos).withColumn("sq_error", F.pow(F.col("cosine") - F.col("label"), 2))


def loss_summary(scored: DataFrame) -> DataFrame:
    return scored.agg(
        F.count(F.lit(1)).alias("pairs"),
        F.count("cosine").alias("scored"),
        F.avg("sq_error").alias("mean_loss"),
    )


# ---------------------------------------------------------------- gradients


def loss_and_grad(w: np.ndarray, a: np.ndarray, b: np.ndarray, y: np.ndarray):
    """Sum of squared cosine errors of pairs (a_i, b_i) under ``W`` and its gradient.

    Pairs whose projected vectors have zero length have no cosine and are left
    out. Returns (loss sum, gradient, pairs counted).
    """
    u = a @ w.T
    v = b @ w.T
    nu = np.sqrt(np.einsum("ij,ij->i", u, u))
    nv = np.sqrt(np.einsum("ij,ij->i", v, v))
    ok = (nu > 0) & (nv > 0)
    if not ok.any():
        return 0.0, np.zeros_like(w), 0
    u, v, nu, nv, a, b, y = u[ok], v[ok], nu[ok], nv[ok], a[ok], b[ok], y[ok]
    cos = np.einsum("ij,ij->i", u, v) / (nu * nv)
    r = cos - y
    scale = (2.0 * r)[:, None]
    du = v / (nu * nv)[:, None] - cos[:, None] * u / (nu * nu)[:, None]
    dv = u / (nu * nv)[:, None] - cos[:, None] * v / (nv * nv)[:, None]
    grad = (scale * du).T @ a + (scale * dv).T @ b
    return float(np.sum(r * r)), grad, int(ok.sum())


def pair_loss(w: np.ndarray, a: np.ndarray, b: np.ndarray, y: np.ndarray) -> tuple[float, int]:
    """Sum of squared cosine errors under ``W``, and the number of pairs that have a cosine."""
    u, v = a @ w.T, b @ w.T
    lengths = np.sqrt(np.einsum("ij,ij->i", u, u) * np.einsum("ij,ij->i", v, v))
    ok = lengths > 0
    errors = np.einsum("ij,ij->i", u, v)[ok] / lengths[ok] - y[ok]
    return float(errors @ errors), int(ok.sum())


def pair_features(pairs: DataFrame, encoder=HashingEncoder(), holdout_tenths: int = 1, seed: int = 42) -> DataFrame:
    """Both texts' frozen vectors and a stable train/held-out flag, in random but repeatable order, checkpointed once."""
    key = F.xxhash64(F.least("text1", "text2"), F.greatest("text1", "text2"), F.lit(seed))
    shuffled = pairs.hint("rebalance").sortWithinPartitions(F.xxhash64("text1", "text2", "label", F.lit(seed)))
    feats = shuffled.select(
        "label",
        udfs.embed("text1", encoder).alias("a"),
        udfs.embed("text2", encoder).alias("b"),
        (F.pmod(key, F.lit(10)) < holdout_tenths).alias("holdout"),
    )
    return cut_lineage(feats)


_SLICES = "slice int, v array<double>"
_SLICE = 1 << 14  # values of the model that are summed together


@dataclass
class AdamState:
    """Weights with Adam's running means of gradients and of their squares, as one array, and the steps taken."""

    arrays: np.ndarray  # weights, means, means of squares
    steps: float = 0.0

    def step(self, grad: np.ndarray, rate: float) -> None:
        w, mean, square = self.arrays
        self.steps += 1
        mean += 0.1 * (grad - mean)
        square += 0.001 * (grad * grad - square)
        w -= rate * (mean / (1 - 0.9**self.steps)) / (np.sqrt(square / (1 - 0.999**self.steps)) + 1e-8)


def _epoch(features: DataFrame, state: AdamState, rate: float, batch: int, seed: int) -> tuple[AdamState, list[float]]:
    """The average of what each partition makes of `state` in one pass over its pairs.

    Also returns the loss and the number of the training pairs, then of the
    held-out ones, under the weights that the pass began with. With a `rate` of
    0 nothing is learned.
    """
    ship_package(features.sparkSession)
    shared = features.sparkSession.sparkContext.broadcast(state)
    shape = state.arrays.shape

    def learn(frames):
        start = shared.value
        own = AdamState(start.arrays.copy(), start.steps)
        order = np.random.default_rng(seed)
        totals = np.zeros(4)
        for pdf in frames:
            if pdf.empty:
                continue
            a, b = (np.stack(pdf.pop(side).to_numpy()) for side in ("a", "b"))  # floats, made doubles in small parts
            y, held_out = pdf["label"].to_numpy(np.float64), pdf["holdout"].to_numpy(bool)
            for place, rows in ((0, ~held_out), (2, held_out)):
                rows = np.flatnonzero(rows)
                for first in range(0, len(rows), 1024):
                    part = rows[first : first + 1024]
                    totals[place : place + 2] += pair_loss(start.arrays[0], a[part].astype(np.float64), b[part].astype(np.float64), y[part])
            training = order.permutation(np.flatnonzero(~held_out)) if rate else ()
            for first in range(0, len(training), batch):
                rows = training[first : first + batch]
                _loss, grad, n = loss_and_grad(own.arrays[0], a[rows].astype(np.float64), b[rows].astype(np.float64), y[rows])
                if n:
                    own.step(grad / n, rate)
        learned = np.append(own.arrays.ravel(), own.steps) * totals[1]
        values = np.concatenate([totals, learned]) if rate else totals
        slices = range(0, len(values), _SLICE)
        yield pd.DataFrame({"slice": slices, "v": [values[at : at + _SLICE] for at in slices]})

    def add(frames):
        sums: dict[int, np.ndarray] = {}
        for pdf in frames:
            for at, values in zip(pdf["slice"], pdf["v"]):
                sums[at] = sums[at] + values if at in sums else values
        yield pd.DataFrame({"slice": list(sums), "v": list(sums.values())})

    parts = features.mapInPandas(learn, _SLICES).withColumn("part", F.spark_partition_id())
    sums = parts.repartition("slice").sortWithinPartitions("slice", "part").drop("part").mapInPandas(add, _SLICES).toPandas()
    shared.unpersist()
    flat = np.concatenate([np.zeros(0), *sums.sort_values("slice")["v"]])
    totals = flat[:4] if len(flat) else np.zeros(4)
    if rate and totals[1]:
        learned = flat[4:] / totals[1]
        state = AdamState(learned[:-1].reshape(shape), float(learned[-1]))
    return state, totals.tolist()


def train_head(features: DataFrame, dim_in: int, dim_out: int, epochs: int = 8, lr: float = 0.005,
               init: str = "random", seed: int = 42, warmup_epochs: int = 0, batch: int = 64):
    """Adam on small batches; returns the weights of the lowest training loss and one history row per epoch.

    The learning rate rises linearly over the first ``warmup_epochs`` epochs.
    """
    if init == "identity":
        w = np.eye(dim_out, dim_in)
    else:
        w = np.random.default_rng(seed).normal(0.0, 1.0 / np.sqrt(dim_in), size=(dim_out, dim_in))
    state = AdamState(np.stack([w, np.zeros_like(w), np.zeros_like(w)]))
    history = []
    best = (math.inf, w)
    for epoch in range(epochs + 1):
        w = state.arrays[0]
        rate = lr * min(1.0, (epoch + 1) / (warmup_epochs + 1)) if epoch < epochs else 0.0  # the last pass only measures
        state, (loss, n, held_out_loss, held_out) = _epoch(features, state, rate, batch, seed + epoch)
        loss = loss / max(n, 1)
        best = min(best, (loss, w), key=lambda found: found[0])
        history.append({
            "epoch": epoch, "train_pairs": int(n), "train_loss": loss,
            "holdout_pairs": int(held_out), "holdout_loss": held_out_loss / held_out if held_out else None,
        })
    return best[1], history


HISTORY_SCHEMA = "epoch int, train_pairs bigint, train_loss double, holdout_pairs bigint, holdout_loss double"


def train_pair_head(pairs: DataFrame, encoder=HashingEncoder(), dim_out: int = 64, epochs: int = 8,
                    lr: float = 0.005, seed: int = 42):
    """Train a ``dim_out x dim`` similarity head on frozen vectors; returns (weights, history frame)."""
    feats = pair_features(pairs, encoder, seed=seed)
    w, history = train_head(feats, encoder.dim, dim_out, epochs, lr, "random", seed)
    spark = pairs.sparkSession
    return w, spark.createDataFrame([tuple(h.values()) for h in history], HISTORY_SCHEMA)


def fine_tune(pairs: DataFrame, base: HashingEncoder = HashingEncoder(), name: str = TUNED_ENCODER,
              epochs: int = 5, lr: float = 0.008, seed: int = 42, warmup_epochs: int = 1, holdout_tenths: int = 1):
    """Tune a full linear map on top of the base encoder, starting from the identity.

    Returns the tuned encoder (usable wherever an encoder is) and a one-row summary.
    """
    feats = pair_features(pairs, base, holdout_tenths, seed)
    w, history = train_head(feats, base.dim, base.dim, epochs, lr, "identity", seed, warmup_epochs)
    tuned = ProjectedEncoder.from_matrix(w, name=name, base=base)
    first, last = history[0], min(history, key=lambda epoch: epoch["train_loss"])
    summary = pairs.sparkSession.createDataFrame(
        [(name, base.name, first["train_pairs"], epochs, first["train_loss"], last["train_loss"],
          first["holdout_loss"], last["holdout_loss"])],
        "encoder string, base_encoder string, samples bigint, epochs int, loss_before double, loss_after double, "
        "holdout_loss_before double, holdout_loss_after double",
    )
    return tuned, summary


def save_weights(spark, w: np.ndarray, path: str) -> None:
    """Store a weight matrix as rows ``(row, weights)`` in a new folder."""
    spark.createDataFrame([(i, [float(x) for x in w[i]]) for i in range(w.shape[0])], "row int, weights array<double>") \
        .write.parquet(path)


# ------------------------------------------------ result statements in SQL

LOAD_LABELED_PAIRS_SQL = """
SELECT text1, text2, CAST(label AS DOUBLE) AS label FROM labeled_pairs
WHERE text1 IS NOT NULL AND text2 IS NOT NULL AND label IS NOT NULL
  AND CAST(label AS VARCHAR) NOT LIKE '%nan%' AND label BETWEEN 0 AND 1
"""
