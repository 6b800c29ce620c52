"""Pair validation, cosine scoring and the distributed head training."""

from __future__ import annotations

import numpy as np

from payscope.functions.models import HashingEncoder, ProjectedEncoder
from payscope.operators import training as tr


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    a = rng.standard_normal((6, 5))
    b = rng.standard_normal((6, 5))
    y = rng.uniform(0, 1, 6)
    w = rng.standard_normal((3, 5))
    _loss, grad, _n = tr.loss_and_grad(w, a, b, y)
    eps = 1e-6
    num = np.zeros_like(w)
    for i in range(w.shape[0]):
        for j in range(w.shape[1]):
            wp, wm = w.copy(), w.copy()
            wp[i, j] += eps
            wm[i, j] -= eps
            num[i, j] = (tr.loss_and_grad(wp, a, b, y)[0] - tr.loss_and_grad(wm, a, b, y)[0]) / (2 * eps)
    assert np.allclose(grad, num, atol=1e-6)


def test_pairs_validation_and_scoring(spark):
    # Made-up pairs: nulls, soft, invalid and NaN labels, an empty text, equal texts.
    rows = [("a b", "a b", 1.0), ("a", "c", 0.0), (None, "x", 1.0), ("x", None, 1.0), ("x", "y", None),
            ("x", "y", 0.5), ("x", "y", -1.0), ("x", "y", 2.0), ("x", "y", float("nan")), ("", "y", 0.0)]
    df = spark.createDataFrame(rows, "text1 string, text2 string, label double")
    valid = tr.valid_pairs(df)
    assert valid.count() == 4
    reasons = sorted(r["reason"] for r in tr.quarantined_pairs(df).collect())
    assert reasons == ["bad_label", "bad_label", "bad_label", "null_label", "null_text1", "null_text2"]
    scored = {(r["text1"], r["text2"]): r for r in tr.score_pairs(valid).collect()}
    assert scored[("a b", "a b")]["cosine"] == 1.0
    assert scored[("", "y")]["cosine"] is None and scored[("", "y")]["sq_error"] is None
    swapped = tr.score_pairs(valid.selectExpr("text2 AS text1", "text1 AS text2", "label")).collect()
    assert sorted(r["cosine"] is None or round(r["cosine"], 12) for r in swapped) == sorted(
        r["cosine"] is None or round(r["cosine"], 12) for r in scored.values()
    )


def test_training_lowers_held_out_loss(spark):
    rng = np.random.default_rng(1)
    cats = ["food", "travel", "crypto", "jewelry"]
    rows = []
    for _ in range(400):
        c1, c2 = rng.choice(cats), rng.choice(cats)
        t1 = f"{rng.integers(1000, 9999)} {rng.integers(10, 999)}.5 {c1} US mobile"
        t2 = f"{rng.integers(1000, 9999)} {rng.integers(10, 999)}.5 {c2} UK desktop"
        rows.append((t1, t2, 1.0 if c1 == c2 else 0.0))
    pairs = spark.createDataFrame(rows, "text1 string, text2 string, label double")
    tuned, summary = tr.fine_tune(pairs)
    s = summary.first()
    assert s["holdout_loss_after"] < s["holdout_loss_before"]
    assert s["loss_after"] < s["loss_before"]
    assert isinstance(tuned, ProjectedEncoder)
    vecs = tuned.encode(["1234 56.7 food US mobile", "1234 56.7 food US mobile", ""])
    assert vecs.shape == (3, 384) and np.array_equal(vecs[0], vecs[1]) and not vecs[2].any()
    w, history = tr.train_pair_head(pairs, HashingEncoder(), dim_out=16)
    h = history.orderBy("epoch").collect()
    assert w.shape == (16, 384) and h[-1]["holdout_loss"] < h[0]["holdout_loss"]


def made_up_features(spark, pairs: int, parts: int):
    """Random vectors in pairs, made up for the test; those labelled 1 share their first half."""
    rng = np.random.default_rng(5)
    rows = []
    for i in range(pairs):
        a, b = rng.standard_normal((2, 8))
        if i % 2:
            b[:4] = a[:4]
        rows.append((float(i % 2), a.tolist(), b.tolist(), i % 10 < 2))
    rows.append((1.0, [0.0] * 8, [0.0] * 8, False))  # no direction, hence no cosine
    frame = spark.createDataFrame(rows, "label double, a array<float>, b array<float>, holdout boolean")
    return tr.cut_lineage(frame.repartition(parts))


def test_partitions_learn_together_and_repeatably(spark):
    features = made_up_features(spark, 600, 6)
    w, history = tr.train_head(features, 8, 8, epochs=6, lr=0.02, init="identity", batch=16)
    assert [(h["train_pairs"], h["holdout_pairs"]) for h in history] == [(480, 120)] * 7
    assert history[-1]["holdout_loss"] < 0.8 * history[0]["holdout_loss"]
    again, same = tr.train_head(features, 8, 8, epochs=6, lr=0.02, init="identity", batch=16)
    assert np.array_equal(w, again) and history == same


def test_one_pass_averages_partitions_by_their_pairs(spark):
    features = made_up_features(spark, 90, 3)
    start = tr.AdamState(np.stack([np.eye(8), np.zeros((8, 8)), np.zeros((8, 8))]))
    averaged, _totals = tr._epoch(features, start, 0.01, 1000, 7)
    expected, pairs = np.zeros((3, 8, 8)), 0
    for part in features.rdd.glom().collect():
        rows = [r for r in part if not r.holdout]
        a, b, y = (np.array([r[side] for r in rows]) for side in ("a", "b", "label"))
        own = tr.AdamState(start.arrays.copy())
        _loss, grad, n = tr.loss_and_grad(own.arrays[0], a, b, y)
        own.step(grad / n, 0.01)
        expected, pairs = expected + n * own.arrays, pairs + n
    assert np.allclose(averaged.arrays, expected / pairs) and averaged.steps == 1


def test_a_pass_takes_few_jobs(spark):
    features = made_up_features(spark, 50, 4)
    spark.sparkContext.setJobGroup("one pass", "one pass over the pairs")
    tr.train_head(features, 8, 8, epochs=0)
    spark.sparkContext.setJobGroup("", "")
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("one pass")) <= 2


def test_training_without_pairs_keeps_the_first_weights(spark):
    nothing = made_up_features(spark, 10, 1).where("label > 1")
    w, history = tr.train_head(nothing, 8, 8, epochs=2, init="identity")
    assert np.array_equal(w, np.eye(8)) and history[-1]["train_pairs"] == 0 and history[-1]["holdout_loss"] is None
    tuned, summary = tr.fine_tune(spark.createDataFrame([], "text1 string, text2 string, label double"), epochs=1)
    assert summary.first()["samples"] == 0 and tuned.encode(["a b"]).any()
