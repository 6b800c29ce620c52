"""Classifiers trained on labelled texts."""

from __future__ import annotations

import numpy as np

from payscope.functions.models import LexiconClassifier
from payscope.operators import classifier as cf
from payscope.plans import train
from tests.conftest import sf_dir


def made_up_texts(n: int, seed: int) -> list[tuple[str, int]]:
    """Texts made up for the test: one in ten is labelled 1, gift cards far more often than others."""
    rng = np.random.default_rng(seed)
    rows = []
    for i in range(n):
        card = rng.random() < 0.15
        rows.append((f"{i} {'Gift card' if card else 'groceries'} {rng.choice(['US', 'DE', 'JP'])}", int(rng.random() < (0.6 if card else 0.02))))
    return rows


def test_trained_classifier_beats_the_word_list_and_its_scores_are_probabilities(spark):
    schema = "text string, label int"
    odd = [(None, 1), ("", 0), ("  ", 1), ("gift card", None), ("gift card", 7)]
    trained = cf.train_classifier(spark.createDataFrame(made_up_texts(4000, 1) + odd, schema))
    new = spark.createDataFrame(made_up_texts(2000, 2), schema).select(
        "*", cf.probability("text", trained).alias("chance"), (1 - cf.probability("text", LexiconClassifier())).alias("listed")
    ).toPandas()

    def loss(chance):
        return -np.log(np.where(new.label == 1, chance, 1 - chance)).mean()

    assert loss(new.chance) < 0.75 * loss(np.full(len(new), new.label.mean())) < loss(new.listed)
    cards = new.text.str.contains("Gift")
    for group in (cards, ~cards):
        assert abs(new.chance[group].mean() - new.label[group].mean()) < 0.08


def test_one_label_only_gives_its_smoothed_share(spark):
    for rows in ([], [("a b", 0), ("a c", 0)]):
        classifier = cf.train_classifier(spark.createDataFrame(rows, "text string, label int"))
        assert classifier.lexicon == ()
        chance = spark.createDataFrame([("a",), (None,)], "text string").select(cf.probability("text", classifier)).collect()
        assert all(abs(row[0] - 0.5 / (len(rows) + 1)) < 1e-12 for row in chance)


def test_payment_jobs(spark):
    data = sf_dir("sf0.01")
    scores = train.score_incoming_payments(spark, data).toPandas()
    assert scores["transaction_id"].is_unique and scores["fraud_probability"].between(0, 1).all()
    report = train.fraud_classifier_report(spark, data).toPandas().set_index("classifier")
    assert report.loc["trained", "log_loss"] < report.loc["word list", "log_loss"]
    assert report["texts"].nunique() == 1
