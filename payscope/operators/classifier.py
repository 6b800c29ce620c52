"""Text classifiers learned from labelled texts, with scores that are probabilities.

A logistic model over word counts is trained across partitions. A tenth of the
texts then calibrates its scores. What comes out is a plain table of word
weights that classifies texts anywhere.
"""

from __future__ import annotations

import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer, RegexTokenizer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payscope.functions import udfs
from payscope.functions.models import LexiconClassifier
from payscope.session import cut_lineage

MAX_WORDS = 50_000  # the classifier's size: its most frequent words
_WORD = r"[\p{L}\p{N}_]+"


def tenth(text: str = "text", seed: int = 42):
    """Which of ten parts a text is in, the same for equal texts."""
    return F.pmod(F.xxhash64(text, F.lit(seed)), F.lit(10))


def train_classifier(labelled: DataFrame, labels: tuple[str, str] = ("NEGATIVE", "POSITIVE"), max_words: int = MAX_WORDS,
                     penalty: float = 1e-4) -> LexiconClassifier:
    """A classifier of texts from rows with `text` and `label` (0 or 1).

    Rows without a word or with another label are left out. Where the rest hold
    one label only, or none, every text gets the share of 1s, smoothed.
    """
    rows = labelled.where(F.col("text").rlike(_WORD) & F.col("label").isin(0, 1)).select("text", F.col("label").cast("double").alias("label"))
    words = RegexTokenizer(inputCol="text", outputCol="words", pattern=_WORD, gaps=False).transform(rows)
    words = cut_lineage(words.select("label", "words", (tenth() == 9).alias("calibrates")))
    counts = {(r.calibrates, r.label): r.n for r in words.groupBy("calibrates", "label").agg(F.count("*").alias("n")).collect()}
    ones, zeros = (sum(counts.get((part, label), 0) for part in (False, True)) for label in (1.0, 0.0))
    if not (counts.get((False, 1.0)) and counts.get((False, 0.0))):
        return LexiconClassifier((), math.log((ones + 0.5) / (zeros + 0.5)), labels)

    vocabulary = CountVectorizer(inputCol="words", outputCol="features", vocabSize=max_words).fit(words.where("not calibrates"))
    counted = vocabulary.transform(words)
    model = LogisticRegression(regParam=penalty, maxIter=50, standardization=False).fit(counted.where("not calibrates"))
    slope, shift = 1.0, 0.0
    if counts.get((True, 1.0)) and counts.get((True, 0.0)):
        margin = vector_to_array("rawPrediction")[1]
        margins = model.transform(counted.where("calibrates")).select("label", array_to_vector(F.array(margin)).alias("features"))
        scale = LogisticRegression(maxIter=50).fit(margins)
        # A negative slope would turn the ranking round: the words then tell nothing, and the share of 1s is left.
        slope = max(float(scale.coefficients[0]), 0.0)
        shift = scale.intercept if slope else math.log(ones / zeros)
    weights = tuple((word, slope * float(weight)) for word, weight in zip(vocabulary.vocabulary, model.coefficients) if slope * weight)
    return LexiconClassifier(weights, slope * model.intercept + shift, labels)


def probability(text: str, classifier: LexiconClassifier):
    """The probability of the classifier's second label."""
    found = udfs.classify(text, classifier)
    return F.when(found["label"] == classifier.labels[1], found["score"]).otherwise(1 - found["score"])


def log_loss(chance, label):
    """What a probability costs when `label` (0 or 1) comes true: the less, the better."""
    sure = F.least(F.greatest(chance, F.lit(1e-15)), F.lit(1 - 1e-15))
    return -F.log(F.when(F.col(label) == 1, sure).otherwise(1 - sure))
