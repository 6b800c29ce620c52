"""A text generator learned from the service's own answers.

Which word follows which two words is counted over all logged answers, once for
all prompts and once for the prompts that name each payment category. The
generator then writes word by word.
"""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payscope.functions.text import strip_outer_whitespace
from payscope.operators.generate import CATEGORIES

MAX_STEPS = 500_000  # the generator's size: its most frequent (context, word) entries
MIN_SEEN = 20  # words that must have followed a context under one category before it counts by itself

_EDGE = "\n"  # before the first and after the last word; no word holds a line break
_TOPIC = "(?i)(" + "|".join(CATEGORIES) + ")"


def next_words(answers: DataFrame) -> DataFrame:
    """How often each word follows a context: `topic`, `context`, `word`, `n`.

    `answers` has `prompt` and `response`; null and blank responses are left
    out. Contexts are the last two words and the last word alone. `topic` is the
    first payment category that the prompt names; every answer also counts under
    the empty topic.
    """
    text = strip_outer_whitespace("response")
    words = F.concat(F.array(F.lit(_EDGE), F.lit(_EDGE)), F.split(text, r"\s+"), F.array(F.lit(_EDGE)))
    topic = F.lower(F.regexp_extract(F.coalesce("prompt", F.lit("")), _TOPIC, 1))
    step = F.explode(F.flatten(F.transform(
        F.sequence(F.lit(3), F.size("words")),
        lambda at: F.array(*(
            F.struct(F.slice("words", at - size, size).alias("context"), F.element_at("words", at.cast("int")).alias("word"))
            for size in (2, 1)
        )),
    )))
    return (
        answers.where(text != "")
        .select(F.array_distinct(F.array(F.lit(""), topic)).alias("topics"), words.alias("words"))
        .select("topics", step.alias("step"))
        .select(F.explode("topics").alias("topic"), "step.context", "step.word")
        .groupBy("topic", "context", "word")
        .agg(F.count("*").alias("n"))
    )


@dataclass(frozen=True)
class AnswerWriter:
    """Writes answers word by word, each drawn from the words that followed the last two in logged answers."""

    steps: tuple = field(repr=False)  # (topic, context, word, count)
    digest: str

    @classmethod
    def learn(cls, answers: DataFrame, max_steps: int = MAX_STEPS) -> AnswerWriter:
        """Count over all answers and keep the `max_steps` most frequent entries."""
        kept = next_words(answers).orderBy(F.desc("n"), "topic", "context", "word").limit(max_steps)
        steps = tuple(sorted((row.topic, tuple(row.context), row.word, row.n) for row in kept.collect()))
        return cls(steps, hashlib.sha256(repr(steps).encode()).hexdigest())

    def cache_key(self):
        return ("answer-writer", self.digest)

    def build(self) -> _Sampler:
        return _Sampler(self.steps)


class _Sampler:
    def __init__(self, steps: tuple):
        followers = defaultdict(list)
        for topic, context, word, n in steps:
            followers[topic, context].append((word, n))
        self._followers = {
            key: ([word for word, _ in found], np.log([n for _, n in found]))
            for key, found in followers.items()
            if not key[0] or sum(n for _, n in found) >= MIN_SEEN
        }

    def generate(self, prompts, seeds, max_new_tokens: int = 100, temperature: float = 0.7, do_sample: bool = True) -> list[str]:
        """Each prompt with at most `max_new_tokens` words after it.

        Counts are raised to 1 / `temperature`: low ones keep to the usual
        words, high ones spread. Without sampling, or at zero, the most frequent
        word always follows.
        """
        texts = []
        for prompt, seed in zip(prompts, seeds):
            named = re.search(_TOPIC, prompt or "")
            topic = named[1].lower() if named else ""
            rng = np.random.default_rng([int(part) % (1 << 64) for part in seed])
            words = [_EDGE, _EDGE]
            while len(words) < max_new_tokens + 2 and (found := self._after(topic, words)):
                choices, logs = found
                if do_sample and temperature > 0:
                    odds = np.exp((logs - logs.max()) / temperature)
                    word = choices[int(rng.choice(len(choices), p=odds / odds.sum()))]
                else:
                    word = choices[int(np.argmax(logs))]
                if word == _EDGE:
                    break
                words.append(word)
            texts.append(" ".join([prompt or "", *words[2:]]))
        return texts

    def _after(self, topic: str, words: list[str]):
        for key in ((topic, tuple(words[-2:])), ("", tuple(words[-2:])), ("", tuple(words[-1:]))):
            if key in self._followers:
                return self._followers[key]
        return None
