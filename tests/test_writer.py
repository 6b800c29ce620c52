"""The generator learned from logged answers."""

from __future__ import annotations

from collections import Counter

import pytest

from payscope.operators.writer import AnswerWriter, next_words
from payscope.plans import explain
from tests.conftest import sf_dir

# Answers made up for these tests.
ANSWERS = (
    [("about food", "It looks routine.")] * 30
    + [("about food", "It looks odd.")] * 10
    + [("about Crypto", " It looks\nstolen. ")] * 25
    + [(None, "It looks routine."), ("about food", None), ("about food", "  ")]
)


@pytest.fixture(scope="module")
def answers(spark):
    return spark.createDataFrame(ANSWERS, "prompt string, response string")


@pytest.fixture(scope="module")
def writer(answers):
    return AnswerWriter.learn(answers).build()


def endings(writer, prompt, temperature, n=400):
    texts = writer.generate([prompt] * n, [(42, i) for i in range(n)], temperature=temperature)
    return Counter(text.removeprefix(prompt).split()[-1] for text in texts)


def test_counts_equal_brute_force(answers):
    expected = Counter()
    for prompt, response in ANSWERS:
        words = (response or "").split()
        if not words:
            continue
        padded = ["\n", "\n", *words, "\n"]
        topic = next((t for t in ("food", "crypto") if t in (prompt or "").lower()), "")
        for at in range(2, len(padded)):
            for known in {"", topic}:
                for size in (1, 2):
                    expected[known, tuple(padded[at - size : at]), padded[at]] += 1
    assert {(r.topic, tuple(r.context), r.word): r.n for r in next_words(answers).collect()} == expected


def test_temperature_spreads_the_words(writer):
    cold, warm, hot = (endings(writer, "", t) for t in (0.2, 1.0, 50.0))
    assert cold["routine."] > warm["routine."] > hot["routine."]
    assert set(endings(writer, "", 0)) == {"routine."}
    assert 0.3 < warm["stolen."] / 400 < 0.48 and min(hot.values()) > 80


def test_prompts_that_name_a_category_follow_its_answers(writer):
    assert set(endings(writer, "about crypto", 1.0)) == {"stolen."}
    assert "stolen." not in endings(writer, "about food", 1.0)


def test_same_seed_same_text_and_length_bound(writer):
    prompts, seeds = ["about food"] * 20, [(1, i) for i in range(20)]
    assert writer.generate(prompts, seeds) == writer.generate(prompts, seeds)
    assert writer.generate([None, "x"], [(1, 1), (1, 2)], max_new_tokens=1) == [" It", "x It"]


def test_no_answers_give_no_words(spark):
    none = AnswerWriter.learn(spark.createDataFrame([], "prompt string, response string")).build()
    assert none.generate(["about food"], [(1, 1)]) == ["about food"]


def test_every_valid_query_gets_an_answer_in_logged_words(spark):
    data = sf_dir("sf0.01")
    found = explain.justify_like_logged_answers(spark, data).toPandas()
    assert len(found) and found["query_id"].is_unique
    log = explain.strip_prompt_job(spark, data).where("response is not null").toPandas()["response"]
    known = {word for text in log for word in text.split()}
    assert all(set(text.split()) <= known for text in found["justification"])
