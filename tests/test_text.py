"""Row text, amount printing, prompt rendering and clean-up against plain Python."""

from __future__ import annotations

import decimal
import math

import numpy as np
from pyspark.sql import functions as F

from payscope.functions.text import INLINE_TEMPLATE, LONG_TEMPLATE, render_prompt, strip_prompt, with_amount_text, with_row_text
from payscope.operators.clean import as_listed
from payscope.operators.generate import CATEGORIES


def python_plain(x: float) -> str:
    """Python's shortest repr, written without an exponent."""
    if math.isnan(x):
        return "nan"
    if math.isinf(x):
        return "inf" if x > 0 else "-inf"
    s = format(decimal.Decimal(repr(x)), "f")
    if "." not in s:
        s += ".0"
    head, tail = s.split(".")
    tail = tail.rstrip("0") or "0"
    return f"{head}.{tail}"


def test_amount_text_matches_python(spark):
    rng = np.random.default_rng(7)
    values = [10.0, 0.0001, 12500000.0, -56.7, 56.7, 0.0, -0.0, 1e16, 1e20, 1.25e-7, 0.1 + 0.2,
              2.82879384806159e17, 123456789012.5, 9999999.99, 1e-300, 1.7976931348623157e308,
              float("nan"), float("inf"), float("-inf"), 5e-324]
    values += list(np.round(rng.uniform(-1e4, 1e4, 300), 2))
    values += list(rng.uniform(0, 1, 100) * 10.0 ** rng.integers(-12, 22, 100))
    values += list(rng.standard_normal(100) * 1e6)
    df = spark.createDataFrame([(float(v),) for v in values], "v double")
    got = [r["s"] for r in with_amount_text(df, "v", "s").select("s").collect()]
    want = [python_plain(float(v)) for v in values]
    assert got == want


def test_row_text_skips_nulls_and_keeps_empty_fields(spark):
    rows = [
        (1234, 10.0, "food", None, "mobile"),
        (None, None, None, None, None),
        (7, 0.0001, "", "US", "tablet"),
        (8, 12500000.0, " Food", "DE", None),
    ]
    df = spark.createDataFrame(rows, "user_id int, amount double, category string, country string, device_type string")
    full = [r["text"] for r in with_row_text(df, True).collect()]
    short = [r["text"] for r in with_row_text(df, False).collect()]
    assert full == ["1234 10.0 food mobile", "", "7 0.0001  US tablet", "8 12500000.0  Food DE"]
    assert short == ["1234 10.0 food", "", "7 0.0001  US", "8 12500000.0  Food DE"]


def test_render_prompt_inserts_values_literally(spark):
    # Made-up query texts with braces, percent signs and quotes.
    cases = [('50% off {examples} "now"', "a; b"), ("", ""), (None, "x {transaction}"), ("é 中文 🙂", "")]
    df = spark.createDataFrame(cases, "t string, e string")
    got = [r[0] for r in df.select(render_prompt("t", "e")).collect()]
    want = [INLINE_TEMPLATE.format(transaction=t or "", examples=e or "") for t, e in cases]
    assert got == want
    long = [r[0] for r in df.select(render_prompt("t", "e", "long")).collect()]
    assert long == [LONG_TEMPLATE.format(transaction=t or "", examples=e or "") for t, e in cases]


def test_strip_prompt_matches_python(spark):
    p = 'A user just did "x". Is this suspicious? Why?'
    # Made-up model outputs: echoed prompts, outer tabs, newlines and other whitespace.
    outputs = [
        p + " Looks fine.",
        p + p + "\tTwice.\n",
        "\n\t " + p + "  inner  space \x1c　",
        p,
        None,
        "no prompt here",
        "aa" + p[:-1],
    ]
    df = spark.createDataFrame([(o, p) for o in outputs], "g string, p string")
    got = [r[0] for r in df.select(strip_prompt("g", "p")).collect()]
    want = [None if o is None else o.replace(p, "").strip() for o in outputs]
    assert got == want


def test_buckets_and_ranges(spark):
    from payscope.operators.explore import select_bucket, select_id_range

    ids = [-3, 0, 7, 10, 17, 20, 1_000_000]
    df = spark.createDataFrame([(i, 1, 1.0, "c", None, "US", "mobile", 0) for i in ids],
                               "transaction_id bigint, user_id int, amount double, category string, timestamp timestamp, "
                               "country string, device_type string, is_fraud int")
    assert sorted(r[0] for r in select_bucket(df, 7).collect()) == [-3, 7, 17]
    assert sum(select_bucket(df, b).count() for b in range(10)) == len(ids)
    assert sorted(r[0] for r in select_id_range(df, 0, 20).collect()) == [0, 7, 10, 17]
    assert select_id_range(df, 5, 5).count() == 0


def test_squared_distance_has_no_square_root(spark):
    from payscope.functions.vectors import squared_l2

    df = spark.createDataFrame([([0.0, 0.0], [3.0, 4.0])], "a array<float>, b array<float>")
    assert df.select(squared_l2("a", "b")).first()[0] == 25.0


def test_listed_values_are_cleaned_up_once(spark):
    """Not once for every value of the list."""
    assert str(as_listed("category", CATEGORIES)).lower().count("regexp_replace") == 1
    rows = spark.createDataFrame([("food",), (" FooD ",), ("fööd",), ("",), (None,)], "category string")
    assert [r[0] for r in rows.select(as_listed("category", CATEGORIES)).collect()] == ["food", "food", None, None, None]
