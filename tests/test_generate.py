"""The seeded generator and placeholder vectors: domains, rates and partition independence."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from payscope.operators.generate import CATEGORIES, COUNTRIES, DEVICES, random_vectors, transactions_frame

END = dt.datetime(2026, 6, 30, tzinfo=dt.timezone.utc)


def test_distributions_at_a_million_rows(spark):
    n = 1_000_000
    df = transactions_frame(spark, n, start_id=5, end_time=END)
    s = df.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_distinct("transaction_id").alias("ids"),
        F.min("transaction_id").alias("lo"),
        F.max("transaction_id").alias("hi"),
        F.avg("amount").alias("mean"),
        F.avg("is_fraud").alias("fraud"),
        F.min("user_id").alias("umin"),
        F.max("user_id").alias("umax"),
        F.min("amount").alias("amin"),
        F.max("amount").alias("amax"),
        F.min("timestamp").alias("tmin"),
        F.max("timestamp").alias("tmax"),
        F.sum(F.when(F.round(F.col("amount"), 2) != F.col("amount"), 1).otherwise(0)).alias("bad_cents"),
    ).first()
    assert s["n"] == n and s["ids"] == n and s["lo"] == 5 and s["hi"] == n + 4
    assert abs(s["mean"] - 5005) / 5005 < 0.01
    assert abs(s["fraud"] - 0.005) < 0.0005
    assert s["umin"] >= 1000 and s["umax"] <= 9999
    assert s["amin"] >= 10 and s["amax"] <= 10000 and s["bad_cents"] == 0
    assert s["tmax"] <= END.replace(tzinfo=None) and s["tmin"] >= (END - dt.timedelta(days=366)).replace(tzinfo=None)
    for col, domain in (("category", CATEGORIES), ("country", COUNTRIES), ("device_type", DEVICES)):
        shares = {r[0]: r[1] / n for r in df.groupBy(col).count().collect()}
        assert set(shares) == set(domain)
        assert all(abs(v - 1 / len(domain)) < 0.005 for v in shares.values())
    assert df.where(F.greatest(*[F.col(c).isNull() for c in df.columns])).count() == 0


def test_same_rows_whatever_the_partitioning(spark):
    a = transactions_frame(spark, 20_000, end_time=END, batch_rows=1_000)
    b = transactions_frame(spark, 20_000, end_time=END, batch_rows=7_000).repartition(3)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_placeholder_vectors(spark):
    df = random_vectors(spark, 1000, 384, 42)
    elems = df.select(F.explode("embedding").alias("x"))
    s = elems.agg(F.avg("x"), F.min("x"), F.max("x"), F.count(F.lit(1))).first()
    assert s[3] == 1000 * 384 and 0 <= s[1] and s[2] < 1 and abs(s[0] - 0.5) < 0.01
    tenths = elems.groupBy(F.floor(F.col("x") * 10)).count().collect()
    assert len(tenths) == 10 and all(0.09 <= r[1] / s[3] <= 0.11 for r in tenths)
    again = random_vectors(spark, 1000, 384, 42).repartition(4)
    assert df.exceptAll(again).count() == 0
