"""Model columns: vectors stay with their rows whatever the partitioning or batch size."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from payscope.functions import udfs
from payscope.functions.models import EchoGenerator, HashingEncoder, LexiconClassifier


def test_embedding_laws(spark):
    enc = HashingEncoder()
    texts = [f"{1000 + i % 37} {i % 11}.5 food US mobile" for i in range(3000)] + ["", "   ", "Ünïcode 中文 🙂"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id long, text string")
    a = {r["id"]: r["v"] for r in df.repartition(7).select("id", udfs.embed("text", enc).alias("v")).collect()}
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "97")
    try:
        b = {r["id"]: r["v"] for r in df.coalesce(1).select("id", udfs.embed("text", enc, batch_size=13).alias("v")).collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    local = enc.encode(texts)
    for i, t in enumerate(texts):
        assert a[i] == b[i]
        assert np.array_equal(np.asarray(a[i], dtype=np.float32), local[i])
        assert len(a[i]) == 384 and all(np.isfinite(a[i]))
    assert texts[0] == texts[407] and a[0] == a[407]


def test_generation_is_seeded_and_classification_is_stable(spark):
    # Made-up prompts for the stand-in generator.
    prompts = [(i, f"P{i % 3}: Here are similar past fraud examples: a; b. Is this suspicious? Why?") for i in range(50)]
    df = spark.createDataFrame(prompts, "query_id long, prompt string")
    gen = EchoGenerator()
    one = {r[0]: r[1] for r in df.repartition(5).select("query_id", udfs.generate("prompt", "query_id", gen)).collect()}
    two = {r[0]: r[1] for r in df.coalesce(1).select("query_id", udfs.generate("prompt", "query_id", gen)).collect()}
    assert one == two and all(v.startswith(p) for (_, p), v in zip(prompts, [one[i] for i in range(50)]))
    c = df.select("prompt", udfs.classify("prompt", LexiconClassifier()).alias("c")).select("prompt", "c.*").collect()
    by_text = {}
    for r in c:
        assert 0.0 <= r["score"] <= 1.0 and r["label"] in ("POSITIVE", "NEGATIVE")
        assert by_text.setdefault(r["prompt"], (r["label"], r["score"])) == (r["label"], r["score"])


def test_onnx_encoder_mean_pools_over_the_mask():
    from types import SimpleNamespace

    from tokenizers import Tokenizer, models, pre_tokenizers

    from payscope.functions.models import OnnxEncoder, _OnnxModel

    vocab = {"[UNK]": 0, "[PAD]": 1, "food": 2, "us": 3, "mobile": 4}
    tok = Tokenizer(models.WordLevel(vocab=vocab, unk_token="[UNK]"))
    tok.pre_tokenizer = pre_tokenizers.Whitespace()
    table = np.random.default_rng(0).standard_normal((len(vocab), 6)).astype(np.float32)

    class FakeSession:
        """Stands in for an ONNX session: the hidden state is a lookup of each token id."""

        def get_inputs(self):
            return [SimpleNamespace(name="input_ids"), SimpleNamespace(name="attention_mask")]

        def run(self, _outputs, feed):
            return [table[feed["input_ids"]]]

    model = _OnnxModel(OnnxEncoder(model_dir="unused", dim=6, max_length=3), session=FakeSession(), tokenizer=tok)
    long_text = " ".join(["food", "us", "mobile"] * 4 + ["food"])  # 13 tokens: five windows of at most 3
    out = model.encode(["food us", "mobile", "", long_text])
    want0 = table[[2, 3]].mean(axis=0)
    assert np.allclose(out[0], want0 / np.linalg.norm(want0), atol=1e-6)
    assert np.allclose(out[1], table[4] / np.linalg.norm(table[4]), atol=1e-6)
    want3 = table[[2, 3, 4] * 4 + [2]].mean(axis=0)
    assert np.allclose(out[3], want3 / np.linalg.norm(want3), atol=1e-6)
    assert out.shape == (4, 6) and np.isfinite(out).all() and not out[2].any()


def test_embedding_an_empty_input(spark):
    df = spark.createDataFrame([], "id long, text string").repartition(3)
    assert df.select(udfs.embed("text", HashingEncoder()).alias("v")).count() == 0


def test_explain_queries_over_frames(spark):
    from payscope.operators import index as ix
    from payscope.plans.explain import explain_queries
    from payscope.sources.tables import read_table
    from tests.conftest import sf_dir

    data = sf_dir("odd")
    batches = read_table(spark, data, "embedding_batches")
    out = explain_queries(
        read_table(spark, data, "fraud_queries"),
        ix.valid_rows(batches).select("transaction_id", "embedding"),
        ix.id_to_text(batches),
    ).collect()
    assert out
    for r in out:
        assert r["justification"] and r["prompt"] not in r["justification"] and len(r["examples"]) <= 5
