"""Collocations and vector codes against plain versions, toxicity by held-out accuracy. Small rows are made up for the tests."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from payscope.llm import collocations, toxicity, vector_codes
from tests.llm.test_corpus import documents, odd_documents, words


def plain_collocations(rows, least, reported):
    counts, total, out = defaultdict(Counter), Counter(), []
    for lang, text in rows:
        lang = lang or "und"
        lowered = re.sub("[A-Z]", lambda letter: letter[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", lowered):
            run = re.findall("[^ \t]+", piece)
            total[lang] += len(run)
            for size in (1, 2, 3):
                counts[lang].update(tuple(run[i : i + size]) for i in range(len(run) - size + 1))
    for lang, f in counts.items():
        phrases = [p for p in f if len(p) > 1 and f[p] >= least]
        longer = Counter()
        for p in phrases:
            if len(p) == 3:
                for part in (p[:2], p[1:]):
                    longer[part] = max(longer[part], f[p])
        ranked = []
        for p in phrases:
            if len(p) == 3 or 100 * longer[p] < 50 * f[p]:
                score, k = min((10**6 * f[p] ** 2 // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                ranked.append((-score, -f[p], " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i, p.decode(), -a, l, r, total[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(ranked)[:reported], 1)]
    return sorted(out)


def test_collocations_equal_a_plain_count(spark, monkeypatch):
    monkeypatch.setattr(collocations, "_BURST", 20)
    rng, common = random.Random(2), ["the", "of", "New", "York", "new", "is", "é", "日本", "a|b", "Σ"]
    texts = [(i, " ".join(rng.choices(common, weights=range(1, 11), k=60)) + rng.choice([". ", "\n", "\t", ",x"]), rng.choice(["en", "de", None])) for i in range(90)]
    texts += [(90, None, "en"), (91, "", None), (92, " ,;. ", "fr"), (5, "new york " * 30, "en"), (5, "new york " * 30, "en")]
    frame = spark.createDataFrame(texts, "doc_id int, text string, lang string").selectExpr("*", "'x' AS word", "1 AS n", "2 AS w0").repartition(3)
    got = sorted(map(tuple, collocations.collocations(frame, least=4, reported=40).collect()))
    assert got == plain_collocations([(lang, text) for _, text, lang in texts], 4, 40) and len(got) > 100
    assert collocations.collocations(frame.limit(0)).count() == 0


def test_a_trie_that_bursts_and_spills_keeps_every_count():
    rng = np.random.default_rng(1)
    trie, want, runs = collocations.PhraseTrie(3), Counter(), []
    for _ in range(30):
        parts = rng.zipf(1.3, (3, 3_000)) % 5_000
        phrases = parts[0] << 42 | parts[1] << 21 | parts[2]
        want.update(phrases.tolist())
        trie.add(*np.unique(phrases, return_counts=True))
        if len(trie) > 20_000:
            runs += trie.spill(10_000)
            assert len(trie) <= 10_000
    runs += trie.spill(0)
    assert len(trie) == 0 and all((np.diff(phrases) > 0).all() for phrases, _ in runs)
    got = Counter()
    for phrases, counts in runs:
        for phrase, count in zip(phrases.tolist(), counts.tolist()):
            got[phrase] += count
    assert got == want


def plain_codes(rows):
    kept = [(i, label, [math.floor(4096 * x) for x in v]) for i, v, label in rows if v is not None and all(x is not None and math.isfinite(x) for x in v)]
    wide = -(-max(len(v) for _, _, v in kept) // 8)
    kept = [(i, label, v + [0] * (8 * wide - len(v))) for i, label, v in kept]
    first = {}
    for i, _, v in sorted((row for row in kept if row[0] is not None), key=lambda row: (row[0], row[2])):
        first.setdefault(i, v)
    books = [[first[i][p * wide : (p + 1) * wide] for i in sorted(first)[:16]] for p in range(8)]

    def nearest(p, v):
        return min((sum((a - b) ** 2 for a, b in zip(entry, v[p * wide : (p + 1) * wide])), k) for k, entry in enumerate(books[p]))

    for _ in range(6):
        groups = defaultdict(list)
        for _, _, v in kept:
            for p in range(8):
                groups[p, nearest(p, v)[1]].append(v[p * wide : (p + 1) * wide])
        for (p, k), members in groups.items():
            books[p][k] = [sum(column) // len(members) for column in zip(*members)]
    digest = hashlib.sha256(",".join(str(x) for book in books for entry in book for x in entry).encode()).hexdigest()
    found = [(i, label, [nearest(p, v) for p in range(8)]) for i, label, v in kept]
    errors = Counter()
    for _, label, parts in found:
        errors[label] += sum(d for d, _ in parts)
    return [(i, "".join(f"{k:02x}" for _, k in parts), sum(d for d, _ in parts), errors[label], digest) for i, label, parts in found]


@pytest.mark.parametrize("largest", [1.0, 1e5])
def test_vector_codes_equal_plain_rounds(spark, largest):
    rng = np.random.default_rng(7)
    rows = [(i, (rng.integers(-3, 4, 20) * largest / 4).tolist(), int(i % 3) or None) for i in range(150)]
    rows += [(3, [0.5] * 20, 1), (3, [0.5] * 20, 1), (None, [0.25] * 20, 2), (-5, [1.0] * 17, 2), (200, None, 1), (201, [float("nan")] * 20, 1), (202, [None] * 20, 1)]
    vectors = vector_codes.usable_vectors(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int").repartition(4))
    got = vector_codes.coded_with_label_errors(vectors, vector_codes.fit_codes(vectors)).collect()
    assert sorted(map(tuple, got), key=repr) == sorted(plain_codes(rows), key=repr)
    empty = vectors.limit(0)
    assert vector_codes.coded_with_label_errors(empty, vector_codes.fit_codes(empty)).count() == 0


def toxic_texts(spark, n=160):
    """Made-up texts, a quarter of them with words that ordinary ones lack."""
    rng = random.Random(4)
    texts = [[*words(i, 40), *(rng.choices(["vilzu", "kromp", "zzurk"], k=12) if i % 4 == 0 else [])] for i in range(n)]
    for text in texts:
        rng.shuffle(text)
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(n)] + [(1, None), (None, 1)], "doc_id bigint, toxic int")
    return documents(spark, [" ".join(text) for text in texts]), labels


def test_toxicity_of_odd_texts_and_of_a_model_in_parts(spark, monkeypatch):
    docs, labels = toxic_texts(spark)
    model = toxicity.fit_toxicity(docs.where("doc_id < 120"), labels)
    odd = odd_documents(spark).selectExpr("*", "1 AS toxic", "'kept' AS gram").unionByName(docs.where("doc_id >= 120").selectExpr("*", "0 AS toxic", "'kept' AS gram"))
    whole = toxicity.score_toxicity(odd, model)
    assert whole.columns == [*odd.columns, "score"]
    rows = whole.orderBy("doc_id", "text").collect()
    assert len(rows) == 48 and all(0 <= row.score <= 1 and row.gram == "kept" for row in rows)
    assert {row.score for row in rows if not (row.text or "").strip()} == {model.prior}
    assert all((row.score >= toxicity.TOXIC_SCORE) == (row.doc_id % 4 == 0) for row in rows if row.doc_id and row.doc_id >= 120)
    monkeypatch.setattr(toxicity, "PART_ENTRIES", 700)
    split = toxicity.fit_toxicity(docs.where("doc_id < 120"), labels)
    assert split.parts > 1
    assert [row.score for row in toxicity.score_toxicity(odd, split).orderBy("doc_id", "text").collect()] == pytest.approx([row.score for row in rows])
    assert toxicity.score_toxicity(odd, toxicity.fit_toxicity(docs.limit(0), labels)).where("score >= 0.7").count() == 0
    assert toxicity.score_toxicity(odd.limit(0), model).count() == 0


def test_held_out_toxicity(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    truth = spark.read.parquet(f"{folder}/labels.parquet").join(spark.read.parquet(f"{folder}/documents.parquet").where("lang = 'en'"), "doc_id")
    rated = toxicity.document_toxicity(spark, folder).where("held_out").join(truth.select("doc_id", "toxic"), "doc_id").toPandas()
    assert rated.predicted[rated.toxic == 1].mean() > 0.85 and rated.predicted[rated.toxic == 0].mean() < 0.01
