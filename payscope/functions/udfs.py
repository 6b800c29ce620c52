"""Arrow-batched model columns: embedding, classification and generation.

Each function wraps a model spec in an iterator pandas UDF: Spark ships Arrow
batches to the Python worker, the model loads once per worker, and results
come back batch by batch aligned with their rows.
"""

from __future__ import annotations

from typing import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from payscope.functions.models import load
from payscope.session import ship_package


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def embed(text: Column | str, encoder, batch_size: int = 256) -> Column:
    """``array<float>`` vector of each text; null texts encode as empty text.

    An Arrow UDF: the encoder's output matrix becomes the list array's value
    buffer directly, with no per-row Python objects on the way back.
    """
    ship_package()

    @F.arrow_udf(T.ArrayType(T.FloatType()))
    def _embed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = load(encoder)
        for arr in batches:
            texts = [t if t is not None else "" for t in arr.to_pylist()]
            parts = [model.encode(texts[i:i + batch_size]) for i in range(0, len(texts), batch_size)]
            mat = np.concatenate(parts) if parts else np.zeros((0, getattr(model, "dim", 0)), dtype=np.float32)
            n, d = mat.shape if mat.ndim == 2 else (0, 0)
            offsets = pa.array(np.arange(0, (n + 1) * d, d if d else 1, dtype=np.int32)[: n + 1])
            yield pa.ListArray.from_arrays(offsets, pa.array(np.ascontiguousarray(mat, dtype=np.float32).ravel()))

    return _embed(_col(text))


def pair_cosine(text1: Column | str, text2: Column | str, encoder) -> Column:
    """Cosine similarity of two texts' vectors; null when either vector is all zeros."""
    ship_package()

    @F.pandas_udf(T.DoubleType())
    def _cos(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        model = load(encoder)
        for a, b in batches:
            va = model.encode(a.where(a.notna(), "").tolist()).astype(np.float64)
            vb = model.encode(b.where(b.notna(), "").tolist()).astype(np.float64)
            na = np.sqrt(np.einsum("ij,ij->i", va, va))
            nb = np.sqrt(np.einsum("ij,ij->i", vb, vb))
            dot = np.einsum("ij,ij->i", va, vb)
            with np.errstate(invalid="ignore", divide="ignore"):
                cos = np.clip(dot / (na * nb), -1.0, 1.0)
            cos = np.where(np.all(va == vb, axis=1) & (na > 0), 1.0, cos)
            cos = np.where((na == 0) | (nb == 0), np.nan, cos)
            yield pd.Series(cos, index=a.index).where(~np.isnan(cos), None)

    return _cos(_col(text1), _col(text2))


CLASSIFICATION = T.StructType([T.StructField("label", T.StringType()), T.StructField("score", T.DoubleType())])


def classify(text: Column | str, classifier) -> Column:
    """``struct<label, score>`` from the classifier, labels passed through unchanged."""
    ship_package()

    @F.pandas_udf(CLASSIFICATION)
    def _classify(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        model = load(classifier)
        for s in batches:
            labels, scores = model.classify(s.where(s.notna(), "").tolist())
            yield pd.DataFrame({"label": labels, "score": scores}, index=s.index)

    return _classify(_col(text))


def generate(prompt: Column | str, key: Column | str, generator, seed: int = 42, max_new_tokens: int = 100,
             temperature: float = 0.7, do_sample: bool = True) -> Column:
    """Raw generated text per prompt, seeded by ``(seed, key)`` so reruns repeat."""
    ship_package()

    @F.pandas_udf(T.StringType())
    def _generate(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        model = load(generator)
        for p, k in batches:
            seeds = [(seed, int(v)) for v in k.tolist()]
            texts = model.generate(p.where(p.notna(), "").tolist(), seeds, max_new_tokens, temperature, do_sample)
            yield pd.Series(texts, index=p.index)

    return _generate(_col(prompt), _col(key))
