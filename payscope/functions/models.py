"""Pluggable models: text encoder, text classifier and text generator.

Each model is a small picklable spec. Worker code calls :func:`load` to get the
live object, cached once per Python worker, so no model is rebuilt per batch.

The defaults are deterministic stand-ins that run without network or model
files. They exercise the data flow (shapes, seeding, batching) and say
nothing about the quality of real language models:

* :class:`HashingEncoder` - signed feature hashing of lower-cased whitespace
  tokens (Weinberger et al., 2009), L2-normalised.
* :class:`ProjectedEncoder` - a hashing encoder followed by a learned linear
  map; what fine-tuning produces.
* :class:`LexiconClassifier` - a linear model over tokens with given weights.
* :class:`EchoGenerator` - returns the prompt followed by a seeded
  continuation that summarises the examples, as text-generation pipelines
  return prompt plus continuation.

Real models plug in through :class:`OnnxEncoder`, which needs onnxruntime,
tokenizers and a local model folder.
"""

from __future__ import annotations

import hashlib
import math
import re
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np

from payscope.schemas import INDEX_ENCODER, INDEX_WIDTH, TUNED_ENCODER

_CACHE: dict = {}


def load(spec):
    """The live model for a spec, built once per Python worker."""
    key = spec.cache_key()
    model = _CACHE.get(key)
    if model is None:
        model = spec.build()
        _CACHE[key] = model
    return model


@lru_cache(maxsize=1 << 18)
def _token_slot(token: str, dim: int) -> tuple[int, float]:
    h = int(hashlib.md5(token.encode("utf-8")).hexdigest()[:8], 16)
    return h % dim, (1.0 if h < 2**31 else -1.0)


def _normalise(mat: np.ndarray) -> np.ndarray:
    norms = np.sqrt(np.einsum("ij,ij->i", mat, mat))
    safe = np.where(norms > 0, norms, 1.0)
    return mat / safe[:, None]


# ------------------------------------------------------------------ encoders


@dataclass(frozen=True)
class HashingEncoder:
    """Signed feature hashing of whitespace tokens into ``dim`` slots."""

    name: str = INDEX_ENCODER
    dim: int = INDEX_WIDTH

    def cache_key(self):
        return ("hashing", self.name, self.dim)

    def build(self):
        return self

    def hashed(self, texts) -> np.ndarray:
        out = np.zeros((len(texts), self.dim), dtype=np.float64)
        rows, slots, signs = [], [], []
        for i, text in enumerate(texts):
            if not text:
                continue
            for tok in str(text).lower().split():
                slot, sign = _token_slot(tok, self.dim)
                rows.append(i)
                slots.append(slot)
                signs.append(sign)
        if rows:
            np.add.at(out, (np.asarray(rows), np.asarray(slots)), np.asarray(signs))
        return out

    def encode(self, texts) -> np.ndarray:
        """``len(texts) x dim`` float32 unit vectors; texts without tokens give zero vectors."""
        return _normalise(self.hashed(texts)).astype(np.float32)


@dataclass(frozen=True)
class ProjectedEncoder:
    """A hashing encoder followed by a linear map ``W`` (out x in), L2-normalised."""

    weights: tuple = field(repr=False)
    name: str = TUNED_ENCODER
    base: HashingEncoder = HashingEncoder()

    @staticmethod
    def from_matrix(w: np.ndarray, name: str = TUNED_ENCODER, base: HashingEncoder = HashingEncoder()):
        return ProjectedEncoder(weights=(w.shape, w.astype(np.float64).tobytes()), name=name, base=base)

    @property
    def matrix(self) -> np.ndarray:
        shape, raw = self.weights
        return np.frombuffer(raw, dtype=np.float64).reshape(shape)

    @property
    def dim(self) -> int:
        return self.weights[0][0]

    def cache_key(self):
        return ("projected", self.name, hashlib.md5(self.weights[1]).hexdigest())

    def build(self):
        return self

    def encode(self, texts) -> np.ndarray:
        h = _normalise(self.base.hashed(texts))
        return _normalise(h @ self.matrix.T).astype(np.float32)


@dataclass(frozen=True)
class OnnxEncoder:
    """A transformer encoder exported to ONNX, with a tokenizers ``tokenizer.json``.

    Mean-pools the last hidden state over all tokens of the text and
    L2-normalises, as sentence encoders do; texts longer than the model's
    context are encoded window by window, never cut. Needs onnxruntime and
    tokenizers on the workers.
    """

    model_dir: str
    name: str = INDEX_ENCODER
    dim: int = INDEX_WIDTH
    max_length: int = 256

    def cache_key(self):
        return ("onnx", self.model_dir, self.name)

    def build(self):
        return _OnnxModel(self)


class _OnnxModel:
    def __init__(self, spec: OnnxEncoder, session=None, tokenizer=None):
        if session is None:
            import onnxruntime as ort

            session = ort.InferenceSession(f"{spec.model_dir}/model.onnx", providers=["CPUExecutionProvider"])
        if tokenizer is None:
            from tokenizers import Tokenizer

            tokenizer = Tokenizer.from_file(f"{spec.model_dir}/tokenizer.json")
        self.spec = spec
        self.session = session
        self.tokenizer = tokenizer
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.inputs = {i.name for i in self.session.get_inputs()}

    def encode(self, texts) -> np.ndarray:
        """Whole texts: each is cut into windows of ``max_length`` tokens, every window is
        mean-pooled, and windows are averaged weighted by their token counts."""
        dim = self.spec.dim
        if len(texts) == 0:
            return np.zeros((0, dim), dtype=np.float32)
        windows, owner = [], []
        for i, enc in enumerate(self.tokenizer.encode_batch([t or "" for t in texts])):
            ids = enc.ids
            for lo in range(0, max(len(ids), 1), self.spec.max_length):
                piece = ids[lo:lo + self.spec.max_length]
                if piece:
                    windows.append(piece)
                    owner.append(i)
        sums = np.zeros((len(texts), dim), dtype=np.float64)
        counts = np.zeros(len(texts), dtype=np.float64)
        if windows:
            width = max(len(w) for w in windows)
            ids = np.zeros((len(windows), width), dtype=np.int64)
            mask = np.zeros((len(windows), width), dtype=np.int64)
            for j, w in enumerate(windows):
                ids[j, : len(w)] = w
                mask[j, : len(w)] = 1
            feed = {"input_ids": ids, "attention_mask": mask, "token_type_ids": np.zeros_like(ids)}
            hidden = self.session.run(None, {k: v for k, v in feed.items() if k in self.inputs})[0]
            token_sums = (hidden * mask[..., None]).sum(axis=1)
            np.add.at(sums, np.asarray(owner), token_sums.astype(np.float64))
            np.add.at(counts, np.asarray(owner), mask.sum(axis=1).astype(np.float64))
        pooled = sums / np.maximum(counts, 1.0)[:, None]
        return _normalise(pooled).astype(np.float32)


# --------------------------------------------------------------- classifier

# Stand-in sentiment lexicon: token weights of the default classifier.
DEFAULT_LEXICON = (
    ("fraud", -1.5), ("fraudulent", -1.5), ("suspicious", -1.2), ("stolen", -1.5), ("unusual", -0.8),
    ("chargeback", -1.0), ("reversal", -0.6), ("scam", -1.5), ("crypto", -0.4), ("new", -0.2),
    ("different", -0.3), ("routine", 1.0), ("usual", 0.8), ("normal", 0.8), ("regular", 0.7),
    ("thanks", 0.6), ("good", 0.8), ("great", 1.0), ("safe", 0.8), ("verified", 0.9),
)


@dataclass(frozen=True)
class LexiconClassifier:
    """Logistic score over token weights; label NEGATIVE or POSITIVE with the winning probability."""

    lexicon: tuple = DEFAULT_LEXICON
    bias: float = 0.1
    labels: tuple = ("NEGATIVE", "POSITIVE")

    def cache_key(self):
        return ("lexicon", self.lexicon, self.bias, self.labels)

    def build(self):
        return self

    def classify(self, texts) -> tuple[list[str], np.ndarray]:
        weights = dict(self.lexicon)
        labels, scores = [], np.zeros(len(texts), dtype=np.float64)
        for i, text in enumerate(texts):
            z = self.bias + sum(weights.get(t, 0.0) for t in re.findall(r"\w+", (text or "").lower()))
            p = 1.0 / (1.0 + math.exp(-z))
            labels.append(self.labels[1] if p >= 0.5 else self.labels[0])
            scores[i] = p if p >= 0.5 else 1.0 - p
        return labels, scores


# ---------------------------------------------------------------- generator

_OPENINGS = (
    "A review is needed to tell.",
    "The examples alone do not settle this.",
    "No model has judged this transaction.",
)


@dataclass(frozen=True)
class EchoGenerator:
    """Prompt followed by a seeded continuation of at most ``max_new_tokens`` words."""

    name: str = "echo-generator"

    def cache_key(self):
        return ("echo", self.name)

    def build(self):
        return self

    def generate(self, prompts, seeds, max_new_tokens: int = 100, temperature: float = 0.7, do_sample: bool = True):
        out = []
        for prompt, seed in zip(prompts, seeds):
            rng = np.random.default_rng([int(s) % (1 << 64) for s in seed])
            n_examples = 0
            marker = "examples: "
            if prompt and marker in prompt:
                tail = prompt.split(marker, 1)[1].split(". Is this", 1)[0]
                n_examples = len([p for p in tail.split("; ") if p])
            opening = _OPENINGS[int(rng.integers(len(_OPENINGS))) if do_sample and temperature > 0 else 0]
            words = f"{opening} The prompt holds {n_examples} similar past transactions.".split()
            cont = " ".join(words[:max_new_tokens])
            out.append(f"{prompt or ''} {cont}")
        return out
