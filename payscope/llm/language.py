"""Language identification by interpolated Kneser-Ney character models.

Each language has a model of its letters: the probability of a character after
the three before it, interpolated with shorter contexts whose counts are the
numbers of different characters they follow (Kneser-Ney). Counts are taken by
Spark over all labelled texts. Every n-gram is kept, under a key of its own,
with its probabilities and back-off weights. Models too large for one worker
are split into parts, and texts are scored in one pass for each. A text has the
language whose model gives it the lowest cross-entropy per character; a limit
per language, calibrated on labelled texts left out of the counts, marks texts
that resemble none.

Texts are reduced to lower-case letters, with one space for everything between
words.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.core.broadcast import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payscope.llm.frames import add_columns, held_out, map_batches, read, stored
from payscope.llm.words import mix

ORDER = 4
DISCOUNT = 0.75
UNKNOWN = "und"
CALIBRATION = 16  # one labelled text in so many sets the limits instead of the counts
REJECTED = 0.001  # share of a language's own texts that its limit rejects
PART_BYTES = 1 << 28  # of the models that a worker holds at once

_SPACE = 32
_letters = np.zeros(0, np.uint32)


def _letter_table() -> np.ndarray:
    """Lower case of every letter's code point, folded to 16 bits; a space for everything else."""
    global _letters
    if not len(_letters):
        table = np.full(sys.maxunicode + 1, _SPACE, np.uint32)
        for code in range(sys.maxunicode + 1):
            char = chr(code)
            if unicodedata.category(char)[0] in "LM":
                lower = ord(char.lower()[0])
                table[code] = lower if lower < 1 << 16 else lower & 0x7FFF | 0x8000
        _letters = table
    return _letters


def letters(text: str | None) -> np.ndarray:
    """The text's letters between single spaces; empty if it has none."""
    codes = _letter_table()[np.frombuffer((text or "").encode("utf-32-le", "replace"), np.uint32)]
    codes = np.concatenate([[np.uint32(_SPACE)], codes, [np.uint32(_SPACE)]])
    codes = codes[np.r_[True, (codes[1:] != _SPACE) | (codes[:-1] != _SPACE)]]
    return codes if len(codes) > 1 else codes[:0]


def grams(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct runs of four characters, 16 bits each, with their counts; the text is led in by spaces."""
    if not len(codes):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    codes = np.concatenate([np.full(ORDER - 2, _SPACE, np.uint32), codes]).astype(np.uint64)
    packed = codes[ORDER - 1 :].copy() if len(codes) >= ORDER else np.zeros(0, np.uint64)
    for back in range(1, ORDER):
        packed |= codes[ORDER - 1 - back : len(codes) - back] << np.uint64(16 * back)
    packed.sort()
    starts = np.flatnonzero(np.r_[len(packed) > 0, packed[1:] != packed[:-1]])
    return packed[starts], np.diff(np.append(starts, len(packed)))


def _part(context, parts: int):
    """The part of the models that has a run, from the two characters before its last; for arrays and columns."""
    return context % 65_521 % parts


class Table:
    """Values per language of n-grams of one length, found by a directory of their mixed keys; mixing keeps keys apart."""

    def __init__(self, grams: np.ndarray, languages: np.ndarray, values: np.ndarray, width: int, missing: float):
        keys, rows = np.unique(mix(grams.astype(np.uint64)), return_inverse=True)
        # The last row stands for all n-grams that are missing.
        self.keys = np.append(keys, np.uint64(2**64 - 1))
        self.values = np.full((len(self.keys), width), missing, np.float32)
        self.values[rows, languages] = values
        bits = max(len(keys).bit_length(), 1)
        self.shift = np.uint64(64 - bits)
        self.starts = np.searchsorted(keys >> self.shift, np.arange(1 << bits, dtype=np.uint64)).astype(np.int32)

    def look_up(self, grams: np.ndarray) -> np.ndarray:
        wanted = mix(grams)
        at = self.starts[wanted >> self.shift]
        while (before := self.keys[at] < wanted).any():
            at += before
        return self.values[np.where(self.keys[at] == wanted, at, -1)]


@dataclass
class LanguageModels:
    """Names of the languages and their n-grams: `kind`, `length`, `part` (null: in all), `gram`, `language`, `value`."""

    names: list[str]
    entries: DataFrame | None = None
    parts: int = 1
    limits: dict[str, float] = field(default_factory=dict)

    def part(self, number: int) -> ModelPart:
        tables = {}
        if self.names:
            found = self.entries.where(F.col("part").isNull() | (F.col("part") == number)).drop("part").toPandas()
            kinds, lengths = found["kind"].to_numpy(), found["length"].to_numpy()
            for kind, length in [("run", n) for n in range(1, ORDER + 1)] + [("context", n) for n in range(1, ORDER)]:
                rows = found[(kinds == kind) & (lengths == length)]
                columns = (rows["gram"].to_numpy(np.int64).view(np.uint64), rows["language"].to_numpy(np.int64), rows["value"].to_numpy(np.float32))
                tables[kind, length] = Table(*columns, len(self.names), 1 if kind == "context" else 0)
        return ModelPart(number, self.parts, len(self.names), tables)

    def decide(self, text: str | None, sums: np.ndarray) -> tuple[str, float, float | None, bool]:
        """Language, confidence (its share when entropies become odds), cross-entropy, and whether it is within the limit."""
        if not sums[-1] or not self.names or not any(map(str.isalpha, text or "")):  # marks alone are no letters
            return UNKNOWN, 0.0, None, False
        entropies = -sums[:-1] / sums[-1]
        best = int(np.argmin(entropies))
        odds = np.exp(-10 * (entropies - entropies[best]))
        name = self.names[best]
        return name, float(1 / odds.sum()), float(entropies[best]), bool(entropies[best] <= self.limits.get(name, np.inf))


@dataclass
class ModelPart:
    """All that is needed to judge the runs of one part."""

    number: int
    parts: int
    width: int
    tables: dict[tuple[str, int], Table]

    def sums(self, text: str | None) -> np.ndarray:
        """Log-likelihood of the part's runs in a text by each language's model, and the number of these runs."""
        packed, counts = grams(letters(text))
        if self.parts > 1:
            own = _part(packed >> np.uint64(16) & np.uint64(2**32 - 1), self.parts) == self.number
            packed, counts = packed[own], counts[own]
        if not len(packed) or not self.width:
            return np.zeros(self.width + 1)
        probability = np.full((len(packed), self.width), 1e-5)
        for length in range(1, ORDER + 1):
            if length > 1:
                probability *= self.tables["context", length - 1].look_up(_last(packed >> np.uint64(16), length - 1))
            probability += self.tables["run", length].look_up(_last(packed, length))
        return np.append((np.log(probability) * counts[:, None]).sum(0), counts.sum())


def _last(packed: np.ndarray, length: int) -> np.ndarray:
    """The last `length` characters of packed runs."""
    return packed if length == ORDER else packed & np.uint64((1 << 16 * length) - 1)


def _count(labelled: DataFrame) -> DataFrame:
    """How often each language's texts hold each run of four characters."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            found: dict[str, list] = {}
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist()):
                found.setdefault(lang, []).append(grams(letters(text)))
            for lang, parts in found.items():
                packed, places = np.unique(np.concatenate([p for p, _ in parts]), return_inverse=True)
                counts = np.bincount(places, np.concatenate([c for _, c in parts]), len(packed)).astype(np.int64)
                yield {"lang": [lang] * len(packed), "run": packed.view(np.int64), "n": counts}

    return map_batches(labelled.select("lang", "text"), "lang string, run bigint, n bigint", rows).groupBy("lang", "run").agg(F.sum("n").alias("n"))


def fit_languages(documents: DataFrame) -> LanguageModels:
    """Models of every language in the non-null `lang` of `documents` (`doc_id`, `text`, `lang`).

    All texts and n-grams count. Spark's driver and the tasks hold one part of
    the models at a time, besides the pairs of characters, which are in all.
    """
    labelled = documents.where("lang is not null and text is not null")
    calibrating = F.pmod(F.xxhash64("doc_id", "text"), F.lit(CALIBRATION)) == 0
    runs = stored(_count(labelled.where(~calibrating)), "runs")
    names = sorted(row.lang for row in runs.select("lang").distinct().collect())
    if not names:
        return LanguageModels([])
    tables = []

    shorter = runs
    for length in range(ORDER, 0, -1):
        # `shorter` has the runs of this length; its counts below the longest are of different characters before them.
        context = F.shiftrightunsigned("run", 16)
        by_context = shorter.groupBy("lang", context.alias("context")).agg(F.sum("n").alias("total"), F.count("*").alias("kinds"))
        weights = shorter.withColumn("context", context).join(by_context, ["lang", "context"])
        probability = (F.col("n") - DISCOUNT) / F.col("total")
        tables.append(_entries(weights.select("lang", "run", probability.alias("value")), names, "run", length))
        if length > 1:
            back_off = by_context.select("lang", F.col("context").alias("run"), (DISCOUNT * F.col("kinds") / F.col("total")).alias("value"))
            tables.append(_entries(back_off, names, "context", length - 1))
            rest = F.col("run").bitwiseAND((1 << 16 * (length - 1)) - 1)
            shorter = shorter.groupBy("lang", rest.alias("run")).agg(F.count("*").alias("n"))
    entries = stored(reduce(DataFrame.union, tables), "language-models")
    parts = -(-entries.count() * (16 + 4 * len(names)) // PART_BYTES)
    context = F.when(F.col("kind") == "run", F.shiftrightunsigned("gram", 16)).otherwise(F.col("gram")).bitwiseAND(2**32 - 1)
    in_all = F.col("length") < F.when(F.col("kind") == "run", 3).otherwise(2)
    models = LanguageModels(names, entries.withColumn("part", F.when(~in_all, _part(context, parts))), parts)

    tried = identify_languages(labelled.where(calibrating).select("lang", "text"), models)
    own = tried.where("lang = lang_pred").groupBy("lang").agg(F.percentile_approx("cross_entropy", 1 - REJECTED, 10_000).alias("limit"))
    models.limits = {row.lang: row.limit * 1.05 for row in own.collect()}
    return models


def _entries(values: DataFrame, names: list[str], kind: str, length: int) -> DataFrame:
    language = (F.array_position(F.lit(names), F.col("lang")) - 1).cast("int")
    return values.select(
        F.lit(kind).alias("kind"), F.lit(length).alias("length"), F.col("run").alias("gram"), language.alias("language"), F.col("value").cast("float").alias("value")
    )


def identify_languages(documents: DataFrame, models: LanguageModels) -> DataFrame:
    """Add `lang_pred`, `score` (0 to 1), `cross_entropy` and `accepted` to every row, from its whole `text` alone.

    A null text or one without letters has language `und`, score 0, no
    cross-entropy and is not accepted. A text beyond its language's limit
    keeps the nearest language but is not accepted. Columns of `documents`
    named like the added ones are replaced.
    """
    context = documents.sparkSession.sparkContext
    decider = LanguageModels(models.names, limits=models.limits)
    added = "lang_pred string, score double, cross_entropy double, accepted boolean"

    def decided(texts: list, sums: list) -> dict:
        found = [decider.decide(text, np.asarray(row)) for text, row in zip(texts, sums)]
        return dict(zip(("lang_pred", "score", "cross_entropy", "accepted"), zip(*found) if found else [()] * 4))

    if models.parts == 1:
        shared = context.broadcast(models.part(0))

        def compute(batch: pa.RecordBatch) -> dict:
            texts = batch.column("text").to_pylist()
            return decided(texts, [shared.value.sums(text) for text in texts])

        return add_columns(documents, added, compute)

    rows = stored(documents.withColumn("document row", F.monotonically_increasing_id()), "texts")
    passes = []
    for number in range(models.parts):
        part = context.broadcast(models.part(number))
        passes.append(stored(_part_sums(rows, part), "language-sums"))
        part.unpersist()
    total = reduce(DataFrame.union, passes).groupBy("document row").agg(
        F.array(*(F.sum(F.col("document sums")[i]) for i in range(len(models.names) + 1))).alias("document sums")
    )
    scored = add_columns(
        rows.join(total, "document row"), added, lambda batch: decided(batch.column("text").to_pylist(), batch.column("document sums").to_pylist())
    )
    return scored.drop("document row", "document sums")


def _part_sums(rows: DataFrame, part: Broadcast) -> DataFrame:
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            sums = [part.value.sums(text) for text in batch.column("text").to_pylist()]
            yield {"document row": batch.column("document row"), "document sums": sums}

    return map_batches(rows.select("document row", "text"), "`document row` bigint, `document sums` array<double>", compute)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of all documents, learnt from those outside a held-out third."""
    documents = read(spark, data_dir, "documents").select("doc_id", "text", "lang")
    models = fit_languages(documents.where(~held_out("doc_id", 3, 1)))
    return identify_languages(documents.select("doc_id", "text"), models).select(
        "doc_id", held_out("doc_id", 3, 1).alias("held_out"), "lang_pred", "score", "accepted"
    )
