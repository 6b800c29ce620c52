"""Documents that hold a benchmark item, exactly or with a few edits.

By the q-gram lemma, a text region within e edits of an item of m characters
shares at least ``m - q + 1 - q * e`` of its q-grams, and they lie on
neighbouring diagonals (position in the document minus position in the item).
Shared q-grams are counted in overlapping bands of diagonals; only regions
that reach the bound are aligned with the item, within the band.

Texts are compared in lower case with every run of white space as one space.
Items of fewer characters than a q-gram are found exactly, as whole words.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payscope.llm.frames import map_batches, read

GRAM = 12
EDIT_SHARE = 0.05  # edits allowed per character of an item
BLOCK_CHARS = 4_000_000  # benchmark characters searched for in one pass over the documents

_WORD = re.compile(r"\w+")
_BITS = 22
_PLACES = 1_000_000  # shared q-grams looked at together: texts and items that repeat themselves share many


def normalised(text: str | None) -> str:
    return " ".join((text or "").lower().split())


def edit_budget(length: int) -> int:
    """Edits allowed for an item: 5 % of its length, but few enough that one q-gram at least survives."""
    return max(0, min(int(EDIT_SHARE * length), (length - GRAM) // GRAM))


def _codes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)


def _grams(codes: np.ndarray) -> np.ndarray:
    """A 32-bit hash of every run of 12 characters, built from runs of 3 and 6."""
    if len(codes) < GRAM:
        return np.zeros(0, np.uint32)
    three = (codes[:-2] * np.uint32(0x9E3779B1) + codes[1:-1]) * np.uint32(0x85EBCA77) + codes[2:]
    six = (three[:-3] ^ three[:-3] >> np.uint32(15)) * np.uint32(0xC2B2AE3D) + three[3:]
    return (six[:-6] ^ six[:-6] >> np.uint32(13)) * np.uint32(0x27D4EB2F) + six[6:]


class BenchmarkIndex:
    """The q-grams of a block of benchmark items, sorted, with a bit table in front."""

    def __init__(self, items: list[tuple[int | None, str]]):
        self._short = ShortItems([item for item in items if len(item[1]) < GRAM])
        items = [item for item in items if len(item[1]) >= GRAM]
        self.ids = [item_id for item_id, _ in items]
        self.texts = [text for _, text in items]
        grams = [_grams(_codes(text)) for text in self.texts]
        counts = np.array([len(g) for g in grams], np.int64)
        self.budgets = np.array([edit_budget(len(text)) for text in self.texts], np.int64)
        self.least = counts - GRAM * self.budgets
        hashes = np.concatenate([*grams, np.zeros(0, np.uint32)])
        order = np.argsort(hashes, kind="stable")
        self._hashes = hashes[order]
        self._items = np.repeat(np.arange(len(items)), counts)[order]
        self._positions = np.concatenate([*(np.arange(n) for n in counts), np.zeros(0, np.int64)])[order]
        self._present = np.zeros(1 << _BITS, bool)
        self._present[hashes >> np.uint32(32 - _BITS)] = True

    def matches(self, text: str | None) -> list[tuple[int | None, int, int, int]]:
        """Items found in a text: (item_id, start, end, edits), offsets in the normalised text, the best place of each item."""
        text = normalised(text)
        return [*self._short.matches(text), *self._long_matches(text)]

    def _long_matches(self, text: str) -> list[tuple[int | None, int, int, int]]:
        grams = _grams(_codes(text))
        at = np.flatnonzero(self._present[grams >> np.uint32(32 - _BITS)])
        low = np.searchsorted(self._hashes, grams[at], "left")
        counts = np.searchsorted(self._hashes, grams[at], "right") - low
        if not counts.any():
            return []
        cuts = np.searchsorted(np.cumsum(counts), np.arange(_PLACES, counts.sum(), _PLACES))
        parts = [self._bands(*part) for part in zip(*(np.split(column, cuts) for column in (at, low, counts)))]
        bands, which = np.unique(np.concatenate([found for found, _ in parts]), return_inverse=True)
        shared = np.bincount(which, np.concatenate([grams_in for _, grams_in in parts]))
        found: dict[int, tuple[int, int, int]] = {}
        for key in bands[shared >= self.least[bands >> 40]].tolist():
            item, band_no = key >> 40, (key & (1 << 40) - 1) - 2**39
            if item in found and not found[item][2]:
                continue
            budget, pattern = int(self.budgets[item]), self.texts[item]
            start = max(0, band_no * (budget + 1) - budget)
            region = text[start : (band_no + 2) * (budget + 1) + len(pattern) + budget]
            place = align(pattern, region, budget)
            if place and (item not in found or place[2] < found[item][2]):
                found[item] = (start + place[0], start + place[1], place[2])
        return [(self.ids[item], *place) for item, place in sorted(found.items())]

    def _bands(self, at: np.ndarray, low: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Bands of diagonals, as (item, band) in one number, with the q-grams that document and item share there."""
        places = np.repeat(low - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        items = self._items[places]
        band = (np.repeat(at, counts) - self._positions[places]) // (self.budgets[items] + 1)
        return np.unique(np.concatenate([items << 40 | band + 2**39, items << 40 | band - 1 + 2**39]), return_counts=True)


class ShortItems:
    """Items shorter than a q-gram, by their words."""

    def __init__(self, items: list[tuple[int | None, str]]):
        self._items: dict[tuple[str, ...], list[int | None]] = {}
        for item_id, text in items:
            self._items.setdefault(tuple(_WORD.findall(text)), []).append(item_id)
        self._items.pop((), None)
        self._lengths = sorted({len(words) for words in self._items})

    def matches(self, text: str) -> list[tuple[int | None, int, int, int]]:
        """The first place of each item whose words follow each other in the text."""
        if not self._items:
            return []
        words = [match.span() for match in _WORD.finditer(text)]
        names = [text[start:end] for start, end in words]
        found: dict[tuple[str, ...], tuple[int, int, int]] = {}
        for length in self._lengths:
            for at, run in enumerate(zip(*(names[i:] for i in range(length)))):
                if run in self._items and run not in found:
                    found[run] = (words[at][0], words[at + length - 1][1], 0)
        return [(item_id, *place) for run, place in found.items() for item_id in self._items[run]]


def align(pattern: str, region: str, budget: int) -> tuple[int, int, int] | None:
    """Where `pattern` fits best in `region` with at most `budget` edits: (start, end, edits).

    The region is as long as the pattern plus the band, so a row of the edit
    table is one band of diagonals wide; its cells are computed together.
    """
    at = region.find(pattern)
    if at >= 0:
        return at, at + len(pattern), 0
    codes, width = _codes(region), max(len(region) - len(pattern), 0) + 2 * budget
    columns = np.arange(width + 1)
    far = len(pattern) + len(region) + 1
    # Cell c of row i stands for region position i + c - budget; starts[c] is where its alignment begins.
    position = columns - budget
    costs = np.where((position >= 0) & (position <= len(region)), 0, far)
    starts = position.copy()
    for i, code in enumerate(_codes(pattern).tolist(), 1):
        position = columns + i - budget
        inside = (position >= 0) & (position <= len(region))
        previous = codes[np.clip(position - 1, 0, len(codes) - 1)] if len(codes) else np.zeros(width + 1, np.uint32)
        across = costs + ((previous != code) | (position < 1))
        down = np.append(costs[1:], far) + 1
        best = np.where(across <= down, across, down)
        origin = np.where(across <= down, starts, np.append(starts[1:], 0))
        best = np.where(inside, best, far)
        run = best - columns
        least = np.minimum.accumulate(run)
        source = np.maximum.accumulate(np.where(run == least, columns, 0))
        costs, starts = least + columns, origin[source]
        if costs.min() > budget:
            return None
    end = int(np.argmin(costs))
    return int(starts[end]), end + len(pattern) - budget, int(costs[end])


def benchmark_matches(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Every (document, item) where the document holds the item within its edit budget.

    Returns `doc_id`, `item_id`, `start`, `end` (offsets in the normalised
    text) and `edits`. Items of fewer than 12 characters match where their
    words (letters and digits) follow each other; those without any match
    nothing, as do null texts. Items without an id are found too. Repeated
    items or documents give repeated rows. A benchmark of more than 4 million
    characters is searched for in several passes, so that what is broadcast
    stays bounded however large it grows.
    """
    items = benchmark.where("text is not null").select("item_id", "text")
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    passes = size // BLOCK_CHARS + 1
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(passes))
    found = [_search(documents, items.where(block == number) if passes > 1 else items) for number in range(passes)]
    out = found[0]
    for more in found[1:]:
        out = out.union(more)
    return out


def _search(documents: DataFrame, items: DataFrame) -> DataFrame:
    index = documents.sparkSession.sparkContext.broadcast([(row.item_id, normalised(row.text)) for row in items.collect()])
    built: list[BenchmarkIndex] = []
    names = ("doc_id", "item_id", "start", "end", "edits")

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        if not built:
            built.append(BenchmarkIndex(index.value))
        for batch in batches:
            hits = [
                (doc_id, *match)
                for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist())
                for match in built[0].matches(text)
            ]
            yield dict(zip(names, zip(*hits) if hits else [()] * len(names)))

    columns = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    return map_batches(columns, "doc_id bigint, item_id bigint, start int, end int, edits int", rows)


def drop_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item, with all their columns; rows without an id stay.

    A benchmark with items like "yes" condemns every text that has the word:
    leave such items out of `benchmark`.
    """
    leaks = benchmark_matches(documents, benchmark).select("doc_id").distinct()
    return documents.join(leaks, "doc_id", "left_anti").select(*documents.columns)


def document_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items held by documents."""
    return benchmark_matches(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))
