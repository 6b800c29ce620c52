"""Short codes for vectors: each part is replaced by its nearest codebook entry.

Vectors are cut into equal parts, and each part position has a codebook that a
few rounds of k-means fit to all vectors. The nearest entry is found by
Orchard's search. Every entry has a list of the others, nearest first; a search
walks the list of its best entry so far, jumps to the list of any better one,
skips marked entries, and stops where entries are more than twice as far from
the best one as the vector is: none of them can be nearer.

Tasks pass on sums per codebook entry only, so a round costs one scan. All
arithmetic is in whole numbers.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payscope.llm.frames import add_columns, map_batches, read, stored

SCALE = 4096
PARTS = 8
ENTRIES = 16
ROUNDS = 6

_SMALL = 1 << 26  # four times the squared distance of parts of smaller numbers fits in 64 bits, for up to 64 components
_LIMIT = 2.0**80
_MOST = 2**63 - 1


def whole_numbers(vectors: pa.Array, width: int, scale: int = SCALE) -> np.ndarray:
    """floor(scale * x) of every component, one row per vector, filled up with zeros to `width`.

    Numbers beyond 2^80 are cut to it. Python's integers stand in where 64 bits could overflow later.
    """
    lengths = np.diff(vectors.offsets.to_numpy())
    rows = np.zeros((len(vectors), width))
    rows[np.arange(width) < lengths[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    rows = np.floor(np.clip(rows, -_LIMIT / scale, _LIMIT / scale) * scale)
    if np.abs(rows).max(initial=0) < _SMALL and width <= 64 * PARTS:
        return rows.astype(np.int64)
    return np.array([[int(x) for x in row] for row in rows], object).reshape(rows.shape)


class Codebook:
    """The entries of one part position, with every entry's list of the others."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        gaps = ((entries[:, None] - entries[None]) ** 2).sum(2)
        self._lists = np.argsort(gaps, axis=1, kind="stable")
        self._gaps = np.take_along_axis(gaps, self._lists, 1)

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest entry of every point, the lower one of a tie, and its squared distance; all points walk together."""
        at = np.zeros(len(points), np.int64)
        best = self._distances(points, at)
        marked = np.zeros((len(points), len(self.entries)), bool)
        marked[:, 0] = True
        place = np.zeros(len(points), np.int64)
        walking = np.arange(len(points))
        while len(walking):
            entry, step = at[walking], place[walking]
            # Squared distances: twice as far is four times as much.
            near = (self._gaps[entry, step] <= 4 * best[walking]).astype(bool)
            walking, other = walking[near], self._lists[entry, step][near]
            place[walking] += 1
            new = ~marked[walking, other]
            rows, other = walking[new], other[new]
            marked[rows, other] = True
            distance = self._distances(points[rows], other)
            better = ((distance < best[rows]) | (distance == best[rows]) & (other < at[rows])).astype(bool)
            rows = rows[better]
            at[rows], best[rows], place[rows] = other[better], distance[better], 0
            walking = walking[place[walking] < len(self.entries)]
        return at, best

    def _distances(self, points: np.ndarray, entries: np.ndarray) -> np.ndarray:
        return ((points - self.entries[entries]) ** 2).sum(1)


@dataclass
class VectorCodes:
    """A codebook for each part of vectors that are `width` wide, zeros at the end included."""

    width: int
    books: list[Codebook]

    def encode(self, vectors: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Whole-number parts, entries and squared distances, by vector and part."""
        parts = whole_numbers(vectors, self.width).reshape(len(vectors), len(self.books), -1)
        found = [book.nearest(parts[:, i]) for i, book in enumerate(self.books)]
        return parts, np.stack([entry for entry, _ in found], 1), np.stack([distance for _, distance in found], 1)

    def fingerprint(self) -> str:
        """SHA-256 of all components in order of part, entry and position, as decimal numbers between commas."""
        numbers = (str(x) for book in self.books for x in book.entries.ravel().tolist())
        return hashlib.sha256(",".join(numbers).encode()).hexdigest()


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """The rows whose `embedding` is there and has only finite components."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return vectors.where(F.col("embedding").isNotNull() & finite)


def fit_codes(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> VectorCodes | None:
    """Codebooks fitted to all usable vectors (`vec_id`, `embedding`); none if there are no ids.

    They start from the vectors of the smallest ids, of an id's several vectors
    the least one. Each round sets every entry to the mean, rounded down, of
    the parts nearest to it; entries that no part is nearest to stay.
    """
    ids = [row.vec_id for row in vectors.where("vec_id is not null").select("vec_id").distinct().orderBy("vec_id").limit(entries).collect()]
    if not ids:
        return None
    widest = vectors.agg(F.max(F.size("embedding"))).first()[0]
    width = max(-(-widest // parts), 1) * parts
    first = vectors.where(F.col("vec_id").isin(ids)).groupBy("vec_id").agg(F.min("embedding").alias("embedding")).orderBy("vec_id").collect()
    start = whole_numbers(pa.array([row.embedding for row in first], pa.list_(pa.float64())), width).reshape(len(first), parts, -1)
    codes = VectorCodes(width, [Codebook(start[:, i]) for i in range(parts)])
    for _ in range(rounds):
        codes = _next_round(vectors, codes)
    return codes


def _next_round(vectors: DataFrame, codes: VectorCodes) -> VectorCodes:
    shared = vectors.sparkSession.sparkContext.broadcast(codes)
    parts, wide = len(codes.books), codes.width // len(codes.books)
    count = len(codes.books[0].entries)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        sums = np.zeros((parts, count, wide), object)
        members = np.zeros((parts, count), np.int64)
        for batch in batches:
            values, entries, _ = shared.value.encode(batch.column("embedding"))
            for part in range(parts):
                for entry in range(count):
                    own = entries[:, part] == entry
                    members[part, entry] += own.sum()
                    sums[part, entry] += values[own, part].sum(0).astype(object)
        part, entry, place = (axis.ravel() for axis in np.indices(sums.shape))
        used = members[part, entry] > 0
        yield {
            "part": part[used],
            "entry": entry[used],
            "place": place[used],
            "total": [Decimal(int(x)) for x in sums.ravel()[used]],
            "members": members[part, entry][used],
        }

    sums = map_batches(vectors.select("embedding"), "part int, entry int, place int, total decimal(38,0), members bigint", rows)
    # As many rows as the codebooks have numbers.
    totals = sums.groupBy("part", "entry", "place").agg(F.sum("total").alias("total"), F.sum("members").alias("members")).collect()
    entries = np.stack([book.entries for book in codes.books]).astype(object)
    for row in totals:
        entries[row.part, row.entry, row.place] = int(row.total) // row.members
    small = max(map(abs, entries.ravel().tolist()), default=0) < _SMALL
    shared.unpersist()
    return VectorCodes(codes.width, [Codebook(book.astype(np.int64) if small else book) for book in entries])


def compress(vectors: DataFrame, codes: VectorCodes) -> DataFrame:
    """Add `code` (two hex digits for each part) and `error` (squared distance to the entries, at most 2^63 - 1) to usable vectors.

    Other columns stay; those named like the added ones are replaced. Vectors
    of fewer components than the widest are filled up with zeros.
    """
    shared = vectors.sparkSession.sparkContext.broadcast(codes)

    def compute(batch: pa.RecordBatch) -> dict:
        _, entries, distances = shared.value.encode(batch.column("embedding"))
        errors = [min(int(error), _MOST) for error in distances.sum(1)]
        return {"code": [bytes(row).hex() for row in entries.astype(np.uint8)], "error": errors}

    return add_columns(vectors, "code string, error bigint", compute)


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes of all usable embeddings, with their errors and those of all vectors of the same label."""
    vectors = stored(usable_vectors(read(spark, data_dir, "embeddings").select("vec_id", "label", "embedding")), "vectors")
    return coded_with_label_errors(vectors, fit_codes(vectors))


def coded_with_label_errors(vectors: DataFrame, codes: VectorCodes | None) -> DataFrame:
    """`vec_id`, `code`, `error`, the sum of errors over equal labels (nulls are equal) and the codebooks' fingerprint.

    Without codebooks, which need one id at least, the result is empty.
    """
    codes = codes or VectorCodes(PARTS, [Codebook(np.zeros((1, 1), np.int64))] * PARTS)
    coded = stored(compress(vectors.select("vec_id", "label", "embedding"), codes).drop("embedding"), "codes")
    total = F.least(F.sum(F.col("error").cast("decimal(38,0)")), F.lit(_MOST)).cast("bigint")
    labels = coded.groupBy(F.col("label").alias("of_label")).agg(total.alias("label_error"))
    return coded.join(labels, coded.label.eqNullSafe(labels.of_label)).select(
        "vec_id", "code", "error", "label_error", F.lit(codes.fingerprint()).alias("codebooks_sha256")
    )
