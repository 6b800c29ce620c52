"""Exact top-k inner products by a three-phase uniform threshold.

A score is the sum of its parts over slices of the vector. First, every task
lists, per query and slice, the rows with the best parts, and their totals:
the k-th best total found anywhere is a safe cutoff, since k rows reach it.
Then the cutoffs are broadcast. A row can only reach a query's cutoff if one
of its parts is at least the cutoff divided by the number of slices; only
these rows are collected, and only their scores are resolved in full.

Queries are handled in blocks of bounded size, each against all rows; rows are
never shuffled, and a task passes on k rows per query at most.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from payscope.llm.frames import map_batches, read, stored

TOP = 5
SLICES = 4
QUERY_BLOCK = 16_384  # queries held by every task at a time

_EXACT = 2.0**53
_MOST = 2**63 - 1  # scores beyond a long are given as its limits
_SCHEMA = "query_id bigint, vec_id bigint, score bigint"


def integer_vectors(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """`vec_id` and `vector`, with every component x turned into floor(scale * x).

    Rows with a null id, a null vector or a null or non-finite component are left out.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double"))
    return vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & finite).select(
        F.col("vec_id").cast("bigint").alias("vec_id"), scaled.alias("vector")
    )


def top_inner_products(queries: DataFrame, vectors: DataFrame, k: int = TOP) -> DataFrame:
    """The k rows of `vectors` with the highest integer inner product with each query.

    Both tables have `vec_id` and `vector` (whole numbers, as doubles). Returns
    `query_id`, `rank` from 1, `vec_id` and `score`; ties go to the smaller
    vec_id. Rows with the query's own id or another width are no candidates. An
    id stored twice is asked once, with its greatest vector; as a candidate,
    each of its rows counts.
    """
    asked = stored(queries.groupBy("vec_id").agg(F.max("vector").alias("vector")), "queries")
    blocks = asked.count() // QUERY_BLOCK + 1
    number = F.pmod(F.xxhash64("vec_id"), F.lit(blocks))
    found = [_search(asked.where(number == block), vectors, k) for block in range(blocks)]
    out = found[0]
    for more in found[1:]:
        out = out.union(more)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return out.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _search(queries: DataFrame, vectors: DataFrame, k: int) -> DataFrame:
    """The k best rows of every task for one block of queries, cut off at a score that k rows reach."""
    rows = queries.toPandas()
    blocks = {}
    for width, group in rows.groupby(rows.vector.map(len)):
        blocks[width] = (group.vec_id.to_numpy(), np.stack([np.asarray(v) for v in group.vector]).reshape(-1, width))
    context = vectors.sparkSession.sparkContext
    shared = context.broadcast(blocks)

    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        yield from _best_of_task(batches, shared.value, {}, k)

    listed = map_batches(vectors, _SCHEMA, first)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    kth = listed.withColumn("rank", F.row_number().over(best)).where(F.col("rank") == k).select("query_id", "score").toPandas()
    cutoffs = context.broadcast(dict(zip(kth.query_id.tolist(), kth.score.tolist())))

    def second(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        yield from _best_of_task(batches, shared.value, cutoffs.value, k)

    return map_batches(vectors, _SCHEMA, second)


def _best_of_task(batches: Iterator[pa.RecordBatch], blocks: dict, cutoffs: dict | None, k: int) -> Iterator[dict]:
    """Scan a partition once; without cutoffs list the best parts, with them resolve all rows that can reach them."""
    kept: dict[int, list[np.ndarray]] = {}
    for batch in batches:
        ids, column = batch.column("vec_id").to_numpy(), batch.column("vector")
        widths = np.array([len(v) for v in column], np.int64)
        for width in np.unique(widths):
            if int(width) not in blocks:
                continue
            rows = np.flatnonzero(widths == width)
            values = column.take(pa.array(rows)).flatten().to_numpy().reshape(len(rows), width)
            query_ids, queries = blocks[int(width)]
            for start in range(0, len(query_ids), 512):
                asked = query_ids[start : start + 512]
                picked = _candidates(queries[start : start + 512], values, asked, ids[rows], cutoffs, k)
                for query, vec_ids, scores in picked:
                    kept.setdefault(query, []).append(np.stack([-scores, vec_ids]))
                    if len(kept[query]) > 8:
                        kept[query] = [_least(kept[query], k)]
    for query in kept:
        kept[query] = [_least(kept[query], k)]
    if kept:
        sizes = [part[0].shape[1] for part in kept.values()]
        scores, vec_ids = np.concatenate([part[0] for part in kept.values()], axis=1)
        yield {"query_id": np.repeat(np.array(list(kept), np.int64), sizes), "vec_id": vec_ids, "score": -scores}


def _least(parts: list[np.ndarray], k: int) -> np.ndarray:
    """The first k columns of (negated score, id) in order."""
    joined = np.concatenate(parts, axis=1)
    return joined[:, np.lexsort((joined[1], joined[0]))[:k]]


def _candidates(queries: np.ndarray, values: np.ndarray, asked: np.ndarray, ids: np.ndarray, cutoffs: dict, k: int):
    """Per query, ids and full scores of the rows that its phase lets through."""
    parts = [_products(queries[:, cut], values[:, cut]) for cut in np.array_split(np.arange(queries.shape[1]), SLICES)]
    best_part = np.maximum.reduce(parts)
    own = asked[:, None] == ids[None, :]
    for at, query in enumerate(asked.tolist()):
        cutoff = cutoffs.get(query)
        if cutoff is None:
            # No cutoff yet (or fewer than k rows in all): the best k of every slice.
            near = min(k + int(own[at].sum()), len(ids))
            rows = np.unique(np.concatenate([_first(part[at], ids, near) for part in parts]))
        else:
            rows = np.flatnonzero(best_part[at] * SLICES >= cutoff)
        rows = rows[~own[at, rows]]
        scores = np.sum([part[at, rows] for part in parts], axis=0)
        if cutoff is not None:
            rows, scores = rows[scores >= cutoff], scores[scores >= cutoff]
        if len(rows):
            yield query, ids[rows], np.clip(scores, -_MOST, _MOST).astype(np.int64)


def _first(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Rows of the k highest scores, ties to the smaller id."""
    if len(scores) > k:
        least = np.partition(scores, len(scores) - k)[len(scores) - k]
        above, equal = np.flatnonzero(scores > least), np.flatnonzero(scores == least)
        equal = equal[np.argsort(ids[equal], kind="stable")]
        return np.concatenate([above, equal[: k - len(above)]])
    return np.arange(len(scores))


def _products(queries: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Exact inner products: in doubles where no sum can leave their whole numbers, else in Python's integers."""
    bound = np.abs(queries).max(initial=0) * np.abs(values).max(initial=0) * max(queries.shape[1], 1)
    if bound < _EXACT / SLICES:
        return queries @ values.T
    return np.array([[int(x) for x in row] for row in queries], object) @ np.array([[int(x) for x in row] for row in values], object).T


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every fiftieth embedding, the five others with the highest inner product."""
    vectors = integer_vectors(read(spark, data_dir, "embeddings"))
    return top_inner_products(vectors.where("vec_id % 50 = 0"), vectors)
