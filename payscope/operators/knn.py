"""Exact k-nearest-neighbour join under squared Euclidean distance.

Plan, for queries Q and index rows N:

* **Broadcast path** (query side under a size bound, checked before use):
  the query matrix is broadcast once; every index partition is scanned in
  ``mapInArrow`` where NumPy picks candidates with one matrix product per
  Arrow batch, rescores them exactly and keeps a running top-k per query.
  Each task emits at most ``k`` rows per query, so the only shuffle moves
  ``partitions x k`` rows per query into a per-query top-k window. The index
  is never broadcast, collected or held whole.
* **Sharded path** (query side over the bound): queries and index rows are
  packed into blocks of bounded size, one row each, with rows near each other
  in one block. Every task reads one block of either side and runs the same
  kernel, so vectors are stored once however many blocks there are. Distance
  bounds tell which blocks need not meet, and a sample of the index tells each
  query beforehand how far its k-th hit is at most.

Distances are exact: the matrix form ``|q|^2 + |x|^2 - 2 q.x``, in floats, only
selects candidates (within its rounding error of the k-th value), which are then
rescored as a left-to-right double sum of squared float differences. Ties are broken by
index id, so results do not depend on partitioning or batch size.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from payscope.schemas import INDEX_WIDTH
from payscope.session import cut_lineage, ship_package

# Largest query matrix (float32 bytes) shipped to every executor by broadcast.
MAX_BROADCAST_BYTES = 32 * 1024 * 1024
# Largest block of vectors where both sides are cut; every Python worker holds two of them.
MAX_BLOCK_BYTES = 8 * 1024 * 1024
# Index rows compared at a time, and elements of one matrix of distances or differences.
_CHUNK_ROWS = 4096
_BLOCK_ELEMENTS = 1 << 20
# Pairs of vectors whose exact distances are taken at a time: few, so that they stay in the processor's cache.
_EXACT_ROWS = 128
# Vectors with at most so many components that are not zero, such as hashed words, are compared by these alone.
_FEW_COMPONENTS = 16
# Index rows that every query is compared with first.
_SAMPLE_ROWS = 4096
_NO_ID = np.iinfo(np.int64).max

_CAND_SCHEMA = T.StructType(
    [
        T.StructField("query_id", T.LongType()),
        T.StructField("transaction_id", T.LongType()),
        T.StructField("distance", T.DoubleType()),
    ]
)


def _matrix(values, width: int, kind=np.float64) -> np.ndarray:
    """Stack a list column (Arrow list array or pandas Series of arrays) into an n x width matrix."""
    if isinstance(values, (pa.Array, pa.ChunkedArray)):
        flat = values.flatten()
        arr = flat.to_numpy(zero_copy_only=False)
        return np.asarray(arr, dtype=kind).reshape(-1, width)
    if len(values) == 0:
        return np.zeros((0, width), dtype=kind)
    return np.stack([np.asarray(v, dtype=np.float32) for v in values]).astype(kind)


def _add_rows(terms: np.ndarray, out: np.ndarray) -> None:
    """Sum every column from top to bottom; NumPy's sum does so too, unless there is only one column."""
    if terms.shape[1] == 1 and len(terms):
        out[:] = np.add.accumulate(terms, axis=0)[-1]
    else:
        np.add.reduce(terms, axis=0, out=out)


def _exact_distances(q: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Row-wise squared distance, summed left to right in double (as SQL would)."""
    out = np.empty(len(q), dtype=np.float64)
    for at in range(0, len(q), _EXACT_ROWS):
        part = slice(at, at + _EXACT_ROWS)
        # One row per component.
        diff = np.subtract(q[part].T, x[part].T, dtype=np.float64, order="C")
        diff *= diff
        _add_rows(diff, out[part])
    return out


def _filled(x: np.ndarray) -> tuple[np.ndarray, np.ndarray] | None:
    """Places, ascending, and values of each row's components that are not zero, one column per row; None if a row has many."""
    counts = np.count_nonzero(x, axis=1)
    most = int(counts.max(initial=0))
    if most > _FEW_COMPONENTS:
        return None
    rows, places = np.nonzero(x)
    slot = np.arange(len(rows)) - np.repeat(np.cumsum(counts) - counts, counts)
    out = np.full((most, len(x)), x.shape[1], np.int32), np.zeros((most, len(x)))
    out[0][slot, rows], out[1][slot, rows] = places, x[rows, places]
    return out


def _filled_distances(q: tuple[np.ndarray, np.ndarray], x: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """What `_exact_distances` gives, from the filled components of both sides: zeros add nothing to a sum."""
    out = np.empty(q[0].shape[1])
    for at in range(0, len(out), _CHUNK_ROWS):
        part = slice(at, at + _CHUNK_ROWS)
        (q_at, q_value), (x_at, x_value) = ((places[:, part], values[:, part]) for places, values in (q, x))
        # Where each component comes when both sides are merged by place; of two at one place, the first takes the difference.
        q_order, x_order = (np.repeat(np.arange(len(side), dtype=np.int32)[:, None], side.shape[1], axis=1) for side in (q_at, x_at))
        q_value, x_value = q_value.copy(), x_value.copy()
        for i in range(len(q_at)):
            for j in range(len(x_at)):
                before = x_at[j] < q_at[i]
                q_order[i] += before
                x_order[j] += ~before
                same = x_at[j] == q_at[i]
                q_value[i] -= x_value[j] * same
                x_value[j] *= ~same
        merged = np.zeros((len(q_at) + len(x_at), q_at.shape[1]))
        pair = np.arange(q_at.shape[1])
        merged[q_order, pair], merged[x_order, pair] = q_value, x_value
        merged *= merged
        _add_rows(merged, out[part])
    return out


def _select(rows, dist, ids, nq: int, k: int):
    """Keep the ``k`` smallest (distance, id) entries of every query row."""
    if len(rows) == 0:
        return rows, dist, ids
    order = np.lexsort((ids, dist, rows))
    rows, dist, ids = rows[order], dist[order], ids[order]
    start = np.searchsorted(rows, np.arange(nq))
    rank = np.arange(len(rows)) - start[rows]
    keep = rank < k
    return rows[keep], dist[keep], ids[keep]


class TopK:
    """Running top-k of one query set over a stream of index blocks."""

    def __init__(self, qids: np.ndarray, qmat: np.ndarray, k: int, exclude_self: bool = False):
        self.qids = np.asarray(qids, dtype=np.int64)
        self.q = np.asarray(qmat)
        self.qn = np.einsum("ij,ij->i", self.q, self.q, dtype=np.float64) if len(self.q) else np.zeros(0)
        self.filled = _filled(self.q) if len(self.q) else None
        self.k = k
        self.exclude_self = exclude_self
        self.rows = np.zeros(0, dtype=np.int64)
        self.dist = np.zeros(0, dtype=np.float64)
        self.ids = np.zeros(0, dtype=np.int64)
        self.worst = np.full(len(self.qids), np.inf)  # no distance beyond it counts

    def offer(self, ids: np.ndarray, x: np.ndarray, owners: np.ndarray | None = None) -> None:
        """Take index rows (ids, matrix).

        ``owners`` are what ``exclude_self`` compares with the query ids, where
        that is not the rows' ids.
        """
        ids = np.asarray(ids, dtype=np.int64)
        owners = ids if owners is None else np.asarray(owners, dtype=np.int64)
        for at in range(0, len(ids) if len(self.qids) else 0, _CHUNK_ROWS):
            part = slice(at, at + _CHUNK_ROWS)
            self._offer(ids[part], x[part], owners[part])

    def _rough(self, x: np.ndarray):
        """For slices of the queries, their squared distances to `x` without |q|^2, and how far rounding may put them off."""
        xn = np.einsum("ij,ij->i", x, x, dtype=np.float64)
        # Floats are precise enough to choose candidates by, unless squares overflow.
        kind = np.float32 if max(self.qn.max(), xn.max()) < 1e30 else np.float64
        error = 4 * np.finfo(kind).eps * (x.shape[1] + 4)
        # (q, 1) times (-2x, |x|^2) is |x|^2 - 2 q.x.
        right = np.empty((x.shape[1] + 1, len(x)), kind)
        np.multiply(x.T, -2, out=right[:-1], casting="same_kind")
        right[-1] = xn
        chunk = max(1, _BLOCK_ELEMENTS // len(x))
        left = np.ones((min(chunk, len(self.q)), x.shape[1] + 1), kind)
        for lo in range(0, len(self.q), chunk):
            hi = min(len(self.q), lo + chunk)
            left[: hi - lo, :-1] = self.q[lo:hi]
            yield lo, hi, left[: hi - lo] @ right, error * (self.qn[lo:hi] + xn.max()) + 1e-30

    def expect(self, x: np.ndarray, k: int) -> None:
        """Take index rows that are offered later on, here or elsewhere: nothing beyond the k-th nearest of them counts."""
        if len(x) < k or not len(self.qids):
            return
        for lo, hi, rough, slack in self._rough(x):
            kth = np.partition(rough, k - 1, axis=1)[:, k - 1] + self.qn[lo:hi] + slack
            self.worst[lo:hi] = np.minimum(self.worst[lo:hi], kth)

    def _offer(self, ids: np.ndarray, x: np.ndarray, owners: np.ndarray) -> None:
        nq, kk = len(self.qids), min(self.k, len(ids))
        found = [(self.rows, self.dist, self.ids)]
        filled = _filled(x) if self.filled else None
        for lo, hi, rough, slack in self._rough(x):
            if self.exclude_self:
                own = np.flatnonzero(np.isin(owners, self.qids[lo:hi]))
                rough[:, own] = np.where(self.qids[lo:hi, None] == owners[own], np.inf, rough[:, own])

            def within(limit: np.ndarray) -> np.ndarray:
                # Rounded up: a limit cut to a float could fall below a candidate.
                return rough <= np.nextafter(limit.astype(rough.dtype), rough.dtype.type(np.inf))[:, None]

            limit = self.worst[lo:hi] - self.qn[lo:hi] + slack
            near = within(limit)
            many = np.flatnonzero(np.count_nonzero(near, axis=1) > 4 * self.k)
            if len(many):
                limit[many] = np.minimum(limit[many], np.partition(rough[many], kk - 1, axis=1)[:, kk - 1] + 2 * slack[many])
                near = within(limit)
            r, c = np.divmod(np.flatnonzero(near), len(ids))
            if self.exclude_self:
                other = rough[r, c] < np.inf
                r, c = r[other], c[other]
            r += lo
            # Equal vectors can tie by the thousand: rescore in slices and keep only the best of each.
            step = max(1, _BLOCK_ELEMENTS // max(1, x.shape[1]))
            for at in range(0, len(r), step):
                rs, cs = r[at : at + step], c[at : at + step]
                if filled:
                    dist = _filled_distances([side[:, rs] for side in self.filled], [side[:, cs] for side in filled])
                else:
                    dist = _exact_distances(self.q[rs], x[cs])
                found.append(_select(rs, dist, ids[cs], nq, self.k))
        if len(found) > 1:
            self.rows, self.dist, self.ids = _select(*map(np.concatenate, zip(*found)), nq, self.k)
            last = np.flatnonzero(np.bincount(self.rows, minlength=nq) == self.k)
            self.worst[last] = self.dist[np.searchsorted(self.rows, last, side="right") - 1]

    def result(self) -> pd.DataFrame:
        return pd.DataFrame(
            {"query_id": self.qids[self.rows], "transaction_id": self.ids, "distance": self.dist}
        )


def rank_candidates(cands: DataFrame, k: int, query_col: str = "query_id", id_col: str = "transaction_id") -> DataFrame:
    """Global top-k per query from local candidates, ranked by (distance, id)."""
    w = Window.partitionBy(query_col).orderBy(F.col("distance").asc(), F.col(id_col).asc())
    return (
        cands.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= k)
        .select(query_col, "rank", id_col, "distance")
    )


def _broadcast_candidates(queries: pa.Table, index: DataFrame, k: int, width: int, exclude_self: bool) -> DataFrame:
    spark = index.sparkSession
    qids = queries.column(0).to_numpy()
    qmat = _matrix(queries.column(1).combine_chunks(), width, np.float32)
    shared = spark.sparkContext.broadcast((qids, qmat))

    def scan(batches):
        ids_q, mat_q = shared.value
        top = TopK(ids_q, mat_q, k, exclude_self)
        for batch in batches:
            if batch.num_rows == 0:
                continue
            for at in range(0, batch.num_rows, _CHUNK_ROWS):
                part = batch.slice(at, _CHUNK_ROWS)
                top.offer(part.column(0).to_numpy(zero_copy_only=False), _matrix(part.column(1), width, np.float32))
        yield pa.RecordBatch.from_pandas(top.result(), preserve_index=False)

    return index.mapInArrow(scan, _CAND_SCHEMA)


def _tour(pivots: np.ndarray) -> np.ndarray:
    """The pivots in an order that goes from each to the nearest one left, so that neighbours have near numbers."""
    left, order = list(range(1, len(pivots))), [0]
    while left:
        order.append(left.pop(int(((pivots[left] - pivots[order[-1]]) ** 2).sum(1).argmin())))
    return pivots[order]


def _blocks(rows: DataFrame, pivots: np.ndarray, width: int, count: int, block_rows: int,
            sample: np.ndarray | None = None, k: int = 0) -> DataFrame:
    """Rows (`id`, `vector`) packed into about `count` blocks of at most `block_rows`, one row per block.

    Rows go by their nearest pivots, so a block holds neighbours. All of a
    block's vectors are within `reach` of its `centre`. `limits` says how far each
    row's k-th nearest of the `sample` is at most.
    """
    shared = rows.sparkSession.sparkContext.broadcast((pivots, sample))
    norms = np.einsum("ij,ij->i", pivots, pivots)

    def place(batches):
        for whole, at in ((whole, at) for whole in batches for at in range(0, whole.num_rows, _CHUNK_ROWS)):
            batch = whole.slice(at, _CHUNK_ROWS)
            cell = np.argmin(norms[None, :] - 2.0 * (_matrix(batch.column(1), width) @ shared.value[0].T), axis=1)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(cell.astype(np.int32))], ["id", "vector", "cell"])

    def packed(parts: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        ids, x = (np.concatenate(side) for side in zip(*parts))
        centre = x.mean(axis=0, dtype=np.float64)
        reach = max(np.sqrt(((x[at : at + _CHUNK_ROWS] - centre) ** 2).sum(1).max()) for at in range(0, len(x), _CHUNK_ROWS))
        top = TopK(ids, x, k)
        if shared.value[1] is not None:
            top.expect(shared.value[1], k)
        block = {"rows": len(ids), "centre": centre, "reach": reach, "limits": top.worst.tobytes(), "ids": ids.tobytes(), "vectors": x.tobytes()}
        return pa.RecordBatch.from_pylist([block])

    def pack(batches):
        held, parts = 0, []
        for batch in batches:
            at = 0
            while at < batch.num_rows:
                part = batch.slice(at, block_rows - held)
                parts.append((part.column(0).to_numpy(), _matrix(part.column(1), width, np.float32)))
                at, held = at + part.num_rows, held + part.num_rows
                if held == block_rows:
                    yield packed(parts)
                    held, parts = 0, []
        if parts:
            yield packed(parts)

    placed = rows.mapInArrow(place, "id bigint, vector array<float>, cell int")
    dealt = placed.repartitionByRange(count, "cell", F.xxhash64("id", "vector")).select("id", "vector")
    blocks = dealt.mapInArrow(pack, "rows bigint, centre array<double>, reach double, limits binary, ids binary, vectors binary")
    return cut_lineage(blocks.withColumn("block", F.monotonically_increasing_id()))


def near_cells(pivots: np.ndarray, asked: dict[int, float], stored: dict[int, tuple[float, int]], k: int) -> list[tuple[int, int]]:
    """Pairs (query cell, index cell) that can hold one of the k nearest rows of a query.

    `asked` has the reach of each query cell, `stored` the reach and the rows
    of each index cell. By the triangle inequality, every query of a cell has k
    rows within the farthest point of the nearest index cells that hold k rows
    together; cells that begin beyond it are left out.
    """
    cells = np.array(sorted(stored), np.int64)
    reach = np.array([stored[c][0] for c in cells.tolist()])
    rows = np.array([stored[c][1] for c in cells.tolist()])
    pairs = []
    for cell, own in asked.items():
        apart = np.sqrt(((pivots[cells] - pivots[cell]) ** 2).sum(1))
        farthest = apart + reach + own
        order = np.argsort(farthest)
        enough = min(int(np.searchsorted(np.cumsum(rows[order]), k)), len(order) - 1)
        limit = farthest[order[enough]] * (1 + 1e-6) + 1e-9 if rows.sum() >= k else np.inf
        pairs += [(cell, int(c)) for c in cells[apart - reach - own <= limit]]
    return pairs


def _sharded_candidates(queries: DataFrame | None, index: DataFrame, k: int, width: int, exclude_self: bool,
                        block_rows: int, max_pivots: int = 256) -> DataFrame:
    """Candidates from pairs of bounded blocks of queries and index rows, without blocks too far apart to matter."""
    spark = index.sparkSession
    n_index, copies = index.groupBy("transaction_id").count().agg(F.sum("count"), F.max("count")).first()
    n_queries = n_index if queries is None else queries.count()
    if not n_index or not n_queries:
        return spark.createDataFrame([], _CAND_SCHEMA)
    drawn = index.sample(min(1.0, _SAMPLE_ROWS / n_index), seed=42).limit(2 * _SAMPLE_ROWS).toArrow()
    sample = _matrix(drawn.column(1).combine_chunks(), width, np.float32)
    pivots = _tour(np.unique(sample[:: -(-len(sample) // min(max_pivots, max(1, n_index // 64)))].astype(np.float64), axis=0))
    needed = k + (copies if exclude_self else 0)
    # Enough blocks that their pairs keep all cores busy.
    least = math.ceil(math.sqrt(3 * spark.sparkContext.defaultParallelism))

    def stored(rows: DataFrame, n: int, **asking) -> DataFrame:
        return _blocks(rows.toDF("id", "vector"), pivots, width, max(least, -(-n // block_rows)), block_rows, **asking)

    q = stored(index if queries is None else queries, n_queries, sample=sample, k=needed)
    x = q if queries is None else stored(index, n_index)
    # One row per block reaches Spark's driver, without its vectors.
    sides = [df.select("block", "centre", "reach", "rows").collect() for df in (q, x)]
    centres = np.array([r.centre for side in sides for r in side])
    asked = {at: r.reach for at, r in enumerate(sides[0])}
    found = {at: (r.reach, r.rows) for at, r in enumerate(sides[1], len(asked))}
    meets: dict[int, list[int]] = {}
    for a, b in near_cells(centres, asked, found, needed):
        meets.setdefault(sides[0][a].block, []).append(sides[1][b - len(asked)].block)
    # As an Arrow table it needs no Python workers of its own.
    met = spark.createDataFrame(pa.table({"block": pa.array(meets, pa.int64()), "meets": pa.array(meets.values(), pa.list_(pa.int64()))}))

    def compare(batches):
        for batch in batches:
            for pair in zip(*batch.columns):
                limits, q_ids, q_vectors, x_ids, x_vectors = (
                    np.frombuffer(value.as_buffer(), kind)
                    for value, kind in zip(pair, (np.float64, np.int64, np.float32, np.int64, np.float32))
                )
                top = TopK(q_ids, q_vectors.reshape(-1, width), k, exclude_self)
                top.worst = limits.copy()
                top.offer(x_ids, x_vectors.reshape(-1, width))
                yield pa.RecordBatch.from_pandas(top.result(), preserve_index=False)

    asking = q.join(F.broadcast(met), "block").select("meets", "limits", F.col("ids").alias("q_ids"), F.col("vectors").alias("q_vectors"))
    # This hint has each task read one partition of either side, instead of sending vectors to all pairs.
    pairs = asking.hint("shuffle_replicate_nl").join(x.select("block", "ids", "vectors"), F.expr("array_contains(meets, block)"))
    return pairs.select("limits", "q_ids", "q_vectors", "ids", "vectors").mapInArrow(compare, _CAND_SCHEMA)


def knn_join(
    queries: DataFrame | None,
    index: DataFrame,
    k: int = 5,
    width: int = INDEX_WIDTH,
    exclude_self: bool = False,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
    strategy: str = "auto",
) -> DataFrame:
    """Exact top-k index rows per query: ``(query_id, rank, transaction_id, distance)``.

    ``queries`` has ``query_id`` and ``qvec`` (valid float vectors); ``index``
    has ``transaction_id`` and ``embedding`` (valid float vectors). Repeated
    index ids and rows all take part. Each query gets ``min(k, index rows)``
    ranks ordered by distance then id; with ``exclude_self`` a query never
    matches an index row of its own id. Without ``queries``, every index row is
    one, under its own id.
    """
    ship_package(index.sparkSession)
    cap_rows = max(1, max_broadcast_bytes // (4 * width + 8))
    block_rows = max(1, min(max_broadcast_bytes, MAX_BLOCK_BYTES) // (4 * width + 8))
    x = index.select(F.col("transaction_id").cast("bigint"), F.col("embedding").cast("array<float>"))
    q = None if queries is None else queries.select(F.col("query_id").cast("bigint"), F.col("qvec").cast("array<float>"))
    if strategy not in ("auto", "broadcast", "sharded"):
        raise ValueError(f"unknown strategy {strategy!r}")
    if strategy != "sharded":
        sample = (x if q is None else q).limit(cap_rows + 1).toArrow()
        if sample.num_rows <= cap_rows or strategy == "broadcast":
            if sample.num_rows > cap_rows:
                raise ValueError("query side exceeds the broadcast bound")
            cands = _broadcast_candidates(sample, x, k, width, exclude_self)
            return rank_candidates(cands, k)
    return rank_candidates(_sharded_candidates(q, x, k, width, exclude_self, block_rows), k)
