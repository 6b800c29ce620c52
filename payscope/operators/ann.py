"""Approximate nearest neighbours with an inverted-file (IVF) index.

* **Lists.** Built once by :func:`build_ivf` and stored partitioned by list
  id. MLlib k-means (k-means||, distributed) learns the centroids from all
  index vectors; each index row belongs to the list of its nearest centroid.
  There are about sqrt(rows) lists, so centroids and lists grow alike; the
  centroids are broadcast, up to a checked size.
* **Search.** :func:`ivf_search` reads only the list partitions its queries
  probe (partition pruning), so a search does not scan the whole index.
* **Probes.** Each query visits its ``n_probe`` nearest lists (default
  ``2 * sqrt(n_lists)``, at least 8). Only those lists' rows are compared
  with it, so the work per query is about ``n_probe / n_lists`` of an exact
  scan: 3% of it at 4096 lists.
* **Skew.** Lists are uneven (vectors cluster by category and country), so a
  list's rows are cut into sub-lists of bounded size, and the queries that
  probe it into blocks. Every sub-list meets every block; no group grows with
  the largest cluster or the most wanted list.
* **Codes.** A query goes to every list that it probes, so what travels there is
  not its vector but a code of an eighth of the size, and rows are compared by
  their codes too. Only the best ``finalists`` of each query then meet its
  vector.
* **Exact distances.** Finalists are ranked by their vectors, so every returned
  distance is the true distance; only recall is approximate.
* **No short answers.** A query whose probed lists hold fewer rows than it
  needs is searched exactly over all lists instead, so every query gets
  ``min(k, index rows)`` ranks.
"""

from __future__ import annotations

import math
from typing import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from payscope.functions.codes import unpack, vector_code
from payscope.operators.knn import TopK, _CAND_SCHEMA, _exact_distances, _matrix, rank_candidates
from payscope.schemas import INDEX_WIDTH
from payscope.session import cut_lineage, ship_package


MAX_CENTROID_BYTES = 256 * 1024 * 1024  # of float32; reached by an index of 30 billion vectors


def train_lists(index: DataFrame, n_lists: int, seed: int = 42, max_iter: int = 20) -> np.ndarray:
    """Centroids of ``n_lists`` lists, from k-means over all index vectors."""
    feats = index.select(array_to_vector(F.col("embedding").cast("array<double>")).alias("features"))
    model = KMeans(k=n_lists, seed=seed, maxIter=max_iter, initMode="k-means||").fit(feats)
    return np.array([np.asarray(c, dtype=np.float64) for c in model.clusterCenters()])


def _nearest_lists(centroids: np.ndarray, n_probe: int, width: int):
    """A pandas UDF: the ``n_probe`` nearest list ids of each vector."""
    ship_package()
    cn = np.einsum("ij,ij->i", centroids, centroids)

    @F.pandas_udf(T.ArrayType(T.IntegerType()))
    def probe(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for s in batches:
            if len(s) == 0:
                yield pd.Series([], dtype=object)
                continue
            x = _matrix(s, width)
            d = cn[None, :] - 2.0 * (x @ centroids.T)
            p = min(n_probe, len(centroids))
            near = np.argpartition(d, p - 1, axis=1)[:, :p] if p < len(centroids) else np.tile(
                np.arange(len(centroids)), (len(x), 1)
            )
            yield pd.Series([row.astype(np.int32) for row in near], index=s.index)

    return probe


def build_ivf(index: DataFrame, root: str, n_lists: int | None = None, width: int = INDEX_WIDTH,
              max_group_rows: int = 50_000, seed: int = 42) -> int:
    """Build the IVF lists of an index and store them under ``root``; returns the list count.

    ``root/centroids`` holds one row per list; ``root/lists`` holds every index
    row with its ``list`` and ``sub`` (sub-list) ids, a number of its own (``row``)
    and its vector's ``code``, partitioned by list, so a search reads only the
    lists it probes.
    """
    ship_package(index.sparkSession)
    spark = index.sparkSession
    # Read several times from here on, so what it takes to make the index rows is done once.
    x = cut_lineage(index.select(F.col("transaction_id").cast("bigint"), F.col("embedding").cast("array<float>")))
    total = x.count()
    if total == 0:
        raise ValueError("cannot build lists over an empty index")
    lists = min(n_lists or max(1, int(round(math.sqrt(total)))), total, MAX_CENTROID_BYTES // (4 * width))
    centroids = train_lists(x, lists, seed)
    nearest_one = _nearest_lists(centroids, 1, width)
    assigned = x.select("*", nearest_one(F.col("embedding"))[0].alias("list"), F.monotonically_increasing_id().alias("row"))
    sizes = assigned.groupBy("list").agg(F.count(F.lit(1)).alias("n"))
    # One row per list (bounded by the list count): how many sub-lists it is cut into.
    subs = sizes.select("list", F.greatest(F.lit(1), F.ceil(F.col("n") / F.lit(max_group_rows))).cast("int").alias("subs"))
    (
        assigned.join(F.broadcast(subs), "list")
        .withColumn("sub", F.pmod(F.xxhash64("transaction_id", F.spark_partition_id()), F.col("subs")).cast("int"))
        .select("list", "sub", "row", "transaction_id", vector_code("embedding", width).alias("code"), "embedding")
        .write.partitionBy("list")
        .parquet(f"{root}/lists")
    )
    rows = [(i, [float(v) for v in c], total) for i, c in enumerate(centroids)]
    centroid_df = spark.createDataFrame(rows, "list int, centroid array<double>, total bigint").join(subs, "list", "left")
    centroid_df.write.parquet(f"{root}/centroids")
    return len(centroids)


def ivf_search(queries: DataFrame, root: str, k: int = 5, n_probe: int | None = None, width: int = INDEX_WIDTH,
               exclude_self: bool = False, max_group_queries: int = 20_000, finalists: int | None = None) -> DataFrame:
    """Approximate top-k per query from stored IVF lists: ``(query_id, rank, transaction_id, distance)``.

    Each query goes to its ``n_probe`` nearest lists (and all their
    sub-lists); only the probed list partitions are read. The ``finalists``
    rows (default ``4 * k``) with the nearest codes are ranked by their exact
    distances.
    """
    spark = queries.sparkSession
    ship_package(spark)
    cents = spark.read.parquet(f"{root}/centroids").orderBy("list").collect()
    centroids = np.array([r["centroid"] for r in cents], dtype=np.float64)
    lists = len(centroids)
    probes = n_probe or min(lists, max(8, 2 * int(math.ceil(math.sqrt(lists)))))
    near = _nearest_lists(centroids, probes, width)
    asked = cut_lineage(queries.select(F.col("query_id").cast("bigint"), F.col("qvec").cast("array<float>")))
    coded = cut_lineage(asked.select("query_id", vector_code("qvec", width).alias("qcode"), near(F.col("qvec")).alias("lists")))
    probing = coded.select("query_id", "qcode", F.explode("lists").alias("list"))
    # One row per probed list reaches Spark's driver: into how many blocks its queries are cut.
    wanted = {r["list"]: r["count"] for r in probing.groupBy("list").count().collect()}
    cuts = spark.createDataFrame(
        [(r["list"], r["subs"] or 1, -(-wanted[r["list"]] // max_group_queries)) for r in cents if r["list"] in wanted],
        "list int, subs int, blocks int",
    )
    qs = (
        probing.join(F.broadcast(cuts), "list")
        .withColumn("block", F.pmod(F.xxhash64("query_id"), F.col("blocks")).cast("int"))
        .withColumn("sub", F.explode(F.sequence(F.lit(0), F.col("subs") - 1)))
    )
    rows = spark.read.parquet(f"{root}/lists").where(F.col("list").isin(list(wanted)))
    xs = (
        rows.select("list", "sub", "row", "transaction_id", "code")
        .join(F.broadcast(cuts.drop("subs")), "list")
        .withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    )

    def group(qpdf: pd.DataFrame, xpdf: pd.DataFrame) -> pd.DataFrame:
        if len(qpdf) == 0 or len(xpdf) == 0:
            return pd.DataFrame({"query_id": [], "row": [], "distance": []}).astype(
                {"query_id": "int64", "row": "int64", "distance": "float64"}
            )
        top = TopK(qpdf["query_id"].to_numpy(), unpack(qpdf["qcode"], width), finalists or 4 * k, exclude_self)
        top.offer(xpdf["row"].to_numpy(), unpack(xpdf["code"], width), xpdf["transaction_id"].to_numpy())
        return top.result().rename(columns={"transaction_id": "row"})

    near_codes = (
        qs.select("list", "sub", "block", "query_id", "qcode")
        .groupBy("list", "sub", "block")
        .cogroup(xs.groupBy("list", "sub", "block"))
        .applyInPandas(group, "query_id bigint, row bigint, distance double")
    )
    pairs = (
        rank_candidates(near_codes, finalists or 4 * k, id_col="row")
        .select("query_id", "row")
        .join(asked, "query_id")
        .join(rows.select("row", "transaction_id", "embedding"), "row")
        .select("query_id", "transaction_id", "qvec", "embedding")
    )

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            distances = _exact_distances(_matrix(batch.column(2), width), _matrix(batch.column(3), width))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(distances)], ["query_id", "transaction_id", "distance"])

    found = cut_lineage(rank_candidates(pairs.mapInArrow(measure, _CAND_SCHEMA), k))
    # Queries whose probed lists held fewer rows than the answer needs get an
    # exact search over every list, so each query still gets min(k, rows) ranks.
    need = min(k, int(cents[0]["total"]) - (1 if exclude_self else 0)) if cents else 0
    short = (
        asked.join(found.groupBy("query_id").agg(F.count(F.lit(1)).alias("n")), "query_id", "left")
        .where(F.coalesce(F.col("n"), F.lit(0)) < need)
        .select("query_id", "qvec")
    )
    if short.limit(1).count() == 0:
        return found
    from payscope.operators.knn import knn_join

    everything = spark.read.parquet(f"{root}/lists").select("transaction_id", "embedding")
    exact = knn_join(short, everything, k=k, width=width, exclude_self=exclude_self)
    return found.join(short.select("query_id"), "query_id", "left_anti").unionByName(exact)
