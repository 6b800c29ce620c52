"""Connected components of a link table, by union-find in tasks and star rounds between them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payscope.llm.frames import map_batches
from payscope.session import cut_lineage

_EDGES = "high bigint, low bigint"


def connected_components(links: DataFrame) -> DataFrame:
    """Each linked node with the smallest node it can reach: `node`, `component`.

    `links` has two bigint columns. Every task first reduces its links to a
    forest. Then each round ties every node's neighbours to the smallest of
    them, until nothing changes; this takes about log(longest path) rounds.
    Rounds are checkpointed, and no node or component is gathered whole.
    """
    left, right = links.columns
    edges = links.where(F.col(left) != F.col(right)).select(F.greatest(left, right).alias("high"), F.least(left, right).alias("low"))
    edges = cut_lineage(map_batches(edges, _EDGES, _local_forests))
    before = _fingerprint(edges)
    while before[0]:
        edges = cut_lineage(_tie_lower(_tie_higher(edges)))
        after = _fingerprint(edges)
        if after == before:
            break
        before = after
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component"))


def _local_forests(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Union-find over the links of one partition, batch by batch; yields (node, root)."""
    for batch in batches:
        parent: dict[int, int] = {}

        def find(node: int) -> int:
            root = node
            while (up := parent.setdefault(root, root)) != root:
                root = up
            while parent[node] != root:
                parent[node], node = root, parent[node]
            return root

        for high, low in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            a, b = find(high), find(low)
            parent[max(a, b)] = min(a, b)
        nodes = [node for node in parent if find(node) != node]
        yield {"high": np.array(nodes, np.int64), "low": np.array([find(node) for node in nodes], np.int64)}


def _tie_higher(edges: DataFrame) -> DataFrame:
    """Link every node's higher neighbours to the smallest node among it and its neighbours."""
    both = edges.union(edges.select("low", "high")).toDF("node", "other")
    least = both.groupBy("node").agg(F.min("other").alias("least"))
    return (
        both.where("other > node").join(least, "node").select(F.col("other").alias("high"), F.least("node", "least").alias("low")).distinct()
    )


def _tie_lower(edges: DataFrame) -> DataFrame:
    """Link every node and its lower neighbours to the smallest of them."""
    least = edges.groupBy("high").agg(F.min("low").alias("least"))
    lower = edges.join(least, "high").where("low > least").select(F.col("low").alias("high"), F.col("least").alias("low"))
    return lower.union(least).distinct()


def _fingerprint(edges: DataFrame) -> tuple:
    """Count and order-free checksum of the edges, to see whether a round changed them."""
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first())
