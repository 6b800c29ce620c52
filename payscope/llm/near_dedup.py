"""Near-duplicate documents: SuperMinHash signatures, banding, exact confirmation and grouping.

Documents with equal shingle sets form one class at once, so a text that
fills a third of the table costs as much as one copy. Classes that share a
band are candidates. Comparing everything within a band would take the square
of its size; instead each band first compares its members with the smallest
one only, which ties nearly all true groups together. Documents that resemble
each other by half of what links them form clusters. Members of a band that lie
in different clusters are compared by signature, and clusters with a close pair
become one. Within a cluster, members of different groups are then compared.
Both comparisons run in blocks of bounded size. So every pair that shares a
band is judged, and all links are confirmed on whole sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payscope.llm.components import connected_components
from payscope.llm.frames import map_batches, read, stored
from payscope.llm.minhash import BANDS, ROWS, band_hashes, signature
from payscope.llm.words import WordRuns
from payscope.session import cut_lineage

SIMILARITY = 80  # per cent of the union that a linked pair shares
_CLOSE = int(BANDS * ROWS * 0.68)  # equal slots of a pair worth confirming: 5 deviations below 0.8
_BLOCK = 512  # members of a cluster compared with as many others in one group of rows

_PRINTS = "doc_id bigint, n_shingles bigint, set_key bigint, slots binary, bands array<bigint>"


def fingerprints(documents: DataFrame, words: int) -> DataFrame:
    """Per document: size, 64-bit key and signature of its set of `words`-word shingles."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            sets = [WordRuns(text).shingles(words) for text in batch.column("text").to_pylist()]
            values = [signature(s) for s in sets]
            yield {
                "doc_id": batch.column("doc_id"),
                "n_shingles": [len(s) for s in sets],
                "set_key": [_set_key(s) for s in sets],
                "slots": [(v[: BANDS * ROWS] & np.uint64(255)).astype(np.uint8).tobytes() for v in values],
                "bands": [band_hashes(v) if len(s) else None for s, v in zip(sets, values)],
            }

    return map_batches(documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text"), _PRINTS, rows)


def _set_key(elements: np.ndarray) -> int:
    """A 64-bit key of a sorted set: position-weighted, so that it depends on every element."""
    weights = np.arange(len(elements), dtype=np.uint64) * np.uint64(2) + np.uint64(0x9E3779B97F4A7C15)
    return int((elements * weights + (elements >> np.uint64(32)) * weights).sum(dtype=np.uint64).view(np.int64))


def near_duplicates(documents: DataFrame, words: int = 5) -> DataFrame:
    """Group documents whose sets of `words`-word shingles overlap by 80 % of their union or more.

    Returns, per row of `documents`: `doc_id`, `n_shingles`, `component_id`
    (smallest doc_id reachable over links, its own included) and `kept` (one
    document of each group). Documents without words are linked with nothing
    and kept. Rows without an id are grouped by their text but never lead a
    group that has an id. Rows that repeat an id are judged by their own text.
    """
    prints = cut_lineage(fingerprints(documents, words))
    named = prints.where("n_shingles > 0 and doc_id is not null")
    classes = cut_lineage(named.groupBy("set_key", "n_shingles").agg(F.min("doc_id").alias("class_id")))
    leading = classes.select("set_key", F.col("class_id").alias("doc_id"))
    leaders = named.join(leading, ["set_key", "doc_id"], "left_semi").dropDuplicates(["doc_id", "set_key"])
    members = leaders.select(F.col("doc_id").alias("member"), F.explode("bands").alias("band"))
    bands = members.groupBy("band").agg(F.min("member").alias("first"), F.max("member").alias("last")).where("first < last")
    shared = stored(members.join(bands, "band").where("member > first").select("band", "first", "member"), "bands")
    pairs = cut_lineage(shared.select(F.col("first").alias("a"), F.col("member").alias("b")).distinct())
    sets = stored(_paired_sets(pairs, documents, leaders, words), "shingles")
    compared = cut_lineage(_compared(pairs, sets))
    groups = connected_components(compared.where("linked").select("a", "b"))
    clusters = connected_components(compared.select("a", "b"))
    # A band's smallest member has been compared with all others.
    others = shared.select(F.col("member").alias("doc_id"), F.col("band").alias("cluster"))
    close = cut_lineage(_links_between_groups(others, clusters, sets.drop("shingles")))
    if not close.isEmpty():
        clusters = connected_components(clusters.toDF("a", "b").union(close))
    clusters = clusters.union(clusters.select("component", "component").distinct()).toDF("doc_id", "cluster")
    more = cut_lineage(_links_between_groups(clusters, groups, sets))
    if not more.isEmpty():
        groups = connected_components(groups.toDF("a", "b").union(more))

    located = classes.join(groups, classes.class_id == groups.node, "left").select(
        "set_key", "n_shingles", F.coalesce("component", "class_id").alias("component_id")
    )
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return (
        prints.select("doc_id", "n_shingles", "set_key")
        .join(located, ["set_key", "n_shingles"], "left")
        .select("doc_id", "n_shingles", component.alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.col("component_id").isNull()))
    )


def _paired_sets(pairs: DataFrame, documents: DataFrame, leaders: DataFrame, words: int) -> DataFrame:
    """The whole shingle set and the signature of every document that is in a pair."""
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    wanted = leaders.select("doc_id", "slots").join(wanted, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    texts = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").join(wanted, "doc_id")

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            sets = [WordRuns(text).shingles(words).view(np.int64) for text in batch.column("text").to_pylist()]
            yield {"doc_id": batch.column("doc_id"), "slots": batch.column("slots"), "shingles": sets}

    return map_batches(texts, "doc_id bigint, slots binary, shingles array<bigint>", rows)


def _compared(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs that share at least half of what links documents, with `linked` by their whole sets."""
    left, right = (sets.select(F.col("doc_id").alias(name), F.col("shingles").alias(f"set_{name}")) for name in ("a", "b"))
    both = pairs.join(right, "b").join(left, "a")
    common = F.size(F.array_intersect("set_a", "set_b"))
    share = 100 * common / (F.size("set_a") + F.size("set_b") - common)
    return both.select("a", "b", share.alias("share")).where(F.col("share") >= SIMILARITY / 2).select(
        "a", "b", (F.col("share") >= SIMILARITY).alias("linked")
    )


def _links_between_groups(clusters: DataFrame, groups: DataFrame, sets: DataFrame) -> DataFrame:
    """Links that join the groups met in each cluster (`doc_id`, `cluster`).

    Links are confirmed on `shingles` if `sets` has them, else judged by
    signature. A cluster's largest group is not compared with itself, only
    with the rest.
    """
    placed = clusters.join(groups.toDF("doc_id", "component"), "doc_id", "left").select(
        "doc_id", "cluster", F.coalesce("component", "doc_id").alias("component")
    )
    sizes = placed.groupBy("cluster", "component").agg(F.count("*").alias("members"))
    mixed = (
        sizes.groupBy("cluster")
        .agg(F.max(F.struct("members", "component")).alias("main"), F.sum("members").alias("members"))
        .where("members > main.members")
        .select(
            "cluster",
            F.col("main.component").alias("main"),
            F.ceil(F.col("main.members") / _BLOCK).cast("int").alias("main_blocks"),
            F.ceil((F.col("members") - F.col("main.members")) / _BLOCK).cast("int").alias("blocks"),
        )
    )
    # Blocks of the main group have negative numbers; every pair of blocks with one other block meets once.
    in_main = F.col("component") == F.col("main")
    spread = F.xxhash64("doc_id")
    block = F.when(in_main, -1 - F.pmod(spread, "main_blocks")).otherwise(F.pmod(spread, "blocks")).cast("int")
    partner = F.explode(F.sequence(F.when(in_main, 0).otherwise(-F.col("main_blocks")), F.col("blocks") - 1))
    rows = (
        placed.join(mixed, "cluster")
        .select("cluster", "component", "doc_id", block.alias("block"), partner.alias("partner"))
        .select("cluster", F.least("block", "partner").alias("x"), F.greatest("block", "partner").alias("y"), "block", "component", "doc_id")
        .join(sets, "doc_id")
        .repartition("cluster", "x", "y")
        .sortWithinPartitions("cluster", "x", "y", "doc_id")
    )
    return map_batches(rows, "a bigint, b bigint", _links_in_blocks)


def _links_in_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Links that join groups, for each pair of blocks; groups already joined are not compared again."""
    for table in _whole_groups(batches, ["cluster", "x", "y"]):
        keys = np.stack([table.column(name).to_numpy() for name in ("cluster", "x", "y")])
        blocks, groups, ids = (table.column(name).to_numpy() for name in ("block", "component", "doc_id"))
        slots = np.frombuffer(b"".join(table.column("slots").to_pylist()), np.uint8).reshape(len(ids), -1)
        whole = "shingles" in table.column_names
        sets = [row.values.to_numpy() for chunk in table.column("shingles").chunks for row in chunk] if whole else []
        groups = groups.copy()
        links = []
        starts = np.flatnonzero(np.r_[True, (keys[:, 1:] != keys[:, :-1]).any(0)])
        for start, end in zip(starts, [*starts[1:], len(ids)]):
            rows = np.arange(start, end)
            left, right = rows[blocks[rows] == keys[1, start]], rows[blocks[rows] == keys[2, start]]
            for at in left:
                apart = right[groups[right] != groups[at]]
                equal = (slots[apart] == slots[at]).sum(1)
                for other in apart[np.argsort(-equal)][: (equal >= _CLOSE).sum()]:
                    if groups[other] != groups[at] and (not whole or _similar(sets[at], sets[other])):
                        links.append((ids[at], ids[other]))
                        groups[rows[groups[rows] == groups[other]]] = groups[at]
        a, b = zip(*links) if links else ((), ())
        yield {"a": np.array(a, np.int64), "b": np.array(b, np.int64)}


def _similar(one: np.ndarray, other: np.ndarray) -> bool:
    """Whether two sorted-by-unsigned sets of distinct hashes share 80 % of their union."""
    small, large = sorted((len(one), len(other)))
    if 100 * small < SIMILARITY * large:
        return False
    both = np.sort(np.concatenate([one, other]))
    common = int((both[1:] == both[:-1]).sum())
    return 100 * common >= SIMILARITY * (small + large - common)


def _whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Tables of complete groups from batches sorted by `keys`; a group never spans two tables."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        last = [batch.column(name)[-1].as_py() for name in keys]
        same = np.logical_and.reduce([batch.column(name).to_numpy() == value for name, value in zip(keys, last)])
        cut = int(np.argmax(same))
        joined = waiting and [waiting[-1].column(name)[-1].as_py() for name in keys] == last
        if cut == 0 and (joined or not waiting):
            waiting.append(batch)
            continue
        yield pa.Table.from_batches([*waiting, batch.slice(0, cut)])
        waiting = [batch.slice(cut)]
    if waiting:
        yield pa.Table.from_batches(waiting)


def drop_near_duplicates(documents: DataFrame, words: int = 5) -> DataFrame:
    """One document of each group of near duplicates, with all its columns.

    Rows without an id stay. Rows that repeat the id of a dropped row go with it.
    """
    groups = near_duplicates(documents, words)
    copies = groups.where(~F.col("kept")).select("doc_id").distinct()
    return documents.join(copies, "doc_id", "left_anti")


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicate documents by their two-word shingles."""
    return near_duplicates(read(spark, data_dir, "documents"), words=2)
