"""Shards of near equal bytes by sampled splitters.

Rows are ordered by a 64-bit place: a hash of their text, then of their id, so
equal texts are neighbours and even a text that fills a third of the table can
be cut anywhere. A sample that favours large rows gives the splitters of many
small ranges. Their exact sizes then tell in which range each shard ends; a
range that overfills a shard is subdivided at the very row.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from payscope.llm.frames import read, stored

SHARDS = 8
RANGE_ROWS = 20_000  # rows in one range, on average at most, until there are as many ranges as allowed
MAX_RANGES = 20_000  # bounds the sample and the range sizes that pass through Spark's driver; beyond it, ranges grow
_SAMPLES = 40  # per range


def equal_shards(rows: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Add `shard` (0 to `shards` - 1) and `slot` (gapless from 0 in each shard) to rows with `place` and `size`.

    Shards are contiguous in `place` and their total sizes differ by less than
    two rows. Every row gets a shard, repeated rows too; a table without rows
    gives none. Sizes must be positive. Columns named like the added ones are
    replaced; all others pass through.
    """
    columns = [c for c in rows.columns if c not in ("shard", "slot")]
    rows = stored(rows.select("place", "size", F.struct("*").alias("record")), "sized")
    count, total = rows.agg(F.count("*"), F.sum("size")).first()
    ranges = min(count // RANGE_ROWS, MAX_RANGES) + shards * 2
    # A row is drawn with a probability in proportion to its size, by a hash, so that a retried task draws it again.
    chance = F.col("size") * (_SAMPLES * ranges / max(total or 1, 1))
    draw = F.pmod(F.xxhash64("place", F.lit("sample")), F.lit(1 << 30)) / (1 << 30)
    sample = np.sort(rows.where(draw < chance).select("place").toPandas()["place"].to_numpy(np.int64))
    splitters = np.unique(sample[np.linspace(0, len(sample) - 1, ranges + 1).astype(int)[1:-1]]) if len(sample) else sample

    numbered = rows.withColumn("range", _range_of(F.col("place"), splitters))
    sizes = numbered.groupBy("range").agg(F.count("*").alias("rows"), F.sum("size").alias("bytes")).orderBy("range").toPandas()
    before = sizes.assign(rows_before=sizes.rows.cumsum() - sizes.rows, bytes_before=sizes.bytes.cumsum() - sizes.bytes)
    before = rows.sparkSession.createDataFrame(
        [tuple(map(int, row)) for row in before[["range", "rows_before", "bytes_before"]].itertuples(index=False)],
        "range int, rows_before bigint, bytes_before bigint",
    )

    inside = Window.partitionBy("range").orderBy("place", "record")
    up_to_here = inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = numbered.withColumns({"row_in_range": F.row_number().over(inside), "bytes_in_range": F.sum("size").over(up_to_here)})
    placed = placed.join(F.broadcast(before), "range").select(
        "record",
        (F.col("rows_before") + F.col("row_in_range") - 1).alias("row"),
        F.floor((F.col("bytes_before") + F.col("bytes_in_range") - F.col("size")) * shards / F.lit(max(total or 1, 1))).cast("int").alias("shard"),
    )
    placed = stored(placed, "placed")
    firsts = placed.groupBy("shard").agg(F.min("row").alias("first"))
    return placed.join(F.broadcast(firsts), "shard").select(
        *(F.col("record")[c].alias(c) for c in columns), "shard", (F.col("row") - F.col("first")).alias("slot")
    )


def _range_of(place, splitters: np.ndarray):
    """Number of splitters at or below the place, by halving the sorted list."""
    if not len(splitters):
        return F.lit(0)
    listed = F.split(F.lit(",".join(map(str, splitters))), ",").cast("array<bigint>")
    powers = F.array(*(F.lit(1 << power) for power in range(len(splitters).bit_length() - 1, -1, -1)))

    def halve(low, power):
        return F.when(F.try_element_at(listed, low + power) <= place, low + power).otherwise(low)

    return F.aggregate(powers, F.lit(0), halve)


def text_place(text: str = "text", row_id: str = "doc_id"):
    """The place of a row: 40 bits of its text's hash, then 24 bits of its id's."""
    return F.xxhash64(text).bitwiseAND(~((1 << 24) - 1)).bitwiseOR(F.xxhash64(row_id).bitwiseAND((1 << 24) - 1))


def write_shards(documents: DataFrame, path: str, shards: int = SHARDS) -> None:
    """Write whole documents (with `doc_id` and `text`) as one folder per shard; a column named `shard` is replaced."""
    size = F.coalesce(F.octet_length("text"), F.lit(0)) + F.lit(1)
    placed = equal_shards(documents.select(F.struct("*").alias("document"), text_place().alias("place"), size.alias("size")), shards)
    kept = [F.col("document")[c].alias(c) for c in documents.columns if c != "shard"]
    placed.select(*kept, "shard").write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in eight shards of near equal bytes."""
    documents = read(spark, data_dir, "documents").select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("bigint").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        text_place().alias("place"),
    )
    return equal_shards(documents).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
