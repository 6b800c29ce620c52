"""Stored vectors: batch files, the versioned index table and the wide export.

The index table is versioned: every build or merge writes a complete new
version ``<root>/v=<n>`` and readers take the newest committed one (Spark's
job commit writes ``_SUCCESS`` last), so the old version stays readable until
the new one is complete and a failed write leaves nothing half-visible.
Nothing that is stored is ever replaced or deleted in place.
"""

from __future__ import annotations

from typing import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from payscope.functions.vectors import from_wide
from payscope.operators import index as ix
from payscope.schemas import INDEX_ENCODER, INDEX_WIDTH
from payscope.session import ship_package

REQUIRED_BATCH_COLUMNS = ("transaction_id", "text", "embedding")


# ------------------------------------------------------------ file listing


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def _exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return fs.exists(jpath)


def fingerprint(spark: SparkSession, path: str) -> str:
    """A short digest of a table's files (names, sizes, modification times), read from file metadata only."""
    import hashlib

    files = sorted(spark.read.parquet(path).inputFiles())
    digest = hashlib.md5()
    for f in files:
        fs, jpath = _fs(spark, f)
        st = fs.getFileStatus(jpath)
        digest.update(f"{f}|{st.getLen()}|{st.getModificationTime()}".encode())
    return digest.hexdigest()[:16]


def matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Paths that match a pattern with ``*``; none where a folder is missing."""
    fs, jpattern = _fs(spark, pattern)
    return [str(status.getPath()) for status in fs.globStatus(jpattern) or []]


def committed_versions(spark: SparkSession, root: str, marker: str = "_SUCCESS") -> list[int]:
    """Versions under ``root`` whose write has committed, oldest first; ``marker`` is what a complete one holds."""
    found = matching_paths(spark, f"{root.rstrip('/')}/v=*/{marker}")
    return sorted(int(path.removesuffix(f"/{marker}").rpartition("/v=")[2]) for path in found)


def next_version(spark: SparkSession, root: str) -> int:
    """A number above every version under ``root``, those that a stopped write left behind included."""
    return max((int(path.rpartition("/v=")[2]) for path in matching_paths(spark, f"{root.rstrip('/')}/v=*")), default=0) + 1


def version_path(root: str, version: int) -> str:
    return f"{root.rstrip('/')}/v={version:08d}"


def write_version(df: DataFrame, root: str, by: str | None = None, **options) -> str:
    """Write ``df`` as the next version under ``root``, split by column ``by`` if given; returns its path."""
    path = version_path(root, next_version(df.sparkSession, root))
    df.write.options(**options).parquet(path, partitionBy=by)
    return path


def read_current(spark: SparkSession, root: str, schema: T.StructType | None = None) -> DataFrame:
    """The newest committed version under ``root``."""
    versions = committed_versions(spark, root)
    if not versions:
        raise FileNotFoundError(f"no committed version under {root}")
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(version_path(root, versions[-1]))


def read_parts(spark: SparkSession, root: str, by: str) -> DataFrame:
    """What versions split by column ``by`` hold together: of each part, the newest version that wrote it."""
    versions = committed_versions(spark, root)
    if not versions:
        raise FileNotFoundError(f"no committed version under {root}")
    rows = spark.read.option("basePath", root).parquet(*(version_path(root, v) for v in versions))
    if len(versions) > 1:
        # One row per part, from the folder names alone.
        newest = rows.groupBy(F.col(by).alias("part")).agg(F.max("v").alias("newest"))
        rows = rows.join(newest, F.col(by).eqNullSafe(F.col("part")) & (F.col("v") == F.col("newest")), "left_semi")
    return rows.drop("v")


# -------------------------------------------------------------- the index

INDEX_SCHEMA = T.StructType(
    [
        T.StructField("transaction_id", T.LongType()),
        T.StructField("batch_id", T.IntegerType()),
        T.StructField("text", T.StringType()),
        T.StructField("embedding", T.ArrayType(T.FloatType())),
    ]
)


def build_index(batches: DataFrame, root: str, width: int = INDEX_WIDTH, encoder: str = INDEX_ENCODER) -> DataFrame:
    """Merge stored batches into an index of valid float vectors, keeping every valid row.

    Writes ``vectors`` (the index), ``meta`` (width and encoder), ``rejected``
    (counts per batch and reason) and ``id_to_text`` (JSON map). No valid row
    at all raises :class:`~payscope.operators.index.EmptyIndexError`. A folder
    that already holds an index is refused.
    """
    spark = batches.sparkSession
    valid = ix.valid_rows(batches, width).select("transaction_id", "batch_id", "text", "embedding")
    if valid.limit(1).count() == 0:
        raise ix.EmptyIndexError("no valid vector in the stored batches")
    valid.write.parquet(f"{root}/vectors")
    spark.createDataFrame([(width, encoder)], "width int, encoder string").write.parquet(f"{root}/meta")
    (
        ix.quarantine(batches, width)
        .groupBy("batch_id", "reason")
        .agg(F.count(F.lit(1)).alias("rows"))
        .write.parquet(f"{root}/rejected")
    )
    ix.export_id_to_text(batches, f"{root}/id_to_text")
    return spark.read.schema(INDEX_SCHEMA).parquet(f"{root}/vectors")


def load_index(spark: SparkSession, root: str, encoder: str = INDEX_ENCODER) -> DataFrame:
    """Read a built index, refusing one made by another encoder."""
    meta = spark.read.parquet(f"{root}/meta").first()
    if meta is None or meta["encoder"] != encoder:
        found = None if meta is None else meta["encoder"]
        raise ix.EncoderMismatchError(f"index encoder {found!r} does not match {encoder!r}")
    return spark.read.schema(INDEX_SCHEMA).parquet(f"{root}/vectors")


# The merged index lives in id-hash buckets: <root>/v=<n>/bucket=<b>/. A merge
# rewrites only the buckets its new rows touch, as a new version, and then
# records (bucket, version) in <root>/_manifest. Readers take each bucket's
# latest recorded version, so a merge that fails before its manifest entry
# leaves the index as it was.

MANIFEST_SCHEMA = "bucket int, version int, buckets int"


def _manifest(spark: SparkSession, root: str) -> list:
    """The latest recorded version of each bucket: at most one row per bucket reaches the driver."""
    path = f"{root}/_manifest"
    if not _exists(spark, path):
        return []
    return (
        spark.read.schema(MANIFEST_SCHEMA)
        .parquet(path)
        .groupBy("bucket")
        .agg(F.max("version").alias("version"), F.max("buckets").alias("buckets"))
        .collect()
    )


def _bucket(buckets: int):
    return F.pmod(F.xxhash64("transaction_id"), F.lit(buckets)).cast("int")


def index_paths(spark: SparkSession, root: str) -> list[str]:
    """The files of the current index: each bucket's latest recorded version."""
    latest: dict[int, int] = {}
    for r in _manifest(spark, root):
        latest[r["bucket"]] = max(latest.get(r["bucket"], 0), r["version"])
    return [f"{version_path(root, v)}/bucket={b}" for b, v in sorted(latest.items())]


def read_index(spark: SparkSession, root: str) -> DataFrame:
    """The current merged index: one row per id."""
    paths = index_paths(spark, root)
    if not paths:
        raise FileNotFoundError(f"no merged index under {root}")
    return spark.read.schema(INDEX_SCHEMA).parquet(*paths)


def upsert_index(spark: SparkSession, root: str, new_batches: DataFrame, width: int = INDEX_WIDTH,
                 buckets: int = 64) -> int:
    """Merge batches into the index so it keeps one current vector per id; returns the new version.

    Only buckets that receive new valid rows are rewritten: each becomes
    ``current_vectors(its latest version + the new rows)``. The choice is
    order-free and idempotent, so batches may be applied in any order,
    together or one at a time, and re-applied without effect.
    """
    entries = _manifest(spark, root)
    if entries:
        buckets = entries[0]["buckets"]
    rows = (
        ix.valid_rows(new_batches, width)
        .select("transaction_id", "batch_id", "text", "embedding")
        .withColumn("bucket", _bucket(buckets))
    )
    touched = sorted(r[0] for r in rows.select("bucket").distinct().collect())
    if not touched:
        return max((r["version"] for r in entries), default=0)
    version = next_version(spark, root)
    latest: dict[int, int] = {}
    for r in entries:
        latest[r["bucket"]] = max(latest.get(r["bucket"], 0), r["version"])
    old_paths = [f"{version_path(root, latest[b])}/bucket={b}" for b in touched if b in latest]
    if old_paths:
        old = spark.read.schema(INDEX_SCHEMA).parquet(*old_paths).withColumn("bucket", _bucket(buckets))
        rows = old.unionByName(rows)
    merged = ix.current_vectors(rows.drop("bucket")).withColumn("bucket", _bucket(buckets))
    merged.write.partitionBy("bucket").parquet(version_path(root, version))
    spark.createDataFrame([(b, version, buckets) for b in touched], MANIFEST_SCHEMA).write.mode("append").parquet(
        f"{root}/_manifest"
    )
    return version


# ------------------------------------------------------------ wide export


def write_wide(wide: DataFrame, path: str) -> None:
    """Write a wide-layout frame as Snappy Parquet to a new folder."""
    wide.write.option("compression", "snappy").parquet(path)


def write_wide_buckets(wide: DataFrame, root: str) -> None:
    """Write a wide-layout frame split by ``bucket``; `read_wide_buckets` then takes these buckets from it."""
    write_version(wide, root, by="bucket", compression="snappy")


def read_wide(spark: SparkSession, path: str) -> DataFrame:
    return from_wide(spark.read.parquet(path))


def read_wide_buckets(spark: SparkSession, root: str) -> DataFrame:
    """All buckets under ``root``, each as it was last written, in the array layout."""
    return from_wide(read_parts(spark, root, "bucket"))


# ----------------------------------------------------------- batch files


def write_batch_files(batches: DataFrame, root: str, max_rows_per_file: int = 200_000) -> None:
    """Store rows as one file set per batch (``batch_id=<n>``).

    `read_parts` takes each batch as it was last written, so a rerun takes the
    place of its own batches only.

    Each task writes the batches it holds, so a batch with many rows (a rerun
    that repeated a range) spreads over tasks instead of landing in one.
    """
    write_version(batches, root, by="batch_id", maxRecordsPerFile=max_rows_per_file)


_CHECK_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("rows", T.LongType()),
        T.StructField("element_type", T.StringType()),
        T.StructField("reason", T.StringType()),
    ]
)


def _check_files(required: tuple[str, ...]):
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import pyarrow.parquet as pq
        from pyarrow import fs as pafs

        for pdf in frames:
            out = []
            for path in pdf["path"].tolist():
                try:
                    if path.startswith("file:"):
                        local = path[5:]
                        while local.startswith("//"):
                            local = local[1:]
                        filesystem, inner = pafs.LocalFileSystem(), local
                    else:
                        filesystem, inner = pafs.FileSystem.from_uri(path)
                    with filesystem.open_input_file(inner) as fh:
                        meta = pq.read_metadata(fh)
                    schema = meta.schema.to_arrow_schema()
                    missing = [c for c in required if c not in schema.names]
                    if missing:
                        out.append((path, "rejected", None, None, "missing columns: " + ", ".join(missing)))
                        continue
                    etype = schema.field("embedding").type
                    elem = str(getattr(etype, "value_type", etype))
                    out.append((path, "ok", int(meta.num_rows), elem, None))
                except Exception as exc:  # an unreadable footer rejects the file
                    out.append((path, "rejected", None, None, f"unreadable: {type(exc).__name__}"))
            yield pd.DataFrame(out, columns=["path", "status", "rows", "element_type", "reason"]).astype(
                {"rows": "Int64"}
            )

    return run


def validate_batch_files(spark: SparkSession, root: str, required: tuple[str, ...] = REQUIRED_BATCH_COLUMNS) -> DataFrame:
    """One row per stored file: ``ok`` with its row count and vector element type, or ``rejected`` with a reason.

    Files are listed with the ``binaryFile`` source without reading their
    content; each task opens only the Parquet footers of its files.
    """
    ship_package(spark)
    listing = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(root)
        .select("path")
        .where(~F.regexp_extract("path", r"([^/]+)$", 1).rlike(r"^[._]"))
    )
    return listing.repartition(max(1, spark.sparkContext.defaultParallelism)).mapInPandas(
        _check_files(required), _CHECK_SCHEMA
    )


def merge_batches(*frames: DataFrame) -> DataFrame:
    """Concatenate batch frames by column name, keeping duplicates (UNION ALL)."""
    if not frames:
        raise ValueError("no batches to merge")
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def read_batch_files(spark: SparkSession, checks: DataFrame) -> DataFrame:
    """Read the accepted files, each group by its stored vector type, as ``array<float>`` batches.

    Reading every file with one schema would silently drop or null mismatched
    files, so accepted files are grouped by element type and cast after reading.
    Raises when no file is accepted.
    """
    accepted = checks.where(F.col("status") == "ok").select("path", "element_type").collect()
    if not accepted:
        raise FileNotFoundError("no readable batch file")
    frames = []
    for elem in sorted({r["element_type"] for r in accepted}):
        paths = [r["path"] for r in accepted if r["element_type"] == elem]
        stored = "double" if elem == "double" else "float"
        schema = T.StructType(
            [
                T.StructField("transaction_id", T.LongType()),
                T.StructField("text", T.StringType()),
                T.StructField("embedding", T.ArrayType(T.DoubleType() if stored == "double" else T.FloatType())),
            ]
        )
        frames.append(
            spark.read.schema(schema)
            .parquet(*paths)
            .withColumn("batch_id", F.regexp_extract(F.input_file_name(), r"batch_id=(-?[0-9]+)", 1).cast("int"))
            .withColumn("embedding", F.col("embedding").cast("array<double>"))
        )
    return merge_batches(*frames)
