"""Tuned text encoders, stored and loaded by name."""

from __future__ import annotations

from urllib.parse import quote

import numpy as np
from pyspark.sql import SparkSession

from payscope.functions.models import HashingEncoder, ProjectedEncoder
from payscope.schemas import INDEX_ENCODER
from payscope.session import lasting_dir
from payscope.sources.store import committed_versions, version_path, write_version


def _folder(spark: SparkSession, name: str, root: str | None) -> str:
    return f"{root or lasting_dir(spark) + '/encoders'}/{quote(name, safe='')}"


def save_encoder(spark: SparkSession, encoder: ProjectedEncoder, root: str | None = None) -> str:
    """Store a tuned encoder under its name, as the newest of that name; returns the folder with its weights."""
    rows = [(encoder.name, encoder.base.name, number, row) for number, row in enumerate(encoder.matrix.tolist())]
    frame = spark.createDataFrame(rows, "name string, base string, row int, weights array<double>")
    return write_version(frame, _folder(spark, encoder.name, root))


def load_encoder(spark: SparkSession, name: str, weights: str | None = None, root: str | None = None):
    """The encoder of that name: the base one, or the newest tuned one saved under it.

    `weights` names one folder that `save_encoder` returned instead; weights
    of an encoder with another name are refused.
    """
    if weights is None:
        if name == INDEX_ENCODER:
            return HashingEncoder(name=name)
        versions = committed_versions(spark, _folder(spark, name, root))
        if not versions:
            raise ValueError(f"no encoder named {name!r}")
        weights = version_path(_folder(spark, name, root), versions[-1])
    rows = spark.read.parquet(weights).orderBy("row").collect()
    if rows[0]["name"] != name:
        raise ValueError(f"the weights in {weights} belong to {rows[0]['name']!r}, not to {name!r}")
    return ProjectedEncoder.from_matrix(np.array([r["weights"] for r in rows]), name=name, base=HashingEncoder(name=rows[0]["base"]))
