"""Vectors in four bits a component: an eighth of their size, and near enough to choose candidates by."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from payscope.session import ship_package

_SCALE_BYTES = 4


def pack(x: np.ndarray) -> np.ndarray:
    """One row of bytes per vector: its step as a float, then two components a byte.

    Components become whole multiples, -7 to 7, of the vector's own step, a
    seventh of its largest component.
    """
    step = (np.abs(x).max(axis=1, initial=0.0) / 7).astype("<f4")
    levels = np.clip(np.rint(x / np.where(step > 0, step, 1)[:, None]), -7, 7).astype(np.int8) + 8
    levels = np.pad(levels, ((0, 0), (0, x.shape[1] % 2)), constant_values=8).astype(np.uint8)
    return np.hstack([step.view(np.uint8).reshape(len(x), _SCALE_BYTES), levels[:, ::2] | levels[:, 1::2] << 4])


def unpack(codes, width: int) -> np.ndarray:
    """The vectors that codes (a sequence of bytes) stand for, as an n x width matrix."""
    raw = np.frombuffer(b"".join(codes), np.uint8).reshape(len(codes), _SCALE_BYTES + (width + 1) // 2)
    step = raw[:, :_SCALE_BYTES].copy().view("<f4").astype(np.float64)
    levels = np.stack([raw[:, _SCALE_BYTES:] & 15, raw[:, _SCALE_BYTES:] >> 4], axis=2).reshape(len(codes), -1)
    return (levels[:, :width].astype(np.float64) - 8) * step


def vector_code(vector: Column | str, width: int) -> Column:
    """The code of a valid float vector, as binary."""
    ship_package()

    @F.arrow_udf(T.BinaryType())
    def code(vectors: pa.Array) -> pa.Array:
        x = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, width)
        return pa.array([row.tobytes() for row in pack(x)], pa.binary())

    return code(F.col(vector) if isinstance(vector, str) else vector)
