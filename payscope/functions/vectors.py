"""Vector columns: validity, distance, similarity and the wide layout."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payscope.schemas import INDEX_WIDTH

# Rejection reasons, in the order they are tested.
NULL_VECTOR = "null_vector"
BAD_WIDTH = "bad_width"
NON_FINITE = "non_finite"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def finite_elements(c: Column | str) -> Column:
    """True when every element is non-null and finite (no NaN, no infinity)."""
    return F.forall(_col(c), lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))))


def vector_problem(c: Column | str, width: int = INDEX_WIDTH) -> Column:
    """The first reason a vector cannot enter the index, or null when it can.

    ``null_vector`` (no vector), ``bad_width`` (length not ``width``) or
    ``non_finite`` (a null, NaN or infinite element).
    """
    v = _col(c)
    return (
        F.when(v.isNull(), F.lit(NULL_VECTOR))
        .when(F.size(v) != width, F.lit(BAD_WIDTH))
        .when(~finite_elements(v), F.lit(NON_FINITE))
        .otherwise(F.lit(None).cast("string"))
    )


def is_valid_vector(c: Column | str, width: int = INDEX_WIDTH) -> Column:
    v = _col(c)
    return v.isNotNull() & (F.size(v) == width) & finite_elements(v)


def to_float_vector(c: Column | str) -> Column:
    """Round every element to the nearest float."""
    return _col(c).cast("array<float>")


def squared_l2(a: Column | str, b: Column | str) -> Column:
    """Sum of squared differences in double, left to right; no square root."""
    return F.aggregate(
        F.zip_with(_col(a), _col(b), lambda x, y: (x.cast("double") - y.cast("double")) * (x.cast("double") - y.cast("double"))),
        F.lit(0.0).cast("double"),
        lambda acc, x: acc + x,
    )


def dot(a: Column | str, b: Column | str) -> Column:
    return F.aggregate(
        F.zip_with(_col(a), _col(b), lambda x, y: x.cast("double") * y.cast("double")),
        F.lit(0.0).cast("double"),
        lambda acc, x: acc + x,
    )


def cosine(a: Column | str, b: Column | str) -> Column:
    """Cosine similarity in double; null when either vector has zero length."""
    na = F.sqrt(dot(a, a))
    nb = F.sqrt(dot(b, b))
    return F.when((na == 0) | (nb == 0), F.lit(None).cast("double")).otherwise(
        F.least(F.lit(1.0), F.greatest(F.lit(-1.0), dot(a, b) / (na * nb)))
    )


def is_zero_vector(c: Column | str) -> Column:
    return F.forall(_col(c), lambda x: x == 0)


def to_wide(df: DataFrame, vector_col: str = "embedding", width: int = INDEX_WIDTH, prefix: str = "emb_") -> DataFrame:
    """Spread a vector column into float columns ``emb_0 .. emb_{width-1}`` (one projection)."""
    keep = [F.col(c) for c in df.columns if c != vector_col]
    spread = [F.col(vector_col)[i].cast("float").alias(f"{prefix}{i}") for i in range(width)]
    return df.select(*keep, *spread)


def wide_columns(df: DataFrame, prefix: str = "emb_") -> list[str]:
    """The wide vector columns of a frame, in column-number order (emb_10 after emb_9)."""
    cols = [c for c in df.columns if c.startswith(prefix) and c[len(prefix):].isdigit()]
    return sorted(cols, key=lambda c: int(c[len(prefix):]))


def from_wide(df: DataFrame, vector_col: str = "embedding", prefix: str = "emb_") -> DataFrame:
    """Gather ``emb_i`` columns back into one float array, in column-number order."""
    cols = wide_columns(df, prefix)
    keep = [F.col(c) for c in df.columns if c not in set(cols)]
    return df.select(*keep, F.array(*[F.col(c).cast("float") for c in cols]).alias(vector_col))
