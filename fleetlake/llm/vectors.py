"""Embeddings as whole numbers, and as matrices inside Spark tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def in_steps(vectors: DataFrame, per_one: int = 256) -> DataFrame:
    """``vectors`` with the components of ``embedding`` as whole steps of 1/``per_one``, rounded down.

    Whole numbers keep sums and products exact. Rows whose embedding is null or holds null or non-finite
    components are left out; other columns stay.
    """
    number = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    usable = vectors.where(F.col("embedding").isNotNull() & F.forall("embedding", lambda x: number(x.cast("double"))))
    return usable.withColumn("embedding", F.transform("embedding", lambda x: F.floor(x.cast("double") * per_one)))


def width_of(vectors: DataFrame) -> int:
    """Components of the longest embedding."""
    return vectors.agg(F.max(F.size("embedding"))).first()[0] or 0


def matrix(column: pa.Array, width: int, dtype: type = np.float64) -> np.ndarray:
    """One row for each vector; shorter ones end in zeros, which changes no inner product."""
    lengths = column.value_lengths().to_numpy(zero_copy_only=False)
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(dtype)
    if (lengths == width).all():
        return flat.reshape(len(column), width)
    out = np.zeros((len(column), width), dtype)
    out[np.arange(width) < lengths[:, None]] = flat
    return out
