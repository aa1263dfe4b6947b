"""Embedding rows as vectors of whole numbers."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Components become floor(SCALE * x).
SCALE = 256
# Components of this size or more could overflow the 64-bit sums of products.
LARGEST = 2**26


def whole_vectors(rows: DataFrame, vector: str = "embedding") -> DataFrame:
    """``rows`` with ``vector`` as an array<long> of floor(256 * x).

    Rows whose vector is null or holds a null or non-finite component are left out.
    """
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < math.inf, F.lit(False)))
    return rows.filter(finite).withColumn(vector, F.transform(vector, lambda x: F.floor(x.cast("double") * SCALE)))


def matrix(column: pa.Array) -> np.ndarray:
    """An Arrow column of equally long lists of longs as one matrix, a row per vector."""
    flat = column.flatten().to_numpy(zero_copy_only=False)
    width = len(flat) // max(1, len(column))
    if len(column) and not (np.diff(column.offsets.to_numpy()) == width).all():
        raise ValueError("vectors must have the same number of components")
    if len(flat) and max(flat.max(), -flat.min()) >= LARGEST:
        raise ValueError(f"components must lie below {LARGEST // SCALE}")
    return flat.reshape(len(column), width)
