"""Embeddings as whole numbers, so that distances and products are exact and sums don't depend on their order."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Components are held within this size, so that distances of vectors of 64 components fit 64 bits.
LARGEST = 2**27


def finite(vector: Column | str) -> Column:
    """True for a vector without null, infinite or undefined components; false for a null one."""
    vector = F.col(vector) if isinstance(vector, str) else vector
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))


def whole_numbers(vector: Column | str, scale: int = 256) -> Column:
    """Each component x as floor(scale * x), computed in double precision and held within ``LARGEST``."""
    vector = F.col(vector) if isinstance(vector, str) else vector
    return F.transform(vector, lambda x: F.floor(
        F.greatest(F.lit(float(-LARGEST)), F.least(F.lit(float(LARGEST)), x.cast("double") * scale))).cast("int"))


def matrix(column: pa.Array) -> np.ndarray:
    """Vectors of one length as the rows of a matrix of 64-bit integers."""
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
    return values.reshape(len(column), -1)
