"""Embedding columns as matrices of doubles, whole Arrow batches at a time."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bazaar.session import ship_by_value

ship_by_value(__name__)


def whole(vector: Column) -> Column:
    """True for vectors that are there and hold neither null nor non-finite entries."""
    broken = F.exists(vector, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    return F.coalesce((F.size(vector) > 0) & ~broken, F.lit(False))


def usual_length(rows: DataFrame, vector: str) -> int:
    """The length that most vectors have, the greater one of equally frequent lengths; 0 without vectors."""
    most = (rows.where(F.size(vector) > 0).groupBy(F.size(vector).alias("length")).count()
            .orderBy(F.desc("count"), F.desc("length")).first())
    return most["length"] if most else 0


def matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """One row of doubles per vector; NaN throughout for vectors that are null or of another length."""
    vectors = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    out = np.full((len(vectors), width), np.nan)
    fits = pc.fill_null(pc.equal(pc.list_value_length(vectors), width), False)
    at = fits.to_numpy(zero_copy_only=False)
    values = vectors.filter(fits).flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
    out[at] = values.reshape(at.sum(), width)
    return out
