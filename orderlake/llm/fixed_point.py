"""Vectors as whole numbers, so that sums and inner products are the same in every order of work."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

STEPS = 256


def in_steps(vector: str) -> Column:
    """``vector`` in steps of 1/256, rounded down, as an array of longs.

    Null if the vector is null or holds a null, a NaN or an infinity.
    """
    infinity = F.lit(float("inf"))
    usable = F.forall(vector, lambda c: F.coalesce(~F.isnan(c) & (F.abs(c) < infinity), F.lit(False)))
    return F.when(usable, F.transform(vector, lambda c: F.floor(c.cast("double") * STEPS)))


def lengths_of(rows: DataFrame, vector: str = "x") -> dict[int, int]:
    """How many rows have vectors of each length, most frequent first; vectors of length 0 are left out."""
    found = rows.groupBy(F.size(vector).alias("length")).count().where("length > 0").collect()
    return dict(sorted(((r["length"], r["count"]) for r in found), key=lambda pair: (-pair[1], -pair[0])))


def matrix(vectors: pa.Array) -> np.ndarray:
    """Vectors of one length as the rows of a matrix."""
    flat = vectors.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(vectors), -1)
