"""Embedding vectors as matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(vector: Column) -> Column:
    """True if a vector is there and every component is a finite number."""
    return F.forall(vector, lambda x: F.abs(x.cast("double")) < float("inf"))


def matrix(vectors: pa.Array, width: int | None = None) -> np.ndarray:
    """One row of doubles for each vector.

    Rows are as long as the longest vector, or ``width``; shorter vectors end
    in zeros and longer ones are cut.
    """
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    longest = max(lengths.max(initial=0), width or 0)
    if (lengths == longest).all():
        rows = flat.reshape(len(vectors), longest)
    else:
        rows = np.zeros((len(vectors), longest))
        rows[np.arange(longest) < lengths[:, None]] = flat
    return rows if width is None else rows[:, :width]
