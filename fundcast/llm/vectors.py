"""Helpers for tables of embeddings in fixed-point form.

Whole numbers make sums and inner products exact, so results do not depend on how rows are
spread over tasks.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def usable(vector: Column) -> Column:
    """Whether a vector is there and all of its components are finite numbers."""
    return vector.isNotNull() & F.forall(vector, lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)))


def fixed_point(rows: DataFrame, name: str, scale: int, offset: int = 0) -> DataFrame:
    """``rows`` with the vector column ``name`` as whole numbers, ``floor(scale * c) + offset``.

    Rows without a vector, or with a component that is null or not finite, are left out.
    """
    whole = F.transform(name, lambda c: F.floor(c.cast("double") * scale).cast("long") + offset)
    return rows.where(usable(F.col(name))).withColumn(name, whole)


def matrix(vectors: pa.Array, width: int | None = None) -> np.ndarray:
    """The vectors of a list column as the rows of a matrix; shorter ones end in zeros."""
    sizes = np.diff(vectors.offsets.to_numpy())
    values = vectors.flatten().to_numpy()
    width = int(sizes.max(initial=0)) if width is None else width
    if (sizes == width).all():
        return values.reshape(len(sizes), width)
    out = np.zeros((len(sizes), width), values.dtype)
    out[np.arange(width) < sizes[:, None]] = values
    return out
