"""Whitening of embeddings: principal directions, each scaled to unit variance.

The covariance matrix is never formed, so small directions keep their digits. Every task
reduces its centred rows to a triangular factor, block by block; the factors are merged in a
tree, and the singular values and right singular vectors of the last one give the variances
and directions of the whole table.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundcast.llm.bidiagonal import right_singular_vectors
from fundcast.llm.support import arrow_schema, in_small_batches, map_rows, saved, slices
from fundcast.llm.vectors import matrix

COMPONENTS = 32
MERGED_FACTORS = 16


@dataclass
class Whitening:
    """How to whiten vectors; ``projection`` has a column per component, largest variance first."""

    rows: int
    sums: np.ndarray  # of each dimension
    projection: np.ndarray
    explained: list[float]  # share of the total variance

    def deviations(self, vectors: np.ndarray) -> np.ndarray:
        """``rows * x - sums`` for each vector, exactly."""
        mean = self.sums // self.rows
        near = vectors - mean
        if max(abs(int(near.min(initial=0))), int(near.max(initial=0))) >= 2 ** 62 // self.rows:
            raise OverflowError("vectors lie too far apart for exact sums")
        return near * self.rows - (self.sums - mean * self.rows)

    def centred(self, vectors: np.ndarray) -> np.ndarray:
        return self.deviations(vectors) / self.rows


def _totals(df: DataFrame, part: Callable[[pa.RecordBatch], np.ndarray], kind: str) -> np.ndarray:
    """The sum of ``part`` over all batches, place by place; tasks add up their own batches."""
    arrow = arrow_schema(f"place int, value {kind}")

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, float if kind == "double" else object)
        for batch in batches:
            for piece in slices(batch) if batch.num_rows else ():
                more = part(piece).astype(total.dtype)
                width = max(len(total), len(more))
                total = np.pad(total, (0, width - len(total))) + np.pad(more, (0, width - len(more)))
        values = total.tolist() if kind == "double" else [Decimal(int(x)) for x in total]
        yield pa.RecordBatch.from_pydict({"place": range(len(total)), "value": values}, schema=arrow)

    parts = in_small_batches(df).mapInArrow(add, f"place int, value {kind}")
    found = parts.groupBy("place").agg(F.sum("value")).orderBy("place").collect()
    return np.array([x[1] if kind == "double" else int(x[1]) for x in found])


def _triangle(rows: np.ndarray) -> np.ndarray:
    """The triangular factor of a matrix, with rows of zeros if it has too few of its own."""
    r = np.linalg.qr(rows, mode="r")
    return np.pad(r, ((0, r.shape[1] - len(r)), (0, 0)))


def _triangular_factor(vectors: DataFrame, name: str, centred: Callable[[np.ndarray], np.ndarray],
                       width: int) -> np.ndarray:
    """A square matrix R with the same R'R as the centred rows of the whole table."""
    arrow = arrow_schema("part int, r binary")

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        r = np.zeros((width, width))
        for batch in batches:
            for piece in slices(batch) if batch.num_rows else ():
                r = _triangle(np.vstack([r, centred(matrix(piece[name], width))]))
        yield pa.RecordBatch.from_pydict({"part": [TaskContext.get().partitionId()], "r": [r.tobytes()]}, schema=arrow)

    def merge(parts: pd.DataFrame) -> pd.DataFrame:
        r = _triangle(np.vstack([np.frombuffer(x).reshape(width, width) for x in parts["r"]]))
        return pd.DataFrame({"part": parts["part"].iloc[:1] // MERGED_FACTORS, "r": [r.tobytes()]})

    factors = saved(in_small_batches(vectors.select(name)).mapInArrow(reduce, "part int, r binary"), "triangular-factors")
    last = factors.agg(F.max("part")).first()[0]
    while last:
        factors = factors.groupBy((F.col("part") / MERGED_FACTORS).cast("int")).applyInPandas(merge, "part int, r binary")
        last //= MERGED_FACTORS
    return np.frombuffer(factors.first()["r"]).reshape(width, width)


def fit(vectors: DataFrame, name: str = "embedding", components: int = COMPONENTS) -> Whitening | None:
    """Learn the mean and the leading directions of all vectors in the whole-number column ``name``.

    Directions without variance are left out, so there may be fewer than ``components``.
    Returns None for a table without rows. Only d numbers and one d x d matrix reach the
    driver, for vectors of d dimensions.
    """
    def sums(batch: pa.RecordBatch) -> np.ndarray:
        rows = matrix(batch[name])
        if rows.size and max(abs(int(rows.min())), int(rows.max())) >= 2 ** 63 // len(rows):
            raise OverflowError("components are too large for exact sums")
        return np.concatenate([[len(rows)], rows.sum(axis=0)])

    totals = _totals(vectors.select(name), sums, "decimal(38,0)")
    if not len(totals):
        return None
    model = Whitening(int(totals[0]), totals[1:], np.zeros((len(totals) - 1, 0)), [])
    if len(model.sums):
        r = _triangular_factor(vectors, name, model.centred, len(model.sums))
        squares, directions = right_singular_vectors(r)
        squares, directions = squares[:components], directions[:, :components]
        model.projection = directions / np.sqrt(squares / model.rows)
        model.explained = (squares / (r ** 2).sum()).tolist()
    return model


def whiten(vectors: DataFrame, model: Whitening | None, name: str = "embedding") -> DataFrame:
    """``vec_id, deviation, whitened`` for every row: its scores on all components.

    ``deviation`` is the exact squared distance from the mean times the squared number of
    rows that the model was fitted on. Vectors shorter than the longest end in zeros.
    """
    shared = vectors.sparkSession.sparkContext.broadcast(model)

    def make():
        model = shared.value

        def apply(batch: pa.RecordBatch) -> dict:
            away = model.deviations(matrix(batch[name], len(model.sums)))
            largest = max(abs(int(away.min(initial=0))), int(away.max(initial=0)))
            exact = away if largest ** 2 * max(1, away.shape[1]) < 2 ** 63 else away.astype(object)
            return {"vec_id": batch["vec_id"].cast(pa.int64()),
                    "deviation": [Decimal(int(x)) for x in (exact ** 2).sum(axis=1)],
                    "whitened": list(away / model.rows @ model.projection)}

        return apply

    return map_rows(vectors.select("vec_id", name), make,
                    "vec_id bigint, deviation decimal(38,0), whitened array<double>")


def identity_error(vectors: DataFrame, model: Whitening | None, name: str = "embedding") -> float:
    """How far the covariance of the whitened vectors is from the identity, at its worst entry."""
    if not model or not model.explained:
        return 0.0
    k = len(model.explained)

    def products(batch: pa.RecordBatch) -> np.ndarray:
        scores = model.centred(matrix(batch[name], len(model.sums))) @ model.projection
        return np.concatenate([scores.sum(axis=0), (scores.T @ scores).ravel()])

    totals = _totals(vectors.select(name), products, "double") / model.rows
    mean, squares = totals[:k], totals[k:].reshape(k, k)
    return float(np.abs(squares - np.outer(mean, mean) - np.eye(k)).max())
