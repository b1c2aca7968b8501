"""Many L2 logistic regressions at once, by Newton steps.

Each pass over the data adds up, for every model, the gradient and the second derivatives
of its loss: a few hundred numbers for a dozen features. Small systems of equations on the
driver then give all models their next coefficients. A sweep over folds and strengths thus
takes about ten passes, however many models it has.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MOST_STEPS = 100
TOLERANCE = 1e-10


@dataclass
class FoldModel:
    """A model of the rows outside ``fold``, on some of the columns, with inverse penalty ``c``."""

    fold: int
    c: float
    columns: list[str]
    coefficients: np.ndarray | None = None  # one per column of the data, then the intercept
    held_out_loss: float | None = None  # mean log loss of the rows in ``fold``


def _sums(data: DataFrame, cols: list[str], folds: np.ndarray, w: np.ndarray) -> np.ndarray:
    """For each model: gradient, second derivatives, loss outside its fold, loss and rows inside it."""
    d = len(cols) + 1

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((len(w), d + d * d + 3))
        for batch in batches:
            x = np.column_stack([batch[cols].fillna(0.0).to_numpy(float), np.ones(len(batch))])
            y, fold = batch["label"].to_numpy(float), batch["fold"].to_numpy()
            for i in range(len(w)):
                z, out = x @ w[i], fold != folds[i]
                p = 0.5 * (1 + np.tanh(z / 2))
                loss = np.logaddexp(0, z) - y * z
                part = x[out]
                total[i] += np.concatenate([
                    part.T @ (p - y)[out], (part.T @ (part * (p * (1 - p))[out, None])).ravel(),
                    [loss[out].sum(), loss[~out].sum(), (~out).sum()]])
        yield pd.DataFrame({"place": np.arange(total.size), "value": total.ravel()})

    parts = data.select("label", "fold", *cols).mapInPandas(add, "place int, value double")
    found = parts.groupBy("place").agg(F.sum("value").alias("value")).toPandas()
    out = np.zeros(len(w) * (d + d * d + 3))
    out[found["place"]] = found["value"]
    return out.reshape(len(w), -1)


def fit_folds(data: DataFrame, cols: list[str], models: list[FoldModel]) -> list[FoldModel]:
    """Fit all ``models`` on ``data`` (label, fold and the standardized ``cols``) to the exact optimum.

    A model minimizes the summed log loss plus ``|w|^2 / (2 c)``, without a penalty on the
    intercept. Missing values count as the mean. A step that does not lower the loss is halved.
    """
    d = len(cols) + 1
    used = np.array([[c in m.columns for c in cols] + [True] for m in models])
    penalty = np.array([[1 / m.c] * len(cols) + [0.0] for m in models])
    w = np.array([np.zeros(d) if m.coefficients is None else m.coefficients for m in models]) * used
    folds = np.array([m.fold for m in models])
    best, last, step = np.full(len(models), np.inf), w.copy(), np.zeros_like(w)
    for _ in range(MOST_STEPS):
        sums = _sums(data, cols, folds, w)
        loss = sums[:, -3] + (penalty * w ** 2).sum(axis=1) / 2
        worse = loss > best + 1e-9 * np.abs(best)
        for i, row in enumerate(sums):
            if worse[i]:
                step[i] /= 2
            else:
                gradient = (row[:d] + penalty[i] * w[i])[used[i]]
                second = (row[d:d + d * d].reshape(d, d) + np.diag(penalty[i]))[np.ix_(used[i], used[i])]
                last[i], best[i], step[i] = w[i], loss[i], 0.0
                step[i, used[i]] = -np.linalg.lstsq(second, gradient, rcond=None)[0]
        if not worse.any() and np.abs(step).max(initial=0) < TOLERANCE * (1 + np.abs(w).max(initial=0)):
            break
        w = last + step
    for model, own, row in zip(models, last, sums):
        model.coefficients = own
        model.held_out_loss = row[-2] / row[-1] if row[-1] else None
    return models
