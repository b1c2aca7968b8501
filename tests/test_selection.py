"""Fold models against the conditions of the exact optimum, and the jobs that use them."""

import tempfile

import numpy as np
import pytest

from fundcast.operators import metrics
from fundcast.operators.logistic import FoldModel, fit_folds
from fundcast.plans.selection import feature_elimination, regularization_sweep


def test_models_are_exact_optima(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(300, 3))
    y = (x @ [2.0, -1.0, 0.0] + rng.normal(size=300) > 1).astype(int)
    y[:60] = x[:60, 0] > 0  # fold 1 is learned from rows that include separable ones
    fold = np.arange(300) % 2
    data = spark.createDataFrame([(*map(float, a), int(b), int(f)) for a, b, f in zip(x, y, fold)],
                                 "a double, b double, c double, label int, fold int")
    wanted = [FoldModel(f, c, cols) for f in (0, 1) for c in (1e-3, 1.0, 1e4) for cols in (["a", "b", "c"], ["b"])]
    for m in fit_folds(data, ["a", "b", "c"], wanted):
        used = [c in m.columns for c in "abc"]
        z = np.column_stack([x, np.ones(300)]) @ m.coefficients
        p, own = 1 / (1 + np.exp(-z)), fold != m.fold
        gradient = x[own].T @ (p - y)[own] + m.coefficients[:3] / m.c
        assert np.abs(gradient[used]).max() < 1e-6 and abs((p - y)[own].sum()) < 1e-6
        assert (m.coefficients[:3][~np.array(used)] == 0).all()
        loss = -np.where(y == 1, np.log(p), np.log(1 - p))[~own].mean()
        assert m.held_out_loss == pytest.approx(loss, rel=1e-8)


def test_comparison_without_both_labels(spark):
    scored = spark.createDataFrame([(1, "m", 0, 0.25)], "id long, model string, label int, score double")
    rows = {r.model: tuple(r)[1:] for r in metrics.compare_models(scored, None).collect()}
    assert rows["baseline"] == (None, 1.0, None) and rows["m"][1] is None
