"""Whitened vectors, their variances and exact distances against NumPy."""

import numpy as np
import pytest

from fundcast.llm import whitening
from fundcast.llm.bidiagonal import right_singular_vectors
from fundcast.llm.vectors import fixed_point

_RNG = np.random.default_rng(3)
MATRICES = {
    "plain": _RNG.normal(size=(200, 24)),
    "graded": _RNG.normal(size=(200, 24)) * 10.0 ** (-np.arange(24) / 3),
    "fewer rows than columns": _RNG.normal(size=(7, 20)),
    "constant columns": np.hstack([_RNG.normal(size=(50, 4)), np.zeros((50, 3))]),
    "repeated columns": np.repeat(_RNG.normal(size=(50, 5)), 3, axis=1),
    "equal values": np.eye(9),
    "almost equal values": np.eye(15) + 1e-13 * _RNG.normal(size=(15, 15)),
    "pairs of close values": np.diag(np.abs(np.arange(-10.0, 11))) + np.eye(21, k=1) + np.eye(21, k=-1),
    "one column": _RNG.normal(size=(5, 1)),
}


@pytest.mark.parametrize("name", MATRICES)
def test_singular_vectors_equal_numpy(name):
    a = MATRICES[name]
    r = np.linalg.qr(a, mode="r")
    values, vectors = right_singular_vectors(np.pad(r, ((0, r.shape[1] - len(r)), (0, 0))))
    expected = np.linalg.svd(a, compute_uv=False) ** 2
    assert len(values) == np.linalg.matrix_rank(a)
    np.testing.assert_allclose(values, expected[:len(values)], rtol=1e-12)
    np.testing.assert_allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-6)
    np.testing.assert_allclose(a.T @ (a @ vectors), vectors * values, atol=1e-12 * values[0])


def test_zero_matrix_has_no_directions():
    assert len(right_singular_vectors(np.zeros((4, 4)))[0]) == 0


def _whitened(spark, vectors, schema="vec_id long, embedding array<float>, whitened int"):
    rows = [(i, v, 0) for i, v in enumerate(vectors)]
    table = fixed_point(spark.createDataFrame(rows, schema), "embedding", 64, 1_000_000)
    model = whitening.fit(table)
    return model, whitening.whiten(table, model).orderBy("vec_id").collect(), whitening.identity_error(table, model)


def test_whitening_equals_numpy(spark, monkeypatch):
    monkeypatch.setattr(whitening, "MERGED_FACTORS", 2)  # several rounds of merging
    vectors = _RNG.normal(size=(400, 12)) @ _RNG.normal(size=(12, 12))
    vectors[100:230] = vectors[0]  # a third of all rows are copies
    broken = [None, [], [float("nan")] * 12, [float("inf")] * 12, [None] * 12]
    model, found, error = _whitened(spark, [*broken[:1], *broken[2:], *vectors.tolist()])
    x = np.floor(64 * vectors.astype(np.float32).astype(float)).astype(int) + 1_000_000
    away = len(x) * x - x.sum(axis=0)
    values, directions = np.linalg.eigh(np.cov(x.T, bias=True))
    expected = away / len(x) @ directions[:, ::-1] / np.sqrt(values[::-1])
    scores = np.array([r.whitened for r in found])
    np.testing.assert_allclose(scores * np.sign((scores * expected).sum(axis=0)), expected, atol=1e-9)
    assert [r.vec_id for r in found] == list(range(4, 404))
    assert [int(r.deviation) for r in found] == (away ** 2).sum(axis=1).tolist()
    np.testing.assert_allclose(model.explained, values[::-1] / values.sum(), rtol=1e-9)
    assert error < 1e-9


def test_tables_without_spread(spark):
    assert _whitened(spark, [])[1:] == ([], 0.0)
    assert _whitened(spark, [None])[1:] == ([], 0.0)
    for vectors in ([[1.0, 2.0]], [[1.0, 2.0]] * 3, [[]]):
        _, found, error = _whitened(spark, vectors)
        assert [(int(r.deviation), r.whitened) for r in found] == [(0, [])] * len(vectors) and error == 0
    # A shorter vector ends in zeros, and distances beyond 64 bits stay exact.
    _, found, _ = _whitened(spark, [[1e8], [0.0, 1.0], [-1e8]])
    assert [int(r.deviation) > 2 ** 62 for r in found] == [True, False, True]
