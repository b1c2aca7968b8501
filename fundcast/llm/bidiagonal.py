"""Singular values and right singular vectors of a small square matrix.

Householder reflections make the matrix bidiagonal, the shifted quotient-difference
algorithm (dqds) finds its singular values to high relative accuracy, and a twisted
factorisation gives the vector that belongs to each.
"""

from __future__ import annotations

import math

import numpy as np

EPS = np.finfo(float).eps
CLOSE = 1e-9  # relative distance below which squared singular values share their vectors' plane


def bidiagonalise(r: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, superdiagonal and right factor W of ``r = U B W'`` with B upper bidiagonal."""
    b, w = np.array(r, float), np.eye(len(r))
    for i in range(len(b)):
        _reflect(b[i:, i:], b[i:, i])
        if i < len(b) - 2:
            reflection = _reflect(b[i:, i + 1:].T, b[i, i + 1:])
            w[:, i + 1:] -= np.outer(w[:, i + 1:] @ reflection, 2 * reflection)
    return np.diag(b).copy(), np.diag(b, 1).copy(), w


def _reflect(block: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Reflect the columns of ``block`` so that ``x`` becomes a multiple of the first axis."""
    v = x.copy()
    v[0] += math.copysign(np.linalg.norm(x), x[0])
    size = np.linalg.norm(v)
    v = v / size if size else v
    block -= np.outer(2 * v, v @ block)
    return v


def _shifted(q: list[float], e: list[float], shift: float):
    """One dqds step: new q and e and the pivots, or None if the shift was too large."""
    new_q, new_e, pivots, d = [], [], [], q[0] - shift
    for below, off in zip(q[1:], e):
        if not d > 0:
            return None
        pivots.append(d)
        new_q.append(d + off)
        ratio = below / new_q[-1]
        new_e.append(off * ratio)
        d = d * ratio - shift
    if d < 0:
        return None
    return [*new_q, d], new_e, [*pivots, d]


def squared_singular_values(diagonal: np.ndarray, above: np.ndarray) -> np.ndarray:
    """The squared singular values of an upper bidiagonal matrix, falling.

    The diagonal must not hold zeros. Blocks are split wherever the superdiagonal has
    become negligible, until each holds one value.
    """
    found, blocks = [], [(list(diagonal ** 2), list(above ** 2), [0.0])]
    while blocks:
        q, e, shifts = blocks.pop()
        if q[0] < q[-1]:
            q, e = q[::-1], e[::-1]
        shift = safe = 0.0
        while len(q) > 1:
            if not (step := _shifted(q, e, shift)):
                shift = safe if shift > safe else shift / 2
                continue
            q, e, pivots = step
            shifts = [*shifts, shift] if shift else shifts
            total = sum(shifts)
            least = (4 * EPS) ** 2 * (total + min(pivots))
            if cuts := [i + 1 for i, x in enumerate(e) if x <= least]:
                ends = [0, *cuts, len(q)]
                blocks += [(q[a:b], e[a:b - 1], shifts) for a, b in zip(ends, ends[1:])]
                break
            # The inverse's trace bounds the least value from below; the last row may tell more.
            safe = (1 - 4 * EPS) / sum(1 / p for p in pivots) if min(pivots) > 0 else 0.0
            shift = max(safe, q[-1] - math.sqrt(q[-1] * e[-1]))
        else:
            found.append(math.fsum([*shifts, q[0]]))
    return np.sort(found)[::-1]


def _twisted_vectors(diagonal: np.ndarray, above: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Unit eigenvectors of ``B'B`` as columns, from the factorisation that meets at the best row.

    ``B'B - value`` is factorised from the top and from the bottom; where the two meet with
    the smallest pivot, the vector has a large entry, and the others follow from it.
    """
    n, tiny = len(diagonal), np.finfo(float).tiny
    q, e, across = diagonal ** 2, above ** 2, diagonal[:-1] * above
    down, up = np.empty((n, len(values))), np.empty((n, len(values)))
    left, right = np.empty((n, len(values))), np.empty((n, len(values)))

    def nonzero(x: np.ndarray) -> np.ndarray:
        return np.where(np.abs(x) < tiny, tiny, x)

    down[0] = -values
    for i in range(n - 1):
        pivot = nonzero(down[i] + q[i])
        left[i] = across[i] / pivot
        down[i + 1] = e[i] * (down[i] / pivot) - values
    up[n - 1] = q[n - 1] - values
    for i in range(n - 2, -1, -1):
        pivot = nonzero(e[i] + up[i + 1])
        right[i] = across[i] / pivot
        up[i] = q[i] * (up[i + 1] / pivot) - values
    meet = np.abs(down + up + values).argmin(axis=0)
    out = np.zeros((n, len(values)))
    out[meet, np.arange(len(values))] = 1
    for i in range(n - 2, -1, -1):
        out[i] = np.where(i < meet, -left[i] * out[i + 1], out[i])
    for i in range(n - 1):
        out[i + 1] = np.where(i >= meet, -right[i] * out[i], out[i + 1])
    return out / np.linalg.norm(out, axis=0)


def _apart(vectors: np.ndarray, values: np.ndarray, diagonal: np.ndarray, above: np.ndarray) -> np.ndarray:
    """The vectors, made orthogonal among those whose values are close.

    Vectors that came out almost alike are found anew by inverse iteration from random ones.
    """
    starts = [0, *np.flatnonzero(values[:-1] - values[1:] > CLOSE * values[:-1]) + 1, len(values)]
    for a, b in zip(starts, starts[1:]):
        if b - a > 1:
            plane = vectors[:, a:b]
            if np.linalg.cond(plane) > 10:
                b_matrix = np.diag(diagonal) + np.diag(above, 1)
                moved = b_matrix.T @ b_matrix - values[a] * (1 + 8 * EPS) * np.eye(len(diagonal))
                plane = np.random.default_rng(0).normal(size=plane.shape)
                for _ in range(3):
                    plane = np.linalg.qr(np.linalg.solve(moved, plane))[0]
            vectors[:, a:b] = np.linalg.qr(plane)[0]
    return vectors


def right_singular_vectors(r: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Squared singular values of a square matrix, falling, and their right vectors as columns.

    Values that are zero up to rounding are left out with their vectors. Vectors whose
    values agree to about nine digits are made orthogonal within the plane they share.
    """
    size = np.abs(r).max(initial=0.0)
    if not size:
        return np.empty(0), np.empty((len(r), 0))
    diagonal, above, w = bidiagonalise(r / size)
    # Far below rounding, these change no other value, but keep every quotient finite.
    diagonal[np.abs(diagonal) < EPS ** 2] = EPS ** 2
    above[np.abs(above) < EPS ** 2] = 0.0
    values, vectors = [], []
    ends = [0, *np.flatnonzero(above == 0) + 1, len(r)]
    for a, b in zip(ends, ends[1:]):
        own = squared_singular_values(diagonal[a:b], above[a:b - 1])
        whole = np.zeros((len(r), b - a))
        bands = diagonal[a:b], above[a:b - 1]
        whole[a:b] = _apart(_twisted_vectors(*bands, own), own, *bands)
        values.append(own)
        vectors.append(whole)
    values, vectors = np.concatenate(values), np.hstack(vectors)
    order = np.argsort(-values, kind="stable")
    order = order[values[order] > (4 * len(r) * EPS) ** 2 * values.max()]
    return values[order] * size ** 2, w @ vectors[:, order]
