"""Hard negatives against a comparison of every anchor with every row."""

import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F

from fundcast.llm.hard_negatives import Best, hard_negatives, hilbert_keys, score_matrix

SCHEMA = "vec_id long, label int, embedding array<long>, rank string"


def compared(rows, positives=5, negatives=3, low=50, high=95):
    """Every anchor (ids divisible by 5) against every row, in plain Python."""
    width = max((len(r[2]) for r in rows if r[2] is not None), default=0)
    rows = [(i, r[0], r[1], list(r[2]) + [0] * (width - len(r[2]))) for i, r in enumerate(rows)
            if r[1] is not None and r[2] is not None]
    out = []
    for place, anchor, label, vector in rows:
        if anchor is None or anchor % 5:
            continue
        scored = sorted((-sum(a * b for a, b in zip(vector, v)), i is None, i, n, other) for n, i, other, v in rows)
        near = [(i, -s) for s, _, i, n, other in scored if other == label and n != place][:positives]
        for positive, score in near:
            fits = [(i, -s) for s, _, i, _, other in scored if other != label and low * score <= -100 * s <= high * score]
            out += [(anchor, positive, k + 1, i, score, s) for k, (i, s) in enumerate(fits[:negatives])]
    return sorted(out, key=str)


def made(rng, n, dims, spread, labels):
    return [(int(i), int(rng.choice(labels)), rng.integers(-spread, spread + 1, dims).tolist(), None)
            for i in rng.permutation(n)]


@pytest.mark.parametrize("spread", [2, 300, 2 ** 28])  # many ties, few, and scores beyond a double's precision
def test_equals_comparing_all_rows(spark, spread):
    rng = np.random.default_rng(spread)
    rows = made(rng, 400, 5, spread, [0, 0, 0, 1, 2])
    rows += [(1000 + i, 1, rows[0][2], None) for i in range(200)]  # a third of all rows are copies
    table = spark.createDataFrame(rows, SCHEMA)
    for block_rows in (16, 4096):
        found = hard_negatives(table, F.col("vec_id") % 5 == 0, block_rows=block_rows).collect()
        assert sorted(map(tuple, found), key=str) == compared(rows)


def test_odd_tables(spark):
    rows = [(5, 1, [4, 1], "x"), (5, 1, [4, 1], "x"), (6, 1, [5], None), (None, 1, [3, 3], None), (7, 2, [3, 0], None),
            (8, None, [9, 9], None), (9, 2, None, None), (10, 3, [-1, 0], None), (11, 2, [], None), (12, 2, [3, 0], None)]
    table = spark.createDataFrame(rows, SCHEMA)
    found = hard_negatives(table, F.col("vec_id") % 5 == 0).collect()
    assert sorted(map(tuple, found), key=str) == compared(rows) != []
    for empty in (table.limit(0), table.where("vec_id = 9"), table.where("vec_id = 7")):
        assert hard_negatives(empty, F.col("vec_id") % 5 == 0).count() == 0
    with pytest.raises(OverflowError):
        hard_negatives(spark.createDataFrame([(5, 1, [2 ** 40], None)], SCHEMA), F.lit(True))


def test_the_curve_moves_one_cell_at_a_time():
    for dims, bits in ((2, 4), (3, 3), (5, 2)):
        cells = np.array(list(itertools.product(range(2 ** bits), repeat=dims)))
        keys = hilbert_keys(cells, bits)
        assert len(set(keys)) == len(cells)
        walked = cells[sorted(range(len(cells)), key=keys.__getitem__)]
        assert (np.abs(np.diff(walked, axis=0)).sum(axis=1) == 1).all()


def test_scores_are_exact():
    rng = np.random.default_rng(1)
    for size in (100, 2 ** 20, 2 ** 29):
        a, b = rng.integers(-size, size, (2, 20, 8))
        exact = [[sum(int(x) * int(y) for x, y in zip(u, v)) for v in b] for u in a]
        assert score_matrix(a, b).astype(int).tolist() == exact
    best = Best(1, 2)
    best.offer(np.array([0]), np.array([[5, 5, 5, 4]]), np.array([0]), np.array([9]), np.array([7, 3, 5, 1]))
    assert best.ids.tolist() == [[3, 5]]
