import numpy as np
import pytest
from pyspark.sql import functions as F

from fundcast.operators import topics


def test_lsa_matches_numpy_svd(spark):
    rng = np.random.default_rng(5)
    rows = []
    dense = np.zeros((40, 12))
    for i in range(40):
        for j in rng.choice(12, size=rng.integers(1, 6), replace=False):
            dense[i, j] = rng.random()
        dense[i] /= np.linalg.norm(dense[i])
        for j in np.nonzero(dense[i])[0]:
            rows.append((i, f"t{j:02d}", float(dense[i, j])))
    tfidf = spark.createDataFrame(rows, "id long, token string, weight double")
    vocab, v, s = topics.fit_lsa(tfidf, k=5)
    u_np, s_np, vt_np = np.linalg.svd(dense, full_matrices=False)
    assert s == pytest.approx(s_np[:5], rel=1e-6)
    ids = spark.createDataFrame([(i,) for i in range(41)], "id long")
    table = {(r.id, r.topic): r.value for r in topics.project(tfidf, ids, vocab, v, s).collect()}
    order = {r.token: r.idx for r in vocab.collect()}
    assert [order[f"t{j:02d}"] for j in range(12)] == list(range(12))
    for t in range(5):
        comp = vt_np[t]
        comp = comp if comp[np.argmax(np.abs(comp))] > 0 else -comp
        proj = dense @ comp
        for i in range(40):
            assert table[(i, t)] == pytest.approx(proj[i], abs=1e-6)
        assert table[(40, t)] == 0.0
    ratio = topics.explained_variance_ratio(
        spark.createDataFrame([(i, t, table[(i, t)]) for i in range(40) for t in range(5)],
                              "id long, topic int, value double"), tfidf, 40)
    expected = (dense @ vt_np[:5].T).var(axis=0).sum() / dense.var(axis=0).sum()
    assert ratio == pytest.approx(expected, rel=1e-6)


def test_topics_never_exceed_the_rank(spark):
    rng = np.random.default_rng(3)
    dense = rng.random((30, 4)) @ rng.random((4, 12))
    rows = [(i, f"t{j:02d}", float(dense[i, j])) for i in range(30) for j in range(12)]
    _, v, s = topics.fit_lsa(spark.createDataFrame(rows, "id long, token string, weight double"), k=10)
    assert len(s) == 4 and v.shape == (12, 4)
