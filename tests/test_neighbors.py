import numpy as np
import pytest
from pyspark.sql import functions as F

from fundcast.operators import neighbors


def brute(qs, ts, k):
    out = {}
    for qi, (qg, qx, qy, qz) in qs.items():
        cand = []
        for tid, (tg, lab, x, y, z) in ts.items():
            if tg != qg:
                continue
            d2 = round((qx - x) ** 2 + (qy - y) ** 2 + (qz - z) ** 2, 9)
            cand.append((d2, tid, lab))
        cand.sort()
        kk = min(k, len(cand))
        out[qi] = sum(c[2] for c in cand[:kk]) / kk if kk else None
    return out


def _data(seed, n_train, n_query, groups=1):
    rng = np.random.default_rng(seed)
    # Coarse coordinates make many exact ties and repeated points; one hot spot holds a third.
    def pt():
        if rng.random() < 0.33:
            return (0.5, 0.5, 0.5)
        return tuple(float(v) for v in np.round(rng.normal(0, 1, 3), 1))
    ts = {}
    for i in range(n_train):
        ts[1000 + i] = (int(rng.integers(0, groups)), int(rng.random() < 0.3), *pt())
    qs = {i: (int(rng.integers(0, groups)), *pt()) for i in range(n_query)}
    return qs, ts


@pytest.mark.parametrize("k", [1, 7, 40])
def test_exact_knn_matches_brute_force(spark, k):
    qs, ts = _data(k, 500, 150, groups=2)
    q = spark.createDataFrame([(i, g, x, y, z) for i, (g, x, y, z) in qs.items()],
                              "qid long, group int, x double, y double, z double")
    t = spark.createDataFrame([(i, g, l, x, y, z) for i, (g, l, x, y, z) in ts.items()],
                              "tid long, group int, label int, x double, y double, z double")
    got = {r.qid: r.knn_pred for r in neighbors.neighbour_share(q, t, k, leaf_rows=16).collect()}
    want = brute(qs, ts, k)
    assert got.keys() == want.keys()
    for i in want:
        assert got[i] == pytest.approx(want[i]), i


def test_k_larger_than_training(spark):
    q = spark.createDataFrame([(1, 0, 0.0, 0.0, 0.0)], "qid long, group int, x double, y double, z double")
    t = spark.createDataFrame([(5, 0, 1, 1.0, 0.0, 0.0), (6, 0, 0, 3.0, 0.0, 0.0)],
                              "tid long, group int, label int, x double, y double, z double")
    assert neighbors.neighbour_share(q, t, 98).first().knn_pred == 0.5


def test_approximate_search_bounds(spark):
    qs, ts = _data(11, 600, 200)
    q = spark.createDataFrame([(i, g, x, y, z) for i, (g, x, y, z) in qs.items()],
                              "qid long, group int, x double, y double, z double")
    t = spark.createDataFrame([(i, g, l, x, y, z) for i, (g, l, x, y, z) in ts.items()],
                              "tid long, group int, label int, x double, y double, z double")
    k = 20
    exact = neighbors.knn_search(q.select("group", "x", "y", "z"), t, k)
    approx = neighbors.knn_search(q.select("group", "x", "y", "z"), t, k, slack=2.0)
    ek = {(r.x, r.y, r.z): r.d for r in exact.groupBy("x", "y", "z").agg(F.max("d2").alias("d")).collect()}
    ak = {(r.x, r.y, r.z): r.d for r in approx.groupBy("x", "y", "z").agg(F.max("d2").alias("d")).collect()}
    assert ek.keys() == ak.keys()
    for p in ek:
        assert ak[p] ** 0.5 <= 2 * ek[p] ** 0.5 + 1e-9


def test_dense_regions_get_small_leaves(spark, tmp_path):
    rng = np.random.default_rng(4)
    # Nearly all rows lie in a millionth of the space.
    points = np.concatenate([rng.normal(0, 1e-6, (3000, 3)), rng.normal(0, 1, (100, 3))])
    t = spark.createDataFrame([(i, 0, i % 2, *map(float, p)) for i, p in enumerate(points)],
                              "tid long, group int, label int, x double, y double, z double")
    queries = t.where("tid % 50 = 0").select("group", "x", "y", "z")
    found = neighbors.knn_search(queries, t, 9, leaf_rows=64, work_dir=str(tmp_path)).collect()
    leaves = spark.read.parquet(str(tmp_path / "leaves"))
    assert leaves.groupBy("leaf").count().agg(F.max("count")).first()[0] <= 64 and leaves.count() == 3100
    for i in range(0, 3100, 50):
        d2 = np.round(((points - points[i]) ** 2).sum(axis=1), 9)
        want = sorted(range(3100), key=lambda j: (d2[j], j))[:9]
        assert [r.tid for r in sorted((r for r in found if (r.x, r.y, r.z) == tuple(points[i])),
                                      key=lambda r: r.rank)] == want


def test_cross_fold_groups(spark):
    t = spark.createDataFrame([(1, 0, 0, 0.0, 0.0, 0.0)], "tid long, label int, fold int, x double, y double, z double")
    assert sorted(r.group for r in neighbors.cross_fold_training(t, 5).collect()) == [1, 2, 3, 4]


def test_out_of_fold_knn_matches_brute_force(spark, sf001):
    from fundcast.plans import neighbors as jobs
    from fundcast.plans import scoring
    from fundcast.plans.exploration import labelled_view

    lab = labelled_view(spark, sf001)
    pts = {r.id: r for r in jobs.knn_points(lab).where("split = 'train'").collect()}
    folds = {r.id: r.fold for r in scoring.training_folds(lab).collect()}
    got = {r.id: r.score for r in scoring.out_of_fold_scores(spark, sf001, scorer="knn").collect()}
    assert set(got) == set(folds)
    for i, p in list(pts.items())[:60]:
        cand = sorted((round((p.x - q.x) ** 2 + (p.y - q.y) ** 2 + (p.z - q.z) ** 2, 9), j, q.label)
                      for j, q in pts.items() if folds[j] != folds[i])
        k = min(98, len(cand))
        assert got[i] == pytest.approx(sum(c[2] for c in cand[:k]) / k)


def _frames(spark, seed, n_train=300, n_query=80):
    qs, ts = _data(seed, n_train, n_query)
    q = spark.createDataFrame([(i, g, 0, x, y, z) for i, (g, x, y, z) in qs.items()],
                              "qid long, group int, label int, x double, y double, z double")
    t = spark.createDataFrame([(i, g, l, x, y, z) for i, (g, l, x, y, z) in ts.items()],
                              "tid long, group int, label int, x double, y double, z double")
    return qs, ts, q, t


def test_shares_for_several_k_without_broadcast_rows(spark, capsys):
    qs, ts, q, t = _frames(spark, 5)
    ks = [3, 20, 1000]
    found = neighbors.share_by_k(q, t, ks, leaf_rows=16)
    found.explain()
    assert "BroadcastExchange" not in capsys.readouterr().out
    got = {(r.qid, r.k): r.pred for r in found.collect()}
    assert got == {(i, k): pytest.approx(v) for k in ks for i, v in brute(qs, ts, k).items()}


def test_approximate_search_broadcasts_no_rows(spark, capsys):
    _, ts, q, t = _frames(spark, 6)
    found = neighbors.neighbour_share(q, t, 10, slack=2.0, leaf_rows=16)
    found.explain()
    assert "BroadcastExchange" not in capsys.readouterr().out
    assert found.where("knn_pred between 0 and 1").count() == q.count()


def test_points_far_apart_are_split_into_blocks_of_bounded_size(spark, monkeypatch):
    monkeypatch.setattr(neighbors, "BLOCK_ROWS", 40)
    rng = np.random.default_rng(8)
    low = rng.normal(0, 1, (60, 3))
    counts, points = np.full(60, 10), rng.normal(0, 1, (50, 3))
    blocks = list(neighbors._blocks(points, low, low + 0.01, counts, 12, 1.0))
    assert sorted(map(tuple, np.concatenate([part for part, _ in blocks]))) == sorted(map(tuple, points))
    assert all(len(part) == 1 or counts[read].sum() <= 40 for part, read in blocks)
    assert all(counts[read].sum() >= 12 for _, read in blocks)
