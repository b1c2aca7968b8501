import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from fundcast.operators import bayes, metrics
from fundcast.plans import scoring

SCORES = [0.104, 0.106, 0.29, 0.29, 0.896]
LABELS = [0, 1, 0, 1, 1]


@pytest.fixture
def golden(spark):
    return spark.createDataFrame([(i, "m", l, s) for i, (l, s) in enumerate(zip(LABELS, SCORES))],
                                 "id long, model string, label int, score double")


def test_auc_and_log_loss_golden(golden):
    assert metrics.roc_auc(golden).first().auc == pytest.approx(0.75)
    assert metrics.log_loss(golden).first().log_loss == pytest.approx(0.808862, abs=1e-6)


def test_threshold_curves_golden(golden):
    got = {r.threshold: (r.tp, r.fp, r.fn, r.tn, r.precision)
           for r in metrics.threshold_curves(golden).collect()}
    assert got[0.10][:4] == (3, 2, 0, 0)
    assert got[0.11][:4] == (2, 1, 1, 1) and got[0.29][:4] == (2, 1, 1, 1)
    assert got[0.90] == (0, 0, 3, 2, None)
    assert sorted(got) == [0.1, 0.11, 0.29, 0.9]


def test_confusion_matrix_golden(spark):
    df = spark.createDataFrame([(0, "m", 1, 0.9), (1, "m", 0, 0.0), (2, "m", 0, 0.9), (3, "m", 1, 0.1)],
                               "id long, model string, label int, score double")
    r = metrics.confusion_matrix(df).first()
    assert (r.tp, r.fn, r.fp, r.tn) == (1, 1, 1, 1)


def test_baseline_golden(spark):
    df = spark.createDataFrame([(1,)] * 8 + [(0,)] * 92, "label int")
    r = metrics.baseline_log_loss(df).first()
    assert r.corrected == pytest.approx(0.278769, abs=1e-6)
    assert r.as_coded == pytest.approx(0.208729, abs=1e-6)


def test_auc_matches_pairwise_count(spark):
    rng = np.random.default_rng(7)
    s = np.round(rng.random(600), 2)
    y = (rng.random(600) < 0.3).astype(int)
    df = spark.createDataFrame([(i, "a", int(l), float(v)) for i, (l, v) in enumerate(zip(y, s))],
                               "id long, model string, label int, score double")
    pos, neg = s[y == 1], s[y == 0]
    exact = (np.sum(pos[:, None] > neg[None, :]) + 0.5 * np.sum(pos[:, None] == neg[None, :])) / (len(pos) * len(neg))
    assert metrics.roc_auc(df).first().auc == pytest.approx(exact)
    approx = metrics.approx_roc_auc(df).first().auc
    assert abs(approx - exact) <= 0.5 * np.mean(
        (np.floor(pos[:, None] * 1000) == np.floor(neg[None, :] * 1000)) & (pos[:, None] != neg[None, :])) + 1e-12
    curve = metrics.roc_curve(df).orderBy(F.desc("threshold")).collect()
    assert (curve[0].fpr, curve[0].tpr) == (0.0, 0.0) and (curve[-1].fpr, curve[-1].tpr) == (1.0, 1.0)
    assert all(a.fpr <= b.fpr and a.tpr <= b.tpr for a, b in zip(curve, curve[1:]))


def test_bernoulli_nb_golden(spark):
    terms = spark.createDataFrame([(1, "a"), (2, "a"), (2, "b"), (3, "a"), (4, "b"),
                                   (10, "a"), (11, "a"), (11, "b"), (12, "b")], "id long, token string")
    labels = spark.createDataFrame([(1, 0), (2, 0), (3, 0), (4, 1)], "id long, label int")
    model, empty = bayes.fit(terms, labels)
    ids = spark.createDataFrame([(10,), (11,), (12,)], "id long")
    got = {r.id: r.score for r in bayes.score(model, empty, terms, ids).collect()}
    assert got[10] == pytest.approx(0.071633, abs=1e-6)
    assert got[11] == pytest.approx(0.187970, abs=1e-6)
    assert got[12] == pytest.approx(0.649351, abs=1e-6)


def test_out_of_fold_equals_refit(spark):
    rng = np.random.default_rng(1)
    rows, terms = [], []
    for i in range(60):
        rows.append((i, int(rng.random() < 0.3), i % 3))
        for t in rng.choice(list("abcdefg"), size=rng.integers(1, 4), replace=False):
            terms.append((i, str(t)))
    folds = spark.createDataFrame(rows, "id long, label int, fold int")
    tdf = spark.createDataFrame(terms, "id long, token string")
    oof = {r.id: r.score for r in bayes.out_of_fold(tdf, folds, 3).collect()}
    for f in range(3):
        train = folds.where(F.col("fold") != f)
        model, empty = bayes.fit(tdf, train)
        held = folds.where(F.col("fold") == f)
        for r in bayes.score(model, empty, tdf, held).collect():
            assert oof[r.id] == pytest.approx(r.score, abs=1e-12)


def test_text_models_on_tables(spark, sf001):
    tag = scoring.naive_bayes_tag_scores(spark, sf001)
    n = tag.count()
    assert n == tag.select("id").distinct().count()
    assert tag.where("nb_tag_prob < 0 or nb_tag_prob > 1 or nb_tag_prob is null").count() == 0
    cmp = {r.model: r for r in scoring.compare_models(spark, sf001).collect()}
    assert set(cmp) == {"nb_tag", "nb_description", "baseline"}
    assert cmp["baseline"].ratio == 1.0 and cmp["baseline"].auc is None
    top = scoring.top_risk_loans(spark, sf001).collect()
    assert sorted({r.source for r in top}) == ["description", "tags"]
    for src in ("tags", "description"):
        ranks = [r for r in top if r.source == src]
        assert [r.rank for r in sorted(ranks, key=lambda r: r.rank)] == list(range(1, len(ranks) + 1))
        scores = [r.score for r in sorted(ranks, key=lambda r: r.rank)]
        assert scores == sorted(scores, reverse=True)


def test_text_model_neither_sorts_nor_gathers_terms(spark):
    terms = spark.createDataFrame([(i, t) for i in range(40) for t in "abc"[:1 + i % 3]], "id long, token string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(40)], "id long, label int")
    model, empty = bayes.fit(terms, labels, repeats=False)
    scores = bayes.score(model, empty, terms, labels, repeats=False)
    again = bayes.score(*bayes.fit(terms.union(terms), labels), terms.union(terms), labels)
    assert sorted(scores.collect()) == sorted(again.collect())
    plan = model._jdf.queryExecution().executedPlan().toString()
    assert "ShuffledHashJoin" in plan and "SortMergeJoin" not in plan and "keys=[id" not in plan


def test_terms_of_some_documents_are_not_sorted(spark):
    terms = spark.createDataFrame([(i, t) for i in range(4) for t in "ab"], "id long, token string")
    own = bayes.terms_of(terms, spark.createDataFrame([(1,), (3,), (9,)], "id long"))
    assert sorted(map(tuple, own.collect())) == [(1, "a"), (1, "b"), (3, "a"), (3, "b")]
    assert "Sort" not in own._jdf.queryExecution().executedPlan().toString()
