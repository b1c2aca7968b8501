import pytest

from fundcast.plans import exploration, features, ingest, scoring

from .support import assert_same_rows, duck_frame

SQL_CASES = [
    (ingest.new_loan_keys, ingest.NEW_LOAN_KEYS_SQL),
    (ingest.load_reconciliation, ingest.LOAD_RECONCILIATION_SQL),
    (ingest.detail_request_manifest, ingest.DETAIL_REQUEST_MANIFEST_SQL),
    (exploration.class_histograms, exploration.CLASS_HISTOGRAMS_SQL),
    (scoring.naive_bayes_tag_scores, scoring.NAIVE_BAYES_TAG_SCORES_SQL),
    (scoring.naive_bayes_description_scores, scoring.NAIVE_BAYES_DESCRIPTION_SCORES_SQL),
    (features.median_imputed_features, features.MEDIAN_IMPUTED_FEATURES_SQL),
]


@pytest.mark.parametrize("scale", ["sf001", "odd"])
@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
def test_matches_sql(spark, request, scale, job, sql):
    base = request.getfixturevalue(scale)
    actual = job(spark, base).toPandas()
    expected = duck_frame(base, sql)
    assert list(actual.columns) == list(expected.columns)
    assert_same_rows(actual, expected, tol=1e-9)
