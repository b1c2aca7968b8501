import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from fundcast.functions.text import english_stop_words, tokens
from fundcast.operators import features, profile, text
from fundcast.plans import features as jobs

from .support import assert_same_rows, duck_frame

SQL_CASES = [
    (jobs.tokenize_texts, jobs.TOKENIZE_TEXTS_SQL),
    (jobs.funded_tag_idf, jobs.FUNDED_TAG_IDF_SQL),
    (jobs.tag_idf_extremes, jobs.TAG_IDF_EXTREMES_SQL),
    (jobs.tag_tfidf, jobs.TAG_TFIDF_SQL),
    (jobs.description_tfidf, jobs.DESCRIPTION_TFIDF_SQL),
    (jobs.description_bigram_counts, jobs.DESCRIPTION_BIGRAM_COUNTS_SQL),
    (jobs.description_word_counts, jobs.DESCRIPTION_WORD_COUNTS_SQL),
    (jobs.group_expiry_stats, jobs.GROUP_EXPIRY_STATS_SQL),
    (jobs.loan_features, jobs.LOAN_FEATURES_SQL),
]


@pytest.mark.parametrize("scale", ["sf001", "odd"])
@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
def test_matches_sql(spark, request, scale, job, sql):
    base = request.getfixturevalue(scale)
    actual = job(spark, base).toPandas()
    expected = duck_frame(base, sql)
    assert list(actual.columns) == list(expected.columns)
    assert_same_rows(actual, expected)


def test_token_rule(spark):
    df = spark.createDataFrame([("",), ("123 !",), ("#Woman Owned Biz user_favorite",),
                                ("She's 45; a:b",), (None,), ("Ça va\tBIEN-être",)], "t string")
    got = [r.x for r in df.select(tokens(F.col("t")).alias("x")).collect()]
    assert got == [[""], [""], ["woman", "owned", "biz", "user_favorite"], ["she's", ";", "a:b"],
                   [""], ["ça", "va", "bien", "être"]]


def test_idf_and_tfidf_golden(spark):
    docs = spark.createDataFrame([(1, "#Parent #Vegan"), (2, "#Parent"), (3, "")], "id long, tag_text string")
    toks = text.document_tokens(docs, F.col("tag_text"))
    idf = {r.token: r.idf for r in text.inverse_document_frequency(toks, 3).collect()}
    assert idf["parent"] == pytest.approx(1.287682, abs=1e-6)
    assert idf["vegan"] == pytest.approx(1.693147, abs=1e-6) and idf[""] == pytest.approx(1.693147, abs=1e-6)
    w = {(r.id, r.token): r.weight for r in text.tfidf(toks, text.inverse_document_frequency(toks, 3)).collect()}
    assert w[(1, "parent")] == pytest.approx(0.605349, abs=1e-6)
    assert w[(1, "vegan")] == pytest.approx(0.795961, abs=1e-6)
    unseen = spark.createDataFrame([(9, "#Unseen")], "id long, tag_text string")
    ext = text.idf_extremes(text.document_tokens(unseen, F.col("tag_text")),
                            text.inverse_document_frequency(toks, 3), unseen).collect()
    assert (ext[0].tag_max_idf, ext[0].tag_min_idf) == (0.0, 0.0)


def test_stop_words_keep_repeats(spark):
    docs = spark.createDataFrame([(1, "the cow and the cow")], "id long, d string")
    got = [r.token for r in text.document_tokens(docs, F.col("d"), stop_words=english_stop_words()).collect()]
    assert got == ["cow", "cow"]
    assert len(english_stop_words()) == 318


def test_engineered_golden(spark):
    import datetime as dt
    d = dt.datetime(2017, 1, 1)
    df = spark.createDataFrame([(1, d, d, 4, 2), (2, d, dt.datetime(2017, 2, 1), None, None),
                                (3, None, d, 0, 0)],
                               "id long, posted_date timestamp_ntz, terms_disbursal_date timestamp_ntz, "
                               "borrower_count long, f_borrower_count long")
    got = {r.id: (r.already_disbursed, r.percentage_women)
           for r in features.percentage_women(features.already_disbursed(df)).collect()}
    assert got == {1: (True, 50.0), 2: (False, 0.0), 3: (False, 0.0)}


def test_group_stats_keeps_funded_only(spark):
    df = spark.createDataFrame([("A", 0, 10), ("A", 0, None), ("B", 1, 5), ("B", 0, 5), (None, 1, 5)],
                               "sector string, label int, loan_amount long")
    got = {r.key_value: (r.expired_count, r.funded_count, r.total_loan_count, r.percent_expired)
           for r in features.group_status_stats(df, "sector").collect()}
    assert got == {"A": (0, 1, 1, 0.0), "B": (1, 1, 2, 0.5)}


def test_medians_and_standardize(spark):
    train = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (3.0, None), (10.0, 5.0)], "a double, b double")
    med = features.fit_medians(train, ["a", "b"])
    assert med == {"a": 2.5, "b": 5.0}
    z = features.standardize(train, train, ["a", "b"]).collect()
    mu, sd = 4.0, math.sqrt(((1 - 4) ** 2 + (2 - 4) ** 2 + 1 + 36) / 4)
    assert z[0].z_a == pytest.approx((1 - mu) / sd) and z[0].z_b == 0.0 and z[2].z_b is None


def test_expiry_rates_by_bin_and_their_trend(spark, sf001):
    rows = jobs.loan_features(spark, sf001).where("split = 'train'").toPandas()
    found = jobs.expiry_rate_by_bin(spark, sf001).toPandas()
    assert len(found) == 20
    for name, top in (("percentage_women", 100.0), ("description_word_count", 500.0)):
        width, shares = top / 10, []
        for r in found[found.feature == name].itertuples():
            upper = rows[name] <= top if r.bin == 9 else rows[name] < (r.bin + 1) * width
            inside = rows.label[(rows[name] >= r.bin * width) & upper]
            assert (r.row_count, r.bin_center) == (len(inside), (r.bin + 0.5) * width)
            assert r.expired_share == pytest.approx(inside.mean(), nan_ok=True)
            shares += [(r.bin_center, inside.mean())] * (len(inside) > 0)
        line = profile.expiry_rate_trend(spark.createDataFrame(found[found.feature == name])
                                         .where("row_count > 0")).first()
        slope, intercept = np.polyfit(*np.array(shares).T, 1)
        assert (line.points, line.slope, line.intercept) == (len(shares), pytest.approx(slope), pytest.approx(intercept))


def test_tfidf_is_worked_out_where_the_texts_are(spark):
    rows = [(1, "train", "cow and cow milk"), (2, "train", "milk"), (3, "test", "cow goat"), (4, "test", None)]
    loans = spark.createDataFrame(rows, "id long, split string, description string")
    weights = jobs.tfidf_of(loans, "description", ["and"])
    assert "Exchange" not in weights._jdf.queryExecution().executedPlan().toString()
    got = {(r.id, r.token): r.weight for r in weights.collect()}
    cow, milk = 2 * (math.log(3 / 2) + 1), 1.0
    assert got == pytest.approx({(1, "cow"): cow / math.hypot(cow, milk), (1, "milk"): milk / math.hypot(cow, milk),
                                 (2, "milk"): 1.0, (3, "cow"): 1.0})
