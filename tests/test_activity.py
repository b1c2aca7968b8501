import pytest

from fundcast.plans import activity, exploration
from tests.support import assert_same_rows, data_dir, duck_frame


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job, sql", [
    (activity.partner_expiry_rates, activity.PARTNER_EXPIRY_RATES_SQL),
    (activity.lender_concentration, activity.LENDER_CONCENTRATION_SQL)])
def test_activity_reports_match_sql(spark, scale, job, sql):
    expected = duck_frame(data_dir(scale), sql)
    assert_same_rows(job(spark, data_dir(scale)).toPandas(), expected, list(expected.columns))


def test_amounts_cover_every_country_by_default(spark, sf001):
    found = exploration.amount_distribution_by_country(spark, sf001)
    several = exploration.training_rows(spark, sf001).groupBy("country", "label").agg(
        {"loan_amount": "stddev_samp"}).where("country is not null and `stddev_samp(loan_amount)` > 0")
    assert found.select("country", "label").distinct().count() == several.count() > 4


def test_quartiles_keep_columns_without_values(spark):
    from fundcast.operators.profile import approx_quartiles

    rows = spark.createDataFrame([(1, None), (2, None)], "a int, b int")
    got = {r.column_name: (r.n, r.q50) for r in approx_quartiles(rows, ["a", "b"]).collect()}
    assert got == {"a": (2, 1.0), "b": (0, None)}


def test_auc_of_very_large_classes(spark):
    from fundcast.operators import metrics

    counts = spark.createDataFrame([("m", 0.1, 0, 10**11), ("m", 0.9, 10**10, 0)],
                                   "model string, score double, pos bigint, neg bigint")
    original, metrics.score_counts = metrics.score_counts, lambda scored: scored
    try:
        assert metrics.roc_auc(counts).first()["auc"] == pytest.approx(1.0)
    finally:
        metrics.score_counts = original
