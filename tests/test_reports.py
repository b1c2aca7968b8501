import pytest
from pyspark.sql import functions as F

from fundcast.operators import reports, view
from fundcast.plans import reports as jobs

from .support import assert_same_rows, duck_frame

CASES = [
    (jobs.loan_count_by_status, jobs.LOAN_COUNT_BY_STATUS_SQL, False),
    (jobs.monthly_status_counts, jobs.MONTHLY_STATUS_COUNTS_SQL, True),
    (jobs.loan_count_by_sector, jobs.LOAN_COUNT_BY_SECTOR_SQL, True),
    (jobs.loan_count_by_activity, jobs.LOAN_COUNT_BY_ACTIVITY_SQL, True),
    (jobs.country_funding_rates, jobs.COUNTRY_FUNDING_RATES_SQL, True),
    (jobs.sector_funding_rates, jobs.SECTOR_FUNDING_RATES_SQL, True),
    (jobs.file_date_coverage, jobs.FILE_DATE_COVERAGE_SQL, True),
    (jobs.borrower_rollup, jobs.BORROWER_ROLLUP_SQL, False),
    (jobs.loan_view, jobs.LOAN_VIEW_SQL, False),
    (jobs.single_loan_partners, jobs.SINGLE_LOAN_PARTNERS_SQL, False),
    (jobs.expired_loan_urls, jobs.EXPIRED_LOAN_URLS_SQL, True),
]


@pytest.mark.parametrize("scale", ["sf001", "odd"])
@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql(spark, request, scale, job, sql, ordered):
    base = request.getfixturevalue(scale)
    actual = job(spark, base).toPandas()
    expected = duck_frame(base, sql)
    assert list(actual.columns) == list(expected.columns)
    assert_same_rows(actual, expected, ordered=ordered)


def test_borrower_rollup_golden(spark):
    rows = [(1, "F", True), (1, "F", None), (1, "M", False), (1, None, True), (2, "f", True)]
    df = spark.createDataFrame(rows, "loan_id long, gender string, pictured boolean")
    got = {r.loan_id: tuple(r[1:]) for r in view.borrower_rollup(df).collect()}
    assert got == {1: (4, 1, 2, 2), 2: (1, 0, 0, 1)}


def test_loan_without_borrowers_has_null_counts(spark):
    loan = spark.createDataFrame([(1, "funded"), (2, "expired"), (3, "paid")], "id long, status string")
    for name, _ in view.VIEW_COLUMNS:
        if name not in loan.columns:
            loan = loan.withColumn(name, F.lit(None).cast("string"))
    borrowers = spark.createDataFrame([(1, "F", True)], "loan_id long, gender string, pictured boolean")
    got = {r.id: r.borrower_count for r in view.loan_view(loan, borrowers).collect()}
    assert got == {1: 1, 2: None}


def test_funding_rates_minimum(spark):
    rows = ([("A", "expired")] * 100 + [("A", "funded")] * 300 + [("B", "expired")] * 99
            + [("B", "funded")] + [("C", "expired")] * 150)
    df = spark.createDataFrame(rows, "location_country string, status string")
    got = reports.funding_rates(df, "location_country", 100).collect()
    assert [(r.location_country, r.expired, r.funded, r.expiration_rate, r.funding_rate)
            for r in got] == [("A", 100, 300, 0.25, 0.75)]


def test_single_loan_partners_null_group(spark):
    partner = spark.createDataFrame([(1,), (2,)], "id long")
    one = spark.createDataFrame([(10, 1), (11, 2), (12, 2), (13, 99)], "id long, partner_id long")
    got = {(r.id, r.loan_count) for r in reports.single_loan_partners(one, partner).collect()}
    assert got == {(None, 1), (1, 1)}
    two = one.union(spark.createDataFrame([(14, None)], "id long, partner_id long"))
    got2 = [(r.id, r.loan_count) for r in reports.single_loan_partners(two, partner).collect()]
    assert got2 == [(1, 1)]
