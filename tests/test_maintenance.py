import datetime as dt

import pytest
from pyspark.sql import functions as F

from fundcast.operators import maintenance as ops
from fundcast.plans import maintenance as jobs
from fundcast.schemas import LOAN_DETAILS_TABLE, LOAN_TABLE

from .support import assert_same_rows, duck_frame

SQL_CASES = [(jobs.partial_load_audit, jobs.PARTIAL_LOAD_AUDIT_SQL),
             (jobs.refresh_loan_outcomes, jobs.REFRESH_LOAN_OUTCOMES_SQL)]


@pytest.mark.parametrize("scale", ["sf001", "odd"])
@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
def test_job_matches_sql(spark, request, scale, job, sql):
    base = request.getfixturevalue(scale)
    actual, expected = job(spark, base).toPandas(), duck_frame(base, sql)
    assert list(actual.columns) == list(expected.columns)
    assert_same_rows(actual, expected)


def _rows(spark, schema, rows):
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


def test_refresh_takes_the_latest_state_once(spark):
    day = [dt.datetime(2017, 1, d) for d in (1, 2, 3)]
    loan = _rows(spark, LOAN_TABLE, [{"id": 1, "file_index": 3, "status": "fundraising", "name": "Ana"},
                                     {"id": 2, "file_index": 3, "status": "funded"}])
    details = _rows(spark, LOAN_DETAILS_TABLE, [
        {"id": 1, "file_index": 9, "batch": 0, "fetched_at": day[1], "status": "expired"},
        {"id": 1, "file_index": 9, "batch": 0, "fetched_at": day[0], "status": "funded"},
        {"id": 1, "file_index": 9, "batch": 0, "fetched_at": day[2], "status": "paid", "posted_date": "soon"},
        {"id": 7, "file_index": 9, "batch": 0, "fetched_at": day[0], "status": "funded"}])
    once = ops.refresh_loans(loan, details)
    got = {r.id: r for r in once.collect()}
    assert set(got) == {1, 2}
    assert (got[1].status, got[1].file_index, got[1].name, got[1].fetched_at) == ("expired", 3, None, day[1])
    assert (got[2].status, got[2].fetched_at) == ("funded", None)
    again = ops.refresh_loans(once.drop("fetched_at"), details.orderBy(F.desc("fetched_at")))
    assert sorted(map(repr, again.collect())) == sorted(map(repr, once.collect()))
