import datetime as dt

import pandas as pd
import pytest

from fundcast.operators import drift, timing
from fundcast.plans import outlook as jobs
from fundcast.plans.maintenance import refreshed_loans
from fundcast.schemas import LOAN_TABLE

from .support import assert_same_rows, duck_frame

SQL_CASES = [(jobs.posting_time_features, jobs.POSTING_TIME_FEATURES_SQL), (jobs.expiry_terms, jobs.EXPIRY_TERMS_SQL),
             (jobs.suggest_lenders, jobs.SUGGEST_LENDERS_SQL)]


@pytest.mark.parametrize("scale", ["sf001", "odd"])
@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
def test_job_matches_sql(spark, request, scale, job, sql):
    base = request.getfixturevalue(scale)
    actual, expected = job(spark, base).toPandas(), duck_frame(base, sql)
    assert list(actual.columns) == list(expected.columns) and len(actual)
    assert_same_rows(actual, expected)


def test_lenders_with_long_lists_are_summed_per_set(spark, sf001):
    expected = duck_frame(sf001, jobs.SUGGEST_LENDERS_SQL)
    for long_list in (0, 30, 300):
        assert_same_rows(jobs.suggest_lenders(spark, sf001, long_list=long_list).toPandas(), expected)


def _loans(spark, rows):
    return spark.createDataFrame([tuple(r.get(f.name) for f in LOAN_TABLE.fields) for r in rows], LOAN_TABLE)


def test_history_of_loans_that_meet_at_one_moment(spark):
    day = [dt.datetime(2017, 1, d) for d in range(1, 6)]
    got = {r.id: r for r in timing.posting_history(_loans(spark, [
        {"id": 1, "status": "expired", "posted_date": day[0], "planned_expiration_date": day[1], "sector": "Food"},
        {"id": 2, "status": "funded", "posted_date": day[1], "funded_date": day[3], "sector": "Food"},
        {"id": 3, "status": "funded", "posted_date": day[1], "funded_date": day[0], "sector": "Food"},
        {"id": 4, "status": "funded", "posted_date": day[2], "sector": "Food"},
        {"id": 5, "status": "funded", "funded_date": day[0], "sector": "Food"},
        {"id": 6, "status": "paid", "posted_date": day[0], "funded_date": day[4]}])).collect()}
    assert {i: (r.open_loans, r.sector_past_expired) for i, r in got.items()} == {
        1: (0, None), 2: (0, 1.0), 3: (0, 1.0), 4: (1, 0.5), 5: (0, None)}
    assert all((r.open_in_country, r.country_past_loans, r.country_past_expired) == (0, 0, None) for r in got.values())


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_curves_match_a_plain_count(spark, request, scale):
    base = request.getfixturevalue(scale)
    loans = refreshed_loans(spark, base).select("sector", "status", "posted_date", "funded_date",
                                                "planned_expiration_date", "fetched_at").toPandas()
    ends = {"expired": "planned_expiration_date", "fundraising": "fetched_at"}
    groups = {}
    for loan in loans.to_dict("records"):
        wait = pd.Timestamp(loan[ends.get(loan["status"], "funded_date")]) - pd.Timestamp(loan["posted_date"])
        if not pd.isna(wait) and wait >= pd.Timedelta(0):
            groups.setdefault(loan["sector"], []).append((wait.days, loan["status"] not in ends))
    rows = []
    for sector, waits in groups.items():
        share = 1.0
        for day in sorted({d for d, funded in waits if funded}):
            at_risk, funded = sum(d >= day for d, _ in waits), sum(f and d == day for d, f in waits)
            share *= 1 - funded / at_risk
            rows.append((sector, day, at_risk, funded, share))
    expected = pd.DataFrame(rows, columns=["sector", "day", "at_risk", "funded", "unfunded_share"])
    actual = jobs.funding_time_curves(spark, base).toPandas()
    assert len(expected) and list(actual.columns) == list(expected.columns)
    assert_same_rows(actual, expected)


def test_drift_matches_a_plain_comparison(spark):
    old = [(float(i % 7), "a" if i % 3 else "b", None) for i in range(50)] + [(None, None, None)] * 10
    new = [(float(i % 9) + 0.5, "a" if i % 2 else "c", "x") for i in range(40)] + [(None, "a", "x")] * 10
    frames = [spark.createDataFrame(rows, "n double, t string, gone string") for rows in (old, new)]
    got = {r.input: r for r in drift.input_drift(*frames, ["n"], ["t", "gone"]).collect()}
    a, b = ([r[0] for r in rows if r[0] is not None] for rows in (old, new))
    gap = max(abs(sum(x <= v for x in a) / len(a) - sum(x <= v for x in b) / len(b)) for v in a + b)
    assert got["n"][1:] == pytest.approx((10 / 60, 0.2, gap, sum(x > 6 for x in b) / len(b)))
    assert got["t"][1:] == pytest.approx((10 / 60, 0.0, 0.5 * (abs(33 / 50 - 0.6) + 17 / 50 + 0.4), 0.4))
    assert got["gone"][1:] == (1.0, 0.0, None, 1.0)
    empty = drift.input_drift(frames[0], frames[1].limit(0), ["n"], ["t"]).collect()
    assert all((r.open_missing, r.shift, r.unseen_share) == (None, None, None) for r in empty) and len(empty) == 2


def test_drift_of_open_loans(spark, sf001):
    got = {r.input: r for r in jobs.open_loan_drift(spark, sf001).collect()}
    assert list(sorted(got)) == sorted(jobs.DRIFT_NUMBERS + jobs.DRIFT_TEXTS)
    assert all(0 <= r.shift <= 1 and 0 <= r.unseen_share <= 1 for r in got.values())
