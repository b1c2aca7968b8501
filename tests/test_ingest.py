import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from fundcast.functions.parse import is_bad_timestamp
from fundcast.operators import ingest
from fundcast.plans import ingest as jobs
from fundcast.schemas import LOAN_DETAILS_TABLE, LOAN_SNAPSHOTS_TABLE
from fundcast.sources import json_inputs

from .support import assert_same_rows, duck_frame

SQL_CASES = [
    (jobs.quarantine_loan_details, jobs.QUARANTINE_LOAN_DETAILS_SQL),
    (jobs.explode_loan_borrowers, jobs.EXPLODE_LOAN_BORROWERS_SQL),
    (jobs.explode_loan_lenders, jobs.EXPLODE_LOAN_LENDERS_SQL),
    (jobs.snapshot_detail_pairs, jobs.SNAPSHOT_DETAIL_PAIRS_SQL),
]


@pytest.mark.parametrize("scale", ["sf001", "odd"])
@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
def test_ingest_step_matches_sql(spark, request, scale, job, sql):
    base = request.getfixturevalue(scale)
    actual = job(spark, base).toPandas()
    expected = duck_frame(base, sql)
    assert list(actual.columns) == list(expected.columns)
    assert_same_rows(actual, expected)


def _detail(spark, rows):
    return spark.createDataFrame(rows, LOAN_DETAILS_TABLE)


def _row(**kw):
    base = {f.name: None for f in LOAN_DETAILS_TABLE.fields}
    base.update(file_index=11, batch=0)
    base.update(kw)
    return tuple(base[f.name] for f in LOAN_DETAILS_TABLE.fields)


def test_flatten_golden(spark):
    import datetime as dt
    t = dt.datetime(2017, 1, 2, 3, 4, 5)
    rows = [
        _row(id=7, fetched_at=t),
        _row(id=8, fetched_at=t, loan_amount=12.5, posted_date="2017-01-02T03:04:05Z",
             location=("SV", "El Salvador", "X", ("town", "point", "13.5 -88.9")),
             tags=[("#Parent",), ("#Woman Owned Biz",)], payments="[]",
             description=(["es", "en"], [("es", "hola"), ("en", "hello")]),
             journal_totals=(3,)),
        _row(id=9, fetched_at=t, location=("SV", "El Salvador", "X", ("town", "point", "13.5")),
             posted_date="not a date", payments='[{"a": 1}]'),
        _row(id=0, fetched_at=t),
    ]
    flat = {r.id: r for r in ingest.flatten_loans(_detail(spark, rows)).collect()}
    assert set(flat) == {7, 8, 9}
    a = flat[7]
    assert (a.tag_text, a.journal_totals_entries, a.payments, a.location_geo_lat) == ("", 0, None, None)
    b = flat[8]
    assert (b.loan_amount, b.location_geo_lat, b.location_geo_long) == (13, 13.5, -88.9)
    assert b.tag_text == "#Parent #Woman Owned Biz" and b.description_en == "hello"
    assert b.posted_date == dt.datetime(2017, 1, 2, 3, 4, 5) and b.payments is None
    assert b.journal_totals_entries == 3
    c = flat[9]
    assert (c.location_geo_lat, c.posted_date, c.payments) == (None, None, '[{"a": 1}]')
    _, rejects = ingest.quarantine(_detail(spark, rows))
    assert sorted((r.id, r.reason) for r in rejects.collect()) == [(0, "missing_id"), (9, "bad_timestamp")]


def test_new_loan_keys_and_reconciliation(spark, sf001):
    keys = jobs.new_loan_keys(spark, sf001)
    assert keys.count() == keys.select("id").distinct().count()
    rec = jobs.load_reconciliation(spark, sf001).collect()
    details = spark.read.parquet(os.path.join(sf001, "loan_details.parquet"))
    assert sum(r.input_rows for r in rec) == details.count()
    assert sum(r.kept for r in rec) == keys.count()
    for r in rec:
        assert r.input_rows == r.kept + r.duplicate + r.rejected and r.duplicate >= 0


def test_manifest_batches(spark):
    rows = [(1, p, None if p == 3 else 100 + p, []) for p in range(250)] + [(2, 0, 0, [])]
    snaps = spark.createDataFrame(rows, LOAN_SNAPSHOTS_TABLE)
    got = ingest.request_manifest(snaps, "u/").orderBy("file_index", "batch").collect()
    f1 = [r for r in got if r.file_index == 1]
    assert len(f1) == 100 and sum(r.id_count for r in f1) == 249
    assert [r.id_count for r in f1[:49]] == [3] * 49 and f1[49].id_count == 2
    assert f1[0].url == "u/100,101,102.json" and f1[1].url == "u/104,105,106.json"
    assert [(r.batch, r.url) for r in got if r.file_index == 2] == [(0, "u/0.json")]


def test_ingest_is_idempotent_and_restartable(spark, sf001):
    once = tempfile.mkdtemp(prefix="ingest-once-")
    full = jobs.ingest_loan_files(spark, sf001, once)
    rows = full.collect()
    assert len(rows) == len({r.id for r in rows})
    stored = spark.read.parquet(os.path.join(sf001, "loan.parquet"))
    expected_new = jobs.new_loan_keys(spark, sf001).join(
        spark.read.parquet(os.path.join(sf001, "loan_snapshots.parquet")).select("id").distinct(),
        "id", "left_semi").count()
    assert len(rows) == stored.count() + expected_new
    again = jobs.ingest_loan_files(spark, sf001, once).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, rows))
    files = sorted(r.file_index for r in spark.read.parquet(
        os.path.join(sf001, "loan_details.parquet")).select("file_index").distinct().collect())
    stepwise = tempfile.mkdtemp(prefix="ingest-steps-")
    jobs.ingest_loan_files(spark, sf001, stepwise, files=files[:1])
    resumed = jobs.ingest_loan_files(spark, sf001, stepwise).collect()
    assert sorted(map(tuple, resumed)) == sorted(map(tuple, rows))
    lenders = spark.read.parquet(os.path.join(stepwise, "tables", "loan_lender"))
    assert lenders.count() == lenders.select("loan_id", "lender_id").distinct().count()


def test_json_round_trip(spark, sf001):
    folder = tempfile.mkdtemp(prefix="json-inputs-")
    snaps = spark.read.parquet(os.path.join(sf001, "loan_snapshots.parquet")).orderBy("file_index", "position").collect()
    by_file = {}
    for r in snaps:
        by_file.setdefault(r.file_index, []).append({"id": r.id, "lender_ids": r.lender_ids})
    os.makedirs(os.path.join(folder, "snap"))
    for f, entries in by_file.items():
        with open(os.path.join(folder, "snap", f"{f}.json"), "w") as fh:
            json.dump({"loans_lenders": entries}, fh)
    back = json_inputs.read_snapshots(spark, os.path.join(folder, "snap"))
    assert sorted(tuple(r) for r in back.select("file_index", "position", "id").collect()) == \
        sorted((r.file_index, r.position, r.id) for r in snaps)
    os.makedirs(os.path.join(folder, "details", "12"))
    with open(os.path.join(folder, "details", "12", "3.json"), "w") as fh:
        json.dump({"loans": [{"id": 5, "loan_amount": 100.5, "tags": [{"name": "#A"}],
                              "payments": [{"amount": 1}], "posted_date": "2015-01-01T00:00:00Z"}]}, fh)
    with open(os.path.join(folder, "details", "12", "4.json"), "w") as fh:
        fh.write("{not json")
    det = json_inputs.read_loan_details(spark, os.path.join(folder, "details", "12"))
    flat = ingest.flatten_loans(det).collect()
    assert len(flat) == 1 and flat[0].loan_amount == 101 and flat[0].tag_text == "#A"
    assert flat[0].file_index == 12 and flat[0].batch == 3
    assert json.loads(flat[0].payments) == [{"amount": 1}]
    _, rejects = ingest.quarantine(det)
    assert [r.reason for r in rejects.collect()] == ["unparseable_json"]


def test_a_date_with_a_line_break_is_no_date(spark):
    texts = ["2017-01-02T03:04:05Z", "2017-01-02T03:04:05", "2017-01-02T03:04:05Z\n", "2017-01-02", None]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(is_bad_timestamp(F.col("t"))).collect()
    assert [r[0] for r in rows] == [False, False, True, True, False]
