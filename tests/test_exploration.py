import numpy as np
import pytest
from pyspark.sql import functions as F

from fundcast.operators import profile, sampling
from fundcast.plans import exploration as jobs

from .support import assert_same_rows, duck_frame

SQL_CASES = [
    (jobs.stratified_train_test_split, jobs.STRATIFIED_TRAIN_TEST_SPLIT_SQL),
    (jobs.stratified_folds, jobs.STRATIFIED_FOLDS_SQL),
    (jobs.class_balance_by_split, jobs.CLASS_BALANCE_BY_SPLIT_SQL),
    (jobs.loan_outlier_counts, jobs.LOAN_OUTLIER_COUNTS_SQL),
    (jobs.describe_numeric_columns, jobs.DESCRIBE_NUMERIC_COLUMNS_SQL),
    (jobs.segment_loans, jobs.SEGMENT_LOANS_SQL),
]


@pytest.mark.parametrize("scale", ["sf001", "odd"])
@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
def test_matches_sql(spark, request, scale, job, sql):
    base = request.getfixturevalue(scale)
    actual = job(spark, base).toPandas()
    expected = duck_frame(base, sql)
    assert list(actual.columns) == list(expected.columns)
    assert_same_rows(actual, expected)


def test_split_ignores_partitioning(spark):
    rows = [(i, 1 if i % 13 == 0 else 0) for i in range(1, 3000)]
    df = spark.createDataFrame(rows, "id long, label int")
    a = {r.id: r.split for r in sampling.stratified_split(df).collect()}
    b = {r.id: r.split for r in sampling.stratified_split(df.repartition(7)).collect()}
    assert a == b
    for lab in (0, 1):
        n = sum(1 for i, l in rows if l == lab)
        test = sum(1 for i, l in rows if l == lab and a[i] == "test")
        assert test == int(0.25 * n + 0.5)


def test_folds_balanced(spark):
    df = spark.createDataFrame([(i, i % 3 == 0 and 1 or 0) for i in range(1000)], "id long, label int")
    folds = sampling.stratified_folds(df, 5).groupBy("label", "fold").count().collect()
    for lab in (0, 1):
        sizes = [r["count"] for r in folds if r.label == lab]
        assert len(sizes) == 5 and max(sizes) - min(sizes) <= 1


def test_exact_quantiles_match_numpy(spark):
    rng = np.random.default_rng(3)
    vals = [float(v) for v in rng.integers(0, 50, 777)] + [1e6] * 300
    df = spark.createDataFrame([(("a" if i % 2 else "b"), v) for i, v in enumerate(vals)], "k string, value double")
    got = {r.k: r for r in profile.exact_quantiles(df, ["k"], [0.0, 0.25, 0.5, 0.9, 1.0]).collect()}
    for k in ("a", "b"):
        arr = np.array([v for i, v in enumerate(vals) if ("a" if i % 2 else "b") == k])
        for i, p in enumerate([0.0, 0.25, 0.5, 0.9, 1.0]):
            assert got[k][f"q{i}"] == pytest.approx(np.quantile(arr, p))


def test_histogram_edges(spark):
    df = spark.createDataFrame([(0, -1.0), (0, 0.0), (0, 100.0), (0, 101.0), (0, None)], "label int, v double")
    rows = profile.histogram_by_class(df, "v", 0.0, 100.0, 10).where("row_count > 0").collect()
    assert sorted((r.bin, r.row_count) for r in rows) == [(0, 1), (9, 1)]


def test_kernel_density_matches_formula(spark):
    import math
    vals = [1.0, 2.0, 2.0, 5.0]
    df = spark.createDataFrame([("x", v) for v in vals], "g string, v double")
    got = {r.point: r for r in profile.kernel_density(df, ["g"], "v").collect()}
    bw = np.std(vals, ddof=1) * len(vals) ** -0.2
    for p in (0, 37, 99):
        x = 1.0 + 4.0 * p / 99
        dens = np.mean([math.exp(-((x - v) / bw) ** 2 / 2) for v in vals]) / (bw * math.sqrt(2 * math.pi))
        assert got[p].x == pytest.approx(x) and got[p].density == pytest.approx(dens)


def test_outlier_flags(spark):
    df = spark.createDataFrame([(20000, None), (5, 101), (None, 100)], "loan_amount long, terms_repayment_term int")
    got = {r.column_name: (r.flagged, r.rows) for r in sampling.outlier_counts(df).collect()}
    assert got == {"loan_amount": (1, 3), "terms_repayment_term": (1, 3)}
    assert sampling.flag_outliers(df, drop=True).count() == 1


def test_segment_filters(spark):
    df = spark.createDataFrame([(1, 1, "A", 5, None), (2, 0, "A", 5, 3), (3, 1, None, 5, 4), (4, 1, "B", 5, 4)],
                               "id long, label int, country string, loan_amount long, terms_repayment_term int")
    got = sampling.select_segment(df, label=1, countries=["A", "B"], not_null=["terms_repayment_term"])
    assert [r.id for r in got.collect()] == [4]
    assert sampling.select_segment(df).count() == 4


@pytest.mark.parametrize("shape", ["uniform", "two values", "skewed", "sorted"])
def test_quantiles_of_groups_much_larger_than_the_sketch(spark, shape):
    rng = np.random.default_rng(4)
    values = {"uniform": rng.random(30_000), "two values": rng.integers(0, 2, 30_000).astype(float),
              "skewed": np.floor(rng.pareto(1.0, 30_000) * 3), "sorted": np.arange(30_000) / 7}[shape]
    probs = [0.0, 0.001, 0.25, 0.5, 0.77, 1.0]
    rows = spark.createDataFrame([("a", float(v)) for v in values] + [(None, 2.0)], "k string, value double")
    got = {r.k: r for r in profile.exact_quantiles(rows.repartition(23), ["k"], probs, accuracy=100).collect()}
    assert got["a"][1:] == pytest.approx((30_000, *np.quantile(values, probs)))
    assert got[None][1:] == (1, *[2.0] * 6)


def test_split_never_sorts_whole_rows(spark):
    df = spark.range(1000).selectExpr("id", "cast(id % 3 = 0 as int) as label", "repeat('x', 10) as note")
    split = sampling.stratified_split(df)
    split.collect()
    plan = split._jdf.queryExecution().executedPlan().toString()
    assert not [line for line in plan.splitlines() if "note" in line and ("Window" in line or "Sort" in line)]
    assert plan.count("repeat(x, 10)") <= 2  # read once: in the first and in the final plan
