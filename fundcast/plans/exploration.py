"""Split, fold and exploration jobs over the analysis view."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundcast.operators import profile, sampling
from fundcast.plans.reports import LOAN_VIEW_FULL_SQL, loan_view_table

SEED = 55
TEST_FRACTION = 0.25
FOLDS = 5


def labelled_view(spark: SparkSession, base_dir: str, seed: int = SEED,
                  test_fraction: float = TEST_FRACTION) -> DataFrame:
    """The analysis view with ``label`` (expired = 1) and the seeded ``split``.

    The view is not cached: each job then reads only the columns that it uses.
    """
    view = sampling.label_loans(loan_view_table(spark, base_dir))
    return sampling.stratified_split(view, test_fraction, seed)


def training_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return labelled_view(spark, base_dir).where(F.col("split") == "train")


def stratified_train_test_split(spark: SparkSession, base_dir: str) -> DataFrame:
    return labelled_view(spark, base_dir).select("id", "label", "split")


# The split stated directly: rank every row of a class, no buckets.
LABELLED_SPLIT_SQL = f"""
SELECT *, CASE WHEN rn <= floor({TEST_FRACTION} * n + 0.5) THEN 'test' ELSE 'train' END AS split
FROM (SELECT *, row_number() OVER (PARTITION BY label ORDER BY md5('{SEED}:' || id::VARCHAR), id) AS rn,
             count(*) OVER (PARTITION BY label) AS n
      FROM (SELECT *, CASE WHEN status = 'expired' THEN 1 ELSE 0 END AS label
            FROM ({LOAN_VIEW_FULL_SQL})))
"""

STRATIFIED_TRAIN_TEST_SPLIT_SQL = f"SELECT id, label, split FROM ({LABELLED_SPLIT_SQL})"

TRAINING_ROWS_SQL = f"SELECT * FROM ({LABELLED_SPLIT_SQL}) WHERE split = 'train'"


def stratified_folds(spark: SparkSession, base_dir: str, k: int = FOLDS) -> DataFrame:
    train = training_rows(spark, base_dir).select("id", "label")
    return sampling.stratified_folds(train, k, SEED).select("id", "label", "fold")


STRATIFIED_FOLDS_SQL = f"""
SELECT id, label, ((row_number() OVER (PARTITION BY label
        ORDER BY md5('{SEED}:fold:' || id::VARCHAR), id) - 1) % {FOLDS})::INTEGER AS fold
FROM ({TRAINING_ROWS_SQL})
"""


def class_balance_by_split(spark: SparkSession, base_dir: str) -> DataFrame:
    return sampling.class_balance(labelled_view(spark, base_dir))


CLASS_BALANCE_BY_SPLIT_SQL = f"""
SELECT split, count(*)::BIGINT AS row_count, 100.0 * avg(label) AS percent_expired
FROM ({LABELLED_SPLIT_SQL}) GROUP BY split
"""


def loan_outlier_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return sampling.outlier_counts(training_rows(spark, base_dir))


LOAN_OUTLIER_COUNTS_SQL = f"""
SELECT 'loan_amount' AS column_name, 10000::BIGINT AS limit_value,
       count(*) FILTER (WHERE loan_amount > 10000)::BIGINT AS flagged, count(*)::BIGINT AS rows
FROM ({TRAINING_ROWS_SQL})
UNION ALL
SELECT 'terms_repayment_term', 100::BIGINT,
       count(*) FILTER (WHERE terms_repayment_term > 100)::BIGINT, count(*)::BIGINT
FROM ({TRAINING_ROWS_SQL})
"""

DESCRIBED_COLUMNS = ["funded_amount", "loan_amount", "lender_count", "latitude", "longitude",
                     "terms_disbursal_amount", "terms_loan_amount", "terms_repayment_term",
                     "journal_totals_entries", "borrower_count", "m_borrower_count",
                     "f_borrower_count", "pic_borrower_count"]


def describe_numeric_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    return profile.describe_numeric(training_rows(spark, base_dir), DESCRIBED_COLUMNS)


DESCRIBE_NUMERIC_COLUMNS_SQL = "\nUNION ALL\n".join(f"""
SELECT '{c}' AS column_name, count({c})::BIGINT AS n, avg({c}) AS mean,
       stddev_samp({c}) AS stddev, min({c})::DOUBLE AS min,
       quantile_cont({c}, 0.25) AS q25, quantile_cont({c}, 0.5) AS q50,
       quantile_cont({c}, 0.75) AS q75, max({c})::DOUBLE AS max
FROM ({TRAINING_ROWS_SQL})""" for c in DESCRIBED_COLUMNS)


def approx_numeric_quartiles(spark: SparkSession, base_dir: str) -> DataFrame:
    from fundcast.sources.tables import read_table
    return profile.approx_quartiles(read_table(spark, base_dir, "loan"),
                                    ["loan_amount", "terms_repayment_term"])


HISTOGRAMS = [("loan_amount", 0.0, 10000.0, 20), ("terms_repayment_term", 0.0, 100.0, 30)]


def class_histograms(spark: SparkSession, base_dir: str) -> DataFrame:
    train = training_rows(spark, base_dir).select("label", "loan_amount", "terms_repayment_term")
    parts = [profile.histogram_by_class(train, f, lo, hi, bins) for f, lo, hi, bins in HISTOGRAMS]
    return parts[0].unionByName(parts[1])


def segment_loans(spark: SparkSession, base_dir: str, label: int | None = None,
                  countries: list[str] | None = None,
                  not_null: tuple[str, ...] = ()) -> DataFrame:
    """Training rows of one class and chosen countries with the listed columns present;
    each filter applies only when given."""
    seg = sampling.select_segment(training_rows(spark, base_dir), label, countries, not_null)
    return seg.select("id", "label", "country", "loan_amount", "terms_repayment_term")


SEGMENT_LOANS_SQL = f"""
SELECT id, label, country, loan_amount, terms_repayment_term FROM ({TRAINING_ROWS_SQL})
"""


def amount_distribution_by_country(spark: SparkSession, base_dir: str,
                                   countries: list[str] | None = None) -> DataFrame:
    """Quartiles and density of loan amount per chosen country and class. Without a
    list, every country is covered."""
    train = training_rows(spark, base_dir).select("country", "label", "loan_amount")
    rows = train.where(F.col("country").isNotNull() if countries is None
                       else F.col("country").isin(list(countries)))
    long = rows.select("country", "label", F.col("loan_amount").cast("double").alias("value")) \
        .where(F.col("value").isNotNull())
    quart = profile.exact_quantiles(long, ["country", "label"], [0.25, 0.5, 0.75])
    dens = profile.kernel_density(rows, ["country", "label"], "loan_amount")
    return dens.join(quart, ["country", "label"]).select(
        "country", F.col("label").cast("int").alias("label"), "point", "x", "density",
        F.col("n").cast("long").alias("n"), F.col("q0").alias("q25"), F.col("q1").alias("q50"),
        F.col("q2").alias("q75"))


def _histogram_sql(feature: str, lo: float, hi: float, bins: int) -> str:
    w = (hi - lo) / bins
    return f"""
SELECT '{feature}' AS feature, g.label::INTEGER AS label, g.bin::INTEGER AS bin,
       {lo} + g.bin * {w} AS bin_lo, {lo} + (g.bin + 1) * {w} AS bin_hi,
       coalesce(c.n, 0)::BIGINT AS row_count
FROM (SELECT l.label, b.bin FROM range(2) l(label), range({bins}) b(bin)) g
LEFT JOIN (SELECT label, least(floor(({feature} - {lo}) / {w}), {bins - 1}) AS bin, count(*) AS n
           FROM ({TRAINING_ROWS_SQL})
           WHERE {feature} IS NOT NULL AND {feature} >= {lo} AND {feature} <= {hi}
           GROUP BY 1, 2) c
  ON c.label = g.label AND c.bin = g.bin"""


CLASS_HISTOGRAMS_SQL = "\nUNION ALL\n".join(_histogram_sql(*h) for h in HISTOGRAMS)
