"""Reports that help loans to get funded: what was known when they were posted, how long they
wait, which words go with expiry, who may lend, and whether a model still fits the open loans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundcast.functions.text import english_stop_words, space_word_count
from fundcast.operators import bayes, drift, lenders, timing
from fundcast.operators.ingest import explode_lenders
from fundcast.operators.open_loans import open_loans
from fundcast.operators.view import VIEW_COLUMNS
from fundcast.plans.exploration import LABELLED_SPLIT_SQL, training_rows
from fundcast.plans.features import write_feature_table
from fundcast.plans.ingest import EXPLODE_LOAN_LENDERS_SQL, GOOD_DETAILS_SQL
from fundcast.plans.maintenance import refreshed_loans
from fundcast.plans.scoring import token_rows_sql, description_terms, tag_terms
from fundcast.session import checkpoint_root
from fundcast.sources.tables import read_table


def posting_time_features(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """What was known about each resolved loan's rivals and predecessors when it was posted.

    The table, keyed by id, is written to ``folder`` (a fresh work folder by default).
    """
    return write_feature_table(spark, timing.posting_history(read_table(spark, base_dir, "loan")), folder)


POSTING_TIME_FEATURES_SQL = """
WITH r AS (SELECT *, CASE WHEN status = 'funded' THEN funded_date ELSE planned_expiration_date END AS ended,
                  (status = 'expired')::INTEGER AS x
           FROM loan WHERE status IN ('expired', 'funded'))
SELECT l.id, count(*) FILTER (o.ended > l.posted_date) AS open_loans,
       count(*) FILTER (o.ended > l.posted_date AND o.location_country = l.location_country) AS open_in_country,
       count(*) FILTER (o.ended <= l.posted_date AND o.location_country = l.location_country) AS country_past_loans,
       avg(o.x) FILTER (o.ended <= l.posted_date AND o.location_country = l.location_country) AS country_past_expired,
       avg(o.x) FILTER (o.ended <= l.posted_date AND o.sector = l.sector) AS sector_past_expired,
       avg(o.x) FILTER (o.ended <= l.posted_date AND o.activity = l.activity) AS activity_past_expired,
       avg(o.x) FILTER (o.ended <= l.posted_date AND o.partner_id = l.partner_id) AS partner_past_expired
FROM r l LEFT JOIN r o ON o.posted_date < l.posted_date GROUP BY l.id
"""


def funding_time_curves(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per sector, how likely a loan is still unfunded so many days after posting, over refreshed loans."""
    return timing.unfunded_curves(refreshed_loans(spark, base_dir))


DRIFT_NUMBERS = ["loan_amount", "latitude", "longitude", "terms_repayment_term", "description_word_count"]
DRIFT_TEXTS = ["country", "sector", "activity"]


def open_loan_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far the loans still raising funds differ from the training loans, input by input."""
    checkpoint_root(spark)
    current = refreshed_loans(spark, base_dir).where(F.col("status") == "fundraising").select(
        *[F.col(source).alias(name) for source, name in VIEW_COLUMNS])
    words = space_word_count(F.col("description"))
    return drift.input_drift(*[df.withColumn("description_word_count", words)
                               for df in (training_rows(spark, base_dir), current)], DRIFT_NUMBERS, DRIFT_TEXTS)


def expiry_terms(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which tags and description words go with expiry among the training loans."""
    train = training_rows(spark, base_dir)
    parts = [bayes.term_evidence(terms(train), train, repeats=False).select(
        F.lit(source).alias("source"), F.col("token").alias("term"), F.col("d1").alias("expired_loans"),
        F.col("d0").alias("funded_loans"), F.col("share").alias("expired_share"), F.round("delta", 9).alias("log_odds"))
        for source, terms in (("tag_text", tag_terms), ("description", description_terms))]
    return parts[0].unionByName(parts[1])


EXPIRY_TERMS_SQL = f"""
WITH train AS (SELECT id, label FROM ({LABELLED_SPLIT_SQL}) WHERE split = 'train'),
     n AS (SELECT count(*) FILTER (label = 1) AS n1, count(*) FILTER (label = 0) AS n0 FROM train),
     terms AS (SELECT DISTINCT 'tag_text' AS source, id, token FROM ({token_rows_sql("tag_text")})
               UNION ALL
               SELECT DISTINCT 'description', id, token
               FROM ({token_rows_sql("description", english_stop_words())})),
     c AS (SELECT source, token AS term, count(*) FILTER (label = 1) AS d1, count(*) FILTER (label = 0) AS d0
           FROM terms JOIN train USING (id) GROUP BY ALL)
SELECT source, term, d1 AS expired_loans, d0 AS funded_loans, d1 / (d1 + d0) AS expired_share,
       round(ln((d1 + 1) / (n1 - d1 + 1)) - ln((d0 + 1) / (n0 - d0 + 1)), 9) AS log_odds
FROM c, n
"""


def suggest_lenders(spark: SparkSession, base_dir: str, k: int = 10, long_list: int = lenders.LONG_LIST) -> DataFrame:
    """For each loan still raising funds, the ``k`` lenders most like those it has already."""
    checkpoint_root(spark)
    pairs = read_table(spark, base_dir, "loan_lender").select("loan_id", "lender_id").distinct()
    listed = explode_lenders(read_table(spark, base_dir, "loan_snapshots")).select("loan_id", "lender_id")
    wanted = open_loans(read_table(spark, base_dir, "loan_details"), read_table(spark, base_dir, "loan")).select(
        F.col("id").alias("loan_id"))
    current = pairs.unionByName(listed).join(wanted, "loan_id", "left_semi").distinct().checkpoint()
    return lenders.suggest_lenders(pairs, current, k, long_list)


SUGGEST_LENDERS_SQL = f"""
WITH good AS ({GOOD_DETAILS_SQL}),
     latest AS (SELECT id, status FROM good QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY id)),
     open AS (SELECT id FROM latest GROUP BY id HAVING bool_and(coalesce(status = 'fundraising', false))
              EXCEPT SELECT id FROM loan WHERE status IN ('expired', 'funded')),
     pairs AS (SELECT DISTINCT loan_id, lender_id FROM loan_lender),
     now AS (SELECT loan_id, lender_id FROM pairs WHERE loan_id IN (FROM open)
             UNION SELECT loan_id, lender_id FROM ({EXPLODE_LOAN_LENDERS_SQL}) WHERE loan_id IN (FROM open)),
     n AS (SELECT lender_id, count(*) AS n FROM pairs GROUP BY 1),
     likeness AS (SELECT a.lender_id AS near, b.lender_id, count(*) / sqrt(any_value(x.n) * any_value(y.n)) AS likeness
                  FROM pairs a JOIN pairs b USING (loan_id) JOIN n x ON x.lender_id = a.lender_id
                  JOIN n y ON y.lender_id = b.lender_id GROUP BY ALL),
     scores AS (SELECT loan_id, l.lender_id, round(sum(likeness), 9) AS score
                FROM now JOIN likeness l ON l.near = now.lender_id GROUP BY ALL)
SELECT loan_id, (row_number() OVER (PARTITION BY loan_id ORDER BY score DESC, lender_id))::INTEGER AS rank, lender_id, score
FROM scores ANTI JOIN now USING (loan_id, lender_id) WHERE score > 0 QUALIFY rank <= 10
"""
