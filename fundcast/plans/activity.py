"""Reports on who is behind the loans: partners and how risky they are, lenders and how active."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundcast.sources.tables import read_table

log = logging.getLogger(__name__)


def partner_expiry_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Expired share and delinquency rate per partner, to see whether partner risk explains expiry.

    Loans without a partner form one row; partners missing from the list keep their own.
    The correlation of the two rates across partners goes to the log.
    """
    loans = read_table(spark, base_dir, "loan").where(F.col("status").isin("expired", "funded"))
    counts = loans.groupBy("partner_id").agg(F.count_if(F.col("status") == "expired").alias("expired"),
                                             F.count_if(F.col("status") == "funded").alias("funded"))
    partners = read_table(spark, base_dir, "partner").select("id", "name", "delinquency_rate")
    rates = counts.join(partners, F.col("partner_id") == F.col("id"), "left").select(
        "partner_id", "name", "expired", "funded",
        (F.col("expired") / (F.col("expired") + F.col("funded"))).alias("expired_share"), "delinquency_rate")
    log.info("correlation of delinquency rate and expired share across partners: %s",
             rates.agg(F.corr("delinquency_rate", "expired_share")).first()[0])
    return rates


PARTNER_EXPIRY_RATES_SQL = """
SELECT l.partner_id, any_value(p.name) AS name, count(*) FILTER (l.status = 'expired') AS expired,
       count(*) FILTER (l.status = 'funded') AS funded,
       avg(CASE WHEN l.status = 'expired' THEN 1.0 ELSE 0.0 END) AS expired_share,
       any_value(p.delinquency_rate) AS delinquency_rate
FROM loan l LEFT JOIN partner p ON p.id = l.partner_id
WHERE l.status IN ('expired', 'funded') GROUP BY l.partner_id
"""


def lender_concentration(spark: SparkSession, base_dir: str, top: int = 10) -> DataFrame:
    """Share of lender pairs held by the ``top`` most active lenders of each snapshot file.

    Pairs are first counted per lender. Spark keeps only the ``top`` lenders of a file in each
    task before it ranks them, so a file with very many lenders is never sorted as a whole.
    """
    per_lender = read_table(spark, base_dir, "loan_lender").groupBy("file_index", "lender_id").agg(
        F.count(F.lit(1)).alias("n"))
    files = per_lender.groupBy("file_index").agg(F.sum("n").alias("pairs"), F.count(F.lit(1)).alias("lenders"))
    place = F.row_number().over(Window.partitionBy("file_index").orderBy(F.desc("n"), "lender_id"))
    busiest = per_lender.withColumn("place", place).where(F.col("place") <= top).groupBy("file_index").agg(
        F.sum("n").alias("top_pairs"), F.min_by("lender_id", "place").alias("busiest_lender"),
        F.max("n").alias("most"))
    return files.join(busiest, "file_index").select(
        "file_index", "pairs", "lenders", "top_pairs", (F.col("top_pairs") / F.col("pairs")).alias("top_share"),
        "busiest_lender", (F.col("most") / F.col("pairs")).alias("busiest_share"))


LENDER_CONCENTRATION_SQL = """
WITH counts AS (SELECT file_index, lender_id, count(*) AS n FROM loan_lender GROUP BY ALL),
placed AS (SELECT *, row_number() OVER (PARTITION BY file_index ORDER BY n DESC, lender_id) AS place FROM counts)
SELECT file_index, sum(n)::BIGINT AS pairs, count(*) AS lenders, sum(n) FILTER (place <= 10)::BIGINT AS top_pairs,
       sum(n) FILTER (place <= 10) / sum(n) AS top_share, min(lender_id) FILTER (place = 1) AS busiest_lender,
       max(n) / sum(n) AS busiest_share
FROM placed GROUP BY file_index
"""
