"""Reports over the stored loan table: counts, funding rates and load coverage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def posting_month(ts: Column) -> Column:
    """First instant of the timestamp's calendar month, kept without a zone."""
    return F.date_trunc("month", ts).cast("timestamp_ntz")


def status_counts(loan: DataFrame) -> DataFrame:
    """Loans per status; NULL status is its own group."""
    return loan.groupBy("status").agg(F.count(F.lit(1)).alias("loan_count"))


def monthly_status_counts(loan: DataFrame) -> DataFrame:
    """Expired and funded loans per posting month and status, by month (NULL last)."""
    return (loan.where(F.col("status").isin("expired", "funded"))
            .groupBy(posting_month(F.col("posted_date")).alias("max_posted_date"), "status")
            .agg(F.count(F.lit(1)).alias("loan_count"))
            .orderBy(F.col("max_posted_date").asc_nulls_last(), "status"))


def counts_by(loan: DataFrame, key: str) -> DataFrame:
    """Loans per value of ``key``, largest first, ties by key."""
    return (loan.groupBy(key).agg(F.count(F.lit(1)).alias("loan_count"))
            .orderBy(F.desc("loan_count"), F.col(key).asc_nulls_last()))


def funding_rates(loan: DataFrame, key: str, min_expired: int = 0) -> DataFrame:
    """Expired and funded counts per ``key`` with their shares of the two.

    One aggregate pass: both counts are conditional counts, which Spark combines per
    partition before the shuffle. Keeps groups with both statuses present and at least
    ``min_expired`` expired loans; highest expiry rate first.
    """
    counts = loan.groupBy(key).agg(
        F.count_if(F.col("status") == "expired").alias("expired"),
        F.count_if(F.col("status") == "funded").alias("funded"))
    total = (F.col("expired") + F.col("funded")).cast("double")
    return (counts.where((F.col("expired") >= 1) & (F.col("funded") >= 1)
                         & (F.col("expired") >= min_expired))
            .select(key, "expired", "funded",
                    (F.col("expired") / total).alias("expiration_rate"),
                    (F.col("funded") / total).alias("funding_rate"))
            .orderBy(F.desc("expiration_rate"), F.col(key).asc_nulls_last()))


def file_date_coverage(loan: DataFrame) -> DataFrame:
    """Per snapshot file: latest and earliest posting month and the number of loans."""
    month = posting_month(F.col("posted_date"))
    return (loan.groupBy("file_index")
            .agg(F.max(month).alias("max_posted_date"), F.min(month).alias("min_posted_date"),
                 F.count(F.lit(1)).alias("loan_count"))
            .orderBy(F.col("max_posted_date").asc_nulls_last(), "file_index"))


def single_loan_partners(loan: DataFrame, partner: DataFrame) -> DataFrame:
    """Partners with exactly one loan, grouping on the partner list's id.

    Loans are counted per ``partner_id`` before the join, so the join sees one row per
    distinct partner id instead of one per loan. Loans whose partner is NULL or not
    listed all fall into one group with id NULL.
    """
    per_partner = loan.groupBy("partner_id").agg(F.count(F.lit(1)).alias("n"))
    listed = partner.select(F.col("id"))
    joined = per_partner.join(listed, per_partner["partner_id"] == listed["id"], "left")
    return (joined.groupBy(listed["id"]).agg(F.sum("n").alias("loan_count"))
            .where(F.col("loan_count") == 1))


def expired_loan_urls(loan: DataFrame, prefix: str, n: int = 5) -> DataFrame:
    """Page address of the ``n`` expired loans with the smallest ids."""
    return (loan.where(F.col("status") == "expired").select("id")
            .orderBy("id").limit(n)
            .select("id", F.concat(F.lit(prefix), F.col("id").cast("string")).alias("url")))
