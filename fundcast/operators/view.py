"""The analysis view: resolved loans with their borrower counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RESOLVED = ("expired", "funded")

# Loan columns carried into the view, with the view's name for each.
VIEW_COLUMNS = [
    ("id", "id"), ("name", "name"), ("funded_amount", "funded_amount"),
    ("funded_date", "funded_date"), ("status", "status"),
    ("planned_expiration_date", "planned_expiration_date"), ("posted_date", "posted_date"),
    ("sector", "sector"), ("activity", "activity"), ("loan_amount", "loan_amount"),
    ("lender_count", "lender_count"), ("location_country", "country"),
    ("location_country_code", "country_code"), ("location_town", "town"),
    ("location_geo_lat", "latitude"), ("location_geo_long", "longitude"),
    ("bonus_credit_eligibility", "bonus_credit_eligibility"), ("description_en", "description"),
    ("use_text", "use_text"), ("tag_text", "tag_text"),
    ("terms_disbursal_amount", "terms_disbursal_amount"),
    ("terms_disbursal_currency", "terms_disbursal_currency"),
    ("terms_disbursal_date", "terms_disbursal_date"), ("terms_loan_amount", "terms_loan_amount"),
    ("terms_loss_liability_nonpayment", "terms_loss_liability_nonpayment"),
    ("terms_repayment_term", "terms_repayment_term"),
    ("journal_totals_entries", "journal_totals_entries"),
]

BORROWER_COUNTS = ["borrower_count", "m_borrower_count", "f_borrower_count", "pic_borrower_count"]


def borrower_rollup(borrowers: DataFrame) -> DataFrame:
    """Per loan: all borrower rows, rows with gender exactly 'M' / 'F', and pictured rows.

    Repeated rows count (the table has no key). The aggregate is computed partially on
    each partition before the shuffle, so a loan with very many rows costs nothing extra.
    """
    return (borrowers.where(F.col("loan_id").isNotNull())
            .groupBy("loan_id")
            .agg(F.count(F.lit(1)).alias("borrower_count"),
                 F.count_if(F.col("gender") == "M").alias("m_borrower_count"),
                 F.count_if(F.col("gender") == "F").alias("f_borrower_count"),
                 F.count_if(F.coalesce(F.col("pictured"), F.lit(False))).alias("pic_borrower_count")))


def resolved_loans(loan: DataFrame) -> DataFrame:
    """Expired and funded loans with the view's column names."""
    return (loan.where(F.col("status").isin(*RESOLVED))
            .select(*[F.col(src).alias(dst) for src, dst in VIEW_COLUMNS]))


def loan_view(loan: DataFrame, borrowers: DataFrame) -> DataFrame:
    """Resolved loans left-joined to their borrower rollup.

    The rollup is aggregated before the join, so the join is one-to-one on the loan id;
    a loan without borrower rows keeps NULL counts.
    """
    rollup = borrower_rollup(borrowers).withColumnRenamed("loan_id", "_loan_id")
    view = resolved_loans(loan)
    return (view.join(rollup, view["id"] == rollup["_loan_id"], "left")
            .drop("_loan_id"))
