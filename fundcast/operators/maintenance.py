"""Upkeep of the stored tables: traces of loads that stopped or ran twice, and loans whose
state has moved on since they were loaded."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundcast.operators.ingest import flatten_loans, quarantine
from fundcast.schemas import LOAN_TABLE

AUDIT_COUNTS = ["loans", "loans_without_borrowers", "lender_mismatches", "lender_pairs",
                "orphan_pairs", "missing_loans", "repeated_borrowers"]


def missing_loans(loan: DataFrame, lenders: DataFrame) -> DataFrame:
    """(loan_id, file_index, pairs) of lender pairs whose loan was never stored."""
    pairs = lenders.groupBy("loan_id", "file_index").agg(F.count(F.lit(1)).alias("pairs"))
    return pairs.join(loan.select(F.col("id").alias("loan_id")), "loan_id", "left_anti")


def load_audit(loan: DataFrame, lenders: DataFrame, borrowers: DataFrame,
               missing: DataFrame) -> DataFrame:
    """What incomplete loads left behind, one row per snapshot file found in any table.

    ``missing`` is the result of ``missing_loans``. Each table gives its own counts per
    file, which are then added up, so a file absent from a table counts 0 there.
    """
    pairs = lenders.groupBy("loan_id").agg(F.count(F.lit(1)).alias("_pairs"))
    with_borrowers = borrowers.select("loan_id").distinct().withColumn("_borrowed", F.lit(True))
    loans = (loan.select(F.col("id").alias("loan_id"), "file_index", "lender_count")
             .join(pairs, "loan_id", "left").join(with_borrowers, "loan_id", "left"))
    stored, expected = (F.coalesce(F.col(c), F.lit(0)) for c in ("_pairs", "lender_count"))
    repeats = borrowers.groupBy(*borrowers.columns).agg((F.count(F.lit(1)) - 1).alias("_extra"))
    parts = [
        loans.groupBy("file_index").agg(
            F.count(F.lit(1)).alias("loans"),
            F.count_if(F.col("_borrowed").isNull()).alias("loans_without_borrowers"),
            F.count_if(stored != expected).alias("lender_mismatches")),
        lenders.groupBy("file_index").agg(F.count(F.lit(1)).alias("lender_pairs")),
        missing.groupBy("file_index").agg(F.sum("pairs").alias("orphan_pairs"),
                                          F.count("loan_id").alias("missing_loans")),
        repeats.groupBy("file_index").agg(F.sum("_extra").alias("repeated_borrowers")),
    ]
    both = parts[0]
    for part in parts[1:]:
        both = both.unionByName(part, allowMissingColumns=True)
    return both.groupBy("file_index").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in AUDIT_COUNTS])


def latest_responses(details: DataFrame) -> DataFrame:
    """The flattened loan record of each loan's latest good detail response.

    The latest fetch wins; ties go to the later file, then the later batch, then the
    larger amount funded, lender count and status, so the order of the input never matters.
    """
    good, _ = quarantine(details)
    order = ["fetched_at", "file_index", "batch", "funded_amount", "lender_count", "status"]
    flat = flatten_loans(good)
    rest = [c for c in flat.columns if c not in order and c != "id"]
    return flat.groupBy("id").agg(F.max(F.struct(*order, *rest)).alias("_r")).select("id", "_r.*")


def refresh_loans(loan: DataFrame, details: DataFrame) -> DataFrame:
    """``loan`` with the values of each loan's latest response, and when that was fetched.

    A loan keeps its ``file_index``; one without a response keeps all values and has a
    NULL ``fetched_at``. Responses for loans that are not stored are ignored.
    """
    latest = latest_responses(details).select(F.col("id").alias("_id"), F.struct("*").alias("_new"))
    joined = loan.join(latest, F.col("id") == F.col("_id"), "left")
    kept = {"id", "file_index"}
    return joined.select(
        *[F.col(c) if c in kept else F.when(F.col("_id").isNotNull(), F.col(f"_new.{c}"))
          .otherwise(F.col(c)).alias(c) for c in LOAN_TABLE.fieldNames()],
        F.col("_new.fetched_at").alias("fetched_at"))
