"""Loans that are still raising funds, from their latest detail responses."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundcast.operators.ingest import flatten_loans, quarantine
from fundcast.operators.view import RESOLVED, VIEW_COLUMNS


def open_loans(details: DataFrame, loan: DataFrame) -> DataFrame:
    """Open loans with the columns of the analysis view, one row per id.

    A loan is open when all good responses of its latest fetch say 'fundraising' and it is not
    stored as expired or funded. Its values come from one of these responses, the last by
    file, batch and values; ``loan_amount`` is the largest among them.
    """
    good, _ = quarantine(details)
    flat = flatten_loans(good, keep=["borrowers"])
    last = flat.groupBy("id").agg(F.max("fetched_at").alias("_last"))
    latest = flat.join(last, "id").where(F.col("fetched_at") == F.col("_last")).drop("_last")
    first = ["file_index", "batch"]
    rest = [c for c in latest.columns if c not in ("id", *first)]
    state = latest.groupBy("id").agg(
        F.every(F.coalesce(F.col("status") == "fundraising", F.lit(False))).alias("_open"),
        F.max("loan_amount").alias("_amount"), F.max(F.struct(*first, *rest)).alias("_r"))
    resolved = loan.where(F.col("status").isin(*RESOLVED)).select("id")
    rows = state.where("_open").join(resolved, "id", "left_anti").select("id", "_amount", "_r.*")
    people = F.when(F.size("borrowers") > 0, F.col("borrowers"))

    def number(keep: Callable[[Column], Column]) -> Column:
        return F.size(F.filter(people, keep)).cast("long")

    counts = {"borrower_count": F.size(people).cast("long"), "m_borrower_count": number(lambda b: b["gender"] == "M"),
              "f_borrower_count": number(lambda b: b["gender"] == "F"),
              "pic_borrower_count": number(lambda b: F.coalesce(b["pictured"], F.lit(False)))}
    return rows.withColumn("loan_amount", F.col("_amount")).select(
        *[F.col(source).alias(name) for source, name in VIEW_COLUMNS],
        *[F.when(people.isNotNull(), c).alias(n) for n, c in counts.items()])
