"""The whole load: snapshot listings and detail responses into the stored tables.

Order of writes makes the load safe to stop and restart: rejected rows first (into
per-file folders, replaced on a rerun), then lender pairs and borrowers, each
anti-joined against what is already stored, and the loan rows last. A loan row is the
commit point: until it exists, a rerun treats the loan as new again, and the
anti-joins keep its lenders and borrowers from being written twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundcast.operators.ingest import (explode_borrowers, explode_lenders, flatten_loans,
                                       has_loan_id, quarantine, shown_values,
                                       winning_rows)
from fundcast.session import checkpoint_root
from fundcast.sources.store import LoanStore


def write_quarantine(rejects: DataFrame, folder: str) -> None:
    """Rejected rows with their reason, one folder per input file, replaced on rerun."""
    (rejects.select("file_index", "batch", "fetched_at", "id", "reason")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("file_index").parquet(folder))


def load_new_rows(snapshots: DataFrame, details: DataFrame, store: LoanStore, quarantine_dir: str,
                  files: list[int] | None = None) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Load the given snapshot files (all when ``files`` is None) into ``store``.

    A detail row becomes a loan when it passes quarantine, its id is listed in some
    snapshot, and no stored loan has that id; among several rows for one id the first
    by (file_index, fetched_at, batch) wins, then the one with the smaller values. Loading files one at a time in ascending
    order gives the same tables as loading them together. Returns the detail rows that
    became loans, and the rows added to each table.
    """
    checkpoint_root(details.sparkSession)
    if files is not None:
        details = details.where(F.col("file_index").isin(list(files)))
        lender_source = snapshots.where(F.col("file_index").isin(list(files)))
    else:
        lender_source = snapshots
    good, rejects = quarantine(details)
    write_quarantine(rejects, quarantine_dir)

    listed = snapshots.where(has_loan_id(F.col("id"))).select("id").distinct()
    candidates = good.select(shown_values(), "*").join(listed, "id", "left_semi")
    stored_loans = store.table("loan").select("id")
    winners = winning_rows(candidates, stored_loans).drop("copies", "shown").checkpoint()

    stored_pairs = store.table("loan_lender").select("loan_id", "lender_id")
    new_lenders = explode_lenders(lender_source).join(stored_pairs, ["loan_id", "lender_id"],
                                                      "left_anti")
    stored_borrower_loans = store.table("loan_borrower").select("loan_id").distinct()
    new_borrowers = explode_borrowers(winners).join(stored_borrower_loans, "loan_id",
                                                    "left_anti")
    added = {"loan_lender": new_lenders.checkpoint(), "loan_borrower": new_borrowers.checkpoint(),
             "loan": flatten_loans(winners)}
    for name, rows in added.items():
        store.append(rows, name)
    return winners, added


def load_files(snapshots: DataFrame, details: DataFrame, store: LoanStore,
               quarantine_dir: str, files: list[int] | None = None) -> dict[str, int]:
    """Load as ``load_new_rows`` does; returns the number of rows added to each table."""
    _, added = load_new_rows(snapshots, details, store, quarantine_dir, files)
    return {name: rows.count() for name, rows in added.items()}
