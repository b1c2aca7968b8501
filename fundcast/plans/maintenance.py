"""Jobs that check and refresh the stored tables between loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fundcast.operators import maintenance
from fundcast.plans.ingest import GOOD_DETAILS_SQL, NEW_LOAN_KEYS_SQL, loaded_store
from fundcast.session import work_folder
from fundcast.sources.store import LoanStore
from fundcast.sources.tables import read_table


def partial_load_audit(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """Per snapshot file, what stopped or repeated loads left behind in the stored tables.

    The ids of loans that have lenders but were never stored are written to
    ``<folder>/loans_to_fetch`` (a fresh work folder by default).
    """
    loan, lenders, borrowers = (read_table(spark, base_dir, t)
                                for t in ("loan", "loan_lender", "loan_borrower"))
    folder = folder or work_folder(spark, "load-audit")
    missing = maintenance.missing_loans(loan, lenders)
    missing.select("loan_id").where("loan_id is not null").distinct().write.mode("overwrite").parquet(
        f"{folder}/loans_to_fetch")
    return maintenance.load_audit(loan, lenders, borrowers, missing).select(
        "file_index", *maintenance.AUDIT_COUNTS)


def refreshed_loans(spark: SparkSession, base_dir: str, folder: str | None = None,
                    store: LoanStore | None = None) -> DataFrame:
    """Load new loans, unless ``store`` holds them already, then bring every loan up to its latest state.

    Returns the stored columns and ``fetched_at``, when a loan's state was fetched. The refreshed table is written beside the old one, to ``<folder>/loan`` (a fresh work
    folder by default), so a job that stops leaves the old table as it was.
    """
    folder = folder or work_folder(spark, "refreshed")
    loans = (store or loaded_store(spark, base_dir)).table("loan")
    fresh = maintenance.refresh_loans(loans, read_table(spark, base_dir, "loan_details"))
    fresh.write.mode("overwrite").parquet(f"{folder}/loan")
    return spark.read.schema(fresh.schema).parquet(f"{folder}/loan")


def refresh_loan_outcomes(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """What ``refreshed_loans`` changes: each loan's status, funds, lenders and when they were fetched."""
    return refreshed_loans(spark, base_dir, folder).select(
        "id", "file_index", "status", "funded_amount", "lender_count", "fetched_at")


PARTIAL_LOAD_AUDIT_SQL = """
WITH files AS (SELECT file_index FROM loan UNION SELECT file_index FROM loan_lender
               UNION SELECT file_index FROM loan_borrower),
     l AS (SELECT file_index, count(*) AS loans,
                  count(*) FILTER (id NOT IN (SELECT loan_id FROM loan_borrower)) AS alone,
                  count(*) FILTER (coalesce(lender_count, 0) <> coalesce(n, 0)) AS differ
           FROM loan LEFT JOIN (SELECT loan_id, count(*) AS n FROM loan_lender GROUP BY 1) ON loan_id = id
           GROUP BY 1),
     p AS (SELECT file_index, count(*) AS pairs, count(*) FILTER (lost) AS orphans,
                  count(DISTINCT loan_id) FILTER (lost) AS missing
           FROM (SELECT *, loan_id NOT IN (SELECT id FROM loan) AS lost FROM loan_lender) GROUP BY 1),
     b AS (SELECT file_index, sum(n - 1) AS extra
           FROM (SELECT file_index, count(*) AS n FROM loan_borrower
                 GROUP BY loan_id, first_name, last_name, pictured, gender, file_index) GROUP BY 1)
SELECT file_index, coalesce(loans, 0) AS loans, coalesce(alone, 0) AS loans_without_borrowers,
       coalesce(differ, 0) AS lender_mismatches, coalesce(pairs, 0) AS lender_pairs,
       coalesce(orphans, 0) AS orphan_pairs, coalesce(missing, 0) AS missing_loans,
       coalesce(extra, 0)::BIGINT AS repeated_borrowers
FROM files LEFT JOIN l USING (file_index) LEFT JOIN p USING (file_index) LEFT JOIN b USING (file_index)
"""

REFRESH_LOAN_OUTCOMES_SQL = f"""
WITH good AS ({GOOD_DETAILS_SQL}),
     latest AS (SELECT id, status, round(funded_amount)::BIGINT AS funded_amount, lender_count, fetched_at
                FROM good
                QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, file_index DESC, batch DESC,
                    round(funded_amount) DESC NULLS LAST, lender_count DESC NULLS LAST,
                    status DESC NULLS LAST) = 1),
     stored AS (SELECT id, file_index, status, funded_amount, lender_count FROM loan
                UNION ALL
                SELECT id, file_index, NULL, NULL, NULL FROM ({NEW_LOAN_KEYS_SQL})
                WHERE id IN (SELECT id FROM loan_snapshots WHERE id IS NOT NULL))
SELECT s.id, s.file_index, CASE WHEN n.id IS NULL THEN s.status ELSE n.status END AS status,
       CASE WHEN n.id IS NULL THEN s.funded_amount ELSE n.funded_amount END AS funded_amount,
       CASE WHEN n.id IS NULL THEN s.lender_count ELSE n.lender_count END AS lender_count, n.fetched_at
FROM stored s LEFT JOIN latest n ON n.id = s.id
"""
