"""Ingest jobs over the raw snapshot and detail tables and the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundcast.operators import ingest
from fundcast.operators.load import load_files, load_new_rows, write_quarantine
from fundcast.session import work_folder
from fundcast.sources.json_inputs import CORRUPT, read_loan_details, read_snapshots
from fundcast.sources.store import LoanStore
from fundcast.sources.tables import read_table

REQUEST_BASE = "https://api.example.invalid/v1/loans/"


def detail_request_manifest(spark: SparkSession, base_dir: str,
                            base: str = REQUEST_BASE) -> DataFrame:
    return ingest.request_manifest(read_table(spark, base_dir, "loan_snapshots"), base)


def quarantine_loan_details(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the detail rows that cannot be loaded, each with its reason, to a quarantine
    folder in the shared work folder, and return what was written."""
    _, rejects = ingest.quarantine(read_table(spark, base_dir, "loan_details"))
    folder = work_folder(spark, "quarantine")
    write_quarantine(rejects, folder)
    return spark.read.schema("batch int, fetched_at timestamp, id bigint, reason string, file_index int").parquet(
        folder).select("file_index", "batch", "fetched_at", "id", "reason")


def flatten_loan_details(spark: SparkSession, base_dir: str) -> DataFrame:
    flat = ingest.flatten_loans(read_table(spark, base_dir, "loan_details"))
    return flat.select("id", "file_index", "fetched_at", "status", "loan_amount",
                       "funded_amount", "posted_date", "location_geo_lat", "location_geo_long",
                       "description_en", "tag_text", "journal_totals_entries", "payments",
                       "terms_repayment_term")


def explode_loan_borrowers(spark: SparkSession, base_dir: str) -> DataFrame:
    return ingest.explode_borrowers(read_table(spark, base_dir, "loan_details"))


def explode_loan_lenders(spark: SparkSession, base_dir: str) -> DataFrame:
    return ingest.explode_lenders(read_table(spark, base_dir, "loan_snapshots"))


def new_loan_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    return ingest.new_loan_keys(read_table(spark, base_dir, "loan_details"),
                                read_table(spark, base_dir, "loan"))


def snapshot_detail_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    return ingest.snapshot_detail_pairs(read_table(spark, base_dir, "loan_snapshots"),
                                        read_table(spark, base_dir, "loan_details"))


def load_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    return ingest.load_reconciliation(read_table(spark, base_dir, "loan_details"),
                                      read_table(spark, base_dir, "loan"))


def loaded_store(spark: SparkSession, base_dir: str, target_dir: str | None = None,
                 files: list[int] | None = None) -> LoanStore:
    """The stored tables in ``base_dir`` with all new listings and detail responses loaded on
    top; new rows go to ``target_dir`` (a fresh work folder by default)."""
    target = target_dir or work_folder(spark, "ingest")
    store = LoanStore(spark, f"{target}/tables", base_dir)
    load_files(read_table(spark, base_dir, "loan_snapshots"),
               read_table(spark, base_dir, "loan_details"), store, f"{target}/quarantine",
               files)
    return store


def ingest_loan_files(spark: SparkSession, base_dir: str, target_dir: str | None = None,
                      files: list[int] | None = None) -> DataFrame:
    """Load new loans, lenders and borrowers; returns the loan table after the load."""
    return loaded_store(spark, base_dir, target_dir, files).table("loan").select(
        "id", "file_index", "status", "posted_date", "loan_amount", "tag_text")


def load_json_files(spark: SparkSession, snapshot_files: str, detail_files: str, store: LoanStore,
                    quarantine_dir: str) -> DataFrame:
    """Load raw JSON documents into ``store``; returns the loans that this run added.

    ``snapshot_files`` and ``detail_files`` are folders as the readers in
    ``sources.json_inputs`` expect them. A document that does not parse adds no rows; its
    path is written to ``<quarantine_dir>/documents``, rejected detail rows to
    ``<quarantine_dir>/rows``. ``borrowers_added`` is the length of a loan's borrower list,
    ``lenders_added`` the number of its lender pairs that were not stored yet.
    """
    listed, details = read_snapshots(spark, snapshot_files), read_loan_details(spark, detail_files)
    unreadable = [df.where(F.col(CORRUPT).isNotNull()).select("document") for df in (listed, details)]
    unreadable[0].unionByName(unreadable[1]).write.mode("overwrite").parquet(f"{quarantine_dir}/documents")
    listed, details = (df.where(F.col(CORRUPT).isNull()).drop(CORRUPT, "document").checkpoint()
                       for df in (listed, details))
    winners, added = load_new_rows(listed, details, store, f"{quarantine_dir}/rows")
    lenders = added["loan_lender"].groupBy(F.col("loan_id").alias("id")).agg(F.count(F.lit(1)).alias("_lenders"))
    borrowers = winners.select("id", F.coalesce(F.size("borrowers"), F.lit(0)).alias("_borrowers"))
    return added["loan"].join(borrowers, "id").join(lenders, "id", "left").select(
        "id", "file_index", "status", "loan_amount", "posted_date", "location_geo_lat", "location_geo_long",
        "tag_text", "description_en", F.greatest("_borrowers", F.lit(0)).cast("long").alias("borrowers_added"),
        F.coalesce("_lenders", F.lit(0)).alias("lenders_added"))


QUARANTINE_LOAN_DETAILS_SQL = r"""
SELECT file_index, batch, fetched_at, id,
       CASE WHEN id IS NULL OR id = 0 THEN 'missing_id' ELSE 'bad_timestamp' END AS reason
FROM loan_details
WHERE id IS NULL OR id = 0
   OR (posted_date IS NOT NULL AND try_strptime(regexp_replace(posted_date, 'Z$', ''), '%Y-%m-%dT%H:%M:%S') IS NULL)
   OR (funded_date IS NOT NULL AND try_strptime(regexp_replace(funded_date, 'Z$', ''), '%Y-%m-%dT%H:%M:%S') IS NULL)
   OR (planned_expiration_date IS NOT NULL AND try_strptime(regexp_replace(planned_expiration_date, 'Z$', ''), '%Y-%m-%dT%H:%M:%S') IS NULL)
   OR (terms.disbursal_date IS NOT NULL AND try_strptime(regexp_replace(terms.disbursal_date, 'Z$', ''), '%Y-%m-%dT%H:%M:%S') IS NULL)
"""

EXPLODE_LOAN_BORROWERS_SQL = """
SELECT d.id AS loan_id, b.first_name, b.last_name, b.pictured, b.gender, d.file_index
FROM loan_details d, unnest(d.borrowers) AS u(b)
WHERE d.id IS NOT NULL AND d.id <> 0
"""

EXPLODE_LOAN_LENDERS_SQL = """
SELECT lender_id, loan_id, arg_min(file_index, (file_index, position)) AS file_index
FROM (SELECT s.id AS loan_id, s.file_index, s.position, unnest(s.lender_ids) AS lender_id
      FROM loan_snapshots s WHERE s.id IS NOT NULL AND s.id <> 0)
WHERE lender_id IS NOT NULL
GROUP BY lender_id, loan_id
"""

SNAPSHOT_DETAIL_PAIRS_SQL = """
SELECT s.file_index, s.position, s.id, count(d.id)::BIGINT AS detail_rows,
       min(d.fetched_at) AS first_fetched_at
FROM loan_snapshots s LEFT JOIN loan_details d ON d.id = s.id AND d.file_index = s.file_index
WHERE s.id IS NOT NULL AND s.id <> 0
GROUP BY s.file_index, s.position, s.id
"""

# Rows that pass quarantine, stated directly.
GOOD_DETAILS_SQL = QUARANTINE_LOAN_DETAILS_SQL.replace(
    "SELECT file_index, batch, fetched_at, id,\n       CASE WHEN id IS NULL OR id = 0 THEN 'missing_id' ELSE 'bad_timestamp' END AS reason\nFROM loan_details\nWHERE",
    "SELECT * FROM loan_details WHERE NOT coalesce(", 1).rstrip() + ", false)"

NEW_LOAN_KEYS_SQL = f"""
SELECT id, arg_min(file_index, (file_index, fetched_at, batch)) AS file_index,
       arg_min(batch, (file_index, fetched_at, batch)) AS batch,
       arg_min(fetched_at, (file_index, fetched_at, batch)) AS fetched_at,
       count(*)::BIGINT AS copies
FROM ({GOOD_DETAILS_SQL}) g
WHERE id NOT IN (SELECT id FROM loan)
GROUP BY id
"""
NEW_LOAN_KEYS_SQL = f"SELECT id, file_index, batch, fetched_at, copies FROM ({NEW_LOAN_KEYS_SQL})"

LOAD_RECONCILIATION_SQL = f"""
WITH rej AS ({QUARANTINE_LOAN_DETAILS_SQL}),
     kept AS (SELECT file_index, count(*) AS kept FROM ({NEW_LOAN_KEYS_SQL}) GROUP BY file_index),
     inp AS (SELECT file_index, count(*) AS input_rows FROM loan_details GROUP BY file_index),
     r AS (SELECT file_index, count(*) AS rejected FROM rej GROUP BY file_index)
SELECT inp.file_index, inp.input_rows::BIGINT AS input_rows, coalesce(kept.kept, 0)::BIGINT AS kept,
       (inp.input_rows - coalesce(kept.kept, 0) - coalesce(r.rejected, 0))::BIGINT AS duplicate,
       coalesce(r.rejected, 0)::BIGINT AS rejected
FROM inp LEFT JOIN kept USING (file_index) LEFT JOIN r USING (file_index)
"""

DETAIL_REQUEST_MANIFEST_SQL = f"""
WITH l AS (SELECT file_index, position, id,
                  row_number() OVER (PARTITION BY file_index ORDER BY position) - 1 AS i,
                  count(*) OVER (PARTITION BY file_index) AS n
           FROM loan_snapshots WHERE id IS NOT NULL),
     b AS (SELECT *, n // 100 AS q, n % 100 AS r FROM l),
     c AS (SELECT *, CASE WHEN i < r * (q + 1) THEN i // (q + 1)
                          ELSE r + (i - r * (q + 1)) // q END AS batch FROM b)
SELECT file_index, batch::INTEGER AS batch, count(*)::INTEGER AS id_count,
       '{REQUEST_BASE}' || string_agg(id::VARCHAR, ',' ORDER BY position) || '.json' AS url
FROM c GROUP BY file_index, batch
"""
