"""Streaming jobs over the detail-response table of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundcast.session import work_folder
from fundcast.sources.store import LoanStore
from fundcast.sources.tables import read_table, table_path
from fundcast.streaming import ingest, progress
from fundcast.streaming.sources import detail_stream, table_stream


def _details(spark: SparkSession, base_dir: str, source_dir: str | None, file_glob: str,
             files_per_trigger: int | None) -> DataFrame:
    """New files of ``source_dir``, or the stored detail table when no folder is named."""
    if source_dir is None:
        return table_stream(spark, table_path(base_dir, "loan_details"), files_per_trigger)
    return detail_stream(spark, source_dir, file_glob, files_per_trigger)


def stream_file_load_progress(spark: SparkSession, base_dir: str, work_dir: str | None = None,
                              source_dir: str | None = None, file_glob: str = "*.parquet",
                              files_per_trigger: int | None = None) -> DataFrame:
    """Stream the detail rows through the progress query until caught up, then return
    the per-file progress table."""
    work = work_dir or work_folder(spark, "load-progress")
    stream = _details(spark, base_dir, source_dir, file_glob, files_per_trigger)
    query = progress.start_progress(stream, f"{work}/progress", f"{work}/checkpoint")
    query.awaitTermination()
    return progress.read_progress(spark, f"{work}/progress")


def stream_ingest_loan_details(spark: SparkSession, base_dir: str, work_dir: str | None = None,
                               source_dir: str | None = None,
                               file_glob: str = "*.parquet",
                               files_per_trigger: int | None = None) -> DataFrame:
    """Stream detail rows into the stored loan table until caught up; return the table.

    New loans are appended to the loan table that a ``LoanStore`` on the same work folder
    reads, so a later batch load does not load them again.
    """
    work = work_dir or work_folder(spark, "stream-ingest")
    stored = read_table(spark, base_dir, "loan")
    snapshots = read_table(spark, base_dir, "loan_snapshots")
    stream = _details(spark, base_dir, source_dir, file_glob, files_per_trigger)
    load, rejects = ingest.start_ingest(stream, snapshots.where(F.col("id").isNotNull()),
                                        stored.select("id"), f"{work}/loan_updates",
                                        f"{work}/quarantine", f"{work}/checkpoint")
    load.awaitTermination()
    rejects.awaitTermination()
    store = LoanStore(spark, work, base_dir)
    store.append(ingest.new_loans(spark, store.table("loan"), f"{work}/loan_updates"), "loan")
    return store.table("loan").select("id", "file_index", "status", "posted_date", "loan_amount")
