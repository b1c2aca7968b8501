"""Incremental load of detail responses into the stored loan table.

Rows that fail quarantine go to a quarantine folder through the file sink, whose
commit log makes each micro-batch land exactly once. Each micro-batch's good rows whose
loan is listed in a snapshot are reduced to one candidate per id, the first by
(file_index, fetched_at, batch), and written to the batch's own folder (replaced on
replay), skipping ids the table already held. Readers resolve an id to its smallest
candidate, which is the same row however the input arrived or was split into
micro-batches. So the stream keeps no state, however long it runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundcast.operators.ingest import WINNER_ORDER, flatten_loans, has_loan_id, rejection_reason
from fundcast.schemas import LOAN_TABLE
from fundcast.sources.sinks import conform
from fundcast.sources.tables import read_if_present

RECORD = [f.name for f in LOAN_TABLE.fields if f.name not in ("id", "file_index")]


def best_candidates(details: DataFrame, listed_ids: DataFrame) -> DataFrame:
    """Per loan id, the smallest candidate among these rows."""
    tagged = details.withColumn("_reason", rejection_reason(details))
    good = tagged.where(F.col("_reason").isNull() & has_loan_id(F.col("id"))).drop("_reason")
    listed = good.join(listed_ids.select("id").distinct(), "id")
    flat = flatten_loans(listed)
    return flat.groupBy("id").agg(F.min(F.struct(*WINNER_ORDER, *RECORD)).alias("w"))


def quarantined(stream: DataFrame) -> DataFrame:
    tagged = stream.withColumn("reason", rejection_reason(stream))
    return tagged.where(F.col("reason").isNotNull()).select("file_index", "batch", "fetched_at",
                                                            "id", "reason")


def append_updates(details: DataFrame, epoch: int, folder: str, listed_ids: DataFrame,
                   existing_ids: DataFrame) -> None:
    wanted = details.join(existing_ids, "id", "left_anti")
    best_candidates(wanted, listed_ids).select("id", "w.*").write.mode("overwrite").parquet(f"{folder}/epoch={epoch}")


def start_ingest(stream: DataFrame, listed_ids: DataFrame, existing_ids: DataFrame,
                 loan_folder: str, quarantine_folder: str, checkpoint: str,
                 available_now: bool = True):
    """Start the load and quarantine queries; returns both StreamingQuery objects."""
    existing = existing_ids.select("id").distinct()
    load = (stream.writeStream
            .foreachBatch(lambda df, epoch: append_updates(df, epoch, loan_folder, listed_ids, existing))
            .option("checkpointLocation", f"{checkpoint}/load"))
    rejects = (quarantined(stream).writeStream.format("parquet")
               .option("path", quarantine_folder)
               .option("checkpointLocation", f"{checkpoint}/quarantine"))
    if available_now:
        load = load.trigger(availableNow=True)
        rejects = rejects.trigger(availableNow=True)
    return load.start(), rejects.start()


def new_loans(spark: SparkSession, stored: DataFrame, loan_folder: str) -> DataFrame:
    """The streamed loans that ``stored`` does not hold yet, one row per id (33 columns)."""
    updates = read_if_present(spark, loan_folder)
    if updates is None:
        return conform(stored, "loan").limit(0)
    best = updates.groupBy("id").agg(F.min(F.struct(*WINNER_ORDER, *RECORD)).alias("w"))
    return conform(best.select("id", "w.*").join(stored.select("id"), "id", "left_anti"), "loan")
