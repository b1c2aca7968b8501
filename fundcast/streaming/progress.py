"""Running per-file progress of incoming detail responses.

Each micro-batch writes its partial counts to a folder named by its epoch, replacing
that folder if the epoch is replayed after a restart, so nothing is counted twice.
Distinct loans and batches are kept as de-duplicated key tables and counted when the
progress is read, so late rows of any age are still counted exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundcast.operators.ingest import has_loan_id, rejection_reason
from fundcast.sources.tables import read_if_present


def write_partials(batch: DataFrame, epoch: int, folder: str) -> None:
    tagged = batch.withColumn("_reason", rejection_reason(batch)).persist()
    (tagged.groupBy("file_index").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("_reason").isNotNull()).alias("rejected"),
        F.max("fetched_at").alias("last_fetched_at"))
     .write.mode("overwrite").parquet(f"{folder}/counts/epoch={epoch}"))
    (tagged.where(has_loan_id(F.col("id"))).select("file_index", "id").distinct()
     .write.mode("overwrite").parquet(f"{folder}/ids/epoch={epoch}"))
    (tagged.select("file_index", "batch").distinct()
     .write.mode("overwrite").parquet(f"{folder}/batches/epoch={epoch}"))
    tagged.unpersist()


def read_progress(spark: SparkSession, folder: str) -> DataFrame:
    """One row per file: rows_received, distinct_ids, rejected, batches, last_fetched_at."""
    counts = read_if_present(spark, f"{folder}/counts")
    if counts is None:
        return spark.createDataFrame([], "file_index int, rows_received long, distinct_ids long, "
                                         "rejected long, batches long, last_fetched_at timestamp")
    per_file = counts.groupBy("file_index").agg(
        F.sum("rows").alias("rows_received"), F.sum("rejected").alias("rejected"),
        F.max("last_fetched_at").alias("last_fetched_at"))
    ids = (spark.read.parquet(f"{folder}/ids").select("file_index", "id").distinct()
           .groupBy("file_index").agg(F.count(F.lit(1)).alias("distinct_ids")))
    batches = (spark.read.parquet(f"{folder}/batches").select("file_index", "batch").distinct()
               .groupBy("file_index").agg(F.count(F.lit(1)).alias("batches")))
    out = per_file.join(ids, "file_index", "left").join(batches, "file_index", "left")
    return out.select("file_index", F.col("rows_received").cast("long"),
                      F.coalesce(F.col("distinct_ids"), F.lit(0)).alias("distinct_ids"),
                      F.col("rejected").cast("long"), F.col("batches"), "last_fetched_at")


def start_progress(stream: DataFrame, folder: str, checkpoint: str, available_now: bool = True):
    """Start the progress query; returns the StreamingQuery."""
    writer = (stream.writeStream.foreachBatch(lambda df, epoch: write_partials(df, epoch, folder))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
