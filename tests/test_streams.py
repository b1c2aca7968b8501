import os
import tempfile

from pyspark.sql import functions as F

from fundcast.plans import ingest as batch_jobs
from fundcast.plans import streams
from fundcast.operators.ingest import quarantine


def _split_input(spark, base, pieces):
    """Write the detail table as several files, later fetches first, to arrive out of order."""
    folder = tempfile.mkdtemp(prefix="details-")
    details = spark.read.parquet(os.path.join(base, "loan_details.parquet"))
    ordered = details.withColumn("_p", F.ntile(pieces).over(
        __import__("pyspark.sql", fromlist=["Window"]).Window.orderBy(F.desc("fetched_at"), "batch", "id")))
    for p in range(1, pieces + 1):
        ordered.where(F.col("_p") == p).drop("_p").coalesce(1).write.parquet(os.path.join(folder, f"part{p:02d}"))
        for name in os.listdir(os.path.join(folder, f"part{p:02d}")):
            if name.endswith(".parquet"):
                os.rename(os.path.join(folder, f"part{p:02d}", name), os.path.join(folder, f"{p:02d}.parquet"))
    return folder


def test_stream_ingest_equals_batch_load(spark, sf001):
    expected = {tuple(r) for r in batch_jobs.ingest_loan_files(spark, sf001, tempfile.mkdtemp())
                .select("id", "file_index", "status", "posted_date", "loan_amount").collect()}
    got = streams.stream_ingest_loan_details(spark, sf001, tempfile.mkdtemp()).collect()
    assert len(got) == len({r.id for r in got})
    assert {tuple(r) for r in got} == expected
    src = _split_input(spark, sf001, 4)
    work = tempfile.mkdtemp()
    shuffled = streams.stream_ingest_loan_details(spark, sf001, work, source_dir=src,
                                                  file_glob="*.parquet", files_per_trigger=1)
    assert {tuple(r) for r in shuffled.collect()} == expected
    again = streams.stream_ingest_loan_details(spark, sf001, work, source_dir=src, file_glob="*.parquet")
    assert {tuple(r) for r in again.collect()} == expected
    q = spark.read.parquet(os.path.join(work, "quarantine"))
    details = spark.read.parquet(os.path.join(sf001, "loan_details.parquet"))
    assert q.count() == quarantine(details)[1].count()


def test_stream_progress_counts(spark, sf001):
    details = spark.read.parquet(os.path.join(sf001, "loan_details.parquet"))
    _, rejects = quarantine(details)
    rej = {r.file_index: r["count"] for r in rejects.groupBy("file_index").count().collect()}
    want = {r.file_index: (r.n, r.ids, r.b, r.last) for r in details.groupBy("file_index").agg(
        F.count("*").alias("n"), F.countDistinct(F.when((F.col("id").isNotNull()) & (F.col("id") != 0), F.col("id"))).alias("ids"),
        F.countDistinct("batch").alias("b"), F.max("fetched_at").alias("last")).collect()}
    src = _split_input(spark, sf001, 3)
    work = tempfile.mkdtemp()
    for _ in range(2):
        got = streams.stream_file_load_progress(spark, sf001, work, source_dir=src,
                                                file_glob="*.parquet", files_per_trigger=1).collect()
        assert {r.file_index: (r.rows_received, r.distinct_ids, r.batches, r.last_fetched_at) for r in got} == want
        assert {r.file_index: r.rejected for r in got} == {f: rej.get(f, 0) for f in want}


def test_streams_read_folders_and_single_files_alike(spark, sf001, tmp_path):
    for name in ("loan", "loan_snapshots", "loan_details"):
        spark.read.parquet(f"{sf001}/{name}.parquet").repartition(3).write.parquet(f"{tmp_path}/{name}.parquet")
    for job in (streams.stream_file_load_progress, streams.stream_ingest_loan_details):
        one, many = (sorted(map(tuple, job(spark, d).collect()), key=str) for d in (sf001, str(tmp_path)))
        assert one == many and one
