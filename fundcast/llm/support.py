"""Helpers that several operators share: work tables and Arrow batch mapping."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fundcast.session import work_folder


# Parquet's writer looks at the size of its buffers only after a hundred rows or more, and its reader
# decodes up to 4096 rows of a row group at once. With these options both hold a few large rows.
LARGE_ROWS = {"parquet.block.size": str(16 << 20)} | {
    f"parquet.{part}.size.row.check.{bound}": "1" for part in ("block", "page") for bound in ("min", "max")}


def saved(df: DataFrame, name: str, large_rows: bool = False) -> DataFrame:
    """Write ``df`` to a fresh table in the shared work folder and read it back.

    The table cuts the lineage, so a lost executor costs at most the running stage, and
    gives later plans the true size of the data. Say ``large_rows`` if rows hold megabytes.
    """
    path = work_folder(df.sparkSession, name)
    df.write.options(**LARGE_ROWS if large_rows else {}).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


BATCH_BYTES = "8m"


def in_small_batches(df: DataFrame) -> DataFrame:
    """``df``, with its session set to hand Python about 8 MB at a time.

    Texts vary from a few bytes to megabytes, so a batch of a fixed number of rows, or of
    Spark's default size, could fill the memory beside the executor's heap.
    """
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    return df


def map_rows(df: DataFrame, make: Callable[[], Callable[[pa.RecordBatch], dict]],
             schema: str) -> DataFrame:
    """Map Arrow batches of ``df`` with a function built once per task.

    ``make()`` loads what the task needs (a model, an automaton) and returns a function
    from a record batch to a dict of output columns. Large batches are cut so that one
    call sees about 8 MB of input, however long single texts are.
    """
    arrow = arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        apply = make()
        for batch in batches:
            for part in slices(batch):
                yield pa.RecordBatch.from_pydict(apply(part), schema=arrow)

    return in_small_batches(df).mapInArrow(run, schema)


def slices(batch: pa.RecordBatch, target_bytes: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """Consecutive pieces of ``batch`` of about ``target_bytes``, never less than a row."""
    rows = batch.num_rows
    step = max(1, min(rows, int(rows * target_bytes / max(1, batch.nbytes)))) if rows else 1
    for start in range(0, rows, step):
        yield batch.slice(start, step)


def arrow_schema(ddl: str) -> pa.Schema:
    """The Arrow schema of a DDL string; needs a session, so call it outside of tasks."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def task_count(spark: SparkSession, size: int, most: int, least: int) -> int:
    """How many tasks to deal ``size`` out to: enough for the cores, with ``least`` to ``most`` in each."""
    return max(1, -(-size // most), min(spark.sparkContext.defaultParallelism, size // least))


def file_store(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a folder or file that tasks read and write themselves.

    Understands the schemes of pyarrow, and Hadoop's names for S3.
    """
    scheme, _, rest = uri.rpartition("://")
    known = {"s3a": "s3", "s3n": "s3"}.get(scheme, scheme)
    try:
        return fs.FileSystem.from_uri(f"{known}://{rest}" if known else uri)
    except pa.ArrowInvalid as error:
        raise ValueError(f"tasks cannot open {uri} themselves; set spark.checkpoint.dir to a folder on a "
                         "shared disk, S3, Google Cloud Storage, Azure or HDFS") from error
