"""Streaming readers over a folder of detail-response Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fundcast.schemas import LOAN_DETAILS_TABLE


def table_stream(spark: SparkSession, path: str, files_per_trigger: int | None = None) -> DataFrame:
    """Detail rows of one stored table, whether it is a single file or a folder of files.

    Streams take folders or patterns; a pattern that only the path itself matches covers both.
    """
    return _detail_reader(spark, files_per_trigger).parquet(f"{path[:-1]}[{path[-1]}]")


def _detail_reader(spark: SparkSession, files_per_trigger: int | None):
    reader = spark.readStream.schema(LOAN_DETAILS_TABLE)
    return reader.option("maxFilesPerTrigger", files_per_trigger) if files_per_trigger else reader


def detail_stream(spark: SparkSession, folder: str, file_glob: str = "*.parquet",
                  files_per_trigger: int | None = None) -> DataFrame:
    """Detail rows of every Parquet file in ``folder`` matching ``file_glob``, read as a
    stream with the explicit detail schema."""
    return _detail_reader(spark, files_per_trigger).option("pathGlobFilter", file_glob).parquet(folder)
