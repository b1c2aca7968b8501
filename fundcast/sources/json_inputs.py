"""Raw JSON inputs: snapshot listings and saved detail responses.

A snapshot file holds one object ``{"loans_lenders": [{"id": ..., "lender_ids": [...]}, ...]}``
and is named ``<file_index>.json``. A detail response holds ``{"loans": [...]}`` and is named
``<file_index>/<batch>.json``. The numbers may also stand in folder names, as Spark writes
them: ``file_index=<n>/part-...`` and ``file_index=<n>/batch=<m>/part-...``. Both are read with
explicit schemas; a document that is not valid JSON gives no loans but one row with its text
in ``_corrupt_record`` and its path in ``document``, so the load can set it aside.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fundcast.schemas import LOAN_DETAIL, SNAPSHOT_FILE

CORRUPT = "_corrupt_record"


_NAME_END = r"(?:\.json[^/]*|/part-[^/]*)$"


def _number(pattern: str) -> Column:
    """The number that ``pattern`` finds in a document's path (NULL if there is none)."""
    return F.regexp_extract(F.col("_metadata.file_path"), pattern, 1).try_cast("int")


def _documents(spark: SparkSession, path: str | list[str], fields: list[T.StructField]) -> DataFrame:
    """One row per document, with its text in ``_corrupt_record`` if it does not parse."""
    schema = T.StructType(fields + [T.StructField(CORRUPT, T.StringType())])
    return (spark.read.schema(schema).option("multiLine", True).option("mode", "PERMISSIVE")
            .option("recursiveFileLookup", True).option("columnNameOfCorruptRecord", CORRUPT).json(path))


def _elements(items: str) -> Column:
    """The elements of a document's list; none if the document does not parse."""
    return F.when(F.col(CORRUPT).isNull(), F.col(items))


def read_snapshots(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """One row per ``loans_lenders`` element: file_index, position, id, lender_ids."""
    raw = _documents(spark, path, SNAPSHOT_FILE.fields).select(
        CORRUPT, _number(r"(\d+)" + _NAME_END).alias("file_index"),
        F.col("_metadata.file_path").alias("document"),
        F.posexplode_outer(_elements("loans_lenders")).alias("position", "entry"))
    return (raw.where(F.col("entry").isNotNull() | F.col(CORRUPT).isNotNull())
            .select("file_index", F.col("position").cast("int").alias("position"),
                    F.col("entry.id").alias("id"), F.col("entry.lender_ids").alias("lender_ids"),
                    CORRUPT, "document"))


def read_loan_details(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """One row per loan of saved detail responses.

    ``fetched_at`` is the loan's own field of that name, or else the time at which its
    document was written.
    """
    loan = T.StructType([*LOAN_DETAIL.fields, T.StructField("fetched_at", T.TimestampType())])
    docs = _documents(spark, path, [T.StructField("loans", T.ArrayType(loan))]).select(
        CORRUPT, _number(r"(\d+)/[^/]*?\d+" + _NAME_END).alias("file_index"),
        _number(r"(\d+)" + _NAME_END).alias("batch"), F.col("_metadata.file_path").alias("document"),
        F.col("_metadata.file_modification_time").alias("written_at"),
        F.explode_outer(_elements("loans")).alias("loan"))
    return docs.where(F.col("loan").isNotNull() | F.col(CORRUPT).isNotNull()).select(
        "file_index", "batch", F.coalesce("loan.fetched_at", "written_at").alias("fetched_at"),
        *[f"loan.{c}" for c in LOAN_DETAIL.fieldNames()], CORRUPT, "document")
