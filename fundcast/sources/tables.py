"""Stored tables: one Parquet dataset per table below a base folder."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fundcast.schemas import TABLES


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_if_present(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame | None:
    """The Parquet dataset at ``path``, or None if nothing was written there yet.

    Any other problem with the data is raised, so an unreadable table never counts as empty.
    """
    try:
        return (spark.read.schema(schema) if schema else spark.read).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Load a stored table or raw-input table by name.

    Known tables are read with their declared schema, so no file is opened to infer it; a
    column that a file lacks is NULL there. Others are read as their files describe them.
    """
    schema = TABLES.get(name)
    return (spark.read.schema(schema) if schema else spark.read).parquet(table_path(base_dir, name))


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict,
              key: str = "id", lower: int | None = None, upper: int | None = None,
              partitions: int = 64) -> DataFrame:
    """Load a stored table from a relational database, split into ranges of ``key``."""
    if lower is None or upper is None:
        return spark.read.jdbc(url, table, properties=properties)
    return spark.read.jdbc(url, table, column=key, lowerBound=lower, upperBound=upper,
                           numPartitions=partitions, properties=properties)
