"""The stored loan, lender and borrower tables as one unit a load appends to.

A store is a target folder with one Parquet dataset per table, optionally layered on
read-only base tables (for example the tables an earlier system wrote). Reading a
table returns the base rows followed by everything appended to the target folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fundcast.schemas import TABLES
from fundcast.sources.sinks import append_table, conform
from fundcast.sources.tables import read_if_present, read_table

STORED = ("loan", "loan_lender", "loan_borrower")


class LoanStore:
    def __init__(self, spark: SparkSession, target_dir: str, base_dir: str | None = None):
        self.spark = spark
        self.target_dir = target_dir.rstrip("/")
        self.base_dir = base_dir

    def path(self, name: str) -> str:
        return f"{self.target_dir}/{name}"

    def table(self, name: str) -> DataFrame:
        parts = []
        if self.base_dir is not None:
            parts.append(conform(read_table(self.spark, self.base_dir, name), name))
        added = read_if_present(self.spark, self.path(name), TABLES[name])
        if added is not None:
            parts.append(conform(added, name))
        if not parts:
            return self.spark.createDataFrame([], TABLES[name])
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def append(self, df: DataFrame, name: str) -> None:
        append_table(df, self.path(name), name)
