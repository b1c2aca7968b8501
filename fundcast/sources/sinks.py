"""Writers for the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

from fundcast.schemas import TABLES


def conform(df: DataFrame, name: str) -> DataFrame:
    """Select and cast ``df`` to the stored schema of table ``name``."""
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in TABLES[name].fields])


def append_table(df: DataFrame, path: str, name: str | None = None,
                 partition_by: list[str] | None = None) -> None:
    """Append rows to a Parquet table, conforming them to the stored schema first."""
    out = conform(df, name) if name else df
    writer = out.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict) -> None:
    """Append rows to a relational table (the loader's original target)."""
    df.write.jdbc(url, table, mode="append", properties=properties)
