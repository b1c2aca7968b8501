"""Row numbers within large groups without sending a whole group to one task.

A plain ``row_number() OVER (PARTITION BY g ORDER BY k)`` sorts each group in a single
task, so one group holding a third of the data stalls the job. Here rows are first
cut into buckets along the sort order (a coarse, non-decreasing function of ``k``),
numbered inside each (group, bucket), and shifted by the number of rows in earlier
buckets of the group. Only the small table of bucket sizes is windowed per group.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _null_safe_on(left: DataFrame, right: DataFrame, cols: list[str]) -> Column:
    return reduce(lambda a, b: a & b, [left[c].eqNullSafe(right[c]) for c in cols])


def bucket_sizes(df: DataFrame, group_cols: list[str], bucket: str) -> DataFrame:
    """Rows per (group, bucket) and the number of rows in earlier buckets of the group."""
    counts = df.groupBy(*group_cols, bucket).agg(F.count(F.lit(1)).alias("_bucket_rows"))
    earlier = Window.partitionBy(*group_cols).orderBy(bucket).rowsBetween(
        Window.unboundedPreceding, -1)
    return counts.withColumn("_bucket_offset",
                             F.coalesce(F.sum("_bucket_rows").over(earlier), F.lit(0)))


def ordinal_within(df: DataFrame, group_cols: list[str], order_cols: list[Column | str],
                   bucket: Column, name: str = "ordinal") -> DataFrame:
    """Add ``name``: the 1-based position of each row in its group by ``order_cols``.

    ``bucket`` must never decrease along ``order_cols`` (for example a hash prefix when
    ordering by the hash, or ``position div 1024`` when ordering by position).
    """
    b = df.withColumn("_bucket", bucket)
    local = b.withColumn("_local", F.row_number().over(
        Window.partitionBy(*group_cols, "_bucket").orderBy(*order_cols)))
    sizes = bucket_sizes(b, group_cols, "_bucket").drop("_bucket_rows")
    sizes = sizes.select(*[F.col(c).alias(f"_s_{c}") for c in group_cols],
                         F.col("_bucket").alias("_s_bucket"), "_bucket_offset")
    cond = reduce(lambda a, c: a & c,
                  [local[c].eqNullSafe(sizes[f"_s_{c}"]) for c in group_cols],
                  local["_bucket"] == sizes["_s_bucket"])
    out = local.join(sizes, cond, "inner")
    return (out.withColumn(name, (F.col("_bucket_offset") + F.col("_local")).cast("long"))
            .drop("_bucket", "_local", "_bucket_offset", "_s_bucket",
                  *[f"_s_{c}" for c in group_cols]))


def running_sums(df: DataFrame, group_cols: list[str], order_cols: list[str], bucket: Column,
                 sums: list[str]) -> DataFrame:
    """Replace each column of ``sums`` by its total over the group's rows up to this one, ties included.

    As in ``ordinal_within``, ``bucket`` must never decrease along ``order_cols``; only one
    bucket of a group is ever sorted in a task.
    """
    b = df.withColumn("_bucket", bucket)
    upto = Window.partitionBy(*group_cols, "_bucket").orderBy(*order_cols)
    earlier = Window.partitionBy(*group_cols).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    local = b.withColumns({c: F.sum(c).over(upto) for c in sums})
    before = b.groupBy(*group_cols, "_bucket").agg(*[F.sum(c).alias(c) for c in sums]).select(
        *[F.col(c).alias(f"_s_{c}") for c in [*group_cols, "_bucket"]],
        *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"_before_{c}") for c in sums])
    keys = [*group_cols, "_bucket"]
    out = local.join(before, reduce(lambda a, c: a & c, [local[c].eqNullSafe(before[f"_s_{c}"]) for c in keys]))
    return out.withColumns({c: F.col(c) + F.col(f"_before_{c}") for c in sums}).drop(
        "_bucket", *[f"_s_{c}" for c in keys], *[f"_before_{c}" for c in sums])
