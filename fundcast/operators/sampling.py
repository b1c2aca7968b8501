"""Labels, seeded class-preserving splits and folds, and slices of the training rows.

Rows are ordered inside each class by the MD5 of a seeded text key, so membership
depends only on the seed and the loan id: never on row order, partitioning or which
other rows are present in the same task. Ranks come from bucket sizes (the first
three hex digits of the hash), so no class is sorted in a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundcast.operators.ranking import bucket_sizes, ordinal_within

HASH_BUCKET_DIGITS = 3


def label_loans(df: DataFrame, positive: str = "expired") -> DataFrame:
    """``label`` is 1 when status equals ``positive``, else 0."""
    return df.withColumn("label", F.when(F.col("status") == positive, 1).otherwise(0).cast("int"))


def seeded_hash(id_col: Column, seed: int, salt: str = "") -> Column:
    """Lower-case hex MD5 of ``seed || salt || ':' || id`` (salt '' for the split)."""
    return F.md5(F.concat(F.lit(f"{seed}{salt}:"), id_col.cast("string")))


def stratified_split(df: DataFrame, test_fraction: float = 0.25, seed: int = 55,
                     label_col: str = "label", id_col: str = "id") -> DataFrame:
    """Add ``split``: within each label the first round(test_fraction * n) rows by
    (hash, id), halves rounding up, are 'test' and the rest 'train'.

    The last test row of each label is found from ids and labels alone, by bucket sizes and an
    exact rank inside one bucket. Every row is then compared with it, so wide rows are read once
    and never sorted. Rows with the same id stay together.
    """
    h = seeded_hash(F.col(id_col), seed)
    keys = df.select(F.col(label_col).alias("_label"), F.col(id_col).alias("_last_id"), h.alias("_last_h"))
    keys = keys.withColumn("_bucket", F.substring("_last_h", 1, HASH_BUCKET_DIGITS))
    sizes = bucket_sizes(keys, ["_label"], "_bucket").withColumn(
        "_n", F.sum("_bucket_rows").over(Window.partitionBy("_label")))
    place = F.floor(F.lit(float(test_fraction)) * F.col("_n") + 0.5) - F.col("_bucket_offset")
    holding = sizes.withColumn("_place", place).where(
        (F.col("_place") > 0) & (F.col("_place") <= F.col("_bucket_rows"))).select("_label", "_bucket", "_place")
    local = F.row_number().over(Window.partitionBy("_label").orderBy("_last_h", "_last_id"))
    last = (keys.join(F.broadcast(holding), ["_label", "_bucket"]).withColumn("_local", local)
            .where(F.col("_local") == F.col("_place")).select("_label", "_last_h", "_last_id"))
    known = df.withColumn("_h", h).where(F.col("_h").isNotNull() & F.col(label_col).isNotNull())
    in_test = F.struct("_h", id_col) <= F.struct(F.col("_last_h").alias("_h"), F.col("_last_id").alias(id_col))
    return (known.join(F.broadcast(last), F.col(label_col) == F.col("_label"), "left")
            .withColumn("split", F.when(F.col("_last_h").isNotNull() & in_test, "test").otherwise("train"))
            .drop("_h", "_label", "_last_h", "_last_id"))


def stratified_folds(df: DataFrame, k: int = 5, seed: int = 55, label_col: str = "label",
                     id_col: str = "id") -> DataFrame:
    """Add ``fold``: (rank - 1) mod k, rank by (hash of seed:fold:id, id) within label."""
    h = seeded_hash(F.col(id_col), seed, ":fold")
    ranked = ordinal_within(df.withColumn("_h", h), [label_col], ["_h", id_col],
                            F.substring("_h", 1, HASH_BUCKET_DIGITS), "_rank")
    return ranked.withColumn("fold", ((F.col("_rank") - 1) % k).cast("int")).drop("_h", "_rank")


def class_balance(df: DataFrame) -> DataFrame:
    """Rows and percent expired per split."""
    return df.groupBy("split").agg(F.count(F.lit(1)).alias("row_count"),
                                   (100.0 * F.avg("label")).alias("percent_expired"))


def select_segment(df: DataFrame, label: int | None = None, countries: list[str] | None = None,
                   not_null: tuple[str, ...] | list[str] = ()) -> DataFrame:
    """Rows of one class, of the listed countries, with the listed columns present."""
    out = df
    if label is not None:
        out = out.where(F.col("label") == int(label))
    if countries is not None:
        out = out.where(F.col("country").isin(list(countries)))
    for c in not_null:
        out = out.where(F.col(c).isNotNull())
    return out


OUTLIER_LIMITS = {"loan_amount": 10000, "terms_repayment_term": 100}


def flag_outliers(df: DataFrame, limits: dict[str, int] | None = None, drop: bool = False) -> DataFrame:
    """Add ``<col>_outlier`` flags (value strictly above its limit; NULL is not an outlier),
    or remove flagged rows when ``drop`` is set."""
    limits = limits or OUTLIER_LIMITS
    out = df
    for c, lim in limits.items():
        out = out.withColumn(f"{c}_outlier", F.coalesce(F.col(c) > lim, F.lit(False)))
    if drop:
        for c in limits:
            out = out.where(~F.col(f"{c}_outlier"))
        out = out.drop(*[f"{c}_outlier" for c in limits])
    return out


def outlier_counts(df: DataFrame, limits: dict[str, int] | None = None) -> DataFrame:
    """One row per rule: its limit, the rows above it and the rows examined (one pass)."""
    limits = limits or OUTLIER_LIMITS
    aggs = [F.count(F.lit(1)).alias("rows")] + [
        F.count_if(F.coalesce(F.col(c) > lim, F.lit(False))).alias(f"f{i}")
        for i, (c, lim) in enumerate(limits.items())]
    counts = df.agg(*aggs)
    pieces = ", ".join(f"'{c}', CAST({lim} AS BIGINT), f{i}"
                       for i, (c, lim) in enumerate(limits.items()))
    return counts.selectExpr(
        f"stack({len(limits)}, {pieces}) AS (column_name, limit_value, flagged)", "rows")
