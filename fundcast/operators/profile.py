"""Numeric profiles: summaries, exact and approximate quantiles, histograms, densities.

Exact quantiles are found without sorting a column: a mergeable quantile sketch gives
limits around each of them, and only the values between these limits are compared.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SKETCH_ACCURACY = 10_000


def to_long(df: DataFrame, keys: list[str], cols: list[str], name: str = "column_name") -> DataFrame:
    """Unpivot numeric ``cols`` into (keys..., column_name, value) rows, NULLs dropped."""
    pieces = ", ".join(f"'{c}', CAST(`{c}` AS DOUBLE)" for c in cols)
    return (df.selectExpr(*[f"`{k}`" for k in keys],
                          f"stack({len(cols)}, {pieces}) AS ({name}, value)")
            .where(F.col("value").isNotNull()))


def exact_quantiles(long: DataFrame, keys: list[str], probs: list[float],
                    accuracy: int = SKETCH_ACCURACY) -> DataFrame:
    """Per group of ``keys``: ``n`` and ``q<i>`` for each probability, interpolated
    linearly between order statistics at position p * (n - 1) (the usual definition).

    ``long`` has the key columns and a non-NULL double ``value``. Groups are few: columns,
    classes, countries. A quantile sketch, whose ranks are off by at most n / accuracy, gives
    limits around each quantile. Rows below them are only counted; just the distinct values
    between them, about 6 n / accuracy of n rows, are shuffled and sorted.
    """
    margin = 3 / accuracy
    limits = [min(max(p + side, 0.0), 1.0) for p in probs for side in (-margin, margin)]
    sketch = long.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"),
                                     F.percentile_approx("value", limits, accuracy).alias("_limits"))
    # In small groups the margin may be less than a row, so all of their values are compared.
    whole = F.col("n") <= 4 * accuracy
    targets = F.array(*[F.struct(
        F.lit(i).alias("qi"), (F.lit(float(p)) * (F.col("n") - 1)).alias("at"),
        F.when(~whole, F.col("_limits")[2 * i]).alias("low"),
        F.when(~whole, F.col("_limits")[2 * i + 1]).alias("high")) for i, p in enumerate(probs)])
    sketch = sketch.select(*[F.col(k).alias(f"_s_{k}") for k in keys], "n", targets.alias("_targets"))
    same = reduce(lambda a, b: a & b, [long[k].eqNullSafe(sketch[f"_s_{k}"]) for k in keys])
    near = long.join(F.broadcast(sketch), same).select(*keys, "value", F.explode("_targets").alias("t")).where(
        F.col("t.high").isNull() | (F.col("value") <= F.col("t.high")))
    # All values below the lower limit fall together as one NULL, which sorts first.
    counts = near.groupBy(*keys, "t.qi", "t.at", F.when(
        F.col("t.low").isNull() | (F.col("value") >= F.col("t.low")), F.col("value")).alias("value")).agg(
            F.count(F.lit(1)).alias("_c"))
    upto = F.sum("_c").over(Window.partitionBy(*keys, "qi", "at").orderBy(F.asc_nulls_first("value")))
    ranked = counts.withColumn("_upto", upto)

    def order_statistic(position: Column) -> Column:
        return F.min_by("value", F.when(F.col("_upto") > position, F.col("_upto")))

    lower, part = F.floor("at"), F.col("at") - F.floor("at")
    found = ranked.groupBy(*keys, "qi", "at").agg(order_statistic(lower).alias("_low"),
                                                  order_statistic(F.ceil("at")).alias("_high"))
    missed = F.col("_low").isNull() | F.col("_high").isNull()
    value = F.when(missed, F.raise_error(F.lit("a quantile lies outside the limits of its sketch")).cast("double")) \
        .otherwise(F.col("_low") + part * (F.col("_high") - F.col("_low")))
    wide = found.withColumn("q", value).groupBy(*[F.col(k).alias(f"_w_{k}") for k in keys]).agg(
        *[F.max(F.when(F.col("qi") == i, F.col("q"))).alias(f"q{i}") for i in range(len(probs))])
    return sketch.join(wide, reduce(lambda a, b: a & b, [F.col(f"_s_{k}").eqNullSafe(F.col(f"_w_{k}")) for k in keys]),
                       "left").select(*[F.col(f"_s_{k}").alias(k) for k in keys], "n",
                                      *[f"q{i}" for i in range(len(probs))])


def describe_numeric(df: DataFrame, cols: list[str]) -> DataFrame:
    """count, mean, sample deviation, min, quartiles and max of each column (NULLs ignored)."""
    long = to_long(df, [], cols).persist()
    basic = long.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("n"), F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("stddev"), F.min("value").alias("min"),
        F.max("value").alias("max"))
    quart = exact_quantiles(long, ["column_name"], [0.25, 0.5, 0.75]).drop("n")
    names = long.sparkSession.createDataFrame([(c,) for c in cols], "column_name string")
    out = names.join(basic, "column_name", "left").join(quart, "column_name", "left")
    return out.select("column_name", F.coalesce(F.col("n"), F.lit(0)).alias("n"), "mean",
                      F.when(F.col("n") >= 2, F.col("stddev")).alias("stddev"), "min",
                      F.col("q0").alias("q25"), F.col("q1").alias("q50"), F.col("q2").alias("q75"),
                      "max")


def approx_quartiles(df: DataFrame, cols: list[str], accuracy: int = 10000) -> DataFrame:
    """Exact count and sketch quartiles (rank error at most n / accuracy) per column."""
    long = to_long(df, [], cols)
    found = long.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("value", [0.25, 0.5, 0.75], accuracy).alias("q"))
    names = df.sparkSession.createDataFrame([(c,) for c in cols], "column_name string")
    return names.join(found, "column_name", "left").select(
        "column_name", F.coalesce("n", F.lit(0).cast("long")).alias("n"), F.col("q")[0].alias("q25"), F.col("q")[1].alias("q50"),
        F.col("q")[2].alias("q75"))


def bin_index(value: Column, lo: float, hi: float, bins: int) -> Column:
    """Equal-width bin of ``value`` on [lo, hi]; the last bin is closed; NULL outside."""
    w = (hi - lo) / bins
    b0 = F.floor((value - F.lit(lo)) / F.lit(w))
    b = (F.when(value < F.lit(lo) + b0 * F.lit(w), b0 - 1)
         .when(value >= F.lit(lo) + (b0 + 1) * F.lit(w), b0 + 1).otherwise(b0))
    inside = value.isNotNull() & (value >= lo) & (value <= hi)
    return F.when(inside, F.least(b, F.lit(bins - 1))).cast("int")


def histogram_by_class(df: DataFrame, feature: str, lo: float, hi: float, bins: int,
                       labels: tuple[int, ...] = (0, 1)) -> DataFrame:
    """Counts per label and bin, empty bins included (the grid is a generated range)."""
    spark = df.sparkSession
    counts = (df.select("label", bin_index(F.col(feature).cast("double"), lo, hi, bins).alias("bin"))
              .where(F.col("bin").isNotNull())
              .groupBy("label", "bin").agg(F.count(F.lit(1)).alias("row_count")))
    grid = spark.range(len(labels) * bins).select(
        F.element_at(F.array(*[F.lit(x) for x in labels]),
                     (F.floor(F.col("id") / bins) + 1).cast("int")).cast("int").alias("label"),
        (F.col("id") % bins).cast("int").alias("bin"))
    w = (hi - lo) / bins
    return (grid.join(counts, ["label", "bin"], "left")
            .select(F.lit(feature).alias("feature"), "label", "bin",
                    (F.lit(lo) + F.col("bin") * F.lit(w)).alias("bin_lo"),
                    (F.lit(lo) + (F.col("bin") + 1) * F.lit(w)).alias("bin_hi"),
                    F.coalesce(F.col("row_count"), F.lit(0)).cast("long").alias("row_count")))


def expiry_rate_by_bin(df: DataFrame, feature: str, lo: float, hi: float, bins: int = 10) -> DataFrame:
    """Per bin: centre, rows and share of label 1 (NULL for an empty bin)."""
    spark = df.sparkSession
    counts = (df.select("label", bin_index(F.col(feature).cast("double"), lo, hi, bins).alias("bin"))
              .where(F.col("bin").isNotNull())
              .groupBy("bin").agg(F.count(F.lit(1)).alias("row_count"),
                                  F.sum("label").alias("expired")))
    w = (hi - lo) / bins
    grid = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    return (grid.join(counts, "bin", "left")
            .select(F.lit(feature).alias("feature"), "bin",
                    (F.lit(lo) + (F.col("bin") + 0.5) * F.lit(w)).alias("bin_center"),
                    F.coalesce(F.col("row_count"), F.lit(0)).cast("long").alias("row_count"),
                    F.try_divide(F.col("expired").cast("double"), F.col("row_count"))
                    .alias("expired_share")))


def expiry_rate_trend(binned: DataFrame) -> DataFrame:
    """Unweighted least-squares line through the non-empty bins of each feature."""
    ok = binned.where(F.col("expired_share").isNotNull())
    return ok.groupBy("feature").agg(
        F.count(F.lit(1)).alias("points"),
        F.regr_slope("expired_share", "bin_center").alias("slope"),
        F.regr_intercept("expired_share", "bin_center").alias("intercept"))


def kernel_density(df: DataFrame, keys: list[str], value: str, points: int = 100) -> DataFrame:
    """Gaussian kernel density of ``value`` per group at ``points`` even grid points from
    the group's min to max, Scott bandwidth sd * n^(-1/5); groups with n < 2 or no spread
    give no rows. Values are counted first, so repeated values cost one row each."""
    vals = df.where(F.col(value).isNotNull()).select(*keys, F.col(value).cast("double").alias("v"))
    stats = vals.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"), F.min("v").alias("_lo"),
                                    F.max("v").alias("_hi"), F.stddev_samp("v").alias("_sd"))
    stats = stats.where((F.col("_n") >= 2) & (F.col("_sd") > 0)).withColumn(
        "_bw", F.col("_sd") * F.pow(F.col("_n").cast("double"), F.lit(-0.2)))
    grid = stats.select(*keys, "_n", "_bw", F.posexplode(F.sequence(F.lit(0), F.lit(points - 1)))
                        .alias("point", "_k"), "_lo", "_hi").withColumn(
        "x", F.col("_lo") + (F.col("_hi") - F.col("_lo")) * F.col("point") / F.lit(points - 1))
    counts = vals.groupBy(*keys, "v").agg(F.count(F.lit(1)).alias("_c"))
    z = (F.col("x") - F.col("v")) / F.col("_bw")
    contrib = F.col("_c") * F.exp(-0.5 * z * z)
    dens = (grid.join(counts, keys).groupBy(*keys, "point", "x", "_n", "_bw")
            .agg(F.sum(contrib).alias("_s")))
    return dens.select(*keys, F.col("point").cast("int").alias("point"), "x",
                       (F.col("_s") / (F.col("_n") * F.col("_bw") * math.sqrt(2 * math.pi)))
                       .alias("density"))
