"""Engineered model inputs, fitted on training rows only and applied to every row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundcast.functions.text import space_word_count
from fundcast.operators.profile import exact_quantiles, to_long


def group_status_stats(train: DataFrame, key: str) -> DataFrame:
    """Per non-NULL value of ``key``: class counts over rows with a loan amount, their
    total and the expired fraction (NULL when the total is 0)."""
    has_amount = F.col("loan_amount").isNotNull()
    stats = (train.where(F.col(key).isNotNull()).groupBy(key)
             .agg(F.count_if(has_amount & (F.col("label") == 1)).alias("expired_count"),
                  F.count_if(has_amount & (F.col("label") == 0)).alias("funded_count")))
    total = F.col("expired_count") + F.col("funded_count")
    return stats.select(F.col(key).alias("key_value"), "expired_count", "funded_count",
                        total.alias("total_loan_count"),
                        F.try_divide(F.col("expired_count").cast("double"), total)
                        .alias("percent_expired"))


def already_disbursed(df: DataFrame) -> DataFrame:
    return df.withColumn("already_disbursed", F.coalesce(
        F.col("posted_date") >= F.col("terms_disbursal_date"), F.lit(False)))


def percentage_women(df: DataFrame) -> DataFrame:
    f = F.col("f_borrower_count")
    return df.withColumn("percentage_women", F.when(
        f > 0, 100.0 * (f.cast("double") / F.col("borrower_count"))).otherwise(F.lit(0.0)))


def attach_group_rates(df: DataFrame, sector: DataFrame, activity: DataFrame,
                       country: DataFrame) -> DataFrame:
    """Target encodings from the training statistics; unseen or NULL keys give NULL."""
    s = sector.select(F.col("key_value").alias("_sk"),
                      F.col("percent_expired").alias("sector_percent_expired"))
    a = activity.select(F.col("key_value").alias("_ak"),
                        F.col("percent_expired").alias("activity_percent_expired"))
    c = country.select(F.col("key_value").alias("_ck"),
                       F.col("percent_expired").alias("country_percent_expired"),
                       F.col("total_loan_count").alias("country_total_loans"))
    out = df.join(s, df["sector"] == s["_sk"], "left")
    out = out.join(a, out["_activity_key"] == a["_ak"], "left")
    out = out.join(c, out["country"] == c["_ck"], "left")
    return out.drop("_sk", "_ak", "_ck")


GROUPINGS = ("sector", "activity", "country")


def engineer_features(df: DataFrame, train: DataFrame | None, tag_extremes: DataFrame,
                      activity_key: str = "activity", stats: dict[str, DataFrame] | None = None) -> DataFrame:
    """Add the nine engineered columns to ``df`` using statistics of ``train`` only.

    ``stats`` holds the ``group_status_stats`` of each grouping, if they are known already.

    ``activity_key`` names the column whose training rates become
    ``activity_percent_expired``; pass "sector" to reproduce encoding the sector twice.
    """
    stats = stats or {k: group_status_stats(train, k) for k in GROUPINGS}
    out = percentage_women(already_disbursed(df)).withColumn("_activity_key", F.col(activity_key))
    act = stats["sector"] if activity_key == "sector" else stats["activity"]
    # Rates are looked up on narrow rows; descriptions only ever move by loan id.
    keys = out.select("id", "sector", "_activity_key", "country")
    rates = attach_group_rates(keys, stats["sector"], act, stats["country"])
    out = out.drop("_activity_key").join(rates.drop("sector", "_activity_key", "country"), "id", "left")
    out = out.withColumn("description_word_count", space_word_count(F.col("description")))
    return out.join(tag_extremes, "id", "left")


def fit_medians(train: DataFrame, cols: list[str]) -> dict[str, float | None]:
    """Training median of each column (mean of the two middle values for an even count)."""
    long = to_long(train, [], cols).persist()
    rows = exact_quantiles(long, ["column_name"], [0.5]).select("column_name", "q0").collect()
    long.unpersist()
    found = {r["column_name"]: r["q0"] for r in rows}
    return {c: found.get(c) for c in cols}


def impute_medians(train: DataFrame, df: DataFrame, cols: list[str],
                   medians: dict[str, float | None] | None = None) -> DataFrame:
    """Replace NULLs in ``cols`` by their training medians; columns become DOUBLE.
    A column with no training value stays NULL."""
    medians = medians if medians is not None else fit_medians(train, cols)
    return df.withColumns({c: F.coalesce(F.col(c).cast("double"),
                                         F.lit(medians[c]).cast("double")) for c in cols})


def fit_standardizer(train: DataFrame, cols: list[str]) -> dict[str, tuple[float, float]]:
    """Training mean and population deviation per column (deviation 0 becomes 1)."""
    row = train.agg(*[F.avg(c).alias(f"mu_{c}") for c in cols],
                    *[F.stddev_pop(c).alias(f"sd_{c}") for c in cols]).first()
    out = {}
    for c in cols:
        sd = row[f"sd_{c}"]
        out[c] = (row[f"mu_{c}"], 1.0 if sd is None or sd == 0 else sd)
    return out


def standardize(train: DataFrame | None, df: DataFrame, cols: list[str], prefix: str = "z_",
                params: dict[str, tuple[float, float]] | None = None) -> DataFrame:
    """Add ``prefix + col``: (value - training mean) / training population deviation."""
    params = params if params is not None else fit_standardizer(train, cols)
    return df.withColumns({f"{prefix}{c}": (F.col(c).cast("double") - F.lit(params[c][0]))
                           / F.lit(params[c][1]) for c in cols})
