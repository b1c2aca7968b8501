"""How far the inputs of a model have moved between two groups of loans."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundcast.operators.ranking import running_sums

BUCKETS = 256  # ranges of a number's values that are sorted apart


def input_drift(train: DataFrame, current: DataFrame, numbers: list[str], texts: list[str]) -> DataFrame:
    """One row per input: missing shares, the shift between both groups, and the share of unseen values.

    The shift is the Kolmogorov-Smirnov distance for numbers and the total variation distance
    for texts. Rows are counted per value before anything else, so common values cost nothing,
    and the counts are checkpointed, since limits, totals and sums all read them.
    """
    def values(df: DataFrame, group: str) -> DataFrame:
        cells = [F.struct(F.lit(c).alias("input"), F.col(c).cast("double").alias("number"),
                          F.lit(None).cast("string").alias("text")) for c in numbers]
        cells += [F.struct(F.lit(c).alias("input"), F.lit(None).cast("double").alias("number"),
                           F.col(c).alias("text")) for c in texts]
        return df.select(F.lit(group).alias("group"), F.inline(F.array(*cells)))

    counts = values(train, "old").unionByName(values(current, "new")).groupBy("input", "number", "text").agg(
        *[F.count_if(F.col("group") == g).alias(g) for g in ("old", "new")]).checkpoint()

    present = F.col("number").isNotNull() | F.col("text").isNotNull()
    grid = [i / BUCKETS for i in range(1, BUCKETS)]
    totals = counts.groupBy("input").agg(
        *[F.sum(g).alias(f"{g}_rows") for g in ("old", "new")],
        *[F.coalesce(F.sum(F.when(present, F.col(g))), F.lit(0)).alias(f"{g}_n") for g in ("old", "new")],
        F.min(F.when(F.col("old") > 0, F.col("number"))).alias("low"),
        F.max(F.when(F.col("old") > 0, F.col("number"))).alias("high"),
        F.percentile_approx("number", grid, 10 * BUCKETS).alias("bounds"))

    def gap(old: str, new: str):
        return F.abs(F.try_divide(F.col(old), F.col("old_n")) - F.try_divide(F.col(new), F.col("new_n")))

    known = counts.where(present).join(F.broadcast(totals), "input")
    numeric = known.where(F.col("number").isNotNull())
    upto = running_sums(numeric.withColumns({"old_upto": F.col("old"), "new_upto": F.col("new")}), ["input"], ["number"],
                        F.size(F.filter("bounds", lambda b: b < F.col("number"))), ["old_upto", "new_upto"])
    inside = F.coalesce(F.col("number").between(F.col("low"), F.col("high")), F.lit(False))
    found = upto.groupBy("input").agg(F.max(gap("old_upto", "new_upto")).alias("shift"),
                                      F.sum(F.when(~inside, F.col("new")).otherwise(0)).alias("unseen"))
    found = found.unionByName(known.where(F.col("text").isNotNull()).groupBy("input").agg(
        (F.sum(gap("old", "new")) / 2).alias("shift"),
        F.sum(F.when(F.col("old") == 0, F.col("new")).otherwise(0)).alias("unseen")))
    inputs = train.sparkSession.createDataFrame([(c,) for c in [*numbers, *texts]], "input string")
    return inputs.join(totals, "input", "left").join(found, "input", "left").select(
        "input", *[(1 - F.try_divide(F.col(f"{g}_n"), F.col(f"{g}_rows"))).alias(name)
                   for g, name in (("old", "train_missing"), ("new", "open_missing"))],
        "shift", F.try_divide(F.col("unseen"), F.col("new_n")).alias("unseen_share"))
