"""Lenders who may want to fund an open loan, judged by whom they funded loans with before."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundcast.operators.bayes import exact_sum

LONG_LIST = 10_000


def lender_likeness(pairs: DataFrame, wanted: DataFrame) -> DataFrame:
    """(near, lender_id, likeness) of every lender who shares a loan with one of ``wanted`` (lender_id).

    ``pairs`` has distinct (loan_id, lender_id) rows. The likeness is the cosine of both lenders'
    sets of loans. Lenders only meet within a loan, whose number of lenders its amount limits.
    """
    sizes = pairs.groupBy("lender_id").agg(F.count(F.lit(1)).alias("n"))
    near = pairs.join(wanted, "lender_id", "left_semi").withColumnRenamed("lender_id", "near")
    shared = near.join(pairs, "loan_id").groupBy("near", "lender_id").agg(F.count(F.lit(1)).alias("both"))
    return (shared.join(sizes, "lender_id").withColumnRenamed("n", "_n")
            .join(sizes.select(F.col("lender_id").alias("near"), "n"), "near")
            .select("near", "lender_id", (F.col("both") / F.sqrt(F.col("n").cast("double") * F.col("_n"))).alias("likeness")))


def suggest_lenders(pairs: DataFrame, current: DataFrame, k: int = 10, long_list: int = LONG_LIST) -> DataFrame:
    """(loan_id, rank, lender_id, score): the ``k`` lenders most like those that each loan has already.

    ``current`` has distinct (loan_id, lender_id) rows of the open loans. A lender's score is the
    sum of the likenesses to a loan's lenders. Lenders who are like more than ``long_list``
    others (one that matches most loans is like almost all) would give every loan a row for
    almost every lender. Their part is summed once per set of such lenders instead. A loan
    takes from its set's list only the best, which are all that can still reach its first
    ``k``, and looks up the part of those it found otherwise, so the result stays exact.
    """
    likeness = lender_likeness(pairs, current.select("lender_id").distinct()).checkpoint()
    long = likeness.groupBy("near").count().where(F.col("count") > long_list).select("near")
    now = current.withColumnRenamed("lender_id", "near")
    short_part = (now.join(likeness.join(long, "near", "left_anti"), "near")
                  .groupBy("loan_id", "lender_id").agg(exact_sum(F.col("likeness")).alias("short")))

    circles = now.join(long, "near", "left_semi").groupBy("loan_id").agg(
        F.sort_array(F.collect_list("near")).alias("circle"))
    circle_part = (circles.select("circle").distinct().select("circle", F.explode("circle").alias("near"))
                   .join(likeness, "near").groupBy("circle", "lender_id")
                   .agg(exact_sum(F.col("likeness")).alias("long"))).checkpoint()
    most = current.groupBy("loan_id").count().agg(F.max("count")).first()[0] or 0
    best = _first(circle_part, "circle", "long", k + most)

    found = (short_part.join(circles, "loan_id", "left").join(circle_part, ["circle", "lender_id"], "left")
             .select("loan_id", "lender_id", (F.col("short") + F.coalesce("long", F.lit(0.0))).alias("score")))
    listed = circles.join(best, "circle").select("loan_id", "lender_id", F.col("long").alias("score"))
    scores = found.unionByName(listed).groupBy("loan_id", "lender_id").agg(F.max("score").alias("score"))
    others = scores.join(current, ["loan_id", "lender_id"], "left_anti")
    return _first(others.withColumn("score", F.round("score", 9)).where(F.col("score") > 0), "loan_id", "score", k).select(
        "loan_id", "rank", "lender_id", "score")


def _first(df: DataFrame, group: str, score: str, k: int) -> DataFrame:
    """The first ``k`` lenders of each group by rounded score, then id; each task drops the rest before the shuffle."""
    order = Window.partitionBy(group).orderBy(F.desc(F.round(score, 9)), "lender_id")
    return df.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
