"""Evaluation of a scored table (id, model, label, score).

Rank-based metrics need, for every distinct score, how many rows of each class score
lower. Scores are first counted per (model, score), which collapses ties and hot
values; the distinct scores are then cut into equal-width buckets, bucket totals give
each bucket's offset, and only one bucket is ordered per task.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SCORE_BUCKETS = 4096


def score_counts(scored: DataFrame) -> DataFrame:
    """(model, score, pos, neg) per distinct score."""
    return scored.groupBy("model", "score").agg(
        F.count_if(F.col("label") == 1).alias("pos"), F.count_if(F.col("label") == 0).alias("neg"))


def with_lower_counts(counts: DataFrame, buckets: int = SCORE_BUCKETS) -> DataFrame:
    """Add ``pos_below`` and ``neg_below``: rows of each class scoring strictly lower,
    and the model's class totals ``P`` and ``N``."""
    b = counts.withColumn("_b", F.least(F.greatest(F.floor(F.col("score") * buckets),
                                                   F.lit(0)), F.lit(buckets - 1)))
    sizes = b.groupBy("model", "_b").agg(F.sum("pos").alias("_bp"), F.sum("neg").alias("_bn"))
    earlier = Window.partitionBy("model").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    every = Window.partitionBy("model")
    sizes = sizes.select("model", "_b",
                         F.coalesce(F.sum("_bp").over(earlier), F.lit(0)).alias("_op"),
                         F.coalesce(F.sum("_bn").over(earlier), F.lit(0)).alias("_on"),
                         F.sum("_bp").over(every).alias("P"), F.sum("_bn").over(every).alias("N"))
    inside = Window.partitionBy("model", "_b").orderBy("score").rowsBetween(
        Window.unboundedPreceding, -1)
    local = b.select("model", "score", "pos", "neg", "_b",
                     F.coalesce(F.sum("pos").over(inside), F.lit(0)).alias("_lp"),
                     F.coalesce(F.sum("neg").over(inside), F.lit(0)).alias("_ln"))
    return local.join(sizes, ["model", "_b"]).select(
        "model", "score", "pos", "neg", (F.col("_op") + F.col("_lp")).alias("pos_below"),
        (F.col("_on") + F.col("_ln")).alias("neg_below"), "P", "N")


def roc_auc(scored: DataFrame) -> DataFrame:
    """Exact AUC per model, ties counting half; NULL when a class is absent."""
    c = with_lower_counts(score_counts(scored))
    per = c.groupBy("model").agg(
        F.sum(F.col("pos").cast("double") * (F.col("neg_below") + 0.5 * F.col("neg"))).alias("_u"),
        F.first("P").alias("P"), F.first("N").alias("N"))
    return per.select("model", F.when((F.col("P") > 0) & (F.col("N") > 0),
                                      F.col("_u") / F.col("P").cast("double") / F.col("N")).alias("auc"))


def approx_roc_auc(scored: DataFrame, bins: int = 1000) -> DataFrame:
    """AUC from a histogram of scores in ``bins`` equal bins on [0, 1]: scores in one bin
    count as tied. Error is at most half the share of pairs split inside a bin."""
    binned = scored.select("model", "label", F.least(F.greatest(
        F.floor(F.col("score") * bins), F.lit(0)), F.lit(bins - 1)).cast("double").alias("score"))
    return roc_auc(binned)


def roc_curve(scored: DataFrame) -> DataFrame:
    """Per model with both classes: (inf, 0, 0), then one point per distinct score."""
    c = with_lower_counts(score_counts(scored)).where((F.col("P") > 0) & (F.col("N") > 0))
    pts = c.select("model", F.col("score").alias("threshold"),
                   ((F.col("N") - F.col("neg_below")) / F.col("N")).alias("fpr"),
                   ((F.col("P") - F.col("pos_below")) / F.col("P")).alias("tpr"))
    start = c.select("model").distinct().select(
        "model", F.lit(float("inf")).alias("threshold"), F.lit(0.0).alias("fpr"),
        F.lit(0.0).alias("tpr"))
    return start.unionByName(pts)


def log_loss(scored: DataFrame, eps: float = 1e-15) -> DataFrame:
    """Mean cross-entropy per model with scores clipped to [eps, 1 - eps]."""
    p = F.least(F.greatest(F.col("score"), F.lit(eps)), F.lit(1 - eps))
    loss = -(F.col("label") * F.log(p) + (1 - F.col("label")) * F.log(1 - p))
    return scored.groupBy("model").agg(F.count(F.lit(1)).alias("rows"),
                                       F.avg(loss).alias("log_loss"))


def threshold_curves(scored: DataFrame) -> DataFrame:
    """Precision, recall and accuracy at each distinct score rounded to 2 places.

    A row is positive at threshold i/100 when its raw score >= i/100, i.e. when its
    bucket (the largest i with i/100 <= score) is at least i. Counting rows per bucket
    leaves at most 102 rows per model, which are then summed from the top.
    """
    r = F.rint(F.col("score") * 100)
    bucket = F.when(F.col("score") < r / 100, r - 1).otherwise(r)
    per = scored.groupBy("model", bucket.cast("int").alias("b")).agg(
        F.count_if(F.col("label") == 1).alias("p"), F.count_if(F.col("label") == 0).alias("n"))
    rounded = scored.select("model", r.cast("int").alias("t")).distinct()
    top = Window.partitionBy("model").orderBy(F.desc("b")).rowsBetween(Window.unboundedPreceding, 0)
    every = Window.partitionBy("model")
    cum = per.select("model", "b", F.sum("p").over(top).alias("tp_at"),
                     F.sum("n").over(top).alias("fp_at"), F.sum("p").over(every).alias("P"),
                     F.sum("n").over(every).alias("N"))
    # For threshold t the counts are those of the lowest bucket at or above t.
    first_at = Window.partitionBy("model", "t").orderBy("b")
    joined = rounded.join(cum, "model").where(F.col("b") >= F.col("t")).withColumn(
        "_rn", F.row_number().over(first_at)).where(F.col("_rn") == 1)
    totals = per.groupBy("model").agg(F.sum("p").alias("_P"), F.sum("n").alias("_N"))
    out = rounded.join(joined.select("model", "t", "tp_at", "fp_at"), ["model", "t"], "left") \
        .join(totals, "model")
    tp = F.coalesce(F.col("tp_at"), F.lit(0))
    fp = F.coalesce(F.col("fp_at"), F.lit(0))
    fn = F.col("_P") - tp
    tn = F.col("_N") - fp
    return out.select(
        "model", (F.col("t") / 100.0).alias("threshold"), tp.alias("tp"), fp.alias("fp"),
        fn.alias("fn"), tn.alias("tn"),
        F.when(tp + fp > 0, tp / (tp + fp)).alias("precision"),
        F.when(F.col("_P") > 0, tp / F.col("_P")).alias("recall"),
        ((tp + tn) / (F.col("_P") + F.col("_N"))).alias("accuracy"))


def confusion_matrix(scored: DataFrame, threshold: float = 0.1) -> DataFrame:
    """tp, fn, fp, tn per model; positive means score strictly above ``threshold``."""
    pos = F.col("score") > threshold
    lab = F.col("label") == 1
    return scored.groupBy("model").agg(
        F.count_if(pos & lab).alias("tp"), F.count_if(~pos & lab).alias("fn"),
        F.count_if(pos & ~lab).alias("fp"), F.count_if(~pos & ~lab).alias("tn"))


def baseline_log_loss(train_labels: DataFrame) -> DataFrame:
    """Training positive rate p; the entropy -(p ln p + (1-p) ln(1-p)) and the formula
    -(p ln p + p ln(1-p)) that weights both terms by p."""
    p = F.col("positive_rate")
    inner = F.when((p > 0) & (p < 1), p)
    return train_labels.agg(F.avg(F.col("label").cast("double")).alias("positive_rate")).select(
        "positive_rate",
        (-(inner * F.log(inner) + (1 - inner) * F.log(1 - inner))).alias("corrected"),
        (-(inner * F.log(inner) + inner * F.log(1 - inner))).alias("as_coded"))


def compare_models(scored: DataFrame, baseline: float | None) -> DataFrame:
    """Per model: log loss, its ratio to ``baseline`` and AUC; plus a 'baseline' row.

    Without a baseline (the training loans have one label only), ratios are NULL.
    """
    ll = log_loss(scored).join(roc_auc(scored), "model")
    spark = scored.sparkSession
    base = spark.createDataFrame([("baseline", baseline, 1.0, None)],
                                 "model string, log_loss double, ratio double, auc double")
    models = ll.select("model", "log_loss", (F.col("log_loss") / F.lit(baseline).cast("double")).alias("ratio"),
                       "auc")
    return models.unionByName(base)


def geometric_mean(a: DataFrame, b: DataFrame) -> DataFrame:
    """sqrt(a.score * b.score) for ids present in both (id, score) tables."""
    x = a.select("id", F.col("score").alias("_a"))
    y = b.select("id", F.col("score").alias("_b"))
    return x.join(y, "id").select("id", F.sqrt(F.col("_a") * F.col("_b")).alias("score"))


def top_scored(df: DataFrame, score: str, k: int, skip: int = 0) -> DataFrame:
    """The rows ranked skip+1 .. skip+k by ``score`` descending, ties by id."""
    return df.orderBy(F.desc(score), F.asc("id")).offset(skip).limit(k)
