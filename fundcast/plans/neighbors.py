"""Neighbour-based expiry scores on standardized amount and coordinates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundcast.operators import features, neighbors
from fundcast.operators.metrics import log_loss
from fundcast.plans.exploration import FOLDS, labelled_view
from fundcast.plans.features import KNN_COLUMNS
from fundcast.plans.scoring import training_folds
from fundcast.session import work_folder

K_FINAL = 98
K_SWEEP = list(range(70, 120, 2))


def knn_points(labelled: DataFrame) -> DataFrame:
    """(id, label, split, x, y, z): amount, latitude and longitude with NULLs replaced by
    training medians, then z-scored with training mean and population deviation."""
    train = labelled.where(F.col("split") == "train")
    medians = features.fit_medians(train, KNN_COLUMNS)
    filled = features.impute_medians(train, labelled, KNN_COLUMNS, medians)
    params = features.fit_standardizer(filled.where(F.col("split") == "train"), KNN_COLUMNS)
    z = features.standardize(None, filled, KNN_COLUMNS, params=params)
    return z.select("id", "label", "split", F.col("z_loan_amount").alias("x"),
                    F.col("z_latitude").alias("y"), F.col("z_longitude").alias("z"))


def _complete(df: DataFrame) -> DataFrame:
    return df.where(F.col("x").isNotNull() & F.col("y").isNotNull() & F.col("z").isNotNull())


def knn_scores_of(points: DataFrame, k: int = K_FINAL, slack: float = 1.0,
                  split: str | None = None) -> DataFrame:
    """(id, knn_pred) for every row, or those of one split; neighbours among all training rows."""
    pts = _complete(points)
    points = points.where(F.col("split") == split) if split else points
    queries = _complete(points).select(F.col("id").alias("qid"), F.lit(0).alias("group"), "x", "y", "z")
    train = pts.where(F.col("split") == "train").select(
        F.lit(0).alias("group"), F.col("id").alias("tid"), "label", "x", "y", "z")
    share = neighbors.neighbour_share(queries, train, k, slack=slack)
    return points.select("id").join(share.withColumnRenamed("qid", "id"), "id", "left")


def knn_out_of_fold(points: DataFrame, folds: DataFrame, k: int = K_FINAL, k_folds: int = FOLDS) -> DataFrame:
    """(id, fold, label, score): training rows scored from training rows of other folds."""
    pts = _complete(points.where(F.col("split") == "train")).join(folds.select("id", "fold"), "id")
    queries = pts.select(F.col("id").alias("qid"), F.col("fold").alias("group"), "x", "y", "z")
    train = neighbors.cross_fold_training(pts.withColumnRenamed("id", "tid"), k_folds)
    share = neighbors.neighbour_share(queries, train, k)
    return folds.select("id", "fold", "label").join(
        share.select(F.col("qid").alias("id"), F.col("knn_pred").alias("score")), "id", "left")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df``, written once to the shared work folder, since the search reads it several times."""
    path = work_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored_points(labelled: DataFrame) -> DataFrame:
    """The point table of all loans."""
    return stored(knn_points(labelled), "points")


def knn_expiry_scores(spark: SparkSession, base_dir: str, k: int = K_FINAL) -> DataFrame:
    return knn_scores_of(stored_points(labelled_view(spark, base_dir)), k)


def approx_knn_scores(spark: SparkSession, base_dir: str, k: int = K_FINAL) -> DataFrame:
    """Neighbour share where a block answer is accepted when its k-th distance is within
    twice the guaranteed radius, so the chosen neighbours are never more than twice as
    far as the exact k-th neighbour."""
    return knn_scores_of(stored_points(labelled_view(spark, base_dir)), k, slack=2.0)


def knn_k_sweep(spark: SparkSession, base_dir: str, ks: list[int] | None = None,
                best: int = 10) -> DataFrame:
    """Pooled out-of-fold log loss for each k; the ``best`` k with the lowest loss."""
    ks = ks or K_SWEEP
    labelled = labelled_view(spark, base_dir)
    folds = training_folds(labelled)
    pts = stored(_complete(knn_points(labelled).where(F.col("split") == "train")).join(
        folds.select("id", "fold"), "id"), "training-points")
    queries = pts.select(F.col("id").alias("qid"), F.col("fold").alias("group"), "label",
                         "x", "y", "z")
    train = neighbors.cross_fold_training(pts.withColumnRenamed("id", "tid"), FOLDS)
    preds = neighbors.share_by_k(queries, train, ks)
    losses = log_loss(preds.select(F.col("k").cast("string").alias("model"), "label",
                                   F.col("pred").alias("score")))
    from pyspark.sql import Window
    order = Window.orderBy("log_loss", "k")
    ranked = losses.select(F.col("model").cast("int").alias("k"), "log_loss")
    return (ranked.orderBy("log_loss", "k").limit(best)
            .withColumn("rank", F.row_number().over(order).cast("int"))
            .select("rank", "k", "log_loss"))
