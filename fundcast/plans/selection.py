"""Cross-validated model selection for the logistic model: regularization strength and
recursive feature elimination.

All models of a step are fitted together, in a few passes over the standardized training rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundcast.operators import models
from fundcast.operators.logistic import FoldModel, fit_folds
from fundcast.plans.exploration import FOLDS
from fundcast.plans.modelling import ExpiryModels

C_VALUES = [10.0 ** e for e in range(-3, 5)]


def standardized_training(run: ExpiryModels) -> DataFrame:
    """Training rows of the stacked table with the 12 logistic inputs z-scored by training
    statistics, their fold, and label; written once, since every pass reads them."""
    cols = models.LOGISTIC_FEATURES
    train = run.stacked().where(F.col("split") == "train")
    z = models.standardized(train, train, cols).join(run.folds().select("id", "fold"), "id")
    return run._store("standardized_training", z.select("id", "label", "fold", *cols))


def _mean_score(fitted: list[FoldModel]) -> float | None:
    """The mean negative log loss over the folds that hold rows."""
    losses = [m.held_out_loss for m in fitted if m.held_out_loss is not None]
    return -float(sum(losses)) / len(losses) if losses else None


def regularization_sweep(spark: SparkSession, base_dir: str, cs: list[float] | None = None,
                         run: ExpiryModels | None = None) -> DataFrame:
    """Mean held-out negative log loss over the folds for each C."""
    cs, cols = cs or C_VALUES, models.LOGISTIC_FEATURES
    data = standardized_training(run or ExpiryModels(spark, base_dir))
    fitted = fit_folds(data, cols, [FoldModel(f, c, cols) for c in cs for f in range(FOLDS)])
    return spark.createDataFrame([(c, _mean_score([m for m in fitted if m.c == c])) for c in cs],
                                 "c double, mean_neg_log_loss double")


def feature_elimination(spark: SparkSession, base_dir: str, run: ExpiryModels | None = None) -> DataFrame:
    """Mean held-out negative log loss over the folds for 1 to 12 features.

    Inside each fold, the feature with the smallest absolute coefficient is dropped and the
    rest fitted again, starting from the coefficients found before.
    """
    cols = models.LOGISTIC_FEATURES
    data = standardized_training(run or ExpiryModels(spark, base_dir))
    fitted, rows = [FoldModel(f, 1.0, list(cols)) for f in range(FOLDS)], []
    for count in range(len(cols), 0, -1):
        fit_folds(data, cols, fitted)
        rows.append((count, _mean_score(fitted)))
        for model in fitted:
            size = dict(zip(cols, abs(model.coefficients)))
            model.columns.remove(min(model.columns, key=size.__getitem__))
    return spark.createDataFrame(rows[::-1], "feature_count int, mean_neg_log_loss double")
