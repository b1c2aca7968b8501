"""How well the learned classifiers predict loans they have not seen: by cross-validation on
the training loans, and by predicting each calendar year from the years before it."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundcast.operators import features, metrics, models
from fundcast.operators.features import fit_standardizer, standardize
from fundcast.plans import features as feats
from fundcast.plans import scoring
from fundcast.plans.exploration import FOLDS, labelled_view
from fundcast.plans.modelling import ExpiryModels
from fundcast.plans.neighbors import stored
from fundcast.session import work_folder

# A classifier's input columns, and how to fit it on training rows with these columns.
Classifier = tuple[list[str], Callable[[DataFrame, list[str]], object]]

SCALED = "scaled_"
BACKTEST_FEATURES = ["loan_amount", "latitude", "longitude", "borrower_count", "terms_repayment_term",
                     *feats.ENGINEERED]


def default_classifiers(run: ExpiryModels) -> dict[str, Classifier]:
    """The three second-level models of a modelling run, with its sizes."""
    return {
        "random_forest": (models.FOREST_FEATURES, lambda rows, cols: models.fit_forest(
            rows, cols, trees=run.trees, max_depth=run.forest_depth)),
        "gradient_boosting": (models.BOOSTING_FEATURES, lambda rows, cols: models.fit_boosting(
            rows, cols, iterations=run.boosting_rounds)),
        "logistic": ([SCALED + c for c in models.LOGISTIC_FEATURES], models.fit_logistic),
    }


def training_inputs(run: ExpiryModels) -> DataFrame:
    """Training rows with their fold, all model inputs, and z-scores of the logistic ones."""
    cols = models.LOGISTIC_FEATURES
    train = models.as_doubles(run.stacked().where(F.col("split") == "train"), cols)
    return standardize(None, train, cols, SCALED, fit_standardizer(train, cols)).join(
        run.folds().select("id", "fold"), "id")


def cross_validated_models(spark: SparkSession, base_dir: str, run: ExpiryModels | None = None,
                           classifiers: dict[str, Classifier] | None = None, threads: int = 4) -> DataFrame:
    """Log loss, its ratio to the base rate's, and AUC per classifier and fold, and over all folds.

    Each classifier (by default those of ``default_classifiers``) is fitted on the other folds
    and scores this one. The scores are written to ``<run.work>/cross_validated``, one row per
    model and training loan. The row over all folds has a NULL ``fold``.
    """
    run = run or ExpiryModels(spark, base_dir)
    classifiers = classifiers or default_classifiers(run)
    data = training_inputs(run).persist()
    data.count()
    folder = f"{run.work}/cross_validated"

    def score(task: tuple[str, int]) -> None:
        name, fold = task
        cols, fit = classifiers[name]
        held = data.where(F.col("fold") == fold)
        scores = models.positive_probability(fit(data.where(F.col("fold") != fold), cols), models.assemble(held, cols))
        scores.join(held.select("id", "label"), "id").write.mode("overwrite").parquet(
            f"{folder}/model={name}/fold={fold}")

    with ThreadPoolExecutor(threads) as pool:
        list(pool.map(score, [(name, fold) for name in classifiers for fold in range(FOLDS)]))
    data.unpersist()
    scored = spark.read.schema("id bigint, score double, label int, model string, fold int").parquet(folder)
    total = scored.withColumn("fold", F.lit(-1))
    both = scored.unionByName(total).withColumn("model", F.struct("model", "fold"))
    counts = both.groupBy("model").agg(F.count_if(F.col("label") == 1).alias("expired"))
    baseline = scoring.corrected_baseline(run.labelled())
    return metrics.log_loss(both).join(metrics.roc_auc(both), "model").join(counts, "model").select(
        "model.model", F.nullif("model.fold", F.lit(-1)).alias("fold"), F.col("rows").alias("scored_rows"),
        "expired", "log_loss", (F.col("log_loss") / F.lit(baseline)).alias("ratio"), "auc")


def known_before(view: DataFrame, year: int) -> DataFrame:
    """The loans posted in ``year`` as test rows, and those posted and due before it as training rows."""
    start = F.make_date(F.lit(year), F.lit(1), F.lit(1)).cast("timestamp_ntz")
    past = (F.col("posted_date") < start) & (F.col("planned_expiration_date") < start)
    split = F.when(F.year("posted_date") == year, "test").when(past, "train")
    return view.withColumn("split", split).where(F.col("split").isNotNull())


def backtest_scores(rows: DataFrame, boosting_rounds: int = 100) -> DataFrame:
    """(id, label, score) of the test rows, by boosted trees whose inputs and fit know only training rows.

    The inputs are written without the loans' texts, so that years fitted side by side need little memory.
    """
    frame = stored(feats.feature_frame(rows).select("id", "label", "split", *BACKTEST_FEATURES), "backtest-inputs")
    frame = features.impute_medians(frame.where(F.col("split") == "train"), frame, feats.IMPUTED).fillna(0.0)
    train, test = (frame.where(F.col("split") == s) for s in ("train", "test"))
    model = models.fit_boosting(train, BACKTEST_FEATURES, iterations=boosting_rounds)
    return models.positive_probability(model, models.assemble(test, BACKTEST_FEATURES)).join(
        test.select("id", "label"), "id")


def yearly_backtest(spark: SparkSession, base_dir: str, folder: str | None = None,
                    boosting_rounds: int = 100, threads: int = 4) -> DataFrame:
    """How well each year's expiries are predicted from loans that were over before it.

    One row per year with loans to score and both outcomes known before it. The scored rows are
    written to ``<folder>/scores`` (a fresh work folder by default). ``baseline`` is the log
    loss of predicting the known share of expired loans for every loan. ``threads`` years are
    fitted side by side, since a fit is a long chain of short steps.
    """
    folder = folder or work_folder(spark, "backtest")
    labelled_view(spark, base_dir).drop("split").write.mode("overwrite").parquet(f"{folder}/view")
    view = spark.read.parquet(f"{folder}/view")
    years = [r[0] for r in view.select(F.year("posted_date")).distinct().collect() if r[0] is not None]

    def fit_and_score(year: int) -> tuple[int, int, float] | None:
        rows = known_before(view, year)
        fit = rows.where(F.col("split") == "train").agg(F.count(F.lit(1)), F.coalesce(F.sum("label"), F.lit(0))).first()
        if not 0 < fit[1] < fit[0]:
            return None
        backtest_scores(rows, boosting_rounds).write.mode("overwrite").parquet(f"{folder}/scores/model={year}")
        return year, fit[0], fit[1] / fit[0]

    with ThreadPoolExecutor(threads) as pool:
        known = [found for found in pool.map(fit_and_score, sorted(years)) if found]
    fits = spark.createDataFrame(known, "model int, fit_rows bigint, share double")
    if not known:
        return fits.selectExpr("model as year", "fit_rows", "0L as scored_rows", "0L as expired",
                               "share as baseline", "share as log_loss", "share as auc")
    scored = spark.read.schema("id bigint, score double, label int, model int").parquet(f"{folder}/scores")
    constant = scored.drop("score").join(fits.select("model", F.col("share").alias("score")), "model")
    expired = scored.groupBy("model").agg(F.count_if(F.col("label") == 1).alias("expired"))
    return (fits.join(metrics.log_loss(scored), "model").join(expired, "model")
            .join(metrics.log_loss(constant).select("model", F.col("log_loss").alias("baseline")), "model")
            .join(metrics.roc_auc(scored), "model")
            .select(F.col("model").alias("year"), "fit_rows", F.col("rows").alias("scored_rows"), "expired",
                    "baseline", "log_loss", "auc"))
