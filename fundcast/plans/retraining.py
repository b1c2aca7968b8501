"""Learning the expiry model anew after a load, without ever losing the one in use.

A *model home* is a folder with one sub-folder per training run and a table ``in_use`` of the
models kept so far. A run appends its choice there as its last step, so a run that stops
half-way changes nothing.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundcast.operators import features, metrics, models
from fundcast.operators.sampling import label_loans, stratified_split
from fundcast.operators.scorer import ExpiryScorer
from fundcast.operators.view import loan_view
from fundcast.plans import features as feats
from fundcast.plans.exploration import SEED, TEST_FRACTION
from fundcast.plans.ingest import loaded_store
from fundcast.plans.maintenance import refreshed_loans
from fundcast.plans.reports import loan_view_table
from fundcast.plans.validation import BACKTEST_FEATURES
from fundcast.session import work_folder
from fundcast.sources.tables import read_if_present

RESULT = "model string, fit_rows bigint, scored_rows bigint, expired bigint, log_loss double, auc double, kept boolean"


def fit_scorer(known: DataFrame, boosting_rounds: int = 100) -> ExpiryScorer:
    """Boosted trees learned from ``known`` (labelled view rows), with all that gives new loans their inputs.

    An input that no known loan has counts as 0.
    """
    train = known.withColumn("split", F.lit("train"))
    frame = feats.feature_frame(train).persist()
    medians = {c: m or 0.0 for c, m in features.fit_medians(frame, feats.IMPUTED).items()}
    model = models.fit_boosting(features.impute_medians(None, frame, feats.IMPUTED, medians), BACKTEST_FEATURES,
                                iterations=boosting_rounds)
    frame.unpersist()
    rates = [features.group_status_stats(train, g).withColumn("grouping", F.lit(g)) for g in features.GROUPINGS]
    numbers = [(f"median:{c}", float(m)) for c, m in medians.items()]
    return ExpiryScorer({
        "rates": reduce(DataFrame.unionByName, rates), "tag_idf": feats.funded_tag_idf_table(train),
        "numbers": known.sparkSession.createDataFrame(numbers, "name string, value double"),
    }, ExpiryScorer.pipeline(model, BACKTEST_FEATURES), BACKTEST_FEATURES)


def retrain_expiry_model(spark: SparkSession, base_dir: str, home: str | None = None,
                         boosting_rounds: int = 100) -> DataFrame:
    """After a load, learn the model anew and keep it only if it predicts better than the one from before.

    'new' learns from all training loans as they are after the load, 'current' from those already
    resolved before it, as they were. Both score the same test loans. The one with the lower log
    loss, on a tie 'current', becomes the model in use of ``home`` (a fresh work folder by default).
    """
    home = home or work_folder(spark, "expiry-model")
    run = uuid.uuid4().hex[:12]
    folder = f"{home}/{run}"
    store = loaded_store(spark, base_dir, f"{folder}/load")
    fresh = loan_view(refreshed_loans(spark, base_dir, f"{folder}/refreshed", store), store.table("loan_borrower"))
    stratified_split(label_loans(fresh), TEST_FRACTION, SEED).write.parquet(f"{folder}/rows")
    rows = spark.read.parquet(f"{folder}/rows")
    train, test = (rows.where(F.col("split") == s).drop("split") for s in ("train", "test"))
    before = label_loans(loan_view_table(spark, base_dir)).join(train.select("id"), "id", "left_semi")

    found = []
    scored_rows, expired = test.agg(F.count(F.lit(1)), F.count_if(F.col("label") == 1)).first()
    for name, known in (("current", before), ("new", train)):
        fit_rows, positive = known.agg(F.count(F.lit(1)), F.count_if(F.col("label") == 1)).first()
        if not 0 < positive < fit_rows:
            continue
        fit_scorer(known, boosting_rounds).save(f"{folder}/{name}")
        scores = ExpiryScorer.load(spark, f"{folder}/{name}").score(test.drop("label"))
        scores.join(test.select("id", "label"), "id").write.parquet(f"{folder}/scores_{name}")
        scored = spark.read.parquet(f"{folder}/scores_{name}").withColumn("model", F.lit(name))
        loss, auc = metrics.log_loss(scored).first(), metrics.roc_auc(scored).first()
        found.append((name, fit_rows, scored_rows, expired, loss and loss["log_loss"], auc and auc["auc"]))
    if not found:
        return spark.createDataFrame([], RESULT)
    kept = min(found, key=lambda r: float("inf") if r[4] is None else r[4])[0]
    spark.createDataFrame([(f"{run}/{kept}",)], "model string").select(
        F.current_timestamp().alias("since"), "model").write.mode("append").parquet(f"{home}/in_use")
    return spark.createDataFrame([(*r, r[0] == kept) for r in found], RESULT)


def model_in_use(spark: SparkSession, home: str) -> str | None:
    """Folder of the scorer that the last finished run in ``home`` kept, or None."""
    chosen = read_if_present(spark, f"{home}/in_use")
    last = chosen.orderBy(F.desc("since")).first() if chosen else None
    return f"{home}/{last['model']}" if last else None
