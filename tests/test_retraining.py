import pytest
from pyspark.sql import functions as F
from fundcast.plans import retraining
from fundcast.plans.exploration import labelled_view
from fundcast.plans.validation import backtest_scores


def test_saved_inputs_equal_those_of_a_joint_fit(spark, sf001):
    rows = labelled_view(spark, sf001).checkpoint()
    scorer = retraining.fit_scorer(rows.where("split = 'train'"), boosting_rounds=2)
    got = {r.id: r.score for r in scorer.score(rows.where("split = 'test'").drop("label", "split")).collect()}
    assert got == pytest.approx({r.id: r.score for r in backtest_scores(rows, 2).collect()})


def test_one_outcome_teaches_nothing(spark, sf001, tmp_path):
    for name in ("loan", "loan_borrower", "loan_lender", "loan_snapshots", "loan_details"):
        table = spark.read.parquet(f"{sf001}/{name}.parquet")
        table = table.where(F.col("status") == "funded") if "status" in table.columns else table
        table.write.parquet(f"{tmp_path}/{name}.parquet")
    assert retraining.retrain_expiry_model(spark, str(tmp_path), f"{tmp_path}/home", 2).collect() == []
    assert retraining.model_in_use(spark, f"{tmp_path}/home") is None
