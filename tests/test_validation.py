import os
import tempfile
from threading import Barrier

import pytest
from pyspark.sql import functions as F
from fundcast.plans import validation
from fundcast.plans.exploration import labelled_view


YEAR = 2014


@pytest.fixture(scope="module")
def tiny():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def test_backtest_knows_only_the_past(spark, sf001):
    view = labelled_view(spark, sf001).drop("split").persist()
    rows = validation.known_before(view, YEAR)
    span = rows.groupBy("split").agg(F.min(F.year("posted_date")), F.max(F.year("posted_date")),
                                     F.max(F.year("planned_expiration_date"))).collect()
    span = {r[0]: tuple(r)[1:] for r in span}
    assert span["test"][:2] == (YEAR, YEAR) and span["train"][1] < YEAR and span["train"][2] < YEAR
    scores = {r.id: r.score for r in validation.backtest_scores(rows, 2).collect()}
    swapped = rows.withColumn("label", F.when(F.col("split") == "test", 1 - F.col("label")).otherwise(F.col("label")))
    again = {r.id: r.score for r in validation.backtest_scores(swapped, 2).collect()}
    assert scores.keys() == again.keys() and len(scores) == rows.where("split = 'test'").count()
    assert all(again[k] == pytest.approx(scores[k]) for k in scores)


def test_backtest_fits_years_side_by_side(spark, sf001, monkeypatch):
    together = Barrier(2, timeout=60)

    def scores(rows, boosting_rounds):
        together.wait()  # raises an error unless another year is being fitted
        return rows.where("split = 'test'").select("id", "label", F.lit(0.5).alias("score"))

    monkeypatch.setattr(validation, "backtest_scores", scores)
    got = validation.yearly_backtest(spark, sf001).collect()
    assert sorted(r.year for r in got) == [YEAR - 1, YEAR]
