"""Text-model scores and evaluation jobs.

Unless a scored table is passed, the evaluation jobs read the held-out (test) rows
scored by the two deterministic text models: tag naive Bayes ('nb_tag') and
description naive Bayes ('nb_description').
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundcast.functions.text import english_stop_words
from fundcast.operators import bayes, metrics, sampling, text
from fundcast.plans.exploration import FOLDS, SEED, labelled_view


def _train(labelled: DataFrame) -> DataFrame:
    return labelled.where(F.col("split") == "train")


def tag_terms(labelled: DataFrame) -> DataFrame:
    """(id, token) of each loan's tags, every token once."""
    return text.document_tokens(labelled, F.col("tag_text"), once=True)


def description_terms(labelled: DataFrame, stop_words: list[str] | None = None) -> DataFrame:
    """(id, token) of each loan's description without stop words, every token once."""
    words = english_stop_words() if stop_words is None else stop_words
    return text.document_tokens(labelled, F.col("description"), stop_words=words, once=True)


def nb_scores(labelled: DataFrame, terms: DataFrame, name: str) -> DataFrame:
    """Fit on the training rows, score every row: (id, name). The document terms, each
    once, are kept, since fitting and scoring both read them."""
    terms = terms.persist()
    model, empty = bayes.fit(terms, _train(labelled).select("id", "label"), repeats=False)
    return bayes.score(model, empty, terms, labelled, name, repeats=False)


def scored_rows(labelled: DataFrame, scores: DataFrame, column: str, model: str,
                split: str = "test") -> DataFrame:
    """(id, model, label, score) for the rows of one split."""
    rows = labelled.where(F.col("split") == split).select("id", "label")
    return rows.join(scores.select("id", F.col(column).alias("score")), "id").select(
        "id", F.lit(model).alias("model"), F.col("label").cast("int").alias("label"), "score")


def text_model_scored(labelled: DataFrame) -> DataFrame:
    tag = nb_scores(labelled, tag_terms(labelled), "nb_tag_prob")
    desc = nb_scores(labelled, description_terms(labelled), "nb_prob")
    return scored_rows(labelled, tag, "nb_tag_prob", "nb_tag").unionByName(
        scored_rows(labelled, desc, "nb_prob", "nb_description"))


def naive_bayes_tag_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    labelled = labelled_view(spark, base_dir)
    return nb_scores(labelled, tag_terms(labelled), "nb_tag_prob")


def naive_bayes_description_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    labelled = labelled_view(spark, base_dir)
    return nb_scores(labelled, description_terms(labelled), "nb_prob")


def default_scored(spark: SparkSession, base_dir: str) -> DataFrame:
    """Test rows scored by the two text models; kept, since metrics read it repeatedly."""
    return text_model_scored(labelled_view(spark, base_dir)).persist()


def roc_auc(spark: SparkSession, base_dir: str, scored: DataFrame | None = None) -> DataFrame:
    return metrics.roc_auc(scored if scored is not None else default_scored(spark, base_dir))


def approx_roc_auc(spark: SparkSession, base_dir: str, scored: DataFrame | None = None) -> DataFrame:
    return metrics.approx_roc_auc(scored if scored is not None else default_scored(spark, base_dir))


def log_loss(spark: SparkSession, base_dir: str, scored: DataFrame | None = None) -> DataFrame:
    return metrics.log_loss(scored if scored is not None else default_scored(spark, base_dir))


def threshold_curves(spark: SparkSession, base_dir: str, scored: DataFrame | None = None) -> DataFrame:
    return metrics.threshold_curves(scored if scored is not None else default_scored(spark, base_dir))


def roc_curve(spark: SparkSession, base_dir: str, scored: DataFrame | None = None) -> DataFrame:
    return metrics.roc_curve(scored if scored is not None else default_scored(spark, base_dir))


def confusion_matrix(spark: SparkSession, base_dir: str, scored: DataFrame | None = None,
                     threshold: float = 0.1) -> DataFrame:
    return metrics.confusion_matrix(
        scored if scored is not None else default_scored(spark, base_dir), threshold)


def baseline_log_loss(spark: SparkSession, base_dir: str) -> DataFrame:
    return metrics.baseline_log_loss(_train(labelled_view(spark, base_dir)))


def corrected_baseline(labelled: DataFrame) -> float:
    return metrics.baseline_log_loss(_train(labelled)).first()["corrected"]


def compare_models(spark: SparkSession, base_dir: str, scored: DataFrame | None = None) -> DataFrame:
    labelled = labelled_view(spark, base_dir)
    scored = scored if scored is not None else text_model_scored(labelled)
    return metrics.compare_models(scored, corrected_baseline(labelled))


def top_risk_loans(spark: SparkSession, base_dir: str, k: int = 10, skip: int = 0) -> DataFrame:
    """The test loans the tag and description models rate most likely to expire."""
    labelled = labelled_view(spark, base_dir)
    test = labelled.where(F.col("split") == "test").select("id", "tag_text", "description")
    tag = nb_scores(labelled, tag_terms(labelled), "score")
    desc = nb_scores(labelled, description_terms(labelled), "score")
    parts = []
    for source, scores, col in (("tags", tag, "tag_text"), ("description", desc, "description")):
        rows = test.join(scores, "id").select("id", "score", F.col(col).alias("text"))
        top = metrics.top_scored(rows, "score", k, skip)
        parts.append(top.select(F.lit(source).alias("source"), "id", "score", "text"))
    both = parts[0].unionByName(parts[1])
    from pyspark.sql import Window
    rank = F.row_number().over(Window.partitionBy("source").orderBy(F.desc("score"), "id"))
    return both.select("source", rank.cast("int").alias("rank"), "id", "score", "text")


def training_folds(labelled: DataFrame, k: int = FOLDS, seed: int = SEED) -> DataFrame:
    return sampling.stratified_folds(_train(labelled).select("id", "label"), k, seed)


def out_of_fold_scores(spark: SparkSession, base_dir: str, k: int = FOLDS,
                       scorer: str = "nb_tag") -> DataFrame:
    """Each training row scored by a model fitted on the other folds. ``scorer`` is
    'nb_tag' (tag naive Bayes), 'nb_description' (description naive Bayes) or 'knn'
    (neighbour share)."""
    labelled = labelled_view(spark, base_dir)
    folds = training_folds(labelled, k)
    if scorer == "nb_tag":
        return bayes.out_of_fold(tag_terms(labelled), folds, k, repeats=False)
    if scorer == "nb_description":
        return bayes.out_of_fold(description_terms(labelled), folds, k, repeats=False)
    if scorer == "knn":
        from fundcast.plans import neighbors
        return neighbors.knn_out_of_fold(neighbors.stored_points(labelled), folds, k_folds=k)
    raise ValueError(f"unknown scorer {scorer!r}")


def naive_bayes_sql(tokens_sql: str, name: str) -> str:
    """Bernoulli naive Bayes stated in SQL over a (id, token) statement for every row."""
    from fundcast.plans.exploration import LABELLED_SPLIT_SQL
    return f"""
WITH lv AS ({LABELLED_SPLIT_SQL}),
     toks AS (SELECT DISTINCT id, token FROM ({tokens_sql})),
     tr AS (SELECT id, label FROM lv WHERE split = 'train'),
     n AS (SELECT count(*) FILTER (WHERE label = 0)::DOUBLE AS n0,
                  count(*) FILTER (WHERE label = 1)::DOUBLE AS n1 FROM tr),
     cnt AS (SELECT token, count(*) FILTER (WHERE label = 0) AS d0,
                    count(*) FILTER (WHERE label = 1) AS d1
             FROM toks JOIN tr USING (id) GROUP BY token),
     th AS (SELECT token, (d0 + 1.0) / (n0 + 2.0) AS t0, (d1 + 1.0) / (n1 + 2.0) AS t1 FROM cnt, n),
     base AS (SELECT ln(n1 / (n0 + n1)) - ln(n0 / (n0 + n1))
                     + (SELECT sum((ln(1 - t1) - ln(1 - t0))::DECIMAL(38, 18))::DOUBLE FROM th) AS b
              FROM n),
     s AS (SELECT id, sum(((ln(t1) - ln(1 - t1)) - (ln(t0) - ln(1 - t0)))::DECIMAL(38, 18))::DOUBLE AS s
           FROM toks JOIN th USING (token) GROUP BY id),
     z AS (SELECT lv.id, (SELECT b FROM base) + coalesce(s.s, 0) AS z FROM lv LEFT JOIN s USING (id))
SELECT id, CASE WHEN z >= 0 THEN 1 / (1 + exp(-z)) ELSE exp(z) / (1 + exp(z)) END AS {name} FROM z
"""


def token_rows_sql(column: str, stop_words: list[str] | None = None) -> str:
    from fundcast.plans.exploration import LABELLED_SPLIT_SQL
    from fundcast.plans.features import duck_tokens
    stop = ""
    if stop_words:
        words = ", ".join("'" + w.replace("'", "''") + "'" for w in stop_words)
        stop = f" WHERE token NOT IN ({words})"
    return (f"SELECT * FROM (SELECT id, unnest({duck_tokens(column)}) AS token "
            f"FROM ({LABELLED_SPLIT_SQL})){stop}")


NAIVE_BAYES_TAG_SCORES_SQL = naive_bayes_sql(token_rows_sql("tag_text"), "nb_tag_prob")
NAIVE_BAYES_DESCRIPTION_SCORES_SQL = naive_bayes_sql(
    token_rows_sql("description", english_stop_words()), "nb_prob")
