"""Bernoulli naive Bayes over term presence, as aggregates and joins.

For class c with N_c training documents, theta(c, t) = (documents of class c holding
t + 1) / (N_c + 2). A document's log-likelihood is

    L(c, d) = ln(N_c / N) + sum over vocabulary of ln(1 - theta(c, t))
              + sum over vocabulary terms t in d of [ln theta(c, t) - ln(1 - theta(c, t))]

and the score is P(label 1 | d) = sigmoid(L(1, d) - L(0, d)). The model is a term
table (one row per vocabulary term) plus two numbers, so scoring is a join of each
document's distinct terms to the term table and a sum per document. The term table is
broadcast, so documents stay where they are. ``repeats`` tells whether a document's term may
come twice; without repeats, no task has to hold the terms of its documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def distinct_terms(doc_terms: DataFrame, repeats: bool = True) -> DataFrame:
    """Distinct (id, token) rows. Rows with ``repeats`` get each document into one partition, so
    that joins and sums by id need no further shuffle of the terms."""
    terms = doc_terms.select("id", "token")
    return terms.repartition("id").distinct() if repeats else terms


def _with_labels(terms: DataFrame, labels: DataFrame) -> DataFrame:
    """``terms`` with the columns of ``labels``, of which a task holds its part; terms are not sorted."""
    return terms.join(labels.hint("shuffle_hash"), "id")


def exact_sum(col: Column) -> Column:
    """Sum as DECIMAL(38, 18): exact and independent of row order, so documents with the
    same terms get bit-identical scores however the data is partitioned."""
    return F.sum(col.cast("decimal(38,18)")).cast("double")


def stable_sigmoid(z: Column) -> Column:
    """1 / (1 + exp(-z)) without overflow for large |z|."""
    return F.when(z >= 0, 1.0 / (1.0 + F.exp(-z))).otherwise(F.exp(z) / (1.0 + F.exp(z)))


def _theta_terms(d0: Column, d1: Column, n0: Column, n1: Column) -> dict[str, Column]:
    t0 = (d0 + 1.0) / (n0 + 2.0)
    t1 = (d1 + 1.0) / (n1 + 2.0)
    return {
        "delta": (F.log(t1) - F.log(1.0 - t1)) - (F.log(t0) - F.log(1.0 - t0)),
        "absent": F.log(1.0 - t1) - F.log(1.0 - t0),
    }


def terms_of(doc_terms: DataFrame, ids: DataFrame) -> DataFrame:
    """The terms of the documents in ``ids``, found by hash, so that terms are not sorted."""
    return doc_terms.join(ids.select("id").hint("shuffle_hash"), "id", "left_semi")


def fit(doc_terms: DataFrame, labels: DataFrame, repeats: bool = True) -> tuple[DataFrame, float]:
    """Fit on the documents of ``labels`` (id, label).

    Returns the term table (token, delta) and the log-odds of a document holding no
    vocabulary term. ``doc_terms`` has (id, token) rows.
    """
    present = _with_labels(distinct_terms(doc_terms, repeats), labels.select("id", "label"))
    counts = present.groupBy("token").agg(F.count_if(F.col("label") == 0).alias("d0"),
                                          F.count_if(F.col("label") == 1).alias("d1"))
    n = labels.agg(F.count_if(F.col("label") == 0).alias("n0"),
                   F.count_if(F.col("label") == 1).alias("n1")).first()
    n0, n1 = float(n["n0"]), float(n["n1"])
    parts = _theta_terms(F.col("d0"), F.col("d1"), F.lit(n0), F.lit(n1))
    terms = counts.select("token", parts["delta"].alias("delta"), parts["absent"].alias("absent"))
    absent_sum = terms.agg(exact_sum(F.col("absent"))).first()[0] or 0.0
    import math
    prior = (math.log(n1 / (n0 + n1)) if n1 > 0 else float("-inf")) - \
        (math.log(n0 / (n0 + n1)) if n0 > 0 else float("-inf"))
    return terms.select("token", "delta"), prior + absent_sum


def term_evidence(doc_terms: DataFrame, labels: DataFrame, repeats: bool = True) -> DataFrame:
    """Per term: the documents of each class that hold it, the share of label 1 among them, and
    how far holding it, rather than not, moves the log-odds of label 1."""
    found = _with_labels(distinct_terms(doc_terms, repeats), labels.select("id", "label"))
    sizes = labels.agg(*[F.count_if(F.col("label") == c).alias(f"n{c}") for c in (0, 1)])
    counts = found.groupBy("token").agg(*[F.count_if(F.col("label") == c).alias(f"d{c}") for c in (0, 1)])
    delta = _theta_terms(*[F.col(c) for c in ("d0", "d1", "n0", "n1")])["delta"]
    return counts.crossJoin(F.broadcast(sizes)).select(
        "token", "d0", "d1", (F.col("d1") / (F.col("d0") + F.col("d1"))).alias("share"), delta.alias("delta"))


def score(terms: DataFrame, empty_logit: float, doc_terms: DataFrame, ids: DataFrame,
          name: str = "score", repeats: bool = True) -> DataFrame:
    """P(label 1) for every id of ``ids``; a document with no known term still scores."""
    sums = (distinct_terms(doc_terms, repeats).join(F.broadcast(terms), "token")
            .groupBy("id").agg(exact_sum(F.col("delta")).alias("_s")))
    z = F.lit(empty_logit) + F.coalesce(F.col("_s"), F.lit(0.0))
    return ids.select("id").join(sums, "id", "left").select("id", stable_sigmoid(z).alias(name))


def out_of_fold(doc_terms: DataFrame, folds: DataFrame, k: int, repeats: bool = True) -> DataFrame:
    """(id, fold, label, score): each training row scored by the model fitted on the
    other folds, for all k folds in one pass.

    Per term and fold the counts outside the fold are the term's totals minus its
    counts inside the fold, so no per-fold refit or data copy is needed.
    """
    present = _with_labels(distinct_terms(doc_terms, repeats), folds.select("id", "fold", "label"))
    per_fold = present.groupBy("token", "fold").agg(
        F.count_if(F.col("label") == 0).alias("f0"), F.count_if(F.col("label") == 1).alias("f1"))
    totals = per_fold.groupBy("token").agg(F.sum("f0").alias("t0"), F.sum("f1").alias("t1"))
    grid = totals.select("token", "t0", "t1",
                         F.explode(F.sequence(F.lit(0), F.lit(k - 1))).alias("fold"))
    sizes = folds.groupBy("fold").agg(F.count_if(F.col("label") == 0).alias("m0"),
                                      F.count_if(F.col("label") == 1).alias("m1")).collect()
    n0 = sum(r["m0"] for r in sizes)
    n1 = sum(r["m1"] for r in sizes)
    size_map = {r["fold"]: (n0 - r["m0"], n1 - r["m1"]) for r in sizes}
    out0 = F.lit(0.0)
    out1 = F.lit(0.0)
    for f, (a, b) in size_map.items():
        out0 = F.when(F.col("fold") == f, F.lit(float(a))).otherwise(out0)
        out1 = F.when(F.col("fold") == f, F.lit(float(b))).otherwise(out1)
    other = (grid.join(per_fold, ["token", "fold"], "left")
             .select("token", "fold",
                     (F.col("t0") - F.coalesce(F.col("f0"), F.lit(0))).alias("d0"),
                     (F.col("t1") - F.coalesce(F.col("f1"), F.lit(0))).alias("d1"),
                     out0.alias("n0"), out1.alias("n1"))
             .where(F.col("d0") + F.col("d1") > 0))
    parts = _theta_terms(F.col("d0"), F.col("d1"), F.col("n0"), F.col("n1"))
    terms = other.select("token", "fold", parts["delta"].alias("delta"),
                         parts["absent"].alias("absent"), "n0", "n1")
    base = terms.groupBy("fold").agg(exact_sum(F.col("absent")).alias("_absent"),
                                     F.first("n0").alias("n0"), F.first("n1").alias("n1"))
    base = base.select("fold", (F.col("_absent") + F.log(F.col("n1") / (F.col("n0") + F.col("n1")))
                                - F.log(F.col("n0") / (F.col("n0") + F.col("n1")))).alias("_base"))
    sums = (present.select("id", "fold", "token").join(
        F.broadcast(terms.select("token", "fold", "delta")), ["token", "fold"])
            .groupBy("id").agg(exact_sum(F.col("delta")).alias("_s")))
    rows = folds.select("id", "fold", "label").join(sums, "id", "left").join(
        F.broadcast(base), "fold", "left")
    z = F.col("_base") + F.coalesce(F.col("_s"), F.lit(0.0))
    return rows.select("id", F.col("fold").cast("int").alias("fold"),
                       F.col("label").cast("int").alias("label"), stable_sigmoid(z).alias("score"))
