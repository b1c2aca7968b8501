"""Latent semantic analysis: an uncentred truncated SVD of the TF-IDF matrix.

The SVD is MLlib's distributed one (``IndexedRowMatrix.computeSVD``): the matrix stays
distributed and only the vocabulary x k loadings and the k singular values come back,
which is the fitted model. Projection multiplies the distributed document rows by the
loadings, so documents never leave the executors.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.mllib.linalg import Vectors, VectorUDT
from pyspark.mllib.linalg.distributed import IndexedRowMatrix
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundcast.operators.ranking import ordinal_within

# Documents whose topic values a task holds at a time.
PROJECTED_ROWS = 1000


def vocabulary_index(tfidf_train: DataFrame) -> DataFrame:
    """(token, idx) with idx 0.. over the training vocabulary, ordered by token."""
    vocab = tfidf_train.select("token").distinct()
    # The first two characters never decrease along token order, so they bucket it.
    ranked = ordinal_within(vocab, [], ["token"], F.substring("token", 1, 2), "_o")
    return ranked.select("token", (F.col("_o") - 1).cast("int").alias("idx"))


def sparse_rows(tfidf: DataFrame, vocab: DataFrame) -> DataFrame:
    """(id, term, weight): one row per document, with lists of its terms' ``idx`` and weights."""
    return (tfidf.join(vocab, "token").groupBy("id")
            .agg(F.sort_array(F.collect_list(F.struct("idx", "weight"))).alias("t"))
            .select("id", F.col("t.idx").alias("term"), F.col("t.weight").alias("weight")))


def fit_lsa(tfidf_train: DataFrame, k: int = 200):
    """Fit on training TF-IDF rows (id, token, weight): (vocab, *``fit_rows``)."""
    vocab = vocabulary_index(tfidf_train).persist()
    return vocab, *fit_rows(sparse_rows(tfidf_train, vocab), vocab.count(), k)


def fit_rows(documents: DataFrame, size: int, k: int = 200) -> tuple[np.ndarray, np.ndarray]:
    """Fit on sparse training rows (id, term, weight) over a vocabulary of ``size`` terms.

    Returns (loadings as a NumPy array vocab x k', singular values) with k' =
    min(k, rank). Singular values come from eigenvalues of X'X, so those below
    sqrt(vocabulary * machine epsilon) of the largest are rounding noise and are dropped.
    Each component is signed so its largest-magnitude loading is positive.
    """
    if not size:
        return np.zeros((0, 0)), np.zeros(0)
    to_vector = F.udf(lambda term, weight: Vectors.sparse(size, term, weight), VectorUDT())
    # The SVD iterates over the rows many times, so they are built once and cached.
    rows = documents.select(F.col("id").alias("index"), to_vector("term", "weight").alias("vector")).persist()
    svd = IndexedRowMatrix(rows).computeSVD(min(k, size), computeU=False,
                                            rCond=math.sqrt(size * np.finfo(float).eps))
    s = np.array(svd.s.toArray())
    v = np.array(svd.V.toArray()).reshape(size, -1)
    rows.unpersist()
    order = np.argsort(-s, kind="stable")
    s, v = s[order], v[:, order]
    for j in range(v.shape[1]):
        col = v[:, j]
        if col[np.argmax(np.abs(col))] < 0:
            v[:, j] = -col
    return v, s


def project(tfidf: DataFrame, ids: DataFrame, vocab: DataFrame, loadings, singular) -> DataFrame:
    """``project_rows`` for TF-IDF rows (id, token, weight) and every id of ``ids``."""
    none = F.array()
    rows = ids.select("id").join(sparse_rows(tfidf, vocab), "id", "left").select(
        "id", F.coalesce("term", none.cast("array<int>")).alias("term"),
        F.coalesce("weight", none.cast("array<double>")).alias("weight"))
    return project_rows(rows, loadings, singular)


def project_rows(documents: DataFrame, loadings: np.ndarray, singular: np.ndarray) -> DataFrame:
    """(id, topic, value, singular_value) for every document (id, term, weight): its sparse row
    times each loading; a document with no known term gets zeros.

    The loadings (vocabulary x topics, the fitted model) are broadcast once; each
    task multiplies its documents' rows by them in NumPy, and no row is shuffled.
    """
    k = loadings.shape[1]
    shared = documents.sparkSession.sparkContext.broadcast(np.asarray(loadings, dtype=float))

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        v = shared.value
        for batch in batches:
            ends = np.append(0, np.cumsum(pc.list_value_length(batch.column("term")).to_numpy(zero_copy_only=False)))
            term, weight = (batch.column(c).flatten().to_numpy(zero_copy_only=False) for c in ("term", "weight"))
            for first in range(0, len(batch), PROJECTED_ROWS):
                own = batch.column("id").slice(first, PROJECTED_ROWS)
                values = np.zeros((len(own), k))
                for i, (a, b) in enumerate(zip(ends[first:], ends[first + 1:first + 1 + len(own)])):
                    values[i] = weight[a:b] @ v[term[a:b]]
                lists = pa.ListArray.from_arrays(pa.array(np.arange(len(own) + 1) * k, pa.int32()), pa.array(values.ravel()))
                yield pa.RecordBatch.from_arrays([own, lists], ["id", "v"])

    values = documents.select("id", "term", "weight").mapInArrow(multiply, "id long, v array<double>")
    sizes = F.array(*[F.lit(float(x)) for x in singular]).cast("array<double>")
    return values.select("id", F.posexplode("v").alias("topic", "value")).select(
        "id", F.col("topic").cast("int"), "value", F.get(sizes, F.col("topic")).alias("singular_value"))


def positive_topics(table: DataFrame) -> DataFrame:
    """(id, token) with one token per topic whose value is positive."""
    return table.where(F.col("value") > 0).select("id", F.col("topic").cast("string").alias("token"))


def explained_variance_ratio(topics_train: DataFrame, tfidf_train: DataFrame, n_rows: int) -> float:
    """Sum of topic variances over the sum of term variances, population variances over
    ``n_rows`` training rows with absent entries counted as zero."""
    def total_var(df: DataFrame, key: str, val: str) -> float:
        per = df.groupBy(key).agg(F.sum(val).alias("s"), F.sum(F.col(val) * F.col(val)).alias("q"))
        row = per.agg(F.sum(F.col("q") / n_rows - (F.col("s") / n_rows) * (F.col("s") / n_rows))
                      .alias("v")).first()
        return row["v"] or 0.0
    num = total_var(topics_train, "topic", "value")
    den = total_var(tfidf_train, "token", "weight")
    return num / den if den else None
