"""Token tables, IDF, TF-IDF and bigrams as long (id, token, value) tables.

Statistics over many documents are aggregates keyed by token. What concerns one document,
its term counts and its norm, is worked out where the document is: the vocabulary with its
IDF, which grows far more slowly than the texts, is broadcast, and no token is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundcast.functions.text import tokens


def token_table(df: DataFrame, sources: dict[str, Column], id_col: str = "id") -> DataFrame:
    """(id, source, pos, token) for every token of every source text."""
    parts = []
    for name, text in sources.items():
        parts.append(df.select(F.col(id_col).alias("id"), F.lit(name).alias("source"),
                               F.posexplode(tokens(text)).alias("pos", "token")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("pos", F.col("pos").cast("int"))


def document_tokens(df: DataFrame, text: Column, id_col: str = "id",
                    stop_words: list[str] | None = None, once: bool = False) -> DataFrame:
    """(id, token) rows, one per token occurrence or ``once`` per token, stop words removed.

    Stop words are dropped by an anti-join with the word list, broadcast because the
    list is a fixed parameter of a few hundred words."""
    out = df.select(F.col(id_col).alias("id"), F.explode(F.array_distinct(tokens(text)) if once else tokens(text)).alias("token"))
    if stop_words:
        words = df.sparkSession.createDataFrame([(w,) for w in sorted(set(stop_words))],
                                                "token string")
        out = out.join(F.broadcast(words), "token", "left_anti").select("id", "token")
    return out


def inverse_document_frequency(doc_tokens: DataFrame, documents: int | Column) -> DataFrame:
    """(token, doc_freq, idf) with idf = ln((1 + N) / (1 + df)) + 1 over N documents."""
    return _idf(doc_tokens.select("id", "token").distinct(), documents)


def _idf(distinct_tokens: DataFrame, documents: int | Column) -> DataFrame:
    n = documents if isinstance(documents, Column) else F.lit(int(documents))
    df = distinct_tokens.groupBy("token").agg(F.count(F.lit(1)).alias("doc_freq"))
    return df.select("token", "doc_freq",
                     (F.log((1 + n) / (1 + F.col("doc_freq"))) + 1).alias("idf"))


def idf_of_texts(df: DataFrame, text: Column, stop_words: list[str] | None = None) -> DataFrame:
    """``inverse_document_frequency`` of the texts of ``df``, one document per row, without stop words."""
    idf = _idf(df.select(F.explode(F.array_distinct(tokens(text))).alias("token")), df.count())
    return idf.where(~F.col("token").isin(stop_words)) if stop_words else idf


def weighted_terms(documents: DataFrame, vocabulary: DataFrame, key: str = "token") -> DataFrame:
    """``documents`` with lists ``term`` and ``weight`` in place of ``tokens``: one row per document.

    ``vocabulary`` has one row per term: token, idf and ``key``, the column that stands for the
    term in the result. A weight is count times idf, L2-normalized over the document's known
    terms. A document without known terms has empty lists.
    """
    known = vocabulary.select("token", F.col("idf").cast("double"), F.col(key).alias("key")).orderBy("token").toArrow()
    shared = documents.sparkSession.sparkContext.broadcast(known.combine_chunks())
    kept = [c for c in documents.columns if c != "tokens"]

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocab = shared.value
        words, idf, keys = (pa.concat_arrays(c.chunks) if c.num_chunks else pa.array([], c.type) for c in vocab.columns)
        idf = idf.to_numpy(zero_copy_only=False)
        for batch in batches:
            lists, n = batch.column("tokens"), len(batch)
            found = pc.index_in(lists.flatten(), value_set=words)
            rows = pc.list_parent_indices(lists).filter(found.is_valid()).to_numpy(zero_copy_only=False).astype(np.int64)
            places = found.drop_null().to_numpy(zero_copy_only=False)
            pairs, count = np.unique(rows * max(len(words), 1) + places, return_counts=True)
            rows, places = np.divmod(pairs, max(len(words), 1))
            weight = count * idf[places]
            weight /= np.sqrt(np.bincount(rows, weight * weight, n))[rows]
            ends = pa.array(np.append(0, np.bincount(rows, minlength=n).cumsum()), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(c) for c in kept], pa.ListArray.from_arrays(ends, keys.take(pa.array(places))),
                 pa.ListArray.from_arrays(ends, pa.array(weight))], [*kept, "term", "weight"])

    kinds = dict(documents.dtypes) | {"term": f"array<{dict(vocabulary.dtypes)[key]}>", "weight": "array<double>"}
    return documents.mapInArrow(weigh, ", ".join(f"`{c}` {kinds[c]}" for c in [*kept, "term", "weight"]))


def one_row_per_term(documents: DataFrame) -> DataFrame:
    """(id, token, weight) from the lists of ``weighted_terms``."""
    pairs = F.explode(F.arrays_zip("term", "weight")).alias("_p")
    return documents.select("id", pairs).select("id", F.col("_p.term").alias("token"), F.col("_p.weight").alias("weight"))


def tfidf(doc_tokens: DataFrame, idf: DataFrame) -> DataFrame:
    """(id, token, weight): count times idf, L2-normalized per document over known terms.
    Terms missing from ``idf`` are dropped before normalizing; a document with no known
    term has no rows."""
    return one_row_per_term(weighted_terms(doc_tokens.groupBy("id").agg(F.collect_list("token").alias("tokens")), idf))


def idf_extremes(doc_tokens: DataFrame, idf: DataFrame, ids: DataFrame) -> DataFrame:
    """Per id of ``ids``: largest and smallest idf among its known tokens, 0 when none."""
    per_doc = (doc_tokens.select("id", "token").distinct()
               .join(idf.select("token", "idf"), "token")
               .groupBy("id").agg(F.max("idf").alias("_max"), F.min("idf").alias("_min")))
    return ids.select("id").join(per_doc, "id", "left").select(
        "id", F.coalesce(F.col("_max"), F.lit(0.0)).alias("tag_max_idf"),
        F.coalesce(F.col("_min"), F.lit(0.0)).alias("tag_min_idf"))


def bigram_counts(df: DataFrame, text: Column, id_col: str = "id") -> DataFrame:
    """(id, bigram, bigram_count): adjacent token pairs joined by one space, per document."""
    arr = df.select(F.col(id_col).alias("id"), tokens(text).alias("t"))
    pairs = arr.where(F.size("t") >= 2).select(
        "id", F.explode(F.transform(F.sequence(F.lit(1), F.size("t") - 1),
                                    lambda i: F.concat(F.element_at("t", i), F.lit(" "),
                                                       F.element_at("t", i + 1)))).alias("bigram"))
    return pairs.groupBy("id", "bigram").agg(F.count(F.lit(1)).alias("bigram_count"))
