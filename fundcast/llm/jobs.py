"""The operators applied to a folder of tables, one function for each result."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundcast.llm import (bin_packing, decontamination, language, personal_data, quality, secret_scan,
                          simhash, token_counts, token_matrices, toxicity, warc)
from fundcast.llm.support import saved
from fundcast.sources.tables import read_table


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _remainder(by: int) -> Column:
    """A fixed split of documents: the CRC-32 of the id as text, modulo ``by``."""
    return F.crc32(F.col("doc_id").cast("string")) % by


def _number(kind: int | str) -> Column:
    """How many of a row's spans are of one kind."""
    return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")


def _listed(spans: Column, kinds: tuple[str, ...]) -> Column:
    """Spans as ``kind:start:end``, comma-joined in their order."""
    names = F.array(*[F.lit(k) for k in kinds])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.element_at(names, s["kind"] + 1), s["start"], s["end"])), ",")


def archived_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Archive all pages as WARC records, read them back, and report what each record holds."""
    index = warc.write_archives(read_table(spark, tables, "pages"))
    return warc.read_records(index).select("page_id", "payload_bytes", "payload_digest", "record_type",
                                           "refers_to")


def benchmark_contamination(spark: SparkSession, tables: str) -> DataFrame:
    """How many words of each document repeat passages of the benchmark, and which items."""
    found = decontamination.contamination(read_table(spark, tables, "documents"),
                                          read_table(spark, tables, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"),
                        F.size("near_item_ids").cast("long").alias("n_near_items"))


def personal_data_spans(spark: SparkSession, tables: str) -> DataFrame:
    """Where each document holds personal data or terms that give it away."""
    found = personal_data.with_spans(read_table(spark, tables, "documents"))
    base = F.filter("spans", lambda s: s["kind"] < len(personal_data.PATTERNS))
    return found.select(
        "doc_id", *[_number(i).alias(f"n_{k}")
                    for i, k in enumerate(personal_data.PATTERNS)],
        F.sha2(_listed(base, personal_data.KINDS), 256).alias("base_sha256"),
        _listed(F.col("spans"), personal_data.KINDS).alias("spans"))


def near_duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The SimHash fingerprint of each document and the group of near duplicates it is in."""
    found = simhash.near_duplicates(read_table(spark, tables, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """The language of each document, learned from three quarters of the labelled ones."""
    docs = read_table(spark, tables, "documents")
    model = language.fit(docs.where(_remainder(4) != 2), _tokenizer("piece_bpe_32k.model"))
    return language.identify(docs, model).select("doc_id", (_remainder(4) == 2).alias("held_out"),
                                                 "lang_pred", "score")


def secret_spans(spark: SparkSession, tables: str) -> DataFrame:
    """Where each document holds secrets, by known format or by the name they are assigned to."""
    found = secret_scan.find_secrets(read_table(spark, tables, "documents"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    known = secret_scan.KINDS[:3]
    return found.select(
        "doc_id", *[_number(k).alias(f"n_{k}") for k in known],
        F.sha2(listed(F.filter("spans", lambda s: s["kind"].isin(*known))), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"))


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Quality statistics of each document and whether it is worth keeping."""
    found = quality.quality(read_table(spark, tables, "documents"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return found.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                        failed.alias("base_failed"), (~failed & (F.col("p_good") >= 0.5)).alias("kept"),
                        "p_good")


def training_matrices(spark: SparkSession, tables: str) -> DataFrame:
    """All documents as packed token-id matrices, one row per training sequence."""
    return token_matrices.token_matrices(read_table(spark, tables, "documents"),
                                         _tokenizer("word_bpe_49k.json"))


def document_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """The toxicity of each document, learned from four fifths of the labelled ones."""
    docs = read_table(spark, tables, "documents")
    lexicon = toxicity_lexicon(docs, read_table(spark, tables, "labels"))
    found = toxicity.toxicity(docs.select("doc_id", "text"), lexicon, "score")
    return found.select("doc_id", (_remainder(5) == 0).alias("held_out"), "score",
                        (F.col("score") >= 0.5).cast("int").alias("predicted"))


def toxicity_lexicon(docs: DataFrame, labels: DataFrame) -> toxicity.Lexicon:
    """A lexicon from the labelled documents that are not held out.

    The labels are sampled before they meet the texts, so that texts need not be shuffled.
    """
    usable = labels.where((_remainder(5) != 0) & F.col("toxic").isin(0, 1)).select("doc_id", "toxic")
    marked = saved(toxicity.balanced_sample(usable, "doc_id"), "toxicity-labels").withColumnRenamed("doc_id", "_id")
    return toxicity.fit(docs.select("doc_id", "text").join(marked, F.col("doc_id") == F.col("_id")))


def token_places(docs: DataFrame) -> DataFrame:
    """The pieces of each document's tokens, with a checksum in place of the ids.

    They are written first, so that workers which hold a tokenizer do nothing else meanwhile.
    """
    pieces = bin_packing.token_pieces(docs, _tokenizer("word_bpe_49k.json"))
    return saved(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), "token-places")


def packed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The training sequence and place of each document's tokens, with as few sequences as possible."""
    return bin_packing.pack(token_places(read_table(spark, tables, "documents")))


def document_token_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it is longer than a training sequence."""
    return token_counts.token_counts(read_table(spark, tables, "documents"), _tokenizer("piece_bpe_32k.model"))
