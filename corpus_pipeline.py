"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before it kept, decides on all of them, and
passes on tables with the same columns; the last returns where each document's tokens go.
Stages are written to the shared work folder and read back, so a lost executor never costs
more than the running stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundcast.llm import bin_packing, decontamination, personal_data, simhash, toxicity
from fundcast.llm.jobs import token_places, toxicity_lexicon
from fundcast.llm.support import saved
from fundcast.sources.tables import read_table


def _without(docs: DataFrame, dropped: DataFrame, name: str) -> DataFrame:
    """The rows of ``docs`` whose ``doc_id`` and text are not those of a dropped one.

    Ids can be missing or repeated, so an id alone would take other documents along.
    """
    dropped = saved(dropped.select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash")).distinct(), name)
    return docs.join(dropped, F.col("doc_id").eqNullSafe(F.col("_id"))
                     & (F.xxhash64("text") == F.col("_hash")), "left_anti")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that a lexicon learned from the labelled ones finds toxic.

    Documents without a text are kept.
    """
    lexicon = toxicity_lexicon(docs, read_table(spark, sf_dir, "labels"))
    return toxicity.toxicity(docs, lexicon, "_toxicity").where("_toxicity < 0.5").drop("_toxicity")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates.

    Rows of the group that repeat that id stay with it. Documents without words form a group. A document without an id goes if its group has one.
    """
    groups = simhash.near_duplicates(docs, simhash.SHINGLE_WORDS, simhash.MAX_DISTANCE)
    return _without(docs, groups.where(~F.col("doc_id").eqNullSafe(F.col("component_id"))), "duplicates")


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that repeat a passage of the benchmark."""
    found = decontamination.contamination(docs, read_table(spark, sf_dir, "benchmark"))
    return _without(docs, found.where("n_hit > 0"), "contaminated")


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by its kind and remove terms that would give it away.

    Every document stays; one without a text stays as it is.
    """
    found = personal_data.with_spans(docs, name="_personal")
    text = personal_data.sanitised(F.col("text"), F.col("_personal"))
    changed = F.when(F.size("_personal") > 0, F.length(text)).otherwise(F.col("n_chars"))
    return found.select(*[text.alias(c) if c == "text" else changed.cast("long").alias(c)
                          if c == "n_chars" else F.col(c) for c in docs.columns])


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place the tokens of all documents in as few training sequences as possible.

    A document without a text has one token, which ends it.
    """
    return bin_packing.pack(token_places(docs))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("personal_data", hide_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a tables folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), f"pipeline-{name}")
    return docs
