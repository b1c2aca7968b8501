"""The pipeline's stages on documents with missing and repeated ids."""

import random

import corpus_pipeline

DOCS = "doc_id bigint, text string"


def prose(seed, n=200):
    rng = random.Random(seed)
    return " ".join(f"word{rng.randrange(5000)}" for _ in range(n))


def test_near_duplicates_take_no_other_documents_along(spark):
    a, b = prose(1), prose(2)
    kept = [(1, a), (2, b), (None, prose(3)), (None, prose(4)), (None, None), (7, prose(5)), (7, prose(6))]
    dropped = [(None, a.upper()), (7, b.upper())]
    docs = spark.createDataFrame(kept + dropped, DOCS)
    got = [tuple(r) for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()]
    assert sorted(got, key=str) == sorted(kept, key=str)


def test_contaminated_documents_take_no_others_along(spark, tmp_path):
    passage = prose(1, 30)
    spark.createDataFrame([("p", passage)], "item_id string, text string").write.parquet(
        str(tmp_path / "benchmark.parquet"))
    kept = [(1, prose(2)), (None, prose(3)), (None, prose(4)), (None, None), (7, prose(5))]
    dropped = [(None, f"so {passage}"), (7, f"and {passage}"), (8, passage)]
    docs = spark.createDataFrame(kept + dropped, DOCS)
    got = [tuple(r) for r in corpus_pipeline.drop_contaminated(spark, docs, str(tmp_path)).collect()]
    assert sorted(got, key=str) == sorted(kept, key=str)
