"""Token counts equal those of the library's own encoding of whole texts."""

import os
import random

import pytest
from sentencepiece import SentencePieceProcessor

from fundcast.llm.token_counts import TokenCounter, token_counts, whole_tokens

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
# Made-up texts with blanks, line breaks, marks and letters in unusual places.
ODD = ["", " ", "   ", "\n", "\r\n", " \n ", "a", " a  b ", "a\n\nb", "x\ty", "<s>a</s>", "a▁b", "▁▁", "\x00a", "½ ａ",
       "हिन्दी में", "日本語のテキスト" * 300, "word" * 5000, "éé", "a b c", "🙂🙂", "12 345\n6", ");\r\n}"]


@pytest.fixture(scope="module")
def model():
    return SentencePieceProcessor(model_file=PATH)


def test_counts_equal_the_library(model):
    whole = whole_tokens(PATH)
    assert len(whole) > 20_000
    counter = TokenCounter(PATH, whole, cached=50)  # a small memory must change no count
    rng = random.Random(5)
    pieces = ["  ", " ", "\n", "\t", "the", "Loan", "ing", "é", "▁", ".", ");", "\r", "7", "ß", "日", "🙂", "\x00"]
    texts = ODD + ["".join(rng.choices(pieces, k=rng.randint(1, 40))) for _ in range(3000)]
    assert [counter.count(t) for t in texts] == [len(ids) for ids in model.encode(texts, num_threads=1)]
    assert counter.count(None) == 0


def test_rows_without_id_or_text_and_clashing_columns(spark, model):
    rows = [(1, "a b", 7), (1, "a b", 8), (None, "c", None), (3, None, 1), (4, "", 1), (5, "é" * 9000, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens int")
    found = sorted(map(tuple, token_counts(docs, PATH, limit=100).collect()), key=str)
    expected = [(d, len((t or "").encode()), len(model.encode(t or "")), len(model.encode(t or "")) > 100)
                for d, t, _ in rows]
    assert found == sorted(expected, key=str)
    assert token_counts(docs.limit(0), PATH).count() == 0


def test_whole_table(spark, sf001, model):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    found = {r.doc_id: r.n_tokens for r in token_counts(docs, PATH).collect()}
    rows = docs.select("doc_id", "text").collect()
    assert found == {r.doc_id: len(ids) for r, ids in zip(rows, model.encode([r.text or "" for r in rows]))}
