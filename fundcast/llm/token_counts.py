"""Token counts of whole texts without encoding most of their words.

The tokenizer never joins characters across the start of a run of blanks or a line break,
so a text's count is the sum over its pre-tokens. Vocabulary strings that encode alone as
one token are proven once, before any text is read; pre-tokens among them count as one, and
only the others are merged.
"""

from __future__ import annotations

import re
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from fundcast.llm.support import map_rows

TOKEN_LIMIT = 4096
CACHED_PRE_TOKENS = 500_000
_BLANK = "▁"  # the tokenizer's sign for a blank
_PRE_TOKEN = re.compile(r" *[^ \n]+| +")
_JOINED = re.compile(r"[^ ] |.\n|\n.", re.DOTALL)


@cache
def _loaded(path: str) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=path)


def _merged(model: SentencePieceProcessor, pre_tokens: list[str]) -> list[int]:
    """Token counts of pre-tokens, each encoded after a line break, which it cannot join."""
    before = len(model.encode("\n"))
    return [len(ids) - before for ids in model.encode(["\n" + p for p in pre_tokens], num_threads=1)]


def whole_tokens(path: str) -> list[str]:
    """The pre-tokens that a sentencepiece model encodes as one token.

    Raises an error for a model that could join characters of neighbouring pre-tokens or
    that changes texts before it encodes them.
    """
    model = _loaded(path)
    strings = [model.id_to_piece(i).replace(_BLANK, " ") for i in range(len(model))
               if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
    if any(_JOINED.search(s) for s in strings):
        raise ValueError(f"{path} joins characters across blanks or line breaks")
    unchanged = " a  ａ½ "
    if model.decode(model.encode(unchanged)) != unchanged:
        raise ValueError(f"{path} does not keep texts as they are")
    strings = [s for s in strings if _PRE_TOKEN.fullmatch(s)]
    return [s for s, n in zip(strings, _merged(model, strings)) if n == 1]


class TokenCounter:
    """Counts the tokens of texts; merged pre-tokens are remembered in bounded memory."""

    def __init__(self, path: str, whole: list[str], cached: int = CACHED_PRE_TOKENS):
        self.model, self.whole, self.cached = _loaded(path), whole, cached
        self.line_break = len(self.model.encode("\n\n")) - len(self.model.encode("\n"))
        self.known = dict.fromkeys(whole, 1)

    def count(self, text: str | None) -> int:
        """The number of tokens of one text; none for null or empty."""
        if not text:
            return 0
        parts = _PRE_TOKEN.findall(" " + text.replace(_BLANK, " "))
        if missing := set(parts).difference(self.known):
            if len(self.known) + len(missing) > self.cached + len(self.whole):
                self.known = dict.fromkeys(self.whole, 1)
                missing = set(parts).difference(self.known)
            new = list(missing)
            self.known.update(zip(new, _merged(self.model, new)))
        return sum(map(self.known.__getitem__, parts)) + text.count("\n") * self.line_break


def token_counts(docs: DataFrame, model_path: str, limit: int = TOKEN_LIMIT) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` for every row of ``docs`` (``doc_id``, ``text``).

    Counts equal the length of the library's encoding of the whole text, without tokens for
    its begin or end. Null and empty texts have no bytes and no tokens; repeated rows and
    rows without an id are counted like any other, and other columns are ignored.
    """
    whole = docs.sparkSession.sparkContext.broadcast(whole_tokens(model_path))

    def make():
        counter = TokenCounter(model_path, whole.value)

        def count(batch: pa.RecordBatch) -> dict:
            return {"doc_id": batch["doc_id"].cast(pa.int64()), "n_bytes": batch["n_bytes"],
                    "n_tokens": [counter.count(t) for t in batch["text"].to_pylist()]}

        return count

    sized = docs.select("doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    return map_rows(sized, make, "doc_id bigint, n_bytes bigint, n_tokens bigint").withColumn(
        "over_limit", F.col("n_tokens") > limit)
