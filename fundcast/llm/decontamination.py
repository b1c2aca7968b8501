"""Benchmark decontamination with a positional inverted index of the training texts.

The index is split by document: each row covers a block of whole documents and holds, for
every word in it, the sorted positions of that word. A phrase is found by taking its
rarest word in the block and intersecting the other words' positions, each shifted by its
place in the phrase. Nothing but matches is ever shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundcast.llm.support import arrow_schema, in_small_batches, saved, slices

WINDOW_WORDS = 10
NEAR_WORDS = 20
# Positions left free between two documents of a block, so that no match crosses them.
GAP = 1000
QUERY_WORDS = 500_000
INDEX = ("block bigint, doc_ids array<bigint>, text_hashes array<bigint>, n_words array<bigint>, "
         "first_positions array<bigint>, terms array<binary>, term_counts array<int>, gaps binary")
MATCHES = ("block bigint, doc_number int, item_id string, kind string, first_word bigint, "
           "end_word bigint")
# Words are runs of digits, letters a-z and anything beyond ASCII, after lower-casing A-Z.
_FOLD = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32
              for c in range(256))


def words_of(text: str | None) -> list[bytes]:
    """The words of a text in UTF-8; none for null."""
    return (text or "").encode().translate(_FOLD).split()


def build_index(docs: DataFrame) -> DataFrame:
    """Write the positional index of ``docs`` (``doc_id``, ``text``) and return its table.

    Every word of every text is indexed. ``gaps`` holds the differences between successive
    positions, word after word, as 32-bit integers. Null texts have no words; repeated ids
    are separate documents.
    """
    arrow = arrow_schema(INDEX)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            for part in slices(batch, 4 << 20):
                texts = [words_of(t) for t in part["text"].to_pylist()]
                counts = np.array([len(t) for t in texts], np.int64)
                first = np.cumsum(counts + GAP) - counts - GAP
                words = [w for t in texts for w in t]
                number = {w: i for i, w in enumerate(dict.fromkeys(words))}
                ids = np.fromiter(map(number.__getitem__, words), np.int32, len(words))
                positions = np.arange(len(words)) + np.repeat(GAP * np.arange(len(texts)), counts)
                by_word = positions[np.argsort(ids, kind="stable")].astype("<i4")
                row = {"block": block, "doc_ids": part["doc_id"].to_pylist(),
                       "text_hashes": part["text_hash"].to_pylist(), "n_words": counts,
                       "first_positions": first, "terms": list(number),
                       "term_counts": np.bincount(ids, minlength=len(number)),
                       "gaps": np.diff(by_word, prepend=np.int32(0)).tobytes()}
                yield pa.RecordBatch.from_pylist([row], schema=arrow)
                block += 1

    hashed = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    return saved(in_small_batches(hashed).mapInArrow(index, INDEX), "positional-index", large_rows=True)


def _windows(items: list[tuple[str, list[bytes]]], size: int) -> dict[tuple, set[str]]:
    """Each distinct window of words with the items it occurs in."""
    found: dict[tuple, set[str]] = {}
    for item, words in items:
        for i in range(max(1, len(words) - size + 1)) if words else ():
            found.setdefault(tuple(words[i:i + size]), set()).add(item)
    return found


def _item_blocks(items: DataFrame, query_words: int) -> Iterator[list[tuple[str, list[bytes]]]]:
    """The test items in blocks of bounded size, so that any number of them can be searched."""
    block, n = [], 0
    for row in items.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"),
                            "text").toLocalIterator():
        words = words_of(row["text"])
        block.append((row["item_id"], words))
        n += len(words)
        if n >= query_words:
            yield block
            block, n = [], 0
    if block:
        yield block


def phrase_positions(postings: list[np.ndarray], near: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts of exact occurrences of a phrase, and places where its words are close together.

    ``postings`` are the sorted positions of the phrase's words in order. The search starts
    from the rarest word and keeps those of its places that have every other word within
    ``near`` positions; of these, exact ones have each word at its own distance.
    """
    order = sorted(range(len(postings)), key=lambda i: len(postings[i]))
    anchor = order[0]
    close = postings[anchor]
    for i in order[1:]:
        at = np.searchsorted(postings[i], close - near)
        at[at == len(postings[i])] = -1
        close = close[np.abs(postings[i][at] - close) <= near]
        if not len(close):
            return close, close
    exact = close
    for i in order[1:]:
        wanted = exact + (i - anchor)
        at = np.minimum(np.searchsorted(postings[i], wanted), len(postings[i]) - 1)
        exact = exact[postings[i][at] == wanted]
    return exact - anchor, close


def find_matches(index: DataFrame, items: DataFrame, window_words: int = WINDOW_WORDS,
                 near_words: int = NEAR_WORDS, query_words: int = QUERY_WORDS) -> DataFrame:
    """Occurrences of the windows of ``items`` (``item_id``, ``text``) in indexed documents.

    A window is ``window_words`` consecutive words of an item, or all words of a shorter
    one. ``kind`` is ``phrase`` for exact occurrences, merged where they touch, with the
    document's words from ``first_word`` up to ``end_word``; or ``near`` for a place with all
    words of a window within ``near_words`` of its rarest one. Documents are named by their
    ``block`` and ``doc_number`` in the index. An item without an id is named ''.
    """
    if not window_words <= near_words + 1 <= GAP:
        raise ValueError(f"near_words must lie between window_words - 1 and {GAP - 1}")
    spark, found = items.sparkSession, []
    for block in _item_blocks(items, query_words):
        windows = _windows(block, window_words)
        terms = list(dict.fromkeys(w for window in windows for w in window))
        number = {w: i for i, w in enumerate(terms)}
        query = spark.sparkContext.broadcast(
            (terms, [([number[w] for w in window], sorted(ids)) for window, ids in windows.items()]))
        found.append(in_small_batches(index).mapInArrow(_searcher(query, near_words), MATCHES))
    return reduce(DataFrame.union, found) if found else spark.createDataFrame([], MATCHES)


def _searcher(query, near: int):
    arrow = arrow_schema(MATCHES)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms, windows = query.value
        wanted = pa.array(terms, pa.binary())
        for batch in batches:
            for r in range(batch.num_rows):
                rows = _search_block({n: batch[n][r] for n in batch.schema.names}, wanted, windows, near)
                yield pa.RecordBatch.from_pylist(rows, schema=arrow)

    return search


def _search_block(row: dict, wanted: pa.Array, windows: list, near: int) -> list[dict]:
    local = pc.index_in(wanted, value_set=row["terms"].values).fill_null(-1).to_numpy()
    counts = row["term_counts"].values.to_numpy()
    ends = np.cumsum(counts)
    positions = np.cumsum(np.frombuffer(row["gaps"].as_py(), "<i4"), dtype=np.int32)
    first = row["first_positions"].values.to_numpy()
    exact: dict[str, list] = {}
    close: set[tuple[int, str]] = set()
    for window, items in windows:
        at = local[window]
        if at.min() < 0:
            continue
        phrase, near_to = phrase_positions([positions[ends[t] - counts[t]:ends[t]] for t in at], near)
        for item in items:
            exact.setdefault(item, []).extend((p, p + len(window)) for p in phrase.tolist())
            close.update((p, item) for p in near_to.tolist())
    rows, hit = [], set()

    def match(item: str, kind: str, start: int, end: int) -> None:
        doc = int(np.searchsorted(first, start, "right")) - 1
        hit.add((doc, item))
        rows.append({"block": row["block"].as_py(), "doc_number": doc, "item_id": item, "kind": kind,
                     "first_word": start - int(first[doc]), "end_word": end - int(first[doc])})

    for item, spans in exact.items():
        start = end = None
        for a, b in sorted(spans):
            if end is None or a > end:
                if end is not None:
                    match(item, "phrase", start, end)
                start, end = a, b
            else:
                end = max(end, b)
        if end is not None:
            match(item, "phrase", start, end)
    for place, item in sorted(close):
        if (int(np.searchsorted(first, place, "right")) - 1, item) not in hit:
            match(item, "near", place, place + 1)
    return rows


def contamination(docs: DataFrame, items: DataFrame, window_words: int = WINDOW_WORDS,
                  near_words: int = NEAR_WORDS) -> DataFrame:
    """How much of each document repeats test items.

    Returns for every row of ``docs`` its ``doc_id``, ``text_hash`` (which tells rows with
    one id, or none, apart), ``n_words``, ``n_hit`` (words inside an exact occurrence of a
    window), ``item_ids`` (sorted, of the items found) and ``near_item_ids`` (items only found
    with their words close together). Documents without words, or an empty table of items,
    have no hits.
    """
    index = build_index(docs)
    matches = saved(find_matches(index, items, window_words, near_words), "phrase-matches")
    phrase = F.col("kind") == "phrase"
    by_doc = matches.groupBy("block", "doc_number").agg(
        F.collect_set(F.when(phrase, F.struct("first_word", "end_word"))).alias("spans"),
        F.array_sort(F.collect_set(F.when(phrase, F.col("item_id")))).alias("item_ids"),
        F.array_sort(F.collect_set(F.when(~phrase, F.col("item_id")))).alias("near_item_ids"))
    hit = F.size(F.array_distinct(F.flatten(F.transform(
        "spans", lambda s: F.sequence(s["first_word"], s["end_word"] - 1)))))
    by_doc = by_doc.select(F.col("block").alias("_block"), F.col("doc_number").alias("_number"),
                           hit.cast("long").alias("n_hit"), "item_ids", "near_item_ids")
    every = index.select("block", F.posexplode(F.arrays_zip("doc_ids", "text_hashes", "n_words"))
                         .alias("doc_number", "doc"))
    none = F.array().cast("array<string>")
    return every.join(by_doc, (F.col("block") == F.col("_block"))
                      & (F.col("doc_number") == F.col("_number")), "left").select(
        F.col("doc.doc_ids").alias("doc_id"), F.col("doc.text_hashes").alias("text_hash"),
        F.col("doc.n_words").alias("n_words"),
        F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
        F.coalesce("item_ids", none).alias("item_ids"),
        F.coalesce("near_item_ids", none).alias("near_item_ids"))
