"""Near-duplicate documents by SimHash fingerprints.

Two 64-bit fingerprints that differ in at most ``max_distance`` bits agree in at least
``8 - max_distance`` of their 8 byte positions. An inverted index over small sets of
positional bytes, chosen so that every such pair meets in one list, finds candidates; the
positional bytes they share are tallied, pairs below the guaranteed minimum fall out, and
the rest is checked bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundcast.llm.components import connected_components
from fundcast.llm.support import map_rows, saved

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
_COMPARED_AT_ONCE = 1 << 20


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The unsigned 64-bit SimHash of a text's word shingles, repeats counted.

    A-Z are lower-cased and words end at ASCII white space. A text with fewer words than a
    shingle is one shingle; one without words has fingerprint 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    n = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(n))))
    total, ones = len(words) - n + 1, np.zeros(64, np.int64)
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, 42) for s in shingles), np.uint64, total)
    for start in range(0, total, 1 << 16):
        part = hashes[start:start + (1 << 16)].astype(">u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > total).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id``, ``text_hash`` and signed 64-bit ``fp`` of every row; null text has no words."""
    def make():
        def of(batch: pa.RecordBatch) -> dict:
            found = np.array([fingerprint(t, shingle_words) for t in batch["text"].to_pylist()],
                             np.uint64)
            return {"doc_id": batch["doc_id"].cast(pa.int64()), "text_hash": batch["text_hash"],
                    "fp": found.view(np.int64)}

        return of

    hashed = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    return map_rows(hashed, make, "doc_id bigint, text_hash bigint, fp bigint")


def position_sets(shared: int) -> list[tuple[int, ...]]:
    """Sets of byte positions of which any ``shared`` of the 8 positions contain one.

    Sets of three keep lists short. When four or more positions are shared, 20 of the 56
    sets of three are enough: those within one of three groups of positions, and those with
    two positions in a group and one in the next.
    """
    if shared < 4:
        return list(combinations(range(8), max(1, shared)))
    group = [0, 0, 0, 1, 1, 1, 2, 2]
    wanted = {(g, g, h) for g in range(3) for h in (g, (g + 1) % 3)}
    return [s for s in combinations(range(8), 3)
            if any(sorted(w) == sorted(group[i] for i in s) for w in wanted)]


def _key(fp: Column, number: int, positions: tuple[int, ...]) -> Column:
    """The list that a fingerprint joins for one set of positions: set number, then bytes."""
    key = F.lit(number).cast("long")
    for i in positions:
        key = F.shiftleft(key, 8).bitwiseOR(F.shiftrightunsigned(fp, 8 * i).bitwiseAND(F.lit(255)))
    return key


def spanning_links(found: np.ndarray, max_distance: int) -> Iterator[tuple[np.ndarray, int]]:
    """Links that connect what is linked within one list, without listing every pair.

    Starting from the least fingerprint left, all that link to it leave the list and are
    compared with the remaining ones in turn. Yields (members, start) of each group.
    """
    left = np.unique(found)
    while len(left) > 1:
        start, front, left, members = left[0], left[:1], left[1:], []
        while len(front) and len(left):
            step = max(1, _COMPARED_AT_ONCE // len(left))
            differing = front[:step, None] ^ left[None, :]
            front = front[step:]
            tally = (differing.view(np.uint8).reshape(*differing.shape, 8) == 0).sum(axis=2)
            linked = (tally >= 8 - max_distance) & (np.bitwise_count(
                differing.view(np.uint64)) <= max_distance)
            near = linked.any(axis=0)
            members.append(left[near])
            front, left = np.concatenate([front, left[near]]), left[~near]
        if members and sum(map(len, members)):
            yield np.concatenate(members), start


def fingerprint_links(distinct: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Edges ``a, b`` that connect all of the ``fp`` values within ``max_distance`` bits.

    Equal fingerprints must have been merged before, so copies add nothing to a list.
    """
    if not 0 <= max_distance < 8:
        raise ValueError("max_distance must lie between 0 and 7")
    keys = [_key(F.col("fp"), n, s) for n, s in enumerate(position_sets(8 - max_distance))]
    lists = (distinct.select(F.explode(F.array(*keys)).alias("key"), "fp")
             .repartition("key").sortWithinPartitions("key"))

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []

        def compare(keys: np.ndarray, values: np.ndarray) -> pa.RecordBatch:
            a, b = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
            starts = np.flatnonzero(np.diff(keys, prepend=keys[:1] - 1))
            ends = np.append(starts[1:], len(keys))
            for i, j in zip(*(x[ends - starts > 1] for x in (starts, ends))):
                for members, start in spanning_links(values[i:j], max_distance):
                    a.append(members)
                    b.append(np.full(len(members), start))
            return pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in (a, b)],
                                              ["a", "b"])

        for batch in batches:
            if batch.num_rows:
                keys, values = (np.asarray(batch[c]) for c in ("key", "fp"))
                cut = np.searchsorted(keys, keys[-1])  # the last list may go on in the next batch
                if cut or (held and held[0][0][0] != keys[0]):
                    whole = [*held, (keys[:cut], values[:cut])]
                    held = []
                    yield compare(*(np.concatenate(x) for x in zip(*whole)))
                held.append((keys[cut:], values[cut:]))
        if held:
            yield compare(*(np.concatenate(x) for x in zip(*held)))

    return lists.mapInArrow(links, "a bigint, b bigint").distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                    max_distance: int = MAX_DISTANCE) -> DataFrame:
    """``doc_id, text_hash, fp, component_id`` for every row of ``docs`` (``doc_id``, ``text``).

    ``component_id`` is the smallest ``doc_id`` that can be reached over fingerprints at
    most ``max_distance`` bits apart. Documents without words share fingerprint 0 and are
    linked like any other. Repeated ids keep their rows; a null id never names a component
    unless all its members are null. An empty table gives an empty result.
    """
    marked = saved(fingerprints(docs, shingle_words), "simhash-fingerprints")
    distinct = saved(marked.groupBy("fp").agg(F.min("doc_id").alias("first")), "simhash-distinct")
    linked = saved(connected_components(fingerprint_links(distinct, max_distance)),
                   "simhash-components")
    labelled = distinct.join(linked, distinct["fp"] == linked["node"], "left").select(
        "fp", "first", F.coalesce("component", "fp").alias("component"))
    least = labelled.groupBy("component").agg(F.min("first").alias("component_id"))
    named = labelled.join(least, "component").select(F.col("fp").alias("_fp"), "component_id")
    return marked.join(named, marked["fp"] == named["_fp"]).select("doc_id", "text_hash", "fp", "component_id")
