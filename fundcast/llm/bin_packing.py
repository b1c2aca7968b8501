"""Packing of documents into fixed-length training sequences by minimum bin slack.

Items of one length are interchangeable, so the packing is planned on the histogram of
lengths, which has at most ``capacity`` rows however large the corpus is. For each bin a
subset-sum over a bit set finds the fullest combination of lengths still available; the
combination is taken as often as the histogram allows. Items then take their places by
their number among the items of their length.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from fundcast.llm.support import map_rows, saved, slices
from fundcast.llm.tokens import WordTokenizer

CAPACITY = 4096
END_OF_DOCUMENT = 1


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY,
                 end_id: int = END_OF_DOCUMENT) -> DataFrame:
    """Token ids of each document, cut into pieces of at most ``capacity`` tokens.

    Takes ``doc_id`` and ``text``; other columns are ignored. Every document ends with
    ``end_id``, so a null or empty text is one piece of one token. Returns ``doc_id,
    piece, start, length, ids`` with the ids as little-endian unsigned 32-bit integers.
    """
    def make():
        tokenizer = WordTokenizer(tokenizer_path)

        def cut(batch: pa.RecordBatch) -> dict:
            out = {"doc_id": [], "piece": [], "start": [], "length": [], "ids": []}
            for doc, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
                ids = np.append(tokenizer.encode(text), np.uint32(end_id)).astype("<u4")
                for piece, start in enumerate(range(0, len(ids), capacity)):
                    part = ids[start:start + capacity]
                    for name, value in zip(out, (doc, piece, start, len(part), part.tobytes())):
                        out[name].append(value)
            return out

        return cut

    return map_rows(docs.select("doc_id", "text"), make,
                    "doc_id bigint, piece int, start bigint, length bigint, ids binary")


def fullest_combination(counts: dict[int, int], room: int) -> dict[int, int]:
    """Lengths (with how many of each) whose sum is the largest possible within ``room``.

    A bit of ``reached[k]`` is set if the first k lengths can make that sum. Longest
    lengths come first, and the search ends as soon as ``room`` is filled exactly.
    """
    lengths = [x for x in sorted(counts, reverse=True) if x <= room]
    mask, reached = (1 << (room + 1)) - 1, [1]
    for length in lengths:
        sums, left, step = reached[-1], min(counts[length], room // length), 1
        while left:
            take = min(step, left)
            sums |= (sums << (length * take)) & mask
            left, step = left - take, step * 2
        reached.append(sums)
        if sums >> room & 1:
            break
    total, chosen = reached[-1].bit_length() - 1, {}
    for k in range(len(reached) - 1, 0, -1):
        length, n = lengths[k - 1], 0
        while not reached[k - 1] >> total & 1:
            total, n = total - length, n + 1
        if n:
            chosen[length] = n
    return chosen


def plan_bins(counts: dict[int, int], capacity: int) -> np.ndarray:
    """The places of all items, as one row for each length in each kind of bin.

    Rows are ``length, first item, items per bin, first bin, offset``: items of that
    length from ``first item`` on fill consecutive bins from ``first bin`` on. Each kind
    of bin holds the longest length left and the fullest combination beside it.
    """
    counts, taken, rows, next_bin = dict(counts), {}, [], 0
    while counts:
        longest = max(counts)
        rest = counts | {longest: counts[longest] - 1}
        chosen = fullest_combination({k: v for k, v in rest.items() if v}, capacity - longest)
        chosen[longest] = chosen.get(longest, 0) + 1
        bins, offset = min(counts[k] // n for k, n in chosen.items()), 0
        for length, n in sorted(chosen.items(), reverse=True):
            rows.append((length, taken.get(length, 0), n, next_bin, offset))
            taken[length] = taken.get(length, 0) + bins * n
            offset += length * n
            counts[length] -= bins * n
            if not counts[length]:
                del counts[length]
        next_bin += bins
    return np.array(sorted(rows), dtype=np.int64).reshape(-1, 5)


def _number_by_length(items: DataFrame) -> DataFrame:
    """Add the task that wrote a row and the row's number among that task's rows of its length."""
    shape = items.select("*", F.lit(0).alias("_shard"), F.lit(0).cast("long").alias("_nth")).schema
    arrow = to_arrow_schema(shape)

    def number(batches):
        shard, seen = TaskContext.get().partitionId(), {}
        for batch in batches:
            for part in slices(batch):
                nth = []
                for length in part["length"].to_pylist():
                    nth.append(seen.get(length, 0))
                    seen[length] = nth[-1] + 1
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array([shard] * len(nth), pa.int32()),
                     pa.array(nth, pa.int64())], schema=arrow)

    return items.mapInArrow(number, shape)


def pack(items: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length`` of 1 to ``capacity``.

    All other columns are carried along. Rows are numbered within their length across the
    whole table from the counts per task, so no length's rows are gathered. Equal rows are
    separate items; an empty table gives an empty result; a null ``length`` or one out of
    range raises an error.
    """
    items = saved(_number_by_length(items), "packing-items")
    counts = items.groupBy("length", "_shard").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("length").orderBy("_shard").rowsBetween(
        Window.unboundedPreceding, -1)
    starts = saved(counts.select(F.col("length").alias("_length"), F.col("_shard").alias("_at"),
                                 F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_before"),
                                 "n"), "packing-counts")
    histogram = {r[0]: r[1] for r in starts.groupBy("_length").agg(F.sum("n")).collect()}
    if any(x is None or not 1 <= x <= capacity for x in histogram):
        raise ValueError(f"lengths must lie between 1 and {capacity}")
    plan = items.sparkSession.sparkContext.broadcast(plan_bins(histogram, capacity))

    placed = items.join(starts.drop("n"), (items["length"] == starts["_length"])
                        & (items["_shard"] == starts["_at"]))
    placed = placed.withColumn("_nth", F.col("_nth") + F.col("_before")).drop(
        "_shard", "_length", "_at", "_before")
    kept = [c for c in placed.columns if c != "_nth"]

    @F.pandas_udf("sequence_id bigint, offset bigint")
    def place(length, nth):
        rows, length, nth = plan.value, length.to_numpy(), nth.to_numpy()
        at = np.searchsorted((rows[:, 0] << 48) + rows[:, 1], (length << 48) + nth, "right") - 1
        _, first, per_bin, first_bin, offset = rows[at].T
        return pd.DataFrame({"sequence_id": first_bin + (nth - first) // per_bin,
                             "offset": offset + (nth - first) % per_bin * length})

    return placed.withColumn("_place", place("length", "_nth")).select(
        *kept, "_place.sequence_id", "_place.offset")
