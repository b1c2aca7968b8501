"""Token-id matrices for training: best-fit-decreasing packing, written as binary rows.

Each task packs its own documents, a few million tokens at a time, so nothing is
shuffled. Within such a block the longest piece goes first, into the fullest sequence
that still has room for it; a segment tree over remaining capacities finds that sequence.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from fundcast.llm.support import arrow_schema, in_small_batches, saved, slices
from fundcast.llm.tokens import WordTokenizer

BLOCK_TOKENS = 4_000_000
SCHEMA = ("sequence_id bigint, n_tokens int, id_bytes int, ids binary, cu_seqlens array<int>, "
          "position_resets array<int>, doc_ids array<bigint>, starts array<bigint>")


class CapacityTree:
    """Counts open sequences by remaining capacity; finds the smallest one that suffices."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.count = [0] * (2 * self.leaves)

    def add(self, capacity: int, n: int) -> None:
        at = capacity + self.leaves
        while at:
            self.count[at] += n
            at >>= 1

    def smallest(self, needed: int) -> int | None:
        """The smallest remaining capacity of at least ``needed``, or None."""
        at = needed + self.leaves
        while not self.count[at]:
            while at & 1:  # a right child: all of its parent's leaves are smaller or seen
                at >>= 1
            if not at:
                return None
            at += 1
        while at < self.leaves:
            at = 2 * at if self.count[2 * at] else 2 * at + 1
        return at - self.leaves


def best_fit_decreasing(lengths: list[int], capacity: int) -> list[list[int]]:
    """Item numbers per sequence, no sequence longer than ``capacity``."""
    tree, open_by_room, bins = CapacityTree(capacity), {}, []
    for item in sorted(range(len(lengths)), key=lambda i: (-lengths[i], i)):
        room = tree.smallest(lengths[item])
        if room is None:
            room, at = capacity, len(bins)
            bins.append([])
        else:
            at = open_by_room[room].pop()
            tree.add(room, -1)
        bins[at].append(item)
        if left := room - lengths[item]:
            open_by_room.setdefault(left, []).append(at)
            tree.add(left, 1)
    return bins


def token_matrices(docs: DataFrame, tokenizer_path: str, capacity: int = 4096, end_id: int = 1,
                   pad_id: int = 0, block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """Write all documents as rows of packed id matrices and return the written table.

    Takes ``doc_id`` and ``text``. Every document ends with ``end_id``; null and empty
    texts are that one token. A document longer than ``capacity`` is cut into pieces and
    loses no token. One row is one sequence: ``ids`` holds ``capacity`` unsigned
    little-endian integers of ``id_bytes`` bytes, filled up with ``pad_id`` after
    ``n_tokens``; ``cu_seqlens`` are the cumulative segment lengths from 0;
    ``position_resets`` the places where positions start again at 0; ``doc_ids`` and
    ``starts`` name each segment's document and its first token there.
    """
    arrow = arrow_schema(SCHEMA)

    def pack(batches):
        tokenizer = WordTokenizer(tokenizer_path)
        kind = np.dtype("<u2" if tokenizer.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        next_id = TaskContext.get().partitionId() << 32

        def write(pieces):
            nonlocal next_id
            rows = []
            for members in best_fit_decreasing([len(p[2]) for p in pieces], capacity):
                ends = np.cumsum([0] + [len(pieces[i][2]) for i in members])
                ids = np.full(capacity, pad_id, kind)
                ids[:ends[-1]] = np.concatenate([pieces[i][2] for i in members])
                rows.append({"sequence_id": next_id, "n_tokens": int(ends[-1]),
                             "id_bytes": kind.itemsize, "ids": ids.tobytes(),
                             "cu_seqlens": ends.tolist(), "position_resets": ends[:-1].tolist(),
                             "doc_ids": [pieces[i][0] for i in members],
                             "starts": [pieces[i][1] for i in members]})
                next_id += 1
            return pa.RecordBatch.from_pylist(rows, schema=arrow)

        pieces, waiting = [], 0
        for batch in batches:
            for part in slices(batch):
                for doc, text in zip(part["doc_id"].to_pylist(), part["text"].to_pylist()):
                    ids = np.append(tokenizer.encode(text), end_id).astype(kind)
                    pieces += [(doc, s, ids[s:s + capacity]) for s in range(0, len(ids), capacity)]
                    waiting += len(ids)
                    if waiting >= block_tokens:
                        yield write(pieces)
                        pieces, waiting = [], 0
        if pieces:
            yield write(pieces)

    return saved(in_small_batches(docs.select("doc_id", "text")).mapInArrow(pack, SCHEMA), "token-matrices")
