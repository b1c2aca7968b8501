"""Hard negatives: rows of another label that are almost as close to an anchor as its positives.

Candidates are written along a Hilbert curve through the vector space, in Parquet blocks of
one label each, so that a block covers a small region. An index keeps the least and greatest
component of every block in each dimension. From these, interval arithmetic bounds the scores
that an anchor can have within a block, and only blocks that can change its result are read.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.dataset as ds
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundcast.llm.support import arrow_schema, file_store, in_small_batches, map_rows, saved, slices, task_count
from fundcast.llm.vectors import matrix
from fundcast.session import work_folder

POSITIVES, NEGATIVES = 5, 3
# Scores of negatives, in percent of the positive's score.
WINDOW = 50, 95
BLOCK_ROWS = 4096
CURVE_BITS = 4
ANCHORS_AT_ONCE = 256
NO_ID, NO_SCORE = 2 ** 63 - 1, 1 - 2 ** 63
INDEX = ("file string, part int, label int, n_rows bigint, n_anchors bigint, "
         "lows array<bigint>, highs array<bigint>")
FOUND = ("anchor_id bigint, positive_id bigint, rank int, negative_id bigint, positive_score bigint, "
         "negative_score bigint")


def hilbert_keys(cells: np.ndarray, bits: int = CURVE_BITS) -> list[bytes]:
    """The places of grid cells along a Hilbert curve, as keys that sort in its order.

    ``cells`` has a row of coordinates below ``2 ** bits`` for each cell.
    """
    x = cells.T.astype(np.uint32)
    for level in range(bits - 1, 0, -1):  # turn and mirror each cube the way the curve enters it
        lower = np.uint32((1 << level) - 1)
        for axis in x:
            far = (axis >> np.uint32(level)) & 1 == 1
            swapped = np.where(far, 0, (x[0] ^ axis) & lower)
            x[0] ^= np.where(far, lower, swapped)
            axis ^= swapped
    x = np.bitwise_xor.accumulate(x, axis=0)
    turned = np.zeros_like(x[-1])
    for level in range(bits - 1, 0, -1):
        turned ^= np.where((x[-1] >> np.uint32(level)) & 1 == 1, np.uint32((1 << level) - 1), np.uint32(0))
    x ^= turned
    planes = [(x >> np.uint32(level)) & 1 for level in range(bits - 1, -1, -1)]
    return [row.tobytes() for row in np.packbits(np.concatenate(planes).T.astype(np.uint8), axis=1)]


def write_blocks(vectors: DataFrame, anchors: Column, block_rows: int = BLOCK_ROWS) -> str:
    """Write all usable rows as blocks; return the path of the index table with their zone maps.

    ``vectors`` has ``vec_id``, ``label`` and the whole-number vector ``embedding``. Each
    block is a row group of a Parquet file in the shared work folder.
    """
    spark = vectors.sparkSession
    rows = vectors.where("label is not null and embedding is not null").select(
        F.col("vec_id").cast("long"), F.col("label").cast("int"), F.coalesce(anchors, F.lit(False)).alias("anchor"),
        "embedding")
    count, width, low, high = rows.agg(
        F.count(F.lit(1)), F.max(F.size("embedding")), F.min(F.array_min("embedding")),
        F.max(F.array_max("embedding"))).first()
    width, low, high = max(width or 0, 1), min(low or 0, 0), max(high or 0, 0)
    if max(-low, high) >= 2 ** 31:
        raise OverflowError("components must fit 32 bits")

    def make():
        def key(batch: pa.RecordBatch) -> dict:
            cells = ((matrix(batch["embedding"], width) - low) << CURVE_BITS) // (high - low + 1)
            return {**{c: batch[c] for c in batch.schema.names}, "place": hilbert_keys(cells)}

        return key

    keyed = saved(map_rows(rows, make, "vec_id bigint, label int, anchor boolean, embedding array<bigint>, place binary"),
                  "curve-places")
    order = ["label", "place", "vec_id"]
    ordered = keyed.repartitionByRange(task_count(spark, count, 16 * block_rows, block_rows), *order)
    folder, arrow = work_folder(spark, "vector-blocks"), arrow_schema(INDEX)
    layout = pa.schema([("vec_id", pa.int64()), ("anchor", pa.bool_()), ("vector", pa.binary(4 * width))])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = file_store(folder)
        store.create_dir(path)
        name, index, held = f"{TaskContext.get().taskAttemptId():08d}.parquet", [], []
        with pq.ParquetWriter(f"{path}/{name}", layout, filesystem=store, compression="zstd") as out:
            def flush() -> None:
                rows = pa.Table.from_batches(held).combine_chunks().to_batches()[0]
                values = matrix(rows["embedding"], width)
                packed = pa.FixedSizeBinaryArray.from_buffers(
                    layout.field("vector").type, len(values), [None, pa.py_buffer(values.astype("<i4").tobytes())])
                out.write_table(pa.table([rows["vec_id"], rows["anchor"], packed], schema=layout), len(values))
                index.append({"file": f"{folder}/{name}", "part": len(index), "label": rows["label"][0].as_py(),
                              "n_rows": len(values), "n_anchors": rows["anchor"].true_count,
                              "lows": values.min(axis=0), "highs": values.max(axis=0)})
                held.clear()

            for batch in batches:
                labels = batch["label"].to_numpy()
                start = 0
                while start < len(labels):
                    size = sum(map(len, held))
                    if held and (size == block_rows or held[0]["label"][0].as_py() != labels[start]):
                        flush()
                        size = 0
                    same = np.append(labels[start:start + block_rows - size] != labels[start], True).argmax()
                    held.append(batch.slice(start, same))
                    start += same
            if held:
                flush()
        yield pa.RecordBatch.from_pylist(index, schema=arrow)

    path = work_folder(spark, "zone-maps")
    in_small_batches(ordered.sortWithinPartitions(*order)).mapInArrow(write, INDEX).write.parquet(path)
    return path


class Best:
    """The ``k`` highest scores of each slot with their ids; smaller ids win ties."""

    def __init__(self, slots: int, k: int):
        self.scores, self.ids = np.full((slots, k), NO_SCORE), np.full((slots, k), NO_ID)

    def offer(self, slots: np.ndarray, scores: np.ndarray, low: np.ndarray, high: np.ndarray, ids: np.ndarray) -> None:
        """Take in the rows of a block: ``scores`` has a row per slot and a column per id.

        Only scores from ``low`` to ``high`` of their slot count.
        """
        k, kind = self.scores.shape[1], scores.dtype
        last, last_id = self.scores[slots, -1], self.ids[slots, -1]
        inside = ((scores >= np.maximum(low, last).astype(kind)[:, None])
                  & (scores <= np.broadcast_to(high, len(slots)).astype(kind)[:, None]))
        if len(many := np.flatnonzero(inside.sum(axis=1) > 16 * k)):  # only the best of these can stay
            least = np.partition(np.where(inside[many], scores[many], kind.type(NO_SCORE)), -k, axis=1)[:, -k]
            inside[many] &= scores[many] >= least[:, None]
        row, column = np.nonzero(inside)
        score, new = scores[row, column].astype(np.int64), ids[column]
        better = (score > last[row]) | (new < last_id[row])
        row, score, new = row[better], score[better], new[better]
        if not len(row):
            return
        touched = np.unique(row)
        row = np.concatenate([np.repeat(touched, k), row])
        score = np.concatenate([self.scores[slots[touched]].ravel(), score])
        new = np.concatenate([self.ids[slots[touched]].ravel(), new])
        order = np.lexsort((new, -score, row))
        kept = order[np.searchsorted(row[order], touched)[:, None] + np.arange(k)]
        self.scores[slots[touched]], self.ids[slots[touched]] = score[kept], new[kept]


def score_matrix(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """All inner products of the rows of two matrices of whole numbers, exactly.

    Every partial sum is at most the product of the longest vectors, so a number type that
    holds this product without rounding is enough.
    """
    longest = (np.sqrt((a.astype(float) ** 2).sum(axis=1).max(initial=0))
               * np.sqrt((b.astype(float) ** 2).sum(axis=1).max(initial=0)))
    if longest >= 2 ** 62:
        raise OverflowError("scores must fit 64 bits")
    kind = np.float32 if longest < 2 ** 23 else np.float64 if longest < 2 ** 52 else np.int64
    return a.astype(kind) @ b.astype(kind).T


class Blocks:
    """Reads blocks, keeping the last few, and their zone maps."""

    def __init__(self, index: str):
        store, path = file_store(index)
        self.index = ds.dataset(path, filesystem=store, format="parquet")
        self.file = lru_cache(maxsize=64)(self._file)
        self.read = lru_cache(maxsize=32)(self._read)

    def _file(self, name: str) -> pq.ParquetFile:
        store, path = file_store(name)
        return pq.ParquetFile(store.open_input_file(path))

    def _read(self, name: str, part: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids, anchor marks and vectors of one block."""
        rows = self.file(name).read_row_group(part)
        vectors = rows["vector"].combine_chunks()
        if isinstance(vectors, pa.ChunkedArray):
            vectors = vectors.chunk(0)
        values = np.frombuffer(vectors.buffers()[1], "<i4", len(rows) * vectors.type.byte_width // 4,
                               vectors.offset * vectors.type.byte_width)
        return (rows["vec_id"].fill_null(NO_ID).to_numpy(), rows["anchor"].to_numpy(), values.reshape(len(rows), -1))

    def bounded(self, anchors: np.ndarray, label: int, same: bool) -> Iterator[tuple[str, int, np.ndarray, np.ndarray]]:
        """Blocks with this label, or with others, and the least and greatest score of each anchor there.

        Zone maps are read in batches; within one, blocks with the highest scores come first.
        """
        up, down = np.maximum(anchors, 0).astype(float), np.minimum(anchors, 0).astype(float)
        chosen = ds.field("label") == label if same else ds.field("label") != label
        for batch in self.index.to_batches(filter=chosen, columns=["file", "part", "lows", "highs"], batch_size=4096):
            if not batch.num_rows:
                continue
            lows, highs = (matrix(batch[c], anchors.shape[1]).astype(float) for c in ("lows", "highs"))
            rounding = 1e-14 * (up - down) @ np.maximum(np.abs(lows), np.abs(highs)).T
            least, most = up @ lows.T + down @ highs.T - rounding, up @ highs.T + down @ lows.T + rounding
            for i in np.argsort(-most.max(axis=0), kind="stable"):
                yield batch["file"][i].as_py(), batch["part"][i].as_py(), least[:, i], most[:, i]


def _mine(blocks: Blocks, label: int, homes: list[tuple[str, int, int]], positives: int, negatives: int,
          window: tuple[int, int]) -> dict:
    """The result for anchors of one label, each given by its block and its row there."""
    found = [blocks.read(*home[:2]) for home in homes]
    ids = np.array([block[0][home[2]] for block, home in zip(found, homes)])
    vectors = np.array([block[2][home[2]] for block, home in zip(found, homes)])
    near = Best(len(homes), positives)
    for name, part, _, most in blocks.bounded(vectors, label, same=True):
        some = np.flatnonzero(most >= near.scores[:, -1])
        if len(some):
            others, _, candidates = blocks.read(name, part)
            scores = score_matrix(vectors[some], candidates)
            for i, anchor in enumerate(some):
                if homes[anchor][:2] == (name, part):  # an anchor is no positive of its own
                    scores[i, homes[anchor][2]] = NO_SCORE
            near.offer(some, scores, np.full(len(some), NO_SCORE // 2), NO_ID, others)

    # One slot for each anchor and positive; a slot without a positive has an empty window.
    known = near.scores > NO_SCORE
    target = np.where(known, near.scores, 0).astype(object)
    low = np.where(known, -((-window[0] * target) // 100), 1).astype(np.int64)
    high = np.where(known, (window[1] * target) // 100, 0).astype(np.int64)
    far = Best(known.size, negatives)
    for name, part, least, most in blocks.bounded(vectors, label, same=False):
        third = far.scores[:, -1].reshape(known.shape)
        wanted = (low <= high) & (least[:, None] <= high) & (most[:, None] >= np.maximum(low, third))
        some = np.flatnonzero(wanted.any(axis=1))
        if len(some):
            others, _, candidates = blocks.read(name, part)
            scores = score_matrix(vectors[some], candidates)
            for j in range(positives):
                rows = np.flatnonzero(wanted[some, j])
                if len(rows):
                    at = some[rows]
                    far.offer(at * positives + j, scores if len(rows) == len(some) else scores[rows],
                              low[at, j], high[at, j], others)

    slot, rank = np.nonzero(far.scores > NO_SCORE)
    anchor = slot // positives
    columns = (ids[anchor], near.ids.ravel()[slot], rank + 1, far.ids[slot, rank], near.scores.ravel()[slot],
               far.scores[slot, rank])
    return {name.split()[0]: pa.array(values, mask=values == NO_ID) for name, values in zip(FOUND.split(", "), columns)}


def hard_negatives(vectors: DataFrame, anchors: Column, positives: int = POSITIVES, negatives: int = NEGATIVES,
                   window: tuple[int, int] = WINDOW, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """For each anchor and each of its positives, the closest rows of other labels in a score window.

    ``vectors`` has ``vec_id``, ``label`` and the whole-number vector ``embedding``; rows for
    which ``anchors`` holds are searched against all. A score is an inner product. An
    anchor's positives are the ``positives`` other rows of its label with the highest scores.
    Negatives score between ``window`` percent of the positive's score, so a positive with
    a negative score has none. Ties go to the smaller id, missing ids last. Rows without a
    label or vector take no part; repeated rows count separately; a shorter vector ends in zeros.
    """
    spark = vectors.sparkSession
    index = write_blocks(vectors, anchors, block_rows)
    homes = spark.read.parquet(index).where("n_anchors > 0").select("label", "file", "part", "n_anchors")
    total = homes.agg(F.sum("n_anchors")).first()[0] or 0
    tasks = task_count(spark, total, 8 * ANCHORS_AT_ONCE, ANCHORS_AT_ONCE // 8)
    arrow = arrow_schema(FOUND)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks, waiting = Blocks(index), {}
        for batch in batches:
            for home in batch.to_pylist():
                own = waiting.setdefault(home["label"], [])
                marks = blocks.read(home["file"], home["part"])[1]
                own += [(home["file"], home["part"], int(row)) for row in np.flatnonzero(marks)]
                while len(own) >= ANCHORS_AT_ONCE:
                    yield from found(blocks, home["label"], own[:ANCHORS_AT_ONCE])
                    del own[:ANCHORS_AT_ONCE]
        for label, own in waiting.items():
            if own:
                yield from found(blocks, label, own)

    def found(blocks: Blocks, label: int, own: list) -> Iterator[pa.RecordBatch]:
        yield pa.RecordBatch.from_pydict(_mine(blocks, label, own, positives, negatives, window), schema=arrow)

    return homes.repartitionByRange(tasks, "label", "file", "part").mapInArrow(search, FOUND)
