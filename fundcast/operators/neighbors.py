"""Exact k nearest neighbours in three dimensions without pairing every query with
every training row.

1. Training rows at one point are cut to the k smallest ids, since no query can use more
   of them (ties go to smaller ids). A point shared by a third of the data costs k rows.
2. Rows are sorted along a curve that visits the cells of an octree in turn, and cut into
   leaves of at most ``leaf_rows`` rows. Dense regions get many small leaves, so no leaf is
   ever large. There are at most about ``MOST_LEAVES`` of them, whatever the size of the
   data, and only their boxes and row counts are sent to the tasks.
3. Query points are sorted along the same curve and cut into blocks of neighbours. The boxes
   give each point a radius that surely holds k rows; a block meets the leaves that reach into
   the radius of any of its points. A leaf thus moves once per block, not once per point.
4. One task per block compares its points with the rows it met and ranks them by (squared
   distance rounded to 9 places, id). Only the answer leaves the task.

``slack`` > 1 leaves out leaves that only reach into the outer part of the radius: the chosen
neighbours' largest distance is then at most ``slack`` times the exact k-th distance.

Queries and training rows carry a ``group``; a query only sees training rows of its
group (for cross-validation a training row is copied into every fold but its own).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundcast.session import work_folder

AXES = ("x", "y", "z")
LEAF_ROWS = 64
MOST_LEAVES = 100_000
# Points of a block, and training rows that it may meet before it is halved.
BLOCK_POINTS = 512
BLOCK_ROWS = 1 << 16
_COMPARED_AT_ONCE = 1 << 18
# Shifts and masks that move the bits of a 21-bit number three places apart.
_SPREAD = ((32, 0x1F00000000FFFF), (16, 0x1F0000FF0000FF), (8, 0x100F00F00F00F00F),
           (4, 0x10C30C30C30C30C3), (2, 0x1249249249249249))


def _curve_place(low: list[float], extent: float) -> Column:
    """Where a point lies along the octree's curve: the bits of its coordinates in turn."""
    place = F.lit(0).cast("long")
    for i, (axis, start) in enumerate(zip(AXES, low)):
        bits = F.floor((F.col(axis) - F.lit(start)) / F.lit(extent) * F.lit(float(2 ** 21 - 1))).cast("long")
        for shift, mask in _SPREAD:
            bits = bits.bitwiseOR(F.shiftleft(bits, shift)).bitwiseAND(F.lit(mask))
        place = place.bitwiseOR(F.shiftleft(bits, i))
    return place


def _along_curve(rows: DataFrame, *ties: str) -> tuple[DataFrame, int]:
    """``rows`` sorted by group and along the curve, in ranges, and their number."""
    box = rows.agg(*[F.min(a) for a in AXES], *[F.max(a) for a in AXES], F.count(F.lit(1))).first()
    low, high, count = box[:3], box[3:6], box[6]
    if not count:
        return rows, 0
    extent = max(b - a for a, b in zip(low, high)) or 1.0
    order = ["group", "_place", *ties]
    placed = rows.withColumn("_place", _curve_place(low, extent))
    return placed.repartitionByRange(*order).sortWithinPartitions(*order).drop("_place"), count


def _leaves(rows: DataFrame, leaf_rows: int, folder: str) -> DataFrame:
    """``rows`` with the number of their ``leaf``; leaves hold rows of one group each."""
    ordered, count = _along_curve(rows, "tid")
    size = max(leaf_rows, -(-count // MOST_LEAVES))
    # Numbers rise by one within a partition and start at a multiple of 2^33.
    (ordered.withColumn("_number", F.monotonically_increasing_id())
     .withColumn("leaf", F.col("_number") - (F.col("_number") % F.lit(2 ** 33)) % F.lit(size))
     .drop("_number").write.parquet(folder))
    return rows.sparkSession.read.schema(f"{_ddl(rows)}, leaf long").parquet(folder)


def _ddl(df: DataFrame) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema)


def _sure_radius(far: np.ndarray, counts: np.ndarray, k: int) -> np.ndarray:
    """Per row of ``far`` (squared distances to the far ends of leaves): the least that covers k rows."""
    some = np.argpartition(far, min(k, len(counts)) - 1, axis=1)[:, :k]  # no leaf is empty
    reached = np.take_along_axis(far, some, axis=1)
    order = np.argsort(reached, axis=1)
    enough = counts[np.take_along_axis(some, order, axis=1)].cumsum(axis=1) >= min(k, counts.sum())
    return np.take_along_axis(np.take_along_axis(reached, order, axis=1), enough.argmax(axis=1)[:, None], axis=1)


def _reach(first: np.ndarray, last: np.ndarray, low: np.ndarray, high: np.ndarray, counts: np.ndarray,
           k: int, slack: float = 1.0) -> np.ndarray:
    """Which leaves each box from ``first`` to ``last`` (a point, if they are equal) has to read."""
    under, over = low - last[:, None], first[:, None] - high
    near = (np.maximum(np.maximum(under, over), 0) ** 2).sum(axis=2)
    far = (np.maximum(high - first[:, None], last[:, None] - low) ** 2).sum(axis=2)
    radius = _sure_radius(far, counts, k)
    return (near <= radius / slack ** 2 + 1e-8) | (far <= radius)


def _blocks(points: np.ndarray, low: np.ndarray, high: np.ndarray, counts: np.ndarray, k: int,
            slack: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Blocks of successive points, each with the places of the leaves that any of them has to read."""
    waiting = [points[i:i + BLOCK_POINTS] for i in range(0, len(points), BLOCK_POINTS)]
    while waiting:
        part = waiting.pop()
        some = np.flatnonzero(_reach(part.min(axis=0)[None], part.max(axis=0)[None], low, high, counts, k)[0])
        if len(part) == 1 or len(part) * len(some) <= _COMPARED_AT_ONCE:
            read = some[_reach(part, part, low[some], high[some], counts[some], k, slack).any(axis=0)]
            if len(part) == 1 or counts[read].sum() <= BLOCK_ROWS:
                yield part, read
                continue
        waiting += np.array_split(part, 2)


def _rank(points: np.ndarray, rows: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The k nearest ``rows`` of each point, as (point, rank, row, squared distance) in that order.

    ``rows`` are sorted by id, so that of equally distant ones the earlier come first.
    """
    found = []
    step, most = max(1, _COMPARED_AT_ONCE // len(rows)), min(k, len(rows))
    for start in range(0, len(points), step):
        x, y, z = (points[start:start + step, i, None] - rows[:, i] for i in range(3))
        d2 = x * x + y * y + z * z
        last = np.partition(d2, most - 1, axis=1)[:, most - 1, None]
        point, row = np.nonzero(d2 <= last * (1 + 1e-12) + 1e-8)
        rounded = np.rint(d2[point, row] * 1e9) / 1e9
        order = np.lexsort((row, rounded, point))
        point, row, rounded = point[order], row[order], rounded[order]
        rank = np.arange(len(point)) - np.searchsorted(point, point) + 1
        kept = rank <= k
        found.append((point[kept] + start, rank[kept], row[kept], rounded[kept]))
    return tuple(np.concatenate(part) for part in zip(*found))


def _search(queries: DataFrame, train: DataFrame, k: int, answer: Callable[[pd.DataFrame], pd.DataFrame],
            schema: str, slack: float = 1.0, leaf_rows: int = LEAF_ROWS, work_dir: str | None = None) -> DataFrame:
    """``answer`` for the neighbours of every distinct query point, as (group, x, y, z) and ``schema``.

    ``answer`` gets the neighbours of a block of points: (point, rank, tid, label, d2), sorted by
    point and rank. It returns rows with their ``point``.
    """
    spark = queries.sparkSession
    work = work_dir or work_folder(spark, "neighbours")
    by_point = Window.partitionBy("group", *AXES).orderBy("tid")
    capped = train.select("group", "tid", "label", *AXES).withColumn(
        "_rn", F.row_number().over(by_point)).where(F.col("_rn") <= k).drop("_rn")
    rows = _leaves(capped, leaf_rows, f"{work}/leaves")
    boxes = rows.groupBy("group", "leaf").agg(
        *[F.min(a).alias(f"low_{a}") for a in AXES], *[F.max(a).alias(f"high_{a}") for a in AXES],
        F.count(F.lit(1)).alias("n")).toPandas()
    shared = spark.sparkContext.broadcast({
        group: (own["leaf"].to_numpy(), *(own[[f"{side}_{a}" for a in AXES]].to_numpy() for side in ("low", "high")),
                own["n"].to_numpy()) for group, own in boxes.groupby("group")})

    def meet(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            for group, points in batch.groupby("group"):
                if group not in shared.value:
                    continue
                leaves, *own = shared.value[group]
                for part, read in _blocks(points[list(AXES)].to_numpy(), *own, k, slack):
                    yield pd.DataFrame({"block": [block], "group": [group], "leaves": [leaves[read]],
                                        **{a: [part[:, i]] for i, a in enumerate(AXES)}})
                    block += 1

    points, _ = _along_curve(queries.select("group", *AXES).distinct())
    group_type = f"`group` {queries.schema['group'].dataType.simpleString()}"
    block_schema = f"block long, {group_type}, leaves array<long>, x array<double>, y array<double>, z array<double>"
    points.mapInPandas(meet, block_schema).write.parquet(f"{work}/blocks")
    blocks = spark.read.schema(block_schema).parquet(f"{work}/blocks")

    fields = ("tid", "label", *AXES)
    packed = rows.groupBy("group", "leaf").agg(F.collect_list(F.struct(*fields)).alias("_rows")).select(
        "group", "leaf", *[F.col(f"_rows.{name}").alias(name) for name in fields])
    met = blocks.select(F.col("block").alias("_block"), "group", F.explode("leaves").alias("leaf")).join(
        packed.hint("merge"), ["group", "leaf"]).drop("group", "leaf")

    def compare(block: pd.DataFrame, leaves: pd.DataFrame) -> pd.DataFrame:
        tid, label, *axes = (np.concatenate(leaves[name].to_list()) for name in fields)
        order = np.argsort(tid, kind="stable")
        at = np.column_stack([block[a].iloc[0] for a in AXES])
        point, rank, row, d2 = _rank(at, np.column_stack(axes)[order], k)
        found = answer(pd.DataFrame({"point": point, "rank": rank, "tid": tid[order][row],
                                     "label": label[order][row], "d2": d2}))
        own = at[found["point"].to_numpy()]
        return found.drop(columns="point").assign(group=block["group"].iloc[0], **{
            a: own[:, i] for i, a in enumerate(AXES)})

    return blocks.drop("leaves").groupBy("block").cogroup(met.groupBy("_block")).applyInPandas(
        compare, f"{group_type}, x double, y double, z double, {schema}")


def knn_search(queries: DataFrame, train: DataFrame, k: int, **kw) -> DataFrame:
    """Neighbours of every distinct query point.

    ``queries``: (group, x, y, z); ``train``: (group, tid, label, x, y, z), no NULLs.
    Returns (group, x, y, z, rank, tid, label, d2) with rank 1..min(k, rows of the
    group), ordered by (d2 rounded to 9 places, tid). ``slack`` and ``leaf_rows`` are
    described above; leaves and blocks are written below ``work_dir`` (a fresh work folder
    by default).
    """
    types = {name: train.schema[name].dataType.simpleString() for name in ("tid", "label")}
    return _search(queries, train, k, lambda found: found,
                   f"rank int, tid {types['tid']}, label {types['label']}, d2 double", **kw)


def neighbour_share(queries: DataFrame, train: DataFrame, k: int, **kw) -> DataFrame:
    """Per query row (qid, group, x, y, z): expired share among its k nearest training
    rows of the same group, as (qid, knn_pred)."""
    def share(found: pd.DataFrame) -> pd.DataFrame:
        labels = found.groupby("point")["label"]
        return (labels.sum() / labels.size()).rename("knn_pred").reset_index()

    per_point = _search(queries, train, k, share, "knn_pred double", **kw)
    return queries.join(per_point.hint("merge"), ["group", *AXES], "left").select("qid", "knn_pred")


def cross_fold_training(train: DataFrame, k_folds: int) -> DataFrame:
    """Copy each training row (tid, label, fold, x, y, z) into the group of every other fold."""
    return train.select("tid", "label", *AXES, F.explode(F.filter(
        F.sequence(F.lit(0), F.lit(k_folds - 1)), lambda g: g != F.col("fold"))).alias("group"))


def share_by_k(queries: DataFrame, train: DataFrame, ks: list[int], **kw) -> DataFrame:
    """Per query row and each k of ``ks``: expired share among its k nearest rows, as
    (qid, label, k, pred). ``queries`` carries (qid, group, label, x, y, z)."""
    def shares(found: pd.DataFrame) -> pd.DataFrame:
        expired = found.groupby("point")["label"].cumsum().to_numpy()
        point, first, available = np.unique(found["point"], return_index=True, return_counts=True)
        taken = np.minimum(np.array(ks), available[:, None])
        return pd.DataFrame({"point": point, "preds": list(expired[first[:, None] + taken - 1] / taken)})

    per_point = _search(queries, train, max(ks), shares, "preds array<double>", **kw)
    each = F.explode(F.arrays_zip(F.array(*[F.lit(k) for k in ks]).alias("k"), F.col("preds").alias("pred")))
    return queries.join(per_point.hint("merge"), ["group", *AXES]).select(
        "qid", "label", each.alias("_p")).select("qid", "label", "_p.k", "_p.pred")
