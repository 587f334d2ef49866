"""Hard negatives: rows of another label that score nearly as high as an anchor's positives.

The anchors that meet a block of rows are joined by a spanning tree of short
edges.  A row's score with an anchor differs from its score with the anchor's
parent by at most the edge's length times the row's, so whole stretches of the
tree can be told to lie outside the wanted scores.  Only what may lie inside is
scored again.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.llm.cells import MOST_CELLS, chosen_cells, matrix, meet
from shelfwise.llm.neighbours import best_rows, exact_products
from shelfwise.sources.workspace import new_work_dir

BLOCK_ROWS = 4096
ANCHOR_ROWS = 1024


class AnchorTree:
    """A minimal spanning tree over anchors, by distance."""

    def __init__(self, anchors: np.ndarray):
        self.anchors = anchors
        points = anchors.astype(np.float64)
        squares = (points**2).sum(axis=1)
        self.parent = np.full(len(anchors), -1)
        near, via, depth = np.full(len(anchors), np.inf), np.zeros(len(anchors), int), np.zeros(len(anchors), int)
        waiting, at = np.ones(len(anchors), bool), 0
        for _ in range(len(anchors) - 1):
            waiting[at] = False
            far = squares + squares[at] - 2 * points @ points[at]
            closer = waiting & (far < near)
            near[closer], via[closer] = far[closer], at
            at = int(np.where(waiting, near, np.inf).argmin())
            self.parent[at], depth[at] = via[at], depth[via[at]] + 1
        self.edge = np.sqrt(((points - points[self.parent]) ** 2).sum(axis=1)) * (1 + 1e-9)
        self.levels = [np.flatnonzero(depth == d) for d in range(int(depth.max(initial=0)) + 1)]

    def scores(self, rows: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Scores of all anchors (down) with ``rows`` (across), and where they are
        exact; elsewhere they can't lie between the anchor's ``low`` and ``high``."""
        length = np.sqrt((rows.astype(np.float64) ** 2).sum(axis=1))
        score, exact = np.zeros((len(self.anchors), len(rows)), np.int64), np.zeros((len(self.anchors), len(rows)), bool)
        off = np.zeros(score.shape)  # how far the true score may be
        for level in self.levels:
            up = self.parent[level]
            if up[0] < 0:
                maybe = np.ones((1, len(rows)), bool)
            else:
                score[level] = score[up]
                off[level] = off[up] + self.edge[level, None] * length + 1
                maybe = (score[level] + off[level] >= low[level, None]) & (score[level] - off[level] <= high[level, None])
            some = np.flatnonzero(maybe.any(axis=0))
            if len(some):
                place = np.ix_(level, some)
                score[place], off[place], exact[place] = exact_products(self.anchors[level], rows[some]), 0, True
        return score, exact


def _sorted_by_id(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    ids = table["id"].to_numpy()
    order = np.argsort(ids, kind="stable")
    return ids[order], table["label"].to_numpy()[order], matrix(table["v"])[order]


def _positives(mine: pa.Table, guests: pa.Table, k: int) -> pa.Table:
    """The best rows of their own label for each anchor."""
    found = [np.zeros((0, 3), np.int64)]
    ids, labels, vectors = _sorted_by_id(mine)
    anchor_ids, anchor_labels, anchors = _sorted_by_id(guests)
    for label in np.intersect1d(labels, anchor_labels):
        rows, asking = np.flatnonzero(labels == label), np.flatnonzero(anchor_labels == label)
        tree, least = AnchorTree(anchors[asking]), np.full(len(asking), -np.inf)
        best = [(np.zeros(0, np.int64),) * 2] * len(asking)
        for i in range(0, len(rows), BLOCK_ROWS):
            some = rows[i : i + BLOCK_ROWS]
            scores, exact = tree.scores(vectors[some], least, np.full(len(asking), np.inf))
            exact &= ids[some] != anchor_ids[asking, None]
            for a in np.flatnonzero(exact.any(axis=1)).tolist():
                at = np.flatnonzero(exact[a])
                both, names = (np.concatenate(pair) for pair in zip(best[a], (scores[a, at], ids[some[at]]), strict=True))
                first = best_rows(both, k)  # ids ascend, so the first of equal scores has the smallest
                first.sort()
                best[a] = both[first], names[first]
                if len(first) == k:
                    least[a] = both[first].min()
        found += [np.column_stack([np.full(len(s), anchor_ids[a]), n, s]) for a, (s, n) in zip(asking, best, strict=True)]
    rows = np.concatenate(found)
    return pa.table({name: rows[:, i] for i, name in enumerate(("anchor_id", "positive_id", "positive_score"))})


def _windows(scores: list[int], least_percent: int, most_percent: int) -> list[tuple[int, int]]:
    """Lowest and highest score of a negative for each positive's score."""
    return [(-(-s * least_percent // 100), s * most_percent // 100) for s in scores]


def _negatives(mine: pa.Table, guests: pa.Table, k: int, percents: tuple[int, int]) -> pa.Table:
    """The best rows of other labels within the score window of each of an anchor's positives."""
    found = [np.zeros((0, 6), np.int64)]
    if len(mine) and len(guests):
        ids, labels, vectors = _sorted_by_id(mine)
        anchor_ids, anchor_labels = guests["id"].to_numpy(), guests["label"].to_numpy()
        positives = [[(p["positive_id"], p["positive_score"]) for p in best] for best in guests["positives"].to_pylist()]
        windows = [_windows([score for _, score in best], *percents) for best in positives]
        low, high = np.array([min(w)[0] for w in windows]), np.array([max(h for _, h in w) for w in windows])
        tree = AnchorTree(matrix(guests["v"]))
    for i in range(0, len(mine) if len(guests) else 0, BLOCK_ROWS):
        some = slice(i, i + BLOCK_ROWS)
        scores, fits = tree.scores(vectors[some], low, high)
        fits &= (scores >= low[:, None]) & (scores <= high[:, None])
        fits &= (labels[some] != anchor_labels[:, None]) & (ids[some] != anchor_ids[:, None])
        for a in np.flatnonzero(fits.any(axis=1)).tolist():
            at = np.flatnonzero(fits[a])
            at = at[np.argsort(-scores[a, at], kind="stable")]
            falling = -scores[a, at]
            for place, (positive, (least, most)) in enumerate(zip(positives[a], windows[a], strict=True)):
                first, end = np.searchsorted(falling, -most), np.searchsorted(falling, -least, "right")
                best = at[first : min(first + k, end)]
                same = np.full((len(best), 4), (anchor_ids[a], place, *positive))
                found.append(np.column_stack([same, ids[some][best], scores[a, best]]))
    names = ("anchor_id", "place", "positive_id", "positive_score", "negative_id", "negative_score")
    return pa.table({name: column for name, column in zip(names, np.concatenate(found).T, strict=True)})


def mine_hard_negatives(
    data: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 3, least_percent: int = 50, most_percent: int = 95,
    id_col: str = "id", label_col: str = "label", vector_col: str = "vector", slice_rows: int = 16384,
) -> DataFrame:
    """Negatives for every anchor and each of its positives.

    Both tables have a whole-number id and label and a vector of whole numbers
    (array of long).  The score is the inner product.  An anchor's positives are
    its ``positives`` best rows of the same label; to each belong the
    ``negatives`` best rows of other labels that score between ``least_percent``
    and ``most_percent`` of it.  Equal scores go to the smaller id; rows under
    the anchor's own id are no candidates; fewer candidates give fewer rows.
    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score`` and ``negative_score``.  Rows with a null id, label or
    vector take no part; shorter vectors count as padded with zeros; an anchor
    whose id repeats is asked once.  A hundred times a score must fit in a long.
    """
    spark = data.sparkSession
    folder = new_work_dir(spark, "hard-negatives")
    out = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"

    def cleaned(side: DataFrame) -> DataFrame:
        named = (side[id_col].cast("long").alias("id"), side[label_col].cast("long").alias("label"), side[vector_col].alias("v"))
        return side.select(*named).dropna()

    data, anchors = cleaned(data), cleaned(anchors).dropDuplicates(["id"])
    rows, width = data.agg(F.count("*"), F.max(F.size("v"))).first()
    asked_width = anchors.agg(F.max(F.size("v"))).first()[0]
    if not rows or asked_width is None:
        return spark.createDataFrame([], out)
    width = max(width, asked_width, 1)
    pad = F.when(F.size("v") == width, F.col("v")).otherwise(F.concat("v", F.array_repeat(F.lit(0).cast("long"), F.lit(width) - F.size("v"))))
    data, anchors = data.withColumn("v", pad), anchors.withColumn("v", pad)

    # Pivots: a bounded sample of the rows, chosen by a hash of the id.
    sample = data.orderBy(F.xxhash64("id")).limit(min(MOST_CELLS // 4, max(1, math.isqrt(rows) // 8))).select("v").toArrow()
    pivots = np.unique(matrix(sample["v"]).astype(np.float64), axis=0)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            v = matrix(batch.column(2)).astype(np.float64)
            cell = ((pivots**2).sum(axis=1) - 2 * v @ pivots.T).argmin(axis=1)
            off = np.sqrt(((v - pivots[cell]) ** 2).sum(axis=1))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cell, pa.int32()), pa.array(off)], names=["id", "label", "v", "cell", "off"])

    data.mapInArrow(place, "id long, label long, v array<long>, cell int, off double").write.parquet(f"{folder}/rows")
    placed = spark.read.parquet(f"{folder}/rows")
    reach = placed.groupBy("cell").agg(F.max("off").alias("off")).toPandas()  # one row per pivot
    held, radius = reach["cell"].to_numpy(int), reach["off"].to_numpy(float)

    # Rows and anchors of one label meet; labels share a bounded number of cells.
    anchors.write.parquet(f"{folder}/anchors")
    anchors = spark.read.parquet(f"{folder}/anchors")
    by_label = F.pmod(F.xxhash64("label"), F.lit(MOST_CELLS)).cast("int")
    near = meet(
        placed.select(by_label.alias("cell"), "id", "label", "v"), anchors.select(F.array(by_label).alias("cells"), "id", "label", "v"),
        lambda mine, guests: _positives(mine, guests, positives), "anchor_id long, positive_id long, positive_score long",
        data_rows=slice_rows, guest_rows=ANCHOR_ROWS,
    )
    best = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    near = near.withColumn("place", F.row_number().over(best)).where(F.col("place") <= positives).groupBy("anchor_id").agg(
        F.sort_array(F.collect_list(F.struct("place", "positive_id", "positive_score"))).alias("positives")
    )
    asking = anchors.join(near, anchors["id"] == near["anchor_id"]).select("id", "label", "v", "positives")
    percents = least_percent, most_percent

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            v = matrix(batch.column(2)).astype(np.float64)
            middle, spread = v @ pivots[held].T, np.sqrt((v**2).sum(axis=1))[:, None] * radius * (1 + 1e-9) + 1
            goes = np.zeros(middle.shape, bool)
            for a, best in enumerate(batch.column(3).to_pylist()):
                for low, high in _windows([p["positive_score"] for p in best], *percents):
                    goes[a] |= (low <= high) & (middle[a] + spread[a] >= low) & (middle[a] - spread[a] <= high)
            yield pa.RecordBatch.from_arrays([*batch.columns, chosen_cells(goes, held)], names=["id", "label", "v", "positives", "cells"])

    shape = "array<struct<place:int,positive_id:long,positive_score:long>>"
    asking.mapInArrow(visit, f"id long, label long, v array<long>, positives {shape}, cells array<int>").write.parquet(f"{folder}/asking")
    found = meet(
        placed.select("cell", "id", "label", "v"), spark.read.parquet(f"{folder}/asking"),
        lambda mine, guests: _negatives(mine, guests, negatives, percents),
        "anchor_id long, place long, positive_id long, positive_score long, negative_id long, negative_score long",
        data_rows=slice_rows, guest_rows=ANCHOR_ROWS,
    )
    best = Window.partitionBy("anchor_id", "place").orderBy(F.desc("negative_score"), "negative_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )
