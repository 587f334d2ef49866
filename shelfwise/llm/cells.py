"""Vectors grouped into cells, and rows sent to the cells where they have work."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Cells of any one table; summaries of cells go to the driver, plans for them to every task.
MOST_CELLS = 1024


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Rows of equal length as a matrix."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1) if len(column) else np.zeros((0, 1))


def unit_rows(vectors: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1, in doubles; rows must not be zero."""
    v = vectors.astype(np.float64)
    v /= np.abs(v).max(axis=1, keepdims=True, initial=0)
    return v / np.sqrt((v**2).sum(axis=1, keepdims=True))


def spherical_k_means(units: np.ndarray, k: int, rounds: int = 8, seed: int = 0) -> np.ndarray:
    """Centres of at most ``k`` groups of unit vectors, by cosine.

    The first centres are rows, drawn the more often the farther they lie from
    those before them, so a group that holds many rows gets one of its own.
    """
    rng = np.random.default_rng(seed)
    centres, gap = [units[0]], np.full(len(units), np.inf)
    while len(centres) < k:
        gap = np.minimum(gap, np.maximum(0, 1 - units @ centres[-1]))
        if gap.sum() <= 1e-9 * len(units):
            break
        centres.append(units[rng.choice(len(units), p=gap / gap.sum())])
    centres = np.array(centres)
    for _ in range(rounds):
        sums = np.zeros_like(centres)
        np.add.at(sums, (units @ centres.T).argmax(axis=1), units)
        length = np.sqrt((sums**2).sum(axis=1))
        moved = length > 1e-9
        centres[moved] = sums[moved] / length[moved, None]
    return centres


def chosen_cells(goes: np.ndarray, cells: np.ndarray) -> pa.ListArray:
    """For each row of a mask, the cells that it marks."""
    ends = np.concatenate([[0], goes.sum(axis=1).cumsum()])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(cells[np.nonzero(goes)[1]], pa.int32()))


def meet(
    data: DataFrame, guests: DataFrame, solve: Callable[[pa.Table, pa.Table], pa.Table], schema: str,
    key: str = "id", data_rows: int = 16384, guest_rows: int = 16384,
) -> DataFrame:
    """Run ``solve(data rows, guests)`` on all pairs that meet in a cell.

    Data rows have a ``cell``; guests list theirs in ``cells``.  A cell's rows and
    its guests are dealt by ``key`` into parts of about ``data_rows`` and
    ``guest_rows``, and every part of the one meets every part of the other, so
    no task holds a large cell whole.  Rows of cells without guests aren't sent.
    Both tables are read twice and should be written ones.
    """
    asked = guests.select(F.explode("cells").alias("cell")).groupBy("cell").agg(F.count("*").alias("guests"))
    plan = F.broadcast(  # one row per cell, MOST_CELLS at most
        data.groupBy("cell").agg(F.count("*").alias("rows")).join(asked, "cell")
        .select("cell", F.ceil(F.col("rows") / data_rows).alias("slices"), F.ceil(F.col("guests") / guest_rows).alias("blocks"))
    )

    def dealt(side: DataFrame, own: str, other: str) -> DataFrame:
        mine = F.pmod(F.xxhash64(key), F.col(f"{own}s")).alias(own)
        theirs = F.explode(F.sequence(F.lit(0).cast("long"), F.col(f"{other}s") - 1)).alias(other)
        return side.join(plan, "cell").select(mine, theirs, *side.columns).groupBy("cell", "slice", "block")

    visits = guests.select(F.explode("cells").alias("cell"), *(c for c in guests.columns if c != "cells"))
    return dealt(data, "slice", "block").cogroup(dealt(visits, "block", "slice")).applyInArrow(solve, schema)
