"""Exact top-k search by inner product, as a Voronoi join.

Data vectors are grouped by their nearest pivot.  Adding one coordinate that
brings all data vectors to the same length turns the largest inner product into
the smallest distance, where the triangle inequality holds.  Each cell's
summary (its radius and the few rows nearest to its pivot) bounds how far a
query's k-th neighbour can lie, so a query is copied only to the cells that can
hold one of its neighbours, and each cell solves its queries locally.  Large
cells and crowds of queries are cut into parts of bounded size, and data rows are
sent only to parts that have queries.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.llm.cells import chosen_cells, matrix, meet
from shelfwise.sources.workspace import new_work_dir


def usable(vector: Column) -> Column:
    """Whether a vector and all its components are there and finite."""
    return vector.isNotNull() & F.forall(
        vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double")) < float("inf"))
    )


def to_fixed_point(vector: Column, scale: int) -> Column:
    """Components times ``scale``, rounded down to whole numbers: inner products
    are then exact and the same on every machine."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("long"))


def _distances(rows: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    squares = (rows**2).sum(axis=1)[:, None] + (pivots**2).sum(axis=1) - 2 * rows @ pivots.T
    return np.sqrt(np.maximum(squares, 0))


def _lifted(vectors: np.ndarray, square: float | None) -> np.ndarray:
    """Data vectors brought to length sqrt(square); queries (None) get a zero."""
    v = vectors.astype(np.float64)
    last = np.zeros(len(v)) if square is None else np.sqrt(np.maximum(square - (v**2).sum(axis=1), 0))
    return np.column_stack([v, last])


def exact_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Integer inner products; in doubles while those hold every sum exactly."""
    largest = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1]
    if largest < 2**53:
        return (a.astype(np.float64) @ b.astype(np.float64).T).astype(np.int64)
    return a @ b.T


def best_rows(scores: np.ndarray, k: int) -> np.ndarray:
    """Positions of the k highest scores, the first of equal ones."""
    if len(scores) > k:
        least = np.partition(scores, len(scores) - k)[len(scores) - k]
        above, equal = np.flatnonzero(scores > least), np.flatnonzero(scores == least)
        picked = np.concatenate([above, equal[: k - len(above)]])
    else:
        picked = np.arange(len(scores))
    return picked[np.lexsort((picked, -scores[picked]))]


def top_k_by_product(
    data: DataFrame,
    queries: DataFrame,
    k: int,
    id_col: str = "id",
    vector_col: str = "vector",
    slice_rows: int = 16384,
    query_rows: int = 16384,
    most_pivots: int = 256,
) -> DataFrame:
    """The ``k`` data rows with the largest inner product for every query.

    Both sides have a long id and a vector of whole numbers (array of long); a
    query's own id is no candidate.  Returns ``query_id``, ``rank`` (from 1),
    ``match_id`` and ``score``; equal scores go to the smaller id.  Fewer
    candidates than ``k`` give fewer rows.  Rows with a null id or vector take
    no part; shorter vectors count as padded with zeros; a query id that
    repeats is asked once, a data id that repeats can match more than once.
    Scores must fit in a long.
    """
    spark = data.sparkSession
    folder = new_work_dir(spark, "neighbours")

    def cleaned(side: DataFrame) -> DataFrame:
        return side.select(side[id_col].cast("long").alias("id"), side[vector_col].alias("v")).where("id IS NOT NULL AND v IS NOT NULL")

    data, queries = cleaned(data), cleaned(queries).dropDuplicates(["id"])
    square = F.aggregate("v", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))
    rows, data_width, longest = data.agg(F.count("*"), F.max(F.size("v")), F.max(square)).first()
    asked, query_width = queries.agg(F.count("*"), F.max(F.size("v"))).first()
    out = "query_id long, rank int, match_id long, score long"
    if not rows or not asked:
        return spark.createDataFrame([], out)
    width = max(data_width, query_width, 1)
    pad = F.concat("v", F.array_repeat(F.lit(0).cast("long"), F.lit(width) - F.size("v")))
    data, queries = data.select("id", pad.alias("v")), queries.select("id", pad.alias("v"))

    # Pivots: a bounded sample of the data, chosen by a hash of the id.
    n_pivots = min(most_pivots, max(1, math.isqrt(rows) // 8))
    sample = data.select("v").orderBy(F.xxhash64("id")).limit(n_pivots).collect()
    pivots = np.unique(_lifted(np.array([r.v for r in sample], np.int64).reshape(-1, width), longest), axis=0)
    slack = 1e-6 * (math.sqrt(longest) + 1)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            far = _distances(_lifted(matrix(batch.column(1)), longest), pivots)
            cell = far.argmin(axis=1)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(cell, pa.int32()), pa.array(far[np.arange(len(cell)), cell])],
                names=["id", "v", "cell", "far"],
            )

    data.mapInArrow(assign, "id long, v array<long>, cell int, far double").write.parquet(f"{folder}/cells")
    placed = spark.read.parquet(f"{folder}/cells")
    # Summaries: size and radii of each cell, and its k + 1 nearest distinct ids.
    sizes = {r.cell: r for r in placed.groupBy("cell").agg(F.count("*").alias("n"), F.max("far").alias("high"), F.min("far").alias("low")).collect()}
    by_distance = Window.partitionBy("cell").orderBy("far", "id")
    nearest = (
        placed.groupBy("cell", "id").agg(F.max("far").alias("far")).withColumn("n", F.row_number().over(by_distance))
        .where(F.col("n") <= k + 1).select("cell", "id", "far").collect()
    )
    near_cell, near_id, near_far = (np.array([r[name] for r in nearest]) for name in ("cell", "id", "far"))
    cells = np.array(sorted(sizes))
    low, high = (np.array([sizes[c][name] for c in cells.tolist()]) for name in ("low", "high"))

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            far = _distances(_lifted(matrix(batch.column(1)), None), pivots)
            # At least k rows other than the query's own lie within this distance.
            reach = far[:, near_cell] + near_far
            reach[near_id == batch.column(0).to_numpy()[:, None]] = np.inf
            bound = np.partition(reach, k - 1, axis=1)[:, k - 1] + slack if reach.shape[1] >= k else np.full(len(far), np.inf)
            goes = np.maximum(far[:, cells] - high, low - far[:, cells]) <= bound[:, None]
            yield pa.RecordBatch.from_arrays([*batch.columns, chosen_cells(goes, cells)], names=["id", "v", "cells"])

    queries.mapInArrow(spread, "id long, v array<long>, cells array<int>").write.parquet(f"{folder}/queries")

    def solve(mine: pa.Table, theirs: pa.Table) -> pa.Table:
        found = [np.zeros((0, 3), np.int64)]
        if len(mine) and len(theirs):
            ids = mine.column("id").to_numpy()
            order = np.argsort(ids, kind="stable")
            ids, vectors = ids[order], matrix(mine.column("v"))[order]
            asking, wanted = theirs.column("id").to_numpy(), matrix(theirs.column("v"))
            for i in range(0, len(asking), 64):
                for query, scores in zip(asking[i : i + 64], exact_products(wanted[i : i + 64], vectors), strict=True):
                    first, last = np.searchsorted(ids, query), np.searchsorted(ids, query, "right")
                    best = best_rows(np.delete(scores, slice(first, last)), k)
                    best[best >= first] += last - first
                    found.append(np.column_stack([np.full(len(best), query), ids[best], scores[best]]))
        rows = np.concatenate(found)
        return pa.table({name: rows[:, i] for i, name in enumerate(("query_id", "match_id", "score"))})

    local = meet(
        placed.select("cell", "id", "v"), spark.read.parquet(f"{folder}/queries"), solve,
        "query_id long, match_id long, score long", data_rows=slice_rows, guest_rows=query_rows,
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "match_id")
    return local.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "match_id", "score")


def nearest_vectors_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five closest vectors for every fiftieth one, among all others."""
    table = spark.read.parquet(f"{source_dir}/embeddings.parquet").where(usable(F.col("embedding")))
    vectors = table.select("vec_id", to_fixed_point(F.col("embedding"), 256).alias("vector"))
    found = top_k_by_product(vectors, vectors.where(F.col("vec_id") % 50 == 0), 5, id_col="vec_id")
    return found.withColumnRenamed("match_id", "vec_id")
