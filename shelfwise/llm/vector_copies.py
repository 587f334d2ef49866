"""Near-duplicate vectors by cosine, compared within the cells of spherical k-means.

Every vector lives in the cell of its nearest centre.  It also visits the cells
where a vector within the wanted angle could live, judged by the angles that
occur there and by the plane between the two centres, so no link is lost.  Each
pair of cells is compared from one side only.

Rows so close to their centre that any two of them must be linked form the
cell's core.  They are counted, not compared, so a group of near copies costs no
more than other rows, however large.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.cells import MOST_CELLS, chosen_cells, matrix, meet, spherical_k_means, unit_rows
from shelfwise.llm.components import connected_components
from shelfwise.llm.neighbours import usable
from shelfwise.llm.simhash import Forest
from shelfwise.sources.workspace import new_work_dir

SLACK = 1e-7


def _links(mine: pa.Table, guests: pa.Table, cosine: float, core_ids: np.ndarray) -> pa.Table:
    """Links of one cell's rows with its guests: how many each ``row`` has, then a
    forest of links (``a``, ``b``) between ids, where a core's rows share one id."""
    empty = pa.table({name: pa.array([], pa.int64()) for name in ("row", "links", "a", "b")})
    if not len(mine) or not len(guests):
        return empty
    cell = mine["cell"][0].as_py()
    sides = [(t["row"].to_numpy(), np.where(home % 2, t["id"].to_numpy(), core_ids[home // 2]), unit_rows(matrix(t["v"])))
             for t, home in ((mine, np.full(len(mine), cell)), (guests, guests["home"].to_numpy()))]
    (rows, ids, units), (guest_rows, guest_ids, wanted) = sides
    at_home = guests["home"].to_numpy() == cell  # both rows of a pair visit: each counts its own links
    links, guest_links = np.zeros(len(rows), np.int64), np.zeros(len(guest_rows), np.int64)
    forest = Forest(len(rows) + len(guest_rows))
    for i in range(0, len(wanted), 256):
        guest, row = np.nonzero(wanted[i : i + 256] @ units.T >= cosine)
        other = guest_rows[guest + i] != rows[row]
        guest, row = guest[other] + i, row[other]
        guest_links += np.bincount(guest, minlength=len(guest_rows))
        links += np.bincount(row[~at_home[guest]], minlength=len(rows))
        starts = np.flatnonzero(np.diff(guest, prepend=-1))
        for g, linked in zip(guest[starts].tolist(), np.split(row, starts[1:]), strict=False):
            forest.link(len(rows) + g, linked)
    forest.flatten()
    nodes = np.concatenate([ids, guest_ids])
    a, b = nodes, nodes[forest.parent]
    joined = np.flatnonzero(a != b)
    counted = np.concatenate([rows, guest_rows]), np.concatenate([links, guest_links])
    some = counted[1] > 0
    return pa.concat_tables([
        pa.table({"row": counted[0][some], "links": counted[1][some]}), pa.table({"a": a[joined], "b": b[joined]}), empty,
    ], promote_options="default").select(["row", "links", "a", "b"])


def near_duplicate_vectors(
    vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", cosine: float = 0.9,
    cell_rows: int = 8192, most_cells: int = MOST_CELLS // 2, slice_rows: int = 16384,
) -> DataFrame:
    """Links and group of every vector, one row each.

    Two vectors are linked if their cosine is at least ``cosine`` (above 0).
    Returns the id, ``n_links`` (other rows linked directly), ``component_id``
    (the smallest id that links reach, its own included) and ``kept`` (whether
    the row stands for its group).  Vectors that are null, empty, zero or hold
    null or non-finite components are linked with nothing, nor are rows without
    an id.  Shorter vectors count as padded with zeros.  Repeated rows are
    linked like others; different vectors under one id may be put in one group.
    Ids are whole numbers; other columns are ignored.  Vectors spread evenly over all
    directions meet in most cells, whose number follows the rows.
    """
    spark = vectors.sparkSession
    folder = new_work_dir(spark, "vector-copies")
    angle = math.acos(cosine)
    named = vectors.select(vectors[id_col].cast("long").alias("id"), vectors[vector_col].alias("v"))
    fit = F.col("id").isNotNull() & F.coalesce(usable(F.col("v")) & F.exists("v", lambda x: x != 0), F.lit(False))
    alone = named.where(~fit).select(
        F.col("id").alias(id_col), F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"), F.lit(True).alias("kept")
    )
    rows = named.where(fit)
    total, width = rows.agg(F.count("*"), F.max(F.size("v"))).first()
    if not total:
        return alone
    element = rows.schema["v"].dataType.elementType
    rows = rows.select("id", F.when(F.size("v") == width, F.col("v")).otherwise(
        F.concat("v", F.array_repeat(F.lit(0).cast(element), F.lit(width) - F.size("v")))).alias("v"))

    # Centres come from a bounded sample, chosen by a hash of the id.
    k = min(most_cells, 1 + total // cell_rows)
    sample = rows.orderBy(F.xxhash64("id")).limit(64 * k).select("v").toArrow()
    centres = spherical_k_means(unit_rows(matrix(sample["v"])), k)
    between = np.sqrt(np.maximum(0, 2 - 2 * centres @ centres.T))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = unit_rows(matrix(batch.column(2))) @ centres.T
            home = near.argmax(axis=1)
            off = np.arccos(np.clip(near[np.arange(len(home)), home], -1, 1))
            cell = 2 * home + (off > angle / 2 - SLACK)  # even: core, odd: the rest
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cell, pa.int32()), pa.array(off)], names=["row", "id", "v", "cell", "off"])

    numbered = rows.select(F.monotonically_increasing_id().alias("row"), "id", "v")
    vector_type = rows.schema["v"].dataType.simpleString()
    numbered.mapInArrow(place, f"row long, id long, v {vector_type}, cell int, off double").write.parquet(f"{folder}/placed")
    placed = spark.read.parquet(f"{folder}/placed")
    summary = placed.groupBy("cell").agg(F.min("off").alias("low"), F.max("off").alias("high"), F.min("id").alias("id"), F.count("*").alias("n")).collect()
    held, low, high = (np.array([r[name] for r in summary]) for name in ("cell", "low", "high"))
    core_ids = np.zeros(len(centres), np.int64)
    cores = [(r.cell, r.id, r.n - 1) for r in summary if r.cell % 2 == 0]
    for cell, least, _ in cores:
        core_ids[cell // 2] = least

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            home = batch.column(3).to_numpy()
            near = unit_rows(matrix(batch.column(2))) @ centres.T
            off = np.arccos(np.clip(near, -1, 1))[:, held // 2]
            # No vector beyond the plane between two centres is nearer than the plane.
            past = near[np.arange(len(home)), home // 2, None] - near
            near_plane = past <= (math.sin(angle) + SLACK) * between[home // 2] + SLACK
            goes = near_plane[:, held // 2] & (off - angle <= high + SLACK) & (off + angle >= low - SLACK)
            goes &= (held > home[:, None]) | ((held == home[:, None]) & (home[:, None] % 2 == 1))
            yield pa.RecordBatch.from_arrays([*batch.columns, chosen_cells(goes, held)], names=["row", "id", "v", "home", "cells"])

    placed.select("row", "id", "v", F.col("cell").alias("home")).mapInArrow(
        visit, f"row long, id long, v {vector_type}, home int, cells array<int>"
    ).write.parquet(f"{folder}/visits")
    visits = spark.read.parquet(f"{folder}/visits")
    meet(
        placed.select("cell", "row", "id", "v"), visits, lambda mine, guests: _links(mine, guests, cosine, core_ids),
        "row long, links long, a long, b long", key="row", data_rows=slice_rows, guest_rows=slice_rows,
    ).write.parquet(f"{folder}/found")
    found = spark.read.parquet(f"{folder}/found")
    counts = found.where("row IS NOT NULL").groupBy("row").agg(F.sum("links").alias("links"))
    groups = connected_components(found.where("a IS NOT NULL"), "a", "b")

    core = spark.createDataFrame(cores, "cell int, core long, in_core long")  # at most one per centre
    core = core.join(groups, core["core"] == groups["node"], "left").select("cell", "in_core", F.coalesce("component", "core").alias("core_group"))
    joined = placed.select("row", "id", "cell").join(F.broadcast(core), "cell", "left").join(counts, "row", "left")
    joined = joined.join(groups, joined["id"] == groups["node"], "left").select(
        "id", (F.coalesce("links", F.lit(0)) + F.coalesce("in_core", F.lit(0))).alias("n_links"), F.coalesce("core_group", "component", "id").alias("group"),
    )
    return joined.select(F.col("id").alias(id_col), "n_links", F.col("group").alias("component_id"), (F.col("id") == F.col("group")).alias("kept")).union(alone)


def near_duplicate_vectors_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Links, group and representative of every embedding."""
    return near_duplicate_vectors(spark.read.parquet(f"{source_dir}/embeddings.parquet"))
