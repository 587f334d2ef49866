"""Connected components of a graph given as links, by alternating stars.

Each round points every node's larger neighbours, then its smaller ones, at the
smallest node it knows, so components shrink to stars around their smallest
node in a few rounds.  Neighbours are never gathered: a round takes minima,
which combine before the shuffle, and joins them back, which can split a node
that has very many links.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.sources.workspace import new_work_dir


def _large_star(links: DataFrame) -> DataFrame:
    both = links.union(links.select("v", "u"))
    least = both.groupBy("u").agg(F.min("v").alias("low")).select("u", F.least("u", "low").alias("low"))
    return both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Expects u > v."""
    least = links.groupBy("u").agg(F.min("v").alias("low"))
    others = links.join(least, "u").where("v != low").select(F.col("v").alias("u"), F.col("low").alias("v"))
    return others.union(least).distinct()


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """(``node``, ``component``) for every node with a link to another one;
    ``component`` is the smallest node reachable.  Links may repeat and point
    either way; null ends and links of a node to itself are ignored."""
    spark = links.sparkSession
    folder = new_work_dir(spark, "components")
    state = links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where(
        links[a].isNotNull() & links[b].isNotNull() & (links[a] != links[b])
    )
    seen, number = None, 0
    while True:
        _small_star(_large_star(state)).write.parquet(f"{folder}/{number}")
        state = spark.read.parquet(f"{folder}/{number}")
        mark = state.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if mark == seen:
            return state.select(F.col("u").alias("node"), F.col("v").alias("component"))
        seen, number = mark, number + 1
