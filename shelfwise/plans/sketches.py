"""Approximate aggregates: distinct counts, quantiles and heavy hitters.

Each uses a mergeable summary, so partial results combine map-side and no
group is gathered whole: HyperLogLog++ for distinct counts and the
Greenwald-Khanna summary of ``percentile_approx`` for quantiles.  The heavy
hitters are found exactly: a partial sum per task and one top-n merge cost
no more than a sketch and have no error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators.topn import top_n
from shelfwise.sources.feed import read_observations


def approx_distinct_products_by_region(observations: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct non-NULL product_id values per region (relative
    standard deviation ``rsd``)."""
    return observations.groupBy("region").agg(
        F.approx_count_distinct("product_id", rsd).cast("bigint").alias("approx_products")
    )


def approx_units_quantiles_by_product(observations: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile of units per product; the rank error
    is at most n / accuracy."""
    q = F.percentile_approx("units_sold", [0.5, 0.9, 0.99], accuracy)
    return (
        observations.groupBy("product_id")
        .agg(F.count("units_sold").alias("n_values"), q.alias("_q"))
        .where(F.col("n_values") >= 1)
        .select(
            "product_id",
            "n_values",
            F.col("_q")[0].cast("int").alias("p50"),
            F.col("_q")[1].cast("int").alias("p90"),
            F.col("_q")[2].cast("int").alias("p99"),
        )
    )


def approx_top_products_by_units(observations: DataFrame, n: int = 20) -> DataFrame:
    """The n products with the most units sold."""
    totals = (
        observations.where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(F.sum("units_sold").cast("bigint").alias("est_units"))
    )
    return top_n(totals, [F.col("est_units").desc_nulls_last(), F.col("product_id").asc()], n)


def approx_distinct_products_by_region_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx_distinct_products_by_region(read_observations(spark, source_dir))


def approx_units_quantiles_by_product_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx_units_quantiles_by_product(read_observations(spark, source_dir))


def approx_top_products_by_units_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx_top_products_by_units(read_observations(spark, source_dir))
