"""Understock events, forecast shortfalls and lost sales.

Understocked: units sold exceeded opening stock.  Short: opening stock was
below the demand forecast.  Both need non-NULL operands.  Lost revenue and
lost units keep their signs, as defined: sales above forecast reduce the
loss, and "lost units" is the closing stock of the short rows.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.numeric import mean_of, round2
from shelfwise.functions.retail import short_of_forecast, understocked
from shelfwise.sources.feed import read_observations


def _lost_revenue_term():
    # (forecast - units) at list price, the discount ignored
    return (F.col("demand_forecast") - F.col("units_sold")) * F.col("price")


def product_understock_events(observations: DataFrame) -> DataFrame:
    """Understocked rows per product; products without any are absent."""
    return observations.where(understocked()).groupBy("product_id").agg(
        F.count(F.lit(1)).alias("understock_events")
    )


def store_understock_events(observations: DataFrame) -> DataFrame:
    """Understocked rows per store; stores without any are absent."""
    return observations.where(understocked()).groupBy("store_id").agg(F.count(F.lit(1)).alias("understock_events"))


def understock_count(observations: DataFrame) -> DataFrame:
    """One row: the number of understocked rows."""
    return observations.agg(F.count_if(understocked()).cast("bigint").alias("understock_events"))


def forecast_shortfall_count(observations: DataFrame) -> DataFrame:
    """One row: the number of rows short of forecast."""
    return observations.agg(F.count_if(short_of_forecast()).cast("bigint").alias("shortfall_events"))


def estimated_lost_revenue(observations: DataFrame) -> DataFrame:
    """One row: sum over short rows of (forecast - units) * list price."""
    return observations.agg(
        round2(F.sum(F.when(short_of_forecast(), _lost_revenue_term()))).alias("estimated_lost_revenue")
    )


def total_lost_units(observations: DataFrame) -> DataFrame:
    """One row: sum over short rows of opening stock minus units sold."""
    lost = F.col("inventory_level").cast("bigint") - F.col("units_sold")
    return observations.agg(F.sum(F.when(short_of_forecast(), lost)).cast("bigint").alias("total_lost_units"))


def fast_mover_lost_revenue(observations: DataFrame, fast: float = 105.39) -> DataFrame:
    """Shortfalls and lost revenue of the fast-moving products (mean units at
    or above ``fast``), the high-risk items."""
    short = short_of_forecast()
    per = (
        observations.where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(
            F.sum("units_sold").alias("_sum"),
            F.count("units_sold").alias("_n"),
            F.count_if(short).alias("shortfall_events"),
            F.sum(F.when(short, _lost_revenue_term())).alias("_lost"),
        )
    )
    return per.where(F.col("_sum") >= F.lit(Decimal(str(fast))) * F.col("_n")).select(
        "product_id",
        round2(mean_of(F.col("_sum"), F.col("_n"))).alias("avg_units_sold"),
        F.col("shortfall_events").cast("bigint"),
        round2(F.col("_lost")).alias("estimated_lost_revenue"),
    )


def product_understock_events_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return product_understock_events(read_observations(spark, source_dir))


def store_understock_events_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return store_understock_events(read_observations(spark, source_dir))


def understock_count_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return understock_count(read_observations(spark, source_dir))


def forecast_shortfall_count_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return forecast_shortfall_count(read_observations(spark, source_dir))


def estimated_lost_revenue_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return estimated_lost_revenue(read_observations(spark, source_dir))


def total_lost_units_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return total_lost_units(read_observations(spark, source_dir))


def fast_mover_lost_revenue_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return fast_mover_lost_revenue(read_observations(spark, source_dir))
