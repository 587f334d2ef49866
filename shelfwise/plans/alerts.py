"""Open and past reorder alerts per store and product."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.functions.numeric import rounded_quotient
from shelfwise.plans.warehouse import feed_candidates, reduce_versions
from shelfwise.sources.feed import read_observations

SERIES = ["store_id", "product_id"]


def store_product_reorder_alerts(feed: DataFrame, lead_days: int = 7) -> DataFrame:
    """Series whose closing stock was at or below their reorder point on some
    day: mean daily units over ``lead_days``.  ``is_low`` tells whether that
    still holds on the last day with a known closing stock.

    A series has one current row per day, so its window is bounded by the
    days observed.
    """
    current = reduce_versions(feed_candidates(feed), columns=["inventory_level", "units_sold"]).current
    series = Window.partitionBy(*SERIES)
    point = rounded_quotient(F.sum("units_sold").over(series) * lead_days, F.count("units_sold").over(series))
    closing = F.col("inventory_level") - F.col("units_sold")
    days = current.select(*SERIES, "date", closing.alias("_closing"), point.alias("_point"))
    days = days.withColumn("_low", F.col("_closing") <= F.col("_point"))
    last = F.max(F.when(F.col("_closing").isNotNull(), F.struct("date", "_closing", "_low"))).alias("_last")
    per = days.groupBy(*SERIES).agg(F.first("_point").alias("_point"), F.count_if("_low").alias("low_days"), last)
    return per.where("low_days > 0").select(
        *SERIES, F.col("_point").cast("double").alias("reorder_point"), "low_days", F.col("_last.date").alias("last_date"),
        F.col("_last._closing").alias("closing_stock"), F.col("_last._low").alias("is_low"),
    )


def store_product_reorder_alerts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return store_product_reorder_alerts(read_observations(spark, source_dir))
