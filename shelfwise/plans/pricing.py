"""Discounts and competitor prices: mean units and revenue per band or gap,
and the price that earns the most.

A discount outside every band, or NULL, forms a NULL band of its own rather
than being dropped or forced into a band.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.numeric import exact_mean, round2
from shelfwise.functions.retail import DISCOUNT_BANDS, discount_band, net_revenue, price_gap, price_position
from shelfwise.plans.warehouse import feed_candidates, reduce_versions
from shelfwise.sources.feed import read_observations


def _means():
    return [
        round2(exact_mean(F.col("units_sold"))).alias("avg_units_sold"),
        round2(exact_mean(net_revenue())).alias("avg_revenue"),
    ]


def discount_band_performance(observations: DataFrame, bands=DISCOUNT_BANDS) -> DataFrame:
    """Mean units and net revenue per discount band, with the row count."""
    return observations.groupBy(discount_band("long", bands).alias("discount_range")).agg(
        *_means(), F.count(F.lit(1)).alias("num_sales_events")
    )


def store_discount_bands(observations: DataFrame, bands=DISCOUNT_BANDS) -> DataFrame:
    """Mean units and net revenue per store and discount band (short labels)."""
    return observations.groupBy("store_id", discount_band("short", bands).alias("discount_range")).agg(*_means())


def product_discount_bands(observations: DataFrame, bands=DISCOUNT_BANDS) -> DataFrame:
    """Mean units and net revenue per product and discount band (short labels)."""
    return observations.groupBy("product_id", discount_band("short", bands).alias("discount_range")).agg(*_means())


def store_product_discount_response(observations: DataFrame) -> DataFrame:
    """Mean units and net revenue per store, product and exact discount."""
    return observations.groupBy("store_id", "product_id", "discount").agg(*_means())


def competitor_price_position(observations: DataFrame, near: int = 1, far: int = 5) -> DataFrame:
    """Mean price gap and units by how our price compares with the competitor's."""
    return observations.groupBy(price_position(near, far).alias("price_position")).agg(
        round2(exact_mean(price_gap())).alias("avg_price_diff"),
        round2(exact_mean(F.col("units_sold"))).alias("avg_units_sold"),
    )


def optimal_price_recommendation(feed: DataFrame) -> DataFrame:
    """The net price at which each product's daily revenue per store peaks.

    Demand is a line in the net price, whose slope compares days of the same
    store and month only: busy stores and seasons don't pass for an effect of
    the price.  The recommendation stays among usual prices, within two
    standard deviations of the mean.  Where demand doesn't fall with the price
    it is the highest of them; ``slope_t`` (the slope over its standard error)
    tells how sure the reaction is.  One pass sums each store's month; all
    else follows from these sums.
    """
    current = reduce_versions(feed_candidates(feed), columns=["units_sold", "price", "discount"]).current
    usable = current.where("units_sold >= 0 AND price > 0 AND discount BETWEEN 0 AND 99").select(
        "product_id", "store_id", F.trunc("date", "month").alias("month"), F.col("units_sold").cast("double").alias("y"),
        (F.col("price") * (100 - F.col("discount")) / 100).cast("double").alias("x"),
    )
    months = usable.groupBy("product_id", "store_id", "month").agg(
        F.count(F.lit(1)).alias("n"), F.sum("x").alias("x"), F.sum("y").alias("y"), F.min("x").alias("low"), F.max("x").alias("high"),
        F.sum(F.col("x") * F.col("x")).alias("squares"),
        F.regr_sxx("y", "x").alias("sxx"), F.regr_sxy("y", "x").alias("sxy"), F.regr_syy("y", "x").alias("syy"),
    )
    sums = [F.sum(c).alias(c) for c in ("n", "x", "y", "squares", "sxx", "sxy", "syy")]
    per = months.groupBy("product_id").agg(*sums, F.count(F.lit(1)).alias("months"), F.min("low").alias("low"), F.max("high").alias("high"))
    # Sums of squares below this are rounding errors of a constant price.
    slope = F.when(F.col("sxx") > 1e-9 * F.col("squares"), F.col("sxy") / F.col("sxx"))
    price, units = F.col("x") / F.col("n"), F.col("y") / F.col("n")
    usual = 2 * F.sqrt(F.greatest(F.col("squares") / F.col("n") - price * price, F.lit(0.0)))
    fitted = per.select(
        "*", slope.alias("slope"), price.alias("mean_price"), units.alias("mean_units"),
        F.greatest("low", price - usual).alias("lowest"), F.least("high", price + usual).alias("highest"),
    )
    peak = F.when(F.col("slope") < 0, F.col("mean_price") / 2 - F.col("mean_units") / (2 * F.col("slope"))).otherwise(F.col("highest"))
    best = F.round(F.greatest("lowest", F.least("highest", peak)), 2)
    error = F.sqrt(F.try_divide(F.col("syy") - F.col("slope") * F.col("sxy"), (F.col("n") - F.col("months") - 1) * F.col("sxx")))
    expected = F.col("mean_units") + F.coalesce("slope", F.lit(0.0)) * (F.col("recommended_price") - F.col("mean_price"))
    return fitted.withColumn("recommended_price", best).select(
        "product_id",
        F.col("n").alias("n_rows"),
        F.round("mean_price", 2).alias("mean_price"),
        F.round("mean_units", 2).alias("mean_units"),
        F.round("slope", 4).alias("slope"),
        F.round(F.when(F.col("n") > F.col("months") + 1, F.try_divide(F.col("slope"), error)), 2).alias("slope_t"),
        "recommended_price",
        F.round(expected, 2).alias("expected_units"),
        F.round(expected * F.col("recommended_price"), 2).alias("expected_revenue"),
    )


def discount_band_performance_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return discount_band_performance(read_observations(spark, source_dir))


def store_discount_bands_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return store_discount_bands(read_observations(spark, source_dir))


def product_discount_bands_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return product_discount_bands(read_observations(spark, source_dir))


def store_product_discount_response_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return store_product_discount_response(read_observations(spark, source_dir))


def competitor_price_position_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return competitor_price_position(read_observations(spark, source_dir))


def optimal_price_recommendation_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return optimal_price_recommendation(read_observations(spark, source_dir))
