"""Forecast accuracy: means, MAE, MAPE and bias by calendar, discount,
region, season and series.

Error is units_sold - demand_forecast, so a negative error is an
over-forecast.  MAPE leaves out rows with zero units (their percentage error
is undefined) but MAE keeps them.  All error sums are exact decimals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.calendar import season_of_date, season_of_month, with_holiday_flag
from shelfwise.functions.numeric import exact_mean, mean_of, percent, round2, rounded_quotient
from shelfwise.functions.retail import forecast_error
from shelfwise.sources.feed import read_holidays, read_observations

# Sums of per-row percentage errors keep 12 fractional digits.
_PCT_SUM = "decimal(32,12)"


def mae_agg() -> Column:
    return exact_mean(F.abs(forecast_error()))


def mape_agg() -> Column:
    e = forecast_error()
    pct = F.when(e.isNotNull() & (F.col("units_sold") != 0), percent(F.abs(e), F.abs(F.col("units_sold"))))
    return mean_of(F.sum(pct), F.count(pct), _PCT_SUM)


def bias_agg() -> Column:
    return exact_mean(forecast_error())


def _accuracy() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("n_rows"),
        round2(mae_agg()).alias("mae"),
        round2(mape_agg()).alias("mape"),
        round2(bias_agg()).alias("bias"),
    ]


def forecast_calendar_trend(observations: DataFrame, holidays: DataFrame) -> DataFrame:
    """Mean forecast and units per month, season and holiday flag, years pooled."""
    rows = with_holiday_flag(observations.where(F.col("date").isNotNull()), holidays)
    month = F.month("date").cast("int")
    return rows.groupBy(month.alias("month"), season_of_month(month).alias("season"), "holiday_flag").agg(
        exact_mean("demand_forecast").cast("double").alias("avg_forecast"),
        exact_mean("units_sold").cast("double").alias("avg_units_sold"),
    )


def forecast_daily_trend(observations: DataFrame) -> DataFrame:
    """Mean forecast and units per observation date (NULL date a group)."""
    return observations.groupBy("date").agg(
        exact_mean("demand_forecast").cast("double").alias("avg_forecast"),
        exact_mean("units_sold").cast("double").alias("avg_units_sold"),
    )


def forecast_accuracy_by_holiday(observations: DataFrame, holidays: DataFrame) -> DataFrame:
    """MAE and MAPE on holiday and other dates."""
    rows = with_holiday_flag(observations.where(F.col("date").isNotNull()), holidays)
    return rows.groupBy("holiday_flag").agg(
        round2(mae_agg()).alias("avg_mae"),
        round2(mape_agg()).alias("avg_mape"),
        F.count(F.lit(1)).alias("total_records"),
    )


def forecast_error_by_discount(observations: DataFrame) -> DataFrame:
    """Unrounded MAE per discount value."""
    return observations.groupBy(F.col("discount").alias("discount_percent")).agg(
        mae_agg().cast("double").alias("avg_forecast_error")
    )


def forecast_error_rows(observations: DataFrame) -> DataFrame:
    """The signed error of every row with its discount, by discount descending.

    Most rows share a handful of discount values, so the sort also orders by
    product, date and error: the range partitioning then splits the rows of
    one discount over many tasks.
    """
    return observations.select(
        "product_id", "date", "discount", forecast_error().cast("decimal(13,2)").alias("forecast_error")
    ).orderBy(
        F.col("discount").desc_nulls_last(),
        F.col("product_id").asc_nulls_first(),
        F.col("date").asc_nulls_first(),
        F.col("forecast_error").asc_nulls_first(),
    )


def forecast_error_by_region(observations: DataFrame) -> DataFrame:
    """Unrounded MAE per region value."""
    return observations.groupBy("region").agg(mae_agg().cast("double").alias("avg_forecast_error"))


def forecast_accuracy_by_season(observations: DataFrame) -> DataFrame:
    """Rows, MAE, MAPE and bias per analysis season."""
    return observations.where(F.col("date").isNotNull()).groupBy(season_of_date().alias("season")).agg(*_accuracy())


def forecast_accuracy_by_series(observations: DataFrame) -> DataFrame:
    """Rows, MAE, MAPE and bias per store-product series."""
    return observations.groupBy("store_id", "product_id").agg(*_accuracy())


def holiday_sales_lift(observations: DataFrame, holidays: DataFrame) -> DataFrame:
    """Mean units on holiday dates against other dates, per row category.

    lift = 100 * (h / r - 1) is computed from the four integer aggregates as
    100 * (hs * rc - rs * hc) / (hc * rs), exactly.
    """
    rows = with_holiday_flag(observations.where(F.col("date").isNotNull()), holidays)
    hol = F.col("holiday_flag")
    h_units = F.when(hol, F.col("units_sold"))
    r_units = F.when(~hol, F.col("units_sold"))
    per = rows.groupBy("category").agg(
        F.sum(h_units).alias("_hs"), F.count(h_units).alias("_hc"),
        F.sum(r_units).alias("_rs"), F.count(r_units).alias("_rc"),
    )

    def wide(c: str, digits: int) -> Column:
        return F.col(c).cast(f"decimal({digits},0)")

    num = (wide("_hs", 20) * wide("_rc", 18) - wide("_rs", 20) * wide("_hc", 18)) * 100
    den = wide("_hc", 20) * wide("_rs", 18)
    return per.select(
        "category",
        round2(mean_of(F.col("_hs"), F.col("_hc"))).alias("holiday_avg_units"),
        round2(mean_of(F.col("_rs"), F.col("_rc"))).alias("regular_avg_units"),
        F.when(F.col("_hc") > 0, rounded_quotient(num, den).cast("double")).alias("lift_percent"),
    )


def discount_forecast_error_correlation(observations: DataFrame) -> DataFrame:
    """Pearson correlation of discount and signed forecast error, over all rows
    and per product.

    It follows from exact sums of whole numbers (errors in hundredths), so the
    overall row is the sum of the product rows and a constant column is
    recognised as such; its correlation is NULL.
    """
    x, y = (c.cast("decimal(18,0)") for c in (F.col("discount"), forecast_error() * 100))
    products = {"_x": x, "_y": y, "_xx": x * x, "_yy": y * y, "_xy": x * y}
    sums = [F.sum(n).cast("decimal(38,0)").alias(n) for n in products]
    known = observations.where(F.col("discount").isNotNull() & forecast_error().isNotNull())
    per = known.select("product_id", *[c.cast("decimal(28,0)").alias(n) for n, c in products.items()]).groupBy("product_id").agg(
        F.count(F.lit(1)).alias("n_rows"), *sums
    )
    both = per.select(F.lit("product").alias("scope"), "*").unionByName(
        per.agg(F.sum("n_rows").alias("n_rows"), *sums).where("n_rows > 0").select(F.lit("all").alias("scope"), F.lit(None).cast("string").alias("product_id"), "*")
    )

    def spread(a: str, b: str, ab: str) -> Column:
        return (F.col("n_rows").cast("decimal(18,0)") * F.col(ab) - F.col(a) * F.col(b)).cast("double")

    scale = F.sqrt(spread("_x", "_x", "_xx")) * F.sqrt(spread("_y", "_y", "_yy"))
    return both.select("scope", "product_id", "n_rows", F.try_divide(spread("_x", "_y", "_xy"), scale).alias("correlation"))


def discount_forecast_error_correlation_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return discount_forecast_error_correlation(read_observations(spark, source_dir))


def forecast_calendar_trend_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return forecast_calendar_trend(read_observations(spark, source_dir), read_holidays(spark, source_dir))


def forecast_daily_trend_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return forecast_daily_trend(read_observations(spark, source_dir))


def forecast_accuracy_by_holiday_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return forecast_accuracy_by_holiday(read_observations(spark, source_dir), read_holidays(spark, source_dir))


def forecast_error_by_discount_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return forecast_error_by_discount(read_observations(spark, source_dir))


def forecast_error_rows_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return forecast_error_rows(read_observations(spark, source_dir))


def forecast_error_by_region_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return forecast_error_by_region(read_observations(spark, source_dir))


def forecast_accuracy_by_season_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return forecast_accuracy_by_season(read_observations(spark, source_dir))


def forecast_accuracy_by_series_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return forecast_accuracy_by_series(read_observations(spark, source_dir))


def holiday_sales_lift_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return holiday_sales_lift(read_observations(spark, source_dir), read_holidays(spark, source_dir))
