"""Store revenue, units, turnover, growth, performance score and scorecard.

Stores are skewed: one central fulfilment store holds a large share of all
rows.  Every metric here is a sum or a count, so Spark combines it map-side
before the shuffle and the hot store never arrives whole in one task.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.numeric import mean_of, percent, product_ratio, quotient, round2
from shelfwise.functions.retail import net_revenue, short_of_forecast, understocked
from shelfwise.sources.feed import read_observations

REVENUE = "decimal(38,4)"
MONTHS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]


def _in_years(years: Sequence[int]) -> Column:
    """Date within one of the years, written as date ranges so that the
    filter reaches the Parquet scan (a year() predicate would not)."""
    cond = None
    for y in sorted(set(years)):
        c = (F.col("date") >= F.lit(dt.date(y, 1, 1))) & (F.col("date") < F.lit(dt.date(y + 1, 1, 1)))
        cond = c if cond is None else cond | c
    return cond


def store_revenue(observations: DataFrame) -> DataFrame:
    """Total net revenue per store_id value."""
    return observations.groupBy("store_id").agg(F.sum(net_revenue()).cast(REVENUE).alias("total_rev"))


def store_avg_revenue(observations: DataFrame) -> DataFrame:
    """Mean net revenue per observation row of each store (not per day)."""
    rev = net_revenue()
    return observations.groupBy("store_id").agg(
        mean_of(F.sum(rev), F.count(rev)).cast("double").alias("avg_rev_per_dat")
    )


def store_avg_units(observations: DataFrame) -> DataFrame:
    """Mean units sold per observation row of each store (not per day)."""
    return observations.groupBy("store_id").agg(
        mean_of(F.sum("units_sold"), F.count("units_sold")).cast("double").alias("avg_soldunits_perday")
    )


def store_units(observations: DataFrame) -> DataFrame:
    """Total units sold per store."""
    return observations.groupBy("store_id").agg(F.sum("units_sold").cast("bigint").alias("total_unitsold"))


def store_monthly_revenue(observations: DataFrame, years: Sequence[int] = (2022, 2023)) -> DataFrame:
    """Net revenue per store and year in twelve month columns (0 when empty).

    One aggregate of conditional sums; a pivot would plan a second shuffle and
    leave empty months NULL.
    """
    rev = net_revenue()
    month = F.month("date")
    zero = F.lit(0).cast(REVENUE)
    cols = [
        F.coalesce(F.sum(F.when(month == i + 1, rev)).cast(REVENUE), zero).alias(name)
        for i, name in enumerate(MONTHS)
    ]
    return (
        observations.where(_in_years(years))
        .groupBy("store_id", F.year("date").cast("int").alias("year"))
        .agg(*cols)
    )


def _store_days(observations: DataFrame) -> DataFrame:
    """Partial sums per (store_id, date): the first step of every store
    metric built on daily totals."""
    rev = net_revenue()
    return observations.groupBy("store_id", "date").agg(
        F.sum("inventory_level").alias("day_stock"),
        F.count("inventory_level").alias("day_stock_n"),
        F.sum("units_sold").alias("day_units"),
        F.count("units_sold").alias("day_units_n"),
        F.sum(rev).alias("day_rev"),
        F.count(F.lit(1)).alias("day_rows"),
        F.count_if(understocked()).alias("day_understock"),
        F.count_if(short_of_forecast()).alias("day_short"),
    )


def _turnover_of_daily_totals() -> Column:
    # units / mean of daily stock = units * number of days with stock / stock
    return round2(product_ratio(F.sum("day_units"), F.count("day_stock"), F.sum("day_stock")))


def store_inventory_turnover(observations: DataFrame) -> DataFrame:
    """Units sold over the mean of the store's daily total stock."""
    return _store_days(observations).groupBy("store_id").agg(_turnover_of_daily_totals().alias("avg_inventory_turnover"))


def _yoy(base: int, target: int, rev_base: Column, rev_target: Column, n_base: Column, n_target: Column):
    both = F.col("store_id").isNotNull() & (n_base > 0) & (n_target > 0)
    growth = round2(percent(rev_target - rev_base, rev_base))
    return both, growth


def store_yoy_growth(observations: DataFrame, base: int = 2022, target: int = 2023) -> DataFrame:
    """Net revenue in the base and target years and the percent growth.

    Stores without rows in both years are absent.
    """
    rev = net_revenue()
    year = F.year("date")
    per = (
        observations.where(_in_years([base, target]) & F.col("store_id").isNotNull())
        .groupBy("store_id")
        .agg(
            F.sum(F.when(year == base, rev)).alias("_rb"),
            F.sum(F.when(year == target, rev)).alias("_rt"),
            F.count_if(year == base).alias("_nb"),
            F.count_if(year == target).alias("_nt"),
        )
    )
    both, growth = _yoy(base, target, F.col("_rb"), F.col("_rt"), F.col("_nb"), F.col("_nt"))
    return per.where(both).select(
        "store_id",
        F.col("_rb").cast(REVENUE).alias(f"rev_{base}"),
        F.col("_rt").cast(REVENUE).alias(f"rev_{target}"),
        growth.alias("yoy_growth_percent"),
    )


def _scaled(col: str) -> Column:
    return quotient(F.col(col) - F.col(f"_min_{col}"), F.col(f"_max_{col}") - F.col(f"_min_{col}"))


def _with_performance_score(per: DataFrame, weights: Sequence[float]) -> DataFrame:
    """per has r (revenue), t (rounded turnover), u (shortfall rows) per store;
    each is min-max scaled over all stores and weighted."""
    bounds = per.agg(
        *[F.min(c).alias(f"_min_{c}") for c in ("r", "t", "u")],
        *[F.max(c).alias(f"_max_{c}") for c in ("r", "t", "u")],
    )
    wr, wt, wu = (F.lit(Decimal(str(w))) for w in weights)
    score = (wr * _scaled("r") + wt * _scaled("t") + wu * (F.lit(1) - _scaled("u"))) * 100
    return per.crossJoin(F.broadcast(bounds)).withColumn("performance_score", round2(score))


def store_performance_score(observations: DataFrame, weights: Sequence[float] = (0.5, 0.3, 0.2)) -> DataFrame:
    """100 * (0.5 r' + 0.3 t' + 0.2 (1 - u')) from min-max scaled revenue r,
    turnover t (units over mean row stock, rounded) and shortfall count u."""
    per = observations.groupBy("store_id").agg(
        F.sum(net_revenue()).alias("r"),
        F.round(product_ratio(F.sum("units_sold"), F.count("inventory_level"), F.sum("inventory_level")), 2).alias("t"),
        F.count_if(short_of_forecast()).alias("u"),
    )
    return _with_performance_score(per, weights).select("store_id", "performance_score")


def store_scorecard(
    observations: DataFrame,
    base: int = 2022,
    target: int = 2023,
    weights: Sequence[float] = (0.5, 0.3, 0.2),
) -> DataFrame:
    """One row per store with revenue, units, mean units, daily-total
    turnover, understock and shortfall counts, yearly growth and the
    performance score, all from one pass: partial sums per store and day,
    then one aggregate per store."""
    year = F.year("date")
    per = _store_days(observations).groupBy("store_id").agg(
        F.sum("day_rev").alias("r"),
        F.sum("day_units").alias("_units"),
        F.sum("day_units_n").alias("_units_n"),
        _turnover_of_daily_totals().alias("avg_inventory_turnover"),
        F.round(product_ratio(F.sum("day_units"), F.sum("day_stock_n"), F.sum("day_stock")), 2).alias("t"),
        F.sum("day_understock").alias("understock_events"),
        F.sum("day_short").alias("u"),
        F.sum(F.when(year == base, F.col("day_rev"))).alias("_rb"),
        F.sum(F.when(year == target, F.col("day_rev"))).alias("_rt"),
        F.coalesce(F.sum(F.when(year == base, F.col("day_rows"))), F.lit(0)).alias("_nb"),
        F.coalesce(F.sum(F.when(year == target, F.col("day_rows"))), F.lit(0)).alias("_nt"),
    )
    both, growth = _yoy(base, target, F.col("_rb"), F.col("_rt"), F.col("_nb"), F.col("_nt"))
    scored = _with_performance_score(per, weights)
    return scored.select(
        "store_id",
        F.col("r").cast(REVENUE).alias("total_rev"),
        F.col("_units").cast("bigint").alias("total_unitsold"),
        mean_of(F.col("_units"), F.col("_units_n")).cast("double").alias("avg_soldunits_perday"),
        "avg_inventory_turnover",
        F.col("understock_events").cast("bigint").alias("understock_events"),
        F.col("u").cast("bigint").alias("shortfall_events"),
        F.when(both, growth).alias("yoy_growth_percent"),
        "performance_score",
    )


def store_revenue_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return store_revenue(read_observations(spark, source_dir))


def store_avg_revenue_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return store_avg_revenue(read_observations(spark, source_dir))


def store_avg_units_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return store_avg_units(read_observations(spark, source_dir))


def store_units_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return store_units(read_observations(spark, source_dir))


def store_monthly_revenue_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return store_monthly_revenue(read_observations(spark, source_dir))


def store_inventory_turnover_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return store_inventory_turnover(read_observations(spark, source_dir))


def store_yoy_growth_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return store_yoy_growth(read_observations(spark, source_dir))


def store_performance_score_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return store_performance_score(read_observations(spark, source_dir))


def store_scorecard_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return store_scorecard(read_observations(spark, source_dir))
