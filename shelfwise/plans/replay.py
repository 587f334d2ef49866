"""Replays of the inventory policy over past demand."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.plans.warehouse import feed_candidates, reduce_versions
from shelfwise.sources.feed import read_observations

SERIES = ["store_id", "product_id"]


def _daily_demand(days: Column) -> Column:
    """Demand of every calendar day from sorted (date, units): days that lack
    an observation or its units have none."""
    def with_gap(day: Column, at: Column) -> Column:
        missing = F.datediff(F.get(days, at + 1)["date"], day["date"]) - 1
        return F.concat(F.array(F.coalesce(day["units"], F.lit(0))), F.array_repeat(F.lit(0), F.coalesce(missing, F.lit(0))))

    return F.flatten(F.transform(days, with_gap)).cast("array<bigint>")


def series_policy(
    observations: DataFrame, extra: list[Column] | None = None,
    lead_days: int = 7, z: float = 2, order_cost: float = 50, holding_cost: float = 10,
) -> DataFrame:
    """Reorder ``point`` and order ``lot`` of every series with demand, from one
    row per observation key; ``extra`` are further aggregates to keep.
    Negative units count as none."""
    units = F.when(F.col("units_sold") < 0, 0).otherwise(F.col("units_sold"))
    series = observations.withColumn("units", units).groupBy(*SERIES).agg(
        F.count("units").alias("n"), F.sum("units").alias("total"),
        F.sum(F.col("units").cast("decimal(20,0)") * F.col("units")).alias("squares"), *(extra or []),
    ).where("total > 0")
    n, total = F.col("n").cast("decimal(12,0)"), F.col("total").cast("decimal(18,0)")
    spread = F.sqrt((n * F.col("squares").cast("decimal(25,0)") - total * total).cast("double"))  # n times the deviation
    point = F.round((F.col("total") * lead_days + spread * z) / F.col("n"), 2)
    lot = F.ceil(F.sqrt(F.col("total") * 2.0 * order_cost / holding_cost))
    return series.withColumns({"point": point, "lot": lot}).drop("n", "squares")


def reorder_policy_backtest(
    feed: DataFrame, lead_days: int = 7, z: float = 2, order_cost: float = 50, holding_cost: float = 10
) -> DataFrame:
    """What the reorder point, safety stock and order quantity would have done.

    Each store-product series starts with one lot above its reorder point.
    Every day, lots ordered ``lead_days`` before arrive, demand is served as
    far as stock reaches, and lots are ordered once stock and open orders are
    down to the reorder point.  ``observed_stockout_days`` counts the days on
    which the store really ran short.

    A series is one value per calendar day, so it fits in a row; series are
    replayed independently by a fold over their days.
    """
    extra = [
        F.array_sort(F.collect_list(F.struct("date", "units"))).alias("seen"),
        F.count_if(F.col("inventory_level") < F.col("units_sold")).alias("observed_stockout_days"),
    ]
    current = reduce_versions(feed_candidates(feed), columns=["inventory_level", "units_sold"]).current
    series = series_policy(current, extra, lead_days, z, order_cost, holding_cost)
    policy = series.select(
        *SERIES, "total", "observed_stockout_days", _daily_demand(F.col("seen")).alias("demand"),
        # Stock is whole, so being down to the point means being down to its whole part.
        F.floor("point").alias("point"), "lot", (F.col("lot") + F.ceil("point")).alias("opening"),
    )

    none = F.lit(0).cast("bigint")
    start = F.struct(
        F.col("opening").alias("stock"), F.array_repeat(none, lead_days).alias("due"), F.col("opening").alias("position"),
        none.alias("lots"), none.alias("lost"), none.alias("stockouts"),
    )

    def after(state: Column, demand: Column) -> Column:
        """``position`` is stock plus open orders; ``due`` holds the lots of the
        last days, the next to arrive first."""
        stock = state["stock"] + F.get(state["due"], F.lit(0)) * F.col("lot")
        served = F.least(stock, demand)
        position = state["position"] - served
        needed = F.call_function("div", F.col("point") - position, F.col("lot")) + 1
        ordered = F.when(position <= F.col("point"), needed).otherwise(none)
        return F.struct(
            (stock - served).alias("stock"),
            F.concat(F.slice(state["due"], 2, lead_days), F.array(ordered)).alias("due"),
            (position + ordered * F.col("lot")).alias("position"),
            (state["lots"] + ordered).alias("lots"),
            (state["lost"] + demand - served).alias("lost"),
            (state["stockouts"] + (demand > served).cast("bigint")).alias("stockouts"),
        )

    return policy.withColumn("end", F.aggregate("demand", start, after)).select(
        *SERIES,
        F.size("demand").cast("bigint").alias("days"),
        F.col("total").alias("demand_units"),
        F.col("end.lots").alias("lots_ordered"),
        F.col("end.lost").alias("lost_units"),
        F.col("end.stockouts").alias("stockout_days"),
        "observed_stockout_days",
    )


def reorder_policy_backtest_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return reorder_policy_backtest(read_observations(spark, source_dir))
