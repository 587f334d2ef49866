"""What restatements changed, and which days never arrived."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.functions.retail import net_revenue
from shelfwise.operators.versions import latest_values
from shelfwise.plans.warehouse import VERSION_VALUES, observation_candidates, version_order
from shelfwise.schema import OBSERVATION_COLUMNS, OBSERVATION_KEY
from shelfwise.sources.feed import read_corrections, read_observations


def restatement_revenue_impact(feed: DataFrame, corrections: DataFrame) -> DataFrame:
    """Per store and month with a changed key: keys added, removed and restated
    by the corrections, and net revenue before and after them.

    One aggregate per key keeps both its latest feed version and its latest
    version of all.
    """
    values = [c for c in OBSERVATION_COLUMNS if c not in OBSERVATION_KEY]
    compared = [c for c in VERSION_VALUES if c not in OBSERVATION_KEY]
    # Dealt out first, so that one copy of each row is shuffled and sorted once.
    candidates = observation_candidates(feed, corrections).repartition("store_id", "product_id")
    versions = candidates.groupBy(*OBSERVATION_KEY).agg(
        latest_values(version_order(), compared, F.col("_src") == 0).alias("before"), latest_values(version_order(), compared).alias("after")
    )

    def side(name: str) -> Column:
        price, discount, units = (F.col(f"{name}.{c}") for c in ("price", "discount", "units_sold"))
        held = F.struct(F.struct(*[F.col(f"{name}.{c}").alias(c) for c in values]).alias("values"), net_revenue(price, discount, units).alias("revenue"))
        return F.when(~F.col(f"{name}.is_void"), held).alias(name)

    both = versions.select(*OBSERVATION_KEY, side("before"), side("after"))
    was, now = F.col("before").isNotNull(), F.col("after").isNotNull()
    money = "decimal(38,4)"
    per = both.groupBy("store_id", F.trunc("date", "month").alias("month")).agg(
        F.count_if(now & ~was).alias("keys_added"),
        F.count_if(was & ~now).alias("keys_removed"),
        F.count_if(was & now & ~F.col("before.values").eqNullSafe(F.col("after.values"))).alias("keys_restated"),
        F.coalesce(F.sum("before.revenue"), F.lit(0)).cast(money).alias("revenue_before"),
        F.coalesce(F.sum("after.revenue"), F.lit(0)).cast(money).alias("revenue_after"),
    )
    changed = per.where(F.col("keys_added") + F.col("keys_removed") + F.col("keys_restated") > 0)
    return changed.withColumn("revenue_change", (F.col("revenue_after") - F.col("revenue_before")).cast(money))


def observation_gaps(feed: DataFrame, corrections: DataFrame) -> DataFrame:
    """Runs of missing days between the first and last day of each series.

    Codes that differ only in case or outer spaces are one series; days that
    only a correction brought are present.
    """
    series = [F.upper(F.trim(F.col(c))).alias(c) for c in ("store_id", "product_id")]
    days = feed.select(*series, "date").union(corrections.where("NOT is_void").select(*series, "date"))
    days = days.where("store_id IS NOT NULL AND product_id IS NOT NULL AND date IS NOT NULL").distinct()
    following = F.lead("date").over(Window.partitionBy("store_id", "product_id").orderBy("date"))
    gaps = days.withColumn("_next", following).where(F.datediff("_next", "date") > 1)
    return gaps.select(
        "store_id", "product_id", F.date_add("date", 1).alias("gap_start"), F.date_sub("_next", 1).alias("gap_end"),
        (F.datediff("_next", "date") - 1).cast("bigint").alias("missing_days"),
    )


def restatement_revenue_impact_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return restatement_revenue_impact(read_observations(spark, source_dir), read_corrections(spark, source_dir))


def observation_gaps_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return observation_gaps(read_observations(spark, source_dir), read_corrections(spark, source_dir))
