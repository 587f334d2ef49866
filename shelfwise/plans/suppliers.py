"""Supplier tracking from order lines and the deliveries that answer them.

Copies of a line or delivery count once; withdrawn and reversed quantities (below
1) don't count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.functions.numeric import rounded_quotient
from shelfwise.plans.warehouse import current_observations
from shelfwise.sources.feed import read_observations, table_path

SERIES = ["store_id", "product_id"]
LEAD_DAYS = 7


def order_lines(orders: DataFrame) -> DataFrame:
    """Each order line that still stands, once."""
    return orders.where("quantity >= 1").dropDuplicates(["order_line_id"])


def arrived_goods(deliveries: DataFrame) -> DataFrame:
    """Each delivery that brought goods, once."""
    return deliveries.where("quantity >= 1").dropDuplicates(["delivery_id"])


def supplier_performance(orders: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Order lines, fill rate and mean lead time of every supplier.

    A line is filled up to its own quantity, so a surplus never hides another
    line's shortage.  Lead time runs to the line's last delivery.
    """
    lines = order_lines(orders)
    arrived = arrived_goods(deliveries).groupBy("order_line_id").agg(
        F.sum("quantity").alias("_arrived"), F.max("delivered_on").alias("_last")
    )
    filled = F.least(F.col("quantity").cast("bigint"), F.coalesce("_arrived", F.lit(0)))
    days = F.datediff("_last", "ordered_on")
    per = lines.join(arrived, "order_line_id", "left").groupBy("supplier_id").agg(
        F.count(F.lit(1)).alias("order_lines"),
        F.sum("quantity").cast("bigint").alias("units_ordered"),
        F.sum(filled).alias("units_delivered"),
        F.sum(days).alias("_days"),
        F.count(days).alias("_dated"),
    )
    return per.select(
        "supplier_id", "order_lines", "units_ordered", "units_delivered",
        rounded_quotient(F.col("units_delivered") * 100, F.col("units_ordered")).cast("double").alias("fill_rate_percent"),
        rounded_quotient(F.col("_days"), F.col("_dated")).cast("double").alias("mean_lead_days"),
    )


def purchase_commitment_value(orders: DataFrame, feed: DataFrame) -> DataFrame:
    """Every order line at the latest list price known on its order day.

    A price is known once both its date and its landing day have come.  Prices
    are reduced map-side to one per series and such day, and lines ask once per
    series and order day, so a series has a few rows per calendar day at most
    when the latest known price is carried forward in time.
    """
    landed = F.date_from_unix_date(F.floor(F.unix_seconds("ingested_at") / 86400).cast("int"))  # the UTC day
    prices = feed.where("price > 0").groupBy(*SERIES, F.greatest("date", landed).alias("day")).agg(
        F.max(F.struct("date", "ingested_at", "price")).alias("known")
    )
    prices = prices.where("known.date IS NOT NULL AND store_id IS NOT NULL AND product_id IS NOT NULL")
    lines = order_lines(orders)
    asked = lines.select(*SERIES, F.col("ordered_on").alias("day")).dropna().distinct()
    # A day's prices come before its questions.
    events = prices.withColumn("asks", F.lit(False)).unionByName(asked.withColumn("asks", F.lit(True)), allowMissingColumns=True)
    so_far = Window.partitionBy(*SERIES).orderBy("day", "asks").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    answers = events.withColumn("known", F.max("known").over(so_far)).where("asks").select(*SERIES, F.col("day").alias("ordered_on"), "known")
    valued = lines.join(answers, [*SERIES, "ordered_on"], "left")
    return valued.select(
        "order_line_id", "supplier_id", "ordered_on", "quantity", F.col("known.date").alias("price_date"),
        F.col("known.price").alias("list_price"), (F.col("quantity") * F.col("known.price")).cast("decimal(38,2)").alias("order_value"),
    )


def late_delivery_stockouts(
    observations: DataFrame, orders: DataFrame, deliveries: DataFrame, lead_days: int = LEAD_DAYS
) -> DataFrame:
    """Whether stores run short more often while they wait for a supplier's
    late deliveries than on other days.

    A line is late from ``lead_days`` after its order until its first delivery.
    Observations are counted per series before suppliers are joined, and only
    the waiting days themselves meet single observations.
    """
    lines = order_lines(orders)
    first = arrived_goods(deliveries).groupBy("order_line_id").agg(F.min("delivered_on").alias("arrived_on"))
    due = F.date_add("ordered_on", lead_days)
    late = lines.join(first, "order_line_id").where(F.col("arrived_on") > due)
    late_lines = late.groupBy("supplier_id").agg(F.count(F.lit(1)).alias("late_lines"))
    waiting = late.select("supplier_id", *SERIES, F.explode(F.sequence(F.date_add(due, 1), "arrived_on")).alias("date")).distinct()

    seen = observations.where("inventory_level IS NOT NULL AND units_sold IS NOT NULL").select(
        *SERIES, "date", (F.col("inventory_level") < F.col("units_sold")).alias("short")
    )
    counts = [F.count(F.lit(1)).alias("days"), F.count_if("short").alias("stockouts")]
    total = lines.select("supplier_id", *SERIES).distinct().join(seen.groupBy(*SERIES).agg(*counts), SERIES)
    total = total.groupBy("supplier_id").agg(F.sum("days").alias("all_days"), F.sum("stockouts").alias("all_stockouts"))
    waited = waiting.join(seen, [*SERIES, "date"]).groupBy("supplier_id").agg(*counts)

    out = waited
    for side in (total, late_lines):  # a NULL supplier is a group too
        side = side.withColumnRenamed("supplier_id", "_supplier")
        out = out.join(side, out["supplier_id"].eqNullSafe(side["_supplier"])).drop("_supplier")
    return out.select(
        "supplier_id", "late_lines", F.col("days").alias("waiting_days"), F.col("stockouts").alias("waiting_stockouts"),
        rounded_quotient(F.col("stockouts") * 100, F.col("days")).cast("double").alias("waiting_stockout_percent"),
        rounded_quotient((F.col("all_stockouts") - F.col("stockouts")) * 100, F.col("all_days") - F.col("days"))
        .cast("double").alias("other_stockout_percent"),
    )


def stock_age(observations: DataFrame, orders: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Age of the latest stock of every series, when the oldest goods sell first.

    The stock then consists of the units delivered last.  Deliveries are summed
    per series and day, so a series has at most one row per calendar day when
    they are counted back until they cover the stock.
    """
    level = F.max(F.struct("date", "inventory_level")).alias("last")
    stock = observations.where("inventory_level IS NOT NULL").groupBy(*SERIES).agg(level).where("last.inventory_level >= 1").select(
        *SERIES, F.col("last.date").alias("stock_date"), F.col("last.inventory_level").cast("bigint").alias("stock_units")
    )
    goods = arrived_goods(deliveries).select("order_line_id", "delivered_on", F.col("quantity").alias("units"))
    days = order_lines(orders).select("order_line_id", *SERIES).join(goods, "order_line_id").groupBy(*SERIES, "delivered_on").agg(
        F.sum("units").alias("units")
    )
    days = days.join(stock, SERIES).where("delivered_on < stock_date")
    newer = Window.partitionBy(*SERIES).orderBy(F.desc("delivered_on")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = F.sum("units").over(newer) - F.col("units")
    age = F.datediff("stock_date", "delivered_on")
    used = days.select(*SERIES, age.alias("age"), F.least("units", F.col("stock_units") - before).alias("n")).where("n > 0")
    dated = used.groupBy(*SERIES).agg(F.sum("n").alias("n"), F.sum(F.col("n") * F.col("age")).alias("days"), F.max("age").alias("oldest"))
    return stock.join(dated, SERIES, "left").select(
        *SERIES, "stock_date", "stock_units", F.coalesce("n", F.lit(0)).cast("bigint").alias("dated_units"),
        rounded_quotient(F.col("days"), F.col("n")).cast("double").alias("mean_age_days"), F.col("oldest").alias("oldest_age_days"),
    )


def _orders_and_deliveries(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame]:
    return tuple(spark.read.parquet(table_path(source_dir, t)) for t in ("purchase_orders", "supplier_deliveries"))


def supplier_performance_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return supplier_performance(*_orders_and_deliveries(spark, source_dir))


def purchase_commitment_value_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return purchase_commitment_value(_orders_and_deliveries(spark, source_dir)[0], read_observations(spark, source_dir))


def late_delivery_stockouts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return late_delivery_stockouts(
        current_observations(spark, source_dir, ["inventory_level", "units_sold"]), *_orders_and_deliveries(spark, source_dir)
    )


def stock_age_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return stock_age(current_observations(spark, source_dir, ["inventory_level"]), *_orders_and_deliveries(spark, source_dir))
