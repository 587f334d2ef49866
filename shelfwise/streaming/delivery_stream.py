"""Order lines that did not arrive in full in time, from streams of orders and deliveries.

Both tables are read as one stream of events per order line.  The streaming state
keeps each line and its deliveries, so a delivery may be read before its line, and
copies of either change nothing.  Each micro-batch gives the lines that it
touched; their alerts replace the earlier ones in a table kept by due month, which
retracts an alert once enough goods turn out to have come in time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.plans.suppliers import LEAD_DAYS, arrived_goods, order_lines
from shelfwise.schema import DELIVERY_SCHEMA, ORDER_SCHEMA
from shelfwise.sources.feed import table_path
from shelfwise.sources.months import read_months, replace_months
from shelfwise.sources.workspace import new_work_dir
from shelfwise.streaming.feed_stream import read_landed_stream

ALERT_SCHEMA = T.StructType([
    *(ORDER_SCHEMA[c] for c in ("order_line_id", "supplier_id", "store_id", "product_id")),
    T.StructField("due_on", T.DateType()), T.StructField("missing_units", T.LongType()),
])


def lines_with_goods(orders: DataFrame, deliveries: DataFrame, lead_days: int = LEAD_DAYS) -> DataFrame:
    """Every dated order line with the units still missing when it was due
    (0 or less: none).  Streams with a state per line; also works on tables."""
    line = F.struct("supplier_id", "store_id", "product_id", F.date_add("ordered_on", lead_days).alias("due_on"), "quantity")
    goods = F.struct("delivery_id", "delivered_on", "quantity")
    events = orders.where("quantity >= 1 AND ordered_on IS NOT NULL").select("order_line_id", line.alias("line")).unionByName(
        deliveries.where("quantity >= 1 AND delivered_on IS NOT NULL").select("order_line_id", goods.alias("goods")), allowMissingColumns=True
    )
    # A line has a handful of deliveries; copies of one are equal.
    lines = events.groupBy("order_line_id").agg(F.max("line").alias("line"), F.collect_set("goods").alias("goods"))
    in_time = F.filter("goods", lambda g: g["delivered_on"] <= F.col("line.due_on"))
    arrived = F.aggregate(in_time, F.lit(0).cast("long"), lambda total, g: total + g["quantity"])
    return lines.where("line IS NOT NULL").select(
        "order_line_id", "line.supplier_id", "line.store_id", "line.product_id", "line.due_on", (F.col("line.quantity") - arrived).alias("missing_units")
    )


def overdue_deliveries_batch(orders: DataFrame, deliveries: DataFrame, lead_days: int = LEAD_DAYS) -> DataFrame:
    """The alerts that the stream ends with, from whole tables."""
    lines = order_lines(orders).withColumn("due_on", F.date_add("ordered_on", lead_days)).where("due_on IS NOT NULL")
    goods = arrived_goods(deliveries).select("order_line_id", "delivered_on", F.col("quantity").alias("units"))
    in_time = lines.select("order_line_id", "due_on").join(goods, "order_line_id").where("delivered_on <= due_on")
    arrived = in_time.groupBy("order_line_id").agg(F.sum("units").alias("units"))
    missing = F.col("quantity") - F.coalesce("units", F.lit(0))
    return lines.join(arrived, "order_line_id", "left").withColumn("missing_units", missing).where("missing_units > 0").select(*ALERT_SCHEMA.fieldNames())


def stream_overdue_deliveries(
    spark: SparkSession, orders: str, deliveries: str, work: str, lead_days: int = LEAD_DAYS, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Process all landed files not yet seen and return the alerts as they stand."""
    table = f"{work}/alerts"

    def process(batch: DataFrame, _batch_id: int) -> None:
        touched = batch.withColumn("obs_month", F.date_format("due_on", "yyyy-MM")).persist()
        months = [r[0] for r in touched.select("obs_month").distinct().collect()]  # one row per calendar month
        if months:
            before = read_months(batch.sparkSession, table, ALERT_SCHEMA, months).join(touched, "order_line_id", "left_anti")
            replace_months(before.unionByName(touched.where("missing_units > 0")), table, months)
        touched.unpersist()

    streams = (
        read_landed_stream(spark, path, schema, max_files_per_trigger) for path, schema in ((orders, ORDER_SCHEMA), (deliveries, DELIVERY_SCHEMA))
    )
    query = (
        lines_with_goods(*streams, lead_days).writeStream.outputMode("update").foreachBatch(process)
        .option("checkpointLocation", f"{work}/checkpoint").trigger(availableNow=True).start()
    )
    query.awaitTermination()
    return read_months(spark, table, ALERT_SCHEMA).select(*ALERT_SCHEMA.fieldNames())


def stream_overdue_deliveries_job(spark: SparkSession, source_dir: str) -> DataFrame:
    paths = (table_path(source_dir, t) for t in ("purchase_orders", "supplier_deliveries"))
    return stream_overdue_deliveries(spark, *paths, new_work_dir(spark, "overdue_deliveries_stream"))
