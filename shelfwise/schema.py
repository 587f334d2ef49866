"""Declared schemas of the feed tables and of the star schema."""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(12, 2)

# The fifteen observation columns in declared order, then the two landing
# columns every feed row carries.
OBSERVATION_FIELDS = [
    T.StructField("date", T.DateType()),
    T.StructField("store_id", T.StringType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("inventory_level", T.IntegerType()),
    T.StructField("units_sold", T.IntegerType()),
    T.StructField("units_ordered", T.IntegerType()),
    T.StructField("demand_forecast", MONEY),
    T.StructField("price", MONEY),
    T.StructField("discount", T.IntegerType()),
    T.StructField("weather_condition", T.StringType()),
    T.StructField("holiday_promotion", T.BooleanType()),
    T.StructField("competitor_pricing", MONEY),
    T.StructField("seasonality", T.StringType()),
]
LANDING_FIELDS = [
    T.StructField("ingested_at", T.TimestampType()),
    T.StructField("source_file", T.StringType()),
]

OBSERVATION_COLUMNS = [f.name for f in OBSERVATION_FIELDS]
FEED_SCHEMA = T.StructType(OBSERVATION_FIELDS + LANDING_FIELDS)
FEED_COLUMNS = FEED_SCHEMA.fieldNames()

CORRECTION_SCHEMA = T.StructType(
    [T.StructField("correction_id", T.LongType())]
    + OBSERVATION_FIELDS
    + LANDING_FIELDS
    + [T.StructField("is_void", T.BooleanType())]
)

ORDER_SCHEMA = T.StructType([
    T.StructField("order_line_id", T.LongType()),
    T.StructField("supplier_id", T.StringType()),
    T.StructField("store_id", T.StringType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("ordered_on", T.DateType()),
    T.StructField("quantity", T.IntegerType()),
])
DELIVERY_SCHEMA = T.StructType([
    T.StructField("delivery_id", T.LongType()),
    T.StructField("order_line_id", T.LongType()),
    T.StructField("delivered_on", T.DateType()),
    T.StructField("quantity", T.IntegerType()),
])

# Maximum text length, in characters, of the bounded string columns.
TEXT_LIMITS = {
    "store_id": 10,
    "product_id": 10,
    "category": 50,
    "region": 50,
    "weather_condition": 50,
    "seasonality": 20,
}

# Intended key of one observation.
OBSERVATION_KEY = ["date", "store_id", "product_id"]

# Columns of the sales fact: the feed without category and seasonality.
FACT_BASE_COLUMNS = [
    "date", "store_id", "product_id", "region", "inventory_level", "units_sold",
    "units_ordered", "demand_forecast", "price", "discount", "weather_condition",
    "holiday_promotion", "competitor_pricing",
]
