"""Readers for the feed tables.

A source folder holds one Parquet dataset per table, named ``<table>.parquet``
(a file or a folder of part files).  Readers pass the declared schema where
the format needs one, so no type is ever inferred.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from shelfwise.schema import FEED_SCHEMA

# Holds the text of a CSV line whose fields don't match the columns.
MALFORMED = "_malformed"


def table_path(source_dir: str, table: str) -> str:
    return os.path.join(source_dir, f"{table}.parquet")


def read_observations(spark: SparkSession, source_dir: str) -> DataFrame:
    """The daily_observations feed as landed: 15 observation columns plus
    ingested_at and source_file.  Nothing is cleaned or de-duplicated."""
    return spark.read.parquet(table_path(source_dir, "daily_observations"))


def read_corrections(spark: SparkSession, source_dir: str) -> DataFrame:
    """Later restatements and voids of observation keys."""
    return spark.read.parquet(table_path(source_dir, "observation_corrections"))


def read_holidays(spark: SparkSession, source_dir: str) -> DataFrame:
    """The holiday calendar: holiday_date, holiday_name, holiday_kind."""
    return spark.read.parquet(table_path(source_dir, "holiday_calendar"))


def load_sales_data(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read landed feed files with the declared schema, without inference.

    CSV files are read with every column as text, so that the typed staging
    step can tell a bad value from a missing one (see ``sources.ingest``), and
    lines with too few or too many fields keep their text in a last column.
    """
    if fmt == "parquet":
        return spark.read.schema(FEED_SCHEMA).parquet(path)
    if fmt == "csv":
        text_schema = T.StructType([T.StructField(n, T.StringType()) for n in [*FEED_SCHEMA.fieldNames(), MALFORMED]])
        reader = spark.read.schema(text_schema).option("header", True).option("columnNameOfCorruptRecord", MALFORMED)
        return reader.option("mode", "PERMISSIVE").csv(path)
    raise ValueError(f"unsupported format: {fmt}")
