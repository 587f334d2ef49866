"""Data checks: key violations, orphan keys, negative revenue, category conflicts.

Parquet tables cannot enforce keys, so the constraints of the star schema are
checked as jobs that list the offending values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.retail import audit_revenue
from shelfwise.schema import OBSERVATION_KEY
from shelfwise.sources.feed import read_corrections, read_observations


def primary_key_violations(df: DataFrame, key: Sequence[str] = OBSERVATION_KEY) -> DataFrame:
    """Key values that repeat or have a NULL part, with their row counts."""
    any_null = None
    for c in key:
        any_null = F.col(c).isNull() if any_null is None else any_null | F.col(c).isNull()
    return (
        df.groupBy(*key)
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .where((F.col("n_rows") > 1) | any_null)
    )


def foreign_key_violations(
    facts: DataFrame, dimension_source: DataFrame, columns: Sequence[str] = ("store_id", "product_id", "date")
) -> DataFrame:
    """Non-NULL values of ``columns`` in ``facts`` that ``dimension_source``
    does not have, one row per column and value with the rows carrying it.

    The facts are counted per value first, so the anti-join sees one row per
    value on each side.
    """
    parts = []
    for c in columns:
        counts = facts.where(F.col(c).isNotNull()).groupBy(c).agg(F.count(F.lit(1)).alias("n_rows"))
        known = dimension_source.where(F.col(c).isNotNull()).select(c).distinct()
        orphans = counts.join(known, on=c, how="left_anti")
        value = F.date_format(F.col(c), "yyyy-MM-dd") if dict(facts.dtypes)[c] == "date" else F.col(c).cast("string")
        parts.append(orphans.select(F.lit(c).alias("key_column"), value.alias("key_value"), "n_rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def negative_revenue_audit(observations: DataFrame) -> DataFrame:
    """Rows whose revenue is negative when the discount is read as an amount."""
    rev = audit_revenue().cast("decimal(24,2)")
    return observations.select("store_id", "product_id", "discount", "price", rev.alias("revenue")).where(
        F.col("revenue") < 0
    )


def product_category_conflicts(observations: DataFrame) -> DataFrame:
    """Products carrying two or more distinct categories (exact text)."""
    return (
        observations.where(F.col("product_id").isNotNull())
        .groupBy("product_id", "category")
        .agg(F.count("category").alias("n_rows"))
        .groupBy("product_id")
        .agg(F.array_sort(F.collect_set("category")).alias("categories"), F.sum("n_rows").alias("n_rows"))
        .withColumn("n_categories", F.size("categories").cast("bigint"))
        .where(F.col("n_categories") >= 2)
        .select("product_id", "n_categories", "categories", "n_rows")
    )


def primary_key_violations_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return primary_key_violations(read_observations(spark, source_dir))


def foreign_key_violations_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return foreign_key_violations(read_corrections(spark, source_dir), read_observations(spark, source_dir))


def negative_revenue_audit_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return negative_revenue_audit(read_observations(spark, source_dir))


def product_category_conflicts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return product_category_conflicts(read_observations(spark, source_dir))
