"""Typed staging of landed feed files, with a quarantine for bad rows.

Every declared column is checked in schema order: a value must convert to its
declared type without losing anything (``9.999`` is no two-decimal price), and
bounded text must fit its limit in characters.  NULL is
valid everywhere.  A row failing any check goes to the quarantine with its
values as text and the name of the first failing column; the others go to
staging with their values unchanged.  Files already loaded (by source_file)
are skipped, so loading the same files again adds nothing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.schema import FEED_SCHEMA, TEXT_LIMITS
from shelfwise.sources.feed import MALFORMED


@dataclass
class Staged:
    valid: DataFrame
    quarantine: DataFrame


def _typed(raw: DataFrame, field: T.StructField) -> Column:
    src = F.col(field.name)
    if dict(raw.dtypes)[field.name] == field.dataType.simpleString():
        return src
    return src.try_cast(field.dataType)


def _named(raw: DataFrame, field: T.StructField) -> Column:
    """The typed column under its own name.  A column already of its type is
    passed through without a rename: the optimizer derives one more copy of
    the validity condition for every renamed column it mentions."""
    if dict(raw.dtypes)[field.name] == field.dataType.simpleString():
        return F.col(field.name)
    return _typed(raw, field).alias(field.name)


def _check(raw: DataFrame, field: T.StructField) -> Column:
    src, typed = F.col(field.name), _typed(raw, field)
    ok = src.isNull() | typed.isNotNull()
    if dict(raw.dtypes)[field.name] == "string":  # text must keep its value when typed
        if isinstance(field.dataType, T.DecimalType):
            ok = ok & (src.isNull() | (src.try_cast("decimal(38,18)") == typed))
        elif isinstance(field.dataType, T.DateType):
            ok = ok & (src.isNull() | (F.char_length(F.trim(src)) <= 10))
    limit = TEXT_LIMITS.get(field.name)
    if limit is not None:
        ok = ok & (src.isNull() | (F.char_length(src.cast("string")) <= limit))
    return ok


def reject_reason(raw: DataFrame, schema: T.StructType) -> Column:
    """The first column of a row that fails its check, or NULL."""
    checks = [F.when(~_check(raw, f), F.lit(f.name)) for f in schema.fields]
    if MALFORMED in raw.columns:
        checks.insert(0, F.when(F.col(MALFORMED).isNotNull(), F.lit("malformed line")))
    return F.coalesce(*checks)


def validate_feed(raw: DataFrame, schema: T.StructType = FEED_SCHEMA) -> Staged:
    """Split landed rows into typed valid rows and quarantined rows."""
    checked = raw.withColumn("_reason", reject_reason(raw, schema))
    valid = checked.where(F.col("_reason").isNull()).select(*[_named(raw, f) for f in schema.fields])
    quarantine = checked.where(F.col("_reason").isNotNull()).select(
        *[F.col(f.name).cast("string").alias(f.name) for f in schema.fields],
        F.col("_reason").alias("reject_reason"),
    )
    return Staged(valid=valid, quarantine=quarantine)


def _loaded_files(spark, path: str) -> DataFrame | None:
    try:
        # A struct keeps rows without a file name comparable.
        return spark.read.parquet(path).select(F.struct("source_file").alias("_file")).distinct()
    except Exception as exc:  # a missing table means nothing was loaded yet
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return None
        raise


def load_staging(staged: Staged, staging_path: str, quarantine_path: str) -> Staged:
    """Append rows of files not yet loaded to the staging and quarantine
    tables and return both tables as stored."""
    spark = staged.valid.sparkSession
    # Each table is checked against its own files: a load that stopped between
    # the two writes still delivers the second when it runs again.
    for rows, path in ((staged.valid.select(*FEED_SCHEMA.fieldNames()), staging_path), (staged.quarantine, quarantine_path)):
        files = _loaded_files(spark, path)
        if files is not None:
            rows = rows.withColumn("_file", F.struct("source_file")).join(files, "_file", "left_anti").drop("_file")
        rows.write.mode("append").parquet(path)
    return Staged(valid=spark.read.parquet(staging_path), quarantine=spark.read.parquet(quarantine_path))
