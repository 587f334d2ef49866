"""Tables replaced month by month, each replacement taking effect at once.

New contents of the touched months are written beside the old ones, in a folder
for the batch.  Only then is a row per month appended to the table's index,
which readers follow to the latest batch of each month.  A stop before that last
step changes nothing, a month may become empty, and a reader that started
earlier keeps its files.  Only folders that hold a current month are listed and
read, so reading costs the same however many batches came before.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

INDEX = "obs_month string, batch string"


def read_index(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The rows appended to an index so far; none if it isn't there yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def next_name(latest: str | None) -> str:
    """A name that sorts behind ``latest`` and that no other writer chooses."""
    return f"{int((latest or '0').split('-')[0]) + 1:012d}-{uuid.uuid4().hex}"


def _index(spark: SparkSession, table: str) -> dict[str, str]:
    """The current batch of each month: a row per calendar month."""
    rows = read_index(spark, f"{table}/index", INDEX).groupBy("obs_month").agg(F.max("batch").alias("batch")).collect()
    return {r.obs_month: r.batch for r in rows}


def replace_months(rows: DataFrame, table: str, months: list[str]) -> None:
    """Make ``rows`` (with a column ``obs_month``) the whole content of ``months``."""
    spark = rows.sparkSession
    batch = next_name(max(_index(spark, table).values(), default=None))
    rows.write.partitionBy("obs_month").parquet(f"{table}/data/batch={batch}")
    spark.createDataFrame([(m, batch) for m in months], INDEX).coalesce(1).write.mode("append").parquet(f"{table}/index")


def read_months(spark: SparkSession, table: str, schema: T.StructType, months: list[str] | None = None) -> DataFrame:
    """The current rows of a table, or of some of its months.  Other months are
    pruned, and replaced batches not even listed.  A table not yet written is empty."""
    current = [(m, b) for m, b in _index(spark, table).items() if months is None or m in months]
    fields = [f for f in schema.fields if f.name not in ("obs_month", "batch")]
    wanted = T.StructType([*fields, T.StructField("obs_month", T.StringType()), T.StructField("batch", T.StringType())])
    if not current:
        return spark.createDataFrame([], wanted).drop("batch")
    folders = sorted({f"{table}/data/batch={b}" for _, b in current})
    rows = spark.read.schema(wanted).option("basePath", f"{table}/data").parquet(*folders)
    return rows.where(F.concat("obs_month", F.lit("/"), "batch").isin([f"{m}/{b}" for m, b in current])).drop("batch")


def replaced_batches(spark: SparkSession, table: str) -> list[str]:
    """Folders of batches that no month reads any more.  A retention job may
    delete them once no reader that started earlier is left."""
    written = {r.batch for r in read_index(spark, f"{table}/index", INDEX).select("batch").distinct().collect()}
    return sorted(f"{table}/data/batch={b}" for b in written - set(_index(spark, table).values()))
