"""The feed read as a stream of landed files.

Each job keeps its state in tables under a work folder and a Structured
Streaming checkpoint, so a stopped job resumes where it stopped.  Micro-batches
are merged with ``foreachBatch`` into a version table (see
``plans.warehouse.upsert_versions``); that merge is idempotent, so a batch
replayed after a failure, or a landing file delivered twice, changes nothing,
and the result does not depend on the order files arrive in.  Each batch only
rewrites the observation months it touches.

Every job has a batch twin that computes the same final result from a static
DataFrame; tests compare the two.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfwise.functions.retail import net_revenue, understocked
from shelfwise.plans.warehouse import feed_candidates, read_versions, reduce_versions, upsert_versions
from shelfwise.schema import FEED_SCHEMA
from shelfwise.sources.feed import table_path
from shelfwise.sources.months import read_months, replace_months
from shelfwise.sources.workspace import new_work_dir

LATE_HOURS = 72


def read_landed_stream(spark: SparkSession, landing: str, schema: StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of a landing folder (or one landed file)."""
    # A pattern serves a landed file as well as a folder, wherever it is stored.
    path = os.path.join(os.path.dirname(landing), "{" + os.path.basename(landing) + "}")
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def read_feed_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return read_landed_stream(spark, landing, FEED_SCHEMA, max_files_per_trigger)


def _run(stream: DataFrame, process, checkpoint: str) -> None:
    query = (
        stream.writeStream.foreachBatch(process)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def _months(batch: DataFrame) -> list[str]:
    # Bounded by the calendar months a batch covers.  It reads few columns of the landed
    # files: keeping whole batches in memory or on disk for it would cost more.
    return [r[0] for r in batch.select(F.date_format("date", "yyyy-MM")).distinct().collect() if r[0] is not None]


def _replace_result(df: DataFrame, table: str, months: list[str]) -> None:
    """``df`` becomes the whole result of ``months``, also where it is empty."""
    replace_months(df.withColumn("obs_month", F.date_format("date", "yyyy-MM")), table, months)


# Latest version of every key, continuously.

def observations_to_fact(spark: SparkSession, landing: str, work: str, max_files_per_trigger: int | None = None):
    """Merge all landed files not yet processed into the version table under
    ``work`` and return the versions (current rows and conflicts)."""
    table = f"{work}/versions"

    def process(batch: DataFrame, _batch_id: int) -> None:
        upsert_versions(batch.sparkSession, table, feed_candidates(batch))

    _run(read_feed_stream(spark, landing, max_files_per_trigger), process, f"{work}/checkpoint")
    return read_versions(spark, table)


def stream_observations_to_fact_job(spark: SparkSession, source_dir: str) -> DataFrame:
    work = new_work_dir(spark, "observations_stream")
    versions = observations_to_fact(spark, table_path(source_dir, "daily_observations"), work)
    versions.conflicts.write.parquet(f"{work}/conflicts")
    return versions.current


# Running net revenue per store and day, on-time rows only.

def on_time(late_hours: int = LATE_HOURS) -> Column:
    """ingested_at at most late_hours after midnight UTC starting the date."""
    limit = (F.unix_date("date").cast("bigint") * 86400 + late_hours * 3600) * 1_000_000
    return F.unix_micros("ingested_at") <= limit


def store_daily_revenue(current: DataFrame) -> DataFrame:
    """Keys, units and net revenue per store and date of current versions."""
    return current.groupBy("store_id", "date").agg(
        F.count(F.lit(1)).alias("n_products"),
        F.sum("units_sold").cast("bigint").alias("units"),
        F.sum(net_revenue()).cast("decimal(38,4)").alias("revenue"),
    )


def store_daily_revenue_batch(feed: DataFrame, late_hours: int = LATE_HOURS) -> DataFrame:
    return store_daily_revenue(reduce_versions(feed_candidates(feed.where(on_time(late_hours)))).current)


DAILY_COLUMNS = ["store_id", "date", "n_products", "units", "revenue"]


def stream_store_daily_revenue(
    spark: SparkSession, landing: str, work: str, late_hours: int = LATE_HOURS, max_files_per_trigger: int | None = None
) -> DataFrame:
    versions, result = f"{work}/versions", f"{work}/daily_revenue"

    def process(batch: DataFrame, _batch_id: int) -> None:
        s = batch.sparkSession
        rows = feed_candidates(batch.where(on_time(late_hours)))
        months = _months(rows)
        if months:
            upsert_versions(s, versions, rows)
            _replace_result(store_daily_revenue(read_versions(s, versions, months).current), result, months)

    _run(read_feed_stream(spark, landing, max_files_per_trigger), process, f"{work}/checkpoint")
    empty = store_daily_revenue(spark.createDataFrame([], FEED_SCHEMA))
    return read_months(spark, result, empty.schema).select(*DAILY_COLUMNS)


def stream_store_daily_revenue_job(spark: SparkSession, source_dir: str) -> DataFrame:
    work = new_work_dir(spark, "daily_revenue_stream")
    return stream_store_daily_revenue(spark, table_path(source_dir, "daily_observations"), work)


# Understock alerts on current versions, retracted when a newer version clears them.

ALERT_COLUMNS = ["date", "store_id", "product_id", "inventory_level", "units_sold", "ingested_at"]


def understock_alerts(current: DataFrame) -> DataFrame:
    return current.where(understocked()).select(*ALERT_COLUMNS)


def understock_alerts_batch(feed: DataFrame) -> DataFrame:
    return understock_alerts(reduce_versions(feed_candidates(feed)).current)


def stream_understock_alerts(
    spark: SparkSession, landing: str, work: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    versions, alerts = f"{work}/versions", f"{work}/alerts"

    def process(batch: DataFrame, _batch_id: int) -> None:
        s = batch.sparkSession
        rows = feed_candidates(batch)
        months = _months(rows)
        if months:
            upsert_versions(s, versions, rows)
            _replace_result(understock_alerts(read_versions(s, versions, months).current), alerts, months)

    _run(read_feed_stream(spark, landing, max_files_per_trigger), process, f"{work}/checkpoint")
    empty = understock_alerts(spark.createDataFrame([], FEED_SCHEMA))
    return read_months(spark, alerts, empty.schema).select(*ALERT_COLUMNS)


def stream_understock_alerts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    work = new_work_dir(spark, "understock_alerts_stream")
    return stream_understock_alerts(spark, table_path(source_dir, "daily_observations"), work)


# Landing lag per landing hour.

def landing_lag(rows: DataFrame) -> DataFrame:
    """Rows, rows two or more days late, and the largest lag per landing hour
    (UTC, independent of the session time zone)."""
    secs = F.unix_seconds("ingested_at")
    hour = F.timestamp_seconds(F.floor(secs / 3600) * 3600).alias("landing_hour")
    lag = F.datediff(F.date_from_unix_date(F.floor(secs / 86400).cast("int")), F.col("date"))
    return rows.select(hour, lag.alias("_lag")).groupBy("landing_hour").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("_lag") >= 2).alias("n_late_rows"),
        F.max("_lag").cast("int").alias("max_lag_days"),
    )


LAG_COLUMNS = ["landing_hour", "n_rows", "n_late_rows", "max_lag_days"]


def stream_landing_lag_monitor(
    spark: SparkSession, landing: str, work: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Streaming aggregate in complete mode: the state holds one row per
    landing hour, bounded by the time span rather than the data volume."""
    result = f"{work}/landing_lag"

    def process(batch: DataFrame, _batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(result)

    query = (
        landing_lag(read_feed_stream(spark, landing, max_files_per_trigger))
        .writeStream.outputMode("complete")
        .foreachBatch(process)
        .option("checkpointLocation", f"{work}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    try:
        return spark.read.parquet(result).select(*LAG_COLUMNS)
    except AnalysisException as exc:
        if exc.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return landing_lag(spark.createDataFrame([], FEED_SCHEMA))


def stream_landing_lag_monitor_job(spark: SparkSession, source_dir: str) -> DataFrame:
    work = new_work_dir(spark, "landing_lag_stream")
    return stream_landing_lag_monitor(spark, table_path(source_dir, "daily_observations"), work)


# Bursts of each feed's landing files and the pauses between them.

SESSION_COLUMNS = ["feed", "burst_start", "burst_end", "n_rows", "n_files", "pause_before_minutes"]


def landing_bursts(rows: DataFrame, pause_minutes: int) -> DataFrame:
    """One row per burst: rows of a feed that land less than ``pause_minutes``
    apart.  A feed is the folder above the folders of its landing days."""
    feed = F.regexp_replace("source_file", r"/[^/]*/[^/]*$", "").alias("feed")
    burst = F.session_window("ingested_at", f"{pause_minutes} minutes").alias("burst")
    return rows.groupBy(feed, burst).agg(
        F.max("ingested_at").alias("burst_end"), F.count(F.lit(1)).alias("n_rows"), F.collect_set("source_file").alias("_files")
    ).select("feed", F.col("burst.start").alias("burst_start"), "burst_end", "n_rows", F.size("_files").alias("n_files"))


def with_pauses(bursts: DataFrame) -> DataFrame:
    """Minutes since the feed's burst before, NULL for its first."""
    before = F.lag("burst_end").over(Window.partitionBy("feed").orderBy("burst_start"))
    minutes = ((F.unix_micros("burst_start") - F.unix_micros(before)) / 60_000_000).cast("double")
    return bursts.withColumn("pause_before_minutes", F.round(minutes, 2)).select(*SESSION_COLUMNS)


def stream_landing_sessions(
    spark: SparkSession, landing: str, work: str, pause_minutes: int = 120, late_hours: int = 24, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Bursts that are over, from the stream's session windows.

    A burst is written once, when rows ``late_hours`` younger than its end have
    landed; until then it stays in the stream's state, which holds open bursts
    only.  A batch that runs again replaces its own folder.
    """
    result = f"{work}/bursts"
    bursts = landing_bursts(read_feed_stream(spark, landing, max_files_per_trigger).withWatermark("ingested_at", f"{late_hours} hours"), pause_minutes)

    def process(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{result}/batch={batch_id}")

    query = (
        bursts.writeStream.outputMode("append").foreachBatch(process)
        .option("checkpointLocation", f"{work}/checkpoint").trigger(availableNow=True).start()
    )
    query.awaitTermination()
    try:
        return with_pauses(spark.read.schema(bursts.schema).parquet(result))
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return with_pauses(landing_bursts(spark.createDataFrame([], FEED_SCHEMA), pause_minutes))


def stream_landing_sessions_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return stream_landing_sessions(spark, table_path(source_dir, "daily_observations"), new_work_dir(spark, "landing_sessions"))
