"""Star schema: dimensions, the sales fact, key checks and publication;
ingestion of landed files; and the merge of corrections into the fact.

The fact keeps every input row (repeated rows too) and adds four derived
columns in one projection.  Publication writes the four dimensions and the
fact (partitioned by year) once, into a folder for the version, and checks every
primary and foreign key there.  If all hold, one last small write points readers
to the new version, so all tables change together; otherwise, or after a stop half
way, the version published before stays.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.functions.calendar import seasons_table, with_holiday_flag
from shelfwise.functions.retail import forecast_error, net_revenue, price_gap
from shelfwise.operators.versions import Versions, latest_versions
from shelfwise.plans import inventory
from shelfwise.plans.quality import foreign_key_violations, primary_key_violations, product_category_conflicts
from shelfwise.schema import FACT_BASE_COLUMNS, FEED_COLUMNS, FEED_SCHEMA, OBSERVATION_KEY
from shelfwise.sources.feed import read_corrections, read_holidays, read_observations
from shelfwise.sources.ingest import Staged, load_staging, reject_reason, validate_feed
from shelfwise.sources.months import next_name, read_index, read_months, replace_months
from shelfwise.sources.workspace import new_work_dir

# Inventory views registered over a published fact, by view name.
INVENTORY_VIEWS = {
    "reorder_points": inventory.reorder_points,
    "safety_stock": inventory.safety_stock,
    "service_level": inventory.service_level,
    "economic_order_quantity": inventory.economic_order_quantity,
    "stockout_rate": inventory.stockout_rate,
    "inventory_turnover": inventory.inventory_turnover,
    "abc_classification": inventory.abc_classification,
    "inventory_dashboard": inventory.inventory_dashboard,
}

DIMENSIONS = ("products", "stores", "dates", "seasons")
PUBLISHED = "version string"


def dim_products(raw: DataFrame) -> DataFrame:
    """Distinct (product_id, category) pairs."""
    return raw.select("product_id", "category").distinct()


def dim_stores(raw: DataFrame) -> DataFrame:
    return raw.select("store_id").distinct()


def dim_dates(raw: DataFrame, holidays: DataFrame | None = None) -> DataFrame:
    """Observed dates with day, month, year and holiday_flag."""
    dates = raw.select("date").distinct()
    if holidays is None:
        dates = dates.withColumn("holiday_flag", F.lit(False))
    else:
        dates = with_holiday_flag(dates, holidays)
    return dates.select(
        "date",
        F.dayofmonth("date").alias("day"),
        F.month("date").alias("month"),
        F.year("date").alias("year"),
        "holiday_flag",
    )


def dim_seasons(spark: SparkSession) -> DataFrame:
    return seasons_table(spark)


def fact_sales(raw: DataFrame) -> DataFrame:
    """Every staging row without category and seasonality."""
    return raw.select(*FACT_BASE_COLUMNS)


def sales_features(fact: DataFrame) -> DataFrame:
    """Closing stock, net revenue (discount as a percent), deviation from the
    forecast and the competitor price difference."""
    return fact.withColumns(
        {
            "inventory_lvl_at_eod": F.col("inventory_level") - F.col("units_sold"),
            "revenue": net_revenue().cast("decimal(18,4)"),
            "deviation_from_forecast": forecast_error().cast("decimal(13,2)"),
            "diffr_from_comp_price": price_gap().cast("decimal(13,2)"),
        }
    )


@dataclass
class StarSchema:
    fact: DataFrame
    products: DataFrame
    stores: DataFrame
    dates: DataFrame
    seasons: DataFrame


@dataclass
class Publication:
    """``stored`` is the schema as written and checked, published or not."""

    published: bool
    target: str
    violations: DataFrame
    stored: StarSchema
    tables: dict = field(default_factory=dict)


def build_star_schema(raw: DataFrame, holidays: DataFrame | None = None) -> StarSchema:
    spark = raw.sparkSession
    return StarSchema(
        fact=sales_features(fact_sales(raw)),
        products=dim_products(raw),
        stores=dim_stores(raw),
        dates=dim_dates(raw, holidays),
        seasons=dim_seasons(spark),
    )


def key_violations(schema: StarSchema) -> DataFrame:
    """All primary and foreign key violations as (check, detail, n_rows)."""

    def report(df: DataFrame, check: str, cols) -> DataFrame:
        detail = F.to_json(F.struct(*[F.col(c) for c in cols]))
        return df.select(F.lit(check).alias("check"), detail.alias("detail"), F.col("n_rows"))

    parts = [
        # Nearly every key is unique: counting before the shuffle would only hold all keys of a split in memory.
        report(primary_key_violations(schema.fact.repartition(*OBSERVATION_KEY), OBSERVATION_KEY), "fact primary key", OBSERVATION_KEY),
        report(primary_key_violations(schema.products, ["product_id"]), "products primary key", ["product_id"]),
        report(primary_key_violations(schema.stores, ["store_id"]), "stores primary key", ["store_id"]),
        report(primary_key_violations(schema.dates, ["date"]), "dates primary key", ["date"]),
        report(primary_key_violations(schema.seasons, ["month"]), "seasons primary key", ["month"]),
    ]
    fk = foreign_key_violations(schema.fact, schema.products, ["product_id"]).unionByName(
        foreign_key_violations(schema.fact, schema.stores, ["store_id"])
    ).unionByName(foreign_key_violations(schema.fact, schema.dates, ["date"]))
    parts.append(report(fk, "fact foreign key", ["key_column", "key_value"]))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def store_schema(schema: StarSchema, folder: str) -> StarSchema:
    """The schema written once, the fact partitioned by year, and read back.

    The writer sorts each task's rows by year, so the fact is dealt out first:
    whole input splits would fill the memory of a task.
    """
    spark = schema.fact.sparkSession
    for name in DIMENSIONS:
        getattr(schema, name).write.parquet(f"{folder}/{name}")
    schema.fact.repartition(*OBSERVATION_KEY).withColumn("year", F.year("date")).write.partitionBy("year").parquet(f"{folder}/sales")
    return _stored_schema(spark, folder)


def _stored_schema(spark: SparkSession, folder: str) -> StarSchema:
    dimensions = {name: spark.read.parquet(f"{folder}/{name}") for name in DIMENSIONS}
    return StarSchema(fact=spark.read.parquet(f"{folder}/sales").drop("year"), **dimensions)


def _latest_version(spark: SparkSession, target: str) -> str | None:
    return read_index(spark, f"{target}/published", PUBLISHED).agg(F.max("version")).first()[0]


def published_schema(spark: SparkSession, target: str) -> StarSchema | None:
    """The tables published last at ``target``, all of one version."""
    version = _latest_version(spark, target)
    return version and _stored_schema(spark, f"{target}/versions/{version}")


def publish_star_schema(schema: StarSchema, target: str, register_views: bool = True) -> Publication:
    """Publish the schema at ``target`` if no key is violated, in place of any
    earlier version; register the inventory views over the published fact."""
    spark = schema.fact.sparkSession
    version = next_name(_latest_version(spark, target))
    folder = f"{target}/versions/{version}"
    stored = store_schema(schema, folder)
    key_violations(stored).write.parquet(f"{folder}/violations")
    violations = spark.read.parquet(f"{folder}/violations")
    if not violations.isEmpty():
        return Publication(published=False, target=target, violations=violations, stored=stored)
    spark.createDataFrame([(version,)], PUBLISHED).coalesce(1).write.mode("append").parquet(f"{target}/published")
    published = {"sales": stored.fact} | {name: getattr(stored, name) for name in DIMENSIONS}
    if register_views:
        for name, df in published.items():
            df.createOrReplaceTempView(name)
        for view, fn in INVENTORY_VIEWS.items():
            fn(published["sales"]).createOrReplaceTempView(view)
    return Publication(published=True, target=target, violations=violations, stored=stored, tables=published)


def usual_categories(rows: DataFrame) -> DataFrame:
    """One row per product: its most frequent category, the first in code-point
    order of equally frequent ones, NULL if it has none."""
    counts = rows.groupBy("product_id", "category").agg(F.count(F.lit(1)).alias("_n"))
    best = F.min(F.when(F.col("category").isNotNull(), F.struct(-F.col("_n"), "category")))
    return counts.groupBy("product_id").agg(best["category"].alias("category"))


def validate_corrections(corrections: DataFrame) -> Staged:
    """Split corrections into valid and quarantined rows.  A restatement needs a
    valid row, a void only a valid key."""
    rows = corrections.select(*FEED_COLUMNS, "correction_id", "is_void")
    whole = reject_reason(rows, FEED_SCHEMA)
    keys = reject_reason(rows, T.StructType([f for f in FEED_SCHEMA.fields if f.name in OBSERVATION_KEY]))
    reason = F.when(F.col("is_void"), keys).otherwise(whole)
    quarantine = rows.where(reason.isNotNull()).select(
        "correction_id", "is_void", *[F.col(c).cast("string").alias(c) for c in FEED_COLUMNS], reason.alias("reject_reason")
    )
    return Staged(valid=rows.where(reason.isNull()), quarantine=quarantine)


def publish_clean_star_schema_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the star schema of current versions and return its fact.

    Corrections are merged into the valid feed rows and every product keeps its
    most frequent category, so all keys hold whatever dirt the feed carries.
    Rejected rows and corrections, conflicting keys and products with several
    categories are written beside the published tables.
    """
    work = new_work_dir(spark, "clean_star_schema")
    staged = validate_feed(read_observations(spark, source_dir))
    staged.quarantine.write.parquet(f"{work}/quarantine")
    corrections = validate_corrections(read_corrections(spark, source_dir))
    corrections.quarantine.write.parquet(f"{work}/corrections_quarantine")
    # Written once: current rows and conflicts are both read from the stored versions.
    merge_observation_corrections(staged.valid, corrections.valid).retained.write.parquet(f"{work}/versions")
    merged = _stored_versions(spark.read.parquet(f"{work}/versions"))
    merged.conflicts.write.parquet(f"{work}/conflicts")
    current = merged.current
    product_category_conflicts(current).write.parquet(f"{work}/category_conflicts")
    schema = build_star_schema(current, read_holidays(spark, source_dir))
    schema.products = usual_categories(current)
    published = publish_star_schema(schema, f"{work}/published")
    if not published.published:
        raise RuntimeError(f"keys are violated: {published.violations.take(5)}")
    return published.tables["sales"]


def dim_products_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return dim_products(validate_feed(read_observations(spark, source_dir)).valid)


def dim_stores_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return dim_stores(validate_feed(read_observations(spark, source_dir)).valid)


def dim_dates_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return dim_dates(validate_feed(read_observations(spark, source_dir)).valid, read_holidays(spark, source_dir))


def ingest_daily_observations_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validate the landed feed into a fresh staging table and quarantine
    and return the staging table."""
    work = new_work_dir(spark, "ingest")
    staged = validate_feed(read_observations(spark, source_dir))
    return load_staging(staged, f"{work}/staging", f"{work}/quarantine").valid


def build_star_schema_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the schema from the valid feed rows, try to publish it to a fresh
    folder and return the fact."""
    raw = validate_feed(read_observations(spark, source_dir)).valid
    schema = build_star_schema(raw, read_holidays(spark, source_dir))
    return publish_star_schema(schema, new_work_dir(spark, "star_schema")).stored.fact


# Merging corrections.

VERSION_VALUES = FEED_COLUMNS + ["_src", "_cid", "is_void"]


def feed_candidates(feed: DataFrame) -> DataFrame:
    """Feed rows as version candidates: they rank below corrections at equal
    ingestion time."""
    return _with_key(
        feed.select(
            *FEED_COLUMNS,
            F.lit(0).alias("_src"),
            F.lit(0).cast("bigint").alias("_cid"),
            F.lit(False).alias("is_void"),
        )
    )


def correction_candidates(corrections: DataFrame) -> DataFrame:
    """Corrections as version candidates, ranked among themselves by
    correction_id."""
    return _with_key(
        corrections.select(
            *FEED_COLUMNS,
            F.lit(1).alias("_src"),
            F.col("correction_id").cast("bigint").alias("_cid"),
            F.col("is_void"),
        )
    )


def _with_key(rows: DataFrame) -> DataFrame:
    not_null = F.col("date").isNotNull() & F.col("store_id").isNotNull() & F.col("product_id").isNotNull()
    return rows.where(not_null)


def observation_candidates(feed: DataFrame, corrections: DataFrame | None = None) -> DataFrame:
    rows = feed_candidates(feed)
    return rows if corrections is None else rows.unionByName(correction_candidates(corrections))


def version_order() -> list[Column]:
    return [F.unix_micros("ingested_at"), F.col("_src"), F.col("_cid")]


def reduce_versions(
    candidates: DataFrame, key: list[str] = OBSERVATION_KEY, columns: list[str] | None = None, n_rows: int | None = None
) -> Versions:
    """Latest version per key; a winning void removes the key.  ``key`` may
    lead with columns that follow from the observation key (a partition
    column); they are kept in ``retained`` only.  The days of a series stay
    together, so analyses per series go on without another shuffle.  With
    ``columns``, current rows hold only these besides their key, and far less is
    shuffled; ``retained`` then can't be merged further.  ``n_rows``, the number of
    candidates if known, bounds what a task has to sort."""
    wanted = None if columns is None else [*columns, "is_void"]
    # A task that gets few partitions of a table writes few files.
    dealt_by = [*(c for c in key if c not in OBSERVATION_KEY), "store_id", "product_id"]
    v = latest_versions(candidates, key, version_order(), VERSION_VALUES, dealt_by, wanted, n_rows)
    current = v.current.where(~F.col("is_void")).select(*(FEED_COLUMNS if columns is None else [*OBSERVATION_KEY, *columns]))
    conflicts = v.conflicts.select(*OBSERVATION_KEY, "top_order")
    return Versions(current=current, conflicts=conflicts, retained=v.retained)


def _obs_month() -> Column:
    return F.date_format("date", "yyyy-MM")


def merge_observation_corrections(feed: DataFrame, corrections: DataFrame, columns: list[str] | None = None) -> Versions:
    """Apply restatements and voids: each key keeps its latest version."""
    return reduce_versions(observation_candidates(feed, corrections), columns=columns)


def current_observations(spark: SparkSession, source_dir: str, columns: list[str] | None = None) -> DataFrame:
    """One row per observation key: the feed after all corrections, with all
    columns or the key and ``columns``."""
    return merge_observation_corrections(read_observations(spark, source_dir), read_corrections(spark, source_dir), columns).current


_VERSION_SCHEMA = T.StructType([
    *FEED_SCHEMA.fields,
    T.StructField("_src", T.IntegerType()),
    T.StructField("_cid", T.LongType()),
    T.StructField("is_void", T.BooleanType()),
    T.StructField("tied", T.BooleanType()),
])


def upsert_versions(spark: SparkSession, table: str, candidates: DataFrame) -> Versions:
    """Merge candidate rows into a version table at ``table``.

    The table keeps, per key, the rows needed to merge later batches exactly
    (the winner, or both extreme rows of a conflict, voids included) and is
    partitioned by observation month.  Only the months a batch touches are
    read and replaced (see ``sources.months``), so a batch costs the size of
    the months it touches, re-applying it changes nothing, and a stop half way
    leaves the table as it was.
    Returns the versions of the touched months only; ``read_versions``
    without months gives the whole table.
    """
    # One row per calendar month; the scan reads the date column only.
    landed = {r[0]: r[1] for r in candidates.groupBy(_obs_month()).count().collect()}
    if not landed:
        return read_versions(spark, table)
    months = list(landed)
    existing = read_months(spark, table, _VERSION_SCHEMA, months).drop("tied")
    merged = candidates.withColumn("obs_month", _obs_month()).unionByName(existing)
    # Grouping by month first leaves the rows in month order for the writer.  The days of
    # a series follow each other, as they are much alike: tables and later shuffles get smaller.
    n_rows = sum(landed.values()) + existing.count()
    replace_months(reduce_versions(merged, ["obs_month", "store_id", "product_id", "date"], n_rows=n_rows).retained, table, months)
    return read_versions(spark, table, months)


def read_versions(spark: SparkSession, table: str, months: list[str] | None = None) -> Versions:
    """The versions stored at ``table``, optionally only some observation
    months (partition pruning keeps the rest unread).

    The table holds each key's winner, or its tied rows flagged ``tied``, so
    current rows and conflicts are filtered scans with no aggregation.
    """
    return _stored_versions(read_months(spark, table, _VERSION_SCHEMA, months).drop("obs_month"))


def _stored_versions(rows: DataFrame) -> Versions:
    """Current rows and conflicts among stored ``retained`` rows."""
    current = rows.where(~F.col("tied") & ~F.col("is_void")).select(*FEED_COLUMNS)
    conflicts = (
        rows.where(F.col("tied"))
        .select(*OBSERVATION_KEY, F.unix_micros("ingested_at").alias("top_order"))
        .distinct()
    )
    return Versions(current=current, conflicts=conflicts, retained=rows)


def merge_observation_corrections_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the feed into a fresh version table, upsert the corrections into
    it and return the current observation of every key.  Keys whose versions
    conflict are listed in a table beside it."""
    table = f"{new_work_dir(spark, 'observations')}/versions"
    upsert_versions(spark, table, feed_candidates(read_observations(spark, source_dir)))
    upsert_versions(spark, table, correction_candidates(read_corrections(spark, source_dir)))
    merged = read_versions(spark, table)
    merged.conflicts.write.parquet(f"{os.path.dirname(table)}/conflicts")
    return merged.current
