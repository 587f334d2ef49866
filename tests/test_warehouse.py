"""Ingestion, star schema publication and dimensions against brute-force versions."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

import duckdb
import pytest
from pyspark.sql import functions as F

from shelfwise.functions.numeric import product_ratio
from shelfwise.plans import forecast, warehouse
from shelfwise.schema import FEED_COLUMNS, FEED_SCHEMA
from shelfwise.sources.feed import load_sales_data, read_corrections, read_holidays, read_observations
from shelfwise.sources.ingest import load_staging, validate_feed

FOLDERS = ["sf0.01", "odd"]


def _rows(df, cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=repr)


@pytest.mark.parametrize("folder", FOLDERS)
def test_ingest_keeps_every_row_and_reloads_nothing(spark, data_root, folder):
    source = os.path.join(data_root, folder)
    raw = read_observations(spark, source)
    work = tempfile.mkdtemp(prefix="ingest-test-")
    first = load_staging(validate_feed(raw), f"{work}/staging", f"{work}/quarantine")
    n_valid, n_bad = first.valid.count(), first.quarantine.count()
    assert n_valid + n_bad == raw.count()
    # The typed feed is already valid except for over-long text.
    assert first.valid.exceptAll(raw.select(*FEED_COLUMNS)).count() == 0
    again = load_staging(validate_feed(raw), f"{work}/staging", f"{work}/quarantine")
    assert again.valid.count() == n_valid and again.quarantine.count() == n_bad


def test_ingest_resumes_after_a_stop_between_its_writes(spark, sf001):
    raw = read_observations(spark, sf001)
    work = tempfile.mkdtemp(prefix="ingest-test-")
    staged = validate_feed(raw)
    staged.valid.write.parquet(f"{work}/staging")  # the load stopped here
    tables = load_staging(staged, f"{work}/staging", f"{work}/quarantine")
    assert tables.quarantine.count() > 0
    assert tables.valid.count() + tables.quarantine.count() == raw.count()


def test_ratios_round_once(spark):
    rows = spark.createDataFrame([(10_049_999, 1, 10_000_000), (-5, 1, 1000), (1, 1, 0), (None, 1, 1)], "a long, c long, b long")
    got = rows.select(product_ratio(*(F.col(c) for c in "acb")).cast("double")).collect()
    assert [r[0] for r in got] == [1.0, -0.01, None, None]


def test_holiday_lift_rounds_once(spark):
    # Made-up sales whose exact lift is 0.0049999 percent.
    rows = spark.createDataFrame(
        [(dt.date(2023, 1, 1), "Toys", 1_000_049_999), (dt.date(2023, 1, 2), "Toys", 1_000_000_000)],
        "date date, category string, units_sold int",
    )
    holidays = spark.createDataFrame([(dt.date(2023, 1, 1), "New Year", "national")], "holiday_date date, holiday_name string, holiday_kind string")
    assert [r.lift_percent for r in forecast.holiday_sales_lift(rows, holidays).collect()] == [0.0]


def test_ingest_text_file_quarantines_first_bad_column(spark):
    # Made-up landed rows: a good one, a bad date, a bad integer and an
    # over-long product id (11 characters), each with a later bad value too.
    # Then a price with a third decimal, a date with a time, and a short line.
    header = ",".join(FEED_COLUMNS)
    good = "2023-01-05,S001,P0001,Toys,North,100,5,10,6.50,9.99,10,Sunny,true,10.49,Winter,2023-01-06 01:00:00,f1.csv"
    lines = [
        header,
        good,
        good,
        "2023-13-45,S001,P0001,Toys,North,x,5,10,6.50,9.99,10,Sunny,true,10.49,Winter,2023-01-06 01:00:00,f1.csv",
        "2023-01-05,S001,P0002,Toys,North,1.5,5,10,6.50,abc,10,Sunny,true,10.49,Winter,2023-01-06 01:00:00,f1.csv",
        "2023-01-05,S001,P0000000003,Toys,North,7,5,10,6.50,9.99,ten,Sunny,true,10.49,Winter,2023-01-06 01:00:00,f1.csv",
        good.replace("9.99", "9.999"),
        good.replace("2023-01-05", "2023-01-05 07:00:00"),
        "2023-01-05,S001",
        ",,,,,,,,,,,,,,,,f1.csv",
        "2023-01-05,S001,P0004,Électronique,North,7,5,10,6.50,9.99,10,Sunny,false,10.49,Winter,2023-01-06 01:00:00,f1.csv",
    ]
    folder = tempfile.mkdtemp(prefix="landed-")
    with open(os.path.join(folder, "f1.csv"), "w", encoding="utf-8") as f:
        f.write("\n".join(lines) + "\n")
    staged = validate_feed(load_sales_data(spark, folder, fmt="csv"))
    reasons = sorted(r["reject_reason"] for r in staged.quarantine.collect())
    assert reasons == ["date", "date", "inventory_level", "malformed line", "price", "product_id"]
    valid = staged.valid.collect()
    assert len(valid) == 4
    assert staged.valid.schema == FEED_SCHEMA
    full = [r for r in valid if r["product_id"] == "P0001"]
    assert len(full) == 2
    r = full[0]
    assert r["date"] == dt.date(2023, 1, 5) and r["inventory_level"] == 100 and r["price"] == Decimal("9.99")
    assert r["holiday_promotion"] is True
    assert sum(1 for r in valid if r["date"] is None) == 1
    assert [r["category"] for r in valid if r["product_id"] == "P0004"] == ["Électronique"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_fact_derived_columns(spark, data_root, folder):
    source = os.path.join(data_root, folder)
    raw = validate_feed(read_observations(spark, source)).valid
    fact = warehouse.build_star_schema(raw, read_holidays(spark, source)).fact
    assert fact.count() == raw.count()
    path = os.path.join(source, "daily_observations.parquet")
    expected = duckdb.sql(
        f"""SELECT date, store_id, product_id, inventory_level - units_sold,
                   CAST(price * (100 - discount) / 100 * units_sold AS DECIMAL(18,4)),
                   CAST(units_sold - demand_forecast AS DECIMAL(13,2)),
                   CAST(competitor_pricing - price AS DECIMAL(13,2))
            FROM read_parquet('{path}')
            WHERE coalesce(length(store_id), 0) <= 10 AND coalesce(length(product_id), 0) <= 10
              AND coalesce(length(category), 0) <= 50 AND coalesce(length(region), 0) <= 50
              AND coalesce(length(weather_condition), 0) <= 50 AND coalesce(length(seasonality), 0) <= 20"""
    ).fetchall()
    cols = ["date", "store_id", "product_id", "inventory_lvl_at_eod", "revenue", "deviation_from_forecast",
            "diffr_from_comp_price"]
    assert _rows(fact, cols) == sorted(expected, key=repr)


def test_publication_refused_on_repeated_keys(spark, data_root):
    source = os.path.join(data_root, "odd")
    raw = validate_feed(read_observations(spark, source)).valid
    schema = warehouse.build_star_schema(raw, read_holidays(spark, source))
    target = os.path.join(tempfile.mkdtemp(prefix="star-"), "published")
    pub = warehouse.publish_star_schema(schema, target, register_views=False)
    assert not pub.published
    checks = {r["check"] for r in pub.violations.collect()}
    assert "fact primary key" in checks
    assert warehouse.published_schema(spark, target) is None
    assert not os.path.exists(f"{target}/published")


def test_publication_changes_all_tables_at_once(spark, sf0001, monkeypatch):
    """A stop at any write leaves the version published before."""
    current = warehouse.reduce_versions(warehouse.feed_candidates(validate_feed(read_observations(spark, sf0001)).valid)).current

    def schema(rows):
        built = warehouse.build_star_schema(rows, read_holidays(spark, sf0001))
        built.products = warehouse.usual_categories(rows)
        return built

    target = os.path.join(tempfile.mkdtemp(prefix="star-"), "published")
    one_store = current.where(F.col("store_id") == current.agg(F.min("store_id")).first()[0])
    assert warehouse.publish_star_schema(schema(one_store), target, register_views=False).published
    counts = [t.count() for t in vars(warehouse.published_schema(spark, target)).values()]

    broken = schema(current)
    broken.seasons = broken.seasons.select("month", F.raise_error(F.lit("stopped")).alias("season"))
    with pytest.raises(Exception, match="stopped"):
        warehouse.publish_star_schema(broken, target)
    monkeypatch.setattr(warehouse, "key_violations", lambda stored: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        warehouse.publish_star_schema(schema(current), target)
    monkeypatch.undo()
    assert [t.count() for t in vars(warehouse.published_schema(spark, target)).values()] == counts

    assert warehouse.publish_star_schema(schema(current), target, register_views=False).published
    assert warehouse.published_schema(spark, target).stores.count() == current.select("store_id").distinct().count() > 1


@pytest.mark.parametrize("folder", FOLDERS)
def test_dim_dates_holiday_flag(spark, data_root, folder):
    source = os.path.join(data_root, folder)
    got = _rows(warehouse.dim_dates_job(spark, source), ["date", "day", "month", "year", "holiday_flag"])
    feed = os.path.join(source, "daily_observations.parquet")
    cal = os.path.join(source, "holiday_calendar.parquet")
    expected = duckdb.sql(
        f"""SELECT DISTINCT d.date, day(d.date), month(d.date), year(d.date),
                   CASE WHEN d.date IS NULL THEN false
                        ELSE d.date IN (SELECT holiday_date FROM read_parquet('{cal}') WHERE holiday_date IS NOT NULL) END
            FROM read_parquet('{feed}') d
            WHERE coalesce(length(store_id), 0) <= 10 AND coalesce(length(product_id), 0) <= 10
              AND coalesce(length(category), 0) <= 50 AND coalesce(length(region), 0) <= 50
              AND coalesce(length(weather_condition), 0) <= 50 AND coalesce(length(seasonality), 0) <= 20"""
    ).fetchall()
    assert got == sorted(expected, key=repr)


def test_rejected_corrections_are_quarantined(spark, data_root, monkeypatch, tmp_path):
    source = os.path.join(data_root, "sf0.1")
    corrections = read_corrections(spark, source)
    monkeypatch.setattr(warehouse, "new_work_dir", lambda *_: str(tmp_path))
    warehouse.publish_clean_star_schema_job(spark, source)
    quarantine = spark.read.parquet(f"{tmp_path}/corrections_quarantine")
    assert quarantine.count() > 0 == quarantine.where("reject_reason IS NULL").count()
    valid = warehouse.validate_corrections(corrections).valid
    ids = valid.select("correction_id", "is_void").unionAll(quarantine.select("correction_id", "is_void"))
    assert _rows(ids, ids.columns) == _rows(corrections, ids.columns)


def test_usual_category(spark):
    rows = [("P1", "b"), ("P1", "b"), ("P1", "a"), ("P2", "b"), ("P2", "B"), ("P3", None), ("P4", None), ("P4", None), ("P4", "x")]
    got = warehouse.usual_categories(spark.createDataFrame(rows, "product_id string, category string")).collect()
    assert {r.product_id: r.category for r in got} == {"P1": "b", "P2": "B", "P3": None, "P4": "x"}
