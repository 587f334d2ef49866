"""Rows are shuffled and sorted once, and only then reduced or written."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shelfwise.operators import versions
from shelfwise.plans import  products, reconciliation, warehouse
from shelfwise.schema import CORRECTION_SCHEMA, DELIVERY_SCHEMA, FEED_SCHEMA, OBSERVATION_KEY, ORDER_SCHEMA
from shelfwise.streaming import feed_stream


def plan_lines(df):
    """Operators of the physical plan, from the result down to the scan."""
    text = df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[-1]
    return [line.split("(")[0].strip(" :+-*") for line in text.splitlines() if line.strip()]


def shuffles(df):
    return [i for i, line in enumerate(plan_lines(df)) if line.startswith("Exchange")]


def aggregates_below_last_shuffle(df):
    return [line for line in plan_lines(df)[shuffles(df)[-1] :] if "Aggregate" in line]


def empty_tables(spark):
    return spark.createDataFrame([], FEED_SCHEMA), spark.createDataFrame([], CORRECTION_SCHEMA)


def test_versions_are_reduced_after_one_shuffle(spark):
    current = warehouse.merge_observation_corrections(*empty_tables(spark)).current
    assert len(shuffles(current)) == 1
    assert not aggregates_below_last_shuffle(current)


def test_restatements_are_compared_after_the_shuffle(spark):
    assert not aggregates_below_last_shuffle(reconciliation.restatement_revenue_impact(*empty_tables(spark)))


def test_stored_versions_give_current_rows_and_conflicts(spark, tmp_path):
    # Made-up rows: P1 was restated, P2 has two differing rows of one time, P3 a repeated row.
    at = [dt.datetime(2022, 1, 2, hour) for hour in (1, 2)]
    rows = [("P1", 5, at[0]), ("P1", 6, at[1]), ("P2", 1, at[0]), ("P2", 2, at[0]), ("P3", 7, at[0]), ("P3", 7, at[0])]
    feed = spark.createDataFrame(
        [tuple({"date": dt.date(2022, 1, 1), "store_id": "S1", "product_id": p, "units_sold": n, "ingested_at": t}.get(c) for c in FEED_SCHEMA.names) for p, n, t in rows],
        FEED_SCHEMA,
    )
    reduced = warehouse.reduce_versions(warehouse.feed_candidates(feed))
    reduced.retained.write.parquet(f"{tmp_path}/versions")
    stored = warehouse._stored_versions(spark.read.parquet(f"{tmp_path}/versions"))
    for versions in (reduced, stored):
        assert sorted((r.product_id, r.units_sold) for r in versions.current.collect()) == [("P1", 6), ("P3", 7)]
        assert [r.product_id for r in versions.conflicts.collect()] == ["P2"]


def made_up_feed(spark, rows):
    """Feed rows of product, units, weather, price and landing hour, all of one store and day."""
    names = ("product_id", "units_sold", "weather_condition", "price", "ingested_at")
    day = {"date": dt.date(2022, 1, 1), "store_id": "S1"}
    return spark.createDataFrame(
        [tuple((day | dict(zip(names, (*row[:-1], dt.datetime(2022, 1, 2, row[-1])), strict=True))).get(c) for c in FEED_SCHEMA.names) for row in rows], FEED_SCHEMA
    )


def test_chosen_columns_keep_conflicts_in_the_others(spark):
    one, two = Decimal("1.00"), Decimal("2.00")
    # P1 was restated, P2 repeats, P3 differs in its weather only, P4 in where a value is missing, P5 in its units.
    rows = [("P1", 5, "Sunny", one, 1), ("P1", 6, "Rainy", one, 2), ("P2", 7, None, one, 1), ("P2", 7, None, one, 1), ("P3", 1, "Sunny", one, 1), ("P3", 1, "Rainy", one, 1)]
    rows += [("P4", 3, None, two, 1), ("P4", 3, "Sunny", None, 1), ("P4", 3, None, None, 1), ("P5", 3, None, two, 1), ("P5", 4, None, two, 1)]
    candidates = warehouse.feed_candidates(made_up_feed(spark, rows))
    whole, chosen = warehouse.reduce_versions(candidates), warehouse.reduce_versions(candidates, columns=["units_sold"])
    assert chosen.current.columns == [*OBSERVATION_KEY, "units_sold"]
    assert sorted((r.product_id, r.units_sold) for r in chosen.current.collect()) == [("P1", 6), ("P2", 7)]
    assert sorted(whole.current.select(*chosen.current.columns).collect()) == sorted(chosen.current.collect())
    assert sorted(whole.conflicts.collect()) == sorted(chosen.conflicts.collect())


@pytest.fixture(scope="module")
def empty_source(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("empty"))
    schemas = {"daily_observations": FEED_SCHEMA, "observation_corrections": CORRECTION_SCHEMA, "purchase_orders": ORDER_SCHEMA, "supplier_deliveries": DELIVERY_SCHEMA}
    for name, schema in schemas.items():
        spark.createDataFrame([], schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("stream", [feed_stream.stream_understock_alerts, feed_stream.stream_store_daily_revenue])
def test_batches_are_not_kept(spark, monkeypatch, tmp_path, stream):
    made_up_feed(spark, [("P1", 5, "Sunny", Decimal("1.00"), 1)]).write.parquet(f"{tmp_path}/landed")
    kept, upsert = [], feed_stream.upsert_versions

    def watched(session, table, rows):
        kept.append(rows.storageLevel.useMemory or rows.storageLevel.useDisk)
        return upsert(session, table, rows)

    monkeypatch.setattr(feed_stream, "upsert_versions", watched)
    stream(spark, f"{tmp_path}/landed", f"{tmp_path}/work")
    assert kept == [False]


def test_days_of_a_series_are_stored_together(spark, tmp_path):
    days = [dt.date(2022, 1, d) for d in (1, 2, 3)]
    rows = [(day, "S1", product) for day in days for product in ("P1", "P2", "P3")]
    feed = spark.createDataFrame(rows, "date date, store_id string, product_id string").select(
        *[F.col(f.name) if f.name in OBSERVATION_KEY else F.lit(dt.datetime(2022, 1, 5) if f.name == "ingested_at" else None).cast(f.dataType).alias(f.name) for f in FEED_SCHEMA]
    )
    warehouse.upsert_versions(spark, f"{tmp_path}/versions", warehouse.feed_candidates(feed))
    files = spark.read.parquet(f"{tmp_path}/versions/data").select("product_id", "date", F.input_file_name().alias("file")).collect()
    for file in {r.file for r in files}:
        stored = [(r.product_id, r.date) for r in files if r.file == file]
        assert stored == sorted(stored)


def dated_feed(spark, days, products):
    """Made-up feed rows of one store: each product sells another number of units on each day."""
    rows = [(day, "S1", f"P{p:03d}", 3 * p + n % 7, 3 * p) for n, day in enumerate(days) for p in range(products)]
    known = spark.createDataFrame(rows, "date date, store_id string, product_id string, units_sold int, demand_forecast int")
    return known.select(
        *[(F.col(f.name) if f.name in known.columns else F.lit(dt.datetime(2024, 1, 5) if f.name == "ingested_at" else None)).cast(f.dataType).alias(f.name) for f in FEED_SCHEMA]
    )


def test_larger_batches_are_sorted_in_more_pieces(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(versions, "ROWS_PER_TASK", 20, raising=False)
    feed = dated_feed(spark, [dt.date(2022, month, day) for month in (1, 2) for day in range(1, 6)], 80)
    for _ in range(2):  # the second time, as many stored rows are merged
        stored = warehouse.upsert_versions(spark, f"{tmp_path}/versions", warehouse.feed_candidates(feed)).current
        assert sorted(stored.collect()) == sorted(feed.collect())
        sizes = [r["count"] for r in stored.groupBy(F.input_file_name()).count().collect()]
        assert sum(sizes) == 800 and max(sizes) <= 40
