"""Overdue deliveries as a stream, against whole tables and alerts worked out by hand."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from shelfwise.schema import DELIVERY_SCHEMA, ORDER_SCHEMA
from shelfwise.streaming.delivery_stream import overdue_deliveries_batch, stream_overdue_deliveries, stream_overdue_deliveries_job


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stream_ends_like_the_batch(spark, data_root, folder):
    source = os.path.join(data_root, folder)
    orders, deliveries = (spark.read.parquet(os.path.join(source, f"{t}.parquet")) for t in ("purchase_orders", "supplier_deliveries"))
    expected = sorted(map(tuple, overdue_deliveries_batch(orders, deliveries).collect()))
    assert sorted(map(tuple, stream_overdue_deliveries_job(spark, source).collect())) == expected
    assert expected


def test_alerts_are_retracted_over_restarts(spark):
    """Files made up here land between runs; a delivery comes before its order."""
    work = tempfile.mkdtemp(prefix="deliveries-")
    day = dt.date(2023, 1, 28)

    def land(table, schema, rows):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{work}/{table}")

    def alerts():
        found = stream_overdue_deliveries(spark, f"{work}/orders", f"{work}/deliveries", f"{work}/state", max_files_per_trigger=1)
        return {r.order_line_id: r.missing_units for r in found.collect()}

    in_time, late = day + dt.timedelta(7), day + dt.timedelta(8)
    land("deliveries", DELIVERY_SCHEMA, [(1, 20, in_time, 5), (2, 10, late, 9), (3, None, in_time, 4)])
    land("orders", ORDER_SCHEMA, [(10, "V1", "S1", "P1", day, 9), (10, "V1", "S1", "P1", day, 9), (11, "V1", "S1", "P1", None, 9), (12, "V1", "S1", "P1", day, 0)])
    assert alerts() == {10: 9}
    land("orders", ORDER_SCHEMA, [(20, None, "S1", "P1", day, 5), (30, "V2", "S1", "P2", day - dt.timedelta(30), 2)])
    land("deliveries", DELIVERY_SCHEMA, [(4, 10, in_time, 6), (4, 10, in_time, 6)])
    assert alerts() == {10: 3, 30: 2}
    land("deliveries", DELIVERY_SCHEMA, [(5, 10, day, 3), (6, 30, None, 2)])
    assert alerts() == {30: 2}
    assert alerts() == {30: 2}
