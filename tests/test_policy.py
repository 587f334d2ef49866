"""The replayed inventory policy and price recommendations on rows made up here."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import numpy as np
import pytest

from shelfwise.plans.pricing import optimal_price_recommendation
from shelfwise.plans.replay import reorder_policy_backtest
from shelfwise.schema import FEED_SCHEMA


def feed_of(spark, rows):
    """Feed rows from (day number, store, product, stock, units, price, discount)."""
    out = []
    for day, store, product, stock, units, price, discount in rows:
        values = dict.fromkeys(FEED_SCHEMA.fieldNames()) | {
            "date": dt.date(2022, 1, 1) + dt.timedelta(days=day), "store_id": store, "product_id": product, "inventory_level": stock,
            "units_sold": units, "price": Decimal(str(price)), "discount": discount, "ingested_at": dt.datetime(2024, 1, 1),
        }
        out.append(tuple(values.values()))
    return spark.createDataFrame(out, FEED_SCHEMA)


def test_replay_by_hand(spark):
    """20 units a day: the point is 140, a lot 64, the opening stock 204, so lots
    are ordered on days 4, 7, 10, 13, 16 and 20.  With gaps: the point is 45, a
    lot 10 and the opening stock 55, which the first day takes to the point."""
    steady = [(day, "s", "steady", 10, 20, 1, 0) for day in range(20)]
    odd = [(0, "s", "gap", 5, 10, 1, 0), (3, "s", "gap", None, None, 1, 0), (4, "s", "gap", 0, -3, 1, 0), (0, "s", "none", 0, 0, 1, 0)]
    got = {r.product_id: tuple(r)[2:] for r in reorder_policy_backtest(feed_of(spark, steady + odd)).collect()}
    assert got == {"steady": (20, 400, 6, 0, 0, 20), "gap": (5, 10, 1, 0, 0, 1)}


@pytest.mark.parametrize("slope", [-4, -1, 0])
def test_price_of_highest_revenue(spark, slope):
    """Dear prices fall on the busy store, which must not hide the slope."""
    rng, rows = np.random.default_rng(1), []
    for day in range(300):
        for store, base, low in (("quiet", 60, 6.0), ("busy", 120, 10.0)):
            price = round(low + rng.integers(0, 400) / 100, 2)
            rows.append((day, store, "p", 500, int(round(base + slope * price + rng.normal())), price, 0))
    rows += [(day, "quiet", "one price", 9, 5, 3, 0) for day in range(3)] + [(0, "quiet", "unsold", 9, None, 3, 0)]
    got = {r.product_id: r for r in optimal_price_recommendation(feed_of(spark, rows)).collect()}
    sold = [r for r in rows if r[2] == "p"]
    prices = np.array([r[5] for r in sold])
    base = np.mean([r[4] for r in sold]) - slope * prices.mean()
    tried = np.arange(prices.min(), min(prices.max(), prices.mean() + 2 * prices.std()), 0.01)
    best = tried[np.argmax(tried * (base + slope * tried))]
    assert got["p"].recommended_price == pytest.approx(best, abs=0.2)
    assert got["p"].slope == pytest.approx(slope, abs=0.1) and (got["p"].slope_t < -20) == (slope < 0)
    assert (got["one price"].recommended_price, got["one price"].slope, got["one price"].expected_revenue) == (3.0, None, 15.0)
    assert "unsold" not in got
