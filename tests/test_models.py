"""Approximate aggregates and demand models against brute-force versions."""

from __future__ import annotations

import math
import os

import duckdb
import numpy as np
import pandas as pd
import pytest

from shelfwise.plans import sketches

FOLDERS = ["sf0.01", "odd"]


def _feed_pandas(source: str) -> pd.DataFrame:
    return duckdb.sql(f"SELECT * FROM read_parquet('{os.path.join(source, 'daily_observations.parquet')}')").df()


def _by_key(rows, key):
    return {tuple(r[k] for k in key): r for r in rows}


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_distinct_within_five_percent(spark, data_root, folder):
    source = os.path.join(data_root, folder)
    got = _by_key(sketches.approx_distinct_products_by_region_job(spark, source).collect(), ["region"])
    path = os.path.join(source, "daily_observations.parquet")
    exact = duckdb.sql(f"SELECT region, count(DISTINCT product_id) FROM read_parquet('{path}') GROUP BY region").fetchall()
    assert len(got) == len(exact)
    for region, n in exact:
        est = got[(region,)]["approx_products"]
        if n == 0:
            assert est == 0
        else:
            assert abs(est - n) <= 0.05 * n, (region, est, n)


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_quantiles_rank_error(spark, data_root, folder):
    source = os.path.join(data_root, folder)
    got = sketches.approx_units_quantiles_by_product_job(spark, source).collect()
    feed = _feed_pandas(source)
    feed = feed[feed["units_sold"].notna()]
    groups = {k: np.sort(g["units_sold"].to_numpy(dtype=np.int64)) for k, g in feed.groupby("product_id", dropna=False)}
    assert len(got) == len(groups)
    for r in got:
        key = r["product_id"] if r["product_id"] is not None else np.nan
        values = groups[key] if r["product_id"] is not None else next(v for k, v in groups.items() if pd.isna(k))
        n = len(values)
        assert r["n_values"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = r[col]
            # Ranks (1-based) held by v in the sorted list.
            lo = int(np.searchsorted(values, v, side="left")) + 1
            hi = int(np.searchsorted(values, v, side="right"))
            assert lo <= hi, (r["product_id"], col, v)
            target = q * n
            gap = 0 if lo <= target <= hi else min(abs(lo - target), abs(hi - target))
            assert gap <= 0.01 * n + 1, (r["product_id"], col, v, lo, hi, target)


@pytest.mark.parametrize("folder", FOLDERS)
def test_top_products_are_exact(spark, data_root, folder):
    source = os.path.join(data_root, folder)
    got = [(r["product_id"], r["est_units"]) for r in sketches.approx_top_products_by_units_job(spark, source).collect()]
    path = os.path.join(source, "daily_observations.parquet")
    exact = duckdb.sql(
        f"""SELECT product_id, CAST(sum(units_sold) AS BIGINT) AS u FROM read_parquet('{path}')
            WHERE product_id IS NOT NULL GROUP BY product_id
            ORDER BY u DESC NULLS LAST, product_id LIMIT 20"""
    ).fetchall()
    assert sorted(got, key=lambda t: (-(t[1] or -1), t[0])) == [tuple(x) for x in exact]


def _current_2023_keys(source: str):
    path = os.path.join(source, "daily_observations.parquet")
    return set(
        duckdb.sql(
            f"""WITH k AS (SELECT * FROM read_parquet('{path}')
                           WHERE date IS NOT NULL AND store_id IS NOT NULL AND product_id IS NOT NULL),
                top AS (SELECT * FROM k WHERE ingested_at = (SELECT max(ingested_at) FROM k k2
                        WHERE k2.date = k.date AND k2.store_id = k.store_id AND k2.product_id = k.product_id)),
                cur AS (SELECT DISTINCT * FROM top),
                single AS (SELECT date, store_id, product_id FROM cur GROUP BY ALL HAVING count(*) = 1)
            SELECT c.date, c.store_id, c.product_id FROM cur c JOIN single USING (date, store_id, product_id)
            WHERE year(c.date) = 2023 AND c.units_sold IS NOT NULL AND c.demand_forecast IS NOT NULL"""
        ).fetchall()
    )
