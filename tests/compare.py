"""Compare a Spark result with a DuckDB reference query over the same files."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb

TABLES = ("daily_observations", "observation_corrections", "holiday_calendar", "purchase_orders", "supplier_deliveries")
SQL_DIR = os.path.join(os.path.dirname(os.path.dirname(os.path.abspath(__file__))), "shelfwise", "plans", "sql")


def reference_sql(name: str) -> str | None:
    path = os.path.join(SQL_DIR, f"{name}.sql")
    if not os.path.exists(path):
        return None
    with open(path) as f:
        sql = f.read()
    if "current_observations" in sql:  # the observations after corrections
        return f"WITH current_observations AS ({reference_sql('merge_observation_corrections')}) SELECT * FROM ({sql})"
    return sql


def run_duckdb(source_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(source_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, list | tuple):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def _key(row):
    out = []
    for v in row:
        if isinstance(v, float):
            out.append((2, "" if math.isnan(v) else f"{round(v, 1):.1f}"))
        elif v is None:
            out.append((0, ""))
        else:
            out.append((1, repr(v)))
    return tuple(out)


def _close(a, b, a_cent: bool = True) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9):
            return True
        # Rounded values: DuckDB rounds the binary double, this library the
        # exact decimal, so a tie can land one cent apart.
        return a_cent and abs(a - b) <= 0.0100001 and abs(a * 100 - round(a * 100)) < 1e-6 and abs(b * 100 - round(b * 100)) < 1e-6
    if isinstance(a, Decimal) or isinstance(b, Decimal):
        return Decimal(a) == Decimal(b)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, a_cent) for x, y in zip(a, b))
    return a == b


def compare(spark_df, source_dir: str, sql: str, max_cent_ties: float = 0.01):
    """Assert the DataFrame equals the SQL result as a multiset of rows."""
    cols, ref = run_duckdb(source_dir, sql)
    assert spark_df.columns == cols, (spark_df.columns, cols)
    got = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    ref = [tuple(_norm(v) for v in r) for r in ref]
    assert len(got) == len(ref), f"row count {len(got)} != {len(ref)}"
    got.sort(key=_key)
    ref.sort(key=_key)
    ties = 0
    for g, r in zip(got, ref):
        assert _close(g, r), f"row differs:\n spark  {g}\n duckdb {r}"
        if not _close(g, r, a_cent=False):
            ties += 1
    assert ties <= max(1, max_cent_ties * len(got)), f"{ties} rows differ by a cent"
    return len(got)
