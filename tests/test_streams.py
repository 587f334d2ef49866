"""Streaming jobs: a stream stopped and resumed over landed files, with a
file delivered twice, ends where the batch twin over all rows ends."""

from __future__ import annotations

import os
import shutil
import tempfile

import duckdb
import pytest
from pyspark.sql import functions as F

from shelfwise.plans.warehouse import feed_candidates, reduce_versions
from shelfwise.schema import FEED_SCHEMA
from shelfwise.sources import months
from shelfwise.sources.feed import read_observations
from shelfwise.streaming import feed_stream

N_FILES = 6


@pytest.fixture(scope="module")
def landed(spark, data_root):
    """The odd feed split into landed Parquet files, one landing file's rows
    kept together, plus the feed itself."""
    feed = read_observations(spark, os.path.join(data_root, "odd"))
    out = os.path.join(tempfile.mkdtemp(prefix="landed-"), "all")
    feed.repartition(N_FILES, "source_file").write.parquet(out)
    files = sorted(os.path.join(out, f) for f in os.listdir(out) if f.endswith(".parquet"))
    return feed, files


def _land(files, landing):
    os.makedirs(landing, exist_ok=True)
    for path in files:
        shutil.copy(path, os.path.join(landing, os.path.basename(path)))


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _same(a, b):
    """Equal as multisets; either side is a DataFrame or rows from _rows."""
    a = a if isinstance(a, list) else _rows(a)
    b = b if isinstance(b, list) else _rows(b)
    assert a == b


def _run_in_parts(run, files):
    """Land half the files and run; land the rest and run again from the same
    checkpoint; land a copy of one file under a new name and run again.
    Each run's result is read before the next run replaces its files."""
    root = tempfile.mkdtemp(prefix="stream-")
    landing, work = os.path.join(root, "landing"), os.path.join(root, "work")
    half = len(files) // 2
    _land(files[half:], landing)
    first = run(landing, work)
    _land(files[:half], landing)
    resumed = run(landing, work)
    shutil.copy(files[-1], os.path.join(landing, "redelivered.parquet"))
    replayed = run(landing, work)
    return first, resumed, replayed


def test_observations_to_fact(spark, landed):
    feed, files = landed
    batch = reduce_versions(feed_candidates(feed))

    def run(landing, work):
        v = feed_stream.observations_to_fact(spark, landing, work, max_files_per_trigger=2)
        return _rows(v.current), _rows(v.conflicts)

    first, resumed, replayed = _run_in_parts(run, files)
    assert len(first[0]) < batch.current.count()
    for current, conflicts in (resumed, replayed):
        _same(current, batch.current)
        _same(conflicts, batch.conflicts)
    assert batch.conflicts.count() > 0


def test_store_daily_revenue(spark, landed):
    feed, files = landed
    expected = feed_stream.store_daily_revenue_batch(feed).select(*feed_stream.DAILY_COLUMNS)
    _, resumed, replayed = _run_in_parts(
        lambda landing, work: _rows(
            feed_stream.stream_store_daily_revenue(spark, landing, work, max_files_per_trigger=2)
        ),
        files,
    )
    _same(resumed, expected)
    _same(replayed, expected)


def test_store_daily_revenue_drops_late_rows(spark, landed):
    feed, _ = landed
    late = feed.where(~feed_stream.on_time()).count()
    assert late > 0
    on_time = feed_stream.store_daily_revenue_batch(feed)
    everything = feed_stream.store_daily_revenue_batch(feed, late_hours=10**6)
    assert on_time.exceptAll(everything).count() > 0


def test_understock_alerts(spark, landed):
    feed, files = landed
    expected = feed_stream.understock_alerts_batch(feed)
    _, resumed, replayed = _run_in_parts(
        lambda landing, work: _rows(
            feed_stream.stream_understock_alerts(spark, landing, work, max_files_per_trigger=2)
        ),
        files,
    )
    _same(resumed, expected)
    _same(replayed, expected)
    i, u = feed_stream.ALERT_COLUMNS.index("inventory_level"), feed_stream.ALERT_COLUMNS.index("units_sold")
    assert all(r[i] < r[u] for r in resumed)


def test_landing_lag_resumes(spark, landed):
    feed, files = landed
    expected = feed_stream.landing_lag(feed)
    root = tempfile.mkdtemp(prefix="stream-")
    landing, work = os.path.join(root, "landing"), os.path.join(root, "work")
    _land(files[:2], landing)
    feed_stream.stream_landing_lag_monitor(spark, landing, work, max_files_per_trigger=1)
    _land(files[2:], landing)
    got = feed_stream.stream_landing_lag_monitor(spark, landing, work, max_files_per_trigger=1)
    _same(got.select(*feed_stream.LAG_COLUMNS), expected.select(*feed_stream.LAG_COLUMNS))
    assert sum(r["n_rows"] for r in got.collect()) == feed.count()


def _made_rows(spark, rows):
    """Feed rows made up here: date, store, product, stock, units, landing time."""
    names = ["date", "store_id", "product_id", "inventory_level", "units_sold", "ingested_at"]
    text = spark.createDataFrame(rows, ", ".join(f"{n} string" for n in names))
    kinds = {f.name: f.dataType for f in FEED_SCHEMA}
    cols = [(F.col(n) if n in names else F.lit("5" if n in ("price", "discount") else None)).cast(kinds[n]).alias(n) for n in kinds]
    return text.select(*cols)


def test_cleared_months_become_empty(spark):
    root = tempfile.mkdtemp(prefix="stream-")
    landing = os.path.join(root, "landing")
    first = _made_rows(spark, [("2023-03-01", "S1", "P1", "1", "9", "2023-03-01 08:00:00")])
    first.write.mode("append").parquet(landing)
    alerts = lambda: feed_stream.stream_understock_alerts(spark, landing, f"{root}/alerts").count()
    revenue = lambda: feed_stream.stream_store_daily_revenue(spark, landing, f"{root}/revenue").count()
    assert (alerts(), revenue()) == (1, 1)
    # A newer version has enough stock; then two versions tie.
    _made_rows(spark, [("2023-03-01", "S1", "P1", "10", "9", "2023-03-01 09:00:00")]).write.mode("append").parquet(landing)
    assert (alerts(), revenue()) == (0, 1)
    _made_rows(spark, [("2023-03-01", "S1", "P1", "10", "8", "2023-03-01 09:00:00")]).write.mode("append").parquet(landing)
    assert (alerts(), revenue()) == (0, 0)


def test_a_stop_before_the_switch_changes_nothing(spark, monkeypatch):
    table = os.path.join(tempfile.mkdtemp(prefix="months-"), "t")
    rows = lambda v: spark.createDataFrame([("2023-01", v)], "obs_month string, v int")
    months.replace_months(rows(1), table, ["2023-01"])
    with monkeypatch.context() as m:
        m.setattr(type(spark), "createDataFrame", lambda *a, **k: (_ for _ in ()).throw(RuntimeError("stopped")))
        frame = spark.range(1).selectExpr("'2023-01' AS obs_month", "2 AS v")
        with pytest.raises(RuntimeError):
            months.replace_months(frame, table, ["2023-01"])
    read = lambda: [r.v for r in months.read_months(spark, table, rows(1).schema).collect()]
    assert read() == [1]
    months.replace_months(rows(3), table, ["2023-01"])
    assert read() == [3]


def test_reading_opens_only_current_batches(spark):
    def rows(month, v):
        return spark.createDataFrame([(month, v)], "obs_month string, v int")

    table = os.path.join(tempfile.mkdtemp(prefix="months-"), "t")
    assert months.replaced_batches(spark, table) == []
    months.replace_months(rows("2023-01", 0), table, ["2023-01"])
    for v in range(1, 6):
        months.replace_months(rows("2023-02", v), table, ["2023-02"])
    current = months.read_months(spark, table, rows("", 0).schema)
    assert sorted((r.obs_month, r.v) for r in current.collect()) == [("2023-01", 0), ("2023-02", 5)]
    assert len(current.inputFiles()) == 2
    replaced = months.replaced_batches(spark, table)
    assert len(replaced) == 4 and all(os.path.isdir(folder) for folder in replaced)
    assert not any(folder in file for folder in replaced for file in current.inputFiles())


def test_landing_sessions(spark, data_root):
    """Every burst that a later one closes is there once, whatever the order and number of files."""
    source = os.path.join(data_root, "sf0.01")
    times = duckdb.sql(f"SELECT epoch_us(ingested_at), source_file FROM '{source}/daily_observations.parquet'").fetchall()
    latest, by_feed = max(t[0] for t in times), {}
    for at, name in sorted(times):
        bursts = by_feed.setdefault(os.path.dirname(os.path.dirname(name)), [])
        if not bursts or at - bursts[-1][1] >= 7_200_000_000:
            bursts.append([at, at, 0, set()])
        bursts[-1][1] = at
        bursts[-1][2] += 1
        bursts[-1][3].add(name)
    over = latest - (2 + 24) * 3_600_000_000
    expected = sorted((feed, b[0], b[1], b[2], len(b[3])) for feed, bursts in by_feed.items() for b in bursts if b[1] <= over)
    found = feed_stream.stream_landing_sessions_job(spark, source)
    micros = [F.unix_micros(c) for c in ("burst_start", "burst_end")]
    assert sorted(map(tuple, found.select("feed", *micros, "n_rows", "n_files").collect())) == expected
    pauses = [r[0] for r in found.select("pause_before_minutes").collect()]
    assert pauses.count(None) == len(by_feed) > 5 and min(p for p in pauses if p is not None) >= 120

    landing, work = (tempfile.mkdtemp(prefix="sessions-") for _ in range(2))
    rows = read_observations(spark, source).where("ingested_at < '2022-04-01'").repartitionByRange(6, "ingested_at")
    rows.write.mode("overwrite").parquet(landing)
    first = feed_stream.stream_landing_sessions(spark, landing, work, max_files_per_trigger=2).count()
    read_observations(spark, source).where("ingested_at >= '2022-04-01' AND ingested_at < '2022-05-01'").write.mode("append").parquet(landing)
    again = feed_stream.stream_landing_sessions(spark, landing, work)
    got = sorted(map(tuple, again.select("feed", *micros, "n_rows", "n_files").collect()))
    assert first < len(got) == len(set(got)) and set(got) <= set(expected)
