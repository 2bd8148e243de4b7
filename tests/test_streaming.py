"""Streaming jobs: fed in steps, stopped, replayed and restarted, they end where the batch job does."""

from __future__ import annotations

import glob
import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from comparing import bag
from ovenstat.operators.cleaning import clean_order_lines, clean_runs
from ovenstat.operators.merge import merge_run_updates
from ovenstat.operators.ratings import kept_ratings, rejected_ratings
from ovenstat.plans.orders import volume_by_hour
from ovenstat.plans.pricing import revenue_by_day
from ovenstat.plans.runners import success_rate_by_runner
from ovenstat.sources.raw import RawTables
from ovenstat.sources.schemas import RAW_TABLES
from ovenstat.sources.store import TableStore
from ovenstat.streaming import alerts as stream_alerts
from ovenstat.streaming import lines as stream_lines
from ovenstat.streaming import ratings as stream_ratings
from ovenstat.streaming import runs as stream_runs

PARTS = 4


class Staged:
    """A dataset copy whose streamed table is a folder filled part by part."""

    def __init__(self, spark, source: str, table: str):
        self.root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
        staging = os.path.join(self.root, "_staging")
        for name in RAW_TABLES:
            df = spark.read.parquet(f"{source}/{name}.parquet")
            if name == table:
                # Random file order, so rows arrive out of time order.
                df.orderBy(F.rand(11)).repartition(PARTS).write.parquet(staging)
            else:
                df.write.parquet(f"{self.root}/{name}.parquet")
        self.parts = sorted(glob.glob(f"{staging}/part-*.parquet"))
        self.target = f"{self.root}/{table}.parquet"
        os.makedirs(self.target)

    def feed(self, upto: int) -> None:
        for i, part in enumerate(self.parts[:upto]):
            dest = os.path.join(self.target, f"part-{i:05d}.parquet")
            if not os.path.exists(dest):
                shutil.copy(part, dest)


def forget_last_commit(store: TableStore, query: str) -> None:
    """Simulate a crash after the last batch was written but before it was committed."""
    commits = sorted(glob.glob(f"{store.stream_checkpoint(query)}/commits/[0-9]*"), key=lambda p: int(os.path.basename(p)))
    last = commits[-1]
    os.remove(last)
    crc = os.path.join(os.path.dirname(last), f".{os.path.basename(last)}.crc")
    if os.path.exists(crc):
        os.remove(crc)


def run_in_steps(spark, staged: Staged, job, query: str):
    staged.feed(2)
    job(spark, staged.root, max_files=1)
    forget_last_commit(TableStore.for_dataset(spark, staged.root), query)
    staged.feed(PARTS)
    job(spark, staged.root, max_files=1)
    return job(spark, staged.root, max_files=1)


@pytest.fixture(scope="module")
def source(data_root):
    return os.path.join(data_root, "sf0.001")


def test_stream_clean_order_lines(spark, source):
    staged = Staged(spark, source, "customer_orders")
    got = run_in_steps(spark, staged, stream_lines.stream_clean_order_lines, "stream_clean_order_lines")
    expected = clean_order_lines(RawTables(spark, source).customer_orders)
    assert bag(got.collect()) == bag(expected.collect())


def test_stream_volume_by_hour(spark, source):
    staged = Staged(spark, source, "customer_orders")
    got = run_in_steps(spark, staged, stream_lines.stream_volume_by_hour, "stream_volume_by_hour")
    expected = volume_by_hour(RawTables(spark, source).lines)
    assert [tuple(r) for r in got.collect()] == [tuple(r) for r in expected.collect()]


def test_stream_revenue_by_day(spark, source):
    staged = Staged(spark, source, "customer_orders")
    got = run_in_steps(spark, staged, stream_lines.stream_revenue_by_day, "stream_revenue_by_day")
    t = RawTables(spark, source)
    assert bag(got.collect()) == bag(revenue_by_day(t.lines, t.runs).collect())


def test_stream_hourly_windows(spark, source):
    staged = Staged(spark, source, "customer_orders")
    got = run_in_steps(spark, staged, stream_lines.stream_hourly_windows, "stream_hourly_windows")
    lines = RawTables(spark, source).customer_orders
    w = F.window("order_time", "1 hour")
    expected = lines.groupBy(w.alias("w")).agg(
        F.count(F.lit(1)).alias("line_count"), F.count_distinct("order_id").alias("order_count")
    ).select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "line_count", "order_count")
    assert bag(got.collect()) == bag(expected.collect())


def test_stream_upsert_runs(spark, source):
    staged = Staged(spark, source, "run_updates")
    got = run_in_steps(spark, staged, stream_runs.stream_upsert_runs, "stream_upsert_runs")
    t = RawTables(spark, source)
    assert bag(got.collect()) == bag(merge_run_updates(t.runner_orders, t.run_updates).collect())


def test_stream_runner_success_rate(spark, source):
    staged = Staged(spark, source, "run_updates")
    got = run_in_steps(spark, staged, stream_runs.stream_runner_success_rate, "stream_runner_success_rate")
    t = RawTables(spark, source)
    expected = success_rate_by_runner(merge_run_updates(t.runner_orders, t.run_updates))
    assert bag(got.collect()) == bag(expected.collect())


def test_success_rates_after_a_stop_between_writes(spark, source, monkeypatch):
    staged = Staged(spark, source, "run_updates")
    staged.feed(PARTS)
    replace = TableStore.replace

    def stop(self, df, name, *rest):
        if name == "runner_success_rate":
            raise RuntimeError("stopped")
        return replace(self, df, name, *rest)

    monkeypatch.setattr(TableStore, "replace", stop)
    with pytest.raises(Exception, match="stopped"):
        stream_runs.stream_runner_success_rate(spark, staged.root, max_files=1)
    monkeypatch.undo()
    got = stream_runs.stream_runner_success_rate(spark, staged.root, max_files=1)
    t = RawTables(spark, source)
    expected = bag(success_rate_by_runner(merge_run_updates(t.runner_orders, t.run_updates)).collect())
    assert bag(got.collect()) == expected
    assert bag(TableStore.for_dataset(spark, staged.root).read("runner_success_rate").collect()) == expected


def test_stream_record_ratings(spark, source):
    staged = Staged(spark, source, "ratings")
    staged.feed(2)
    stream_ratings.stream_record_ratings(spark, staged.root, max_files=1)
    store = TableStore.for_dataset(spark, staged.root)
    forget_last_commit(store, "ingest_streamed_ratings")
    forget_last_commit(store, "ingest_streamed_ratings_quarantine")
    staged.feed(PARTS)
    got = stream_ratings.stream_record_ratings(spark, staged.root, max_files=1)
    t = RawTables(spark, source)
    runs = clean_runs(t.runner_orders)
    assert bag(got.collect()) == bag(kept_ratings(t.ratings, runs).collect())
    quarantine = store.read(stream_ratings.STREAMED_QUARANTINE_TABLE)
    assert bag(quarantine.collect()) == bag(rejected_ratings(t.ratings, runs).collect())


def test_record_ratings_reads_a_replaced_export(spark, source):
    staged = Staged(spark, source, "ratings")
    store = TableStore.for_dataset(spark, staged.root)
    runs = RawTables(spark, source).runs
    expected = []
    for part in staged.parts[:2]:
        shutil.copy(part, f"{staged.target}/part-00000.parquet")
        ratings = spark.read.parquet(part)
        kept = bag(kept_ratings(ratings, runs).collect())
        for _ in range(2):  # the second run stands for one repeated after a stop
            assert bag(stream_ratings.record_ratings(spark, staged.root).collect()) == kept
        expected += kept
    assert bag(store.read("ratings").select("order_id", "rating").collect()) == sorted(expected)
    rejected = sum(rejected_ratings(spark.read.parquet(part), runs).count() for part in staged.parts[:2])
    assert store.read("ratings_quarantine").count() == rejected


def test_late_pickups_from_two_streams_in_any_order(spark, source):
    lines_first, runs_first = Staged(spark, source, "customer_orders"), Staged(spark, source, "runner_orders")
    t = RawTables(spark, source)
    expected = bag(stream_alerts.late_pickups(t.lines, t.runs).collect())
    assert expected
    for staged in (lines_first, runs_first):
        # The other table is there as a whole, before most rows of the staged one.
        got = run_in_steps(spark, staged, stream_alerts.stream_late_pickups, "stream_late_pickups")
        assert bag(got.collect()) == expected


def test_late_pickup_is_exact_and_raised_once(spark):
    import datetime as dt

    from seed import SEED_ROWS, frame, write_dataset

    placed = dt.datetime(2021, 1, 1, 12)
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    line = lambda order, minute=0: (order, 1, 1, None, None, placed + dt.timedelta(minutes=minute))
    run = lambda order, pickup: (order, 5, pickup, "1", "1", "Customer Cancellation")
    write_dataset(spark, folder, SEED_ROWS | {
        "customer_orders": [line(1), line(2), line(2, 1), line(3, 1), line(4)],
        "runner_orders": [run(1, "2021-01-01 12:30:00"), run(2, "2021-01-01 12:31:01"), run(3, "2021-01-01 12:30:30"), run(4, None)],
    })
    alert = [(2, 5, "2021-01-01 12:31:01")]
    assert bag(stream_alerts.stream_late_pickups(spark, folder).collect()) == alert
    # The same run again, and an earlier line of order 3.
    frame(spark, "runner_orders", [run(2, "2021-01-01 12:31:01")]).write.mode("append").parquet(f"{folder}/runner_orders.parquet")
    frame(spark, "customer_orders", [line(3)]).write.mode("append").parquet(f"{folder}/customer_orders.parquet")
    assert bag(stream_alerts.stream_late_pickups(spark, folder).collect()) == alert + [(3, 5, "2021-01-01 12:30:30")]


def test_late_pickups_keep_no_stream_state(spark, source):
    """State of a stream is held in executor memory and would grow with every order."""
    stream_alerts.stream_late_pickups(spark, source).collect()
    assert not os.path.exists(f"{TableStore.for_dataset(spark, source).stream_checkpoint('stream_late_pickups')}/state")
