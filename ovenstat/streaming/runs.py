"""The runs table, kept current from the run change feed.

Each micro-batch stores only its own latest version per order, in a folder of
its own; a replayed batch overwrites that folder. The versions are merged with
the raw runs when they are read, so nothing stored is ever rewritten and a stop
at any point loses nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ovenstat.operators.merge import RUN_COLUMNS, latest_versions, merge_versions, with_source_text
from ovenstat.plans.runners import success_rate_by_runner
from ovenstat.sources.raw import RawTables, read_raw_stream
from ovenstat.sources.store import TableStore


def merged_runs(runner_orders: DataFrame, store: TableStore, feed: str) -> DataFrame:
    """The runs with all stored batches of ``feed`` applied: clean-runs columns plus ``updated_at``."""
    runs = with_source_text(runner_orders)
    if store.exists(feed):
        runs = merge_versions(runs, store.read(feed).drop("batch"))
    return runs.select(*RUN_COLUMNS, "updated_at")


def _store_feed(spark: SparkSession, data_dir: str, store: TableStore, query: str, feed: str, max_files, after=None) -> None:
    """Store every new batch of the feed under ``feed``, then call ``after``."""

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        store.overwrite(latest_versions(with_source_text(batch)), f"{feed}/batch={batch_id}")
        if after:
            after()

    (
        read_raw_stream(spark, data_dir, "run_updates", max_files)
        .writeStream.foreachBatch(on_batch)
        .option("checkpointLocation", store.stream_checkpoint(query))
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )


def stream_upsert_runs(spark: SparkSession, data_dir: str, max_files: int | None = None) -> DataFrame:
    """Consume run_updates as a stream and return the runs merged with it.

    The merged table is written once per call, after all new batches.
    """
    store = TableStore.for_dataset(spark, data_dir)
    _store_feed(spark, data_dir, store, "stream_upsert_runs", "run_versions", max_files)
    return store.publish({"runs": merged_runs(RawTables(spark, data_dir).runner_orders, store, "run_versions")}, "stream_runs")["runs"]


def stream_runner_success_rate(spark: SparkSession, data_dir: str, max_files: int | None = None) -> DataFrame:
    """Keep each runner's success percentage current while run versions arrive.

    The stored rates are computed anew from the merged runs after each batch,
    so a run that moves to another runner changes both figures.
    """
    store = TableStore.for_dataset(spark, data_dir)
    runner_orders = RawTables(spark, data_dir).runner_orders
    rates = lambda: success_rate_by_runner(merged_runs(runner_orders, store, "success_versions"))
    _store_feed(
        spark, data_dir, store, "stream_runner_success_rate", "success_versions", max_files,
        after=lambda: store.replace(rates(), "runner_success_rate"),
    )
    return rates()


def _merged_sql() -> str:
    from ovenstat.operators.cleaning import clean_runs_sql
    from ovenstat.operators.merge import UPSERT_RUN_UPDATES_SQL

    return f"{UPSERT_RUN_UPDATES_SQL}, runs AS ({clean_runs_sql('merged', ', updated_at')})"


# DuckDB cross-checks: the merged runs, and success rates over them.
UPSERT_RUN_UPDATES_SQL = f"{_merged_sql()} SELECT * FROM runs"
STREAM_RUNNER_SUCCESS_RATE_SQL = f"""{_merged_sql()}
SELECT runner_id, CASE WHEN count(*) > 0 THEN CAST((200 * count(*) FILTER (WHERE cancellation = '') * 100 + count(*)) // (2 * count(*)) AS DOUBLE) / 100 END
       AS successful_delivery_percentage
FROM runs GROUP BY runner_id"""
