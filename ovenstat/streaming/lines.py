"""Streaming jobs over arriving order lines.

Order lines arrive late and out of time order, and identical lines are
distinct pizzas, so none of these jobs uses a watermark or deduplicates:
every row counts once, whenever it arrives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ovenstat.functions.predicates import has_distance
from ovenstat.operators.cleaning import clean_order_lines
from ovenstat.plans.common import MONEY, run_counts_per_order
from ovenstat.plans.pricing import EXTRA_PRICE, MEAT_PRICE, VEG_PRICE, menu_credit
from ovenstat.sources.raw import RawTables, read_raw_stream
from ovenstat.sources.store import TableStore


def _lines_stream(spark: SparkSession, data_dir: str, max_files: int | None) -> DataFrame:
    return clean_order_lines(read_raw_stream(spark, data_dir, "customer_orders", max_files))


def stream_clean_order_lines(spark: SparkSession, data_dir: str, max_files: int | None = None) -> DataFrame:
    """Append every arriving line, cleaned, to the stored lines table (exactly once).

    The Parquet file sink records each committed batch in its own log, so a
    batch replayed after a failure is never written twice, and readers see
    committed files only.
    """
    store = TableStore.for_dataset(spark, data_dir)
    (
        _lines_stream(spark, data_dir, max_files)
        .writeStream.format("parquet")
        .option("path", store.path("stream_lines"))
        .option("checkpointLocation", store.stream_checkpoint("stream_clean_order_lines"))
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )
    return store.read("stream_lines")


def _publish_complete(store: TableStore, name: str, query: str, agg: DataFrame, shape) -> None:
    """Run a complete-mode aggregation, publishing ``shape(result)`` after each batch."""
    (
        agg.writeStream.outputMode("complete")
        .foreachBatch(lambda batch, _id: store.replace(shape(batch), name))
        .option("checkpointLocation", store.stream_checkpoint(query))
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )


def stream_volume_by_hour(spark: SparkSession, data_dir: str, max_files: int | None = None) -> DataFrame:
    """Running pizzas per hour of day; the 24 counts are republished after each batch."""
    store = TableStore.for_dataset(spark, data_dir)
    counts = _lines_stream(spark, data_dir, max_files).groupBy(F.hour("order_time").alias("h")).agg(
        F.count("pizza_id").alias("total_volume")
    )

    def shape(batch: DataFrame) -> DataFrame:
        label = F.concat(F.col("h").cast("string"), F.lit(":00"))
        return batch.select("h", label.alias("order_hour"), "total_volume")

    _publish_complete(store, "volume_by_hour", "stream_volume_by_hour", counts, shape)
    return store.read("volume_by_hour").orderBy("h").select("order_hour", "total_volume")


def stream_revenue_by_day(spark: SparkSession, data_dir: str, max_files: int | None = None) -> DataFrame:
    """Daily delivered pizzas and revenue with extras, kept current as lines arrive.

    The fixed runs are reduced to one row per order (how many runs rows have
    a distance) so each arriving line joins one row and weighs that many
    pairs.  State holds one row per order date.
    """
    store = TableStore.for_dataset(spark, data_dir)
    # Reduced and stored once, so micro-batches join a table instead of
    # re-aggregating every run each time.
    paid = store.replace(
        run_counts_per_order(RawTables(spark, data_dir).runs, paid_runs=has_distance()).where(F.col("paid_runs") > 0),
        "paid_runs_per_order",
    )
    lines = _lines_stream(spark, data_dir, max_files)
    credit = menu_credit(MEAT_PRICE, VEG_PRICE, EXTRA_PRICE)
    daily = lines.join(paid, "order_id").groupBy(F.to_date("order_time").alias("order_date")).agg(
        F.sum("paid_runs").cast("bigint").alias("pizzas"),
        F.sum(credit * F.col("paid_runs")).cast(MONEY).alias("revenue"),
    )
    _publish_complete(store, "revenue_by_day", "stream_revenue_by_day", daily, lambda b: b)
    return store.read("revenue_by_day")


def stream_hourly_windows(spark: SparkSession, data_dir: str, max_files: int | None = None) -> DataFrame:
    """Lines and distinct orders per one-hour event-time window of order time.

    Each batch stores its own line counts per (window, order) in a folder that
    a replay overwrites. The window figures are one aggregation over all
    batches, so late lines count and the stream itself keeps no state.
    """
    store = TableStore.for_dataset(spark, data_dir)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        counts = batch.groupBy(F.window("order_time", "1 hour").alias("w"), "order_id").agg(F.count(F.lit(1)).alias("lines"))
        store.overwrite(
            counts.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "order_id", "lines"),
            f"hourly_window_orders/batch={batch_id}",
        )

    (
        _lines_stream(spark, data_dir, max_files)
        .writeStream.foreachBatch(on_batch)
        .option("checkpointLocation", store.stream_checkpoint("stream_hourly_windows"))
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )
    return store.read("hourly_window_orders").groupBy("window_start", "window_end").agg(
        F.sum("lines").cast("bigint").alias("line_count"), F.count_distinct("order_id").alias("order_count")
    )


# DuckDB cross-check of the window figures.
STREAM_HOURLY_WINDOWS_SQL = """
SELECT time_bucket(INTERVAL 1 HOUR, order_time) AS window_start,
       time_bucket(INTERVAL 1 HOUR, order_time) + INTERVAL 1 HOUR AS window_end,
       count(*) AS line_count, count(DISTINCT order_id) AS order_count
FROM customer_orders GROUP BY 1, 2"""
