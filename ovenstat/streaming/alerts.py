"""Alerts for orders picked up too late, from two streams that may each run ahead.

A line may arrive long before or after its run, so no watermark bounds the
wait. What has arrived is kept in stored tables, not in the memory of a stream:
each batch joins its own lines and pickups with those of all batches so far, and
whichever side comes second completes the pair.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ovenstat.functions.predicates import picked_up
from ovenstat.operators.cleaning import CLEAN_LAYER_SQL, clean_runs
from ovenstat.sources.raw import read_raw_stream
from ovenstat.sources.store import TableStore

MAX_WAIT_MINUTES = 30
ALERT_COLUMNS = ["order_id", "runner_id", "pickup_time"]


def late_pickups(lines: DataFrame, runs: DataFrame, max_wait: int = MAX_WAIT_MINUTES) -> DataFrame:
    """Each pickup more than ``max_wait`` minutes after a line of its order was placed, once.

    A pickup that is late for any line is late for the first one of its order, so
    lines are reduced to that and re-sent runs are dropped before the join.
    """
    placed = lines.groupBy("order_id").agg(F.min("order_time").alias("order_time"))
    pickups = runs.where(picked_up()).select(*ALERT_COLUMNS).dropDuplicates()
    latest = F.col("order_time") + F.make_dt_interval(mins=F.lit(max_wait))
    return placed.join(pickups, "order_id").where(F.col("pickup_time") > latest).select(*ALERT_COLUMNS)


def stream_late_pickups(
    spark: SparkSession, data_dir: str, max_files: int | None = None, max_wait: int = MAX_WAIT_MINUTES
) -> DataFrame:
    """Append every new alert once to the stored alerts table; return all alerts so far.

    Every batch writes its arrivals and its new alerts to folders of its own. A
    replay after a stop writes the same folders again and looks at earlier
    batches only, so it neither loses nor repeats an alert.
    """
    store = TableStore.for_dataset(spark, data_dir)
    lines = read_raw_stream(spark, data_dir, "customer_orders", max_files).select("order_id", "order_time")
    runs = clean_runs(read_raw_stream(spark, data_dir, "runner_orders", max_files)).where(picked_up()).select(*ALERT_COLUMNS)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        # The first line of every order and each distinct pickup.
        first = batch.groupBy(*ALERT_COLUMNS).agg(F.min("order_time").alias("order_time"))
        seen = store.overwrite(first, f"late_pickup_arrivals/batch={batch_id}")
        if batch_id > 0:
            # Only orders with something new can have a new alert.
            so_far = store.read("late_pickup_arrivals").where(F.col("batch") <= batch_id)
            seen = so_far.join(seen.select("order_id").distinct(), "order_id", "left_semi")
        alerts = late_pickups(seen.where("order_time IS NOT NULL"), seen, max_wait)
        if batch_id > 0:
            raised = store.read("late_pickups").where(F.col("batch") < batch_id).select(*ALERT_COLUMNS)
            alerts = alerts.subtract(raised)
        store.overwrite(alerts, f"late_pickups/batch={batch_id}")

    (
        lines.unionByName(runs, allowMissingColumns=True)
        .writeStream.foreachBatch(on_batch)
        .option("checkpointLocation", store.stream_checkpoint("stream_late_pickups"))
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )
    return store.read("late_pickups").select(*ALERT_COLUMNS)


# DuckDB cross-check.
LATE_PICKUPS_SQL = f"""{CLEAN_LAYER_SQL}
SELECT DISTINCT order_id, runner_id, pickup_time FROM lines JOIN runs USING (order_id)
WHERE pickup_time > order_time + INTERVAL 30 MINUTE"""
