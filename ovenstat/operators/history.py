"""Every version of every run with the time it was valid."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ovenstat.operators.cleaning import clean_runs_sql
from ovenstat.operators.merge import RAW_TEXT, RUN_COLUMNS, version_key, with_source_text


def run_version_history(runner_orders: DataFrame, run_updates: DataFrame) -> DataFrame:
    """Runs of the export and of the change feed with ``valid_from``, ``valid_to`` and ``is_current``.

    Rows of the export are initial versions: valid from NULL until their
    order's first update. Updates follow each other in the order in which the
    merge prefers them, so the current rows are those that merging the feed
    gives. One shuffle brings an order's versions together.
    """
    updates = run_updates.dropDuplicates(["order_id", "runner_id", *RAW_TEXT, "updated_at"])
    versions = with_source_text(runner_orders).unionByName(with_source_text(updates))
    order = Window.partitionBy("order_id")
    first_update = F.min("updated_at").over(order)
    # Initial versions sort first, so the row after an update is the next update.
    next_update = F.lead("updated_at").over(order.orderBy(version_key().asc()))
    valid_to = F.when(F.col("updated_at").isNull(), first_update).otherwise(next_update)
    return versions.withColumn("valid_to", valid_to).select(
        *RUN_COLUMNS, F.col("updated_at").alias("valid_from"), "valid_to", F.col("valid_to").isNull().alias("is_current")
    )


# DuckDB cross-check, also the base of the pay statements.
RUN_HISTORY_CTE = f"""
WITH u AS (SELECT DISTINCT * FROM run_updates),
f AS (SELECT order_id, min(updated_at) AS first_update FROM u GROUP BY order_id),
versions AS (
  SELECT r.*, CAST(NULL AS TIMESTAMP) AS valid_from, first_update AS valid_to FROM runner_orders r LEFT JOIN f USING (order_id)
  UNION ALL
  SELECT order_id, runner_id, pickup_time, distance, duration, cancellation, updated_at,
         lead(updated_at) OVER (PARTITION BY order_id ORDER BY updated_at, pickup_time NULLS FIRST, distance NULLS FIRST,
                                duration NULLS FIRST, cancellation NULLS FIRST, runner_id)
  FROM u),
history AS ({clean_runs_sql('versions', ', valid_from, valid_to, valid_to IS NULL AS is_current')})"""
RUN_VERSION_HISTORY_SQL = f"{RUN_HISTORY_CTE} SELECT * FROM history"
