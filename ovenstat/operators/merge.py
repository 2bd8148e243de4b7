"""Applying the run change feed.

Each feed row is a full new version of an order's run.  Per order the version
with the greatest ``updated_at`` wins; ties at that stamp go to the greatest
raw ``(pickup_time, distance, duration, cancellation)`` text, NULL lowest,
then the greatest ``runner_id``.  Exact re-sends collapse to one row.  The
choice is a max over a total order, so it does not depend on arrival order or
on how the feed is split into batches, and merging a feed twice changes
nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ovenstat.operators.cleaning import clean_runs

RAW_TEXT = ("pickup_time", "distance", "duration", "cancellation")
# Raw text kept beside the typed values so later versions can be compared.
SOURCE_PREFIX = "src_"
RUN_COLUMNS = ("order_id", "runner_id", "pickup_time", "distance", "duration", "cancellation")


def version_key() -> F.Column:
    """The ordering that decides which version of an order wins."""
    return F.struct(
        F.col("updated_at"),
        *[F.col(SOURCE_PREFIX + c) for c in RAW_TEXT],
        F.col("runner_id"),
    )


def with_source_text(raw_runs: DataFrame) -> DataFrame:
    """Typed runs plus the raw text columns (``src_*``) the tie-break reads."""
    if "updated_at" not in raw_runs.columns:
        raw_runs = raw_runs.withColumn("updated_at", F.lit(None).cast("timestamp_ntz"))
    keep = raw_runs.select(*RUN_COLUMNS, "updated_at", *[F.col(c).alias(SOURCE_PREFIX + c) for c in RAW_TEXT])
    return clean_runs(keep)


def latest_versions(versions: DataFrame) -> DataFrame:
    """One row per order: its winning version (input as from :func:`with_source_text`)."""
    cols = [c for c in versions.columns if c != "order_id"]
    best = versions.groupBy("order_id").agg(F.max_by(F.struct(*cols), version_key()).alias("v"))
    return best.select("order_id", *[F.col("v")[c].alias(c) for c in cols])


def merge_versions(state: DataFrame, updates: DataFrame) -> DataFrame:
    """Merge feed versions into a runs state; both carry ``updated_at`` and ``src_*``.

    Orders without updates keep their rows (repeats included); every updated
    order ends with exactly one row, the best of its stored feed version and
    the new ones, so an older version never overwrites a newer one.
    """
    touched = updates.select("order_id").distinct()
    untouched = state.join(touched, "order_id", "left_anti")
    # Rows with NULL updated_at came from runner_orders, not the feed, and always lose.
    previous = state.where(F.col("updated_at").isNotNull()).join(touched, "order_id", "left_semi")
    winners = latest_versions(updates.unionByName(previous))
    return untouched.unionByName(winners)


def merge_run_updates(runner_orders: DataFrame, run_updates: DataFrame) -> DataFrame:
    """The runs table with the change feed applied, typed as clean runs plus ``updated_at``."""
    merged = merge_versions(with_source_text(runner_orders), with_source_text(run_updates))
    return merged.select(*RUN_COLUMNS, "updated_at")


# DuckDB formulation, used by the SQL cross-checks.
UPSERT_RUN_UPDATES_SQL = """
WITH u AS (
  SELECT * FROM run_updates
  QUALIFY row_number() OVER (
    PARTITION BY order_id
    ORDER BY updated_at DESC,
             pickup_time DESC NULLS LAST, distance DESC NULLS LAST,
             duration DESC NULLS LAST, cancellation DESC NULLS LAST,
             runner_id DESC) = 1),
merged AS (
  SELECT order_id, runner_id, pickup_time, distance, duration, cancellation,
         CAST(NULL AS TIMESTAMP) AS updated_at
  FROM runner_orders WHERE order_id NOT IN (SELECT order_id FROM u)
  UNION ALL
  SELECT order_id, runner_id, pickup_time, distance, duration, cancellation, updated_at FROM u)
"""
