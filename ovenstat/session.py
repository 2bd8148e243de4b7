"""Session settings for running ovenstat over large tables.

Nothing here is applied implicitly: call :func:`tuned_builder` to start a
session, or :func:`apply_defaults` to fill in settings a session leaves unset.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings that suit multi-terabyte order and run tables on a cluster.
CLUSTER_DEFAULTS = {
    # Re-plan at run time: coalesce small shuffle partitions, switch joins to
    # broadcast when a side turns out small, and split skewed join partitions
    # (one corporate customer or a busy courier can hold a large share of rows).
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    # Start with many shuffle partitions; AQE merges the small ones.
    "spark.sql.shuffle.partitions": "4000",
    # Scan splits sized so a task's input fits comfortably in executor memory.
    "spark.sql.files.maxPartitionBytes": "256m",
    # Menu, topping and courier tables stay far below this; fact tables never do.
    "spark.sql.autoBroadcastJoinThreshold": "64m",
    "spark.ui.showConsoleProgress": "false",
}


def apply_defaults(spark: SparkSession, overrides: dict[str, str] | None = None) -> SparkSession:
    """Set each recommended runtime setting the session has not set itself."""
    settings = {**CLUSTER_DEFAULTS, **(overrides or {})}
    explicit = spark.conf.getAll
    for key, value in settings.items():
        if key not in explicit and spark.conf.isModifiable(key):
            spark.conf.set(key, value)
    return spark


def tuned_builder(app_name: str = "ovenstat", overrides: dict[str, str] | None = None) -> SparkSession.Builder:
    """A session builder carrying :data:`CLUSTER_DEFAULTS` (and ``overrides``)."""
    builder = SparkSession.builder.appName(app_name)
    for key, value in {**CLUSTER_DEFAULTS, **(overrides or {})}.items():
        builder = builder.config(key, value)
    return builder


# Rows of a large table that one task sorts or groups at a time, about.
ROWS_PER_TASK = 1_000_000


@contextmanager
def shuffles_for(spark: SparkSession, rows: int) -> Iterator[None]:
    """Deal shuffles to at least as many tasks as ``rows`` rows need, so that a task's memory doesn't grow with the table."""
    setting = "spark.sql.shuffle.partitions"
    before = spark.conf.get(setting)
    spark.conf.set(setting, str(max(int(before), -(-rows // ROWS_PER_TASK))))
    try:
        yield
    finally:
        spark.conf.set(setting, before)
