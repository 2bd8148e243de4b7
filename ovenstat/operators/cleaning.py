"""The clean layer: typed order lines and runs.

Each clean-up is one projection over its raw table, so Spark fuses it into the
scan with no shuffle, and filters on clean columns still prune the scan's
columns.  Rows are never dropped or deduplicated: two identical order lines
are two pizzas.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ovenstat.functions.lists import PARSE_ID_LIST_SQL, parse_id_list
from ovenstat.functions.measures import (
    LEADING_NUMBER_SQL,
    PICKUP_TIME_SQL,
    PLAIN_DECIMAL_SQL,
    is_missing_text,
    leading_number,
    parse_pickup_time,
    with_unit,
)


def clean_order_lines(customer_orders: DataFrame) -> DataFrame:
    """Order lines with missing lists made '' and id lists parsed to arrays."""
    return customer_orders.select(
        "order_id",
        "customer_id",
        "pizza_id",
        F.coalesce("exclusions", F.lit("")).alias("exclusions"),
        F.coalesce("extras", F.lit("")).alias("extras"),
        "order_time",
        parse_id_list("exclusions").alias("exclusion_ids"),
        parse_id_list("extras").alias("extra_ids"),
    )


def clean_runs(runner_orders: DataFrame) -> DataFrame:
    """Runs with pickup time parsed, measures read as numbers, cancellation filled.

    Any extra columns (such as a change feed's ``updated_at``) pass through.
    """
    typed = {
        "pickup_time": parse_pickup_time("pickup_time"),
        "distance": leading_number("distance"),
        "duration": leading_number("duration"),
        "cancellation": F.coalesce("cancellation", F.lit("")),
    }
    return runner_orders.select(
        *[typed[c].alias(c) if c in typed else F.col(c) for c in runner_orders.columns]
    )


def normalize_unit_labels(runner_orders: DataFrame) -> DataFrame:
    """Distance and duration rewritten as '<number> km' and '<number> minutes'.

    Every spelling of one value gives one label, and the rule is idempotent.
    """
    return runner_orders.select(
        "order_id",
        with_unit(leading_number("distance"), "km").alias("distance"),
        with_unit(leading_number("duration"), "minutes").alias("duration"),
    )


def bad_value_reason():
    """The first unreadable measure of a raw runs row, or NULL when none."""
    bad_pickup = ~is_missing_text("pickup_time") & parse_pickup_time("pickup_time").isNull()
    bad_distance = ~is_missing_text("distance") & leading_number("distance").isNull()
    bad_duration = ~is_missing_text("duration") & leading_number("duration").isNull()
    return (
        F.when(bad_pickup, F.lit("bad_pickup_time"))
        .when(bad_distance, F.lit("bad_distance"))
        .when(bad_duration, F.lit("bad_duration"))
    )


def invalid_runs(runner_orders: DataFrame) -> DataFrame:
    """Raw runs rows with a present but unreadable value, and the first reason."""
    return (
        runner_orders.withColumn("reason", bad_value_reason())
        .where(F.col("reason").isNotNull())
        .select("order_id", "runner_id", "pickup_time", "distance", "duration", "cancellation", "reason")
    )


# DuckDB formulations of the clean layer, used by the SQL cross-checks.
CLEAN_LINES_SQL = f"""
SELECT order_id, customer_id, pizza_id,
       coalesce(exclusions, '') AS exclusions, coalesce(extras, '') AS extras, order_time,
       {PARSE_ID_LIST_SQL.format(col='exclusions')} AS exclusion_ids,
       {PARSE_ID_LIST_SQL.format(col='extras')} AS extra_ids
FROM customer_orders
"""

def clean_runs_sql(source: str, extra: str = "") -> str:
    """DuckDB cleaning of a raw runs relation ``source``; ``extra`` adds columns."""
    return f"""
SELECT order_id, runner_id,
       {PICKUP_TIME_SQL.format(col='pickup_time')} AS pickup_time,
       {LEADING_NUMBER_SQL.format(col='distance')} AS distance,
       {LEADING_NUMBER_SQL.format(col='duration')} AS duration,
       coalesce(cancellation, '') AS cancellation{extra}
FROM {source}
"""


CLEAN_RUNS_SQL = clean_runs_sql("runner_orders")

# A WITH clause defining ``lines`` and ``runs`` for the SQL cross-checks.
CLEAN_LAYER_SQL = f"WITH lines AS ({CLEAN_LINES_SQL}), runs AS ({CLEAN_RUNS_SQL})"

CLEAN_ORDER_LINES_SQL = f"{CLEAN_LAYER_SQL} SELECT * FROM lines"
CLEAN_RUNS_TABLE_SQL = f"{CLEAN_LAYER_SQL} SELECT * FROM runs"

NORMALIZE_UNIT_LABELS_SQL = f"""
WITH n AS (
  SELECT order_id, {LEADING_NUMBER_SQL.format(col='distance')} AS d,
         {LEADING_NUMBER_SQL.format(col='duration')} AS u
  FROM runner_orders)
SELECT order_id, {PLAIN_DECIMAL_SQL.format(col='d')} || ' km' AS distance,
       {PLAIN_DECIMAL_SQL.format(col='u')} || ' minutes' AS duration
FROM n
"""

_MISSING_SQL = "coalesce(trim({c}) = '' OR lower(trim({c})) = 'null', true)"
INVALID_RUNS_SQL = f"""
WITH r AS (
  SELECT *,
    NOT {_MISSING_SQL.format(c='pickup_time')} AND ({PICKUP_TIME_SQL.format(col='pickup_time')}) IS NULL AS bp,
    NOT {_MISSING_SQL.format(c='distance')} AND ({LEADING_NUMBER_SQL.format(col='distance')}) IS NULL AS bd,
    NOT {_MISSING_SQL.format(c='duration')} AND ({LEADING_NUMBER_SQL.format(col='duration')}) IS NULL AS bu
  FROM runner_orders)
SELECT order_id, runner_id, pickup_time, distance, duration, cancellation,
       CASE WHEN bp THEN 'bad_pickup_time' WHEN bd THEN 'bad_distance' ELSE 'bad_duration' END AS reason
FROM r WHERE bp OR bd OR bu
"""
