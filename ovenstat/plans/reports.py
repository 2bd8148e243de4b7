"""Per-order reports: the delivery report and the order status snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ovenstat.functions.predicates import has_distance, not_cancelled, speed_kmh
from ovenstat.functions.time import whole_minutes
from ovenstat.operators.cleaning import CLEAN_LAYER_SQL
from ovenstat.operators.merge import UPSERT_RUN_UPDATES_SQL

REPORT_KEYS = (
    "customer_id", "order_id", "runner_id", "rating", "order_time", "pickup_time", "time_difference", "duration",
)


def delivery_report(lines: DataFrame, runs: DataFrame, kept_ratings: DataFrame) -> DataFrame:
    """One row per rated order with a distance: times, wait, duration, speed, pizzas.

    Ratings and measured runs are joined first (both one row per order in
    practice), then the lines; all three joins share the ``order_id``
    partitioning, so each side is shuffled once.
    """
    measured = runs.where(has_distance()).select("order_id", "runner_id", "pickup_time", "distance", "duration")
    rated = kept_ratings.join(measured, "order_id")
    combos = lines.select("order_id", "customer_id", "pizza_id", "order_time").join(rated, "order_id")
    grouped = combos.groupBy(
        "customer_id", "order_id", "runner_id", "rating", "order_time", "pickup_time",
        whole_minutes("order_time", "pickup_time").alias("time_difference"), "duration",
    )
    return grouped.agg(
        F.round(F.avg(speed_kmh()), 1).cast("double").alias("avg_speed"),
        F.count("pizza_id").alias("pizzas_ordered"),
    ).select(*REPORT_KEYS, "avg_speed", "pizzas_ordered")


def order_status_snapshot(lines: DataFrame, merged_runs: DataFrame) -> DataFrame:
    """Status, pizza count and runner of every order after the change feed.

    Both sides are reduced per order inside one aggregation over their union,
    a single shuffle instead of a full outer join of two aggregates.
    """
    from_lines = lines.select(
        "order_id",
        F.lit(1).alias("line"),
        F.lit(None).cast("long").alias("runner_id"),
        F.lit(None).cast("boolean").alias("cancelled"),
        F.lit(None).cast("boolean").alias("picked"),
        F.lit(0).alias("run"),
    )
    from_runs = merged_runs.select(
        "order_id",
        F.lit(0).alias("line"),
        "runner_id",
        (~not_cancelled()).alias("cancelled"),
        F.col("pickup_time").isNotNull().alias("picked"),
        F.lit(1).alias("run"),
    )
    per_order = from_lines.unionByName(from_runs).groupBy("order_id").agg(
        F.sum("line").cast("bigint").alias("pizzas"),
        F.sum("run").alias("runs"),
        F.bool_or("cancelled").alias("any_cancelled"),
        F.bool_or("picked").alias("any_picked"),
        F.min("runner_id").alias("lo"),
        F.max("runner_id").alias("hi"),
    )
    status = (
        F.when(F.col("runs") == 0, F.lit("unassigned"))
        .when(F.col("any_cancelled"), F.lit("cancelled"))
        .when(F.col("any_picked"), F.lit("delivered"))
        .otherwise(F.lit("waiting"))
    )
    runner = F.when((F.col("runs") > 0) & (F.col("lo") == F.col("hi")), F.col("lo"))
    return per_order.select("order_id", status.alias("status"), "pizzas", runner.alias("runner_id"))


# DuckDB cross-checks.
_KEPT = """kept AS (SELECT order_id, rating FROM ratings r WHERE rating BETWEEN 1 AND 5
         AND EXISTS (SELECT 1 FROM runs u WHERE u.order_id = r.order_id AND u.cancellation = ''))"""
DELIVERY_REPORT_SQL = f"""{CLEAN_LAYER_SQL}, {_KEPT},
c AS (SELECT l.customer_id, order_id, r.runner_id, k.rating, l.order_time, r.pickup_time,
             CAST(trunc((epoch(r.pickup_time) - epoch(l.order_time)) / 60) AS BIGINT) AS time_difference,
             r.duration, l.pizza_id,
             CASE WHEN r.duration > 0 THEN CAST(round(r.distance * 100) AS HUGEINT) * 60 * 1000000000000 // CAST(round(r.duration * 100) AS HUGEINT) END AS sp
      FROM lines l JOIN kept k USING (order_id) JOIN runs r USING (order_id) WHERE r.distance IS NOT NULL)
SELECT customer_id, order_id, runner_id, rating, order_time, pickup_time, time_difference, duration,
       CASE WHEN count(sp) > 0 THEN CAST(sign(sum(sp)) * ((abs(sum(sp)) * 20 + count(sp) * 1000000000000) // (count(sp) * 2000000000000)) AS DOUBLE) / 10 END AS avg_speed,
       count(pizza_id) AS pizzas_ordered
FROM c GROUP BY ALL"""
def _status_sql() -> str:
    from ovenstat.operators.cleaning import clean_runs_sql

    return f"""{UPSERT_RUN_UPDATES_SQL},
lines AS (SELECT order_id FROM customer_orders),
m AS ({clean_runs_sql('merged')}),
ids AS (SELECT order_id FROM lines UNION SELECT order_id FROM m),
lc AS (SELECT order_id, count(*) AS pizzas FROM lines GROUP BY order_id),
rc AS (SELECT order_id, count(*) AS runs, bool_or(cancellation <> '') AS c, bool_or(pickup_time IS NOT NULL) AS p,
              min(runner_id) AS lo, max(runner_id) AS hi FROM m GROUP BY order_id)
SELECT i.order_id,
       CASE WHEN rc.runs IS NULL THEN 'unassigned' WHEN rc.c THEN 'cancelled' WHEN rc.p THEN 'delivered' ELSE 'waiting' END AS status,
       coalesce(lc.pizzas, 0) AS pizzas,
       CASE WHEN rc.lo = rc.hi THEN rc.lo END AS runner_id
FROM ids i LEFT JOIN lc USING (order_id) LEFT JOIN rc USING (order_id)"""


ORDER_STATUS_SNAPSHOT_SQL = _status_sql()
