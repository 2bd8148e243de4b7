"""Order volume: pizzas, orders, deliveries, changes and time-of-day demand."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ovenstat.functions.predicates import not_cancelled, picked_up
from ovenstat.functions.time import month_start, weekday_name
from ovenstat.operators.cleaning import CLEAN_LAYER_SQL
from ovenstat.plans.common import line_run_pairs

# Approximate distinct counts use stochastic averaging: values are spread over
# SKETCH_BUCKETS groups by a hash independent of the one HyperLogLog++ uses
# internally, each group gets a small sketch (SKETCH_RSD), and the estimates
# add up.  The error of the sum is about SKETCH_RSD / sqrt(SKETCH_BUCKETS),
# 0.25% here, while each sketch keeps a small aggregation buffer.  Sketch
# registers merge by maximum, so the estimate depends neither on row order
# nor on how rows are split across tasks.
SKETCH_BUCKETS = 64
SKETCH_RSD = 0.02


def approx_distinct(df: DataFrame, col: str, by: list | None = None,
                    buckets: int = SKETCH_BUCKETS, rsd: float = SKETCH_RSD) -> DataFrame:
    """Estimated number of distinct non-NULL ``col`` values per ``by`` group, as ``estimate``."""
    keys = list(by or [])
    bucket = F.pmod(F.hash(col), F.lit(buckets)).alias("_bucket")
    per_bucket = df.groupBy(*keys, bucket).agg(F.approx_count_distinct(col, rsd).alias("_n"))
    return per_bucket.groupBy(*keys).agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("double").alias("estimate"))


def pizzas_ordered(lines: DataFrame) -> DataFrame:
    """Order lines with an order id, cancelled orders included."""
    return lines.agg(F.count("order_id").alias("total_pizzas"))


def unique_orders(lines: DataFrame) -> DataFrame:
    """Exact number of distinct orders."""
    return lines.agg(F.count_distinct("order_id").alias("total_orders"))


def approx_unique_orders(lines: DataFrame) -> DataFrame:
    """Estimated number of distinct orders, within a fraction of a percent."""
    return approx_distinct(lines, "order_id").select(F.col("estimate").alias("approx_orders"))


def approx_unique_customers_by_month(lines: DataFrame) -> DataFrame:
    """Estimated distinct non-guest customers per calendar month of order time."""
    months = lines.select(month_start("order_time").alias("month_start"), "customer_id")
    return approx_distinct(months, "customer_id", ["month_start"]).select(
        "month_start", F.col("estimate").alias("approx_customers")
    )


def successful_orders_by_runner(runs: DataFrame) -> DataFrame:
    """Picked-up runs rows per runner (cancellation not looked at)."""
    return runs.where(picked_up()).groupBy("runner_id").agg(F.count(F.lit(1)).alias("successful_orders"))


def successful_orders_total(runs: DataFrame) -> DataFrame:
    """Picked-up runs rows over all runners."""
    return runs.where(picked_up()).agg(F.count(F.lit(1)).alias("successful_orders"))


def delivered_by_pizza(lines: DataFrame, runs: DataFrame) -> DataFrame:
    """Line-run pairs per pizza whose run was not cancelled."""
    pairs = line_run_pairs(lines, runs, not_cancelled())
    return pairs.groupBy("pizza_id").agg(F.count(F.lit(1)).alias("pizzas_delivered"))


def pizzas_by_customer(lines: DataFrame, pizza_names: DataFrame) -> DataFrame:
    """Lines per customer and named pizza, every line counting, long format.

    The menu side is tiny, so Spark broadcasts it under its size threshold.
    """
    named = lines.join(pizza_names, "pizza_id")
    return (
        named.groupBy("customer_id", "pizza_name")
        .agg(F.count(F.lit(1)).alias("total_pizzas_ordered"))
        .orderBy(F.col("customer_id").asc_nulls_first(), F.col("pizza_name").asc_nulls_first())
    )


def largest_delivered_order(lines: DataFrame, runs: DataFrame) -> DataFrame:
    """The picked-up order with the most pizzas; ties go to the lowest id (a top-1)."""
    pairs = line_run_pairs(lines, runs, picked_up())
    sizes = pairs.groupBy("order_id").agg(F.count("pizza_id").alias("pizzas_count"))
    return sizes.orderBy(F.col("pizzas_count").desc(), F.col("order_id").asc()).limit(1)


def _changed() -> F.Column:
    return (F.size("exclusion_ids") > 0) | (F.size("extra_ids") > 0)


def changes_by_customer(lines: DataFrame, runs: DataFrame) -> DataFrame:
    """Picked-up pizzas per customer without and with a change."""
    pairs = line_run_pairs(lines, runs, picked_up())
    return pairs.groupBy("customer_id").agg(
        F.count_if(~_changed()).alias("no_change"), F.count_if(_changed()).alias("pizzas_changed")
    )


def both_changes_by_customer(lines: DataFrame, runs: DataFrame) -> DataFrame:
    """Picked-up pizzas per customer with both exclusions and extras (zeros kept)."""
    pairs = line_run_pairs(lines, runs, picked_up())
    both = (F.size("exclusion_ids") > 0) & (F.size("extra_ids") > 0)
    return pairs.groupBy("customer_id").agg(F.count_if(both).alias("pizzas_changed"))


def volume_by_hour(lines: DataFrame) -> DataFrame:
    """Pizzas per hour of day, labelled 'H:00', in numeric hour order."""
    return (
        lines.groupBy(F.hour("order_time").alias("h"))
        .agg(F.count("pizza_id").alias("total_volume"))
        .orderBy("h")
        .select(F.concat(F.col("h").cast("string"), F.lit(":00")).alias("order_hour"), "total_volume")
    )


def volume_by_weekday(lines: DataFrame) -> DataFrame:
    """Pizzas per weekday name, sorted alphabetically."""
    return (
        lines.groupBy(weekday_name("order_time").alias("order_day"))
        .agg(F.count("pizza_id").alias("total_volume"))
        .orderBy("order_day")
    )


def volume_by_weekday_hour(lines: DataFrame) -> DataFrame:
    """Pizzas per weekday and hour of day."""
    return lines.groupBy(
        weekday_name("order_time").alias("order_day"), F.hour("order_time").alias("order_hour")
    ).agg(F.count("pizza_id").alias("total_volume"))



# DuckDB cross-checks.
PIZZAS_ORDERED_SQL = "SELECT count(order_id) AS total_pizzas FROM customer_orders"
UNIQUE_ORDERS_SQL = "SELECT count(DISTINCT order_id) AS total_orders FROM customer_orders"
SUCCESSFUL_ORDERS_BY_RUNNER_SQL = f"""{CLEAN_LAYER_SQL}
SELECT runner_id, count(*) AS successful_orders FROM runs WHERE pickup_time IS NOT NULL GROUP BY runner_id"""
SUCCESSFUL_ORDERS_TOTAL_SQL = f"""{CLEAN_LAYER_SQL}
SELECT count(*) AS successful_orders FROM runs WHERE pickup_time IS NOT NULL"""
DELIVERED_BY_PIZZA_SQL = f"""{CLEAN_LAYER_SQL}
SELECT l.pizza_id, count(*) AS pizzas_delivered FROM lines l JOIN runs r USING (order_id)
WHERE r.cancellation = '' GROUP BY l.pizza_id"""
PIZZAS_BY_CUSTOMER_SQL = """
SELECT c.customer_id, n.pizza_name, count(*) AS total_pizzas_ordered
FROM customer_orders c JOIN pizza_names n USING (pizza_id)
GROUP BY c.customer_id, n.pizza_name ORDER BY 1 NULLS FIRST, 2 NULLS FIRST"""
LARGEST_DELIVERED_ORDER_SQL = f"""{CLEAN_LAYER_SQL}
SELECT order_id, count(l.pizza_id) AS pizzas_count FROM lines l JOIN runs r USING (order_id)
WHERE r.pickup_time IS NOT NULL GROUP BY order_id ORDER BY 2 DESC, 1 LIMIT 1"""
CHANGES_BY_CUSTOMER_SQL = f"""{CLEAN_LAYER_SQL}
SELECT customer_id,
       count(*) FILTER (WHERE len(exclusion_ids) = 0 AND len(extra_ids) = 0) AS no_change,
       count(*) FILTER (WHERE len(exclusion_ids) > 0 OR len(extra_ids) > 0) AS pizzas_changed
FROM lines l JOIN runs r USING (order_id) WHERE r.pickup_time IS NOT NULL GROUP BY customer_id"""
BOTH_CHANGES_BY_CUSTOMER_SQL = f"""{CLEAN_LAYER_SQL}
SELECT customer_id, count(*) FILTER (WHERE len(exclusion_ids) > 0 AND len(extra_ids) > 0) AS pizzas_changed
FROM lines l JOIN runs r USING (order_id) WHERE r.pickup_time IS NOT NULL GROUP BY customer_id"""
VOLUME_BY_HOUR_SQL = """
SELECT CAST(hour(order_time) AS VARCHAR) || ':00' AS order_hour, count(pizza_id) AS total_volume
FROM customer_orders GROUP BY hour(order_time) ORDER BY hour(order_time)"""
VOLUME_BY_WEEKDAY_SQL = """
SELECT dayname(order_time) AS order_day, count(pizza_id) AS total_volume
FROM customer_orders GROUP BY 1 ORDER BY 1"""
VOLUME_BY_WEEKDAY_HOUR_SQL = """
SELECT dayname(order_time) AS order_day, CAST(hour(order_time) AS INTEGER) AS order_hour,
       count(pizza_id) AS total_volume
FROM customer_orders GROUP BY 1, 2"""


def repeat_customer_rate(lines: DataFrame) -> DataFrame:
    """Per month: ordering customers, how many also ordered the month before, and their share.

    Lines are first reduced to distinct (month, customer) pairs, so a customer
    with many lines is one row per month before the self-join on the month.
    """
    from ovenstat.functions.numeric import half_up_percent

    active = lines.where(F.col("customer_id").isNotNull()).select(
        month_start("order_time").alias("month_start"), "customer_id"
    ).distinct()
    previous = active.select(
        F.add_months("month_start", 1).alias("month_start"), "customer_id", F.lit(True).alias("_before")
    )
    joined = active.join(previous, ["month_start", "customer_id"], "left")
    per_month = joined.groupBy("month_start").agg(
        F.count(F.lit(1)).alias("customers"), F.count_if(F.col("_before").isNotNull()).alias("returning_customers")
    )
    return per_month.withColumn(
        "returning_pct", half_up_percent(F.col("returning_customers"), F.col("customers"))
    ).orderBy("month_start")


REPEAT_CUSTOMER_RATE_SQL = """
WITH a AS (SELECT DISTINCT date_trunc('month', order_time)::DATE AS month_start, customer_id
           FROM customer_orders WHERE customer_id IS NOT NULL)
SELECT a.month_start, count(*) AS customers, count(p.customer_id) AS returning_customers,
       CAST((20000 * count(p.customer_id) + count(*)) // (2 * count(*)) AS DOUBLE) / 100 AS returning_pct
FROM a LEFT JOIN a p ON p.customer_id = a.customer_id AND p.month_start = CAST(a.month_start - INTERVAL 1 MONTH AS DATE)
GROUP BY a.month_start ORDER BY a.month_start"""
