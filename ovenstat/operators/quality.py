"""Data-quality checks on the raw exports.

Each check counts failing rows; none drops or changes data.  Problem rows are
reported so they can be fixed at the source or set aside.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ovenstat.functions.lists import has_junk_token, parse_id_list
from ovenstat.functions.measures import parse_pickup_time
from ovenstat.operators.cleaning import bad_value_reason, clean_runs
from ovenstat.operators.ratings import classify_ratings

RUN_TEXT_COLUMNS = ("order_id", "runner_id", "pickup_time", "distance", "duration", "cancellation")


def duplicate_runs(runner_orders: DataFrame) -> DataFrame:
    """Orders with two or more runs rows: ``copies`` and distinct ``versions``.

    Two aggregation passes, both combined map-side: identical rows first
    (NULLs compare equal in grouping), then per order.
    """
    identical = runner_orders.groupBy(*RUN_TEXT_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    per_order = identical.groupBy("order_id").agg(
        F.sum("n").cast("bigint").alias("copies"), F.count(F.lit(1)).alias("versions")
    )
    return per_order.where(F.col("copies") >= 2)


def unmatched_orders(customer_orders: DataFrame, runner_orders: DataFrame) -> DataFrame:
    """Orders that occur only among the lines (``no_run``) or only among the runs (``no_lines``).

    One aggregation over the union of both id columns, instead of a full outer
    join of two distinct sets.
    """
    ids = customer_orders.select("order_id", F.lit(1).alias("in_lines"), F.lit(0).alias("in_runs")).unionByName(
        runner_orders.select("order_id", F.lit(0).alias("in_lines"), F.lit(1).alias("in_runs"))
    )
    seen = ids.groupBy("order_id").agg(F.max("in_lines").alias("l"), F.max("in_runs").alias("r"))
    return seen.where(F.col("l") != F.col("r")).select(
        "order_id", F.when(F.col("l") == 1, F.lit("no_run")).otherwise(F.lit("no_lines")).alias("side")
    )


def _as_rows(counts: DataFrame) -> DataFrame:
    """One row of named counts as (check_name, failing_rows) rows; no rows to count is 0."""
    stacked = ", ".join(f"'{name}', coalesce(`{name}`, 0L)" for name in counts.columns)
    return counts.selectExpr(f"stack({len(counts.columns)}, {stacked}) AS (check_name, failing_rows)")


def _count_failures(df: DataFrame, checks: dict[str, F.Column]) -> DataFrame:
    """One pass over ``df`` counting the rows that fail each named check."""
    return _as_rows(df.agg(*[F.count_if(cond).alias(name) for name, cond in checks.items()]))


def validate_raw_tables(
    customer_orders: DataFrame,
    runner_orders: DataFrame,
    ratings: DataFrame,
    runners: DataFrame,
    pizza_names: DataFrame,
    pizza_toppings: DataFrame,
) -> DataFrame:
    """One row per check with the number of failing rows (0 when none fail).

    Rows are counted per order and per runner before they meet other tables, so
    a busy runner's runs are one row in the join. Only pickups are compared with
    their order's time run by run.
    """
    known_toppings = pizza_toppings.select(F.collect_set("topping_id").alias("ids")).scalar()
    menu = pizza_names.select(F.collect_set("pizza_id").alias("ids")).scalar()
    lines = customer_orders.withColumns({"_known": known_toppings, "_menu": menu})
    line_checks = _count_failures(lines, {
        "lines_unknown_pizza": ~F.coalesce(F.array_contains("_menu", F.col("pizza_id")), F.lit(False)),
        "lines_junk_token": has_junk_token("exclusions") | has_junk_token("extras"),
        "lines_unknown_topping": F.exists(
            F.concat(parse_id_list("exclusions"), parse_id_list("extras")),
            lambda i: ~F.array_contains(F.col("_known"), i.cast("bigint")),
        ),
    })

    orders = customer_orders.groupBy("order_id").agg(F.min("order_time").alias("_first_time"), F.count(F.lit(1)).alias("_lines"))
    run_orders = runner_orders.groupBy("order_id").agg(F.count(F.lit(1)).alias("_runs"))
    order_checks = _as_rows(orders.join(run_orders, "order_id", "full").agg(
        F.sum(F.when(F.col("_runs").isNull(), F.col("_lines"))).alias("lines_without_run"),
        F.sum(F.when(F.col("order_id").isNotNull() & (F.col("_runs") > 1), F.col("_runs"))).alias("runs_repeated_order"),
    ))
    runner_checks = _as_rows(
        runner_orders.groupBy("runner_id").agg(F.count(F.lit(1)).alias("_runs"))
        .join(runners, "runner_id", "left_anti")
        .agg(F.sum("_runs").alias("runs_unknown_runner"))
    )
    run_rows = runner_orders.select("order_id", bad_value_reason().alias("_bad"), parse_pickup_time("pickup_time").alias("_pickup"))
    run_checks = _count_failures(run_rows.join(orders, "order_id", "left"), {
        "runs_bad_value": F.col("_bad").isNotNull(),
        "runs_pickup_not_after_order": F.col("_pickup") <= F.col("_first_time"),
    })
    rejected = classify_ratings(ratings, clean_runs(runner_orders))
    rating_checks = _count_failures(rejected, {"ratings_rejected": F.col("reason").isNotNull()})
    return reduce(DataFrame.unionByName, [line_checks, order_checks, runner_checks, run_checks, rating_checks])


# DuckDB cross-checks.
DUPLICATE_RUNS_SQL = """
SELECT order_id, count(*) AS copies,
       count(DISTINCT (runner_id, pickup_time, distance, duration, cancellation)) AS versions
FROM runner_orders GROUP BY order_id HAVING count(*) >= 2"""
UNMATCHED_ORDERS_SQL = """
SELECT coalesce(l.order_id, r.order_id) AS order_id, CASE WHEN r.order_id IS NULL THEN 'no_run' ELSE 'no_lines' END AS side
FROM (SELECT DISTINCT order_id FROM customer_orders) l
FULL JOIN (SELECT DISTINCT order_id FROM runner_orders) r USING (order_id)
WHERE l.order_id IS NULL OR r.order_id IS NULL"""


def _validate_sql() -> str:
    from ovenstat.functions.lists import PARSE_ID_LIST_SQL
    from ovenstat.operators.cleaning import CLEAN_LAYER_SQL, INVALID_RUNS_SQL

    junk = (
        "len(list_filter(string_split({c}, ','), lambda t: trim(t, ' ' || chr(9)) <> '' AND "
        "NOT regexp_full_match(trim(t, ' ' || chr(9)), '0*[1-9][0-9]*'))) > 0"
    )
    ids = f"list_concat({PARSE_ID_LIST_SQL.format(col='exclusions')}, {PARSE_ID_LIST_SQL.format(col='extras')})"
    return f"""{CLEAN_LAYER_SQL},
known AS (SELECT list(topping_id) AS k FROM pizza_toppings),
first_time AS (SELECT order_id, min(order_time) AS t FROM customer_orders GROUP BY order_id),
invalid AS ({INVALID_RUNS_SQL})
SELECT 'lines_unknown_pizza' AS check_name, (SELECT count(*) FROM customer_orders c WHERE pizza_id IS NULL OR pizza_id NOT IN (SELECT pizza_id FROM pizza_names)) AS failing_rows
UNION ALL SELECT 'lines_junk_token', (SELECT count(*) FROM customer_orders WHERE coalesce({junk.format(c='exclusions')}, false) OR coalesce({junk.format(c='extras')}, false))
UNION ALL SELECT 'lines_unknown_topping', (SELECT count(*) FROM customer_orders, known WHERE len(list_filter({ids}, lambda i: NOT list_contains(k, i))) > 0)
UNION ALL SELECT 'lines_without_run', (SELECT count(*) FROM customer_orders WHERE order_id NOT IN (SELECT order_id FROM runner_orders))
UNION ALL SELECT 'runs_repeated_order', (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM runner_orders GROUP BY order_id HAVING count(*) > 1))
UNION ALL SELECT 'runs_bad_value', (SELECT count(*) FROM invalid)
UNION ALL SELECT 'runs_unknown_runner', (SELECT count(*) FROM runner_orders WHERE runner_id NOT IN (SELECT runner_id FROM runners))
UNION ALL SELECT 'runs_pickup_not_after_order', (SELECT count(*) FROM runs r JOIN first_time f USING (order_id) WHERE r.pickup_time <= f.t)
UNION ALL SELECT 'ratings_rejected', (SELECT count(*) FROM ratings r WHERE NOT (coalesce(rating BETWEEN 1 AND 5, false)
          AND EXISTS (SELECT 1 FROM runs u WHERE u.order_id = r.order_id AND u.cancellation = '')))"""


VALIDATE_RAW_TABLES_SQL = _validate_sql()
