"""Pricing: revenue, extras, runner pay, profit, daily and monthly views, customers.

Prices are parameters.  The house pizzas 1 and 2 cost ``meat_price`` and
``veg_price``; every element of a pizza's extra list adds ``extra_price``;
other menu items earn nothing.  Runners are paid ``rate_per_km`` per km of
every runs row with a distance, once per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ovenstat.functions.predicates import has_distance, not_cancelled
from ovenstat.functions.time import month_start
from ovenstat.operators.cleaning import CLEAN_LAYER_SQL
from ovenstat.plans.common import MONEY, line_run_pairs, money, run_counts_per_order

MEAT_PRICE = 12
VEG_PRICE = 10
EXTRA_PRICE = 1
RATE_PER_KM = 0.30


def menu_credit(meat_price=MEAT_PRICE, veg_price=VEG_PRICE, extra_price=None) -> Column:
    """What one delivered line earns: its menu price, plus extras when priced."""
    def price(p):
        base = money(p)
        if extra_price is None:
            return base
        return base + money(extra_price) * F.size("extra_ids")

    return (
        F.when(F.col("pizza_id") == 1, price(meat_price))
        .when(F.col("pizza_id") == 2, price(veg_price))
        .otherwise(money(0))
    )


def _revenue_row(pairs: DataFrame, meat_price, veg_price, extra_price) -> DataFrame:
    credit = menu_credit(meat_price, veg_price, extra_price)
    meat = F.sum(F.when(F.col("pizza_id") == 1, credit).otherwise(money(0))).cast(MONEY)
    veg = F.sum(F.when(F.col("pizza_id") == 2, credit).otherwise(money(0))).cast(MONEY)
    return pairs.agg(meat.alias("total_earned_meat"), veg.alias("total_earned_veg")).withColumn(
        "total_earned", (F.col("total_earned_meat") + F.col("total_earned_veg")).cast(MONEY)
    )


def revenue(lines: DataFrame, runs: DataFrame, meat_price=MEAT_PRICE, veg_price=VEG_PRICE) -> DataFrame:
    """Menu revenue of line-run pairs whose run has a distance; one row."""
    pairs = line_run_pairs(lines.select("order_id", "pizza_id"), runs, has_distance())
    return _revenue_row(pairs, meat_price, veg_price, None)


def revenue_with_extras(
    lines: DataFrame, runs: DataFrame, meat_price=MEAT_PRICE, veg_price=VEG_PRICE, extra_price=EXTRA_PRICE
) -> DataFrame:
    """Menu revenue plus ``extra_price`` per extra, credited to its pizza; one row."""
    pairs = line_run_pairs(lines.select("order_id", "pizza_id", "extra_ids"), runs, has_distance())
    return _revenue_row(pairs, meat_price, veg_price, extra_price)


def runner_pay_total(runs: DataFrame, rate_per_km=RATE_PER_KM) -> Column:
    """Scalar subquery: pay for every runs row with a distance, once per row."""
    return runs.where(has_distance()).select((money(rate_per_km) * F.sum("distance")).cast(MONEY)).scalar()


def net_profit(
    lines: DataFrame, runs: DataFrame, meat_price=MEAT_PRICE, veg_price=VEG_PRICE, rate_per_km=RATE_PER_KM
) -> DataFrame:
    """Revenue without extras minus runner pay (pay summed over runs alone)."""
    rev = revenue(lines, runs, meat_price, veg_price)
    return rev.withColumn("total_paid_to_runners", runner_pay_total(runs, rate_per_km)).withColumn(
        "remaining_amount", (F.col("total_earned") - F.col("total_paid_to_runners")).cast(MONEY)
    )


def net_profit_by_month(
    lines: DataFrame, runs: DataFrame, meat_price=MEAT_PRICE, veg_price=VEG_PRICE, rate_per_km=RATE_PER_KM
) -> DataFrame:
    """Revenue, pay and remainder per month of the run's pickup (NULL month included)."""
    pairs = line_run_pairs(lines.select("order_id", "pizza_id"), runs, has_distance(), ("pickup_time",))
    earned = pairs.groupBy(month_start("pickup_time").alias("month_start")).agg(
        F.sum(menu_credit(meat_price, veg_price)).cast(MONEY).alias("total_earned")
    )
    paid = runs.where(has_distance()).groupBy(month_start("pickup_time").alias("month_start")).agg(
        (money(rate_per_km) * F.sum("distance")).cast(MONEY).alias("total_paid_to_runners")
    )
    both = earned.alias("e").join(
        paid.alias("p"), F.col("e.month_start").eqNullSafe(F.col("p.month_start")), "full"
    )
    zero = money(0).cast(MONEY)
    e = F.coalesce("e.total_earned", zero)
    p = F.coalesce("p.total_paid_to_runners", zero)
    return both.select(
        F.coalesce("e.month_start", "p.month_start").alias("month_start"),
        e.alias("total_earned"),
        p.alias("total_paid_to_runners"),
        (e - p).cast(MONEY).alias("remaining_amount"),
    )


def revenue_by_day(
    lines: DataFrame, runs: DataFrame, meat_price=MEAT_PRICE, veg_price=VEG_PRICE, extra_price=EXTRA_PRICE
) -> DataFrame:
    """Delivered pairs and revenue with extras per calendar date of the order."""
    pairs = line_run_pairs(lines.select("order_id", "pizza_id", "extra_ids", "order_time"), runs, has_distance())
    return pairs.groupBy(F.to_date("order_time").alias("order_date")).agg(
        F.count(F.lit(1)).alias("pizzas"),
        F.sum(menu_credit(meat_price, veg_price, extra_price)).cast(MONEY).alias("revenue"),
    )


def _customer_pairs(lines: DataFrame, runs: DataFrame) -> DataFrame:
    """Lines with their order's count of not-cancelled runs and of runs with a distance."""
    counts = run_counts_per_order(runs, delivered_runs=not_cancelled(), paid_runs=has_distance())
    return lines.join(counts, "order_id", "left").fillna(0, ["delivered_runs", "paid_runs"])


def customer_summary(
    lines: DataFrame, runs: DataFrame, meat_price=MEAT_PRICE, veg_price=VEG_PRICE, extra_price=EXTRA_PRICE
) -> DataFrame:
    """Per customer: orders, pizzas, changed and delivered pizzas, spend, first and last order.

    Runs are reduced to one row per order first, so the join never multiplies
    lines and a single aggregation yields every column.
    """
    credit = menu_credit(meat_price, veg_price, extra_price)
    changed = (F.size("exclusion_ids") > 0) | (F.size("extra_ids") > 0)
    return _customer_pairs(lines, runs).groupBy("customer_id").agg(
        F.count_distinct("order_id").alias("orders"),
        F.count(F.lit(1)).alias("pizzas"),
        F.count_if(changed).alias("changed_pizzas"),
        F.sum("delivered_runs").cast("bigint").alias("delivered_pizzas"),
        F.sum(credit * F.col("paid_runs")).cast(MONEY).alias("spend"),
        F.min("order_time").alias("first_order"),
        F.max("order_time").alias("last_order"),
    )


def top_customers_by_spend(
    lines: DataFrame, runs: DataFrame, k: int = 10,
    meat_price=MEAT_PRICE, veg_price=VEG_PRICE, extra_price=EXTRA_PRICE,
) -> DataFrame:
    """The ``k`` customers with the highest spend (ties to the lower id), ranked."""
    credit = menu_credit(meat_price, veg_price, extra_price)
    spend = (
        _customer_pairs(lines.where(F.col("customer_id").isNotNull()), runs)
        .groupBy("customer_id")
        .agg(
            F.sum(credit * F.col("paid_runs")).cast(MONEY).alias("spend"),
            F.sum("paid_runs").cast("bigint").alias("pizzas"),
        )
        .where(F.col("spend") > 0)
    )
    top = spend.orderBy(F.col("spend").desc(), F.col("customer_id").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("spend").desc(), F.col("customer_id").asc()))
    return top.select(rank.cast("int").alias("spend_rank"), "customer_id", "spend", "pizzas")


# DuckDB cross-checks.
_CREDIT = "CASE WHEN pizza_id = 1 THEN 12 WHEN pizza_id = 2 THEN 10 ELSE 0 END"
_CREDIT_X = "CASE WHEN pizza_id = 1 THEN 12 + len(extra_ids) WHEN pizza_id = 2 THEN 10 + len(extra_ids) ELSE 0 END"
_PAIRS = "lines l JOIN runs r USING (order_id) WHERE r.distance IS NOT NULL"
REVENUE_SQL = f"""{CLEAN_LAYER_SQL},
s AS (SELECT CAST(sum(CASE WHEN pizza_id = 1 THEN 12 ELSE 0 END) AS DECIMAL(20,2)) AS m,
             CAST(sum(CASE WHEN pizza_id = 2 THEN 10 ELSE 0 END) AS DECIMAL(20,2)) AS v FROM {_PAIRS})
SELECT m AS total_earned_meat, v AS total_earned_veg, CAST(m + v AS DECIMAL(20,2)) AS total_earned FROM s"""
REVENUE_WITH_EXTRAS_SQL = f"""{CLEAN_LAYER_SQL},
s AS (SELECT CAST(sum(CASE WHEN pizza_id = 1 THEN 12 + len(extra_ids) ELSE 0 END) AS DECIMAL(20,2)) AS m,
             CAST(sum(CASE WHEN pizza_id = 2 THEN 10 + len(extra_ids) ELSE 0 END) AS DECIMAL(20,2)) AS v FROM {_PAIRS})
SELECT m AS total_earned_meat, v AS total_earned_veg, CAST(m + v AS DECIMAL(20,2)) AS total_earned FROM s"""
NET_PROFIT_SQL = f"""{CLEAN_LAYER_SQL},
s AS (SELECT CAST(sum(CASE WHEN pizza_id = 1 THEN 12 ELSE 0 END) AS DECIMAL(20,2)) AS m,
             CAST(sum(CASE WHEN pizza_id = 2 THEN 10 ELSE 0 END) AS DECIMAL(20,2)) AS v FROM {_PAIRS}),
p AS (SELECT CAST(0.30 * sum(distance) AS DECIMAL(20,2)) AS paid FROM runs WHERE distance IS NOT NULL)
SELECT m AS total_earned_meat, v AS total_earned_veg, CAST(m + v AS DECIMAL(20,2)) AS total_earned,
       paid AS total_paid_to_runners, CAST(m + v - paid AS DECIMAL(20,2)) AS remaining_amount FROM s, p"""
NET_PROFIT_BY_MONTH_SQL = f"""{CLEAN_LAYER_SQL},
e AS (SELECT date_trunc('month', r.pickup_time)::DATE AS month_start, CAST(sum({_CREDIT}) AS DECIMAL(20,2)) AS earned
      FROM {_PAIRS} GROUP BY 1),
p AS (SELECT date_trunc('month', pickup_time)::DATE AS month_start, CAST(0.30 * sum(distance) AS DECIMAL(20,2)) AS paid
      FROM runs WHERE distance IS NOT NULL GROUP BY 1)
SELECT coalesce(e.month_start, p.month_start) AS month_start,
       coalesce(e.earned, 0)::DECIMAL(20,2) AS total_earned, coalesce(p.paid, 0)::DECIMAL(20,2) AS total_paid_to_runners,
       CAST(coalesce(e.earned, 0) - coalesce(p.paid, 0) AS DECIMAL(20,2)) AS remaining_amount
FROM e FULL JOIN p ON e.month_start IS NOT DISTINCT FROM p.month_start"""
REVENUE_BY_DAY_SQL = f"""{CLEAN_LAYER_SQL}
SELECT CAST(l.order_time AS DATE) AS order_date, count(*) AS pizzas, CAST(sum({_CREDIT_X}) AS DECIMAL(20,2)) AS revenue
FROM {_PAIRS} GROUP BY 1"""
_CUSTOMER_BODY = f"""
c AS (SELECT order_id, count(*) FILTER (WHERE cancellation = '') AS nc, count(distance) AS nd FROM runs GROUP BY order_id),
lc AS (SELECT l.*, coalesce(c.nc, 0) AS nc, coalesce(c.nd, 0) AS nd FROM lines l LEFT JOIN c USING (order_id))"""
CUSTOMER_SUMMARY_SQL = f"""{CLEAN_LAYER_SQL}, {_CUSTOMER_BODY}
SELECT customer_id, count(DISTINCT order_id) AS orders, count(*) AS pizzas,
       count(*) FILTER (WHERE len(exclusion_ids) > 0 OR len(extra_ids) > 0) AS changed_pizzas,
       CAST(sum(nc) AS BIGINT) AS delivered_pizzas, CAST(sum(({_CREDIT_X}) * nd) AS DECIMAL(20,2)) AS spend,
       min(order_time) AS first_order, max(order_time) AS last_order
FROM lc GROUP BY customer_id"""
TOP_CUSTOMERS_BY_SPEND_SQL = f"""{CLEAN_LAYER_SQL}, {_CUSTOMER_BODY},
s AS (SELECT customer_id, CAST(sum(({_CREDIT_X}) * nd) AS DECIMAL(20,2)) AS spend, CAST(sum(nd) AS BIGINT) AS pizzas
      FROM lc WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING sum(({_CREDIT_X}) * nd) > 0)
SELECT CAST(row_number() OVER (ORDER BY spend DESC, customer_id) AS INTEGER) AS spend_rank, customer_id, spend, pizzas
FROM s ORDER BY spend DESC, customer_id LIMIT 10"""
