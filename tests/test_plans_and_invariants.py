"""Physical plan shape and cross-query invariants."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from comparing import bag
from ovenstat import jobs
from ovenstat.operators.cleaning import clean_order_lines
from ovenstat.plans import ingredients, orders, pricing
from ovenstat.sources.raw import RawTables


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def t(spark, sf01):
    return RawTables(spark, sf01)


def test_cleaning_is_one_projection(t):
    for df in (t.lines, t.runs):
        p = plan(df)
        assert "Exchange" not in p and "BatchEvalPython" not in p and "ArrowEvalPython" not in p


def test_filters_and_columns_reach_the_scan(t):
    assert "ReadSchema: struct<order_id:bigint>" in plan(orders.pizzas_ordered(t.lines))
    p = plan(orders.successful_orders_by_runner(t.runs))
    assert "ReadSchema: struct<runner_id:bigint,pickup_time:string>" in p


@pytest.mark.parametrize("name", [n for n in dir(jobs) if not n.startswith("_") and callable(getattr(jobs, n))
                                  and n not in {"RawTables", "TableStore", "DataFrame", "SparkSession"}])
def test_no_cartesian_product_or_python_udf(spark, sf01, name):
    if name in {"load_raw_tables", "clean_order_lines", "clean_runs", "delivery_report", "invalid_runs", "upsert_run_updates"}:
        pytest.skip("writes a table")
    p = plan(getattr(jobs, name)(spark, sf01))
    for bad in ("CartesianProduct", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in p, name


def test_volume_counts_sum_to_pizzas(t):
    total = t.lines.where(F.col("pizza_id").isNotNull()).count()
    for df in (orders.volume_by_hour(t.lines), orders.volume_by_weekday(t.lines), orders.volume_by_weekday_hour(t.lines)):
        assert df.agg(F.sum("total_volume")).first()[0] == total


def test_changes_sum_to_picked_up_pairs(t):
    pairs = t.lines.join(t.runs.where(F.col("pickup_time").isNotNull()).select("order_id"), "order_id").count()
    c = orders.changes_by_customer(t.lines, t.runs).agg(F.sum("no_change") + F.sum("pizzas_changed")).first()[0]
    assert c == pairs


def test_extras_charge_is_the_difference(t):
    plain = pricing.revenue(t.lines, t.runs).first()["total_earned"]
    extra = pricing.revenue_with_extras(t.lines, t.runs).first()["total_earned"]
    n = t.lines.where(F.col("pizza_id").isin(1, 2)).join(
        t.runs.where(F.col("distance").isNotNull()).select("order_id"), "order_id"
    ).agg(F.sum(F.size("extra_ids"))).first()[0]
    assert extra - plain == n


def test_daily_and_monthly_views_add_up(t):
    daily = pricing.revenue_by_day(t.lines, t.runs).agg(F.sum("revenue")).first()[0]
    assert daily == pricing.revenue_with_extras(t.lines, t.runs).first()["total_earned"]
    monthly = pricing.net_profit_by_month(t.lines, t.runs).agg(F.sum("total_earned")).first()[0]
    assert monthly == pricing.net_profit(t.lines, t.runs).first()["total_earned"]


def test_list_operators_agree(spark, t):
    from ovenstat.operators.lists import split_list_recursive

    recursive = sorted(tuple(r) for r in split_list_recursive(t.pizza_recipes).collect())
    parsed = sorted(tuple(r) for r in ingredients.recipe_items(t.pizza_recipes).select("pizza_id", "topping_id").collect())
    assert recursive == parsed


def test_results_do_not_depend_on_partitioning(t):
    lines = clean_order_lines(t.customer_orders.repartition(17, "customer_id"))
    a = bag(pricing.customer_summary(lines, t.runs.repartition(3)).collect())
    b = bag(pricing.customer_summary(t.lines, t.runs).collect())
    assert a == b


def test_shuffles_at_scale(spark, t):
    """Without broadcasts (as for fact tables at scale) each input is shuffled once."""
    from ovenstat.plans import reports

    saved = {k: spark.conf.get(k) for k in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled")}
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        cases = [
            # lines, ratings, not-cancelled runs, measured runs; the final
            # grouping reuses the order_id partitioning.
            (reports.delivery_report(t.lines, t.runs, t.kept_ratings), 4),
            # runs reduced per order, lines for the join, then per customer; the
            # distinct (customer, order) step reuses the order_id partitioning.
            (pricing.customer_summary(t.lines, t.runs), 3),
            (orders.delivered_by_pizza(t.lines, t.runs), 3),
        ]
        for df, exchanges in cases:
            p = plan(df)
            assert p.count("Exchange hashpartitioning") == exchanges, p
            assert "CartesianProduct" not in p and "BroadcastNestedLoopJoin" not in p
    finally:
        for k, v in saved.items():
            spark.conf.set(k, v)
