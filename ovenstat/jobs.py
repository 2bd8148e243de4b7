"""Entry points that run one analysis over a folder of raw exports.

Each function takes a SparkSession and the folder holding the raw
``<table>.parquet`` files, reads them with their declared schemas, cleans
them and returns the analysis as a DataFrame.  Jobs that persist results
write them to the dataset's :class:`~ovenstat.sources.store.TableStore` and
return what they stored, read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ovenstat import session
from ovenstat.operators import cleaning, history, lists, merge, quality
from ovenstat.plans import (
    customers,
    fairness,
    fleet,
    forecast,
    ingredients,
    kitchen,
    orders,
    payroll,
    pricing,
    releases,
    reports,
    runners,
)
from ovenstat.sources.raw import RawTables
from ovenstat.sources.store import TableStore


def _t(spark: SparkSession, data_dir: str) -> RawTables:
    return RawTables(spark, data_dir)


# Order volume -------------------------------------------------------------

def pizzas_ordered(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders.pizzas_ordered(_t(spark, data_dir).lines)


def unique_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders.unique_orders(_t(spark, data_dir).lines)


def approx_unique_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders.approx_unique_orders(_t(spark, data_dir).lines)


def approx_unique_customers_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders.approx_unique_customers_by_month(_t(spark, data_dir).lines)


def successful_orders_by_runner(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders.successful_orders_by_runner(_t(spark, data_dir).runs)


def successful_orders_total(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders.successful_orders_total(_t(spark, data_dir).runs)


def delivered_by_pizza(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return orders.delivered_by_pizza(t.lines, t.runs)


def pizzas_by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return orders.pizzas_by_customer(t.lines, t.pizza_names)


def largest_delivered_order(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return orders.largest_delivered_order(t.lines, t.runs)


def changes_by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return orders.changes_by_customer(t.lines, t.runs)


def both_changes_by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return orders.both_changes_by_customer(t.lines, t.runs)


def volume_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders.volume_by_hour(_t(spark, data_dir).lines)


def volume_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders.volume_by_weekday(_t(spark, data_dir).lines)


def volume_by_weekday_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders.volume_by_weekday_hour(_t(spark, data_dir).lines)


def repeat_customer_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders.repeat_customer_rate(_t(spark, data_dir).lines)


# Couriers and customers ---------------------------------------------------

def courier_idle_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return runners.courier_idle_time(_t(spark, data_dir).runs)


def order_lead_time_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return runners.order_lead_time_by_hour(t.lines, t.runs)


def signups_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    return runners.signups_by_week(_t(spark, data_dir).runners)


def weekly_runner_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return runners.weekly_runner_activity(_t(spark, data_dir).runs)


def pickup_time_by_runner(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return runners.pickup_time_by_runner(t.lines, t.runs)


def pickup_time_by_runner_per_order(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return runners.pickup_time_by_runner_per_order(t.lines, t.runs)


def prep_time_by_order(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return runners.prep_time_by_order(t.lines, t.runs)


def prep_time_by_size(spark: SparkSession, data_dir: str) -> DataFrame:
    return runners.prep_time_by_size(prep_time_by_order(spark, data_dir))


def prep_time_size_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    return runners.prep_time_size_correlation(prep_time_by_order(spark, data_dir))


def prep_time_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return runners.prep_time_trend(prep_time_by_order(spark, data_dir))


def distance_by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return runners.distance_by_customer(t.lines, t.runs)


def distance_by_customer_per_order(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return runners.distance_by_customer_per_order(t.lines, t.runs)


def delivery_time_range(spark: SparkSession, data_dir: str) -> DataFrame:
    return runners.delivery_time_range(_t(spark, data_dir).runs)


def speed_by_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    return runners.speed_by_delivery(_t(spark, data_dir).runs)


def success_rate_by_runner(spark: SparkSession, data_dir: str) -> DataFrame:
    return runners.success_rate_by_runner(_t(spark, data_dir).runs)


def cancellation_by_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    return runners.cancellation_by_reason(_t(spark, data_dir).runs)


def runner_pay_by_runner(spark: SparkSession, data_dir: str) -> DataFrame:
    return runners.runner_pay_by_runner(_t(spark, data_dir).runs)


def duration_quantiles_by_runner(spark: SparkSession, data_dir: str) -> DataFrame:
    return runners.duration_quantiles_by_runner(_t(spark, data_dir).runs)


def average_rating_by_runner(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return runners.average_rating_by_runner(t.kept_ratings, t.runs)


def runner_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return runners.runner_scorecard(t.runners, t.runs, t.kept_ratings)


# Ingredients --------------------------------------------------------------

def standard_ingredients(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return ingredients.standard_ingredients(t.pizza_recipes, t.pizza_toppings, t.pizza_names)


def extras_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return ingredients.extras_frequency(t.lines, t.pizza_toppings)


def exclusions_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return ingredients.exclusions_frequency(t.lines, t.pizza_toppings)


def order_item_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return ingredients.order_item_labels(t.lines, t.pizza_names, t.pizza_toppings)


def ingredient_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return ingredients.ingredient_usage(t.lines, t.runs, t.pizza_recipes, t.pizza_toppings)


# Lists ----------------------------------------------------------------------

def explode_id_list(spark: SparkSession, data_dir: str) -> DataFrame:
    return lists.explode_id_list(_t(spark, data_dir).customer_orders, "extras")


def split_list_recursive(spark: SparkSession, data_dir: str) -> DataFrame:
    return lists.split_list_recursive(_t(spark, data_dir).pizza_recipes)


def split_list_by_ordinal(spark: SparkSession, data_dir: str) -> DataFrame:
    return lists.split_list_by_ordinal(_t(spark, data_dir).customer_orders, "exclusions")


def concat_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    return lists.concat_lists(_t(spark, data_dir).customer_orders, "extras")


def normalize_unit_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.normalize_unit_labels(_t(spark, data_dir).runner_orders)


# Pricing --------------------------------------------------------------------

def revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return pricing.revenue(t.lines, t.runs)


def revenue_with_extras(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return pricing.revenue_with_extras(t.lines, t.runs)


def net_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return pricing.net_profit(t.lines, t.runs)


def net_profit_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return pricing.net_profit_by_month(t.lines, t.runs)


def revenue_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return pricing.revenue_by_day(t.lines, t.runs)


def customer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return pricing.customer_summary(t.lines, t.runs)


def top_customers_by_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return pricing.top_customers_by_spend(t.lines, t.runs)


# Quality ----------------------------------------------------------------------

def validate_raw_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return quality.validate_raw_tables(
        t.customer_orders, t.runner_orders, t.ratings, t.runners, t.pizza_names, t.pizza_toppings
    )


def duplicate_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_runs(_t(spark, data_dir).runner_orders)


def unmatched_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return quality.unmatched_orders(t.customer_orders, t.runner_orders)


def invalid_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store unreadable runs rows as the ``runs_quarantine`` table."""
    store = TableStore.for_dataset(spark, data_dir)
    return store.replace(cleaning.invalid_runs(_t(spark, data_dir).runner_orders), "runs_quarantine")


# Stored clean layer and reports ----------------------------------------------

def clean_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the clean ``lines`` table, replacing earlier contents."""
    store = TableStore.for_dataset(spark, data_dir)
    return store.replace(_t(spark, data_dir).lines, "lines")


def clean_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the clean ``runs`` table, replacing earlier contents."""
    store = TableStore.for_dataset(spark, data_dir)
    return store.replace(_t(spark, data_dir).runs, "runs")


def delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the delivery report table, replacing earlier contents."""
    t = _t(spark, data_dir)
    store = TableStore.for_dataset(spark, data_dir)
    return store.replace(reports.delivery_report(t.lines, t.runs, t.kept_ratings), "delivery_report")


def upsert_run_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the runs with the whole change feed applied, replacing earlier contents."""
    t = _t(spark, data_dir)
    store = TableStore.for_dataset(spark, data_dir)
    return store.replace(merge.merge_run_updates(t.runner_orders, t.run_updates), "merged_runs")


def order_status_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    merged = merge.merge_run_updates(t.runner_orders, t.run_updates)
    return reports.order_status_snapshot(t.lines, merged)


def load_raw_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the eight raw tables as read, replacing earlier contents; report row counts."""
    from ovenstat.sources.loading import load_raw_tables as load

    return load(spark, data_dir, TableStore.for_dataset(spark, data_dir))


# Planning and history -----------------------------------------------------------

def fleet_peak_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return fleet.fleet_peak_by_day(_t(spark, data_dir).runs)


def run_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store every version of every run with its time of validity, replacing earlier contents."""
    t = _t(spark, data_dir)
    store = TableStore.for_dataset(spark, data_dir)
    return store.replace(history.run_version_history(t.runner_orders, t.run_updates), "run_history")


def weekly_payroll(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the runners' weekly pay statements, replacing earlier contents."""
    t = _t(spark, data_dir)
    store = TableStore.for_dataset(spark, data_dir)
    versions = history.run_version_history(t.runner_orders, t.run_updates)
    return store.replace(payroll.weekly_payroll(versions), "pay_statements")


def topping_demand_forecast(spark: SparkSession, data_dir: str, start: dt.date | None = None) -> DataFrame:
    """Store each topping's expected use in the four weeks from ``start``, replacing earlier contents."""
    t = _t(spark, data_dir)
    store = TableStore.for_dataset(spark, data_dir)
    start = start or forecast.default_start(t.lines)
    weekly = store.replace(forecast.use_by_week(t.lines, t.runs, t.pizza_recipes, t.pizza_toppings, start), "topping_use_by_week")
    return store.replace(forecast.topping_demand_forecast(weekly, t.pizza_toppings, start), "topping_demand_forecast")


def kitchen_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return kitchen.kitchen_tickets(t.lines, t.pizza_recipes, t.pizza_toppings)


def menu_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return kitchen.menu_affinity(t.lines, t.pizza_names)


def customer_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.customer_retention_cohorts(_t(spark, data_dir).lines)


def customer_segments(spark: SparkSession, data_dir: str, k: int = customers.SEGMENTS) -> DataFrame:
    """Segments over the customers' stored behaviour, which the clustering reads many times."""
    t = _t(spark, data_dir)
    store = TableStore.for_dataset(spark, data_dir)
    behaviour = customers.customer_behaviour(pricing.customer_summary(t.lines, t.runs), t.lines)
    with session.shuffles_for(spark, t.lines.count()):
        behaviour = store.replace(behaviour, "customer_behaviour")
    return customers.customer_segments(behaviour, k)


def customer_return_chance(
    spark: SparkSession, data_dir: str, start: dt.date | None = None, days: int = customers.RETURN_DAYS
) -> DataFrame:
    lines = _t(spark, data_dir).lines
    return customers.customer_return_chance(lines, start or customers.return_start(lines, days), days)


def fair_runner_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return fairness.fair_runner_ratings(fairness.rated_deliveries(t.lines, t.runs, t.kept_ratings))


def publish_delivery_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Release the clean tables and the delivery report together; report row counts."""
    return releases.publish_delivery_tables(_t(spark, data_dir), TableStore.for_dataset(spark, data_dir))
