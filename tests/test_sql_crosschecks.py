"""Every query with an independent DuckDB formulation matches it on the sf0.01 tables."""

from __future__ import annotations

import pytest

from comparing import assert_matches_sql
from ovenstat import jobs
from ovenstat.operators import cleaning, history, lists, quality, ratings
from ovenstat.plans import customers, fairness, fleet, ingredients, kitchen, orders, payroll, pricing, releases, reports, runners
from ovenstat.sources import loading
from ovenstat.streaming import alerts
from ovenstat.streaming import lines as stream_lines
from ovenstat.streaming import ratings as stream_ratings
from ovenstat.streaming import runs as stream_runs

CASES = [
    ("pizzas_ordered", jobs.pizzas_ordered, orders.PIZZAS_ORDERED_SQL),
    ("unique_orders", jobs.unique_orders, orders.UNIQUE_ORDERS_SQL),
    ("successful_orders_by_runner", jobs.successful_orders_by_runner, orders.SUCCESSFUL_ORDERS_BY_RUNNER_SQL),
    ("successful_orders_total", jobs.successful_orders_total, orders.SUCCESSFUL_ORDERS_TOTAL_SQL),
    ("delivered_by_pizza", jobs.delivered_by_pizza, orders.DELIVERED_BY_PIZZA_SQL),
    ("pizzas_by_customer", jobs.pizzas_by_customer, orders.PIZZAS_BY_CUSTOMER_SQL),
    ("largest_delivered_order", jobs.largest_delivered_order, orders.LARGEST_DELIVERED_ORDER_SQL),
    ("changes_by_customer", jobs.changes_by_customer, orders.CHANGES_BY_CUSTOMER_SQL),
    ("both_changes_by_customer", jobs.both_changes_by_customer, orders.BOTH_CHANGES_BY_CUSTOMER_SQL),
    ("volume_by_hour", jobs.volume_by_hour, orders.VOLUME_BY_HOUR_SQL),
    ("volume_by_weekday", jobs.volume_by_weekday, orders.VOLUME_BY_WEEKDAY_SQL),
    ("volume_by_weekday_hour", jobs.volume_by_weekday_hour, orders.VOLUME_BY_WEEKDAY_HOUR_SQL),
    ("signups_by_week", jobs.signups_by_week, runners.SIGNUPS_BY_WEEK_SQL),
    ("weekly_runner_activity", jobs.weekly_runner_activity, runners.WEEKLY_RUNNER_ACTIVITY_SQL),
    ("pickup_time_by_runner", jobs.pickup_time_by_runner, runners.PICKUP_TIME_BY_RUNNER_SQL),
    ("pickup_time_by_runner_per_order", jobs.pickup_time_by_runner_per_order, runners.PICKUP_TIME_BY_RUNNER_PER_ORDER_SQL),
    ("prep_time_by_order", jobs.prep_time_by_order, runners.PREP_TIME_BY_ORDER_SQL),
    ("prep_time_by_size", jobs.prep_time_by_size, runners.PREP_TIME_BY_SIZE_SQL),
    ("prep_time_size_correlation", jobs.prep_time_size_correlation, runners.PREP_TIME_SIZE_CORRELATION_SQL),
    ("prep_time_trend", jobs.prep_time_trend, runners.PREP_TIME_TREND_SQL),
    ("distance_by_customer", jobs.distance_by_customer, runners.DISTANCE_BY_CUSTOMER_SQL),
    ("distance_by_customer_per_order", jobs.distance_by_customer_per_order, runners.DISTANCE_BY_CUSTOMER_PER_ORDER_SQL),
    ("delivery_time_range", jobs.delivery_time_range, runners.DELIVERY_TIME_RANGE_SQL),
    ("speed_by_delivery", jobs.speed_by_delivery, runners.SPEED_BY_DELIVERY_SQL),
    ("success_rate_by_runner", jobs.success_rate_by_runner, runners.SUCCESS_RATE_BY_RUNNER_SQL),
    ("cancellation_by_reason", jobs.cancellation_by_reason, runners.CANCELLATION_BY_REASON_SQL),
    ("runner_pay_by_runner", jobs.runner_pay_by_runner, runners.RUNNER_PAY_BY_RUNNER_SQL),
    ("average_rating_by_runner", jobs.average_rating_by_runner, runners.AVERAGE_RATING_BY_RUNNER_SQL),
    ("runner_scorecard", jobs.runner_scorecard, runners.RUNNER_SCORECARD_SQL),
    ("standard_ingredients", jobs.standard_ingredients, ingredients.STANDARD_INGREDIENTS_SQL),
    ("extras_frequency", jobs.extras_frequency, ingredients.EXTRAS_FREQUENCY_SQL),
    ("exclusions_frequency", jobs.exclusions_frequency, ingredients.EXCLUSIONS_FREQUENCY_SQL),
    ("order_item_labels", jobs.order_item_labels, ingredients.ORDER_ITEM_LABELS_SQL),
    ("ingredient_usage", jobs.ingredient_usage, ingredients.INGREDIENT_USAGE_SQL),
    ("explode_id_list", jobs.explode_id_list, lists.EXPLODE_ID_LIST_SQL),
    ("split_list_recursive", jobs.split_list_recursive, lists.SPLIT_LIST_RECURSIVE_SQL),
    ("split_list_by_ordinal", jobs.split_list_by_ordinal, lists.SPLIT_LIST_BY_ORDINAL_SQL),
    ("concat_lists", jobs.concat_lists, lists.CONCAT_LISTS_SQL),
    ("normalize_unit_labels", jobs.normalize_unit_labels, cleaning.NORMALIZE_UNIT_LABELS_SQL),
    ("revenue", jobs.revenue, pricing.REVENUE_SQL),
    ("revenue_with_extras", jobs.revenue_with_extras, pricing.REVENUE_WITH_EXTRAS_SQL),
    ("net_profit", jobs.net_profit, pricing.NET_PROFIT_SQL),
    ("net_profit_by_month", jobs.net_profit_by_month, pricing.NET_PROFIT_BY_MONTH_SQL),
    ("revenue_by_day", jobs.revenue_by_day, pricing.REVENUE_BY_DAY_SQL),
    ("customer_summary", jobs.customer_summary, pricing.CUSTOMER_SUMMARY_SQL),
    ("top_customers_by_spend", jobs.top_customers_by_spend, pricing.TOP_CUSTOMERS_BY_SPEND_SQL),
    ("validate_raw_tables", jobs.validate_raw_tables, quality.VALIDATE_RAW_TABLES_SQL),
    ("duplicate_runs", jobs.duplicate_runs, quality.DUPLICATE_RUNS_SQL),
    ("unmatched_orders", jobs.unmatched_orders, quality.UNMATCHED_ORDERS_SQL),
    ("invalid_runs", jobs.invalid_runs, cleaning.INVALID_RUNS_SQL),
    ("clean_order_lines", jobs.clean_order_lines, cleaning.CLEAN_ORDER_LINES_SQL),
    ("clean_runs", jobs.clean_runs, cleaning.CLEAN_RUNS_TABLE_SQL),
    ("delivery_report", jobs.delivery_report, reports.DELIVERY_REPORT_SQL),
    ("upsert_run_updates", jobs.upsert_run_updates, stream_runs.UPSERT_RUN_UPDATES_SQL),
    ("order_status_snapshot", jobs.order_status_snapshot, reports.ORDER_STATUS_SNAPSHOT_SQL),
    ("load_raw_tables", jobs.load_raw_tables, loading.LOAD_RAW_TABLES_SQL),
    ("record_ratings", stream_ratings.record_ratings, ratings.RECORD_RATINGS_SQL),
    ("stream_clean_order_lines", stream_lines.stream_clean_order_lines, cleaning.CLEAN_ORDER_LINES_SQL),
    ("stream_volume_by_hour", stream_lines.stream_volume_by_hour, orders.VOLUME_BY_HOUR_SQL),
    ("stream_hourly_windows", stream_lines.stream_hourly_windows, stream_lines.STREAM_HOURLY_WINDOWS_SQL),
    ("stream_revenue_by_day", stream_lines.stream_revenue_by_day, pricing.REVENUE_BY_DAY_SQL),
    ("stream_upsert_runs", stream_runs.stream_upsert_runs, stream_runs.UPSERT_RUN_UPDATES_SQL),
    ("stream_runner_success_rate", stream_runs.stream_runner_success_rate, stream_runs.STREAM_RUNNER_SUCCESS_RATE_SQL),
    ("repeat_customer_rate", jobs.repeat_customer_rate, orders.REPEAT_CUSTOMER_RATE_SQL),
    ("courier_idle_time", jobs.courier_idle_time, runners.COURIER_IDLE_TIME_SQL),
    ("stream_late_pickups", alerts.stream_late_pickups, alerts.LATE_PICKUPS_SQL),
    ("fleet_peak_by_day", jobs.fleet_peak_by_day, fleet.FLEET_PEAK_BY_DAY_SQL),
    ("run_version_history", jobs.run_version_history, history.RUN_VERSION_HISTORY_SQL),
    ("menu_affinity", jobs.menu_affinity, kitchen.MENU_AFFINITY_SQL),
    ("kitchen_tickets", jobs.kitchen_tickets, kitchen.KITCHEN_TICKETS_SQL),
    ("customer_retention_cohorts", jobs.customer_retention_cohorts, customers.CUSTOMER_RETENTION_COHORTS_SQL),
    ("publish_delivery_tables", jobs.publish_delivery_tables, releases.PUBLISH_DELIVERY_TABLES_SQL),
    ("weekly_payroll", jobs.weekly_payroll, payroll.WEEKLY_PAYROLL_SQL),
    ("fair_runner_ratings", jobs.fair_runner_ratings, fairness.FAIR_RUNNER_RATINGS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, duck, sf01, name, job, sql):
    assert_matches_sql(job(spark, sf01), duck, sql)
