"""The whole case analysis in one job: load, clean, answer, store.

The raw tables are stored as read, the clean layer is stored once, bucketed
on ``order_id``, and every question is answered from the stored clean
tables, so the cleaning work is done a single time, each answer starts from a
short lineage, and joins of lines to runs read co-located buckets.  Each result
set is stored under the question's name; the job returns one row per
question with the table it was stored as and its row count.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ovenstat.operators import lists, ratings
from ovenstat.plans import ingredients, orders, pricing, reports, runners
from ovenstat.sources.loading import load_raw_tables
from ovenstat.sources.raw import RawTables
from ovenstat.sources.store import TableStore


def case_answers(t: RawTables, lines: DataFrame, runs: DataFrame, kept: DataFrame) -> dict[str, DataFrame]:
    """Every question of the case, keyed by name, over the given clean layer."""
    prep = runners.prep_time_by_order(lines, runs)
    return {
        "pizzas_ordered": orders.pizzas_ordered(lines),
        "unique_orders": orders.unique_orders(lines),
        "successful_orders_by_runner": orders.successful_orders_by_runner(runs),
        "successful_orders_total": orders.successful_orders_total(runs),
        "delivered_by_pizza": orders.delivered_by_pizza(lines, runs),
        "pizzas_by_customer": orders.pizzas_by_customer(lines, t.pizza_names),
        "largest_delivered_order": orders.largest_delivered_order(lines, runs),
        "changes_by_customer": orders.changes_by_customer(lines, runs),
        "both_changes_by_customer": orders.both_changes_by_customer(lines, runs),
        "volume_by_hour": orders.volume_by_hour(lines),
        "volume_by_weekday": orders.volume_by_weekday(lines),
        "signups_by_week": runners.signups_by_week(t.runners),
        "pickup_time_by_runner": runners.pickup_time_by_runner(lines, runs),
        "prep_time_by_order": prep,
        "prep_time_by_size": runners.prep_time_by_size(prep),
        "distance_by_customer": runners.distance_by_customer(lines, runs),
        "delivery_time_range": runners.delivery_time_range(runs),
        "speed_by_delivery": runners.speed_by_delivery(runs),
        "success_rate_by_runner": runners.success_rate_by_runner(runs),
        "standard_ingredients": ingredients.standard_ingredients(t.pizza_recipes, t.pizza_toppings, t.pizza_names),
        "extras_frequency": ingredients.extras_frequency(lines, t.pizza_toppings),
        "exclusions_frequency": ingredients.exclusions_frequency(lines, t.pizza_toppings),
        "order_item_labels": ingredients.order_item_labels(lines, t.pizza_names, t.pizza_toppings),
        "ingredient_usage": ingredients.ingredient_usage(lines, runs, t.pizza_recipes, t.pizza_toppings),
        "revenue": pricing.revenue(lines, runs),
        "revenue_with_extras": pricing.revenue_with_extras(lines, runs),
        "ratings": kept,
        "delivery_report": reports.delivery_report(lines, runs, kept),
        "net_profit": pricing.net_profit(lines, runs),
        "concat_lists": lists.concat_lists(t.customer_orders, "extras"),
        "volume_by_weekday_hour": orders.volume_by_weekday_hour(lines),
        "repeat_customer_rate": orders.repeat_customer_rate(lines),
        "weekly_runner_activity": runners.weekly_runner_activity(runs),
        "pickup_time_by_runner_per_order": runners.pickup_time_by_runner_per_order(lines, runs),
        "order_lead_time_by_hour": runners.order_lead_time_by_hour(lines, runs),
        "prep_time_size_correlation": runners.prep_time_size_correlation(prep),
        "prep_time_trend": runners.prep_time_trend(prep),
        "distance_by_customer_per_order": runners.distance_by_customer_per_order(lines, runs),
        "cancellation_by_reason": runners.cancellation_by_reason(runs),
        "runner_pay_by_runner": runners.runner_pay_by_runner(runs),
        "duration_quantiles_by_runner": runners.duration_quantiles_by_runner(runs),
        "average_rating_by_runner": runners.average_rating_by_runner(kept, runs),
        "runner_scorecard": runners.runner_scorecard(t.runners, runs, kept),
        "courier_idle_time": runners.courier_idle_time(runs),
        "net_profit_by_month": pricing.net_profit_by_month(lines, runs),
        "revenue_by_day": pricing.revenue_by_day(lines, runs),
        "customer_summary": pricing.customer_summary(lines, runs),
        "top_customers_by_spend": pricing.top_customers_by_spend(lines, runs),
    }


def answer_case_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load, clean and answer every question, storing each result set."""
    store = TableStore.for_dataset(spark, data_dir)
    load_raw_tables(spark, data_dir, store)
    t = RawTables(spark, data_dir)
    # Both clean tables are bucketed alike on order_id, so the many
    # line-to-run joins and per-order aggregations below need no shuffle.
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    lines = store.replace_bucketed(t.lines, "case_lines", "order_id", buckets)
    runs = store.replace_bucketed(t.runs, "case_runs", "order_id", buckets)
    kept = ratings.kept_ratings(t.ratings, runs)
    answers = case_answers(t, lines, runs, kept)
    folder = store.release(answers, "case_answers")
    summaries = [
        spark.read.parquet(f"{folder}/{name}").agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("question"), F.lit(f"{folder}/{name}").alias("stored_at"), "row_count"
        )
        for name in answers
    ]
    return reduce(DataFrame.unionByName, summaries)
