"""Forecasting how much of each topping the kitchen will use."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ovenstat.functions.predicates import not_cancelled
from ovenstat.plans.common import line_run_pairs
from ovenstat.plans.ingredients import topping_use

WEEKS = 4
# How much less a week counts than the week after it, as halvings per week: from
# none (the plain mean of all weeks) to half (only the latest weeks matter).
FORGETTING = (0.0, 1 / 32, 1 / 16, 1 / 8, 1 / 4, 1 / 2, 1.0)
# Past four-week periods on which each rate of forgetting is tried.
TRIALS = 6


def default_start(lines: DataFrame) -> dt.date | None:
    """27 days before the latest order's date, so that the four weeks can be checked."""
    latest = lines.agg(F.to_date(F.max("order_time")).alias("d")).first()["d"]
    return latest and latest - dt.timedelta(days=7 * WEEKS - 1)


def use_by_week(
    lines: DataFrame, runs: DataFrame, pizza_recipes: DataFrame, pizza_toppings: DataFrame, start: dt.date
) -> DataFrame:
    """Delivered quantity per topping and week before ``start``: ``topping_id, age, days, quantity``.

    ``age`` counts weeks back from ``start``, 0 being the seven days before it,
    and ``days`` is how many of the week's days lie in the recorded time. Weeks
    without use are there with 0.
    """
    past = lines.where(F.col("order_time") < F.lit(start).cast("timestamp_ntz"))
    age = F.floor((F.datediff(F.lit(start), F.to_date("order_time")) - 1) / 7).cast("int")
    dated = past.select("order_id", "pizza_id", "exclusion_ids", "extra_ids", age.alias("age"))
    used = topping_use(line_run_pairs(dated, runs, not_cancelled()), pizza_recipes, "age")
    recorded = past.agg(F.datediff(F.lit(start), F.to_date(F.min("order_time")))).scalar()
    weeks = (
        pizza_toppings.select(F.col("topping_id").cast("int").alias("topping_id"), recorded.alias("recorded"))
        .where("recorded > 0")
        .select("topping_id", "recorded", F.explode(F.expr("sequence(0, int((recorded - 1) / 7))")).alias("age"))
    )
    return weeks.join(used, ["topping_id", "age"], "left").select(
        "topping_id",
        "age",
        F.least(F.lit(7), F.col("recorded") - 7 * F.col("age")).alias("days"),
        F.coalesce("quantity", F.lit(0)).alias("quantity"),
    )


def _weekly_rate(age: Column, forgetting: Column) -> Column:
    """Mean quantity of a week, each week weighing half as much per ``1 / forgetting`` weeks of age."""
    weight = F.pow(F.lit(2.0), -forgetting * age)
    return 7 * F.sum(weight * F.col("quantity")) / F.sum(weight * F.col("days"))


def best_forgetting(weekly: DataFrame) -> Column:
    """The rate of forgetting that would have forecast the latest past periods best.

    Each trial hides the weeks from one of the past periods on and forecasts
    that period from the weeks before it. Without enough weeks for a trial, all
    weeks count alike.
    """
    trials = weekly.withColumn("hidden", F.explode(F.array(*[F.lit(WEEKS * (i + 1)) for i in range(TRIALS)])))
    actual = trials.where((F.col("age") < F.col("hidden")) & (F.col("age") >= F.col("hidden") - WEEKS))
    forecast = (
        trials.where(F.col("age") >= F.col("hidden"))
        .withColumn("forgetting", F.explode(F.array(*map(F.lit, FORGETTING))))
        .groupBy("topping_id", "hidden", "forgetting")
        .agg(_weekly_rate(F.col("age") - F.col("hidden"), F.col("forgetting")).alias("forecast"))
    )
    errors = (
        forecast.join(actual, ["topping_id", "hidden"])
        .groupBy("forgetting")
        .agg(F.sum(F.abs(F.col("forecast") - F.col("quantity"))).alias("error"))
    )
    return F.coalesce(errors.agg(F.min_by("forgetting", F.struct("error", "forgetting"))).scalar(), F.lit(0.0))


def topping_demand_forecast(weekly: DataFrame, pizza_toppings: DataFrame, start: dt.date | None) -> DataFrame:
    """Expected quantity of every topping in each of the four weeks from ``start`` on.

    ``weekly`` comes from :func:`use_by_week` and holds one row per topping and
    week, whatever the number of orders.
    """
    rate = (
        weekly.withColumn("forgetting", best_forgetting(weekly))
        .groupBy("topping_id")
        .agg(_weekly_rate(F.col("age"), F.col("forgetting")).alias("rate"))
    )
    weeks = F.explode(F.array(*[F.date_add(F.lit(start).cast("date"), 7 * i) for i in range(WEEKS)]))
    rows = pizza_toppings.select("topping_id", weeks.alias("week_start")).where(F.col("week_start").isNotNull())
    return rows.join(rate, "topping_id", "left").select(
        F.col("topping_id").cast("bigint").alias("topping_id"),
        "week_start",
        F.coalesce("rate", F.lit(0.0)).alias("predicted_quantity"),
    )
