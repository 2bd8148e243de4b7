"""Courier and customer experience: sign-ups, waits, distances, speeds, success."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ovenstat.functions.measures import plain_decimal
from ovenstat.functions.numeric import half_up_mean, half_up_percent, half_up_ratio, half_up_sql
from ovenstat.functions.predicates import has_duration, has_distance, not_cancelled, picked_up, speed_kmh
from ovenstat.functions.time import DEFAULT_ANCHOR, period_start, whole_minutes, whole_seconds
from ovenstat.operators.cleaning import CLEAN_LAYER_SQL
from ovenstat.plans.common import MONEY, line_run_pairs, money


def signups_by_week(runners: DataFrame, anchor: dt.date = DEFAULT_ANCHOR) -> DataFrame:
    """Sign-ups per seven-day period counted from ``anchor`` (NULL dates form one row)."""
    return (
        runners.groupBy(period_start("registration_date", anchor).alias("week_start"))
        .agg(F.count(F.lit(1)).alias("num_runners_signed_up"))
        .orderBy(F.col("week_start").asc_nulls_first())
    )


def weekly_runner_activity(runs: DataFrame, anchor: dt.date = DEFAULT_ANCHOR) -> DataFrame:
    """Picked-up runs per runner and seven-day period of the pickup date."""
    return runs.where(picked_up()).groupBy(
        "runner_id", period_start("pickup_time", anchor).alias("week_start")
    ).agg(F.count(F.lit(1)).alias("runs"))


def _minutes_label(total_seconds: F.Column, count: F.Column) -> F.Column:
    """Mean of seconds / 60 rounded half up, written with two decimals and ' Minutes'."""
    return F.concat(half_up_ratio(total_seconds, count * F.lit(60), 2).cast("string"), F.lit(" Minutes"))


def pickup_time_by_runner(lines: DataFrame, runs: DataFrame) -> DataFrame:
    """Mean minutes from order to pickup per runner, each pizza weighing once."""
    pairs = line_run_pairs(lines.select("order_id", "order_time"), runs, None, ("runner_id", "pickup_time"))
    secs = whole_seconds("order_time", "pickup_time")
    return pairs.groupBy("runner_id").agg(
        _minutes_label(F.sum(secs), F.count(secs)).alias("average_time_to_pickup")
    )


def pickup_time_by_runner_per_order(lines: DataFrame, runs: DataFrame) -> DataFrame:
    """Mean minutes from an order's first line to pickup per runner, each run once."""
    first = lines.groupBy("order_id").agg(F.min("order_time").alias("order_time"))
    joined = runs.select("order_id", "runner_id", "pickup_time").join(first, "order_id")
    secs = whole_seconds("order_time", "pickup_time")
    return joined.groupBy("runner_id").agg(
        _minutes_label(F.sum(secs), F.count(secs)).alias("average_time_to_pickup")
    )


def prep_time_by_order(lines: DataFrame, runs: DataFrame) -> DataFrame:
    """Per order picked up after it was placed: pizzas and the longest whole-minute wait."""
    pairs = line_run_pairs(lines.select("order_id", "pizza_id", "order_time"), runs, None, ("pickup_time",))
    valid = pairs.where(F.col("pickup_time") > F.col("order_time"))
    return valid.groupBy("order_id").agg(
        F.count("pizza_id").alias("num_pizzas"),
        F.max(whole_minutes("order_time", "pickup_time")).alias("prep_time"),
    )


def prep_time_by_size(prep: DataFrame) -> DataFrame:
    """Mean prep minutes per order size (rows of :func:`prep_time_by_order`)."""
    return (
        prep.groupBy("num_pizzas")
        .agg(half_up_mean(F.sum("prep_time"), F.count("prep_time")).alias("avg_prep_time"))
        .orderBy("num_pizzas")
    )


def _moments(prep: DataFrame) -> DataFrame:
    x = F.col("num_pizzas").cast("decimal(38,0)")
    y = F.col("prep_time").cast("decimal(38,0)")
    sums = prep.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(x).alias("sx"),
        F.sum(y).alias("sy"),
        F.sum(x * x).alias("sxx"),
        F.sum(y * y).alias("syy"),
        F.sum(x * y).alias("sxy"),
    )
    # n * sum(x^2) - sum(x)^2 etc., exact in decimal before any division.
    return sums.select(
        "n", "sx", "sy",
        (F.col("n") * F.col("sxx") - F.col("sx") * F.col("sx")).alias("vx"),
        (F.col("n") * F.col("syy") - F.col("sy") * F.col("sy")).alias("vy"),
        (F.col("n") * F.col("sxy") - F.col("sx") * F.col("sy")).alias("cxy"),
    )


def prep_time_size_correlation(prep: DataFrame) -> DataFrame:
    """Pearson correlation of order size and prep minutes; NULL without variance."""
    m = _moments(prep)
    ok = (F.col("n") >= 2) & (F.col("vx") > 0) & (F.col("vy") > 0)
    corr = F.col("cxy").cast("double") / F.sqrt(F.col("vx").cast("double") * F.col("vy").cast("double"))
    return m.select(F.col("n").alias("orders"), F.when(ok, corr).alias("correlation"))


def prep_time_trend(prep: DataFrame) -> DataFrame:
    """Least-squares line prep_time = intercept + slope x num_pizzas."""
    m = _moments(prep)
    ok = (F.col("n") >= 2) & (F.col("vx") > 0)
    slope = F.col("cxy").cast("double") / F.col("vx").cast("double")
    intercept = (F.col("sy").cast("double") - slope * F.col("sx").cast("double")) / F.col("n")
    return m.select(
        F.col("n").alias("orders"), F.when(ok, slope).alias("slope"), F.when(ok, intercept).alias("intercept")
    )


def distance_by_customer(lines: DataFrame, runs: DataFrame) -> DataFrame:
    """Mean km of picked-up runs per customer, each pizza weighing once."""
    pairs = line_run_pairs(lines.select("order_id", "customer_id"), runs, picked_up(), ("distance",))
    return pairs.groupBy("customer_id").agg(
        half_up_mean(F.sum("distance"), F.count("distance")).alias("average_distance")
    )


def distance_by_customer_per_order(lines: DataFrame, runs: DataFrame) -> DataFrame:
    """Mean km of picked-up runs per customer, each run counted once per customer."""
    links = lines.select("customer_id", "order_id").distinct()
    joined = links.join(runs.where(picked_up()).select("order_id", "distance"), "order_id")
    return joined.groupBy("customer_id").agg(
        half_up_mean(F.sum("distance"), F.count("distance")).alias("average_distance")
    )


def delivery_time_range(runs: DataFrame) -> DataFrame:
    """Longest minus shortest duration, as '<n> Minutes'."""
    timed = runs.where(has_duration())
    diff = F.max("duration") - F.min("duration")
    return timed.agg(F.concat(plain_decimal(diff), F.lit(" Minutes")).alias("delivery_time_difference"))


def speed_by_delivery(runs: DataFrame) -> DataFrame:
    """Mean km/h per runner and order, written with two decimals and ' km/h'."""
    timed = runs.where(has_duration())
    mean = F.round(F.avg(speed_kmh()), 2)
    return timed.groupBy("runner_id", "order_id").agg(
        F.concat(mean.cast("decimal(38,2)").cast("string"), F.lit(" km/h")).alias("average_speed")
    )


def success_rate_by_runner(runs: DataFrame) -> DataFrame:
    """Percentage of each runner's runs rows that were not cancelled."""
    return runs.groupBy("runner_id").agg(
        half_up_percent(F.count_if(not_cancelled()), F.count(F.lit(1))).alias("successful_delivery_percentage")
    )


def cancellation_by_reason(runs: DataFrame) -> DataFrame:
    """Runs and their share per cancellation text ('' meaning not cancelled)."""
    total = runs.select(F.count(F.lit(1))).scalar()
    per_reason = runs.groupBy(F.coalesce("cancellation", F.lit("")).alias("cancellation")).agg(
        F.count(F.lit(1)).alias("runs")
    )
    return per_reason.select("cancellation", "runs", half_up_percent(F.col("runs"), total).alias("share_pct"))


def runner_pay_by_runner(runs: DataFrame, rate_per_km=0.30) -> DataFrame:
    """Paid runs, km and pay per runner (every row with a distance counts)."""
    paid = runs.where(has_distance()).groupBy("runner_id").agg(
        F.count(F.lit(1)).alias("paid_runs"), F.sum("distance").cast(MONEY).alias("total_km")
    )
    return paid.withColumn("amount_paid", (money(rate_per_km) * F.col("total_km")).cast(MONEY))


def duration_quantiles_by_runner(runs: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50 and p90 duration per runner (Greenwald-Khanna summaries).

    The summaries merge map-side, so a busy runner never gathers its rows in
    one task; rank error is at most n / ``accuracy``.
    """
    q = F.percentile_approx(F.col("duration").cast("double"), [0.5, 0.9], accuracy)
    per = runs.where(has_duration()).groupBy("runner_id").agg(F.count(F.lit(1)).alias("runs"), q.alias("q"))
    return per.select("runner_id", "runs", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))


def credited_ratings(kept: DataFrame, runs: DataFrame) -> DataFrame:
    """Each kept rating once per distinct runner of its order's not-cancelled runs."""
    runners = runs.where(not_cancelled()).select("order_id", "runner_id").distinct()
    return kept.join(runners, "order_id")


def average_rating_by_runner(kept: DataFrame, runs: DataFrame) -> DataFrame:
    """Credited ratings and their mean per runner."""
    return credited_ratings(kept, runs).groupBy("runner_id").agg(
        F.count(F.lit(1)).alias("ratings"),
        half_up_mean(F.sum("rating"), F.count("rating")).alias("average_rating"),
    )


def runner_scorecard(runners: DataFrame, runs: DataFrame, kept: DataFrame) -> DataFrame:
    """One row per known or active runner: sign-up, workload, success, km, speed, rating."""
    work = runs.groupBy("runner_id").agg(
        F.count(F.lit(1)).alias("assigned_runs"),
        F.count_if(picked_up()).alias("picked_up_runs"),
        half_up_percent(F.count_if(not_cancelled()), F.count(F.lit(1))).alias("success_pct"),
        F.sum("distance").cast(MONEY).alias("total_km"),
        F.round(F.avg(speed_kmh()), 2).cast("double").alias("avg_speed_kmh"),
    )
    rating = average_rating_by_runner(kept, runs).select("runner_id", F.col("average_rating").alias("avg_rating"))
    card = runners.select("runner_id", "registration_date").join(work, "runner_id", "full").join(
        rating, "runner_id", "left"
    )
    return card.select(
        "runner_id",
        "registration_date",
        F.coalesce("assigned_runs", F.lit(0)).cast("bigint").alias("assigned_runs"),
        F.coalesce("picked_up_runs", F.lit(0)).cast("bigint").alias("picked_up_runs"),
        "success_pct",
        F.coalesce("total_km", F.lit(0).cast(MONEY)).alias("total_km"),
        "avg_speed_kmh",
        "avg_rating",
    )


# DuckDB cross-checks.  Exact means are rounded with integer arithmetic.
def _avg_sql(total: str, count: str) -> str:
    return half_up_sql(total, count)


SIGNUPS_BY_WEEK_SQL = """
SELECT CAST(DATE '2021-01-01' + CAST(7 * floor(date_diff('day', DATE '2021-01-01', registration_date) / 7) AS INTEGER) AS DATE) AS week_start,
       count(*) AS num_runners_signed_up
FROM runners GROUP BY 1 ORDER BY 1 NULLS FIRST"""
WEEKLY_RUNNER_ACTIVITY_SQL = f"""{CLEAN_LAYER_SQL}
SELECT runner_id,
       CAST(DATE '2021-01-01' + CAST(7 * floor(date_diff('day', DATE '2021-01-01', CAST(pickup_time AS DATE)) / 7) AS INTEGER) AS DATE) AS week_start,
       count(*) AS runs
FROM runs WHERE pickup_time IS NOT NULL GROUP BY 1, 2"""
_SECS = "(epoch(p.pickup_time) - epoch(p.order_time))"
_FMT2 = "printf('%.2f', {v})"
PICKUP_TIME_BY_RUNNER_SQL = f"""{CLEAN_LAYER_SQL},
p AS (SELECT r.runner_id, l.order_time, r.pickup_time FROM lines l JOIN runs r USING (order_id))
SELECT runner_id, {_FMT2.format(v=_avg_sql(f'sum({_SECS})', f'count({_SECS}) * 60'))} || ' Minutes' AS average_time_to_pickup
FROM p GROUP BY runner_id"""
PICKUP_TIME_BY_RUNNER_PER_ORDER_SQL = f"""{CLEAN_LAYER_SQL},
f AS (SELECT order_id, min(order_time) AS order_time FROM lines GROUP BY order_id),
p AS (SELECT r.runner_id, f.order_time, r.pickup_time FROM runs r JOIN f USING (order_id))
SELECT runner_id, {_FMT2.format(v=_avg_sql(f'sum({_SECS})', f'count({_SECS}) * 60'))} || ' Minutes' AS average_time_to_pickup
FROM p GROUP BY runner_id"""
PREP_TIME_BY_ORDER_BODY = """
prep AS (
  SELECT order_id, count(l.pizza_id) AS num_pizzas,
         max(CAST(trunc((epoch(r.pickup_time) - epoch(l.order_time)) / 60) AS BIGINT)) AS prep_time
  FROM lines l JOIN runs r USING (order_id) WHERE r.pickup_time > l.order_time GROUP BY order_id)"""
PREP_TIME_BY_ORDER_SQL = f"{CLEAN_LAYER_SQL}, {PREP_TIME_BY_ORDER_BODY} SELECT * FROM prep"
PREP_TIME_BY_SIZE_SQL = f"""{CLEAN_LAYER_SQL}, {PREP_TIME_BY_ORDER_BODY}
SELECT num_pizzas, {_avg_sql('sum(prep_time)', 'count(prep_time)')} AS avg_prep_time
FROM prep GROUP BY num_pizzas ORDER BY num_pizzas"""
PREP_TIME_SIZE_CORRELATION_SQL = f"""{CLEAN_LAYER_SQL}, {PREP_TIME_BY_ORDER_BODY}
SELECT count(*) AS orders,
       CASE WHEN count(*) >= 2 AND var_pop(num_pizzas) > 0 AND var_pop(prep_time) > 0
            THEN corr(num_pizzas, prep_time) END AS correlation
FROM prep"""
PREP_TIME_TREND_SQL = f"""{CLEAN_LAYER_SQL}, {PREP_TIME_BY_ORDER_BODY}
SELECT count(*) AS orders,
       CASE WHEN count(*) >= 2 AND var_pop(num_pizzas) > 0 THEN regr_slope(prep_time, num_pizzas) END AS slope,
       CASE WHEN count(*) >= 2 AND var_pop(num_pizzas) > 0 THEN regr_intercept(prep_time, num_pizzas) END AS intercept
FROM prep"""
DISTANCE_BY_CUSTOMER_SQL = f"""{CLEAN_LAYER_SQL}
SELECT customer_id, {_avg_sql('sum(r.distance)', 'count(r.distance)')} AS average_distance
FROM lines l JOIN runs r USING (order_id) WHERE r.pickup_time IS NOT NULL GROUP BY customer_id"""
DISTANCE_BY_CUSTOMER_PER_ORDER_SQL = f"""{CLEAN_LAYER_SQL},
links AS (SELECT DISTINCT customer_id, order_id FROM lines)
SELECT customer_id, {_avg_sql('sum(r.distance)', 'count(r.distance)')} AS average_distance
FROM links k JOIN runs r USING (order_id) WHERE r.pickup_time IS NOT NULL GROUP BY customer_id"""
DELIVERY_TIME_RANGE_SQL = f"""{CLEAN_LAYER_SQL},
d AS (SELECT max(duration) - min(duration) AS v FROM runs WHERE duration IS NOT NULL)
SELECT CASE WHEN contains(CAST(v AS VARCHAR), '.') THEN regexp_replace(CAST(v AS VARCHAR), '\\.?0+$', '')
            ELSE CAST(v AS VARCHAR) END || ' Minutes' AS delivery_time_difference FROM d"""
_SPEED_SQL = "CASE WHEN distance IS NOT NULL AND duration > 0 THEN CAST(distance AS DECIMAL(38,13)) * 60 / duration END"
SPEED_BY_DELIVERY_SQL = f"""{CLEAN_LAYER_SQL},
s AS (SELECT runner_id, order_id,
             CASE WHEN distance IS NOT NULL AND duration > 0
                  THEN CAST(round(distance * 100) AS HUGEINT) * 60 * 1000000000000 // CAST(round(duration * 100) AS HUGEINT) END AS sp
      FROM runs WHERE duration IS NOT NULL)
SELECT runner_id, order_id,
       printf('%.2f', {half_up_sql('sum(sp)', 'count(sp) * 1000000000000')}) || ' km/h' AS average_speed
FROM s GROUP BY runner_id, order_id"""
SUCCESS_RATE_BY_RUNNER_SQL = f"""{CLEAN_LAYER_SQL}
SELECT runner_id, {half_up_sql("100 * count(*) FILTER (WHERE cancellation = '')", 'count(*)')} AS successful_delivery_percentage
FROM runs GROUP BY runner_id"""
CANCELLATION_BY_REASON_SQL = f"""{CLEAN_LAYER_SQL}
SELECT cancellation, count(*) AS runs,
       {half_up_sql('100 * count(*)', '(SELECT count(*) FROM runs)')} AS share_pct
FROM runs GROUP BY cancellation"""
RUNNER_PAY_BY_RUNNER_SQL = f"""{CLEAN_LAYER_SQL}
SELECT runner_id, count(*) AS paid_runs, CAST(sum(distance) AS DECIMAL(20,2)) AS total_km,
       CAST(0.30 * sum(distance) AS DECIMAL(20,2)) AS amount_paid
FROM runs WHERE distance IS NOT NULL GROUP BY runner_id"""
AVERAGE_RATING_BODY = """
kept AS (SELECT order_id, rating FROM ratings r WHERE rating BETWEEN 1 AND 5
         AND EXISTS (SELECT 1 FROM runs u WHERE u.order_id = r.order_id AND u.cancellation = '')),
credits AS (SELECT k.order_id, k.rating, x.runner_id FROM kept k
            JOIN (SELECT DISTINCT order_id, runner_id FROM runs WHERE cancellation = '') x USING (order_id))"""
AVERAGE_RATING_BY_RUNNER_SQL = f"""{CLEAN_LAYER_SQL}, {AVERAGE_RATING_BODY}
SELECT runner_id, count(*) AS ratings, {_avg_sql('sum(rating)', 'count(rating)')} AS average_rating
FROM credits GROUP BY runner_id"""
RUNNER_SCORECARD_SQL = f"""{CLEAN_LAYER_SQL}, {AVERAGE_RATING_BODY},
w AS (SELECT runner_id, count(*) AS assigned_runs, count(pickup_time) AS picked_up_runs,
             {half_up_sql("100 * count(*) FILTER (WHERE cancellation = '')", 'count(*)')} AS success_pct,
             CAST(sum(distance) AS DECIMAL(20,2)) AS total_km,
             {half_up_sql('sum(CASE WHEN distance IS NOT NULL AND duration > 0 THEN CAST(round(distance * 100) AS HUGEINT) * 60 * 1000000000000 // CAST(round(duration * 100) AS HUGEINT) END)',
                          'count(CASE WHEN distance IS NOT NULL AND duration > 0 THEN 1 END) * 1000000000000')} AS avg_speed_kmh
      FROM runs GROUP BY runner_id),
a AS (SELECT runner_id, {_avg_sql('sum(rating)', 'count(rating)')} AS avg_rating FROM credits GROUP BY runner_id),
ids AS (SELECT runner_id FROM runners UNION SELECT runner_id FROM runs)
SELECT i.runner_id, n.registration_date, coalesce(w.assigned_runs, 0) AS assigned_runs,
       coalesce(w.picked_up_runs, 0) AS picked_up_runs, w.success_pct,
       coalesce(w.total_km, 0)::DECIMAL(20,2) AS total_km, w.avg_speed_kmh, a.avg_rating
FROM ids i LEFT JOIN runners n USING (runner_id) LEFT JOIN w USING (runner_id) LEFT JOIN a USING (runner_id)"""


def order_lead_time_by_hour(lines: DataFrame, runs: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per hour of day of the order: picked-up runs, mean and approximate p90 minutes to pickup.

    Each picked-up runs row whose pickup follows its order's first line counts
    once.  The p90 comes from mergeable quantile summaries, so the busiest
    hours never gather their rows in one task.
    """
    first = lines.groupBy("order_id").agg(F.min("order_time").alias("order_time"))
    joined = runs.where(picked_up()).select("order_id", "pickup_time").join(first, "order_id")
    waits = joined.where(F.col("pickup_time") > F.col("order_time")).select(
        F.hour("order_time").alias("order_hour"), whole_minutes("order_time", "pickup_time").alias("m")
    )
    return waits.groupBy("order_hour").agg(
        F.count(F.lit(1)).alias("runs"),
        half_up_mean(F.sum("m"), F.count("m")).alias("avg_minutes"),
        F.percentile_approx(F.col("m").cast("double"), 0.9, accuracy).alias("p90_minutes"),
    ).orderBy("order_hour")


def courier_idle_time(runs: DataFrame) -> DataFrame:
    """Per runner: active days, pickups, and the whole-minute gaps between consecutive pickups of a day.

    Each distinct picked-up run (re-sent rows count once) is ordered within
    its runner's day; a window over (runner, day) keeps every group as small
    as one courier's day, however busy the courier.
    """
    from pyspark.sql import Window

    pickups = runs.where(picked_up()).select(
        "runner_id", "order_id", "pickup_time", F.to_date("pickup_time").alias("day")
    ).distinct()
    day = Window.partitionBy("runner_id", "day").orderBy("pickup_time", "order_id")
    gaps = pickups.withColumn("gap", whole_minutes(F.lag("pickup_time").over(day), F.col("pickup_time")))
    return gaps.groupBy("runner_id").agg(
        F.count_distinct("day").alias("active_days"),
        F.count(F.lit(1)).alias("pickups"),
        F.count("gap").alias("gaps"),
        half_up_mean(F.sum("gap"), F.count("gap")).alias("avg_gap_minutes"),
        F.max("gap").alias("max_gap_minutes"),
    )


COURIER_IDLE_TIME_SQL = f"""{CLEAN_LAYER_SQL},
p AS (SELECT DISTINCT runner_id, order_id, pickup_time, CAST(pickup_time AS DATE) AS day FROM runs WHERE pickup_time IS NOT NULL),
g AS (SELECT runner_id, day,
             CAST(trunc((epoch(pickup_time) - epoch(lag(pickup_time) OVER (PARTITION BY runner_id, day ORDER BY pickup_time, order_id))) / 60) AS BIGINT) AS gap
      FROM p)
SELECT runner_id, count(DISTINCT day) AS active_days, count(*) AS pickups, count(gap) AS gaps,
       {half_up_sql('sum(gap)', 'count(gap)')} AS avg_gap_minutes, max(gap) AS max_gap_minutes
FROM g GROUP BY runner_id"""
