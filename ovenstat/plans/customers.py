"""Customers over time: cohorts, segments and the chance that they return."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ovenstat.functions.numeric import half_up_percent, half_up_sql
from ovenstat.functions.time import month_start

SEED = 7


# Cohorts ------------------------------------------------------------------------

def customer_retention_cohorts(lines: DataFrame) -> DataFrame:
    """Customers by the month of their first order and the months since in which they ordered.

    Lines are first reduced to one row per customer and month, so a customer
    with very many lines weighs no more than any other afterwards.
    """
    active = (
        lines.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id", month_start("order_time").alias("month"))
        .agg(F.lit(1).alias("_"))
        .withColumn("cohort_month", F.min("month").over(Window.partitionBy("customer_id")))
    )
    since = 12 * (F.year("month") - F.year("cohort_month")) + F.month("month") - F.month("cohort_month")
    counts = active.groupBy("cohort_month", since.cast("int").alias("months_since")).agg(
        F.count(F.lit(1)).alias("customers")
    )
    # Every customer of a cohort is active in its first month, so that is the largest count.
    size = F.max("customers").over(Window.partitionBy("cohort_month"))
    return counts.select("cohort_month", "months_since", "customers", half_up_percent("customers", size).alias("retention_pct"))


# Segments -----------------------------------------------------------------------

BEHAVIOUR = ["recency", "orders", "spend"]
SEGMENTS = 4
RESTARTS = 2


def customer_behaviour(summary: DataFrame, lines: DataFrame) -> DataFrame:
    """Per known customer: days since their latest order, orders and spend."""
    today = lines.agg(F.to_date(F.max("order_time"))).scalar()
    return summary.where(F.col("customer_id").isNotNull()).select(
        "customer_id", F.datediff(today, F.to_date("last_order")).alias("recency"), "orders", "spend"
    )


def _distance(point: Column, centre: list[float]) -> Column:
    return sum(F.pow(point[i] - F.lit(float(c)), F.lit(2.0)) for i, c in enumerate(centre))


def _nearest(point: Column, centres: list[list[float]]) -> Column:
    """``distance, segment`` of the nearest centre; ties go to the first."""
    return F.array_min(F.array(*[F.struct(_distance(point, c).alias("distance"), F.lit(i).alias("segment")) for i, c in enumerate(centres)]))


def _centres(points: DataFrame, k: int) -> list[list[float]]:
    """``k`` centres, each nearest to at least one point (all points when there are fewer)."""
    first = points.select("point").limit(k + 1).collect()
    if len(first) <= k:
        return [list(row.point) for row in first]
    vectors = VectorAssembler(inputCols=["x0", "x1", "x2"], outputCol="features").transform(
        points.select("weight", *[F.col("point")[i].alias(f"x{i}") for i in range(3)])
    )
    fits = [KMeans(k=k, seed=SEED + i, weightCol="weight").fit(vectors) for i in range(RESTARTS)]
    best = min(fits, key=lambda model: model.summary.trainingCost)
    centres = [list(map(float, c)) for c in best.clusterCenters()]
    while True:
        near = points.select("point", _nearest(F.col("point"), centres).alias("near"))
        used = near.agg(F.collect_set("near.segment").alias("used"), F.max(F.struct("near.distance", "point")).alias("far")).first()
        centres = [centres[i] for i in sorted(used.used)]
        if len(centres) >= k or used.far.distance == 0:
            return centres
        # An unused centre moves to the point that is worst served.
        centres.append(list(used.far.point))


def customer_segments(behaviour: DataFrame, k: int = SEGMENTS) -> DataFrame:
    """Customers in ``k`` segments of similar recency, frequency and spend; 1 spends most on average.

    Customers with equal behaviour are clustered as one weighted point, so they
    always share a segment and the passes of the fit read distinct points only.
    """
    logs = [F.log1p(F.col(c).cast("double")) for c in BEHAVIOUR]
    points = behaviour.groupBy(*BEHAVIOUR).agg(F.count(F.lit(1)).cast("double").alias("weight"))

    def mean(value: Column) -> Column:
        return F.sum(value * F.col("weight")) / F.sum("weight")

    centre = points.agg(*[mean(x).alias(c) for c, x in zip(BEHAVIOUR, logs)]).first()
    if centre[0] is None:
        return behaviour.select("customer_id", F.lit(None).cast("int").alias("segment"))
    square = points.agg(*[mean(F.pow(x - F.lit(m), F.lit(2.0))).alias(c) for c, x, m in zip(BEHAVIOUR, logs, centre)]).first()
    # A feature that differs from its mean by rounding only does not vary.
    scaled = F.array(*[
        (x - F.lit(m)) / F.lit(v ** 0.5) if v > 1e-18 else F.lit(0.0) for x, m, v in zip(logs, centre, square)
    ])
    points = points.withColumn("point", scaled).persist()
    centres = _centres(points, k)
    spend = points.groupBy(_nearest(F.col("point"), centres)["segment"].alias("segment")).agg(mean(F.col("spend")).alias("mean_spend"))
    order = [r.segment for r in spend.orderBy(F.desc("mean_spend"), "segment").collect()]
    points.unpersist()
    nearest = _nearest(scaled, [centres[i] for i in order])["segment"]
    return behaviour.select("customer_id", (nearest + 1).cast("int").alias("segment"))


# Return -------------------------------------------------------------------------

RETURN_DAYS = 90
# Earlier periods of the same length from which returning is learned.
PERIODS = 4
HABITS = ["recency_f", "frequency_f", "recent_f", "age_f"]


def return_start(lines: DataFrame, days: int = RETURN_DAYS) -> dt.date | None:
    """The day that leaves ``days`` days of orders to check against, the latest order's day included."""
    latest = lines.agg(F.to_date(F.max("order_time")).alias("d")).first()["d"]
    return latest and latest - dt.timedelta(days=days - 1)


def _habits(order_days: DataFrame, days: int) -> DataFrame:
    """What is known of each customer at ``cut``: one row per cut and customer with an earlier order."""
    age = F.datediff("cut", "day")
    known = order_days.where(age > 0).groupBy("cut", "customer_id").agg(
        F.min(age).alias("recency"), F.max(age).alias("age"), F.count(F.lit(1)).alias("n"), F.count_if(age <= days).alias("recent")
    )
    return known.select(
        "cut",
        "customer_id",
        F.log1p("recency").alias("recency_f"),
        F.log(F.col("n") / F.greatest(F.col("age"), F.lit(days))).alias("frequency_f"),
        F.log1p("recent").alias("recent_f"),
        F.log1p("age").alias("age_f"),
    )


def customer_return_chance(lines: DataFrame, start: dt.date | None, days: int = RETURN_DAYS) -> DataFrame:
    """The chance that each customer known before ``start`` orders in the ``days`` days from it on.

    The same question is asked of up to four earlier periods, whose answers are
    known by ``start``; a logistic regression learns from them how recency and
    frequency lead to a return. Only lines before ``start`` are read.
    """
    first_moment = F.lit(start).cast("date").cast("timestamp_ntz")
    order_days = (
        lines.where(F.col("customer_id").isNotNull() & (F.col("order_time") < first_moment))
        .select("customer_id", F.to_date("order_time").alias("day"))
        .distinct()
    )
    cuts = F.array(*[F.date_sub(F.lit(start).cast("date"), days * i) for i in range(1, PERIODS + 1)])
    past = order_days.withColumn("cut", F.explode(cuts))
    ahead = F.datediff("day", "cut")
    returned = past.where((ahead >= 0) & (ahead < days)).select("cut", "customer_id", F.lit(1.0).alias("returned")).distinct()
    examples = _habits(past, days).join(returned, ["cut", "customer_id"], "left").fillna(0.0, ["returned"]).persist()
    now = _habits(order_days.withColumn("cut", F.lit(start).cast("date")), days)
    seen = examples.agg(F.min("returned").alias("least"), F.max("returned").alias("most")).first()
    if seen.least == seen.most:
        # Nothing to tell customers apart by: all returned, none did, or there is no earlier period.
        chance = F.lit(0.5 if seen.least is None else seen.least)
        return now.select("customer_id", chance.alias("chance"))
    assembler = VectorAssembler(inputCols=HABITS, outputCol="features")
    model = LogisticRegression(labelCol="returned", regParam=1e-4).fit(assembler.transform(examples))
    examples.unpersist()
    scored = model.transform(assembler.transform(now))
    return scored.select("customer_id", vector_to_array("probability")[1].alias("chance"))


# DuckDB cross-check.
CUSTOMER_RETENTION_COHORTS_SQL = f"""
WITH m AS (SELECT DISTINCT customer_id, date_trunc('month', order_time)::DATE AS month FROM customer_orders WHERE customer_id IS NOT NULL),
f AS (SELECT customer_id, min(month) AS cohort_month FROM m GROUP BY customer_id),
s AS (SELECT cohort_month, count(*) AS size FROM f GROUP BY cohort_month),
c AS (SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INTEGER) AS months_since, count(*) AS customers
      FROM m JOIN f USING (customer_id) GROUP BY 1, 2)
SELECT cohort_month, months_since, customers, {half_up_sql('100 * customers', 'size')} AS retention_pct
FROM c JOIN s USING (cohort_month)"""
