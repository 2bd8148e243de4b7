"""How many couriers are on the road at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ovenstat.operators.cleaning import CLEAN_LAYER_SQL

MICROS_PER_MINUTE = 60_000_000


def time_on_road(runs: DataFrame) -> DataFrame:
    """Separate spans ``runner_id, day, start, end`` in which a runner is on the road.

    A run lasts from its pickup for ``duration`` minutes. It is cut at
    midnight, and the overlapping or touching pieces of a runner and day become
    one span. Of pieces that start together only the longest counts, so a busy
    runner's day has at most one piece per second, however many runs were
    re-sent.
    """
    length = (F.col("duration") * F.lit(MICROS_PER_MINUTE)).cast("bigint")
    timed = runs.where(F.col("pickup_time").isNotNull() & (F.col("duration") > 0)).select(
        "runner_id",
        F.col("pickup_time").alias("start"),
        (F.col("pickup_time") + F.make_dt_interval(secs=length / F.lit(1_000_000).cast("decimal(18,0)"))).alias("end"),
    )
    last_moment = F.col("end") - F.expr("INTERVAL 1 MICROSECOND")
    days = F.explode(F.sequence(F.to_date("start"), F.to_date(last_moment), F.expr("INTERVAL 1 DAY")))
    midnight = F.col("day").cast("timestamp_ntz")
    pieces = (
        timed.withColumn("day", days)
        .select(
            "runner_id",
            "day",
            F.greatest("start", midnight).alias("start"),
            F.least("end", midnight + F.expr("INTERVAL 1 DAY")).alias("end"),
        )
        .groupBy("runner_id", "day", "start")
        .agg(F.max("end").alias("end"))
    )
    by_start = Window.partitionBy("runner_id", "day").orderBy("start")
    reached = F.max("end").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.when(reached >= F.col("start"), 0).otherwise(1)
    return (
        pieces.withColumn("opens", opens)
        .withColumn("span", F.sum("opens").over(by_start))
        .groupBy("runner_id", "day", "span")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .drop("span")
    )


def fleet_peak_by_day(runs: DataFrame) -> DataFrame:
    """Per day, the most runners on the road at one moment and the first such moment.

    Spans are turned into changes of the count, summed per moment before the
    running total, so a day's window holds one row per distinct moment.
    """
    spans = time_on_road(runs)
    changes = spans.select(
        "day",
        F.explode(
            F.array(
                F.struct(F.col("start").alias("moment"), F.lit(1).alias("change")),
                F.struct(F.col("end").alias("moment"), F.lit(-1).alias("change")),
            )
        ).alias("c"),
    )
    moments = changes.groupBy("day", F.col("c.moment").alias("moment")).agg(F.sum("c.change").alias("change"))
    on_road = moments.withColumn("runners", F.sum("change").over(Window.partitionBy("day").orderBy("moment")))
    return on_road.groupBy("day").agg(
        F.max("runners").cast("bigint").alias("peak_runners"),
        F.min_by("moment", F.struct(-F.col("runners"), F.col("moment"))).alias("peak_time"),
    )


# DuckDB cross-check: at every pickup and midnight, the distinct runners then on the road.
FLEET_PEAK_BY_DAY_SQL = f"""{CLEAN_LAYER_SQL},
r AS (SELECT runner_id, pickup_time AS s, pickup_time + to_microseconds(CAST(duration * 60000000 AS BIGINT)) AS e
      FROM runs WHERE pickup_time IS NOT NULL AND duration > 0),
moments AS (
  SELECT DISTINCT s AS m FROM r
  UNION
  SELECT unnest(generate_series(date_trunc('day', s) + INTERVAL 1 DAY, e - INTERVAL 1 MICROSECOND, INTERVAL 1 DAY)) FROM r),
counts AS (SELECT m, count(DISTINCT runner_id) AS n FROM moments JOIN r ON s <= m AND m < e GROUP BY m)
SELECT CAST(m AS DATE) AS day, max(n) AS peak_runners, arg_min(m, (-n, m)) AS peak_time
FROM counts GROUP BY 1"""
