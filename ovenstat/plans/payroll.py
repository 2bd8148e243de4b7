"""Weekly pay statements for runners, with corrections settled when they are made."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ovenstat.functions.time import DEFAULT_ANCHOR, period_start
from ovenstat.operators.history import RUN_HISTORY_CTE
from ovenstat.plans.common import MONEY, money
from ovenstat.plans.pricing import RATE_PER_KM


def weekly_payroll(history: DataFrame, rate_per_km=RATE_PER_KM, anchor: dt.date = DEFAULT_ANCHOR) -> DataFrame:
    """Kilometres and pay per runner and week: ``runner_id, week_start, km, amount``.

    ``history`` is the runs' version history. A version's distance is paid in
    the week it starts and taken back in the week a later version replaces it,
    so a correction never changes a past statement. Initial versions start at
    their pickup; re-sent ones count once. A statement's amount is the rounded
    pay for all kilometres so far less that of the week before, so rounding
    never adds up.
    """
    measured = history.where(F.col("distance").isNotNull())
    initial = measured.where(F.col("valid_from").isNull()).distinct()
    versions = measured.where(F.col("valid_from").isNotNull()).unionByName(initial)
    starts = F.coalesce("valid_from", "pickup_time")
    counted = versions.withColumn("starts", starts).where(
        F.col("starts").isNotNull() & (F.col("valid_to").isNull() | (F.col("valid_to") > F.col("starts")))
    )
    entries = counted.select(
        "runner_id",
        F.explode(
            F.array(
                F.struct(F.col("starts").alias("at"), F.col("distance").alias("km")),
                F.struct(F.col("valid_to").alias("at"), (-F.col("distance")).alias("km")),
            )
        ).alias("e"),
    ).where(F.col("e.at").isNotNull())
    weekly = entries.groupBy("runner_id", period_start("e.at", anchor).alias("week_start")).agg(
        F.sum("e.km").cast(MONEY).alias("km")
    )
    by_week = Window.partitionBy("runner_id").orderBy("week_start")
    so_far = F.round(money(rate_per_km) * F.sum("km").over(by_week), 2)
    paid = weekly.where("km != 0").withColumn("so_far", so_far)
    before = F.coalesce(F.lag("so_far").over(by_week), money(0))
    return paid.select("runner_id", "week_start", "km", (F.col("so_far") - before).cast(MONEY).alias("amount"))


# DuckDB cross-check.
_WEEK = "CAST(DATE '2021-01-01' + CAST(7 * floor(date_diff('day', DATE '2021-01-01', CAST({t} AS DATE)) / 7) AS INTEGER) AS DATE)"
WEEKLY_PAYROLL_SQL = f"""{RUN_HISTORY_CTE},
v AS (SELECT * FROM history WHERE valid_from IS NOT NULL UNION ALL SELECT DISTINCT * FROM history WHERE valid_from IS NULL),
c AS (SELECT *, coalesce(valid_from, pickup_time) AS starts FROM v WHERE distance IS NOT NULL),
e AS (SELECT runner_id, {_WEEK.format(t='starts')} AS week_start, distance AS km FROM c
      WHERE starts IS NOT NULL AND (valid_to IS NULL OR valid_to > starts)
      UNION ALL
      SELECT runner_id, {_WEEK.format(t='valid_to')}, -distance FROM c WHERE valid_to > starts),
w AS (SELECT runner_id, week_start, sum(km) AS km FROM e GROUP BY ALL HAVING sum(km) <> 0),
r AS (SELECT *, round(CAST(0.30 AS DECIMAL(3,2)) * CAST(sum(km) OVER (PARTITION BY runner_id ORDER BY week_start) AS DECIMAL(20,2)), 2) AS so_far FROM w)
SELECT runner_id, week_start, CAST(km AS DECIMAL(20,2)) AS km,
       CAST(so_far - coalesce(lag(so_far) OVER (PARTITION BY runner_id ORDER BY week_start), 0) AS DECIMAL(20,2)) AS amount
FROM r"""
