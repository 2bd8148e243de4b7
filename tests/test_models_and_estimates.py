"""Learned and approximate answers, checked against exact or held-out measures."""

from __future__ import annotations

import math

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F
from pyspark.sql import Window

from ovenstat.plans import models, orders, runners
from ovenstat.sources.raw import RawTables


@pytest.fixture(scope="module")
def t(spark, sf01):
    return RawTables(spark, sf01)


def test_approx_unique_orders_within_two_percent(t):
    approx = orders.approx_unique_orders(t.lines).first()[0]
    exact = orders.unique_orders(t.lines).first()[0]
    assert abs(approx - exact) <= 0.02 * exact
    # Independent of how rows are split.
    again = orders.approx_unique_orders(t.lines.repartition(13)).first()[0]
    assert again == approx


def test_approx_customers_by_month_within_five_percent(t):
    approx = orders.approx_unique_customers_by_month(t.lines)
    exact = t.lines.groupBy(F.trunc(F.to_date("order_time"), "month").alias("month_start")).agg(
        F.count_distinct("customer_id").alias("exact")
    )
    for r in approx.join(exact, "month_start").collect():
        assert abs(r.approx_customers - r.exact) <= 0.05 * r.exact


def test_quantiles_have_valid_ranks(t):
    q = runners.duration_quantiles_by_runner(t.runs)
    timed = t.runs.where(F.col("duration").isNotNull()).select("runner_id", F.col("duration").cast("double").alias("d"))
    w = Window.partitionBy("runner_id").orderBy("d")
    ranked = timed.select("runner_id", "d", F.rank().over(w).alias("lo"), F.count(F.lit(1)).over(w).alias("hi"))
    spans = ranked.groupBy("runner_id", "d").agg(F.min("lo").alias("lo"), F.max("hi").alias("hi"))
    checked = q.join(spans.withColumnRenamed("d", "p50").withColumnRenamed("lo", "lo50").withColumnRenamed("hi", "hi50"), ["runner_id", "p50"]) \
        .join(spans.withColumnRenamed("d", "p90").withColumnRenamed("lo", "lo90").withColumnRenamed("hi", "hi90"), ["runner_id", "p90"])
    rows = checked.collect()
    assert len(rows) == q.count()
    for r in rows:
        tol = max(1, 0.01 * r.runs)
        for p, lo, hi in ((0.5, r.lo50, r.hi50), (0.9, r.lo90, r.hi90)):
            target = math.ceil(p * r.runs)
            assert lo - tol <= target <= hi + tol
        assert r.p50 <= r.p90


def test_rating_model_beats_mean(t, spark, tmp_path):
    ex = models.rating_examples(t.lines, t.runs, t.kept_ratings).cache()
    scored = models.rating_model(ex, str(tmp_path / "rating")).join(ex, "order_id")
    assert scored.count() == ex.count()
    mean = ex.agg(F.avg("label")).first()[0]
    m = scored.agg(
        F.avg(F.abs(F.col("predicted_rating") - F.col("label"))).alias("mae"),
        F.avg(F.abs(F.lit(mean) - F.col("label"))).alias("base"),
        F.min("predicted_rating").alias("lo"), F.max("predicted_rating").alias("hi"),
    ).first()
    assert m.mae <= 0.9 * m.base
    assert 1 <= m.lo and m.hi <= 5
    assert (tmp_path / "rating").exists()


def test_cancellation_risk_ranks_cancellations(t, tmp_path):
    ex = models.cancellation_examples(t.lines, t.runs).cache()
    scored = models.cancellation_risk(ex, str(tmp_path / "risk")).join(ex, "order_id")
    auc = BinaryClassificationEvaluator(rawPredictionCol="risk", labelCol="label").evaluate(scored)
    assert auc >= 0.60
    r = scored.agg(F.min("risk"), F.max("risk")).first()
    assert 0 <= r[0] and r[1] <= 1


def test_duration_estimate_beats_mean(t, tmp_path):
    ex = models.duration_examples(t.runs).cache()
    model = models._fit(ex, models.DURATION_FEATURES, models._forest_regressor())
    scored = model.transform(ex).select("label", F.greatest(F.lit(0.0), "prediction").alias("p"))
    mean = ex.agg(F.avg("label")).first()[0]
    m = scored.agg(F.avg(F.abs(F.col("p") - F.col("label"))).alias("mae"),
                   F.avg(F.abs(F.lit(mean) - F.col("label"))).alias("base"), F.min("p").alias("lo")).first()
    assert m.mae <= 0.6 * m.base and m.lo >= 0
    assert models.duration_estimate(ex, str(tmp_path / "dur")).count() == ex.count()


def test_lead_time_by_hour_against_brute_force(t):
    got = {r.order_hour: r for r in runners.order_lead_time_by_hour(t.lines, t.runs).collect()}
    first = t.lines.groupBy("order_id").agg(F.min("order_time").alias("ot"))
    waits = (
        t.runs.where(F.col("pickup_time").isNotNull()).join(first, "order_id")
        .where(F.col("pickup_time") > F.col("ot"))
        .select(F.hour("ot").alias("h"), F.timestamp_diff("MINUTE", F.col("ot"), F.col("pickup_time")).alias("m"))
        .toPandas()
    )
    assert set(got) == set(waits.h.unique())
    for h, grp in waits.groupby("h"):
        row = got[h]
        assert row.runs == len(grp)
        assert abs(row.avg_minutes - grp.m.mean()) <= 0.005 + 1e-9
        values = sorted(grp.m)
        n = len(values)
        lo = values.index(row.p90_minutes) + 1
        hi = n - values[::-1].index(row.p90_minutes)
        tol = max(1, 0.01 * n)
        assert lo - tol <= math.ceil(0.9 * n) <= hi + tol
