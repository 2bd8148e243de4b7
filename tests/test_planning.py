"""Fleet, kitchen, forecast, pay and customer questions on small hand-worked rows."""

from __future__ import annotations

import datetime as dt
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from comparing import bag
from ovenstat.operators.cleaning import clean_order_lines, clean_runs
from ovenstat.operators.history import run_version_history
from ovenstat.operators.merge import merge_run_updates
from ovenstat.plans import customers, fairness, fleet, forecast, kitchen, payroll, pricing
from ovenstat.plans.common import line_run_pairs
from ovenstat.plans.ingredients import topping_use
from ovenstat.functions.predicates import not_cancelled
from ovenstat.sources.raw import RawTables
from seed import frame


def at(day: int, hour: int = 0, minute: int = 0, second: int = 0) -> dt.datetime:
    return dt.datetime(2021, 1, day, hour, minute, second)


def run(runner: int, pickup: str | None, duration: str | None, order: int = 1, distance="1", cancellation=None):
    return (order, runner, pickup, distance, duration, cancellation)


def runs(spark, rows):
    return clean_runs(frame(spark, "runner_orders", rows))


def lines(spark, rows):
    return clean_order_lines(frame(spark, "customer_orders", rows))


# Fleet ----------------------------------------------------------------------------

def peaks(spark, rows):
    return {r.day.day: (r.peak_runners, r.peak_time) for r in fleet.fleet_peak_by_day(runs(spark, rows)).collect()}


def test_fleet_peak_counts_runners_not_runs(spark):
    rows = [
        run(1, "2021-01-01 10:00:00", "60"),
        run(1, "2021-01-01 10:30:00", "60"),  # the same runner again
        run(1, "2021-01-01 10:30:00", "60"),  # re-sent
        run(2, "2021-01-01 11:20:00", "30"),
        run(3, "2021-01-01 11:30:00", "10"),  # runner 1 is back by now
        run(4, "2021-01-01 11:30:00", "0"),
        run(5, None, "50"),
        run(6, "2021-01-01 11:30:00", None),
    ]
    assert peaks(spark, rows) == {1: (2, at(1, 11, 20))}


def test_fleet_peak_over_midnight(spark):
    rows = [
        run(1, "2021-01-01 23:50:00", "20"),
        run(2, "2021-01-02 00:10:00", "5"),  # starts as the first one ends
        run(3, "2021-01-03 23:00:00", "60"),  # ends at midnight: not on the road on the 4th
        run(4, "2021-01-05 12:00:00", "2880.5"),  # two days long
    ]
    assert peaks(spark, rows) == {
        1: (1, at(1, 23, 50)), 2: (1, at(2)), 3: (1, at(3, 23)), 5: (1, at(5, 12)), 6: (1, at(6)), 7: (1, at(7)),
    }


def test_fleet_peak_without_runs(spark):
    assert peaks(spark, []) == {}


# Kitchen --------------------------------------------------------------------------

TOPPINGS = [(1, "Basil"), (2, "feta"), (3, "Égg"), (4, None), (5, "Basil")]
RECIPES = [(1, "2,1,1"), (2, None)]


@pytest.mark.parametrize("pizza, exclusions, extras, ticket", [
    (1, None, None, "2xBasil, feta"),
    (1, "1", None, "Basil, feta"),
    (1, "1,1,1,2", None, ""),
    (1, "1,1,1", "1", "Basil, feta"),
    (1, "", "5, 3,3", "2xBasil, Basil, feta, 2xÉgg"),
    (1, "99", "4,99,x", "2xBasil, feta"),
    (2, None, None, ""),
    (None, "1", "2", "feta"),
    (7, None, "2,2", "2xfeta"),
])
def test_kitchen_ticket(spark, pizza, exclusions, extras, ticket):
    order = lines(spark, [(1, 1, pizza, exclusions, extras, at(1))])
    got = kitchen.kitchen_tickets(order, frame(spark, "pizza_recipes", RECIPES), frame(spark, "pizza_toppings", TOPPINGS))
    assert [r.ingredients for r in got.collect()] == [ticket]


def test_menu_affinity(spark):
    orders = {1: [1, 2, 2], 2: [1, 2], 3: [1], 4: [3, 9], 5: [None]}  # 9 is not on the menu
    rows = [(o, 1, p, None, None, at(1)) for o, items in orders.items() for p in items]
    menu = frame(spark, "pizza_names", [(1, "a"), (2, "b"), (3, "c")])
    got = [tuple(r) for r in kitchen.menu_affinity(lines(spark, rows), menu).collect()]
    assert got == [(1, 2, 2, pytest.approx(2 * 4 / (3 * 2)))]


# Run history and pay ----------------------------------------------------------------

UPDATES = [
    (1, 1, "2021-01-01 10:00:00", "6", "9", None, at(9)),
    (1, 1, "2021-01-01 10:00:00", "6", "9", None, at(9)),  # re-sent
    (1, 2, "2021-01-01 10:00:00", "7", "9", None, at(9)),  # tied with the one before, and greater
    (1, 2, "2021-01-01 10:00:00", None, "9", None, at(20)),
    (3, 1, "2021-01-02 10:00:00", "2", "9", None, at(3)),
]
RUNS = [run(1, "2021-01-01 10:00:00", "9", 1, "5"), run(1, "2021-01-01 10:00:00", "9", 1, "5"), run(1, None, None, 2, "4")]


def history(spark, run_rows=RUNS, updates=UPDATES):
    return run_version_history(frame(spark, "runner_orders", run_rows), frame(spark, "run_updates", updates))


def test_run_version_history(spark):
    got = [(r.order_id, r.distance, r.valid_from, r.valid_to, r.is_current) for r in history(spark).collect()]
    assert sorted(got, key=str) == sorted([
        (1, Decimal(5), None, at(9), False),
        (1, Decimal(5), None, at(9), False),
        (1, Decimal(6), at(9), at(9), False),
        (1, Decimal(7), at(9), at(20), False),
        (1, None, at(20), None, True),
        (2, Decimal(4), None, None, True),
        (3, Decimal(2), at(3), None, True),
    ], key=str)


def test_current_versions_are_the_merged_runs(spark, sf01):
    t = RawTables(spark, sf01)
    current = run_version_history(t.runner_orders, t.run_updates).where("is_current").drop("valid_to", "is_current")
    assert bag(current.collect()) == bag(merge_run_updates(t.runner_orders, t.run_updates).collect())


def test_weekly_payroll(spark):
    got = payroll.weekly_payroll(history(spark), rate_per_km=0.333)
    day = lambda d: dt.date(2021, 1, d)
    assert bag(got.collect()) == bag([
        (1, day(1), Decimal(7), Decimal("2.33")),  # orders 1 and 3
        (1, day(8), Decimal(-5), Decimal("-1.66")),  # order 1 went to runner 2: 0.67 in all is left
        (2, day(8), Decimal(7), Decimal("2.33")),
        (2, day(15), Decimal(-7), Decimal("-2.33")),  # the distance was withdrawn
    ])


# Forecast ---------------------------------------------------------------------------

def forecast_of(t, order_lines, start):
    weekly = forecast.use_by_week(order_lines, t.runs, t.pizza_recipes, t.pizza_toppings, start)
    return forecast.topping_demand_forecast(weekly, t.pizza_toppings, start)


def test_forecast_keeps_up_with_the_mean(spark, sf01):
    t = RawTables(spark, sf01)
    start = forecast.default_start(t.lines)
    got = forecast_of(t, t.lines, start).toPandas()
    assert len(got) == 4 * t.pizza_toppings.count() and (got.predicted_quantity >= 0).all()
    dated = t.lines.withColumn("day", F.to_date("order_time"))
    used = topping_use(line_run_pairs(dated, t.runs, not_cancelled()), t.pizza_recipes, "day").toPandas()
    days = (start - t.lines.agg(F.to_date(F.min("order_time"))).first()[0]).days
    error = mean_error = 0
    for row in got.itertuples():
        own = used[used.topping_id == row.topping_id]
        week = (own.day >= row.week_start) & (own.day < row.week_start + dt.timedelta(days=7))
        actual = own[week].quantity.sum()
        error += abs(actual - row.predicted_quantity)
        mean_error += abs(actual - 7 * own[own.day < start].quantity.sum() / days)
    assert error <= 1.25 * mean_error


def test_forecast_ignores_later_lines(spark, sf01):
    t = RawTables(spark, sf01)
    start = dt.date(2021, 6, 1)
    later = F.col("order_time") >= F.lit(start).cast("timestamp_ntz")
    changed = t.lines.where(~later).union(t.lines.where(later).limit(50))
    assert bag(forecast_of(t, changed, start).collect()) == bag(forecast_of(t, t.lines, start).collect())


def test_forecast_follows_a_change_of_demand(spark):
    menu = {"pizza_recipes": [(1, "1")], "pizza_toppings": [(1, "Basil"), (2, "Feta")]}
    recipes, toppings = (frame(spark, name, rows) for name, rows in menu.items())
    start = dt.date(2021, 12, 1)
    rows = []
    for age in range(1, 200):  # one a day, then ten a day in the last 100 days
        day = dt.datetime(2021, 12, 1, 12) - dt.timedelta(days=age)
        rows += [(age, 1, 1, None, None, day)] * (10 if age <= 100 else 1)
    delivered = runs(spark, [run(1, None, None, age) for age in range(1, 200)])
    weekly = forecast.use_by_week(lines(spark, rows), delivered, recipes, toppings, start)
    got = {(r.topping_id, r.week_start): r.predicted_quantity for r in forecast.topping_demand_forecast(weekly, toppings, start).collect()}
    assert len(got) == 8
    assert got[1, start] == pytest.approx(70, rel=0.1) and got[2, start] == 0


def test_forecast_without_a_past(spark):
    toppings = frame(spark, "pizza_toppings", [(1, "Basil")])
    weekly = forecast.use_by_week(lines(spark, []), runs(spark, []), frame(spark, "pizza_recipes", []), toppings, dt.date(2021, 1, 1))
    assert [r.predicted_quantity for r in forecast.topping_demand_forecast(weekly, toppings, dt.date(2021, 1, 1)).collect()] == [0] * 4


# Customers --------------------------------------------------------------------------

def test_cohorts(spark):
    months = {1: [1, 1, 3], 2: [1], 3: [2, 3], None: [1]}
    rows = [(m, c, 1, None, None, dt.datetime(2021, m, 5)) for c, ms in months.items() for m in ms]
    got = {tuple(r) for r in customers.customer_retention_cohorts(lines(spark, rows)).collect()}
    jan, feb = dt.date(2021, 1, 1), dt.date(2021, 2, 1)
    assert got == {(jan, 0, 2, 100.0), (jan, 2, 1, 50.0), (feb, 0, 1, 100.0), (feb, 1, 1, 100.0)}


def behaviour(spark, rows):
    return spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "customer_id long, recency int, orders long, spend decimal(20,2)")


def test_segments_are_compact_and_ordered_by_spend(spark, sf01):
    t = RawTables(spark, sf01)
    known = customers.customer_behaviour(pricing.customer_summary(t.lines, t.runs), t.lines).cache()
    got = known.join(customers.customer_segments(known), "customer_id").toPandas()
    assert len(got) == known.count() and set(got.segment) == {1, 2, 3, 4}
    points = got[customers.BEHAVIOUR].astype(float).map(lambda x: __import__("math").log1p(x))
    points = (points - points.mean()) / points.std(ddof=0)
    within = sum(((g - g.mean()) ** 2).to_numpy().sum() for _, g in points.groupby(got.segment))
    assert within <= 0.5 * (points ** 2).to_numpy().sum()
    spend = got.assign(spend=got.spend.astype(float)).groupby("segment").spend.mean()
    assert spend.is_monotonic_decreasing
    assert (got.groupby(customers.BEHAVIOUR).segment.nunique() == 1).all()


@pytest.mark.parametrize("rows, segments", [
    ([], set()),
    ([(1, 1, Decimal(5))] * 5, {1}),
    ([(1, 1, Decimal(5))] * 5 + [(1, 1, Decimal(6))], {1, 2}),
    ([(1, 1, Decimal(0))] * 50 + [(1, 1, Decimal(i)) for i in (1, 2, 3)], {1, 2, 3, 4}),
])
def test_segments_of_few_different_customers(spark, rows, segments):
    got = customers.customer_segments(behaviour(spark, rows)).collect()
    assert len(got) == len(rows) and {r.segment for r in got} == segments


def test_return_chance_beats_the_mean(spark, sf01):
    order_lines = RawTables(spark, sf01).lines
    start = customers.return_start(order_lines)
    got = customers.customer_return_chance(order_lines, start)
    first = F.lit(start).cast("timestamp_ntz")
    back = order_lines.where(F.col("order_time") >= first).select("customer_id", F.lit(1.0).alias("back")).distinct()
    seen = got.join(back, "customer_id", "left").fillna(0.0, ["back"]).toPandas()
    assert len(seen) == order_lines.where(F.col("order_time") < first).agg(F.count_distinct("customer_id")).first()[0]
    assert seen.chance.between(0, 1).all()
    assert ((seen.chance - seen.back) ** 2).mean() <= 0.97 * seen.back.var(ddof=0)
    before = order_lines.where(F.col("order_time") < first)
    again = dict(map(tuple, customers.customer_return_chance(before, start).collect()))
    assert again == pytest.approx(dict(zip(seen.customer_id, seen.chance)), abs=1e-6)


@pytest.mark.parametrize("days, chance", [([], None), ([5], 0.5)])
def test_return_chance_without_a_past(spark, days, chance):
    order_lines = lines(spark, [(1, 1, 1, None, None, at(d)) for d in days])
    got = customers.customer_return_chance(order_lines, dt.date(2021, 1, 6)).collect()
    assert [r.chance for r in got] == ([] if chance is None else [chance])


# Ratings ------------------------------------------------------------------------------

def test_fair_ratings_follow_the_plane(spark):
    rows = [(r, 5 - 0.1 * d - 0.2 * p, d, p) for r, d, p in [(1, 1.0, 1.0), (1, 9.0, 2.0), (2, 4.0, 4.0), (3, 2.0, 7.0)]]
    got = fairness.fair_runner_ratings(spark.createDataFrame(rows, "runner_id long, rating double, distance double, pizzas double"))
    for r in got.collect():
        assert r.expected_rating == pytest.approx(r.average_rating)


def test_fair_ratings_when_distance_and_size_go_together(spark):
    rows = [(1, 5.0, 1.0, 1.0), (1, 3.0, 2.0, 2.0), (2, 2.0, 2.0, 2.0), (3, 1.0, 3.0, 3.0)]
    schema = "runner_id long, rating double, distance double, pizzas double"
    got = {r.runner_id: r.expected_rating for r in fairness.fair_runner_ratings(spark.createDataFrame(rows, schema)).collect()}
    # The line through the four ratings falls from 4.75 by 2 a step.
    assert got == pytest.approx({1: 3.75, 2: 2.75, 3: 0.75})
    alike = [(1, 5.0, 2.0, 1.0), (2, 3.0, 2.0, 1.0)]
    got = fairness.fair_runner_ratings(spark.createDataFrame(alike, schema)).collect()
    assert [r.expected_rating for r in got] == [4.0, 4.0]
    assert fairness.fair_runner_ratings(spark.createDataFrame([], schema)).collect() == []


# Stored tables ------------------------------------------------------------------------

@pytest.mark.parametrize("job, table", [
    ("clean_order_lines", "lines"), ("clean_runs", "runs"), ("invalid_runs", "runs_quarantine"),
    ("delivery_report", "delivery_report"), ("upsert_run_updates", "merged_runs"),
    ("publish_delivery_tables", "delivery_tables"),
])
def test_failed_rewrite_leaves_the_table_before_it(spark, monkeypatch, job, table):
    from ovenstat import jobs
    from ovenstat.sources.store import TableStore
    from seed import write_dataset

    folder = write_dataset(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    getattr(jobs, job)(spark, folder).collect()
    store = TableStore.for_dataset(spark, folder)
    before = {name: bag(df.collect()) for name, df in store.current(table).items()}
    broken = F.expr("raise_error('stopped')")
    monkeypatch.setattr(RawTables, "table", lambda self, name: frame(spark, name, []).limit(0).union(
        spark.range(1).select(*[broken.cast(f.dataType).alias(f.name) for f in frame(spark, name, []).schema])
    ))
    with pytest.raises(Exception, match="stopped"):
        getattr(jobs, job)(spark, folder)
    assert {name: bag(df.collect()) for name, df in store.current(table).items()} == before
