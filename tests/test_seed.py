"""Hand-worked answers on the ten-order sample."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from ovenstat.operators.cleaning import clean_order_lines, clean_runs
from ovenstat.operators.ratings import kept_ratings
from ovenstat.plans import ingredients, orders, pricing, reports, runners
from seed import SEED_ROWS, frame


@pytest.fixture(scope="module")
def t(spark):
    class Tables:
        pass

    x = Tables()
    for name, rows in SEED_ROWS.items():
        setattr(x, name, frame(spark, name, rows))
    x.lines = clean_order_lines(x.customer_orders).cache()
    x.runs = clean_runs(x.runner_orders).cache()
    x.kept = kept_ratings(x.ratings, x.runs)
    return x


def rows(df):
    return [tuple(r) for r in df.collect()]


def as_dict(df, key=0, value=1):
    return {r[key]: r[value] for r in df.collect()}


def test_counts(t):
    assert rows(orders.pizzas_ordered(t.lines)) == [(14,)]
    assert rows(orders.unique_orders(t.lines)) == [(10,)]
    assert rows(orders.successful_orders_total(t.runs)) == [(8,)]
    assert as_dict(orders.successful_orders_by_runner(t.runs)) == {1: 4, 2: 3, 3: 1}
    assert as_dict(orders.delivered_by_pizza(t.lines, t.runs)) == {1: 9, 2: 3}


def test_pizzas_by_customer(t):
    assert rows(orders.pizzas_by_customer(t.lines, t.pizza_names)) == [
        (101, "Meatlovers", 2), (101, "Vegetarian", 1), (102, "Meatlovers", 2), (102, "Vegetarian", 1),
        (103, "Meatlovers", 3), (103, "Vegetarian", 1), (104, "Meatlovers", 3), (105, "Vegetarian", 1),
    ]


def test_largest_order_and_changes(t):
    assert rows(orders.largest_delivered_order(t.lines, t.runs)) == [(4, 3)]
    got = {r[0]: (r[1], r[2]) for r in orders.changes_by_customer(t.lines, t.runs).collect()}
    assert got == {101: (2, 0), 102: (3, 0), 103: (0, 3), 104: (1, 2), 105: (0, 1)}
    both = as_dict(orders.both_changes_by_customer(t.lines, t.runs))
    assert both == {101: 0, 102: 0, 103: 0, 104: 1, 105: 0}


def test_volume(t):
    assert rows(orders.volume_by_hour(t.lines)) == [
        ("11:00", 1), ("13:00", 3), ("18:00", 3), ("19:00", 1), ("21:00", 3), ("23:00", 3)
    ]
    assert rows(orders.volume_by_weekday(t.lines)) == [
        ("Friday", 1), ("Saturday", 5), ("Thursday", 3), ("Wednesday", 5)
    ]


def test_signups(t):
    assert rows(runners.signups_by_week(t.runners)) == [
        (dt.date(2021, 1, 1), 2), (dt.date(2021, 1, 8), 1), (dt.date(2021, 1, 15), 1)
    ]


def test_pickup_times(t):
    assert as_dict(runners.pickup_time_by_runner(t.lines, t.runs)) == {
        1: "15.68 Minutes", 2: "23.72 Minutes", 3: "10.47 Minutes"
    }
    assert as_dict(runners.pickup_time_by_runner_per_order(t.lines, t.runs)) == {
        1: "14.33 Minutes", 2: "20.01 Minutes", 3: "10.47 Minutes"
    }


def test_prep_time(t):
    prep = runners.prep_time_by_order(t.lines, t.runs)
    got = {r[0]: (r[1], r[2]) for r in prep.collect()}
    assert got == {1: (1, 10), 2: (1, 10), 3: (2, 21), 4: (3, 29), 5: (1, 10), 7: (1, 10), 8: (1, 20), 10: (2, 15)}
    assert rows(runners.prep_time_by_size(prep)) == [(1, 12.0), (2, 18.0), (3, 29.0)]
    trend = runners.prep_time_trend(prep).first()
    assert trend["orders"] == 8 and trend["slope"] > 0


def test_distances_and_speeds(t):
    assert as_dict(runners.distance_by_customer(t.lines, t.runs)) == {
        101: 20.0, 102: 16.73, 103: 23.4, 104: 10.0, 105: 25.0
    }
    assert as_dict(runners.distance_by_customer_per_order(t.lines, t.runs))[102] == 18.4
    assert rows(runners.delivery_time_range(t.runs)) == [("30 Minutes",)]
    speeds = {r[1]: r[2] for r in runners.speed_by_delivery(t.runs).collect()}
    assert speeds == {
        1: "37.50 km/h", 2: "44.44 km/h", 3: "40.20 km/h", 4: "35.10 km/h", 5: "40.00 km/h",
        7: "60.00 km/h", 8: "93.60 km/h", 10: "60.00 km/h",
    }
    assert as_dict(runners.success_rate_by_runner(t.runs)) == {1: 100.0, 2: 75.0, 3: 50.0}


def test_ingredients(t):
    assert ingredients.standard_ingredients(t.pizza_recipes, t.pizza_toppings, t.pizza_names).count() == 14
    extras = [(r[1], r[2]) for r in ingredients.extras_frequency(t.lines, t.pizza_toppings).collect()]
    assert extras == [("Bacon", 4), ("Cheese", 1), ("Chicken", 1)]
    excl = [(r[1], r[2]) for r in ingredients.exclusions_frequency(t.lines, t.pizza_toppings).collect()]
    assert excl == [("Cheese", 4), ("BBQ Sauce", 1), ("Mushrooms", 1)]
    labels = ingredients.order_item_labels(t.lines, t.pizza_names, t.pizza_toppings)
    got = sorted(r.order_item for r in labels.collect() if r.order_id in (9, 10))
    assert got == [
        "Meat Lovers",
        "Meat Lovers - Exclude BBQ Sauce, Mushrooms - Extra Bacon, Cheese",
        "Meat Lovers - Exclude Cheese - Extra Bacon, Chicken",
    ]
    assert labels.count() == 14


def test_pricing(t):
    assert rows(pricing.revenue(t.lines, t.runs)) == [(Decimal("108.00"), Decimal("30.00"), Decimal("138.00"))]
    assert rows(pricing.revenue_with_extras(t.lines, t.runs)) == [
        (Decimal("111.00"), Decimal("31.00"), Decimal("142.00"))
    ]
    profit = pricing.net_profit(t.lines, t.runs).first()
    assert profit["total_paid_to_runners"] == Decimal("43.56")
    assert profit["remaining_amount"] == Decimal("94.44")


def test_ratings_and_report(t):
    assert sorted(rows(t.kept)) == sorted(SEED_ROWS["ratings"])
    report = reports.delivery_report(t.lines, t.runs, t.kept)
    got = {r.order_id: (r.time_difference, r.pizzas_ordered, r.avg_speed) for r in report.collect()}
    assert len(got) == 8
    assert got[2] == (10, 1, 44.4)
    assert got[4] == (29, 3, 35.1)


def test_whole_case_job_stores_every_answer(spark):
    import tempfile

    from ovenstat.plans.case_questions import answer_case_questions
    from seed import write_dataset

    folder = write_dataset(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    summary = {r.question: r for r in answer_case_questions(spark, folder).collect()}
    assert len(summary) == 48
    assert summary["pizzas_ordered"].row_count == 1
    assert summary["delivery_report"].row_count == 8
    stored = spark.read.parquet(summary["revenue_with_extras"].stored_at).first()
    assert stored["total_earned"] == Decimal("142.00")
    assert spark.read.parquet(summary["pizzas_ordered"].stored_at).first()[0] == 14


def test_bucketed_clean_layer_gives_the_same_answers(spark, t):
    import tempfile

    from comparing import bag
    from ovenstat.sources.store import TableStore

    store = TableStore(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    lines = store.replace_bucketed(t.lines, "lines", "order_id", 4)
    runs = store.replace_bucketed(t.runs, "runs", "order_id", 4)
    for fn in (orders.delivered_by_pizza, pricing.customer_summary, runners.pickup_time_by_runner):
        assert bag(fn(lines, runs).collect()) == bag(fn(t.lines, t.runs).collect())
