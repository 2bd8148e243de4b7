"""Edge cases the example data lacks: dirty text, ties, zeros, empty input."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ovenstat.functions.lists import has_junk_token, parse_id_list
from ovenstat.functions.measures import leading_number, parse_pickup_time, plain_decimal
from ovenstat.functions.numeric import half_up_ratio
from ovenstat.functions.time import period_start
from ovenstat.operators.cleaning import clean_order_lines, clean_runs, invalid_runs, normalize_unit_labels
from ovenstat.operators.lists import explode_id_list, split_list_by_ordinal, split_list_recursive
from ovenstat.operators.merge import merge_run_updates
from ovenstat.operators.ratings import classify_ratings
from ovenstat.plans import orders, pricing, runners
from ovenstat.plans.common import MONEY, money
from seed import frame, ts


def one(spark, expr, value, dtype="string"):
    return spark.createDataFrame([(value,)], f"v {dtype}").select(expr(F.col("v")).alias("r")).first()["r"]


def test_list_parsing(spark):
    assert one(spark, parse_id_list, "7,,x, 0,99") == [7, 99]
    assert one(spark, parse_id_list, " 4 ,1,\t5") == [4, 1, 5]
    assert one(spark, parse_id_list, "04, 4, 99999999999") == [4, 4]
    assert one(spark, parse_id_list, None) == []
    assert one(spark, parse_id_list, "null") == []
    assert one(spark, parse_id_list, "NaN") == []
    assert one(spark, has_junk_token, "1, ,2") is False
    assert one(spark, has_junk_token, "1,x") is True
    assert one(spark, has_junk_token, "0") is True
    assert one(spark, parse_id_list, "4\n,5") == [5]
    assert one(spark, has_junk_token, "4\n") is True
    assert one(spark, has_junk_token, "99999999999") is False


def test_pickup_time_ends_with_the_seconds(spark):
    assert one(spark, parse_pickup_time, " 2021-01-01 10:00:00 ") == dt.datetime(2021, 1, 1, 10)
    assert one(spark, parse_pickup_time, "2021-01-01 10:00:00\n") is None


def test_rates_keep_all_their_places(spark):
    """10.00 km at 0.305 per km pay 3.05, not 3.10."""
    runs = spark.createDataFrame([(1, 7, Decimal("10.00"))], "order_id long, runner_id long, distance decimal(10,2)")
    paid = runs.select((money(0.305) * F.sum("distance")).cast(MONEY).alias("paid")).first()
    assert paid.paid == Decimal("3.05")


def test_measures(spark):
    for text in (" 7.5 km", "7.5km", "7.5", "7.50", "7.5 KM", "7.5 kms"):
        assert one(spark, leading_number, text) == Decimal("7.50")
    for text in ("", "null", "soon", "n/a", "   ", None):
        assert one(spark, leading_number, text) is None
    assert one(spark, leading_number, "0") == Decimal("0.00")
    assert one(spark, leading_number, "12.345km") == Decimal("12.35")
    assert one(spark, lambda c: plain_decimal(leading_number(c)), "12.10") == "12.1"
    assert one(spark, lambda c: plain_decimal(leading_number(c)), "100") == "100"
    assert one(spark, lambda c: plain_decimal(leading_number(c)), "0") == "0"
    assert one(spark, parse_pickup_time, " 2021-01-05 10:11:12 ") == dt.datetime(2021, 1, 5, 10, 11, 12)
    assert one(spark, parse_pickup_time, "2021-02-30 10:00:00") is None
    assert one(spark, parse_pickup_time, "2021-1-5 10:11:12") is None
    assert one(spark, parse_pickup_time, "null") is None


def test_unit_labels_idempotent(spark):
    raw = frame(spark, "runner_orders", [(1, 1, None, t, "8 MINS", None) for t in ("7.5km", " 7.5 km", "7.50", "7.5 KM")])
    labels = normalize_unit_labels(raw)
    assert {(r.distance, r.duration) for r in labels.collect()} == {("7.5 km", "8 minutes")}
    again = normalize_unit_labels(labels.select("order_id", F.lit(1).cast("long").alias("runner_id"),
                                                F.lit(None).cast("string").alias("pickup_time"), "distance",
                                                "duration", F.lit(None).cast("string").alias("cancellation")))
    assert {(r.distance, r.duration) for r in again.collect()} == {("7.5 km", "8 minutes")}


def test_half_up_rounding(spark):
    df = spark.createDataFrame([(201, 200), (-7, 2), (1, 3), (5, 0)], "n long, d long")
    got = [r[0] for r in df.select(half_up_ratio("n", "d")).collect()]
    assert got == [Decimal("1.01"), Decimal("-3.50"), Decimal("0.33"), None]


def test_period_start_floors_before_anchor(spark):
    assert one(spark, period_start, dt.date(2020, 12, 31), "date") == dt.date(2020, 12, 25)
    assert one(spark, period_start, dt.date(2021, 1, 7), "date") == dt.date(2021, 1, 1)
    assert one(spark, period_start, dt.date(2021, 1, 8), "date") == dt.date(2021, 1, 8)


def test_time_range_compares_numbers(spark):
    runs = clean_runs(frame(spark, "runner_orders", [(1, 1, None, None, "9", None), (2, 1, None, None, "100 mins", None)]))
    assert runners.delivery_time_range(runs).first()[0] == "91 Minutes"
    assert runners.delivery_time_range(runs.limit(0)).first()[0] is None


def test_ties_and_zero_duration(spark):
    lines = clean_order_lines(frame(spark, "customer_orders", [
        (5, 1, 1, None, "3", ts(1, "09:30:00")), (5, 1, 1, None, "2", ts(1, "09:30:00")),
        (3, 2, 1, None, "2", ts(1, "23:00:00")), (3, 2, 1, None, "3", ts(1, "23:00:00")),
    ]))
    runs = clean_runs(frame(spark, "runner_orders", [
        (5, 1, "2020-01-01 09:40:00", "10", "0", None), (3, 2, "2020-01-01 23:10:00", "5", "10", None),
    ]))
    assert orders.largest_delivered_order(lines, runs).first()["order_id"] == 3
    assert [r.order_hour for r in orders.volume_by_hour(lines).collect()] == ["9:00", "23:00"]
    speeds = {r.order_id: r.average_speed for r in runners.speed_by_delivery(runs).collect()}
    assert speeds == {5: None, 3: "30.00 km/h"}


def test_weighting_per_pizza_and_per_run(spark):
    lines = clean_order_lines(frame(spark, "customer_orders", [
        (1, 7, 1, None, None, ts(1, "10:00:00")), (1, 7, 1, None, None, ts(1, "10:00:00")),
        (1, 7, 1, None, None, ts(1, "10:00:00")), (2, 7, 1, None, None, ts(2, "10:00:00")),
    ]))
    runs = clean_runs(frame(spark, "runner_orders", [
        (1, 1, "2020-01-01 10:10:00", "10", "10", None), (2, 1, "2020-01-02 10:10:00", "20", "10", None),
    ]))
    assert runners.distance_by_customer(lines, runs).first()["average_distance"] == 12.5
    assert runners.distance_by_customer_per_order(lines, runs).first()["average_distance"] == 15.0
    assert pricing.net_profit(lines, runs).first()["total_paid_to_runners"] == Decimal("9.00")


def test_prep_time_truncates_and_skips_early_pickups(spark):
    lines = clean_order_lines(frame(spark, "customer_orders", [
        (1, 1, 1, None, None, ts(1, "10:00:00")), (1, 1, 1, None, None, ts(1, "10:00:30")),
        (2, 1, 1, None, None, ts(1, "10:00:00")),
    ]))
    runs = clean_runs(frame(spark, "runner_orders", [
        (1, 1, "2020-01-01 10:01:20", "1", "1", None), (2, 1, "2020-01-01 09:59:00", "1", "1", None),
    ]))
    prep = {r.order_id: (r.num_pizzas, r.prep_time) for r in runners.prep_time_by_order(lines, runs).collect()}
    assert prep == {1: (2, 1)}
    wait = runners.pickup_time_by_runner(lines, runs).first()["average_time_to_pickup"]
    # 80 s, 50 s and -60 s over three pizzas: 70 / 180 minutes.
    assert wait == "0.39 Minutes"


def test_cancelled_runner(spark):
    runs = clean_runs(frame(spark, "runner_orders", [(1, 9, None, None, None, "Customer Cancellation")]))
    assert runners.success_rate_by_runner(runs).first()["successful_delivery_percentage"] == 0.0
    assert orders.successful_orders_by_runner(runs).count() == 0


def test_recursive_split_keeps_each_item_once(spark):
    recipes = frame(spark, "pizza_recipes", [(1, "7"), (2, None), (3, ""), (4, "4, 4,0, 99"), (5, ",".join(map(str, range(1, 131))))])
    got = split_list_recursive(recipes).groupBy("pizza_id").agg(F.collect_list("topping_id").alias("ids"))
    got = {r.pizza_id: r.ids for r in got.collect()}
    assert got[1] == [7] and got[4] == [4, 4, 99] and got[5] == list(range(1, 131))
    assert 2 not in got and 3 not in got


def test_ordinal_split_and_explode(spark):
    raw = frame(spark, "customer_orders", [(1, 1, 1, "6,,x, 0,97", "2, 6", ts(1, "10:00:00")), (2, 1, 1, "", None, ts(1, "10:00:00"))])
    tokens = [(r.num, r.token) for r in split_list_by_ordinal(raw, "exclusions").orderBy("num").collect()]
    assert tokens == [(1, "6"), (2, ""), (3, "x"), (4, "0"), (5, "97")]
    ids = [(r.pos, r.id) for r in explode_id_list(raw, "exclusions").orderBy("pos").collect()]
    assert ids == [(1, 6), (2, 97)]


def test_invalid_runs_reasons(spark):
    raw = frame(spark, "runner_orders", [
        (1, 1, "soon", "n/a", "x", None), (2, 1, "2020-01-01 10:00:00", "n/a", "5", None),
        (3, 1, " NULL ", "", "  ", None), (4, 1, "2020-01-01 10:00:00", "4km", "soon", None),
    ])
    got = {r.order_id: r.reason for r in invalid_runs(raw).collect()}
    assert got == {1: "bad_pickup_time", 2: "bad_distance", 4: "bad_duration"}


def test_ratings_classification(spark):
    runs = clean_runs(frame(spark, "runner_orders", [(1, 1, None, None, None, None), (2, 1, None, None, None, "Customer Cancellation")]))
    ratings = frame(spark, "ratings", [(1, 5), (1, 5), (1, 0), (1, None), (2, 4), (3, 6), (3, 2)])
    got = sorted(((r.order_id, r.rating, r.reason) for r in classify_ratings(ratings, runs).collect()), key=str)
    assert got == sorted([
        (1, 5, None), (1, 5, None), (1, 0, "rating_out_of_range"), (1, None, "rating_out_of_range"),
        (2, 4, "order_not_successful"), (3, 6, "rating_out_of_range"), (3, 2, "order_not_successful"),
    ], key=str)


def test_merge_prefers_latest_and_breaks_ties(spark):
    runs = frame(spark, "runner_orders", [(1, 1, None, None, None, None), (1, 1, None, None, None, None), (2, 5, None, None, None, None)])
    stamp = dt.datetime(2021, 1, 1, 12, 0, 0)
    feed = spark.createDataFrame([
        (1, 2, "2021-01-01 11:00:00", "5km", "10", None, stamp),
        (1, 3, "2021-01-01 11:00:00", "6km", "10", None, stamp),
        (1, 4, None, None, None, "Customer Cancellation", stamp - dt.timedelta(days=1)),
        (3, 7, None, None, None, None, stamp),
        (3, 7, None, None, None, None, stamp),
    ], "order_id long, runner_id long, pickup_time string, distance string, duration string, cancellation string, updated_at timestamp_ntz")
    merged = {(r.order_id, r.runner_id, str(r.distance)) for r in merge_run_updates(runs, feed).collect()}
    assert merged == {(1, 3, "6.00"), (2, 5, "None"), (3, 7, "None")}
    assert merge_run_updates(runs, feed).count() == 3


def test_empty_tables(spark):
    lines = clean_order_lines(frame(spark, "customer_orders", []))
    runs = clean_runs(frame(spark, "runner_orders", []))
    assert orders.pizzas_ordered(lines).first()[0] == 0
    assert orders.unique_orders(lines).first()[0] == 0
    assert tuple(pricing.revenue(lines, runs).first()) == (None, None, None)
    assert tuple(pricing.net_profit(lines, runs).first()) == (None,) * 5
    assert orders.delivered_by_pizza(lines, runs).count() == 0


def test_load_rejects_schema_drift_before_writing(spark):
    import tempfile

    from ovenstat.sources.loading import load_raw_tables
    from ovenstat.sources.raw import SchemaMismatch
    from ovenstat.sources.store import TableStore
    from seed import SEED_ROWS, write_dataset

    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    write_dataset(spark, folder, {k: v for k, v in SEED_ROWS.items() if k != "pizza_toppings"})
    # The last table declares topping_id as bigint; this file stores it as int.
    spark.createDataFrame([(1, "Bacon")], "topping_id int, topping_name string").write.parquet(
        f"{folder}/pizza_toppings.parquet"
    )
    store = TableStore.for_dataset(spark, folder)
    with pytest.raises(SchemaMismatch):
        load_raw_tables(spark, folder, store)
    assert not store.exists("raw_versions")


@pytest.mark.parametrize("later, row", [
    ("topping_id string, topping_name string", ("1", "Bacon")),
    ("topping_id long, topping_name string, price int", (1, "Bacon", 2)),
    ("topping_id long", (1,)),
])
def test_load_checks_every_part_before_writing(spark, later, row):
    import tempfile

    from ovenstat.sources.loading import load_raw_tables
    from ovenstat.sources.store import TableStore
    from seed import SEED_ROWS, write_dataset

    folder = write_dataset(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    store = TableStore.for_dataset(spark, folder)
    load_raw_tables(spark, folder, store).collect()
    spark.createDataFrame([row], later).write.mode("append").parquet(f"{folder}/pizza_toppings.parquet")
    spark.createDataFrame([], spark.read.parquet(f"{folder}/runners.parquet").schema).write.mode("overwrite").parquet(
        f"{folder}/runners.parquet"
    )
    with pytest.raises(Exception, match="(?i)schema|declared"):
        load_raw_tables(spark, folder, store)
    assert store.published("raw", "runners").count() == len(SEED_ROWS["runners"])
    assert store.published("raw", "pizza_toppings").count() == len(SEED_ROWS["pizza_toppings"])


def test_load_copies_tables_unchanged(spark):
    import tempfile

    from ovenstat.sources.loading import load_raw_tables
    from ovenstat.sources.store import TableStore
    from seed import SEED_ROWS, write_dataset

    folder = write_dataset(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    store = TableStore.for_dataset(spark, folder)
    counts = {r.table_name: r.row_count for r in load_raw_tables(spark, folder, store).collect()}
    assert counts == {name: len(rows) for name, rows in SEED_ROWS.items()}
    again = {r.table_name: r.row_count for r in load_raw_tables(spark, folder, store).collect()}
    assert again == counts
    assert sorted(map(tuple, store.published("raw", "runner_orders").collect()), key=str) == sorted(SEED_ROWS["runner_orders"], key=str)


def test_failed_load_keeps_the_tables_before_it(spark):
    import tempfile

    from ovenstat.sources.store import TableStore

    store = TableStore(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    store.publish({"a": spark.range(3), "b": spark.range(4)}, "set")
    broken = spark.range(9).selectExpr("raise_error('stopped') AS id")
    with pytest.raises(Exception, match="stopped"):
        store.publish({"a": spark.range(5), "b": broken}, "set")
    assert [store.published("set", t).count() for t in "ab"] == [3, 4]
    store.publish({"a": spark.range(5), "b": spark.range(6)}, "set")
    assert [store.published("set", t).count() for t in "ab"] == [5, 6]
