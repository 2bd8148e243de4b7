"""A ten-order sample of a small pizza shop, as raw tables.

The rows are those of a published teaching sample; the expected answers in the
tests were worked out by hand from them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ovenstat.sources.schemas import RAW_TABLES


def ts(day: int, hms: str) -> dt.datetime:
    h, m, s = (int(x) for x in hms.split(":"))
    return dt.datetime(2020, 1, day, h, m, s)


CUSTOMER_ORDERS = [
    (1, 101, 1, "", "", ts(1, "18:05:02")),
    (2, 101, 1, "", "", ts(1, "19:00:52")),
    (3, 102, 1, "", "", ts(2, "23:51:23")),
    (3, 102, 2, "", None, ts(2, "23:51:23")),
    (4, 103, 1, "4", "", ts(4, "13:23:46")),
    (4, 103, 1, "4", "", ts(4, "13:23:46")),
    (4, 103, 2, "4", "", ts(4, "13:23:46")),
    (5, 104, 1, None, "1", ts(8, "21:00:29")),
    (6, 101, 2, None, None, ts(8, "21:03:13")),
    (7, 105, 2, None, "1", ts(8, "21:20:29")),
    (8, 102, 1, None, None, ts(9, "23:54:33")),
    (9, 103, 1, "4", "1, 5", ts(10, "11:22:59")),
    (10, 104, 1, None, None, ts(11, "18:34:49")),
    (10, 104, 1, "2, 6", "1, 4", ts(11, "18:34:49")),
]

RUNNER_ORDERS = [
    (1, 1, "2020-01-01 18:15:34", "20km", "32 minutes", ""),
    (2, 1, "2020-01-01 19:10:54", "20km", "27 minutes", ""),
    (3, 1, "2020-01-03 00:12:37", "13.4km", "20 mins", None),
    (4, 2, "2020-01-04 13:53:03", "23.4", "40", None),
    (5, 3, "2020-01-08 21:10:57", "10", "15", None),
    (6, 3, None, None, None, "Restaurant Cancellation"),
    (7, 2, "2020-01-08 21:30:45", "25km", "25mins", None),
    (8, 2, "2020-01-10 00:15:02", "23.4 km", "15 minute", None),
    (9, 2, None, None, None, "Customer Cancellation"),
    (10, 1, "2020-01-11 18:50:20", "10km", "10minutes", None),
]

RATINGS = [(1, 3), (2, 5), (3, 3), (4, 1), (5, 5), (7, 3), (8, 4), (10, 3)]

RUNNERS = [
    (1, dt.date(2021, 1, 1)),
    (2, dt.date(2021, 1, 3)),
    (3, dt.date(2021, 1, 8)),
    (4, dt.date(2021, 1, 15)),
]

PIZZA_NAMES = [(1, "Meatlovers"), (2, "Vegetarian")]
PIZZA_RECIPES = [(1, "1, 2, 3, 4, 5, 6, 8, 10"), (2, "4, 6, 7, 9, 11, 12")]
PIZZA_TOPPINGS = [
    (1, "Bacon"), (2, "BBQ Sauce"), (3, "Beef"), (4, "Cheese"), (5, "Chicken"), (6, "Mushrooms"),
    (7, "Onions"), (8, "Pepperoni"), (9, "Peppers"), (10, "Salami"), (11, "Tomatoes"), (12, "Tomato Sauce"),
]

SEED_ROWS = {
    "customer_orders": CUSTOMER_ORDERS,
    "runner_orders": RUNNER_ORDERS,
    "ratings": RATINGS,
    "run_updates": [],
    "runners": RUNNERS,
    "pizza_names": PIZZA_NAMES,
    "pizza_recipes": PIZZA_RECIPES,
    "pizza_toppings": PIZZA_TOPPINGS,
}


def frame(spark: SparkSession, name: str, rows) -> DataFrame:
    return spark.createDataFrame(rows, RAW_TABLES[name])


def write_dataset(spark: SparkSession, folder: str, tables: dict[str, list] | None = None) -> str:
    """Write raw tables as ``<folder>/<name>.parquet`` and return the folder."""
    for name, rows in (tables or SEED_ROWS).items():
        frame(spark, name, rows).coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return folder
