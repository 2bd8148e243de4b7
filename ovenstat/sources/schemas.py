"""Declared schemas of the raw exports and of the clean layer.

Nothing is inferred: raw files are read with these types and a file whose
columns or types differ is rejected (see :func:`ovenstat.sources.raw.check_schema`).
Every field is nullable; keys are conventions the data is checked against,
not constraints.
"""

from __future__ import annotations

from pyspark.sql import types as T

ID = T.LongType()

CUSTOMER_ORDERS = T.StructType([
    T.StructField("order_id", ID),
    T.StructField("customer_id", ID),
    T.StructField("pizza_id", ID),
    T.StructField("exclusions", T.StringType()),
    T.StructField("extras", T.StringType()),
    T.StructField("order_time", T.TimestampNTZType()),
])

RUNNER_ORDERS = T.StructType([
    T.StructField("order_id", ID),
    T.StructField("runner_id", ID),
    T.StructField("pickup_time", T.StringType()),
    T.StructField("distance", T.StringType()),
    T.StructField("duration", T.StringType()),
    T.StructField("cancellation", T.StringType()),
])

RATINGS = T.StructType([
    T.StructField("order_id", ID),
    T.StructField("rating", T.IntegerType()),
])

RUN_UPDATES = T.StructType(
    RUNNER_ORDERS.fields + [T.StructField("updated_at", T.TimestampNTZType())]
)

RUNNERS = T.StructType([
    T.StructField("runner_id", ID),
    T.StructField("registration_date", T.DateType()),
])

PIZZA_NAMES = T.StructType([
    T.StructField("pizza_id", ID),
    T.StructField("pizza_name", T.StringType()),
])

PIZZA_RECIPES = T.StructType([
    T.StructField("pizza_id", ID),
    T.StructField("toppings", T.StringType()),
])

PIZZA_TOPPINGS = T.StructType([
    T.StructField("topping_id", ID),
    T.StructField("topping_name", T.StringType()),
])

# The eight raw tables, in load order.
RAW_TABLES: dict[str, T.StructType] = {
    "customer_orders": CUSTOMER_ORDERS,
    "runner_orders": RUNNER_ORDERS,
    "ratings": RATINGS,
    "run_updates": RUN_UPDATES,
    "runners": RUNNERS,
    "pizza_names": PIZZA_NAMES,
    "pizza_recipes": PIZZA_RECIPES,
    "pizza_toppings": PIZZA_TOPPINGS,
}

MEASURE = T.DecimalType(10, 2)
ID_LIST = T.ArrayType(T.IntegerType(), containsNull=False)

LINES = T.StructType(CUSTOMER_ORDERS.fields + [
    T.StructField("exclusion_ids", ID_LIST, False),
    T.StructField("extra_ids", ID_LIST, False),
])

RUNS = T.StructType([
    T.StructField("order_id", ID),
    T.StructField("runner_id", ID),
    T.StructField("pickup_time", T.TimestampNTZType()),
    T.StructField("distance", MEASURE),
    T.StructField("duration", MEASURE),
    T.StructField("cancellation", T.StringType()),
])
