"""Runner ratings beside what the difficulty of their deliveries leads one to expect."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ovenstat.functions.predicates import not_cancelled
from ovenstat.operators.cleaning import CLEAN_LAYER_SQL
from ovenstat.operators.ratings import KEPT_RATINGS_SQL
from ovenstat.plans.runners import credited_ratings

# Directions in which distance and size vary less than this share of their spread are
# treated as not varying.
LEAST_SPREAD = 1e-9


def rated_deliveries(lines: DataFrame, runs: DataFrame, kept: DataFrame) -> DataFrame:
    """Each rating credited to a runner with the delivery's distance and number of pizzas."""
    distance = runs.where(not_cancelled()).groupBy("order_id", "runner_id").agg(
        F.avg(F.col("distance").cast("double")).alias("distance")
    )
    pizzas = lines.groupBy("order_id").agg(F.count(F.lit(1)).cast("double").alias("pizzas"))
    return (
        credited_ratings(kept, runs)
        .join(distance.where(F.col("distance").isNotNull()), ["order_id", "runner_id"])
        .join(pizzas, "order_id")
        .select("runner_id", F.col("rating").cast("double").alias("rating"), "distance", "pizzas")
    )


def _slopes(m) -> np.ndarray:
    """Least-squares slopes on distance and pizzas from their variances and covariances."""
    spread = np.sqrt([m.var_distance, m.var_pizzas])
    scale = np.where(spread > 0, spread, 1.0)
    cross = np.array([[m.var_distance, m.both], [m.both, m.var_pizzas]]) / np.outer(scale, scale)
    with_rating = np.array([m.rating_distance, m.rating_pizzas]) / scale
    return np.linalg.pinv(cross, rcond=LEAST_SPREAD, hermitian=True) @ with_rating / scale


def fair_runner_ratings(deliveries: DataFrame) -> DataFrame:
    """Per runner: ratings, their mean, and the mean expected from distance and order size.

    The expected rating is the least-squares plane over all deliveries. Spark
    reduces them to means and covariances; only the two slopes are solved for
    on the driver. A plane's mean is its value at the mean, so each runner's
    expectation follows from their mean distance and size.
    """
    m = deliveries.agg(
        F.avg("rating").alias("rating"), F.avg("distance").alias("distance"), F.avg("pizzas").alias("pizzas"),
        F.var_pop("distance").alias("var_distance"), F.var_pop("pizzas").alias("var_pizzas"),
        F.covar_pop("distance", "pizzas").alias("both"),
        F.covar_pop("rating", "distance").alias("rating_distance"), F.covar_pop("rating", "pizzas").alias("rating_pizzas"),
    ).first()
    by_distance, by_pizzas = (0.0, 0.0) if m.rating is None else map(float, _slopes(m))
    expected = (
        F.lit(m.rating)
        + F.lit(by_distance) * (F.avg("distance") - F.lit(m.distance))
        + F.lit(by_pizzas) * (F.avg("pizzas") - F.lit(m.pizzas))
    )
    return deliveries.groupBy("runner_id").agg(
        F.count(F.lit(1)).alias("ratings"),
        F.avg("rating").alias("average_rating"),
        expected.cast("double").alias("expected_rating"),
    )


# DuckDB cross-check: the normal equations of two centred predictors, solved by hand.
FAIR_RUNNER_RATINGS_SQL = f"""{CLEAN_LAYER_SQL},
kept AS ({KEPT_RATINGS_SQL}),
d AS (SELECT order_id, runner_id, avg(distance) AS x FROM runs WHERE cancellation = '' GROUP BY ALL HAVING avg(distance) IS NOT NULL),
p AS (SELECT order_id, count(*) AS z FROM lines GROUP BY order_id),
c AS (SELECT runner_id, CAST(rating AS DOUBLE) AS y, CAST(x AS DOUBLE) AS x, CAST(z AS DOUBLE) AS z
      FROM kept JOIN d USING (order_id) JOIN p USING (order_id)),
m AS (SELECT avg(y) AS my, avg(x) AS mx, avg(z) AS mz, var_pop(x) AS xx, var_pop(z) AS zz, covar_pop(x, z) AS xz,
             covar_pop(x, y) AS xy, covar_pop(z, y) AS zy FROM c),
s AS (SELECT *, (xy * zz - zy * xz) / (xx * zz - xz * xz) AS b, (zy * xx - xy * xz) / (xx * zz - xz * xz) AS k FROM m)
SELECT runner_id, count(*) AS ratings, avg(y) AS average_rating, avg(my + b * (x - mx) + k * (z - mz)) AS expected_rating
FROM c, s GROUP BY runner_id"""
