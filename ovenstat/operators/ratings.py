"""Validation of incoming customer ratings.

A rating is kept when it is an integer from 1 to 5 and its order has at least
one run that was not cancelled.  Everything else is set aside with a reason:
``rating_out_of_range`` (checked first) or ``order_not_successful``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ovenstat.functions.predicates import not_cancelled

OUT_OF_RANGE = "rating_out_of_range"
NOT_SUCCESSFUL = "order_not_successful"


def successful_order_ids(runs: DataFrame) -> DataFrame:
    """Distinct ids of orders with at least one run that was not cancelled."""
    return runs.where(not_cancelled()).select("order_id").distinct()


def rating_in_range() -> F.Column:
    return F.coalesce(F.col("rating").between(1, 5), F.lit(False))


def classify_ratings(ratings: DataFrame, runs: DataFrame) -> DataFrame:
    """Every ratings row with ``reason``: NULL when kept, else why it was rejected."""
    ok = successful_order_ids(runs).withColumn("_successful", F.lit(True))
    joined = ratings.join(ok, "order_id", "left")
    reason = (
        F.when(~rating_in_range(), F.lit(OUT_OF_RANGE))
        .when(F.col("_successful").isNull(), F.lit(NOT_SUCCESSFUL))
    )
    return joined.select("order_id", "rating", reason.alias("reason"))


def kept_ratings(ratings: DataFrame, runs: DataFrame) -> DataFrame:
    """Ratings from 1 to 5 of orders with a not-cancelled run, one per input row."""
    return ratings.where(rating_in_range()).join(
        runs.where(not_cancelled()).select("order_id"), "order_id", "left_semi"
    ).select("order_id", "rating")


def rejected_ratings(ratings: DataFrame, runs: DataFrame) -> DataFrame:
    """The rows :func:`kept_ratings` leaves out, with their reason."""
    return classify_ratings(ratings, runs).where(F.col("reason").isNotNull())


# DuckDB formulations, used by the SQL cross-checks (need ``runs`` defined).
KEPT_RATINGS_SQL = """
SELECT order_id, rating FROM ratings r
WHERE rating BETWEEN 1 AND 5
  AND EXISTS (SELECT 1 FROM runs u WHERE u.order_id = r.order_id AND u.cancellation = '')
"""
REJECTED_RATINGS_SQL = """
SELECT order_id, rating,
       CASE WHEN rating IS NULL OR rating NOT BETWEEN 1 AND 5 THEN 'rating_out_of_range'
            ELSE 'order_not_successful' END AS reason
FROM ratings r
WHERE NOT (coalesce(rating BETWEEN 1 AND 5, false)
           AND EXISTS (SELECT 1 FROM runs u WHERE u.order_id = r.order_id AND u.cancellation = ''))
"""


def _record_sql() -> str:
    from ovenstat.operators.cleaning import CLEAN_LAYER_SQL

    return f"{CLEAN_LAYER_SQL} {KEPT_RATINGS_SQL}"


RECORD_RATINGS_SQL = _record_sql()
