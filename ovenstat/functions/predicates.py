"""The ways a run is judged delivered.

They agree on tidy data and differ on dirty rows, so each analysis names the
one its question asks for:

* *picked up*      - ``pickup_time`` is not NULL;
* *not cancelled*  - ``cancellation`` (NULL read as '') equals '';
* *has distance*   - ``distance`` is not NULL;
* *has duration*   - ``duration`` is not NULL;
* *measured*       - distance present and duration above 0 (a speed exists).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def picked_up() -> Column:
    return F.col("pickup_time").isNotNull()


def not_cancelled() -> Column:
    return F.coalesce(F.col("cancellation"), F.lit("")) == ""


def cancelled() -> Column:
    return ~not_cancelled()


def has_distance() -> Column:
    return F.col("distance").isNotNull()


def has_duration() -> Column:
    return F.col("duration").isNotNull()


def has_speed() -> Column:
    return has_distance() & (F.col("duration") > 0)


def speed_kmh() -> Column:
    """distance x 60 / duration in km/h, NULL without a positive duration."""
    return F.when(has_speed(), F.col("distance") * F.lit(60) / F.col("duration"))
