"""Building blocks shared by the analyses."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MONEY = "decimal(20,2)"


def money(value) -> Column:
    """A price or rate parameter as a decimal literal with all the places it was given."""
    return F.lit(Decimal(str(value)))


def line_run_pairs(lines: DataFrame, runs: DataFrame, condition: Column | None = None, run_columns=()) -> DataFrame:
    """Lines joined to runs on ``order_id``; every matching pair counts.

    Only ``run_columns`` of the runs rows satisfying ``condition`` are joined,
    so the filter and the column pruning reach the runs scan before the
    shuffle.
    """
    r = runs if condition is None else runs.where(condition)
    return lines.join(r.select("order_id", *run_columns), "order_id")


def run_counts_per_order(runs: DataFrame, **conditions: Column) -> DataFrame:
    """One row per order: for each named condition, how many of its runs rows meet it.

    Joining lines to these counts instead of to the runs rows keeps the join
    many-to-one, and a line weighs ``count`` pairs.
    """
    return runs.groupBy("order_id").agg(
        *[F.count_if(cond).alias(name) for name, cond in conditions.items()]
    )
