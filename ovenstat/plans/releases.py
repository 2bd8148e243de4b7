"""Releasing the clean tables and the delivery report together."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ovenstat.operators.cleaning import CLEAN_LAYER_SQL, invalid_runs
from ovenstat.operators.ratings import kept_ratings, rejected_ratings
from ovenstat.plans.reports import delivery_report
from ovenstat.sources.raw import RawTables
from ovenstat.sources.store import TableStore

RELEASE = "delivery_tables"


def publish_delivery_tables(tables: RawTables, store: TableStore) -> DataFrame:
    """Build six tables from one state of the raw tables and release them as one version.

    ``store.current("delivery_tables")`` opens the latest complete release; a
    run that fails or stops leaves it as it was and needs no repair. Returns
    ``table_name, row_count``.
    """
    kept = kept_ratings(tables.ratings, tables.runs)
    released = store.publish(
        {
            "lines": tables.lines,
            "runs": tables.runs,
            "invalid_runs": invalid_runs(tables.runner_orders),
            "ratings": kept,
            "rejected_ratings": rejected_ratings(tables.ratings, tables.runs),
            "delivery_report": delivery_report(tables.lines, tables.runs, kept),
        },
        RELEASE,
    )
    counts = [
        table.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        for name, table in released.items()
    ]
    return reduce(DataFrame.unionByName, counts)


def _counts_sql() -> str:
    from ovenstat.operators.cleaning import INVALID_RUNS_SQL
    from ovenstat.operators.ratings import KEPT_RATINGS_SQL, REJECTED_RATINGS_SQL
    from ovenstat.plans.reports import DELIVERY_REPORT_SQL

    tables = {
        "lines": "SELECT * FROM customer_orders",
        "runs": "SELECT * FROM runner_orders",
        "invalid_runs": INVALID_RUNS_SQL,
        "ratings": f"{CLEAN_LAYER_SQL} {KEPT_RATINGS_SQL}",
        "rejected_ratings": f"{CLEAN_LAYER_SQL} {REJECTED_RATINGS_SQL}",
        "delivery_report": DELIVERY_REPORT_SQL,
    }
    return " UNION ALL ".join(f"SELECT '{name}' AS table_name, count(*) AS row_count FROM ({sql})" for name, sql in tables.items())


# DuckDB cross-check of the row counts.
PUBLISH_DELIVERY_TABLES_SQL = _counts_sql()
