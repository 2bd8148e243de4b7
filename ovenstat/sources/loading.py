"""Loading the raw exports into the table store."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ovenstat.sources.raw import check_schema, file_schema, raw_path
from ovenstat.sources.schemas import RAW_TABLES
from ovenstat.sources.store import TableStore


LOADED = "raw"


def check_parts(spark: SparkSession, path: str, declared: T.StructType, name: str) -> None:
    """Raise SchemaMismatch unless every part file with rows has the declared columns and types.

    All parts together show columns that are extra or differ in type. A column
    that a part lacks reads as NULL, so only parts with such a column are
    looked at one by one.
    """
    check_schema(file_schema(spark, path, every_part=True), declared, name)
    filled = [F.max(F.col(c).isNotNull()).alias(c) for c in declared.names]
    parts = spark.read.schema(declared).parquet(path).groupBy(F.col("_metadata.file_path").alias("_part")).agg(*filled)
    for row in parts.where(~F.least(*declared.names)).select("_part").toLocalIterator():
        check_schema(file_schema(spark, row["_part"]), declared, name)


def load_raw_tables(spark: SparkSession, data_dir: str, store: TableStore) -> DataFrame:
    """Store every raw table as read and report ``table_name, row_count``.

    All part files are checked against the declared schemas before anything is
    written, and the tables become current together once all are complete, so
    a failed run leaves those of the run before as they were. Values are copied
    untouched: no trim, dedup or drop. ``store.published("raw", name)`` reads a
    loaded table.
    """
    for name, declared in RAW_TABLES.items():
        check_parts(spark, raw_path(data_dir, name), declared, name)
    raw = {name: spark.read.schema(declared).parquet(raw_path(data_dir, name)) for name, declared in RAW_TABLES.items()}
    counts = [
        table.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        for name, table in store.publish(raw, LOADED).items()
    ]
    return reduce(DataFrame.unionByName, counts)


# DuckDB cross-check: row counts of the raw tables.
LOAD_RAW_TABLES_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS row_count FROM {name}" for name in RAW_TABLES
)
