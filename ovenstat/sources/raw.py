"""Reading the raw exports with their declared schemas.

A raw table named ``t`` in a data folder is the Parquet file or folder
``<data_dir>/t.parquet``.  Files are read with the declared schema of
:mod:`ovenstat.sources.schemas`; :func:`check_schema` rejects a file whose
columns or types differ, instead of letting Spark coerce it silently.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ovenstat.sources.schemas import RAW_TABLES


class SchemaMismatch(ValueError):
    """A raw file does not have the declared columns and types."""


def raw_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def _shape(schema: T.StructType) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


def check_schema(actual: T.StructType, declared: T.StructType, name: str) -> None:
    """Raise :class:`SchemaMismatch` unless names and types match (nullability aside)."""
    if _shape(actual) != _shape(declared):
        raise SchemaMismatch(
            f"{name}: file has {actual.simpleString()}, declared {declared.simpleString()}"
        )


def file_schema(spark: SparkSession, path: str, every_part: bool = False) -> T.StructType:
    """The schema stored in a Parquet footer of ``path``, or the columns of every part file together.

    Reading every part fails if two of them give a column different types.
    """
    return spark.read.option("mergeSchema", every_part).parquet(path).schema


def read_raw(spark: SparkSession, data_dir: str, name: str, check: bool = True) -> DataFrame:
    """Read raw table ``name`` from ``data_dir`` with its declared schema."""
    declared = RAW_TABLES[name]
    path = raw_path(data_dir, name)
    if check:
        check_schema(file_schema(spark, path), declared, name)
    return spark.read.schema(declared).parquet(path)


def stream_path(path: str) -> str:
    """A path the file stream source accepts for ``path``.

    The streaming file source watches a folder or a glob; a single file is
    turned into a glob that matches exactly that file.
    """
    if path.endswith("/") or "*" in path or "[" in path:
        return path
    head, last = path[:-1], path[-1]
    return f"{head}[{last}]"


def read_raw_stream(spark: SparkSession, data_dir: str, name: str, max_files: int | None = None) -> DataFrame:
    """Read raw table ``name`` as an append-only stream with its declared schema."""
    reader = spark.readStream.schema(RAW_TABLES[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(stream_path(raw_path(data_dir, name)))


class RawTables:
    """The raw tables of one data folder, read lazily, plus their clean layer."""

    def __init__(self, spark: SparkSession, data_dir: str, check: bool = True):
        self.spark = spark
        self.data_dir = data_dir
        self.check = check

    def table(self, name: str) -> DataFrame:
        return read_raw(self.spark, self.data_dir, name, self.check)

    @cached_property
    def customer_orders(self) -> DataFrame:
        return self.table("customer_orders")

    @cached_property
    def runner_orders(self) -> DataFrame:
        return self.table("runner_orders")

    @cached_property
    def ratings(self) -> DataFrame:
        return self.table("ratings")

    @cached_property
    def run_updates(self) -> DataFrame:
        return self.table("run_updates")

    @cached_property
    def runners(self) -> DataFrame:
        return self.table("runners")

    @cached_property
    def pizza_names(self) -> DataFrame:
        return self.table("pizza_names")

    @cached_property
    def pizza_recipes(self) -> DataFrame:
        return self.table("pizza_recipes")

    @cached_property
    def pizza_toppings(self) -> DataFrame:
        return self.table("pizza_toppings")

    @cached_property
    def lines(self) -> DataFrame:
        from ovenstat.operators.cleaning import clean_order_lines

        return clean_order_lines(self.customer_orders)

    @cached_property
    def runs(self) -> DataFrame:
        from ovenstat.operators.cleaning import clean_runs

        return clean_runs(self.runner_orders)

    @cached_property
    def kept_ratings(self) -> DataFrame:
        from ovenstat.operators.ratings import kept_ratings

        return kept_ratings(self.ratings, self.runs)
