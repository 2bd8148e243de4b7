"""Reading input tables, and storing intermediate ones where every executor sees them."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def shared_dir(spark: SparkSession) -> str:
    """A new folder name under ``spark.checkpoint.dir``.

    Without that setting a local session uses its warehouse folder; a cluster
    has no safe default, so it is refused there.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not spark.sparkContext.master.startswith("local["):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = f"{spark.conf.get('spark.sql.warehouse.dir')}/_work"
    return f"{root.rstrip('/')}/{uuid.uuid4().hex}"


# Rows that a Python worker gets at a time. Texts are long, and Spark's own 10,000 would take up much memory.
ARROW_ROWS = 500
# Bytes that a task gathers before it writes them, and that it later reads at once. Parquet's own size is eight times as much.
ROW_GROUP_BYTES = 1 << 24
ARROW_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"


def stored(df: DataFrame) -> DataFrame:
    """``df`` written once as Parquet in the shared folder and read back, so lost executors cost no recomputation.

    Python functions in ``df`` get at most ``ARROW_ROWS`` rows at a time.
    """
    spark = df.sparkSession
    path, before = shared_dir(spark), spark.conf.get(ARROW_SETTING)
    spark.conf.set(ARROW_SETTING, str(min(ARROW_ROWS, int(before)) if int(before) > 0 else ARROW_ROWS))
    try:
        df.write.option("parquet.block.size", ROW_GROUP_BYTES).parquet(path, compression="zstd")
    finally:
        spark.conf.set(ARROW_SETTING, before)
    return spark.read.schema(df.schema).parquet(path)


def fold(key: str | Column, buckets: int) -> Column:
    """A stable share number from 0 to ``buckets`` - 1 of a key's text form; null counts as ''."""
    column = F.col(key) if isinstance(key, str) else key
    return F.crc32(F.coalesce(column.cast("string"), F.lit("")).cast("binary")) % buckets
