"""Recording valid ratings, export by export or as they arrive.

:func:`record_ratings` validates one export of the ratings table.  Kept and
rejected rows go to a folder of that export, so a rerun replaces its own rows
only, and a new export under the same path is never taken for the old one.

:func:`stream_record_ratings` watches the ratings folder for new files.  One
streaming query appends the kept rows, another the rejected rows with their
reason.  Both use the Parquet file sink, whose commit log makes each
exactly-once across stops and restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ovenstat.functions.predicates import not_cancelled
from ovenstat.operators.ratings import classify_ratings
from ovenstat.sources.raw import RawTables, raw_path, read_raw_stream
from ovenstat.sources.store import TableStore

KEPT_TABLE = "ratings"
QUARANTINE_TABLE = "ratings_quarantine"
STREAMED_TABLE = "streamed_ratings"
STREAMED_QUARANTINE_TABLE = "streamed_ratings_quarantine"


def export_id(spark: SparkSession, path: str) -> str:
    """A name for the files now under ``path``, from their paths, sizes and modification times."""
    files = spark.read.format("binaryFile").load(path)  # the contents are not read
    file_hash = F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")
    row = files.agg(F.count(F.lit(1)).alias("n"), F.sum(file_hash).alias("hash")).first()
    return f"{row.n}_{row.hash}"


def record_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the valid ratings of the current export and quarantine the rest; return its valid ones."""
    store = TableStore.for_dataset(spark, data_dir)
    tables = RawTables(spark, data_dir)
    export = f"export={export_id(spark, raw_path(data_dir, 'ratings'))}"
    classified = classify_ratings(tables.ratings, tables.runs)
    store.overwrite(classified.where(F.col("reason").isNotNull()), f"{QUARANTINE_TABLE}/{export}")
    kept = classified.where(F.col("reason").isNull()).select("order_id", "rating")
    return store.overwrite(kept, f"{KEPT_TABLE}/{export}")


def stream_record_ratings(spark: SparkSession, data_dir: str, max_files: int | None = None) -> DataFrame:
    """Append the valid ratings of new files and quarantine the rest; return all that were kept so far."""
    store = TableStore.for_dataset(spark, data_dir)
    # The reference side is reduced to the not-cancelled runs' order ids and
    # stored once, so micro-batches join a table instead of re-cleaning runs.
    successful = store.replace(
        RawTables(spark, data_dir).runs.where(not_cancelled()).select("order_id", "cancellation").distinct(),
        "successful_runs",
    )
    classified = classify_ratings(read_raw_stream(spark, data_dir, "ratings", max_files), successful)
    outputs = {
        STREAMED_TABLE: classified.where(F.col("reason").isNull()).select("order_id", "rating"),
        STREAMED_QUARANTINE_TABLE: classified.where(F.col("reason").isNotNull()),
    }
    started = [
        df.writeStream.format("parquet")
        .option("path", store.path(name))
        .option("checkpointLocation", store.stream_checkpoint("ingest_" + name))
        .trigger(availableNow=True)
        .start()
        for name, df in outputs.items()
    ]
    for query in started:
        query.awaitTermination()
    return store.read(STREAMED_TABLE)
