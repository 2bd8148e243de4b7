"""Where jobs keep the tables they write.

A :class:`TableStore` is a folder on shared storage holding one Parquet table
per name.  Jobs that must persist results (the clean layer, quarantines,
reports, merged runs, models, streaming progress) write here; reading a
written table back also cuts the lineage of what produced it.

The root comes from the session: ``spark.ovenstat.store.dir`` when set,
otherwise the shared folder named by ``spark.checkpoint.dir``, otherwise
``spark.sql.warehouse.dir``.  Each input dataset gets its own namespace under
the root, so two datasets never overwrite each other's tables.

Replacing a table writes its new rows to a folder of their own and then makes
that folder the current one, so a failed or stopped write leaves the earlier
contents readable.  Earlier versions stay until their owner removes them.
"""

from __future__ import annotations

import hashlib
import os
import re
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

STORE_CONF = "spark.ovenstat.store.dir"
# Bumped whenever the layout of stored state changes, so state written by an
# older layout is never resumed by mistake.
STORE_LAYOUT = "v5"
# Name of the rows in the version folder of a table stored on its own.
TABLE = "rows"
# Tables of one version written at the same time; each write is one Spark job.
CONCURRENT_WRITES = 8


def _conf(spark: SparkSession, key: str) -> str | None:
    value = spark.conf.get(key, None)
    if value:
        return value
    try:
        return spark.sparkContext.getConf().get(key)
    except Exception:
        return None


def shared_root(spark: SparkSession) -> str:
    """The shared folder under which all stores live."""
    for key in (STORE_CONF, "spark.checkpoint.dir", "spark.sql.warehouse.dir"):
        value = _conf(spark, key)
        if value:
            return value.rstrip("/")
    raise ValueError(f"set {STORE_CONF} or spark.checkpoint.dir to a shared folder")


def dataset_namespace(data_dir: str) -> str:
    """A readable, collision-free folder name for an input dataset."""
    full = os.path.abspath(data_dir) if "://" not in data_dir else data_dir
    base = re.sub(r"[^A-Za-z0-9_.-]", "_", os.path.basename(full.rstrip("/")) or "data")
    digest = hashlib.sha1(full.encode("utf-8")).hexdigest()[:10]
    return f"{base}-{digest}"


class TableStore:
    """Named Parquet tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def for_dataset(cls, spark: SparkSession, data_dir: str) -> "TableStore":
        return cls(spark, f"{shared_root(spark)}/ovenstat/{STORE_LAYOUT}/{dataset_namespace(data_dir)}")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def stream_checkpoint(self, query: str) -> str:
        """Progress folder of a streaming query (offsets, commits, state)."""
        return f"{self.root}/_streams/{query}"

    def model_path(self, name: str) -> str:
        return f"{self.root}/_models/{name}"

    def read(self, name: str) -> DataFrame:
        """Table ``name``: its current version, or the files a stream or :meth:`overwrite` put there."""
        if self.exists(f"{name}_versions"):
            return self.published(name, TABLE)
        return self.spark.read.parquet(self.path(name))

    def exists(self, name: str) -> bool:
        try:
            self.spark.read.parquet(self.path(name)).schema
            return True
        except AnalysisException:
            return False

    def replace(self, df: DataFrame, name: str) -> DataFrame:
        """Store ``df`` as table ``name`` in place of earlier contents; read it back.

        Until the write is complete, readers find the earlier contents.
        """
        return self.publish({TABLE: df}, name)[TABLE]

    def overwrite(self, df: DataFrame, name: str) -> DataFrame:
        """Store ``df`` in the folder ``name``, over a stopped attempt at the same rows; read it back.

        For parts of a table that a replay writes again, such as a stream's batches.
        """
        df.write.mode("overwrite").parquet(self.path(name))
        return self.spark.read.parquet(self.path(name))

    def publish(self, tables: dict[str, DataFrame], name: str) -> dict[str, DataFrame]:
        """Store ``tables`` together as a new version of ``name``; read them back."""
        folder = self.release(tables, name)
        return {table: self.spark.read.parquet(f"{folder}/{table}") for table in tables}

    def release(self, tables: dict[str, DataFrame], name: str) -> str:
        """Store ``tables`` together as a new version of ``name``; return the version's folder.

        Every version has its own folder, and one row written at the end makes
        it the current one. A stop or failure before that leaves the version
        before it as it was. Earlier versions stay until their owner removes them.
        """
        folder = f"{name}/{uuid.uuid4().hex}"
        # The tables are independent, so their writes run as concurrent Spark jobs.
        with ThreadPoolExecutor(max_workers=CONCURRENT_WRITES) as pool:
            list(pool.map(lambda table: tables[table].write.parquet(self.path(f"{folder}/{table}")), tables))
        version = self.spark.range(1).select(
            F.lit(folder).alias("folder"),
            F.array(*map(F.lit, tables)).alias("tables"),
            F.current_timestamp().alias("published"),
        )
        version.coalesce(1).write.mode("append").parquet(self.path(f"{name}_versions"))
        return self.path(folder)

    def current(self, name: str) -> dict[str, DataFrame]:
        """All tables of the current version of ``name``, from one release."""
        version = self.spark.read.parquet(self.path(f"{name}_versions")).orderBy(F.desc("published")).first()
        return {table: self.spark.read.parquet(self.path(f"{version.folder}/{table}")) for table in version.tables}

    def published(self, name: str, table: str) -> DataFrame:
        """``table`` of the current version of ``name``."""
        return self.current(name)[table]

    def table_name(self, name: str) -> str:
        """Catalog name of stored table ``name``, unique to this store."""
        digest = hashlib.sha1(self.root.encode("utf-8")).hexdigest()[:12]
        return f"ovenstat_{digest}_{re.sub(r'[^A-Za-z0-9_]', '_', name)}"

    def replace_bucketed(self, df: DataFrame, name: str, key: str, buckets: int) -> DataFrame:
        """Store ``df`` hash-bucketed and sorted by ``key``; read it back as a catalog table.

        Tables bucketed the same way on the same key join and aggregate on it
        without a shuffle.  The catalog entry carries the bucket layout; the
        files live at :meth:`path` like every other stored table.
        """
        table = self.table_name(name)
        (
            df.repartition(buckets, key)
            .write.mode("overwrite")
            .bucketBy(buckets, key)
            .sortBy(key)
            .option("path", self.path(name))
            .saveAsTable(table)
        )
        return self.spark.table(table)
