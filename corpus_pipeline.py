"""Prepare a text corpus for training: filter, deduplicate, decontaminate, redact and mix.

Each stage takes (spark, docs, data_dir) and works on all that the stage before
kept. ``run`` writes every stage's result to the shared folder and reads it back,
so a lost executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ovenstat.llm.decontamination import benchmark_overlap
from ovenstat.llm.mixing import mixed_texts
from ovenstat.llm.near_duplicates import without_near_duplicates
from ovenstat.llm.personal_data import personal_data_spans, redacted
from ovenstat.llm.tables import read_table, stored
from ovenstat.llm.toxicity import score_toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the texts that are not predicted toxic; null and empty texts stay."""
    whole = docs.select(F.struct("*").alias("row"), "doc_id", "text")
    scored = score_toxicity(whole, read_table(spark, data_dir, "labels"))
    return scored.where("predicted = 0").select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one text of each group of equal and nearly equal ones."""
    return without_near_duplicates(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the texts that hold no passage of a benchmark item."""
    found = benchmark_overlap(docs, read_table(spark, data_dir, "benchmark"), output="_overlap")
    return found.where(F.size("_overlap.spans") == 0).select(*docs.columns)


def redact_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data by its kind; n_chars, where given, follows the new text."""
    found = personal_data_spans(docs.select(F.struct("*").alias("row"), "text"))
    text = F.when(F.col("text").isNotNull(), redacted("text", F.concat("base", "added")))
    length = F.when(F.col("row.n_chars").isNotNull(), F.length("text").cast("long")) if "n_chars" in docs.columns else None
    new = {"text": F.col("text"), "n_chars": length}
    return found.withColumn("text", text).select(*[new.get(c, F.col("row")[c]).alias(c) for c in docs.columns])


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The training text: pieces of the remaining documents in the order of the mix."""
    return mixed_texts(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_passages),
    ("personal data", redact_personal_data),
    ("source mix", mix),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of a data folder."""
    docs = read_table(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir))
    return docs
