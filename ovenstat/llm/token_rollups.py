"""Token totals by source, language and tokenizer version, kept up to date by signed changes.

Inserts add, deletes subtract, and a revised text does both. Each batch of
changes is summed and written under its own id; the totals are the sum of all
batches. Committing a batch again replaces it, so retries never count twice.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Callable
from functools import lru_cache, reduce

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ovenstat.llm.mixing import count_tokens

KEYS = ("source", "lang", "tokenizer")
# How byte-level BPE vocabularies split a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
TOKENIZERS = ("byte_bpe_50k", "byte_bpe_multi_50k")


@lru_cache(maxsize=4)
def encoding(ranks: bytes):
    """A tokenizer from the content of its rank file, built once per Python worker."""
    import tiktoken

    merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=merges, special_tokens={})


def bpe_counter(spark: SparkSession, path: str) -> Callable[[str], Column]:
    """Counts a text column's tokens under the rank file at ``path``, which only the Spark driver needs to see."""
    with open(path, "rb") as file:
        ranks = spark.sparkContext.broadcast(file.read())

    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        encode = encoding(ranks.value).encode_ordinary
        return pd.Series([len(encode(text)) if text else 0 for text in texts], dtype="int64")

    return count


def signed_counts(docs: DataFrame, sign: int | Column, tokenizer: str = "words-1", count: Callable[[str], Column] = count_tokens) -> DataFrame:
    """Documents and tokens to add (sign 1) or take off (-1), by key. Null texts have no tokens; null keys are a group.

    ``sign`` may differ by row. ``tokenizer`` names the version that ``count`` counts by.
    """
    signs = (sign if isinstance(sign, Column) else F.lit(sign)).alias("sign")
    counted = docs.select("source", "lang", F.lit(tokenizer).alias("tokenizer"), signs, count("text").alias("n"))
    return counted.groupBy(*KEYS).agg(F.sum("sign").alias("documents"), F.sum(F.col("n") * F.col("sign")).alias("tokens"))


def commit_batch(changes: DataFrame, folder: str, batch: int) -> None:
    """Store one batch of signed counts; the same batch id replaces what it wrote before."""
    summed = changes.groupBy(*KEYS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
    summed.write.mode("overwrite").parquet(f"{folder}/batch={batch}")


def totals(spark: SparkSession, folder: str) -> DataFrame:
    """Current totals; keys without documents are left out."""
    return spark.read.parquet(folder).groupBy(*KEYS).agg(
        F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens")
    ).where("documents != 0")


def tokenizer_counters(spark: SparkSession, tokenizer_dir: str | None = None) -> dict[str, Callable[[str], Column]]:
    """A counter for each tokenizer version, from the rank files in ``tokenizer_dir``, by default the folder that TOKENIZER_DIR names."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return {name: bpe_counter(spark, f"{folder}/{name}.tiktoken") for name in TOKENIZERS}


def apply_changes(changes: DataFrame, counters: dict[str, Callable[[str], Column]], folder: str, batch: int) -> None:
    """Count and commit one batch of changes: ``sign, source, lang, text`` rows.

    An insert has sign 1 and a delete -1; a revised text is a delete of the old
    and an insert of the new one.
    """
    commit_batch(reduce(DataFrame.unionByName, [signed_counts(changes, F.col("sign"), name, count) for name, count in counters.items()]), folder, batch)
