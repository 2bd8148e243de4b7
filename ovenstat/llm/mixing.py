"""Mixing sources to target weights with a low-discrepancy schedule.

Each source's documents are put in a fixed random order and cut into blocks of
equal token count. Slot ``i`` of the mix takes the fractional part of ``i``
times the golden ratio, and the cumulative weights turn that point into a
source; the slot's rank among its source's slots names the block it plays. So
every stretch of the mix holds each source close to its share.
"""

from __future__ import annotations

import math
import re

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ovenstat.llm.tables import read_table, stored

BLOCK_TOKENS = 512
WEIGHTS = (5, 2, 1)
TOTAL_SHARE = 1.5
MAX_REPEATS = 2
# Targets are worked out on the driver, one number per source.
MAX_SOURCES = 1_000_000
ROWS_PER_BUCKET = 4096
SLOTS_PER_CHUNK = 65_536
# 2^64 divided by the golden ratio, made odd: multiples of it modulo 2^64 are the golden-ratio points.
GOLDEN = np.uint64(11400714819323198485)
TOKEN = re.compile(r"[^ \t\n\r\x0b\f]+")


@F.pandas_udf(T.LongType())
def count_tokens(texts: pd.Series) -> pd.Series:
    """Runs of characters other than ASCII white space; null has none."""
    return pd.Series([len(t.encode("utf-8", "replace").split()) if t else 0 for t in texts], dtype="int64")


@F.pandas_udf(T.ArrayType(T.StringType()))
def cut(texts: pd.Series, starts: pd.Series, stops: pd.Series) -> pd.Series:
    """The text of each token range. White space goes with the token before it, so that all pieces together are the text."""
    out = []
    for text, first, last in zip(texts, starts, stops, strict=True):
        at = [0, *[m.start() for m in TOKEN.finditer(text)][1:], len(text)]
        out.append([text[at[a] : at[b]] for a, b in zip(first, last, strict=True)])
    return pd.Series(out, dtype=object)


def share_targets(sizes: list[int], weights: list[float], total: float, max_repeats: float) -> list[float]:
    """Split ``total`` by weight; no share exceeds ``max_repeats`` times its size, the excess is split again."""
    targets = [0.0] * len(sizes)
    open_ = [i for i, size in enumerate(sizes) if size > 0]
    left = min(total, max_repeats * sum(sizes))
    while open_:
        unit = left / sum(weights[i] for i in open_)
        full = [i for i in open_ if weights[i] * unit >= max_repeats * sizes[i]]
        if not full:
            for i in open_:
                targets[i] = weights[i] * unit
            break
        for i in full:
            targets[i] = float(max_repeats * sizes[i])
            left -= targets[i]
        open_ = [i for i in open_ if i not in set(full)]
    return targets


def token_positions(sized: DataFrame) -> DataFrame:
    """Add ``lo``: tokens before each document in its source's shuffled order.

    Sums are taken over hash buckets first, so no source is ever sorted in one task.
    """
    buckets = math.ceil(sized.count() / ROWS_PER_BUCKET) or 1
    spread = sized.withColumn("order", F.xxhash64("doc_id")).withColumn(
        "bucket", F.pmod(F.xxhash64(F.lit(1), "doc_id"), F.lit(buckets))
    )
    inside = Window.partitionBy("source_no", "bucket").orderBy("order", "doc_id", "size", "digest").rowsBetween(
        Window.unboundedPreceding, -1
    )
    before = Window.partitionBy("source_no").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        spread.groupBy("source_no", "bucket")
        .agg(F.sum("size").alias("bucket_size"))
        .select("source_no", "bucket", F.coalesce(F.sum("bucket_size").over(before), F.lit(0)).alias("start"))
    )
    return (
        spread.withColumn("inside", F.coalesce(F.sum("size").over(inside), F.lit(0)))
        .join(starts, ["source_no", "bucket"])
        .withColumn("lo", F.col("start") + F.col("inside"))
        .drop("order", "bucket", "start", "inside")
    )


def schedule(spark: SparkSession, slots_per_source: list[int]) -> DataFrame:
    """The mix's order: ``slot``, ``source_no`` and ``rank``, each source with exactly its number of slots.

    The golden-ratio points give each source its slots but for a few; those
    beyond a source's number go, in order, to the sources that lack some.
    """
    total = sum(slots_per_source)
    edges = np.cumsum(np.array(slots_per_source, dtype="float64")) / max(total, 1)

    @F.pandas_udf("int")
    def source_at(slot: pd.Series) -> pd.Series:
        point = (slot.to_numpy().astype("uint64") * GOLDEN).astype("float64") / 2.0**64
        return pd.Series(np.minimum(np.searchsorted(edges, point, side="right"), len(edges) - 1).astype("int32"))

    wanted = spark.createDataFrame(list(enumerate(slots_per_source)), "source_no int, wanted long")
    drawn = stored(
        spark.range(total).select(F.col("id").alias("slot"), source_at("id").alias("source_no"))
        .withColumn("chunk", F.floor(F.col("slot") / SLOTS_PER_CHUNK))
    )
    before = Window.partitionBy("source_no").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunks = drawn.groupBy("source_no", "chunk").count().select(
        "source_no", "chunk", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("earlier")
    )
    ranked = (
        drawn.withColumn("place", F.row_number().over(Window.partitionBy("source_no", "chunk").orderBy("slot")))
        .join(chunks, ["source_no", "chunk"])
        .join(F.broadcast(wanted), "source_no")
        .select("slot", "source_no", (F.col("earlier") + F.col("place") - 1).alias("rank"), "wanted")
    )
    # At most about log(total) slots a source are left over, so one ordering of them is small.
    spare = ranked.where("rank >= wanted").select(
        "slot", F.row_number().over(Window.orderBy("slot")).alias("number")
    )
    missing = (
        wanted.join(drawn.groupBy("source_no").count(), "source_no", "left")
        .withColumn("count", F.coalesce("count", F.lit(0)))
        .where("count < wanted")
        .select("source_no", F.explode(F.sequence("count", F.col("wanted") - 1)).alias("rank"))
        .withColumn("number", F.row_number().over(Window.orderBy("rank", "source_no")))
    )
    return ranked.where("rank < wanted").select("slot", "source_no", "rank").unionByName(
        spare.join(missing, "number").select("slot", "source_no", "rank")
    )


def planned_mix(
    docs: DataFrame, doc_id: str, text: str, source: str,
    weights: tuple[float, ...], total_share: float, max_repeats: int, block_tokens: int,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The documents at their places in their sources, the pieces of them that each slot plays, and the sources."""
    spark = docs.sparkSession
    slim = stored(docs.select(F.col(doc_id).alias("doc_id"), F.col(source).alias("source"), count_tokens(text).alias("size"), F.md5(text).alias("digest")))
    by_source = slim.groupBy("source").agg(F.sum("size").alias("size")).limit(MAX_SOURCES + 1).collect()
    if len(by_source) > MAX_SOURCES:
        raise ValueError(f"more than {MAX_SOURCES} sources")
    by_source.sort(key=lambda r: (r.source is None, str(r.source or "").encode("utf-8", "replace")))
    sizes = [r["size"] for r in by_source]
    targets = share_targets(
        sizes, [weights[i % len(weights)] for i in range(len(sizes))], total_share * sum(sizes), max_repeats
    )
    quotas = [min(round(t), max_repeats * s) for t, s in zip(targets, sizes, strict=True)]
    blocks = [math.ceil(s / block_tokens) for s in sizes]
    slots = [
        (q // s) * b + math.ceil(q % s / block_tokens) if s else 0
        for q, s, b in zip(quotas, sizes, blocks, strict=True)
    ]
    sources = F.broadcast(spark.createDataFrame(
        [(i, r.source, r["size"], t, q, b) for i, (r, t, q, b) in enumerate(zip(by_source, targets, quotas, blocks, strict=True))],
        "source_no int, source string, source_size long, target double, quota long, blocks long",
    ))
    placed = stored(token_positions(
        slim.join(sources.select("source_no", F.col("source").alias("named")), F.col("source").eqNullSafe(F.col("named")))
        .drop("source", "named")
    ))
    played = (
        schedule(spark, slots)
        .join(sources, "source_no")
        .withColumn("block", F.col("rank") % F.col("blocks"))
        .withColumn("before", F.floor(F.col("rank") / F.col("blocks")) * F.col("source_size") + F.col("block") * block_tokens)
        .select("source_no", "block", "slot", F.least(F.lit(block_tokens), F.col("quota") - F.col("before")).alias("tokens"))
    )
    # A document meets the blocks its tokens lie in; each play covers the first tokens of its block.
    edge = F.col("block") * block_tokens
    pieces = (
        placed.where("size > 0")
        .withColumn("block", F.explode(F.sequence(F.floor(F.col("lo") / block_tokens), F.floor((F.col("lo") + F.col("size") - 1) / block_tokens))))
        .join(played, ["source_no", "block"])
        .withColumn("from", F.greatest("lo", edge))
        .withColumn("to", F.least(F.col("lo") + F.col("size"), edge + F.col("tokens")))
        .where(F.col("from") < F.col("to"))
        .select(
            "slot", (F.col("from") - edge).alias("place"), "source_no", "lo", "doc_id", "digest",
            (F.col("from") - F.col("lo")).alias("start"), (F.col("to") - F.col("lo")).alias("stop"),
        )
    )
    return placed, pieces, sources


def mixed_texts(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    source: str = "source",
    weights: tuple[float, ...] = WEIGHTS,
    total_share: float = TOTAL_SHARE,
    max_repeats: int = MAX_REPEATS,
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """The mix itself: slot, place, source, doc_id, start, stop and text of every piece.

    Ordered by slot and place (tokens before the piece in its slot) the pieces
    are the training text. Each holds the document's tokens from start up to
    stop. Weights and repeats are those of ``mix_sources``.
    """
    _, pieces, sources = planned_mix(docs, doc_id, text, source, weights, total_share, max_repeats, block_tokens)
    # Whole texts travel once, to all their pieces; the id keeps copies of one text apart.
    plays = pieces.groupBy(F.xxhash64("doc_id").alias("id_hash"), "digest").agg(
        F.collect_list(F.struct("slot", "place", "source_no", "doc_id", "start", "stop")).alias("plays")
    )
    texts = docs.select(F.xxhash64(doc_id).alias("id_hash"), F.md5(text).alias("digest"), F.col(text).alias("whole"))
    return (
        plays.join(texts.groupBy("id_hash", "digest").agg(F.first("whole").alias("whole")), ["id_hash", "digest"])
        .select("plays", cut("whole", "plays.start", "plays.stop").alias("text"))
        .select(F.explode(F.arrays_zip("plays", "text")).alias("piece"))
        .select("piece.plays.*", "piece.text")
        .join(sources, "source_no")
        .select("slot", "place", "source", "doc_id", "start", "stop", "text")
    )


def mix_sources(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    source: str = "source",
    weights: tuple[float, ...] = WEIGHTS,
    total_share: float = TOTAL_SHARE,
    max_repeats: int = MAX_REPEATS,
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """How many tokens the mix takes of each document.

    Weights go to the sources in code-point order, repeating, null last.
    Returns doc_id, source, size, source_size, target and taken. Null and empty
    texts have size 0 and are never taken; repeated rows count one by one; an
    empty table gives no rows. A source's taken tokens equal its target but for
    rounding, and the same input gives the same mix.
    """
    placed, pieces, sources = planned_mix(docs, doc_id, text, source, weights, total_share, max_repeats, block_tokens)
    return taken_per_document(placed, pieces).join(sources, "source_no").select(
        "doc_id", "source", "size", "source_size", "target", "taken"
    )


def taken_per_document(placed: DataFrame, pieces: DataFrame) -> DataFrame:
    """Add up the pieces of each document; wordless ones share a position and have none."""
    tokens = pieces.select("source_no", "lo", (F.col("stop") - F.col("start")).alias("tokens"))
    every = placed.where("size > 0").select("source_no", "lo", "doc_id", "size")
    summed = every.join(tokens.groupBy("source_no", "lo").agg(F.sum("tokens").alias("tokens")), ["source_no", "lo"], "left")
    whole = placed.where("size = 0").select("source_no", "doc_id", "size", F.lit(0).cast("long").alias("taken"))
    return summed.select("source_no", "doc_id", "size", F.coalesce("tokens", F.lit(0)).alias("taken")).unionByName(whole)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The production mix of all documents: 150% of all tokens, no text more than twice."""
    return mix_sources(read_table(spark, data_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken"
    )
