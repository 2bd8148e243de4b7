"""Near-duplicate documents by order min-hash.

A text's shingles (runs of five words) are labelled with their occurrence
number. Each of several hash functions picks a few smallest shingles and keeps
them in text order, so two texts share a sketch only if they share those
shingles in the same order. Texts with a common sketch are candidates, and a
banded alignment of their shingles decides.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ovenstat.llm.tables import read_table, stored

SHINGLE = 5
SIMILARITY = 0.8
# A pair of texts with similarity s shares one sketch with probability near s^KEPT, so at 0.8
# about three pairs in a million share none of them.
SKETCHES = 32
KEPT = 5
# Texts of up to so many shingles may differ in all sketches: one of 5 shingles and one of 4 never agree.
# They meet over rare shingles instead.
FEW = 2 * KEPT
# 64-bit numbers that tell far texts apart before they are compared.
PARITIES = 8
SEED = np.uint64(0x9E3779B97F4A7C15)


def mixed(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers so that every input bit affects every output bit."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def word_hashes(text: str | None) -> np.ndarray:
    """One 64-bit hash for each white-space separated word of the lower-cased text."""
    words = (text or "").lower().split()
    return pd.util.hash_array(np.array(words, dtype=object), categorize=True) if words else np.zeros(0, "uint64")


def shingles(words: np.ndarray, width: int = SHINGLE) -> np.ndarray:
    """Hashes of the occurrence-labelled shingles in text order; a shorter text is one shingle."""
    if not len(words):
        return words
    width = min(width, len(words))
    n = len(words) - width + 1
    value = np.zeros(n, "uint64")
    for i in range(width):
        value = mixed(value * SEED + words[i : i + n])
    order = np.argsort(value, kind="stable")
    ranked = value[order]
    first = np.r_[True, ranked[1:] != ranked[:-1]]
    if not first.all():
        at = np.arange(n)
        occurrence = at - np.maximum.accumulate(np.where(first, at, 0))
        value[order] = np.where(occurrence, mixed(ranked + occurrence.astype("uint64") * SEED), ranked)
    return value


def sketch(marks: np.ndarray) -> np.ndarray:
    """SKETCHES hashes, each of the KEPT smallest shingles under its own hash function, in text order."""
    numbers = np.arange(SKETCHES, dtype="uint64")[:, None]
    kept = np.empty((SKETCHES, min(KEPT, len(marks))), "int64")
    step = max(1, (1 << 18) // max(1, len(marks)))
    for i in range(0, SKETCHES, step):
        some = numbers[i : i + step]
        ranked = (marks ^ (SEED * (some * np.uint64(2) + np.uint64(1)))) * (np.uint64(0xBF58476D1CE4E5B9) + some * np.uint64(2))
        ranked ^= ranked >> np.uint64(29)
        kept[i : i + step] = np.argpartition(ranked, KEPT, axis=1)[:, :KEPT] if len(marks) > KEPT else np.arange(len(marks))
    value = mixed(numbers[:, 0] + np.uint64(1))
    for column in np.sort(kept, axis=1).T:
        value = mixed(value * SEED + marks[column])
    return value


def aligned_share(a: np.ndarray, b: np.ndarray, least: float = SIMILARITY) -> float:
    """Shingles that both texts have in the same order, as a share of all their shingles.

    Labelled shingles are unique within a text, so the best alignment is the
    longest increasing run of matched places. If the share is to reach
    ``least``, no matched pair can lie further apart than the band.
    """
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    _, at_a, at_b = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    band = (1 - least) / (1 + least) * (len(a) + len(b)) + 1
    near = np.abs(at_a - at_b) <= band
    places = at_b[near][np.argsort(at_a[near])]
    common = len(places) if (np.diff(places) > 0).all() else longest_increasing(places)
    return common / (len(a) + len(b) - common)


def longest_increasing(places: np.ndarray) -> int:
    ends: list[int] = []
    for place in places.tolist():
        at = bisect_left(ends, place)
        ends[at : at + 1] = [place]
    return len(ends)


def connected(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of the (a, b) edges: the smallest node of its connected component.

    Alternates two steps until nothing changes: hang each node's larger
    neighbours on the least node around it, then each node and its smaller
    neighbours on the least of those. Chains shrink fast, so rounds are few;
    each is written to the shared folder.
    """
    links = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    before = None
    while True:
        links = stored(links)
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
                links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
            )
        before = state
        around = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = around.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = around.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        low = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(low, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        links = small.unionByName(low.select("a", F.col("m").alias("b"))).distinct()


def confirmed(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The (a, b) pairs whose texts align well enough."""

    @F.pandas_udf("boolean")
    def similar(left: pd.Series, right: pd.Series) -> pd.Series:
        # A text often meets several others in a row.
        marks = lru_cache(maxsize=512)(lambda text: shingles(word_hashes(text)))
        return pd.Series([aligned_share(marks(a), marks(b)) >= SIMILARITY for a, b in zip(left, right, strict=True)], dtype=bool)

    side = lambda name: texts.select(F.col("key").alias(name), F.col("text").alias(f"text_{name}"))
    return pairs.join(side("a"), "a").join(side("b"), "b").where(similar("text_a", "text_b")).select("a", "b")


def parities(marks: np.ndarray) -> np.ndarray:
    """Whether an odd number of the shingles falls into each of 64 * PARITIES shares, as 64-bit numbers.

    One shingle more or less changes one bit, so texts differ in at least as many shingles as bits.
    """
    odd = np.bincount((marks % np.uint64(64 * PARITIES)).astype("int64"), minlength=64 * PARITIES) & 1
    return np.packbits(odd.astype("uint8")).view("int64")


def rare_pairs(texts: DataFrame, undecided: DataFrame) -> DataFrame:
    """(a, b) pairs of the ``undecided`` (key, root) rows with different roots whose (key, text) may be near duplicates.

    Shingles are put in order, the rarest first. Two texts of n and m shingles
    that have enough in common for SIMILARITY share one of the first few: for
    more than ``n - least + 1`` of the first text's shingles to be missing in the
    other, too few would be left. So only texts that share such a rare shingle
    meet, however many share the frequent ones. Shingles of the same texts, such as
    those around one shared edit, count as one, and texts whose parities differ in
    too many places do not meet. No similar pair is lost.
    """

    @F.pandas_udf("marks array<long>, parities array<long>")
    def look(values: pd.Series) -> pd.DataFrame:
        marks = [shingles(word_hashes(text)) for text in values]
        return pd.DataFrame({
            "marks": pd.Series([m.view("int64") for m in marks], dtype=object),
            "parities": pd.Series([parities(m) for m in marks], dtype=object),
        })

    # Numbers stand for texts and classes, as they are moved with every shingle.
    numbered = stored(undecided.select("key", "root", F.monotonically_increasing_id().alias("at")))
    classes = numbered.groupBy("root").agg(F.min("at").alias("class"))
    seen = stored(
        texts.select("key", "text").join(numbered.join(classes, "root"), "key").select("key", "at", "class", look("text").alias("look"))
        .select("key", "at", "class", F.size("look.marks").alias("size"), "look.*")
    )
    marked = seen.select("at", "class", "size", F.explode("marks").alias("mark"))
    ends = F.min("class").alias("low"), F.max("class").alias("high")
    uses = marked.groupBy("mark").agg(F.count("*").alias("n"), *ends)
    rare = stored(
        marked.join(uses, "mark")
        .withColumn("place", F.row_number().over(Window.partitionBy("at").orderBy("n", "mark")))
        .where(F.col("place") <= F.col("size") * (1 - SIMILARITY) + 1 + 1e-6)
        .where("low != high")
        .select("at", "class", "size", "mark", "place")
    )
    meetings = rare.groupBy("mark").agg(F.xxhash64(F.count("*"), F.bit_xor(F.xxhash64("at"))).alias("meeting"), *ends).where("low != high")
    # Sizes come in steps wider than similar texts can differ, so partners are at most one step apart.
    step = F.floor(F.log("size") / -math.log(SIMILARITY - 0.01)).cast("int")
    guests = stored(
        rare.join(meetings.select("mark", "meeting"), "mark")
        .groupBy("meeting", "at", "class", "size").agg(F.min("place").alias("place"))
        .join(seen.select("at", "parities"), "at").withColumn("step", step)
    )
    side = lambda rows, name: rows.select("meeting", "step", *(F.col(c).alias(f"{c}_{name}") for c in ("at", "class", "size", "place", "parities")))
    left, right = side(guests, "a"), side(guests.withColumn("step", F.explode(F.sequence(F.col("step") - 1, F.col("step") + 1))), "b")
    both = F.col("size_a") + F.col("size_b")
    least = both * (SIMILARITY / (1 + SIMILARITY)) - 1e-6
    differing = sum((F.bit_count(F.col("parities_a")[i].bitwiseXOR(F.col("parities_b")[i])) for i in range(PARITIES)), F.lit(0))
    found = left.join(right, (
        (left["meeting"] == right["meeting"]) & (left["step"] == right["step"]) & (F.col("class_a") < F.col("class_b"))
        & (F.col("place_a") <= F.col("size_a") - least + 1) & (F.col("place_b") <= F.col("size_b") - least + 1)
        & (differing <= both - 2 * least)
    )).select("at_a", "at_b").distinct()
    key = lambda name: seen.select(F.col("at").alias(f"at_{name}"), F.col("key").alias(name))
    return found.join(key("a"), "at_a").join(key("b"), "at_b").select("a", "b")


def near_duplicate_classes(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, text_key, class_id, class_key) for every row: one class holds equal and near-duplicate texts.

    class_id is the smallest doc_id of the class; class_key tells classes apart
    even where rows share an id. Near duplicates share at
    least SIMILARITY of their shingles in the same order; classes follow chains
    of them. Null counts as the empty text, and equal texts always share a
    class; texts of fewer than five words are one shingle. Rows without an id
    belong to classes like any others.
    """
    rows = docs.select(
        F.col(doc_id).alias("doc_id"),
        F.coalesce(F.col(text), F.lit("")).alias("text"),
    ).withColumn("key", F.unhex(F.md5("text")))

    @F.pandas_udf("sketches array<long>, few boolean")
    def look(texts: pd.Series) -> pd.DataFrame:
        marks = [shingles(word_hashes(value)) for value in texts]
        return pd.DataFrame({
            "sketches": pd.Series([sketch(m).view("int64") if len(m) else [] for m in marks], dtype=object),
            "few": pd.Series([0 < len(m) <= FEW for m in marks], dtype=bool),
        })

    # Copies of a text make equal rows here, so only distinct texts meet below.
    sketched = stored(rows.select("doc_id", "key", look("text").alias("look")).select("doc_id", "key", "look.*"))
    distinct = sketched.groupBy("key").agg(F.first("sketches").alias("sketches"), F.first("few").alias("few"))
    entries = distinct.select("key", F.explode("sketches").alias("sketch"))
    shared = entries.groupBy("sketch").agg(F.count("*").alias("n")).where("n > 1")
    members = stored(entries.join(shared, "sketch"))
    short = stored(distinct.where("few").select("key"))
    involved = (
        members.select("key", "n").unionByName(short.withColumn("n", F.lit(0).cast("long")))
        .groupBy("key").agg(F.sum("n").alias("weight"))
    )
    texts = stored(rows.groupBy("key").agg(F.first("text").alias("text")).join(involved, "key"))

    # First each text meets the one in its buckets that shares most sketches with others. The
    # original of many edited copies stands out so, and one pair a text joins most classes.
    known = members.join(texts.select("key", "weight"), "key")
    centres = known.groupBy("sketch").agg(F.max(F.struct("weight", "key")).alias("centre"))
    first = (
        members.join(centres, "sketch").groupBy("key").agg(F.max("centre").alias("centre"))
        .select(F.col("key").alias("a"), F.col("centre.key").alias("b")).where("a != b")
    )
    edges = stored(confirmed(first, texts))
    classes = connected(edges)
    # Then the texts that share a bucket but no class yet, and all short ones; inside a class more links would change nothing.
    placed = stored(
        members.join(classes, members["key"] == classes["node"], "left").select("sketch", "key", F.coalesce("root", "key").alias("root"))
    )
    mixed_buckets = placed.groupBy("sketch").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low != high")
    short_placed = short.join(classes, F.col("key") == F.col("node"), "left").select("key", F.coalesce("root", "key").alias("root"))
    undecided = placed.join(mixed_buckets.select("sketch"), "sketch").select("key", "root").unionByName(short_placed).distinct()
    across = rare_pairs(texts, undecided)
    classes = connected(edges.unionByName(confirmed(across, texts)))
    rooted = sketched.select("doc_id", "key").join(classes, F.col("key") == F.col("node"), "left").select(
        "doc_id", F.col("key").alias("text_key"), F.coalesce("root", "key").alias("root")
    )
    names = rooted.groupBy("root").agg(F.min("doc_id").alias("class_id"))
    return rooted.join(names, "root").select("doc_id", "text_key", "class_id", F.col("root").alias("class_key"))


def without_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row of each class: the one with the smallest doc_id. Columns stay as they are."""
    classes = near_duplicate_classes(docs, doc_id, text)
    kept = classes.where(F.col("doc_id").eqNullSafe(F.col("class_id"))).groupBy("class_key").agg(
        F.min("text_key").alias("_kept_key"), F.first("class_id").alias("_kept_id")
    )
    keyed = docs.withColumn("_text_key", F.unhex(F.md5(F.coalesce(F.col(text), F.lit("")))))
    return (
        keyed.join(kept, (F.col("_text_key") == F.col("_kept_key")) & F.col(doc_id).eqNullSafe(F.col("_kept_id")))
        .dropDuplicates(["_text_key", doc_id])
        .select(*docs.columns)
    )


def document_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicate_classes(read_table(spark, data_dir, "documents").select("doc_id", "text")).select("doc_id", "class_id")
