"""Benchmark decontamination: find passages of test items inside training documents.

A passage is a window of consecutive item words. A document can contain a
window only if it contains the window's rarest word, so the join needs just
that word of each window (the necessary prefix when words are ordered by
rarity). The word's place gives the only possible start, the start and the
window's length must lie inside the document, and the words there are then
compared in full.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ovenstat.llm.tables import read_table, stored

# A word is a run of ASCII digits and letters and of all characters beyond ASCII (in UTF-8: bytes from 0x80).
WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
WINDOW = 10
# Items are matched in blocks of about this many characters, which bounds what is broadcast.
BLOCK_CHARS = 4_000_000

OVERLAP = T.StructType([
    T.StructField("n_words", T.LongType()),
    T.StructField("spans", T.ArrayType(T.ArrayType(T.LongType()))),
    T.StructField("items", T.ArrayType(T.StringType())),
])


def words(text: str | None) -> list[bytes]:
    """Words of a text with A-Z lower-cased; null has none."""
    return WORD.findall(text.encode("utf-8", "replace").lower()) if text else []


def windows(item: list[bytes], width: int) -> Iterator[tuple[bytes, ...]]:
    """Every ``width`` consecutive words; a shorter item is one window."""
    if item:
        for start in range(max(1, len(item) - width + 1)):
            yield tuple(item[start : start + width])


def word_counts(docs: DataFrame, text: str, vocabulary: Broadcast) -> dict[bytes, int]:
    """How often each word of the broadcast vocabulary occurs in all documents."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total: Counter[bytes] = Counter()
        for batch in batches:
            for value in batch[text]:
                found = Counter(words(value))
                for word in found.keys() & vocabulary.value:
                    total[word] += found[word]
        if total:
            yield pd.DataFrame({"word": list(total), "n": list(total.values())})

    counted = docs.select(text).mapInPandas(count, "word binary, n long")
    return {bytes(r.word): r.n for r in counted.groupBy("word").agg(F.sum("n").alias("n")).collect()}


def prefix_index(items: list[tuple[str | None, list[bytes]]], counts: dict[bytes, int], width: int) -> dict:
    """Rarest word -> (place in the window, window length) -> window -> ids of the items that have it."""
    index: dict = defaultdict(lambda: defaultdict(lambda: defaultdict(set)))
    for item_id, item in items:
        for window in windows(item, width):
            place = min(range(len(window)), key=lambda i: (counts.get(window[i], 0), window[i]))
            index[window[place]][place, len(window)][window].add(item_id)
    # Most windows belong to one item, so equal groups of ids are kept once.
    groups: dict = {}
    share = lambda ids: groups.setdefault(frozenset(ids), tuple(ids))
    return {word: {at: {w: share(ids) for w, ids in found.items()} for at, found in places.items()} for word, places in index.items()}


def find_windows(text: list[bytes], index: dict) -> tuple[list[list[int]], set[str]]:
    """Merged [start, end) word spans covered by indexed windows, and the ids of their items."""
    spans, items = [], set()
    for at, word in enumerate(text):
        if word not in index:
            continue
        for (place, length), found in index[word].items():
            start = at - place
            if 0 <= start <= len(text) - length:
                ids = found.get(tuple(text[start : start + length]))
                if ids:
                    spans.append([start, start + length])
                    items.update(ids)
    return merged(spans), items


def merged(spans: list[list[int]]) -> list[list[int]]:
    """Spans sorted and joined where they overlap or touch."""
    out: list[list[int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1][1] = max(out[-1][1], end)
        else:
            out.append([start, end])
    return out


def benchmark_overlap(
    docs: DataFrame,
    items: DataFrame,
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    width: int = WINDOW,
    output: str = "overlap",
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """``docs`` with a struct column ``output``: ``n_words``, covered word ``spans`` and the ``items`` found.

    Documents are only scanned, never shuffled. Items are taken in blocks of
    bounded size. Each further block starts from the written result of the one
    before, so a large benchmark costs more passes and not more memory. Null and wordless texts match nothing; repeated items
    count once by id; items without an id mark words but are not listed.
    """
    context = docs.sparkSession.sparkContext
    size = items.agg(F.sum(F.length(item_text))).first()[0] or 0
    blocks = int(size // block_chars) + 1
    numbered = items.select(
        F.col(item_id).cast("string").alias("id"),
        F.col(item_text).alias("content"),
        F.pmod(F.xxhash64(item_text), F.lit(blocks)).alias("block"),
    )
    out = docs.withColumn(output, F.lit(None).cast(OVERLAP))
    for block in range(blocks):
        rows = [(r.id, words(r.content)) for r in numbered.where(F.col("block") == block).collect()]
        vocabulary = context.broadcast({word for _, item in rows for word in item})
        index = context.broadcast(prefix_index(rows, word_counts(docs, text, vocabulary) if rows else {}, width))
        out = out.withColumn(output, matcher(index)(F.col(text), F.col(output)))
        vocabulary.destroy()
        if block < blocks - 1:
            out = stored(out)
            index.destroy()
    return out


def matcher(index: Broadcast):
    """A column function adding one block's matches to those found so far."""

    @F.pandas_udf(OVERLAP)
    def match(texts: pd.Series, before: pd.DataFrame) -> pd.DataFrame:
        found = []
        for value, spans, items in zip(texts, before["spans"], before["items"], strict=True):
            content = words(value)
            new_spans, new_items = find_windows(content, index.value)
            if spans is not None:
                new_spans = merged([*new_spans, *([int(a), int(b)] for a, b in spans)])
                new_items |= set(items)
            found.append((len(content), new_spans, sorted(x for x in new_items if x is not None)))
        return pd.DataFrame(found, columns=["n_words", "spans", "items"])

    return match


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its words, those inside benchmark passages, and which items they come from."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = benchmark_overlap(docs, read_table(spark, data_dir, "benchmark"))
    hit = F.aggregate("overlap.spans", F.lit(0).cast("long"), lambda total, span: total + span[1] - span[0])
    return found.select("doc_id", "overlap", hit.alias("n_hit")).select(
        "doc_id",
        "overlap.n_words",
        "n_hit",
        F.size("overlap.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("overlap.items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
