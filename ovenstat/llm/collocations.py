"""Phrases whose words belong together, by language.

Counting follows the stripes pattern: each prefix of a phrase keys a counter of
the words that follow it. Tasks fill such stripes from their texts, stripes of
the same prefix are merged element by element, and every later question is
answered from the merged ones: how often a phrase occurs, which phrases extend
it, and the most frequent of these.

Phrases grow by one word a round. A phrase can only be frequent if it is so
without its first and without its last word, so a round skips all others. It
knows the frequent phrases of the round before by a Bloom filter, which lets a
few others through but never stops a frequent one; as all counts are exact, the
result doesn't depend on it. Its size is bounded. Where a prefix is so frequent
that its stripe would outgrow a task, the stripe is split by the next word.

Null texts have no words, and a null language is ``und``. Documents and phrases
may repeat; every occurrence counts. Tables without frequent phrases give no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ovenstat.llm.tables import read_table, stored

MIN_COUNT = 30
MAX_WORDS = 4
TOP = 2000
SUBSUMED_PERCENT = 80
UNKNOWN = "und"

# Bytes that end a piece of text, and the byte that stands for them; it is never part of UTF-8.
PIECE_ENDS = b".,;:!?\n\x0b\x0c\r"
CUT = b"\xff"
NORMAL = bytes.maketrans(
    PIECE_ENDS + b"\tABCDEFGHIJKLMNOPQRSTUVWXYZ", CUT * len(PIECE_ENDS) + b" abcdefghijklmnopqrstuvwxyz"
)
# Text that a task counts at once.
CHUNK_BYTES = 4 << 20
# A filter has up to this many 63-bit cells (32 MB), or 16 bits for each phrase if that is less.
MAX_CELLS = 1 << 22
CELL_BITS = 63
# A prefix holding more than one in this many words of all text has its stripe split into this many parts.
HOT_SHARE = 2000
SPLITS = 32

STRIPES = "lang string, prefix string, part int, nexts string, counts array<int>"
SCHEMA = pa.schema([
    ("lang", pa.string()), ("prefix", pa.string()), ("part", pa.int32()), ("nexts", pa.string()), ("counts", pa.list_(pa.int32())),
])


def _word_hash(word: bytes) -> int:
    return xxhash.xxh3_64_intdigest(word)


def _phrase_hash(lang: str, words: list[np.ndarray]) -> np.ndarray:
    """Hashes of phrases given the hashes of their first words, second words, and so on."""
    seed = np.uint64(_word_hash(lang.encode()))
    mixed = np.full(len(words[0]), seed)
    for word in words:
        mixed = (mixed ^ (mixed >> np.uint64(29)) ^ word) * np.uint64(0x9E3779B97F4A7C15)
    return mixed ^ (mixed >> np.uint64(32))


def _places(hashes: np.ndarray, cells: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """The two bits of a filter that stand for each hash, as cell and bit."""
    bits = np.uint64(cells * CELL_BITS)
    first, second = hashes % bits, (hashes >> np.uint64(17)) * np.uint64(0xC2B2AE3D27D4EB4F) % bits
    return [((p // np.uint64(CELL_BITS)).astype(np.int64), p % np.uint64(CELL_BITS)) for p in (first, second)]


class _Ids(dict):
    """Numbers words in the order in which they are first asked for."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


def _chunks(texts: list[bytes], size: int) -> Iterator[bytes]:
    """The texts as normalised bytes, cut between pieces into parts of about ``size`` bytes."""
    data = CUT.join(texts).translate(NORMAL)
    start = 0
    while start < len(data):
        end = data.find(CUT, start + size)
        end = len(data) if end < 0 else end + 1
        yield data[start:end]
        start = end


def _frequent(lang: str, hashes: np.ndarray, words: int, cells: np.ndarray) -> np.ndarray:
    """For each position, whether the filter knows the phrase of ``words`` words that starts there."""
    count = len(hashes) - words + 1
    known = np.ones(count, bool)
    for cell, bit in _places(_phrase_hash(lang, [hashes[i:i + count] for i in range(words)]), len(cells)):
        known &= (cells[cell] >> bit) & np.uint64(1) == 1
    return known


def _stripes(lang: str, data: bytes, words: int, cells: np.ndarray | None, hot: frozenset[tuple[str, str]]) -> pa.RecordBatch | None:
    """The stripes of all phrases of ``words`` words in ``data`` that may be frequent."""
    tokens = data.replace(CUT, b" \xff ").split()
    numbers = _Ids()
    ids = np.fromiter(map(numbers.__getitem__, tokens), np.int64, len(tokens))
    del tokens
    count = len(ids) - words + 1
    if count <= 0:
        return None
    vocabulary = list(numbers)
    hashes = np.fromiter(map(_word_hash, vocabulary), np.uint64, len(vocabulary))
    within = ids != numbers.get(CUT, -1)
    start = np.logical_and.reduce([within[i:i + count] for i in range(words)])
    if words > 1:
        shorter = _frequent(lang, hashes[ids], words - 1, cells)
        start &= shorter[:count] & shorter[1:]
    at = np.flatnonzero(start)
    if not len(at):
        return None
    # Number the distinct prefixes, then count each with its next word.
    prefix, first = np.zeros(len(at), np.int64), at[:1]
    for i in range(words - 1):
        _, sample, prefix = np.unique(prefix << 32 | ids[at + i], return_index=True, return_inverse=True)
        first = at[sample]
    cell, counts = np.unique(prefix << 32 | ids[at + words - 1], return_counts=True)
    prefix, following = cell >> 32, cell & 0xFFFFFFFF
    terms = pa.array([w if w != CUT else b"" for w in vocabulary], pa.binary()).cast(pa.string())
    names = pc.binary_join_element_wise(*[terms.take(pa.array(ids[first + i])) for i in range(words - 1)], " ") if words > 1 else pa.array([""])
    part = np.zeros(len(cell), np.int64)
    split = np.array([(lang, name) in hot for name in names.to_pylist()]) if hot else np.zeros(len(first), bool)
    if split.any():
        part = np.where(split[prefix], (hashes[following] % np.uint64(SPLITS)).astype(np.int64), 0)
        order = np.lexsort((part, prefix))
        prefix, following, counts, part = prefix[order], following[order], counts[order], part[order]
    begins = np.flatnonzero(np.r_[True, (np.diff(prefix) != 0) | (np.diff(part) != 0)])
    offsets = pa.array(np.r_[begins, len(prefix)], pa.int32())
    nexts = pc.binary_join(pa.ListArray.from_arrays(offsets, terms.take(pa.array(following))), " ")
    return pa.record_batch([
        pa.array([lang] * len(begins), pa.string()), names.take(pa.array(prefix[begins])), pa.array(part[begins], pa.int32()),
        nexts, pa.ListArray.from_arrays(offsets, pa.array(counts, pa.int32())),
    ], schema=SCHEMA)


def _count(texts: DataFrame, words: int, known=None, hot: frozenset[tuple[str, str]] = frozenset()) -> DataFrame:
    """``lang, prefix, next, n`` of all phrases of ``words`` words that may be frequent."""

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = known.value if known else None
        waiting: dict[str, list[bytes]] = {}
        size: dict[str, int] = {}

        def filled(lang: str) -> Iterator[pa.RecordBatch]:
            size[lang] = 0
            for chunk in _chunks(waiting.pop(lang), CHUNK_BYTES):
                stripes = _stripes(lang, chunk, words, cells, hot)
                if stripes is not None:
                    yield stripes

        for batch in batches:
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"].cast(pa.binary())):
                text = text.as_py()
                waiting.setdefault(lang, []).append(text)
                size[lang] = size.get(lang, 0) + len(text)
                if size[lang] >= CHUNK_BYTES:
                    yield from filled(lang)
        for lang in list(waiting):
            yield from filled(lang)

    stripes = texts.mapInArrow(fill, STRIPES).repartition("lang", "prefix", "part")
    cells = stripes.select("lang", "prefix", "part", "counts", F.posexplode(F.split("nexts", " ")).alias("at", "next"))
    merged = cells.groupBy("lang", "prefix", "part", "next").agg(F.sum(F.get("counts", F.col("at")).cast("long")).alias("n"))
    return merged.drop("part")


def _filter(phrases: DataFrame):
    """A broadcast Bloom filter of ``lang, phrase``."""
    total = phrases.count()
    cells = min(MAX_CELLS, total * 16 // CELL_BITS + 1)

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: list[tuple[np.ndarray, np.ndarray]] = []
            table = batch.to_pandas()
            for lang, group in table.groupby("lang"):
                split = [[_word_hash(w.encode()) for w in phrase.split(" ")] for phrase in group.phrase]
                found += _places(_phrase_hash(lang, list(np.array(split, np.uint64).T)), cells)
            if found:
                yield pa.record_batch({
                    "cell": np.concatenate([cell for cell, _ in found]),
                    "bits": np.concatenate([np.uint64(1) << bit for _, bit in found]).astype(np.int64),
                })

    set_cells = phrases.select("lang", "phrase").mapInArrow(places, "cell long, bits long").groupBy("cell").agg(F.bit_or("bits").alias("bits"))
    table = set_cells.toPandas()
    bits = np.zeros(cells, np.uint64)
    bits[table.cell.to_numpy(np.int64)] = table.bits.to_numpy(np.int64).astype(np.uint64)
    return phrases.sparkSession.sparkContext.broadcast(bits)


def frequent_phrases(documents: DataFrame, text: str = "text", lang: str = "lang", min_count: int = MIN_COUNT) -> tuple[DataFrame, DataFrame]:
    """All phrases of up to four words with at least ``min_count`` occurrences, and the words of each language.

    The first table has ``lang, words, prefix, next, phrase, n``, the second ``lang, total``.
    """
    texts = documents.select(F.coalesce(lang, F.lit(UNKNOWN)).alias("lang"), F.col(text).alias("text")).where(F.col("text") != "")
    counts = stored(_count(texts, 1))
    totals = counts.groupBy("lang").agg(F.sum("n").alias("total"))
    everything = counts.agg(F.sum("n")).first()[0] or 0
    rounds = []
    for words in range(1, MAX_WORDS + 1):
        if words > 1:
            # At most HOT_SHARE prefixes can have such a share of all words.
            often = rounds[-1].where(F.col("n") * HOT_SHARE > everything).select("lang", "phrase").collect()
            counts = _count(texts, words, _filter(rounds[-1]), frozenset(map(tuple, often)))
        phrase = F.when(F.col("prefix") == "", F.col("next")).otherwise(F.concat_ws(" ", "prefix", "next"))
        rounds.append(stored(
            counts.where(F.col("n") >= min_count).select("lang", F.lit(words).alias("words"), "prefix", "next", phrase.alias("phrase"), "n")
        ))
    return reduce(DataFrame.unionByName, rounds), totals


def collocations(phrases: DataFrame, totals: DataFrame, top: int = TOP) -> DataFrame:
    """Each language's best phrases: ``lang, rank, phrase, a, l, r, n, score``.

    A phrase of frequency ``a`` scores 2,000,000 * a / (l + r), rounded down,
    at the cut into two parts, of frequencies ``l`` and ``r``, where that is
    least. It is left out if a phrase one word longer has at least 80% of its
    frequency; no phrase longer still can have more.
    """
    # A phrase extends its prefix by a word behind, and the rest after its first word by one in front.
    longer = phrases.where("words > 2")
    extended = longer.select("lang", F.col("prefix").alias("phrase"), "n").unionByName(
        longer.select("lang", F.expr("substring_index(phrase, ' ', 1 - words)").alias("phrase"), "n")
    )
    best_extension = extended.groupBy("lang", "phrase").agg(F.max("n").alias("extension"))
    kept = (
        phrases.where("words > 1")
        .join(best_extension, ["lang", "phrase"], "left")
        .where(F.coalesce(F.col("extension") * 100 < F.col("n") * SUBSUMED_PERCENT, F.lit(True)))
    )
    cuts = kept.select("lang", "phrase", F.col("n").alias("a"), "words", F.explode(F.expr("sequence(1, words - 1)")).alias("cut")).select(
        "lang", "phrase", "a", "cut",
        F.expr("substring_index(phrase, ' ', cut)").alias("left"), F.expr("substring_index(phrase, ' ', cut - words)").alias("right"),
    )
    frequency = phrases.select("lang", "phrase", "n")
    exact = "decimal(38,0)"
    scored = (
        cuts.join(frequency.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l")), ["lang", "left"])
        .join(frequency.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r")), ["lang", "right"])
        .withColumn("score", F.expr(f"(cast(2000000 as {exact}) * a) div (cast(l as {exact}) + r)"))
        .groupBy("lang", "phrase", "a")
        .agg(F.min(F.struct("score", "cut", "l", "r")).alias("best"))
        .select("lang", "phrase", "a", "best.l", "best.r", "best.score")
    )
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = scored.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top)
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", F.col("total").alias("n"), "score")


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best phrases of each language over all documents."""
    return collocations(*frequent_phrases(read_table(spark, data_dir, "documents")))
