"""Language identification with error-correcting output codes.

Every language has a codeword of bits. For each bit, a classifier over hashed
character n-grams tells the languages with a 1 from those with a 0, so one
wrong bit can be outvoted by the others. A text gets the language whose
codeword costs least: the logistic loss of every bit, weighted by how well the
bit's classifier did on that language in training. Texts whose best two
codewords are close are flagged as ambiguous.

The classifiers compare mean n-gram shares per language, counted over all
training texts, each weighing the same whatever its length. The model grows
with the number of n-gram slots and bits, not with the data.

Null texts and texts without a letter are ``und`` with score 0, as is every
text when there is nothing to learn from. Repeated rows get the same answer.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import product

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ovenstat.llm.tables import fold, read_table, stored

UNKNOWN = "und"
# Slots that n-grams of one to three characters are hashed to.
SLOTS = 1 << 15
ORDERS = 3
# Characters of a text looked at together; a longer text is read in such pieces.
PIECE_CHARS = 1 << 20
# A training text's n-gram shares are counted in whole units, so sums don't depend on their order.
UNITS = 1_000_000
# Up to this many languages every way to split them in two is a bit; beyond it, a choice of splits.
ALL_SPLITS = 5
DRAWS = 50
# The best codeword's share of belief below which a text is ambiguous.
AMBIGUOUS = 0.75
# Factor on mean log-odds, so that a text in one language leaves little doubt and a mixed one does.
SHARPNESS = 4.0

SPACE = np.uint32(32)
MIX = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], np.uint32)


@cache
def _letters() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


def _grams(text: str) -> Iterator[np.ndarray]:
    """Slots of the n-grams of ``text``: letters in lower case, and one space for anything between them."""
    for start in range(0, len(text), PIECE_CHARS):
        codes = np.frombuffer(text[start:start + PIECE_CHARS].lower().encode("utf-32-le", "surrogatepass"), np.uint32)
        letter = _letters()[codes]
        if not letter.any():
            continue
        codes = np.where(letter, codes, SPACE)
        codes = codes[np.r_[True, letter[1:] | letter[:-1]]]
        codes = np.r_[SPACE, codes, SPACE]
        mixed = np.zeros(len(codes), np.uint32)
        for n in range(ORDERS):
            mixed = (mixed[:len(codes) - n] ^ codes[n:]) * MIX[n]
            yield (mixed ^ (mixed >> np.uint32(15))) % np.uint32(SLOTS)


def _shares(texts: DataFrame) -> DataFrame:
    """``lang, slot, share``: the mean share of each n-gram slot in the texts of a language."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"]):
                found = sum((np.bincount(g, minlength=SLOTS) for g in _grams(text.as_py())), np.zeros(SLOTS, np.int64))
                total = found.sum()
                if total:
                    sums[lang] = sums.get(lang, 0) + found * UNITS // total
        for lang, units in sums.items():
            slots = np.flatnonzero(units)
            yield pa.record_batch({"lang": [lang] * len(slots), "slot": pa.array(slots, pa.int32()), "units": units[slots]})

    counts = stored(texts.mapInArrow(count, "lang string, slot int, units long").groupBy("lang", "slot").agg(F.sum("units").alias("units")))
    totals = counts.groupBy("lang").agg(F.sum("units").alias("total"))
    return counts.join(totals, "lang").select("lang", "slot", (F.col("units") / F.col("total")).alias("share"))


def codewords(languages: int) -> np.ndarray:
    """A row of +1 and -1 for each language, no two alike and no column constant."""
    if languages <= ALL_SPLITS:
        splits = [(1, *rest) for rest in product((1, -1), repeat=max(languages - 1, 0)) if -1 in rest]
        return np.array(splits, float).reshape(-1, languages).T
    bits = int(np.ceil(10 * np.log2(languages)))
    rng = np.random.default_rng(languages)
    half = np.where(np.arange(languages) % 2 == 0, 1.0, -1.0)
    draws = [np.array([rng.permutation(half) for _ in range(bits)]).T for _ in range(DRAWS)]

    def least_distance(code: np.ndarray) -> float:
        return -(code @ code.T - 2 * bits * np.eye(languages)).max()

    return max(draws, key=least_distance)


def _bit_weights(shares: DataFrame, names: list[str], code: np.ndarray) -> np.ndarray:
    """Per slot and bit, the log of how much more common the n-grams are among languages with a 1."""
    spark = shares.sparkSession
    sides = [(name, bit, float(side)) for name, row in zip(names, code) for bit, side in enumerate(row)]
    sides = spark.createDataFrame(sides, "lang string, bit int, side double")
    ones = (code > 0).sum(axis=0)
    both = shares.join(sides, "lang").groupBy("slot", "bit").agg(
        F.sum(F.when(F.col("side") > 0, F.col("share")).otherwise(0.0)).alias("one"),
        F.sum(F.when(F.col("side") < 0, F.col("share")).otherwise(0.0)).alias("zero"),
    ).toPandas()
    weights = np.zeros((SLOTS, code.shape[1]), np.float32)
    floor = 0.1 / SLOTS
    weights[both.slot, both.bit] = np.log(
        (both.one / ones[both.bit] + floor) / (both.zero / (len(names) - ones)[both.bit] + floor)
    )
    return weights


def identify_language(documents: DataFrame, train: Column, text: str = "text", lang: str = "lang", output: str = "language") -> DataFrame:
    """A struct ``lang, score, ambiguous`` per row as column ``output``, beside all columns but the text.

    Learns from the rows where ``train`` holds and ``lang`` is not null. Texts
    are read twice and never written; join them by your key if you need them.
    """
    known = train & F.col(lang).isNotNull() & F.col(text).isNotNull()
    shares = _shares(documents.where(known).select(F.col(lang).alias("lang"), F.col(text).alias("text")))
    names = sorted(r.lang for r in shares.select("lang").distinct().collect())
    result = "struct<lang:string,score:double,ambiguous:boolean>"
    if not names:
        return documents.drop(text).withColumn(output, F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"), F.lit(True).alias("ambiguous")))
    code = codewords(len(names))
    weights = documents.sparkSession.sparkContext.broadcast(_bit_weights(shares, names, code) if code.size else np.zeros((SLOTS, 0), np.float32))

    @F.pandas_udf("array<float>")
    def margins(texts: pd.Series) -> pd.Series:
        """Mean log-odds of every bit over the text's n-grams, sharpened; null without a letter."""
        def one(value: str | None) -> np.ndarray | None:
            total, count = 0.0, 0
            for grams in _grams(value or ""):
                total, count = total + weights.value[grams].sum(axis=0, dtype=np.float64), count + len(grams)
            return (SHARPNESS * total / count).astype(np.float32) if count else None
        return texts.map(one, na_action=None)

    scored = stored(documents.withColumn("_margins", margins(text)).withColumn("_train", F.coalesce(known, F.lit(False))).drop(text))
    ones = [F.avg((F.get("_margins", F.lit(bit)) > 0).cast("int")).alias(f"b{bit}") for bit in range(code.shape[1])]
    right = np.full(code.shape, 1.0)
    if ones:
        for row in scored.where("_train").groupBy(F.col(lang).alias("name")).agg(*ones).collect():
            if row.name in names and row.b0 is not None:
                side = code[names.index(row.name)]
                right[names.index(row.name)] = np.where(side > 0, row[1:], 1 - np.array(row[1:]))
    trust = right / np.maximum(right.sum(axis=1, keepdims=True), 1e-9)

    @F.pandas_udf(result)
    def decoded(bits: pd.Series) -> pd.DataFrame:
        """The codeword with the least weighted loss."""
        present = bits.notna().to_numpy()
        out = pd.DataFrame({"lang": UNKNOWN, "score": 0.0, "ambiguous": True}, index=bits.index)
        if present.any():
            margin = np.stack(bits[present].to_numpy()).reshape(present.sum(), 1, code.shape[1])
            cost = (np.logaddexp(0, -margin * code) * trust).sum(axis=2)
            belief = np.exp(cost.min(axis=1, keepdims=True) - cost)
            belief /= belief.sum(axis=1, keepdims=True)
            best = belief.argmax(axis=1)
            out.loc[present, "lang"] = np.array(names, object)[best]
            out.loc[present, "score"] = belief.max(axis=1)
            out.loc[present, "ambiguous"] = belief.max(axis=1) < AMBIGUOUS
        return out

    return scored.withColumn(output, decoded("_margins")).drop("_margins", "_train")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from four fifths of them."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "lang", "text")
    held_out = fold("doc_id", 5) == 0
    found = identify_language(documents, ~held_out)
    return found.select(
        "doc_id", held_out.alias("held_out"), F.col("language.lang").alias("lang_pred"), "language.score", "language.ambiguous"
    )
