"""Text probabilities by logistic mixing of hashed-context bit predictors.

A text is a sequence of words and one end. Frequent words have bit codes, and
each bit is predicted from several contexts: the words one, two and three places
back, and none. Their counts come from all training tokens and lie in hashed
tables. A gate chooses the weights that combine the predictions, and a last table
refines the result by what happened at similar predictions. Weights and refinement
are learned online from all training texts: every task learns from its own share,
and the results are averaged by how often each part of them was used.

All other words share one code. Which of them it is follows from its own
frequency or, for new words, from its spelling: its bytes are predicted in the same
way from the last 1 to 16 bytes of the word. That part does not depend on the words
around, so each distinct word is spelled once.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from copy import copy

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ovenstat.llm.near_duplicates import mixed
from ovenstat.llm.tables import fold, read_table, stored
from ovenstat.llm.word_codes import BITS_PER_PLACE, CONTEXTS, OTHER, Decision, WordCodes, places, words

ORDERS = (1, 2, 3, 5, 16)
SLOTS = 1 << 20
# Words with codes of their own, which every task holds; the others are joined.
FREQUENT_WORDS = 50_000
# The tables of word contexts grow with the vocabulary up to this size, so that every task can hold them.
MOST_WORD_SLOTS = 1 << 21
# Weights are learned in one step from so many texts or distinct words.
TEXTS_PER_STEP = 10
WORDS_PER_STEP = 500
WORDS_PER_TASK = 500_000
TOKENS_PER_TASK = 2_000_000
STEPS = 33  # of the refinement table, over log-odds from -8 to 8


def decisions(vocabulary: list[bytes]) -> Iterator[Decision]:
    """For each of the 8 bits of all bytes: table places (orders by bytes), bits, node numbers and word numbers."""
    data = np.frombuffer(b" ".join(vocabulary) + b" ", "uint8").astype("uint64")
    lengths = np.array([len(w) + 1 for w in vocabulary])
    word = np.repeat(np.arange(len(vocabulary)), lengths)
    place = np.arange(len(data)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    contexts, context = [], np.zeros(len(data), "uint64")
    for back in range(1, max(ORDERS) + 1):
        before = np.full(len(data), 256, "uint64")
        before[back:] = np.where(place[back:] >= back, data[:-back], 256)
        context = mixed(context * np.uint64(1021) + before + np.uint64(back))
        if back in ORDERS:
            contexts.append(context)
    hashed = np.stack(contexts)
    data = data.view("int64")
    for bit in range(8):
        node = 1 << bit | data >> 8 - bit
        yield places(hashed, node, bit % BITS_PER_PLACE, SLOTS), data >> 7 - bit & 1, node, word


class Mixer:
    """Gated weights and the refinement table over given bit counts."""

    def __init__(self, counts: np.ndarray, inputs: int) -> None:
        self.counts = counts  # (places, 2)
        # For each place and outcome, what all other cases say: that one is taken off the counts.
        self.odds = np.stack([evidence(np.maximum(counts[:, 0] - 1, 0), counts[:, 1]), evidence(counts[:, 0], np.maximum(counts[:, 1] - 1, 0))], axis=1).ravel()
        self.weights = np.full((inputs, 16 * 16), 1 / inputs, "float32")
        self.rate = 0.5
        self.refined = np.tile(1 / (1 + np.exp(-np.linspace(-8, 8, STEPS))), (256, 1)).astype("float32")
        # How many decisions each column of weights and each cell of the refinement was learned from.
        self.gates, self.cells = np.zeros(16 * 16), np.zeros(self.refined.shape)

    def learner(self) -> Mixer:
        """A copy that learns on its own and has learned nothing yet."""
        own = copy(self)
        own.counts = None
        own.weights, own.refined = self.weights.copy(), self.refined.copy()
        own.gates, own.cells = np.zeros_like(self.gates), np.zeros_like(self.cells)
        return own

    def settle(self) -> Mixer:
        """Keep only what predictions need."""
        self.odds = evidence(*self.counts.T)
        self.counts = None
        return self

    def mix(self, at: np.ndarray):
        """Log-odds of a one by the gated weights, with the inputs and gates they come from."""
        inputs = self.odds.take(at)
        seen = inputs[-2:].view("int32") & 15
        gate = (seen[0] * 16 + seen[1]).astype("int64")
        odds = self.weights[0].take(gate) * inputs[0]
        for weights, some in zip(self.weights[1:], inputs[1:], strict=True):
            odds += weights.take(gate) * some
        return np.clip(odds, np.float32(-7.99), np.float32(7.99)), inputs, gate

    def predict(self, at: np.ndarray, node: np.ndarray) -> np.ndarray:
        """Probability of a one."""
        odds = self.mix(at)[0]
        step = (odds + np.float32(8)) * np.float32((STEPS - 1) / 16)
        low = step.astype("int32")
        cell = node * STEPS + low
        lower, upper = self.refined.ravel().take(cell), self.refined.ravel().take(cell + 1)
        refined = lower + (upper - lower) * (step - low.astype("float32"))
        return np.clip((1 / (1 + np.exp(-odds)) + refined) / 2, np.float32(1e-6), np.float32(1 - 1e-6))

    def learn(self, decided: Iterable[Decision]) -> None:
        """One online step for each block of decisions, predicted from the counts of all other cases."""
        for at, bits, node, _ in decided:
            if not len(bits):
                continue
            odds, inputs, gate = self.mix(at * 2 + bits)
            error = bits.astype("float32") - 1 / (1 + np.exp(-odds))
            used = np.bincount(gate, minlength=len(self.gates))
            self.gates += used
            for weights, some in zip(self.weights, inputs, strict=True):
                weights += self.rate * np.bincount(gate, error * some, len(used)) / (used + 50)
            # Only the rows of the refinement between the least and the greatest node change.
            first, last = int(node.min()), int(node.max()) + 1
            cell = (node - first) * STEPS + ((odds + np.float32(8)) * np.float32((STEPS - 1) / 16) + np.float32(0.5)).astype("int32")
            seen = np.bincount(cell, minlength=(last - first) * STEPS).reshape(-1, STEPS)
            ones = np.bincount(cell, bits, seen.size).reshape(-1, STEPS)
            self.refined[first:last] = (self.refined[first:last] * 200 + ones) / (200 + seen)
            self.cells[first:last] += seen

    def log10(self, decided: Iterable[Decision], size: int) -> np.ndarray:
        """log10 of the probability of all bits of each of ``size`` items."""
        total = np.zeros(size)
        for at, bits, node, item in decided:
            if not len(item):
                continue
            p = np.abs((1 - bits).astype("float32") - self.predict(at, node))
            first = int(item[0])
            some = np.bincount(item - first, np.log10(p))
            total[first : first + len(some)] += some
        return total


def evidence(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log-odds of a one. Their four lowest bits hold how often the place was seen: the whole part of log2(seen + 1), at most 15."""
    out = np.empty(len(zeros), "float32")
    for start in range(0, len(out), 1 << 16):
        some = slice(start, start + (1 << 16))
        odds = np.log((ones[some] + np.float32(0.05)) / (zeros[some] + np.float32(0.05))).astype("float32").view("int32")
        seen = np.minimum(np.log2(zeros[some] + ones[some] + 1), 15).astype("int32")
        out[some] = (odds & -16 | seen).view("float32")
    return out


def count_words(docs: DataFrame, text: str, train: str) -> DataFrame:
    """(word, c): every word of any text, with its uses in training texts."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        uses: Counter[bytes] = Counter()
        for batch in batches:
            for value, counts in zip(batch[text], batch[train], strict=True):
                found = words(value)
                uses.update(found) if counts else uses.update(dict.fromkeys(found, 0))
                if len(uses) > 500_000:
                    yield pd.DataFrame({"word": list(uses), "c": list(uses.values())})
                    uses.clear()
        if uses:
            yield pd.DataFrame({"word": list(uses), "c": list(uses.values())})

    return docs.select(text, train).mapInPandas(count, "word binary, c long").groupBy("word").agg(F.sum("c").alias("c"))


def packed(part: int, total: np.ndarray) -> pd.DataFrame:
    """A part of a table of counts in a byte each, and the few that need more."""
    high = np.flatnonzero(total >= 255)
    low = np.minimum(total, 255).astype("uint8")
    return pd.DataFrame({
        "part": [part], "low": [low.tobytes()], "places": [high.astype("uint32").tobytes()], "high": [total[high].astype("float64").tobytes()]
    })


def unpacked(low: bytes, places: bytes, high: bytes) -> np.ndarray:
    total = np.frombuffer(low, "uint8").astype("float64")
    total[np.frombuffer(places, "uint32")] = np.frombuffer(high, "float64")
    return total


def bit_counts(rows: DataFrame, decided: Callable[[pd.DataFrame], Iterable[Decision]], places: int) -> np.ndarray:
    """Zeros and ones seen at each place, over the decisions of all rows.

    Every task hands in a whole table, in parts that are added up as they arrive.
    So memory depends on the size of the table alone, and tasks should be large.
    """
    parts = 256
    width = -(-places * 2 // parts)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total, one = np.zeros(width * parts, "uint32"), np.uint32(1)
        for batch in batches:
            for at, bits, _, _ in decided(batch):
                np.add.at(total, (at * 2 + bits).ravel(), one)
        for part, some in enumerate(np.split(total, parts)):
            if some.any():
                yield packed(part, some)

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, *data in batch.itertuples(index=False):
                totals[part] = totals.get(part, 0) + unpacked(*data)
        for part, total in totals.items():
            yield packed(part, total)

    kind = "part int, low binary, places binary, high binary"
    table = np.zeros((parts, width), "float32")
    for part, *data in stored(rows.mapInPandas(count, kind).repartition("part").mapInPandas(add, kind)).toLocalIterator():
        table[part] = unpacked(*data)
    return table.ravel()[: places * 2].reshape(-1, 2)


def fitted(rows: DataFrame, decided: Callable[[pd.DataFrame], Iterable[Decision]], places: int, inputs: int, step: int) -> Mixer:
    """Counts, weights and refinement learned from the decisions of all rows, ``step`` rows at a time."""
    mixer = Mixer(bit_counts(rows, decided, places), inputs)
    start = rows.sparkSession.sparkContext.broadcast(mixer.learner())

    def learn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = start.value.learner()
        for batch in batches:
            for first in range(0, len(batch), step):
                own.learn(decided(batch.iloc[first : first + step]))
        parts = own.weights * own.gates, own.gates, own.refined * own.cells, own.cells
        yield pd.DataFrame([[part.tobytes() for part in parts]], columns=["weights", "gates", "refined", "cells"])

    totals = [np.zeros(part.shape) for part in (mixer.weights, mixer.gates, mixer.refined, mixer.cells)]
    for row in stored(rows.mapInPandas(learn, "weights binary, gates binary, refined binary, cells binary")).toLocalIterator():
        for total, part in zip(totals, row, strict=True):
            total += np.frombuffer(part).reshape(total.shape)
    start.destroy()
    weights, mixer.gates, refined, mixer.cells = totals
    # What no decision used stays as it was.
    mixer.weights = np.where(mixer.gates > 0, weights / np.maximum(mixer.gates, 1), mixer.weights).astype("float32")
    mixer.refined = np.where(mixer.cells > 0, refined / np.maximum(mixer.cells, 1), mixer.refined).astype("float32")
    return mixer.settle()


def fitted_speller(vocabulary: DataFrame, types: int) -> Mixer:
    """Predicts the bytes of a word; each distinct training word counts once."""

    def spelled(batch: pd.DataFrame) -> Iterator[Decision]:
        for start in range(0, len(batch), WORDS_PER_STEP):
            yield from decisions(list(batch["word"].iloc[start : start + WORDS_PER_STEP]))

    seen = vocabulary.where("c > 0").select("word").coalesce(int(types // WORDS_PER_TASK) + 1)
    return fitted(seen, spelled, len(ORDERS) * SLOTS, len(ORDERS), WORDS_PER_STEP)


def fitted_coder(texts: DataFrame, codes: WordCodes, tokens: int) -> Mixer:
    """Predicts the codes of words from the words before, learned from all of the (words) rows with their ``tokens``."""
    held = texts.sparkSession.sparkContext.broadcast(codes)
    coded = lambda batch: held.value.decisions(list(batch["words"]))
    few = texts.coalesce(int(tokens // TOKENS_PER_TASK) + 1)
    return fitted(few, coded, len(CONTEXTS) * codes.slots, len(CONTEXTS), TEXTS_PER_STEP)


def score_texts(docs: DataFrame, train: Column, text: str = "text") -> DataFrame:
    """``docs`` without the text, plus its probability under a model learned from the rows where ``train`` holds.

    Adds n_tokens, n_known (those seen in training), train_tokens, base_score
    (add-one word frequencies), score (this model) as log10 probabilities, and
    bits_per_byte. Null is the empty text, which has just its end; without
    training texts nothing is known and every bit is a guess. Repeated rows are
    scored one by one. Columns named like these or starting with an underscore
    are replaced.
    """
    context = docs.sparkSession.sparkContext
    marked = docs.withColumn("_train", F.coalesce(train, F.lit(False)))
    vocabulary = stored(count_words(marked, text, "_train"))
    size = vocabulary.where("c > 0").agg(F.sum("c").alias("tokens"), F.count("*").alias("types"), F.sum((F.col("c") == 1).cast("long")).alias("once")).first()
    tokens, types = size.tokens or 0, size.types
    frequent = [(bytes(r.word), r.c) for r in vocabulary.where("c > 1").orderBy(F.desc("c"), "word").limit(FREQUENT_WORDS).collect()]
    others = tokens - sum(c for _, c in frequent)
    codes = WordCodes(frequent, others, min(MOST_WORD_SLOTS, 1 << (16 * types + 1024).bit_length()))
    held = context.broadcast(codes)
    speller = context.broadcast(fitted_speller(vocabulary, types))
    # Among words without a code, the share of those used once is how often the next one is new, which only spelling can predict.
    trust = float(np.clip(1 - (size.once or 0) / max(others, 1), 0.01, 0.99))

    @F.pandas_udf("double")
    def log10(spelled: pd.Series, c: pd.Series) -> pd.Series:
        parts = [np.zeros(0)]
        for start in range(0, len(spelled), WORDS_PER_STEP):
            some = list(spelled[start : start + WORDS_PER_STEP])
            parts.append(speller.value.log10(decisions(some), len(some)))
        return np.log10(trust * c / max(others, 1) + (1 - trust) * 10 ** np.maximum(np.concatenate(parts), -300))

    scored = stored(vocabulary.withColumn("p", log10("word", "c")))

    @F.pandas_udf("n_tokens long, n_known long, base double, bytes long, words binary, rare array<struct<word:binary,n:int>>")
    def read(texts: pd.Series) -> pd.DataFrame:
        codes, out = held.value, []
        for value in texts:
            found = words(value)
            numbers = codes.encoded(found)
            rare = Counter([found[i] for i in np.flatnonzero(numbers < 0).tolist()])
            base = codes.log_uses[np.maximum(numbers, OTHER)].sum()
            size = len((value or "").encode("utf-8", "replace"))
            out.append((len(found), (numbers > 0).sum(), base, size, numbers.tobytes(), [{"word": w, "n": n} for w, n in rare.items()]))
        return pd.DataFrame(out, columns=["n_tokens", "n_known", "base", "bytes", "words", "rare"])

    # Texts are read once more, and from then on known by the numbers of their words.
    coded = stored(marked.withColumn("_s", read(text)).drop(text))
    coder = context.broadcast(fitted_coder(coded.where("_train").select("_s.words"), codes, tokens))

    @F.pandas_udf("double")
    def mixed_log10(coded: pd.Series) -> pd.Series:
        out = [np.zeros(0)]
        for start in range(0, len(coded), TEXTS_PER_STEP):
            some = list(coded[start : start + TEXTS_PER_STEP])
            sizes = np.array([len(numbers) // 4 for numbers in some])
            out.append(np.add.reduceat(coder.value.log10(held.value.decisions(some), sizes.sum()), np.cumsum(sizes) - sizes))
        return pd.Series(np.concatenate(out))

    seen = stored(
        coded.withColumn("_model", mixed_log10("_s.words")).withColumn("_s", F.col("_s").dropFields("words")).drop("_train")
        .withColumn("_row", F.monotonically_increasing_id())
    )
    rare = (
        seen.select("_row", F.explode("_s.rare").alias("r")).select("_row", "r.*").join(scored, "word")
        .groupBy("_row").agg(
            F.sum(F.when(F.col("c") > 0, F.col("n")).otherwise(0)).alias("_known"),
            F.sum(F.col("n") * F.log10(F.col("c") + 1)).alias("_base"),
            F.sum(F.col("n") * F.col("p")).alias("_spelled"),
        )
    )
    plus = lambda name, more: F.col(f"_s.{name}") + F.coalesce(F.col(more), F.lit(0))
    unseen = float(np.log10(tokens + types + 1))
    return (
        seen.join(rare, "_row", "left")
        .withColumns({
            "n_tokens": F.col("_s.n_tokens"),
            "n_known": plus("n_known", "_known"),
            "train_tokens": F.lit(tokens).cast("long"),
            "base_score": plus("base", "_base") - F.col("_s.n_tokens") * unseen,
            "score": F.col("_model") + F.coalesce("_spelled", F.lit(0)),
        })
        .withColumn("bits_per_byte", -F.col("score") * float(np.log2(10)) / (F.col("_s.bytes") + 1))
        .drop("_s", "_row", "_known", "_base", "_model", "_spelled")
    )


def text_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document, learning from six in seven of them."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = fold("doc_id", 7) == 2
    return score_texts(docs, ~held_out).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score", "bits_per_byte"
    )
