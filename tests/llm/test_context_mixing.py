"""Text probabilities: base counts by hand, held-out gain, and a true distribution."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from ovenstat.llm import context_mixing as c
from ovenstat.llm import word_codes as w


def test_counts_and_base_score_by_hand(spark, monkeypatch):
    monkeypatch.setattr(c, "FREQUENT_WORDS", 3)
    rows = [(1, "The the cat"), (2, "A dog\tsat"), (3, "the DOG ran é É"), (4, None), (5, ""), (6, "x" * 30_000), (None, "cat")]
    docs = spark.createDataFrame([(i, t, 1.0) for i, t in rows], "doc_id long, text string, score double")
    got = {r.doc_id: r for r in c.score_texts(docs, F.col("doc_id") != 3).collect()}
    train = Counter(word for i, t in rows if i not in (3, None) for word in w.words(t))
    tokens = sum(train.values())
    for doc_id, text in rows:
        row, words = got[doc_id], w.words(text)
        base = sum(math.log10((train[word] + 1) / (tokens + len(train) + 1)) for word in words)
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(words), sum(train[word] > 0 for word in words), tokens)
        assert row.base_score == pytest.approx(base)
        assert row.score < 0 and row.bits_per_byte > 0


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    row = c.score_texts(docs, F.lit(False)).first()
    assert row.n_known == row.train_tokens == 0 and math.isfinite(row.score)
    assert c.score_texts(docs.limit(0), F.lit(True)).count() == 0


def test_codes_are_prefix_free_and_short_for_frequent_words():
    counts = [1, 50, 3, 3, 900, 1, 20]
    codes, lengths = w.huffman(counts)
    spelled = [format(code, f"0{length}b") for code, length in zip(codes, lengths, strict=True)]
    assert not any(a != b and b.startswith(a) for a in spelled for b in spelled)
    assert len(set(spelled)) == len(counts) and sum(2.0**-lengths) == 1
    assert lengths[4] == 1 and lengths[0] == max(lengths)
    assert w.huffman([7])[1].tolist() == [0]


def test_word_order_matters(spark):
    """Made-up texts in which each word has few successors: a shuffled text is less likely than the original."""
    rng = random.Random(8)
    names = [f"w{i}" for i in range(60)]
    after = {name: rng.sample(names, 3) for name in names}

    def text() -> list[str]:
        out = [rng.choice(names)]
        while len(out) < 80:
            out.append(rng.choice(after[out[-1]]))
        return out

    rows = [(i, " ".join(text())) for i in range(400)]
    held = [text() for _ in range(20)]
    rows += [(1000 + i, " ".join(t)) for i, t in enumerate(held)] + [(2000 + i, " ".join(rng.sample(t, len(t)))) for i, t in enumerate(held)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r for r in c.score_texts(docs, F.col("doc_id") < 1000).where("doc_id >= 1000").collect()}
    for i in range(len(held)):
        assert got[1000 + i].base_score == pytest.approx(got[2000 + i].base_score)
        assert got[1000 + i].score > 0.6 * got[1000 + i].base_score
        assert got[1000 + i].score > got[2000 + i].score + 20


def test_spelling_learns_and_stays_a_distribution(monkeypatch):
    monkeypatch.setattr(c, "SLOTS", 1 << 14)
    rng = random.Random(4)
    syllables = ["ka", "lo", "mi", "tu", "re"]
    word = lambda: "".join(rng.choice(syllables) for _ in range(4)).encode()
    seen = sorted({word() for _ in range(300)})
    counts = np.zeros((len(c.ORDERS) * c.SLOTS * 2,), "float32")
    for at, bits, _, _ in c.decisions(seen):
        np.add.at(counts, (at * 2 + bits).ravel(), 1)
    mixer = c.Mixer(counts.reshape(-1, 2), len(c.ORDERS))
    mixer.learn(c.decisions(seen))
    mixer.settle()
    spell = lambda some: mixer.log10(c.decisions(some), len(some))
    new = [w for w in {word() for _ in range(200)} if w not in seen]
    scrambled = [bytes(rng.sample(list(w), len(w))) for w in new]
    assert spell(new).mean() > spell(scrambled).mean() + 3
    one_byte = spell([bytes([b]) for b in range(256) if b != 32])
    assert (10**one_byte).sum() + 10 ** spell([b""])[0] <= 1 + 1e-9


def test_held_out_texts_cost_more_than_known_ones(spark, sf01):
    scored = c.text_probabilities(spark, sf01).where("n_tokens > 20")
    cost = {r.held_out: r.bits for r in scored.groupBy("held_out").agg(F.avg("bits_per_byte").alias("bits")).collect()}
    assert cost[False] < cost[True] < 2.4


def test_held_out_texts_beat_the_base_score(spark, data_root):
    scored = c.text_probabilities(spark, f"{data_root}/sf0.1").where("held_out")
    total = scored.agg(F.sum("score").alias("score"), F.sum("base_score").alias("base")).first()
    assert total.score > 0.96 * total.base


def test_weights_are_learned_from_every_word(spark, monkeypatch):
    """130,000 made-up words: each of their bytes and ends is a decision that the weights have seen."""
    words = spark.range(100_000, 230_000).select(F.col("id").cast("string").cast("binary").alias("word"), F.lit(1).alias("c"))
    learned = []
    settle = c.Mixer.settle
    monkeypatch.setattr(c.Mixer, "settle", lambda self: learned.append(self.gates.sum()) or settle(self))
    c.fitted_speller(words, 130_000)
    assert learned == [130_000 * 7 * 8]


def test_counts_of_a_code_lie_side_by_side():
    """The up to 14 bits of a code are looked up in at most 4 places of memory for each context."""
    frequent = [(f"w{i}".encode(), 1 + 9000 // i) for i in range(1, 4000)]
    codes = w.WordCodes(frequent, 5, 1 << 16)
    found = w.words(" ".join(f"w{i}" for i in range(1, 4000, 7)) + " new")
    tokens: dict[int, list] = {}
    for at, bits, _, item in codes.decisions([codes.encoded(found).tobytes()]):
        for column, bit, token in zip(at.T, bits, item, strict=True):
            tokens.setdefault(token, []).append((column, bit))
    for token, decided in tokens.items():
        number = codes.number.get(found[token], w.OTHER)
        assert "".join(str(bit) for _, bit in decided) == format(codes.codes[number], f"0{codes.lengths[number]}b")
        for k in range(len(w.CONTEXTS)):
            assert len({column[k] for column, _ in decided}) > len(decided) - 3
            assert len({column[k] // 16 for column, _ in decided}) <= -(-len(decided) // w.BITS_PER_PLACE)


def test_learning_leaves_out_the_case_itself_and_the_shared_start():
    mixer = c.Mixer(np.array([[3, 1], [3, 1]], "float32"), 2)
    start = mixer.weights.copy()
    odds = mixer.odds.reshape(-1, 2)[0]
    assert odds == pytest.approx([math.log(1.05 / 2.05), math.log(0.05 / 3.05)], abs=1e-4)
    own = mixer.learner()
    own.learn([(np.array([[0], [1]]), np.array([1]), np.array([1]), np.array([0]))])
    assert own.gates.sum() == 1 and (own.weights != start).any()
    assert (mixer.weights == start).all() and mixer.gates.sum() == 0
