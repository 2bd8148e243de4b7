"""The source mix keeps its targets, its repeat limit and its low discrepancy."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from ovenstat.llm import mixing

DOCS = "doc_id long, source string, text string, size string"


def test_targets_by_hand():
    assert mixing.share_targets([100, 100, 100], [5, 2, 1], 240, 2) == [150, 60, 30]
    # The first source stops at 200; the other 200 are split 2 to 1.
    assert mixing.share_targets([100, 100, 0, 100], [5, 2, 9, 1], 400, 2) == pytest.approx([200, 400 / 3, 0, 200 / 3])
    assert mixing.share_targets([], [], 0, 2) == []
    assert mixing.share_targets([10, 10], [1, 1], 100, 2) == [20, 20]


def test_mix_of_odd_rows(spark):
    texts = {"b": 40, "a": 25, None: 10, "é": 3}
    rows = [(i, s, "w " * (i * 7 % 90), "x") for s, n in texts.items() for i in range(n)]
    rows += [(500, "a", None, "x"), (501, "only empty", "", "x"), (None, "b", "one word two", "x"), (3, "b", "w " * 21, "x"), (502, "b", "w " * 4000, "x")]
    docs = spark.createDataFrame(rows, DOCS)
    got = mixing.mix_sources(docs, block_tokens=16).collect()
    assert Counter((r.doc_id, r.source) for r in got) == Counter((r[0], r[1]) for r in rows)
    sizes, taken, target = Counter(), Counter(), {}
    for r in got:
        assert 0 <= r.taken <= 2 * r.size
        sizes[r.source] += r.size
        taken[r.source] += r.taken
        target[r.source] = r.target
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    expected = mixing.share_targets([sizes[s] for s in order], [(5, 2, 1)[i % 3] for i in range(len(order))], 1.5 * sum(sizes.values()), 2)
    assert [target[s] for s in order] == pytest.approx(expected)
    assert all(abs(taken[s] - target[s]) <= 1 for s in order)
    assert all(r.source_size == sizes[r.source] for r in got)
    again = mixing.mix_sources(docs.repartition(5), block_tokens=16).collect()
    assert Counter(map(tuple, again)) == Counter(map(tuple, got))


def test_mix_holds_the_texts_in_order(spark):
    texts = {i: " ".join(f"d{i}w{k}" for k in range(i * 11 % 70)) + " \n" for i in range(60)}
    rows = [(i, "abc"[i % 3], t, "x") for i, t in texts.items()] + [(99, "a", None, "x")]
    docs = spark.createDataFrame(rows, DOCS)
    got = sorted(mixing.mixed_texts(docs, block_tokens=16).collect(), key=lambda r: (r.slot, r.place))
    taken, filled = Counter(), Counter()
    for r in got:
        assert r.text.split() == texts[r.doc_id].split()[r.start : r.stop] and r.source == "abc"[r.doc_id % 3]
        assert r.place == filled[r.slot]
        filled[r.slot] += r.stop - r.start
        taken[r.doc_id] += r.stop - r.start
    assert sorted(filled) == list(range(len(filled))) and max(filled.values()) == 16
    assert taken == Counter({r.doc_id: r.taken for r in mixing.mix_sources(docs, block_tokens=16).collect()})
    # Sources alternate from the start instead of following one another.
    assert {r.source for r in got if r.slot < 12} == set("abc")


def test_schedule_has_low_discrepancy(spark):
    slots = [700, 250, 49, 1, 0]
    rows = sorted((r.slot, r.source_no, r["rank"]) for r in mixing.schedule(spark, slots).collect())
    assert [r[0] for r in rows] == list(range(1000))
    ranks = defaultdict(list)
    seen = Counter()
    for at, (_, source, rank) in enumerate(rows, 1):
        ranks[source].append(rank)
        seen[source] += 1
        assert abs(seen[0] - 0.7 * at) < 6
    assert {s: sorted(r) for s, r in ranks.items()} == {s: list(range(n)) for s, n in enumerate(slots) if n}


def test_empty_table(spark):
    assert mixing.mix_sources(spark.createDataFrame([], DOCS)).count() == 0
    assert mixing.mixed_texts(spark.createDataFrame([], DOCS)).count() == 0
