"""Near-duplicate classes against a brute-force comparison of all pairs."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np

from ovenstat.llm import near_duplicates as n


def marks(text: str | None) -> set:
    words = (text or "").lower().split()
    width, seen, out = min(5, len(words)), Counter(), set()
    for i in range(len(words) - width + 1 if words else 0):
        shingle = tuple(words[i : i + width])
        out.add((shingle, seen[shingle]))
        seen[shingle] += 1
    return out


def brute_force(rows) -> set[frozenset]:
    """Classes of row numbers linked by a share of common shingles of 0.8 or more."""
    sets = [marks(text) for _, text in rows]
    root = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            b = sets[j]
            if (rows[i][1] or "") == (rows[j][1] or "") or a and b and len(a & b) >= 0.8 * len(a | b):
                old, new = root[i], root[j]
                root = [new if r == old else r for r in root]
    return {frozenset(i for i, r in enumerate(root) if r == c) for c in root}


def test_classes_match_brute_force(spark):
    rng = random.Random(11)
    base = lambda size: [f"w{rng.randrange(5000)}" for _ in range(size)]
    rows = []
    common = base(60)
    for group in range(12):
        text = base(rng.choice([40, 150, 400])) + common
        for _ in range(rng.choice([1, 2, 9])):
            copy = list(text)
            for _ in range(rng.randrange(0, 1 + len(copy) // 60)):
                copy[rng.randrange(len(copy))] = "changed"
            rows.append((len(rows), " ".join(copy)))
    rows += [(len(rows) + i, t) for i, t in enumerate(
        [None, "", "one two", "One  two", "a " * 3000, "a " * 2990, "b c " * 2000, rows[0][1], rows[0][1], "x" * 50_000]
    )]
    for size in (8, 9, 9, 10, 12):
        text = base(size)
        rows += [(len(rows) + i, " ".join(t)) for i, t in enumerate([text, text[1:], text[:-1]])]
    docs = spark.createDataFrame([(i, t, "clash", 1) for i, t in rows], "doc_id long, text string, key string, size int")
    got = {r.doc_id: r.class_id for r in n.near_duplicate_classes(docs).collect()}
    assert {frozenset(i for i in got if got[i] == c) for c in got.values()} == brute_force(rows)
    assert all(c == min(i for i in got if got[i] == c) for c in got.values())
    kept = n.without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(got.values()))


def test_repeated_and_missing_ids(spark):
    rows = [(1, "same text here"), (1, "same text here"), (1, "another one"), (None, "lost"), (None, "same text here"), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert n.near_duplicate_classes(docs).count() == 6
    kept = Counter(map(tuple, n.without_near_duplicates(docs).collect()))
    assert kept == Counter([(1, "same text here"), (1, "another one"), (None, "lost"), (None, None)])
    assert n.near_duplicate_classes(docs.limit(0)).count() == 0


def test_far_copies_with_common_edits_are_not_compared(spark, monkeypatch):
    """Copies of one text with ten of a hundred edits each: most pairs share an edit, but none is similar."""
    rng = random.Random(5)
    base = [f"w{i}" for i in range(300)]
    rows = []
    for i in range(60):
        edits = set(rng.sample(range(0, 300, 3), 10))
        rows.append((i, " ".join(f"edit{j}" if j in edits else w for j, w in enumerate(base))))
    compared, confirmed = [], n.confirmed

    def counted(pairs, texts):
        compared.append(pairs.count())
        return confirmed(pairs, texts)

    monkeypatch.setattr(n, "confirmed", counted)
    got = n.near_duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {frozenset(r.doc_id for r in got if r.class_id == c) for c in {r.class_id for r in got}} == brute_force(rows)
    assert compared[-1] < 60


def test_sketches_follow_order():
    words = np.arange(1, 400, dtype="uint64")
    forward, backward = n.shingles(n.mixed(words)), n.shingles(n.mixed(words))[::-1]
    assert (n.sketch(forward) == n.sketch(backward)).sum() <= 4
    assert n.aligned_share(forward, backward) < 0.1
    assert n.aligned_share(forward, forward[20:]) > 0.9


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(200, 100), (5, 5)], "a long, b long")
    got = {r.node: r.root for r in n.connected(edges).collect()}
    assert got == {i: 0 for i in range(61)} | {100: 100, 200: 100}
