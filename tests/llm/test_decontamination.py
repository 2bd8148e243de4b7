"""Benchmark overlap against a brute-force search on small rows built here."""

from __future__ import annotations

import hashlib
import random

import pytest

from ovenstat.llm import decontamination as d

DOCS = "doc_id long, text string, lang string, items string"


def brute_force(text, items, width=10):
    words = d.words(text)
    hit, found = set(), set()
    for item_id, content in items:
        for window in d.windows(d.words(content), width):
            for start in range(len(words) - len(window) + 1):
                if tuple(words[start : start + len(window)]) == window:
                    hit.update(range(start, start + len(window)))
                    found.add(item_id)
    return len(words), len(hit), sorted(str(x) for x in found if x is not None)


@pytest.mark.parametrize("block_chars", [1_000_000, 300])
def test_matches_brute_force(spark, block_chars):
    rng = random.Random(5)
    vocabulary = ["the", "a", "Of", "zum", "Élan", "x1", "kale", "rye"]
    text = lambda n: " ".join(rng.choice(vocabulary) for _ in range(n))
    items = [(i, text(rng.choice([3, 9, 10, 14, 30]))) for i in range(12)]
    items += [(1, items[1][1]), (90, None), (91, " .. "), (None, text(12)), (92, items[3][1].upper())]
    docs = [(i, f"{text(rng.randint(0, 30))}, {items[i % 12][1]}! {text(5)}") for i in range(40)]
    docs += [(100, None), (101, ""), (102, "..."), (103, (text(50) + " ") * 400), (0, docs[0][1]), (None, items[3][1])]
    frame = spark.createDataFrame([(i, t, "en", "clash") for i, t in docs], DOCS)
    found = d.benchmark_overlap(frame, spark.createDataFrame(items, "item_id long, text string"), block_chars=block_chars)
    assert found.columns == [*frame.columns, "overlap"]
    got = sorted(
        (str(r.doc_id), r.text or "", r.overlap.n_words, sum(b - a for a, b in r.overlap.spans), r.overlap["items"])
        for r in found.collect()
    )
    assert got == sorted((str(i), t or "", *brute_force(t, items)) for i, t in docs)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "some words")], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id long, text string")
    row = d.benchmark_overlap(docs, items).first()
    assert (row.overlap.n_words, row.overlap.spans) == (2, [])
    assert d.benchmark_overlap(docs.limit(0), items).count() == 0


def test_report(spark, tmp_path):
    passage = " ".join(f"word{i}" for i in range(12))
    spark.createDataFrame([(1, f"see {passage} end"), (2, "clean text"), (3, None)], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(7, passage), (10, passage)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = {r.doc_id: r for r in d.contamination_report(spark, str(tmp_path)).collect()}
    assert rows[1][1:] == (14, 12, 2, hashlib.sha256(b"10,7").hexdigest(), True)
    assert rows[2][1:] == (2, 0, 0, hashlib.sha256(b"").hexdigest(), False)
    assert rows[3].n_words == 0
