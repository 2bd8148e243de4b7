"""Fingerprints recover exactly the paragraphs that differ, and edits follow the id order."""

from __future__ import annotations

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from ovenstat.llm import fingerprints as f


def paragraphs(text: str) -> set[str]:
    return set(re.findall(f.PARAGRAPH, text))


def jaccard(a: set, b: set) -> float:
    return len(a & b) / len(a | b) if a | b else 1.0


def test_peeling_recovers_differences(spark):
    rng = random.Random(1)
    draw = lambda n: [rng.randrange(-(2**62), 2**62) * 2 for _ in range(n)]
    rows = []
    for shared, left, right in [(0, 0, 0), (0, 1, 0), (3, 0, 0), (500, 5, 4), (0, 300, 700), (20_000, 1000, 1)]:
        common, a, b = draw(shared), draw(left), draw(right)
        rows.append((common + a, b + common, sorted(a + [x + 1 for x in b])))
    pairs = spark.createDataFrame(rows, "a array<long>, b array<long>, differ array<long>")
    for row in pairs.select("differ", F.sort_array(f.differences(F.col("a"), F.col("b"))).alias("found")).collect():
        assert row.found == row.differ


def test_too_small_tables_are_noticed(spark):
    marks = spark.range(100).select(F.collect_list(F.xxhash64("id").bitwiseAND(-2)).alias("marks"))
    cells = lambda n: F.lit(n).cast("long")
    found = lambda n: f.peel(f.add(f.empty_tables(cells(n)), F.col("marks"), cells(n)), cells(n))
    row = marks.select("marks", found(8).alias("small"), found(256).alias("large")).first()
    assert row.small is None
    assert sorted(row.large) == sorted(row.marks)


def test_documents_and_their_edits(spark):
    rng = random.Random(3)
    text = lambda: " ".join(f"W{rng.randrange(999)} é ok." for _ in range(rng.randrange(60)))
    rows = [(i * 7, text()) for i in range(50)]
    rows += [(-5, None), (1000, ""), (2000, "x" * 100_000), (3000, "last one. Really."), (3001, "\U0001f600 a\n" * 3)]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, n_chars int")
    got = {r.doc_id: r for r in f.compare_with_edits(docs).collect()}
    ordered = sorted((i, t or "") for i, t in rows)
    for (doc_id, own), (_, after) in zip(ordered, ordered[1:] + ordered[:1], strict=True):
        half = len(own) // 2
        edited = own[: len(own) - half] + after[:half]
        row = got[doc_id]
        assert (row.n_chars, row.edited_sha256) == (len(own), hashlib.sha256(edited.encode()).hexdigest())
        assert row.near_next == pytest.approx(jaccard(paragraphs(own), paragraphs(after)))
        assert row.near_edited == pytest.approx(jaccard(paragraphs(own), paragraphs(edited)))
        assert (row.fingerprint == row.edited_fingerprint) == (paragraphs(own) == paragraphs(edited))


def test_repeated_missing_and_no_rows(spark):
    docs = spark.createDataFrame([(1, "a."), (1, "a."), (1, "b."), (None, "c."), (None, None)], "doc_id long, text string")
    assert f.compare_with_edits(docs).count() == 5
    assert f.compare_with_edits(docs.limit(0)).count() == 0
