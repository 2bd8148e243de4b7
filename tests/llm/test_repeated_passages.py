"""Removed passages against a brute-force search over all windows."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import pytest

from ovenstat.llm import repeated_passages as r


def brute_force(texts):
    data = [(t or "").encode() for t in texts]
    count = Counter(d[i : i + r.WINDOW] for d in data for i in range(len(d) - r.WINDOW + 1))
    out = []
    for d in data:
        gone = bytearray(len(d))
        for i in range(len(d) - r.WINDOW + 1):
            if count[d[i : i + r.WINDOW]] > 1:
                gone[i : i + r.WINDOW] = b"\1" * r.WINDOW
        kept = bytes(b for b, g in zip(d, gone, strict=True) if not g)
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out.append((len(d), sum(gone), spans, hashlib.sha256(kept).hexdigest()))
    return out


@pytest.mark.parametrize("max_variants", [2000, 2])
def test_matches_brute_force(spark, monkeypatch, max_variants):
    monkeypatch.setattr(r, "MAX_VARIANTS", max_variants)
    rng = random.Random(2)
    text = lambda n: "".join(rng.choice("abcdefgh é\n") for _ in range(n))
    passages = [text(n) for n in (330, 390, 401, 450, 900, 2500)]
    texts = []
    for i in range(60):
        parts = [text(rng.randrange(300))]
        for _ in range(rng.randrange(4)):
            passage = rng.choice(passages)
            at = rng.randrange(len(passage) // 3)
            parts += [passage[at:] if i % 2 else passage, text(rng.randrange(200))]
        texts.append("".join(parts))
    near = list(texts[5] + passages[5])
    near[700] = "Z"
    texts += ["".join(near), texts[5] + passages[5], texts[7], texts[7], None, "", "short", "a" * 399, "b" * 1500, "ab" * 900, "x" + "ab" * 300]
    rows = [(i, t, "clash") for i, t in enumerate(texts)]
    rows += [(None, texts[9], "clash"), (3, texts[3], "clash")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, key string")
    got = sorted((str(x.doc_id), *x[1:]) for x in r.remove_repeated_passages(docs).collect())
    expected = sorted((str(row[0]), *found) for row, found in zip(rows, brute_force([row[1] for row in rows]), strict=True))
    assert got == expected


def test_empty_table(spark):
    assert r.remove_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0
