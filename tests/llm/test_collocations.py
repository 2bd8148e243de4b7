"""Collocations against a count of every phrase."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from ovenstat.llm import collocations as c

SCHEMA = "text string, lang string, n long, phrase string"


def brute_force(rows, min_count, top):
    """All answers from plain counters over every phrase of every piece."""
    f, total = Counter(), Counter()
    for text, lang in rows:
        lower = "".join(chr(ord(x) + 32) if "A" <= x <= "Z" else x for x in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            for n in range(1, 5):
                for i in range(len(words) - n + 1):
                    f[lang or "und", tuple(words[i:i + n])] += 1
    candidates = {k: n for k, n in f.items() if n >= min_count and len(k[1]) > 1}

    def within(short, long):
        return any(long[i:i + len(short)] == short for i in range(len(long) - len(short) + 1))

    out = {}
    for (lang, p), a in candidates.items():
        if any(l2 == lang and len(q) > len(p) and within(p, q) and 100 * n >= 80 * a for (l2, q), n in candidates.items()):
            continue
        score, _, l, r = min((2000000 * a // (f[lang, p[:k]] + f[lang, p[k:]]), k, f[lang, p[:k]], f[lang, p[k:]]) for k in range(1, len(p)))
        out.setdefault(lang, []).append((-score, -a, " ".join(p).encode(), l, r))
    return [
        (lang, rank, phrase.decode(), -a, l, r, total[lang], -score)
        for lang, found in sorted(out.items()) for rank, (score, a, phrase, l, r) in enumerate(sorted(found)[:top], 1)
    ]


def answer(spark, rows, min_count, top=c.TOP, parts=3):
    df = spark.createDataFrame([(t, lang, 1, "x") for t, lang in rows], SCHEMA).repartition(parts)
    got = c.collocations(*c.frequent_phrases(df, min_count=min_count), top=top)
    return sorted(tuple(map(lambda v: v if isinstance(v, str) else int(v), r)) for r in got.collect())


@pytest.fixture
def rows():
    # Made-up texts of few words, so that phrases repeat; with odd characters and long runs.
    rng = random.Random(5)
    words = ["a", "B", "the", "The", "é", "x y", " ", "und", "\x1c", "ÀB", "1", "a-b"]
    seps = [" "] * 12 + ["\t", "  ", ". ", ",", "\n", "\r\n", "\x0b", "!?"]
    texts = ["".join(rng.choice(words) + rng.choice(seps) for _ in range(rng.choice([0, 1, 3, 80]))) for _ in range(60)]
    langs = ["en", "de", None, "und"]
    return [(t, rng.choice(langs)) for t in texts] + [(None, "en"), ("", None), (" . ", "fr"), ("go go " * 3000, "fr"), ("one two three four " * 9, "it")]


@pytest.mark.parametrize("settings", [{}, {"CHUNK_BYTES": 40}, {"HOT_SHARE": 10 ** 9}, {"MAX_CELLS": 1}])
def test_matches_brute_force(spark, monkeypatch, rows, settings):
    for name, value in settings.items():
        monkeypatch.setattr(c, name, value)
    assert answer(spark, rows, 5) == brute_force(rows, 5, c.TOP)
    if not settings:
        assert answer(spark, rows, 8, top=3) == brute_force(rows, 8, 3)


@pytest.mark.parametrize("rows", [[], [(None, None)], [("one two", "en")]])
def test_nothing_frequent(spark, rows):
    assert answer(spark, rows, 2, parts=1) == []
