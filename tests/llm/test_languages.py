"""Language identification: held-out accuracy on made-up languages, and odd rows."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from ovenstat.llm.languages import codewords, document_languages, identify_language

# Letters of made-up languages, of which words are drawn.
ALPHABETS = {"aa": "abcdeé", "bb": "cdefgh", "cc": "efghij", "dd": "ghijkl", "ee": "ijklmn", "ff": "абвгд", "gg": "вгдеж"}


def texts(names, count, words=12, seed=1):
    rng = random.Random(seed)
    word = lambda letters: "".join(rng.choice(letters) for _ in range(rng.randint(2, 6)))
    return [(i, name, " ".join(word(ALPHABETS[name]) for _ in range(words))) for i, name in enumerate(list(names) * count)]


def identified(spark, rows):
    df = spark.createDataFrame(rows, "id long, lang string, text string")
    found = identify_language(df, F.col("id") % 5 != 0)
    return found.select("id", "lang", F.col("language.lang").alias("found"), "language.score", "language.ambiguous").collect()


@pytest.mark.parametrize("names", [["aa", "ff"], ["aa", "bb", "cc", "ff"], list(ALPHABETS)])
def test_held_out_accuracy(spark, names):
    got = [r for r in identified(spark, texts(names, 60)) if r.id % 5 == 0]
    assert np.mean([r.found == r.lang for r in got]) >= 0.95
    assert all(0 <= r.score <= 1 for r in got)


def test_odd_rows(spark):
    known = texts(["aa", "ff"], 30)
    odd = [(1000, "aa", None), (1001, None, ""), (1002, None, "12 - !"), (1003, None, "abcde abc"), (1003, None, "abcde abc"),
           (1004, "ff", "где " * 300_000), (1005, "aa", "A"), (None, None, "вгд вгд")]
    got = [(r.id, r.found) for r in identified(spark, known + odd) if r.id is None or r.id >= 1000]
    assert sorted(got, key=str) == sorted([
        (1000, "und"), (1001, "und"), (1002, "und"), (1003, "aa"), (1003, "aa"), (1004, "ff"), (1005, "aa"), (None, "ff"),
    ], key=str)


@pytest.mark.parametrize("rows, found", [
    ([], []), ([(1, None, "abc")], ["und"]), ([(1, "aa", None)], ["und"]), ([(1, "aa", "abc"), (5, "bb", "xyz")], ["aa", "aa"]),
])
def test_little_to_learn_from(spark, rows, found):
    assert [r.found for r in identified(spark, rows)] == found


def test_an_even_mixture_is_ambiguous(spark):
    (_, _, one), (_, _, other) = texts(["aa", "ff"], 1, words=400, seed=2)
    got = {r.id: r for r in identified(spark, texts(["aa", "ff"], 60) + [(1000, None, one + " " + other), (1001, None, one)])}
    assert got[1000].ambiguous and not got[1001].ambiguous
    assert got[1000].score < got[1001].score


@pytest.mark.parametrize("languages", [2, 3, 4, 5, 6, 20, 90])
def test_codewords_are_far_apart(languages):
    code = codewords(languages)
    distance = (code[:, None] != code[None]).sum(axis=2) + np.eye(languages) * 1000
    assert distance.min() >= max(1, code.shape[1] // 4)
    assert (np.abs(code.sum(axis=0)) < languages).all()


def test_document_languages(spark, tmp_path):
    rows = [(i, name, text, "x", 1) for i, name, text in texts(["aa", "ff"], 40)]
    # "score" and "language" are extra columns with names of the result.
    spark.createDataFrame(rows, "doc_id long, lang string, text string, language string, score int").write.parquet(str(tmp_path / "documents.parquet"))
    got = document_languages(spark, str(tmp_path))
    assert got.columns[:4] == ["doc_id", "held_out", "lang_pred", "score"]
    truth = {i: name for i, name, *_ in rows}
    assert all(truth[r.doc_id] == r.lang_pred for r in got.collect())
