"""Signed batches add up, and a repeated commit changes nothing."""

import base64

from pyspark.sql import functions as F

from ovenstat.llm import token_rollups as t


def test_insert_revise_delete_and_replay(spark, tmp_path):
    frame = lambda *rows: spark.createDataFrame(rows, "source string, lang string, text string")
    folder = str(tmp_path / "totals")
    t.commit_batch(t.signed_counts(frame(("a", "en", "one two"), ("a", "en", None), (None, "de", "x")), 1), folder, 1)
    revised = t.signed_counts(frame(("a", "en", "one two")), -1).unionByName(t.signed_counts(frame(("a", "en", "one two three")), 1))
    change = revised.unionByName(t.signed_counts(frame((None, "de", "x")), -1))
    for _ in range(2):
        t.commit_batch(change, folder, 2)
        assert [tuple(r) for r in t.totals(spark, folder).collect()] == [("a", "en", "words-1", 2, 3)]


def test_missing_values_and_no_rows(spark, tmp_path):
    kind = "source string, lang string, text string, tokens int"
    docs = spark.createDataFrame([(None, "en", "a b", 1), (None, "en", None, 2), ("x", None, "", 3), ("x", None, "", 3)], kind)
    some, none = str(tmp_path / "some"), str(tmp_path / "none")
    t.commit_batch(t.signed_counts(docs, 1), some, 0)
    got = {(row.source, row.lang, row.documents, row.tokens) for row in t.totals(spark, some).collect()}
    assert got == {(None, "en", 2, 2), ("x", None, 2, 0)}
    t.commit_batch(t.signed_counts(docs.limit(0), 1), none, 0)
    assert t.totals(spark, none).count() == 0


def test_versions_are_counted_apart(spark, tmp_path):
    # A made-up vocabulary: all single bytes, and for the second version one merge.
    tokens = [bytes([i]) for i in range(256)]
    for name, known in zip(t.TOKENIZERS, (tokens, [*tokens, b"ab"])):
        lines = [base64.b64encode(token) + b" %d" % rank for rank, token in enumerate(known)]
        (tmp_path / f"{name}.tiktoken").write_bytes(b"\n".join(lines))
    texts = ["abab c", "", None, "\u00e9", "ab" * 20_000]
    docs = spark.createDataFrame([("a", "en", text, 7) for text in texts], "source string, lang string, text string, n int")
    counters, folder = t.tokenizer_counters(spark, str(tmp_path)), str(tmp_path / "totals")
    t.apply_changes(docs.withColumn("sign", F.lit(1)), counters, folder, 0)
    got = {row.tokenizer: (row.documents, row.tokens) for row in t.totals(spark, folder).collect()}
    assert got == dict(zip(t.TOKENIZERS, ((5, 40_008), (5, 20_006))))
    taken_off = docs.where("text is null or length(text) > 9").withColumn("sign", F.lit(-1))
    for _ in range(2):
        t.apply_changes(taken_off, counters, folder, 1)
        got = {row.tokenizer: (row.documents, row.tokens) for row in t.totals(spark, folder).collect()}
        assert got == dict(zip(t.TOKENIZERS, ((3, 8), (3, 6))))
