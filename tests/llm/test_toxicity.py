"""Toxicity scores: held-out accuracy, the label model on made votes, and odd rows."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from ovenstat.llm import toxicity as t
from ovenstat.llm.tables import read_table


def test_held_out_accuracy(spark, sf01):
    scores = t.toxicity_scores(spark, sf01).where("held_out")
    rows = scores.join(read_table(spark, sf01, "labels"), "doc_id").select("predicted", F.col("toxic").alias("toxic")).collect()
    toxic = [r.predicted for r in rows if r.toxic]
    clean = [r.predicted for r in rows if not r.toxic]
    assert len(toxic) > 5 and sum(toxic) >= 0.6 * len(toxic)
    assert sum(clean) <= 0.02 * len(clean)


def test_label_model_discounts_copied_votes():
    """Voter 1 and its copies must not outvote two independent and better voters."""
    rng = np.random.default_rng(3)
    truth = rng.random(40_000) < 0.3
    noisy = lambda right: np.where(rng.random(len(truth)) < right, truth, ~truth)
    weak = noisy(0.7)
    votes = np.stack([weak, weak, weak, noisy(0.9), noisy(0.9), noisy(0.85)], axis=1).astype(int)
    patterns, n = np.unique(votes, axis=0, return_counts=True)
    p = t.fit_label_model(patterns, n.astype(float), np.full(len(n), -1))
    of = {tuple(row): value for row, value in zip(patterns, p, strict=True)}
    assert of[0, 0, 0, 1, 1, 1] > 0.8
    assert of[1, 1, 1, 0, 0, 0] < 0.2


def test_odd_rows(spark):
    """The insults are made up for the test, in made-up sentences."""
    rng = random.Random(1)
    text = lambda: " ".join(rng.choice(["bread", "oven", "river", "stone", "light", "paper"]) for _ in range(12))
    rows = [(i, text() + (" you idiot" if i % 5 == 0 else ""), 1.0) for i in range(60)]
    rows += [(100, None, 1.0), (101, "", 1.0), (102, "bread " * 100_000, 1.0), (None, "worthless scum", 1.0), (0, rows[0][1], 1.0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score double").withColumn("known", F.lit(3))
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(40)] + [(1, None), (None, 1)], "doc_id long, toxic int")
    for known in (labels, labels.limit(0), labels.where("toxic = 1")):
        got = {(r.doc_id, r.known): r for r in t.score_toxicity(docs, known).collect()}
        assert len(got) == 64 and all(0 <= r.score <= 1 and r.predicted == int(r.score >= 0.5) for r in got.values())
    got = {r.doc_id: r.predicted for r in t.score_toxicity(docs, labels).collect()}
    assert got[50] == 1 and got[51] == got[100] == got[101] == got[102] == 0
    assert t.score_toxicity(docs.limit(0), labels).count() == 0


def test_rare_insults_are_learned_however_many_labels_there_are(spark):
    """Nine of 60,000 labelled texts hold an insult that is made up for the test."""
    noise = F.translate(F.md5(F.col("id").cast("string")), "0123456789", "ghijklmnop")
    texts = F.when(F.col("id") < 9, F.concat(F.lit("you zorblax "), noise)).when(F.col("id") == 60_000, "what a zorblax").otherwise(noise)
    docs = spark.range(60_002).select(F.col("id").alias("doc_id"), texts.alias("text"))
    labels = spark.range(60_000).select(F.col("id").alias("doc_id"), (F.col("id") < 9).cast("int").alias("toxic"))
    got = {r.doc_id: r.predicted for r in t.score_toxicity(docs, labels).where("doc_id >= 60000").collect()}
    assert got == {60_000: 1, 60_001: 0}


def test_only_texts_that_may_have_labels_meet_them(spark):
    docs = spark.range(20_000).select(F.col("id").alias("doc_id"), F.lit("text").alias("text")).unionByName(
        spark.createDataFrame([(None, "text"), (7, "again")], "doc_id long, text string")
    )
    known = spark.range(0, 1000, 7).select(F.col("id").cast("int").alias("_labelled_id"), F.lit(1).alias("_known"))
    found = [r.doc_id for r in t.possibly_labelled(docs, "doc_id", known).collect()]
    assert set(range(0, 1000, 7)) <= set(found) and found.count(7) == 2
    assert len(found) < 160


def test_clean_texts_are_not_moved_to_learn_signs(spark, monkeypatch):
    """What learning stores and joins of 3,000 clean texts are single signs; the insult is made up for the test."""
    noise = F.translate(F.md5(F.col("id").cast("string")), "0123456789", "ghijklmnop")
    texts = F.concat(F.when(F.col("id") < 20, "you zorblax ").when(F.col("id") < 24, "fine blorp ").otherwise("you "), noise)
    docs = spark.range(3000).select(F.col("id").alias("_id"), texts.alias("text"))
    known = spark.range(3000).select(F.col("id").alias("_labelled_id"), (F.col("id") < 20).cast("int").alias("_known"))
    moved = []
    count = t.count_signs
    monkeypatch.setattr(t, "count_signs", lambda some: moved.append(some.count()) or count(some))
    learned = t.learn_signs(docs, known)
    assert learned[0] == {"zorblax"} and learned[4] == {"zorb"}
    assert moved[0] == 20 and 0 < moved[1] < 300
