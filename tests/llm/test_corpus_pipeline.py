"""The pipeline drops, redacts and mixes, stage by stage. The toxic text and the address are made up for the test."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

import corpus_pipeline
from ovenstat.llm import personal_data


def test_stages_take_effect(spark, tmp_path):
    rng = random.Random(8)
    text = lambda: " ".join(f"w{rng.randrange(9999)}" for _ in range(60))
    passage, twin = text(), text()
    rows = [(i, text(), "en", f"s{i % 3}", 300) for i in range(40)]
    rows += [(50, twin, "en", "s0", 1), (51, twin + " more", "en", "s1", 1), (52, f"so {passage}", "en", "s1", 1)]
    rows += [(53, "you worthless pathetic idiot " + text(), "en", "s1", 1), (54, "mail a@b.example " + text(), "en", "s2", None), (55, None, None, None, None)]
    # Columns of the user's own, named like ones that the stages work with.
    clash = {name: F.lit(7) for name in ("score", "predicted", "base", "added", "row")}
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").withColumns(clash).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    spark.createDataFrame([(53, 1), *((i, 0) for i in range(30))], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    docs, seen = spark.read.parquet(f"{tmp_path}/documents.parquet"), {}
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.stored(stage(spark, docs, str(tmp_path)))
        seen[name] = {r.doc_id: r for r in docs.collect()}
        assert name == "source mix" or docs.columns == columns
    ids = {r[0] for r in rows}
    assert set(seen["toxicity"]) == ids - {53}
    assert set(seen["near duplicates"]) == ids - {53, 51}
    assert set(seen["benchmark decontamination"]) == set(seen["personal data"]) == ids - {51, 52, 53}
    assert all(r[name] == 7 for r in seen["personal data"].values() for name in clash)
    assert seen["personal data"][54].text.startswith("mail [EMAIL] w")
    mixed, left = docs.collect(), seen["personal data"]
    assert all(r.text and r.text in left[r.doc_id].text for r in mixed)
    size = sum(len((r.text or "").split()) for r in left.values())
    assert abs(sum(len(r.text.split()) for r in mixed) - 1.5 * size) <= 3


def test_redaction_learns_from_all_documents(spark, monkeypatch):
    """30,000 documents with made-up addresses: each of them is an example."""
    weights = []
    fit = personal_data.GBTClassifier.fit
    monkeypatch.setattr(personal_data.GBTClassifier, "fit", lambda self, rows: weights.append(rows.where("label = 1 and form = ''").agg(F.sum("n")).first()[0]) or fit(self, rows))
    name = F.translate(F.col("id").cast("string"), "0123456789", "abcdefghij")
    docs = spark.range(30_001).select(F.when(F.col("id") == 0, "room 12 34").otherwise(F.concat(name, F.lit("@b.example"))).alias("text"))
    corpus_pipeline.redact_personal_data(spark, docs, "")
    assert weights == [30_000]
