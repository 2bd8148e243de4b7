"""Personal-data spans against plain regular expressions. All addresses and numbers are made up for the test."""

from __future__ import annotations

import random
import re
from itertools import accumulate

from pyspark.sql import functions as F

from ovenstat.llm import personal_data as p

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}


def valid(kind: str, value: str) -> bool:
    numbers = [int(c) for c in value if c.isdigit()]
    if kind == "ip":
        return all(int(part) <= 255 for part in value.split("."))
    if kind == "card":
        total = sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(numbers)))
        return 13 <= len(numbers) <= 19 and total % 10 == 0
    return kind == "email" or 9 <= len(numbers) <= 15


TEXTS = [
    "Mail a.b@mail.example.com, é x@y.z_q@w.example.org. or call +1 (383) 555-6083!",
    "ip 57.14.248.132 and 1.2.3.4.5.6.7.8 not 300.1.1.1 nor 1.2.3; 0001.02.3.4",
    "card 4387513035237269, 4387 5130 3523 7269, 4387-5130-3523-7268 and 12 34",
    "+49 30 1234567 +1 23 +123456789012345678 call 030-123-4567 or mail me (at) home.example",
    "@@ a@b a@b. a@b.c. .@x.y @", "é" * 50 + " a@b.example", None, "", "7" * 30_000, "a" * 200_000, "no data here",
    "a@b.cc@d.e", "1.2.3.4 5.6.7.8",
]


def test_base_spans_match_plain_patterns(spark):
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(TEXTS * 3)], "doc_id long, text string, base string").withColumns({"score": F.lit(1), "added": F.lit("clash")})
    for row in p.personal_data_spans(docs).collect():
        text = row.text or ""
        expected = [(k, m.start(), m.end()) for k, x in PLAIN.items() for m in ([] if len(text) > 50_000 else re.finditer(x, text)) if valid(k, m.group())]
        assert [tuple(s) for s in row.base] == expected
        assert all(a.stop <= b[1] or b[2] <= a.start for a in row.added for b in expected)


def test_redaction(spark):
    docs = spark.createDataFrame([("é a@b.example, +1 (383) 555-6083.",), ("clean",), ("",)], "text string")
    found = p.personal_data_spans(docs).select(p.redacted("text", F.col("base")).alias("t"))
    assert sorted(r.t for r in found.collect()) == ["", "clean", "é [EMAIL], [PHONE]."]
    assert p.personal_data_spans(docs.limit(0)).count() == 0


def test_loose_forms_are_added_however_often_they_occur(spark):
    rows = [f"write to user{i}@mail{i % 7}.example or call +1 (383) 555-{6000 + i} on day {i} of 365" for i in range(40)]
    loose = ["ring 030 123 4567 today", "so name (at) host.org it is", "or name [at] mail.host.org too"]
    other = ["on 2021-03-04 10 came", "look @ home. Thanks", "room 12 34", "since 24.12.2019"]
    docs = spark.createDataFrame([(t,) for t in rows + loose * 60 + other * 20], "text string")
    got = {r.text: [r.text[s.start : s.stop] for s in r.added] for r in p.personal_data_spans(docs).collect()}
    assert [got[t] for t in loose] == [["030 123 4567"], ["name (at) host.org"], ["name [at] mail.host.org"]]
    assert not any(found for t, found in got.items() if t not in loose)


def test_loose_forms_are_added_without_confirmed_ones(spark):
    docs = spark.createDataFrame([("ring 030 123 4567 or name (at) host.org",), ("room 12 34",)], "text string")
    assert sorted(len(r.added) for r in p.personal_data_spans(docs).collect()) == [0, 2]


def test_running_values(spark):
    rows = [(list(range(n, 0, -1)),) for n in (0, 1, 2, 3, 7, 8, 9, 100)]
    got = spark.createDataFrame(rows, "v array<int>").select("v", p.running(F.col("v"), lambda a, b: a + b).alias("sum"), p.running(F.col("v"), F.least).alias("least"))
    for row in got.collect():
        assert row["sum"] == list(accumulate(row.v)) and row.least == list(accumulate(row.v, min))


def test_spans_apart_from_others(spark):
    rng = random.Random(3)
    line = lambda: [(a, b) for a, b in zip(*[iter(sorted(rng.sample(range(60), 2 * rng.randrange(8))))] * 2)]
    rows = [(line(), line() + line()) for _ in range(200)]
    kind = "array<struct<start:int,stop:int>>"
    for row in spark.createDataFrame(rows, f"some {kind}, others {kind}").withColumn("apart", p.apart(F.col("some"), F.col("others"))).collect():
        assert row.apart == [s for s in row.some if not any(o.start < s.stop and s.start < o.stop for o in row.others)]


def test_redaction_of_a_long_text_with_thousands_of_addresses(spark):
    text = "".join(f"é𝄞 user{i}@mail{i % 7}.example, {'word ' * (i % 9)}" for i in range(5000))
    row = p.personal_data_spans(spark.createDataFrame([(text,)], "text string")).select("base", "added", p.redacted("text", F.col("base")).alias("t")).first()
    assert [(s.start, s.stop) for s in row.base] == [m.span() for m in re.finditer(PLAIN["email"], text)]
    assert row.added == [] and row.t == re.sub(PLAIN["email"], "[EMAIL]", text)


def test_rare_examples_count_however_many_documents_there_are(spark, monkeypatch):
    """One refused number among 30,000 documents with an address is still an example."""
    drawn = []
    fit = p.GBTClassifier.fit
    monkeypatch.setattr(p.GBTClassifier, "fit", lambda self, rows: drawn.append(rows.groupBy("label").agg(F.sum("n")).collect()) or fit(self, rows))
    docs = spark.range(30_001).select(F.when(F.col("id") == 0, "room 12 34").otherwise(F.concat(F.translate(F.col("id").cast("string"), "0123456789", "abcdefghij"), F.lit("@b.example"))).alias("text"))
    p.personal_data_spans(docs)
    assert {r[0]: r[1] for rows in drawn for r in rows}[0.0] == 1 and sum(r[1] for rows in drawn for r in rows if r[0] == 1) >= 30_000


def test_limits_are_looked_for_in_all_examples(spark, monkeypatch):
    """15,000 addresses that all look different: the trees read every one of them when they choose limits."""
    read = []
    fit = p.GBTClassifier.fit
    monkeypatch.setattr(p.GBTClassifier, "fit", lambda self, rows: read.append((rows.count(), self.getMaxBins() ** 2)) or fit(self, rows))
    times = lambda text, count: F.repeat(F.lit(text), F.expr(count))
    address = F.concat(times("a", "id % 50 + 1"), times("1", "(id div 50) % 20"), F.lit("@b"), times(".c", "id div 1000 + 1"))
    p.personal_data_spans(spark.range(15_001).select(F.when(F.col("id") == 15_000, "room 12 34").otherwise(address).alias("text")))
    [(examples, limit)] = read
    assert 15_000 < examples <= limit
