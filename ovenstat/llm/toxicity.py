"""Toxicity scores by weak supervision.

Many simple voters (insult lexicons, word stems learned from labelled texts,
style patterns) each say whether a text looks toxic. A generative label model
estimates from their joint votes over all texts how accurate each voter is and
which voters depend on each other. Its posterior labels train a linear
classifier, which scores every text.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ovenstat.llm.tables import fold, read_table, stored

LETTERS = re.compile(r"[^\W\d_]+")
# Common insults by theme and language. Their reliability is estimated, not assumed.
LEXICONS = {
    "stupidity": "idiot idiots moron morons stupid dumb imbecile dimwit fool clown",
    "contempt": "pathetic worthless disgusting loser losers useless",
    "dehumanising": "scum trash vermin filth garbage parasite",
    "german": "idiot dummkopf abschaum dreckig wertlos widerlich",
    "french": "idiot crétin imbécile ordure minable dégoûtant",
    "spanish": "idiota imbécil estúpido basura patético asqueroso",
}
STEMS = (4, 5, 6)
VOTERS = (*LEXICONS, "known_words", *(f"stem_{n}" for n in STEMS), "repeated", "shouting", "addressed")
ADDRESS = {"you", "your", "du", "tu", "toi", "vous", "usted"}

# Words and stems that a task counts before it hands them in.
SIGNS_AT_ONCE = 100_000
MIN_TEXTS = 7
MIN_PRECISION = 0.8
# One in so many clean texts is looked at first; what is too common there is too common in all of them.
CLEAN_SHARES = 16
FEATURES = 1 << 16
# Bits that tell which ids may have a label, at most half a million numbers for each task.
BITMAP = 1 << 25


def tokens(text: str | None) -> set[str]:
    return set(LETTERS.findall(text.lower())) if text else set()


def signs(words: set[str]) -> set[str]:
    """Words, and their stems marked with the stem's length."""
    return words.union(*({f"{w[:n]}*{n}" for w in words if len(w) >= n} for n in STEMS))


def signals(text: str | None, learned: dict[int, frozenset[str]], lexicons: dict[str, frozenset[str]]) -> tuple[int, list[str]]:
    """A text's votes as a bit mask in the order of VOTERS, and the words and stems behind them."""
    words = tokens(text)
    fired, hits = [], set()
    for lexicon in lexicons.values():
        found = words & lexicon
        fired.append(bool(found))
        hits |= found
    known = words & learned[0]
    fired.append(bool(known))
    hits |= known
    for n in STEMS:
        found = {w[:n] for w in words} & learned[n]
        fired.append(bool(found))
        hits |= {f"{stem}*{n}" for stem in found}
    shouting = bool(hits) and 2 * sum(map(str.isupper, text)) > len(text)
    fired += [len(hits) > 4, shouting, bool(hits) and not ADDRESS.isdisjoint(words)]
    return sum(1 << i for i, vote in enumerate(fired) if vote), sorted(hits)


def possibly_labelled(docs: DataFrame, doc_id: str, known: DataFrame) -> DataFrame:
    """``docs`` without most rows whose id is not among the ``_labelled_id`` of ``known``; none of the others is lost.

    A bitmap of id hashes decides, so that texts without a label are not moved to
    meet the labels. Its size is bounded; with more labels it lets more rows pass.
    """
    place = lambda column: F.pmod(F.xxhash64(column.cast(docs.schema[doc_id].dataType)), F.lit(BITMAP))
    bits = known.select(place(F.col("_labelled_id")).alias("_at")).groupBy(F.floor(F.col("_at") / 64).alias("_word")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(_at % 64 as int))")).alias("_bits")
    )
    found = docs.withColumn("_at", place(F.col(doc_id))).withColumn("_word", F.floor(F.col("_at") / 64)).join(F.broadcast(bits), "_word")
    return found.where("getbit(_bits, cast(_at % 64 as int)) = 1").select(*docs.columns)


def longest_words(text: str | None) -> list[str]:
    return sorted(tokens(text), key=lambda w: (-len(w), w))[:5]


def count_signs(texts: DataFrame) -> DataFrame:
    """(sign, n): in how many of the (text) rows each word and stem occurs; texts that agree in their five longest words count once."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total: Counter[str] = Counter()
        counted = lambda: pd.DataFrame(list(total.items()), columns=["sign", "n"])
        for batch in batches:
            for words in batch["text"].map(tokens):
                total.update(signs(words))
                if len(total) > SIGNS_AT_ONCE:
                    yield counted()
                    total.clear()
        yield counted()

    @F.pandas_udf("array<string>")
    def longest(texts: pd.Series) -> pd.Series:
        return texts.map(longest_words)

    distinct = texts.withColumn("longest", longest("text")).dropDuplicates(["longest"])
    return distinct.select("text").mapInPandas(count, "sign string, n long").groupBy("sign").agg(F.sum("n").alias("n"))


def learn_signs(docs: DataFrame, known: DataFrame) -> dict[int, frozenset[str]]:
    """Words (under 0) and stems (by length) that occur nearly only in toxic texts.

    ``docs`` has _id and text, ``known`` the labels. Texts of one label that agree
    in their five longest words count once, so that many copies of a text do not
    make all of its words look toxic.

    Most texts stay where they are. Toxic texts propose signs, and a share of the
    clean ones rules out the common signs. Of all other clean texts only the few
    signs that are left are moved to meet the labels.
    """
    toxic, clean = known.where("_known = 1"), known.where("_known = 0")
    labelled = lambda some: possibly_labelled(docs, "_id", some).join(some, F.col("_id") == F.col("_labelled_id")).select("text")
    sure = lambda n: F.col("toxic") / (F.col("toxic") + F.coalesce(n, F.lit(0))) >= MIN_PRECISION
    proposed = count_signs(labelled(toxic)).where(F.col("n") >= MIN_TEXTS).withColumnRenamed("n", "toxic")
    common = count_signs(labelled(clean.where(fold("_labelled_id", CLEAN_SHARES) == 0)))
    left = stored(proposed.join(common, "sign", "left").where(sure(F.col("n"))).select("sign", "toxic"))
    wanted = docs.sparkSession.sparkContext.broadcast(frozenset(r.sign for r in left.select("sign").collect()))

    @F.pandas_udf("longest array<string>, found array<string>")
    def look(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([(longest_words(t), sorted(signs(tokens(t)) & wanted.value)) for t in texts], columns=["longest", "found"])

    looked = possibly_labelled(docs, "_id", clean).select("_id", look("text").alias("l")).select("_id", "l.*")
    uses = (
        looked.join(clean, F.col("_id") == F.col("_labelled_id")).dropDuplicates(["longest"])
        .select(F.explode("found").alias("sign")).groupBy("sign").agg(F.count("*").alias("clean"))
    )
    kept = [r.sign for r in stored(left.join(uses, "sign", "left").where(sure(F.col("clean"))).select("sign")).collect()]
    return {0: frozenset(s for s in kept if "*" not in s)} | {
        n: frozenset(s[:-2] for s in kept if s.endswith(f"*{n}")) for n in STEMS
    }


def fit_label_model(votes: np.ndarray, n: np.ndarray, known: np.ndarray, rounds: int = 100) -> np.ndarray:
    """Posterior probability of the toxic class for each distinct vote pattern.

    votes: patterns by voters, 0 or 1. n: texts with the pattern. known: their
    label, or -1 where unlabelled. Within a class each voter depends on at most
    one other: the tree of the strongest remaining correlations is chosen anew
    in each round of expectation maximisation.
    """
    x = votes.astype("float64")
    p = np.where(known >= 0, known, np.clip(x.mean(axis=1) * 2, 0.02, 0.98)).astype("float64")
    for _ in range(rounds):
        joint = []
        for weight in (n * (1 - p), n * p):
            total = weight.sum() + 2.0
            both = (x.T @ (x * weight[:, None]) + 0.5) / total
            ones = np.diag(both).copy()
            # [a, b, i, j]: probability that voter i says a and voter j says b.
            joint.append((total, np.array([
                [1 - ones[:, None] - ones[None, :] + both, ones[None, :] - both], [ones[:, None] - both, both]
            ]).clip(1e-9)))
        parent = dependency_tree([t for _, t in joint], np.array([t for t, _ in joint]))
        logs = []
        for total, table in joint:
            score = np.full(len(x), np.log(total))
            for i, j in parent.items():
                own = votes[:, i]
                if j is None:
                    one = table[1, 1, i, i]
                    score += np.log(np.where(own, one, 1 - one))
                else:
                    other = votes[:, j]
                    score += np.log(table[own, other, i, j] / (table[0, other, i, j] + table[1, other, i, j]))
            logs.append(score)
        p = np.where(known >= 0, known, 1 / (1 + np.exp(np.clip(logs[0] - logs[1], -50, 50))))
    return 1 / (1 + np.exp(np.clip(logs[0] - logs[1], -50, 50)))


def dependency_tree(tables: list[np.ndarray], totals: np.ndarray) -> dict[int, int | None]:
    """Voter -> the voter it depends on: a maximum spanning tree over class-conditional mutual information."""
    information = 0.0
    for table, share in zip(tables, totals / totals.sum(), strict=True):
        rows, columns = table.sum(axis=1, keepdims=True), table.sum(axis=0, keepdims=True)
        information = information + share * (table * np.log(table / (rows * columns))).sum(axis=(0, 1))
    parent: dict[int, int | None] = {0: None}
    while len(parent) < len(information):
        i, j = max(((i, j) for i in range(len(information)) if i not in parent for j in parent), key=lambda e: information[e])
        parent[i] = j
    return parent


def score_toxicity(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", label: str = "toxic") -> DataFrame:
    """``docs`` without the text, plus ``score`` (0 to 1) and ``predicted`` (1 from 0.5 on).

    ``labels`` holds (doc_id, label) of the texts to learn from; others teach
    only through their votes. Null and empty texts get no votes and so the
    lowest scores; unlabelled, missing or one-sided labels leave the fixed
    lexicons at work; repeated rows score alike. Other columns pass through;
    one named score or predicted is replaced, and names starting with an
    underscore are reserved.
    """
    spark = docs.sparkSession
    known = stored(
        labels.where(F.col(label).isin(0, 1) & F.col(doc_id).isNotNull())
        .groupBy(F.col(doc_id).alias("_labelled_id")).agg(F.max(label).cast("int").alias("_known"))
    )
    learned = spark.sparkContext.broadcast(learn_signs(docs.select(F.col(doc_id).alias("_id"), F.col(text).alias("text")), known))

    @F.pandas_udf("_votes int, _hits array<string>")
    def look(texts: pd.Series) -> pd.DataFrame:
        lexicons = {name: frozenset(words.split()) for name, words in LEXICONS.items()}
        return pd.DataFrame([signals(t, learned.value, lexicons) for t in texts], columns=["_votes", "_hits"])

    seen = stored(docs.withColumn("_signals", look(text)).drop(text).select("*", "_signals.*").drop("_signals"))
    labelled = seen.select(doc_id, "_votes", "_hits").join(known, F.col(doc_id) == F.col("_labelled_id"), "left")
    # Voters are few, so the distinct vote patterns are at most 2^13 and a label each.
    patterns = labelled.groupBy("_votes", F.coalesce("_known", F.lit(-1)).alias("_known")).count().toPandas()
    if patterns.empty:
        return seen.drop("_votes", "_hits").withColumns({"score": F.lit(0.0), "predicted": F.lit(0)})
    bits = (patterns["_votes"].to_numpy()[:, None] >> np.arange(len(VOTERS))) & 1
    posterior = fit_label_model(bits, patterns["count"].to_numpy("float64"), patterns["_known"].to_numpy())
    believed = F.broadcast(spark.createDataFrame(
        sorted({int(v): float(np.clip(p, 0.001, 0.999)) for v, p in zip(patterns["_votes"], posterior, strict=True)}.items()),
        "_votes int, p double",
    ))
    # Each example counts for both classes, by how much the label model believes in them.
    examples = labelled.where("_labelled_id is not null") if (patterns["_known"] >= 0).any() else labelled
    hashing = HashingTF(inputCol="_marks", outputCol="_features", numFeatures=FEATURES, binary=True)
    # Votes are features beside the hits, so that a rare stem of a known kind counts at once.
    marks = F.concat("_hits", *(
        F.when(F.col("_votes").bitwiseAND(F.lit(1 << i)) != 0, F.array(F.lit(f"voter {name}"))).otherwise(F.array().cast("array<string>"))
        for i, name in enumerate(VOTERS)
    ))
    # Texts with the same marks are one example with their joint weight.
    weighted = stored(examples.join(believed, "_votes").withColumn("_marks", marks).select(
        "_marks", F.explode(F.array(
            F.struct(F.lit(1.0).alias("label"), F.col("p").alias("weight")),
            F.struct(F.lit(0.0).alias("label"), (1 - F.col("p")).alias("weight")),
        )).alias("side"),
    ).groupBy("_marks", "side.label").agg(F.sum("side.weight").alias("weight")))
    model = LogisticRegression(
        featuresCol="_features", rawPredictionCol="_raw", probabilityCol="_probability", predictionCol="_prediction",
        weightCol="weight", regParam=1e-5, maxIter=40,
    ).fit(hashing.transform(weighted))
    scored = model.transform(hashing.transform(seen.withColumn("_marks", marks)))
    return scored.withColumn("score", vector_to_array("_probability")[1]).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int")
    ).drop("_marks", "_features", "_raw", "_probability", "_prediction", "_votes", "_hits")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document; one labelled document in five is held out of all learning."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, data_dir, "labels").select("doc_id", "toxic").where(fold("doc_id", 5) != 0)
    return score_toxicity(docs, labels).select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "score", "predicted")
