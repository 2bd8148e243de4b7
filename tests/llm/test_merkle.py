"""Merkle proofs against a tree built node by node."""

from __future__ import annotations

import hashlib
import zlib

import pytest
from pyspark.sql import functions as F

from ovenstat.llm.merkle import _blocks, _numbered, document_manifest, folded, leaf_digest, merkle_proofs


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def tree(leaves: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root and, for each leaf, the digests before and after it on each level."""
    paths = [[] for _ in leaves]
    level, spans = leaves, [[i] for i in range(len(leaves))]
    while len(level) > 1:
        parents, wider = [], []
        for start in range(0, len(level), 8):
            run = level[start:start + 8]
            for place in range(len(run)):
                for leaf in spans[start + place]:
                    paths[leaf].append(("".join(run[:place]), "".join(run[place + 1:])))
            parents.append(sha("".join(run)))
            wider.append(sum(spans[start:start + 8], []))
        level, spans = parents, wider
    return level[0], paths


def expected(rows: dict) -> dict:
    """``(group, key) -> leaf, subroot, root, steps`` for lists of (key, leaf) per group."""
    groups = sorted(rows, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: tree([leaf for _, leaf in sorted(rows[g])]) for g in groups}
    root, above = tree([trees[g][0] for g in groups])
    return {
        (g, key): (leaf, trees[g][0], root, trees[g][1][i] + above[n])
        for n, g in enumerate(groups) for i, (key, leaf) in enumerate(sorted(rows[g]))
    }


def manifest(spark, rows: dict):
    flat = [(g, key, leaf) for g, items in rows.items() for key, leaf in items]
    df = spark.createDataFrame(flat, "lang string, id long, digest string").orderBy(F.rand(3))
    return merkle_proofs(df, F.col("digest"), "lang", "id")


@pytest.mark.parametrize("sizes", [
    {"a": 1}, {"a": 8}, {"a": 9, None: 1}, {"b": 65, "a": 512, "": 3}, {"a": 513}, {"a": 4097, "é": 70}, {"a": 5 * 512 + 1},
    {str(i): 1 for i in range(10)}, {"a": 64 * 512 + 700},
])
def test_proofs_match_a_tree_built_node_by_node(spark, sizes):
    rows = {g: [(i * 3 - 5, sha(f"{g}{i}")) for i in range(n)] for g, n in sizes.items()}
    want = expected(rows)
    got = manifest(spark, rows).withColumn("fold", folded("leaf", "steps")).collect()
    assert len(got) == len(want)
    for r in got:
        leaf, subroot, root, steps = want[r.group, r.key]
        assert (r.leaf, r.subroot, r.root, [tuple(s) for s in r.steps]) == (leaf, subroot, root, steps)
        assert r.fold == root


def test_no_rows(spark):
    assert manifest(spark, {}).collect() == []


def test_repeated_rows_are_leaves_of_their_own(spark):
    got = manifest(spark, {"a": [(1, sha("x")), (1, sha("x")), (2, sha("y"))]}).collect()
    assert len(got) == 3 and len({r.root for r in got}) == 1
    assert {r.root for r in got} == {tree([sha("x"), sha("x"), sha("y")])[0]}


def test_leaf_of_missing_values(spark):
    df = spark.createDataFrame([(7, None, "é"), (None, "", None)], "a long, b string, c string")
    assert [r[0] for r in df.select(leaf_digest("a", "b", "c")).collect()] == [sha("1:7-2:é"), sha("-0:-")]


def test_document_manifest_finds_changed_texts(spark, tmp_path):
    # Made-up texts; "group" and "leaf" are extra columns with names the manifest uses itself.
    texts = {1: "Ab", 2: None, 3: "ab", 4: "ÉA" * 9, 5: "", 6: "B" * 100_000}
    rows = [(i, "s", None if i == 5 else "en", None, t, "x", "y") for i, t in texts.items()]
    schema = "doc_id long, source string, lang string, n_chars long, text string, `group` string, leaf string"
    spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / "documents.parquet"))
    got = {r.doc_id: r for r in document_manifest(spark, str(tmp_path)).collect()}
    assert set(got) == set(texts)
    for i, text in texts.items():
        untouched = zlib.crc32(str(i).encode()) % 3 != 0 or not text or not any("A" <= c <= "Z" for c in text)
        assert got[i].verified == untouched
        assert (got[i].folded_root == got[i].root) == untouched


def test_stored_rows_hold_one_proof_each(spark):
    """Readers take thousands of rows at a time, so a row must not hold a whole block of proofs."""
    leaves = spark.range(1100).select(F.lit("a").alias("group"), F.col("id").alias("key"), F.sha2(F.col("id").cast("string"), 256).alias("leaf"))
    rows = _blocks(_numbered(leaves, "key"), ["key"]).select(F.length(F.to_json(F.struct("*"))).alias("size")).collect()
    assert len(rows) == 1100 and max(r["size"] for r in rows) < 3000
