"""A Merkle manifest of a dataset: one root digest, and for every row the proof that leads to it.

Rows are hashed to leaves, and every eight consecutive nodes of a group become
their parent. A group's tree is built in blocks of 512 leaves. Each block then
climbs by itself: in every round it meets, for each of the up to eight subtrees
under its next ancestor, one block from there, and they swap their subtrees'
roots (a butterfly exchange). All of them hash the same ancestor and note their
siblings, so after the last round every block has the whole upper part of its
rows' proofs, and nothing is handed down from the top.

A step of a proof holds the digests beside a node, ``before`` and ``after`` it;
:func:`folded` hashes a leaf with its steps up to a root.

Null groups are a group of their own and null order keys come first. Repeated
rows are leaves of their own, next to each other. Texts of any length give one
leaf; a table without rows gives no proofs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ovenstat.llm.tables import fold, read_table, stored

FANOUT = 8
# Leaves of a block: three levels of eight.
BLOCK = FANOUT ** 3
DIGEST_CHARS = 64
# monotonically_increasing_id counts the rows of each partition from a multiple of this.
PARTITION_STEP = 2 ** 33


def digest(value: Column) -> Column:
    return F.sha2(value.cast("binary"), 256)


def leaf_digest(*fields: str | Column) -> Column:
    """Hash of the fields in order, each ``-`` if null, else its size in UTF-8 bytes, ``:`` and its text."""
    texts = [(F.col(f) if isinstance(f, str) else f).cast("string") for f in fields]
    return digest(F.concat(*[
        F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts
    ]))


def folded(leaf: str | Column, steps: str | Column) -> Column:
    """The root that ``leaf`` leads to with the digests of ``steps``."""
    return F.aggregate(steps, F.col(leaf) if isinstance(leaf, str) else leaf, lambda h, s: digest(F.concat(s["before"], h, s["after"])))


def proof_digest(steps: str | Column) -> Column:
    """One digest over all digests of a proof, from the leaf up and from left to right."""
    return digest(F.array_join(F.transform(steps, lambda s: F.concat(s["before"], s["after"])), ""))


def _step(run: Column, place: Column) -> Column:
    """The digests of ``run`` before and after the one at ``place`` (from 0)."""
    return F.struct(
        F.substr(run, F.lit(1), place * DIGEST_CHARS).alias("before"),
        F.substr(run, (place + 1) * DIGEST_CHARS + 1).alias("after"),
    )


def _runs(nodes: str) -> Column:
    """The digests of every eight consecutive nodes, joined."""
    starts = F.sequence(F.lit(1), F.size(nodes), F.lit(FANOUT))
    return F.transform(starts, lambda start: F.array_join(F.slice(nodes, start, FANOUT), ""))


def _numbered(rows: DataFrame, order: str) -> DataFrame:
    """``rows`` with ``position``, counted from 0 within each group in order of ``order``, and ``size``, the group's rows.

    The rows are sorted over all partitions, and each partition's counts say
    where the next one goes on, so no group has to fit into one task.
    """
    placed = stored(rows.orderBy("group", order, "leaf").withColumn("_id", F.monotonically_increasing_id()))
    placed = placed.withColumn("_part", F.expr(f"_id div {PARTITION_STEP}"))
    counts = placed.groupBy("group", "_part").agg(F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_n"))
    group = Window.partitionBy("group")
    before = F.sum("_n").over(group.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    starts = counts.select(
        F.col("group").alias("_group"), F.col("_part").alias("_of"),
        (F.coalesce(before, F.lit(0)) - F.col("_first")).alias("_shift"), F.sum("_n").over(group).alias("size"),
    )
    same = F.col("group").eqNullSafe(F.col("_group")) & (F.col("_part") == F.col("_of"))
    return placed.join(starts, same).withColumn("position", F.col("_id") + F.col("_shift")).drop("_id", "_part", "_group", "_of", "_shift")


def _blocks(numbered: DataFrame, payload: list[str]) -> DataFrame:
    """One row per leaf: its steps up to the root of its block, and that root.

    A block with all its steps is large, so it only exists while its leaves are written one by one.
    """
    leaves = F.array_sort(F.collect_list(F.struct("position", "leaf", *payload)))
    blocks = numbered.groupBy("group", "size", F.expr(f"position div {BLOCK}").alias("block")).agg(leaves.alias("leaves"))
    level = F.col("leaves.leaf")
    steps = []
    for height in range(3):
        nodes, runs = f"level{height}", f"runs{height}"
        # A tree ends with the level that has one node; a block of a larger tree goes on to its own root.
        grows = (F.col("size") > BLOCK) | (F.size(nodes) > 1)
        blocks = blocks.withColumn(nodes, level).withColumn(runs, F.when(grows, _runs(nodes)))
        level = F.when(F.col(runs).isNull(), F.col(nodes)).otherwise(F.transform(runs, digest))
        steps.append((runs, FANOUT ** height))

    def path(leaf: Column) -> Column:
        at = leaf["position"] % BLOCK
        found = [
            F.when(F.col(runs).isNotNull(), _step(
                F.get(F.col(runs), (F.floor(at / (width * FANOUT))).cast("int")), (F.floor(at / width) % FANOUT).cast("int")
            ))
            for runs, width in steps
        ]
        return F.filter(F.array(*found), lambda s: s.isNotNull())

    with_steps = F.transform("leaves", lambda leaf: F.struct(leaf.alias("row"), path(leaf).alias("steps")))
    return blocks.select("group", "size", "block", level[0].alias("root"), F.explode(with_steps).alias("_leaf")).select("*", "_leaf.*").drop("_leaf")


def _climb(blocks: DataFrame) -> DataFrame:
    """``group, block, root, upper``: every block's root of the whole tree and its steps from the block's root on."""
    climbing = stored(blocks.select(
        "group", "block", "root",
        F.ceil(F.col("size") / BLOCK).alias("blocks"),
        F.array().cast("array<struct<before:string,after:string>>").alias("upper"),
    ))
    most = climbing.agg(F.max("blocks")).first()[0] or 0
    width = 1  # blocks under each of the subtrees that meet
    while width < most:
        subtree, offset = F.expr(f"block div {width}"), F.col("block") % width
        in_subtree = F.least(F.lit(width), F.col("blocks") - subtree * width)
        # The last subtree may have fewer blocks than the others: each of them also stands in for missing ones.
        sent = climbing.withColumn("meets", F.explode(F.sequence(offset, F.lit(width - 1), in_subtree)))
        met = Window.partitionBy("group", F.expr(f"block div {width * FANOUT}"), "meets")
        roots = F.array_sort(F.collect_list(F.struct(subtree.alias("at"), F.col("root").alias("root"))).over(met))
        run = F.array_join(F.transform(roots, lambda r: r["root"]), "")
        grows = F.col("blocks") > width
        climbing = (
            sent.withColumn("run", run)
            .where(F.col("meets") == offset)
            .select(
                "group", "block", "blocks",
                F.when(grows, digest(F.col("run"))).otherwise(F.col("root")).alias("root"),
                F.when(grows, F.concat("upper", F.array(_step(F.col("run"), (subtree % FANOUT).cast("int"))))).otherwise(F.col("upper")).alias("upper"),
            )
        )
        width *= FANOUT
    return climbing.select(F.col("group").alias("_group"), F.col("block").alias("_block"), F.col("root").alias("tree_root"), "upper")


def _trees(leaves: DataFrame, order: str, payload: list[str]) -> DataFrame:
    """One tree per ``group``: ``group, leaf``, the payload columns, ``root`` and ``steps`` for every leaf."""
    each = stored(_blocks(_numbered(leaves, order), payload))
    same = F.col("group").eqNullSafe(F.col("_group")) & (F.col("block") == F.col("_block"))
    return each.join(_climb(each.where(F.col("row.position") % BLOCK == 0)), same).select(
        "group", "row.leaf", *[f"row.{c}" for c in payload], F.col("tree_root").alias("root"), F.concat("steps", "upper").alias("steps")
    )


def merkle_proofs(rows: DataFrame, leaf: Column, group: str, order: str, **keep: Column) -> DataFrame:
    """The manifest of ``rows``: ``group, key, leaf, subroot, root, steps`` and the columns of ``keep``.

    ``leaf`` is each row's digest. The rows of each ``group`` form a tree in
    ascending ``order``, and the groups' roots, by group, the tree above them.
    ``steps`` lead from the leaf over its group's ``subroot`` to ``root``.
    """
    leaves = rows.select(F.col(group).alias("group"), F.col(order).alias("key"), leaf.alias("leaf"), *[c.alias(n) for n, c in keep.items()])
    below = stored(_trees(leaves, "key", ["key", *keep]))
    subroots = below.select(F.col("group").alias("name"), F.col("root").alias("leaf")).distinct().withColumn("group", F.lit(0))
    above = _trees(subroots, "name", ["name"]).select(
        "name", F.col("leaf").alias("subroot"), F.col("root").alias("top"), F.col("steps").alias("top_steps")
    )
    return below.join(above, F.col("group").eqNullSafe(F.col("name"))).select(
        "group", "key", "leaf", *keep, "subroot", F.col("top").alias("root"), F.concat("steps", "top_steps").alias("steps")
    )


# Document manifest ----------------------------------------------------------------

FIELDS = ["doc_id", "source", "lang", "n_chars"]
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def document_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's proof, and whether a copy that may have been changed still leads to the root.

    Every third document by its id's checksum is changed: its capitals A to Z
    become small letters. One without capitals stays as it was and is verified.
    """
    documents = read_table(spark, data_dir, "documents")
    changed = F.when(fold("doc_id", 3) == 0, F.translate("text", UPPER, LOWER)).otherwise(F.col("text"))
    proofs = merkle_proofs(
        documents, leaf_digest(*FIELDS, "text"), "lang", "doc_id", presented=leaf_digest(*FIELDS, changed)
    )
    return proofs.select(
        F.col("key").alias("doc_id"), "leaf", "subroot", "root",
        proof_digest("steps").alias("proof_sha256"), folded("presented", "steps").alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))
