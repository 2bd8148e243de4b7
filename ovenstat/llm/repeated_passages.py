"""Passages that occur more than once in a corpus, found in suffix order.

A passage is any string of WINDOW bytes. One suffix array over a whole corpus
fits no task, so the text is cut where equal text is cut equally: each window
belongs to the least-hashed short string (its anchor) inside it, and consecutive
windows with one anchor form a run. Equal windows have equal anchors. Runs that
occur twice are repeated throughout; runs that share an anchor but differ are
put in suffix order together, where a window's neighbours show whether it has an
earlier or a later match of full length (its longest previous factor, cut off at
the window length).
"""

from __future__ import annotations

import hashlib
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ovenstat.llm.near_duplicates import mixed
from ovenstat.llm.tables import read_table, stored

WINDOW = 400
ANCHOR = 64
# An odd multiplier and its inverse modulo 2^64, for hashing any stretch of text from running sums.
BASE = 0x5851F42D4C957F2D
INVERSE = pow(BASE, -1, 1 << 64)
# Bytes put in suffix order at once, and how many differing runs of one anchor may meet there.
SORTED_BYTES = 4_000_000
MAX_VARIANTS = 2000

RUN = "struct<anchor:bigint,run:bigint,start:int,stop:int>"


@lru_cache(maxsize=2)
def powers(base: int, size: int) -> np.ndarray:
    return np.multiply.accumulate(np.r_[np.uint64(1), np.full(size, base, "uint64")])


class Stretches:
    """64-bit hashes of any stretch of a text."""

    def __init__(self, data: np.ndarray) -> None:
        size = 1 << max(12, int(len(data)).bit_length())
        self.back = powers(INVERSE, size)
        self.sums = np.zeros(len(data) + 1, "uint64")
        np.cumsum((data.astype("uint64") + np.uint64(1)) * powers(BASE, size)[: len(data)], out=self.sums[1:])

    def __call__(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        return mixed((self.sums[stop] - self.sums[start]) * self.back[start])


def sliding_argmin(values: np.ndarray, width: int) -> np.ndarray:
    """Place of the least value (the first of equals) in every ``width`` consecutive ones."""
    packed = (values >> np.uint64(32) << np.uint64(32)) | np.arange(len(values), dtype="uint64")
    blocks = np.full(-(-len(values) // width) * width, np.uint64(2**64 - 1))
    blocks[: len(values)] = packed
    blocks = blocks.reshape(-1, width)
    from_left = np.minimum.accumulate(blocks, axis=1).ravel()
    to_right = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    count = len(values) - width + 1
    return (np.minimum(to_right[:count], from_left[width - 1 : width - 1 + count]) & np.uint64(0xFFFFFFFF)).astype("int64")


def find_runs(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Anchor hash, run hash, first and last-plus-one window start of each run of a text."""
    data = np.frombuffer(text, "uint8")
    if len(data) < WINDOW:
        return (np.zeros(0, "int64"),) * 4
    stretch = Stretches(data)
    at = np.arange(len(data) - ANCHOR + 1)
    hashes = stretch(at, at + ANCHOR)
    anchors = sliding_argmin(hashes, WINDOW - ANCHOR + 1)
    start = np.flatnonzero(np.r_[True, anchors[1:] != anchors[:-1]])
    stop = np.r_[start[1:], len(anchors)]
    anchor = anchors[start]
    run = mixed(stretch(start, stop - 1 + WINDOW) + (anchor - start).astype("uint64") * np.uint64(BASE))
    return hashes[anchor].view("int64"), run.view("int64"), start, stop


def repeated_windows(texts: list[bytes]) -> list[np.ndarray]:
    """For each text, which of its windows also start anywhere else in these texts.

    Ranks of ever longer prefixes give the suffix order up to the window length.
    """
    data = np.frombuffer(b"".join(texts) + bytes(2 * WINDOW), "uint8").astype("uint64")
    rank = np.zeros(len(data) - 7, "uint64")
    for i in range(8):
        rank = (rank << np.uint64(8)) | data[i : i + len(rank)]
    length = 8
    while True:
        rank = np.unique(rank, return_inverse=True)[1].astype("uint64")
        if 2 * length > WINDOW:
            break
        rank = rank[:-length] * np.uint64(len(rank)) + rank[length:]
        length *= 2
    ends = np.cumsum([len(t) for t in texts])
    starts = np.concatenate([np.arange(e - len(t), e - WINDOW + 1) for t, e in zip(texts, ends, strict=True)])
    whole = rank[starts] * np.uint64(len(rank)) + rank[starts + WINDOW - length]
    order = np.argsort(whole, kind="stable")
    same = whole[order][1:] == whole[order][:-1]
    found = np.zeros(len(starts), bool)
    found[order[1:]] |= same  # an earlier match
    found[order[:-1]] |= same  # a later match
    return np.split(found, np.cumsum([len(t) - WINDOW + 1 for t in texts])[:-1])


def spans_of(flags: np.ndarray, offset: int) -> list[tuple[int, int]]:
    """Stretches of set flags as (first, last plus one), moved by ``offset``."""
    edges = np.flatnonzero(np.diff(np.r_[False, flags, False].astype("int8"))) + offset
    return list(zip(edges[::2].tolist(), edges[1::2].tolist(), strict=True))


def cut(text: bytes, starts: list[tuple[int, int]]) -> tuple[int, int, int, str]:
    """Size, removed bytes, removed spans and digest of the rest, once the windows starting in the ranges are gone."""
    kept, removed, spans, end = hashlib.sha256(), 0, 0, 0
    for first, stop in sorted(starts):
        stop += WINDOW - 1
        if first > end or not spans:
            kept.update(text[end:first])
            spans += 1
            removed += stop - first
            end = stop
        elif stop > end:
            removed += stop - end
            end = stop
    kept.update(text[end:])
    return len(text), removed, spans, kept.hexdigest()


CUT = "n_bytes long, n_removed long, n_spans long, kept_sha256 string"


def remove_repeated_passages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """What is left of each text without the passages that occur anywhere else too.

    Returns doc_id, n_bytes, n_removed, n_spans and kept_sha256 (of the remaining
    bytes). All copies go, the first one included. Null is the empty text; texts
    shorter than a passage stay whole; rows with equal texts lose them entirely;
    an empty table gives no rows.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text")).withColumn(
        "key", F.unhex(F.md5("text"))
    )

    @F.pandas_udf(f"array<{RUN}>")
    def runs_of(texts: pd.Series) -> pd.Series:
        fields = ("anchor", "run", "start", "stop")
        return pd.Series([
            [dict(zip(fields, row, strict=True)) for row in zip(*(x.tolist() for x in find_runs(t.encode("utf-8", "replace"))), strict=True)]
            for t in texts
        ])

    runs = stored(rows.select("doc_id", "key", F.explode(runs_of("text")).alias("r")).select("doc_id", "key", "r.*"))
    kinds = runs.groupBy("anchor", "run").agg(
        F.count("*").alias("n"), F.min(F.struct("key", "doc_id", "start", "stop")).alias("at")
    )
    anchors = runs.groupBy("anchor").agg(F.count("*").alias("uses")).where("uses > 1")
    shared = stored(kinds.join(anchors, "anchor").drop("uses"))
    variants = shared.groupBy("anchor").agg(F.count("*").alias("variants")).where("variants > 1")

    whole = (
        runs.join(shared.where("n > 1").select("anchor", "run"), ["anchor", "run"])
        .groupBy("key").agg(F.collect_set(F.struct("start", "stop")).alias("whole"))
    )
    differing = shared.join(variants, "anchor").select("anchor", "variants", "n", "at.*").groupBy("key").agg(
        F.collect_list(F.struct("anchor", "variants", "n", "doc_id", "start", "stop")).alias("differing")
    )
    known = whole.join(differing, "key", "full")

    @F.pandas_udf(f"{CUT}, open boolean")
    def cut_whole(texts: pd.Series, whole: pd.Series, differing: pd.Series) -> pd.DataFrame:
        out = []
        for value, ranges, runs in zip(texts, whole, differing, strict=True):
            found = cut(value.encode("utf-8", "replace"), [(r["start"], r["stop"]) for r in ranges] if ranges is not None else [])
            out.append((*found, runs is not None and any(r["n"] == 1 for r in runs)))
        return pd.DataFrame(out, columns=["n_bytes", "n_removed", "n_spans", "kept_sha256", "open"])

    @F.pandas_udf("array<struct<anchor:bigint,variants:bigint,n:bigint,start:int,content:binary>>")
    def contents(texts: pd.Series, ids: pd.Series, differing: pd.Series) -> pd.Series:
        out = []
        for value, row_id, runs in zip(texts, ids, differing, strict=True):
            data = value.encode("utf-8", "replace") if runs is not None else b""
            out.append([
                {k: r[k] for k in ("anchor", "variants", "n", "start")} | {"content": data[r["start"] : r["stop"] - 1 + WINDOW]}
                for r in (runs if runs is not None else ())
                if str(r["doc_id"]) == str(row_id)
            ])
        return pd.Series(out)

    # Texts travel once here; only those with undecided windows are kept for the second cut.
    first = stored(
        rows.join(known, "key", "left")
        .withColumn("id_text", F.coalesce(F.col("doc_id").cast("string"), F.lit("None")))
        .withColumn("differing", F.transform("differing", lambda r: r.withField("doc_id", F.coalesce(r["doc_id"].cast("string"), F.lit("None")))))
        .select("doc_id", "key", "text", "whole", cut_whole("text", "whole", "differing").alias("c"), contents("text", "id_text", "differing").alias("contents"))
        .select("doc_id", "key", F.when(F.col("c.open"), F.col("text")).alias("text"), F.when(F.col("c.open"), F.col("whole")).alias("whole"), "c.*", "contents")
    )
    pieces = first.select("key", F.explode("contents").alias("p")).select("key", "p.*").dropDuplicates(["key", "start"])
    more = suffix_matches(pieces.where(F.col("variants") <= MAX_VARIANTS)).unionByName(
        hashed_matches(pieces.where(F.col("variants") > MAX_VARIANTS))
    )
    late = more.groupBy("key").agg(F.collect_list(F.struct("start", "stop")).alias("late"))

    @F.pandas_udf(CUT)
    def cut_all(texts: pd.Series, whole: pd.Series, late: pd.Series) -> pd.DataFrame:
        ranges = lambda x: [(r["start"], r["stop"]) for r in x] if x is not None else []
        return pd.DataFrame(
            [cut(t.encode("utf-8", "replace"), ranges(w) + ranges(m)) for t, w, m in zip(texts, whole, late, strict=True)],
            columns=["n_bytes", "n_removed", "n_spans", "kept_sha256"],
        )

    columns = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"]
    second = first.where("open").select("doc_id", "key", "text", "whole").join(late, "key", "left")
    return first.where("not open").select(*columns).unionByName(
        second.select("doc_id", cut_all("text", "whole", "late").alias("c")).select("doc_id", "c.*")
    )


def suffix_matches(pieces: DataFrame) -> DataFrame:
    """(key, start, stop): window starts of single runs that match a window of another run of the anchor."""

    def match(group: pd.DataFrame) -> pd.DataFrame:
        found = repeated_windows(list(group["content"]))
        rows = [
            (key, *span)
            for key, start, n, flags in zip(group["key"], group["start"], group["n"], found, strict=True)
            if n == 1
            for span in spans_of(flags, start)
        ]
        return pd.DataFrame(rows, columns=["key", "start", "stop"]).astype({"start": "int32", "stop": "int32"})

    size = pieces.agg(F.sum(F.length("content"))).first()[0] or 0
    share = F.pmod(F.xxhash64("anchor"), F.lit(int(size // SORTED_BYTES) + 1))
    return pieces.groupBy(share.alias("share")).applyInPandas(match, "key binary, start int, stop int")


def hashed_matches(pieces: DataFrame) -> DataFrame:
    """The same for anchors with very many differing runs: every window's hash is counted, so no task holds them all."""

    @F.pandas_udf("array<struct<low:bigint,high:bigint>>")
    def window_hashes(contents: pd.Series) -> pd.Series:
        out = []
        for content in contents:
            stretch = Stretches(np.frombuffer(content, "uint8"))
            at = np.arange(len(content) - WINDOW + 1)
            half = at + WINDOW // 2
            pairs = zip(stretch(at, half).view("int64").tolist(), stretch(half, at + WINDOW).view("int64").tolist(), strict=True)
            out.append([{"low": a, "high": b} for a, b in pairs])
        return pd.Series(out)

    windows = pieces.select("key", "start", "n", F.posexplode(window_hashes("content")).alias("at", "h")).select(
        "key", "n", (F.col("start") + F.col("at")).alias("start"), "h.*"
    )
    repeated = windows.groupBy("low", "high").agg(F.count("*").alias("uses")).where("uses > 1")
    return windows.where("n = 1").join(repeated, ["low", "high"]).select("key", "start", (F.col("start") + 1).alias("stop"))


def passages_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the 400-byte passages that occur more than once."""
    return remove_repeated_passages(read_table(spark, data_dir, "documents").select("doc_id", "text"))
