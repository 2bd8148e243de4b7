"""Document fingerprints that tell two versions apart: invertible Bloom lookup tables.

A text is cut into paragraphs (sentences, lines, or 100 characters at most).
Each paragraph digest is added to one cell in each of three tables. Subtracting
two tables leaves only the paragraphs that differ; cells with a single one left
give it away, and taking it out frees others. If that gets stuck, both texts get
larger tables. Long texts are compared by shares of the digest range, each with
tables of its own, so that the work grows with the length only.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ovenstat.llm.tables import read_table

PARAGRAPH = r"[^.!?\n]{1,100}[.!?\n]*|[.!?\n]+"
CELLS = 8  # in each of the three tables of the stored fingerprint
LARGER = (4, 16, 128, 8192)  # cells tried in turn until the differences come out
PLACES = (1, 14, 27)  # the first of the 13 digest bits that choose the cell in each table
SHARE = 2  # digests of both texts that a share holds on average, at least
ROUNDS = 6
ID_RANGES = 1000


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def digests(text: Column) -> Column:
    """Distinct digests of a text's paragraphs. They are even: the lowest bit is kept free to mark one of two texts."""
    paragraphs = F.regexp_extract_all(text, F.lit(PARAGRAPH), F.lit(0))
    return F.array_distinct(F.transform(paragraphs, lambda p: F.xxhash64(p).bitwiseAND(-2)))


def empty_tables(cells: Column) -> Column:
    """Per cell: where it stands, how many digests it holds, their exclusive or, and that of their checksums."""
    zero = F.lit(0).cast("long")
    cell = lambda place, slot: F.struct(
        place.alias("place"), slot.alias("slot"), zero.alias("n"), zero.alias("keys"), zero.alias("checks")
    )
    table = lambda place: F.transform(F.sequence(zero, cells - 1), lambda slot: cell(place, slot))
    return F.flatten(F.transform(F.array(*map(F.lit, PLACES)), table))


def add(tables: Column, marks: Column, cells: Column) -> Column:
    """Add even digests to the tables and take odd ones (those of the other text) off."""

    def put(cell: Column, mark: Column) -> Column:
        key = mark.bitwiseAND(-2)
        return F.struct(
            cell["place"].alias("place"), cell["slot"].alias("slot"),
            (cell["n"] + 1 - mark.bitwiseAND(1) * 2).alias("n"),
            cell["keys"].bitwiseXOR(key).alias("keys"),
            cell["checks"].bitwiseXOR(F.xxhash64(key)).alias("checks"),
        )

    def fill(cell: Column, marks: Column) -> Column:
        here = lambda mark: F.call_function("shiftright", mark, cell["place"]).bitwiseAND(cells - 1) == cell["slot"]
        return F.aggregate(F.filter(marks, here), cell, put)

    return bind(marks, lambda marks: F.transform(tables, lambda cell: fill(cell, marks)))


def peel(tables: Column, cells: Column) -> Column:
    """All digests left in subtracted tables (odd ones are the other text's), or null if the tables are too small to tell."""

    def round_(state: Column, _: Column) -> Column:
        single = F.filter(state["tables"], lambda c: (F.abs(c["n"]) == 1) & (F.xxhash64(c["keys"]) == c["checks"]))
        found = F.array_distinct(F.transform(single, lambda c: c["keys"] + F.when(c["n"] < 0, 1).otherwise(0)))
        take = lambda marks: F.when(F.size(marks) == 0, state).otherwise(F.struct(
            add(state["tables"], F.transform(marks, lambda m: m.bitwiseXOR(1)), cells).alias("tables"),
            F.concat(state["found"], marks).alias("found"),
        ))
        return bind(found, take)

    start = F.struct(tables.alias("tables"), F.array().cast("array<bigint>").alias("found"))
    done = lambda state: F.forall(state["tables"], lambda c: (c["n"] == 0) & (c["keys"] == 0))
    return F.aggregate(
        F.sequence(F.lit(1), F.lit(ROUNDS)), start, round_, lambda state: F.when(done(state), state["found"])
    )


def differences(own: Column, other: Column) -> Column:
    """Digests that just one of two texts has; those of the other text are odd."""

    def recovered(marks: Column) -> Column:
        larger = lambda found, cells: F.coalesce(found, peel(add(empty_tables(cells), marks, cells), cells))
        sizes = F.array(*(F.lit(n).cast("long") for n in LARGER))
        # Digests that meet in all three of the largest tables' cells are looked up one by one.
        lone = F.filter(marks, lambda m: ~F.array_contains(marks, m.bitwiseXOR(1)))
        return F.coalesce(F.aggregate(sizes, F.lit(None).cast("array<bigint>"), larger), lone)

    def shared_out(marks: Column, drop: Column) -> Column:
        # In sorted order the digests of a share, which have their first bits in common, stand together.
        share = lambda i: F.call_function("shiftright", marks[i], drop)
        starts = F.filter(F.sequence(F.lit(0), F.size(marks) - 1), lambda i: (i == 0) | (share(i) != share(F.greatest(i - 1, F.lit(0)))))
        end = lambda starts, i: F.coalesce(F.get(starts, i + 1), F.size(marks)) - 1
        # Not slice(), which copies the whole array each time.
        cut = lambda starts: F.transform(
            starts, lambda at, i: F.transform(F.sequence(at, end(starts, i)), lambda j: marks[j])
        )
        return F.flatten(F.transform(bind(starts, cut), recovered))

    marks = F.sort_array(F.concat(own, F.transform(other, lambda m: m + 1)))
    bits = lambda marks: F.least(F.floor(F.log2(F.size(marks) / SHARE + 1)), F.lit(24)).cast("int")
    split = lambda marks: bind(63 - bits(marks), lambda drop: shared_out(marks, drop))
    return bind(marks, lambda marks: F.when(F.size(marks) == 0, marks).otherwise(split(marks)))


def likeness(own: Column, other: Column) -> Column:
    """Shared paragraphs as a share of all, from what the subtracted sketches give back; two empty texts are alike."""
    total = F.size(own) + F.size(other)
    share = lambda differ: F.when(total == 0, 1.0).otherwise((total - differ) / (total + differ))
    return bind(F.size(differences(own, other)), share)


def fingerprint(marks: Column) -> Column:
    """The sketch of fixed size in hexadecimal."""
    cells = F.lit(CELLS).cast("long")
    number = lambda value, digits: F.lpad(F.hex(value), digits, "0")
    shown = lambda c: F.concat(number(c["n"], 8), number(c["keys"], 16), number(c["checks"], 16))
    return F.array_join(F.transform(add(empty_tables(cells), marks, cells), shown), "")


def with_next(rows: DataFrame) -> DataFrame:
    """Add next_text: the text of the next row by id and text, the first one after the last.

    Ids are split at their quantiles and missing ids by text, so that each
    ordering sees one range. The first row of each range also visits the range before.
    """
    bounds = rows.select(F.percentile_approx("doc_id", F.lit([i / ID_RANGES for i in range(1, ID_RANGES)]), 10_000)).first()[0]
    lowest = F.array(*(F.lit(b) for b in sorted(set(bounds or [])))).cast("array<bigint>")
    known = F.size(F.filter(lowest, lambda b: b <= F.col("doc_id")))
    placed = rows.withColumn("mark", F.xxhash64("text")).withColumn(
        "range", F.when(F.col("doc_id").isNull(), F.shiftright("mark", 56) + ID_RANGES + 128).otherwise(known)
    )
    first = placed.groupBy("range").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "mark")).alias("first"))
    everything = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before = F.coalesce(F.lag("range").over(Window.orderBy("range")), F.last("range").over(everything))
    visits = first.select("range", "first.doc_id", "first.mark", before.alias("before"))
    same = placed["doc_id"].eqNullSafe(visits["doc_id"]) & (placed["mark"] == visits["mark"]) & (placed["range"] == visits["range"])
    visitors = placed.join(F.broadcast(visits), same).select(placed["doc_id"], "text", placed["mark"], F.col("before").alias("range"))
    order = Window.partitionBy("range").orderBy("visitor", F.col("doc_id").asc_nulls_last(), "mark")
    both = placed.withColumn("visitor", F.lit(False)).unionByName(visitors.withColumn("visitor", F.lit(True)))
    return both.withColumn("next_text", F.lead("text").over(order)).where(~F.col("visitor")).select("doc_id", "text", "next_text")


def compare_with_edits(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprint each text and an edited version, whose second half is the start of the next text by id.

    Returns doc_id, n_chars, edited_sha256, both fingerprints, and the likeness
    (0 to 1) to the edited and to the next text. Null is the empty text, which is
    like only other empty ones. Rows that share an id, repeated ones included,
    follow each other in the order of a hash of their texts; rows without an id
    come last. Ids must be integers.
    """
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    edited = F.concat(F.expr("left(text, length(text) - length(text) div 2)"), F.expr("left(next_text, length(text) div 2)"))
    versions = with_next(rows).withColumn("edited", edited)
    marked = versions.select(
        "doc_id", F.length("text").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
        digests(F.col("text")).alias("own"), digests(F.col("edited")).alias("changed"), digests(F.col("next_text")).alias("after"),
    )
    return marked.select(
        "doc_id", "n_chars", "edited_sha256",
        fingerprint(F.col("own")).alias("fingerprint"), fingerprint(F.col("changed")).alias("edited_fingerprint"),
        likeness(F.col("own"), F.col("changed")).alias("near_edited"), likeness(F.col("own"), F.col("after")).alias("near_next"),
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document and its edited version."""
    return compare_with_edits(read_table(spark, data_dir, "documents").select("doc_id", "text"))
