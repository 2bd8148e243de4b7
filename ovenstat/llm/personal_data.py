"""Personal data in texts: patterns propose spans, boosted trees choose among the doubtful ones.

Strict patterns with checks (number ranges, the Luhn sum) find e-mail addresses,
IP addresses, card and phone numbers. Looser patterns propose more spans. The
trees learn to tell confirmed spans, also rewritten into loose forms, from
refused ones, and loose spans that score like confirmed ones are added. All of
it runs as Spark SQL expressions inside each row; the fitted trees become such
an expression too.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable
from functools import reduce

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ovenstat.llm.tables import read_table, stored

# Possessive quantifiers and look-behinds keep the search linear on long runs of letters or digits.
STRICT = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
LOOSE = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++ ?(?:@|\(at\)|\[at\]) ?[A-Za-z0-9-]++ ?(?:\.|\(dot\)|\[dot\]) ?[A-Za-z]{2,}+(?:(?:\.| ?\(dot\) ?| ?\[dot\] ?)[A-Za-z0-9-]++)*+",
    "phone": r"(?<![A-Za-z0-9])[(]?[0-9]{2,4}[)]?(?:[ ./-][0-9]{2,4}){2,4}(?![A-Za-z0-9])",
}
# Loose matches that read as something else: the end of a sentence, and a date.
OTHERWISE = {
    "email": r"[^ ]\. ",
    "phone": r"^(?:(?:19|20)[0-9]{2}([./-])[01]?[0-9]\1[0-3]?[0-9]|[0-3]?[0-9]([./-])[0-3]?[0-9]\2(?:19|20)[0-9]{2})(?![0-9])",
}
# How confirmed spans are rewritten into forms that only the loose patterns find.
REWRITTEN = {
    "email": [[("@", " (at) ")], [("@", " (at) "), (r"\.([^.]*)$", " (dot) $1")]],
    "phone": [[(r"^\+[0-9]+[^0-9(]*", "")], [(r"^\+[0-9]+[^0-9]*", "0"), ("[^0-9]+", " ")]],
}
CONTEXT = 24
BLOCK = 1000  # code points
# What stands before a number that belongs to an earlier one.
GOES_ON = r"(?:^|[0-9])[ ()./+-]*$"
HINTS = r"(?i)\b(?:mail|phone|tel|call|mobile|fax|card|contact|kontakt|correo)"
# Added spans are more likely than not, or score as high as all but this share of the confirmed ones in some loose form.
MISSED_SHARE = 0.05
BINS = 32
ALL_EXAMPLES = 10_000


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Each value combined with all before it, such as running totals.

    Every round doubles the reach of each place, so long arrays take few passes
    and none is copied once per element.
    """

    def double(reached: Column, power: Column) -> Column:
        back = F.pow(F.lit(2), power).cast("int")
        return F.transform(reached, lambda value, i: F.when(i >= back, combine(F.get(reached, i - back), value)).otherwise(value))

    rounds = F.ceil(F.log2(F.size(values))).cast("int")
    return F.when(F.size(values) > 1, F.aggregate(F.sequence(F.lit(0), rounds - 1), values, double)).otherwise(values)


def spans(text: str, pattern: str) -> Column:
    """Leftmost non-overlapping matches as (start, stop, value, before), in code points."""
    quoted = F.lit(pattern)
    gaps, matches = F.split(text, pattern), F.regexp_extract_all(F.col(text), quoted, F.lit(0))
    empty = F.array().cast("array<struct<start:int,stop:int,value:string,before:string>>")
    pairs = F.arrays_zip(F.slice(gaps, 1, F.size(matches)).alias("gap"), matches.alias("value"))
    stops = lambda found: running(F.transform(found, lambda p: F.length(p["gap"]) + F.length(p["value"])), lambda a, b: a + b)
    place = lambda p, stop: F.struct(
        (stop - F.length(p["value"])).alias("start"), stop.alias("stop"), p["value"].alias("value"), F.right(p["gap"], F.lit(CONTEXT)).alias("before")
    )
    # One element, so that the matches are looked for once and then used twice.
    found = F.flatten(F.transform(F.array(pairs), lambda found: F.zip_with(found, stops(found), place)))
    return F.when(F.regexp_like(text, quoted), found).otherwise(empty)


def apart(some: Column, others: Column) -> Column:
    """The spans of ``some`` that overlap none of ``others``, in order."""
    mark = lambda spans, other: F.transform(spans, lambda s: F.struct(s["start"].alias("start"), F.lit(other).alias("other"), s["stop"].alias("stop"), s.alias("span")))

    def clear(line: Column) -> Column:
        # The furthest end of the others so far, and the nearest start of those to come.
        ends = running(F.transform(line, lambda s: F.when(s["other"], s["stop"]).otherwise(-1)), F.greatest)
        starts = F.reverse(running(F.transform(F.reverse(line), lambda s: F.when(s["other"], s["start"]).otherwise(2**31 - 1)), F.least))
        around = F.arrays_zip(line.alias("s"), ends.alias("end"), starts.alias("next"))
        free = F.filter(around, lambda a: ~a["s"]["other"] & (a["end"] <= a["s"]["start"]) & (a["next"] >= a["s"]["stop"]))
        return F.transform(free, lambda a: a["s"]["span"])

    line = F.array_sort(F.concat(mark(some, False), mark(others, True)))
    return F.when((F.size(some) > 0) & (F.size(others) > 0), F.flatten(F.transform(F.array(line), clear))).otherwise(some)


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(value: Column) -> Column:
    """Whether the digits, every second one from the right doubled, add up to a multiple of ten."""
    number = F.transform(F.split(F.reverse(digits(value)), ""), lambda d: F.coalesce(d.try_cast("int"), F.lit(0)))
    doubled = F.transform(number, lambda d, i: F.when(i % 2 == 1, d * 2 - F.when(d > 4, 9).otherwise(0)).otherwise(d))
    return F.aggregate(doubled, F.lit(0), lambda total, d: total + d) % 10 == 0


CHECKS = {
    "email": lambda value: F.lit(True),
    "ip": lambda value: value.rlike(r"^0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])){3}$"),
    "card": lambda value: F.length(digits(value)).between(13, 19) & passes_luhn(value),
    "phone": lambda value: F.length(digits(value)).between(9, 15),
}


def features(span: Column) -> Column:
    """Format and context of a candidate, without the checks' own answers."""
    value, before = span["value"], span["before"]
    count = lambda pattern: F.length(value) - F.length(F.regexp_replace(value, pattern, ""))
    return F.array(*(c.cast("double") for c in (
        F.length(value), count("[0-9]"), count("[A-Za-z]"), count(r"\."), count("[ -]"), count(r"[()+]"), count("@"),
        F.length(F.regexp_extract(value, r"([0-9]*)$", 1)),
        before.rlike(r"[A-Za-z0-9]$").cast("int"), before.rlike(r"[:=#]\s*$").cast("int"), before.rlike(HINTS).cast("int"),
    )))


def tree_expression(lines: list[str], values: Column) -> Column:
    """One fitted regression tree, from its printed rules."""
    line = lines.pop(0).strip()
    if line.startswith("Predict:"):
        return F.lit(float(line.split(":")[1]))
    feature, limit = re.fullmatch(r"If \(feature (\d+) <= (\S+)\)", line).groups()
    low = tree_expression(lines, values)
    lines.pop(0)
    return F.when(values[int(feature)] <= float(limit), low).otherwise(tree_expression(lines, values))


def examples(spans: Column, label: float, form: str = "") -> Column:
    return F.transform(spans, lambda s: F.struct(features(s).alias("x"), F.lit(label).alias("label"), F.lit(form).alias("form")))


def rewritten_examples(kind: str, number: int) -> Column:
    """Confirmed spans of a kind in one of its loose forms, where the loose pattern finds the result."""

    def rewrite(span: Column) -> Column:
        value = reduce(lambda text, step: F.regexp_replace(text, *step), REWRITTEN[kind][number], span["value"])
        return span.withField("value", value)

    known = F.transform(F.filter("_strict", lambda s: s["kind"] == kind), rewrite)
    return examples(F.filter(known, lambda s: s["value"].rlike(f"^(?:{LOOSE[kind]})$")), 1.0, f"{kind} {number}")


def fit_trees(found: DataFrame):
    """A column function scoring feature arrays, and the least score of an added span by kind; None without both kinds of example.

    Loose spans are no examples: whether they are personal data is the question.
    A kind that has no confirmed span in a loose form has no least score.
    """
    rewritten = [rewritten_examples(kind, i) for kind, forms in REWRITTEN.items() for i in range(len(forms))]
    # A refused number that a loose pattern finds, or that goes on from an earlier one, may be personal data after all.
    refused = F.filter("_refused", lambda s: ~s["value"].rlike(LOOSE["phone"]) & ~s["before"].rlike(GOES_ON))
    every = F.concat(examples(F.col("_strict"), 1.0), *rewritten, examples(refused, 0.0))
    # Many spans look alike, so every distinct example is kept once with its number.
    rows = stored(found.select(F.explode(every).alias("c")).groupBy("c.x", "c.label", "c.form").agg(F.count("*").cast("double").alias("n")))
    sizes = [row["count"] for row in rows.groupBy("label").count().collect()]
    if len(sizes) < 2:
        return None
    # Beyond ALL_EXAMPLES and the square of the bins, the trees would look for their limits in a sample only.
    bins = BINS if sum(sizes) <= ALL_EXAMPLES else max(BINS, math.isqrt(sum(sizes)) + 1)
    fit_on = rows.select("label", "form", "n", array_to_vector("x").alias("features"))
    model = GBTClassifier(maxIter=10, maxDepth=3, maxBins=bins, seed=1, weightCol="n").fit(fit_on)
    scores = model.transform(fit_on.where("form != ''")).groupBy("form", vector_to_array("probability")[1].alias("p")).agg(F.sum("n").alias("n"))
    form = Window.partitionBy("form")
    reached = scores.withColumn("reached", F.sum("n").over(form.orderBy("p")) >= MISSED_SHARE * F.sum("n").over(form)).where("reached")
    limits: dict[str, float] = {}
    for form, least in reached.groupBy("form").agg(F.min("p")).collect():
        kind = form.split()[0]
        limits[kind] = min(least, limits.get(kind, 0.5))
    trees = [(tree.toDebugString.split("\n")[1:], weight) for tree, weight in zip(model.trees, model.treeWeights, strict=True)]

    def score(values: Column) -> Column:
        total = sum((tree_expression(list(lines), values) * weight for lines, weight in trees), F.lit(0.0))
        return 1 / (1 + F.exp(-2 * total))

    return score, limits


def personal_data_spans(docs: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``docs`` (or its columns ``keep``) with array columns ``base`` and ``added`` of (kind, start, stop) spans, ends exclusive.

    Null and empty texts have none. Added spans never overlap base ones. Other
    columns pass through, but for ones named base or added, which are replaced;
    names starting with an underscore are reserved.
    """
    kept = [name for name in (docs.columns if keep is None else keep) if name not in ("base", "added")]
    whole = docs.withColumn("_text", F.coalesce(F.col(text), F.lit("")))
    kinds = {kind: spans("_text", pattern) for kind, pattern in STRICT.items()}
    found = whole.withColumns({f"_{kind}": column for kind, column in kinds.items()} | {f"_loose_{k}": spans("_text", p) for k, p in LOOSE.items()})
    named = lambda kind, column: F.transform(column, lambda s: s.withField("kind", F.lit(kind)))
    passing = lambda kind: F.filter(f"_{kind}", lambda s: CHECKS[kind](s["value"]))
    failing = lambda kind: F.filter(f"_{kind}", lambda s: ~CHECKS[kind](s["value"]))
    reads_otherwise = lambda s: reduce(lambda a, k: a | ((s["kind"] == k) & s["value"].rlike(OTHERWISE[k])), OTHERWISE, F.lit(False))
    checked = stored(found.select(
        *kept,
        F.concat(*(named(k, passing(k)) for k in STRICT)).alias("_strict"),
        F.concat(*(named(k, failing(k)) for k in STRICT)).alias("_refused"),
        F.concat(*(named(k, F.col(f"_loose_{k}")) for k in LOOSE)).alias("_loose"),
    ).withColumn("_loose", apart(F.filter("_loose", lambda s: ~reads_otherwise(s)), F.col("_strict"))))
    trees = fit_trees(checked.select("_strict", "_refused", "_loose").where("size(_strict) + size(_refused) + size(_loose) > 0"))
    short = lambda column: F.transform(column, lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["stop"].alias("stop")))
    added = F.col("_loose")
    if trees:
        score, limits = trees
        least = lambda s: reduce(lambda c, k: F.when(s["kind"] == k, limits[k]).otherwise(c), limits, F.lit(0.0))
        scored = F.transform("_loose", lambda s: s.withField("x", features(s)))
        added = F.filter(scored, lambda s: score(s["x"]) >= least(s))
    return checked.select(*kept, short("_strict").alias("base"), short(added).alias("added"))


def redacted(text: str, found: Column) -> Column:
    """The text with each span replaced by its kind in brackets; overlapping spans merge."""

    def replace(blocks: Column) -> Column:
        # Looking up a place in a long text takes as long as the text before it, so pieces are cut out of blocks.
        def cut(start: Column, length: Column) -> Column:
            within = start % BLOCK
            count = F.floor((within + length) / BLOCK).cast("int") + 1
            return F.array_join(F.slice(blocks, F.floor(start / BLOCK).cast("int") + 1, count), "").substr(within + 1, length)

        def piece(span: Column, stop: Column) -> Column:
            gap = cut(stop, span["start"] - stop)
            return F.when(span["start"] >= stop, F.concat(gap, F.lit("["), F.upper(span["kind"]), F.lit("]"))).otherwise("")

        def join(ordered: Column) -> Column:
            stops = running(F.transform(ordered, lambda s: s["stop"]), F.greatest)
            before = F.concat(F.array(F.lit(0)), F.slice(stops, 1, F.size(stops) - 1))
            last = F.element_at(stops, -1)
            return F.concat(F.array_join(F.zip_with(ordered, before, piece), ""), cut(last, F.length(text) - last))

        ordered = F.array_sort(F.transform(found, lambda s: F.struct(s["start"].alias("start"), s["stop"].alias("stop"), s["kind"].alias("kind"))))
        return F.transform(F.array(ordered), join)[0]

    blocks = F.regexp_extract_all(F.col(text), F.lit(f"(?s).{{1,{BLOCK}}}"), F.lit(0))
    return F.when(F.size(found) > 0, F.transform(F.array(blocks), replace)[0]).otherwise(F.col(text))


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """What was found in each document: counts by kind, and the places."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = personal_data_spans(docs, keep=["doc_id"])
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    listed = lambda column: F.array_join(F.transform(column, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")
    both = F.concat("base", "added")
    of_kind = lambda kind: F.array_sort(F.filter(both, lambda s: s["kind"] == kind))
    in_order = F.concat(*map(of_kind, STRICT))
    return found.select(
        "doc_id", *map(count, STRICT), F.sha2(listed(F.col("base")).cast("binary"), 256).alias("base_sha256"), listed(in_order).alias("spans")
    )
