"""Secrets in texts: known forms, and strings too random to be words.

Known forms are patterns: a value assigned to a telling name, an access key id, a
long hexadecimal number. Other secrets give themselves away by their entropy. For each
class of characters, runs of them are candidates. A window slides along a candidate
while the count of each character in it is kept, so a step changes two counts and the
entropy follows from the change. The reported span reaches from the first window that is random enough
to the end of the last. Plain words and numbers, uuids and placeholders are on an allow-list, which
holds for candidates only: known forms are always reported.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hammerprice.llm.common import read_corpus


@dataclass(frozen=True)
class KnownForm:
    """Matches of ``pattern`` whose ``group`` has at least ``least`` characters."""

    name: str
    pattern: str
    group: int
    least: int


@dataclass(frozen=True)
class CharacterClass:
    """Runs of ``characters`` that hold ``window`` of them with at least ``bits`` of entropy a character."""

    name: str
    characters: str
    window: int
    bits: float


_DIGITS, _UPPER = "0123456789", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
KNOWN_FORMS = [
    KnownForm("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    KnownForm("access", "AKIA[A-Z0-9]{14,}", 0, 18),
    KnownForm("hex", "[0-9a-f]{16,}", 0, 16),
]
CHARACTER_CLASSES = [
    CharacterClass("random_hex", _DIGITS + "ABCDEFabcdef", 20, 2.9),
    CharacterClass("random_base64", _DIGITS + _UPPER + _UPPER.lower() + "+/_-", 20, 3.7),
]
ALLOWED = "|".join(
    [
        "[A-Z]?[a-z]+([-_/][A-Z]?[a-z]+)*", "[A-Z]+([-_/][A-Z]+)*", "[0-9_/+-]+",  # words, also joined ones, and numbers
        "[0-9A-Fa-f]{8}(-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}",  # uuids
        ".*(?i:example|sample|dummy|placeholder|your[-_]).*",
    ]
)
_MICRO = 1_000_000  # entropies are summed in whole millionths of a bit, so that no rounding builds up


def _let(value: Column, body) -> Column:
    """``body`` of a value that is worked out once."""
    return F.transform(F.array(value), body)[0]


def random_part(candidate: Column, kind: CharacterClass) -> Column:
    """``first, last``: the first and last start of a random enough window in a string of the class; null without one."""
    n = kind.window
    terms = [round(c * math.log2(c) * _MICRO) if c else 0 for c in range(n + 1)]
    most = round((math.log2(n) - kind.bits) * n * _MICRO)  # sum of c * log2(c) over the counts c, at the least entropy
    table = F.array(*[F.lit(t).cast("long") for t in terms])
    none = F.array_repeat(F.lit(0), len(kind.characters))
    zero = F.struct(none.alias("counts"), F.lit(0).cast("long").alias("total"), F.lit(None).cast("int").alias("first"), F.lit(None).cast("int").alias("last"))

    def slide(codes: Column) -> Column:
        def step(s: Column, i: Column) -> Column:
            new, old = F.get(codes, i), F.get(codes, i - n)
            left = F.when(i >= n, F.get(s["counts"], old)).otherwise(0)  # how many of the leaving character there were
            dropped = F.when(i >= n, F.get(table, left - 1) - F.get(table, left)).otherwise(0)
            here = F.get(s["counts"], new) - F.when(new == old, 1).otherwise(0)
            total = s["total"] + dropped + F.get(table, here + 1) - F.get(table, here)
            counts = F.transform(s["counts"], lambda c, at: c + F.when(at == new, 1).otherwise(0) - F.when(at == old, 1).otherwise(0))

            def moved(t: Column) -> Column:
                random = (i >= n - 1) & (t <= most)
                start = i - (n - 1)
                return F.struct(
                    counts.alias("counts"), t.alias("total"), F.when(random, F.coalesce(s["first"], start)).otherwise(s["first"]).alias("first"),
                    F.when(random, start).otherwise(s["last"]).alias("last"),
                )

            return _let(total, moved)

        return F.aggregate(F.sequence(F.lit(0), F.size(codes) - 1), zero, step, lambda s: F.struct(s["first"], s["last"]))

    codes = F.transform(F.split(candidate, ""), lambda c: F.instr(F.lit(kind.characters), c) - 1)
    return _let(codes, slide)


def _hits(text: str, number: int, pattern: str, group: int, span) -> Column:
    """Matches in order: ``kind, i, gap`` (characters since the match before), ``size``, and ``lead, length`` of the span in it."""
    whole = F.lit(pattern)
    parts = F.arrays_zip(
        F.split(text, pattern).alias("gap"), F.regexp_extract_all(text, whole, F.lit(0)).alias("match"), F.regexp_extract_all(text, whole, F.lit(group)).alias("value")
    )

    def hit(p: Column, i: Column) -> Column:
        lead, length = span(p)
        return F.struct(
            F.lit(number).alias("kind"), i.alias("i"), F.char_length(p["gap"]).alias("gap"), F.char_length(p["match"]).alias("size"),
            lead.cast("int").alias("lead"), length.cast("int").alias("length"),
        )

    found = F.transform(F.filter(parts, lambda p: p["match"].isNotNull()), hit)
    return F.when(F.regexp_like(text, whole), found).otherwise(F.array().cast("array<struct<kind:int,i:int,gap:int,size:int,lead:int,length:int>>"))


def scan_secrets(
    docs: DataFrame, forms: list[KnownForm] = KNOWN_FORMS, classes: list[CharacterClass] = CHARACTER_CLASSES, allowed: str = ALLOWED
) -> DataFrame:
    """Spans of likely secrets in the texts of ``docs`` (``doc_id, text``), one row for each row of ``docs``.

    Returns ``doc_id`` and ``spans``, an array of ``start, kind, end`` in order: characters from 0, the end exclusive, and
    the kind's place in ``forms`` and then ``classes``. Spans of different kinds may overlap. Null and empty texts have
    none; rows with repeated or null ids are scanned each on its own; further columns are left out.
    """

    def form_span(form: KnownForm):
        return lambda p: (F.when(F.char_length(p["value"]) >= form.least, 0), F.char_length(p["match"]))

    def class_span(kind: CharacterClass):
        def span(p: Column) -> tuple[Column, Column]:
            part = F.when(~F.regexp_like(p["match"], F.lit(f"^({allowed})$")), random_part(p["match"], kind))
            return part["first"], part["last"] - part["first"] + kind.window

        return span

    rows = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", F.coalesce("text", F.lit("")).alias("text"))
    hits = [_hits("text", k, f.pattern, f.group, form_span(f)) for k, f in enumerate(forms)]
    for k, c in enumerate(classes, len(forms)):
        run = "[" + c.characters.replace("-", r"\-") + "]"
        hits.append(_hits("text", k, f"(?<!{run}){run}{{{c.window},}}", 0, class_span(c)))
    found = rows.select("row", "doc_id", F.explode_outer(F.concat(*hits)).alias("hit")).select("row", "doc_id", "hit.*").repartition("row")
    before = Window.partitionBy("row", "kind").orderBy("i").rowsBetween(Window.unboundedPreceding, 0)
    start = F.sum(F.col("gap") + F.col("size")).over(before) - F.col("size") + F.col("lead")
    placed = found.withColumn("start", start)
    span = F.when(F.col("start").isNotNull(), F.struct("start", "kind", (F.col("start") + F.col("length")).alias("end")))
    return placed.groupBy("row", "doc_id").agg(F.array_sort(F.collect_list(span)).alias("spans")).select("doc_id", "spans")


def _is(number: int):
    return lambda kind: kind == number


def scanned_documents(spark: SparkSession, root: str) -> DataFrame:
    """Which documents hold secrets, and where? Counts of the known forms, their checksum, and all spans as text."""
    names = F.array(*[F.lit(k.name) for k in [*KNOWN_FORMS, *CHARACTER_CLASSES]])
    known = F.filter("spans", lambda s: s["kind"] < len(KNOWN_FORMS))

    def written(spans) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")

    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [F.size(F.filter(kinds, _is(k))).cast("long").alias(f"n_{f.name}") for k, f in enumerate(KNOWN_FORMS)]
    found = scan_secrets(read_corpus(spark, root, "documents"))
    return found.select("doc_id", *counts, F.sha2(written(known), 256).alias("base_sha256"), written("spans").alias("spans"))
