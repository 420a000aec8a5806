"""Judging urls by host and path rules with a cascade of Bloom filters.

A rule covers a host with all its subdomains, and the paths that start with the
rule's path. Written as one string (``example.org/es/``), a rule is a key, and a
url has one candidate key for every host suffix and every rule path length. A
single Bloom filter over the rules would sometimes say yes to a key that is no
rule. The cascade removes those errors for all keys that occur in the corpus:
level 1 encodes the rules, level 2 the corpus keys that level 1 takes for rules
by mistake, level 3 the rules that level 2 takes for such mistakes, and so on
until a level makes no mistake. Membership is then exact for every corpus key,
and the pages are judged in one pass without a join or a shuffle.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from hammerprice.llm.common import read_corpus
from hammerprice.session import work_root

# Host, path and verdict of each rule.
DEFAULT_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]
# Verdict on urls that no rule fits: only listed addresses are blocked.
UNLISTED = "allow"

BITS_PER_KEY = 12
HASHES = 4
MAX_LEVELS = 40

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: str) -> Column:
    """Host between the first ``://`` and ``/``, ``?``, ``#`` or the end, A-Z in lower case; else empty."""
    host = F.regexp_extract(_after_scheme(url), r"^([^/?#]*)", 1)
    return F.coalesce(F.translate(host, _UPPER, _LOWER), F.lit(""))


def url_path(url: str) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1), F.lit(""))


def _after_scheme(url: str) -> Column:
    at = F.instr(F.col(url), "://")
    return F.when(at > 0, F.substr(F.col(url), at + 3))


def rule_keys(host: Column, path: Column, path_lengths: list[int]) -> Column:
    """Every rule that could fit this host and path: host suffixes times path prefixes of the given lengths."""
    labels = F.split(host, r"\.")
    suffixes = F.transform(
        F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), ".")
    )
    prefixes = F.transform(
        F.filter(F.array(*[F.lit(n) for n in path_lengths]), lambda n: n <= F.char_length(path)),
        lambda n: F.substr(path, F.lit(1), n),
    )
    return F.flatten(F.transform(suffixes, lambda s: F.transform(prefixes, lambda p: F.concat(s, p))))


def _bit(key: Column, seed: Column, n_bits: int) -> Column:
    return F.pmod(F.xxhash64(key, seed), F.lit(n_bits).cast("long"))


class FilterCascade:
    """Bloom filters that together tell listed keys from all other keys of a known universe."""

    def __init__(self, listed: DataFrame, universe: DataFrame):
        """``listed`` and ``universe`` have one string column, ``key``.

        Null keys are left out and repeated keys count once. Each level is an
        array of 64-bit words, BITS_PER_KEY bits for each key that it encodes,
        and becomes a constant of the judging plan: meant for rule lists of up
        to about a million entries. The universe may have any size.
        """
        work_root(listed.sparkSession)
        self.levels: list[list[int]] = []
        inside = listed.where("key is not null").distinct().checkpoint()
        outside = universe.where("key is not null").distinct().join(inside, "key", "left_anti")
        while inside.take(1) and len(self.levels) < MAX_LEVELS:
            self.levels.append(self._encode(inside, seed=len(self.levels)))
            mistaken = outside.where(self._in_level(F.col("key"), len(self.levels) - 1)).checkpoint()
            inside, outside = mistaken, inside
        if inside.take(1):
            raise RuntimeError(f"the filter cascade did not become exact within {MAX_LEVELS} levels")

    @staticmethod
    def _encode(keys: DataFrame, seed: int) -> list[int]:
        n_words = max(1, math.ceil(keys.count() * BITS_PER_KEY / 64))
        seeds = F.array(*[F.lit(seed * HASHES + i) for i in range(HASHES)])
        bits = keys.select(F.explode(F.transform(seeds, lambda s: _bit(F.col("key"), s, 64 * n_words))).alias("bit"))
        words = bits.groupBy(F.floor(F.col("bit") / 64).alias("word")).agg(
            F.bit_or(F.expr("shiftleft(1L, cast(bit % 64 as int))")).alias("bits")
        )
        filled = {r["word"]: r["bits"] for r in words.collect()}  # BITS_PER_KEY bits for each key encoded
        return [filled.get(i, 0) for i in range(n_words)]

    def _in_level(self, key: Column, number: int) -> Column:
        words = F.array(*[F.lit(w).cast("long") for w in self.levels[number]])
        found = F.lit(True)
        for i in range(HASHES):
            bit = _bit(key, F.lit(number * HASHES + i), 64 * len(self.levels[number]))
            word = F.get(words, F.floor(bit / 64).cast("int"))
            found = found & (F.call_function("getbit", word, (bit % 64).cast("int")) == 1)
        return found

    def contains(self, key: Column) -> Column:
        """True for listed keys, false for every other key of the universe."""
        # A key's level of rejection decides: rejected by an odd level, it is unlisted; by an even one, listed.
        verdict = F.lit(len(self.levels) % 2 == 1)
        for number in reversed(range(len(self.levels))):
            verdict = F.when(self._in_level(key, number), verdict).otherwise(F.lit(number % 2 == 1))
        return verdict


def judge_urls(pages: DataFrame, rules: list[tuple[str, str, str]], url: str = "url", unlisted: str = UNLISTED) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to each row of ``pages``.

    ``rules`` are (host, path, verdict) with the verdicts allow or block. The
    longest fitting rule decides; where none fits, ``rule`` is null and the
    verdict is ``unlisted``. Null urls and texts without ``://`` have an empty
    host and path. Rows repeat as they do in ``pages``; columns of the same
    names are replaced.
    """
    spark = pages.sparkSession
    judged = pages.withColumns({"host": url_host(url), "path": url_path(url)})
    if not rules:
        return judged.withColumns({"rule": F.lit(None).cast("string"), "verdict": F.lit(unlisted)})
    lengths = sorted({len(path) for _, path, _ in rules})
    keys = rule_keys(F.col("host"), F.col("path"), lengths)
    universe = judged.select("host", "path").distinct().select(F.explode(keys).alias("key"))
    schema = StructType([StructField("key", StringType()), StructField("verdict", StringType())])
    listed = spark.createDataFrame([(host + path, verdict) for host, path, verdict in rules], schema)
    every_rule = FilterCascade(listed.select("key"), universe)
    blocking = FilterCascade(listed.where("verdict = 'block'").select("key"), listed.select("key"))
    fitting = F.filter(keys, every_rule.contains)
    longest = F.array_sort(F.transform(fitting, lambda k: F.struct((-F.char_length(k)).alias("n"), k.alias("key"))))
    return judged.withColumn("rule", F.get(longest, F.lit(0))["key"]).withColumn(
        "verdict",
        F.when(F.col("rule").isNull(), F.lit(unlisted))
        .when(blocking.contains(F.col("rule")), F.lit("block"))
        .otherwise(F.lit("allow")),
    )


def judged_pages(spark: SparkSession, root: str) -> DataFrame:
    """Which web pages may be used? Each page's host, path, deciding rule and verdict."""
    pages = read_corpus(spark, root, "pages").select("page_id", "url")
    return judge_urls(pages, DEFAULT_RULES).select("page_id", "host", "path", "rule", "verdict")
