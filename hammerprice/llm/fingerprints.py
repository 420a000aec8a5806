"""Document fingerprints from closed syncmers.

A run of ``RUN_WORDS`` words is an anchor when its smallest word, by hash, stands at
one of its ends. That depends on the run alone, so the same passage has the same
anchors in every text, wherever it stands, and anchors with their positions line up
matching passages. A fingerprint holds the ``SKETCH_SIZE`` smallest anchor
hashes of a text, from which the likeness of any two texts can be estimated
without the texts. Its size is fixed, so a passage that is short beside its texts
rarely shows in it: ``passages`` finds those from all anchors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

RUN_WORDS = 3
SKETCH_SIZE = 64
PASSAGE_GAP = 8  # words without a common anchor that end a passage; one changed word leaves fewer


def _let(value: Column, use) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def anchors(text: Column, run: int = RUN_WORDS) -> Column:
    """The closed syncmers of a text: an array of (position in words, hash).

    A text of fewer words has one anchor, its whole; null and blank texts have none.
    """
    words = F.filter(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), lambda w: w != "")

    def chosen(hashes: Column) -> Column:
        last = F.size(hashes) - run

        def edge_is_least(h: Column, i: Column) -> Column:
            inside = F.least(*[F.get(hashes, i + j) for j in range(run)])
            return (i <= last) & ((h == inside) | (F.get(hashes, i + run - 1) == inside))

        picked = F.transform(
            hashes, lambda h, i: F.when(edge_is_least(h, i), F.struct(i.alias("position"), F.xxhash64(*[F.get(hashes, i + j) for j in range(run)]).alias("hash")))
        )
        whole = F.array(F.struct(F.lit(0).alias("position"), F.xxhash64(hashes).alias("hash")))
        return F.when((last < 0) & (F.size(hashes) > 0), whole).otherwise(F.filter(picked, lambda a: a.isNotNull()))

    return _let(F.transform(words, lambda w: F.xxhash64(w)), chosen)


def smallest_anchors(found: Column, size: int = SKETCH_SIZE) -> Column:
    """The fingerprint of a text whose ``anchors`` are given."""
    codes = F.transform(found["hash"], lambda h: F.pmod(h, F.lit(1 << 32)))
    smallest = F.slice(F.array_sort(F.array_distinct(codes)), 1, size)
    return F.array_join(F.transform(smallest, lambda h: F.lpad(F.lower(F.hex(h)), 8, "0")), "")


def fingerprint(text: Column, size: int = SKETCH_SIZE) -> Column:
    """A text's fingerprint: its smallest anchor hashes in hexadecimal, in order; empty for texts without words."""
    return smallest_anchors(anchors(text), size)


def passages(a: Column, b: Column, gap: int = PASSAGE_GAP) -> Column:
    """The passages that two texts share, from their ``anchors``: an array of (start, last, other_start, n_anchors).

    Anchors match by hash, and those whose positions in the two texts differ by the same offset line up
    to a passage. ``start`` and ``last`` are the positions of its first and last anchor in ``a``,
    ``other_start`` is that of the first in ``b``. An anchor that a text repeats is matched in
    the order of its occurrences, so the work grows with the texts and not with their repetitions.
    """

    def sided(found: Column, side: int) -> Column:
        return F.transform(found, lambda x: F.struct(x["hash"].alias("hash"), F.lit(side).alias("side"), x["position"].alias("position")))

    def starts(rows: Column, same) -> Column:
        """Where a stretch of ``rows`` begins, ``same`` telling whether a row continues the one before."""
        return F.filter(F.transform(rows, lambda x, i: F.when((i == 0) | ~same(F.get(rows, i - 1), x), i)), lambda i: i.isNotNull())

    def matched(rows: Column) -> Column:
        def from_bounds(bounds: Column) -> Column:
            def pairs(at: Column, k: Column) -> Column:
                other, end = F.get(bounds, k + 1), F.coalesce(F.get(bounds, k + 2), F.size(rows))
                one = lambda i: F.struct((F.get(rows, other + i)["position"] - F.get(rows, at + i)["position"]).alias("offset"), F.get(rows, at + i)["position"].alias("position"))
                both = F.get(rows, at)["hash"] == F.get(rows, other)["hash"]
                return F.when(both, F.transform(F.sequence(F.lit(0), F.least(other - at, end - other) - 1), one))

            return F.flatten(F.filter(F.transform(bounds, pairs), lambda x: x.isNotNull()))

        return _let(starts(rows, lambda x, y: (x["hash"] == y["hash"]) & (x["side"] == y["side"])), from_bounds)

    def lined_up(rows: Column) -> Column:
        def from_bounds(bounds: Column) -> Column:
            def passage(at: Column, k: Column) -> Column:
                end, first = F.coalesce(F.get(bounds, k + 1), F.size(rows)), F.get(rows, at)
                return F.struct(
                    first["position"].alias("start"), F.get(rows, end - 1)["position"].alias("last"),
                    (first["position"] + first["offset"]).alias("other_start"), (end - at).alias("n_anchors"),
                )

            return F.sort_array(F.transform(bounds, passage))

        return _let(starts(rows, lambda x, y: (x["offset"] == y["offset"]) & (y["position"] - x["position"] <= gap)), from_bounds)

    return _let(F.sort_array(F.concat(sided(a, 0), sided(b, 1))), lambda rows: _let(F.sort_array(matched(rows)), lined_up))


def likeness(a: Column, b: Column, size: int = SKETCH_SIZE) -> Column:
    """Estimated share of anchors that two texts have in common, 0 to 1, from their fingerprints.

    Equal fingerprints have likeness 1, also empty ones; an empty one has likeness 0 to any other.
    """
    x, y = (F.regexp_extract_all(f, F.lit("([0-9a-f]{8})"), F.lit(1)) for f in (a, b))
    smallest = F.slice(F.array_sort(F.array_union(x, y)), 1, size)
    shared = F.size(F.array_intersect(smallest, F.array_intersect(x, y)))
    return F.when(a == b, F.lit(1.0)).otherwise(shared / F.greatest(F.size(smallest), F.lit(1)))
