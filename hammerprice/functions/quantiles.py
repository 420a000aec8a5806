"""Exact quantiles per group that stay safe on skewed groups.

``percentile``/``median`` keep a map of every distinct value of a group in one
task's memory. A popular item can hold a third of all listings, so this module
finds exact quantiles without ever gathering a group in one place:

1. count rows per (group, value); the shuffle is keyed by value too, so a hot
   group spreads over many tasks, and map-side combining collapses repeats;
2. sort values into order-preserving buckets of ``log|v|`` (each about 0.025%
   wide) and total each (group, bucket). A running sum over a group's bucket
   totals gives the rank at which each bucket starts; only bucket totals, not
   values, meet in one window partition;
3. the one or two buckets holding each target rank are joined back to their
   values, ranked inside the bucket, and the target values picked.

Quantile p of n sorted non-null values sits at position ``p * (n - 1)`` from 0
and interpolates linearly between its neighbours (so 1, 2, 3, 4 give 1.75 for
p = 0.25, and an even count's median averages the two middle values).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Buckets per unit of natural log: neighbouring bucket bounds differ by a factor
# of exp(1/4096), about 0.025%.
BUCKETS_PER_LOG_UNIT = 4096
# Offset that keeps positive-value buckets above 0 and negative ones below it.
_POSITIVE_BASE = 1 << 40


def value_bucket(v: Column) -> Column:
    """An order-preserving bucket of a double: ``a < b`` implies ``bucket(a) <= bucket(b)``.

    Relies on the natural logarithm being monotone (Java's ``Math.log`` is
    specified to be semi-monotonic). Null values get a null bucket.
    """
    magnitude = F.floor(F.log(F.abs(v)) * F.lit(float(BUCKETS_PER_LOG_UNIT)))
    return (
        F.when(v > 0, F.lit(_POSITIVE_BASE) + magnitude)
        .when(v < 0, -(F.lit(_POSITIVE_BASE) + magnitude))
        .when(v == 0, F.lit(0).cast("long"))
    )


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    quantiles: Mapping[str, float],
    *,
    count_as: str | None = None,
    min_positive_as: str | None = None,
    weight: str | None = None,
) -> DataFrame:
    """Exact interpolated quantiles of ``value`` per group of ``keys``.

    Returns one row per group present in ``df`` with the columns named in
    ``quantiles`` (null when the group has no non-null value). Optional extras
    ride along in the same passes: ``count_as`` counts the group's rows, nulls
    included, and ``min_positive_as`` is the least value above 0. With ``weight``, a row stands for so many
    rows; values whose weights sum to 0 do not count.
    """
    keys = list(keys)
    v = F.col(value).cast("double")
    counted = df.groupBy(*keys, v.alias("_v")).agg((F.sum(weight) if weight else F.count(F.lit(1))).alias("_rows"))
    if weight:
        counted = counted.where(F.col("_rows") > 0)
    counted = counted.select(
        *keys,
        "_v",
        "_rows",
        value_bucket(F.col("_v")).alias("_b"),
        F.when(F.col("_v").isNotNull(), F.col("_rows")).otherwise(F.lit(0)).alias("_nn"),
    )
    buckets = counted.groupBy(*keys, "_b").agg(
        F.sum("_nn").alias("_bn"),
        F.sum("_rows").alias("_br"),
        F.min(F.when(F.col("_v") > 0, F.col("_v"))).alias("_bpos"),
    )
    by_group = Window.partitionBy(*keys)
    earlier = by_group.orderBy(F.col("_b").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    buckets = buckets.select(
        "*",
        F.coalesce(F.sum("_bn").over(earlier), F.lit(0)).alias("_before"),
        F.sum("_bn").over(by_group).alias("_n"),
    )

    positions = []
    for p in quantiles.values():
        pos = F.lit(float(p)) * (F.col("_n") - 1).cast("double")
        positions.append((pos, F.floor(pos), F.ceil(pos)))

    def covers(start: Column, size: Column, rank: Column) -> Column:
        return (size > 0) & (start <= rank) & (rank < start + size)

    needed = F.lit(False)
    for _, lo, hi in positions:
        needed = needed | covers(F.col("_before"), F.col("_bn"), lo) | covers(F.col("_before"), F.col("_bn"), hi)
    wanted = buckets.where(needed).select(*keys, "_b", "_before", "_n")

    in_bucket = Window.partitionBy(*keys, "_b").orderBy("_v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = (
        counted.where(F.col("_nn") > 0)
        .join(wanted, keys + ["_b"], "inner")
        .select("*", (F.col("_before") + F.sum("_nn").over(in_bucket)).alias("_cum"))
    )
    start = F.col("_cum") - F.col("_nn")
    picks = []
    for name, (pos, lo, hi) in zip(quantiles, positions):
        lo_v = F.max(F.when(covers(start, F.col("_nn"), lo), F.col("_v")))
        hi_v = F.max(F.when(covers(start, F.col("_nn"), hi), F.col("_v")))
        frac = F.max(pos - lo)
        picks.append((lo_v + (hi_v - lo_v) * frac).alias(name))
    picked = ranked.groupBy(*keys).agg(*picks)

    extras = [F.sum("_br").alias(count_as or "_count")]
    if min_positive_as:
        extras.append(F.min("_bpos").alias(min_positive_as))
    groups = buckets.groupBy(*keys).agg(*extras)
    result = groups.join(picked, keys, "left")
    columns = keys + ([count_as] if count_as else []) + list(quantiles) + ([min_positive_as] if min_positive_as else [])
    return result.select(*columns)


def exact_median(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    name: str = "median",
    **extras: str,
) -> DataFrame:
    """Exact median of ``value`` per group; see :func:`exact_quantiles`."""
    return exact_quantiles(df, keys, value, {name: 0.5}, **extras)
