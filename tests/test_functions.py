import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from hammerprice.functions.money import copper_gold, copper_silver, copper_price, unit_price
from hammerprice.functions.quantiles import exact_quantiles
from hammerprice.functions.ranking import nth_smallest, with_positions
from hammerprice.functions.timeparts import maturity_cutoff, weekday_of


def _split(spark, amounts, exact=False):
    df = spark.createDataFrame([(a,) for a in amounts], "c long")
    rows = df.select("c", copper_gold("c").alias("g"), copper_silver("c", exact).alias("s")).collect()
    return {r.c: (r.g, r.s) for r in rows}


def test_copper_split(spark):
    assert _split(spark, [99, 100, 12345]) == {99: (0, 0), 100: (0, 1), 12345: (1, 23)}


def test_copper_split_loses_a_silver_in_floating_point(spark):
    assert _split(spark, [2900, 12000, 23000]) == {2900: (0, 28), 12000: (1, 19), 23000: (2, 29)}
    assert _split(spark, [2900, 12000, 23000], exact=True) == {2900: (0, 29), 12000: (1, 20), 23000: (2, 30)}


def test_tiny_buyouts_price_to_zero(spark):
    df = spark.createDataFrame([(0,), (99,), (100,)], "c long")
    kept = df.where(copper_price("c") > 0).collect()
    assert [r.c for r in kept] == [100]


def test_unit_price_of_empty_stack_is_null(spark):
    df = spark.createDataFrame([(5.0, 0), (5.0, None), (5.0, 2)], "b double, q int")
    got = [r.u for r in df.select(unit_price("b", "q").alias("u")).collect()]
    assert got == [None, None, 2.5]


def test_maturity_counts_hour_boundaries():
    cutoff = maturity_cutoff(dt.datetime(2024, 1, 3, 0, 0, tzinfo=dt.timezone.utc), 48)
    assert dt.datetime(2024, 1, 1, 0, 59, tzinfo=dt.timezone.utc) < cutoff
    assert not dt.datetime(2024, 1, 1, 1, 0, tzinfo=dt.timezone.utc) < cutoff


def test_weekday_monday_is_zero(spark):
    df = spark.createDataFrame([(2026, 3, 2), (2024, 1, 1), (2026, 3, 8)], "y int, m int, d int")
    assert [r.w for r in df.select(weekday_of("y", "m", "d").alias("w")).collect()] == [0, 0, 6]


def _brute_quantile(values, p):
    xs = sorted(v for v in values if v is not None)
    if not xs:
        return None
    pos = p * (len(xs) - 1)
    lo, hi = int(pos // 1), int(-(-pos // 1))
    return xs[lo] + (xs[hi] - xs[lo]) * (pos - lo)


def test_exact_quantiles_hand_cases(spark):
    df = spark.createDataFrame(
        [("a", 1.0), ("a", 2.0), ("a", 3.0), ("a", 4.0), ("b", 1.0), ("b", 2.0), ("b", 4.0), ("b", 10.0),
         ("c", None), ("d", 7.0), ("d", None)],
        "k string, v double",
    )
    out = exact_quantiles(df, ["k"], "v", {"q25": 0.25, "med": 0.5}, count_as="n", min_positive_as="low")
    got = {r.k: r for r in out.collect()}
    assert got["a"].q25 == 1.75
    assert got["b"].med == 3.0
    assert got["c"].med is None and got["c"].n == 1 and got["c"].low is None
    assert got["d"].med == 7.0 and got["d"].n == 2


def test_exact_quantiles_match_brute_force_on_skewed_groups(spark):
    rng = random.Random(7)
    rows = []
    for key, size in [("hot", 3000), ("warm", 57), ("one", 1), ("two", 2)]:
        for _ in range(size):
            rows.append((key, rng.choice([None, 0.0, -1.5] + [round(rng.uniform(0, 20), 2) for _ in range(5)])))
    df = spark.createDataFrame(rows, "k string, v double")
    probs = {"p10": 0.1, "p25": 0.25, "p50": 0.5, "p90": 0.9}
    got = {r.k: r for r in exact_quantiles(df, ["k"], "v", probs).collect()}
    for key in {k for k, _ in rows}:
        values = [v for k, v in rows if k == key]
        for name, p in probs.items():
            expected = _brute_quantile(values, p)
            assert got[key][name] == pytest.approx(expected, rel=1e-12, abs=1e-12)


def test_positions_are_a_dense_global_order(spark):
    ids = list(range(0, 5000, 3))
    random.Random(3).shuffle(ids)
    df = spark.createDataFrame([(i,) for i in ids], "item_id int")
    got = with_positions(df, "item_id", partitions=7).collect()
    assert sorted((r.position, r.item_id) for r in got) == list(enumerate(sorted(ids), start=1))


def test_value_buckets_preserve_order(spark):
    from hammerprice.functions.quantiles import value_bucket

    values = sorted({0.0, -0.0, 1e-300, -1e-300, 5e-324, 1.0, 1.0000001, 2.5, -2.5, -1e300, 1e300, 0.01, 0.0100001})
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = [r.b for r in df.orderBy("v").select(value_bucket(F.col("v")).alias("b")).collect()]
    assert got == sorted(got)


def test_exact_quantiles_with_close_and_signed_values(spark):
    rng = random.Random(11)
    rows = [("g", rng.choice([1.0, 1.00001, 1.00002, -3.0, 0.0, 2.0e6, None])) for _ in range(500)]
    rows += [("h", 1.0 + i * 1e-9) for i in range(300)]
    df = spark.createDataFrame(rows, "k string, v double")
    probs = {"p0": 0.0, "p33": 0.33, "p50": 0.5, "p77": 0.77, "p100": 1.0}
    got = {r.k: r for r in exact_quantiles(df, ["k"], "v", probs).collect()}
    for key in ("g", "h"):
        values = [v for k, v in rows if k == key]
        for name, p in probs.items():
            assert got[key][name] == pytest.approx(_brute_quantile(values, p), rel=1e-12, abs=1e-12)


def test_nth_smallest(spark):
    rng = random.Random(5)
    ids = [rng.randrange(-(10**15), 10**15) for _ in range(500)] + [7] * 40
    df = spark.createDataFrame([(i,) for i in [*ids, None]], "auction_id long")
    for n in (1, 37, 260, 540):
        assert nth_smallest(df, "auction_id", n) == sorted(ids)[n - 1]
    assert nth_smallest(df, "auction_id", 5000) == max(ids)
    assert nth_smallest(df.limit(0), "auction_id", 5) is None
