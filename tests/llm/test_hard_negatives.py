"""Hard negatives against a plain search, with odd vectors among the rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from hammerprice.llm import hard_negatives
from hammerprice.llm.hard_negatives import inner_products, mine_hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, score string, d int"  # the last two clash with inner names


def _plain(points, is_anchor):
    """Every anchor's hard negatives by sorting all scores."""
    found = set()
    for a, x, label in points:
        if not is_anchor(a):
            continue
        scored = sorted((-int(x @ y), b, other) for b, y, other in points if b != a and len(y) == len(x))
        for s, p, _ in [t for t in scored if t[2] == label][:5]:
            window = [(t, n) for t, n, other in scored if other != label and 80 * -s <= 100 * -t <= 100 * -s][:5]
            found |= {(a, p, rank, n, -s, -t) for rank, (t, n) in enumerate(window, 1)}
    return found


@pytest.mark.parametrize("block_bytes", [32 << 20, 2048])
def test_same_as_sorting_all_scores(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(hard_negatives, "BLOCK_BYTES", block_bytes)
    rng = np.random.default_rng(3)
    centre = rng.normal(size=6)
    rows = [(i, [float(np.float32(c)) for c in np.round(centre + rng.normal(size=6) * 0.3, 1)], int(rng.integers(3))) for i in range(160)]
    rows += [(i, rows[0][1], i % 3) for i in range(200, 230)]  # ties
    rows += [(300, [0.5, 0.25], 1), (310, [0.5, 0.5], 1), (311, [0.5, 0.125], 2), (312, [0.25, 0.75], 2)]  # shorter ones
    points = [(i, np.floor(np.array(v) * 256).astype(np.int64), label) for i, v, label in rows]
    odd = [(400, None, 1), (410, [None] * 6, 1), (420, [float("nan")] * 6, 1), (430, [float("inf")] + [0.0] * 5, 1), (440, rows[0][1], None), (None, rows[0][1], 1)]
    vectors = spark.createDataFrame([(*r, "x", 7) for r in rows + odd + rows[:5]], SCHEMA)
    got = [tuple(r) for r in mine_hard_negatives(vectors, F.col("vec_id") % 10 == 0).collect()]
    assert set(got) == _plain(points, lambda i: i % 10 == 0) and len(set(got)) == len(got) > 100


def test_without_vectors_or_anchors(spark):
    vectors = spark.createDataFrame([(1, [1.0], 1, "x", 7), (2, [1.0], 1, "x", 7)], SCHEMA)
    assert mine_hard_negatives(vectors.limit(0), F.lit(True)).count() == 0
    assert mine_hard_negatives(vectors, F.lit(False)).count() == mine_hard_negatives(vectors, F.lit(True)).count() == 0


def test_large_numbers_stay_exact():
    a = np.array([[2**30 + 1, 1]])
    assert inner_products(a, np.array([[2**20 + 1, 3]]))[0, 0] == (2**30 + 1) * (2**20 + 1) + 3
    assert inner_products(a * 2**30, a)[0, 0] == 2**56 and inner_products(a * 2**30, -a)[0, 0] == -(2**56)
