"""Hard negatives for contrastive training, by slot-decomposed selection.

Every anchor has a few positives: its most similar vectors of the same label. A
positive's hard negatives are the most similar vectors of other labels that score
no higher than the positive and not far below it, so an anchor asks for several
overlapping score windows at once. The positives' scores, as upper limits, cut the
scores into disjoint slots. Each slot keeps its best few vectors, first within each
block of vectors and then over all blocks. A window's answer starts in the slot below its limit
and runs on through the lower ones, so all windows are read from one descending list.

Anchors meet all vectors in a grid of blocks: each cell is one matrix product,
and hands on a few rows for each anchor.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hammerprice.session import new_work_dir

POSITIVES = 5
NEGATIVES = 5
MIN_PERCENT = 80  # of the positive's score, for a negative
SCALE = 256  # components are scored as whole multiples of 1/SCALE, so that equal inputs give equal scores on every cluster
BLOCK_BYTES = 32 << 20  # vectors of one grid cell's side, as 64-bit numbers
CELL_SCORES = 1 << 20  # scores held at once
_MOST = 1 << 56  # larger scores count as this, so that percentages of them still fit 64 bits


def inner_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of whole-numbered rows, those beyond 2**56 counting as that."""
    if not a.size or not b.size:
        return np.zeros((len(a), len(b)), np.int64)
    largest = float(np.abs(a.astype(float)).max()) * float(np.abs(b.astype(float)).max()) * a.shape[1]
    if largest < 2**53:  # every partial sum is exact in double precision
        return (a.astype(float) @ b.astype(float).T).astype(np.int64)
    return np.clip(a.astype(object) @ b.astype(object).T, -_MOST, _MOST).astype(np.int64)


def best_of_slots(scores: np.ndarray, allowed: np.ndarray, ids: np.ndarray, limits: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """The ``k`` best allowed columns of each row and slot: row, column and slot numbers.

    ``limits`` holds each row's upper limits, falling; slot i reaches from limit i down to just above limit i + 1.
    """
    row, col = np.nonzero(allowed & (scores <= limits[:, :1]))
    score = scores[row, col]
    slot = (limits[row] >= score[:, None]).sum(1) - 1
    order = np.lexsort((ids[col], -score, slot, row))
    row, col, slot = row[order], col[order], slot[order]
    starts = np.flatnonzero(np.r_[True, (np.diff(row) != 0) | (np.diff(slot) != 0)]) if len(row) else np.zeros(0, int)
    rank = np.arange(len(row)) - np.repeat(starts, np.diff(np.r_[starts, len(row)]))
    return row[rank < k], col[rank < k], slot[rank < k]


def _best_in_blocks(anchors: DataFrame, points: DataFrame, strips: int, batches: int, same_label: bool, k: int) -> DataFrame:
    """The ``k`` best partners of each anchor and slot: ``anchor_id, slot, vec_id, score``.

    ``anchors`` carries ``limits``, its slots' upper limits, and ``least``, the lowest score that any window takes.
    """

    def compare(anchor_rows: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(anchor_rows) and len(rows):
            ids, labels, values = rows["vec_id"].to_numpy(), rows["label"].to_numpy(), np.stack(rows["values"])
            step = max(1, CELL_SCORES // len(rows))
            for at in range(0, len(anchor_rows), step):
                part = anchor_rows.iloc[at : at + step]
                own = part["vec_id"].to_numpy()
                scores = inner_products(np.stack(part["values"]), values)
                width = max(map(len, part["limits"]))
                limits = np.stack([np.pad(x, (0, width - len(x)), constant_values=-_MOST - 1) for x in part["limits"]])
                allowed = ((part["label"].to_numpy()[:, None] == labels) == same_label) & (own[:, None] != ids)
                allowed &= scores >= part["least"].to_numpy()[:, None]
                row, col, slot = best_of_slots(scores, allowed, ids, limits, k)
                found.append(pd.DataFrame({"anchor_id": own[row], "slot": slot, "vec_id": ids[col], "score": scores[row, col]}))
        return pd.concat(found) if found else pd.DataFrame({"anchor_id": [], "slot": [], "vec_id": [], "score": []}, dtype="int64")

    def dealt(df: DataFrame, own: str, n_own: int, other: str, n_other: int) -> DataFrame:
        spread = F.explode(F.sequence(F.lit(0), F.lit(n_other - 1))).alias(other)
        return df.select("*", F.pmod(F.xxhash64("vec_id"), F.lit(n_own)).cast("int").alias(own), spread)

    cell = ["d", "strip", "batch"]
    left = dealt(anchors, "batch", batches, "strip", strips).groupBy(*cell)
    right = dealt(points, "strip", strips, "batch", batches).groupBy(*cell)
    best = left.cogroup(right).applyInPandas(compare, "anchor_id bigint, slot int, vec_id bigint, score bigint")
    ranked = Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k)


def mine_hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = POSITIVES, negatives: int = NEGATIVES, min_percent: int = MIN_PERCENT
) -> DataFrame:
    """For each anchor's best ``positives``, the best ``negatives`` that score between ``min_percent`` and 100% of the positive.

    ``vectors`` has ``vec_id, embedding, label``; ``is_anchor`` is a condition on
    ``vec_id`` or ``label``. Returns ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``,
    with scores in units of 1/SCALE**2. Ties go to the smaller vec_id.

    Rows with a null ``vec_id``, ``label`` or ``embedding``, or with a null, NaN or infinite component, take no part.
    Of several such rows with one vec_id, the one with the smallest label and embedding counts. Vectors of
    different length are not compared. Positives without negatives in their window give no rows; nor do those that score below 0.
    """
    spark = vectors.sparkSession
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    one = vectors.where("vec_id is not null and label is not null and embedding is not null").where(finite).groupBy("vec_id").agg(
        F.min(F.struct("label", "embedding")).alias("v")
    )
    path = new_work_dir(spark, "scored-vectors")
    one.select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("v.label").cast("long").alias("label"), F.size("v.embedding").alias("d"),
        F.transform("v.embedding", lambda x: F.floor(x.cast("double") * SCALE)).alias("values"),
    ).withColumn("anchor", F.coalesce(is_anchor, F.lit(False))).write.parquet(path)
    points = spark.read.parquet(path)
    size = points.agg(F.count(F.lit(1)).alias("rows"), F.count_if("anchor").alias("anchors"), F.max("d").alias("d")).first()
    room = max(1, BLOCK_BYTES // (8 * max(1, size["d"] or 1)))
    strips = max(math.ceil(size["rows"] / room), min(2 * spark.sparkContext.defaultParallelism, math.ceil(size["rows"] / 1024)), 1)
    batches = max(math.ceil(size["anchors"] / room), 1)
    points, anchors = points.drop("anchor"), spark.read.parquet(path).where("anchor").drop("anchor")

    open_slot = anchors.withColumns({"limits": F.array(F.lit(_MOST)), "least": F.lit(-_MOST)})
    found = new_work_dir(spark, "positives")
    _best_in_blocks(open_slot, points, strips, batches, True, positives).select(
        "anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")
    ).write.parquet(found)
    pairs = spark.read.parquet(found).where("positive_score >= 0")

    limits = pairs.groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.sort_array(F.collect_set("positive_score"), asc=False).alias("limits"),
        F.expr(f"min(positive_score) * {min_percent} div 100").alias("least"),
    )
    slots = _best_in_blocks(anchors.join(limits, "vec_id"), points, strips, batches, False, negatives)
    falling = F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("below"), "vec_id", "score")))
    lists = slots.groupBy("anchor_id").agg(falling.alias("found"))
    top = F.col("positive_score")
    within = F.filter("found", lambda x: (x["score"] <= top) & (x["score"] * 100 >= top * min_percent))
    return pairs.join(lists, "anchor_id").select(
        "anchor_id", "positive_id", "positive_score", F.posexplode(F.slice(within, 1, negatives)).alias("place", "negative")
    ).select(
        "anchor_id", "positive_id", (F.col("place") + 1).alias("rank"), F.col("negative.vec_id").alias("negative_id"),
        "positive_score", F.col("negative.score").alias("negative_score"),
    )
