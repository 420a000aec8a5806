"""Near-duplicate embeddings by an epsilon grid order join.

Unit vectors with a cosine of at least c lie within epsilon = sqrt(2 - 2c) of each
other, also in every projection. Vectors are sorted by label and by their grid
cells on the leading principal dimensions, and cut into blocks of
neighbours, which are cut into longer intervals. The join goes from
intervals to blocks to vectors and leaves out every pair of intervals or
blocks whose boxes are more than epsilon apart. Each remaining pair of blocks is one matrix
product. What it finds is passed on as link counts and a spanning forest, never
as all pairs, so a large group of copies costs no more rows than its members.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hammerprice.llm.common import read_corpus
from hammerprice.llm.components import connected_components
from hammerprice.session import new_work_dir

MIN_COSINE = 0.98
GRID_DIMS = 4
BLOCK_ROWS = 256
INTERVAL_BLOCKS = 32
_SLACK = 1e-6  # for rounding in projections and boxes
BATCH_BYTES = 64 << 20


def _units(vectors: pd.Series) -> list[np.ndarray | None]:
    """Unit vectors in double precision; None for those that cannot link."""
    out = []
    for v in vectors:
        x = None if v is None else np.array([np.nan if c is None else c for c in v], dtype=float)
        if x is None or not len(x) or not np.isfinite(x).all() or not x.any():
            out.append(None)
        else:
            x = x / np.abs(x).max()
            out.append(x / np.sqrt(x @ x))
    return out


def principal_dims(vectors: DataFrame, k: int = GRID_DIMS) -> dict[int, np.ndarray]:
    """The ``k`` leading principal dimensions of the unit vectors, for each vector length that occurs."""

    def moments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for x in filter(lambda x: x is not None, _units(batch["embedding"])):
                y = np.append(x, 1.0)
                sums.setdefault(len(x), np.zeros((len(y), len(y))))
                sums[len(x)] += np.outer(y, y)
        for d, s in sums.items():
            yield pd.DataFrame({"d": d, "i": np.arange(s.size), "value": s.ravel()})

    summed = vectors.select("embedding").mapInPandas(moments, "d int, i int, value double").groupBy("d", "i").agg(F.sum("value").alias("value"))
    found = summed.toPandas()  # one small matrix for each vector length
    dims = {}
    for d, part in found.groupby("d"):
        s = part.sort_values("i")["value"].to_numpy().reshape(d + 1, d + 1)
        mean = s[:d, d] / s[d, d]
        _, axes = np.linalg.eigh(s[:d, :d] / s[d, d] - np.outer(mean, mean))
        dims[int(d)] = axes[:, ::-1][:, :k]
    return dims


def _near(a: str, b: str, epsilon: float) -> Column:
    """True unless two boxes are more than ``epsilon`` apart in some dimension."""
    near = F.lit(True)
    for i in range(GRID_DIMS):
        near &= (F.col(f"{a}.lo")[i] <= F.col(f"{b}.hi")[i] + epsilon) & (F.col(f"{b}.lo")[i] <= F.col(f"{a}.hi")[i] + epsilon)
    return near


def _write_blocks(vectors: DataFrame, epsilon: float, path: str) -> None:
    axes = principal_dims(vectors)

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            units = _units(batch["embedding"])
            kept = [i for i, x in enumerate(units) if x is not None]
            spots = [np.pad(units[i] @ axes[len(units[i])], (0, GRID_DIMS))[:GRID_DIMS] for i in kept]
            yield pd.DataFrame(
                {
                    "vec_id": batch["vec_id"].iloc[kept].to_numpy(), "label": batch["label"].iloc[kept].to_numpy(),
                    "d": [len(units[i]) for i in kept],
                    "cells": pd.Series([np.floor(s / epsilon).astype(int).tolist() for s in spots], dtype=object),
                    "spot": pd.Series([s.tolist() for s in spots], dtype=object),
                    "unit": pd.Series([units[i].tobytes() for i in kept], dtype=object),
                }
            )

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number, waiting = 0, None
        for batch in batches:
            waiting = batch if waiting is None else pd.concat([waiting, batch], ignore_index=True)
            groups = list(waiting.groupby(["label", "d"], sort=False))
            waiting = None
            for g, ((label, d), rows) in enumerate(groups):
                full = len(rows) if g < len(groups) - 1 else len(rows) // BLOCK_ROWS * BLOCK_ROWS
                for at in range(0, full, BLOCK_ROWS):
                    yield block(rows.iloc[at : min(full, at + BLOCK_ROWS)], label, d, number)
                    number += 1
                if full < len(rows):
                    waiting = rows.iloc[full:]
        if waiting is not None:
            yield block(waiting, waiting["label"].iloc[0], waiting["d"].iloc[0], number)

    def block(rows: pd.DataFrame, label, d, number: int) -> pd.DataFrame:
        spots = np.array(rows["spot"].tolist())
        return pd.DataFrame(
            {
                "part": [int(rows["part"].iloc[0])], "number": [number], "label": [label], "d": [int(d)],
                "lo": [spots.min(0).tolist()], "hi": [spots.max(0).tolist()], "ids": [rows["vec_id"].tolist()], "units": [b"".join(rows["unit"])],
            }
        )

    n = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = vectors.mapInPandas(place, "vec_id bigint, label int, d int, cells array<int>, spot array<double>, unit binary")
    ordered = placed.repartitionByRange(n, "label", "d", "cells", "vec_id").sortWithinPartitions("label", "d", "cells", "vec_id")
    ordered.withColumn("part", F.spark_partition_id()).mapInPandas(
        cut, "part int, number int, label int, d int, lo array<double>, hi array<double>, ids array<bigint>, units binary"
    ).withColumn("block", F.col("part").cast("long") * (1 << 32) + F.col("number")).write.parquet(path)


def _near_blocks(blocks: DataFrame, epsilon: float) -> DataFrame:
    """Pairs of blocks ``a <= b`` that may hold links: intervals of blocks are joined first, then their blocks."""
    boxes = blocks.select("block", "label", "d", "lo", "hi", F.floor(F.col("block") / INTERVAL_BLOCKS).alias("interval"))
    bounds = [F.min(F.col("lo")[i]).alias(f"lo{i}") for i in range(GRID_DIMS)] + [F.max(F.col("hi")[i]).alias(f"hi{i}") for i in range(GRID_DIMS)]
    intervals = boxes.groupBy("label", "d", "interval").agg(*bounds).select(
        "label", "d", "interval", F.array(*[f"lo{i}" for i in range(GRID_DIMS)]).alias("lo"), F.array(*[f"hi{i}" for i in range(GRID_DIMS)]).alias("hi")
    )
    same = (F.col("a.label") == F.col("b.label")) & (F.col("a.d") == F.col("b.d"))
    coarse = intervals.alias("a").join(
        intervals.alias("b"), same & (F.col("a.interval") <= F.col("b.interval")) & _near("a", "b", epsilon)
    ).select("a.label", "a.d", F.col("a.interval").alias("left"), F.col("b.interval").alias("right"))
    opened = coarse.join(boxes.withColumnRenamed("interval", "left"), ["label", "d", "left"]).alias("a")
    inside = boxes.alias("b")
    return opened.join(
        inside, same & (F.col("a.right") == F.col("b.interval")) & (F.col("a.block") <= F.col("b.block")) & _near("a", "b", epsilon)
    ).select(F.col("a.block").alias("a"), F.col("b.block").alias("b"))


def _link_blocks(a_ids, a_units: bytes, b_ids, b_units: bytes, d: int, same: bool, min_cosine: float) -> pd.DataFrame:
    """Link counts of two blocks' vectors, and for each the smallest vector that its links here lead to."""
    x, y = (np.frombuffer(u, float).reshape(-1, d) for u in (a_units, b_units))
    linked = x @ y.T >= min_cosine
    if same:
        np.fill_diagonal(linked, False)
    a_ids, b_ids = np.asarray(a_ids), np.asarray(b_ids)
    rows, cols = np.flatnonzero(linked.any(1)), np.flatnonzero(linked.any(0))
    near = linked[np.ix_(rows, cols)]
    left, right, most = a_ids[rows], b_ids[cols], np.iinfo(np.int64).max
    while near.size:
        new_right = np.minimum(right, np.where(near, left[:, None], most).min(0))
        new_left = np.minimum(left, np.where(near, new_right, most).min(1))
        if (new_left == left).all() and (new_right == right).all():
            break
        left, right = new_left, new_right
    found = pd.DataFrame({"vec_id": a_ids[rows], "links": near.sum(1), "root": left})
    return found if same else pd.concat([found, pd.DataFrame({"vec_id": b_ids[cols], "links": near.sum(0), "root": right})])


def link_vectors(vectors: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """Links between ``vectors`` (``vec_id, embedding, label``) of equal label with at least ``min_cosine``.

    Returns a row for each ``vec_id`` with ``n_links``, ``component_id`` (the smallest
    vec_id that links lead to) and ``kept`` (true for that vector itself). A
    vec_id stands for one vector; of several rows with it, the one with the smallest label and
    embedding counts. Rows without a vec_id are left out. Vectors without a
    label, null, empty or zero ones, and those with null, NaN or infinite
    components link with nothing; neither do vectors of different length.
    """
    spark = vectors.sparkSession
    # Two blocks and their product must fit a task many times over, however many rows a batch may have.
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    one = vectors.where("vec_id is not null").groupBy("vec_id").agg(F.min(F.struct("label", "embedding")).alias("v")).select(
        F.col("vec_id").cast("long"), F.col("v.label").cast("int").alias("label"), "v.embedding"
    )
    epsilon = math.sqrt(max(0.0, 2 - 2 * min_cosine)) + _SLACK
    path = new_work_dir(spark, "vector-blocks")
    _write_blocks(one.where("label is not null"), epsilon, path)
    blocks = spark.read.parquet(path)
    sides = [blocks.select(F.col("block").alias(s), F.col("ids").alias(f"{s}_ids"), F.col("units").alias(f"{s}_units"), F.col("d").alias(f"{s}_d")) for s in "ab"]
    pairs = _near_blocks(blocks, epsilon).join(sides[0], "a").join(sides[1].drop("b_d"), "b")

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for p in batch.itertuples(index=False):
                yield _link_blocks(p.a_ids, p.a_units, p.b_ids, p.b_units, p.a_d, p.a == p.b, min_cosine)

    found = pairs.mapInPandas(compare, "vec_id bigint, links bigint, root bigint").checkpoint()
    counts = found.groupBy("vec_id").agg(F.sum("links").alias("n_links"))
    components = connected_components(found.select(F.col("vec_id").alias("a"), F.col("root").alias("b"))).withColumnRenamed("node", "vec_id")
    component = F.coalesce("component", "vec_id")
    return (
        one.select("vec_id").join(counts, "vec_id", "left").join(components, "vec_id", "left")
        .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), (component == F.col("vec_id")).alias("kept"))
    )


def near_duplicate_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Which embeddings are near-duplicates? Each vector's links, its group, and whether it stands for the group."""
    return link_vectors(read_corpus(spark, root, "embeddings"))
