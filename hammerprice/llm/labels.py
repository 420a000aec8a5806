"""Labelled texts for the text classifiers, and which rows are held out from them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(doc_id: Column, folds: int) -> Column:
    """A document's fold, 0 to ``folds - 1``: the CRC-32 of its id written in decimal, modulo ``folds``."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % folds, F.lit(0)).cast("int")


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, folds: int, held_out: int, per_class: int):
    """Texts to learn ``label`` (0 or 1) from, as a pandas frame of ``text, label``, and the share of ones.

    Takes at most ``per_class`` documents of each class, those with the smallest
    hash of their id, from the rows outside fold ``held_out``. The share is that
    of all such rows. Null labels and ids are left out, an id with several labels counts
    with the smallest, and null texts are empty.
    """
    known = (
        labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull() & (fold(F.col("doc_id"), folds) != held_out))
        .groupBy("doc_id").agg(F.min(label).cast("int").alias("label"))
    )
    share = known.agg(F.avg("label")).first()[0]
    picked = [known.where(F.col("label") == c).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class) for c in (0, 1)]
    ids = picked[0].unionByName(picked[1])  # at most 2 * per_class short rows
    texts = docs.select("doc_id", "text").join(F.broadcast(ids), "doc_id").dropDuplicates(["doc_id"])
    frame = texts.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), "label").toPandas()
    return frame.sort_values("doc_id", ignore_index=True)[["text", "label"]], (0.5 if share is None else float(share))
