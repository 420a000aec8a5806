"""Packing texts into training sequences by conflict-constrained best fit.

Texts are taken from long to short. Each goes into the fullest sequence that has
room for it and no conflict: a sequence holds at most one text of each source and
one of each cluster of duplicates. Open sequences are kept in the order of
their remaining room, with bitmaps of their sources and clusters, so the search
starts at the tightest fit and goes on to the next until one is compatible.

Texts meet only within the group that one task packs, so near-duplicates are looked for there too.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import defaultdict

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hammerprice.llm.common import WORD_PATTERN, read_corpus, word_count
from hammerprice.llm.ngram_join import MIN_PERCENT, shingles

CAPACITY_WORDS = 2048
GROUP_WORDS = 1_500_000  # texts packed by one task at a time
PACKED_SCHEMA = "bin_id string, n_words bigint, doc_ids array<bigint>, text string"


def best_fit(sizes: list[int], sources: list, clusters: list, capacity: int) -> list[int]:
    """The bin number of each item. No bin exceeds ``capacity`` or holds two items of a source or cluster.

    Null sources and clusters conflict with nothing. An item above the capacity gets a bin of its own.
    """
    bits: dict = {}

    def bit(kind: str, value) -> int:
        return 0 if value is None or value != value else 1 << bits.setdefault((kind, value), len(bits))

    # sources and clusters share one bitmap: each has its own bits
    marks = [bit("source", s) | bit("cluster", c) for s, c in zip(sources, clusters)]
    bins: list[tuple[int, int]] = []  # (room left, number) in order
    held: list[int] = []
    out = [0] * len(sizes)
    for i in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        at = bisect_left(bins, (sizes[i], -1))
        while at < len(bins) and held[bins[at][1]] & marks[i]:
            at += 1
        room, number = bins.pop(at) if at < len(bins) else (max(capacity, sizes[i]), len(held))
        if number == len(held):
            held.append(0)
        held[number] |= marks[i]
        out[i] = number
        insort(bins, (room - sizes[i], number))
    return out


def near_duplicates(texts: list[str], clusters: list) -> list[int]:
    """A number for each text, equal for texts linked by 75% common shingles or by an equal value in ``clusters``.

    Rare shingles come first in every set. Similar sets then share one of the first quarter of their shingles, so only texts that
    meet there are compared, unless they are linked already.
    """
    leader = list(range(len(texts)))

    def find(i: int) -> int:
        while leader[i] != i:
            leader[i] = leader[leader[i]]
            i = leader[i]
        return i

    first: dict = {}
    sets: dict[int, np.ndarray] = {}
    for i, (text, cluster) in enumerate(zip(texts, clusters)):
        own = shingles(text)
        same_text = first.setdefault(own.tobytes(), i)
        leader[find(i)] = find(same_text)
        if cluster is not None and cluster == cluster:
            leader[find(i)] = find(first.setdefault(("cluster", cluster), i))
        if same_text == i and len(own):
            sets[i] = own
    if not sets:
        return [find(i) for i in range(len(texts))]
    found, place, counts = np.unique(np.concatenate(list(sets.values())), return_inverse=True, return_counts=True)
    rank = np.empty(len(found), np.int64)
    rank[np.argsort(counts, kind="stable")] = np.arange(len(found))
    alone = int((counts == 1).sum())  # these ranks occur in one text only
    ranks = dict(zip(sets, np.split(rank[place], np.cumsum([len(s) for s in sets.values()])[:-1])))
    met: dict[int, list[int]] = defaultdict(list)
    for i in sorted(sets, key=lambda i: (len(sets[i]), i)):
        n = len(sets[i])
        prefix = np.sort(ranks[i])[: n - -(-n * MIN_PERCENT // 100) + 1]
        prefix = prefix[prefix >= alone].tolist()
        for j in {j for shingle in prefix for j in met[shingle]}:
            if len(sets[j]) * 100 >= n * MIN_PERCENT and find(i) != find(j):
                both = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
                if both * 100 >= MIN_PERCENT * (n + len(sets[j]) - both):
                    leader[find(i)] = find(j)
        for shingle in prefix:
            met[shingle].append(i)
    return [find(i) for i in range(len(texts))]


def pack_texts(docs: DataFrame, capacity: int = CAPACITY_WORDS, cluster: str = "doc_id", part_duplicates: bool = False) -> DataFrame:
    """Pack ``docs`` (``doc_id, source, text``) into sequences of at most ``capacity`` words.

    Returns ``bin_id, n_words, doc_ids, text``, the texts of a sequence being
    joined by blank lines in the order of ``doc_ids``. Longer texts are cut into
    pieces first. ``cluster`` names the column of duplicate clusters; repeated rows of
    a document are such a cluster by default. With ``part_duplicates``, near-duplicate texts (or pieces) are one cluster
    too. Texts without words are left out, as they add nothing to a sequence. Null sources and clusters conflict with
    nothing. Extra columns are left out.

    Texts are dealt at random into groups of about ``GROUP_WORDS`` words that
    are packed independently, which costs at most a few unfilled sequences each.
    """
    one = docs.select("doc_id", "source", F.col(cluster).cast("string").alias("cluster"), "text", word_count("text").alias("size")).where("size > 0")
    groups = max(1, -(-(one.agg(F.sum("size")).first()[0] or 0) // GROUP_WORDS))
    parts = F.ceil(F.col("size") / capacity).cast("int")
    cut = one.withColumn("part", F.explode(F.sequence(F.lit(1), parts)))
    words = F.regexp_extract_all("text", F.lit(rf"[\x20\x09-\x0D]*{WORD_PATTERN}"), F.lit(0))
    piece = F.when(parts > 1, F.array_join(F.slice(words, (F.col("part") - 1) * capacity + 1, capacity), "")).otherwise(F.col("text"))
    size = F.least(F.lit(capacity), F.col("size") - (F.col("part") - 1) * capacity)
    pieces = cut.select(
        "doc_id", "source", "cluster", piece.alias("text"), size.alias("size"),
        F.pmod(F.xxhash64("doc_id", "part", "text"), F.lit(groups)).alias("group"),
    )

    def pack(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["size", "doc_id", "text"], ascending=[False, True, True], ignore_index=True)
        clusters = rows["cluster"].tolist()
        if part_duplicates:
            clusters = near_duplicates(rows["text"].tolist(), clusters)
        rows["bin"] = best_fit(rows["size"].tolist(), rows["source"].tolist(), clusters, capacity)
        return pd.DataFrame(
            [
                (f"{key[0]}-{b}", int(r["size"].sum()), [None if pd.isna(i) else int(i) for i in r["doc_id"]], "\n\n".join(r["text"]))
                for b, r in rows.groupby("bin")
            ],
            columns=["bin_id", "n_words", "doc_ids", "text"],
        )

    return pieces.groupBy("group").applyInPandas(pack, PACKED_SCHEMA)


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents of a corpus folder as packed training sequences, none with two near-duplicates."""
    docs = read_corpus(spark, root, "documents").select("doc_id", "source", "text")
    return pack_texts(docs, part_duplicates=True)
