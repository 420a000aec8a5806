"""Shared beginnings of conversations, as a prefix trie with the work that sharing saves.

Whole-sequence collapse: conversations with the same turns first become one
weighted sequence with the checksum of its members' ids, so copies cost no more
than their ids. Sequences that go on in another one are dropped from the leaves by an
anti-join. What remains is one grouping of all prefixes of the distinct sequences.

A subtree's words are counted without walking it. A node belongs to the
sequence with the smallest conversation id among those that pass through it.
The nodes that belong to a sequence are the end of its path, so each sequence
adds the words of that end once to every node on its path.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hammerprice.llm.common import word_count
from hammerprice.session import new_work_dir

PREFIX_ROWS = 65_536  # prefixes passed on at a time
NO_ENDS = hashlib.sha256(b"").hexdigest()
_ROOT = b""


def _stored(df: DataFrame, label: str) -> DataFrame:
    path = new_work_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _sequences(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """``conv_id, turns, whole``: each conversation's turns as digests with word counts, and a digest of all."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    digest = F.unhex(F.sha2(F.concat(F.char_length(role).cast("string"), F.lit(":"), role, text), 256))
    said = turns.where("conv_id is not null").select("conv_id", F.struct("turn", digest.alias("digest"), word_count("text").alias("words")).alias("said"))
    if conversations is not None:
        said = said.unionByName(conversations.where("conv_id is not null").select("conv_id"), allowMissingColumns=True)
    ordered = F.array_sort(F.collect_list("said"))
    return said.groupBy("conv_id").agg(ordered.alias("turns")).select(
        F.col("conv_id").cast("long"), F.transform("turns", lambda t: F.struct(t["digest"], t["words"])).alias("turns"),
        F.sha2(F.array_join(F.transform("turns", lambda t: F.hex(t["digest"])), ""), 256).alias("whole"),
    )


def _copies(sequences: DataFrame) -> DataFrame:
    """``whole, conv_id, weight, ends_sha256``: how often each sequence occurs, its smallest id, the checksum of all its ids.

    Ids are range-partitioned together with their sequence, so a sequence of very many copies is spread over tasks;
    what meets in one place are texts of one Arrow batch of ids each, read one after the other.
    """

    def joined(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number = 0
        for batch in batches:
            texts = []
            for whole, ids in batch.groupby("whole", sort=False)["conv_id"]:
                texts.append((whole, number, ids.iloc[0], len(ids), ",".join(map(str, ids))))
                number += 1
            yield pd.DataFrame(texts, columns=["whole", "number", "first", "n", "ids"])

    def summed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        whole = None
        for batch in batches:
            done = []
            for row in batch.itertuples(index=False):
                if row.whole != whole:
                    if whole is not None:
                        done.append((whole, first, weight, checksum.hexdigest()))
                    whole, first, weight, checksum = row.whole, row.first, 0, hashlib.sha256()
                else:
                    checksum.update(b",")
                weight += row.n
                checksum.update(row.ids.encode())
            yield pd.DataFrame(done, columns=columns)
        if whole is not None:
            yield pd.DataFrame([(whole, first, weight, checksum.hexdigest())], columns=columns)

    columns = ["whole", "conv_id", "weight", "ends_sha256"]
    n = int(sequences.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ids = sequences.select("whole", "conv_id").repartitionByRange(n, "whole", "conv_id").sortWithinPartitions("whole", "conv_id")
    texts = ids.mapInPandas(joined, "whole string, number bigint, first bigint, n bigint, ids string")
    placed = texts.withColumn("part", F.spark_partition_id()).repartition("whole").sortWithinPartitions("whole", "part", "number")
    return placed.select("whole", "first", "n", "ids").mapInPandas(summed, "whole string, conv_id bigint, weight bigint, ends_sha256 string")


def _prefixes(sequences: DataFrame) -> DataFrame:
    """A row for each prefix of each sequence: its node and parent, and ``rest``, the words from its last turn to the end."""

    def walk(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = []
        for batch in batches:
            for s in batch.itertuples(index=False):
                node, parent, rest = _ROOT, None, sum(t["words"] for t in s.turns)
                for depth, turn in enumerate([None, *s.turns]):
                    if turn is not None:
                        node, parent = hashlib.blake2b(node + turn["digest"], digest_size=16).digest(), node
                    rows.append((s.conv_id, s.weight, depth, node, parent, rest, s.ends_sha256 if depth == len(s.turns) else None))
                    rest -= turn["words"] if turn is not None else 0
                    if len(rows) == PREFIX_ROWS:
                        yield pd.DataFrame(rows, columns=columns)
                        rows = []
        yield pd.DataFrame(rows, columns=columns)

    columns = ["conv_id", "weight", "depth", "node", "parent", "rest", "ends_sha256"]
    return sequences.select("conv_id", "weight", "ends_sha256", "turns").mapInPandas(
        walk, "conv_id bigint, weight bigint, depth bigint, node binary, parent binary, rest bigint, ends_sha256 string"
    )


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Every distinct beginning of the conversations in ``turns`` (``conv_id, turn, role, text``, one row a turn).

    Returns a row for each node: ``conv_id`` (its smallest conversation) and ``depth`` name it; ``parent_conv_id`` is
    null for the root, the empty beginning. ``n_convs`` conversations begin so. The subtree, the node included, has
    ``n_leaves`` childless nodes and saves ``saved_tokens`` words when each node is processed once instead of once for each
    conversation. ``ends_sha256`` is the checksum of the ids of conversations that end here, rising and joined by commas.

    ``conversations`` may list further ids (``conv_id``), for conversations without turns. Null roles and texts count as
    empty, null turn numbers come first, and rows with the same turn number follow each other by checksum. Rows
    without a ``conv_id`` are left out. Without conversations there is no node.
    """
    sequences = _stored(_sequences(turns, conversations), "conversation-sequences")
    distinct = _copies(sequences).join(sequences.select("conv_id", "turns"), "conv_id")
    prefixes = _stored(_prefixes(distinct), "conversation-prefixes")

    owners = _stored(
        prefixes.groupBy("node").agg(F.min(F.struct("conv_id", "depth", "rest", "parent")).alias("o")).select("node", "o.*"), "conversation-nodes"
    )
    own = owners.groupBy("conv_id").agg(F.min(F.struct("depth", "rest"))["rest"].alias("own"))
    last = F.col("ends_sha256").isNotNull()
    inner = prefixes.where(~last).select("node").distinct()
    leaves = prefixes.where(last).join(inner, "node", "left_anti").select("conv_id", F.lit(1).alias("leaf"))
    marked = prefixes.join(own, "conv_id", "left").join(leaves, "conv_id", "left")
    once = F.least("rest", F.coalesce("own", F.lit(0)))
    sums = marked.groupBy("node").agg(
        F.sum("weight").alias("n_convs"), F.count("leaf").alias("n_leaves"), F.max("ends_sha256").alias("ends_sha256"),
        F.sum(F.col("weight") * F.col("rest") - once).alias("saved_tokens"),
    )
    children = owners.groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("n_children"))
    parents = owners.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))

    def number(c: str) -> Column:
        return F.coalesce(c, F.lit(0)).cast("long").alias(c)

    return owners.join(sums, "node").join(children, "node", "left").join(parents, "parent", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", number("n_children"), "n_leaves", number("saved_tokens"),
        F.coalesce("ends_sha256", F.lit(NO_ENDS)).alias("ends_sha256"),
    )
