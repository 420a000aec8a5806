"""Token files: whole texts as token ids, entropy-coded, in ascending document order.

A token file set is a Parquet folder. Each row is a segment: some consecutive
documents with their numbers of ids, one frequency table, and independent blocks
that share it. A block has its own starting states (a checkpoint from which
it decodes) and a checksum, so readers can work on segments and blocks in
parallel and notice damage. ``file_no`` and ``segment_no`` give the order.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hammerprice.llm.common import broadcast_if_small, read_corpus
from hammerprice.llm.rans import Decoder, checksum, encode_block, frequency_table
from hammerprice.session import new_work_dir

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 2  # closes each document
SEGMENT_TOKENS = 1 << 20
BLOCK_TOKENS = 1 << 18
MEMO_WORDS = 1_000_000

SEGMENT_SCHEMA = """file_no int, segment_no int, doc_ids array<bigint>, n_tokens array<bigint>, frequencies binary,
    blocks array<struct<n_tokens: bigint, crc32: bigint, states: binary, stream: binary>>"""


class WordEncoder:
    """Encodes texts with a tokenizer that never joins ids across spaces, each distinct word once.

    The ids of a text are those of its space-separated parts in order. Seen parts
    are remembered, up to ``MEMO_WORDS``, for as long as the Python worker lives.
    """

    _kept: dict[str, WordEncoder] = {}

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the task has one core
        self.tokenizer = Tokenizer.from_str(definition)
        self._forget()

    def _forget(self) -> None:
        self.codes: dict[str, int] = {}
        self.ids, self.ends = [np.zeros(0, np.uint32)], [np.zeros(1, np.int64)]

    @classmethod
    def shared(cls, definition: str) -> WordEncoder:
        key = f"{len(definition)}-{zlib.crc32(definition.encode())}"
        if key not in cls._kept:
            cls._kept[key] = cls(definition)
        return cls._kept[key]

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts in order, without end ids, and each text's number of ids."""
        parts = [t.replace("\n", " ").split(" ") for t in texts]
        if len(self.codes) > MEMO_WORDS:
            self._forget()
        codes = self.codes
        new = list({w: None for p in parts for w in p if w not in codes})
        if new:
            found = [e.ids for e in self.tokenizer.encode_batch_fast(new, add_special_tokens=False)]
            lengths = np.fromiter(map(len, found), np.int64, len(found))
            codes.update(zip(new, range(len(codes), len(codes) + len(new))))
            self.ids.append(np.fromiter((i for ids in found for i in ids), np.uint32, int(lengths.sum())))
            self.ends.append(self.ends[-1][-1] + np.cumsum(lengths))
            self.ids, self.ends = [np.concatenate(self.ids)], [np.concatenate(self.ends)]
        ids, ends = self.ids[0], self.ends[0]
        at = np.fromiter((codes[w] for p in parts for w in p), np.int64, sum(map(len, parts)))
        lengths = ends[at + 1] - ends[at]
        before = np.cumsum(lengths) - lengths
        flat = ids[np.repeat(ends[at] - before, lengths) + np.arange(int(lengths.sum()))]
        by_text = np.add.reduceat(lengths, np.cumsum([0, *map(len, parts[:-1])])) if parts else np.zeros(0, np.int64)
        return flat, by_text


def _segment(doc_ids: list, ids: np.ndarray, sizes: np.ndarray) -> dict:
    table = frequency_table(ids)
    blocks = []
    for at in range(0, len(ids), BLOCK_TOKENS):
        part = ids[at : at + BLOCK_TOKENS]
        states, stream = encode_block(part, table)
        blocks.append({"n_tokens": len(part), "crc32": checksum(part), "states": states, "stream": stream})
    return {
        "doc_ids": [None if pd.isna(i) else int(i) for i in doc_ids], "n_tokens": sizes.tolist(),
        "frequencies": zlib.compress(table.astype("<u4").tobytes(), 1), "blocks": blocks,
    }


def write_token_files(docs: DataFrame, path: str, tokenizer_json: str, end_id: int = END_ID) -> None:
    """Write ``docs`` (``doc_id, text``) as a token file set to ``path``.

    Documents are in ascending ``doc_id`` order, null ids first; each one's ids end with
    ``end_id``. Null texts count as empty, rows repeat as they do in ``docs``,
    and extra columns are left out. The tokenizer is given as its JSON text.
    """
    spark = docs.sparkSession
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = (
        docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
        .repartitionByRange(n, F.col("doc_id").asc_nulls_first())
        .sortWithinPartitions(F.col("doc_id").asc_nulls_first(), "text")
        .withColumn("file_no", F.spark_partition_id())
    )

    def segments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, segment_no = WordEncoder.shared(tokenizer_json), 0
        for batch in batches:
            letters = np.cumsum(batch["text"].str.len().to_numpy())
            # about a segment's worth of text at a time, cut between documents
            for _, part in batch.groupby(letters // (3 * SEGMENT_TOKENS), sort=False):
                flat, sizes = encoder.encode(part["text"].tolist())
                ids = np.insert(flat, np.cumsum(sizes), end_id)
                row = _segment(part["doc_id"].tolist(), ids, sizes + 1)
                yield pd.DataFrame([{"file_no": int(part["file_no"].iloc[0]), "segment_no": segment_no} | row])
                segment_no += 1

    ordered.mapInPandas(segments, SEGMENT_SCHEMA).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Each document's ids: ``doc_id, start, n_tokens, ids``, start being the number of ids before it."""
    return _with_starts(spark, path, "ids array<bigint>", lambda ids: ids.tolist())


def checked_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Each document's ``doc_id, start, n_tokens`` and the CRC-32 of its decoded ids, ``ids_crc32``."""
    return _with_starts(spark, path, "ids_crc32 bigint", checksum)


def _with_starts(spark: SparkSession, path: str, column: str, value) -> DataFrame:
    segments = spark.read.schema(SEGMENT_SCHEMA).parquet(path)
    name = column.split(" ")[0]

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                decoder = Decoder(np.frombuffer(zlib.decompress(row.frequencies), "<u4"))
                parts = [decoder.decode_block(b["n_tokens"], b["states"], b["stream"]) for b in row.blocks]
                if any(checksum(p) != b["crc32"] for p, b in zip(parts, row.blocks)):
                    raise ValueError(f"damaged block in file {row.file_no}, segment {row.segment_no}")
                ids, ends = np.concatenate(parts), np.cumsum(row.n_tokens)
                yield pd.DataFrame(
                    {
                        "file_no": row.file_no, "segment_no": row.segment_no, "doc_id": pd.array(list(row.doc_ids), "Int64"),
                        "at": ends - row.n_tokens, "n_tokens": row.n_tokens,
                        name: [value(ids[e - n : e]) for e, n in zip(ends, row.n_tokens)],
                    }
                )

    decoded = segments.mapInPandas(decode, f"file_no int, segment_no int, doc_id bigint, at bigint, n_tokens bigint, {column}")
    sizes = segments.select("file_no", "segment_no", F.aggregate("n_tokens", F.lit(0).cast("long"), lambda a, b: a + b).alias("size"))

    def earlier(order) -> Column:
        return F.coalesce(F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))

    files = sizes.groupBy("file_no").agg(F.sum("size").alias("size"))
    files = files.select("file_no", earlier(Window.orderBy("file_no")).alias("file_start"))
    inside = sizes.withColumn("segment_start", earlier(Window.partitionBy("file_no").orderBy("segment_no"))).drop("size")
    starts = broadcast_if_small(inside.join(files, "file_no"))
    return decoded.join(starts, ["file_no", "segment_no"]).select(
        "doc_id", (F.col("file_start") + F.col("segment_start") + F.col("at")).alias("start"), "n_tokens", name
    )


def tokenized_documents(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """Write all documents as token files and read them back: where each one starts, its length and checksum.

    ``tokenizer`` is a tokenizer's JSON file; by default the one named
    ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names.
    """
    with open(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as f:
        definition = f.read()
    path = new_work_dir(spark, "token-files")
    write_token_files(read_corpus(spark, root, "documents"), path, definition)
    return checked_token_files(spark, path)
