"""Near-duplicate texts: a Jaccard join on word n-grams with adaptive multi-match prefixes.

Every text is the set of its shingles (five words each), put in one global order,
rare ones first. If two sets are similar enough, the first
``size - overlap + m`` shingles of each have at least m in common. A prefix
with m = 1 is short but lets every chance match through to verification; larger m costs more
shingles and spares candidates. Each text takes the m that costs least by
the estimated frequencies of its shingles, and a pair needs the smaller m of
the two.

Only the groups of linked texts are wanted, so work goes where groups may still grow:
equal sets are one text from the start, texts are first compared with
one leader for each shared shingle, and all remaining pairs are then
compared only across the groups found so far. Large groups of copies
cost a comparison for each member instead of one for each pair, and no link between groups is lost.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hammerprice.llm.common import read_corpus
from hammerprice.llm.components import connected_components
from hammerprice.session import new_work_dir

SHINGLE_WORDS = 5
MIN_PERCENT = 75
MATCHES = (1, 2, 4, 8)  # how many prefix shingles a text may ask a candidate to share
COMPARISON_COST = 20.0  # of verifying a candidate, in units of one more prefix shingle
COUNTERS = 1 << 20  # hashed frequency counters; their size does not depend on the corpus
PARITY_BITS = 512  # of the summary that bounds the overlap of two sets
_PIECES = 256  # the counters travel in so many pieces
_FILTER_BITS = 1 << 23
_MIX = np.uint64(0x9E3779B97F4A7C15)
_CHUNK_WORDS = 1 << 16


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, np.uint64)
    steps[0] = 1
    return np.cumprod(steps)


class _RollingHash:
    """Hashes of byte ranges from running sums, modulo 2**64: a range costs the same however long it is."""

    def __init__(self, size: int):
        self.letters = np.random.default_rng(5).integers(1 << 64, size=256, dtype=np.uint64)
        self.up, self.down = _powers(int(_MIX), size), _powers(pow(int(_MIX), -1, 1 << 64), size)

    def __call__(self, text: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        if len(text) >= len(self.up):
            self.__init__(2 * len(text))
        codes = np.frombuffer(text, np.uint8)
        sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(self.letters[codes] * self.up[: len(codes)], out=sums[1:])
        found = (sums[ends] - sums[starts]) * self.down[starts]
        return (found ^ (found >> np.uint64(32))) * _MIX


_rolling = _RollingHash(1 << 16)


def _occurrences(text: str | None) -> np.ndarray:
    """A 64-bit hash for every shingle of a text, in text order."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    width = min(SHINGLE_WORDS, len(words))
    found = []
    for at in range(0, len(words) - width + 1 if words else 0, _CHUNK_WORDS):
        part = b" ".join(words[at : at + _CHUNK_WORDS + width - 1])
        ends = np.append(np.flatnonzero(np.frombuffer(part, np.uint8) == 32), len(part))
        starts = np.append(0, ends[:-1] + 1)
        found.append(_rolling(part, starts[: len(starts) - width + 1], ends[width - 1 :]))
    return np.concatenate(found) if found else np.zeros(0, np.uint64)


def shingles(text: str | None) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a text's shingles.

    Words are runs of anything but ASCII white space, with A-Z in lower case. Fewer
    than ``SHINGLE_WORDS`` words are one shingle; no words, none.
    """
    found = np.sort(_occurrences(text))
    return found[np.append(True, found[1:] != found[:-1])] if len(found) else found


def _counter(shingle_hashes: np.ndarray) -> np.ndarray:
    return (shingle_hashes & np.uint64(COUNTERS - 1)).astype(np.int64)


def common_shingles(docs: DataFrame) -> np.ndarray:
    """How far each hashed counter stands out, counted over all texts: 0 for rare shingles, else about 8 times log2 of the occurrences."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            texts = batch["text"].tolist()
            for at in range(0, len(texts), 1000):
                found = np.concatenate([_occurrences(t) for t in texts[at : at + 1000]])
                total += np.bincount(_counter(found), minlength=COUNTERS)
        pieces = total.reshape(_PIECES, -1)
        yield pd.DataFrame({"piece": np.arange(_PIECES), "counts": [zlib.compress(p.astype("<u4").tobytes(), 1) for p in pieces]})

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for piece, counts in zip(batch["piece"], batch["counts"]):
                sums[piece] = sums.get(piece, 0) + np.frombuffer(zlib.decompress(counts), "<u4").astype(np.uint64)
        for piece, counts in sums.items():
            yield pd.DataFrame({"piece": [piece], "counts": [counts.astype("<u8").tobytes()]})

    schema = "piece int, counts binary"
    summed = docs.select("text").mapInPandas(count, schema).repartition("piece").mapInPandas(add, schema).toPandas()
    total = np.zeros((_PIECES, COUNTERS // _PIECES))
    for piece, counts in zip(summed["piece"], summed["counts"]):
        total[piece] = np.frombuffer(counts, "<u8")
    usual = total.mean() + 4 * np.sqrt(total.mean()) + 2  # what chance puts into one counter
    return np.where(total > usual, np.minimum(255, 8 * np.log2(np.maximum(total - total.mean(), 1)) + 1), 0).astype(np.uint8).ravel()


def _prefix(own: np.ndarray, common: np.ndarray) -> tuple[int, np.ndarray]:
    """The number of matches that this set asks for, and its prefix in the global order."""
    levels = common[_counter(own)]
    order = np.lexsort((own, levels))
    shared = (len(own) * MIN_PERCENT + 99) // 100  # the least overlap with any similar set
    texts = np.cumsum(np.where(levels[order] > 0, 2.0 ** (levels[order] / 8.0), 1.0))
    best = None
    for m in MATCHES:
        length = min(len(own), len(own) - shared + m)
        if m > 1 and m > shared:
            break
        cost = length + COMPARISON_COST * texts[length - 1] / m
        if best is None or cost < best[0]:
            best = (cost, m, length)
    return best[1], own[order[: best[2]]]


def _parity(own: np.ndarray) -> np.ndarray:
    """Whether each of ``PARITY_BITS`` hash ranges holds an odd number of a set's shingles, as 64-bit words."""
    odd = np.bincount((own >> np.uint64(32)).astype(np.int64) % PARITY_BITS, minlength=PARITY_BITS) & 1
    return np.packbits(odd.astype(bool)).view(np.int64)


def _write_prefixes(docs: DataFrame, path: str) -> None:
    common = docs.sparkSession.sparkContext.broadcast(common_shingles(docs))

    def prefixes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                own = shingles(text)
                m, prefix = _prefix(own, common.value) if len(own) else (0, own)
                digest = xxhash.xxh3_64_intdigest(own.tobytes()) - (1 << 63)
                rows.append((doc_id, len(own), digest, m, (prefix >> np.uint64(32)).astype(np.uint32).view(np.int32), _parity(own)))
            yield pd.DataFrame(rows, columns=["doc_id", "n", "digest", "m", "prefix", "parity"])

    schema = "doc_id bigint, n int, digest bigint, m int, prefix array<int>, parity array<bigint>"
    docs.select("doc_id", "text").mapInPandas(prefixes, schema).write.parquet(path)


def _bit(ids: np.ndarray) -> np.ndarray:
    mixed = ids.astype(np.int64).view(np.uint64) * _MIX
    return (mixed >> np.uint64(41)).astype(np.int64)


def _write_sets(docs: DataFrame, pairs: DataFrame, path: str) -> DataFrame:
    """Whole shingle sets of the texts named in ``pairs``, so that other texts are not moved.

    Which texts are named travels as a bitmap of fixed size; it may let a few others through.
    """

    def mark(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bits = np.zeros(_FILTER_BITS, bool)
        for batch in batches:
            for ids in (batch["a"], batch["b"]):
                bits[_bit(ids.to_numpy())] = True
        yield pd.DataFrame({"word": np.flatnonzero(np.packbits(bits)), "bits": np.packbits(bits)[np.packbits(bits) > 0]})

    marks = pairs.select("a", "b").mapInPandas(mark, "word int, bits int").groupBy("word").agg(F.bit_or("bits").alias("bits")).toPandas()
    packed = np.zeros(_FILTER_BITS // 8, np.uint8)
    packed[marks["word"].to_numpy(dtype=int)] = marks["bits"].to_numpy(dtype=np.uint8)
    named = docs.sparkSession.sparkContext.broadcast(np.unpackbits(packed).astype(bool))

    def sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch = batch[batch["doc_id"].notna()]
            batch = batch[named.value[_bit(batch["doc_id"].to_numpy())]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "own": pd.Series([shingles(t).view(np.int64) for t in batch["text"]], index=batch.index, dtype=object)})

    docs.select("doc_id", "text").mapInPandas(sets, "doc_id bigint, own array<bigint>").write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def _verified(docs: DataFrame, pairs: DataFrame) -> DataFrame:
    """The pairs ``a, b`` whose whole shingle sets are similar enough."""
    sets = _write_sets(docs, pairs, new_work_dir(docs.sparkSession, "shingle-sets"))
    both = pairs.join(sets.select(F.col("doc_id").alias("a"), F.col("own").alias("x")), "a").join(
        sets.select(F.col("doc_id").alias("b"), F.col("own").alias("y")), "b"
    )
    shared = F.size(F.array_intersect("x", "y"))
    return both.where(100 * shared >= MIN_PERCENT * (F.size("x") + F.size("y") - shared)).select("a", "b").distinct()


def link_texts(docs: DataFrame) -> DataFrame:
    """Group ``docs`` (``doc_id, text``) by links between texts of Jaccard similarity 0.75 or more.

    Returns ``doc_id, n_shingles, component_id`` for each row, component_id being the smallest
    doc_id that links lead to. Null and blank texts have no shingles
    and link with nothing. Rows with the same doc_id are one node with the links of each;
    rows without a doc_id stay alone. Extra columns are left out.
    """
    spark = docs.sparkSession
    path = new_work_dir(spark, "shingle-prefixes")
    _write_prefixes(docs, path)
    texts = spark.read.parquet(path)
    named = texts.where("n > 0 and doc_id is not null")
    equal = named.groupBy("n", "digest").agg(F.min("doc_id").alias("first"))
    copies = named.select("n", "digest", "doc_id").join(equal, ["n", "digest"]).select(F.col("doc_id").alias("a"), F.col("first").alias("b"))
    firsts = named.join(equal.select("n", "digest", F.col("first").alias("doc_id")), ["n", "digest", "doc_id"]).dropDuplicates(["doc_id", "n", "digest"])
    posted = firsts.select("doc_id", "n", "m", F.posexplode("prefix").alias("place", "shingle"))
    holders = F.bit_xor(F.xxhash64("doc_id"))  # with their number, names the texts that hold a shingle
    counts = posted.groupBy("shingle").agg(F.count(F.lit(1)).alias("texts"), holders.alias("holders")).where("texts > 1")
    shared = posted.join(counts, "shingle")
    # What a text has before a shared shingle and shares with nobody is lost to any pair that meets at this shingle.
    nth = F.row_number().over(Window.partitionBy("doc_id").orderBy("place")) - 1
    shared = shared.withColumn("room", F.col("n") - (F.col("place") - nth))
    # The shingles of a passage are held by the same texts. They are one shingle of their number's weight from here on.
    shared = shared.groupBy("doc_id", F.xxhash64("texts", "holders").alias("shingle")).agg(
        F.count(F.lit(1)).alias("weight"), F.min("room").alias("room"), F.first("n").alias("n"), F.first("m").alias("m")
    )
    path = new_work_dir(spark, "shared-shingles")
    shared.write.parquet(path)
    shared = spark.read.parquet(path)

    # Most members of a group of copies are linked with its first text. Then each text that is left
    # meets a leader of its own for every shingle that it shares with another group.
    links = copies.where("a != b").checkpoint()
    groups = None
    for leaders in (F.min("doc_id"), F.min_by("doc_id", F.xxhash64("doc_id", "shingle"))):
        open_ones = _across(shared, groups)
        led = open_ones.groupBy("shingle").agg(leaders.alias("leader")).join(
            open_ones.select(F.col("doc_id").alias("leader"), "shingle", F.col("group").alias("led_by"), F.col("n").alias("leader_n"), F.col("room").alias("leader_room")), ["shingle", "leader"]
        )
        met = open_ones.join(led, "shingle").where((F.col("group") != F.col("led_by")) & _may_link("", "leader_"))
        often = met.groupBy(F.col("doc_id").alias("a"), F.col("leader").alias("b")).agg(F.sum("weight").alias("hits"), F.first("n").alias("n"))
        # a pair worth a comparison now shares a good part of the prefix; the others wait for the last step
        links = links.union(_verified(docs, often.where("hits * 20 >= n" if groups is None else "hits * 100 >= n").select("a", "b").checkpoint())).checkpoint()
        groups = connected_components(links)

    # a doc_id with several texts gets no parity, and so is never ruled out by it
    parity = firsts.groupBy("doc_id").agg(F.when(F.count(F.lit(1)) == 1, F.first("parity")).alias("parity"))
    left = _across(shared, groups).join(parity, "doc_id")
    a, b = (left.select("shingle", *[F.col(c).alias(f"{s}_{c}") for c in ("doc_id", "group", "n", "m", "room", "weight", "parity")]) for s in "ab")
    pairs = (
        a.join(b, "shingle").where((F.col("a_doc_id") < F.col("b_doc_id")) & (F.col("a_group") != F.col("b_group")) & _may_link("a_", "b_") & _parity_allows("a_", "b_"))
        .groupBy(F.col("a_doc_id").alias("a"), F.col("b_doc_id").alias("b"))
        .agg(F.sum(F.least("a_weight", "b_weight")).alias("hits"), F.first(F.least("a_m", "b_m")).alias("m"))
        .where("hits >= m").select("a", "b").checkpoint()
    )
    groups = connected_components(links.union(_verified(docs, pairs)))
    return texts.select("doc_id", F.col("n").cast("long").alias("n_shingles")).join(
        groups.withColumnRenamed("node", "doc_id"), "doc_id", "left"
    ).select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))


def _may_link(a: str, b: str) -> Column:
    """Whether two texts that meet at a shingle can be similar enough, by their sizes and what is left to share."""
    most = F.least(f"{a}room", f"{b}room", f"{a}n", f"{b}n")
    return most * (100 + MIN_PERCENT) >= (F.col(f"{a}n") + F.col(f"{b}n")) * MIN_PERCENT


def _parity_allows(a: str, b: str) -> Column:
    """Whether two texts can be similar enough by their parities: each range that differs holds a shingle of only one."""
    differing = sum((F.bit_count(F.get(f"{a}parity", F.lit(i)).bitwiseXOR(F.get(f"{b}parity", F.lit(i)))) for i in range(PARITY_BITS // 64)), F.lit(0))
    possible = differing * (100 + MIN_PERCENT) <= (F.col(f"{a}n") + F.col(f"{b}n")) * (100 - MIN_PERCENT)
    return F.coalesce(possible, F.lit(True))


def _across(shared: DataFrame, groups: DataFrame | None) -> DataFrame:
    """The shared shingles whose texts are not all in one group yet, with each text's group."""
    if groups is None:
        return shared.withColumn("group", F.col("doc_id"))
    grouped = shared.join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left").withColumn("group", F.coalesce("component", "doc_id")).drop("component").checkpoint()
    mixed = grouped.groupBy("shingle").agg(F.min("group").alias("x"), F.max("group").alias("y")).where("x < y").select("shingle")
    return grouped.join(mixed, "shingle")


def linked_documents(spark: SparkSession, root: str) -> DataFrame:
    """Which documents are near-duplicates of each other? Each one's number of shingles and its group."""
    return link_texts(read_corpus(spark, root, "documents"))
