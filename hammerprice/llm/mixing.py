"""Mixing sources of text to target weights, in blocks of a fixed number of words.

Each source's documents form one stream of words, cut into blocks of equal
length. A source takes as many slots of the mix as its target asks for. Every slot
is thrown into an output shard at random, so a shard's source counts are
multinomial draws, and a pseudorandom permutation of the source's block numbers
says which block fills the slot. A source is thus gone through once before
anything repeats, and its last, partly used pass is spread over all of it.

Streams have no single-task step: documents are placed in about as many buckets
as a bucket has documents, summed inside buckets, and shifted by the sums of the
buckets before.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hammerprice.llm.common import WORD_PATTERN, broadcast_if_small, read_corpus, with_row_keys, word_count

SOURCE_WEIGHTS = (5, 2, 1)  # by the order of the sources' names, again and again
MAX_REPEATS = 3
BLOCK_WORDS = 2048
SHARD_WORDS = 4_000_000
SLOTS_PER_ROW = 4096
_PRIMES = (2_147_483_647, 2_147_483_629, 2_147_483_587, 2_147_483_579)


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = SOURCE_WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Words that each source shall give to a mix of the whole corpus' size.

    ``sizes`` has ``source`` and ``size``, a row for each document. Weights go
    to the sources by code point, null last. No target exceeds ``max_repeats``
    times the source's words; what is over goes to the other sources by weight.
    Returns ``source, source_no, n_docs, source_size, target``.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("n_docs"))
    ranked = sources.withColumn("source_no", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())))
    given = F.array(*[F.lit(float(w)) for w in weights])
    ranked = ranked.withColumn("weight", F.get(given, (F.col("source_no") - 1) % len(weights)))
    # In ascending order of limit per weight, sources reach their limits one by one until the
    # rest can share what is left: from there on, one rate holds for all.
    ranked = ranked.withColumn("limit", F.col("source_size") * float(max_repeats)).withColumn("full_at", F.col("limit") / F.col("weight"))
    order = Window.orderBy("full_at", "source_no")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    from_here = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    rated = ranked.withColumn("rate", left / F.sum("weight").over(from_here))
    rate = F.max(F.when(F.col("rate") <= F.col("full_at"), F.col("rate"))).over(everything)
    target = F.least(F.col("limit"), F.coalesce(rate * F.col("weight"), F.col("limit")))
    return rated.select("source", "source_no", "n_docs", "source_size", target.alias("target"))


def _stream_positions(docs: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Add ``start``: the words of its source's stream that come before each document."""
    buckets = F.ceil(F.sqrt("n_docs")).cast("long")
    placed = docs.withColumn("bucket", F.pmod(F.xxhash64("doc_id"), buckets))
    inside = Window.partitionBy("source_no", "bucket").orderBy("doc_id", "size", *keys)
    running = placed.withColumn("end", F.sum("size").over(inside.rowsBetween(Window.unboundedPreceding, 0)))
    shift = Window.partitionBy("source_no").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    shifts = placed.groupBy("source_no", "bucket").agg(F.sum("size").alias("words")).select(
        "source_no", "bucket", F.coalesce(F.sum("words").over(shift), F.lit(0)).alias("shift")
    )
    return running.join(shifts, ["source_no", "bucket"]).withColumn("start", F.col("shift") + F.col("end") - F.col("size")).drop(
        "bucket", "end", "shift"
    )


def _permuted(index: Column, n: Column, source: Column, turn: Column, seed: int) -> Column:
    """A permutation of ``0 .. n - 1`` that differs by source and pass: a prime step from a random start."""
    primes = F.array(*[F.lit(p) for p in _PRIMES])
    prime = F.get(primes, F.pmod(F.xxhash64(source, turn, F.lit(seed + 1)), F.lit(len(_PRIMES))).cast("int"))
    step = F.when(n > 1, prime % n).otherwise(F.lit(0)).cast("long")
    # index * step stays below 2^62, as no source has 2^31 blocks of one pass
    return F.when(n > 0, F.pmod(index * step + F.pmod(F.xxhash64(source, turn, F.lit(seed)), n), n))


def draw_slots(sources: DataFrame, total_words: Column, block_words: int = BLOCK_WORDS, shard_words: int = SHARD_WORDS, seed: int = 0) -> DataFrame:
    """The slots of the mix: ``source_no, shard, slot, block, take``, ``take`` being the words used of the block."""
    wanted = F.round("target").cast("long")
    rows = sources.where(wanted > 0).select(
        "source_no", "source_size", wanted.alias("wanted"), F.greatest(F.ceil(total_words / shard_words), F.lit(1)).alias("shards"),
        F.ceil(F.col("source_size") / block_words).alias("n_blocks"),
    )
    full_passes = F.floor(F.col("wanted") / F.col("source_size"))
    rest = F.col("wanted") - full_passes * F.col("source_size")
    rows = rows.withColumn("n_slots", full_passes * F.col("n_blocks") + F.ceil(rest / block_words))
    chunks = rows.withColumn("chunk", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("n_slots") - 1) / SLOTS_PER_ROW))))
    first = F.col("chunk") * SLOTS_PER_ROW
    slots = chunks.repartition("source_no", "chunk").withColumn(
        "slot", F.explode(F.sequence(first, F.least(first + SLOTS_PER_ROW, F.col("n_slots")) - 1))
    )
    turn, index = F.floor(F.col("slot") / F.col("n_blocks")), F.col("slot") % F.col("n_blocks")
    # The last block of a stream may be short. It stays last in every pass, so that any number of slots before it is full.
    whole = F.col("n_blocks") - 1
    block = F.when(index < whole, _permuted(index, whole, F.col("source_no"), turn, seed)).otherwise(whole)
    used = turn * F.col("source_size") + index * block_words
    return slots.select(
        "source_no",
        F.pmod(F.xxhash64("source_no", "slot", F.lit(seed)), F.col("shards")).alias("shard"),
        "slot",
        block.alias("block"),
        F.least(F.lit(block_words).cast("long"), F.col("wanted") - used).alias("take"),
    )


def mix_sources(
    docs: DataFrame,
    weights: tuple[float, ...] = SOURCE_WEIGHTS,
    max_repeats: int = MAX_REPEATS,
    block_words: int = BLOCK_WORDS,
    shard_words: int = SHARD_WORDS,
    seed: int = 0,
    keys: tuple[str, ...] = (),
) -> tuple[DataFrame, DataFrame]:
    """Mix ``docs`` (``doc_id, source, size``, a row for each document, size in words).

    Returns two tables. The first has every document with ``doc_id, source_no,
    size, source_size, target, start``, where source_no and start together name
    a document of at least one word. The second has the spans that the mix is made of:
    ``source_no, start, shard, slot, first_word, n_words``, in which first_word counts
    from 0 inside the document. A document is cut where a block ends.

    The result depends on the rows alone, not on their order or partitioning.
    Rows may repeat: each is a document of its own. ``keys`` names further columns that
    tell such rows apart; the first table keeps them. Null sources are one source,
    documents without words give no span, and an empty table gives two empty ones.
    """
    sources = broadcast_if_small(source_targets(docs, weights, max_repeats).checkpoint())
    known = docs.join(sources, docs["source"].eqNullSafe(sources["source"])).select(
        docs["doc_id"], docs["size"], *[docs[k] for k in keys], "source_no", "n_docs", "source_size", "target"
    )
    placed = _stream_positions(known, keys).drop("n_docs")
    end = F.col("start") + F.col("size")
    pieces = (
        placed.where("size > 0")
        .select("source_no", "start", end.alias("end"), F.explode(F.sequence(F.floor(F.col("start") / block_words), F.floor((end - 1) / block_words))).alias("block"))
    )
    total = F.sum("source_size").over(Window.partitionBy())
    slots = draw_slots(sources.withColumn("total", total), F.col("total"), block_words, shard_words, seed)
    begin = F.greatest("start", F.col("block") * block_words)
    until = F.least(F.col("end"), F.col("block") * block_words + F.col("take"))
    spans = pieces.join(slots, ["source_no", "block"]).where(until > begin)
    return placed, spans.select("source_no", "start", "shard", "slot", (begin - F.col("start")).alias("first_word"), (until - begin).alias("n_words"))


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """How often does the mix use each document? Its size, its source's target and the words taken of it."""
    docs = read_corpus(spark, root, "documents").select("doc_id", "source", word_count("text").alias("size"))
    placed, spans = mix_sources(docs)
    taken = spans.groupBy("source_no", "start").agg(F.sum("n_words").alias("taken"))
    # Documents without words share a start with the next one, and have nothing taken.
    return placed.join(taken, ["source_no", "start"], "left").select(
        "doc_id", "size", "source_size", "target",
        F.when(F.col("size") > 0, F.coalesce("taken", F.lit(0))).otherwise(F.lit(0)).cast("long").alias("taken"),
    )


def mixed_texts(docs: DataFrame) -> DataFrame:
    """The mix itself: the rows of ``docs`` (with ``doc_id, source, text, n_chars``) cut and repeated as the mix uses them.

    A document that a block holds whole keeps its text; of others, each row has the words that
    one slot takes. All other columns keep their values, ``n_chars`` counts the new text.
    Rows with the same doc_id or none are documents of their own.
    """
    rows = with_row_keys(docs)
    sizes = rows.select("doc_id", "source", word_count("text").alias("size"), F.xxhash64("text").alias("_text"), "_row")
    placed, spans = mix_sources(sizes, keys=("_text", "_row"))
    named = spans.join(placed.where("size > 0").select("_row", "size", "source_no", "start"), ["source_no", "start"])
    span = F.struct("size", "first_word", "n_words").alias("_span")  # one name, so that columns of docs cannot clash
    used = named.select("_row", span)
    words = F.regexp_extract_all("text", F.lit(rf"[\x20\x09-\x0D]*{WORD_PATTERN}"), F.lit(0))
    part = F.array_join(F.slice(words, F.col("_span.first_word").cast("int") + 1, F.col("_span.n_words").cast("int")), "")
    text = F.when(F.col("_span.n_words") == F.col("_span.size"), F.col("text")).otherwise(part)
    mixed = rows.join(used, "_row").withColumn("text", text)
    return mixed.withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)
