"""From raw documents to packed training sequences, in five stages.

Each stage takes the table that the stage before it wrote. All but the last
return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hammerprice.llm import mixing, ngram_join, packing, quality, toxicity
from hammerprice.llm.common import read_corpus, with_row_keys
from hammerprice.session import new_work_dir


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that the quality classifier rejects."""
    model = quality.fit_quality(docs, read_corpus(spark, sf_dir, "labels"))
    return docs.where(quality.quality_score(model) >= quality.THRESHOLD)


def drop_toxic_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that the toxicity classifier finds toxic."""
    model = toxicity.fit_toxicity(docs, read_corpus(spark, sf_dir, "labels"))
    return docs.where(toxicity.toxicity_score(model) < toxicity.THRESHOLD)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates, the one with the smallest id.

    Each row counts by its text: of rows that repeat a document one stays, and of copies without an id
    one stays if no copy has an id. Texts without words are a group if they have the same id or none.
    """
    rows = with_row_keys(docs)
    groups = ngram_join.link_texts(rows.select(F.col("_row").alias("doc_id"), "text")).withColumnRenamed("doc_id", "_row")
    named = rows.select("_row", "doc_id", F.xxhash64("text").alias("hash")).join(groups, "_row")
    worded = F.col("n_shingles") > 0
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "hash", "_row"))
    kept = named.groupBy(F.when(worded, F.col("component_id")), F.when(~worded, F.col("doc_id"))).agg(first["_row"].alias("_row"))
    return rows.join(kept.select("_row"), "_row").select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut and repeat documents so that the sources have their target weights."""
    return mixing.mixed_texts(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the texts into sequences without two texts of one source or document."""
    return packing.pack_texts(docs)


STAGES = [
    ("quality", keep_good_texts),
    ("toxicity", drop_toxic_texts),
    ("near_duplicates", drop_near_duplicates),
    ("mix", mix_sources),
    ("pack", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a corpus folder, each result written as Parquet and read again."""
    docs = read_corpus(spark, sf_dir, "documents").select("doc_id", "text", "lang", "source", "n_chars")
    for name, stage in STAGES:
        path = new_work_dir(spark, f"corpus-{name}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
