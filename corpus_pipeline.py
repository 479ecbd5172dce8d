"""From raw documents to packed training sequences, one operator a stage.

Each stage takes all that the one before kept. It is written as Parquet in the shared
folder and read again, so that a lost executor or a rerun never goes back further than
one stage. All stages but the last return the columns of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import exact, mixing, neardup, packing, quality
from tidemark.llm.jobs import documents
from tidemark.sources.state import materialise, new_state_root


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Reject poor documents and cut lines that many documents of a source share."""
    return quality.keep_good(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def _without(docs: DataFrame, verdicts: DataFrame) -> DataFrame:
    """The documents that are kept. Rows with a null ``doc_id`` always stay; where a
    ``doc_id`` is repeated and one of its rows is kept, all of them stay."""
    gone = verdicts.groupBy("doc_id").agg(F.max("kept").alias("kept")).filter("not kept").select("doc_id")
    return docs.join(gone, "doc_id", "left_anti").select(docs.columns)


def exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one of each group of equal texts."""
    return _without(docs, exact.copies(docs))


def near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one of each class of near-duplicates."""
    return _without(docs, neardup.near_copies(docs))


def source_mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take each document as often as the mix of sources asks for: repeats are repeated rows.

    Rows with a null or repeated ``doc_id`` are told apart by their texts.
    """
    copies = mixing.mix_documents(docs).filter("copies > 0").select("doc_id", "key", F.col("copies").cast("int").alias("copies")).distinct()
    rows = docs.select(F.struct(*docs.columns).alias("doc"), F.xxhash64("text").alias("of_text"))
    rows = rows.join(copies, F.col("doc.doc_id").eqNullSafe(F.col("doc_id")) & (F.col("of_text") == F.col("key")))
    return rows.select("doc", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("doc.*")


def packed_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the mix into sequences of 2048 words; repeats of a document never share one."""
    return packing.pack(docs.select("doc_id", "source", mixing.n_words(F.col("text")).alias("size"), F.xxhash64("doc_id", "text").alias("cluster")))


STAGES = [
    ("quality rules", quality_rules),
    ("exact dedup", exact_copies),
    ("near-duplicate removal", near_copies),
    ("source mix", source_mix),
    ("sequence packing", packed_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder; returns where each document lies."""
    docs, root = documents(spark, folder), new_state_root(spark, "pipeline")
    for i, (_, stage) in enumerate(STAGES):
        docs = materialise(spark, stage(spark, docs, folder), f"{root}/{i}")
    return docs
