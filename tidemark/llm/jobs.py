"""One job per operator over the tables of a folder; each takes ``(spark, folder)``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import clusters, exact, lm, mixing, neardup, packing, pieces, quality, repeats, secrets, shards


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(os.path.join(folder, "documents.parquet"))


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics and verdict of each document."""
    return quality.quality_verdicts(documents(spark, folder))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """For each document, which of its equal texts stays."""
    return exact.copies(documents(spark, folder))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """For each document, what is left without passages of 200 bytes or more that occur elsewhere."""
    return repeats.remove_repeats(documents(spark, folder)).select(
        "doc_id", "n_bytes", "n_removed", F.size("spans").cast("long").alias("n_spans"), "kept_sha256")


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """For each document, the class of near-duplicates that it belongs to."""
    return neardup.near_copies(documents(spark, folder))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How often each document is taken to bring the sources to their target weights."""
    return mixing.mix_documents(documents(spark, folder))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document lies in sequences of 2048 words that keep copies and sources apart."""
    docs = documents(spark, folder)
    return packing.pack(docs.select(
        "doc_id", "source", mixing.n_words(F.col("text")).alias("size"), F.xxhash64(exact.normal(F.col("text"))).alias("cluster")))


def model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of each document under a model of the other documents."""
    return lm.score_texts(documents(spark, folder))


def piece_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Number of tokenizer pieces of each document."""
    return pieces.count_pieces(documents(spark, folder), pieces.vocabulary(pieces.default_vocabulary()))


def training_order(spark: SparkSession, folder: str) -> DataFrame:
    """Token sequences of all documents, read back from shards written in training order."""
    return shards.write_training_order(documents(spark, folder), shards.default_ranks())


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """The cluster of each vector, with how close the clusters are."""
    return clusters.cluster(spark.read.parquet(os.path.join(folder, "embeddings.parquet")))


#: Rules whose findings are also counted one by one
COUNTED = ("assign", "access", "hex")


def found_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds credentials, with counts and a digest for the most frequent kinds."""

    def of(*kinds: str) -> Column:
        return F.filter("spans", lambda s: s["kind"].isin(*kinds))

    found = secrets.find_secrets(documents(spark, folder))
    counts = [F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in COUNTED]
    counted = secrets.as_text(of(*COUNTED))
    return found.select("doc_id", *counts, F.sha2(counted, 256).alias("base_sha256"), secrets.as_text(F.col("spans")).alias("spans"))
