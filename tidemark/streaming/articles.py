"""Continuous detection of articles whose marketplace characteristic changed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tidemark import schemas
from tidemark.operators.articles import MARKETPLACE, MARKETPLACE_YES
from tidemark.sources.tables import Tables
from tidemark.streaming import read_sink, run_to_completion, stream_folders

CHANGED = StructType([StructField("matnr", StringType(), True)])


def article_changes(articles: DataFrame, chars_stream: DataFrame, since) -> DataFrame:
    """Distinct articles with a streamed marketplace characteristic (value 0001) updated
    after ``since``. Article-master changes alone do not qualify.

    De-duplication keeps one state entry per article ever seen, so its state is bounded
    by the article count and spread over the state store's partitions.
    """
    c = chars_stream.filter(
        (F.col("atinn") == MARKETPLACE) & (F.col("atwrt") == MARKETPLACE_YES)
        & (F.col("last_update_ts") > F.lit(since) if since is not None else F.lit(True)))
    keyed = c.select(F.col("objek").alias("matnr")).join(articles.select("matnr"), "matnr", "left_semi")
    return keyed.dropDuplicates(["matnr"])


def detect_article_changes(spark: SparkSession, t: Tables, source: str, since,
                           folder: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Run the detection over the Parquet files of ``source`` (a folder or glob) until caught
    up; returns the sink."""
    limit = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    stream = spark.readStream.schema(schemas.ARTICLE_CHARS).options(**limit).parquet(source)
    out, ckpt = stream_folders(spark, "article_change_stream", folder)
    run_to_completion(spark, article_changes(t.articles, stream, since).writeStream.outputMode("append"), out, ckpt)
    return read_sink(spark, out, CHANGED)
