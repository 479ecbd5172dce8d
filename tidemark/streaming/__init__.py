"""Structured Streaming versions of the change detection, for inputs that arrive as files.

Each stream keeps its progress in a checkpoint folder and writes to a file sink whose
commit log makes delivery exactly-once: a restarted stream resumes after the last
committed batch, neither losing nor repeating rows.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tidemark.sources.state import new_state_root


def run_to_completion(spark: SparkSession, writer: DataStreamWriter, out: str, ckpt: str) -> None:
    """Process everything available now, in as many batches as the source's file limit
    gives, then stop."""
    q = writer.format("parquet").option("path", out).option("checkpointLocation", ckpt) \
        .trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))


def stream_folders(spark: SparkSession, name: str, folder: str | None) -> tuple[str, str]:
    root = folder or new_state_root(spark, name)
    return os.path.join(root, "out"), os.path.join(root, "checkpoint")


def read_sink(spark: SparkSession, out: str, schema) -> DataFrame:
    return spark.read.schema(schema).parquet(out)
