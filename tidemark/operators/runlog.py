"""The run log: high-water mark of the last run and the row a finished run appends."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark import schemas


def watermark_read(run_log: DataFrame) -> DataFrame:
    """One row: the greatest run id and the runtime logged by that run (not the latest
    runtime). Both are null for an empty log, meaning no lower bound."""
    return run_log.agg(
        F.max("id").alias("last_id"), F.max_by("runtime", "id").alias("since"))


def watermark(run_log: DataFrame):
    """``(last_id, since)`` on the driver: one row, used as literals so the time filter
    reaches the cell scan."""
    row = watermark_read(run_log).first()
    return row["last_id"], row["since"]


def run_log_next(spark: SparkSession, run_log: DataFrame, run_ts, records: int) -> DataFrame:
    """The log after a run: every row unchanged plus (last id + 1, run time, count)."""
    last_id, _ = watermark(run_log)
    row = spark.createDataFrame([((last_id or 0) + 1, run_ts, records)], schemas.RUN_LOG)
    return run_log.unionByName(row)
