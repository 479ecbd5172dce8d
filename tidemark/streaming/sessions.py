"""Continuous grouping of cell edits into editing sessions per workbook."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemark import schemas
from tidemark.streaming import read_sink, run_to_completion, stream_folders

EDITS = StructType([schemas.CELLS[c] for c in ("magtemplates_id", "row_id", "modified_date")])
GAP_MINUTES = 30


def edit_sessions(edits: DataFrame, gap_minutes: int = GAP_MINUTES) -> DataFrame:
    """Per workbook, runs of edits with no pause longer than the gap: ``session_start``, ``session_end``, the
    number of ``edits``, repeated ones too, and of different ``entities``. Edits without a time are left out.

    Edits are put in order by the hour, so that a workbook with much of all edits fills no single
    task. From hour to hour only the last edit and the last start of a session are handed on.
    """
    time, book = F.col("modified_date"), "magtemplates_id"
    rows = edits.filter(time.isNotNull()).withColumn("hour", F.date_trunc("hour", time))
    within = Window.partitionBy(book, "hour").orderBy("modified_date")
    hours = Window.partitionBy(book).orderBy("hour")
    earlier = hours.rowsBetween(Window.unboundedPreceding, -1)
    gap = F.make_dt_interval(mins=F.lit(gap_minutes))

    ends = rows.groupBy(book, "hour").agg(F.max("modified_date").alias("last"))
    ends = ends.select(book, "hour", F.lag("last").over(hours).alias("last_before"))
    before = F.coalesce(F.lag("modified_date").over(within), "last_before")
    rows = rows.join(ends, [book, "hour"]).withColumn("before", before)
    rows = rows.withColumn("start", F.when(F.col("before").isNull() | (time - F.col("before") > gap), time))

    starts = rows.groupBy(book, "hour").agg(F.max("start").alias("start"))
    starts = starts.select(book, "hour", F.max("start").over(earlier).alias("start_before"))
    so_far = within.rangeBetween(Window.unboundedPreceding, Window.currentRow)  # with all edits of the same moment
    rows = rows.join(starts, [book, "hour"]).withColumn("session_start", F.coalesce(F.max("start").over(so_far), "start_before"))
    return rows.groupBy(book, "session_start").agg(
        F.max("modified_date").alias("session_end"), F.count("*").alias("edits"), F.count_distinct("row_id").alias("entities"))


def follow_sessions(spark: SparkSession, source: str, folder: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Take the edits in the Parquet files of ``source`` (a folder or glob) that haven't been taken yet; returns
    the sessions of all edits.

    A late edit can join two sessions however old they are, so no edit is dropped as too late: the
    stream keeps times and entities of all of them. ``folder`` keeps them and the stream's progress.
    """
    limit = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    stream = spark.readStream.schema(schemas.CELLS).options(**limit).parquet(source).select(*EDITS.names)
    out, ckpt = stream_folders(spark, "edit_sessions", folder)
    run_to_completion(spark, stream.filter(F.col("modified_date").isNotNull()).writeStream.outputMode("append"), out, ckpt)
    return edit_sessions(read_sink(spark, out, EDITS))
