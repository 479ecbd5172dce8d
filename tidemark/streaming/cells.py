"""Continuous capture of mapped cell edits in tracked workbooks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark import schemas
from tidemark.operators.workbook import Workbook, staged
from tidemark.sources.tables import Tables
from tidemark.streaming import read_sink, run_to_completion, stream_folders


def cell_changes(wb: Workbook, cells_stream: DataFrame, since) -> DataFrame:
    """Staged records for streamed cells of tracked seasons modified after ``since``.

    The template, season and field-map sides are static; each micro-batch joins them
    (broadcast when small) with no streaming state.
    """
    rows = cells_stream.filter(F.col("modified_date") > F.lit(since)) if since is not None else \
        cells_stream.filter(F.col("modified_date").isNotNull())
    modes = wb.tracked.select(F.col("id").alias("magtemplates_id"))
    rows = rows.join(modes, "magtemplates_id", "left_semi").join(wb.mapped(), "fields_id")
    return staged(wb, rows)


def capture_cell_changes(spark: SparkSession, t: Tables, source: str, since,
                         folder: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Run the capture over the Parquet files of ``source`` (a folder or glob) until caught
    up; returns the sink.

    ``folder`` keeps the sink and checkpoint; rerunning with the same folder continues
    where the last run stopped.
    """
    wb = Workbook(t.cells, t.templates, t.seasons, t.field_map)
    limit = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    stream = spark.readStream.schema(schemas.CELLS).options(**limit).parquet(source)
    out, ckpt = stream_folders(spark, "cell_change_stream", folder)
    run_to_completion(spark, cell_changes(wb, stream, since).writeStream.outputMode("append"), out, ckpt)
    return read_sink(spark, out, schemas.STAGED)
