"""Continuous view of the planning choices in each workbook, against the ledger of exported ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark import schemas
from tidemark.operators.ledger import PAIR
from tidemark.operators.names import current_choices
from tidemark.operators.relational import fixed, marker
from tidemark.operators.workbook import CHOICE
from tidemark.sources.tables import Tables
from tidemark.streaming import read_sink, run_to_completion, stream_folders


def adoption_states(cells: DataFrame, templates: DataFrame, seasons: DataFrame, ledger: DataFrame) -> DataFrame:
    """Per workbook and planning choice, the number of ``entities`` that hold it now and its ``state``: 'D'
    (exported, but none holds it), 'N' (first load, or a workbook that the ledger doesn't know), 'A'
    (not in the ledger yet) or null (known)."""
    watched = templates.join(fixed(seasons.filter(F.col("track_delta") == "Y").select(F.col("id").alias("seasons_id"), "initial_data_loaded")), "seasons_id")
    watched = watched.select(F.col("id").alias("magtemplates_id"), F.coalesce(F.col("initial_data_loaded") == "N", F.lit(False)).alias("first_load"))
    held = current_choices(cells).join(watched, "magtemplates_id").withColumnRenamed("choice", "planning_choice")
    held = held.groupBy(*PAIR, "first_load").agg(F.count("*").alias("entities"))
    known = ledger.select(*PAIR).distinct()
    rows = marker(marker(held, known, PAIR, "known_pair"), known, ["magtemplates_id"], "known_workbook")
    state = F.when(F.col("first_load") | ~F.col("known_workbook"), "N").when(~F.col("known_pair"), "A")
    gone = known.join(held, PAIR, "left_anti").select(*PAIR, F.lit(0).cast("long").alias("entities"), F.lit("D").alias("state"))
    return rows.select(*PAIR, "entities", state.alias("state")).unionByName(gone)


def follow_adoptions(spark: SparkSession, t: Tables, source: str, folder: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Take the planning-choice cells in the Parquet files of ``source`` (a folder or glob) that haven't been
    taken yet; returns the states of all choices.

    The current choice of an entity is the greatest by time, in whatever order edits arrive, so the
    edits taken so far are all the state there is. ``folder`` keeps them and the stream's progress.
    """
    limit = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    stream = spark.readStream.schema(schemas.CELLS).options(**limit).parquet(source)
    out, ckpt = stream_folders(spark, "adoption_stream", folder)
    run_to_completion(spark, stream.filter(F.col("fields_id") == CHOICE).writeStream.outputMode("append"), out, ckpt)
    return adoption_states(read_sink(spark, out, schemas.CELLS), t.templates, t.seasons, t.adoptions)
