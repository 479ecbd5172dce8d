"""Keep the history of all published values, run by run.

The history follows a change feed as a reader of its own: it takes each run that the feed has
logged and that it hasn't taken yet, in order. It can stop at any point, and a later call goes
on from the last run that it logged itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tidemark import schemas
from tidemark.operators.published import next_values
from tidemark.sources.state import FeedState

VALUES = "values"


def recorded(history: FeedState) -> DataFrame:
    """All values with the time in which they were in force: what each run ended, and what the last one left."""
    last = history.last_committed()
    rows = history.versions(VALUES, schemas.VALUE_HISTORY)
    return rows.filter(F.col("valid_to").isNotNull() | (F.col("run_id") == F.lit(last))).drop("run_id")


def follow(feed: FeedState, history: FeedState) -> DataFrame:
    """Take the runs of ``feed`` that ``history`` doesn't hold yet; returns all recorded values."""
    spark, last = feed.spark, history.last_committed()
    runs = feed.logged_runs().filter(F.col("id") > F.lit(last or 0)).orderBy("id").collect()
    for run in runs:
        if last is None:
            current = spark.createDataFrame([], schemas.VALUE_HISTORY)
        else:
            current = history.version(VALUES, last, schemas.VALUE_HISTORY).filter(F.col("valid_to").isNull())
        staged = feed.version("staging", run.id, schemas.STAGED_WITH_FLAG)
        counted = Observation("values")
        history.write(VALUES, run.id, next_values(current, staged, run.runtime), observe=counted)
        history.commit(run.id, run.runtime, counted.get["rows"])
        last = run.id
    return recorded(history)
