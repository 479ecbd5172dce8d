"""Streams resume from their checkpoint: a restart neither loses nor repeats rows."""

import os
import tempfile

from pyspark.sql import functions as F

from tests.compare import diff, duckdb_rows, spark_counter, sql_counter
from tidemark import jobs, schemas
from tidemark.sources.tables import Tables
from tidemark.streaming.adoptions import follow_adoptions
from tidemark.streaming.articles import detect_article_changes
from tidemark.streaming.cells import capture_cell_changes
from tidemark.streaming.sessions import follow_sessions


def _land(spark, df, folder, name):
    df.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, name))


def test_cell_stream_resumes_without_loss_or_repeats(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    t = Tables(spark, root)
    cells = spark.read.schema(schemas.CELLS).parquet(os.path.join(root, "cells.parquet"))
    landing, work = tempfile.mkdtemp(prefix="landing-"), tempfile.mkdtemp(prefix="stream-")
    first, second = cells.filter(F.col("row_id") % 2 == 0), cells.filter(F.col("row_id") % 2 == 1)
    _land(spark, first, landing, "part-a")
    source = os.path.join(landing, "*")
    after_first = capture_cell_changes(spark, t, source, None, folder=work).count()
    _land(spark, second, landing, "part-b")
    after_second = capture_cell_changes(spark, t, source, None, folder=work).count()
    again = capture_cell_changes(spark, t, source, None, folder=work).count()
    whole = capture_cell_changes(spark, t, source, None, folder=tempfile.mkdtemp(prefix="stream-")).count()
    assert 0 < after_first < after_second
    assert after_second == again == whole


def test_article_stream_keeps_each_article_once(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    t = Tables(spark, root)
    chars = spark.read.schema(schemas.ARTICLE_CHARS).parquet(os.path.join(root, "article_chars.parquet"))
    landing, work = tempfile.mkdtemp(prefix="landing-"), tempfile.mkdtemp(prefix="stream-")
    _land(spark, chars, landing, "part-a")
    _land(spark, chars, landing, "part-b")          # the same rows arrive twice
    out = detect_article_changes(spark, t, os.path.join(landing, "*"), None, folder=work)
    assert out.count() == out.distinct().count() > 0


def _land_in_parts(spark, cells, landing, follow):
    """Land cells in three parts, in no order of time, and follow them after each."""
    for i in range(3):
        _land(spark, cells.filter(F.pmod(F.hash(*cells.columns), F.lit(3)) == i), landing, f"part-{i}")
        found = follow()
    return found


def test_sessions_and_adoptions_are_right_after_restarts(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    t = Tables(spark, root)
    for name, call in (
        ("edit_sessions", lambda source, work: follow_sessions(spark, source, work)),
        ("adoption_stream", lambda source, work: follow_adoptions(spark, t, source, work)),
    ):
        landing, work = tempfile.mkdtemp(prefix="landing-"), tempfile.mkdtemp(prefix="stream-")
        found = _land_in_parts(spark, t.cells, landing, lambda: call(os.path.join(landing, "*"), work))
        columns, rows = duckdb_rows(root, jobs.reference_sql(name))
        got, want = spark_counter(found, columns), sql_counter(columns, rows, columns)
        assert got == want, diff(got, want)
