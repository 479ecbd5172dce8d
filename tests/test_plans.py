"""Plan shape: built-in expressions only, no cartesian products, pushed-down windows."""

import datetime as dt
import os

from tests.fixtures import RUN_TS
from tidemark import jobs
from tidemark.operators.workbook import delta_extract
from tidemark.plans import change_feed as CF
from tidemark.sources.tables import Tables

FORBIDDEN = ["PythonUDF", "BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
             "BroadcastNestedLoopJoin"]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_change_feed_plan_has_no_udf_or_cartesian_product(spark, data_dir):
    t = Tables(spark, os.path.join(data_dir, "sf0.001"))
    plan = plan_of(CF.change_feed_parts(t).staged)
    for word in FORBIDDEN:
        assert word not in plan, word


def test_delta_window_reaches_the_scan(spark, data_dir):
    plan = plan_of(jobs.changed_cells(spark, os.path.join(data_dir, "sf0.001")))
    assert "PushedFilters: [IsNotNull(modified_date), GreaterThan(modified_date" in plan


def test_article_window_reaches_the_scans(spark, data_dir):
    plan = plan_of(jobs.changed_articles(spark, os.path.join(data_dir, "sf0.001")))
    assert "GreaterThan(last_update_ts" in plan
    for word in FORBIDDEN:
        assert word not in plan, word


def test_article_lookups_share_the_changed_articles(spark, data_dir):
    plan = plan_of(jobs.article_record(spark, os.path.join(data_dir, "sf0.001")))
    assert "GreaterThan(last_update_ts" not in plan


def test_fixed_tables_are_broadcast(spark, data_dir):
    plan = plan_of(jobs.mapped_cells(spark, os.path.join(data_dir, "sf0.001")))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_delta_extract_pushes_the_window_to_the_cell_scan(spark, data_dir):
    t = Tables(spark, os.path.join(data_dir, "sf0.001"))
    plan = plan_of(delta_extract(CF.workbook(t, window=(RUN_TS - dt.timedelta(days=1), RUN_TS))))
    assert "PushedFilters: [IsNotNull(modified_date), GreaterThan(modified_date" in plan
    for word in FORBIDDEN:
        assert word not in plan, word


def test_key_cell_scan_prunes_columns_and_fields(spark, data_dir):
    t = Tables(spark, os.path.join(data_dir, "sf0.001"))
    plan = plan_of(CF.workbook(t).key_cells)
    assert "In(fields_id" in plan or "fields_id IN" in plan
