"""Every job with a reference DuckDB statement returns the same multiset of rows.

Run on the smallest scale and on the copy with nulls, repeated rows and repeated keys.
"""

import os

import pytest

from tests.compare import diff, duckdb_rows, spark_counter, sql_counter
from tidemark import jobs

SCALES = ["sf0.001", "odd"]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", jobs.sql_names())
def test_job_matches_reference_sql(spark, data_dir, scale, name):
    root = os.path.join(data_dir, scale)
    cols, rows = duckdb_rows(root, jobs.reference_sql(name))
    got = spark_counter(getattr(jobs, name)(spark, root), cols)
    want = sql_counter(cols, rows, cols)
    assert got == want, diff(got, want)
