"""The three date rules on hand-written values, including shapes they must leave alone."""

import pytest
from pyspark.sql import functions as F

from tidemark.functions.dates import date_shape, normalised_date, readable_date

CASES = [
    # value, text_date flag, expected
    ("05-JAN-25", "N", "2025-01-05"),
    ("5-jan-99", "N", "2099-01-05"),
    ("1/5/2019", "Y", "2019-01-05"),
    ("1/5/2019", "N", "1/5/2019"),
    ("1/5/2019, 3:04 PM", "Y", "2019-01-05"),
    ("12/31/2025,x", "Y", "2025-12-31"),
    ("S-M-L", "N", "S-M-L"),
    ("2/30/2019", "Y", "2/30/2019"),
    ("1/5/19", "Y", "1/5/19"),
    ("1/5/2019 15:04", "Y", "1/5/2019 15:04"),
    (" 1/5/2019", "Y", " 1/5/2019"),
    ("31-FEB-25", "N", "31-FEB-25"),
    ("2025-01-05", "Y", "2025-01-05"),
    ("05.01.2025", "Y", "05.01.2025"),
    ("TBD", "Y", "TBD"),
    ("5-JAN-25\n", "N", "5-JAN-25\n"),
    ("1/5/2025\n", "Y", "1/5/2025\n"),
    (None, "Y", None),
    ("", "Y", ""),
]


@pytest.fixture(scope="module")
def rows(spark):
    df = spark.createDataFrame([(v, f) for v, f, _ in CASES], "v string, f string")
    once = normalised_date(F.col("v"), F.col("f"))
    return df.select("v", "f", once.alias("once")).select(
        "v", "f", "once", normalised_date(F.col("once"), F.col("f")).alias("twice"),
        readable_date(F.col("v")).alias("readable"), date_shape(F.col("v")).alias("shape")).collect()


def test_rules(rows):
    got = [(r.v, r.f, r.once) for r in rows]
    assert got == [(v, f, e) for v, f, e in CASES]


def test_idempotent(rows):
    assert all(r.once == r.twice for r in rows)


def test_readable_matches_rewrite_for_date_fields(rows):
    for r in rows:
        if r.f == "Y":
            assert r.readable == (r.once != r.v and r.v is not None), r.v


def test_shapes(rows):
    shapes = {r.v: r.shape for r in rows}
    assert shapes["S-M-L"] == "dmy"
    assert shapes["1/5/2019"] == "mdy"
    assert shapes["1/5/2019, 3:04 PM"] == "mdy_time"
    assert shapes[""] == "absent" and shapes[None] == "absent"
    assert shapes["05.01.2025"] == "other"
