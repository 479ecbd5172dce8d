"""The date rules against a brute-force Python statement of them, on generated text."""

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tidemark.functions.dates import MONTHS, normalised_date

DMY = re.compile(r"([0-9]{1,2})-([A-Za-z]{3})-([0-9]{2})")
MDY = re.compile(r"([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})")


def iso(y: int, m: int, d: int):
    try:
        return dt.date(y, m, d).isoformat()
    except ValueError:
        return None


def expected(v, text_date):
    if v is None:
        return None
    if len(v) <= 9 and v.count("-") == 2:
        m = DMY.fullmatch(v)
        if m and m.group(2).upper() in MONTHS:
            r = iso(2000 + int(m.group(3)), MONTHS.index(m.group(2).upper()) + 1, int(m.group(1)))
            if r:
                return r
    if text_date == "Y" and "/" in v[:4]:
        part = v if len(v) <= 10 else (v.split(",", 1)[0] if "," in v else None)
        m = MDY.fullmatch(part) if part is not None else None
        if m:
            r = iso(int(m.group(3)), int(m.group(1)), int(m.group(2)))
            if r:
                return r
    return v


digits = st.integers(0, 39).map(str)
month = st.sampled_from(MONTHS + ["Jan", "jan", "sEp", "XYZ", "MA"])
dmy = st.builds(lambda d, m, y: f"{d}-{m}-{y}", digits, month, st.integers(0, 99).map(lambda y: f"{y:02d}"))
mdy = st.builds(lambda m, d, y: f"{m}/{d}/{y}", st.integers(0, 14).map(str), digits,
                st.sampled_from(["2019", "2024", "2025", "19", "0000", "2100"]))
suffix = st.sampled_from(["", ", 3:04 PM", ",", " 15:04", ",x"])
values = st.one_of(
    dmy, st.builds(str.__add__, mdy, suffix), st.text(alphabet="0123456789-/, ABCjanSEP", max_size=14),
    st.none())
cases = st.lists(st.tuples(values, st.sampled_from(["Y", "N", None])), min_size=1, max_size=40)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(cases)
def test_rules_match_brute_force(spark, batch):
    df = spark.createDataFrame(batch, "v string, f string")
    got = [r.n for r in df.select(normalised_date(F.col("v"), F.col("f")).alias("n")).collect()]
    assert got == [expected(v, f) for v, f in batch]
