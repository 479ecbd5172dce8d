"""Shortened texts: any two texts within some edits of each other meet under one of them."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tidemark import jobs
from tidemark.operators.suggestions import shortened

texts = st.lists(st.tuples(st.text("abé", max_size=6), st.text("abé", max_size=6)), min_size=40, max_size=80)


@settings(max_examples=3, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(texts)
def test_near_texts_share_a_shortened_one(spark, pairs):
    rows = spark.createDataFrame(pairs, "a string, b string")
    one, other = (F.flatten(F.array(*shortened(F.col(c), 2))) for c in "ab")
    missed = rows.filter((F.levenshtein("a", "b") <= 2) & ~F.arrays_overlap(one, other))
    assert missed.count() == 0


def test_deletions_of_a_short_text(spark):
    row = spark.createDataFrame([("aab",)], "a string").select(*[c.alias(str(i)) for i, c in enumerate(shortened(F.col("a"), 4))]).first()
    assert [set(x) for x in row] == [{"aab"}, {"ab", "aa"}, {"a", "b"}, {""}, set()]


def test_index_of_shortened_texts_is_not_broadcast(spark, data_dir):
    plan = jobs.reference_suggestions(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    joins = [line for line in plan.splitlines() if "Join" in line and "spelling" in line]
    assert joins and all("SortMergeJoin" in line for line in joins)
