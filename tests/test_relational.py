"""The generic table-mutation and join helpers on small made-up rows."""

from pyspark.sql import functions as F

from tidemark import session
from tidemark.operators.relational import (
    changed_since,
    delete_matching,
    first_per_key,
    marker,
    merge_update,
    small,
    update_where,
)


def rows(df, *cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=repr)


def test_merge_update_touches_only_matched_rows(spark):
    target = spark.createDataFrame([(1, "a", "old"), (1, "b", "old"), (2, "a", "old"), (1, None, "old"), (4, "a", "old")], "k int, f string, v string")
    source = spark.createDataFrame([(1, "a", "new"), (1, None, None), (3, "a", "new"), (4, "a", "new")], "k int, g string, v string")
    out = merge_update(target, source, {"k": "k", "f": "g"}, "v", only_where=F.col("k") < 4)
    assert rows(out, "k", "f", "v") == sorted(
        [(1, "a", "new"), (1, "b", "old"), (2, "a", "old"), (1, None, None), (4, "a", "old")], key=repr)


def test_update_where_and_null_condition(spark):
    df = spark.createDataFrame([("Y", "N"), ("Y", None), (None, "N")], "a string, b string")
    cond = F.coalesce((F.col("a") == "Y") & (F.col("b") == "N"), F.lit(False))
    assert rows(update_where(df, cond, b=F.lit("Y")), "a", "b") == sorted([
        (None, "N"), ("Y", None), ("Y", "Y")], key=repr)


def test_delete_matching_keeps_rows_whose_test_is_null(spark):
    df = spark.createDataFrame([(1, "x"), (1, None), (1, "keep"), (2, "x")], "k int, name string")
    keys = spark.createDataFrame([(1,)], "k int")
    out = delete_matching(df, keys, ["k"], F.col("name") != "keep")
    assert rows(out, "k", "name") == sorted([(1, None), (1, "keep"), (2, "x")], key=repr)


def test_marker_never_multiplies_rows(spark):
    left = spark.createDataFrame([(1,), (2,), (None,)], "k int")
    keys = spark.createDataFrame([(1,), (1,), (None,)], "k int")
    out = marker(left, keys, ["k"], "hit")
    assert out.count() == 3
    assert rows(out.fillna(-1, ["k"]), "k", "hit") == [(-1, False), (1, True), (2, False)]


def test_first_per_key(spark):
    df = spark.createDataFrame([(1, 5, "a"), (1, 7, "b"), (2, None, "c"), (2, 1, "d")], "k int, o int, v string")
    out = first_per_key(df, ["k"], [F.col("o").desc_nulls_last()])
    assert rows(out, "k", "v") == [(1, "b"), (2, "d")]


def test_changed_since_is_open_below_and_closed_above(spark):
    import datetime as dt

    d = dt.datetime
    df = spark.createDataFrame([(d(2020, 1, 10),), (d(2020, 1, 11),), (d(2020, 1, 20),), (None,)], "t timestamp_ntz")
    assert changed_since(df, "t", d(2020, 1, 10), d(2020, 1, 20)).count() == 2
    assert changed_since(df, "t", None, None).count() == 3


def test_small_broadcasts_only_under_the_bound(spark):
    df = spark.range(10)
    hinted = small(df, df, limit=80)._jdf.queryExecution().analyzed().toString()
    plain = small(df, df, limit=79)._jdf.queryExecution().analyzed().toString()
    assert "broadcast" in hinted.lower() and "broadcast" not in plain.lower()


def test_shuffles_start_with_partitions_for_the_input(spark):
    child = spark.newSession()
    session.apply_recommended(child, 100 << 40)
    assert child.conf.get(session.INITIAL_PARTITIONS) == str((100 << 40) // session.PARTITION_BYTES)
    session.apply_recommended(child, 1)  # keeps what is set
    assert child.conf.get(session.INITIAL_PARTITIONS) != "200"
