"""The target that runs leave behind: its history, its drift from the workbooks, and shared names.

All rows are made up for the tests.
"""

import datetime as dt
import random
from collections import defaultdict

from pyspark.sql import functions as F

from tidemark import schemas
from tidemark.operators import names as N
from tidemark.operators.published import next_values, published_records, values_at
from tidemark.plans.value_history import follow
from tidemark.sources.state import FeedState

D = dt.datetime
RUNS = [D(2026, 1, day) for day in range(1, 6)]


def record(row_id, field, value, modified=D(2025, 1, 1), deleted=False):
    mag = "MAG_DELETE" if deleted else "MAG"
    return (1, mag, 10, "T", 999999 if deleted else row_id, 1, "B", 1, "2026", "Spring", "SP26", field, value, 1, 10, modified, modified, "N", None)


def staged_run(choice):
    rows = []
    for row in choice.sample(range(4), 2):
        rows.append(record(row, "Name", f"10PC{row % 3}"))
        rows += [record(row, choice.choice("FGH"), choice.choice(["a", "b", "A", "", None]), D(2025, 1, choice.randint(1, 3))) for _ in range(3)]
    return rows + [record(0, "Name", f"10PC{n}", deleted=True) for n in choice.sample(range(3), 1)]


def test_history_holds_the_target_after_each_run(spark, tmp_path):
    choice = random.Random(4)
    feed = FeedState(spark, str(tmp_path / "feed"), {})
    own = FeedState(spark, str(tmp_path / "history"), {})
    sent = None
    for i, ts in enumerate(RUNS, 1):
        run = spark.createDataFrame(staged_run(choice) if i != 4 else [], schemas.STAGED_WITH_FLAG)
        feed.write("staging", i, run)
        feed.commit(i, ts, 0)
        if i in (1, 4, 5):  # several runs may be taken at once
            history = follow(feed, own)
        run = run.select(F.lit(i).cast("long").alias("run_id"), F.lit(ts).cast("timestamp_ntz").alias("runtime"), "*")
        sent = run if sent is None else sent.unionByName(run)
    stretches = [tuple(r) for r in history.collect()]
    assert follow(feed, own).count() == len(stretches) == len(set(stretches))
    for i, ts in enumerate(RUNS, 1):
        then = {r[:3] for r in stretches if r[3] <= ts and (r[4] is None or r[4] > ts)}
        assert then == {tuple(r)[:3] for r in published_records(sent.filter(F.col("run_id") <= i)).collect()}
    by_field = defaultdict(list)
    for r in sorted(stretches, key=lambda r: r[3]):
        by_field[r[:2]].append(r)
    for rows in by_field.values():  # an unchanged value is one stretch
        assert all(a[4] <= b[3] and (a[4] < b[3] or a[2] != b[2]) for a, b in zip(rows, rows[1:]))


def test_values_at_any_moment(spark):
    history = spark.createDataFrame([("n", "F", "a", D(2026, 1, 1), D(2026, 1, 3)), ("n", "F", None, D(2026, 1, 3), None)], schemas.VALUE_HISTORY)
    times = [D(2025, 12, 31), D(2026, 1, 1), D(2026, 1, 2, 23), D(2026, 1, 3), D(2030, 1, 1)]
    asked = spark.createDataFrame([("n", "F", t) for t in times] + [("m", "F", times[1])], "name string, sf_fieldname string, at timestamp_ntz")
    got = {(r.name, r.at): (r.fieldvalue, r.valid_from) for r in values_at(history, asked).collect()}
    assert [got["n", t] for t in times] == [(None, None), ("a", times[1]), ("a", times[1]), (None, times[3]), (None, times[3])]
    assert got["m", times[1]] == (None, None)


def test_a_value_sent_again_after_its_deletion_goes_on(spark):
    current = spark.createDataFrame([("10PC1", "F", "a", RUNS[0], None), ("10PC1", "G", "b", RUNS[0], None)], schemas.VALUE_HISTORY)
    rows = [record(0, "Name", "10PC1", deleted=True), record(1, "Name", "10PC1"), record(1, "F", "a")]
    found = next_values(current, spark.createDataFrame(rows, schemas.STAGED_WITH_FLAG), RUNS[1])
    assert {tuple(r) for r in found.collect()} == {("10PC1", "F", "a", RUNS[0], None), ("10PC1", "G", "b", RUNS[0], RUNS[1])}


def test_drift_finds_each_planted_difference_and_nothing_else(spark, tmp_path):
    schema = "name string, sf_fieldname string, value string"
    rows = {(f"n{i}", f): f"v{i % 7}" for i in range(3000) for f in ("F", "G")}
    other = dict(rows)
    other["n5", "F"], other["n6", "G"] = "new", "V6"
    del other["n7", "F"]
    other["n8", "H"] = "more"

    def table(values):
        return spark.createDataFrame([(*k, v) for k, v in values.items()], schema)

    found = N.target_drift(table(rows), table(other), str(tmp_path / "a")).collect()
    assert {tuple(r) for r in found} == {("n5", "F", "v5", "new"), ("n6", "G", "v6", "V6"), ("n7", "F", "v0", None), ("n8", "H", None, "more")}
    assert not N.target_drift(table(rows), table(rows), str(tmp_path / "b")).collect()
    assert spark.read.parquet(str(tmp_path / "a" / "names")).count() == 4  # values were compared for these alone


def test_name_conflicts_equal_a_comparison_of_all_entities(spark):
    choice = random.Random(9)
    texts = ["x", "X", "", None, "05-JAN-25", "2025-01-05"]
    cells = [(1 if r < 9 else 11, r, f, choice.choice(["PC1", "PC2", "1PC1"] if f == 3 else texts), D(2025, 1, 1), choice.choice([None, D(2025, 1, 1), D(2025, 1, 2)]))
             for r in range(12) for f in (3, 3, 6, 6, 184)]
    fields = {3: "Planning_Choice__c", 6: "F", 184: "G"}
    latest = {}
    for c in cells:
        value = (c[5] is not None, c[5] or D(1, 1, 1), c[4], c[3] is not None, c[3] or "")
        latest[c[:3]] = max(latest.get(c[:3], value), value)
    value = {k: {"05-JAN-25": "2025-01-05"}.get(v[4], v[4]) or None for k, v in latest.items()}
    by_name = defaultdict(list)
    for book, row, f in value:
        if f == 3 and value[book, row, f]:
            by_name[f"{book}{value[book, row, f]}"].append((book, row))
    expected = set()
    for name, entities in by_name.items():
        for f, field in fields.items():
            if len({value.get((*e, f)) for e in entities}) > 1:
                expected |= {(name, field, *e, value.get((*e, f))) for e in entities}
    frame = spark.createDataFrame(cells, schemas.CELLS)
    names = spark.createDataFrame([(i, n) for i, n in fields.items()], "fields_id int, sf_fieldname string")
    field_map = spark.createDataFrame([(i, n, 1, "N", "N") for i, n in fields.items()], schemas.FIELD_MAP)
    found = N.name_conflicts(frame.join(names, "fields_id"), N.entity_names(frame), field_map)
    assert {tuple(r) for r in found.collect()} == expected != set()
