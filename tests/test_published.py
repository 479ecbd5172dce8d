"""Histories of several runs: ledger versions, field counts, published records, article runs."""

import os
from collections import defaultdict

from pyspark.sql import functions as F

from tidemark import jobs
from tidemark.operators.published import published_records, staged_field_counts
from tidemark.plans.replay import change_feed_history
from tidemark.sources.tables import Tables

LEAST = ""


def _later(a):
    return (a.modified_date is not None, str(a.modified_date), a.fieldvalue is not None, (a.fieldvalue or LEAST).encode())


def test_published_records_equal_runs_applied_one_by_one(spark, data_dir):
    t = Tables(spark, os.path.join(data_dir, "odd"))
    staged = change_feed_history(spark, t, jobs.REPLAY_TIMES, "staged")
    rows = staged.collect()
    target = {}
    for run in sorted({r.run_id for r in rows}):
        mine = [r for r in rows if r.run_id == run]
        deleted = {r.fieldvalue for r in mine if r.mag_name == "MAG_DELETE" and r.sf_fieldname == "Name"}
        target = {k: v for k, v in target.items() if k[0] not in deleted}
        names, sent = defaultdict(set), defaultdict(list)
        mine = [r for r in mine if r.mag_name != "MAG_DELETE"]
        for r in mine:
            if r.sf_fieldname == "Name":
                names[r.magtemplates_id, r.row_id].add(r.fieldvalue)
        for r in mine:
            if r.sf_fieldname not in ("Name", "Planning_Choice__c", "NEW_ADD_DELETE__c"):
                for name in names[r.magtemplates_id, r.row_id]:
                    sent[name, r.sf_fieldname].append(r)
        for key, values in sent.items():
            best = max(values, key=_later)
            target[key] = best.fieldvalue, best.runtime
    got = {(r.name, r.sf_fieldname): (r.fieldvalue, r.runtime) for r in published_records(staged).collect()}
    assert got == target and got
    counts = staged_field_counts(staged).collect()
    assert sum(r.records for r in counts) == len(rows)
    assert sum(r.absent for r in counts) == sum(not r.fieldvalue for r in rows)


def test_ledger_versions_follow_each_other(spark, data_dir):
    found = jobs.ledger_history(spark, os.path.join(data_dir, "odd"))
    runs = [r.run_id for r in found.select("run_id").distinct().orderBy("run_id").collect()]
    assert len(runs) == 3 and runs[2] - runs[0] == 2
    new = found.filter(F.col("date_created") == F.col("runtime"))
    assert new.join(found.select(F.col("run_id").alias("later"), "magtemplates_id", "planning_choice"),
                    ["magtemplates_id", "planning_choice"]).filter("later < run_id").count() == 0


def test_article_runs_export_only_what_changed_since(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    found = jobs.article_feed_replay(spark, root)
    assert found.count() == found.distinct().count() > 0
    assert {r.run_id for r in found.select("run_id").distinct().collect()} <= {2, 3, 4}
    once = jobs.article_record(spark, root)
    assert found.select("article").distinct().exceptAll(once.select("article").distinct()).count() == 0


def test_fibre_records_are_added_to_a_run(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    plain, with_texts = jobs.change_feed(spark, root), jobs.change_feed_with_fibre(spark, root)
    extra = with_texts.exceptAll(plain)
    assert plain.exceptAll(with_texts).count() == 0
    assert extra.count() == extra.filter("sf_fieldname = 'Fiber_Content__c'").count() > 0
