"""Several runs against one state store: carry-over, idempotent retry, invariants."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.fixtures import RUN_TS, WATERMARK, base_rows, tables
from tidemark import jobs, schemas
from tidemark.plans import article_feed as AF
from tidemark.plans import change_feed as CF
from tidemark.sources.state import FeedState
from tidemark.sources.tables import Tables


def test_runs_carry_state_and_retry_is_idempotent(spark):
    rows = base_rows()
    rows["seasons"] = [(1, "2020", "Spring", "SP20", "Y", "N")]
    rows["adoptions"] = []
    rows["reporting"] = [(10, 0, "SP20", None, None, None, "Sky Blue", None, None, None, None,
                          None, None, None, None)]
    t = tables(spark, rows)
    state = FeedState(spark, tempfile.mkdtemp(prefix="state-"), CF.seed_state(t))

    first = CF.run(spark, t, state, RUN_TS)
    staged1 = first["staged"].count()
    assert staged1 > 0
    log = first["run_log"].orderBy("id").collect()
    assert (log[-1].id, log[-1].runtime, log[-1].records) == (2, RUN_TS, staged1)
    assert [r.initial_data_loaded for r in first["seasons"].collect()] == ["Y"]
    assert {(r.magtemplates_id, r.planning_choice) for r in first["ledger"].collect()} == {(10, "PC1")}
    def shape(schema):
        return [(f.name, f.dataType) for f in schema.fields]

    assert shape(first["staged"].schema) == shape(schemas.STAGED_WITH_FLAG)
    assert shape(first["archive"].schema) == shape(schemas.ARCHIVE)
    archive = first["archive"]
    assert archive.count() == staged1
    assert archive.select("id").distinct().count() == staged1
    assert archive.filter(F.col("backup_date") != F.lit(RUN_TS)).count() == 0

    # Nothing changed since: the next run stages nothing and logs zero.
    later = RUN_TS + dt.timedelta(days=1)
    second = CF.run(spark, t, state, later)
    assert second["staged"].count() == 0
    assert second["run_log"].filter(F.col("id") == 3).first().records == 0

    # A run that stops before its log row is invisible; rerunning gives the same output.
    edited = dict(rows)
    edited["cells"] = rows["cells"] + [(10, 0, 6, "G2", later, later + dt.timedelta(hours=1))]
    t2 = tables(spark, edited).with_tables()
    third_ts = later + dt.timedelta(days=1)
    parts = CF.change_feed_parts(t2.with_tables(adoptions=state.current("adoptions"),
                                                seasons=state.current("seasons")),
                                 third_ts, later)
    state.write("staging", 4, parts.staged)          # partial run: no run-log row
    assert state.last_committed() == 3
    third = CF.run(spark, t2, state, third_ts)
    again = sorted(map(tuple, third["staged"].collect()), key=repr)
    assert again == sorted(map(tuple, parts.staged.collect()), key=repr) != []
    assert state.last_committed() == 4
    assert os.path.isdir(os.path.join(state.root, "run_log", "run_id=4"))


def test_key_cells_follow_the_changes_and_the_work_folder_goes(spark, tmp_path):
    rows = base_rows()
    new = [r for r in rows["cells"] if r[2] == 184][0]
    rows["cells"] += [(10, i, f, v, WATERMARK, WATERMARK) for i in range(1, 9) for f, v in ((3, f"PC{i}"), (6, "G"), (130, "S"))]
    rows["cells"].append((10, 4, 6, "G9", *new[4:]))
    t = tables(spark, rows)
    parts = CF.change_feed_parts(t, RUN_TS, WATERMARK)
    assert {r.row_id for r in parts.workbook.key_cells.collect()} == {0, 4}
    assert parts.live.count() == 8  # the ledger still sees every live choice; two rows share one

    state = FeedState(spark, str(tmp_path), CF.seed_state(t))
    out = CF.run(spark, t, state, RUN_TS)
    assert not os.listdir(tmp_path / "work")
    assert all(df.count() >= 0 for df in out.values())  # no output reads the folder


def test_every_staged_entity_has_a_name(spark, data_dir):
    from tidemark.sources.tables import Tables

    t = Tables(spark, os.path.join(data_dir, "odd"))
    staged = CF.change_feed_parts(t).staged
    entities = staged.select("magtemplates_id", "row_id").distinct()
    named = staged.filter(F.col("sf_fieldname") == "Name").select("magtemplates_id", "row_id").distinct()
    assert entities.join(named, ["magtemplates_id", "row_id"], "left_anti").count() == 0


def test_article_run_leaves_no_work_folder(spark, data_dir, tmp_path):
    out = AF.run(spark, Tables(spark, f"{data_dir}/sf0.001"), FeedState(spark, str(tmp_path), {}))
    assert out["record"].count() == out["run_log"].first().records > 0
    assert os.listdir(tmp_path / "work") == []


@pytest.mark.parametrize("job", [jobs.article_feed_replay, jobs.hierarchy_rollup])
def test_each_article_run_reads_its_changed_articles_from_files(spark, data_dir, monkeypatch, job):
    read, record = [], AF.article_record

    def watched(changed, *rest):
        read.append(changed.inputFiles())
        return record(changed, *rest)

    monkeypatch.setattr(AF, "article_record", watched)
    job(spark, f"{data_dir}/sf0.001")
    assert len(read) == 3 and all(files and all("/work/" in f for f in files) for files in read)
