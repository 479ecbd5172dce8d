"""The field-level change feed: one run from inputs and state to staged records.

A run at time ``T`` with lower bound ``since`` (the runtime of the last logged run):

1. extract changed cells of eligible delta entities, all cells of initial-load entities
   and style-level cells of style-only entities, and backfill missing anchors;
2. classify each planning-choice anchor as new, added or updated against the ledger and
   refresh added entities with all their cells;
3. drop entities with no anchor, fan out the derived records of every anchor, add
   deletion records for ledger pairs whose choice is gone;
4. normalise typed dates.

Everything is computed from the inputs as they were before the run; the extracts and
the classified anchors, which many later branches read, are written once to a work
folder so each is computed once and the final plan stays small. ``run`` then
writes the snapshot first, the staged records, archive, next ledger and seasons, and the
run-log row last, so a rerun after a failure recomputes and overwrites the same run.
"""

from __future__ import annotations

import datetime as dt
import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tidemark import schemas
from tidemark.operators import anchors as A
from tidemark.operators import derived as D
from tidemark.operators import ledger as L
from tidemark.operators.relational import delete_matching, merge_update, union_all
from tidemark.operators.runlog import watermark
from tidemark.operators.values import date_normalise
from tidemark.operators.workbook import (
    ENTITY,
    PLANNING_CHOICE,
    Workbook,
    delta_extract,
    initial_extracts,
)
from tidemark.sources.state import FeedState, materialise, new_state_root
from tidemark.sources.tables import Tables

DEFAULT_RUN_TS = dt.datetime(2027, 1, 1)


@dataclass
class ChangeFeedParts:
    """The named intermediate results of one run (all lazy DataFrames)."""

    delta: DataFrame
    backfill: DataFrame
    initial: DataFrame
    style_only: DataFrame
    anchors: DataFrame
    flags: DataFrame
    refresh: DataFrame
    keyless: DataFrame
    derived: DataFrame
    gone: DataFrame
    tombstones: DataFrame
    staged: DataFrame
    live: DataFrame
    workbook: Workbook


def workbook(t: Tables, snapshot: DataFrame | None = None, workdir: str | None = None,
             window: tuple | None = None) -> Workbook:
    return Workbook(t.cells, t.templates, t.seasons, t.field_map, t.style_colours,
                    snapshot if snapshot is not None else t.reporting, workdir, window)


def anchor_set(wb: Workbook):
    """The four extracts, the backfill and the distinct anchors built from them, for a
    workbook with a window and a work folder.

    The delta extract and then the other three (the initial and style-only extracts from
    one scan, plus the backfill) are each written once to the work folder and read back,
    so the many branches that read them do not recompute them.
    """
    spark, workdir = wb.cells.sparkSession, wb.workdir
    delta = materialise(spark, delta_extract(wb), os.path.join(workdir, "delta"))
    others = union_all(A.anchor_backfill(wb, delta).withColumn("part", F.lit("backfill")),
                       initial_extracts(wb))
    others = materialise(spark, others, os.path.join(workdir, "extracts"))
    backfill, initial, style = [
        others.filter(F.col("part") == p).drop("part") for p in ("backfill", "initial", "style")]
    return delta, backfill, initial, style, A.anchor_records(delta, backfill, initial, style)


def change_feed_parts(t: Tables, run_ts=DEFAULT_RUN_TS, since=None, snapshot: DataFrame | None = None,
                      ledger: DataFrame | None = None, workdir: str | None = None,
                      safety_texts: DataFrame | None = None) -> ChangeFeedParts:
    """Build the plan of one run. ``since`` defaults to the run log's watermark. With
    ``safety_texts``, anchors of entities that are not refreshed also get a fibre-content record. The
    extracts and classified anchors are written once under ``workdir`` (by default a
    fresh folder under the shared folder), which keeps the final plan small."""
    workdir = workdir or new_state_root(t.spark, "change_feed_work")
    if since is None:
        since = watermark(t.run_log)[1]
    ledger = ledger if ledger is not None else t.adoptions
    wb = workbook(t, snapshot, workdir, (since, run_ts))
    delta, backfill, initial, style, anchors = anchor_set(wb)
    anchors = materialise(t.spark, anchors, os.path.join(workdir, "anchors"))
    flags = materialise(t.spark, A.anchor_flags(anchors, t.seasons, ledger), os.path.join(workdir, "flags"))

    extracts = union_all(delta, backfill, initial, style)
    added = A.added_entities(flags)
    refresh = A.added_refresh(wb, flags)
    kept = delete_matching(extracts, added, ENTITY, F.col("sf_fieldname") != PLANNING_CHOICE)
    keyless = A.keyless_entities([delta, initial, style], backfill)
    base = union_all(kept, refresh).join(keyless, ENTITY, "left_anti")

    base = merge_update(base.withColumn("new_add_delete", F.lit(None).cast("string")), flags, D.ANCHOR_KEY,
                        "new_add_delete", only_where=F.col("sf_fieldname") == PLANNING_CHOICE)

    # An added entity's cells are all sent anew, and its old descriptions go with its changed cells.
    steady = anchors.join(added, ENTITY, "left_anti")
    derived = D.derived_records(anchors, flags, wb.reporting, wb.key_cells, t.brands, described=steady)
    if safety_texts is not None:
        resolved = D.article_resolution(anchors, t.articles)
        texts = D.fibre_texts(resolved, *D.safety_chain(safety_texts))
        derived = union_all(derived, D.fibre_content(steady, resolved, texts))
    live = materialise(t.spark, L.live_pairs(wb), os.path.join(workdir, "live"))
    gone = L.gone_pairs(ledger, live)
    tombstones = L.delete_tombstones(gone, run_ts)
    records = union_all(
        base,
        derived.withColumn("new_add_delete", F.lit(None).cast("string")),
        tombstones,
    )
    staged = date_normalise(records, t.field_map).select(*schemas.STAGED_WITH_FLAG.fieldNames())
    return ChangeFeedParts(delta, backfill, initial, style, anchors, flags, refresh, keyless,
                           derived, gone, tombstones, staged, live, wb)


def seed_state(t: Tables) -> dict[str, DataFrame]:
    return {"run_log": t.run_log, "adoptions": t.adoptions, "seasons": t.seasons}


def run(spark: SparkSession, t: Tables, state: FeedState, run_ts=DEFAULT_RUN_TS,
        safety_texts: DataFrame | None = None) -> dict[str, DataFrame]:
    """Execute one run and write its outputs; returns them read back.

    Order: snapshot, staged records, archive, ledger, seasons, then the run-log row. The
    run's work folder, a new one each time, is deleted at the end.
    """
    last_id, since = watermark(state.run_log())
    run_id = (last_id or 0) + 1
    ledger = state.current("adoptions")
    seasons = state.current("seasons")
    t = t.with_tables(seasons=seasons, adoptions=ledger, run_log=state.run_log())

    snapshot = state.write("snapshot", run_id, t.reporting)
    workdir = state.new_work(run_id)
    parts = change_feed_parts(t, run_ts, since, snapshot=snapshot, ledger=ledger, workdir=workdir,
                              safety_texts=safety_texts)

    counted = Observation("staged")
    staged = state.write("staging", run_id, parts.staged, observe=counted)
    archive = state.write("archive", run_id, staged.drop("new_add_delete").select(
        F.monotonically_increasing_id().alias("id"), "*",
        F.lit(run_ts).cast("timestamp_ntz").alias("backup_date")))
    registered = L.ledger_register(ledger, parts.flags, run_ts)
    next_ledger = state.write("adoptions", run_id, L.ledger_prune(registered, parts.live))
    next_seasons = state.write("seasons", run_id, L.season_promotion(seasons))
    records = counted.get["rows"]
    run_log = state.commit(run_id, run_ts, records)
    state.drop_work(workdir)
    return {"staged": staged, "archive": archive, "ledger": next_ledger, "seasons": next_seasons,
            "run_log": run_log, "snapshot": snapshot}
