"""Ready-to-run jobs: each takes a SparkSession and the folder holding the input tables
(``<root>/<table>.parquet``) and returns the job's result as a lazy DataFrame.

Defaults: the run time is 2027-01-01 00:00:00 and the change feed's lower bound is the
runtime of the last logged run. Jobs that keep state (the change feed, ledger versions,
streams) write it under the session's shared folder (``spark.checkpoint.dir``), each
call in a fresh sub-folder, and return what they wrote, read back.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark import schemas
from tidemark.functions.text import present
from tidemark.operators import anchors as A
from tidemark.operators import articles as R
from tidemark.operators import derived as D
from tidemark.operators import hierarchy as H
from tidemark.operators import ledger as L
from tidemark.operators import names as N
from tidemark.operators import published as P
from tidemark.operators import values as V
from tidemark.operators import workbook as W
from tidemark.operators.export import read_sorted, write_sorted
from tidemark.operators.renames import choice_renames as _choice_renames
from tidemark.operators.runlog import watermark, watermark_read as _watermark_read
from tidemark.operators.suggestions import reference_suggestions as _reference_suggestions
from tidemark.plans import article_feed as AF
from tidemark.plans import change_feed as CF
from tidemark.plans.replay import change_feed_history, history, replay
from tidemark.plans.value_history import follow
from tidemark.sources.layout import write_by_entity
from tidemark.sources.state import FeedState, new_state_root
from tidemark.sources.tables import Tables

RUN_TS = CF.DEFAULT_RUN_TS
ARTICLE_SINCE = dt.datetime(2026, 12, 1)
REPLAY_TIMES = [dt.datetime(2026, 12, 11), dt.datetime(2026, 12, 21), RUN_TS]

SQL_DIR = os.path.dirname(__file__)
#: Named steps of a run that other statements build on
STEPS = "run_steps.sql"


def reference_sql(name: str) -> str:
    """The DuckDB statement that states what job ``name`` returns, if it has one."""
    def read(file: str) -> str:
        with open(os.path.join(SQL_DIR, file)) as f:
            return f.read()

    own = read(f"{name}.sql")
    return f"WITH {read(STEPS)}SELECT * FROM (\n{own})" if STEPS in own else own


def sql_names() -> list[str]:
    return sorted(f[:-4] for f in os.listdir(SQL_DIR) if f.endswith(".sql") and f != STEPS)


def _t(spark: SparkSession, root: str) -> Tables:
    return Tables(spark, root)


def _wb(spark, root) -> W.Workbook:
    return CF.workbook(_t(spark, root))


def _since(t: Tables):
    return watermark(t.run_log)[1]


# ------------------------------------------------------------------ seasons and scope

def season_modes(spark: SparkSession, root: str) -> DataFrame:
    return W.season_modes(_t(spark, root).seasons)


def season_promotion(spark: SparkSession, root: str) -> DataFrame:
    """Season state that a change-feed run writes with its other outputs."""
    return _run(spark, root)["seasons"]


def scope_by_mode(spark: SparkSession, root: str) -> DataFrame:
    return W.scope_by_mode(_wb(spark, root), "either")


def required_attributes(spark: SparkSession, root: str) -> DataFrame:
    return W.required_attributes(_wb(spark, root), W.DELTA)


def reference_match(spark: SparkSession, root: str) -> DataFrame:
    return W.reference_match(_wb(spark, root), W.DELTA)


def eligible_entities(spark: SparkSession, root: str) -> DataFrame:
    return W.eligible_entities(_wb(spark, root))


def eligibility_flags(spark: SparkSession, root: str) -> DataFrame:
    return W.eligibility_flags(_wb(spark, root))


# ------------------------------------------------------------------ extracts

def changed_cells(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return W.changed_cells(t.cells, _since(t), RUN_TS)


def mapped_cells(spark: SparkSession, root: str) -> DataFrame:
    return W.mapped_cells(_wb(spark, root))


def delta_extract(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return W.delta_extract(CF.workbook(t, workdir=new_state_root(spark, "delta"), window=(_since(t), RUN_TS)))


def delta_extract_as_written(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return W.delta_extract_as_written(CF.workbook(t), _since(t))


def initial_extract(spark: SparkSession, root: str) -> DataFrame:
    return W.initial_extract(_wb(spark, root))


def style_only_extract(spark: SparkSession, root: str) -> DataFrame:
    return W.style_only_extract(_wb(spark, root))


def missed_edits(spark: SparkSession, root: str) -> DataFrame:
    """Edits that no change-feed run has taken or will take, because they were dated back."""
    t = _t(spark, root)
    return W.missed_edits(CF.workbook(t), t.run_log)


def reference_suggestions(spark: SparkSession, root: str) -> DataFrame:
    """Master entries that entities without a style-colour match most resemble."""
    return _reference_suggestions(_wb(spark, root))


# ------------------------------------------------------------------ anchors

def _anchors(spark, root):
    t = _t(spark, root)
    wb = CF.workbook(t, workdir=new_state_root(spark, "anchors"), window=(_since(t), RUN_TS))
    return t, wb, CF.anchor_set(wb)


def anchor_backfill(spark: SparkSession, root: str) -> DataFrame:
    t, wb, (delta, backfill, *_rest) = _anchors(spark, root)
    return backfill


def anchor_backfill_as_written(spark: SparkSession, root: str) -> DataFrame:
    t, wb, (delta, *_rest) = _anchors(spark, root)
    return A.anchor_backfill_as_written(wb, delta)


def anchor_records(spark: SparkSession, root: str) -> DataFrame:
    return _anchors(spark, root)[2][4]


def anchor_flags(spark: SparkSession, root: str) -> DataFrame:
    t, wb, parts = _anchors(spark, root)
    return A.anchor_flags(parts[4], t.seasons, t.adoptions)


def added_refresh(spark: SparkSession, root: str) -> DataFrame:
    t, wb, parts = _anchors(spark, root)
    return A.added_refresh(wb, A.anchor_flags(parts[4], t.seasons, t.adoptions))


def keyless_drop(spark: SparkSession, root: str) -> DataFrame:
    t, wb, (delta, backfill, initial, style, anchors) = _anchors(spark, root)
    return A.keyless_entities([delta, initial, style], backfill)


# ------------------------------------------------------------------ derived records

def external_key(spark: SparkSession, root: str) -> DataFrame:
    return D.external_key(anchor_records(spark, root))


def context_fields(spark: SparkSession, root: str) -> DataFrame:
    t, wb, parts = _anchors(spark, root)
    anchors = parts[4]
    return D.context_fields(anchors, A.anchor_flags(anchors, t.seasons, t.adoptions))


def brand_field(spark: SparkSession, root: str) -> DataFrame:
    return D.brand_field(anchor_records(spark, root), _t(spark, root).brands)


def business_key_descriptions(spark: SparkSession, root: str) -> DataFrame:
    return D.business_key_descriptions(anchor_records(spark, root), _t(spark, root).reporting)


def trigger_fields(spark: SparkSession, root: str) -> DataFrame:
    return D.trigger_fields(anchor_records(spark, root), _t(spark, root).reporting)


def size_run_fields(spark: SparkSession, root: str) -> DataFrame:
    t, wb, parts = _anchors(spark, root)
    return D.size_run_fields(parts[4], t.reporting, wb.key_cells)


def derived_records(spark: SparkSession, root: str) -> DataFrame:
    t, wb, parts = _anchors(spark, root)
    anchors = parts[4]
    flags = A.anchor_flags(anchors, t.seasons, t.adoptions)
    return D.derived_records(anchors, flags, t.reporting, wb.key_cells, t.brands)


def choice_article_max(spark: SparkSession, root: str) -> DataFrame:
    return D.choice_article_max(_t(spark, root).articles)


def article_resolution(spark: SparkSession, root: str) -> DataFrame:
    return D.article_resolution(anchor_records(spark, root), _t(spark, root).articles)


# ------------------------------------------------------------------ ledger

def _live(t: Tables) -> DataFrame:
    return L.live_pairs(CF.workbook(t))


def delete_tombstones(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return L.delete_tombstones(L.gone_pairs(t.adoptions, _live(t)), RUN_TS)


def _ledger_version(spark, df: DataFrame) -> DataFrame:
    state = FeedState(spark, new_state_root(spark, "ledger"), {})
    return state.write("adoptions", 1, df)


def ledger_prune(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return _ledger_version(spark, L.ledger_prune(t.adoptions, _live(t)))


def ledger_prune_as_written(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return L.ledger_prune_as_written(t.adoptions, _live(t))


def ledger_register(spark: SparkSession, root: str) -> DataFrame:
    t, wb, parts = _anchors(spark, root)
    flags = A.anchor_flags(parts[4], t.seasons, t.adoptions)
    return _ledger_version(spark, L.ledger_register(t.adoptions, flags, RUN_TS))


def ledger_register_as_written(spark: SparkSession, root: str) -> DataFrame:
    t, wb, parts = _anchors(spark, root)
    return L.ledger_register_as_written(t.adoptions, A.anchor_rows(*parts[:4]), t.seasons, RUN_TS)


# ------------------------------------------------------------------ run log and values

def watermark_read(spark: SparkSession, root: str) -> DataFrame:
    return _watermark_read(_t(spark, root).run_log)


def date_normalise(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return V.date_normalise(W.mapped_cells(CF.workbook(t)), t.field_map)


def date_shape_counts(spark: SparkSession, root: str) -> DataFrame:
    return V.date_shape_counts(_t(spark, root).cells)


def entity_wide(spark: SparkSession, root: str) -> DataFrame:
    return V.entity_wide(_t(spark, root).cells)


def reporting_long(spark: SparkSession, root: str) -> DataFrame:
    return V.reporting_long(_t(spark, root).reporting)


def concatenated_key_collisions(spark: SparkSession, root: str) -> DataFrame:
    return V.concatenated_key_collisions(_t(spark, root).cells)


# ------------------------------------------------------------------ full change-feed runs

def _run(spark, root, run_ts=RUN_TS, safety_texts=None):
    t = _t(spark, root)
    state = FeedState(spark, new_state_root(spark, "change_feed"), CF.seed_state(t))
    return CF.run(spark, t, state, run_ts, safety_texts)


def change_feed(spark: SparkSession, root: str) -> DataFrame:
    return _run(spark, root)["staged"]


def staged_archive(spark: SparkSession, root: str) -> DataFrame:
    return _run(spark, root)["archive"]


def snapshot_refresh(spark: SparkSession, root: str) -> DataFrame:
    return _run(spark, root)["snapshot"]


def run_log_next(spark: SparkSession, root: str) -> DataFrame:
    """The run log after one change-feed run, with that run's staged count."""
    return _run(spark, root)["run_log"]


def change_feed_with_fibre(spark: SparkSession, root: str) -> DataFrame:
    """Staged records of one change-feed run that also exports fibre-content texts."""
    return _run(spark, root, safety_texts=_t(spark, root).safety_texts)["staged"]


def change_feed_replay(spark: SparkSession, root: str) -> DataFrame:
    """Four consecutive daily runs ending at the default run time, carrying ledger, season
    flags and run log; returns every run's staged records tagged with its run time."""
    times = [RUN_TS - dt.timedelta(days=d) for d in (3, 2, 1, 0)]
    return replay(spark, _t(spark, root), times)


def ledger_history(spark: SparkSession, root: str) -> DataFrame:
    """Every ledger version that three change-feed runs wrote, to audit registrations and prunes."""
    return change_feed_history(spark, _t(spark, root), REPLAY_TIMES, "ledger")


def staged_field_counts(spark: SparkSession, root: str) -> DataFrame:
    """Records per field of three change-feed runs, to see how a feed's shape moves."""
    return P.staged_field_counts(change_feed_history(spark, _t(spark, root), REPLAY_TIMES, "staged"))


def published_records(spark: SparkSession, root: str) -> DataFrame:
    """The target table that three change-feed runs leave behind."""
    return P.published_records(change_feed_history(spark, _t(spark, root), REPLAY_TIMES, "staged"))


def sorted_export(spark: SparkSession, root: str) -> DataFrame:
    """The records of one change-feed run as written to ordered files, read back."""
    folder = new_state_root(spark, "sorted_export")
    write_sorted(_run(spark, root)["staged"], folder)
    return read_sorted(spark, folder)


def value_history(spark: SparkSession, root: str) -> DataFrame:
    """Every value that the target held over three change-feed runs, and when."""
    t = _t(spark, root)
    feed = FeedState(spark, new_state_root(spark, "change_feed"), CF.seed_state(t))
    for ts in REPLAY_TIMES:
        CF.run(spark, t, feed, ts)
    return follow(feed, FeedState(spark, new_state_root(spark, "value_history"), {}))


def target_drift(spark: SparkSession, root: str, target: DataFrame | None = None) -> DataFrame:
    """Fields whose value in the target (by default what three runs publish) differs from the workbooks'."""
    t, target = _t(spark, root), published_records(spark, root) if target is None else target
    fields = t.field_map.filter(F.col("salesforce_name") != W.PLANNING_CHOICE).select(F.col("salesforce_name").alias("sf_fieldname"))
    held = target.filter(present("fieldvalue")).join(F.broadcast(fields), "sf_fieldname", "left_semi")
    names = N.entity_names(t.cells).join(target.select("name"), "name", "left_semi")
    values = N.workbook_values(date_normalise(spark, root), names)
    return N.target_drift(held.withColumnRenamed("fieldvalue", "value"), values, new_state_root(spark, "target_drift"))


def name_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Entities that are exported under one name but disagree on a field."""
    t = _t(spark, root)
    return N.name_conflicts(mapped_cells(spark, root), N.entity_names(t.cells), t.field_map)


def tracked_renames(t: Tables) -> DataFrame:
    """Renamed planning choices of tracked workbooks, with their latest names."""
    watched = CF.workbook(t).watched.select(F.col("id").alias("magtemplates_id"))
    cells = t.cells.join(watched, "magtemplates_id", "left_semi")
    return _choice_renames(cells, t.adoptions, new_state_root(t.spark, "choice_renames"))


def choice_renames(spark: SparkSession, root: str) -> DataFrame:
    return tracked_renames(_t(spark, root))


# ------------------------------------------------------------------ article feed

def _changed(t: Tables) -> DataFrame:
    return R.changed_articles(t.articles, t.article_chars, ARTICLE_SINCE, RUN_TS)


def changed_articles(spark: SparkSession, root: str) -> DataFrame:
    return _changed(_t(spark, root))


def characteristic_decode(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return R.characteristic_decode(_changed(t), t.article_chars, t.char_texts)


def characteristic_pivot(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    changed = _changed(t)
    return R.characteristic_pivot(changed, R.characteristic_decode(changed, t.article_chars, t.char_texts))


def raw_characteristics(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return R.raw_characteristics(_changed(t), t.article_chars)


def size_characteristic(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return R.size_characteristic(_changed(t), t.article_chars)


def _lookups(t: Tables) -> dict[str, DataFrame]:
    return R.master_lookups(t.article_codes, t.style_texts, t.article_details)


def required_descriptions(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    found = _lookups(t)
    return R.required_descriptions(_changed(t), t.articles, found["short_texts"], found["long_texts"])


def dimension_enrich(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    found = _lookups(t)
    changed = t.articles.join(_changed(t), "matnr", "left_semi")
    return R.dimension_enrich(changed, found["hierarchy"], found["extensions"], found["subbrands"])


def active_price(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return R.active_price(_changed(t), _lookups(t)["prices"])


def size_resolution(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return R.size_resolution(R.size_characteristic(_changed(t), t.article_chars), _lookups(t)["sizes"])


def article_record(spark: SparkSession, root: str) -> DataFrame:
    return AF.article_feed_record(_t(spark, root), ARTICLE_SINCE, RUN_TS)


def article_feed(spark: SparkSession, root: str) -> DataFrame:
    """Records of one article run, written with its run log."""
    state = FeedState(spark, new_state_root(spark, "article_feed"), {})
    return AF.run(spark, _t(spark, root), state, RUN_TS, initial_since=ARTICLE_SINCE)["record"]


def _article_state(spark) -> FeedState:
    first = spark.createDataFrame([(1, ARTICLE_SINCE, None)], schemas.RUN_LOG)
    return FeedState(spark, new_state_root(spark, "article_feed_replay"), {"run_log": first})


def article_feed_replay(spark: SparkSession, root: str) -> DataFrame:
    """Records of three article runs, each exporting what changed since the one before."""
    t, state = _t(spark, root), _article_state(spark)
    return history(lambda ts: AF.run(spark, t, state, ts), state, REPLAY_TIMES, "record")


def hierarchy_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Distinct articles and styles exported up to each of three article runs, per hierarchy level."""
    t, state = _t(spark, root), _article_state(spark)

    def run(ts):
        summary = H.hierarchy_summary(AF.run(spark, t, state, ts)["record"])
        return {"summary": state.write("hierarchy", state.last_committed(), summary)}

    summaries = history(run, state, REPLAY_TIMES, "summary")
    runs = [r.id for r in state.logged_runs().select("id").collect()]
    return H.hierarchy_rollup(summaries, runs)


def marketplace_readiness(spark: SparkSession, root: str) -> DataFrame:
    """Per live planning choice, how many of its articles reach each stage of the article feed."""
    t = _t(spark, root)
    choice = (F.col("fields_id") == W.CHOICE) & present("fieldvalue")
    choices = W.scope_by_mode(CF.workbook(t), "either").filter(choice).select(F.col("fieldvalue").alias("planning_choice")).distinct()
    return R.marketplace_readiness(choices, t.articles, t.article_chars, t.style_texts, t.article_details)


def fibre_content(spark: SparkSession, root: str) -> DataFrame:
    """The fibre-content record of each anchor whose article has an English text."""
    t, wb, parts = _anchors(spark, root)
    resolved = D.article_resolution(parts[4], t.articles)
    return D.fibre_content(parts[4], resolved, D.fibre_texts(resolved, *D.safety_chain(t.safety_texts)))


# ------------------------------------------------------------------ streams
# A stream takes a folder or a pattern; these patterns match the table's own name alone,
# whether it is a file or a folder.

def cell_change_stream(spark: SparkSession, root: str) -> DataFrame:
    from tidemark.streaming.cells import capture_cell_changes

    t = _t(spark, root)
    return capture_cell_changes(spark, t, os.path.join(root, "cells.parque[t]"), _since(t))


def article_change_stream(spark: SparkSession, root: str) -> DataFrame:
    from tidemark.streaming.articles import detect_article_changes

    t = _t(spark, root)
    return detect_article_changes(spark, t, os.path.join(root, "article_chars.parque[t]"), ARTICLE_SINCE)


def adoption_stream(spark: SparkSession, root: str) -> DataFrame:
    from tidemark.streaming.adoptions import follow_adoptions

    return follow_adoptions(spark, _t(spark, root), os.path.join(root, "cells.parque[t]"))


def edit_sessions(spark: SparkSession, root: str) -> DataFrame:
    from tidemark.streaming.sessions import follow_sessions

    return follow_sessions(spark, os.path.join(root, "cells.parque[t]"))


# ------------------------------------------------------------------ storage

def entity_layout(spark: SparkSession, root: str) -> DataFrame:
    """The cells as stored by entity, one bucket for each shuffle partition."""
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return write_by_entity(_t(spark, root).cells, new_state_root(spark, "entity_layout"), buckets)


# ------------------------------------------------------------------ monitoring

def staged_field_profile(spark: SparkSession, root: str) -> DataFrame:
    """Shape of one change-feed run's staged records, per exported field."""
    return V.staged_field_profile(CF.change_feed_parts(_t(spark, root)).staged)


def ledger_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per workbook, how the ledger of exported choices matches the live workbooks."""
    t = _t(spark, root)
    return L.ledger_coverage(t.adoptions, _live(t))
