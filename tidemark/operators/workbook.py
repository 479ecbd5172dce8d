"""Planning workbooks: season scope, eligibility checks and cell extracts.

A workbook stores one value per cell (entity-attribute-value). An entity is
``(magtemplates_id, row_id)``; its season comes from its template. Every check here is
an aggregate or a semi join keyed by entity, so the cell table is shuffled by entity
(which spreads even a workbook that holds a third of all cells) and never collected.
"""

from __future__ import annotations

import os
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.text import present
from tidemark.operators.relational import changed_since, fixed, marker, small
from tidemark.sources.state import materialise

DELTA, INITIAL, UNTRACKED = "delta", "initial", "untracked"
ENTITY = ["magtemplates_id", "row_id"]
PLANNING_CHOICE = "Planning_Choice__c"

# Field ids with a fixed meaning in the workbooks.
STYLE_NUMBER, COLOUR_CODE, CHOICE, GENERIC_NUMBER, SIZE_SCALE = 1, 2, 3, 6, 130
ADOPTION_DATES = (184, 185, 186)  # stores, digital and international adoption dates
KEY_FIELDS = (STYLE_NUMBER, COLOUR_CODE, CHOICE, GENERIC_NUMBER, SIZE_SCALE, *ADOPTION_DATES)


def mode_of(track_delta: Column, initial_loaded: Column) -> Column:
    """Extraction mode from a season's two flags: Y/Y delta, Y/N initial, else untracked
    (null, lower case and any other text included)."""
    return (
        F.when((track_delta == "Y") & (initial_loaded == "Y"), F.lit(DELTA))
        .when((track_delta == "Y") & (initial_loaded == "N"), F.lit(INITIAL))
        .otherwise(F.lit(UNTRACKED))
    )


def season_modes(seasons: DataFrame) -> DataFrame:
    """Each season with its extraction mode."""
    return seasons.select(
        "id", "year", "name", "shortname",
        mode_of(F.col("track_delta"), F.col("initial_data_loaded")).alias("mode"),
    )


def modes_for(mode: str) -> list[str]:
    return [DELTA, INITIAL] if mode == "either" else [mode]


@dataclass
class Workbook:
    """The change feed's workbook inputs with their shared derived frames.

    ``watched`` (templates of seasons with delta tracking on, whatever their load state)
    is size-checked once and broadcast when small. ``scoped`` is the cell table of
    delta- and initial-mode workbooks; ``key_cells`` holds only the eight fields with a
    fixed meaning (style, colour, choice, generic, size scale, adoption dates) of
    watched workbooks. Every eligibility check, the anchor backfill and the size-scale
    lookup read ``key_cells``.

    ``window`` is the ``(since, until]`` of a run. With it, ``key_cells`` holds only what
    the run can touch: initial-mode workbooks and entities with a changed cell. With
    ``workdir``, changed rows and key cells are written there once.
    """

    cells: DataFrame
    templates: DataFrame
    seasons: DataFrame
    field_map: DataFrame
    style_colours: DataFrame | None = None
    reporting: DataFrame | None = None
    workdir: str | None = None
    window: tuple | None = None

    def _once(self, rows: DataFrame, name: str) -> DataFrame:
        """``rows``, written to the work folder if there is one."""
        return materialise(rows.sparkSession, rows, os.path.join(self.workdir, name)) if self.workdir else rows

    @cached_property
    def modes(self) -> DataFrame:
        return season_modes(self.seasons)

    @cached_property
    def watched(self) -> DataFrame:
        """Templates whose season has delta tracking on, with the season's mode."""
        sm = self.seasons.filter(F.col("track_delta") == "Y").select(
            F.col("id").alias("seasons_id"),
            mode_of(F.col("track_delta"), F.col("initial_data_loaded")).alias("mode"))
        return small(self.templates.join(fixed(sm), "seasons_id"), self.templates)

    @cached_property
    def tracked(self) -> DataFrame:
        """Templates whose season is in delta or initial mode, with the mode attached."""
        return self.watched.filter(F.col("mode").isin(DELTA, INITIAL))

    @cached_property
    def scoped(self) -> DataFrame:
        """Cells of tracked workbooks with the mode, season year and season name."""
        t = self.tracked.select(
            F.col("id").alias("magtemplates_id"), "mode", "season_year", "season_name")
        return self.cells.join(t, "magtemplates_id")

    @cached_property
    def changed(self) -> DataFrame:
        """Mapped cells of delta-mode workbooks that changed in the window; the time filter
        reaches the scan."""
        rows = changed_since(self.in_mode(DELTA), "modified_date", *self.window)
        return self._once(rows.join(self.mapped(), "fields_id"), "changed")

    @cached_property
    def key_cells(self) -> DataFrame:
        """Cells of the fixed-meaning fields in watched workbooks, with mode and season.

        Only the six cell columns are written to the work table; the template's mode and
        season are joined back from the (small) template side when it is read.
        """
        t = self.watched.select(
            F.col("id").alias("magtemplates_id"), "mode", "season_year", "season_name")
        key = self.cells.filter(F.col("fields_id").isin(*KEY_FIELDS))
        if self.window:
            initial = t.filter(F.col("mode") == INITIAL).select("magtemplates_id")
            touched = key.join(self.changed.select(*ENTITY).distinct(), ENTITY, "left_semi")
            key = key.join(initial, "magtemplates_id", "left_semi").unionByName(
                touched.join(initial, "magtemplates_id", "left_anti"))
        else:
            key = key.join(t.select("magtemplates_id"), "magtemplates_id", "left_semi")
        return self._once(key, "key_cells").join(t, "magtemplates_id")

    @cached_property
    def context(self) -> DataFrame:
        """Template context columns of a staged record, keyed by ``magtemplates_id``."""
        return self.tracked.select(
            F.col("id").alias("magtemplates_id"), "mag_id", "mag_name",
            F.col("templates_name").alias("magtemplates_name"), "brand_id", "brand_name",
            "seasons_id", "season_year", "season_name", "season_shortname")

    def mapped(self, style_level_only: bool = False) -> DataFrame:
        fm = self.field_map
        if style_level_only:
            fm = fm.filter(F.col("style_level") == "Y")
        return fixed(fm.select("fields_id", F.col("salesforce_name").alias("sf_fieldname"),
                               "sort_order", "style_level"))

    def in_mode(self, mode: str) -> DataFrame:
        return self.scoped.filter(F.col("mode").isin(*modes_for(mode)))

    def key_in_mode(self, mode: str) -> DataFrame:
        return self.key_cells.filter(F.col("mode").isin(*modes_for(mode)))


def staged(wb: Workbook, rows: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Staged records from cell rows carrying ``sf_fieldname`` and ``sort_order``: template
    context, the cell's value and dates as stored, segment_count = workbook id, status N.
    Columns named in ``keep`` are carried along."""
    rows = rows.drop("mode", "season_year", "season_name", "style_level")
    return rows.join(wb.context, "magtemplates_id").select(
        "mag_id", "mag_name", "magtemplates_id", "magtemplates_name", "row_id", "brand_id",
        "brand_name", "seasons_id", "season_year", "season_name", "season_shortname",
        "sf_fieldname", "fieldvalue", "sort_order",
        F.col("magtemplates_id").alias("segment_count"), "create_date", "modified_date",
        F.lit("N").alias("status"), *keep,
    )


# ---------------------------------------------------------------- scope and checks

def scope_by_mode(wb: Workbook, mode: str = "either") -> DataFrame:
    """Cells of workbooks whose season is in ``mode`` ('delta', 'initial' or 'either'),
    tagged with their mode. Cells of missing templates or untracked seasons drop out."""
    return wb.in_mode(mode).select(
        "magtemplates_id", "row_id", "fields_id", "fieldvalue", "create_date",
        "modified_date", "mode")


def check_cells(wb: Workbook, mode: str, within: DataFrame | None = None) -> DataFrame:
    """Present key cells of ``mode`` that the eligibility checks read, optionally only
    for the entities in ``within``. Both checks derive from this one frame, so the
    shuffle by entity that restricts it is planned once and reused."""
    fields = (STYLE_NUMBER, COLOUR_CODE, GENERIC_NUMBER, *ADOPTION_DATES)
    cells = wb.key_in_mode(mode).filter(F.col("fields_id").isin(*fields) & present("fieldvalue"))
    return cells if within is None else cells.join(within, ENTITY, "left_semi")


def required_attributes(wb: Workbook, mode: str = DELTA, within: DataFrame | None = None) -> DataFrame:
    """Entities in ``mode`` with a present generic number and a present adoption date.

    The map-side partial aggregate reduces the cells to one row per entity and
    partition before the exchange.
    """
    dates = F.col("fields_id").isin(*ADOPTION_DATES)
    cells = check_cells(wb, mode, within).filter((F.col("fields_id") == GENERIC_NUMBER) | dates)
    return (
        cells.groupBy(*ENTITY)
        .agg(F.bool_or(F.col("fields_id") == GENERIC_NUMBER).alias("g"), F.bool_or(dates).alias("d"))
        .filter(F.col("g") & F.col("d"))
        .select(*ENTITY)
    )


def reference_match(wb: Workbook, mode: str = DELTA, within: DataFrame | None = None) -> DataFrame:
    """Entities whose style number and colour code, with the template's season year and
    name, exist in the style-colour master.

    Each style-number cell looks up the colour codes the master lists for it in that
    season (an equi-join, not a pairing of the entity's cells); an entity matches when
    one of its colour-code cells is among them.
    """
    cells = check_cells(wb, mode, within)
    styles = cells.filter(F.col("fields_id") == STYLE_NUMBER).select(
        *ENTITY, F.col("fieldvalue").alias("zz_plmid"),
        F.col("season_year").alias("flex_year"), F.col("season_name").alias("flex_season"))
    master = wb.style_colours.filter(
        F.col("zz_plmid").isNotNull() & F.col("zz_choiceid").isNotNull()
    ).select("zz_plmid", "zz_choiceid", "flex_year", "flex_season").distinct()
    candidates = styles.join(master, ["zz_plmid", "flex_year", "flex_season"]).select(
        *ENTITY, F.col("zz_choiceid").alias("fieldvalue"))
    colours = cells.filter(F.col("fields_id") == COLOUR_CODE).select(*ENTITY, "fieldvalue")
    return colours.join(candidates, [*ENTITY, "fieldvalue"], "left_semi").select(*ENTITY).distinct()


def eligible_entities(wb: Workbook, within: DataFrame | None = None) -> DataFrame:
    """Delta-mode entities passing both the required-attribute and style-colour checks."""
    return required_attributes(wb, DELTA, within).join(
        reference_match(wb, DELTA, within), ENTITY, "left_semi")


def snapshot_colour_entities(wb: Workbook) -> DataFrame:
    """Entities with a reporting row holding a colour marketing name whose season short
    name is that of an initial-mode season."""
    shortnames = wb.modes.filter(F.col("mode") == INITIAL).select(
        F.col("shortname").alias("season_shortname")).distinct()
    return (
        wb.reporting.filter(present("color_marketing_name"))
        .join(fixed(shortnames), "season_shortname", "left_semi")
        .select(*ENTITY).distinct()
    )


def generic_entities(wb: Workbook, mode: str) -> DataFrame:
    return wb.key_in_mode(mode).filter(
        (F.col("fields_id") == GENERIC_NUMBER) & present("fieldvalue")).select(*ENTITY).distinct()


def eligibility_flags(wb: Workbook) -> DataFrame:
    """Per tracked entity, which extraction checks it passes."""
    cells = wb.in_mode("either")
    v = present("fieldvalue")
    per_entity = cells.groupBy(*ENTITY, "mode").agg(
        F.bool_or((F.col("fields_id") == GENERIC_NUMBER) & v).alias("has_generic"),
        F.bool_or(F.col("fields_id").isin(*ADOPTION_DATES) & v).alias("has_date"),
        F.bool_or((F.col("fields_id") == CHOICE) & v).alias("has_choice"),
    )
    matches = reference_match(wb, DELTA).withColumn("mode", F.lit(DELTA)).unionByName(
        reference_match(wb, INITIAL).withColumn("mode", F.lit(INITIAL)))
    out = marker(per_entity, matches, [*ENTITY, "mode"], "colour_match")
    out = marker(out, snapshot_colour_entities(wb), ENTITY, "snapshot_colour")
    return out.select(*ENTITY, "mode", "has_generic", "has_date", "has_choice",
                      "colour_match", "snapshot_colour")


# ---------------------------------------------------------------- extracts

def changed_cells(cells: DataFrame, since, until) -> DataFrame:
    """Every cell modified in ``(since, until]``, whatever its season or mapping."""
    return changed_since(cells, "modified_date", since, until)


def missed_edits(wb: Workbook, run_log: DataFrame) -> DataFrame:
    """Mapped cells of delta-mode workbooks that no logged run took as a change and the next won't take.

    A run takes what was modified after the run before it and up to its own time, if it was created
    by then. An edit that is dated back to before the last run, but was entered after it, is
    missed. Without logged runs nothing is. Edits without a time are left out.
    """
    runs = F.array_sort(F.collect_list(F.struct("id", "runtime")))
    times = run_log.agg(runs.alias("runs")).select(F.transform("runs", lambda r: r["runtime"]).alias("times"))
    # One window for each run, and one for the next run, which has no end yet.
    windows = times.select(F.arrays_zip(
        F.concat(F.array(F.lit(None).cast("timestamp_ntz")), "times").alias("after"),
        F.concat("times", F.array(F.lit(None).cast("timestamp_ntz"))).alias("upto"))).scalar()
    changed, created = F.col("modified_date"), F.col("create_date")
    taken = F.exists("windows", lambda w: (w["after"].isNull() | (changed > w["after"]))
                     & (w["upto"].isNull() | ((changed <= w["upto"]) & (created <= w["upto"]))))
    rows = wb.in_mode(DELTA).join(wb.mapped(), "fields_id", "left_semi").withColumn("windows", windows)
    rows = rows.filter(changed.isNotNull() & ~taken)
    return rows.select(*wb.cells.columns)


def mapped_cells(wb: Workbook) -> DataFrame:
    """Every mapped cell of every tracked workbook as a staged record."""
    return staged(wb, wb.in_mode("either").join(wb.mapped(), "fields_id"))


def delta_extract(wb: Workbook) -> DataFrame:
    """Mapped cells changed in the workbook's window of eligible delta-mode entities.

    Changed cells are found first, and eligibility is only evaluated for the entities that
    own them.
    """
    eligible = eligible_entities(wb, within=wb.changed.select(*ENTITY).distinct())
    return staged(wb, wb.changed.join(eligible, ENTITY, "left_semi"))


def delta_extract_as_written(wb: Workbook, since) -> DataFrame:
    """The literal delta extract: joins that multiply rows, and no upper time bound.

    Each qualifying cell appears m x n times: m counts the entity's present generic-number
    cells, n the (style cell, colour cell, master row) triples that match. Both are
    counted by aggregation, so no pairs are materialised to find them.
    """
    changed = changed_since(wb.in_mode(DELTA), "modified_date", since, None).join(
        wb.mapped(), "fields_id")
    keys = changed.select(*ENTITY).distinct()
    cells = wb.in_mode(DELTA).filter(present("fieldvalue")).join(keys, ENTITY, "left_semi")
    m = cells.filter(F.col("fields_id") == GENERIC_NUMBER).groupBy(*ENTITY).agg(
        F.count(F.lit(1)).alias("m"))
    styles = cells.filter(F.col("fields_id") == STYLE_NUMBER).groupBy(
        *ENTITY, F.col("fieldvalue").alias("zz_plmid"),
        F.col("season_year").alias("flex_year"), F.col("season_name").alias("flex_season"),
    ).agg(F.count(F.lit(1)).alias("c1"))
    colours = cells.filter(F.col("fields_id") == COLOUR_CODE).groupBy(
        *ENTITY, F.col("fieldvalue").alias("zz_choiceid")).agg(F.count(F.lit(1)).alias("c2"))
    master = wb.style_colours.groupBy("zz_plmid", "zz_choiceid", "flex_year", "flex_season").agg(
        F.count(F.lit(1)).alias("c3"))
    n = (
        styles.join(master, ["zz_plmid", "flex_year", "flex_season"])
        .join(colours, [*ENTITY, "zz_choiceid"])
        .groupBy(*ENTITY).agg(F.sum(F.col("c1") * F.col("c2") * F.col("c3")).alias("n"))
    )
    req = required_attributes(wb, DELTA, within=keys)
    weights = req.join(m, ENTITY).join(n, ENTITY).select(*ENTITY, (F.col("m") * F.col("n")).alias("w"))
    rows = changed.join(weights, ENTITY).withColumn("__copy", F.explode(F.sequence(F.lit(1), F.col("w"))))
    return staged(wb, rows.drop("w", "__copy"))


def initial_extracts(wb: Workbook) -> DataFrame:
    """The initial and style-only extracts from one scan of initial-mode cells, tagged
    by ``part`` ('initial' or 'style').

    Initial: all mapped cells of initial-mode entities with a generic number, an adoption
    date and a colour marketing name in the reporting snapshot (the watermark is
    ignored). Style: style-level cells of initial-mode entities with a generic number
    that fail the style-colour check (adoption dates are not needed). An entity may
    qualify for both; its style-level cells are then staged by both.
    """
    initial = required_attributes(wb, INITIAL).join(
        snapshot_colour_entities(wb), ENTITY, "left_semi").withColumn("part", F.lit("initial"))
    style = generic_entities(wb, INITIAL).join(
        reference_match(wb, INITIAL), ENTITY, "left_anti").withColumn("part", F.lit("style"))
    rows = wb.in_mode(INITIAL).join(wb.mapped(), "fields_id").join(initial.unionByName(style), ENTITY)
    rows = rows.filter((F.col("part") == "initial") | (F.col("style_level") == "Y"))
    return staged(wb, rows, keep=("part",))


def initial_extract(wb: Workbook) -> DataFrame:
    """All mapped cells of qualifying initial-mode entities (see ``initial_extracts``)."""
    return staged(wb, wb.in_mode(INITIAL).join(wb.mapped(), "fields_id").join(
        required_attributes(wb, INITIAL).join(snapshot_colour_entities(wb), ENTITY, "left_semi"),
        ENTITY, "left_semi"))


def style_only_extract(wb: Workbook) -> DataFrame:
    """Style-level cells of initial-mode entities with a generic number that fail the
    style-colour check (see ``initial_extracts``)."""
    qualifying = generic_entities(wb, INITIAL).join(reference_match(wb, INITIAL), ENTITY, "left_anti")
    return staged(wb, wb.in_mode(INITIAL).join(wb.mapped(style_level_only=True), "fields_id").join(
        qualifying, ENTITY, "left_semi"))
