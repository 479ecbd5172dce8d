"""Planning-choice anchors: backfill, classification against the ledger, refresh.

Every derived record of a run is copied from an anchor, the staged record named
``Planning_Choice__c``. Anchors are classified once against the ledger as it was
before the run: new ('N'), added ('A') or updated (null).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.text import present
from tidemark.operators.relational import fixed, marker, union_all
from tidemark.operators.workbook import (
    CHOICE,
    DELTA,
    ENTITY,
    INITIAL,
    PLANNING_CHOICE,
    Workbook,
    season_modes,
    staged,
)

CHOICE_SORT = 137


def _entities_without_anchor(delta_rows: DataFrame) -> DataFrame:
    with_anchor = delta_rows.filter(
        (F.col("sf_fieldname") == PLANNING_CHOICE) & present("fieldvalue")).select(*ENTITY)
    return delta_rows.select(*ENTITY).distinct().join(with_anchor, ENTITY, "left_anti")


def anchor_backfill(wb: Workbook, delta_rows: DataFrame) -> DataFrame:
    """One anchor for each changed delta entity whose changed cells lack one, when the
    entity has a present planning choice.

    The value is the entity's field-3 value (latest modified, then greatest); the dates
    are those of its latest changed cell (modified, then created).
    """
    targets = _entities_without_anchor(delta_rows)
    choice = (
        wb.key_in_mode(DELTA).filter((F.col("fields_id") == CHOICE) & present("fieldvalue"))
        .join(targets, ENTITY, "left_semi")
        .select(*ENTITY, "fieldvalue", "modified_date")
        .groupBy(*ENTITY)
        .agg(F.max_by("fieldvalue", F.struct("modified_date", "fieldvalue")).alias("fieldvalue"))
    )
    dates = (
        delta_rows.join(targets, ENTITY, "left_semi")
        .groupBy(*ENTITY)
        .agg(F.max(F.struct("modified_date", "create_date")).alias("d"))
        .select(*ENTITY, F.col("d.create_date").alias("create_date"),
                F.col("d.modified_date").alias("modified_date"))
    )
    rows = choice.join(dates, ENTITY).select(
        *ENTITY, "fieldvalue", "create_date", "modified_date",
        F.lit(PLANNING_CHOICE).alias("sf_fieldname"), F.lit(CHOICE_SORT).alias("sort_order"))
    return staged(wb, rows)


def anchor_backfill_as_written(wb: Workbook, delta_rows: DataFrame) -> DataFrame:
    """The literal backfill: one anchor per distinct combination of a present
    field-3 value and a (create, modify) date pair of the entity's changed cells."""
    targets = _entities_without_anchor(delta_rows)
    choices = (
        wb.key_in_mode(DELTA).filter((F.col("fields_id") == CHOICE) & present("fieldvalue"))
        .join(targets, ENTITY, "left_semi").select(*ENTITY, "fieldvalue").distinct()
    )
    dates = delta_rows.join(targets, ENTITY, "left_semi").select(
        *ENTITY, "create_date", "modified_date").distinct()
    rows = choices.join(dates, ENTITY).select(
        *ENTITY, "fieldvalue", "create_date", "modified_date",
        F.lit(PLANNING_CHOICE).alias("sf_fieldname"), F.lit(CHOICE_SORT).alias("sort_order"))
    return staged(wb, rows)


def anchor_rows(*extracts: DataFrame) -> DataFrame:
    """All anchor records among the staged extracts, repeated ones kept."""
    return union_all(*[e.filter(F.col("sf_fieldname") == PLANNING_CHOICE) for e in extracts])


def anchor_records(*extracts: DataFrame) -> DataFrame:
    """The distinct anchor records among the staged extracts (all columns compared)."""
    return anchor_rows(*extracts).distinct()


def anchor_flags(anchors: DataFrame, seasons: DataFrame, ledger: DataFrame) -> DataFrame:
    """One row per distinct (entity, choice) anchor with its change flag.

    'N' when the anchor's season year and name are those of an initial-mode season (a
    first load), else 'N' when the ledger has never seen its workbook, else 'A' when the
    ledger lacks the (workbook, choice) pair, else null (updated). A null or empty
    choice equals nothing in the ledger.
    """
    initial = season_modes(seasons).filter(F.col("mode") == INITIAL).select(
        F.col("year").alias("season_year"), F.col("name").alias("season_name")).distinct()
    a = anchors.select(*ENTITY, F.col("fieldvalue").alias("planning_choice"),
                       "season_year", "season_name").distinct()
    a = a.join(fixed(initial.withColumn("is_initial", F.lit(True))),
               ["season_year", "season_name"], "left")
    a = marker(a, ledger, ["magtemplates_id"], "known_workbook")
    a = marker(a, ledger, ["magtemplates_id", "planning_choice"], "known_pair")
    flag = (
        F.when(F.col("is_initial").isNotNull(), F.lit("N"))
        .when(~F.col("known_workbook"), F.lit("N"))
        .when(~(F.col("known_pair") & present("planning_choice")), F.lit("A"))
    )
    return a.select(*ENTITY, "planning_choice", flag.alias("new_add_delete"))


def added_entities(flags: DataFrame) -> DataFrame:
    """Entities with an anchor flagged 'A' whose choice is present."""
    return flags.filter((F.col("new_add_delete") == "A") & present("planning_choice")).select(
        *ENTITY).distinct()


def added_refresh(wb: Workbook, flags: DataFrame) -> DataFrame:
    """For added entities, every mapped present cell except the planning choice, whatever
    its change time. These replace the entity's other changed-cell records."""
    rows = (
        wb.cells.filter(present("fieldvalue"))
        .join(added_entities(flags), ENTITY, "left_semi")
        .join(wb.mapped().filter(F.col("sf_fieldname") != PLANNING_CHOICE), "fields_id")
    )
    return staged(wb, rows)


def keyless_entities(extracts: list[DataFrame], backfill: DataFrame) -> DataFrame:
    """Staged entities with no anchor at all (so no Name record); they are dropped."""
    staged_keys = union_all(*[e.select(*ENTITY) for e in extracts]).distinct()
    anchored = union_all(*[e.filter(F.col("sf_fieldname") == PLANNING_CHOICE).select(*ENTITY)
                           for e in [*extracts, backfill]])
    return staged_keys.join(anchored, ENTITY, "left_anti")
