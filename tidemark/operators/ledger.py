"""The ledger of exported (workbook, planning choice) pairs: registration, deletes, prune.

The ledger is small next to the cell table but still grows with the data, so it is
never broadcast by assumption; every test against it is a semi or anti join on the
pair, which adaptive execution may turn into a broadcast when it measures it small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.text import concat_skip_nulls, id_text, present
from tidemark.operators.relational import fixed, update_where
from tidemark.operators.workbook import CHOICE, INITIAL, Workbook, season_modes

PAIR = ["magtemplates_id", "planning_choice"]

# Sentinel context of a deletion record, whose workbook row no longer exists.
DELETED_ID = 999999
DELETED_MAG = "MAG_DELETE"
DELETED_TEMPLATE = "MAGTEMPLATES_DELETE"
DELETED_BRAND = "BRAND_DELETE"
DELETED_SEASON = "SEASON_DELETE"
DELETED_YEAR = "9999"


def live_pairs(wb: Workbook) -> DataFrame:
    """Distinct (workbook, choice) pairs held by a field-3 cell of a workbook whose season
    has delta tracking on, whatever its load state."""
    watched = wb.watched.select(F.col("id").alias("magtemplates_id"))
    choices = wb.cells.filter(F.col("fields_id") == CHOICE).join(watched, "magtemplates_id", "left_semi")
    return choices.select("magtemplates_id", F.col("fieldvalue").alias("planning_choice")).distinct()


def gone_pairs(ledger: DataFrame, live: DataFrame) -> DataFrame:
    """Distinct ledger pairs whose choice no longer exists in that tracked workbook."""
    return ledger.select(*PAIR).join(live, PAIR, "left_anti").distinct()


def ledger_prune(ledger: DataFrame, live: DataFrame) -> DataFrame:
    """The ledger without gone pairs; rows of kept pairs stay as they are (repeats too)."""
    return ledger.join(live, PAIR, "left_semi")


def ledger_prune_as_written(ledger: DataFrame, live: DataFrame) -> DataFrame:
    """The literal prune: workbook and choice tested separately, so a live
    pair whose workbook and choice each appear among gone pairs is removed too."""
    gone = gone_pairs(ledger, live)
    g = gone.select("magtemplates_id").distinct().withColumn("__g", F.lit(True))
    c = gone.select("planning_choice").distinct().withColumn("__c", F.lit(True))
    marked = ledger.join(g, "magtemplates_id", "left").join(c, "planning_choice", "left")
    return marked.filter(F.col("__g").isNull() | F.col("__c").isNull()).select(*ledger.columns)


def ledger_register(ledger: DataFrame, flags: DataFrame, run_ts) -> DataFrame:
    """The ledger plus this run's new and added pairs that it does not hold yet."""
    new = (
        flags.filter(F.col("new_add_delete").isin("N", "A") & present("planning_choice"))
        .select(*PAIR).distinct()
        .join(ledger.select(*PAIR), PAIR, "left_anti")
        .withColumn("date_created", F.lit(run_ts).cast("timestamp_ntz"))
    )
    return ledger.unionByName(new)


def ledger_register_as_written(ledger: DataFrame, anchors: DataFrame, seasons: DataFrame, run_ts) -> DataFrame:
    """The literal registration: each anchor row of an initial-mode season (by
    year and name, once per matching season row) is added, already present or not."""
    initial = season_modes(seasons).filter(F.col("mode") == INITIAL).select(
        F.col("year").alias("season_year"), F.col("name").alias("season_name"))
    added = anchors.join(fixed(initial), ["season_year", "season_name"]).select(
        "magtemplates_id", F.col("fieldvalue").alias("planning_choice"),
        F.lit(run_ts).cast("timestamp_ntz").alias("date_created"))
    return ledger.unionByName(added)


def delete_tombstones(gone: DataFrame, run_ts) -> DataFrame:
    """Nine deletion records per gone pair: the anchor flagged 'D', its Name and seven
    context records, with sentinel ids and names and both dates at the run time."""
    ts = F.lit(run_ts).cast("timestamp_ntz")
    mt = id_text(F.col("magtemplates_id"))

    def rec(name: str, sort: int, value, status, flag):
        return F.struct(
            F.lit(name).alias("sf_fieldname"), F.lit(sort).alias("sort_order"),
            value.cast("string").alias("fieldvalue"), F.lit(status).cast("string").alias("status"),
            F.lit(flag).cast("string").alias("new_add_delete"))

    specs = F.array(
        rec("Planning_Choice__c", 137, F.col("planning_choice"), None, "D"),
        rec("Name", 999, concat_skip_nulls(mt, F.col("planning_choice")), "N", None),
        rec("MAG_Name__c", 998, F.lit(DELETED_MAG), "N", None),
        rec("SEASON_SHORTNAME__c", 997, F.lit(DELETED_YEAR), "N", None),
        rec("Season_Year__c", 996, F.lit(DELETED_YEAR), "N", None),
        rec("Season_Name__c", 995, F.lit(DELETED_SEASON), "N", None),
        rec("Magtemplates_Id__c", 990, mt, "N", None),
        rec("Row_Id__c", 989, F.lit(str(DELETED_ID + 1)), "N", None),
        rec("NEW_ADD_DELETE__c", 988, F.lit("D"), "N", None),
    )
    d = F.lit(DELETED_ID).cast("long")
    return gone.select("magtemplates_id", F.inline(specs)).select(
        d.alias("mag_id"), F.lit(DELETED_MAG).alias("mag_name"), "magtemplates_id",
        F.lit(DELETED_TEMPLATE).alias("magtemplates_name"), d.alias("row_id"), d.alias("brand_id"),
        F.lit(DELETED_BRAND).alias("brand_name"), d.alias("seasons_id"),
        F.lit(DELETED_YEAR).alias("season_year"), F.lit(DELETED_SEASON).alias("season_name"),
        F.lit(DELETED_YEAR).alias("season_shortname"), "sf_fieldname", "fieldvalue",
        F.col("sort_order").cast("int").alias("sort_order"),
        F.col("magtemplates_id").alias("segment_count"), ts.alias("create_date"),
        ts.alias("modified_date"), "status", "new_add_delete",
    )


def season_promotion(seasons: DataFrame) -> DataFrame:
    """Next season state: every initial-mode season (Y/N exactly) moves to delta mode."""
    initial = (F.col("track_delta") == "Y") & (F.col("initial_data_loaded") == "N")
    return update_where(seasons, F.coalesce(initial, F.lit(False)), initial_data_loaded=F.lit("Y"))


def ledger_coverage(ledger: DataFrame, live: DataFrame) -> DataFrame:
    """Per workbook: distinct ledger pairs, how many are live or gone, and how many live
    present choices the ledger does not hold yet.

    Both sides are tagged and unioned, then aggregated per pair and per workbook, so no
    outer join is needed and each side is shuffled once by pair.
    """
    tagged = ledger.select(*PAIR, F.lit(True).alias("in_ledger"), F.lit(False).alias("is_live")).unionByName(
        live.filter(present("planning_choice")).select(
            *PAIR, F.lit(False).alias("in_ledger"), F.lit(True).alias("is_live")))
    pairs = tagged.groupBy(*PAIR).agg(F.bool_or("in_ledger").alias("l"), F.bool_or("is_live").alias("c"))
    def n(cond):
        return F.sum(F.when(cond, 1).otherwise(0)).cast("long")

    return pairs.groupBy("magtemplates_id").agg(
        n(F.col("l")).alias("ledger_pairs"),
        n(F.col("l") & F.col("c")).alias("live_pairs"),
        n(F.col("l") & ~F.col("c")).alias("gone_pairs"),
        n(~F.col("l") & F.col("c")).alias("unregistered_choices"),
    )
