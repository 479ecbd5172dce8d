"""Planning choices that were renamed: their latest names, and a ledger that follows them.

An edit of an entity's planning choice from one present value straight to another is a rename.
Without this, the feed exports a rename as the deletion of one choice and the addition of another.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from tidemark.functions.text import present
from tidemark.operators.ledger import PAIR
from tidemark.operators.names import current_choices
from tidemark.operators.workbook import CHOICE, ENTITY
from tidemark.sources.state import materialise


def held_pairs(cells: DataFrame) -> DataFrame:
    """Distinct (workbook, choice) pairs that some entity holds now."""
    return current_choices(cells).select("magtemplates_id", F.col("choice").alias("planning_choice")).distinct()


def _last_renames(cells: DataFrame) -> DataFrame:
    """The last rename of each choice that no entity of its workbook holds any more.

    ``moment`` orders renames: by time, and within an entity's edits of one time by their place.
    """
    edits = Window.partitionBy(*ENTITY).orderBy("modified_date", "create_date", "fieldvalue")
    steps = cells.filter(F.col("fields_id") == CHOICE).select(
        "magtemplates_id", F.lag("fieldvalue").over(edits).alias("planning_choice"), "fieldvalue",
        F.struct(F.coalesce("modified_date", "create_date").alias("at"), F.row_number().over(edits).alias("nth")).alias("moment"))
    steps = steps.filter(present("planning_choice") & present("fieldvalue") & (F.col("planning_choice") != F.col("fieldvalue")))
    last = steps.groupBy(*PAIR).agg(F.max(F.struct("moment", "fieldvalue")).alias("last"))
    return last.join(held_pairs(cells), PAIR, "left_anti").select(
        *PAIR, F.col("last.fieldvalue").alias("latest_choice"), F.col("last.moment").alias("first"), F.col("last.moment").alias("moment"))


def choice_renames(cells: DataFrame, ledger: DataFrame, folder: str) -> DataFrame:
    """One row per workbook and choice that was renamed and is no longer held: ``latest_choice``, the name at
    the end of its renames; ``renames``, their number; ``renamed_at``, the time of the last; ``held``,
    whether an entity holds the latest name; and ``exported``, whether the ledger has the old one.

    ``cells`` holds the edits of each cell as rows of their own. Of several renames of one choice the latest
    counts, then the greatest new name. A name is followed only to later renames, so a choice that
    gets an earlier name back ends there. A choice that is cleared before the next is entered was not renamed.

    Each round joins every chain to the one that begins where it ends, which doubles what it
    spans: 40 renames take six rounds and one that finds nothing more. Rounds are written to ``folder``.
    """
    spark = cells.sparkSession
    chains, n, moved = materialise(spark, _last_renames(cells).withColumn("renames", F.lit(1)), f"{folder}/0"), 0, 1
    while moved:
        n, seen = n + 1, Observation()
        onward = chains.select("magtemplates_id", F.col("planning_choice").alias("latest_choice"), F.col("latest_choice").alias("next_choice"),
                               F.col("first").alias("next_first"), F.col("moment").alias("next_moment"), F.col("renames").alias("more"))
        both = chains.join(onward, ["magtemplates_id", "latest_choice"], "left")
        later = F.coalesce(F.col("next_first") > F.col("moment"), F.lit(False))
        both = both.select(
            *PAIR, F.when(later, F.col("next_choice")).otherwise(F.col("latest_choice")).alias("latest_choice"), "first",
            F.when(later, F.col("next_moment")).otherwise(F.col("moment")).alias("moment"),
            (F.col("renames") + F.when(later, F.col("more")).otherwise(0)).alias("renames"), later.alias("moved"))
        chains = materialise(spark, both.observe(seen, F.count_if("moved").alias("moved")), f"{folder}/{n}")
        moved = seen.get["moved"]
    held = held_pairs(cells).select("magtemplates_id", F.col("planning_choice").alias("latest_choice"), F.lit(True).alias("held"))
    known = ledger.select(*PAIR).distinct().withColumn("exported", F.lit(True))
    found = chains.join(held, ["magtemplates_id", "latest_choice"], "left").join(known, PAIR, "left")
    return found.select(*PAIR, "latest_choice", "renames", F.col("moment.at").alias("renamed_at"),
                        F.coalesce("held", F.lit(False)).alias("held"), F.coalesce("exported", F.lit(False)).alias("exported"))


def renamed_ledger(ledger: DataFrame, renames: DataFrame) -> DataFrame:
    """The ledger with renamed choices under their latest names, where these are held.

    A run with this ledger exports neither a deletion of the old name nor an addition of the new one.
    """
    names = renames.filter("held").select(*PAIR, "latest_choice")
    name = F.coalesce("latest_choice", "planning_choice").alias("planning_choice")
    return ledger.join(names, PAIR, "left").select(*(name if c == "planning_choice" else F.col(c) for c in ledger.columns))
