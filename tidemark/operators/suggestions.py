"""Suggest master entries for entities whose style number or colour code isn't in the master.

Two texts that differ by a few characters become equal when those are deleted from both. So each
text is indexed under all that is left of it after up to that many deletions, and only texts that
meet under one of these are compared. No pair of texts is looked at that isn't nearly equal.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.text import present
from tidemark.operators.workbook import COLOUR_CODE, DELTA, ENTITY, STYLE_NUMBER, Workbook, reference_match, required_attributes

MASTER = ["zz_plmid", "zz_choiceid", "flex_year", "flex_season"]


def shortened(text: Column, most: int) -> list[Column]:
    """For each number of deletions up to ``most``, the texts that it can leave."""
    out = [F.array(text)]
    for _ in range(most):
        def cut(t: Column) -> Column:
            places = F.when(F.length(t) > 0, F.sequence(F.lit(1), F.length(t))).otherwise(F.array().cast("array<int>"))
            return F.transform(places, lambda i: F.concat(F.substring(t, F.lit(1), i - 1), F.substring(t, i + 1, F.length(t))))

        out.append(F.array_distinct(F.flatten(F.transform(out[-1], cut))))
    return out


def _spellings(style: str, colour: str, year: str, season: Column, edits: int) -> Column:
    """Hashes of the shortened pairs of a style number and a colour code in their season, with at most ``edits``
    deletions in all."""
    styles, colours = shortened(F.col(style), edits), shortened(F.col(colour), edits)
    pairs = [_pairs(F.xxhash64(year, season), s, c) for n, s in enumerate(styles) for c in colours[: edits - n + 1]]
    return F.array_distinct(F.concat(*pairs))


def _pairs(season: Column, styles: Column, colours: Column) -> Column:
    return F.flatten(F.transform(styles, lambda s: F.transform(colours, lambda c: F.xxhash64(season, s, c))))


def reference_suggestions(wb: Workbook, edits: int = 2) -> DataFrame:
    """For each delta-mode entity with all required attributes and no match in the style-colour master,
    the entries of its season that are nearest to it, with their ``distance`` in single characters.

    Seasons match apart from case and surrounding spaces. Entities that spell style, colour and
    season alike are looked up once.
    """
    failed = required_attributes(wb, DELTA).join(reference_match(wb, DELTA), ENTITY, "left_anti")
    cells = wb.key_in_mode(DELTA).filter(present("fieldvalue")).join(failed, ENTITY, "left_semi")
    season = F.lower(F.trim("season_name"))
    styles = cells.filter(F.col("fields_id") == STYLE_NUMBER).select(
        *ENTITY, F.col("fieldvalue").alias("style"), F.col("season_year").alias("year"), season.alias("season"))
    colours = cells.filter(F.col("fields_id") == COLOUR_CODE).select(*ENTITY, F.col("fieldvalue").alias("colour"))
    asked = styles.join(colours, ENTITY).distinct()
    look = ["style", "colour", "year", "season"]

    master = wb.style_colours.dropna(subset=MASTER).select(*MASTER).distinct()
    master_season = F.lower(F.trim("flex_season"))
    # A text longer than all of the master's by more than the edits can't be near to any of them.
    longest = master.agg(F.max(F.length("zz_plmid")), F.max(F.length("zz_choiceid"))).first()
    near = asked.select(*look).distinct().filter(
        (F.length("style") <= (longest[0] or 0) + edits) & (F.length("colour") <= (longest[1] or 0) + edits))
    near = near.select("*", F.explode(_spellings("style", "colour", "year", F.col("season"), edits)).alias("spelling"))
    index = master.select("*", F.explode(_spellings("zz_plmid", "zz_choiceid", "flex_year", master_season, edits)).alias("spelling"))
    distance = F.levenshtein("style", "zz_plmid") + F.levenshtein("colour", "zz_choiceid")
    # The planner takes the index to be as small as the master, though it has dozens of rows for each
    # entry. Without the hint it would broadcast it.
    found = near.join(index.hint("merge"), "spelling").filter((F.col("year") == F.col("flex_year")) & (F.col("season") == master_season))
    found = found.select(*look, *MASTER, distance.alias("distance")).filter(F.col("distance") <= edits).distinct()
    rows = asked.join(found, look).groupBy(*ENTITY, *MASTER).agg(F.min("distance").alias("distance"))
    rank = F.rank().over(Window.partitionBy(*ENTITY).orderBy("distance"))
    return rows.withColumn("rank", rank).filter(F.col("rank") == 1).select(*ENTITY, *MASTER, "distance")
