"""Mix sources to target weights by Pareto order sampling.

Each source gets a target number of words by its weight, at most a stated multiple of
what it has; what is above is dealt again by weight. A source that must supply more than
it has gives every document once or more in full; for the rest, documents are ranked by
random odds divided by inclusion odds, and the first ones up to the target are taken. The odds
of a document grow with its length, up to twice and down to half those of an average one.
Ranks depend on identifiers and a seed alone, so reruns and retries take the same rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.sources.state import materialise, new_state_root

WEIGHTS = (5, 2, 1)
WORDS = r"[^\x20\x09-\x0D]+"
#: Ranges of ranks by which running sums are taken
RANGES = 4096


def n_words(text: Column) -> Column:
    """Number of runs without white space; 0 for null."""
    marks = F.regexp_replace(F.coalesce(text, F.lit("")), WORDS, "w")
    return F.length(F.translate(marks, " \t\n\x0b\x0c\r", "")).cast("long")


def targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, limit: float = 3.0) -> DataFrame:
    """Words to take of each source: ``source``, ``source_size``, ``target``.

    ``sizes`` has one row per source with ``source`` and ``source_size``. Weights repeat over
    the sources in order of their names, null last. All targets add up to all words there are.
    A source is filled to its limit if its limit is low for its weight; with the sources in
    that order, the fill level follows from running sums over this table of sources.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    nth = (F.row_number().over(by_name) - 1) % len(weights)
    rows = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (nth + 1).cast("int")).cast("double"))
    rows = rows.withColumn("most", limit * F.col("source_size"))
    filling = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    rest = filling.rowsBetween(0, Window.unboundedFollowing)
    total = F.sum("source_size").over(Window.partitionBy())
    level = (total - F.coalesce(F.sum("most").over(before), F.lit(0.0))) / F.sum("weight").over(rest)
    rows = rows.withColumn("level", level).withColumn("at", F.row_number().over(filling))
    # The first source that the level leaves below its limit sets the level of all after it.
    first = F.min(F.when(F.col("level") * F.col("weight") <= F.col("most"), F.struct("at", "level"))).over(Window.partitionBy())
    full = F.least(F.col("most"), F.coalesce(first["level"], F.lit(float("inf"))) * F.col("weight"))
    return rows.select("source", "source_size", F.when(F.col("source_size") > 0, full).otherwise(F.lit(0.0)).alias("target"))


def sample(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, limit: float = 3.0, seed: int = 17) -> DataFrame:
    """Copies of each document in the mix: ``doc_id``, ``size``, ``source_size``, ``target``
    (both of its source), ``key``, ``copies`` and ``taken`` (words, repeats counted).

    ``docs`` has ``doc_id``, ``source`` and ``size``, and ``key``, which tells documents with one ``doc_id``
    apart; rows that agree in both are taken alike. A source whose target is 2.4 times its size
    gives each document twice, and a sample for the rest: documents in order of their Pareto
    rank, as long as they fit the target, and one more, whose size comes nearest to what is left.
    Running sums go by range of ranks and then within a range, so no task orders a whole
    source. The odds of a whole source don't change the order within it and are left out. Documents without words are never taken, and null sources are one source.
    """
    sources = docs.groupBy("source").agg(F.sum("size").alias("source_size"), F.avg("size").alias("average"))
    averages = sources.select(F.col("source").alias("s"), "average")
    per_source = targets(sources.select("source", "source_size"), weights, limit).withColumnRenamed("source", "of_source")
    per_source = per_source.join(averages, F.col("of_source").eqNullSafe(F.col("s"))).drop("s")
    rows = docs.select("doc_id", "key", "source", "size").join(per_source, F.col("source").eqNullSafe(F.col("of_source"))).drop("of_source")
    times = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    rows = rows.withColumn("whole", F.floor(times + 1e-9))
    rows = rows.withColumn("need", F.greatest(times - F.col("whole"), F.lit(0.0)) * F.col("source_size"))
    draw = (F.shiftrightunsigned(F.xxhash64("doc_id", "key", F.lit(seed)), 11) + 0.5) / float(1 << 53)
    odds = F.least(F.greatest(F.col("size") / F.greatest("average", F.lit(1.0)), F.lit(0.5)), F.lit(2.0))
    rows = rows.withColumn("rank", draw / (1 - draw) / odds)
    rows = rows.withColumn("range", F.floor(F.col("rank") / (1 + F.col("rank")) * RANGES))
    ranges = rows.groupBy("source", "range").agg(F.sum("size").alias("words"))
    lower = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.select(F.col("source").alias("s"), F.col("range").alias("r"), F.coalesce(F.sum("words").over(lower), F.lit(0)).alias("below"))
    within = Window.partitionBy("source", "range").orderBy("rank", "doc_id", "key").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.withColumn("upto", F.sum("size").over(within))
    rows = rows.join(ranges, F.col("source").eqNullSafe(F.col("s")) & (F.col("range") == F.col("r")))
    rows = rows.select("doc_id", "key", "source", "size", "source_size", "target", "whole", "need", (F.col("below") + F.col("upto")).alias("upto"))
    rows = materialise(docs.sparkSession, rows, new_state_root(docs.sparkSession, "mix"))
    fits = F.col("upto") <= F.col("need")
    gaps = rows.groupBy("source").agg((F.first("need") - F.coalesce(F.max(F.when(fits, F.col("upto"))), F.lit(0))).alias("gap"))
    gaps = gaps.withColumnRenamed("source", "s").filter("gap > 0")
    past = rows.filter(~fits & (F.col("size") > 0)).join(gaps, F.col("source").eqNullSafe(F.col("s")))
    last = past.filter(F.abs(F.col("size") - F.col("gap")) < F.col("gap")).groupBy("s").agg(
        F.min(F.struct(F.abs(F.col("size") - F.col("gap")), "upto"))["upto"].alias("last"))
    rows = rows.join(last, F.col("source").eqNullSafe(F.col("s")), "left")
    more = (fits | F.coalesce(F.col("upto") == F.col("last"), F.lit(False))).cast("long")
    copies = F.when(F.col("size") > 0, F.col("whole") + more).otherwise(F.lit(0)).cast("long")
    return rows.withColumn("copies", copies).select(
        "doc_id", "key", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken"))


def mix_documents(docs: DataFrame) -> DataFrame:
    """How often each document of a table with texts and sources is taken."""
    return sample(docs.select("doc_id", "source", n_words(F.col("text")).alias("size"), F.xxhash64("text").alias("key")))
