"""Distinct articles and styles exported so far, per level of the product hierarchy.

Each run stores a small sketch per group, from which the distinct values of any set of runs can
be counted without their records: sketches are merged, not recounted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEVELS = ["level1", "level2", "level3"]
#: Binary logarithm of a sketch's counters: a standard error of 0.8 %, in at most 16 KB
PRECISION = 14


def hierarchy_summary(records: DataFrame) -> DataFrame:
    """Sketches of the articles and styles of one run's records, for all together (``depth`` 0) and for
    each group down to ``depth`` 3. Null is a level of its own; levels below the depth are null."""
    depth = F.lit(len(LEVELS)) - F.bit_count(F.grouping_id())
    return records.rollup(*LEVELS).agg(
        depth.cast("int").alias("depth"), F.hll_sketch_agg("article", PRECISION).alias("articles"),
        F.hll_sketch_agg("generic_number", PRECISION).alias("styles"))


def hierarchy_rollup(summaries: DataFrame, runs: list[int]) -> DataFrame:
    """After each of ``runs``, the number of distinct articles and styles that it and earlier runs
    exported, per group. ``summaries`` holds those of all runs with their ``run_id``."""
    later = F.filter(F.array(*map(F.lit, runs)).cast("array<long>"), lambda r: r >= F.col("run_id"))
    rows = summaries.select(F.explode(later).alias("run_id"), "depth", *LEVELS, "articles", "styles")
    count = lambda c: F.hll_sketch_estimate(F.hll_union_agg(c)).cast("double").alias(c)
    return rows.groupBy("run_id", "depth", *LEVELS).agg(count("articles"), count("styles"))
