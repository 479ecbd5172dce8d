"""Counts from merged sketches against exact ones, on made-up records."""

import random
from collections import defaultdict

from pyspark.sql import functions as F

from tidemark.operators.hierarchy import hierarchy_rollup, hierarchy_summary


def test_merged_sketches_count_distinct_values(spark):
    choice = random.Random(2)
    rows = [(run, choice.choice(["a", "b", None]), choice.choice(["x", None]), choice.choice("pq"), f"m{choice.randrange(9000)}", f"s{choice.randrange(40)}")
            for run in (2, 4) for _ in range(8000)]
    exact = defaultdict(lambda: (set(), set()))
    for run, *levels, article, style in rows:
        for later in (r for r in (2, 3, 4) if r >= run):
            for depth in range(4):
                group = exact[later, depth, *(levels[:depth] + [None] * (3 - depth))]
                group[0].add(article)
                group[1].add(style)
    frame = spark.createDataFrame(rows, "run_id long, level1 string, level2 string, level3 string, article string, generic_number string")
    summaries = [hierarchy_summary(frame.filter(F.col("run_id") == r)).withColumn("run_id", F.lit(r).cast("long")) for r in (2, 3, 4)]
    found = {tuple(r)[:5]: (r.articles, r.styles) for r in hierarchy_rollup(summaries[0].union(summaries[1]).union(summaries[2]), [2, 3, 4]).collect()}
    assert found.keys() == exact.keys()
    for key, counts in found.items():
        for count, values in zip(counts, exact[key]):
            assert abs(count - len(values)) <= 0.05 * len(values)
