"""Connected components of a graph given as edges, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tidemark.sources.state import materialise, new_state_root


def _star(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours, then its smaller ones, to the least node around it.

    The least neighbour is aggregated before the shuffle and joined back, so the many links
    of one node can be split over tasks.
    """
    around = edges.union(edges.select("b", "a"))
    least = around.groupBy("a").agg(F.least(F.min("b"), "a").alias("least"))
    large = around.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    small = large.join(large.groupBy("a").agg(F.min("b").alias("least")), "a")
    links = F.explode(F.array(F.struct("a", F.col("least").alias("b")), F.struct(F.col("b").alias("a"), F.col("least").alias("b"))))
    return small.select(links.alias("link")).select("link.*").filter("a != b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """Least node of each node's component: ``node``, ``least``, for the nodes of ``edges``
    (two columns of type long) except each component's least node itself.

    Each round's edges are written to the shared folder, and rounds go on until one changes
    nothing; their number grows with the logarithm of the longest chain of links.
    """
    spark = edges.sparkSession
    root = new_state_root(spark, "components")
    edges, before, n = edges.toDF("a", "b").filter("a != b"), None, 0
    while True:
        seen = Observation()
        state = F.count("*").alias("n"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")).alias("hash")
        edges = materialise(spark, _star(edges).observe(seen, *state), f"{root}/{n}")
        now = seen.get
        if now == before or not now["n"]:
            return edges.toDF("node", "least")
        before, n = now, n + 1
