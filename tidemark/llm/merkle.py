"""Merkle manifest of a dataset: one root digest, and for each row a proof that it belongs to it.

The rows of each part of the dataset are the leaves of a tree in order of their identifiers;
every two neighbours are hashed into a parent, and a last one without a neighbour alone. The
roots of the parts are the leaves of one more tree. A block of 256 neighbours is one table row:
it keeps each level as one string of digests, in which the two children of a parent, or the
sibling of a node, are a substring at a known place. The top of a block is a node of the tree
of blocks, which is built the same way, so a tree of any size takes a few small jobs more.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.sources.state import materialise, new_state_root

#: Levels within a block, which has 2 ** BITS nodes
BITS = 8
COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")

#: All levels of a block, from its nodes up; a digest has 64 characters.
_LEVELS = """aggregate(if(depth = 0, array(), sequence(1, depth)), array(array_join(nodes.hash, '')),
  (levels, i) -> array_append(levels, array_join(transform(sequence(0, (length(levels[i - 1]) - 1) div 128),
    pair -> sha2(substring(levels[i - 1], 128 * pair + 1, 128), 256)), '')))"""
#: Each node of a block with what stands to the left and right of it in its pair, level by level
_PROOFS = """transform(nodes, (node, j) -> struct(node, if(depth = 0, array(), transform(sequence(0, depth - 1), i -> struct(
  substring(levels[i], 128 * shiftright(j, i + 1) + 1, 64 * (shiftright(j, i) % 2)) AS left,
  substring(levels[i], 64 * shiftright(j, i) + 65, 64 * (1 - shiftright(j, i) % 2)) AS right))) AS steps))"""


def leaf_digest(*values: Column) -> Column:
    """SHA-256 of a row: each value as its length in bytes, a colon and its text; a null as a dash."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def fold(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and its proof lead to; another leaf than the proof's leads elsewhere."""
    return F.aggregate(proof, leaf, lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256))


def siblings(proof: Column) -> Column:
    """All digests of a proof as one text."""
    return F.array_join(F.transform(proof, lambda step: F.concat(step["left"], step["right"])), "")


def _numbered(nodes: DataFrame, order: list[str], folder: str) -> DataFrame:
    """``nodes`` with their place ``pos`` in their ``tree`` and its size ``n``.

    Rows are dealt by ranges and numbered within them; only counts of ranges are summed up.
    """
    order = ["tree", *order]
    rows = nodes.repartitionByRange(*order).sortWithinPartitions(*order)
    rows = materialise(nodes.sparkSession, rows.select("*", F.spark_partition_id().alias("range"), F.monotonically_increasing_id().alias("at")), folder)
    ranges = rows.groupBy("tree", "range").agg(F.min("at").alias("first"), F.count("*").alias("rows"))
    tree = Window.partitionBy("tree")
    before = F.coalesce(F.sum("rows").over(tree.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ranges = ranges.select("tree", "range", (before - F.col("first")).alias("shift"), F.sum("rows").over(tree).alias("n"))
    return rows.join(ranges, ["tree", "range"]).withColumn("pos", F.col("at") + F.col("shift")).drop("range", "at", "shift")


def _proofs(nodes: DataFrame, most: int, folder: str) -> tuple[DataFrame, DataFrame]:
    """Of nodes (``tree``, ``n``, ``pos``, ``hash`` and ``row``, whatever belongs to them): each one's ``row``
    and ``hash`` with its ``proof`` and the ``top`` of its tree; and the ``tree`` and ``top`` of all trees.
    No tree has more than ``most`` nodes."""
    block = F.shiftright("pos", BITS).alias("block")
    blocks = nodes.groupBy("tree", "n", block).agg(F.array_sort(F.collect_list(F.struct("pos", "hash", "row"))).alias("nodes"))
    blocks = blocks.withColumn("depth", F.expr(f"if(n > 1, least({BITS}, length(bin(n - 1))), 0)"))
    blocks = materialise(nodes.sparkSession, blocks.withColumn("levels", F.expr(_LEVELS)), f"{folder}/blocks")
    top = F.element_at("levels", -1)
    if most > 1 << BITS:
        above = blocks.select("tree", F.expr(f"(n - 1) div {1 << BITS} + 1").alias("n"), F.col("block").alias("pos"), top.alias("hash"), F.col("block").alias("row"))
        above, tops = _proofs(above, (most - 1 >> BITS) + 1, f"{folder}/above")
        blocks = blocks.join(above.select("tree", F.col("row").alias("block"), F.col("proof").alias("further"), "top"), ["tree", "block"])
    else:
        blocks = blocks.withColumn("further", F.expr("cast(array() AS array<struct<left: string, right: string>>)")).withColumn("top", top)
        tops = blocks.select("tree", "top")
    found = blocks.select("tree", "top", "further", F.inline(F.expr(_PROOFS)))
    return found.select("tree", "node.row", "node.hash", F.concat("steps", "further").alias("proof"), "top"), tops


def manifest(docs: DataFrame, columns: tuple[str, ...] = COLUMNS, part: str = "lang", key: str = "doc_id",
             keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per row of ``docs``: ``key``, its digest ``leaf`` over ``columns``, the digest ``subroot`` of its part,
    the ``root`` of the dataset, and its ``proof``: for each level the digests ``left`` and ``right`` of it.

    Rows of a part are in order of the key, null keys first, then of their digests, so repeated
    rows change nothing but their number. Null is a part of its own and comes first; the others
    follow in byte order. Columns named in ``keep`` are carried along. An empty table gives no rows.
    """
    spark = docs.sparkSession
    folder = new_state_root(spark, "manifest")
    part_name = F.coalesce(F.concat(F.lit("="), F.col(part)), F.lit("-"))  # a dash sorts before an equals sign
    leaves = docs.select(part_name.alias("tree"), F.struct(key, *keep).alias("row"), leaf_digest(*map(F.col, columns)).alias("hash"))
    leaves = _numbered(leaves.withColumn("key", F.col("row")[key]), ["key", "hash"], f"{folder}/leaves")
    most = leaves.agg(F.max("n")).first()[0] or 0
    found, parts = _proofs(leaves, most, folder)
    parts = _numbered(parts.select(F.lit("").alias("tree"), F.col("tree").alias("row"), F.col("top").alias("hash")), ["row"], f"{folder}/parts")
    n_parts = parts.agg(F.max("n")).first()[0] or 0
    parts = _proofs(parts, n_parts, f"{folder}/top")[0].select(F.col("row").alias("tree"), F.col("proof").alias("further"), F.col("top").alias("root"))
    parts = materialise(spark, parts, f"{folder}/roots")  # one row for each part: as a table, the planner knows its size
    return found.join(parts, "tree").select(
        "row.*", F.col("hash").alias("leaf"), F.col("top").alias("subroot"), "root", F.concat("proof", "further").alias("proof"))
