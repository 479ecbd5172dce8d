"""Conflict-constrained best-fit packing of documents into training sequences.

Documents are packed largest first, each into the fullest open sequence that has room and
no conflict: a sequence takes one document of a duplicate group, and of each source no more
than about twice its even share. Spark deals documents out to
groups of similar make-up and sorts each group by size; the packing of a group then needs
one pass and memory for one group.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.sources.state import materialise, new_state_root

CAPACITY = 2048
GROUP_ROWS = 10_000
#: A source or duplicate group with over this share of a group's rows gets an index of its own.
FREQUENT = 1 / 64


class Bins:
    """Open bins in order of the room they have left, with bitmaps of what they hold.

    Frequent marks also tell bins apart: bins that hold the same frequent marks are ordered
    together, so a search passes over all those that conflict at once. The search within
    such an order goes from the tightest bin on until one holds none of the rare marks.
    """

    def __init__(self, capacity: int, frequent: set[int]):
        self.capacity, self.frequent = capacity, {m: 1 << i for i, m in enumerate(sorted(frequent))}
        self.orders: defaultdict[int, list[tuple[int, int]]] = defaultdict(list)
        self.rare: list[set[int]] = []

    def place(self, size: int, marks: tuple[int, ...]) -> tuple[int, int]:
        """Put an item of `size` that carries `marks` into a bin; its number and the item's offset."""
        bits = sum(self.frequent.get(m, 0) for m in marks)
        rare = {m for m in marks if m not in self.frequent}
        best = None
        for held, order in self.orders.items():
            if held & bits:
                continue
            for i in range(bisect_left(order, (size, -1)), len(order)):
                if best and order[i] >= best[0]:
                    break
                if not rare & self.rare[order[i][1]]:
                    best = order[i], held, i
                    break
        if best:
            (room, number), held, i = best
            del self.orders[held][i]
        else:
            room, number, held = self.capacity, len(self.rare), 0
            self.rare.append(set())
        self.rare[number] |= rare
        if room > size:
            insort(self.orders[held | bits], (room - size, number))
        return number, self.capacity - room


def _packer(capacity: int):
    def pack(key: tuple[pa.Scalar, ...], group: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(group).sort_by([("size", "descending"), ("cluster", "ascending"), ("doc_id", "ascending"), ("start", "ascending")])
        size, cluster, source = (rows.column(c).to_pylist() for c in ("size", "cluster", "apart"))
        marks = [tuple((c << 1 | i) for i, c in enumerate(x) if c is not None) for x in zip(cluster, source, strict=True)]
        counts = Counter(m for x in marks for m in x)
        bins = Bins(capacity, {m for m, n in counts.items() if n > max(16, FREQUENT * len(marks))})
        placed = [bins.place(s, m) for s, m in zip(size, marks, strict=True)]
        out = rows.select(["doc_id", "start", "size"]).append_column("group", pa.array([key[0].as_py()] * len(placed), pa.int64()))
        out = out.append_column("bin", pa.array([p[0] for p in placed], pa.int64())).append_column("offset", pa.array([p[1] for p in placed], pa.int64()))
        yield from out.to_batches()

    return pack


def pack(docs: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Where each document lies: ``sequence``, ``offset``, ``doc_id``, ``start`` and ``size``.

    ``docs`` has ``doc_id``, ``source``, ``size`` and ``cluster`` (the same long for duplicates; null:
    none). Documents above `capacity` are cut: each full stretch is a sequence of its own and
    the rest is packed, so ``start`` and ``size`` say which stretch a row is. Documents of size 0
    (or null) take no room: one row each with null ``sequence``. Repeated rows are packed apart.
    With d documents in an average sequence, one takes up to twice a source's share of d, rounded up:
    the documents of a source are dealt out to so many classes, and no two of a class share a sequence.
    """
    rows = docs.select("doc_id", "source", F.coalesce("size", F.lit(0)).cast("long").alias("size"), F.col("cluster").cast("long").alias("cluster"))
    # Sizes come from whole texts, and the numbers that tell repeated rows apart must not change with a retry.
    rows = materialise(docs.sparkSession, rows.withColumn("row", F.monotonically_increasing_id()), new_state_root(docs.sparkSession, "packing"))
    total = rows.agg(F.count("*").alias("n"), F.sum(F.col("size") % capacity).alias("words")).first()
    groups = max(1, -(-total["n"] // GROUP_ROWS))
    classes = F.ceil(F.count("*") * 2.0 * capacity / max(1.0, float(total["words"] or 0)))
    classes = rows.groupBy(F.col("source").alias("s")).agg(classes.alias("classes"))
    rows = rows.join(classes, F.col("source").eqNullSafe(F.col("s")))
    apart = F.xxhash64("source", F.pmod(F.xxhash64("row"), F.col("classes")))
    rows = rows.withColumn("apart", F.abs(apart % (1 << 61))).drop("s", "source", "classes")
    full = F.when(F.col("size") >= capacity, F.transform(F.sequence(F.lit(0), F.floor(F.col("size") / capacity) - 1), lambda i: i * capacity))
    whole = rows.filter(F.col("size") >= capacity).select("row", "doc_id", F.explode(full).alias("start"))
    whole = whole.select(F.concat_ws("-", F.lit("w"), "row", "start").alias("sequence"), F.lit(0).cast("long").alias("offset"),
                         "doc_id", "start", F.lit(capacity).cast("long").alias("size"))
    left = F.col("size") % capacity
    rest = rows.filter(left > 0).withColumn("start", F.col("size") - left).withColumn("size", left)
    rest = rest.withColumn("group", F.pmod(F.xxhash64("row", F.lit(1)), F.lit(groups)))
    packed = rest.select("group", "doc_id", "start", "size", "apart", F.col("cluster") % (1 << 61)).toDF(
        "group", "doc_id", "start", "size", "apart", "cluster").groupBy("group").applyInArrow(
        _packer(capacity), "doc_id long, start long, size long, group long, bin long, offset long")
    packed = packed.select(F.concat_ws("-", F.lit("p"), "group", "bin").alias("sequence"), "offset", "doc_id", "start", "size")
    none = rows.filter("size <= 0").select(F.lit(None).cast("string").alias("sequence"), F.lit(None).cast("long").alias("offset"),
                                           "doc_id", F.lit(0).cast("long").alias("start"), F.lit(0).cast("long").alias("size"))
    return whole.unionByName(packed).unionByName(none)
