"""Exact deduplication by sorting content.

Texts are equal when they are identical after each run of white space is replaced by one
space. Rows are range-partitioned by splitters sampled from the texts' first characters and,
for texts that begin alike, their digests; Spark's external sort places equal texts next to each
other, and neighbours are compared in full. The first row of a run of equal texts has the
smallest identifier and stays. Ranges also split on the identifier, so copies of one text may
fill many partitions; the first and last run of each are then joined up by their texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.sources.state import materialise, new_state_root

PREFIX = 16


def normal(text: Column) -> Column:
    """Text with each run of white space as one space; null as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Settle the runs of equal texts in a sorted partition by full comparison of neighbours.

    The first and the last run may go on elsewhere: their rows carry the run's number in ``edge``, and the
    first row also its text and length.
    """
    names = ["doc_id", "text_sha256", "part", "keep_id", "group_size", "kept", "edge", "edge_text"]
    kinds = [pa.int64(), pa.string(), pa.int32(), pa.int64(), pa.int64(), pa.bool_(), pa.int32(), pa.string()]
    number, text, digest, part, ids = 0, None, None, None, []

    def settled(last: bool) -> pa.RecordBatch:
        n, edge = len(ids), number if number == 0 or last else None
        kept = np.zeros(n, bool)
        kept[0] = True
        shown = [text if edge is not None else None] + [None] * (n - 1)
        columns = [ids, [digest] * n, [part] * n, [ids[0]] * n, [n] * n, kept, [edge] * n, shown]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

    done: list[pa.RecordBatch] = []
    for b in batches:
        norm = b.column("norm")
        if not len(norm):
            continue
        new = np.ones(len(norm), bool)
        new[1:] = pc.not_equal(norm[1:], norm[:-1]).to_numpy(zero_copy_only=False)
        starts = np.append(np.flatnonzero(new), len(norm))
        doc_ids, digests = b.column("doc_id").to_pylist(), b.column("text_sha256").to_pylist()
        for low, high in zip(starts, starts[1:]):
            if low or norm[0].as_py() != text:
                if ids:
                    done.append(settled(False))
                    number += 1
                text, digest, part, ids = norm[int(low)].as_py(), digests[low], b.column("part")[0].as_py(), []
            ids += doc_ids[low:high]
        if done:
            yield pa.Table.from_batches(done).combine_chunks().to_batches()[0]
            done = []
    if ids:
        yield settled(True)


def copies(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``.

    ``keep_id`` is the smallest ``doc_id`` of the equal texts, and one row of them stays, also
    where a ``doc_id`` is repeated. Null and empty texts are equal. Null identifiers come last.
    """
    spark = docs.sparkSession
    rows = docs.select("doc_id", normal(F.col("text")).alias("norm")).withColumn("text_sha256", F.sha2("norm", 256))
    order = [F.substring("norm", 1, PREFIX), F.col("text_sha256"), F.col("doc_id").asc_nulls_last()]
    dealt = rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("part", F.spark_partition_id())
    schema = "doc_id long, text_sha256 string, part int, keep_id long, group_size long, kept boolean, edge int, edge_text string"
    found = materialise(spark, dealt.mapInArrow(_runs, schema), new_state_root(spark, "copies"))
    # At most two runs a partition: a small table, however many copies they have.
    edges = found.filter("edge_text is not null").select(F.col("part").alias("p"), F.col("edge").alias("e"), "edge_text", "keep_id", "group_size")
    first = F.min(F.struct(F.col("keep_id").isNull(), F.col("keep_id").alias("id"), "p", "e")).alias("first")
    groups = edges.groupBy("edge_text").agg(first, F.sum("group_size").alias("n"))
    edges = edges.select("p", "e", "edge_text").join(groups, "edge_text").select("p", "e", "first", "n")
    edges = materialise(spark, edges, new_state_root(spark, "copies-edges"))
    out = found.join(F.broadcast(edges), (F.col("part") == F.col("p")) & (F.col("edge") == F.col("e")), "left")
    inner = F.col("n").isNull()
    leads = (F.col("part") == F.col("first.p")) & (F.col("edge") == F.col("first.e"))
    return out.select("doc_id", F.when(inner, F.col("keep_id")).otherwise(F.col("first.id")).alias("keep_id"),
                      F.coalesce("n", "group_size").alias("group_size"), (F.col("kept") & (inner | leads)).alias("kept"), "text_sha256")
