"""Remove passages that occur more than once, found with enhanced suffix arrays.

Every stretch of 200 bytes that also starts elsewhere is cut. A suffix array of a whole
corpus would not fit anywhere, so texts are first cut into overlapping segments such that
equal 200-byte strings always lie in segments with the same anchor, the 32-byte string of
least hash in them, and at the same distance from it. Segments that occur twice in full are
settled by their hashes. The others, at the edges of repeated passages, are split into the
strings that begin near the anchor and those that begin far from it. Strings of one such piece
have a long core in common, and pieces go to one enhanced suffix array only if they share it:
a stack scan of its common prefixes gives the tree of repeats, and those whose occurrences
follow different bytes are maximal. Where a passage is in so many texts that more pieces share
a core than an array holds, these are split again, until they fit; the edge of a passage
lies in one half only, and in the other half all pieces are alike or all cores differ.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.words import Texts, slices
from tidemark.sources.state import materialise, new_state_root

LENGTH, ANCHOR = 200, 32
#: Bytes of segments in one suffix array, unless one anchor has more
ARRAY_BYTES = 1 << 19
#: Different pieces with one core that go to one suffix array; more of them are split first
MOST = 1000
#: Bits that tell places in a slice of texts apart
PLACE_BITS = 22
PIECE = "doc_id long, text_key long, n long, low long, at long, near int, far int, bytes binary"


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """Least of each run of `width` values."""
    n = len(values)
    blocks = np.full(-(-n // width) * width, np.iinfo(np.uint64).max, np.uint64)
    blocks[:n] = values
    blocks = blocks.reshape(-1, width)
    upto = np.minimum.accumulate(blocks, axis=1).ravel()
    onward = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(onward[: n - width + 1], upto[width - 1 : n])


def segments(t: Texts) -> tuple[np.ndarray, ...]:
    """Text number, start, end, place of the anchor, anchor hash and content hash of each segment."""
    n = len(t.data)
    if n < LENGTH:
        return tuple(np.zeros(0, d) for d in (np.int64, np.int64, np.int64, np.int64, np.uint64, np.uint64))
    sums = t.sums()
    at = np.arange(n - ANCHOR + 1)
    anchors = t.hashes(sums, at, at + ANCHOR)
    low = np.uint64((1 << max(PLACE_BITS, n.bit_length())) - 1)
    chosen = (_least((anchors & ~low) | at.astype(np.uint64), LENGTH - ANCHOR + 1) & low).astype(np.int64)
    rows = np.repeat(np.arange(len(t)), np.diff(t.bounds))[: n - LENGTH + 1]
    inside = np.flatnonzero(np.arange(n - LENGTH + 1) + LENGTH <= t.bounds[rows + 1])
    if not len(inside):
        return segments(Texts(t.data[:0], t.bounds[:1]))
    new = np.flatnonzero(np.append(True, (np.diff(inside) > 1) | (np.diff(chosen[inside]) != 0)))
    starts = inside[new]
    ends = inside[np.append(new[1:], len(inside)) - 1] + LENGTH
    return rows[starts], starts, ends, chosen[starts], anchors[chosen[starts]], t.hashes(sums, starts, ends)


def _segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            t = Texts.of(part.column("text"))
            rows, starts, ends, places, anchors, contents = segments(t)
            ids = part.select(["doc_id", "text_key"]).take(pa.array(rows))
            first = t.bounds[rows]
            yield pa.RecordBatch.from_arrays(
                [*ids.columns, *(pa.array(x - first) for x in (starts, ends, places)), pa.array(anchors.view(np.int64)), pa.array(contents.view(np.int64))],
                ["doc_id", "text_key", "start", "end", "at", "anchor", "content"])


def maximal_repeats(texts: list[bytes], least: int = LENGTH) -> Iterator[tuple[int, list[tuple[int, int]]]]:
    """Length of each maximal repeat of `least` bytes or more, and all its occurrences as text
    number and start. A repeat is maximal if its occurrences differ in the byte before and the
    byte after; the start and end of a text count as bytes that occur once."""
    sizes = np.array([len(x) for x in texts])
    data = np.frombuffer(b"".join(texts) + bytes(8), np.uint8)
    n = int(sizes.sum())
    place = np.arange(n)
    ends = np.repeat(np.cumsum(sizes), sizes)
    # Ranks of all strings of 7, 14, 28 ... bytes, each from two of half the length. The end of a text
    # comes before every byte, so a string that is cut short stands next to those that it begins.
    rank = np.zeros(n, np.uint64)
    for i in range(7):
        rank = rank << np.uint64(8) | np.where(place + i < ends, data[i : n + i], 0).astype(np.uint64)
    rank = rank << np.uint64(3) | np.minimum(ends - place, 7).astype(np.uint64)
    ranks, widths = [], [7]
    while True:
        rank = np.unique(rank, return_inverse=True)[1].astype(np.uint64)
        ranks.append(rank)
        if widths[-1] >= max(sizes):
            break
        later = np.minimum(place + widths[-1], n - 1)
        rank = rank * np.uint64(n + 1) + np.where(place + widths[-1] < ends, rank[later] + np.uint64(1), np.uint64(0))
        widths.append(2 * widths[-1])
    starts = np.flatnonzero(ends - place >= least)
    order = starts[np.argsort(ranks[-1][starts], kind="stable")]
    one, two = order[:-1], order[1:]
    room = np.minimum(ends[one] - one, ends[two] - two)
    common = np.zeros(len(one), np.int64)
    for ranked, width in zip(reversed(ranks), reversed(widths), strict=True):
        same = ranked[np.minimum(one + common, n - 1)] == ranked[np.minimum(two + common, n - 1)]
        common = np.where(same & (common < room), np.minimum(common + width, room), common)
    for _ in range(6):
        common += (common < room) & (data[np.minimum(one + common, n)] == data[np.minimum(two + common, n)])
    first = np.append(0, np.cumsum(sizes))[:-1]
    number = np.searchsorted(first, order, "right") - 1
    begins = order == first[number]
    differs = np.append(0, np.cumsum((data[order[1:] - 1] != data[order[:-1] - 1]) | begins[1:] | begins[:-1]))
    where = list(zip(number.tolist(), (order - first[number]).tolist(), strict=True))
    stack: list[tuple[int, int]] = []
    for i, length in enumerate([*np.where(common >= least, common, 0).tolist(), 0] if len(order) else []):
        low = i
        while stack and stack[-1][0] > length:
            size, low = stack.pop()
            if differs[i] > differs[low]:
                yield size, where[low : i + 1]
        if length and (not stack or stack[-1][0] < length):
            stack.append((length, low))


def _edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Stretches of pieces that repeats cover; rows come ordered by group."""

    def settle(rows: list[tuple[int, int, bytes]]) -> pa.RecordBatch:
        covered = defaultdict(set)
        for size, places in maximal_repeats([r[2] for r in rows]):
            for number, start in places:
                covered[number].add((start, start + size))
        found = [(*rows[number][:2], *span) for number, spans in covered.items() for span in merge(list(spans))]
        columns = zip(*found, strict=True) if found else [[]] * 4
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["group", "piece", "from", "to"])

    rows, size = [], 0
    for batch in batches:
        for row in zip(*(batch.column(c).to_pylist() for c in ("group", "piece", "bytes")), strict=True):
            if size > ARRAY_BYTES and row[0] != rows[-1][0]:
                yield settle(rows)
                rows, size = [], 0
            rows.append(row)
            size += len(row[2])
    if rows:
        yield settle(rows)


def _cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of the listed segments of each text."""
    for batch in batches:
        for doc_id, key, text, wanted in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text_key", "text", "wanted")), strict=True):
            data = text.encode()
            rows = [(doc_id, key, w["n"], w["start"], w["at"] - w["start"], 0, LENGTH - ANCHOR, data[w["start"] : w["end"]]) for w in wanted]
            yield _pieces(rows)


def _pieces(rows: list[tuple], *more: str) -> pa.RecordBatch:
    kinds = [pa.int64()] * 5 + [pa.int32()] * 2 + [pa.binary()] + [pa.int64()] * len(more)
    columns = zip(*rows, strict=True) if rows else [[]] * len(kinds)
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                                      ["doc_id", "text_key", "n", "low", "at", "near", "far", "bytes", *more])


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def _halves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each piece as two: strings that begin up to half as far before the anchor as the piece's, and the others.

    ``group`` is a hash of the core, the bytes that all strings at these distances have in common, and ``piece`` of all bytes.
    """
    for batch in batches:
        rows = []
        for doc_id, key, n, low, at, near, far, data in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            middle = (near + far) // 2
            for a, b in ((near, middle), (middle + 1, far)):
                first, last = max(0, at - b), min(len(data) - LENGTH, at - a)
                if a <= b and first <= last:
                    core, part = data[at - a : at - b + LENGTH], data[first : last + LENGTH]
                    seed = a << 8 | b
                    rows.append((doc_id, key, n, low + first, at - first, a, b, part, _signed(xxhash.xxh3_64_intdigest(core, seed)),
                                 _signed(xxhash.xxh3_64_intdigest(part, at - first))))
        yield _pieces(rows, "group", "piece")


def merge(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The stretches that the spans cover together, in order."""
    out: list[tuple[int, int]] = []
    for low, high in sorted(spans):
        if out and low <= out[-1][1]:
            out[-1] = out[-1][0], max(high, out[-1][1])
        else:
            out.append((low, high))
    return out


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for text, spans in zip(batch.column("text"), batch.column("spans").to_pylist(), strict=True):
            data, at, kept = (text.as_py() or "").encode(), 0, []
            cut = merge([(s["low"], s["high"]) for s in spans or []])
            for low, high in cut:
                kept.append(data[at:low])
                at = high
            left = b"".join([*kept, data[at:]])
            rows.append((len(data), len(data) - len(left), [{"low": a, "high": b} for a, b in cut], hashlib.sha256(left).hexdigest(), left))
        columns = list(zip(*rows, strict=True)) or [[]] * 5
        kinds = [pa.int64(), pa.int64(), pa.list_(pa.struct([("low", pa.int64()), ("high", pa.int64())])), pa.string(), pa.binary()]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array(c, k) for c, k in zip(columns, kinds, strict=True))],
                                         ["doc_id", "n_bytes", "n_removed", "spans", "kept_sha256", "kept"])


def _shared_pieces(segments: DataFrame, most: int, folder: str) -> DataFrame:
    """Pieces of the segments that share their core with others, at most ``most`` different ones each."""
    spark, found, level = segments.sparkSession, [], 0
    while True:
        halves = segments.mapInArrow(_halves, f"{PIECE}, group long, piece long")
        groups = halves.groupBy("group", "piece").agg(F.sum("n").alias("n")).groupBy("group").agg(
            F.count("*").alias("pieces"), F.sum("n").alias("strings")).filter("strings > 1")
        groups = materialise(spark, groups.select("group", "pieces"), f"{folder}/groups-{level}")
        shared = materialise(spark, halves.join(groups, "group"), f"{folder}/pieces-{level}")
        found.append(shared.filter(F.col("pieces") <= most).drop("pieces"))
        if groups.filter(F.col("pieces") > most).isEmpty():
            return reduce(DataFrame.unionByName, found)
        segments, level = shared.filter(F.col("pieces") > most).drop("group", "piece", "pieces"), level + 1


def remove_repeats(docs: DataFrame, most: int = MOST) -> DataFrame:
    """One row per document: ``doc_id``, ``n_bytes``, ``n_removed``, ``spans`` (removed stretches, in
    bytes), ``kept_sha256`` and ``kept`` (the bytes left, which may begin or end within a character).

    Matches may lie in one document or several, may overlap, and are judged on the input.
    Null text counts as empty. Repeated rows repeat each other's text, so both lose it. `most`
    bounds the pieces in a suffix array and has no effect on the result.
    """
    spark = docs.sparkSession
    root = new_state_root(spark, "repeats")
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    key = F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_key") == F.col("k"))
    found = texts.mapInArrow(_segments, "doc_id long, text_key long, start long, end long, at long, anchor long, content long")
    found = materialise(spark, found, f"{root}/segments")
    # Counted before they are dealt out, so that a passage in much of the corpus is no load for one task.
    place = ["doc_id", "text_key", "start", "end", "at"]
    contents = found.groupBy("anchor", "content").agg(F.count("*").alias("n"), F.first(F.struct(*place)).alias("place"))
    anchors = contents.groupBy("anchor").agg(F.count("*").alias("contents"))
    shared = contents.join(anchors, "anchor").filter("n > 1 or contents > 1")
    shared = materialise(spark, shared.select("anchor", "content", "n", "contents", "place.*"), f"{root}/shared")
    wanted = shared.filter("contents > 1").groupBy(F.col("doc_id").alias("id"), F.col("text_key").alias("k")).agg(
        F.collect_list(F.struct("n", "start", "end", "at")).alias("wanted"))
    cut = texts.join(wanted, key).select("doc_id", "text_key", "text", "wanted").mapInArrow(_cut_out, PIECE)
    pieces = _shared_pieces(materialise(spark, cut, f"{root}/cut"), most, root)

    alone = pieces.filter("n = 1").select("doc_id", "text_key", "low", "group", "piece")  # others are cut as a whole
    different = pieces.groupBy("group", "piece").agg(F.sum("n").alias("n"), F.first("bytes").alias("bytes"))
    different = materialise(spark, different, f"{root}/different")
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    edges = different.repartition(parts, "group").sortWithinPartitions("group", "piece").select("group", "piece", "bytes")
    edges = materialise(spark, edges.mapInArrow(_edges, "group long, piece long, from long, to long"), f"{root}/edges")
    again = different.filter("n > 1").select("group", "piece", F.lit(0).cast("long").alias("from"), F.length("bytes").cast("long").alias("to"))
    partly = alone.join(edges.union(again), ["group", "piece"])
    partly = partly.select("doc_id", "text_key", (F.col("low") + F.col("from")).alias("low"), (F.col("low") + F.col("to")).alias("high"))
    whole = found.join(shared.filter("n > 1").select("anchor", "content"), ["anchor", "content"])
    whole = whole.select("doc_id", "text_key", F.col("start").alias("low"), F.col("end").alias("high"))
    spans = whole.union(partly).groupBy(F.col("doc_id").alias("id"), F.col("text_key").alias("k")).agg(F.collect_set(F.struct("low", "high")).alias("spans"))
    return texts.join(spans, key, "left").select("doc_id", "text", "spans").mapInArrow(
        _remove, "doc_id long, n_bytes long, n_removed long, spans array<struct<low: long, high: long>>, kept_sha256 string, kept binary")
