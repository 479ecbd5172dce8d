"""Near-duplicate detection with Order MinHash and banded alignment.

A document's sketch has several elements. Each takes, by a hash function of its own, the
few least five-word windows of the text (labelled with their occurrence, so repeats
count) and keeps them in text order; two texts share an element with a probability that
follows their edit similarity. Texts that share an element are candidates. A pair is a
near-duplicate if its five-word windows agree to 0.8 or more (Jaccard, repeats counted)
and a banded alignment of the words confirms that 0.8 or more of them match in order.

Within a bucket of equal elements all texts are first compared with one text: a member of
the bucket, and then the centre of the largest class in it, from which others differ by
little. This joins most of a group of copies with work that grows with its size, not with
its square. Buckets that still hold several classes are then searched in full: with each
text's windows in one order, rarest first, two near-duplicates have a window in common
early in both, so texts are dealt by those windows and every pair of different classes
that meets there early enough is compared. Texts that hold the same windows in another order are
left out: the windows of their elements agree, but seldom the order.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.components import components
from tidemark.llm.words import Texts, mix, slices, windows
from tidemark.sources.state import materialise, new_state_root

WINDOW, SIMILAR = 5, 0.8
#: Elements of a sketch, and windows in an element
ELEMENTS, DEPTH = 16, 4
#: Counters by which windows are put in order of rarity; windows that share one only seem more frequent.
COUNTERS = 1 << 18
_MOST = np.iinfo(np.uint64).max


def _labelled(keys: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Keys that also differ by how often the key came before in the same text."""
    own = mix(keys ^ mix(rows.astype(np.uint64), 1))
    order = np.argsort(own, kind="stable")
    new = np.ones(len(own), bool)
    new[1:] = own[order][1:] != own[order][:-1]
    at = np.arange(len(own))
    nth = np.empty(len(own), np.uint64)
    nth[order] = at - np.maximum.accumulate(np.where(new, at, 0))
    return mix(keys + nth * np.uint64(0xA0761D6478BD642F), 2)


def _text_keys(words: np.ndarray, rows: np.ndarray, n: int) -> np.ndarray:
    """A hash of each text's words in order; 0 for a text without words."""
    out = np.zeros(n, np.uint64)
    some, first = np.unique(rows, return_index=True)
    if len(some):
        nth = np.arange(len(words)) - np.repeat(first, np.diff(np.append(first, len(words))))
        out[some] = mix(np.add.reduceat(mix(words ^ mix(nth.astype(np.uint64), 4), 5), first), 6)
    return out


def _elements(keys: np.ndarray, rows: np.ndarray, n: int) -> np.ndarray:
    """The Order MinHash sketch of each text, then the same elements regardless of order: an array of n x 2 ELEMENTS."""
    out = np.zeros((n, 2 * ELEMENTS), np.uint64)
    some, first = np.unique(rows, return_index=True)
    if not len(some):
        return out
    sizes = np.diff(np.append(first, len(keys)))
    labelled = _labelled(keys, rows)
    for j in range(ELEMENTS):
        h = mix(labelled, 100 + j)
        taken = []
        for _ in range(DEPTH):
            least = np.minimum.reduceat(h, first)
            hit = np.flatnonzero(h == np.repeat(least, sizes))
            at = np.full(n, len(keys), np.int64)  # past the end where a text has no more windows
            at[rows[hit]] = hit
            at[some[least == _MOST]] = len(keys)
            taken.append(at[some])
            h[hit] = _MOST
        order = np.sort(np.stack(taken), axis=0)
        value = np.full(len(some), j, np.uint64)
        for at in order:
            value = mix(value * np.uint64(0x9FB21C651E98DF25) + np.append(labelled, np.uint64(0))[at], 7)
        out[some, j] = value
        windows_of = np.append(labelled, np.uint64(0))[order]
        out[some, ELEMENTS + j] = mix(mix(windows_of, 9).sum(0, dtype=np.uint64), 10 + j)
    return out


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            t = Texts.of(part.column("text"))
            starts, ends, rows = t.words()
            words = t.hashes(t.sums(lower=True), starts, ends)
            at, keys = windows(words, rows, WINDOW)
            counts = np.bincount(rows, minlength=len(t))
            short = np.flatnonzero((counts > 0) & (counts < WINDOW))
            text = _text_keys(words, rows, len(t))
            sketch = _elements(keys, rows[at], len(t))
            sketch[short] = text[short, None]
            lists = pa.FixedSizeListArray.from_arrays(pa.array(sketch.ravel().view(np.int64)), 2 * ELEMENTS).cast(pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(text.view(np.int64)), pa.array(counts.astype(np.int64)), lists],
                ["doc_id", "key", "n_words", "elements"])


def edits(a: np.ndarray, b: np.ndarray, most: int) -> int:
    """Words to insert, delete or replace to turn `a` into `b`; `most` + 1 if there are more.

    Only diagonals within `most` of the corner are followed, each as far as it reaches with
    a given number of edits.
    """
    n, m = len(a), len(b)
    differ: dict[int, np.ndarray] = {}

    def slide(k: int, i: int) -> int:
        if k not in differ:
            low, high = max(0, -k), min(n, m - k)
            differ[k] = np.append(np.flatnonzero(a[low:high] != b[low + k : high + k]) + low, high)
        stops = differ[k]
        return int(stops[np.searchsorted(stops, i)]) if i <= stops[-1] else i

    if abs(m - n) > most:
        return most + 1
    reach = {0: slide(0, 0)}
    for e in range(most + 1):
        if reach.get(m - n, -1) >= n:
            return e
        new = {}
        for k in range(max(-e - 1, -n), min(e + 1, m) + 1):
            if abs(m - n - k) > most - e:  # can't get back to the corner
                continue
            i = max(reach.get(k - 1, -1), reach.get(k, -2) + 1, reach.get(k + 1, -2) + 1)
            if i >= max(0, -k):
                new[k] = slide(k, min(i, n, m - k))
        reach = new
    return most + 1


def _parts(texts: pa.Array) -> tuple[np.ndarray, ...]:
    """Of some texts: word hashes and bounds, windows and their text numbers, and keys."""
    t = Texts.of(texts)
    starts, ends, rows = t.words()
    words = t.hashes(t.sums(lower=True), starts, ends)
    at, keys = windows(words, rows, WINDOW)
    bounds = np.searchsorted(rows, np.arange(len(t) + 1))
    return words, bounds, _labelled(keys, rows[at]), rows[at], _text_keys(words, rows, len(t)).view(np.int64)


def compare(part: pa.RecordBatch) -> pa.RecordBatch:
    """Whether the texts of each pair (``a``, ``b``, ``text_a``, ``text_b``) are near-duplicates."""
    (words_a, bounds_a, one, row_a, key_a), (words_b, bounds_b, other, row_b, key_b) = (_parts(part.column(f"text_{s}")) for s in "ab")
    n = part.num_rows
    shared = np.isin(mix(other ^ mix(row_b.astype(np.uint64), 8)), mix(one ^ mix(row_a.astype(np.uint64), 8)))
    common = np.bincount(row_b[shared], minlength=n)
    n_a, n_b = np.bincount(row_a, minlength=n), np.bincount(row_b, minlength=n)
    linked = (common > 0) & (common >= SIMILAR * (n_a + n_b - common))
    for i in np.flatnonzero(linked | (key_a == key_b)):
        a, b = words_a[bounds_a[i] : bounds_a[i + 1]], words_b[bounds_b[i] : bounds_b[i + 1]]
        most = int((1 - SIMILAR) * max(len(a), len(b)))
        linked[i] = edits(a, b, most) <= most
    out = pa.RecordBatch.from_arrays([part.column("a"), part.column("b"), pa.array(linked)], ["a", "b", "linked"])
    return out.filter(pa.array((key_a == part.column("a").to_numpy()) & (key_b == part.column("b").to_numpy())))


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for half in slices(batch, "text_a"):
            for part in slices(half, "text_b"):
                yield compare(part)


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many windows of a task's texts fall to each counter."""
    counts = np.zeros(COUNTERS, np.int64)
    for batch in batches:
        for part in slices(batch, "text"):
            counts += np.bincount((_parts(part.column("text"))[2] % np.uint64(COUNTERS)).astype(np.int64), minlength=COUNTERS)
    some = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(counts[some])], ["counter", "n"])


def _early(counts: np.ndarray):
    """The windows of each text, rarest first, up to the last that can be the first one in common with a near-duplicate."""

    def early(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                _, _, found, row, keys = _parts(part.column("text"))
                order = np.lexsort((found, counts[(found % np.uint64(COUNTERS)).astype(np.int64)], row))
                found, size = found[order], np.bincount(row, minlength=part.num_rows)
                at = np.arange(len(row)) - np.repeat(np.cumsum(size) - size, size)
                left = size[row] - at
                chosen = (left >= SIMILAR * size[row] - 1e-6) & (keys == part.column("key").to_numpy())[row]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys[row[chosen]]), pa.array(found[chosen].view(np.int64)), pa.array(size[row[chosen]]), pa.array(left[chosen])],
                    ["key", "window", "size", "left"])

    return early


def _unsettled(entries: DataFrame, texts: DataFrame, sketches: DataFrame, nodes: DataFrame, root: str) -> DataFrame:
    """Pairs (``a``, ``b``) of texts from different classes that can be near-duplicates, out of the
    buckets that hold several classes. Pairs whose elements have equal windows, but three quarters of them in
    another order, are no near-duplicates; no others of such a bucket are missed."""
    spark = entries.sparkSession
    classes = entries.select("bucket", "key").join(nodes, F.col("key") == F.col("node"), "left").select("bucket", "key", F.coalesce("least", "key").alias("class"))
    mixed = classes.groupBy("bucket").agg(F.min("class").alias("low"), F.max("class").alias("high")).filter("low < high")
    members = classes.join(mixed.select("bucket"), "bucket").select("key", "class").distinct()
    members = materialise(spark, members.join(sketches, "key"), f"{root}/mixed")
    texts = materialise(spark, texts.join(members, "key").select("key", "text"), f"{root}/mixed-texts")
    counted = texts.mapInArrow(_counted, "counter long, n long").groupBy("counter").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(COUNTERS, np.int64)
    counts[counted.column("counter").to_numpy()] = counted.column("n").to_numpy()
    early = texts.mapInArrow(_early(counts), "key long, window long, size long, left long").join(members, "key")
    early = materialise(spark, early, f"{root}/early")
    mixed = early.groupBy("window").agg(F.min("class").alias("low"), F.max("class").alias("high")).filter("low < high")
    early = materialise(spark, early.join(mixed.select("window"), "window"), f"{root}/early-mixed")
    one, other = (early.select("window", *(F.col(c).alias(f"{c}_{s}") for c in ("key", "class", "size", "left", "ordered", "sets"))) for s in "ab")
    # If this window is the first in common, no more than what is left from it on can be shared.
    enough = (1 + SIMILAR) * F.least("left_a", "left_b") >= SIMILAR * (F.col("size_a") + F.col("size_b")) - 1e-6
    in_order, in_all = (F.size(F.array_intersect(f"{c}_a", f"{c}_b")) for c in ("ordered", "sets"))
    alike = 4 * in_order >= in_all
    pairs = one.join(other, "window").filter((F.col("key_a") < F.col("key_b")) & (F.col("class_a") != F.col("class_b")) & enough & alike)
    return pairs.select(F.col("key_a").alias("a"), F.col("key_b").alias("b")).distinct()


def _classes(entries: DataFrame, texts: DataFrame, sketches: DataFrame, root: str) -> DataFrame:
    """Classes (``node``, ``least``) of the near-duplicates that share a bucket of `entries`
    (``bucket``, ``key``, ``n``, ``rank``). `sketches` has short hashes of each text's elements, ``ordered``
    by the order of their windows and as ``sets`` of windows."""
    spark = entries.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def links(pairs: DataFrame, name: str) -> DataFrame:
        # Comparing takes longer than its few bytes suggest, so these partitions are not to be merged.
        both = pairs.join(texts.toDF("a", "text_a"), "a").repartition(parts, "b").join(texts.toDF("b", "text_b"), "b")
        found = both.select("a", "b", "text_a", "text_b").mapInArrow(_compared, "a long, b long, linked boolean")
        return materialise(spark, found.filter("linked").select("a", "b"), f"{root}/{name}")

    best = F.min(F.struct("n", "rank", "key"))["key"]
    dealt = entries.join(entries.groupBy("bucket").agg(best.alias("a")), "bucket")
    nodes = components(links(dealt.filter("key != a").select("a", F.col("key").alias("b")).distinct(), "by-member"))

    # The same buckets again, now with the centre of a class in place of any member.
    classes = entries.select("key", "n", "rank").distinct().join(nodes, F.col("key") == F.col("node"), "left")
    classes = classes.select("key", "n", "rank", F.coalesce("least", "key").alias("class"))
    centres = classes.groupBy("class").agg(F.min(F.struct("rank", "n", "key")).alias("centre"))
    left = entries.select("bucket", "key").join(classes.join(centres, "class"), "key")
    leads = left.groupBy("bucket").agg(F.min("centre")["key"].alias("a"), F.min("class").alias("low"), F.max("class").alias("high"))
    dealt = left.join(leads.filter("low < high"), "bucket").filter("key != a")
    nodes = components(nodes.union(links(dealt.select("a", F.col("key").alias("b")).distinct(), "by-centre")))

    return components(nodes.union(links(_unsettled(entries, texts, sketches, nodes, root), "by-window")))


def near_copies(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, ``class_id``, ``kept``.

    ``class_id`` is the least ``doc_id`` of the documents that links join, directly or through
    others; that document is kept. Texts with the same words are copies of one another;
    shorter texts than five words are only that. Null, empty and blank texts, and rows with a
    null ``doc_id``, are classes of their own. Rows that repeat a ``doc_id`` are judged by
    their own texts.
    """
    spark = docs.sparkSession
    root = new_state_root(spark, "near-copies")
    schema = "doc_id long, key long, n_words long, elements array<long>"
    sketches = materialise(spark, docs.select("doc_id", "text").mapInArrow(_sketches, schema), f"{root}/sketches")
    texts = sketches.filter("doc_id is not null and n_words > 0").groupBy("key").agg(
        F.min("doc_id").alias("doc_id"), F.first("n_words").alias("n"), F.first("elements").alias("elements"))
    brief = F.transform("elements", lambda e: F.shiftright(e, 32).cast("int"))
    short = texts.select("key", F.slice(brief, 1, ELEMENTS).alias("ordered"), F.slice(brief, ELEMENTS + 1, ELEMENTS).alias("sets"))
    entries = texts.select("key", "n", F.posexplode(F.slice("elements", 1, ELEMENTS)).alias("nth", "element"))
    entries = entries.select("key", "n", F.xxhash64("nth", "element").alias("bucket"))
    buckets = entries.groupBy("bucket").agg(F.count("*").alias("size")).filter("size > 1")
    entries = materialise(spark, entries.join(buckets, "bucket"), f"{root}/buckets")
    # Of equally short texts, the one in the most company leads: it is nearest to what the others were made from.
    ranks = entries.groupBy("key").agg((-F.sum("size")).alias("rank"))
    entries = materialise(spark, entries.join(ranks, "key").select("bucket", "key", "n", "rank"), f"{root}/entries-0")
    ids = ranks.select("key").join(texts.select("key", "doc_id"), "key")
    read = materialise(spark, docs.select("doc_id", "text").join(ids, "doc_id").select("key", "text"), f"{root}/texts")

    classes = _classes(entries, read, short, root)
    named = texts.select("key", "doc_id").join(classes, F.col("key") == F.col("node"), "left")
    named = named.select("key", F.coalesce("least", "key").alias("class"), "doc_id")
    least = named.groupBy("class").agg(F.min("doc_id").alias("class_id"))
    named = named.join(least, "class").select("key", "class_id")
    found = sketches.join(named, "key", "left")
    alone = F.col("doc_id").isNull() | (F.col("n_words") == 0)
    found = found.withColumn("class_id", F.when(alone, F.col("doc_id")).otherwise(F.col("class_id")))
    return found.select("doc_id", "class_id", F.coalesce(F.col("doc_id") == F.col("class_id"), F.lit(True)).alias("kept"))
