"""Quality rules: text statistics of each document and lines that many documents of a host share.

A line that a large share of a host's documents repeat is navigation, licence or template
text. Such lines are cut, and a document that consists mostly of them is rejected. Copies
of a document would make each of its lines look shared, so documents are counted by a hash
of all their words: texts that differ in case and spacing alone count as one, and any
others apart, however much of a template they share. A large family of near copies can still
make all its own lines shared; one document of those that such lines fill stays, as it is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.sources.state import materialise, new_state_root
from tidemark.llm.words import Texts, mix, per_text, slices, windows

_SYMBOL = np.zeros(256, np.uint8)
_SYMBOL[list(b"#*$%&|<>")] = 1
#: A shared line is in over this share of a host's documents, and in over so many of them.
SHARE, LEAST = 0.05, 20
#: A document is depleted if shared lines hold over this share of its words, or fewer words are left.
DEPLETED, FEWEST = 0.7, 10
#: Documents with the same shared lines in over this share of their words are 0.8 alike: copies, not pages of one template.
COPIES = 8 / 9
TEXT_KEY = "xxhash64(coalesce(text, ''))"
STATS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _repeated(keys: np.ndarray) -> np.ndarray:
    """Whether each key occurs more than once."""
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    out = np.zeros(len(keys), bool)
    out[order[1:][same]] = True
    out[order[:-1][same]] = True
    return out


def _later(keys: np.ndarray) -> np.ndarray:
    """Whether each key occurs earlier."""
    first = np.unique(keys, return_index=True)[1]
    out = np.ones(len(keys), bool)
    out[first] = False
    return out


def _line_keys(t: Texts, starts: np.ndarray, ends: np.ndarray, lines: np.ndarray, n_words: np.ndarray) -> np.ndarray:
    """A hash of the words of each line (or whole text) that has any, in lower case; spacing doesn't matter."""
    words = mix(t.hashes(t.sums(lower=True), starts, ends), 3)
    first = np.searchsorted(starts, lines)
    nth = np.arange(1, len(words) + 1) - np.repeat(first, n_words)
    return mix(np.add.reduceat(words * nth.astype(np.uint64), first)) if len(first) else words


def _without_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts without the lines whose keys the last column lists, and without that column."""
    for batch in batches:
        for part in slices(batch, "text"):
            cut = part.column(part.num_columns - 1).to_pylist()
            if any(cut):
                t = Texts.of(part.column("text"))
                starts, ends, _ = t.words()
                froms, tos, rows = t.lines()
                n_words = np.searchsorted(starts, tos) - np.searchsorted(starts, froms)
                keys = np.zeros(len(froms), np.int64)
                keys[n_words > 0] = _line_keys(t, starts, ends, froms[n_words > 0], n_words[n_words > 0]).view(np.int64)
                bounds, texts = np.searchsorted(rows, np.arange(len(t) + 1)), part.column("text").to_pylist()
                for i in (i for i, lines in enumerate(cut) if lines):
                    kept = [j for j in range(bounds[i], bounds[i + 1]) if not n_words[j] or keys[j] not in cut[i]]
                    texts[i] = "\n".join(t.data[froms[j] : tos[j]].tobytes().decode() for j in kept)
                part = part.set_column(part.schema.get_field_index("text"), "text", pa.array(texts, part.column("text").type))
            yield part.select(list(range(part.num_columns - 1)))


def _facts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    row = TaskContext.get().partitionId() << 40
    for batch in batches:
        for part in slices(batch, "text"):
            t = Texts.of(part.column("text"))
            n = len(t)
            starts, ends, rows = t.words()
            solid = np.concatenate([[0], np.cumsum((t.data & 0xC0) != 0x80, dtype=np.int64)])
            sums = t.sums()
            at, five = windows(t.hashes(sums, starts, ends), rows, 5)
            within = mix(five ^ mix(rows[at].astype(np.uint64), 1))
            cover = np.zeros(len(starts) + 5, np.int64)
            twice = at[_repeated(within)]
            cover[twice] += 1
            cover[twice + 5] -= 1
            line_from, line_to, line_row = t.lines()
            line_words = np.searchsorted(starts, line_to) - np.searchsorted(starts, line_from)
            real = line_words > 0
            line_row, line_words = line_row[real], line_words[real]
            exact = t.hashes(sums, line_from[real], line_to[real])
            again = _later(mix(exact ^ mix(line_row.astype(np.uint64), 1)))
            shape = _line_keys(t, starts, ends, line_from[real], line_words)
            some, counts = np.unique(rows, return_counts=True)
            mark = np.zeros(n, np.uint64)
            mark[some] = _line_keys(t, starts, ends, t.bounds[some], counts)
            bounds = np.searchsorted(line_row, np.arange(n + 1))
            lists = lambda v: pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(v))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(row, row + n)), part.column("doc_id"), part.column("source"), part.column("text_key"), pa.array(per_text(np.ones(len(rows)), rows, n)),
                 pa.array(per_text(solid[ends] - solid[starts], rows, n)),
                 pa.array(np.diff(np.concatenate([[0], np.cumsum(_SYMBOL[t.data], dtype=np.int64)])[t.bounds])),
                 pa.array(per_text(again, line_row, n)), pa.array(per_text(np.cumsum(cover)[: len(rows)] > 0, rows, n)),
                 pa.array(mark.view(np.int64)), lists(shape.view(np.int64)), lists(line_words)],
                ["row", "doc_id", "source", "text_key", *STATS, "mark", "lines", "line_words"])
            row += n


def shared_lines(facts: DataFrame, share: float = SHARE, least: int = LEAST) -> DataFrame:
    """Lines (hashes of their normalised words) in too many distinct documents of a host:
    ``source``, ``line``."""
    hosts = facts.select("source", "mark").distinct().groupBy("source").agg(F.count("*").alias("docs"))
    lines = facts.select("source", "mark", F.explode("lines").alias("line")).distinct()
    lines = lines.groupBy("source", "line").agg(F.count("*").alias("n")).filter(F.col("n") > least)
    hosts = hosts.select(F.col("source").alias("host"), "docs")
    return lines.join(hosts, F.col("source").eqNullSafe(F.col("host")) & (F.col("n") > share * F.col("docs"))).select("source", "line")


def judge(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, ``source``, ``text_key`` (a hash of the text), the counts of ``STATS``, ``base_failed``, ``shared_words``
    (words in shared lines), ``cut`` (those lines), ``kept`` and ``whole`` (whether it is kept with all its lines).

    A document fails the base rules if it has fewer than 10 words, or if over a fifth of them
    lie in five-word windows that it repeats. Null text counts as empty and fails. Null
    sources are one host. Repeated rows are judged apart, with one result.
    """
    spark = docs.sparkSession
    schema = "row long, doc_id long, source string, text_key long, " + "".join(f"{c} long, " for c in STATS) + "mark long, lines array<long>, line_words array<long>"
    facts = materialise(spark, docs.select("doc_id", "source", "text", F.expr(TEXT_KEY).alias("text_key")).mapInArrow(_facts, schema), new_state_root(spark, "quality"))
    shared = shared_lines(facts).toDF("host", "shared")
    lines = facts.select("row", "source", F.inline(F.arrays_zip(F.col("lines").alias("line"), F.col("line_words").alias("words"))))
    found = lines.join(shared, F.col("source").eqNullSafe(F.col("host")) & (F.col("line") == F.col("shared")))
    found = found.groupBy("row").agg(F.sum("words").alias("shared_words"), F.collect_set("line").alias("cut"))
    out = facts.join(found, "row", "left").withColumn("shared_words", F.coalesce("shared_words", F.lit(0)))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    left = F.col("n_words") - F.col("shared_words")
    depleted = (F.col("shared_words") > 0) & ((left < FEWEST) | (F.col("shared_words") > DEPLETED * F.col("n_words")))
    out = out.withColumn("failed", failed).withColumn("depleted", depleted)
    copies = out.filter(F.col("depleted") & ~F.col("failed") & (F.col("shared_words") > COPIES * F.col("n_words")))
    first = copies.groupBy("source", F.xxhash64(F.array_sort("cut"))).agg(
        F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row"))["row"].alias("row")).withColumn("first", F.lit(True)).select("row", "first")
    out = out.join(first, "row", "left").withColumn("whole", F.col("first").isNotNull())
    return out.select("doc_id", "source", "text_key", *STATS, F.col("failed").alias("base_failed"), "shared_words", "cut",
                      (~F.col("failed") & (~F.col("depleted") | F.col("whole"))).alias("kept"), "whole")


def quality_verdicts(docs: DataFrame) -> DataFrame:
    """The verdict on each document, without the lines to cut."""
    return judge(docs).drop("source", "text_key", "cut", "whole")


def keep_good(docs: DataFrame) -> DataFrame:
    """The documents that pass, without the lines they share with many others; other columns
    stay as they are. Documents of one host with the same text are judged alike."""
    verdicts = judge(docs).filter(~F.col("kept") | F.col("cut").isNotNull())
    verdicts = verdicts.groupBy(F.col("source").alias("host"), F.col("text_key").alias("key")).agg(
        F.bool_or("kept").alias("kept"), F.when(~F.bool_or("whole"), F.first("cut")).alias("cut"))
    # As one column, the documents may have columns of any names.
    rows = docs.select(F.struct(*docs.columns).alias("doc"), F.col("source").alias("of_host"), F.expr(TEXT_KEY).alias("of_key"))
    left = rows.join(verdicts, F.col("of_host").eqNullSafe(F.col("host")) & (F.col("of_key") == F.col("key")), "left")
    cut = "cut"
    while cut in docs.columns:
        cut = f"_{cut}"
    return left.filter("kept is null or kept").select("doc.*", F.col("cut").alias(cut)).mapInArrow(_without_lines, docs.schema)
