"""Write token sequences in training order, as shards of fixed stride.

Documents become sequences of a fixed number of token ids. A keyed Feistel permutation of
the sequence numbers gives every sequence its slot in the training order: no shuffle table
is stored, and the slot of any number can be computed again. Where the permutation leaves
the range of numbers it is applied again until it is back. Shard k holds slots
k * PER_SHARD onward, so a reader resumes at any slot by a seek.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.words import mix, slices
from tidemark.sources.state import materialise, new_state_root

LENGTH, PER_SHARD, ROUNDS = 512, 4096, 6
#: Stands for a null ``doc_id`` in a shard
NO_ID = -(1 << 63)
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_loaded: dict[str, tiktoken.Encoding] = {}


def encoding(path: str) -> tiktoken.Encoding:
    """A byte-level tokenizer from a file of ranks; loaded once in a process."""
    if path not in _loaded:
        with open(path, "rb") as f:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
        _loaded[path] = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    return _loaded[path]


def _end(tokenizer: tiktoken.Encoding) -> int:
    """The token that closes a text: the first id after the vocabulary."""
    if tokenizer.n_vocab > np.iinfo(np.uint16).max:
        raise ValueError(f"a vocabulary of {tokenizer.n_vocab} tokens doesn't fit in 16 bits")
    return tokenizer.n_vocab


def permute(numbers: np.ndarray, n: int, key: int) -> np.ndarray:
    """The slot of each of the numbers below n: a permutation of 0 to n - 1 that the key picks."""
    bits = max(2, (n - 1).bit_length())
    low = np.uint64(bits // 2)
    right, left = np.uint64((1 << int(low)) - 1), np.uint64((1 << bits - int(low)) - 1)
    out = numbers.astype(np.uint64)
    todo = np.arange(len(out))
    while len(todo):
        a, b = out[todo] >> low, out[todo] & right
        for i in range(0, ROUNDS, 2):
            a ^= mix(b, key * ROUNDS + i) & left
            b ^= mix(a, key * ROUNDS + i + 1) & right
        out[todo] = a << low | b
        todo = todo[out[todo] >= n]
    return out.astype(np.int64)


def sequences(docs: DataFrame, path: str, length: int = LENGTH) -> DataFrame:
    """Token sequences of all documents: ``part`` and ``number`` (within it), ``doc_id``, ``start`` (in
    tokens), ``n_tokens`` and ``tokens`` (little-endian 16-bit ids).

    An end token, the first id after the vocabulary, closes each text and fills its last
    sequence. A null or empty text is an end token alone.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, number, part = encoding(path), 0, TaskContext.get().partitionId()
        end = _end(tokenizer)
        for batch in batches:
            for piece in slices(batch, "text"):
                rows = []
                for doc_id, text in zip(piece.column("doc_id").to_pylist(), piece.column("text").to_pylist(), strict=True):
                    ids = np.append(tokenizer.encode_ordinary(text or ""), end).astype("<u2")
                    for start in range(0, len(ids), length):
                        rows.append((part, number, doc_id, start, min(length, len(ids) - start), ids[start : start + length].tobytes()))
                        number += 1
                kinds = [pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.binary()]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)],
                                                 ["part", "number", "doc_id", "start", "n_tokens", "tokens"])

    return docs.select("doc_id", "text").mapInArrow(
        encode, "part int, number long, doc_id long, start long, n_tokens int, tokens binary")


def training_order(docs: DataFrame, path: str, key: int = 1, length: int = LENGTH) -> DataFrame:
    """All sequences with their ``slot`` and ``shard``, in ranges of whole shards and sorted by slot.

    Sequences are numbered as tasks wrote them. For the same input files and key the order is
    the same; repeated rows give sequences of their own.
    """
    spark = docs.sparkSession
    rows = materialise(spark, sequences(docs, path, length), new_state_root(spark, "sequences"))
    parts = rows.groupBy("part").agg(F.count("*").alias("n"))  # one row for each task
    before = F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, 0)) - F.col("n")
    parts = parts.select("part", before.alias("before"))
    n = rows.count()

    @F.pandas_udf("long")
    def slot(numbers: pd.Series) -> pd.Series:
        return pd.Series(permute(numbers.to_numpy(), n, key))

    rows = rows.join(F.broadcast(parts), "part").withColumn("slot", slot(F.col("before") + F.col("number")))
    rows = rows.select("slot", F.floor(F.col("slot") / PER_SHARD).alias("shard"), "doc_id", "start", "n_tokens", "tokens")
    return rows.repartitionByRange("shard").sortWithinPartitions("shard", "slot")


def _layout(length: int) -> np.dtype:
    return np.dtype([("doc_id", ">i8"), ("start", ">i8"), ("n_tokens", ">i4"), ("tokens", f"V{2 * length}"), ("end", "V1")])


def write_shards(ordered: DataFrame, folder: str, end: int, length: int = LENGTH) -> None:
    """Write each shard as one file of records of fixed size: ``doc_id``, ``start`` and ``n_tokens`` (8, 8 and 4
    bytes, the highest first), the token ids, filled up with `end`, and a line feed.

    ``ordered`` is partitioned by ranges of shards, so each task writes its shards from first to last.
    Spark's own writer commits them, so it works in any store. A null ``doc_id`` is the least number.
    """
    fill = F.lit(np.full(length, end, "<u2").tobytes())
    tokens = F.substring(F.concat(F.col("tokens"), fill), 1, 2 * length)
    numbers = [F.unhex(F.lpad(F.hex(c.cast("long")), 16, "0")) for c in (F.coalesce("doc_id", F.lit(NO_ID)), F.col("start"), F.col("n_tokens"))]
    record = F.concat(*numbers[:2], F.substring(numbers[2], 5, 4), tokens)
    ordered.select("shard", record.cast("string").alias("value")).write.partitionBy("shard").text(folder)


def read_shards(spark: SparkSession, folder: str, length: int = LENGTH, per_shard: int = PER_SHARD) -> DataFrame:
    """All sequences of the shards: ``slot``, ``shard``, ``doc_id``, ``start``, ``n_tokens`` and ``tokens``."""

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, content in zip(batch.column("shard").to_pylist(), batch.column("content"), strict=True):
                rows = np.frombuffer(content.as_buffer(), _layout(length))
                ids, n = rows["doc_id"].astype(np.int64), rows["n_tokens"].astype(np.int32)
                tokens = [row[: 2 * k].tobytes() for row, k in zip(np.frombuffer(rows["tokens"].tobytes(), np.uint8).reshape(len(rows), -1), n, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(shard * per_shard + np.arange(len(rows))), pa.array(np.full(len(rows), shard)), pa.array(ids, mask=ids == NO_ID),
                     pa.array(rows["start"].astype(np.int64)), pa.array(n), pa.array(tokens, pa.binary())],
                    ["slot", "shard", "doc_id", "start", "n_tokens", "tokens"])

    files = spark.read.format("binaryFile").load(folder).select(F.col("shard").cast("long").alias("shard"), "content")
    return files.mapInArrow(parse, "slot long, shard long, doc_id long, start long, n_tokens int, tokens binary")


def write_training_order(docs: DataFrame, path: str, key: int = 1, length: int = LENGTH) -> DataFrame:
    """Write all documents as shards in the order in which training reads them; returns what they hold."""
    spark = docs.sparkSession
    folder = new_state_root(spark, "shards")
    ordered = training_order(docs, path, key, length)
    if ordered.isEmpty():
        return ordered
    write_shards(ordered, folder, _end(encoding(path)), length)
    return read_shards(spark, folder, length)


def default_ranks() -> str:
    """The rank file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
