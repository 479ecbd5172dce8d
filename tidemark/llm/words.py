"""Words, lines and their hashes for whole Arrow batches of texts at a time.

A word is a run of bytes other than space, tab, line feed, vertical tab, form feed and
carriage return, so words can be cut from UTF-8 without decoding. All functions work on
slices of a few megabytes of text, which bounds the memory of a task however many rows
Spark puts in a batch; a single longer text is a slice of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

SLICE_BYTES = 2 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_VALUES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_LOWER_VALUES = _VALUES.copy()
_LOWER_VALUES[65:91] = _VALUES[97:123]
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def mix(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Spread 64-bit values evenly, differently for each seed."""
    x = values + np.uint64((seed * 0xD1B54A32D192ED03 + 0x9E3779B97F4A7C15) & 0xFFFFFFFFFFFFFFFF)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    powers = np.full(n, base, np.uint64)
    powers[:1] = 1
    return np.cumprod(powers, dtype=np.uint64)


_cached: dict[int, np.ndarray] = {}


def powers(base: np.uint64, n: int) -> np.ndarray:
    """base ** 0 to base ** (n - 1) modulo 2 ** 64; kept for slices of the usual size."""
    if n > SLICE_BYTES + 1:
        return _powers(base, n)
    if int(base) not in _cached:
        _cached[int(base)] = _powers(base, SLICE_BYTES + 1)
    return _cached[int(base)][:n]


def slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batch in runs of rows with at most `limit` bytes of text, one row at least."""
    texts = batch.column(column)
    ends = np.cumsum(np.diff(_offsets(texts)))
    at = 0
    while at < len(ends):
        before = ends[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(ends, before + limit, "right")))
        yield batch.slice(at, to - at)
        at = to


def _offsets(texts: pa.Array) -> np.ndarray:
    width = np.int64 if pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type) else np.int32
    if not len(texts):
        return np.zeros(1, np.int64)
    return np.frombuffer(texts.buffers()[1], width)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)


@dataclass
class Texts:
    """The bytes of some texts, one after the other; text i is data[bounds[i]:bounds[i + 1]]."""

    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Texts:
        """A null text counts as empty."""
        if texts.null_count:
            texts = texts.fill_null("" if not pa.types.is_binary(texts.type) else b"")
        bounds = _offsets(texts)
        buffer = texts.buffers()[2] if len(texts) else None
        data = np.frombuffer(buffer, np.uint8)[bounds[0] : bounds[-1]] if buffer is not None else np.zeros(0, np.uint8)
        return cls(data, bounds - bounds[0])

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def sums(self, lower: bool = False) -> np.ndarray:
        """Running sums from which `hashes` takes the hash of any stretch of bytes."""
        terms = (_LOWER_VALUES if lower else _VALUES)[self.data] * powers(_BASE, len(self.data))
        out = np.zeros(len(terms) + 1, np.uint64)
        np.cumsum(terms, out=out[1:])
        return out

    def hashes(self, sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A 64-bit hash of each stretch data[start:end]; equal bytes give equal hashes."""
        inverse = powers(_BASE_INVERSE, len(self.data) + 1)
        return mix((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))

    @cached_property
    def spaces(self) -> np.ndarray:
        return _SPACE[self.data]

    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and text number of each word, in order."""
        after = np.zeros(len(self.data) + 1, bool)  # whether a text starts here or the byte before is a space
        after[1:] = self.spaces
        after[self.bounds] = True
        before = after[1:].copy()  # whether a text ends here or the next byte is a space
        before[:-1] = self.spaces[1:]
        before[self.bounds[self.bounds > 0] - 1] = True
        starts = np.flatnonzero(~self.spaces & after[:-1])
        ends = np.flatnonzero(~self.spaces & before) + 1
        return starts, ends, np.searchsorted(self.bounds, starts, "right") - 1

    def lines(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and text number of each line; lines are what splitting at line feeds gives."""
        feeds = np.flatnonzero(self.data == 10)
        starts = np.sort(np.concatenate([self.bounds[:-1], feeds + 1]), kind="stable")
        ends = np.sort(np.concatenate([self.bounds[1:], feeds]), kind="stable")
        rows = np.repeat(np.arange(len(self)), np.diff(np.searchsorted(feeds, self.bounds)) + 1)
        return starts, ends, rows


def windows(hashes: np.ndarray, rows: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Index of the first word and hash of each run of n words that lies within one text."""
    if len(hashes) < n:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    out = hashes[: len(hashes) - n + 1].copy()
    for i in range(1, n):
        out *= _BASE
        out += hashes[i : len(hashes) - n + 1 + i]
    at = np.flatnonzero(rows[n - 1 :] == rows[: len(rows) - n + 1])
    return at, mix(out[at], n)


def per_text(values: np.ndarray, rows: np.ndarray, n: int) -> np.ndarray:
    """Sum of whole-number values by text number."""
    return np.bincount(rows, weights=values, minlength=n).astype(np.int64)
