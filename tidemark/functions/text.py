"""Text column expressions shared by both feeds.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def present(c: Column | str) -> Column:
    """True when a value is neither null nor empty text. Spaces count as present."""
    c = F.col(c) if isinstance(c, str) else c
    return c.isNotNull() & (c != F.lit(""))


def nullif_empty(c: Column) -> Column:
    """Empty text becomes null, as a database that stores '' as null would read it."""
    return F.when(c == F.lit(""), F.lit(None).cast("string")).otherwise(c)


def concat_skip_nulls(*cols: Column) -> Column:
    """Concatenate, treating null as empty; an all-null input gives null."""
    return nullif_empty(F.concat_ws("", *cols))


def trim_key(c: Column) -> Column:
    """Strip surrounding spaces from a join key; an all-space key becomes null."""
    return nullif_empty(F.trim(c))


def strip_zeros(c: Column) -> Column:
    """Remove leading zeros from a zero-padded code (an all-zero code becomes null)."""
    return nullif_empty(F.ltrim(c, F.lit("0")))


def pad_code(c: Column, width: int = 4) -> Column:
    """Left-pad a counter with zeros to ``width`` characters; longer input stays whole."""
    text = c.cast("string")
    return F.when(F.length(text) < width, F.lpad(text, width, "0")).otherwise(text)


def id_text(c: Column) -> Column:
    """A long id written as plain decimal text."""
    return c.cast("string")
