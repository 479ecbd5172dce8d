"""Relational building blocks used by both feeds.

Parquet tables cannot be updated in place, so the table mutations of an incremental
load (merge, conditional update, delete) are expressed as functions that return the
next version of a DataFrame. Joins that only test membership are semi or anti joins,
never outer joins followed by a null test, so Catalyst plans them as such.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Files up to this size hold a table that every executor can keep in memory, at some ten times it.
SMALL_BYTES = 32 << 20


def fixed(df: DataFrame) -> DataFrame:
    """Broadcast a table of fixed size (a dimension that does not grow with the data)."""
    return F.broadcast(df)


def small(df: DataFrame, source: DataFrame, limit: int = SMALL_BYTES) -> DataFrame:
    """Broadcast ``df``, which has no more rows than ``source``, if the files of ``source`` take at
    most ``limit`` bytes. Otherwise the planner and adaptive execution choose the join.

    The planner knows the size of the files, so this reads no data.
    """
    size = source._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return F.broadcast(df) if size <= limit else df


def changed_since(df: DataFrame, ts: str | Column, since, until) -> DataFrame:
    """Rows with ``since < ts <= until``; a null bound leaves that side open and a null
    ``ts`` never qualifies. Bounds are literals, so the filter reaches the scan."""
    c = F.col(ts) if isinstance(ts, str) else ts
    cond = c.isNotNull()
    if since is not None:
        cond = cond & (c > F.lit(since))
    if until is not None:
        cond = cond & (c <= F.lit(until))
    return df.filter(cond)


def marker(left: DataFrame, keys: DataFrame, on: Sequence[str], name: str) -> DataFrame:
    """Left-join a boolean ``name`` that is true where ``left``'s key is in ``keys``.

    ``keys`` is reduced to distinct key columns first, so the join never multiplies
    ``left``; a null key gives false.
    """
    k = keys.select(*on).distinct().withColumn(name, F.lit(True))
    joined = left.join(k, list(on), "left")
    return joined.select(*left.columns, F.coalesce(F.col(name), F.lit(False)).alias(name))


def merge_update(target: DataFrame, source: DataFrame, on: Mapping[str, str], column: str,
                 only_where: Column | None = None) -> DataFrame:
    """``MERGE ... WHEN MATCHED THEN UPDATE SET column = source.column`` with no insert branch.

    ``on`` maps key columns of ``target`` to those of ``source``, which has one row per key; a null
    key matches a null. ``only_where`` limits the rows of ``target`` that may match.
    """
    keys = {t: f"__key_{i}" for i, t in enumerate(on)}
    found = source.select(*[F.col(on[t]).alias(k) for t, k in keys.items()], F.col(column).alias("__new"), F.lit(True).alias("__matched"))
    cond = reduce(and_, [F.col(t).eqNullSafe(F.col(k)) for t, k in keys.items()])
    joined = target.join(found, cond if only_where is None else cond & only_where, "left")
    value = F.when(F.col("__matched"), F.col("__new")).otherwise(F.col(column))
    return joined.select(*[value.alias(c) if c == column else c for c in target.columns])


def update_where(df: DataFrame, cond: Column, **values: Column) -> DataFrame:
    """``UPDATE df SET col = value WHERE cond`` for each keyword."""
    for name, v in values.items():
        df = df.withColumn(name, F.when(cond, v).otherwise(F.col(name)))
    return df


def delete_matching(df: DataFrame, key_set: DataFrame, on: Sequence[str], cond: Column) -> DataFrame:
    """``DELETE FROM df WHERE key IN key_set AND cond``: keeps rows where that test is not true."""
    marked = marker(df, key_set, on, "__in_set")
    return marked.filter(~F.coalesce(F.col("__in_set") & cond, F.lit(False))).drop("__in_set")


def first_per_key(df: DataFrame, keys: Iterable[str], order: Sequence[Column]) -> DataFrame:
    """One row per key: the first by ``order``. Planned as a window group limit."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("__rn", F.row_number().over(w)).filter(F.col("__rn") == 1).drop("__rn")


def union_all(*dfs: DataFrame) -> DataFrame:
    """Bag union by column name (duplicates kept)."""
    out = dfs[0]
    for d in dfs[1:]:
        out = out.unionByName(d)
    return out
