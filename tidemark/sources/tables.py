"""Reading the feed inputs as declared-schema Parquet tables."""

from __future__ import annotations

import os
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from tidemark import schemas


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan ``<root>/<name>.parquet`` (a file or a folder of parts) with its declared schema.

    Column pruning and filter pushdown reach this scan because nothing between it
    and the consumer is opaque to Catalyst.
    """
    return spark.read.schema(schemas.INPUTS[name]).parquet(os.path.join(root, f"{name}.parquet"))


@dataclass
class Tables:
    """Lazy accessor for the input tables under one folder.

    ``overrides`` replaces any table with a DataFrame, which is how state carried
    between runs (ledger, seasons, run log) and derived lookups are plugged in.
    """

    spark: SparkSession
    root: str
    overrides: dict[str, DataFrame] = field(default_factory=dict)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name in ("spark", "root", "overrides"):
            raise AttributeError(name)
        if name in self.overrides:
            return self.overrides[name]
        if name not in schemas.INPUTS:
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)

    def with_tables(self, **frames: DataFrame) -> "Tables":
        return Tables(self.spark, self.root, {**self.overrides, **frames})
