"""Ordered files for delivery, with a list of what each one holds.

Records are dealt out by ranges and sorted within them, so each task writes one file and no
file overlaps another. A delivery that stopped goes on from the entity that it had reached:
the list names the file, and the scan skips all that lies before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.operators.relational import fixed
from tidemark.operators.workbook import ENTITY

ORDER = [*ENTITY, "sort_order"]
RECORDS, FILES = "records", "files"


def write_sorted(records: DataFrame, folder: str) -> DataFrame:
    """Write staged records to ``folder`` in ascending order of entity and ``sort_order``; returns the
    list of files: ``file_no``, ``first`` and ``last`` entity, and ``records``.

    The deletion records of a workbook share one entity, so a file may end within an entity.
    """
    spark = records.sparkSession
    # Equal keys may go to different ranges by their value, so a group of them can fill several files.
    rows = records.repartitionByRange(*ORDER, F.xxhash64("fieldvalue")).sortWithinPartitions(*ORDER, F.xxhash64("fieldvalue"))
    place = F.monotonically_increasing_id() % (1 << 33) + 1
    rows = rows.select("*", F.spark_partition_id().alias("part"), place.alias("position"))
    rows.write.parquet(f"{folder}/{RECORDS}")
    written = spark.read.schema(rows.schema).parquet(f"{folder}/{RECORDS}")
    files = written.groupBy("part").agg(F.min(F.struct(*ENTITY)).alias("first"), F.max(F.struct(*ENTITY)).alias("last"), F.count("*").alias("records"))
    files = files.select(F.row_number().over(Window.orderBy("part")).alias("file_no"), "*")  # one row for each file
    files.coalesce(1).write.parquet(f"{folder}/{FILES}")
    return spark.read.schema(files.schema).parquet(f"{folder}/{FILES}")


def read_sorted(spark: SparkSession, folder: str, start: tuple[int, int] | None = None) -> DataFrame:
    """The exported records with ``file_no`` and ``position``, from entity ``start`` on if one is given."""
    rows = spark.read.parquet(f"{folder}/{RECORDS}")
    if start:
        workbook, row = (F.col(c) for c in ENTITY)
        rows = rows.filter((workbook >= start[0]) & ((workbook > start[0]) | (row >= start[1])))
    files = spark.read.parquet(f"{folder}/{FILES}").select("part", "file_no")
    columns = [c for c in rows.columns if c not in ("part", "position")]
    return rows.join(fixed(files), "part").select(*columns, "file_no", "position")
