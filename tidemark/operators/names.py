"""Entities by the name under which they are exported: conflicts between them, and drift of the target.

The name of an entity is its workbook's id followed by its current planning choice. Two entities
can share one, and then overwrite each other in the target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.text import id_text, nullif_empty, present
from tidemark.operators.values import date_normalise
from tidemark.operators.workbook import CHOICE, ENTITY, PLANNING_CHOICE
from tidemark.sources.state import materialise

FIELD = ["name", "sf_fieldname"]
#: Buckets of names whose digests are compared first
BUCKETS = 4096


def current_choices(cells: DataFrame) -> DataFrame:
    """The planning choice of each entity that has one: latest modified, then latest created, then greatest."""
    choices = cells.filter(F.col("fields_id") == CHOICE).groupBy(*ENTITY).agg(
        F.max(F.struct("modified_date", "create_date", "fieldvalue"))["fieldvalue"].alias("choice"))
    return choices.filter(present("choice"))


def entity_names(cells: DataFrame) -> DataFrame:
    """``name`` of each entity that has a planning choice."""
    return current_choices(cells).select(*ENTITY, F.concat(id_text(F.col("magtemplates_id")), "choice").alias("name"))


def name_conflicts(records: DataFrame, names: DataFrame, field_map: DataFrame) -> DataFrame:
    """For each name that several entities share and each field on which they disagree, the value of
    each of them, null if absent or empty.

    ``records`` are all mapped cells as staged records; dates typed as text are compared as dates. Values
    are counted per name and field, so entities are never compared pair by pair.
    """
    named = names.join(records.select(*ENTITY).distinct(), ENTITY, "left_semi")
    shared = named.groupBy("name").agg(F.count("*").alias("entities")).filter("entities > 1")
    named = named.join(shared, "name")
    latest = records.join(named, ENTITY).groupBy(*FIELD, "entities", *ENTITY).agg(
        F.max(F.struct("modified_date", "create_date", "fieldvalue"))["fieldvalue"].alias("fieldvalue"))
    latest = date_normalise(latest, field_map).withColumn("fieldvalue", nullif_empty(F.col("fieldvalue")))
    fields = latest.groupBy(*FIELD, "entities").agg(
        F.count("fieldvalue").alias("present"), F.min("fieldvalue").alias("low"), F.max("fieldvalue").alias("high"))
    unequal = fields.filter((F.col("low") < F.col("high")) | ((F.col("present") > 0) & (F.col("present") < F.col("entities"))))
    rows = unequal.select(*FIELD).join(named.select("name", *ENTITY), "name")
    return rows.join(latest.select(*FIELD, *ENTITY, "fieldvalue"), [*FIELD, *ENTITY], "left")


def workbook_values(records: DataFrame, names: DataFrame) -> DataFrame:
    """Per name and field, the present value that the workbooks hold: ``name``, ``sf_fieldname``, ``value``."""
    latest = records.filter(F.col("sf_fieldname") != PLANNING_CHOICE).join(names, ENTITY).groupBy(*FIELD).agg(
        F.max(F.struct("modified_date", "fieldvalue"))["fieldvalue"].alias("value"))
    return latest.filter(present("value"))


def _digests(rows: DataFrame, key: str) -> DataFrame:
    """A digest of the rows of each key that doesn't depend on their order."""
    each = F.xxhash64(*FIELD, "value").cast("decimal(38,0)")
    return rows.groupBy(key).agg(F.struct(F.count("*").alias("n"), F.sum(each).alias("sum")).alias("digest"))


def _unequal(one: DataFrame, other: DataFrame, key: str) -> DataFrame:
    """Keys under which two tables differ."""
    both = _digests(one, key).join(_digests(other, key).withColumnRenamed("digest", "other"), key, "full")
    return both.filter(~F.col("digest").eqNullSafe(F.col("other"))).select(key)


def target_drift(target: DataFrame, workbook: DataFrame, folder: str) -> DataFrame:
    """Fields whose value in the target differs from that in the workbooks: ``target_value`` and
    ``workbook_value``, null where a side has none.

    Both inputs have ``name``, ``sf_fieldname`` and a present ``value``, one row per name and field. Digests
    of buckets of names are compared first, then those of the names in unequal buckets, and
    single values only for unequal names. Both sides are written to ``folder`` in order of their
    buckets, so what is equal is read once for its digest and not again.
    """
    bucket: Column = F.pmod(F.xxhash64("name"), F.lit(BUCKETS)).alias("bucket")
    sides = []
    for side, name in ((target, "target"), (workbook, "workbook")):
        rows = side.select(*FIELD, "value", bucket).repartition("bucket").sortWithinPartitions("bucket", "name")
        sides.append(materialise(side.sparkSession, rows, f"{folder}/{name}"))
    buckets = [r.bucket for r in _unequal(*sides, "bucket").collect()]  # at most BUCKETS numbers
    sides = [side.filter(F.col("bucket").isin(buckets)) for side in sides]
    names = materialise(target.sparkSession, _unequal(*sides, "name"), f"{folder}/names")
    one, other = (side.join(names, "name", "left_semi").select(*FIELD, F.col("value").alias(f"{s}_value"))
                  for side, s in zip(sides, ("target", "workbook"), strict=True))
    return one.join(other, FIELD, "full").filter(~F.col("target_value").eqNullSafe(F.col("workbook_value")))
