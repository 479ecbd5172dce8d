"""What a series of change-feed runs sent, and what it leaves in the system that receives it.

A run first removes the names that its deletion records carry, then replaces the fields that
it sends. Of several values in a run the latest change wins, then the greatest text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.text import present
from tidemark.operators.ledger import DELETED_ID, DELETED_MAG
from tidemark.operators.workbook import ENTITY, PLANNING_CHOICE

NAME = "Name"
#: Records that identify or classify an entity and are no fields of the target
NOT_PUBLISHED = [NAME, PLANNING_CHOICE, "NEW_ADD_DELETE__c"]
FIELD = ["name", "sf_fieldname"]


def staged_field_counts(staged: DataFrame) -> DataFrame:
    """Per run and field, how many records were staged and how many have no value. ``staged`` holds
    the records of all runs with their ``run_id`` and ``runtime``."""
    return staged.groupBy("run_id", "sf_fieldname", "runtime").agg(
        F.count("*").alias("records"), F.count_if(~present("fieldvalue")).alias("absent"))


def _split(staged: DataFrame, *run: str) -> tuple[DataFrame, DataFrame]:
    """Field records with the exported ``name`` of their entity, and the Name records of deletions.
    Columns in ``run`` tell runs apart."""
    deletion = F.coalesce((F.col("row_id") == DELETED_ID) & (F.col("mag_name") == DELETED_MAG), F.lit(False))
    sent, is_name = staged.filter(~deletion), F.col("sf_fieldname") == NAME
    names = sent.filter(is_name).select(*run, *ENTITY, F.col("fieldvalue").alias("name")).distinct()
    fields = sent.filter(~F.col("sf_fieldname").isin(NOT_PUBLISHED)).join(names, [*run, *ENTITY])
    return fields, staged.filter(deletion & is_name).select(*run, F.col("fieldvalue").alias("name"))


def published_records(staged: DataFrame) -> DataFrame:
    """The latest value of each field per exported name, after the runs whose records ``staged``
    holds with their ``run_id`` and ``runtime``."""
    fields, gone = _split(staged, "run_id")
    gone = gone.groupBy("name").agg(F.max("run_id").alias("gone"))
    last = F.max(F.struct("run_id", "modified_date", "fieldvalue", "runtime")).alias("last")
    latest = fields.groupBy(*FIELD).agg(last).join(gone, "name", "left")
    return latest.filter(F.col("gone").isNull() | (F.col("last.run_id") >= F.col("gone"))).select(
        *FIELD, "last.fieldvalue", "last.runtime")


def next_values(current: DataFrame, staged: DataFrame, run_ts) -> DataFrame:
    """The values that a run ends (``valid_to`` is its time) and all that hold after it (null).

    ``current`` holds the values in force before the run: ``name``, ``sf_fieldname``, ``fieldvalue`` and
    ``valid_from``. A value that the run sends again stays as it is, also if the run removes its
    name first.
    """
    fields, gone = _split(staged)
    sent = fields.groupBy(*FIELD).agg(F.max(F.struct("modified_date", "fieldvalue"))["fieldvalue"].alias("sent"), F.lit(True).alias("is_sent"))
    gone = gone.distinct().withColumn("is_gone", F.lit(True))
    rows = current.select(*FIELD, "fieldvalue", "valid_from").join(sent, FIELD, "full").join(gone, "name", "left")
    now = F.lit(run_ts).cast("timestamp_ntz")
    held, is_sent = F.col("valid_from").isNotNull(), F.col("is_sent").isNotNull()
    stays = held & F.when(is_sent, F.col("fieldvalue").eqNullSafe(F.col("sent"))).otherwise(F.col("is_gone").isNull())
    old = F.when(held, F.struct("fieldvalue", "valid_from", F.when(~stays, now).alias("valid_to")))
    new = F.when(is_sent & ~stays, F.struct(F.col("sent").alias("fieldvalue"), now.alias("valid_from"), F.lit(None).cast("timestamp_ntz").alias("valid_to")))
    return rows.select(*FIELD, F.explode(F.array_compact(F.array(old, new))).alias("value")).select(*FIELD, "value.*")


def values_at(history: DataFrame, asked: DataFrame) -> DataFrame:
    """``asked`` (``name``, ``sf_fieldname`` and a time ``at``) with the ``fieldvalue`` in force then and since when
    (``valid_from``); both are null where the target had no such field. A name and field have one
    interval for each change, so the join stays close to the size of ``asked``."""
    h = history.select(*[F.col(c).alias(f"_{c}") for c in FIELD], "fieldvalue", "valid_from", "valid_to")
    same = (F.col("name") == F.col("_name")) & (F.col("sf_fieldname") == F.col("_sf_fieldname"))
    then = (F.col("valid_from") <= F.col("at")) & (F.col("valid_to").isNull() | (F.col("valid_to") > F.col("at")))
    return asked.join(h, same & then, "left").select(*asked.columns, "fieldvalue", "valid_from")
