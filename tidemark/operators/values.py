"""Value-level jobs over workbook cells: date normalisation, profiles and wide views."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.dates import date_shape, normalised_date, readable_date
from tidemark.functions.text import id_text, present
from tidemark.operators.relational import fixed
from tidemark.operators.workbook import ENTITY

# Fields shown side by side in the wide entity view: (field id, column).
WIDE_FIELDS = [(1, "f1"), (2, "f2"), (3, "f3"), (6, "f6"), (130, "f130"),
               (184, "f184"), (185, "f185"), (186, "f186")]

# Reporting columns unpivoted to one row per present value, in table order.
REPORTING_VALUE_COLUMNS = [
    "planning_choice", "color_marketing_name", "masterstyle_desc", "generic_desc",
    "shared_unique", "category_desc", "store_colorway_size_run", "digital_clr_sz_prof_run",
    "sea_size_run", "china_color_size_run",
]


def date_normalise(staged: DataFrame, field_map: DataFrame) -> DataFrame:
    """Rewrite typed date text in ``fieldvalue`` to ISO dates; the field's ``text_date``
    flag (looked up by export name in the fixed-size field map) enables the
    month/day/year rules."""
    flags = fixed(field_map.select(F.col("salesforce_name").alias("__name"),
                                   F.col("text_date").alias("__text_date")))
    cols = staged.columns
    j = staged.join(flags, F.col("sf_fieldname") == F.col("__name"), "left")
    return j.withColumn("fieldvalue", normalised_date(F.col("fieldvalue"), F.col("__text_date"))).select(*cols)


def date_shape_counts(cells: DataFrame) -> DataFrame:
    """Per field and text shape, how many cell values there are and how many the date
    rules could read were the field a text date."""
    v = F.col("fieldvalue")
    return cells.groupBy("fields_id", date_shape(v).alias("shape")).agg(
        F.count(F.lit(1)).alias("values"),
        F.sum(readable_date(v).cast("long")).alias("readable"))


def entity_wide(cells: DataFrame) -> DataFrame:
    """One row per entity with its key attributes side by side. Where a field has several
    cells, the latest modified wins (null earliest), then the latest created, then the
    greatest value."""
    aggs = [
        F.max(F.when(F.col("fields_id") == fid,
                     F.struct("modified_date", "create_date", "fieldvalue"))).getField("fieldvalue").alias(col)
        for fid, col in WIDE_FIELDS
    ]
    return cells.groupBy(*ENTITY).agg(
        *aggs, F.max("modified_date").alias("last_modified"), F.count(F.lit(1)).alias("cell_count"))


def reporting_long(reporting: DataFrame) -> DataFrame:
    """The reporting view unpivoted: one row per row, column and present value."""
    long = reporting.unpivot(
        [*ENTITY, "flex_year", "flex_season"], REPORTING_VALUE_COLUMNS, "column_name", "value")
    return long.filter(present("value"))


def concatenated_key_collisions(cells: DataFrame) -> DataFrame:
    """Pairs of distinct entities whose ids written back to back give the same text.

    Entities sharing one text differ in where the text is split, so at most
    ``len(text) - 1`` entities share a key (under 40 for two longs): the self-join on the
    text is bounded per key.
    """
    e = cells.select(*ENTITY).distinct().withColumn(
        "key_text", F.concat(id_text(F.col("magtemplates_id")), id_text(F.col("row_id"))))
    a = e.select("key_text", F.col("magtemplates_id").alias("magtemplates_id_a"),
                 F.col("row_id").alias("row_id_a"))
    b = e.select(F.col("key_text").alias("__k"), F.col("magtemplates_id").alias("magtemplates_id_b"),
                 F.col("row_id").alias("row_id_b"))
    first = (F.col("magtemplates_id_a") < F.col("magtemplates_id_b")) | (
        (F.col("magtemplates_id_a") == F.col("magtemplates_id_b")) & (F.col("row_id_a") < F.col("row_id_b")))
    return a.join(b, (F.col("key_text") == F.col("__k")) & first).drop("__k")



def staged_field_profile(staged: DataFrame) -> DataFrame:
    """Per exported field of a run's staged records: how many records, how many with an
    absent value (null or empty) and how many distinct entities they cover."""
    return staged.groupBy("sf_fieldname", "sort_order").agg(
        F.count(F.lit(1)).alias("records"),
        F.sum(F.when(present("fieldvalue"), 0).otherwise(1)).cast("long").alias("absent"),
        F.count_distinct("magtemplates_id", "row_id").alias("entities"),
    )
