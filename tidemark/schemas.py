"""Declared schemas of every input, state table and output.

Inputs are always read with these schemas, never inferred, so a drifted file fails
loudly at the scan instead of silently changing a join key's type.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, L, I, TS = StringType(), LongType(), IntegerType(), TimestampNTZType()

CELLS = _struct(
    ("magtemplates_id", L), ("row_id", L), ("fields_id", I), ("fieldvalue", S),
    ("create_date", TS), ("modified_date", TS),
)
TEMPLATES = _struct(
    ("id", L), ("mag_id", L), ("mag_name", S), ("templates_name", S), ("brand_id", L),
    ("brand_name", S), ("seasons_id", L), ("season_year", S), ("season_name", S),
    ("season_shortname", S),
)
SEASONS = _struct(
    ("id", L), ("year", S), ("name", S), ("shortname", S), ("track_delta", S),
    ("initial_data_loaded", S),
)
FIELD_MAP = _struct(
    ("fields_id", I), ("salesforce_name", S), ("sort_order", I), ("style_level", S),
    ("text_date", S),
)
BRANDS = _struct(("id", L), ("name", S))
STYLE_COLOURS = _struct(
    ("zz_plmid", S), ("zz_choiceid", S), ("flex_year", S), ("flex_season", S),
)
REPORTING = _struct(
    ("magtemplates_id", L), ("row_id", L), ("season_shortname", S), ("flex_year", S),
    ("flex_season", S), ("planning_choice", S), ("color_marketing_name", S),
    ("masterstyle_desc", S), ("generic_desc", S), ("shared_unique", S),
    ("category_desc", S), ("store_colorway_size_run", S), ("digital_clr_sz_prof_run", S),
    ("sea_size_run", S), ("china_color_size_run", S),
)
ADOPTIONS = _struct(("magtemplates_id", L), ("planning_choice", S), ("date_created", TS))
RUN_LOG = _struct(("id", L), ("runtime", TS), ("records", L))
ARTICLES = _struct(
    ("matnr", S), ("zz_choiceid", S), ("zz_style", S), ("zz_choice", S),
    ("zz_subclass1", S), ("zz_subrand1", S), ("prdha", S), ("matkl", S), ("attyp", S),
    ("ean11", S), ("brgew", DecimalType(13, 3)), ("ntgew", DecimalType(13, 3)),
    ("last_update_ts", TS),
)
ARTICLE_CHARS = _struct(
    ("objek", S), ("objek_trim", S), ("atinn", S), ("atzhl", I), ("atwrt", S),
    ("klart", S), ("last_update_ts", TS),
)
CHAR_TEXTS = _struct(("atinn", S), ("atzhl", S), ("spras", S), ("atwtb", S))

# Product-master tables, each holding several lookups told apart by kind or code.
ARTICLE_CODES = _struct(*((name, S) for name in (
    "code", "zz_sector", "zz_sec_desc", "zz_category", "zz_cat_desc", "zz_class_desc",
    "zz_subclass_desc", "zz_size1", "zz_size2", "descr")))
STYLE_TEXTS = _struct(("matnr", S), ("spras", S), ("kind", S), ("text", S))
ARTICLE_DETAILS = _struct(
    ("matnr", S), ("zz_collect", S), ("zz_plcycle", S), ("zz_fabfam", S),
    ("zz_colfam", S), ("zz_planorg1", S), ("zz_ptrnfmly", S), ("zz_cmname", S),
    ("zz_prmpoffic", S),
    ("prices", ArrayType(_struct(("vkorg", S), ("status", S), ("kbetr", DecimalType(13, 2))))),
)
SAFETY_TEXTS = _struct(
    ("kind", S), ("recnmst", S), ("textcat", S), ("header", S), ("objek", S), ("atinn", S),
    ("atwrt", S), ("recn", S), ("recntvh", S), ("recnroot", S), ("matnr", S), ("upddat", TS),
)

# The single lookups that the article record joins.
SHORT_TEXTS = _struct(("matnr", S), ("spras", S), ("maktm", S))
LONG_TEXTS = _struct(("matnr", S), ("spras", S), ("maktx", S))
HIERARCHY = _struct(
    ("zz_subclass", S), ("zz_sector", S), ("zz_sec_desc", S), ("zz_category", S),
    ("zz_cat_desc", S), ("zz_class_desc", S), ("zz_subclass_desc", S),
)
EXTENSIONS = _struct(
    ("matnr", S), ("zz_collect", S), ("zz_plcycle", S), ("zz_fabfam", S),
    ("zz_colfam", S), ("zz_planorg1", S), ("zz_ptrnfmly", S), ("zz_cmname", S),
    ("zz_prmpoffic", S),
)
SIZES = _struct(("zz_size", S), ("zz_size1", S), ("zz_size2", S))
SUBBRANDS = _struct(("zz_subrand1", S), ("descr", S))
PRICES = _struct(("article", S), ("vkorg", S), ("status", S), ("kbetr", DecimalType(13, 2)))

# Product-safety text chain feeding the fibre-content record.
TEXT_BODIES = _struct(("recnmst", S), ("textcat", S), ("header", S))
TEXT_LANGUAGES = _struct(("objek", S), ("atinn", S), ("atwrt", S))
TEXT_VALUES = _struct(("recn", S), ("recntvh", S))
TEXT_HEADERS = _struct(("recn", S), ("recnroot", S))
TEXT_ARTICLES = _struct(("recnroot", S), ("matnr", S), ("upddat", TS))

INPUTS: dict[str, StructType] = {
    "cells": CELLS,
    "templates": TEMPLATES,
    "seasons": SEASONS,
    "field_map": FIELD_MAP,
    "brands": BRANDS,
    "style_colours": STYLE_COLOURS,
    "reporting": REPORTING,
    "adoptions": ADOPTIONS,
    "run_log": RUN_LOG,
    "articles": ARTICLES,
    "article_chars": ARTICLE_CHARS,
    "char_texts": CHAR_TEXTS,
    "article_codes": ARTICLE_CODES,
    "style_texts": STYLE_TEXTS,
    "article_details": ARTICLE_DETAILS,
    "safety_texts": SAFETY_TEXTS,
    "short_texts": SHORT_TEXTS,
    "long_texts": LONG_TEXTS,
    "hierarchy": HIERARCHY,
    "extensions": EXTENSIONS,
    "sizes": SIZES,
    "subbrands": SUBBRANDS,
    "prices": PRICES,
    "text_bodies": TEXT_BODIES,
    "text_languages": TEXT_LANGUAGES,
    "text_values": TEXT_VALUES,
    "text_headers": TEXT_HEADERS,
    "text_articles": TEXT_ARTICLES,
}

# One staged record: one exported field of one workbook entity.
STAGED_COLUMNS = [
    "mag_id", "mag_name", "magtemplates_id", "magtemplates_name", "row_id", "brand_id",
    "brand_name", "seasons_id", "season_year", "season_name", "season_shortname",
    "sf_fieldname", "fieldvalue", "sort_order", "segment_count", "create_date",
    "modified_date", "status",
]
STAGED = _struct(
    ("mag_id", L), ("mag_name", S), ("magtemplates_id", L), ("magtemplates_name", S),
    ("row_id", L), ("brand_id", L), ("brand_name", S), ("seasons_id", L),
    ("season_year", S), ("season_name", S), ("season_shortname", S),
    ("sf_fieldname", S), ("fieldvalue", S), ("sort_order", I), ("segment_count", L),
    ("create_date", TS), ("modified_date", TS), ("status", S),
)
STAGED_WITH_FLAG = StructType(STAGED.fields + [StructField("new_add_delete", S, True)])
#: Values of the target with the time in which they were in force
VALUE_HISTORY = _struct(("name", S), ("sf_fieldname", S), ("fieldvalue", S), ("valid_from", TS), ("valid_to", TS))
ARCHIVE = StructType(
    [StructField("id", L, True)] + STAGED.fields + [StructField("backup_date", TS, True)]
)

