"""Records fanned out from each anchor: Name, context, brand, descriptions, trigger and
size-run fields.

Each derived record copies the anchor's context columns, segment count and dates and
carries status 'N'. Reporting lookups are unpivoted once (one row per entity, column and
present value) and joined to the anchors by one equi-join, instead of one scan per field.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.text import concat_skip_nulls, id_text, present, trim_key
from tidemark.operators.relational import first_per_key, fixed, merge_update, union_all
from tidemark.operators.workbook import ENTITY, SIZE_SCALE

#: An anchor's key columns with those of its flag
ANCHOR_KEY = {"magtemplates_id": "magtemplates_id", "row_id": "row_id", "fieldvalue": "planning_choice"}
ANCHOR_CONTEXT = [
    "mag_id", "mag_name", "magtemplates_id", "magtemplates_name", "row_id", "brand_id",
    "brand_name", "seasons_id", "season_year", "season_name", "season_shortname",
]

# Reporting columns exported for every anchor by workbook entity: (column, field, sort).
TRIGGER_FIELDS = [
    ("shared_unique", "Shared_Unique__c", 994),
    ("category_desc", "SAP_Category_Desc__c", 993),
    ("color_marketing_name", "Flex_Color_Marketing_Name__c", 992),
]
# Size runs, exported only where the entity has a size-scale cell: (column, field, sort).
SIZE_RUN_FIELDS = [
    ("store_colorway_size_run", "Stores_Color_Size_Run__c", 194),
    ("digital_clr_sz_prof_run", "Digital_Color_Size_Run__c", 51),
    ("sea_size_run", "SEA_Size_Run__c", 151),
    ("china_color_size_run", "China_Color_Size_Run__c", 18),
]
# Descriptions looked up by business key (choice, year, season): (column, field, sort).
DESCRIPTION_FIELDS = [
    ("masterstyle_desc", "Master_Style_Desc__c", 118),
    ("generic_desc", "Generic_Description__c", 264),
]


def derived(anchors: DataFrame, sf_fieldname: str | Column, fieldvalue: Column, sort_order,
            modified_date: Column | None = None) -> DataFrame:
    """Records copied from ``anchors`` with a new field name, value and sort order."""
    name = F.lit(sf_fieldname) if isinstance(sf_fieldname, str) else sf_fieldname
    sort = F.lit(sort_order) if isinstance(sort_order, int) else sort_order
    return anchors.select(
        *ANCHOR_CONTEXT, name.alias("sf_fieldname"), fieldvalue.cast("string").alias("fieldvalue"),
        sort.cast("int").alias("sort_order"), "segment_count", "create_date",
        (modified_date if modified_date is not None else F.col("modified_date")).alias("modified_date"),
        F.lit("N").alias("status"),
    )


def external_key(anchors: DataFrame) -> DataFrame:
    """The Name record: workbook id immediately followed by the choice (id alone when the
    choice is absent)."""
    return derived(anchors, "Name", concat_skip_nulls(id_text(F.col("magtemplates_id")), F.col("fieldvalue")), 999)


def context_fields(anchors: DataFrame, flags: DataFrame) -> DataFrame:
    """Seven context records per anchor; null values are kept."""
    flagged = merge_update(anchors.withColumn("new_add_delete", F.lit(None).cast("string")), flags, ANCHOR_KEY, "new_add_delete")

    def spec(name: str, sort: int, value: Column) -> Column:
        return F.struct(F.lit(name).alias("n"), F.lit(sort).alias("s"), value.cast("string").alias("v"))

    specs = F.array(
        spec("MAG_Name__c", 998, F.col("mag_name")),
        spec("SEASON_SHORTNAME__c", 997, F.col("season_shortname")),
        spec("Season_Year__c", 996, F.col("season_year")),
        spec("Season_Name__c", 995, F.col("season_name")),
        spec("Magtemplates_Id__c", 990, id_text(F.col("magtemplates_id"))),
        spec("Row_Id__c", 989, id_text(F.col("row_id") + 1)),
        spec("NEW_ADD_DELETE__c", 988, F.col("new_add_delete")),
    )
    exploded = flagged.select("*", F.inline(specs))
    return derived(exploded, F.col("n"), F.col("v"), F.col("s"))


def brand_field(anchors: DataFrame, brands: DataFrame) -> DataFrame:
    """The brand name from the brand table by the template's brand id; no match, no record."""
    b = fixed(brands.select(F.col("id").alias("brand_id"), F.col("name").alias("__brand")))
    return derived(anchors.join(b, "brand_id"), "Brand__c", F.col("__brand"), 991)


def reporting_values(reporting: DataFrame, specs, keys: list[str]) -> DataFrame:
    """Distinct present values of the reporting columns in ``specs``, one row per key,
    field and value."""
    arr = F.array(*[
        F.struct(F.lit(name).alias("sf_fieldname"), F.lit(sort).alias("sort_order"),
                 F.col(col).alias("fieldvalue"))
        for col, name, sort in specs
    ])
    return (
        reporting.select(*keys, F.inline(arr))
        .filter(present("fieldvalue"))
        .distinct()
    )


def _copy(anchors: DataFrame, values: DataFrame, on, modified: Column | None = None) -> DataFrame:
    a = anchors.drop("sf_fieldname", "sort_order", "status").withColumnRenamed("fieldvalue", "__anchor_value")
    j = a.join(values, on)
    return derived(j, F.col("sf_fieldname"), F.col("fieldvalue"), F.col("sort_order"), modified)


def _of(anchors: DataFrame, rows: DataFrame) -> DataFrame:
    """The rows of the anchors' entities, so that only those are unpivoted and shuffled."""
    return rows.join(anchors.select(*ENTITY), ENTITY, "left_semi")


def business_key_descriptions(anchors: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Master-style and generic descriptions looked up by trimmed choice, season year and
    season name; one record per distinct present text."""
    choices = anchors.select(F.col("fieldvalue").alias("__choice"))
    values = reporting_values(
        snapshot.withColumn("__choice", F.trim("planning_choice")).join(choices, "__choice", "left_semi"),
        DESCRIPTION_FIELDS, ["__choice", "flex_year", "flex_season"])
    a = anchors.filter(present("fieldvalue"))
    a = a.drop("sf_fieldname", "sort_order", "status").withColumnRenamed("fieldvalue", "__anchor_value")
    j = a.join(values, (a["__anchor_value"] == values["__choice"])
               & (a["season_year"] == values["flex_year"]) & (a["season_name"] == values["flex_season"]))
    return derived(j, F.col("sf_fieldname"), F.col("fieldvalue"), F.col("sort_order"))


def trigger_fields(anchors: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Shared-unique, category and colour marketing name per anchor, changed or not."""
    return _copy(anchors, reporting_values(_of(anchors, snapshot), TRIGGER_FIELDS, ENTITY), ENTITY)


def size_run_fields(anchors: DataFrame, snapshot: DataFrame, cells: DataFrame) -> DataFrame:
    """Size runs per anchor, one per distinct present value and size-scale cell of the
    entity (whatever that cell's value), dated by the size-scale cell."""
    scale = _of(anchors, cells.filter(F.col("fields_id") == SIZE_SCALE)).select(
        *ENTITY, F.col("modified_date").alias("__scale_modified"))
    values = reporting_values(_of(anchors, snapshot), SIZE_RUN_FIELDS, ENTITY).join(scale, ENTITY)
    return _copy(anchors, values, ENTITY, F.col("__scale_modified"))


def derived_records(anchors: DataFrame, flags: DataFrame, snapshot: DataFrame,
                    cells: DataFrame, brands: DataFrame, described: DataFrame | None = None) -> DataFrame:
    """All records fanned out from the anchors of one run. ``described`` holds the anchors that
    get descriptions, if not all do."""
    return union_all(
        business_key_descriptions(anchors if described is None else described, snapshot),
        external_key(anchors),
        context_fields(anchors, flags),
        brand_field(anchors, brands),
        trigger_fields(anchors, snapshot),
        size_run_fields(anchors, snapshot, cells),
    )


# ------------------------------------------------------------------ article lookups

FIBRE_TEXT_CATEGORY = "Z_INT_FB_P"
TEXT_LANGUAGE_NAME, ENGLISH_TEXT = "Z_INT_LANG", "EN"
RECORD_KEY_LENGTH = 20


def choice_article_max(articles: DataFrame) -> DataFrame:
    """Per planning choice (trimmed, present), its greatest article number as text."""
    return (
        articles.select(trim_key(F.col("zz_choiceid")).alias("choice"), "matnr")
        .filter(F.col("choice").isNotNull())
        .groupBy("choice").agg(F.max("matnr").alias("article"))
    )


def article_resolution(anchors: DataFrame, articles: DataFrame) -> DataFrame:
    """Each anchor with a present choice resolved to the greatest article carrying that
    choice (the anchor value itself is not trimmed); unmatched anchors drop out."""
    a = anchors.filter(present("fieldvalue")).select(
        *ENTITY, F.col("fieldvalue").alias("choice")).distinct()
    return a.join(choice_article_max(articles), "choice").select(*ENTITY, "choice", "article")


def fibre_texts(articles: DataFrame, bodies: DataFrame, languages: DataFrame, values: DataFrame,
                headers: DataFrame, article_roots: DataFrame) -> DataFrame:
    """One English fibre-content text per article through the product-safety text chain:
    text body -> English language record (by the first 20 characters of its object) ->
    value assignment -> header -> root article. The newest text wins (by update date,
    then the smallest text, nulls last) and is exported whole."""
    key = F.substring(F.col("objek"), 1, RECORD_KEY_LENGTH)
    english = languages.filter(
        (F.col("atinn") == TEXT_LANGUAGE_NAME) & (F.col("atwrt") == ENGLISH_TEXT)
    ).select(key.alias("recn")).distinct()
    # From the given articles back to their records, so that only those records' texts are joined.
    records = (
        article_roots.join(articles.select(F.col("article").alias("matnr")), "matnr", "left_semi")
        .join(headers.select(F.col("recn").alias("recntvh"), "recnroot"), "recnroot")
        .join(values, "recntvh")
        .join(english, "recn")
    )
    texts = bodies.filter(F.col("textcat") == FIBRE_TEXT_CATEGORY).select(F.col("recnmst").alias("recn"), "header")
    chain = records.join(texts, "recn").select("matnr", "upddat", "header")
    best = first_per_key(chain, ["matnr"], [F.col("upddat").desc_nulls_last(), F.col("header").asc_nulls_last()])
    return best.select(F.col("matnr").alias("article"), F.col("header").alias("text"))


def safety_chain(texts: DataFrame) -> list[DataFrame]:
    """The five links that ``fibre_texts`` follows, from a table that holds them by ``kind``."""
    links = {
        "body": ["recnmst", "textcat", "header"], "language": ["objek", "atinn", "atwrt"],
        "value": ["recn", "recntvh"], "header": ["recn", "recnroot"], "article": ["recnroot", "matnr", "upddat"],
    }
    return [texts.filter(F.col("kind") == kind).select(*columns).distinct() for kind, columns in links.items()]


def fibre_content(anchors: DataFrame, resolved: DataFrame, texts: DataFrame) -> DataFrame:
    """The Fiber_Content__c record (sort 263) of each anchor whose article has a text."""
    r = resolved.select(F.col("magtemplates_id").alias("__mt"), F.col("row_id").alias("__row"),
                        F.col("choice").alias("__choice"), "article").join(texts, "article")
    j = anchors.join(r, (F.col("magtemplates_id") == F.col("__mt")) & (F.col("row_id") == F.col("__row"))
                     & (F.col("fieldvalue") == F.col("__choice")))
    return derived(j, "Fiber_Content__c", F.col("text"), 263)
