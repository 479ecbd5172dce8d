"""The article feed: changed marketplace articles, decoded characteristics, lookups and the
36-column marketplace article record.

Characteristics are a second entity-attribute-value store keyed by object (article).
They are decoded with one broadcast join against the value texts (a fixed-size table)
and pivoted with one aggregation per article instead of one self-join per name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.text import concat_skip_nulls, pad_code, present, strip_zeros
from tidemark.operators.relational import changed_since, fixed, marker

MARKETPLACE, MARKETPLACE_YES = "MARKETPLACE", "0001"
STYLE_LIFECYCLE = "STYLE_LIFECYCLE"
SIZE, SIZE_CLASS = "SIZE", "026"
ENGLISH = "E"
SHORT_TEXT, LONG_TEXT = "maktm", "maktx"
EXCLUDED_TYPE = "01"
PRICE_ORG, PRICE_ACTIVE = "1108", "A"

# Decoded characteristics in record order: (characteristic name, output column).
DECODED = [
    ("LININGLEVEL", "lining_level"),
    ("PRICEPOINT", "price_point"),
    ("TICKET", "ticket"),
    ("TREATMENT", "treatment"),
    ("COVERAGE_CH", "coverage"),
    ("STRUCTURE_CH", "structure"),
    ("GRAPHIC_CH", "graphic"),
]

# The marketplace article record, in output order.
ARTICLE_RECORD_COLUMNS = [
    "article", "subbrand", "subbrand_descr", "product_hierarchy", "product_short_desc",
    "level1", "level1_desc", "level2", "level2_desc", "level3", "level3_desc", "size_us",
    "collection", "gross_weight", "net_weight", "market_place", "style_lifecycle",
    "product_lifecycle", "fabric_family", "choice_family", "vss_plan_org", "masterstyle",
    "lining_level", "ticket_price", "treatment", "coverage", "structure", "graphic", "name",
    "color_marketing", "subclass_name", "generic_desc", "generic_number", "price_point",
    "vendor_gtin", "primary_prod_office",
]


def master_lookups(codes: DataFrame, texts: DataFrame, details: DataFrame) -> dict[str, DataFrame]:
    """The lookups that ``article_record`` takes, from the product master's combined tables:
    codes (sub-classes, sizes and sub-brands), style texts, and article details with prices."""
    def text(kind: str) -> DataFrame:
        return texts.filter(F.col("kind") == kind).select("matnr", "spras", F.col("text").alias(kind))

    return {
        "short_texts": text(SHORT_TEXT),
        "long_texts": text(LONG_TEXT),
        "hierarchy": codes.select(F.col("code").alias("zz_subclass"), "zz_sector", "zz_sec_desc", "zz_category",
                                  "zz_cat_desc", "zz_class_desc", "zz_subclass_desc"),
        "extensions": details.drop("prices"),
        "sizes": codes.select(F.col("code").alias("zz_size"), "zz_size1", "zz_size2"),
        "subbrands": codes.select(F.col("code").alias("zz_subrand1"), "descr"),
        "prices": details.select(F.col("matnr").alias("article"), F.inline("prices")),
    }


def changed_articles(articles: DataFrame, chars: DataFrame, since, until) -> DataFrame:
    """Distinct marketplace articles whose master row or marketplace characteristic
    changed in ``(since, until]``. Other characteristic changes do not qualify.

    Written as two semi joins (article changed, or characteristic changed) so each
    window filter reaches its own scan.
    """
    market = chars.filter((F.col("atinn") == MARKETPLACE) & (F.col("atwrt") == MARKETPLACE_YES))
    keys = articles.select("matnr", "last_update_ts")
    by_article = changed_since(keys, "last_update_ts", since, until).join(
        market.select(F.col("objek").alias("matnr")), "matnr", "left_semi")
    by_char = changed_since(market, "last_update_ts", since, until).select(
        F.col("objek").alias("matnr")).join(keys, "matnr", "left_semi")
    return by_article.select("matnr").unionByName(by_char).distinct()


def characteristic_decode(changed: DataFrame, chars: DataFrame, char_texts: DataFrame) -> DataFrame:
    """Seven characteristics of the changed articles decoded to their value texts through
    the zero-padded value counter (the stored value plays no part; no language filter)."""
    names = [n for n, _ in DECODED]
    c = chars.filter(F.col("atinn").isin(*names)).join(
        changed.select(F.col("matnr").alias("objek")), "objek", "left_semi")
    texts = fixed(char_texts.select(F.col("atinn").alias("__atinn"), F.col("atzhl").alias("__code"), "atwtb"))
    return c.join(texts, (F.col("atinn") == F.col("__atinn")) & (pad_code(F.col("atzhl")) == F.col("__code"))).select(
        F.col("objek").alias("matnr"), F.col("atinn").alias("attribute_name"),
        F.col("atwtb").alias("attribute_value"))


def characteristic_pivot(changed: DataFrame, decoded: DataFrame) -> DataFrame:
    """One row per changed article and combination of its decoded values: the cross
    product of the seven per-name value lists, where a missing name counts as one null.

    Values are gathered per article (bounded by that article's characteristics) in one
    aggregation, then expanded column by column.
    """
    names = [n for n, _ in DECODED]
    lists = decoded.groupBy("matnr").pivot("attribute_name", names).agg(
        F.collect_list(F.struct(F.col("attribute_value").alias("v"))))
    out = changed.select("matnr").join(lists, "matnr", "left")
    for name, col in DECODED:
        out = out.withColumn(col, F.explode_outer(F.col(f"`{name}`"))).withColumn(col, F.col(col).getField("v"))
    return out.select("matnr", *[c for _, c in DECODED])


def raw_characteristics(changed: DataFrame, chars: DataFrame) -> DataFrame:
    """Undecoded marketplace flag (YES when the value is exactly 0001, else NO) and style
    lifecycle; several rows of either multiply."""
    market = chars.filter(F.col("atinn") == MARKETPLACE).select(
        F.col("objek").alias("matnr"), F.col("atwrt").alias("__market"))
    life = chars.filter(F.col("atinn") == STYLE_LIFECYCLE).select(
        F.col("objek").alias("matnr"), F.col("atwrt").alias("style_lifecycle"))
    return changed.select("matnr").join(market, "matnr", "left").join(life, "matnr", "left").select(
        "matnr",
        F.when(F.col("__market") == MARKETPLACE_YES, "YES").otherwise("NO").alias("market_place"),
        "style_lifecycle")


def size_characteristic(changed: DataFrame, chars: DataFrame) -> DataFrame:
    """The raw size code in size class 026, matched on the trimmed object key."""
    sizes = chars.filter((F.col("atinn") == SIZE) & (F.col("klart") == SIZE_CLASS)).select(
        F.col("objek_trim").alias("matnr"), F.col("atwrt").alias("size_code"))
    return changed.select("matnr").join(sizes, "matnr", "left")


def size_resolution(size_codes: DataFrame, sizes: DataFrame) -> DataFrame:
    """US size text per article: the two size parts of the code concatenated (a null part
    is skipped)."""
    s = sizes.select(F.col("zz_size").alias("size_code"), "zz_size1", "zz_size2")
    return size_codes.join(s, "size_code", "left").select(
        "matnr", "size_code", concat_skip_nulls(F.col("zz_size1"), F.col("zz_size2")).alias("size_us"))


def _exported_type() -> Column:
    return present("attyp") & (F.col("attyp") != EXCLUDED_TYPE)


def required_descriptions(changed: DataFrame, articles: DataFrame, short_texts: DataFrame,
                          long_texts: DataFrame) -> DataFrame:
    """Changed articles of a type other than 01 (an absent type is dropped too) whose style
    has both English short and long texts, with those texts."""
    a = articles.join(changed.select("matnr"), "matnr", "left_semi").filter(_exported_type())
    short = short_texts.filter(F.col("spras") == ENGLISH).select(F.col("matnr").alias("zz_style"), "maktm")
    long_ = long_texts.filter(F.col("spras") == ENGLISH).select(F.col("matnr").alias("zz_style"), "maktx")
    return a.join(short, "zz_style").join(long_, "zz_style")


def dimension_enrich(df: DataFrame, hierarchy: DataFrame, extensions: DataFrame,
                     subbrands: DataFrame) -> DataFrame:
    """Optional hierarchy (by sub-class), extension (by article) and sub-brand lookups."""
    h = hierarchy.withColumnRenamed("zz_subclass", "zz_subclass1")
    s = subbrands.select(F.col("zz_subrand1").alias("__subrand"), "descr")
    return (
        df.join(h, "zz_subclass1", "left")
        .join(extensions, "matnr", "left")
        .join(s, F.col("zz_subrand1") == F.col("__subrand"), "left")
    )


def active_price(df: DataFrame, prices: DataFrame, org: str = PRICE_ORG) -> DataFrame:
    """The active ticket price of a sales organisation; several prices multiply rows."""
    p = prices.filter((F.col("vkorg") == org) & (F.col("status") == PRICE_ACTIVE)).select(
        F.col("article").alias("matnr"), "kbetr")
    return df.join(p, "matnr", "left")


def article_record(changed: DataFrame, articles: DataFrame, chars: DataFrame, char_texts: DataFrame,
                   lookups: dict[str, DataFrame]) -> DataFrame:
    """The distinct 36-column marketplace article records of the changed articles.

    ``lookups`` holds the product-master tables: short_texts, long_texts, hierarchy,
    extensions, sizes, subbrands and prices.
    """
    base = required_descriptions(changed, articles, lookups["short_texts"], lookups["long_texts"])
    # The record has no ticket text, so several of them must not repeat it.
    decoded = characteristic_decode(changed, chars, char_texts).filter(F.col("attribute_name") != "TICKET")
    decoded = characteristic_pivot(changed, decoded)
    raw = raw_characteristics(changed, chars)
    sizes = size_resolution(size_characteristic(changed, chars), lookups["sizes"]).drop("size_code")
    j = (
        base.join(decoded, "matnr", "left")
        .join(raw, "matnr", "left")
        .join(sizes, "matnr", "left")
    )
    j = dimension_enrich(j, lookups["hierarchy"], lookups["extensions"], lookups["subbrands"])
    j = active_price(j, lookups["prices"])
    article = strip_zeros(F.col("matnr"))
    return j.select(
        article.alias("article"), F.col("__subrand").alias("subbrand"), F.col("descr").alias("subbrand_descr"),
        F.col("prdha").alias("product_hierarchy"), F.col("maktm").alias("product_short_desc"),
        F.col("zz_sector").alias("level1"), F.col("zz_sec_desc").alias("level1_desc"),
        F.col("zz_category").alias("level2"), F.col("zz_cat_desc").alias("level2_desc"),
        F.col("matkl").alias("level3"), F.col("zz_class_desc").alias("level3_desc"), "size_us",
        F.col("zz_collect").alias("collection"), F.col("brgew").alias("gross_weight"),
        F.col("ntgew").alias("net_weight"), "market_place", "style_lifecycle",
        F.col("zz_plcycle").alias("product_lifecycle"), F.col("zz_fabfam").alias("fabric_family"),
        F.col("zz_colfam").alias("choice_family"), F.col("zz_planorg1").alias("vss_plan_org"),
        F.col("zz_ptrnfmly").alias("masterstyle"), "lining_level",
        F.col("kbetr").alias("ticket_price"), "treatment", "coverage", "structure", "graphic",
        article.alias("name"), F.col("zz_cmname").alias("color_marketing"),
        F.col("zz_subclass_desc").alias("subclass_name"), F.col("maktx").alias("generic_desc"),
        F.col("zz_style").alias("generic_number"), "price_point", F.col("ean11").alias("vendor_gtin"),
        F.col("zz_prmpoffic").alias("primary_prod_office"),
    ).distinct()


def marketplace_readiness(choices: DataFrame, articles: DataFrame, chars: DataFrame, texts: DataFrame,
                          details: DataFrame) -> DataFrame:
    """Per planning choice, how many of its articles reach each stage of the feed.

    The stages, each within the one before: any article; flagged for the marketplace; of an
    exported type with both English texts; with an active price. Repeated rows count once,
    and choices without articles have zeros.
    """
    market = chars.filter((F.col("atinn") == MARKETPLACE) & (F.col("atwrt") == MARKETPLACE_YES)).select(
        F.col("objek").alias("matnr"))
    described = texts.filter((F.col("spras") == ENGLISH) & F.col("kind").isin(SHORT_TEXT, LONG_TEXT)).groupBy(
        F.col("matnr").alias("zz_style")).agg(F.min("kind").alias("one"), F.max("kind").alias("other")).filter("one != other")
    priced = details.filter(F.exists("prices", lambda p: (p["vkorg"] == PRICE_ORG) & (p["status"] == PRICE_ACTIVE)
                                     & p["kbetr"].isNotNull()))
    a = articles.select(F.trim("zz_choiceid").alias("planning_choice"), "matnr", "zz_style", "attyp")
    a = a.join(choices, "planning_choice", "left_semi")
    a = marker(marker(marker(a, market, ["matnr"], "market"), described, ["zz_style"], "described"), priced, ["matnr"], "priced")
    exportable = F.col("market") & F.col("described") & _exported_type()
    stage = F.when(exportable & F.col("priced"), 4).when(exportable, 3).when(F.col("market"), 2).otherwise(1)
    stages = a.groupBy("planning_choice", "matnr").agg(F.max(stage).alias("stage"))
    names = ["articles", "marketplace", "exportable", "priced"]
    counts = stages.groupBy("planning_choice").agg(
        *[F.count_if(F.col("stage") >= i).alias(name) for i, name in enumerate(names, 1)])
    return choices.join(counts, "planning_choice", "left").fillna(0, names)
