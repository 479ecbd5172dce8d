"""Hand-traced article-feed cases (all rows are made up for the tests)."""

import datetime as dt
from decimal import Decimal

import pytest

from tidemark import schemas
from tidemark.plans.article_feed import article_feed_record
from tidemark.sources.tables import Tables

SINCE, UNTIL = dt.datetime(2020, 1, 10), dt.datetime(2020, 1, 20)
OLD, NEW = dt.datetime(2020, 1, 1), dt.datetime(2020, 1, 15)
ART = "000000000000000120"
STYLE = "000000000000000100"


def base():
    return {
        "articles": [(ART, "PC1 ", STYLE, "031", "SC1", "SB1", "PH", "MK", "02", "GTIN",
                      Decimal("1.500"), Decimal("1.200"), NEW)],
        "article_chars": [(ART, ART, "MARKETPLACE", 1, "0001", "001", OLD),
                          (ART, ART, "STYLE_LIFECYCLE", 1, "Active", "001", OLD),
                          (ART, ART, "TREATMENT", 2, "0009", "001", OLD),
                          (ART, ART, "SIZE", 1, "SZ34", "026", OLD)],
        "char_texts": [("TREATMENT", "0002", "E", "Washed"), ("TREATMENT", "0009", "E", "Wrong")],
        "short_texts": [(STYLE, "E", "Short")],
        "long_texts": [(STYLE, "E", "Long")],
        "hierarchy": [], "extensions": [], "subbrands": [],
        "sizes": [("SZ34", "34", None)],
        "prices": [(ART, "1108", "I", Decimal("9.99"))],
    }


def tables(spark, rows):
    """The feed's tables from ``rows``, whose small lookups are put into the master's combined tables."""
    rows = dict(rows)
    rows["style_texts"] = [(m, lang, "maktm", text) for m, lang, text in rows.pop("short_texts")]
    rows["style_texts"] += [(m, lang, "maktx", text) for m, lang, text in rows.pop("long_texts")]
    rows["article_codes"] = [(code, *[None] * 6, *parts, None) for code, *parts in rows.pop("sizes")]
    rows["article_codes"] += [(*h, None, None, None) for h in rows.pop("hierarchy")]
    rows["article_codes"] += [(code, *[None] * 8, text) for code, text in rows.pop("subbrands")]
    prices = [p[1:] for p in rows.pop("prices")]
    rows["article_details"] = [(*e, prices) for e in rows.pop("extensions") or [(ART, *[None] * 8)]]
    frames = {k: spark.createDataFrame(v, schemas.INPUTS[k]) for k, v in rows.items()}
    return Tables(spark, "", frames)


def record(spark, rows):
    return article_feed_record(tables(spark, rows), SINCE, UNTIL).collect()


def test_base_article(spark):
    out = record(spark, base())
    assert len(out) == 1
    r = out[0]
    assert (r.article, r.name, r.market_place, r.style_lifecycle) == ("120", "120", "YES", "Active")
    assert r.treatment == "Washed"          # decoded through the counter, not the value
    assert r.size_us == "34"
    assert r.ticket_price is None and r.subbrand is None and r.level1 is None
    assert (r.product_short_desc, r.generic_desc, r.generic_number) == ("Short", "Long", STYLE)
    assert len(r) == 36


def test_marketplace_change_alone_selects(spark):
    rows = base()
    rows["articles"] = [rows["articles"][0][:-1] + (OLD,)]
    rows["article_chars"][0] = rows["article_chars"][0][:-1] + (NEW,)
    assert len(record(spark, rows)) == 1


def test_price_change_alone_does_not_select(spark):
    rows = base()
    rows["articles"] = [rows["articles"][0][:-1] + (OLD,)]
    rows["prices"] = [(ART, "1108", "A", Decimal("5.00"))]
    assert record(spark, rows) == []


@pytest.mark.parametrize("change", ["type01", "type_null", "no_short", "no_long"])
def test_excluded_articles(spark, change):
    rows = base()
    a = list(rows["articles"][0])
    if change == "type01":
        a[8] = "01"
    elif change == "type_null":
        a[8] = None
    elif change == "no_short":
        rows["short_texts"] = []
    else:
        rows["long_texts"] = [(STYLE, "D", "Lang")]
    rows["articles"] = [tuple(a)]
    assert record(spark, rows) == []


def test_values_multiply(spark):
    rows = base()
    rows["article_chars"].append((ART, ART, "TREATMENT", 3, "x", "001", OLD))
    rows["char_texts"].append(("TREATMENT", "0003", "E", "Brushed"))
    rows["prices"] = [(ART, "1108", "A", Decimal("5.00")), (ART, "1108", "A", Decimal("6.00"))]
    out = record(spark, rows)
    assert len(out) == 4
    assert {(r.treatment, r.ticket_price) for r in out} == {
        ("Washed", Decimal("5.00")), ("Washed", Decimal("6.00")),
        ("Brushed", Decimal("5.00")), ("Brushed", Decimal("6.00"))}


def test_article_runs_move_the_lower_bound(spark):
    import tempfile

    from tidemark.plans import article_feed as AF
    from tidemark.sources.state import FeedState

    t = tables(spark, base())
    state = FeedState(spark, tempfile.mkdtemp(prefix="articles-"), {})
    first = AF.run(spark, t, state, UNTIL, initial_since=SINCE)
    assert first["record"].count() == 1
    second = AF.run(spark, t, state, UNTIL + dt.timedelta(days=5), initial_since=SINCE)
    assert second["record"].count() == 0
    log = sorted((r.id, r.runtime, r.records) for r in second["run_log"].collect())
    assert log == [(1, UNTIL, 1), (2, UNTIL + dt.timedelta(days=5), 0)]


def test_long_counters_match_no_shorter_code(spark):
    from tidemark.functions.text import pad_code

    rows = spark.createDataFrame([(7,), (1234,), (12345,)], "n int")
    assert [r[0] for r in rows.select(pad_code(rows.n)).collect()] == ["0007", "1234", "12345"]


def test_every_lookup_lands_in_its_column(spark):
    rows = base()
    rows["hierarchy"] = [("SC1", "S", "Sector", "C", "Category", "Class", "Subclass")]
    rows["subbrands"] = [("SB1", "Sub-brand")]
    rows["extensions"] = [(ART, "Collection", "Cycle", "Fabric", "Colours", "Org", "Pattern", "Sea blue", "Office")]
    rows["prices"] = [(ART, "1108", "A", Decimal("9.99")), (ART, "1200", "A", Decimal("1.00"))]
    names = ["LININGLEVEL", "PRICEPOINT", "COVERAGE_CH", "STRUCTURE_CH", "GRAPHIC_CH", "TICKET"]
    rows["article_chars"] += [(ART, ART, n, 1, None, "001", OLD) for n in names] + [(ART, ART, "TICKET", 2, None, "001", OLD)]
    rows["char_texts"] += [(n, "0001", "E", n.lower()) for n in names] + [("TICKET", "0002", "E", "second")]
    (r,) = record(spark, rows)  # two ticket texts make one record
    assert tuple(r) == (
        "120", "SB1", "Sub-brand", "PH", "Short", "S", "Sector", "C", "Category", "MK", "Class", "34", "Collection",
        Decimal("1.500"), Decimal("1.200"), "YES", "Active", "Cycle", "Fabric", "Colours", "Org", "Pattern",
        "lininglevel", Decimal("9.99"), "Washed", "coverage_ch", "structure_ch", "graphic_ch", "120", "Sea blue",
        "Subclass", "Long", STYLE, "pricepoint", "GTIN", "Office")
