"""Hand-traced cases of one change-feed run on tiny inputs."""

import datetime as dt

import pytest

from tests.fixtures import RUN_TS, WATERMARK, base_rows, set_cell, tables
from tidemark import schemas
from tidemark.operators import ledger as L
from tidemark.operators.anchors import anchor_rows
from tidemark.plans import change_feed as CF


def run(spark, rows):
    t = tables(spark, rows)
    parts = CF.change_feed_parts(t, RUN_TS, WATERMARK)
    staged = parts.staged.collect()
    ledger = L.ledger_prune(L.ledger_register(t.adoptions, parts.flags, RUN_TS),
                            parts.live).collect()
    return staged, ledger


def by_field(staged):
    return {r.sf_fieldname: r for r in staged}


def test_base_case(spark):
    staged, ledger = run(spark, base_rows())
    assert len(staged) == 11
    f = by_field(staged)
    assert f["Stores_Adoption_Date__c"].fieldvalue == "2020-01-05"
    assert f["Planning_Choice__c"].fieldvalue == "PC1"
    assert f["Planning_Choice__c"].new_add_delete is None
    assert f["Planning_Choice__c"].modified_date == dt.datetime(2020, 1, 15)
    assert f["Name"].fieldvalue == "10PC1"
    assert f["NEW_ADD_DELETE__c"].fieldvalue is None
    assert f["Row_Id__c"].fieldvalue == "1"
    assert f["Brand__c"].fieldvalue == "Brand Five"
    assert {r.planning_choice for r in ledger} == {"PC1"}


def test_modified_exactly_at_watermark_is_not_changed(spark):
    staged, _ = run(spark, set_cell(base_rows(), 184, modified=WATERMARK))
    assert staged == []


@pytest.mark.parametrize("change", ["generic_null", "no_colour"])
def test_ineligible_entity_stages_nothing(spark, change):
    rows = base_rows()
    if change == "generic_null":
        set_cell(rows, 6, value=None)
    else:
        rows["style_colours"] = [("S1", "C9", "2020", "Spring")]
    staged, _ = run(spark, rows)
    assert staged == []


def test_entity_without_choice_is_dropped(spark):
    rows = base_rows()
    rows["cells"] = [r for r in rows["cells"] if r[2] != 3]
    rows["adoptions"] = []
    staged, _ = run(spark, rows)
    assert staged == []


def test_cleared_choice_still_yields_name(spark):
    rows = set_cell(base_rows(), 3, value=None, modified=dt.datetime(2020, 1, 15))
    rows["adoptions"] = []
    staged, ledger = run(spark, rows)
    f = by_field(staged)
    assert len(staged) == 11
    assert f["Name"].fieldvalue == "10"
    assert f["Planning_Choice__c"].new_add_delete == "N"
    assert ledger == []


def test_new_workbook_registers_choice(spark):
    rows = base_rows()
    rows["adoptions"] = []
    staged, ledger = run(spark, rows)
    assert len(staged) == 11
    assert by_field(staged)["Planning_Choice__c"].new_add_delete == "N"
    assert [(r.magtemplates_id, r.planning_choice, r.date_created) for r in ledger] == [(10, "PC1", RUN_TS)]


def test_added_choice_refreshes_and_old_choice_is_deleted(spark):
    rows = base_rows()
    rows["adoptions"] = [(10, "OLD", dt.datetime(2019, 12, 1))]
    staged, ledger = run(spark, rows)
    live = [r for r in staged if r.row_id == 0]
    gone = [r for r in staged if r.row_id == 999999]
    assert len(live) == 12 and len(gone) == 9
    assert by_field(live)["Planning_Choice__c"].new_add_delete == "A"
    assert by_field(live)["Generic_Number__c"].fieldvalue == "G1"
    g = by_field(gone)
    assert g["Planning_Choice__c"].fieldvalue == "OLD" and g["Planning_Choice__c"].new_add_delete == "D"
    assert g["Planning_Choice__c"].status is None
    assert g["Name"].fieldvalue == "10OLD" and g["Row_Id__c"].fieldvalue == "1000000"
    assert {r.planning_choice for r in ledger} == {"PC1"}


def test_second_changed_cell_keeps_one_anchor(spark):
    staged, _ = run(spark, set_cell(base_rows(), 6, modified=dt.datetime(2020, 1, 16)))
    assert len(staged) == 12
    anchor = by_field(staged)["Planning_Choice__c"]
    assert anchor.modified_date == dt.datetime(2020, 1, 16)


def test_repeated_master_row_does_not_repeat_output(spark):
    rows = base_rows()
    rows["style_colours"] = rows["style_colours"] * 2
    staged, _ = run(spark, rows)
    assert len(staged) == 11


def test_initial_load(spark):
    rows = base_rows()
    rows["seasons"] = [(1, "2020", "Spring", "SP20", "Y", "N")]
    rows["adoptions"] = []
    rows["reporting"] = [(10, 0, "SP20", None, None, None, "Sky Blue", None, None, None, None,
                          None, None, None, None)]
    staged, ledger = run(spark, rows)
    assert len(staged) == 13
    f = by_field(staged)
    assert f["Planning_Choice__c"].new_add_delete == "N"
    assert f["Flex_Color_Marketing_Name__c"].fieldvalue == "Sky Blue"
    assert [(r.magtemplates_id, r.planning_choice) for r in ledger] == [(10, "PC1")]


@pytest.mark.parametrize(("known", "expected"), [("PC1", {"Master", "Generic"}), ("OLD", set())])
def test_added_entity_keeps_no_descriptions(spark, known, expected):
    rows = base_rows()
    rows["adoptions"] = [(10, known, dt.datetime(2019, 12, 1))]
    rows["reporting"] = [(10, 0, "SP20", "2020", "Spring", "PC1 ", None, "Master", "Generic", None, None, None, None, None, None)]
    staged, _ = run(spark, rows)
    assert {r.fieldvalue for r in staged if r.sf_fieldname in ("Master_Style_Desc__c", "Generic_Description__c")} == expected


def test_literal_registration_counts_every_anchor_row(spark):
    rows = base_rows()
    initial = [("2020", "Spring")]
    anchor = (100, "MAG", 10, "T10", 0, 5, "Brand", 1, "2020", "Spring", "SP20", "Planning_Choice__c", "PC1", 137, 10, RUN_TS, RUN_TS, "N")
    extract = spark.createDataFrame([anchor, anchor, (*anchor[:11], "Other__c", *anchor[12:])], schemas.STAGED)
    seasons = spark.createDataFrame([(i, *s, "SP20", "Y", "N") for i, s in enumerate(initial * 2)], schemas.INPUTS["seasons"])
    found = L.ledger_register_as_written(tables(spark, rows).adoptions, anchor_rows(extract, extract), seasons, RUN_TS)
    assert found.count() == 1 + 2 * 2 * 2
