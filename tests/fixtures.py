"""Small hand-built inputs for the change feed (all values are made up for the tests).

Base case: workbook 10 in a delta-mode season with an existing brand; its row 0 holds
style S1, colour C1, choice PC1 and generic G1 (modified 2020-01-01) and a stores adoption
date 05-JAN-20 (modified 2020-01-15). Fields 3, 6 and 184 are exported; the style-colour
master has one matching row; the ledger holds (10, PC1); the last run was 2020-01-10.
"""

from __future__ import annotations

import datetime as dt

from tidemark import schemas
from tidemark.sources.tables import Tables

D = dt.datetime
WATERMARK = D(2020, 1, 10)
RUN_TS = D(2020, 1, 20)


def base_rows() -> dict[str, list[tuple]]:
    old, new = D(2020, 1, 1), D(2020, 1, 15)
    return {
        "seasons": [(1, "2020", "Spring", "SP20", "Y", "Y")],
        "templates": [(10, 100, "MAG", "T10", 5, "Brand", 1, "2020", "Spring", "SP20")],
        "brands": [(5, "Brand Five")],
        "field_map": [(3, "Planning_Choice__c", 137, "Y", "N"),
                      (6, "Generic_Number__c", 30, "Y", "N"),
                      (184, "Stores_Adoption_Date__c", 210, "N", "Y")],
        "cells": [(10, 0, 1, "S1", old, old), (10, 0, 2, "C1", old, old), (10, 0, 3, "PC1", old, old),
                  (10, 0, 6, "G1", old, old), (10, 0, 184, "05-JAN-20", old, new)],
        "style_colours": [("S1", "C1", "2020", "Spring")],
        "reporting": [],
        "adoptions": [(10, "PC1", D(2019, 12, 1))],
        "run_log": [(1, WATERMARK, 5)],
        "articles": [],
        "article_chars": [],
        "char_texts": [],
    }


def tables(spark, rows: dict[str, list[tuple]]) -> Tables:
    frames = {name: spark.createDataFrame(r, schemas.INPUTS[name]) for name, r in rows.items()}
    return Tables(spark, "", frames)


def set_cell(rows, fields_id: int, value=..., modified=...):
    out = []
    for r in rows["cells"]:
        if r[2] == fields_id:
            r = (r[0], r[1], r[2], r[3] if value is ... else value, r[4], r[5] if modified is ... else modified)
        out.append(r)
    rows["cells"] = out
    return rows
