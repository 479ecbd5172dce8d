"""Latest names of renamed planning choices. All rows are made up for the tests."""

import datetime as dt
import random

from tidemark import schemas
from tidemark.operators import ledger as L
from tidemark.operators.renames import choice_renames, held_pairs, renamed_ledger

START = dt.datetime(2026, 1, 1)


def edit(workbook, row, value, hour):
    at = START + dt.timedelta(hours=hour)
    return workbook, row, 3, value, START, at


def frames(spark, cells, ledger=()):
    return (spark.createDataFrame(cells, schemas.INPUTS["cells"]),
            spark.createDataFrame([(*pair, START) for pair in ledger], schemas.INPUTS["adoptions"]))


def follow(cells):
    """The same result from dictionaries, one rename after the other."""
    histories, last, held = {}, {}, set()
    for workbook, row, _, value, created, modified in cells:
        histories.setdefault((workbook, row), []).append((modified, created, value is not None, value or "", value))
    for (workbook, _), edits in histories.items():
        edits.sort(key=lambda e: e[:4])
        for nth, (old, new) in enumerate(zip(edits, edits[1:], strict=False), 2):
            if old[4] and new[4] and old[4] != new[4]:
                last[workbook, old[4]] = max(last.get((workbook, old[4]), ()), (new[0], nth, new[4]))
        if edits[-1][4]:
            held.add((workbook, edits[-1][4]))
    last = {pair: step for pair, step in last.items() if pair not in held}
    found = set()
    for (workbook, old), step in last.items():
        n = 1
        while (after := last.get((workbook, step[2]))) and after[:2] > step[:2]:
            step, n = after, n + 1
        found.add((workbook, old, step[2], n, step[0], (workbook, step[2]) in held))
    return found


def test_random_edits_match_following_them_one_by_one(spark, tmp_path):
    choice = random.Random(3)
    cells = [edit(workbook, choice.randrange(4), choice.choice([*"ABCDEFGHIJ", None, ""]), choice.randrange(60))
             for workbook in range(40) for _ in range(choice.randrange(1, 25))]
    table, ledger = frames(spark, cells + cells[:20])
    found = [tuple(r)[:6] for r in choice_renames(table, ledger, str(tmp_path / "random")).collect()]
    assert len(found) == len(set(found)) > 50
    assert set(found) == follow(cells + cells[:20])


def test_forty_renames_take_seven_rounds(spark, tmp_path):
    cells = [edit(1, 0, f"PC{n}", n) for n in range(41)]
    table, ledger = frames(spark, cells, [(1, "PC0")])
    found = {r.planning_choice: r for r in choice_renames(table, ledger, str(tmp_path / "chain")).collect()}
    assert len(found) == 40 and {r.latest_choice for r in found.values()} == {"PC40"}
    assert (found["PC0"].renames, found["PC0"].held, found["PC0"].exported, found["PC1"].exported) == (40, True, True, False)
    assert len(list((tmp_path / "chain").iterdir())) == 8  # the renames, six rounds, and one that finds no more


def test_a_rename_is_neither_deleted_nor_added(spark, tmp_path):
    cells = [edit(1, 0, "OLD", 0), edit(1, 0, "NEW", 1), edit(1, 1, "GONE", 0), edit(1, 1, None, 1), edit(1, 2, "KEPT", 0),
             edit(1, 3, "LEFT", 0), edit(1, 3, "LOST", 1), edit(1, 3, "", 2)]
    table, ledger = frames(spark, cells, [(1, "OLD"), (1, "GONE"), (1, "KEPT"), (1, "LEFT"), (2, "OLD")])
    renames = choice_renames(table, ledger, str(tmp_path / "feed"))
    new, held = renamed_ledger(ledger, renames), held_pairs(table)
    assert new.columns == ledger.columns
    assert {tuple(r) for r in L.gone_pairs(new, held).collect()} == {(1, "GONE"), (1, "LEFT"), (2, "OLD")}
    assert held.join(new, L.PAIR, "left_anti").count() == 0


def test_no_cells(spark, tmp_path):
    table, ledger = frames(spark, [], [(1, "OLD")])
    renames = choice_renames(table, ledger, str(tmp_path / "none"))
    assert renames.count() == 0 and renamed_ledger(ledger, renames).count() == 1
