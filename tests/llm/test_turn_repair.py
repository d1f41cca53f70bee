"""Repaired conversations against a search over all edits of short ones."""

from __future__ import annotations

import hashlib
import itertools
import random
import re

from tillroll.llm import turn_repair
from tillroll.llm.turn_repair import Repair, repair_report, repair_turns

VALID = re.compile("(s?(ua)+)?")


def cheapest(rows: list[tuple[str, str | None]]) -> tuple[int, str, str]:
    """Cost, letters and initials of the best of all repairs with few insertions."""
    found = []
    for insertions in itertools.product(["", "u", "a", "ua", "au"], repeat=len(rows) + 1):
        if sum(map(len, insertions)) > 2:
            continue
        ways = [[("D", 2, "")] + ([] if fault in ("blank", "duplicate") else
                [("K", 5 * (fault == "truncated"), initial)] +
                [("R", 1 + 5 * (fault == "truncated"), r) for r in "ua"]) for initial, fault in rows]
        for chosen in itertools.product(*ways):
            parts = [*itertools.chain(*itertools.zip_longest(insertions, chosen))]
            initials = "".join(p if isinstance(p, str) else p[2] for p in parts if p)
            if VALID.fullmatch(initials):
                letters = "".join("I" * len(p) if isinstance(p, str) else p[0] for p in parts if p)
                found.append((sum(5 * len(p) if isinstance(p, str) else p[1] for p in parts if p), letters, initials))
    return min(found)


def test_repairs_are_the_cheapest_and_first_in_the_alphabet():
    rng = random.Random(3)
    for _ in range(150):
        rows = [(rng.choice("suax"), rng.choice([None, None, None, "blank", "duplicate", "truncated"]))
                for _ in range(rng.choice([0, 1, 2, 3, 4, 4, 5]))]
        repair, found = Repair(), []
        for number, (initial, fault) in enumerate(rows):
            found += repair.add((number,), initial, fault)
        found += repair.finish()
        _, letters, initials = cheapest(rows)
        assert "".join(edit for _, edit, _ in found) == letters, rows
        assert "".join(role or "" for _, _, role in found) == initials, rows
        assert [row[0] for row, edit, _ in found if edit != "I"] == list(range(len(rows)))


def test_long_conversations_are_decided_on_the_way():
    repair, rows, undecided = Repair(), 20_000, 0
    given = sum(len(list(repair.add((i,), "ua"[i % 2] if i % 7 else "s", None))) for i in range(rows))
    assert rows - given < 30
    repair = Repair()
    for i in range(rows):  # roles that fit nowhere leave two ways open to the end
        undecided += 1 - len(list(repair.add((i,), "x", None)))
    assert "".join(edit for _, edit, _ in repair.finish())[-undecided:] == "R" * undecided


def test_reports(spark):
    rows = [
        (1, 1, "system", "Be brief."), (1, 2, "user", "Hello?"), (1, 3, "assistant", "Yes."),
        (2, None, "user", "Well"), (2, 4, "user", "Fine!"), (2, 4, "user", "Fine!"), (2, 9, "assistant", " ok. \n"),
        (3, 5, None, None), (3, 5, "user", "\t"), (None, 1, "user", "Alone."),
    ]  # turns made up for this test
    turns = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn long, role string, text string, edit string")
    found = {r.conv_id: r for r in repair_report(turns).collect()}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert tuple(found[1]) == (1, 0, 0, 0, 0, 0, 0, "KKK", sha("system:Be brief.\nuser:Hello?\nassistant:Yes."))
    assert tuple(found[2]) == (2, 4, 0, 1, 1, 2, 4, "DKDK", sha("user:Fine!\nassistant: ok. \n"))
    assert tuple(found[3]) == (3, 0, 2, 0, 0, 1, 4, "DD", sha(""))
    assert tuple(found[None])[1:] == (0, 0, 0, 0, 0, 2, "D", sha(""))
    assert repair_report(turns.limit(0)).count() == 0
    edits = repair_turns(turns.where("conv_id = 2")).collect()
    assert [(e.turn, e.fault, e.edit, e.new_role) for e in edits] == [
        (None, "truncated", "D", None), (4, None, "K", "user"), (4, "duplicate", "D", None), (9, None, "K", "assistant")]
    assert turn_repair.EDIT_SCHEMA.startswith("conv_id long")
