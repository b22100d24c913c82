"""Dialogue repair against an exhaustive search, with dialogues cut into small blocks."""

from __future__ import annotations

import random
from collections import defaultdict

from fallwatch.llm import dialogue_repair
from tests.llm.dialogues import cheapest_edits

SCHEMA = "conv_id long, turn long, role string, text string, block string"


def _repaired(spark, rows):
    edits, report = dialogue_repair.repair_dialogues(spark.createDataFrame(rows, SCHEMA))
    found = defaultdict(list)
    for r in sorted(edits.collect(), key=lambda r: (r.block, r.step)):
        found[r.conv_id].append((r.edit, r.role, r.text))
    return found, {r.conv_id: r for r in report.collect()}


def test_blocks_give_the_same_repair_as_the_whole(spark, monkeypatch):
    monkeypatch.setattr(dialogue_repair, "BLOCK_BITS", 2)
    rng = random.Random(4)
    # Made-up chat turns; the last column only clashes with a name that the repair uses.
    rows, marked = [], defaultdict(list)
    for conv in range(60):
        for turn in range(rng.randrange(1, 40)):
            role = rng.choice(["system", "user", "user", "assistant", "assistant", "tool"])
            fault = rng.choice([None, None, None, "blank", "truncated"])
            text = {"blank": " \t", "truncated": f"and then {turn}"}.get(fault, f"Line {turn}! ")
            rows.append((conv, turn, role, text, "x"))
            marked[conv].append((role[0], fault))
    rng.shuffle(rows)
    found, report = _repaired(spark, rows)
    for conv, messages in marked.items():
        cost, edits, _ = cheapest_edits(messages)
        assert report[conv].cost == cost
        assert "".join(e for e, _, _ in found[conv]) == edits
        roles = "".join(role[0] for e, role, _ in found[conv] if e != "D").removeprefix("s")
        assert roles == "ua" * (len(roles) // 2)


def test_odd_rows(spark):
    # Made-up chat turns.
    rows = [(None, None, "user", "Hello.", None), (None, 1, "assistant", "Hi.", None),
            (1, None, None, None, None), (2, 5, "user", "Why?", None), (2, 8, "user", "Why?", None),
            (2, 8, "assistant", "So.", None)]
    found, report = _repaired(spark, rows)
    assert [e for e, _, _ in found[None]] == ["K", "K"] and report[None].cost == 0
    assert [e for e, _, _ in found[1]] == ["D"] and report[1].blank == 1
    assert "".join(e for e, _, _ in found[2]) == "KKD"
    assert (report[2].gaps, report[2].duplicate) == (2, 1)


def test_empty_table(spark):
    edits, report = dialogue_repair.repair_dialogues(spark.createDataFrame([], SCHEMA))
    assert edits.count() == report.count() == 0
