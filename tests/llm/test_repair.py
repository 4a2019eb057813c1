"""Repair of conversations against trying every edit."""

import itertools
import random
import re

import pytest

from paystar.llm import repair
from paystar.llm.repair import Turn, edits, repair_conversations

SOUND = re.compile(r"(s?(ua)+)?")
LEGAL = ("su", "ua", "au")


def every_repair(turns):
    """The lowest cost with its least audit, over all edits with up to one turn inserted in each gap."""
    gaps = ["", "u", "a"]
    choices = []
    for turn in turns:
        own = [("D", "", 4)]
        if turn.fault not in ("blank", "duplicate"):
            extra = 3 if turn.fault else 0
            own += [("K", turn.role[:1] or "?", extra), ("R", "u", 3 + extra), ("R", "a", 3 + extra)]
        choices.append([(action + "I" * len(gap), roles + gap, cost + 3 * len(gap)) for action, roles, cost in own for gap in gaps])
    starts = [("I" * len(gap), gap, 3 * len(gap)) for gap in gaps]
    found = (tuple(map("".join, zip(*((a, r) for a, r, _ in path)))) + (sum(c for *_, c in path),) for path in itertools.product(starts, *choices))
    return min((cost, audit) for audit, roles, cost in found if SOUND.fullmatch(roles))


@pytest.mark.parametrize("settle_every", [1, 2, 256])
def test_cheapest_edits(monkeypatch, settle_every):
    monkeypatch.setattr(repair, "SETTLE_EVERY", settle_every)
    draw = random.Random(6)
    for _ in range(60):
        turns = [Turn(i, draw.choice(["user", "assistant", "system", " ", "tool"]), f"text {i}.", draw.choice([None, None, "blank", "duplicate", "truncated"]))
                 for i in range(draw.randrange(4))]
        found = [*edits(turns)]
        cost, audit = sum(e[6] for e in found), "".join(e[2] for e in found)
        assert (cost, audit) == every_repair(turns), turns
        assert SOUND.fullmatch("".join(e[7][0] for e in found if e[7] is not None))
        assert [e[8] for e in found if e[2] in "KR"] == [t.text for t, a in zip(turns, audit.replace("I", "")) if a != "D"]


def test_long_conversation_leaves_early():
    # An endless invented conversation: edits come out while turns still come in.
    endless = (Turn(i, "user" if i % 2 == 0 else "assistant", "x.", "blank" if i % 50 == 7 else None) for i in itertools.count())
    assert [e[0] for e in itertools.islice(edits(endless), 5_000)] == [*range(1, 5_001)]


def test_faults_gaps_and_odd_rows(spark):
    # Invented turns: conversation 1 lacks numbers, repeats a turn, and has null roles and texts.
    rows = [(1, 5, "assistant", "Cut off", 0), (1, None, "system", "Be kind.", 0), (1, 2, "user", "Hello?\n", 0), (1, 2, "user", "Hello?\n", 0),
            (1, 9, None, "Who?", 0), (1, 9, "user", None, 0), (2, 0, "user", "\x1c", 0)]
    frame = spark.createDataFrame(rows, "conv_id string, turn int, role string, text string, position int")
    found = repair_conversations(frame).orderBy("conv_id", "position").collect()
    assert [(e.conv_id, e.turn, e.action, e.fault, e.misplaced, e.missing, e.cost, e.role, e.text) for e in found] == [
        ("1", None, "K", None, False, 0, 0, "system", "Be kind."), ("1", 2, "K", None, False, 0, 0, "user", "Hello?\n"),
        ("1", 2, "D", "duplicate", True, 0, 4, None, None), ("1", 5, "D", "truncated", False, 2, 4, None, None),
        ("1", 9, "R", None, True, 3, 3, "assistant", "Who?"), ("1", 9, "D", "blank", True, 0, 4, None, None),
        ("2", 0, "D", "truncated", False, 0, 4, None, None)]
    assert repair_conversations(frame.limit(0)).collect() == []
