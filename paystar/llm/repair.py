"""Repair of conversations whose turns were lost, emptied, cut short, repeated or given to the wrong role.

A sound conversation is an optional system turn and then pairs of a user's and
an assistant's turn.  The cheapest edits that make one are found by a
generalised LR parse: instead of failing at a turn that doesn't fit, the parser
follows every edit at once.  Its stacks share their history, and where two of
them end in the same state only the better one goes on: that with the lower
cost, or of equal ones that with the smaller audit.
"""

from __future__ import annotations

import os
from collections import deque
from collections.abc import Iterable, Iterator
from itertools import batched, chain, groupby
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# The parser's states, named by the turn before them, with the turn that may follow.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = {START: "user", SYSTEM: "user", USER: "assistant", ASSISTANT: "user"}
ENDS = [START, ASSISTANT]
COSTS = {"rerole": 3, "delete": 4, "insert": 3, "truncated": 3}
# Turns after which edits that all stacks agree on are written out.
SETTLE_EVERY = 256
EDITS = [("position", pa.int64()), ("turn", pa.int64()), ("action", pa.string()), ("fault", pa.string()), ("misplaced", pa.bool_()),
         ("missing", pa.int64()), ("cost", pa.int64()), ("role", pa.string()), ("text", pa.string())]
SQL_TYPES = {pa.int64(): "bigint", pa.string(): "string", pa.bool_(): "boolean"}
BATCH_ROWS = 2_000


class Turn(NamedTuple):
    turn: int | None
    role: str
    text: str
    fault: str | None


def _after(state: int, role: str) -> int | None:
    """The state after a turn of ``role``, known by its initial, or None if it doesn't fit."""
    if role[:1] == "s" and state == START:
        return SYSTEM
    return (USER if NEXT[state] == "user" else ASSISTANT) if role[:1] == NEXT[state][0] else None


class Stacks:
    """The stacks of a parse: for each state on top the lowest cost and its audit, the initials of the edits."""

    def __init__(self):
        self.tops: dict[int, tuple[int, str]] = {}
        self._push({START: (0, "")})

    def _push(self, tops: dict[int, tuple[int, str]]) -> None:
        """Takes over the new tops and those that inserted turns lead to."""
        self.tops = tops
        waiting = deque(tops)
        while waiting:
            state = waiting.popleft()
            cost, audit = tops[state]
            to, found = _after(state, NEXT[state]), (cost + COSTS["insert"], audit + "I")
            if to not in tops or found < tops[to]:
                tops[to] = found
                waiting.append(to)

    def read(self, turn: Turn) -> None:
        """Follows every edit of a turn from every top."""
        found: dict[int, tuple[int, str]] = {}

        def reach(state: int | None, cost: int, audit: str) -> None:
            if state is not None and (state not in found or (cost, audit) < found[state]):
                found[state] = cost, audit

        for state, (cost, audit) in self.tops.items():
            reach(state, cost + COSTS["delete"], audit + "D")
            if turn.fault not in ("blank", "duplicate"):
                cost += COSTS["truncated"] if turn.fault else 0
                reach(_after(state, turn.role), cost, audit + "K")
                reach(_after(state, NEXT[state]), cost + COSTS["rerole"], audit + "R")
        self._push(found)
        # Whatever follows these states also fits after an assistant's turn, at worst with a system turn deleted.
        best = self.tops.get(ASSISTANT)
        if best and self.tops.get(SYSTEM, best) > best:
            del self.tops[SYSTEM]
        if best and START in self.tops and self.tops[START][0] > best[0] + COSTS["delete"]:
            del self.tops[START]

    def settle(self, at_end: bool = False) -> str:
        """Edits that every stack begins with, or at the end all edits of the best one; they are taken off the audits."""
        if at_end:
            return min(self.tops[state] for state in ENDS if state in self.tops)[1]
        shared = os.path.commonprefix([audit for _, audit in self.tops.values()])
        self.tops = {state: (cost, audit[len(shared):]) for state, (cost, audit) in self.tops.items()}
        return shared


def edits(turns: Iterable[Turn]) -> Iterator[tuple]:
    """The cheapest edits of a conversation in order, as rows of ``EDITS``."""
    stacks, waiting, state, position, before = Stacks(), deque(), START, 0, None

    def applied(audit: str) -> Iterator[tuple]:
        nonlocal state, position, before
        for action in audit:
            position += 1
            if action == "I":
                role = NEXT[state]
                yield position, None, action, None, False, 0, COSTS["insert"], role, ""
            else:
                turn = waiting.popleft()
                misplaced = before is not None and before.role[:1] + turn.role[:1] not in ("su", "ua", "au")
                missing = turn.turn - before.turn - 1 if before is not None and None not in (before.turn, turn.turn) else 0
                role = {"K": turn.role, "R": NEXT[state], "D": None}[action]
                cost = {"K": 0, "R": COSTS["rerole"], "D": COSTS["delete"]}[action] + (COSTS["truncated"] if turn.fault == "truncated" and role is not None else 0)
                yield position, turn.turn, action, turn.fault, misplaced, max(missing, 0), cost, role, None if role is None else turn.text
                before = turn
            state = state if role is None else _after(state, role)

    for number, turn in enumerate(turns, 1):
        waiting.append(turn)
        stacks.read(turn)
        if number % SETTLE_EVERY == 0:
            yield from applied(stacks.settle())
    yield from applied(stacks.settle(at_end=True))


def repair_conversations(conversations: DataFrame) -> DataFrame:
    """The cheapest edits that make every conversation sound, one row each.

    ``conversations`` has conv_id, turn, role and text; turns are taken in
    order, missing numbers first, then by role and text.  A null role or text
    counts as empty.  Roles are known by their initial.

    A turn is blank, a duplicate of an earlier one, or truncated if it doesn't
    end in ``.``, ``!`` or ``?``; the first fault counts.  Blank and duplicate
    turns must go.

    Columns: conv_id, position (of the edit), turn, action (K keep, R rerole, D
    delete, I insert), fault, misplaced (whether the turn's role can't follow
    that of the turn before it), missing (numbers skipped before the turn),
    cost, and the repaired role and text, both null where the turn is deleted.

    Turns pass a task in order and leave it once all stacks agree on their
    edits, so a very long conversation isn't held in memory as a whole as long
    as its roles are sound now and then.
    """
    rows = conversations.select("conv_id", F.col("turn").cast("bigint").alias("turn"), *(F.coalesce(c, F.lit("")).alias(c) for c in ["role", "text"]))
    copies = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    fault = (F.when(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), "blank").when(F.col("copy") > 1, "duplicate")
             .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), "truncated"))
    ordered = (rows.withColumn("copy", F.row_number().over(copies)).withColumn("fault", fault)
               .repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text", "copy").drop("copy"))
    id_type = conversations.schema["conv_id"].dataType.simpleString()

    def repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is not None:
            turns = chain.from_iterable(zip(*(column.to_pylist() for column in batch.columns)) for batch in chain([first], batches))
            found = ((key, *edit) for key, own in groupby(turns, key=itemgetter(0)) for edit in edits(Turn(*turn[1:]) for turn in own))
            schema = pa.schema([("conv_id", first.schema.field("conv_id").type), *EDITS])
            for rows in batched(found, BATCH_ROWS):
                yield pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in zip(zip(*rows), schema)], schema=schema)

    return ordered.mapInArrow(repaired, f"conv_id {id_type}, " + ", ".join(f"{name} {SQL_TYPES[type_]}" for name, type_ in EDITS))
