"""Repairs the structure of conversations with as few edits as possible.

A conversation should open with at most one system turn, followed by pairs of a user's and an
assistant's turn. It is read by a generalised LR parser for that grammar. At every turn the parser
may keep it, give it another role, delete it, or insert an empty turn before it, each at a
price, so several parses live side by side. They share a graph-structured stack: parses with
the same symbol on top can go on in the same ways, so only the best of them stays, by cost and
then by the letters of its edits. That leaves at most four tops at any time.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import groupby
from operator import itemgetter
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: What lies on top of the stack after a turn with that initial. An assistant's turn completes a
#: pair, which is reduced at once together with the pairs below it.
EMPTY, SYSTEM, USER, PAIRS = "", "s", "u", "p"
SHIFT = {(EMPTY, "s"): SYSTEM, (EMPTY, "u"): USER, (SYSTEM, "u"): USER, (PAIRS, "u"): USER, (USER, "a"): PAIRS}
NEXT_ROLE = {EMPTY: "user", SYSTEM: "user", PAIRS: "user", USER: "assistant"}
ACCEPTED = (EMPTY, PAIRS)
#: Prices of the edits, and of a truncated turn that isn't deleted.
KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 1, 2, 5, 5
FOLLOWS = {"su", "ua", "au"}
WHITE = " \t\n\v\f\r"
#: Faults of a turn.
NONE, BLANK, REPEATED, CUT = range(4)
#: Letters of edits that are compared at a time.
OPEN_EDITS = 256
OUT_BYTES = 2**22

SCHEMA = (
    "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
    "turns array<struct<role: string, text: string>>"
)
ARROW = pa.schema([
    *[(c, pa.int64()) for c in ("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost")],
    ("audit", pa.string()), ("turns", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))),
])


def _insert(tops: dict[str, tuple[int, str]]) -> None:
    """Add what can be reached by inserting turns: a user's, then an assistant's."""
    for top in (EMPTY, SYSTEM, PAIRS, USER):
        if top in tops:
            cost, audit = tops[top]
            to, new = SHIFT[top, NEXT_ROLE[top][0]], (cost + INSERT, audit + "I")
            tops[to] = min(tops.get(to, new), new)


@lru_cache(maxsize=10_000)
def cheapest_edits(turns: tuple[tuple[str, int], ...]) -> tuple[int, str]:
    """Cost and edits (K, R, D, I in order) that repair turns given as role initial and fault.

    Of equally cheap repairs the one whose letters come first in ASCII order.
    """
    tops, settled = {EMPTY: (0, "")}, []
    for initial, fault in turns:
        _insert(tops)
        after: dict[str, tuple[int, str]] = {}
        for top, (cost, audit) in tops.items():
            moves = [(top, cost + DELETE, "D")]
            if fault not in (BLANK, REPEATED):
                cost += TRUNCATED if fault == CUT else 0
                moves.append((SHIFT.get((top, initial)), cost + KEEP, "K"))
                moves.append((SHIFT[top, NEXT_ROLE[top][0]], cost + REROLE, "R"))
            for to, price, edit in moves:
                if to is not None:
                    new = (price, audit + edit)
                    after[to] = min(after.get(to, new), new)
        # A parse without pairs can only gain by keeping a later system turn, which saves one deletion.
        if PAIRS in after and after.get(EMPTY, after[PAIRS])[0] > after[PAIRS][0] + DELETE:
            del after[EMPTY]
        if PAIRS in after and after.get(SYSTEM, after[PAIRS]) > after[PAIRS]:
            del after[SYSTEM]
        tops = after
        if len(next(iter(tops.values()))[1]) > OPEN_EDITS:
            agreed = commonprefix([audit for _, audit in tops.values()])
            settled.append(agreed)
            tops = {top: (cost, audit[len(agreed) :]) for top, (cost, audit) in tops.items()}
    _insert(tops)
    cost, audit = min(tops[top] for top in ACCEPTED if top in tops)
    return cost, "".join(settled) + audit


def apply_edits(turns: list[tuple[str, str]], audit: str) -> list[dict[str, str]]:
    """The repaired turns. Roles that an edit sets follow from the turn before."""
    rows, out, top = iter(turns), [], EMPTY
    for edit in audit:
        role, text = ("", "") if edit == "I" else next(rows)
        if edit != "D":
            role = role if edit == "K" else NEXT_ROLE[top]
            top = SHIFT[top, role[0]]
            out.append({"role": role, "text": text})
    return out


def repair(conv_id: int, rows: Iterable[tuple[int | None, str, str]]) -> tuple:
    """One row of :data:`SCHEMA` for a conversation's turns (turn, role, text) in order."""
    numbers, turns, faults, seen = set(), [], [], set()
    for number, role, text in rows:
        body = text.rstrip(WHITE)
        if not body:
            fault = BLANK
        elif (role, text) in seen:
            fault = REPEATED
        else:
            fault = NONE if body[-1] in ".!?" else CUT
            seen.add((role, text))
        numbers.add(number)
        turns.append((role, text))
        faults.append(fault)
    numbers.discard(None)
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    initials = [role[:1] for role, _ in turns]
    illegal = sum(a + b not in FOLLOWS for a, b in zip(initials, initials[1:]))
    cost, audit = cheapest_edits(tuple(zip(initials, faults)))
    return conv_id, gaps, *map(faults.count, (BLANK, REPEATED, CUT)), illegal, cost, audit, apply_edits(turns, audit)


def _repair_sorted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
    out, held = [], 0
    for conv_id, group in groupby(rows, itemgetter(0)):
        out.append(repair(conv_id, ((turn, role, text) for _, real, turn, role, text in group if real)))
        held += 100 + sum(100 + len(turn["text"]) for turn in out[-1][-1])
        if held >= OUT_BYTES:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), ARROW.types)], schema=ARROW)
            out, held = [], 0
    if out:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), ARROW.types)], schema=ARROW)


def repair_conversations(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Check and repair every conversation of ``turns`` (conv_id, turn, role, text).

    Turns are ordered by ``turn``, null first, then by role and text; null roles and texts count
    as empty. Each turn's first fault counts: ``blank`` (only white space), ``duplicate`` (role
    and text seen before in the conversation) or ``truncated`` (doesn't end in ``.``, ``!`` or
    ``?``). Blank and duplicate turns are always deleted. ``gaps`` counts missing turn numbers, ``illegal``
    neighbours whose roles don't follow each other. ``cost`` and ``audit`` describe the cheapest
    repair, and ``turns`` holds the repaired conversation, so it has to fit in one row.

    ``conversations`` may name further ids, which come out empty if they have no turns. Rows
    without a conv_id belong to no conversation and are left out.
    """
    rows = turns.select(
        "conv_id", F.lit(True).alias("real"), "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    if conversations is not None:
        named = conversations.select("conv_id", F.lit(False).alias("real")).distinct()
        rows = rows.unionByName(named, allowMissingColumns=True)
    order = ["conv_id", "turn", "role", "text"]
    return rows.where("conv_id is not null").repartition("conv_id").sortWithinPartitions(*order).mapInArrow(_repair_sorted, SCHEMA)
