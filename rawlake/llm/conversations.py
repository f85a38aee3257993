"""Repair the order of turns in conversations with the fewest changes.

A conversation should be an optional system turn and then one or more pairs of
a user's and an assistant's turn. The turns are aligned with that target: each
is kept, given another role or deleted, and missing turns are inserted. The
targets of all lengths are beginnings of one long alternating string, so one
table of costs aligns the turns with every feasible length at once. A repair
that keeps all turns bounds how far the best one can stray from the diagonal,
and only that band of the table is filled.

Long conversations are aligned in blocks, from the last to the first. All that
an earlier block needs of a later one is its cost after each kind of beginning.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import chain, groupby
from math import inf
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rawlake.llm.batches import chunks, rows

SPACES = " \t\n\v\f\r"
SENTENCE_ENDS = (".", "!", "?")
ROLES = ("user", "assistant")
LEGAL_PAIRS = ("su", "ua", "au")

REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
BLOCK_TURNS = 64
CONVERSATIONS_PER_BATCH = 500
# Costs behind the last turn by what the target has so far: nothing, an open pair, whole pairs.
AT_THE_END = (inf, inf, 0)


class Turn(NamedTuple):
    """What counts of a turn in an alignment."""

    initial: str
    must_go: bool
    truncated: bool


def _beginning(place: int) -> int:
    """Which kind of beginning the first ``place`` roles of the target are, as in AT_THE_END."""
    return place and 2 - place % 2


def _keeping(turn: Turn, place: int) -> int:
    return (turn.initial != "ua"[place % 2]) * REROLE + turn.truncated * TRUNCATED


def _costs(turns: list[Turn], after: tuple, last: bool) -> list[list[float]]:
    """costs[i][j]: the cheapest repair from turn i on, if the target has j roles before it."""
    kept = [not turn.must_go for turn in turns]
    truncated = sum(turn.truncated for turn in turns)
    wrong = sum(turn.initial != "ua"[place % 2] for place, turn in enumerate(turns))
    # What keeping all turns costs above deleting the truncated ones, with room for a shift at either end.
    incumbent = min(wrong, len(turns) - wrong) + (TRUNCATED - DELETE) * truncated + 4 * INSERT
    inserted, deleted = incumbent // INSERT, incumbent // DELETE + truncated
    system = max((place + 1 for place, turn in enumerate(turns) if turn.initial == "s"), default=0)
    width = sum(kept) + inserted + 4

    ending = [after[_beginning(place)] for place in range(width)] + [inf]
    if last:
        for place in reversed(range(width)):
            ending[place] = min(ending[place], INSERT + ending[place + 1])
    costs = [ending]
    diagonal = sum(kept)
    behind = sum(kept[system:])
    for number in reversed(range(len(turns))):
        turn, below, row = turns[number], costs[-1], [inf] * (width + 1)
        diagonal -= kept[number]
        behind -= kept[number]
        # A target may also begin behind a system turn, in its first column.
        for place in range(min(width, diagonal + inserted + 3) - 1, max(0, behind - deleted) - 1, -1):
            best = min(DELETE + below[place], INSERT + row[place + 1])
            row[place] = best if turn.must_go else min(best, _keeping(turn, place) + below[place + 1])
        costs.append(row)
    return costs[::-1]


def _edits(turns: list[Turn], costs: list[list[float]], place: int, last: bool) -> tuple[str, int]:
    """The cheapest edits' initials, the least in ASCII order, and the target's length behind them."""
    edits, number = [], 0
    while number < len(turns) or last and costs[number][place]:
        cost = costs[number][place]
        if number < len(turns) and cost == DELETE + costs[number + 1][place]:
            edits.append("D")
            number += 1
        elif cost == INSERT + costs[number][place + 1]:
            edits.append("I")
            place += 1
        else:
            edits.append("K" if turns[number].initial == "ua"[place % 2] else "R")
            number += 1
            place += 1
    return "".join(edits), place


def cheapest_repair(turns: list[Turn]) -> tuple[int, str]:
    """Cost and initials (Keep, Rerole, Delete, Insert) of the cheapest repair; of several, the ASCII-least."""
    blocks = range(0, len(turns), BLOCK_TURNS)
    after, last = {}, blocks[-1]
    opening = [inf] * (len(turns) + 1)  # the cost from a turn on, if the first pair begins there
    behind = AT_THE_END
    for start in reversed(blocks):
        after[start] = behind
        costs = _costs(turns[start:start + BLOCK_TURNS], behind, start == last)
        opening[start:start + len(costs)] = [row[0] for row in costs]
        behind = tuple(costs[0][:3])

    def edits_from(start: int) -> str:
        found, place = [], 0
        while True:
            block = min(start - start % BLOCK_TURNS, last)
            part = turns[start:block + BLOCK_TURNS]
            edits, place = _edits(part, _costs(part, after[block], block == last), place, block == last)
            found.append(edits)
            if block == last:
                return "".join(found)
            start, place = block + BLOCK_TURNS, _beginning(place)

    # A system turn can only be kept, and only behind deleted turns.
    kept = [(DELETE * place + TRUNCATED * turn.truncated + opening[place + 1], -place) for place, turn in enumerate(turns)
            if turn.initial == "s" and not turn.must_go]
    system, place = min(kept, default=(inf, 0))
    cost = min(DELETE * len(turns), opening[0], system)
    audits = []
    if cost == DELETE * len(turns):
        audits.append("D" * len(turns))
    if cost == opening[0]:
        audits.append(edits_from(0))
    if cost == system:
        audits.append("D" * -place + "K" + edits_from(1 - place))
    return cost, min(audits)


def repaired_turns(turns: list[tuple[str, str]], audit: str) -> list[tuple[str, str]]:
    """(role, text) of each turn after the edits of ``audit``."""
    out, left = [], iter(turns)
    for edit in audit:
        role, text = (None, "") if edit == "I" else next(left)
        if edit != "D":
            place = len(out) - bool(out and out[0][0][0] == "s")
            out.append((role if edit == "K" else ROLES[place % 2], text))
    return out


def examined(turns: list[tuple[str | None, str | None]]) -> dict:
    """Counts of a conversation's faults, and its repair."""
    counts, seen, found = dict.fromkeys(("blank", "duplicate", "truncated"), 0), set(), []
    for role, text in turns:
        shown = (text or "").rstrip(SPACES)
        fault = ("blank" if not shown else "duplicate" if (role, text) in seen else
                 "truncated" if not shown.endswith(SENTENCE_ENDS) else None)
        seen.add((role, text))
        if fault:
            counts[fault] += 1
        found.append(Turn((role or "")[:1], fault in ("blank", "duplicate"), fault == "truncated"))
    cost, audit = cheapest_repair(found)
    illegal = sum(one.initial + other.initial not in LEGAL_PAIRS for one, other in zip(found, found[1:]))
    return {**counts, "illegal": illegal, "cost": cost, "audit": audit,
            "turns": [{"role": role, "text": text} for role, text in repaired_turns(turns, audit)]}


def repair_conversations(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                         text_col: str = "text") -> DataFrame:
    """One row per conversation of ``turns``: its faults and its cheapest repair.

    Columns: the id column, gaps (turn numbers missing between the smallest and
    the largest), blank, duplicate, truncated (turns by their first fault:
    nothing but white space, role and text of an earlier turn, no full stop,
    question or exclamation mark at the end), illegal (neighbours whose roles
    can't follow each other), cost, audit (the edits' initials: Keep, Rerole,
    Delete, Insert) and turns (the repaired role and text of each).

    Blank and duplicate turns are always deleted. A conversation for which
    nothing else is cheaper ends up empty. Turns are taken by number, those
    without one first; equal numbers by role and then text. A null text is
    blank, and a turn without a role needs one. Rows without an id are one
    conversation. An empty table gives no rows; other columns are ignored.
    """
    source = turns.select(F.col(id_col).alias("id"), F.col(turn_col).cast("long").alias("turn"),
                          F.col(role_col).alias("role"), F.col(text_col).alias("text"))
    repaired = T.StructType([T.StructField("role", T.StringType()), T.StructField("text", T.StringType())])
    counts = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    schema = T.StructType([source.schema["id"], *(T.StructField(name, T.LongType()) for name in counts),
                           T.StructField("audit", T.StringType()), T.StructField("turns", T.ArrayType(repaired))])

    def repair(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = {"turns": pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))}
        batches = iter(batches)
        first = next(batches, None)
        if first is None:
            return
        types["id"] = first.schema.field("id").type

        def conversations() -> Iterator[dict]:
            everything = (row for batch in chain([first], batches) for row in rows(batch, "id", "turn", "role", "text"))
            for key, group in groupby(everything, itemgetter(0)):
                group = list(group)
                numbers = {turn for _, turn, _, _ in group if turn is not None}
                gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
                yield {"id": key, "gaps": gaps, **examined([(role, text) for _, _, role, text in group])}

        for part in chunks(conversations(), CONVERSATIONS_PER_BATCH):
            yield pa.RecordBatch.from_arrays(
                [pa.array([row[name] for row in part], types.get(name)) for name in schema.names], schema.names)

    # Nulls first, in every column.
    return (source.repartition("id").sortWithinPartitions("id", "turn", "role", "text")
            .mapInArrow(repair, schema).withColumnRenamed("id", id_col))
