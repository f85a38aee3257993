"""Conversation repair against trying every state turn by turn; all turns are made up for these tests."""

import random

import pytest

from rawlake.llm import conversations
from rawlake.llm.conversations import Turn, cheapest_repair


def least_repair(turns):
    """The least (cost, audit), by what the grammar allows next: system, a required user, assistant, or user or end."""
    best = {"start": (0, ""), "user": (10, "II"), "assistant": (5, "I"), "more": (0, "")}
    for turn in reversed(turns):
        now = {}
        for _ in range(4):  # insertions lead from state to state
            for state in best:
                role, then = ("a", "more") if state == "assistant" else ("u", "assistant")
                options = [(2, "D", best[state])]
                if then in now:
                    options.append((5, "I", now[then]))
                if not turn.must_go:
                    options.append((5 * turn.truncated + (turn.initial != role), "K" if turn.initial == role else "R", best[then]))
                    if state == "start" and turn.initial == "s":
                        options.append((5 * turn.truncated, "K", best["user"]))
                now[state] = min((cost + behind, edit + audit) for cost, edit, (behind, audit) in options)
        best = now
    return best["start"]


@pytest.mark.parametrize("roles", ["ua", "uas", "uuua", "aaas", "suax"])
def test_repairs_are_the_cheapest_and_least(roles):
    chance = random.Random(roles)
    for case in range(600):
        turns = []
        for place in range(chance.randint(1, 150 if case % 60 == 0 else 8)):
            initial = "ua"[place % 2] if case % 2 and chance.random() < 0.9 else chance.choice(roles)
            must_go = chance.random() < 0.2
            turns.append(Turn(initial, must_go, not must_go and chance.random() < 0.2))
        assert cheapest_repair(turns) == least_repair(turns)


def test_repaired_conversations(spark):
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Hi!"), (1, 5, "user", "And now?"),
        (1, 6, "assistant", "Nothing.\n"),
        (2, 0, "user", "One."), (2, 1, "user", "Two."), (2, 1, "user", "Two."), (2, 2, None, " \n"),
        (3, None, "tool", "No number."), (3, 4, "assistant", "Cut"), (3, 5, "assistant", "Whole."),
        (None, 0, "user", None)]
    frame = spark.createDataFrame([(*row, "x") for row in rows], "conv_id long, turn long, role string, text string, audit string")
    found = {row["conv_id"]: row for row in conversations.repair_conversations(frame.repartition(4)).collect()}
    names = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")
    assert {key: tuple(row[name] for name in names) for key, row in found.items()} == {
        1: (2, 0, 0, 0, 0, 0, "KKKKK"), 2: (0, 1, 1, 0, 3, 5, "KRDD"), 3: (0, 0, 0, 1, 2, 3, "RDK"),
        None: (0, 1, 0, 0, 0, 2, "D")}
    assert [tuple(turn) for turn in found[2]["turns"]] == [("user", "One."), ("assistant", "Two.")]
    assert [tuple(turn) for turn in found[3]["turns"]] == [("user", "No number."), ("assistant", "Whole.")]
    assert found[None]["turns"] == []
    assert conversations.repair_conversations(frame.where("false")).count() == 0


def test_inserted_turns_are_empty():
    assert conversations.repaired_turns([("system", "a"), ("user", "b")], "KKI") == [
        ("system", "a"), ("user", "b"), ("assistant", "")]


def test_a_long_conversation_is_aligned_in_time():
    chance = random.Random(9)
    turns = [Turn(chance.choice("ua"), False, chance.random() < 0.1) for _ in range(5000)]
    assert cheapest_repair(turns) == least_repair(turns)
