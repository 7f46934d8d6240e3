"""Conversation repair against a search through all edits, on turns made up for the tests."""

from __future__ import annotations

import heapq
from itertools import product

import pytest

from basketflow.llm.conversation_repair import cheapest_repair, repair_conversations


def first_cheapest(turns: str) -> tuple[int, str]:
    """Cost and edits of the first sound repair in order of cost, then of the edits' letters."""
    open_edits = [(0, "", 0, "")]
    while True:
        cost, edits, place, roles = heapq.heappop(open_edits)
        body = roles.removeprefix("s")
        if place == len(turns) and (not roles or body and body == "ua" * (len(body) // 2)):
            return cost, edits
        following = "a" if roles.endswith("u") else "u"
        heapq.heappush(open_edits, (cost + 2, edits + "I", place, roles + following))
        if place < len(turns):
            turn = turns[place]
            heapq.heappush(open_edits, (cost + 3, edits + "D", place + 1, roles))
            if turn != "x":
                cut_off = turn.isupper()
                if turn.lower() == following or turn.lower() == "s" and not roles:
                    heapq.heappush(open_edits, (cost + cut_off, edits + "K", place + 1, roles + turn.lower()))
                heapq.heappush(open_edits, (cost + 2 + cut_off, edits + "R", place + 1, roles + following))


def test_repairs_are_the_first_of_the_cheapest():
    for length in range(5):
        for turns in map("".join, product("xsuaoUA", repeat=length)):
            assert cheapest_repair(turns)[:2] == first_cheapest(turns), turns


def test_long_conversations_take_few_steps():
    cost, edits, places, roles = cheapest_repair("s" + "ua" * 20_000 + "xu")
    assert (cost, edits) == (5, "K" + "K" * 40_000 + "DKI")
    assert places[-2:] == (40_002, None) and roles[-2:] == (None, "assistant")


# Invented chat turns with faults put in on purpose.
@pytest.fixture()
def turns(spark):
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Hello!"),
        (2, 3, "user", "Why?"), (2, 5, "user", "Why?"), (2, 6, "assistant", "Because of"), (2, 9, "assistant", " \t"),
        (3, None, None, None), (3, 4, "tool", "Done. \n"),
        (None, 1, "user", "Anyone?"),
    ]
    return spark.createDataFrame([(*r, "x", 0) for r in rows],
                                 "conv_id long, turn int, role string, text string, fault string, cost int").repartition(3)


def test_repaired_turns(turns):
    found = {r.conv_id: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.edits, [tuple(t) for t in r.turns])
             for r in repair_conversations(turns).collect()}
    assert found == {
        1: (0, 0, 0, 0, 0, 0, "KKK", [("system", "Be kind."), ("user", "Hello?"), ("assistant", "Hello!")]),
        2: (3, 1, 1, 1, 2, 7, "KDKD", [("user", "Why?"), ("assistant", "Because of")]),
        3: (0, 1, 0, 0, 1, 6, "DD", []),
        None: (0, 0, 0, 0, 0, 2, "KI", [("user", "Anyone?"), ("assistant", "")]),
    }


def test_repeated_rows_and_empty_tables(turns):
    twice = repair_conversations(turns.union(turns)).where("conv_id = 1").first()
    assert (twice.duplicate, twice.cost, twice.edits) == (3, 9, "KDKDKD")
    assert repair_conversations(turns.where("false")).collect() == []
