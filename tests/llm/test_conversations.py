"""Cheapest repairs against a plain recursion over all edits. All turns are made up for the tests."""

import itertools
import math
import random
from functools import lru_cache

import pytest

from tally.llm import conversations as c

SCHEMA = "conv_id bigint, turn bigint, role string, text string, row bigint, digest string"


def _best(roles, faults):
    due = {"-": "u", "s": "u", "u": "a", "a": "u"}

    @lru_cache(None)
    def best(at, state, put_in=0):
        ways = [(0, "")] if at == len(roles) and state in "-a" else [(math.inf, "")]

        def edit(cost, letter, rest):
            ways.append((cost + rest[0], letter + rest[1]))

        if put_in < 2:
            edit(5, "I", best(at, due[state], put_in + 1))
        if at < len(roles):
            edit(2, "D", best(at + 1, state))
            if faults[at] not in "bd":
                extra = 5 * (faults[at] == "t")
                edit(1 + extra, "R", best(at + 1, due[state]))
                if roles[at] == due[state] or (state == "-" and roles[at] == "s"):
                    edit(extra, "K", best(at + 1, roles[at]))
        return min(ways)

    return best(0, "-")


def _random_conversations(count, longest):
    random.seed(count)
    for _ in range(count):
        size = random.randint(0, longest)
        yield ("".join(random.choices("sua ", [1, 4, 4, 1], k=size)),
               "".join(random.choices("-bdt", [6, 1, 1, 2], k=size)))


def test_cheapest_edits_of_all_short_conversations():
    for size in range(4):
        for roles in itertools.product("sua ", repeat=size):
            for faults in itertools.product("-bt", repeat=size):
                assert c.cheapest_edits(roles, faults, c.NOTHING, c.COMPLETE, True) == _best(roles, faults)


@pytest.mark.parametrize("length", [1, 2, 3, 7, 50])
def test_sections_give_the_edits_of_the_whole(length):
    for roles, faults in _random_conversations(300, 12):
        starts = range(0, max(1, len(roles)), length)
        sections = [c.routes(roles[i:i + length], faults[i:i + length], i == 0, i + length >= len(roles))
                    for i in starts]
        assert c.join_routes(sections) == _best(roles, faults), (roles, faults)


def _turns(*turns, conversation=1):
    return [(conversation, number, role, text, i, "x") for i, (number, role, text) in enumerate(turns)]


def _repaired(spark, rows, section=c.SECTION):
    turns = spark.createDataFrame(rows, SCHEMA)
    audits = c.audit(turns, section)
    return ({r.conv_id: tuple(r)[1:] for r in audits.collect()},
            [tuple(r) for r in c.repair(turns, audits).collect()])


@pytest.mark.parametrize("section", [1, 2, 100])
def test_faults_and_repairs(spark, section):
    audits, repaired = _repaired(spark, [
        *_turns((0, "user", "Hi."), (0, "user", "Hi."), (3, "user", "Well?"), (4, "assistant", " \t")),
        *_turns((None, "system", "Rules."), (1, "user", "And so"), (2, None, "Yes! "), conversation=None),
        *_turns((0, "user", ""), (1, "assistant", None), conversation=3),
    ], section)
    assert audits == {
        1: (2, 1, 1, 0, 2, 5, "KDRD"), None: (0, 0, 0, 1, 1, 4, "RDR"), 3: (0, 2, 0, 0, 0, 4, "DD")}
    assert sorted(repaired, key=str) == sorted([
        (1, 0, "user", "Hi."), (1, 3, "assistant", "Well?"), (None, None, "user", "Rules."),
        (None, 2, "assistant", "Yes! ")], key=str)


def test_empty_turns_are_put_in():
    rows = [(7, None, None, None, "IIKKI"), (7, 1, "user", "A.", None), (7, 2, "assistant", "B.", None),
            (8, None, None, None, "")]
    turns = [(role, text) for _, _, role, text in c._repaired(rows)]
    assert turns == [("user", ""), ("assistant", ""), ("user", "A."), ("assistant", "B."), ("user", "")]


def test_a_long_conversation(spark):
    turns = [(i, "user" if i % 2 == 0 else "assistant", f"{i}.") for i in range(3001)]
    audits, repaired = _repaired(spark, _turns(*turns))
    assert audits[1][:6] == (0, 0, 0, 0, 0, 2)
    assert audits[1][6].count("D") == 1 and len(repaired) == 3000


def test_no_conversations(spark):
    assert _repaired(spark, []) == ({}, [])
