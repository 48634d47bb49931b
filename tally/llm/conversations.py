"""Repair the structure of conversations with as few edits as possible.

A sound conversation may open with a system turn; then user and assistant turns alternate, the user
first and the assistant last. Turns without text and repeated ones must go. The others can be kept,
given the role that is due, or deleted, and empty turns can be put in anywhere.

Every turn that has been dealt with and every role that may have come last make a node of a lattice,
and every edit an edge. Two searches, from the start and from the end, always advance at their
cheaper side. They stop once no path can be as cheap as the best one found where they met; of all
cheapest paths, the one whose edits read first in the alphabet is taken.

Long conversations are cut into sections. Each is searched for all roles before and after it, and
the sections' answers are then put together.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache
from itertools import batched, chain
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.llm.batches import map_columns
from tally.llm.components import stored
from tally.llm.positions import in_order
from tally.session import ship_package

#: Turns of a conversation that are searched at once.
SECTION = 500
#: Repaired turns that a task hands on at once.
ROWS_AT_ONCE = 1000
#: White space that makes no text.
BLANKS = " \t\n\x0b\x0c\r"

#: What may have come last: nothing, or a turn of the system, the user or the assistant.
NOTHING, SYSTEM, USER, ASSISTANT = STATES = "-sua"
#: The role that is due next, and the turns that may follow as they are.
DUE = {NOTHING: "user", SYSTEM: "user", USER: "assistant", ASSISTANT: "user"}
SOUND = {SYSTEM + USER, USER + ASSISTANT, ASSISTANT + USER}
FIRST = {SYSTEM, USER}
#: After these a conversation may end.
COMPLETE = (NOTHING, ASSISTANT)

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COST = {KEEP: 0, REROLE: 1, DELETE: 2, INSERT: 5}
#: What a truncated turn costs unless it is deleted.
TRUNCATED_COST = 5

FINE, BLANK, DUPLICATE, TRUNCATED = "-bdt"

Edge = tuple[str, str, int, str]


def _follows(state: str, role: str) -> bool:
    return role in FIRST if state == NOTHING else state + role in SOUND


@lru_cache(maxsize=None)
def _edits(role: str, fault: str) -> list[Edge]:
    """(state before, state after, cost, edit) of everything that can be done with a turn."""
    edges = [(state, state, COST[DELETE], DELETE) for state in STATES]
    if fault in (BLANK, DUPLICATE):
        return edges
    extra = TRUNCATED_COST if fault == TRUNCATED else 0
    for state in STATES:
        edges.append((state, DUE[state][0], COST[REROLE] + extra, REROLE))
        if _follows(state, role):
            edges.append((state, role, COST[KEEP] + extra, KEEP))
    return edges


_INSERTS: list[Edge] = [(state, DUE[state][0], COST[INSERT], INSERT) for state in STATES]


class _Search:
    """One of the two searches: nodes are taken in the order of their cost, then of the turns behind
    them, so that all ways to a node are known when it is taken."""

    def __init__(self, nodes: list[tuple[int, str]]) -> None:
        self.waiting = [(0, 0, "", node) for node in nodes]
        self.settled: dict[tuple[int, str], tuple[int, str]] = {}

    def least(self) -> int:
        """The cost of the next node; 0 if there is none, as then all distances are known."""
        while self.waiting and self.waiting[0][3] in self.settled:
            heapq.heappop(self.waiting)
        return self.waiting[0][0] if self.waiting else 0


def cheapest_edits(roles: str, faults: str, before: str, after: Sequence[str],
                   last: bool) -> tuple[int, str] | None:
    """Cost and edits that lead from the state ``before`` these turns to one of the states ``after``
    them, None if there is no way. Turns are put in behind the ``last`` ones only."""
    size = len(roles)
    rows = [_edits(role, fault) for role, fault in zip(roles, faults, strict=True)]
    forward, backward = _Search([(0, before)]), _Search([(size, state) for state in after])
    best: tuple[float, str] = (float("inf"), "")

    def steps(node: tuple[int, str], ahead: bool) -> Iterator[tuple[tuple[int, str], int, str]]:
        at, state = node
        near, far = (0, 1) if ahead else (1, 0)
        if at < size or last:
            for edge in _INSERTS:
                if edge[near] == state:
                    yield (at, edge[far]), edge[2], edge[3]
        if 0 <= (row := at if ahead else at - 1) < size:
            for edge in rows[row]:
                if edge[near] == state:
                    yield (at + 1 if ahead else at - 1, edge[far]), edge[2], edge[3]

    while forward.least() + backward.least() <= best[0] and (forward.waiting or backward.waiting):
        ahead = bool(forward.waiting) and (
            not backward.waiting or forward.waiting[0][:2] <= backward.waiting[0][:2])
        own, other = (forward, backward) if ahead else (backward, forward)
        cost, turns, edits, node = heapq.heappop(own.waiting)
        own.settled[node] = cost, edits
        if node in other.settled:
            rest, found = other.settled[node]
            best = min(best, (cost + rest, edits + found if ahead else found + edits))
        for there, more, edit in steps(node, ahead):
            way = edits + edit if ahead else edit + edits
            if there not in own.settled:
                heapq.heappush(own.waiting, (cost + more, turns + (there[0] != node[0]), way, there))
            if there in other.settled:
                rest, found = other.settled[there]
                best = min(best, (cost + more + rest, way + found if ahead else found + way))
    return None if best[0] == float("inf") else (int(best[0]), best[1])


class Route(NamedTuple):
    """The best edits of a section between two states; an empty ``after`` ends the conversation."""

    before: str
    after: str
    cost: int
    edits: str


@lru_cache(maxsize=10_000)
def routes(roles: str, faults: str, first: bool, last: bool) -> list[Route]:
    """The best edits of a section for all states before and after it."""
    found = []
    for before in NOTHING if first else STATES:
        for after in [""] if last else STATES:
            best = cheapest_edits(roles, faults, before, after or COMPLETE, last)
            if best:
                found.append(Route(before, after, *best))
    return found


def join_routes(sections: Sequence[Sequence[Route]]) -> tuple[int, str]:
    """Cost and edits of a whole conversation.

    Edits decide the role that comes last, so the routes of one section that start alike have
    different edits, none the beginning of another, and comparing these settles every tie.
    """
    behind = {"": 0}
    chosen: list[dict[str, Route]] = []
    for section in reversed(sections):
        best: dict[str, tuple[int, str, Route]] = {}
        for route in map(Route._make, section):
            if route.after in behind:
                way = route.cost + behind[route.after], route.edits, route
                best[route.before] = min(best.get(route.before, way), way)
        behind = {before: way[0] for before, way in best.items()}
        chosen.append({before: way[2] for before, way in best.items()})
    state, edits = NOTHING, []
    for section in reversed(chosen):
        edits.append(section[state].edits)
        state = section[state].after
    return behind[NOTHING], "".join(edits)


def _described(turns: DataFrame) -> DataFrame:
    """Each turn's place in its conversation, the initial of its role and its first fault."""
    text = F.rtrim(F.coalesce("text", F.lit("")), F.lit(BLANKS))
    role = F.coalesce("role", F.lit(" "))
    small = turns.select(
        "conv_id", "turn", "row",
        F.rpad(F.substring(role, 1, 1), 1, " ").alias("initial"),
        F.when(text == "", BLANK).when(F.right(text, F.lit(1)).isin(*".!?"), FINE)
        .otherwise(TRUNCATED).alias("fault"),
        F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, F.coalesce("text", F.lit(""))))
        .alias("content"))
    placed = stored(in_order(small, "conv_id", ["turn", "row"]), "turns")
    new = placed.groupBy("group_id", "content").agg(F.min("position").alias("position"))
    fault = F.when((F.col("fault") == BLANK) | F.col("new"), F.col("fault")).otherwise(DUPLICATE)
    return placed.join(
        new.select("group_id", "position", F.lit(True).alias("new")), ["group_id", "position"], "left"
    ).withColumn("new", F.coalesce("new", F.lit(False))).withColumn("fault", fault)


_ROUTES = "array<struct<before: string, after: string, cost: bigint, edits: string>>"


def _sections(turns: DataFrame, length: int) -> DataFrame:
    """One row per section of up to ``length`` turns, with its routes and what is wrong in it."""
    section = F.expr(f"position div {length}").alias("section")
    in_turn = F.array_sort(F.collect_list(F.struct("position", "initial", "fault")))
    cut = turns.groupBy("group_id", section, "group_rows").agg(
        F.first("conv_id").alias("conv_id"), F.array_join(in_turn["initial"], "").alias("roles"),
        F.array_join(in_turn["fault"], "").alias("faults"),
        F.min("turn").alias("first_turn"), F.max("turn").alias("last_turn"),
        F.size(F.collect_set("turn")).alias("turns"))

    def work(groups: list, conversations: list, numbers: list, sizes: list, roles: list, faults: list,
             *spans: list) -> dict:
        found = [routes(r, f, n == 0, (n + 1) * length >= size)
                 for r, f, n, size in zip(roles, faults, numbers, sizes, strict=True)]
        return {"group_id": groups, "conv_id": conversations, "section": numbers, "roles": roles,
                "faults": faults, "first_turn": spans[0], "last_turn": spans[1], "turns": spans[2],
                "routes": found}

    return map_columns(
        cut.select("group_id", "conv_id", "section", "group_rows", "roles", "faults", "first_turn",
                   "last_turn", "turns"),
        work, "group_id bigint, conv_id bigint, section bigint, roles string, faults string, "
              f"first_turn bigint, last_turn bigint, turns bigint, routes {_ROUTES}")


def _missing_turns(sections: list[dict]) -> int:
    """Numbers between the first and the last turn that no turn has."""
    numbered = [s for s in sections if s["turns"]]
    if not numbered:
        return 0
    both = sum(a["last_turn"] == b["first_turn"] for a, b in zip(numbered, numbered[1:], strict=False))
    different = sum(s["turns"] for s in numbered) - both
    return numbered[-1]["last_turn"] - numbered[0]["first_turn"] + 1 - different


def audit(turns: DataFrame, section: int = SECTION) -> DataFrame:
    """What is wrong with each conversation and the cheapest edits that repair it.

    ``turns`` has the columns conv_id, turn, role, text and ``row``, which orders equal turns. The
    result has one row per conversation: ``gaps`` in the numbers of its turns, ``blank``,
    ``duplicate`` and ``truncated`` turns, ``illegal`` pairs of neighbours, the ``cost`` of the edits
    and their initials, ``audit``. A null turn comes first, a null text is blank, a null role is none
    of the known ones, and turns without a conv_id are one conversation.
    """
    whole = _sections(_described(turns), section).groupBy("group_id").agg(
        F.first("conv_id").alias("conv_id"),
        F.array_sort(F.collect_list(F.struct(
            "section", "roles", "faults", "first_turn", "last_turn", "turns", "routes"))))

    def work(_: list, conversations: list, all_sections: list) -> dict:
        names = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")
        made: dict[str, list] = {name: [] for name in names}
        for sections in all_sections:
            roles = "".join(s["roles"] for s in sections)
            faults = "".join(s["faults"] for s in sections)
            cost, edits = join_routes([[tuple(r.values()) for r in s["routes"]] for s in sections])
            values = (_missing_turns(sections), *map(faults.count, (BLANK, DUPLICATE, TRUNCATED)),
                      sum(a + b not in SOUND for a, b in zip(roles, roles[1:], strict=False)),
                      cost, edits)
            for name, value in zip(names, values, strict=True):
                made[name].append(value)
        return {"conv_id": conversations} | made

    return map_columns(
        whole, work, "conv_id bigint, gaps bigint, blank bigint, duplicate bigint, truncated bigint, "
                     "illegal bigint, cost bigint, audit string")


def _repaired(rows: Iterable[tuple]) -> Iterator[tuple]:
    """Apply edits to ordered turns; a row with edits stands before those of its conversation."""
    conversation, edits, done, state = None, "", 0, NOTHING
    for own, turn, role, text, new_edits in chain(rows, [(None, None, None, None, "")]):
        while edits[done:done + 1] == INSERT:
            yield conversation, None, DUE[state], ""
            state, done = DUE[state][0], done + 1
        if new_edits is not None:
            conversation, edits, done, state = own, new_edits, 0, NOTHING
            continue
        edit, done = edits[done], done + 1
        if edit != DELETE:
            role = DUE[state] if edit == REROLE else role
            state = role[0]
            yield own, turn, role, text


def repair(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """``conv_id, turn, role, text`` of the repaired conversations; turns put in have no number.

    The turns of a conversation come together and in order. They pass through their task in batches,
    so a conversation of any length takes little memory.
    """
    ship_package(turns.sparkSession)
    names = ("conv_id", "turn", "role", "text")
    schema = pa.schema(list(zip(names, (pa.int64(), pa.int64(), pa.string(), pa.string()), strict=True)))
    edits = audits.select("conv_id", F.lit(0).alias("kind"), "audit")
    both = turns.withColumn("kind", F.lit(1)).unionByName(edits, allowMissingColumns=True)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches
                for row in zip(*(column.to_pylist() for column in batch.columns), strict=True))
        for some in batched(_repaired(rows), ROWS_AT_ONCE):
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, field.type) for column, field in zip(zip(*some), schema)],
                schema=schema)

    return (
        both.repartition("conv_id").sortWithinPartitions("conv_id", "kind", "turn", "row")
        .select(*names, "audit")
        .mapInArrow(run, "conv_id bigint, turn bigint, role string, text string")
    )
