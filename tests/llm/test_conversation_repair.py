"""Conversation repair: the dynamic program against a search, and long conversations against a single run."""

import heapq
import random
from collections import defaultdict

import pytest

from recordaudit.llm import conversation_repair as repair
from recordaudit.llm.turn_edits import DUE, END, KEPT, insertions_behind, level, trace, vectors

#: Edits as they are written in an audit.
AUDIT = str.maketrans("uaUA", "IIRR")


def search(turns):
    """Least cost and least audit by Dijkstra's search."""
    best, heap = {}, [(0, "", 0, 0)]
    while heap:
        cost, audit, at, state = heapq.heappop(heap)
        if at == len(turns) and state in (0, 3):
            return cost, audit
        if (at, state) in best:
            continue
        best[at, state] = cost
        heapq.heappush(heap, (cost + 3, audit + "I", at, DUE[state]))
        if at < len(turns):
            extra, role = 3 * turns[at].isupper(), turns[at].lower()
            heapq.heappush(heap, (cost + 4, audit + "D", at + 1, state))
            heapq.heappush(heap, (cost + extra + 3, audit + "R", at + 1, DUE[state]))
            if (state, role) in KEPT:
                heapq.heappush(heap, (cost + extra, audit + "K", at + 1, KEPT[state, role]))


def whole(turns):
    costs = vectors(turns, END)
    edits, state = trace(turns, costs, 0)
    return costs[0][0], ("".join(edits) + insertions_behind(state)).translate(AUDIT)


def test_edits_are_the_cheapest():
    draw = random.Random(3)
    for _ in range(1500):
        turns = "".join(draw.choice("suaxSUAX") for _ in range(draw.randint(0, 9)))
        assert whole(turns) == search(turns), turns


def test_another_end_changes_costs_only_until_they_run_parallel():
    draw = random.Random(4)
    for _ in range(300):
        turns = "".join(draw.choice("suaUA") for _ in range(40))
        other = tuple(draw.randint(0, 6) for _ in range(4))
        known = vectors(turns, END)
        assert vectors(turns, other, known) == vectors(turns, other)
        assert level(known[0]) == level(tuple(c + 5 for c in known[0]))


@pytest.fixture
def long_turns():
    """Made-up conversations of thousands of turns: one role only, mixed roles, and copies of one turn."""
    draw = random.Random(5)
    rows = [(1, n, "user", f"question {n}.") for n in range(4001)]
    rows += [(2, n, draw.choice(["user", "assistant", "system", "tool"]), f"turn {n}" + draw.choice([".", "", "!"])) for n in range(3000)]
    rows += [(3, n, "user", "again.") for n in range(3000)] + [(4, 1, "user", "hi!"), (4, 2, "assistant", "hello.")]
    return rows


def test_long_conversations_are_repaired_in_chunks(spark, long_turns):
    turns = spark.createDataFrame(long_turns, "conv_id long, turn long, role string, text string").repartition(5)
    rows = {r.conv_id: r for r in repair.repair_summary(turns).collect()}
    letters = defaultdict(str)
    for conv, _, role, text in long_turns:
        letter = role[0] if role[0] in "sua" else "x"
        letters[conv] += letter if text[-1] in ".!?" else letter.upper()
    for conv in (1, 2, 4):
        assert (rows[conv].cost, rows[conv].audit) == whole(letters[conv])
    assert (rows[3].duplicate, rows[3].cost, rows[3].audit) == (2999, 4 * 2999 + 3, "K" + "D" * 2999 + "I")
    chunks = {r.conv_id: r.n for r in repair.ordered_turns(turns).selectExpr("conv_id", "part").distinct().groupBy("conv_id").count().withColumnRenamed("count", "n").collect()}
    assert chunks[1] > 1 and chunks[2] > 1 and chunks[3] > 1


def test_odd_rows(spark):
    schema = "conv_id string, turn long, role string, text string, pos string, part string, edits string"
    rows = [
        ("a", None, None, None, "x", "y", "z"), ("a", 2, "user", "Really?", "x", "y", "z"), ("a", 2, "user", "Really?", "x", "y", "z"),
        ("a", 5, "assistant", "Yes", "x", "y", "z"), (None, 1, "user", "lost.", "x", "y", "z"), ("b", None, "user", " \t", "x", "y", "z"),
    ]
    turns = spark.createDataFrame(rows, schema)
    got = {r.conv_id: tuple(r)[1:8] for r in repair.repair_summary(turns).collect()}
    assert got == {"a": (2, 1, 1, 1, 2, 11, "DKDK"), "b": (0, 1, 0, 0, 0, 4, "D")}
    edited = repair.with_edits(repair.ordered_turns(turns))
    kept = repair.repaired_turns(edited).orderBy("pos", "step").collect()
    assert [(r.edit, r.turn, r.role, r.text) for r in kept] == [("K", 2, "user", "Really?"), ("K", 5, "assistant", "Yes")]
    assert repair.repair_summary(turns.limit(0)).collect() == []
