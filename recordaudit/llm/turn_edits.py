"""The cheapest edits that give a conversation the order of roles it should have.

Roles must read: perhaps a system turn, then user and assistant in turns, ending
with the assistant; or nothing at all. Where a repair stands is one of four states:
0 nothing yet, 1 behind the system turn, 2 behind a user turn, 3 behind an
assistant turn. A turn is one letter: s, u or a for its role's initial, x for any
other, and a capital letter if its text breaks off.

A cost vector holds, per state, the cheapest way to finish from some place on.
Vectors are worked out from the end backwards, and only differences within a
vector decide which edits are chosen.
"""

from __future__ import annotations

import functools

DELETE, INSERT, REROLE, BREAKS_OFF = 4, 3, 3, 3
#: The state behind a further user or assistant turn, whichever is due.
DUE = (2, 2, 3, 2)
KEPT = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (3, "u"): 2, (2, "a"): 3}
#: The cost vector behind the last turn: what must still be inserted.
END = (0, 2 * INSERT, INSERT, 0)

Vector = tuple[int, ...]


def level(vector: Vector) -> Vector:
    """The vector less its smallest cost: equal for vectors that differ by a constant only."""
    return tuple(c - min(vector) for c in vector)


@functools.cache
def _in_front(turn: str, behind: Vector) -> Vector:
    extra, role = BREAKS_OFF * turn.isupper(), turn.lower()
    costs = [
        min(DELETE + behind[q], REROLE + extra + behind[DUE[q]],
            extra + behind[KEPT[q, role]] if (q, role) in KEPT else DELETE + behind[q])
        for q in range(4)
    ]
    for _ in range(2):  # two insertions lead back to where they began
        costs = [min(c, INSERT + costs[DUE[q]]) for q, c in enumerate(costs)]
    return tuple(costs)


def vectors(turns: str, end: Vector, known: list[Vector] | None = None) -> list[Vector]:
    """Cost vectors in front of every turn, and ``end`` behind the last.

    ``known`` may hold those of an earlier run from another end. As soon as both
    differ by a constant only, they do so all the way, and the rest is copied.
    """
    found = [end]
    for place in range(len(turns) - 1, -1, -1):
        base = min(found[-1])
        found.append(tuple(c + base for c in _in_front(turns[place], level(found[-1]))))
        if known and level(found[-1]) == level(known[place]):
            shift = found[-1][0] - known[place][0]
            return [tuple(c + shift for c in v) for v in known[:place]] + found[::-1]
    return found[::-1]


def trace(turns: str, costs: list[Vector], state: int) -> tuple[list[str], int]:
    """Per turn its edits on the cheapest way from ``state``, and the state behind the last turn.

    Edits: D deletes and K keeps the turn, U and A make it a user's or assistant's, and
    u and a insert such a turn in front. Of equally cheap ways it takes the one whose
    audit (D, I for insertions, K, R for new roles) comes first in the alphabet.
    """
    edits = []
    for turn, here, behind in zip(turns, costs, costs[1:]):
        extra, edit = BREAKS_OFF * turn.isupper(), ""
        while here[state] != DELETE + behind[state] and here[state] == INSERT + here[DUE[state]]:
            edit += "a" if state == 2 else "u"
            state = DUE[state]
        kept = KEPT.get((state, turn.lower()))
        if here[state] == DELETE + behind[state]:
            edit += "D"
        elif kept and here[state] == extra + behind[kept]:
            edit, state = edit + "K", kept
        else:
            edit, state = edit + ("A" if state == 2 else "U"), DUE[state]
        edits.append(edit)
    return edits, state


def insertions_behind(state: int) -> str:
    """What is missing behind the last turn."""
    return ("", "ua", "a", "")[state]


@functools.lru_cache(100_000)
def edits_of(turns: str, end: Vector, state: int) -> tuple[list[str], int]:
    """Edits of a stretch of turns (see ``trace``); most conversations look like others."""
    return trace(turns, vectors(turns, end), state)
