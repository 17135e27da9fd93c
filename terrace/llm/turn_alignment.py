"""The cheapest edits that turn a conversation's roles into an optional system turn and then user-assistant pairs.

The wanted roles form the string `(s?(ua)+)?`. Turns are aligned with a string of
every length within reach by a Wagner-Fischer table. All these strings end alike,
so the table counts their letters from the end, and one table serves all lengths.
Ukkonen's bands keep it narrow: a path that leaves the band costs more than the
best alignment found so far.

Every turn is one letter of `turns`: its role (s, u, a, or x for another), in upper
case if its text breaks off, or `-` if it must go. Edits are D (delete), I (insert
an empty turn), K (keep) and R (give it the wanted role). Among cheapest edits,
those first in the alphabet count.

Long conversations are cut into runs. A run is aligned for every place in the
pattern where it may begin and end, and `best_path` joins the runs.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import lru_cache

KEEP, REROLE, DELETE, INSERT, BROKEN_OFF = 0, 3, 4, 3, 3
#: Places in the pattern: at its start, and after a system, user or assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
_AFTER = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
_BEYOND = 1 << 60
#: What completes the pattern at the end of a conversation.
_ENDINGS = {START: "", SYSTEM: "II", USER: "I", ASSISTANT: ""}

#: An alignment of a run: its cost and its edits.
Alignment = tuple[int, str]


def wanted(place: int) -> str:
    """The role that follows a place; a system turn may also follow the start."""
    return "a" if place == USER else "u"


def _cost(turn: str, role: str) -> int:
    """What it costs to let a turn stand for a role."""
    if turn == "-":
        return _BEYOND
    return (KEEP if turn.lower() == role else REROLE) + (BROKEN_OFF if turn.isupper() else 0)


def _least(turn: str) -> int:
    return DELETE if turn == "-" else BROKEN_OFF if turn.isupper() else 0


class _Table:
    """Costs of aligning the turns from i on with the last j letters of a string that ends in `last`.

    Edits that cost up to `slack` more than the turns' faults alone are found whole.
    """

    def __init__(self, turns: str, last: str, slack: int) -> None:
        self.turns = turns
        self.letters = ("ua", "au")[last == "u"]
        self.rows: list[dict[int, int]] = [{0: 0}]
        standing = 0
        for turn in reversed(turns):
            standing += turn != "-"
            below = self.rows[-1]
            row: dict[int, int] = {}
            # Deleting a turn that broke off costs 1 more than keeping it, and an insertion 3.
            for j in range(max(0, standing - slack), standing + slack // INSERT + 1):
                best = below.get(j, _BEYOND) + DELETE
                if j:
                    best = min(best, row.get(j - 1, _BEYOND) + INSERT, below.get(j - 1, _BEYOND) + _cost(turn, self.letter(j)))
                row[j] = best
            self.rows.append(row)
        self.rows.reverse()

    def letter(self, j: int) -> str:
        """The letter with j letters left, itself included."""
        return self.letters[j % 2]

    def edits(self, i: int, j: int) -> str:
        """The cheapest edits from a cell on; of equal ones the first in the alphabet."""
        found = []
        while i < len(self.turns):
            cost, below = self.rows[i][j], self.rows[i + 1]
            if cost == below.get(j, _BEYOND) + DELETE:
                found.append("D")
                i += 1
            elif j and cost == self.rows[i].get(j - 1, _BEYOND) + INSERT:
                found.append("I")
                j -= 1
            else:
                found.append("K" if self.turns[i].lower() == self.letter(j) else "R")
                i, j = i + 1, j - 1
        return "".join(found)

    def best(self, i: int, first: str) -> Alignment:
        """The cheapest alignment of the turns from i on with a string of any length that begins with `first`."""
        lengths = {j: cost for j, cost in self.rows[i].items() if j and self.letter(j) == first}
        least = min(lengths.values(), default=_BEYOND)
        if least >= _BEYOND:
            return _BEYOND, ""
        return least, min(self.edits(i, j) for j, cost in lengths.items() if cost == least)


def _aligned(turns: str, slack: int) -> dict[tuple[int, int], Alignment]:
    tables = {USER: _Table(turns, "u", slack), ASSISTANT: _Table(turns, "a", slack)}
    found = {}
    for end, table in tables.items():
        for begin in (START, SYSTEM, USER, ASSISTANT):
            found[begin, end] = table.best(0, wanted(begin))
    deleted = DELETE * len(turns), "D" * len(turns)
    for begin in (START, SYSTEM, USER, ASSISTANT):
        found[begin, begin] = min(found.get((begin, begin), deleted), deleted)
    # A system turn can only be one that is kept, and every turn before it goes.
    for i, turn in enumerate(turns):
        if turn in "sS":
            before = DELETE * i + _cost(turn, "s")
            rest = {end: table.best(i + 1, "u") for end, table in tables.items() if i + 1 < len(turns)}
            rest[SYSTEM] = DELETE * (len(turns) - i - 1), "D" * (len(turns) - i - 1)
            for end, (cost, edits) in rest.items():
                if cost < _BEYOND:
                    found[START, end] = min(found.get((START, end), (_BEYOND, "")), (before + cost, "D" * i + "K" + edits))
    return found


@lru_cache(maxsize=10_000)
def align(turns: str) -> dict[tuple[int, int], Alignment]:
    """For every place where a run of turns can begin and end: its cheapest alignment.

    No insertion stands at the end of a run; it belongs to the next one.
    """
    least = sum(map(_least, turns))
    slack = 2 * INSERT + REROLE
    while True:
        found = _aligned(turns, slack)
        needed = max(cost for (_, end), (cost, _) in found.items() if end in (USER, ASSISTANT)) - least
        if needed <= slack:
            return found
        slack = min(needed, 2 * slack)


def best_path(runs: Sequence[Mapping[tuple[int, int], Alignment]]) -> Alignment:
    """The cheapest edits of a whole conversation, given what `align` found for each of its runs."""
    rest: dict[int, Alignment] = {place: (INSERT * len(ending), ending) for place, ending in _ENDINGS.items()}
    steps = []
    for run in reversed(runs):
        # No edits of a run begin others of the same run, so the run's own edits settle ties.
        choices: dict[int, tuple[int, str, int]] = {}
        for (begin, end), (cost, edits) in run.items():
            choice = cost + rest[end][0], edits, end
            choices[begin] = min(choices.get(begin, choice), choice)
        rest = {begin: (cost, "") for begin, (cost, *_) in choices.items()}
        steps.append(choices)
    place, found = START, []
    total = rest[START][0]
    for choices in reversed(steps):
        _, edits, place = choices[place]
        found.append(edits)
    return total, "".join(found) + _ENDINGS[place]
