"""Weighted finite-state transducers that read a clause by the marks of its words.

Each transducer reads a word's marks in some state, writes marks for the next
one and moves on. Composed, the five act as one automaton whose table is
computed once. Where a clause holds several offences, every one is a path of its
own; its weight is that of the offence it counts.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import lru_cache
from itertools import count

INSULT, THREAT, TARGET, NEGATION, REPORT = (1 << n for n in range(5))
OFFENCE = INSULT | THREAT
#: Written marks: the offence lies within a negation's reach; this path counts it.
DENIED, COUNTED = 32, 64
#: Words after a negation that it reaches.
NEGATION_REACH = 3

#: From a state and the marks read to each choice of marks written and next state.
Transducer = Callable[[int, int], list[tuple[int, int]]]


def negation(left: int, marks: int) -> list[tuple[int, int]]:
    """Marks offences as denied; the state is the number of words still reached."""
    return [(marks | DENIED if left and marks & OFFENCE else marks, NEGATION_REACH if marks & NEGATION else max(left - 1, 0))]


def offence(kind: int) -> Transducer:
    """Counts one offence of a kind or none; the state tells whether it was denied (2) or not (1)."""

    def step(state: int, marks: int) -> list[tuple[int, int]]:
        free = not state and marks & kind and not marks & COUNTED
        return [(marks, state)] + ([(marks | COUNTED, 2 if marks & DENIED else 1)] if free else [])

    return step


def met(mark: int) -> Transducer:
    """Remembers whether a mark was met."""
    return lambda state, marks: [(marks, int(state or marks & mark > 0))]


CASCADE = (negation, offence(INSULT), offence(THREAT), met(TARGET), met(REPORT))


def clause_class(state: tuple[int, ...]) -> str | None:
    """What a clause that ends in ``state`` says; None if it counts no offence, two, or a threat to nobody."""
    _, insult, threat, aimed, reported = state
    if bool(insult) == bool(threat) or threat and not aimed:
        return None
    ending = "_denied" if 2 in (insult, threat) else "_reported" if reported else "_at" if aimed else ""
    return ("insult" if insult else "threat") + ending


@lru_cache(1)
def automaton() -> tuple[list[list[list[tuple[bool, int]]]], list[str | None]]:
    """The composition: per state and marks the moves (counts the word, next state), and each state's class."""
    numbers, fresh = {(0,) * len(CASCADE): 0}, count(1)
    table, todo = [], list(numbers)
    for state in todo:
        row = []
        for marks in range(DENIED):
            paths = [(marks, ())]
            for transducer, own in zip(CASCADE, state):
                paths = [(written, done + (after,)) for read, done in paths for written, after in transducer(own, read)]
            for _, after in paths:
                if after not in numbers:
                    numbers[after] = next(fresh)
                    todo.append(after)
            row.append([(written & COUNTED > 0, numbers[after]) for written, after in paths])
        table.append(row)
    return table, [clause_class(state) for state in todo]


def best_reading(words: list[tuple[int, float]], trust: dict[str, float]) -> tuple[str, float] | None:
    """Class and weight of the likeliest path through the (marks, weight) of a clause's words."""
    table, classes = automaton()
    paths = {0: 1.0}
    for marks, weight in words:
        after: dict[int, float] = {}
        for state, so_far in paths.items():
            for counts, then in table[state][marks]:
                value = so_far * weight if counts else so_far
                if value > after.get(then, 0.0):
                    after[then] = value
        paths = after
    found = [(trust[classes[state]] * weight, classes[state], weight) for state, weight in paths.items() if classes[state]]
    return max(found)[1:] if found else None
