"""Phrase counts in weighted acyclic automata.

A count automaton reads a phrase word by word; the arc taken last carries the
phrase's count.  Phrases that go on alike share their states, so the automaton
of a text's n-grams is much smaller than their list.  It is built in one pass
over sorted phrases: as soon as the next phrase leaves a branch, the branch is
finished and merged with an equal one seen before (Daciuk, Mihov, Watson and
Watson, "Incremental Construction of Minimal Acyclic Finite-State Automata",
2000).
"""

from __future__ import annotations

import heapq
import pickle
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

Phrase = tuple[bytes, ...]


class CountAutomaton:
    """``states[i]`` maps a word to (count, next state); the last state is the start."""

    def __init__(self, states: list[dict[bytes, tuple[int, int]]]):
        self.states = states

    @classmethod
    def build(cls, phrases: Iterable[tuple[Phrase, int]]) -> CountAutomaton:
        """From distinct, non-empty phrases in ascending order, each with its count."""
        states: list[dict] = []
        known: dict[tuple, int] = {}
        start: dict = {}
        branch: list[list] = []  # the last phrase's arcs: word, count, arcs after it
        last: Phrase = ()

        def finish(depth: int) -> None:
            while len(branch) > depth:
                word, n, after = branch.pop()
                key = tuple(after.items())
                if key not in known:
                    known[key] = len(states)
                    states.append(after)
                (branch[-1][2] if branch else start)[word] = (n, known[key])

        for phrase, n in phrases:
            depth = 0
            while depth < len(last) and last[depth] == phrase[depth]:
                depth += 1
            finish(depth)
            branch += [[word, 0, {}] for word in phrase[depth:]]
            branch[-1][1] = n
            last = phrase
        finish(0)
        return cls([*states, start])

    def __iter__(self) -> Iterator[tuple[Phrase, int]]:
        """Every phrase with a count, in ascending order."""

        def walk(state: int, read: Phrase) -> Iterator[tuple[Phrase, int]]:
            for word, (n, after) in self.states[state].items():
                phrase = (*read, word)
                if n:
                    yield phrase, n
                if self.states[after]:
                    yield from walk(after, phrase)

        return walk(len(self.states) - 1, ())

    def count(self, phrase: Phrase) -> int:
        """The count of one phrase; 0 if it is not there."""
        state, n = len(self.states) - 1, 0
        for word in phrase:
            n, state = self.states[state].get(word, (0, None))
            if state is None:
                return 0
        return n

    def to_bytes(self) -> bytes:
        return pickle.dumps(self.states)

    @classmethod
    def from_bytes(cls, data: bytes) -> CountAutomaton:
        return cls(pickle.loads(data))


def union(automata: Iterable[CountAutomaton], min_count: int = 1) -> CountAutomaton:
    """One automaton with the summed counts, without the phrases whose sum is below ``min_count``."""
    merged = heapq.merge(*automata)
    summed = ((phrase, sum(n for _, n in same)) for phrase, same in groupby(merged, itemgetter(0)))
    return CountAutomaton.build((phrase, n) for phrase, n in summed if n >= min_count)
