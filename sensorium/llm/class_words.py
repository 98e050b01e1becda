"""The next word within its class: a softmax over the words of each class, given the network's state.

A word's weight is its count times ``exp(state . vector)``.  All vectors start
at zero, where the softmax is the words' share of the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

#: States looked at together, so that the table of a large class stays small.
CHUNK = 256
#: Words in the first, second and every further class of a group: what comes often has a small softmax.
SIZES = (32, 128, 512)
#: How strongly a word's vector is held back until the word has been seen often.
INERTIA = 100.0


def split_classes(groups: np.ndarray, sizes: tuple[int, ...] = SIZES) -> np.ndarray:
    """Classes that lie within one group each.  Words come commonest first, and a group's commonest share its smallest class."""
    order = np.argsort(groups, kind="stable")
    own = groups[order]
    place = np.arange(len(own)) - np.searchsorted(own, own)
    ends = np.cumsum(sizes[:-1])
    part = np.searchsorted(ends, place, "right") + np.maximum(place - ends[-1], 0) // sizes[-1]
    out = np.empty(len(own), np.int64)
    out[order] = np.cumsum((np.diff(own, prepend=-1) != 0) | (np.diff(part, prepend=0) != 0)) - 1
    return out


@dataclass
class ClassWords:
    """Words sorted by class: ``order[bounds[c]:bounds[c + 1]]`` are those of class ``c``, and ``place`` is where a word stands."""

    vectors: np.ndarray
    prior: np.ndarray
    bounds: np.ndarray
    order: np.ndarray
    place: np.ndarray

    @classmethod
    def start(cls, classes: np.ndarray, counts: np.ndarray, hidden: int, number: int) -> ClassWords:
        order = np.argsort(classes, kind="stable")
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        bounds = np.searchsorted(classes[order], np.arange(number + 1))
        return cls(np.zeros((len(order), hidden), np.float32), np.log(counts[order] + 1.0).astype(np.float32), bounds, order, place)

    def _chunks(self, words: np.ndarray) -> Iterator[tuple[np.ndarray, slice, np.ndarray]]:
        """Tokens of one class at a time, where the class's words stand, and the tokens' words within it."""
        at = np.flatnonzero((words >= 0) & (words < len(self.place)))
        places = self.place[words[at]]
        cls = np.searchsorted(self.bounds, places, "right") - 1
        by_class = np.argsort(cls, kind="stable")
        ends = np.searchsorted(cls[by_class], np.arange(len(self.bounds)))
        for c in np.unique(cls):
            for i in range(ends[c], ends[c + 1], CHUNK):
                own = by_class[i : min(i + CHUNK, ends[c + 1])]
                yield at[own], slice(self.bounds[c], self.bounds[c + 1]), places[own] - self.bounds[c]

    def _weights(self, states: np.ndarray, part: slice, target: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each word's weight for each state, their sums, and the log-probability of the target words."""
        z = states @ self.vectors[part].T
        z += self.prior[part]
        z -= z.max(axis=1, keepdims=True)
        own = z[np.arange(len(z)), target]
        sums = np.exp(z, out=z).sum(axis=1)
        return z, sums, own - np.log(sums)

    def log_shares(self, states: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Natural log-probability of each word within its class; 0 for numbers that are no common word's."""
        out = np.zeros(len(words))
        for at, part, target in self._chunks(words):
            out[at] = self._weights(states[at], part, target)[2]
        return out

    def learn(self, states: np.ndarray, words: np.ndarray) -> None:
        """One pass of gradient steps, each scaled by how much its word was expected."""
        for at, part, target in self._chunks(words):
            h = states[at]
            weights, sums, _ = self._weights(h, part, target)
            expected = (np.square(h).sum(axis=1) / sums) @ weights
            weights[np.arange(len(at)), target] -= sums
            self.vectors[part] -= (weights.T @ (h / sums[:, None])) / (INERTIA + expected)[:, None]
