"""Minimal acyclic transducers over byte strings, kept in one memory-mapped file.

A transducer adds up the weights on the path of a word and so gives each of its words a number:
its rank among the words (which makes it a lexicon) or, say, its number of tokens.  Weights sit
as early on a path as they can, so words with equal endings share their last states.
"""

from __future__ import annotations

import mmap
import struct
from collections.abc import Iterable

import numpy as np

def compile_transducer(entries: Iterable[tuple[bytes, int]]) -> bytes:
    """Compile (word, value) pairs, sorted by word without repeats; values are 0 or more."""
    known: dict[tuple, int] = {}
    states: list[tuple] = []
    # an open state: its own value or -1, then (label, least value below, target) of each edge
    path: list[list] = [[-1, []]]
    last = b""

    def close(down_to: int) -> None:
        while len(path) - 1 > down_to:
            value, edges = path.pop()
            least = min([value] * (value >= 0) + [e[1] for e in edges])
            state = (value - least if value >= 0 else -1, tuple((c, w - least, t) for c, w, t in edges))
            at = known.get(state)
            if at is None:
                at = known[state] = len(states)
                states.append(state)
            path[-1][1].append((last[len(path) - 1], least, at))

    for word, value in entries:
        common = 0
        for a, b in zip(last, word):
            if a != b:
                break
            common += 1
        close(common)
        path.extend([-1, []] for _ in range(len(word) - common))
        path[-1][0] = value
        last = word
    close(0)
    states.append((path[0][0], tuple(path[0][1])))
    edges = [e for _, own in states for e in own]
    first = np.cumsum([0, *(len(own) for _, own in states)], dtype=np.int32)
    return b"".join(
        [
            struct.pack("<qq", len(states), len(edges)),
            first.tobytes(),
            np.array([v for v, _ in states], np.int32).tobytes(),
            np.array([e[1] for e in edges], np.int32).tobytes(),
            np.array([e[2] for e in edges], np.int32).tobytes(),
            bytes(e[0] for e in edges),
        ]
    )


class Transducer:
    """A compiled transducer, mapped into memory: processes of one machine share its pages."""

    def __init__(self, path: str) -> None:
        with open(path, "rb") as file:
            self._map = mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ)
        states, edges = struct.unpack_from("<qq", self._map)
        view, at, parts = memoryview(self._map), 16, []
        for n in (states + 1, states, edges, edges):
            parts.append(view[at : at + 4 * n].cast("i"))
            at += 4 * n
        self._first, self._final, self._weights, self._targets = parts
        self._labels, self._root = bytes(view[at : at + edges]), states - 1

    def get(self, word: bytes) -> int:
        """The value of a word, or -1 if it isn't in the transducer."""
        state, total = self._root, 0
        first, find, weights, targets = self._first, self._labels.find, self._weights, self._targets
        for c in word:
            edge = find(c, first[state], first[state + 1])
            if edge < 0:
                return -1
            total += weights[edge]
            state = targets[edge]
        return total + self._final[state] if self._final[state] >= 0 else -1
