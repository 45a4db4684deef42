"""A cuckoo filter whose operations work on whole arrays of keys."""

from __future__ import annotations

import numpy as np

from pulsebank.llm.text import mix

SLOTS = 4
#: Rounds in which fingerprints without a place push others out.
ROUNDS = 50


class CuckooFilter:
    """Says of 64-bit keys that they are certainly absent or probably present; keys can be taken out.

    A key leaves a 16-bit fingerprint in one of two buckets of four.  Fingerprints that find no
    place in a table go to a further table of the same size, so no key is ever lost.
    """

    def __init__(self, capacity: int) -> None:
        self.size = 1 << max(2, (capacity * 5 // (4 * SLOTS)).bit_length())
        self.tables = [np.zeros((self.size, SLOTS), np.uint16)]

    @classmethod
    def from_bytes(cls, size: int, content: bytes) -> CuckooFilter:
        found = cls(0)
        found.size = size
        found.tables = list(np.frombuffer(content, np.uint16).reshape(-1, size, SLOTS).copy())
        return found

    def to_bytes(self) -> bytes:
        return b"".join(table.tobytes() for table in self.tables)

    def _other(self, buckets: np.ndarray, prints: np.ndarray) -> np.ndarray:
        return buckets ^ (mix(prints.astype(np.uint64)) & np.uint64(self.size - 1)).astype(np.int64)

    def _places(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        spread = mix(keys)
        prints = np.maximum(spread >> np.uint64(48), np.uint64(1)).astype(np.uint16)
        return prints, (spread & np.uint64(self.size - 1)).astype(np.int64)

    def _settle(self, table: np.ndarray, prints: np.ndarray, buckets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Put fingerprints into free slots of their bucket; returns the others."""
        for slot in range(SLOTS):
            free = np.flatnonzero(table[buckets, slot] == 0)
            one = free[np.unique(buckets[free], return_index=True)[1]]
            table[buckets[one], slot] = prints[one]
            prints, buckets = np.delete(prints, one), np.delete(buckets, one)
        return prints, buckets

    def add(self, keys: np.ndarray) -> None:
        """Add different keys that the filter doesn't hold."""
        prints, buckets = self._places(keys)
        at = 0
        while len(prints):
            if at == len(self.tables):
                self.tables.append(np.zeros((self.size, SLOTS), np.uint16))
            table = self.tables[at]
            for turn in range(ROUNDS):
                prints, buckets = self._settle(table, prints, buckets)
                buckets = self._other(buckets, prints)
                prints, buckets = self._settle(table, prints, buckets)
                if not len(prints):
                    break
                one = np.unique(buckets, return_index=True)[1]
                moved = table[buckets[one], turn % SLOTS].copy()
                table[buckets[one], turn % SLOTS] = prints[one]
                prints[one], buckets[one] = moved, self._other(buckets[one], moved)
            at += 1

    def remove(self, keys: np.ndarray) -> None:
        """Take out different keys that the filter holds."""
        prints, buckets = self._places(keys)
        for table in self.tables:
            for _ in range(2):
                for slot in range(SLOTS):
                    hit = np.flatnonzero(table[buckets, slot] == prints)
                    one = hit[np.unique(buckets[hit], return_index=True)[1]]
                    table[buckets[one], slot] = 0
                    prints, buckets = np.delete(prints, one), np.delete(buckets, one)
                buckets = self._other(buckets, prints)

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        """False for keys that were never added or are taken out again."""
        prints, first = self._places(keys)
        found = np.zeros(len(keys), bool)
        for table in self.tables:
            for buckets in (first, self._other(first, prints)):
                found |= (table[buckets] == prints[:, None]).any(1)
        return found
