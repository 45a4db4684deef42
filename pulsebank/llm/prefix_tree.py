"""Set similarity over a prefix tree of globally ordered sets."""

from __future__ import annotations

import numpy as np


def _ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers of several ranges, one range after the other."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(int(lengths.sum()))


class PrefixTree:
    """Sets of integers as paths from a root: sets with equal beginnings share nodes.

    A node is a run of elements up to the next branch.  Nodes are kept level by level in arrays,
    so a query moves down all open branches at once.  Elements are ordered by falling value,
    which puts the frequent ones, with high values, first, where sharing them pays most.
    """

    def __init__(self, sets: list[np.ndarray], percent: int) -> None:
        self.percent = percent
        values, codes = np.unique(np.concatenate(sets), return_inverse=True)
        self.universe = len(values)
        self.sizes = np.array([len(s) for s in sets])
        # codes rise along each path: the most frequent element is 0
        codes = (self.universe - 1 - codes).astype(np.int32)
        cuts = np.cumsum(self.sizes)
        paths = [codes[b - n : b][::-1] for b, n in zip(cuts, self.sizes)]
        self.paths = paths
        order = sorted(range(len(sets)), key=[p.astype(">i4").tobytes() for p in paths].__getitem__)
        self.order = np.array(order)
        common = np.zeros(len(sets), np.int64)
        for i in range(1, len(order)):
            a, b = paths[order[i - 1]], paths[order[i]]
            n = min(len(a), len(b))
            differ = a[:n] != b[:n]
            at = int(differ.argmax()) if n else 0
            common[i] = at if n and differ[at] else n
        self.levels = []
        frontier = [(0, len(order), 0, 0)]  # first and last set, depth, parent in the level above
        while frontier:
            rows, runs, below = [], [], []
            for low, high, depth, parent in frontier:
                path = paths[order[low]]
                end = int(common[low + 1 : high].min()) if high - low > 1 else len(path)
                own = self.sizes[self.order[low:high]]
                leaf = order[low] if high - low == 1 else -1
                rows.append((parent, end, int(own.min()), int(own.max()), int(path[end - 1]) if end else -1, leaf, end - depth))
                runs.append(path[depth:end])
                if high - low > 1:
                    split = [low, *(low + 1 + np.flatnonzero(common[low + 1 : high] == end)), high]
                    below += [(a, b, end, len(rows) - 1) for a, b in zip(split, split[1:])]
            self.levels.append((np.array(rows).T, np.concatenate(runs)))
            frontier = below

    def similar(self, query: int) -> np.ndarray:
        """The sets whose Jaccard similarity with set number `query` is at least `percent` / 100."""
        path, size = self.paths[query], len(self.paths[query])
        held = np.zeros(self.universe, np.int32)
        held[path] = 1
        passed = np.append(np.cumsum(held), 0)  # elements of the query up to a code; none before the first
        found = []
        shared, alive = np.zeros(1, np.int64), np.ones(1, bool)
        for (parent, depth, least, most, last, leaf, length), run in self.levels:
            at = np.flatnonzero(alive[parent])
            if not len(at):
                break
            starts = np.cumsum(length) - length
            sums = np.append(0, np.cumsum(held[run[_ranges(starts[at], length[at])]]))
            ends = np.cumsum(length[at])
            now = np.zeros(len(parent), np.int64)
            now[at] = shared[parent[at]] + sums[ends] - sums[ends - length[at]]
            # what is left of the query and of the longest set below bounds the overlap
            bound = now + np.minimum(size - passed[last], most - depth)
            alive = np.zeros(len(parent), bool)
            alive[at] = bound[at] * (100 + self.percent) >= self.percent * (size + least[at])
            found.append(leaf[alive & (leaf >= 0)])
            alive &= leaf < 0
            shared = now
        return np.concatenate(found)

    def components(self) -> np.ndarray:
        """A label for each set, equal for sets that are connected by similar pairs.

        Pairs within the largest component need no comparison, so only sets outside it are
        looked up; every other pair has such a set.
        """
        labels = np.arange(len(self.paths))
        asked = np.zeros(len(labels), bool)
        query = 0
        while query >= 0:
            asked[query] = True
            joined = np.unique(labels[self.similar(query)])
            if len(joined) > 1:
                labels[np.isin(labels, joined)] = joined[0]
            left = np.flatnonzero(~asked & (labels != np.bincount(labels).argmax()))
            query = int(left[0]) if len(left) else -1
        return labels
