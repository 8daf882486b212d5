"""Suffix sorting by mergesort with hashed comparisons.

Prefix hashes give the hash of any substring in constant time, so a binary
search finds how far two suffixes agree, and one comparison costs the
logarithm of that length. All merges of a level run as whole-array steps.
"""

from __future__ import annotations

import numpy as np

from tideline.llm.text import SpanHasher


class SuffixSorter:
    """Sorts suffixes of one byte array, looking at ``limit`` bytes at most."""

    def __init__(self, data: np.ndarray, limit: int):
        self.data, self.limit, self.span = data, limit, SpanHasher(data)

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Length of the common prefix of suffixes ``a`` and ``b``, up to the limit."""
        length = np.minimum(self.limit, len(self.data) - np.maximum(a, b))
        unequal = np.flatnonzero(self.span(a, a + length) != self.span(b, b + length))
        a, b = a[unequal], b[unequal]
        low, high = np.zeros(len(a), np.int64), length[unequal] - 1
        for _ in range(int(self.limit).bit_length()):
            middle = (low + high + 1) >> 1
            equal = self.span(a, a + middle) == self.span(b, b + middle)
            low, high = np.where(equal, middle, low), np.where(equal, high, middle - 1)
        length[unequal] = low
        return length

    def less(self, a: np.ndarray, b: np.ndarray, or_equal: np.ndarray) -> np.ndarray:
        """Whether suffix ``a`` comes before ``b``; ``or_equal`` says what ties give."""
        shared = self.common(a, b)
        end = len(self.data)
        at = lambda x: np.where(x < end, self.data[np.minimum(x, end - 1)].astype(np.int16), np.int16(-1))
        left, right = at(a + shared), at(b + shared)
        tie = (shared >= self.limit) | (left == right)
        return np.where(tie, or_equal, left < right)

    def sort(self, starts: np.ndarray, groups: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Suffixes ordered within their groups, each group for itself.

        Returns the order (indices into ``starts``) and where each group begins.
        """
        order = np.argsort(groups, kind="stable")
        groups = groups[order]
        bounds = np.flatnonzero(np.concatenate(([True], groups[1:] != groups[:-1], [True])))[:len(groups) + 1]
        if not len(order):
            return order, np.zeros(0, np.int64)
        first = np.repeat(bounds[:-1], np.diff(bounds))
        last = np.repeat(bounds[1:], np.diff(bounds))
        width = 1
        while True:
            item = np.flatnonzero(last - first > width)
            if not len(item):
                return order, bounds[:-1]
            run = (item - first[item]) // width
            pair = first[item] + (run - run % 2) * width
            right = run % 2 == 1
            begin = np.where(right, pair, np.minimum(pair + width, last[item]))
            low, high = begin.copy(), np.minimum(begin + width, last[item])
            while True:  # how many of the other run come first
                active = np.flatnonzero(low < high)
                if not len(active):
                    break
                middle = (low[active] + high[active]) >> 1
                before = self.less(starts[order[middle]], starts[order[item[active]]], right[active])
                low[active] = np.where(before, middle + 1, low[active])
                high[active] = np.where(before, high[active], middle)
            place = pair + (item - pair - np.where(right, width, 0)) + (low - begin)
            merged = order.copy()
            merged[place] = order[item]
            order, width = merged, width * 2

    def repeated(self, starts: np.ndarray, groups: np.ndarray) -> np.ndarray:
        """Whether another suffix of the same group has the same first ``limit`` bytes.

        Neighbours whose hashes agree are compared byte by byte, so a
        collision of hashes never counts as a repeat.
        """
        order, first = self.sort(starts, groups)
        a, b = starts[order[:-1]], starts[order[1:]]
        same = np.ones(max(len(order) - 1, 0), bool)
        same[first[1:] - 1] = False
        same &= np.minimum(len(self.data) - np.maximum(a, b), self.limit) >= self.limit
        places = np.flatnonzero(same)
        places = places[self.common(a[places], b[places]) >= self.limit]
        same[:] = False
        if len(places):
            views = np.lib.stride_tricks.sliding_window_view(self.data, self.limit)
            for i in range(0, len(places), 1 << 14):
                some = places[i:i + (1 << 14)]
                same[some] = (views[a[some]] == views[b[some]]).all(axis=1)
        found = np.zeros(len(order), bool)
        found[order[:-1]] |= same
        found[order[1:]] |= same
        return found
