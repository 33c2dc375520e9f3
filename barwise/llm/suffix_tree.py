"""Suffix trees of number sequences, and the longest common extension of any two positions in constant time."""

from __future__ import annotations

import numpy as np


class SuffixTree:
    """The suffix tree of ``symbols`` (numbers from 1), built from left to right by Ukkonen's algorithm."""

    def __init__(self, symbols: list[int]) -> None:
        self.text = [*symbols, 0]  # a last symbol that occurs nowhere else gives every suffix a leaf
        self.base = max(self.text) + 1
        self._grow()
        self.order, depths = self._walk(falling=False)
        self.place = np.empty(len(self.order), np.int64)
        self.place[self.order] = np.arange(len(self.order))
        # Minima of all stretches of the tour whose length is a power of two answer any stretch by two of them.
        self.least = [np.array(depths, np.int64)]
        while 2 ** len(self.least) <= len(depths):
            last, half = self.least[-1], 2 ** (len(self.least) - 1)
            self.least.append(np.minimum(last[:-half], last[half:]))

    def _grow(self) -> None:
        text, base, end_of_text = self.text, self.base, len(self.text)
        start, end, link, child = [0], [0], [0], {}
        node = edge = length = waiting = 0
        for i, symbol in enumerate(text):
            waiting += 1
            unlinked = 0
            while waiting:
                if not length:
                    edge = i
                key = node * base + text[edge]
                below = child.get(key)
                if below is None:
                    child[key] = len(start)
                    start.append(i), end.append(end_of_text), link.append(0)
                    if unlinked:
                        link[unlinked] = node
                        unlinked = 0
                else:
                    size = end[below] - start[below]
                    if length >= size:
                        edge, length, node = edge + size, length - size, below
                        continue
                    at = start[below] + length
                    if text[at] == symbol:
                        length += 1
                        if unlinked:
                            link[unlinked] = node
                        break
                    middle = len(start)
                    start += (start[below], i)
                    end += (at, end_of_text)
                    link += (0, 0)
                    start[below] = at
                    child[key], child[middle * base + symbol], child[middle * base + text[at]] = middle, middle + 1, below
                    if unlinked:
                        link[unlinked] = middle
                    unlinked = middle
                waiting -= 1
                if node:
                    node = link[node]
                elif length:
                    length -= 1
                    edge = i - waiting + 1
        self.start, self.end, self.child = start, end, child

    def _children(self, falling: bool) -> tuple[list[int], list[int]]:
        """All children, grouped by parent, and where each parent's begin; the end of the text always sorts first."""
        keys = np.fromiter(self.child.keys(), np.int64, len(self.child))
        nodes = np.fromiter(self.child.values(), np.int64, len(self.child))
        parent, symbol = np.divmod(keys, self.base)
        order = np.lexsort((np.where(symbol > 0, -symbol, -self.base) if falling else symbol, parent))
        return nodes[order].tolist(), np.searchsorted(parent[order], np.arange(len(self.start) + 1)).tolist()

    def _walk(self, falling: bool) -> tuple[np.ndarray, list[int]]:
        """Suffixes in the order of a depth-first tour, and the depth of the node it turns at between two of them."""
        children, first = self._children(falling)
        sizes = (np.array(self.end) - np.array(self.start)).tolist()
        whole = len(self.text)
        suffixes, turns = [], []
        stack = [(0, 0, 0)]  # a node, the depth above it and the depth at which the tour turned towards it
        while stack:
            node, above, turn = stack.pop()
            depth = above + sizes[node]
            begin, stop = first[node], first[node + 1]
            if begin == stop:
                suffixes.append(whole - depth)
                turns.append(turn)
                continue
            stack += [(below, depth, depth) for below in children[stop - 1 : begin : -1]]
            stack.append((children[begin], depth, turn))
        return np.array(suffixes), turns[1:]

    def ranks(self, falling: bool = False) -> list[int]:
        """The rank of each suffix, with symbols in rising or falling order; a prefix comes before what it begins."""
        if not falling:
            return self.place.tolist()
        order, _ = self._walk(falling=True)
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        return place.tolist()

    def common(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """How many symbols the suffixes at ``i`` and ``j`` have in common, for arrays of different positions."""
        a, b = self.place[i], self.place[j]
        low, high = np.minimum(a, b), np.maximum(a, b)
        level = np.frexp(high - low)[1] - 1
        out = np.empty(len(low), np.int64)
        for k in np.unique(level):
            of = level == k
            out[of] = np.minimum(self.least[k][low[of]], self.least[k][high[of] - 2**k])
        return out
