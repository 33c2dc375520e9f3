"""Stretches of text that repeat a few words over and over, and texts with one copy of each left.

A run is a stretch whose words recur at a fixed distance, its period, and that can't be extended. Within a run, the
words of one period form a Lyndon word at some place: the longest one that starts there, with words in rising or in
falling order. So these two candidates of each place are extended to both sides as far as their period holds, and all
runs are found. Suffix trees of the text and of its reversal give the length of each extension in constant time.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from barwise.llm.suffix_tree import SuffixTree
from barwise.llm.text import text_bytes, with_columns


def _frequent(values: np.ndarray, times: int, least: int) -> list[tuple[int, int]]:
    """The longest stretches, of ``least`` values or more, each of whose values occurs ``times`` times in the stretch.

    Values that are too rare cut a stretch, and its parts are looked at again.
    """
    found, left = [], [(0, len(values))]
    while left:
        low, high = left.pop()
        if high - low < least:
            continue
        _, which, often = np.unique(values[low:high], return_inverse=True, return_counts=True)
        cuts = np.flatnonzero(often[which] < times)
        if not len(cuts):
            found.append((low, high))
            continue
        edges = np.concatenate(([-1], cuts, [high - low])) + low
        left += [(a + 1, b) for a, b in zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True) if b - a > least]
    return sorted(found)


def _repetitive(words: np.ndarray, times: int, least: int) -> list[tuple[int, int]]:
    """Stretches that hold all runs. A run repeats each of its words, and all but once each three words in a row."""
    found, least = [], max(times, least)
    for low, high in _frequent(words, times, least):
        own = np.unique(words[low:high], return_inverse=True)[1]
        pairs = np.unique(own[:-1] * len(own) + own[1:], return_inverse=True)[1]
        threes = pairs[:-1] * len(own) + own[2:]
        # A run of one word has its length less two of them.
        found += [(low + a, low + b + 2) for a, b in _frequent(threes, min(times - 1, least - 2), least - 2)]
    return found


def _next_smaller(ranks: list[int]) -> np.ndarray:
    """For each place, the next one with a smaller rank: there its longest Lyndon word ends."""
    after, stack = [0] * (len(ranks) - 1), []
    for i, rank in enumerate(ranks):
        while stack and ranks[stack[-1]] > rank:
            after[stack.pop()] = i
        stack.append(i)
    return np.array(after)


def runs(words: np.ndarray, times: int = 4, least: int = 6) -> list[tuple[int, int, int]]:
    """(start, length, period) of all runs that have ``times`` periods (2 or more) and ``least`` words, at least."""
    found = []
    for low, high in _repetitive(words, times, least):
        symbols = (np.unique(words[low:high], return_inverse=True)[1] + 1).tolist()
        n = len(symbols)
        ahead, back = SuffixTree(symbols), SuffixTree(symbols[::-1])
        here = np.arange(n)
        pairs = [(here, _next_smaller(ahead.ranks(falling)) - here) for falling in (False, True)]
        start, period = (np.concatenate(x) for x in zip(*pairs, strict=True))
        start, period = start[period * times <= n], period[period * times <= n]
        if not len(start):
            continue
        right = ahead.common(start, start + period)  # position n is the end of the text, which matches nothing
        left = back.common(n - start, n - start - period)
        length = left + period + right
        good = length >= np.maximum(least, times * period)
        rows = np.stack((start - left + low, length, period), axis=1)[good]
        found += map(tuple, np.unique(rows, axis=0).tolist())
    return sorted(found, key=lambda run: (run[0], run[2]))


def collapse_runs(docs: DataFrame, times: int = 4, least: int = 6, keep: list[str] | None = None) -> DataFrame:
    """Adds runs and collapsed to documents with a column text; columns of those names are replaced.

    Words are runs of characters other than space and ``\\t \\n \\v \\f \\r``, told apart by case. ``runs`` has start (the
    number of its first word, from 0), length and period in words, sorted by start and period. ``collapsed`` is the text
    with single spaces and only the first period of each run. A null or empty text has no runs and collapses to an
    empty one. ``keep`` names the columns that stay, all by default.
    """

    def make(batch: pa.RecordBatch) -> list[pa.Array]:
        listed, texts = [], []
        for text in text_bytes(batch.column("text")):
            words = text.split()
            numbers: dict[bytes, int] = {}
            own = runs(np.array([numbers.setdefault(w, len(numbers)) for w in words], np.int64), times, least)
            stays = np.ones(len(words), bool)
            for start, length, period in own:
                stays[start + period : start + length] = False
            listed.append([{"start": s, "length": n, "period": p} for s, n, p in own])
            texts.append(b" ".join([w for w, s in zip(words, stays.tolist(), strict=True) if s] if own else words))
        kind = pa.list_(pa.struct([(f, pa.int64()) for f in ("start", "length", "period")]))
        return [pa.array(listed, kind), pa.array(texts, pa.binary()).cast(pa.string())]

    fields = "runs array<struct<start: long, length: long, period: long>>, collapsed string"
    return with_columns(docs, make, fields, keep)
