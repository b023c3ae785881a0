"""Find stretches of words that repeat with a fixed period, such as looping generated text or table filler.

A run is a stretch of at least ``least`` words, and at least twice its period
long, in which words one period apart are equal and which cannot be extended.
Its first two periods are two equal stretches that differ in the word before
and in the word after: a maximal pair. So runs are found as maximal pairs that
are no further apart than they are long:

1. Words become numbers, and windows of 6 words are ranked. A run repeats such
   a window, so only positions whose window occurs again in their document go on.
2. These suffixes are sorted by doubling, and common prefixes of neighbours are
   read off the ranks.
3. Suffix groups merge bottom-up, longest common prefix first. Each group keeps
   its positions by the word before them, so pairs that could be extended to
   the left are never visited.

Documents are independent: nothing is shuffled, and a task holds a few million
characters, or one longer text, at a time.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arrears.llm.common import pairwise_edges, slices

#: Words in the first window. A run of 12 words or more holds two equal windows of half its length.
WINDOW = 6


def ranks(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted order of ``values``, and for each the number of smaller ones."""
    order = np.argsort(values, kind="stable")
    ordered = values[order]
    new = np.concatenate([[True], ordered[1:] != ordered[:-1]])
    out = np.empty(len(values), np.int64)
    out[order] = np.maximum.accumulate(np.where(new, np.arange(len(values)), 0))
    return order, out


def repeated_suffixes(words: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions whose next 6 words recur in the same document, in suffix order, and the words each shares with the one before it.

    The end of every document must hold a number that occurs nowhere else.
    """
    n = len(words)
    ahead = lambda values, by: values[np.minimum(np.arange(n) + by, n - 1)]
    two = ranks(words.astype(np.int64) * (int(words.max(initial=0)) + 1) + ahead(words, 1))[1]
    four = ranks(two * n + ahead(two, 2))[1]
    six = ranks(four * n + ahead(two, 4))[1]
    order, rank = ranks(doc.astype(np.int64) * n + six)
    levels, size = [rank], WINDOW
    ordered = rank[order]
    again = np.concatenate([[False], ordered[1:] == ordered[:-1]])
    found = order[again | np.concatenate([again[1:], [False]])]
    open_ = found
    while len(open_):
        rank, follow = levels[-1], levels[-1][np.minimum(open_ + size, n - 1)]
        by = np.lexsort((follow, rank[open_]))
        open_, follow = open_[by], follow[by]
        own, at = rank[open_], np.arange(len(open_))
        group = np.concatenate([[True], own[1:] != own[:-1]])
        part = group | np.concatenate([[True], follow[1:] != follow[:-1]])
        first = np.maximum.accumulate(np.where(group, at, 0))
        refined = rank.copy()
        refined[open_] = own + np.maximum.accumulate(np.where(part, at, 0)) - first
        levels.append(refined)
        alone = part & np.concatenate([part[1:], [True]])
        open_, size = open_[~alone], size * 2
    found = found[np.argsort(levels[-1][found])]
    left, right = found[:-1], found[1:]
    shared = np.zeros(len(left), np.int64)
    for k in range(len(levels) - 1, -1, -1):
        a, b = np.minimum(left + shared, n - 1), np.minimum(right + shared, n - 1)
        shared += np.where(levels[k][a] == levels[k][b], WINDOW << k, 0)
    for _ in range(WINDOW - 1):
        a, b = np.minimum(left + shared, n - 1), np.minimum(right + shared, n - 1)
        same = (words[a] == words[b]) & (shared >= WINDOW)
        if not same.any():
            break
        # A pair stops for good at its first difference: the same words are compared again and differ again.
        shared += same
    return found, np.concatenate([[0], shared]) if len(found) else shared


class Group:
    """Positions with a common prefix, sorted: all of them, and by the word before them."""

    __slots__ = ("all", "by_left")

    def __init__(self, position: int, left: int):
        self.all, self.by_left = [position], {left: [position]}


def merge(a: Group, b: Group, shared: int, before: list[int], least: int, out: list[tuple[int, int, int]]) -> Group:
    """Unite two groups whose members share ``shared`` words; add the runs (start, length, period) that their pairs form."""
    if len(a.all) < len(b.all):
        a, b = b, a
    for p in b.all:
        low, high = bisect_left(a.all, p - shared), bisect_right(a.all, p + shared)
        if low == high:
            continue
        left = before[p]
        own = a.by_left.get(left)
        others = high - low - (bisect_right(own, p + shared) - bisect_left(own, p - shared) if own else 0)
        # Close occurrences form a chain with one word before all but the first, so the others stand at the ends.
        k, last = low, high - 1
        while others:
            for q in {a.all[k], a.all[last]}:
                if before[q] != left:
                    others -= 1
                    period = abs(p - q)
                    if shared + period >= least:
                        out.append((min(p, q), shared + period, period))
            k, last = k + 1, last - 1
    for left, positions in b.by_left.items():
        held = a.by_left.setdefault(left, [])
        for p in positions:
            insort(held, p)
            insort(a.all, p)
    return a


def runs_of(words: np.ndarray, doc: np.ndarray, least: int) -> np.ndarray:
    """Rows (start, length, period) of all runs, sorted by start and period."""
    found, shared = repeated_suffixes(words, doc)
    before, out, waiting, group = [-1, *words.tolist()], [], [], None
    for position, common in zip(found.tolist(), shared.tolist()):
        while waiting and waiting[-1][0] >= common:
            length, other = waiting.pop()
            group = merge(other, group, length, before, least, out)
        if common >= WINDOW:
            waiting.append((common, group))
        group = Group(position, before[position])
    while waiting:
        length, other = waiting.pop()
        group = merge(other, group, length, before, least, out)
    # Multiples of a period describe the same stretch: the smallest one stays.
    smallest: dict[tuple[int, int], int] = {}
    for start, length, period in out:
        smallest[start, length] = min(period, smallest.get((start, length), period))
    rows = sorted((start, period, length) for (start, length), period in smallest.items())
    return np.array([(s, n, p) for s, p, n in rows], np.int64).reshape(-1, 3)


def periodic_runs(docs: DataFrame, least: int = 12, chars: int = 4_000_000) -> DataFrame:
    """Per document: ``doc_id``, ``n_words``, ``runs`` (start word, length and period of each) and ``collapsed``.

    Words are what stands between ASCII white space. ``collapsed`` is the text
    without the words that repeat a run's first period, joined by single
    spaces. Null, empty and blank texts have no words, no runs and an empty
    ``collapsed``. Repeated rows are each reported; null ids stay null; other
    columns are ignored. A text longer than ``chars`` is handled whole, alone.
    """
    if least < 2 * WINDOW:
        raise ValueError(f"runs must have {2 * WINDOW} words or more")

    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in slices(frames, chars):
            texts = [(text or "").encode().split() for text in frame["text"]]
            sizes = np.array([len(t) for t in texts], np.int64)
            ends = np.cumsum(sizes + 1)
            starts = ends - sizes - 1
            flat = pa.array([w for t in texts for w in t], pa.large_binary()).dictionary_encode()
            words = np.empty(int(ends[-1]), np.int64)
            inside = np.ones(len(words), bool)
            inside[ends - 1] = False
            words[inside] = flat.indices.to_numpy(zero_copy_only=False)
            words[ends - 1] = len(flat.dictionary) + np.arange(len(texts))
            doc = np.repeat(np.arange(len(texts)), sizes + 1)
            runs = runs_of(words, doc, least)
            columns: list[list] = [[[] for _ in texts] for _ in range(3)]
            homes = doc[runs[:, 0]]
            for a, b in pairwise_edges(homes):
                k = int(homes[a])
                own = runs[a:b]
                kept = np.ones(len(texts[k]), bool)
                for column, values in zip(columns, (own[:, 0] - starts[k], own[:, 1], own[:, 2])):
                    column[k] = values.tolist()
                for start, length, period in zip(*(c[k] for c in columns)):
                    kept[start + period:start + length] = False
                texts[k] = [texts[k][i] for i in np.flatnonzero(kept).tolist()]
            yield pd.DataFrame({"doc_id": frame["doc_id"].astype("Int64").to_numpy(object), "n_words": sizes,
                                "start": columns[0], "length": columns[1], "period": columns[2],
                                "collapsed": [b" ".join(t).decode() for t in texts]})

    found = docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(
        search, "doc_id long, n_words long, start array<long>, length array<long>, period array<long>, collapsed string")
    return found.select("doc_id", "n_words", F.arrays_zip("start", "length", "period").alias("runs"), "collapsed")
