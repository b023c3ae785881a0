"""Document fingerprints from prefix polynomial hashes.

One pass over a text gives an array of prefix hashes. From it the hash of any
span follows in constant time, so spans of one or two texts can be compared
without reading them again, and the longest common extension of two positions
is found by binary search. A fingerprint is the hash of the whole text plus a
bottom-k sample of the hashes of all its spans of a fixed length.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arrears.llm.common import LOWEST_ID, in_id_ranges, partitions, range_starts

PRIME = np.uint64(2**31 - 1)
BASES = (1_000_003, 1_500_450_271)
SPAN = 24
SAMPLE = 64


def _mod(x: np.ndarray) -> np.ndarray:
    """Remainder by the Mersenne prime 2^31 - 1 of values below 2^63, without division."""
    x = (x & PRIME) + (x >> np.uint64(31))
    x = (x & PRIME) + (x >> np.uint64(31))
    return np.where(x >= PRIME, x - PRIME, x)


class Powers:
    """Powers of a base and of its inverse, grown to the longest text so far."""

    def __init__(self, base: int):
        self.up, self.down = (self._first(b) for b in (base, pow(base, -1, int(PRIME))))

    @staticmethod
    def _first(base: int) -> np.ndarray:
        return np.array([1, base], np.uint64)

    def upto(self, n: int) -> Powers:
        while len(self.up) <= n:
            for name in ("up", "down"):
                have = getattr(self, name)
                step = _mod(have[-1:] * have[1])  # base to the power len(have)
                setattr(self, name, np.concatenate([have, _mod(have * step)]))
        return self


POWERS = [Powers(b) for b in BASES]


def codes_of(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


class PrefixHashes:
    """Span hashes of one text, 62 bits each."""

    def __init__(self, text: str):
        codes = codes_of(text).astype(np.uint64) + np.uint64(1)
        self.n = len(codes)
        self.arrays = []
        for powers in POWERS:
            terms = _mod(codes * powers.upto(self.n).up[:self.n])
            self.arrays.append(_mod(np.concatenate([np.zeros(1, np.uint64), np.cumsum(terms, dtype=np.uint64)])))

    def spans(self, starts: np.ndarray | slice, stops: np.ndarray | slice) -> np.ndarray:
        """Hashes of the spans ``[start, stop)``; equal spans have equal hashes wherever they stand."""
        first, second = (_mod(_mod(h[stops] + PRIME - h[starts]) * p.down[:self.n + 1][starts])
                         for h, p in zip(self.arrays, POWERS))
        return first << np.uint64(31) | second

    def span(self, start: int, stop: int) -> int:
        """``spans`` for one span, in plain integers."""
        first, second = ((int(h[stop]) - int(h[start])) * int(p.down[start]) % int(PRIME)
                         for h, p in zip(self.arrays, POWERS))
        return first << 31 | second

    def common_extension(self, i: int, other: PrefixHashes, j: int) -> int:
        """Length of the longest common text that starts at ``i`` here and at ``j`` in ``other``."""
        low, high = 0, min(self.n - i, other.n - j)
        while low < high:
            middle = (low + high + 1) // 2
            if self.span(i, i + middle) == other.span(j, j + middle):
                low = middle
            else:
                high = middle - 1
        return low

    @cached_property
    def fingerprint(self) -> str:
        """Hex: 16 digits for the whole text, then 10 for each sampled span, ascending."""
        whole = self.span(0, self.n)
        if self.n > SPAN:
            hashes = self.spans(slice(0, self.n - SPAN + 1), slice(SPAN, self.n + 1))
        else:
            hashes = np.array([whole], np.uint64)
        mixed = hashes * np.uint64(0x9E3779B97F4A7C15)
        mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(24)
        mixed.sort()
        smallest = mixed[np.concatenate([[True], mixed[1:] != mixed[:-1]])][:SAMPLE]
        return f"{whole:016x}" + "".join(f"{v:010x}" for v in smallest.tolist())


def likeness(a: str, b: str) -> float:
    """Estimated share (0 to 1) of their spans that two texts have in common; 1 for equal texts.

    The smallest sampled values of both texts together are a random sample of
    all their distinct spans; those present in both estimate the Jaccard
    similarity J, and 2J / (1 + J) is the common share.
    """
    if a[:16] == b[:16]:
        return 1.0
    one, two = ({x[i:i + 10] for i in range(16, len(x), 10)} for x in (a, b))
    sample = sorted(one | two)[:SAMPLE]
    jaccard = sum(v in one and v in two for v in sample) / len(sample)
    return 2 * jaccard / (1 + jaccard)


SCHEMA = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
          "near_edited double, near_next double, common_prefix long")


def compare_with_edits(docs: DataFrame, edited_share: int = 4) -> DataFrame:
    """Fingerprint each document, an edited version of it and its successor, and compare them.

    The edited text replaces the last ``floor(n / edited_share)`` code points by
    the first as many of the next document in id order (after the last: the
    first). ``common_prefix`` is the longest common extension of text and
    edited text from their starts. A null text is empty. Null ids come first in
    the order; rows with equal ids follow each other by text. Other columns are
    ignored. A single document is its own successor.
    """
    docs = docs.select("doc_id", "text")
    starts = range_starts(docs, "doc_id", partitions(docs.sparkSession))
    ordered = in_id_ranges(docs, "doc_id", starts, with_next=True).select("_range", "_next", "_key", "text")

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for frame in frames:
            rows = []
            for part, follows, key, text in frame.itertuples(index=False, name=None):
                text = text or ""
                if held and held[0] == part:
                    hashes = None if follows and text == held[2] else PrefixHashes(text)
                    rows.append(_compared(*held[1:], text, hashes, edited_share))
                    held = None if follows else (part, key, text, hashes)
                elif not follows:
                    held = part, key, text, PrefixHashes(text)
            yield pd.DataFrame(rows, columns=[c.split()[0] for c in SCHEMA.split(", ")])

    return ordered.mapInPandas(compare, SCHEMA).withColumn("doc_id", F.expr(f"nullif(doc_id, {LOWEST_ID})"))


def _compared(key: int, text: str, hashes: PrefixHashes, after: str, after_hashes: PrefixHashes | None,
              edited_share: int) -> tuple:
    swapped = hashes.n // edited_share
    edited = text[:len(text) - swapped] + after[:swapped]
    edited_hashes = PrefixHashes(edited)
    own, changed = hashes.fingerprint, edited_hashes.fingerprint
    following = (after_hashes or hashes).fingerprint
    return (key, hashes.n, hashlib.sha256(edited.encode()).hexdigest(), own, changed, likeness(own, changed),
            likeness(own, following), hashes.common_extension(0, edited_hashes, 0))
