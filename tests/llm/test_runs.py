"""Periodic runs against trying every period. All texts are made up for the tests."""

import random

import numpy as np

from arrears.llm import runs

RNG = random.Random(2)


def by_period(words, least=12):
    """Runs (start, length, smallest period) by comparing the words with themselves shifted by every period."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        i = 0
        while i + period < len(words):
            end = i
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end > i and end - i + period >= max(least, 2 * period):
                found.setdefault((i, end - i + period), period)
            i = max(end, i + 1) if end > i else i + 1
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


def looping():
    words = [RNG.choice("abcd"[:RNG.randint(1, 4)]) for _ in range(RNG.randint(0, 80))]
    for _ in range(RNG.randint(0, 3)):
        if len(words) > 5:
            a = RNG.randrange(len(words))
            period = RNG.randint(1, max(1, (len(words) - a) // 2))
            for i in range(a, RNG.randint(a, len(words))):
                words[i] = words[a + (i - a) % period]
    return words


def test_equals_trying_every_period(spark):
    texts = [looping() for _ in range(400)] + [["a"] * 5000, ["é", "b", "c"] * 700]
    rows = [(i, " ".join(w), "old") for i, w in enumerate(texts)]
    rows += [(900, None, None), (901, "", None), (902, " \n", None), (None, "x y\t" * 12, None), (3, rows[3][1], None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string").repartition(3)
    for chars in (4_000_000, 200):
        got = sorted((r.doc_id is None, r.doc_id or 0, r.n_words, [tuple(x) for x in r.runs], r.collapsed)
                     for r in runs.periodic_runs(docs, chars=chars).collect())
        expected = []
        for doc, text, _ in rows:
            words = [w.decode() for w in (text or "").encode().split()]
            found, kept = by_period(words) if len(words) < 5000 else [(0, 5000, 1)], np.ones(len(words), bool)
            for start, length, period in found:
                kept[start + period:start + length] = False
            expected.append((doc is None, doc or 0, len(words), found, " ".join(w for w, k in zip(words, kept) if k)))
        assert got == sorted(expected)


def test_no_documents(spark):
    assert runs.periodic_runs(spark.createDataFrame([], "doc_id long, text string")).count() == 0
