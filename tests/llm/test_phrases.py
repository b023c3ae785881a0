"""Phrase mining against plain counting. All texts are made up for the tests."""

import random
import re
from collections import Counter, defaultdict

import pytest

from arrears.llm import phrases

RNG = random.Random(11)
WORDS = ["New", "york", "city", "of", "the", "é", "x-1", " ", "ab"]


def text():
    return "".join(RNG.choice(WORDS) + RNG.choice([" ", " ", " ", "\t ", ". ", "\n", ", "]) for _ in range(RNG.randint(1, 60)))


ROWS = [(i, text(), RNG.choice(["en", "de", None])) for i in range(120)] + [
    (1, "new york new york " * 30, "en"), (1, "new york new york " * 30, "en"), (None, "", "en"), (200, None, "fr"), (201, " \n.", None)]


def plain(rows, support, longest, top):
    """All counts by a loop over every phrase, then the rules in turn."""
    counts, totals, out = defaultdict(Counter), Counter(), []
    for _, body, lang in rows:
        lang = lang or "und"
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), body or "")
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", lowered):
            words = re.findall("[^ \t]+", piece)
            totals[lang] += len(words)
            for size in range(1, longest + 1):
                counts[lang].update(" ".join(words[i:i + size]) for i in range(len(words) - size + 1))
    for lang, found in counts.items():
        frequent = {p: a for p, a in found.items() if a >= support and " " in p}
        inside = {q for p, a in frequent.items() for q, b in frequent.items()
                  if len(q) < len(p) and f" {q} " in f" {p} " and 100 * a >= 50 * b}
        ranked = []
        for p, a in frequent.items():
            w = p.split(" ")
            cuts = [(" ".join(w[:k]), " ".join(w[k:])) for k in range(1, len(w))]
            score, _, left, right = min((10**6 * a * a // (found[x] * found[y]), k, found[x], found[y])
                                        for k, (x, y) in enumerate(cuts))
            if p not in inside:
                ranked.append((-score, -a, p.encode(), left, right))
        out += [(lang, rank, p.decode(), -a, left, right, totals[lang], -score)
                for rank, (score, a, p, left, right) in enumerate(sorted(ranked)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize("longest, top, shards, chars", [(3, 2000, 2, 6_000_000), (4, 25, 3, 300), (2, 5, 1, 1)])
def test_equals_plain_counting(spark, longest, top, shards, chars):
    docs = spark.createDataFrame([(*r, "old") for r in ROWS], "doc_id long, text string, lang string, rank string").repartition(5)
    got = phrases.collocations(docs, support=6, longest=longest, top=top, shards=shards, chars=chars)
    assert sorted(map(tuple, got.collect())) == plain(ROWS, 6, longest, top)


def test_no_documents(spark):
    assert phrases.collocations(spark.createDataFrame([], "doc_id long, text string, lang string")).count() == 0


def test_large_counts_stay_exact(spark):
    """A product beyond 64 bits must not round: counts of 3 billion, one apart."""
    row = spark.sql("SELECT (1000000 * (CAST(3000000000 AS DECIMAL(19, 0)) * CAST(3000000000 AS DECIMAL(19, 0))))"
                    " div (CAST(3000000001 AS DECIMAL(19, 0)) * CAST(3000000000 AS DECIMAL(19, 0))) AS score").first()
    assert row.score == 10**6 * 3000000000**2 // (3000000001 * 3000000000)
