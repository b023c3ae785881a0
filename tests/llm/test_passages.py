"""Benchmark passages against comparing all words. All texts are made up for the tests."""

import random

import pytest

from arrears.llm import decontaminate

RNG = random.Random(8)


def words(n):
    return " ".join(RNG.choice(["alpha", "Beta", "c3", "d", "é"]) for _ in range(n))


def plain(docs, items, length):
    """Hit words and matching items of each text, window by window."""
    split = lambda text: [w.decode() for w in decontaminate.words_of(text)]
    out = []
    for doc, text in docs:
        own, hit, found = split(text), set(), set()
        for item, body in items:
            other = split(body)
            for k in range(max(1, len(other) - length + 1) if other else 0):
                window = other[k:k + length]
                for i in range(len(own) - len(window) + 1):
                    if own[i:i + len(window)] == window:
                        hit.update(range(i, i + len(window)))
                        found.add(item or "")
        out.append((str(doc), len(own), len(hit), sorted(found)))
    return sorted(out)


@pytest.mark.parametrize("block", [10_000_000, 60])
def test_equals_comparing_all_words(spark, block):
    items = [(f"i{k}", words(RNG.randint(1, 9))) for k in range(25)] + [(None, words(5)), ("i0", None), ("i26", ""), ("i27", "?!")]
    docs = [(k, words(RNG.randint(0, 80))) for k in range(80)] + [(3, words(30)), (None, words(30)), (90, None), (91, "")]
    docs += [(92, items[3][1]), (92, items[3][1])]
    got = decontaminate.contamination(spark.createDataFrame(docs, "doc_id long, text string").repartition(5),
                                      spark.createDataFrame(items, "item_id string, text string"), 5, block).collect()
    assert sorted((str(r.doc_id), r.n_words, r.n_hit, list(r["items"])) for r in got) == plain(docs, items, 5)
    assert all(r.contaminated == (r.n_hit > 0) for r in got)


def test_numbers_of_late_partitions(spark):
    """A table of 4 TB and more has partition numbers beyond 2^15."""
    import pandas as pd

    shard = 40_000 << 24
    index = [b.to_pandas() for b in decontaminate.shard_rows(shard, [7], [5], [decontaminate.Terms().of(
        decontaminate.words_of("one two three four five"))])]
    found = decontaminate.find_passages(spark.createDataFrame(
        [tuple(None if v is None else (v.tolist() if hasattr(v, "tolist") else v) for v in r) for r in pd.concat(index).astype(object).where(
            pd.concat(index).notna(), None).itertuples(index=False, name=None)], decontaminate.INDEX), [("i", "two three")], 2).first()
    assert (found.shard, found.doc_id, found["items"]) == (shard, 7, ["i"])
