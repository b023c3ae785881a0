"""Join documents whose word n-gram sets are alike: MinHash banding, then exact checks.

1. Texts with equal n-gram sets form one class; its lowest id represents it.
2. Each class gets MinHash values in bands. Classes that share a band are
   candidates; their connected groups hold every possible partner.
3. Each class's whole n-gram set goes to its group once. A group is checked in
   square blocks of classes, so no task holds more than two blocks of sets, and
   only link counts and a spanning forest of links leave a block, never pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arrears.llm.common import id_order, settle, slices, text_of

#: Odd multipliers of the MinHash functions.
MIX = np.random.Generator(np.random.PCG64(4)).integers(0, 2**63, 512, np.uint64) * np.uint64(2) + np.uint64(1)


def bands_for(similarity: float, recall: float, rows: int) -> int:
    """Bands of ``rows`` values with which a pair at ``similarity`` meets with probability ``recall``."""
    return math.ceil(math.log(1 - recall) / math.log(1 - similarity**rows))


class WordHashes(dict):
    def __missing__(self, word: str) -> int:
        if len(self) > 500_000:
            self.clear()
        found = self[word] = xxhash.xxh3_64_intdigest(word)
        return found


def ngram_set(text: str, n: int, hashes: WordHashes) -> np.ndarray:
    """Sorted distinct hashes of the word n-grams; a text of fewer words is one n-gram, an empty one has none."""
    words = text.lower().split()
    own = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    count = max(1, len(own) - n + 1) if len(own) else 0
    grams = np.zeros(count, np.uint64)
    for k in range(min(n, len(own))):
        grams = (grams ^ own[k:k + count]) * np.uint64(0x9E3779B97F4A7C15)
        grams ^= grams >> np.uint64(32)
    grams.sort()
    return grams[np.concatenate([[True], grams[1:] != grams[:-1]])] if count else grams


def signatures(docs: DataFrame, n: int, rows: int, bands: int) -> DataFrame:
    """Per document: ``id``, ``row``, ``content`` (digest of its n-gram set) and ``keys`` (one hash per band)."""

    def sign(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes, mix = WordHashes(), MIX[:rows * bands, None]
        for frame in slices(frames, 4_000_000):
            content, keys = [], []
            for text in frame["text"]:
                grams = ngram_set(text, n, hashes)
                content.append(xxhash.xxh3_64_intdigest(grams.tobytes()) - 2**63)
                if not len(grams):
                    keys.append([])
                    continue
                least = np.full(rows * bands, 2**64 - 1, np.uint64)
                for a in range(0, len(grams), 4096):
                    mixed = grams[a:a + 4096] * mix
                    least = np.minimum(least, (mixed ^ (mixed >> np.uint64(31))).min(axis=1))
                keys.append([xxhash.xxh3_64_intdigest(least[b * rows:(b + 1) * rows].tobytes(), b) - 2**63
                             for b in range(bands)])
            yield pd.DataFrame({"id": frame["id"].to_numpy(), "row": frame["row"].to_numpy(),
                                "content": content, "keys": keys})

    return docs.mapInPandas(sign, "id long, row long, content long, keys array<long>")


def connected(edges: DataFrame) -> DataFrame:
    """``node`` and ``group`` (lowest node of its connected group) of all nodes of ``edges`` (``a``, ``b``).

    Each round gives every node the lowest label among itself and its partners,
    and then that label's own label, until none changes.
    """
    both = settle(edges.where("a <> b").select("a", "b").unionAll(edges.where("a <> b").select("b", "a")).distinct())
    labels = settle(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("group")))
    while True:
        near = both.join(labels, F.col("b") == F.col("node")).groupBy("a").agg(F.min("group").alias("near"))
        lower = labels.join(near, F.col("node") == F.col("a")).select(
            "node", F.col("group").alias("old"), F.least("group", "near").alias("group"))
        jump = labels.select(F.col("node").alias("at"), F.col("group").alias("next"))
        after = settle(lower.join(jump, F.col("group") == F.col("at")).select("node", "old", F.least("group", "next").alias("group")))
        labels = after.select("node", "group")
        if after.where("group <> old").isEmpty():
            return labels


def common_counts(left: list[np.ndarray], right: list[np.ndarray], width: int = 4096) -> np.ndarray:
    """Sizes of the intersections of all ``left`` with all ``right`` sets, by products of 0/1 matrices."""
    values, at = np.unique(np.concatenate(left + right), return_inverse=True)
    owner = np.repeat(np.arange(len(left) + len(right)), [len(s) for s in left + right])
    on_left = owner < len(left)
    shared = np.zeros(len(values), bool)
    shared[at[on_left]] = True
    again = np.zeros(len(values), bool)
    again[at[~on_left]] = True
    columns = np.cumsum(shared & again) - 1
    kept = (shared & again)[at]
    owner, at, on_left = owner[kept], columns[at[kept]], on_left[kept]
    out = np.zeros((len(left), len(right)), np.float32)
    for a in range(0, int(columns[-1]) + 1 if len(columns) else 0, width):
        one = (at >= a) & (at < a + width)
        x, y = np.zeros((len(left), width), np.float32), np.zeros((len(right), width), np.float32)
        x[owner[one & on_left], at[one & on_left] - a] = 1
        y[owner[one & ~on_left] - len(left), at[one & ~on_left] - a] = 1
        out += x @ y.T
    return out


def forest(a: np.ndarray, b: np.ndarray, n: int) -> list[tuple[int, int]]:
    """Of the links ``a[i]``-``b[i]`` among ``n`` nodes, the (root, node) stars of their connected groups."""
    label = np.arange(n)
    while True:
        low = np.minimum(label[a], label[b])
        after = label.copy()
        np.minimum.at(after, a, low)
        np.minimum.at(after, b, low)
        after = after[after]
        if (after == label).all():
            return [(r, k) for k, r in enumerate(label.tolist()) if r != k]
        label = after


def with_row(docs: DataFrame) -> DataFrame:
    """``docs`` with ``_row``, which tells apart documents that share an id, or have none, by their text."""
    return docs.withColumn("_row", F.xxhash64(id_order("doc_id"), text_of()))


def similar_documents(docs: DataFrame, similarity: float = 0.8, n: int = 5, recall: float = 0.9999, rows: int = 6,
                      block: int = 512) -> DataFrame:
    """Per document: ``doc_id``, ``text_class``, ``n_links`` and ``class_id``.

    ``text_class`` is the lowest id with the same n-gram set, ``n_links`` the
    number of other text classes with a Jaccard similarity of ``similarity`` or
    more, ``class_id`` the lowest id of the group connected by such links.
    A pair at exactly ``similarity`` becomes a candidate with probability
    ``recall``; everything after that is exact. Texts without words, nulls
    included, are alike to nothing: each is its own class. Repeated rows are
    reported each for itself, and so are different texts with one id; null ids
    count as the lowest. Other columns are ignored.
    """
    found = grouped(docs, similarity, n, recall, rows, block)
    ids = [F.expr(f"nullif({c}, {-2**63})").alias(a) for c, a in
           (("id", "doc_id"), ("text_first.id", "text_class"), ("class_first.id", "class_id"))]
    return found.select(ids[0], ids[1], "n_links", ids[2])


def one_of_each(docs: DataFrame, similarity: float = 0.8, n: int = 5, recall: float = 0.9999, rows: int = 6,
                block: int = 512) -> DataFrame:
    """``docs`` with one document of each group of ``similar_documents``: the one with the lowest id."""
    first = grouped(docs, similarity, n, recall, rows, block).where("row = class_first.row").select(F.col("row").alias("_row"))
    return with_row(docs).join(first, "_row", "left_semi").dropDuplicates(["_row"]).select(*docs.columns)


def grouped(docs: DataFrame, similarity: float, n: int, recall: float, rows: int, block: int) -> DataFrame:
    """Per document ``id``, ``row``, ``n_links`` and the first (``id``, ``row``) of its text class and of its group."""
    texts = with_row(docs).select(id_order("doc_id").alias("id"), F.col("_row").alias("row"), text_of().alias("text"))
    signed = settle(signatures(texts, n, rows, bands_for(similarity, recall, rows)).withColumn(
        "content", F.when(F.size("keys") == 0, F.col("row")).otherwise(F.col("content"))))
    classes = settle(signed.groupBy("content").agg(F.min(F.struct("id", "row")).alias("text_first"), F.first("keys").alias("keys")))
    keyed = classes.select("content", F.explode("keys").alias("key"))
    hubs = settle(keyed.groupBy("key").agg(F.min("content").alias("hub"), F.count("*").alias("n"))
                  .where("n > 1").drop("n"))
    # A class is linked to its lowest hub, and that one to the class's other hubs: few links even in a large group.
    own = settle(keyed.join(hubs, "key").groupBy("content").agg(F.min("hub").alias("a"), F.collect_set("hub").alias("others")))
    candidates = connected(own.select("a", F.col("content").alias("b")).unionAll(
        own.select("a", F.explode("others").alias("b")).distinct()))
    members = candidates.join(classes, F.col("node") == F.col("content")).select("node", "group", F.col("text_first.row").alias("row"))
    checked = settle(check_groups(texts, members, similarity, n, block))
    links = checked.groupBy(F.col("node").alias("content")).agg(F.sum("links").alias("n_links"))
    joined = connected(checked.where("root IS NOT NULL").select(F.col("root").alias("a"), F.col("node").alias("b")))
    joined = joined.select(F.col("node").alias("content"), "group")
    firsts = joined.join(classes, "content").groupBy("group").agg(F.min("text_first").alias("class_first"))
    found = (classes.select("content", "text_first").join(links, "content", "left")
             .join(joined.join(firsts, "group").drop("group"), "content", "left"))
    found = settle(found.select("content", "text_first", F.coalesce("n_links", F.lit(0)).alias("n_links"),
                                F.coalesce("class_first", "text_first").alias("class_first")))
    return signed.select("id", "row", "content").join(found, "content").drop("content")


def check_groups(texts: DataFrame, candidates: DataFrame, similarity: float, n: int, block: int) -> DataFrame:
    """Exact links within candidate groups: ``node``, ``links`` and ``root`` (a linked node, or null), one or more rows a node.

    ``candidates`` are ``node``, ``group`` and the ``row`` of ``texts`` that holds the node's text.
    """
    sizes = settle(candidates.groupBy("group").agg(F.ceil(F.count("*") / block).cast("int").alias("blocks")))
    members = candidates.join(sizes, "group").withColumn("own", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
    members = texts.select("row", "text").join(members, "row").dropDuplicates(["row"])
    # Block k of a group meets each block, itself included, once: the pair (low, high) is one unit of work.
    work = members.withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)"))).select(
        "group", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "own", "node", "text")

    def check(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes, held, key = WordHashes(), [], None
        for frame in frames:
            for group, low, high, own, node, text in frame.itertuples(index=False, name=None):
                if key != (group, low, high):
                    if held:
                        yield links_of(held, key[1] == key[2], similarity)
                    key, held = (group, low, high), []
                held.append((own == low, node, ngram_set(text, n, hashes)))
        if held:
            yield links_of(held, key[1] == key[2], similarity)

    return (work.repartition("group", "low", "high").sortWithinPartitions("group", "low", "high")
            .mapInPandas(check, "node long, links long, root long"))


def links_of(held: list[tuple[bool, int, np.ndarray]], same: bool, similarity: float) -> pd.DataFrame:
    left = [h for h in held if h[0]]
    right = left if same else [h for h in held if not h[0]]
    if not left or not right:
        return pd.DataFrame({"node": [], "links": [], "root": []})
    common = common_counts([h[2] for h in left], [h[2] for h in right])
    sizes = [np.array([len(h[2]) for h in side], np.float32) for side in (left, right)]
    linked = common >= similarity * (sizes[0][:, None] + sizes[1] - common) - 1e-3
    if same:
        np.fill_diagonal(linked, False)
    nodes = np.array([h[1] for h in left] + ([] if same else [h[1] for h in right]), np.int64)
    a, b = np.nonzero(linked)
    stars = forest(a, b if same else b + len(left), len(nodes))
    counts = linked.sum(axis=1) if same else np.concatenate([linked.sum(axis=1), linked.sum(axis=0)])
    some = np.flatnonzero(counts)
    return pd.concat([
        pd.DataFrame({"node": nodes[some], "links": counts[some], "root": pd.array([pd.NA] * len(some), "Int64")}),
        pd.DataFrame({"node": [nodes[k] for _, k in stars], "links": 0,
                      "root": pd.array([nodes[r] for r, _ in stars], "Int64")})])
