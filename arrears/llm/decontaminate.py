"""Find benchmark passages in training documents with a positional inverted index.

The index is cut into shards of whole documents. Per shard and term it stores
the ascending word positions of the term. A phrase is looked up from its rarest
term: that term's positions give the possible starts, and each further term,
rarer ones first, keeps the starts for which it stands at its own offset.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from arrears.llm.common import LOWEST_ID, id_order, new_folder, settle, slices

#: Digits, letters and everything beyond ASCII belong to words; the rest separates them.
_FOLD = bytes(ord(chr(b).lower()) if b < 0x80 and chr(b).isalnum() else b if b >= 0x80 else 0x20 for b in range(256))

INDEX = ("shard long, term long, positions array<int>, doc_ids array<long>, ends array<int>")


class Terms(dict):
    """64-bit ids of words, remembered up to a number of words."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 500_000:
            self.clear()
        found = self[word] = xxhash.xxh64_intdigest(word) - 2**63
        return found

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.int64, len(words))


def words_of(text: str | None) -> list[bytes]:
    return text.encode().translate(_FOLD).split() if text else []


def build_index(docs: DataFrame, folder: str, shard_words: int = 2_000_000) -> None:
    """Write the positional index of ``docs`` (``doc_id``, ``text``) to the new ``folder``.

    Each shard has one row per term and one row without positions that lists its
    documents and where their words end. A null text has no words.
    """

    def postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        terms, shard = Terms(), TaskContext.get().partitionId() << 24
        ids, counts, held, n = [], [], [], 0
        frames = (b.to_pandas() for b in batches)
        for frame in slices(frames, 2_000_000):
            for doc_id, text in zip(frame["doc_id"], frame["text"]):
                words = words_of(text)
                ids.append(doc_id)
                counts.append(len(words))
                held.append(terms.of(words))
                n += len(words)
            if n >= shard_words:
                yield from shard_rows(shard, ids, counts, held)
                shard, ids, counts, held, n = shard + 1, [], [], [], 0
        if ids:
            yield from shard_rows(shard, ids, counts, held)

    docs.select(id_order("doc_id").alias("doc_id"), "text").mapInArrow(postings, INDEX).write.parquet(folder)


def shard_rows(shard: int, ids: list, counts: list[int], held: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
    found = np.concatenate(held)
    order = np.argsort(found, kind="stable").astype(np.int32)
    found = found[order]
    first = np.flatnonzero(np.concatenate([[True], found[1:] != found[:-1]])) if len(found) else np.zeros(0, int)
    edges = np.append(first, len(found)).astype(np.int32)
    names = [c.split()[0] for c in INDEX.split(", ")]
    longs, ints = pa.list_(pa.int64()), pa.list_(pa.int32())
    yield pa.RecordBatch.from_arrays([
        pa.array([shard]), pa.array([0]), pa.array([None], ints), pa.array([ids], longs),
        pa.array([np.cumsum(counts)], ints)], names)
    for a in range(0, len(first), 100_000):
        part = edges[a:a + 100_001]
        rows = len(part) - 1
        yield pa.RecordBatch.from_arrays([
            pa.array(np.full(rows, shard)), pa.array(found[part[:-1]]),
            pa.ListArray.from_arrays(pa.array(part - part[0]), pa.array(order[part[0]:part[-1]])),
            pa.nulls(rows, longs), pa.nulls(rows, ints)], names)


def phrase_starts(postings: dict[int, np.ndarray], phrase: list[int], slop: int = 0) -> np.ndarray:
    """Word positions at which ``phrase`` starts.

    With ``slop``, every term may stand up to that many words off its place
    relative to the rarest term.
    """
    none = np.zeros(0, np.int64)
    lists = sorted(((postings.get(t, none), k) for k, t in enumerate(phrase)), key=lambda x: len(x[0]))
    starts = lists[0][0].astype(np.int64) - lists[0][1]
    for positions, offset in lists[1:]:
        if not len(starts) or not len(positions):
            return none
        at = np.searchsorted(positions, starts + offset - slop)
        starts = starts[(at < len(positions)) & (positions[np.minimum(at, len(positions) - 1)] <= starts + offset + slop)]
    return starts


def windows_of(items: list[tuple], length: int) -> dict[tuple[int, ...], set[str]]:
    """Each run of ``length`` terms of an item, or the whole item if it is shorter, with the items that have it."""
    found: dict[tuple[int, ...], set[str]] = {}
    terms = Terms()
    for item_id, text in items:
        own = terms.of(words_of(text)).tolist()
        for k in range(max(1, len(own) - length + 1) if own else 0):
            found.setdefault(tuple(own[k:k + length]), set()).add("" if item_id is None else str(item_id))
    return found


def find_passages(index: DataFrame, items: list[tuple], length: int = 10, slop: int = 0) -> DataFrame:
    """Per document of ``index``: ``shard`` and ``at`` (its place there), ``doc_id``, ``n_words``, ``items``, ``spans``.

    ``items`` are (id, text) pairs, few enough for every executor to hold;
    ``spans`` are the [start, stop) word ranges that windows of them cover.
    """
    windows = windows_of(items, length)
    spark = index.sparkSession
    terms = pd.DataFrame({"term": sorted({t for w in windows for t in w})}, dtype="int64")
    wanted = spark.createDataFrame(terms, "term long")
    if len(terms) <= 500_000:  # 4 MB; more are joined by a shuffle
        wanted = F.broadcast(wanted)
    needed = index.where("positions IS NULL").unionAll(index.where("positions IS NOT NULL").join(wanted, "term", "left_semi").select(*index.columns))

    def search(rows: pd.DataFrame) -> pd.DataFrame:
        header = rows[rows["positions"].isna()].iloc[0]
        rest = rows[rows["positions"].notna()]
        postings = dict(zip(rest["term"].tolist(), rest["positions"]))
        ends = np.asarray(header["ends"], np.int64)
        begins = np.concatenate([[0], ends[:-1]])
        hits: list[dict] = [{} for _ in ends]
        for phrase, owners in windows.items():
            starts = phrase_starts(postings, list(phrase), slop)
            docs = np.searchsorted(ends, starts, side="right")
            for start, doc in zip(starts.tolist(), docs.tolist()):
                if start >= 0 and start + len(phrase) <= ends[doc]:
                    own = hits[doc]
                    own.setdefault("items", set()).update(owners)
                    own.setdefault("spans", []).append((start - int(begins[doc]), start - int(begins[doc]) + len(phrase)))
        return pd.DataFrame({
            "shard": int(header["shard"]), "at": np.arange(len(ends)), "doc_id": header["doc_ids"],
            "n_words": ends - begins, "items": [sorted(h.get("items", ())) for h in hits],
            "spans": [joined(h.get("spans", [])) for h in hits]})

    return needed.groupBy("shard").applyInPandas(
        search, "shard long, at long, doc_id long, n_words long, items array<string>, spans array<struct<start:int,stop:int>>")


def joined(spans: list[tuple[int, int]]) -> list[dict]:
    """The union of spans as separate ones, ascending."""
    out: list[dict] = []
    for start, stop in sorted(spans):
        if out and start <= out[-1]["stop"]:
            out[-1]["stop"] = max(out[-1]["stop"], stop)
        else:
            out.append({"start": start, "stop": stop})
    return out


def covered(spans: Column) -> Column:
    """Words in the union of spans."""
    start = F.struct(F.lit(0).cast("long").alias("words"), F.lit(0).alias("upto"))
    return F.aggregate(F.array_sort(spans), start, lambda s, x: F.struct(
        (s["words"] + F.greatest(F.lit(0), x["stop"] - F.greatest(s["upto"], x["start"]))).alias("words"),
        F.greatest(s["upto"], x["stop"]).alias("upto")))["words"]


def contamination(docs: DataFrame, benchmark: DataFrame, length: int = 10, block: int = 10_000_000,
                  folder: str | None = None) -> DataFrame:
    """Per document: ``doc_id``, ``n_words``, ``n_hit``, ``n_items``, ``items``, ``contaminated``.

    A word is hit if an occurrence of a benchmark window covers it. The index
    of all documents is built once, in ``folder`` (default: a new one in shared
    storage). The benchmark (``item_id``, ``text``) is looked up in blocks of
    about ``block`` characters, one after the other, and the matches of each are
    stored before the next is read. So the driver holds one block at a time; only
    a single item must fit there whole. Null texts have no
    words, null item ids count as the empty id, repeated document rows are
    reported each for itself, and other columns are ignored.
    """
    spark: SparkSession = docs.sparkSession
    folder = folder or new_folder(spark, "postings")
    build_index(docs, folder)
    index = spark.read.parquet(folder)
    blocks = (benchmark.agg(F.sum(F.length("text"))).first()[0] or 0) // block + 1
    parts = []
    for k in range(blocks):
        items = benchmark.select("item_id", "text").where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k)
        part = find_passages(index, [tuple(r) for r in items.collect()], length)
        parts.append(settle(part) if blocks > 1 else part)
    found = parts[0]
    for part in parts[1:]:
        found = found.unionAll(part)
    if len(parts) > 1:
        found = found.groupBy("shard", "at", "doc_id", "n_words").agg(
            F.array_distinct(F.flatten(F.collect_list("items"))).alias("items"),
            F.flatten(F.collect_list("spans")).alias("spans"))
    return found.select(F.expr(f"nullif(doc_id, {LOWEST_ID})").alias("doc_id"), "n_words", covered(F.col("spans")).alias("n_hit"),
                        F.size("items").cast("long").alias("n_items"), F.array_sort("items").alias("items"),
                        (F.size("spans") > 0).alias("contaminated"))
