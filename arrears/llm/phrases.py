"""Mine phrases whose words occur together more often than apart.

Frequent phrases are found by partitioning, in two passes over the texts:

1. The documents form a few large shards. A phrase that occurs ``support``
   times in all occurs at least ``support / shards`` times in one of them, so
   each shard is mined completely at that lowered support. Phrases travel as
   packed hashes; two that collide only add a candidate.
2. All locally frequent phrases together are the candidates. They mark bits in a
   filter, and each occurrence that passes it is counted under its full text, so
   the final counts are exact.

Counts are combined within a slice of text before they are shuffled, so a very
frequent phrase sends one row per slice.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arrears.llm.common import settle, slices, text_of

#: Bytes by kind: 2 ends a piece (``.,;:!?`` and line breaks \\x0A-\\x0D), 1 separates words (space and tab), 0 is part of a word.
KINDS = np.zeros(256, np.uint8)
KINDS[list(b" \t")] = 1
KINDS[list(b".,;:!?\n\x0b\x0c\r")] = 2
#: A-Z as a-z, all other bytes as they are.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32
#: The filter has 16 bits for each candidate, within these bounds (128 MB at most).
FEWEST_BITS, MOST_BITS = 20, 30


@dataclass
class Counted:
    """Distinct phrases of one length in a slice: numbers of their words (one row each), hashes and counts."""

    words: np.ndarray
    hashes: np.ndarray
    counts: np.ndarray


def count_phrases(texts: pd.Series, longest: int) -> tuple[pa.Array, int, list[Counted]]:
    """The distinct words of ``texts``, the number of all, and the phrases of 1 to ``longest`` words with their counts."""
    data = LOWER[np.frombuffer("\n".join(texts).encode() + b"\n", np.uint8)]
    kind = KINDS[data]
    inside = kind == 0
    starts = np.flatnonzero(inside & np.concatenate([[True], ~inside[:-1]]))
    ends = np.flatnonzero(~inside & np.concatenate([[False], inside[:-1]]))
    if not len(starts):
        return pa.array([], pa.large_string()), 0, []
    offsets = np.concatenate([[0], np.cumsum(ends - starts)]).astype(np.int64)
    flat = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(data[inside])).dictionary_encode()
    words = flat.indices.to_numpy(zero_copy_only=False).astype(np.int64)
    piece = np.cumsum(kind == 2)[starts]
    own = np.array([xxhash.xxh3_64_intdigest(w) for w in flat.dictionary.cast(pa.large_binary()).to_pylist()], np.uint64)
    out, ids = [], words
    members = np.arange(len(own))[:, None]
    hashes = own
    for size in range(1, longest + 1):
        if size > 1:
            # A phrase is the distinct phrase one word shorter, and the word after it in the same piece.
            last = len(words) - size + 1
            whole = np.flatnonzero(piece[:last] == piece[size - 1:]) if last > 0 else np.zeros(0, np.int64)
            joined, inverse = np.unique(ids[whole] * len(own) + words[whole + size - 1], return_inverse=True)
            shorter, word = joined // len(own), joined % len(own)
            members = np.hstack([members[shorter], word[:, None]])
            hashes = (hashes[shorter] ^ own[word]) * np.uint64(0x9E3779B97F4A7C15)
            hashes ^= hashes >> np.uint64(32)
            ids = np.full(len(words), -1)
            ids[whole] = inverse
            counts = np.bincount(inverse, minlength=len(joined))
        else:
            counts = np.bincount(words, minlength=len(own))
        out.append(Counted(members, hashes, counts))
    return flat.dictionary, len(words), out


def by_group(frames: Iterator[pd.DataFrame], chars: int) -> Iterator[tuple[str, int, pd.Series]]:
    """Texts of one ``group`` and ``shard`` at a time, about ``chars`` characters of all groups together."""
    held, size = [], 0
    for frame in slices(frames, chars):
        held.append(frame)
        size += int(frame["text"].str.len().sum())
        if size >= chars:
            for (group, shard), part in pd.concat(held).groupby(["group", "shard"]):
                yield group, shard, part["text"]
            held, size = [], 0
    if held:
        for (group, shard), part in pd.concat(held).groupby(["group", "shard"]):
            yield group, shard, part["text"]


def candidate_number(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """A phrase's hash as its bucket and, below it, 32 bits that tell phrases in one bucket apart."""
    return (hashes >> np.uint64(32)) % np.uint64(buckets) << np.uint64(32) | hashes & np.uint64(0xFFFFFFFF)


def filter_bit(numbers: np.ndarray, bits: int) -> np.ndarray:
    return numbers * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - bits)


def candidate_filter(candidates: DataFrame) -> np.ndarray:
    """Packed bits, little end first, that are set for every candidate ``number``."""
    bits = min(max((16 * candidates.count()).bit_length(), FEWEST_BITS), MOST_BITS)
    part = 1 << min(bits, 23)

    def place(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield pd.DataFrame({"bit": np.unique(filter_bit(frame["number"].to_numpy().view(np.uint64), bits)).astype(np.int64)})

    def pack(frame: pd.DataFrame) -> pd.DataFrame:
        marks = np.zeros(part, np.uint8)
        marks[frame["bit"].to_numpy() % part] = 1
        return pd.DataFrame({"part": [int(frame["bit"].iloc[0]) // part], "marks": [np.packbits(marks, bitorder="little").tobytes()]})

    at = candidates.mapInPandas(place, "bit long").distinct()
    out = np.zeros((1 << bits) // 8, np.uint8)
    for row in at.groupBy(F.floor(F.col("bit") / part)).applyInPandas(pack, "part long, marks binary").toLocalIterator():
        out[row.part * part // 8:(row.part + 1) * part // 8] = np.frombuffer(row.marks, np.uint8)
    return out


def locally_frequent(dealt: DataFrame, least: int, longest: int, buckets: int, chars: int) -> DataFrame:
    """``number`` of every phrase that occurs ``least`` times in one ``shard``. Two phrases with one number only add a candidate.

    Each slice sends one packed row a bucket. Counts stop at ``least``, which is all that the comparison needs.
    """
    kind = np.uint8 if least < 256 else np.uint32

    def mine(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for group, shard, part in by_group(frames, chars):
            salt = np.uint64(xxhash.xxh3_64_intdigest(group))
            for found in count_phrases(part, longest)[2]:
                numbers = candidate_number(found.hashes ^ salt, buckets)
                order = np.argsort(numbers)
                numbers, n = numbers[order], np.minimum(found.counts, least).astype(kind)[order]
                edges = np.searchsorted(numbers >> np.uint64(32), np.arange(buckets + 1, dtype=np.uint64)).tolist()
                rows = [(b, numbers[i:j].astype(np.uint32).tobytes(), n[i:j].tobytes())
                        for b, (i, j) in enumerate(zip(edges, edges[1:])) if i < j]
                yield pd.DataFrame(rows, columns=["bucket", "low", "n"]).assign(shard=shard)

    def add(bucket: int, held: list[tuple[bytes, bytes]]) -> pd.DataFrame:
        low = np.frombuffer(b"".join(h[0] for h in held), np.uint32)
        order = np.argsort(low)
        low, n = low[order], np.frombuffer(b"".join(h[1] for h in held), kind)[order].astype(np.int64)
        first = np.flatnonzero(np.concatenate([[True], low[1:] != low[:-1]]))
        return pd.DataFrame({"number": low[first[np.add.reduceat(n, first) >= least]].astype(np.int64) + (bucket << 32)})

    def gather(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key, held = None, []
        for frame in frames:
            for shard, bucket, low, n in zip(frame["shard"], frame["bucket"], frame["low"], frame["n"]):
                if key != (shard, bucket):
                    if held:
                        yield add(key[1], held)
                    key, held = (shard, bucket), []
                held.append((low, n))
        if held:
            yield add(key[1], held)

    return (dealt.mapInPandas(mine, "shard int, bucket int, low binary, n binary")
            .repartition("shard", "bucket").sortWithinPartitions("shard", "bucket").mapInPandas(gather, "number long"))


def frequent_phrases(texts: DataFrame, support: int, longest: int, shards: int, chars: int) -> DataFrame:
    """``group``, ``phrase`` (null: all words of the group), ``size`` in words and exact ``count`` of phrases that occur ``support`` times.

    ``texts`` has ``group`` and ``text``, neither null.
    """
    dealt = texts.withColumn("shard", F.pmod(F.spark_partition_id(), F.lit(shards)))
    # One bucket of one shard takes about 16 MB, whatever the size of the input.
    length = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    buckets = length // (shards * 10_000_000) + 1
    candidates = settle(locally_frequent(dealt, -(-support // shards), longest, buckets, chars))
    marks = texts.sparkSession.sparkContext.broadcast(candidate_filter(candidates))

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        marked = marks.value
        bits = (8 * len(marked)).bit_length() - 1
        for group, _, part in by_group(frames, chars):
            salt = np.uint64(xxhash.xxh3_64_intdigest(group))
            words, total, sizes = count_phrases(part, longest)
            yield pd.DataFrame({"group": [group], "phrase": [None], "size": [0], "n": [total]})
            for size, found in enumerate(sizes, 1):
                at = filter_bit(candidate_number(found.hashes ^ salt, buckets), bits)
                kept = np.flatnonzero((marked[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1)
                parts = [words.take(pa.array(found.words[kept, k])) for k in range(size)]
                phrase = pc.binary_join_element_wise(*parts, pa.scalar(" ", pa.large_string())) if size > 1 else parts[0]
                yield pd.DataFrame({"group": group, "phrase": phrase.to_pandas(), "size": size, "n": found.counts[kept]})

    return (dealt.mapInPandas(count, "group string, phrase string, size int, n long")
            .groupBy("group", "phrase", "size").agg(F.sum("n").alias("count"))
            .where((F.col("count") >= support) | F.col("phrase").isNull()))


def collocations(docs: DataFrame, support: int = 10, longest: int = 3, top: int = 2000, absorbed: float = 0.5,
                 shards: int = 2, chars: int = 6_000_000) -> DataFrame:
    """Per language, the ``top`` phrases of 2 to ``longest`` words by how much more often the words occur together than apart.

    Texts are lower-cased (A-Z) and cut at ``.,;:!?`` and line breaks; words are
    what spaces and tabs separate. A phrase that occurs ``a`` times, cut into
    parts that occur ``l`` and ``r`` times, scores ``floor(1000000*a*a/(l*r))``;
    its lowest-scoring cut counts, the first among equals. A phrase inside a
    longer one that occurs at least ``absorbed`` times as often is left out.

    Columns: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` (words of
    the language) and ``score``. Ties in score go to the more frequent phrase,
    then to the lower bytes. A null language counts as ``und``. Null and empty
    texts hold no words; repeated rows each count; other columns are ignored;
    an empty table gives no rows. A text longer than ``chars`` is handled whole.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("group"), text_of().alias("text"))
    found = settle(frequent_phrases(texts, support, longest, shards, chars))
    known = found.where("size > 0").select("group", "phrase", "count")
    phrases = found.where("size > 1").withColumn("words", F.split("phrase", " "))
    cuts = phrases.withColumn("k", F.explode(F.expr("sequence(1, size - 1)"))).select(
        "group", "phrase", F.col("count").alias("a"), "k", F.expr("array_join(slice(words, 1, k), ' ')").alias("left"),
        F.expr("array_join(slice(words, k + 1, size - k), ' ')").alias("right"))
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(known.select("group", F.col("phrase").alias(side), F.col("count").alias(name)), ["group", side])
    big = "CAST({} AS DECIMAL(19, 0))".format
    score = F.expr(f"(1000000 * ({big('a')} * {big('a')})) div ({big('l')} * {big('r')})")
    scored = cuts.groupBy("group", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    inner = phrases.where("size > 2").select("group", "count", F.explode(F.expr(
        "flatten(transform(sequence(2, size - 1), n -> transform(sequence(1, size - n + 1), i -> array_join(slice(words, i, n), ' '))))"
    )).alias("phrase")).groupBy("group", "phrase").agg(F.max("count").alias("around"))
    kept = scored.join(inner, ["group", "phrase"], "left").where(
        F.col("around").isNull() | (100 * F.col("around") < round(100 * absorbed) * F.col("a")))
    ranked = kept.withColumn("rank", F.expr(
        "row_number() OVER (PARTITION BY group ORDER BY cut.score DESC, a DESC, phrase)")).where(F.col("rank") <= top)
    totals = found.where("size = 0").select("group", F.col("count").alias("n"))
    return ranked.join(totals, "group").select(
        F.col("group").alias("lang"), F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
