"""Remove repeated passages with content-defined chunks.

A gear rolling hash over the last 32 bytes decides where a chunk ends: where it
is lowest within a window. Chunk borders depend on the text around them alone,
so every repeated passage of the wanted length holds a border that all its
copies have. The bytes before each border are compared by digest. From a match,
the passage is extended to all the text shared with the first copy, and cut out
if it is long enough.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arrears.llm.common import id_order, settle, slices, text_of
from arrears.operators.distribution import unzip_numbers, zip_numbers

#: One random number for each byte value.
GEAR = np.random.Generator(np.random.PCG64(20)).integers(0, 2**32, 256, np.uint32)
REACH = 32
#: Bits that mark texts to compare: 1 MB for each task.
MARKS = 2**23
#: Borders that one task compares at a time, about.
BUCKET = 500_000


def gear(data: np.ndarray) -> np.ndarray:
    """The rolling hash after each byte: ``h = 2h + GEAR[byte]`` in 32 bits, for all places at once.

    Byte ``i`` adds its number shifted left by its distance, so sums over 2, 4,
    ... 32 bytes follow from each other. The first 31 places lack a full reach.
    """
    h = GEAR[data]
    for step in (1, 2, 4, 8, 16):
        h[step:] += h[:-step] << np.uint32(step)
    return h


def borders(data: np.ndarray, window: int, before: int) -> np.ndarray:
    """Places after the lowest hash of each ``window`` consecutive places that have ``before`` bytes up to them."""
    lowest = (gear(data).astype(np.uint64) << np.uint64(32) | np.arange(len(data), dtype=np.uint64))[before - 1:]
    if len(lowest) < window:
        return np.zeros(0, np.int64)
    size = 1
    while size < window:
        step = min(size, window - size)
        lowest, size = np.minimum(lowest[:-step], lowest[step:]), size + step
    at = (lowest & np.uint64(2**32 - 1)).astype(np.int64)
    return at[np.append(True, at[1:] != at[:-1])] + 1


def packed_borders(docs: DataFrame, window: int, before: int, buckets: int) -> DataFrame:
    """The borders of ``docs`` (``id``, ``row``, ``text``) by the digest of the ``before`` bytes up to each.

    A row holds the ``n`` borders of one slice of texts whose digests fall in one ``bucket``.
    """

    def split(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in slices(frames, 4_000_000):
            digests, places = [], []
            for text in frame["text"]:
                data = text.encode()
                at = borders(np.frombuffer(data, np.uint8), window, before)
                own = np.array([xxhash.xxh3_64_intdigest(data[p - before:p]) for p in at.tolist()], np.uint64)
                # Text with a short period has one digest throughout: its first two borders and the last one tell all.
                new = np.append(True, own[1:] != own[:-1])[:len(own)]
                kept = new | np.append(False, new[:-1])[:len(own)] | np.append(new[1:], True)[:len(own)]
                digests.append(own[kept])
                places.append(at[kept])
            owner = np.repeat(np.arange(len(frame)), [len(p) for p in places])
            digest, at = np.concatenate(digests), np.concatenate(places).astype(np.int32)
            ids, rows = frame["id"].to_numpy()[owner], frame["row"].to_numpy()[owner]
            bucket = (digest >> np.uint64(32)).astype(np.int64) % buckets
            order = np.argsort(bucket, kind="stable")
            found = [(int(bucket[k[0]]), len(k), digest[k].tobytes(), zip_numbers(np.diff(ids[k], prepend=0)),
                      zip_numbers(np.diff(rows[k], prepend=0)), zip_numbers(at[k]))
                     for k in np.split(order, np.flatnonzero(np.diff(bucket[order])) + 1) if len(k)]
            yield pd.DataFrame(found, columns=["bucket", "n", "digest", "id", "row", "at"])

    return docs.mapInPandas(split, "bucket int, n int, digest binary, id binary, row binary, at binary")


def later_copies(packs: pd.DataFrame) -> pd.DataFrame:
    """The borders of one bucket whose digest an earlier one has, with the ``source`` and ``distance`` of the first."""
    digest = np.frombuffer(b"".join(packs["digest"]), np.int64)
    order = np.argsort(digest)
    same = digest[order][1:] == digest[order][:-1]
    some = order[np.append(same, False) | np.append(False, same)]

    def column(name: str, kind: type) -> np.ndarray:
        parts = [unzip_numbers(data, n, kind) for data, n in zip(packs[name], packs["n"])]
        return np.concatenate([np.cumsum(p) for p in parts] if kind is np.int64 else parts)[some]

    digest, ids, row, at = digest[some], column("id", np.int64), column("row", np.int64), column("at", np.int32)
    order = np.lexsort((at, row, ids, digest))
    digest, row, at = digest[order], row[order], at[order]
    new = np.append(True, digest[1:] != digest[:-1])[:len(digest)]
    first = np.flatnonzero(new)[np.cumsum(new) - 1]
    later = (row != row[first]) | (at != at[first])
    return pd.DataFrame({"row": row, "source": row[first], "distance": at - at[first], "at": at})[later]


def likely_in(rows: DataFrame) -> Callable[[str], Column]:
    """A test for columns: true for every ``row`` of ``rows``, and for few others.

    Each row sets one of ``MARKS`` bits, so the table of bits has one size for any input.
    """
    bit = F.col("row").bitwiseAND(MARKS - 1)
    words = rows.groupBy(F.shiftright(bit, 6).cast("int").alias("word")).agg(
        F.expr("bit_or(shiftleft(1L, cast(row & 63 AS int)))").alias("bits")).toPandas()
    marks = np.zeros(MARKS // 64, np.int64)
    marks[words["word"].to_numpy(np.int64)] = words["bits"]

    @F.pandas_udf("boolean")
    def marked(row: pd.Series) -> pd.Series:
        own = row.to_numpy()
        return pd.Series(marks[(own & (MARKS - 1)) >> 6] >> (own & 63) & 1 == 1)

    return marked


def shared_spans(text: bytes, source: bytes, places: list[tuple[int, int]], least: int) -> list[dict]:
    """Ranges of ``text`` around ``places`` that equal ``source``, in whole characters and of ``least`` bytes or more.

    ``places`` are pairs of a distance to the same place in ``source``, and a place in ``text``.
    """
    own, other = np.frombuffer(text, np.uint8), np.frombuffer(source, np.uint8)
    spans, last, differ, low, high, upto = [], None, None, 0, 0, 0
    for distance, at in sorted(places):
        if distance != last:
            low, high = max(0, distance), min(len(own), len(other) + distance)
            differ = np.flatnonzero(own[low:high] != other[low - distance:high - distance]) + low
            last, upto = distance, 0
        if at <= upto:
            continue
        k = int(np.searchsorted(differ, at))
        start, stop = int(differ[k - 1]) + 1 if k else low, int(differ[k]) if k < len(differ) else high
        upto = stop
        while start < stop and text[start] & 0xC0 == 0x80:
            start += 1
        while start < stop < len(text) and text[stop] & 0xC0 == 0x80:
            stop -= 1
        if stop - start >= least:
            spans.append({"start": start, "stop": stop})
    return spans


def drop_repeats(docs: DataFrame, average: int = 16, least: int = 96) -> DataFrame:
    """``docs`` without passages that occur earlier, plus ``n_bytes``, ``n_removed`` and ``n_spans``.

    A passage is all the text around a match that equals the first copy of the
    match, if that is ``least`` bytes or more; the copy with the lowest
    ``doc_id`` (then the first in its text) stays. ``average`` is the mean chunk
    length; ``least`` must be 32 bytes more than twice that. Null texts stay
    null and count 0 bytes. Rows equal in id and text count as one document and
    are cut alike. Columns with the names of the added ones are replaced; all
    others are kept.
    """
    window = 2 * average - 1
    if least - window < REACH:
        raise ValueError("least must be 32 bytes more than twice the average chunk")
    docs = docs.drop("n_bytes", "n_removed", "n_spans").withColumn("_row", F.xxhash64("doc_id", "text"))
    if docs.select("_row", id_order("doc_id").alias("id")).distinct().groupBy("id").count().where("count > 1").isEmpty():
        docs = docs.withColumn("_row", id_order("doc_id"))  # ids pack better than digests
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    rows = docs.select(id_order("doc_id").alias("id"), F.col("_row").alias("row"), text_of().alias("text"))
    # All copies of a digest meet in one bucket, which knows the first of them: digests move once and need no join.
    later = packed_borders(rows, window, least - window, 1 + size // (BUCKET * average)).groupBy("bucket").applyInPandas(
        later_copies, "row long, source long, distance int, at int")
    pairs = settle(later.groupBy("row", "source").agg(F.collect_set(F.struct("distance", "at")).alias("places")))
    # Only texts that share something move to be compared.
    compared = likely_in(pairs.select(F.explode(F.array("row", "source")).alias("row")))
    texts = rows.select("row", "text").where(compared("row")).dropDuplicates(["row"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())]))
        for batch in batches:
            # Texts are taken out one by one, since a batch can hold thousands of long ones.
            spans = [shared_spans(own.as_py().encode(), source.as_py().encode(), list(zip(d.as_py(), at.as_py())), least)
                     for own, source, d, at in zip(*batch.columns[1:])]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, kind)], ["row", "spans"])

    both = pairs.join(texts, "row").join(texts.select(F.col("row").alias("source"), F.col("text").alias("first")), "source")
    spans = (both.select("row", "text", "first", "places.distance", "places.at")
             .mapInArrow(compare, "row long, spans array<struct<start:int,stop:int>>")
             .groupBy(F.col("row").alias("_row")).agg(F.flatten(F.collect_list("spans")).alias("_spans")))
    changed = likely_in(pairs.select("row"))
    whole = docs.where(~changed("_row")).withColumn("_spans", F.lit(None).cast(spans.schema["_spans"].dataType))
    return cut_spans(docs.where(changed("_row")).join(spans, "_row", "left").unionByName(whole).drop("_row"))


def cut_spans(docs: DataFrame, least: int = 1) -> DataFrame:
    """``docs`` with the ranges ``_spans`` cut out of ``text``, as ``cut_bytes`` does."""
    names = [c for c in docs.columns if c != "_spans"]
    kept = F.when(F.col("text").isNotNull(), F.col("_kept").cast("string")).alias("text")
    return cut_bytes(docs, least).select(*[kept if c == "text" else F.col(c) for c in names],
                                         "n_bytes", "n_removed", "n_spans")


def cut_bytes(docs: DataFrame, least: int = 1) -> DataFrame:
    """Cut the byte ranges ``_spans``, joined where they meet and of ``least`` bytes then, out of ``text``.

    Adds ``_kept`` (binary), ``n_bytes``, ``n_removed`` and ``n_spans``.
    """

    @F.pandas_udf("kept binary, n_bytes long, n_removed long, n_spans long")
    def cut(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
        rows = []
        for text, own in zip(texts, spans):
            data = b"" if text is None else text.encode()
            runs: list[list[int]] = []
            for span in sorted((s["start"], s["stop"]) for s in own) if own is not None else ():
                if runs and span[0] <= runs[-1][1]:
                    runs[-1][1] = max(runs[-1][1], span[1])
                else:
                    runs.append(list(span))
            runs = [r for r in runs if r[1] - r[0] >= least]
            edges = [0, *(x for r in runs for x in r), len(data)]
            kept = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2]))
            rows.append((kept, len(data), len(data) - len(kept), len(runs)))
        return pd.DataFrame(rows, columns=["kept", "n_bytes", "n_removed", "n_spans"])

    return docs.withColumn("_cut", cut("text", "_spans")).select(
        "*", F.col("_cut.kept").alias("_kept"), "_cut.n_bytes", "_cut.n_removed", "_cut.n_spans").drop("_cut", "_spans")
