"""Remove every byte of a long string that occurs more than once, with suffix arrays built by grouping.

Sorting every suffix of a corpus is more than needed: only text near a repeat
matters. Each window of ``length`` bytes has an anchor, the smallest rolling
hash in its first part, so equal windows have equal anchors in equal places.
Anchors whose surroundings are unique end the search for their windows. Where a
whole stretch of windows has an equal elsewhere, all of them repeat. What is
left, the edges of repeats and edited copies, is sorted: suffix arrays over
these stretches bring equal windows side by side.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arrears.llm.chunks import REACH, cut_bytes, gear
from arrears.llm.common import settle, slices, text_of


def suffix_array(text: bytes | str) -> list[int]:
    """Starts of all suffixes in ascending order, in linear time and without recursion.

    A suffix's Lyndon prefix reaches up to the next smaller suffix. First,
    groups of suffixes with equal prefixes are settled from the highest down:
    each settled suffix hands its prefix on to the nearest smaller one before
    it, which moves up within its old group the more often that happens.
    Second, the sorted order is emitted from the smallest suffix up: each
    emitted suffix puts those that it bounds at the front of their groups.
    """
    n = len(text)
    members: list[list[int]] = []
    group_of = [0] * n
    firsts = defaultdict(list)
    for i, c in enumerate(text):
        firsts[c].append(i)
    for c in sorted(firsts):
        for i in firsts[c]:
            group_of[i] = len(members)
        members.append(firsts[c])
    lower, higher = list(range(-1, len(members) - 1)), list(range(1, len(members) + 1))  # neighbouring groups
    left, right = list(range(-1, n - 1)), list(range(1, n + 1))  # unsettled neighbours
    smaller = [-1] * n  # the nearest smaller suffix before each
    settled: list[list[int]] = []
    group = len(members) - 1
    while group >= 0:
        own = [i for i in members[group] if group_of[i] == group]
        if own:
            own.sort()
            settled.append(own)
            handed: dict[int, int] = {}
            for i in own:
                before, after = left[i], right[i]
                smaller[i] = before
                if before >= 0:
                    right[before] = after
                    handed[before] = handed.get(before, 0) + 1
                if after < n:
                    left[after] = before
            # A neighbour settled in this same round has left the list by now: positions ascend.
            moves: dict[tuple[int, int], list[int]] = {}
            for i, times in handed.items():
                moves.setdefault((group_of[i], times), []).append(i)
            for old, times in sorted(moves, reverse=True):  # each goes right above its old group, so most times first
                new, upper = len(members), higher[old]
                members.append(moves[old, times])
                for i in members[new]:
                    group_of[i] = new
                lower.append(old)
                higher.append(upper)
                lower[upper] = higher[old] = new
        group = lower[group]
    slot = [0] * n
    start = 0
    for k in range(len(settled) - 1, -1, -1):
        for i in settled[k]:
            slot[i] = k
        settled[k], start = start, start + len(settled[k])
    order, placed = [0] * n, [False] * n
    for k in range(-1, n):
        i = (order[k] if k >= 0 else n) - 1
        while i >= 0 and not placed[i]:
            at = settled[slot[i]]
            order[at], placed[i], settled[slot[i]] = i, True, at + 1
            i = smaller[i]
    return order


def repeated_windows(pieces: list[str], length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All windows of ``length`` characters of the pieces, equal ones side by side.

    U+10FFFF, which no piece contains, divides them.
    Returns the piece and the start of each, and the number of its run of equal
    windows.
    """
    owner, at = [], []
    for k, piece in enumerate(pieces):
        owner += [k] * (len(piece) + 1)
        at += range(len(piece) + 1)
    which, start, run, before = [], [], [], None
    for i in suffix_array("\U0010ffff".join([*pieces, ""])):
        piece, a = pieces[owner[i]], at[i]
        if a + length <= len(piece):
            window = piece[a:a + length]
            run.append(run[-1] + (window != before) if run else 0)
            which.append(owner[i])
            start.append(a)
            before = window
    return np.array(which, np.int64), np.array(start, np.int64), np.array(run, np.int64)


def common_part(length: int) -> int:
    """Bytes from an anchor on that all windows with this anchor contain."""
    return length - length // 2 + 1


def stretches(data: bytes, length: int) -> list[tuple[int, int, int, int, int]]:
    """(anchor digest, text digest, first start, last start, anchor's place after the first start) of each run of windows with a common anchor."""
    n = len(data) - length
    if n < 0:
        return []
    choice = length // 2
    hashes = gear(np.frombuffer(data, np.uint8))[REACH - 1:REACH + n + choice - 1]
    low = hashes.astype(np.uint64) << np.uint64(32) | np.arange(len(hashes), dtype=np.uint64)
    width = 1
    while width < choice:
        step = min(width, choice - width)
        low, width = np.minimum(low[:-step], low[step:]), width + step
    places = (low & np.uint64(2**32 - 1)).astype(np.int64)
    edges = np.flatnonzero(places[1:] != places[:-1]) + 1
    firsts = [0, *edges.tolist()]
    lasts = [*(edges - 1).tolist(), n]
    digest, shared = xxhash.xxh3_64_intdigest, common_part(length)
    return [(digest(data[p:p + shared]) - 2**63, digest(data[a:b + length]) - 2**63, a, b, p - a)
            for p, a, b in zip(places[firsts].tolist(), firsts, lasts)]


def drop_repeated_strings(docs: DataFrame, length: int = 200, block: int = 1000) -> DataFrame:
    """``docs`` with the bytes that remain in ``_kept``, and ``n_bytes``, ``n_removed``, ``n_spans``.

    A byte goes if any string of ``length`` bytes that covers it also starts
    anywhere else, in the same document or another; all copies go. Matches do
    not cross documents. ``length`` is at least 64. A null text is empty.
    Repeated rows are documents of their own, so their texts repeat. Columns
    with the names of the added ones are replaced; all others are kept.
    """
    if length < 2 * REACH:
        raise ValueError(f"length must be at least {2 * REACH}")
    docs = docs.drop("n_bytes", "n_removed", "n_spans", "_kept").withColumn("_row", F.xxhash64("doc_id", "text"))
    texts = docs.select(F.col("_row").alias("row"), text_of().alias("text"))

    def anchors(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in slices(frames, 2_000_000):
            rows = [(row, *s) for row, text in zip(frame["row"], frame["text"]) for s in stretches(text.encode(), length)]
            yield pd.DataFrame(rows, columns=["row", "anchor", "whole", "first", "last", "place"])

    found = texts.mapInPandas(anchors, "row long, anchor long, whole long, first int, last int, place short")
    shared = settle(found.groupBy("anchor").count().where("count > 1").select("anchor"))
    near = settle(found.join(shared, "anchor"))
    kinds = settle(near.groupBy("anchor", "whole").agg(F.count("*").alias("n"), F.min(F.struct("row", "first", "last", "place")).alias("one")))
    span = F.struct(F.col("first").alias("start"), (F.col("last") + length).alias("stop")).alias("span")
    same = near.join(settle(kinds.where("n > 1").select("anchor", "whole")), ["anchor", "whole"]).select("row", span)
    mixed = settle(kinds.groupBy("anchor").agg(F.ceil(F.count("*") / block).cast("int").alias("blocks"), F.count("*").alias("kinds"))
                   .where("kinds > 1").drop("kinds"))
    pieces = kinds.join(mixed, "anchor").select("anchor", "blocks", (F.col("n") == 1).alias("single"), "one.*")
    edges = sorted_edges(texts, pieces, length)
    spans = same.unionAll(edges).groupBy(F.col("row").alias("_row")).agg(F.collect_set("span").alias("_spans"))
    return cut_bytes(docs.join(spans, "_row", "left").drop("_row"))


def sorted_edges(texts: DataFrame, pieces: DataFrame, length: int) -> DataFrame:
    """``row`` and ``span`` of the windows in single ``pieces`` that another piece of the same anchor also has.

    An anchor with very many pieces is dealt out in blocks. Each block reports
    its distinct windows by digest, and those that several blocks have repeat too.
    """
    wanted = pieces.groupBy("row").agg(F.collect_list(F.struct("anchor", "blocks", "single", "first", "last", "place")).alias("own"))

    @F.pandas_udf("array<binary>")
    def cut_out(text: pd.Series, own: pd.Series) -> pd.Series:
        out = []
        for t, pieces_of in zip(text, own):
            data = t.encode()
            out.append([data[p["first"]:p["last"] + length] for p in pieces_of])
        return pd.Series(out)

    cut = texts.dropDuplicates(["row"]).join(wanted, "row").select(
        "row", F.explode(F.arrays_zip("own", cut_out("text", "own").alias("piece"))).alias("p")).select(
        "row", "p.own.*", "p.piece").withColumn("block", F.pmod(F.xxhash64("row", "first"), F.col("blocks")))

    def sort(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[tuple] = []
        size = 0
        for frame in frames:
            for r in frame.itertuples(index=False):
                if size > 200_000 and (r.anchor, r.block) != (held[-1].anchor, held[-1].block):
                    yield windows_of(held, length)
                    held, size = [], 0
                held.append(r)
                size += len(r.piece)
        if held:
            yield windows_of(held, length)

    windows = settle(cut.repartition("anchor", "block").sortWithinPartitions("anchor", "block").mapInPandas(
        sort, "row long, start int, single boolean, repeats boolean, digest binary"))
    across = settle(windows.where("digest IS NOT NULL").groupBy("digest").count().where("count > 1").select("digest"))
    late = windows.where("single AND NOT repeats").join(across, "digest")
    window = F.struct("start", (F.col("start") + length).alias("stop")).alias("span")
    return windows.where("single AND repeats").select("row", window).unionAll(late.select("row", window))


def windows_of(held: list[tuple], length: int) -> pd.DataFrame:
    """What one block knows: windows that repeat in it and, of divided anchors, one of each kind by digest."""
    shared = common_part(length)
    signs: dict[int, str] = {}
    short = []
    for r in held:
        # All windows contain the text from the anchor on that its pieces have in common, so one sign can stand for it.
        sign = signs.setdefault(r.anchor, chr(0x100 + len(signs)))
        short.append(r.piece[:r.place].decode("latin-1") + sign + r.piece[r.place + shared:].decode("latin-1"))
    which, start, run = repeated_windows(short, length - shared + 1)
    many = np.bincount(run)[run] > 1 if len(run) else np.zeros(0, bool)
    first = np.concatenate([[True], run[1:] != run[:-1]]) if len(run) else many
    single = np.array([r.single for r in held])[which]
    divided = np.array([r.blocks > 1 for r in held])[which] & first
    kept = np.flatnonzero(many & single | divided)
    return pd.DataFrame({
        "row": np.array([r.row for r in held], np.int64)[which[kept]],
        "start": np.array([r.first for r in held], np.int64)[which[kept]] + start[kept],
        "single": single[kept], "repeats": many[kept],
        "digest": [xxhash.xxh3_128_digest(held[which[k]].piece[start[k]:start[k] + length]) if divided[k] else None
                   for k in kept]})
