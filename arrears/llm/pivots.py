"""Find near-duplicate vectors through an index of their nearest reference vectors.

1. A bounded sample gives up to ``pivots`` reference vectors, none close to
   another. Each vector is described by its ``nearest`` pivots in order of distance.
2. Similar vectors have most of these in common. An inverted list for every two
   pivots holds the vectors that have both among their nearest, so vectors with
   two or more shared pivots meet. Lists with one member are not built.
3. Where vectors meet, their exact cosine decides. A pair counts only in the
   list of its two lowest shared pivots, so it counts once. Only link counts and
   a spanning forest of the links leave a list, never its pairs.

Equal vectors are one entry with a number of copies. A long list is dealt out in
pairs of blocks, so no task holds more than two blocks of it.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arrears.llm.common import LOWEST_ID, id_order, settle
from arrears.llm.neardup import connected, forest

#: Two pivots are at most this similar; otherwise the pivots in one dense spot would decide the order there by chance.
APART = 0.8


def usable(column: str) -> Column:
    """Whether a vector has a direction: not null or zero, all components present and finite."""
    return F.coalesce(F.expr(f"forall({column}, x -> x IS NOT NULL AND abs(x) < double('infinity'))"
                             f" AND exists({column}, x -> x <> 0)"), F.lit(False))


def directions(vectors: pd.Series) -> np.ndarray:
    """Unit vectors in double precision."""
    found = np.stack([np.asarray(v, np.float64) for v in vectors])
    found /= np.abs(found).max(axis=1)[:, None]
    return found / np.sqrt((found * found).sum(axis=1))[:, None]


def choose_pivots(entries: DataFrame, pivots: int) -> np.ndarray:
    """Unit vectors from a sample of 4 x ``pivots`` entries, each unlike the ones before, with at least 32 in all.

    The sample takes the lowest hashes, so reruns agree. Random directions make up for missing ones.
    """
    sample = directions(entries.orderBy(F.xxhash64("vector"), "node").limit(4 * pivots).select("vector").toPandas()["vector"])
    chosen = np.empty((0, sample.shape[1]))
    for one in sample:
        if len(chosen) < pivots and not (chosen @ one > APART).any():
            chosen = np.vstack([chosen, one])
    more = np.random.Generator(np.random.PCG64(7)).normal(size=(max(0, 32 - len(chosen)), sample.shape[1]))
    return np.vstack([chosen, more / np.linalg.norm(more, axis=1)[:, None]])


def nearest_pivots(units: np.ndarray, chosen: np.ndarray, nearest: int) -> np.ndarray:
    """Numbers of each vector's ``nearest`` closest pivots, ascending."""
    return np.sort(np.argsort(-(units @ chosen.T), axis=1, kind="stable")[:, :nearest], axis=1)


def index(entries: DataFrame, chosen: np.ndarray, nearest: int, block: int) -> DataFrame:
    """The inverted lists with two members or more: ``list``, ``low``, ``high`` (blocks that meet), ``own``, ``node``, ``copies``, ``near``, ``vector``."""
    count, (one, two) = len(chosen), np.triu_indices(nearest, 1)

    def lists_of(frame: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
        near = nearest_pivots(directions(frame["vector"]), chosen, nearest)
        return near, near[:, one] * count + near[:, two]

    def sizes_of(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if len(frame):
                found, n = np.unique(lists_of(frame)[1], return_counts=True)
                yield pd.DataFrame({"list": found, "n": n})

    # At most pivots * (pivots - 1) / 2 lists exist, however many vectors there are.
    known = entries.mapInPandas(sizes_of, "list long, n long").groupBy("list").agg(F.sum("n").alias("n")).where("n > 1").toPandas()
    blocks = np.zeros(count * count, np.int32)
    blocks[known["list"].to_numpy(np.int64)] = -(-known["n"].to_numpy(np.int64) // block)

    def post(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if not len(frame):
                continue
            near, lists = lists_of(frame)
            row, column = np.nonzero(blocks[lists])
            lists = lists[row, column]
            of = blocks[lists]
            own = frame["node"].to_numpy()[row] % of
            # Block k of a list meets each block, itself included, once.
            each = np.repeat(np.arange(len(row)), of)
            other = np.arange(len(each)) - np.repeat(np.cumsum(of) - of, of)
            own, row = own[each], row[each]
            yield pd.DataFrame({"list": lists[each], "low": np.minimum(own, other), "high": np.maximum(own, other), "own": own,
                                "node": frame["node"].to_numpy()[row], "copies": frame["copies"].to_numpy()[row],
                                "near": [n.astype(np.int32).tobytes() for n in near[row]],
                                "vector": frame["vector"].to_numpy()[row]})

    kind = entries.schema["vector"].dataType.simpleString()
    return entries.mapInPandas(post, f"list long, low long, high long, own long, node long, copies long, near binary, vector {kind}")


def lower_shared(left: np.ndarray, right: np.ndarray, one: np.ndarray, two: np.ndarray) -> np.ndarray:
    """Whether row k of ``left`` and of ``right`` share a pivot below ``two[k]`` other than ``one[k]``; such pairs count in another list."""
    same = (left[:, :, None] == right[:, None, :]).any(axis=2)
    return (same & (left < two[:, None]) & (left != one[:, None])).any(axis=1)


def links_in(held: pd.DataFrame, units: np.ndarray, near: np.ndarray, count: int, similarity: float) -> pd.DataFrame:
    """Links between the members of one unit of a list: ``node``, ``links`` (copies included) and ``root`` (a linked node, or null)."""
    one, two = divmod(int(held["list"].iloc[0]), count)
    low, own = held["low"].to_numpy(), held["own"].to_numpy()
    same = low[0] == held["high"].iloc[0]
    left = np.arange(len(held)) if same else np.flatnonzero(own == low)
    right = left if same else np.flatnonzero(own != low)
    lower = np.zeros((len(held), two), np.float32)
    row, column = np.nonzero((near < two) & (near != one))
    lower[row, near[row, column]] = 1
    linked = (units[left] @ units[right].T >= similarity) & (lower[left] @ lower[right].T == 0)
    if same:
        np.fill_diagonal(linked, False)
    a, b = np.nonzero(linked)
    copies, nodes = held["copies"].to_numpy(np.int64), held["node"].to_numpy(np.int64)
    counts = np.zeros(len(held), np.int64)
    np.add.at(counts, left[a], copies[right[b]])
    if not same:
        np.add.at(counts, right[b], copies[left[a]])
    some, stars = np.flatnonzero(counts), forest(left[a], right[b], len(held))
    return pd.DataFrame({"node": np.concatenate([nodes[some], nodes[[k for _, k in stars]] if stars else nodes[:0]]),
                         "links": np.concatenate([counts[some], np.zeros(len(stars), np.int64)]),
                         "root": pd.array([pd.NA] * len(some) + [int(nodes[r]) for r, _ in stars], "Int64")})


def links_between_neighbours(held: pd.DataFrame, units: np.ndarray, near: np.ndarray, unit: np.ndarray, count: int,
                             similarity: float) -> pd.DataFrame:
    """The same as ``links_in`` for many short lists at once, each in one block: every row meets those 1, 2, 3... rows on."""
    lists, copies, nodes = (held[c].to_numpy(np.int64) for c in ("list", "copies", "node"))
    found, by = [], 1
    while len(at := np.flatnonzero(unit[by:] == unit[:-by])):
        at = at[np.einsum("ij,ij->i", units[at], units[at + by]) >= similarity]
        at = at[~lower_shared(near[at], near[at + by], *np.divmod(lists[at], count))]
        found += [(nodes[at], copies[at + by], nodes[at + by]), (nodes[at + by], copies[at], nodes[at])]
        by += 1
    return pd.DataFrame(dict(zip(("node", "links", "root"), map(np.concatenate, zip(*found))))) if found else pd.DataFrame()


def verify(lists: DataFrame, count: int, similarity: float, short: int = 32) -> DataFrame:
    """All links of an index, as rows of ``links_in``. Lists of up to ``short`` members are checked together."""
    keys = ["list", "low", "high"]

    def check_units(held: pd.DataFrame, unit: np.ndarray) -> Iterator[pd.DataFrame]:
        units, near = directions(held["vector"]), np.stack([np.frombuffer(b, np.int32) for b in held["near"]])
        sizes = np.bincount(unit)
        few = (sizes[unit] <= short) & (held["low"] == held["high"]).to_numpy()
        yield links_between_neighbours(held[few], units[few], near[few], unit[few], count, similarity)
        ends = np.cumsum(sizes)
        for k in np.unique(unit[~few]).tolist():
            own = slice(int(ends[k] - sizes[k]), int(ends[k]))
            yield links_in(held.iloc[own], units[own], near[own], count, similarity)

    def check(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for frame in chain(frames, [None]):
            held = pd.concat([f for f in (rest, frame) if f is not None], ignore_index=True) if rest is not None else frame
            if held is None or not len(held):
                continue
            values = held[keys].to_numpy()
            unit = np.concatenate([[0], np.cumsum((values[1:] != values[:-1]).any(axis=1))])
            # The last unit may go on in the next frame.
            whole = len(held) if frame is None else int(np.searchsorted(unit, unit[-1]))
            rest = held.iloc[whole:]
            if whole:
                yield from (f for f in check_units(held.iloc[:whole], unit[:whole]) if len(f))

    return lists.repartition(*keys).sortWithinPartitions(*keys).mapInPandas(check, "node long, links long, root long")


def near_vectors(vectors: DataFrame, similarity: float = 0.95, pivots: int = 1024, nearest: int = 6, block: int = 2048,
                 key: str = "vec_id", column: str = "embedding") -> DataFrame:
    """Per vector: ``vec_id``, ``n_links``, ``component_id`` and ``kept``.

    ``n_links`` is the number of other vectors whose cosine with this one is
    ``similarity`` or more, ``component_id`` the lowest id reachable by links,
    ``kept`` whether that is the vector's own. No pair below ``similarity`` is
    linked. Pairs at or above it are found if they share two of their
    ``nearest`` pivots; with the defaults, 98% of the pairs at exactly 0.95 do
    in 64 dimensions, and more of the closer ones.

    Vectors that are null, empty, zero, or hold null or non-finite components
    link with nothing, nor do those of another length than the first by hash.
    Repeated rows are each reported and link with each other. Null ids count as
    the lowest. Other columns are ignored; an empty table gives no rows.
    """
    digest = [F.xxhash64("vector"), F.xxhash64("vector", F.lit(1))]
    rows = vectors.select(id_order(key).alias("id"), F.col(column).alias("vector")).withColumn("ok", usable("vector"))
    rows = rows.select("id", *[F.when(F.col("ok"), d).alias(f"d{i}") for i, d in enumerate(digest)],
                       F.when(F.col("ok"), F.col("vector")).alias("vector"))
    width = rows.where("vector IS NOT NULL").agg(F.min(F.struct("d0", F.size("vector").alias("n")))["n"]).first()[0] or 0
    entries = settle(rows.where(F.size("vector") == width).groupBy("d0", "d1").agg(
        F.min("id").alias("first"), F.count("*").alias("copies"), F.first("vector").alias("vector"))
        .withColumn("node", F.monotonically_increasing_id()))
    names = [F.expr(f"nullif(id, {LOWEST_ID})").alias("vec_id"), "n_links",
             F.expr(f"nullif(component, {LOWEST_ID})").alias("component_id"), (F.col("id") == F.col("component")).alias("kept")]
    if not width:
        return rows.select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component")).select(*names)
    chosen = choose_pivots(entries, pivots)
    found = settle(verify(index(entries, chosen, nearest, block), len(chosen), similarity))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    groups = connected(found.where("root IS NOT NULL").select(F.col("root").alias("a"), F.col("node").alias("b")))
    lowest = groups.join(entries, "node").groupBy("group").agg(F.min("first").alias("component"))
    result = (entries.select("node", "d0", "d1", "first", "copies").join(links, "node", "left")
              .join(groups.join(lowest, "group").drop("group"), "node", "left")
              .select("d0", "d1", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"),
                      F.coalesce("component", "first").alias("component")))
    return rows.drop("vector").join(result, ["d0", "d1"], "left").select(
        "id", F.coalesce("links", F.lit(0)).alias("n_links"), F.coalesce("component", "id").alias("component")).select(*names)
