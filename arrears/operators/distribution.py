"""Distributions of all published features: how well each separates bad customers, and how far each has moved.

All features go through together: each task counts the values of its rows, and
only distinct values with their counts are shuffled. Ranks come from sorted value
ranges, so no task holds all values of a feature: each range adds the counts of
the ranges below it to its own running counts.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from arrears.sources.schemas import HORIZON_CODES, MONTHLY_FEATURES

#: The 164 published features by code: monthly ones, then those of the 3, 6, 9 and 12-month tables.
PUBLISHED_FEATURES = [*MONTHLY_FEATURES, *(code for months in sorted(HORIZON_CODES) for code in HORIZON_CODES[months])]
#: Shares below this one count as this one, so that empty bins stay comparable.
LEAST_SHARE = 0.0001
#: Rows whose values are counted together. Places and counts within them fit 16 bits.
PACK = 50_000
#: Values of a feature that one task ranks, about.
RANGE = 1_000_000

Keep = Callable[[DataFrame], DataFrame]


def rounded(rows: DataFrame, code: str) -> Column:
    """A feature of ``rows`` as a double, rounded to 6 decimals where it can have more."""
    value = F.col(code).cast("double")
    return F.round(value, 6).alias(code) if isinstance(rows.schema[code].dataType, T.FractionalType) and not isinstance(
        rows.schema[code].dataType, T.DecimalType) else value.alias(code)


def present_or_lowest(rows: DataFrame, names: list[str]) -> list[Column]:
    """The named features as ``rounded``, with missing values below all others."""
    return [F.coalesce(rounded(rows, c), F.lit(float("-inf"))).alias(c) for c in names]


def in_blocks(frames: Iterator[pd.DataFrame], size: int) -> Iterator[np.ndarray]:
    """The numbers of all frames in blocks of ``size`` rows; the last one may have fewer."""
    held, count = [], 0
    for frame in frames:
        numbers = frame.to_numpy(float)
        while count + len(numbers) >= size:
            yield np.concatenate([*held, numbers[:size - count]])
            numbers, held, count = numbers[size - count:], [], 0
        held, count = [*held, numbers], count + len(numbers)
    if count:
        yield np.concatenate(held)


def feature_values(rows: DataFrame) -> DataFrame:
    """``feature`` and ``value`` (rounded to 6 decimals), one row per row and feature."""
    values = [rounded(rows, c) for c in PUBLISHED_FEATURES]
    return rows.select(*values).unpivot([], PUBLISHED_FEATURES, "feature", "value")


def with_counts_below(counted: DataFrame, counts: list[str], keep: Keep) -> DataFrame:
    """Adds ``<count>_below`` to distinct (``feature``, ``value``) rows: the sum of ``count`` over the feature's smaller values."""
    placed = keep(keep(counted).repartitionByRange("feature", "value").withColumn("_part", F.spark_partition_id()))
    earlier = Window.partitionBy("feature").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = placed.groupBy("feature", "_part").agg(*[F.sum(c).alias(c) for c in counts]).select(
        "feature", "_part", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"_{c}") for c in counts])
    lower = Window.partitionBy("feature", "_part").orderBy("value").rowsBetween(Window.unboundedPreceding, -1)
    return placed.select("*", *[F.coalesce(F.sum(c).over(lower), F.lit(0)).alias(f"{c}_below") for c in counts]).join(
        parts, ["feature", "_part"]).select(
        "feature", "value", *counts, *[(F.col(f"{c}_below") + F.col(f"_{c}")).alias(f"{c}_below") for c in counts])


def feature_screening(cases: DataFrame, keep: Keep) -> DataFrame:
    """Per feature of ``cases`` (``bad`` 1 or 0, and the features): ``cases``, ``bads``, ``missing`` and ``auc``.

    ``auc`` is the share of (bad, good) pairs in which the bad case has the larger
    value, ties counting half. Rank sums give it, so no pairs are made.
    """
    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for block in in_blocks(frames, PACK):
            bad = block[:, 0]
            for name, column in zip(PUBLISHED_FEATURES, block.T[1:]):
                own, places, n = np.unique(column, return_inverse=True, return_counts=True)
                bads = np.bincount(places, bad, len(own)).astype(np.int64)
                yield pd.DataFrame({"feature": name, "value": own, "bads": bads, "goods": n - bads})

    found = cases.select("bad", *present_or_lowest(cases, PUBLISHED_FEATURES)).mapInPandas(
        count, "feature string, value double, bads long, goods long")
    counted = keep(found.groupBy("feature", F.when(F.col("value") > float("-inf"), F.col("value")).alias("value")).agg(
        F.sum("bads").alias("bads"), F.sum("goods").alias("goods")))
    ranked = with_counts_below(counted.where("value IS NOT NULL"), ["goods"], keep) if not counted.isEmpty() else counted.withColumn(
        "goods_below", F.lit(0))
    won = (counted.join(ranked.select("feature", "value", "goods_below"), ["feature", "value"], "left").groupBy("feature").agg(
        F.sum(F.col("bads") + F.col("goods")).alias("cases"), F.sum("bads").alias("bads"),
        F.sum(F.when(F.col("value").isNull(), F.col("bads") + F.col("goods")).otherwise(0)).alias("missing"),
        F.sum(F.col("bads").cast("double") * (F.col("goods_below") + F.col("goods") / 2)).alias("won"),
        F.sum(F.when(F.col("value").isNotNull(), F.col("bads"))).cast("double").alias("b"),
        F.sum(F.when(F.col("value").isNotNull(), F.col("goods"))).cast("double").alias("g")))
    pairs = F.col("b") * F.col("g")
    every = cases.sparkSession.createDataFrame([(f,) for f in PUBLISHED_FEATURES], "feature string")
    return every.join(won, "feature", "left").select(
        "feature", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("cases", "bads", "missing")],
        F.when(pairs > 0, F.col("won") / pairs).alias("auc"))


def decile_cuts(values: DataFrame, keep: Keep) -> DataFrame:
    """``feature`` and ``cuts``: the distinct values at ranks ceil(i*n/10), i = 1 to 9, of its n values."""
    counted = values.where("value IS NOT NULL").groupBy("feature", "value").agg(F.count("*").alias("n"))
    ranked = with_counts_below(counted, ["n"], keep)
    total = ranked.groupBy("feature").agg(F.sum("n").alias("total"))
    # ceil(i*n/10) in whole numbers.
    is_cut = F.expr("exists(sequence(1, 9), i -> (i * total + 9) div 10 > n_below AND (i * total + 9) div 10 <= n_below + n)")
    return ranked.join(total, "feature").where(is_cut).groupBy("feature").agg(F.array_sort(F.collect_set("value")).alias("cuts"))


def _share(count: str, of: str) -> Column:
    return F.greatest(F.coalesce(F.col(count) / F.col(of), F.lit(0.0)), F.lit(LEAST_SHARE))


def feature_drift(rows: DataFrame, base, keep: Keep) -> DataFrame:
    """Per month-end after ``base`` and feature: ``customers``, ``missing`` and ``psi``, the population stability index.

    ``rows`` hold the features per ``snapshot_date``. The base month's deciles
    are the bins; missing values are a bin of their own.
    """
    rows = rows.where(F.col("snapshot_date") >= F.lit(base))
    values = feature_values(rows.where(F.col("snapshot_date") == F.lit(base)))
    cuts = keep(decile_cuts(values, keep))
    every = rows.sparkSession.createDataFrame([(f,) for f in PUBLISHED_FEATURES], "feature string")
    cuts = every.join(cuts, "feature", "left").select("feature", F.coalesce("cuts", F.expr("array()")).alias("cuts"))
    # One row of at most nine cuts per feature: small whatever the input.
    edges = {r.feature: np.array(r.cuts, float) for r in cuts.collect()}

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: dict[int, np.ndarray] = {}
        for block in in_blocks(frames, PACK):
            days, at = np.unique(block[:, 0].astype(np.int64), return_inverse=True)
            for f, (name, column) in enumerate(zip(PUBLISHED_FEATURES, block.T[1:])):
                # Bin 0 is for missing values here; there are at most nine cuts.
                bins = np.where(column == -np.inf, 0, np.searchsorted(edges[name], column) + 1)
                for day, n in zip(days.tolist(), np.bincount(at * 11 + bins, minlength=11 * len(days)).reshape(-1, 11)):
                    found.setdefault(day, np.zeros((len(PUBLISHED_FEATURES), 11), np.int64))[f] += n
        for day, n in found.items():
            f, k = np.nonzero(n)
            yield pd.DataFrame({"day": day, "feature": np.array(PUBLISHED_FEATURES)[f], "bin": k - 1, "n": n[f, k]})

    counted = keep(rows.select(F.unix_date("snapshot_date").alias("day"), *present_or_lowest(rows, PUBLISHED_FEATURES))
                   .mapInPandas(count, "day int, feature string, bin int, n long")
                   .groupBy(F.date_from_unix_date("day").alias("snapshot_date"), "feature", "bin").agg(F.sum("n").alias("n")))
    months = counted.groupBy("snapshot_date", "feature").agg(
        F.sum("n").alias("customers"), F.sum(F.when(F.col("bin") < 0, F.col("n")).otherwise(0)).alias("missing"))
    at_base = F.col("snapshot_date") == F.lit(base)
    start = months.where(at_base).select("feature", F.col("customers").alias("base_customers"))
    bins = (months.where(~at_base).join(start, "feature").join(F.broadcast(cuts), "feature")
            .withColumn("bin", F.explode(F.expr("sequence(-1, size(cuts))"))).drop("cuts"))
    compared = (bins.join(counted, ["snapshot_date", "feature", "bin"], "left")
                .join(counted.where(at_base).select("feature", "bin", F.col("n").alias("base_n")), ["feature", "bin"], "left"))
    p, q = _share("base_n", "base_customers"), _share("n", "customers")
    return compared.groupBy("snapshot_date", "feature", "customers", "missing").agg(F.sum((q - p) * F.log(q / p)).alias("psi"))


def differs(a: Column, b: Column) -> Column:
    """Whether two values differ by more than rounding; two NULLs are equal, NULL and a value are not."""
    a, b = a.cast("double"), b.cast("double")
    near = F.abs(a - b) <= 1e-9 * F.greatest(F.lit(1.0), F.abs(a), F.abs(b))
    return F.when(a.isNull() | b.isNull(), a.isNull() != b.isNull()).otherwise(~near)


def restatements(published: DataFrame, current: DataFrame) -> DataFrame:
    """Per ``as_of_date`` and feature: ``customers`` now, those ``added`` since and those whose value has ``changed``.

    Both tables have one row per ``customer_id`` and ``as_of_date``. One
    aggregation compares all features; rows are never multiplied by feature.
    """
    def changed(code: str) -> Column:
        known = F.col("then.customer_id").isNotNull()
        return (known & differs(F.col(f"now.{code}"), F.col(f"then.{code}"))).cast("int")

    # As a range, the date is no key of the join, so wide rows that lie by customer already stay where they are.
    both = current.alias("now").join(published.alias("then"), (F.col("now.customer_id") == F.col("then.customer_id"))
                                     & F.col("now.as_of_date").between(F.col("then.as_of_date"), F.col("then.as_of_date")), "left")
    found = both.groupBy(F.col("now.as_of_date").alias("as_of_date")).agg(
        F.count("*").alias("customers"), F.count(F.when(F.col("then.customer_id").isNull(), 1)).alias("added"),
        *[F.sum(changed(c)).alias(c) for c in PUBLISHED_FEATURES])
    return found.unpivot(["as_of_date", "customers", "added"], PUBLISHED_FEATURES, "feature", "changed").select(
        "as_of_date", "feature", "customers", "added", "changed")


def zip_numbers(numbers: np.ndarray) -> bytes:
    """``numbers`` compressed, with the first bytes of all of them together, then the second ones and so on."""
    planes = np.ascontiguousarray(numbers).view(np.uint8).reshape(len(numbers), numbers.itemsize).T
    return pa.compress(planes.tobytes(), "zstd", asbytes=True)


def unzip_numbers(data: bytes, count: int, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    planes = np.frombuffer(pa.decompress(data, count * size, "zstd", asbytes=True), np.uint8).reshape(size, count)
    return np.ascontiguousarray(planes.T).reshape(-1).view(kind)


def packed_values(values: DataFrame, borders: np.ndarray) -> DataFrame:
    """The columns of ``values`` in packs of at most ``PACK`` rows: one row for each pack, column ``f`` and range ``part``.

    ``borders`` has the first value of each further range for each column.
    ``value`` and ``n`` hold the distinct values of the range in order and how
    often each occurs. The first range also has ``places``: which distinct value
    of the pack each row has, and ``missing``: whether the lowest one means none.
    """

    def pack(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for block in in_blocks(frames, PACK):
            name, out = uuid.uuid4().int >> 65, []
            for f, column in enumerate(block.T):
                own, places, n = np.unique(column, return_inverse=True, return_counts=True)
                edges = [0, *np.searchsorted(own, borders[f]).tolist(), len(own)]
                for part, (start, stop) in enumerate(zip(edges, edges[1:])):
                    if part == 0 or start < stop:
                        out.append((name, f, part, stop - start, zip_numbers(own[start:stop]), zip_numbers(n[start:stop].astype(np.uint16)),
                                    len(column), bool(own[0] == -np.inf), None if part else zip_numbers(places.astype(np.uint16))))
            yield pd.DataFrame(out, columns=["pack", "f", "part", "distinct", "value", "n", "size", "missing", "places"])

    return values.mapInPandas(pack, "pack long, f int, part int, distinct int, value binary, n binary, size int, "
                                    "missing boolean, places binary")


def ranks_in_part(group: pd.DataFrame) -> pd.DataFrame:
    """Twice the mean rank, within its range, of each distinct value of each pack; ``total`` is the size of the range."""
    values = [unzip_numbers(v, d, np.float64) for v, d in zip(group["value"], group["distinct"])]
    counts = np.concatenate([unzip_numbers(n, d, np.uint16) for n, d in zip(group["n"], group["distinct"])])
    _, at = np.unique(np.concatenate(values), return_inverse=True)
    n = np.bincount(at, counts).astype(np.int64)
    ranks = np.split((2 * np.cumsum(n) - n + 1)[at], np.cumsum(group["distinct"].to_numpy())[:-1])
    # Neighbours in a pack have close ranks, so their differences are small numbers.
    return group[["pack", "f", "part", "distinct"]].assign(ranks=[zip_numbers(np.diff(r, prepend=0)) for r in ranks], total=int(n.sum()))


def feature_redundancy(rows: DataFrame, keep: Keep) -> DataFrame:
    """Per pair of features of ``rows``: ``both_present`` and the ``correlation`` of their ranks.

    Equal values share their mean rank, and missing ones come before all others.
    Rows stay in packs: only the distinct values of a pack are sent to be ranked,
    by ranges of values, and their ranks come back to the pack. Each pack then
    multiplies its ranks into one small table of all pairs, and these are added up.
    """
    names = sorted(PUBLISHED_FEATURES)
    first, second = np.triu_indices(len(names))
    values = rows.select(*present_or_lowest(rows, names))
    total = rows.count()
    sums = np.zeros((len(names),) * 2)
    both = np.zeros((len(names),) * 2, np.int64)
    if total:
        # Some rows show where to divide the values. Ranks are the same wherever that is.
        parts = 1 + total // RANGE
        some = np.sort(values.sample(min(1.0, 200 * parts / total), 1).toPandas().to_numpy(float), axis=0)
        borders = some[[len(some) * k // parts for k in range(1, parts)]].T if len(some) else np.zeros((len(names), 0))
        packs = keep(packed_values(values, borders))
        ranks = keep(packs.where("distinct > 0").select("pack", "f", "part", "distinct", "value", "n").groupBy("f", "part").applyInPandas(
            ranks_in_part, "pack long, f int, part int, distinct int, ranks binary, total long"))
        below = np.zeros((len(names), parts + 1), np.int64)
        for r in ranks.select("f", "part", "total").distinct().collect():
            below[r.f, r.part + 1] = r.total
        below = below.cumsum(axis=1)

        def multiply(own: pd.DataFrame, ranked: pd.DataFrame) -> pd.DataFrame:
            found: dict[int, list[np.ndarray]] = {}
            for r in ranked.sort_values(["f", "part"]).itertuples():
                found.setdefault(r.f, []).append(np.cumsum(unzip_numbers(r.ranks, r.distinct, np.int64)) / 2 + below[r.f, r.part])
            centred = np.zeros((int(own["size"].iloc[0]), len(names)))
            known = np.ones_like(centred)
            for r in own.itertuples():
                places = unzip_numbers(r.places, r.size, np.uint16)
                # Ranks around their mean, as shares of all rows, so that large tables lose no digits.
                centred[:, r.f] = ((np.concatenate(found[r.f]) - (total + 1) / 2) / total)[places]
                if r.missing:
                    known[:, r.f] = places > 0
            products, present = centred.T @ centred, known.T @ known
            return pd.DataFrame({"a": first, "b": second, "product": products[first, second],
                                 "both": present[first, second].astype(np.int64)})

        placed = packs.where("part = 0").select("pack", "f", "size", "missing", "places")
        products = placed.groupBy("pack").cogroup(ranks.drop("total").groupBy("pack")).applyInPandas(
            multiply, "a int, b int, product double, both long")
        found = products.groupBy("a", "b").agg(F.sum("product").alias("product"), F.sum("both").alias("both")).toPandas()
        sums[found["a"], found["b"]], both[found["a"], found["b"]] = found["product"], found["both"]
    spread = np.sqrt(np.diag(sums))
    pairs = [(names[a], names[b], int(both[a, b]),
              float(np.clip(sums[a, b] / (spread[a] * spread[b]), -1, 1)) if spread[a] * spread[b] else None)
             for a, b in zip(first.tolist(), second.tolist()) if a != b]
    return rows.sparkSession.createDataFrame(pairs, "feature_a string, feature_b string, both_present bigint, correlation double")
