"""Remove repeated runs of lines with a suffix array over line ids.

Every line is one symbol, and every line starts a suffix of its document. The
suffixes are sorted by prefix doubling: from the order by their first k lines
follows the order by up to 2k, since a suffix's next k lines are the prefix of
another one. Suffixes that still share a rank at the wanted depth form an
interval with a common prefix of at least so many lines: the copies of a run.
The earliest stays. Overlapping copies join to maximal runs. A long line is a
run by itself, whatever stands around it; a short one needs a repeated neighbour.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arrears.llm.chunks import cut_spans
from arrears.llm.common import id_order, settle, slices, text_of


def line_rows(docs: DataFrame) -> DataFrame:
    """The lines of ``docs`` (``id``, ``row``, ``text``) that are not blank.

    ``i`` numbers them; ``[start, stop)`` are their bytes with the line end and
    any blank lines that follow, ``size`` those of the line without white space around it.
    """

    def split(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in slices(frames, 4_000_000):
            rows = []
            for doc, row, text in zip(frame["id"], frame["row"], frame["text"]):
                at, own = 0, []
                for line in text.encode().split(b"\n"):
                    if line.strip():
                        own.append([xxhash.xxh3_64_intdigest(line) - 2**63, doc, row, len(own), at, 0, len(line.strip())])
                    at += len(line) + 1
                for line, after in zip(own, [*own[1:], None]):
                    line[5] = after[4] if after else at - 1
                rows += own
            yield pd.DataFrame(rows, columns=["line", "id", "row", "i", "start", "stop", "size"])

    return docs.mapInPandas(split, "line long, id long, row long, i int, start int, stop int, size int")


def ranked(suffixes: DataFrame, *by: str) -> DataFrame:
    """``suffixes`` that share their values of ``by`` with others, with their ``rank`` in that order.

    The distinct values are sorted over range partitions, whose row ids ascend.
    They are then kept in shared storage, because the ids hold for one run only
    and so that the join can split a frequent value.
    """
    values = suffixes.groupBy(*by).count().where("count > 1").orderBy(*by)
    ranks = settle(values.select(*by, F.monotonically_increasing_id().alias("place")))
    return suffixes.join(ranks, list(by)).select("row", "i", "id", F.col("place").alias("rank"))


def repeated_runs(lines: DataFrame, least: int) -> DataFrame:
    """``row`` and ``i`` of every run of ``least`` lines that also starts earlier in the corpus."""
    suffixes, depth = settle(ranked(lines, "line")), 1
    while depth < least:
        step = min(depth, least - depth)
        # A suffix whose continuation is unique, or ends too soon, finds no partner and leaves the sort.
        after = suffixes.select("row", (F.col("i") - step).alias("i"), F.col("rank").alias("after"))
        suffixes, depth = settle(ranked(suffixes.join(after, ["row", "i"]), "rank", "after")), depth + step
    return later_copies(suffixes, "rank")


def later_copies(places: DataFrame, by: str) -> DataFrame:
    """``row`` and ``i`` of all ``places`` but the first of each value of ``by``."""
    place = F.struct("id", "row", "i")
    first = settle(places.groupBy(by).agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"))
    return places.join(first, by).where(place > F.col("first")).select("row", "i")


def drop_repeated_lines(docs: DataFrame, least: int = 2, long: int = 100) -> DataFrame:
    """``docs`` without later copies of runs of lines, plus ``n_bytes``, ``n_removed``, ``n_spans``.

    A run has ``least`` or more lines, or is a single line of ``long`` bytes or
    more; at 100 bytes, every line of over 50 words is long.
    The copy with the lowest ``doc_id`` (then the first in its text) stays.
    Blank lines do not count and go with the line before them. Null texts stay
    null. Rows equal in id and text count as one document and are cut alike.
    Columns with the names of the added ones are replaced; all others are kept.
    """
    docs = docs.drop("n_bytes", "n_removed", "n_spans").withColumn("_row", F.xxhash64("doc_id", "text"))
    rows = docs.select(id_order("doc_id").alias("id"), F.col("_row").alias("row"), text_of().alias("text"))
    lines = settle(line_rows(rows).dropDuplicates(["row", "i"]))
    runs = repeated_runs(lines, least).withColumn("i", F.explode(F.expr(f"sequence(i, i + {least - 1})")))
    runs = runs.unionAll(later_copies(lines.where(F.col("size") >= long), "line")).distinct()
    spans = (lines.join(runs, ["row", "i"]).groupBy(F.col("row").alias("_row"))
             .agg(F.collect_list(F.struct("start", "stop")).alias("_spans")))
    return cut_spans(docs.join(spans, "_row", "left").drop("_row"))
