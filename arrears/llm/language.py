"""Language identification by rank-order profiles of character n-grams.

A language's profile lists its most frequent n-grams (one to three characters)
in order of frequency. A document's own list is compared with every profile:
each n-gram costs the difference of its two ranks, or the profile's length if
the profile lacks it, and the language with the smallest total wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arrears.llm.common import slices

PROFILE = 400
UNKNOWN = "und"


@cache
def letters() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


def grams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """All n-grams of the texts as 48-bit hashes, with the number of their text.

    Texts are lower-cased and all that is no letter counts as one kind of gap,
    which an n-gram may start or end with.
    """
    lowered = [t.lower() for t in texts]
    codes = np.frombuffer(("\0".join(lowered) + "\0").encode("utf-32-le", "surrogatepass"), np.uint32)
    which = np.repeat(np.arange(len(texts)), [len(t) + 1 for t in lowered]).astype(np.uint32)
    word = letters()[codes]
    kept = word | np.concatenate([[True], word[:-1]])  # one gap after each word
    codes, which = np.where(word, codes, 0)[kept].astype(np.uint64), which[kept]
    inner = codes != 0
    two = codes[:-1] << np.uint64(21) | codes[1:]
    three = two[:-1] << np.uint64(21) | codes[2:]
    found = [(codes[inner], which[inner]), (two[inner[1:] | inner[:-1]], which[1:][inner[1:] | inner[:-1]]),
             (three[inner[1:-1]], which[1:-1][inner[1:-1]])]
    values = np.concatenate([f[0] for f in found])
    hashed = (values + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(16)
    return hashed, np.concatenate([f[1] for f in found])


def counted(hashes: np.ndarray, which: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct (text number, n-gram) pairs with their counts. Text numbers stay below 2^16."""
    keys = np.sort(which.astype(np.uint64) << np.uint64(48) | hashes)
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, int)
    keys, counts = keys[first], np.diff(first, append=len(keys))
    return (keys >> np.uint64(48)).astype(np.int64), keys & np.uint64(2**48 - 1), counts


def learn_profiles(docs: DataFrame, length: int = PROFILE) -> pd.DataFrame:
    """The profiles of all languages in ``docs`` (``text``, ``lang``): ``lang``, ``gram``, ``place``.

    Counts cover every row with a language. Their size on the driver is bound
    by ``length`` and the number of languages.
    """

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in slices(frames, 1_000_000):
            names, number = np.unique(frame["lang"].to_numpy(str), return_inverse=True)
            hashes, which = grams(frame["text"].tolist())
            lang, gram, n = counted(hashes, number[which])
            yield pd.DataFrame({"lang": names[lang], "gram": gram.astype(np.int64), "n": n})

    rows = docs.where("text IS NOT NULL AND lang IS NOT NULL").select("text", "lang")
    totals = rows.mapInPandas(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    return totals.withColumn("place", F.expr("row_number() OVER (PARTITION BY lang ORDER BY n DESC, gram) - 1")).where(
        F.col("place") < length).select("lang", "gram", "place").toPandas()


def detect(docs: DataFrame, profiles: pd.DataFrame, length: int = PROFILE) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` added (replacing columns of these names).

    ``score`` is 1 less the distance as a share of the largest possible one. A
    text that is null or has no letter gets ``und`` and 0, as does every text
    if there are no profiles. Equal distances go to the first language by name.
    """
    names = sorted(profiles["lang"].unique())
    known = np.unique(profiles["gram"].to_numpy(np.uint64))
    places = np.full((len(known) + 1, len(names)), -1, np.int32)
    places[np.searchsorted(known, profiles["gram"].to_numpy(np.uint64)),
           profiles["lang"].map({n: i for i, n in enumerate(names)}).to_numpy(int)] = profiles["place"]

    def predict(texts: list[str]) -> pd.DataFrame:
        which, gram, n = counted(*grams(texts))
        order = np.lexsort((gram, -n, which))
        which, gram = which[order], gram[order]
        sizes = np.bincount(which, minlength=len(texts))
        place = np.arange(len(which)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        top = place < length
        which, gram, place = which[top], gram[top], place[top]
        at = np.searchsorted(known, gram)
        at[(at < len(known)) & (known[np.minimum(at, len(known) - 1)] != gram)] = len(known)
        theirs = places[at]
        apart = np.where(theirs < 0, length, np.abs(theirs - place[:, None]))
        total = np.stack([np.bincount(which, apart[:, k], len(texts)) for k in range(len(names))], axis=1)
        best = total.argmin(axis=1)
        kept = np.minimum(sizes, length)
        score = np.where(kept > 0, 1 - total[np.arange(len(texts)), best] / np.maximum(kept * length, 1), 0.0)
        return pd.DataFrame({"lang_pred": np.where(kept > 0, np.array(names, object)[best], UNKNOWN), "score": score})

    @F.pandas_udf("lang_pred string, score double")
    def udf(column: pd.Series) -> pd.DataFrame:
        texts = column.fillna("")
        if not names:
            return pd.DataFrame({"lang_pred": [UNKNOWN] * len(texts), "score": 0.0})
        parts = [predict(f["text"].tolist()) for f in slices(iter([texts.to_frame("text")]), 1_000_000)]
        return pd.concat(parts, ignore_index=True)

    return (docs.drop("lang_pred", "score").withColumn("_found", udf(F.col("text")))
            .select("*", "_found.*").drop("_found"))


def held_out(column: str = "doc_id", parts: int = 4, part: int = 2) -> Column:
    """A fixed share of documents, by the checksum of their id, that no model learns from."""
    return F.crc32(F.coalesce(F.col(column).cast("string"), F.lit("")).cast("binary")) % parts == part
