"""Score texts with a Brown class-based bigram model.

Every word belongs to one class. A text's probability is the product of its
class-to-class transitions and of each word's share of its class. A core of
frequent words is clustered on the driver. Every other training word then gets
the class that best explains the classes of its neighbours. A word that
training lacks gets the class of most training words with its ending.
"""

from __future__ import annotations

from array import array
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arrears.llm.common import settle, slices, text_of

_FOLD = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
#: The token after each text; no word contains white space.
END = b"\n"
END_HASH = xxhash.xxh3_64_intdigest(END) - 2**63
SMOOTH = 0.1


def words_of(text: str) -> list[bytes]:
    return text.encode().translate(_FOLD).split()


def ending(word: bytes) -> int:
    """The last three bytes as a number."""
    return int.from_bytes(word[-3:], "big")


@dataclass
class ClassModel:
    """Learned model; ``common`` are the words that every task holds, with the end first."""

    common: pd.DataFrame  # word (hash), n, class
    words: DataFrame  # word, n, class of all training words
    endings: DataFrame  # ending, other: the class of most words with it
    transition: np.ndarray  # log10 P(class | class before)
    emission: np.ndarray  # log10 of each class's smoothed size
    base: float  # log10 of the smoothed size of the whole vocabulary
    tokens: int


class Lexicon(dict):
    """Numbers for the words met by a task, with their hash and ending."""

    def __init__(self):
        super().__init__()
        self.hashes, self.endings = array("q"), array("i")

    def __missing__(self, word: bytes) -> int:
        self.hashes.append(xxhash.xxh3_64_intdigest(word) - 2**63)
        self.endings.append(ending(word))
        self[word] = len(self)
        return len(self) - 1

    def read(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Numbers of all tokens, each text closed by its end, and the place after each end."""
        if len(self) > 500_000:
            self.clear()
            self.hashes, self.endings = array("q"), array("i")
        words, stops = [], []
        for text in texts:
            words += words_of(text)
            words.append(END)
            stops.append(len(words))
        return np.fromiter(map(self.__getitem__, words), np.int64, len(words)), np.array(stops)


def count_words(docs: DataFrame) -> DataFrame:
    """``word`` (hash), ``ending`` and ``n`` of all tokens of ``docs`` (``text``)."""

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in slices(frames, 8_000_000):
            found: Counter[bytes] = Counter()
            for text in frame["text"]:
                found.update(words_of(text))
            found[END] = len(frame)
            yield pd.DataFrame({"word": [xxhash.xxh3_64_intdigest(w) - 2**63 for w in found],
                                "ending": [ending(w) for w in found], "n": list(found.values())})

    return (docs.mapInPandas(count, "word long, ending int, n long").groupBy("word", "ending")
            .agg(F.sum("n").alias("n")))


def number_tokens(docs: DataFrame, common: np.ndarray) -> DataFrame:
    """``docs`` with ``_tokens`` in place of ``text``, kept in shared storage.

    ``_tokens`` holds each token's place in ``common`` as 32-bit numbers, or -1;
    ``_rare`` and ``_endings`` are the hashes and endings of the latter.
    """
    order = np.argsort(common)
    ordered = common[order]

    @F.pandas_udf("tokens binary, rare array<long>, endings array<int>")
    def read(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        lexicon = Lexicon()
        for column in texts:
            parts = [part(lexicon, f["text"].tolist()) for f in slices(iter([column.to_frame("text")]), 8_000_000)]
            yield pd.concat(parts, ignore_index=True)

    def part(lexicon: Lexicon, texts: list[str]) -> pd.DataFrame:
        numbers, stops = lexicon.read(texts)
        hashes, endings = np.array(lexicon.hashes), np.array(lexicon.endings)
        at = np.minimum(np.searchsorted(ordered, hashes), len(ordered) - 1)
        tokens = np.where(ordered[at] == hashes, order[at], -1).astype(np.int32)[numbers]
        rare = numbers[tokens < 0]
        edges = np.concatenate([[0], np.cumsum(tokens < 0)])[stops][:-1]
        return pd.DataFrame({"tokens": [t.tobytes() for t in np.split(tokens, stops[:-1])],
                             "rare": np.split(hashes[rare], edges), "endings": np.split(endings[rare], edges)})

    # Row ids are taken from the stored rows, so they hold for every use.
    rows = settle(docs.withColumn("_read", read(text_of())).drop("text"))
    return rows.select(*[c for c in rows.columns if c != "_read"], F.col("_read.tokens").alias("_tokens"),
                       F.col("_read.rare").alias("_rare"), F.col("_read.endings").alias("_endings"),
                       F.monotonically_increasing_id().alias("_row"))


def joined(column: pd.Series, kind: type) -> np.ndarray:
    """The arrays of all rows in one; null ones are empty."""
    return np.concatenate([np.zeros(0, kind), *(x for x in column if x is not None)]).astype(kind)


def tokens_of(frame: pd.DataFrame) -> np.ndarray:
    return np.frombuffer(b"".join(frame["_tokens"]), np.int32)


def count_pairs(rows: DataFrame, units: int) -> pd.DataFrame:
    """``pair`` and ``n``: how often each unit follows each other one, ``pair`` being ``before * units + after``.

    The last unit stands for all words beyond the first ``units - 1``.
    """

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(units * units, np.int64)
        for frame in slices(frames, 8_000_000, "_tokens"):
            tokens = tokens_of(frame)
            own = np.where((tokens < 0) | (tokens >= units), units - 1, tokens).astype(np.int64)
            total += np.bincount(np.append(0, own[:-1]) * units + own, minlength=units * units)
        some = np.flatnonzero(total)
        yield pd.DataFrame({"pair": some, "n": total[some]})

    return (rows.select("_tokens").mapInPandas(count, "pair int, n long").groupBy("pair")
            .agg(F.sum("n").alias("n")).toPandas())


def exchange(pairs: pd.DataFrame, units: int, classes: int, sweeps: int) -> tuple[np.ndarray, np.ndarray]:
    """Class of each unit, and how often each class follows each other one.

    Units move to the class that raises the likelihood most, until none moves.
    ``pairs`` are those of ``count_pairs``. The last unit keeps a class of its
    own, the last one. The likelihood is the sum of n log n over class pairs
    less that over the classes before and after.
    """

    def g(x: np.ndarray) -> np.ndarray:
        return x * np.log(np.maximum(x, 1))

    def by(key: np.ndarray, other: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """The other unit and the count of each pair, for every unit."""
        order = np.argsort(key, kind="stable")
        cuts = np.searchsorted(key[order], np.arange(1, units))
        return list(zip(np.split(other[order], cuts), np.split(n[order], cuts)))

    pairs = pairs.sort_values("pair")
    first, second = np.divmod(pairs["pair"].to_numpy(np.int64), units)
    n = pairs["n"].to_numpy(float)
    following, preceding = by(first, second), by(second, first)
    same = np.bincount(first[first == second], n[first == second], units)
    order = np.argsort(-np.bincount(second, n, units)[:-1], kind="stable")
    own = np.full(units, classes)
    own[order] = np.arange(units - 1) % classes
    size = classes + 1
    table = np.bincount(own[first] * size + own[second], n, size * size).reshape(size, size)
    for _ in range(sweeps):
        moved = 0
        for u in order.tolist():
            old, self_pair = own[u], same[u]
            after = np.bincount(own[following[u][0]], following[u][1], size)
            before = np.bincount(own[preceding[u][0]], preceding[u][1], size)
            after[old] -= self_pair
            before[old] -= self_pair
            table[old] -= after
            table[:, old] -= before
            table[old, old] -= self_pair
            rows, columns, n_after, n_before = table.sum(axis=1), table.sum(axis=0), after.sum() + self_pair, before.sum() + self_pair
            gain = (g(table + after) - g(table)).sum(axis=1) + (g(table.T + before) - g(table.T)).sum(axis=1)
            corner = table.diagonal()
            gain += g(corner + after + before + self_pair) - g(corner + after) - g(corner + before) + g(corner)
            gain -= g(rows + n_after) - g(rows) + g(columns + n_before) - g(columns)
            new = int(gain[:classes].argmax())
            own[u] = new
            table[new] += after
            table[:, new] += before
            table[new, new] += self_pair
            moved += new != old
        if not moved:
            break
    return own, table


def class_others(rows: DataFrame, common: np.ndarray, own: np.ndarray, table: np.ndarray) -> DataFrame:
    """``word`` and ``class`` of all words outside the core, whose classes and their pairs are ``own`` and ``table``.

    A word gets the class under which the classes before and after it are the most likely.
    """
    core, size = len(own) - 1, len(table)
    smooth = table + SMOOTH
    fit = np.log(np.concatenate([smooth / smooth.sum(axis=0), (smooth / smooth.sum(axis=1, keepdims=True)).T]))[:, :-1]

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in slices(frames, 8_000_000, "_tokens"):
            tokens = tokens_of(frame)
            words = common[tokens]
            words[tokens < 0] = joined(frame["_rare"], np.int64)
            classes = own[np.where((tokens < 0) | (tokens >= core), core, tokens)]
            other = (tokens < 0) | (tokens >= core)
            # Each text is closed by its end, so the last token of a frame is never one of the others.
            found = pd.DataFrame({"word": np.tile(words[other], 2), "place": np.concatenate([
                np.append(own[0], classes[:-1])[other], size + np.append(classes[1:], own[0])[other]])})
            yield found.groupby(["word", "place"], sort=False).size().reset_index(name="n")

    @F.pandas_udf("int")
    def best(places: pd.Series, counts: pd.Series) -> pd.Series:
        at = np.repeat(np.arange(len(places)), places.str.len()) * len(fit) + joined(places, np.int64)
        near = np.bincount(at, joined(counts, np.float64), len(places) * len(fit)).reshape(-1, len(fit))
        return pd.Series((near @ fit).argmax(axis=1))

    near = (rows.select("_tokens", "_rare").mapInPandas(count, "word long, place int, n long")
            .groupBy("word", "place").agg(F.sum("n").alias("n"))
            .groupBy("word").agg(F.collect_list(F.struct("place", "n")).alias("near")))
    return near.select("word", best("near.place", "near.n").alias("class"))


def look_up(rows: DataFrame, words: DataFrame, endings: DataFrame) -> DataFrame:
    """``rows`` of ``number_tokens`` with ``_classes`` and ``_counts`` of their rare words."""
    rare = rows.select("_row", F.posexplode(F.arrays_zip("_rare", "_endings")).alias("k", "r")).select(
        "_row", "k", F.col("r._rare").alias("word"), F.col("r._endings").alias("ending"))
    # Endings have three bytes at most, so their table stays small.
    found = rare.join(words.select("word", "n", "class"), "word", "left").join(F.broadcast(endings), "ending", "left")
    entry = F.struct("k", F.coalesce("class", "other", F.lit(0)).alias("class"), F.coalesce("n", F.lit(0)).alias("n"))
    lists = found.groupBy("_row").agg(F.array_sort(F.collect_list(entry)).alias("found"))
    return rows.join(lists.select("_row", F.col("found.class").alias("_classes"), F.col("found.n").alias("_counts")),
                     "_row", "left")


def classes_of(tokens: np.ndarray, common: np.ndarray, rare: pd.Series) -> np.ndarray:
    """The class of each token, from those of the common words and of each row's rare ones."""
    found = common[tokens]
    found[tokens < 0] = joined(rare, np.int64)
    return found


def count_classes(rows: DataFrame, common: np.ndarray, classes: int) -> np.ndarray:
    """How often each class follows each other one in ``rows`` of ``look_up``."""

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(classes * classes, np.int64)
        for frame in slices(frames, 8_000_000, "_tokens"):
            own = classes_of(tokens_of(frame), common, frame["_classes"])
            total += np.bincount(np.append(common[0], own[:-1]) * classes + own, minlength=classes * classes)
        yield pd.DataFrame({"pair": np.arange(classes * classes), "n": total})

    found = (rows.select("_tokens", "_classes").mapInPandas(count, "pair int, n long").groupBy("pair")
             .agg(F.sum("n").alias("n")).toPandas())
    return np.bincount(found["pair"], found["n"], classes * classes).reshape(classes, classes)


def learn(docs: DataFrame, classes: int = 48, core: int = 1024, known: int = 200_000, sweeps: int = 12) -> ClassModel:
    """Learn from all texts of ``docs``.

    The driver clusters the ``core`` most frequent words and holds the pairs
    that occur among them. Every task holds the ``known`` most frequent words;
    the others are looked up by a join.
    """
    counts = settle(count_words(docs))
    top = counts.where(F.col("word") != END_HASH).orderBy(F.desc("n"), "word").limit(known - 1).select("word", "n").toPandas()
    ends, tokens, kinds = counts.agg(*[F.coalesce(x, F.lit(0)) for x in (
        F.sum(F.when(F.col("word") == END_HASH, F.col("n"))), F.sum("n"), F.count("*"))]).first()
    common = pd.DataFrame({"word": np.append(END_HASH, top["word"].to_numpy(np.int64)),
                           "n": np.append(ends, top["n"].to_numpy(np.int64))})
    hashes = common["word"].to_numpy()
    rows = number_tokens(docs, hashes)
    units = min(core, len(common)) + 1
    own, table = exchange(count_pairs(rows, units), units, classes, sweeps)
    clustered = docs.sparkSession.createDataFrame(
        pd.DataFrame({"word": hashes[:units - 1], "class": own[:-1]}), "word long, class int")
    words = settle(counts.join(clustered.unionAll(class_others(rows, hashes, own, table)), "word"))
    most = words.where(F.col("word") != END_HASH).groupBy("ending", "class").count().groupBy("ending")
    endings = settle(most.agg(F.max_by("class", F.struct("count", "class")).alias("other")))
    held = words.join(F.broadcast(docs.sparkSession.createDataFrame(common[["word"]])), "word").select("word", "class").toPandas()
    common["class"] = common["word"].map(held.set_index("word")["class"]).fillna(0).astype(np.int64)
    follow = count_classes(look_up(rows, words, endings), common["class"].to_numpy(), classes) + SMOOTH
    sizes = np.full(classes, SMOOTH)
    for r in words.groupBy("class").agg(F.sum("n").alias("n"), F.count("*").alias("kinds")).collect():
        sizes[r["class"]] += r["n"] + SMOOTH * r["kinds"]
    return ClassModel(common, words, endings, np.log10(follow / follow.sum(axis=1, keepdims=True)), np.log10(sizes),
                      float(np.log10(tokens + SMOOTH * (kinds + 1))), tokens)


def score_texts(docs: DataFrame, model: ClassModel) -> DataFrame:
    """``docs`` with ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score`` (log10) added.

    ``base_score`` is that of smoothed word counts alone. A null text is empty
    and scores its end only. Columns with the names of the added ones are
    replaced; others are kept.
    """
    added = ["n_tokens", "n_known", "train_tokens", "base_score", "score"]
    counts, classes = model.common["n"].to_numpy(), model.common["class"].to_numpy()
    transition, emission, base = model.transition, model.emission, model.base

    @F.pandas_udf("n_tokens long, n_known long, base_score double, score double")
    def score(tokens: pd.Series, rare_classes: pd.Series, rare_counts: pd.Series) -> pd.DataFrame:
        frame = pd.DataFrame({"_tokens": tokens, "_classes": rare_classes, "_counts": rare_counts})
        return pd.concat([part(f) for f in slices(iter([frame]), 8_000_000, "_tokens")], ignore_index=True)

    def part(frame: pd.DataFrame) -> pd.DataFrame:
        tokens, lengths = tokens_of(frame), frame["_tokens"].str.len().to_numpy() // 4
        own, n = classes_of(tokens, classes, frame["_classes"]), classes_of(tokens, counts, frame["_counts"])
        starts = np.cumsum(lengths) - lengths
        logs = np.add.reduceat(np.log10(n + SMOOTH), starts)
        path = np.add.reduceat(transition[np.append(classes[0], own[:-1]), own] - emission[own], starts)
        return pd.DataFrame({"n_tokens": lengths, "n_known": np.add.reduceat(n > 0, starts, dtype=np.int64),
                             "base_score": logs - lengths * base, "score": logs + path})

    rows = look_up(number_tokens(docs.drop(*added), model.common["word"].to_numpy()), model.words, model.endings)
    return rows.withColumn("_score", score("_tokens", "_classes", "_counts")).select(
        *[c for c in docs.columns if c not in (*added, "text")], "_score.n_tokens", "_score.n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"), "_score.base_score", "_score.score")


def score_documents(docs: DataFrame, training: DataFrame) -> DataFrame:
    """Score ``docs`` with a model learned from all texts of ``training``; null texts there are empty."""
    return score_texts(docs, learn(training.select(text_of().alias("text"))))
