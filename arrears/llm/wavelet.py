"""Token ids of a corpus in compressed wavelet-matrix files.

Documents are encoded in ascending id order and cut into shards. Each shard is
one binary file that answers, without unpacking the token sequence: the token
at a position, how often a token occurs before a position, and where it occurs.

File layout (little-endian): magic ``WVMX``, a uint32 with the number of
sections, then each section as a uint64 length and a zstd frame. Sections: doc
ids (int64), ends of the documents (uint64), the shard's alphabet (uint32, most
frequent id first), then per bit-plane, highest bit first, the packed bits and
the number of ones before each 64-byte block (uint32).
"""

from __future__ import annotations

import os
import struct
import zlib
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arrears.llm.common import LOWEST_ID, in_id_ranges, partitions, range_starts, settle, slices

MAGIC = b"WVMX"
BLOCK = 512
#: ASCII punctuation without the apostrophe, which starts tokens of its own.
MARKS = "!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"
#: The model writes each byte as a visible character: these bytes as themselves, the others as U+0100 onwards.
_AS_THEY_ARE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
VISIBLE = {b: 0x100 + i for i, b in enumerate(sorted(set(range(256)) - set(_AS_THEY_ARE)))}


class WordEncoder:
    """The tokenizer applied word by word, remembering the words it has seen.

    The tokenizer's pattern never crosses white space, so a text's ids are its
    words' ids in a row. A run of letters is one piece to the tokenizer, also
    when punctuation follows, so both are looked up separately. Letters up to
    U+00FF need no normalization but lower case, so such a run goes straight to
    the tokenizer's model. At most ``keep`` words and as many pieces are remembered,
    their ids as bytes, which Python's garbage collector need not visit.
    """

    def __init__(self, path: str, keep: int = 300_000):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.keep = keep
        self.pieces: dict[str, bytes] = {}
        self.clear()

    def clear(self) -> None:
        """Forget all words, and the pieces too if there are too many."""
        self.number: dict[str, int] = {}
        if len(self.pieces) > self.keep:
            self.pieces.clear()
        self.sizes = np.zeros(0, np.int64)
        self.starts = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def release(self) -> None:
        """Give back the memory of all that was remembered."""
        self.pieces.clear()
        self.clear()

    def piece(self, letters: str) -> bytes:
        ids = self.pieces.get(letters)
        if ids is None:
            seen = letters if letters.isascii() else letters.encode().decode("latin-1").translate(VISIBLE)
            ids = array("I", [t.id for t in self.model.tokenize(seen)]).tobytes()
            self.pieces[letters] = ids
        return ids

    def whole(self, word: str) -> bytes:
        ids = self.pieces.get(word)
        if ids is None:
            ids = self.pieces[word] = array("I", self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()
        return ids

    def learn(self, words: list[str]) -> None:
        ids, sizes = [], []
        for word in words:
            core = word.rstrip(MARKS)
            if core.isalpha() and (core.isascii() or max(core) < "\u0100"):
                own = self.piece(core.lower())
                if len(core) < len(word):
                    own = own + self.whole(word[len(core):])
            else:
                own = self.whole(word)
            self.number[word] = len(self.number)
            ids.append(own)
            sizes.append(len(own) // 4)
        self.ids = np.concatenate([self.ids, np.frombuffer(b"".join(ids), np.uint32)])
        self.sizes = np.concatenate([self.sizes, np.array(sizes, np.int64)])
        self.starts = np.cumsum(self.sizes) - self.sizes

    def encode(self, texts: Iterable[str], end: int | None) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row, and the number of ids of each text; ``end`` is added to each text."""
        split = pc.ascii_split_whitespace(pa.array(texts, pa.large_string()))
        words = split.flatten().dictionary_encode()  # white space at a text's edge adds an empty word, which has no ids
        distinct = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        new = [w for w in distinct if w not in self.number]
        if len(self.number) + len(new) > self.keep and self.number:
            self.clear()
            new = distinct
        if new:
            self.learn(new)
        which = np.fromiter(map(self.number.__getitem__, distinct), np.int64, len(distinct))[words.indices.to_numpy()]
        sizes = self.sizes[which]
        ends = np.cumsum(sizes)
        flat = self.ids[np.repeat(self.starts[which] - ends + sizes, sizes) + np.arange(sizes.sum())]
        text_ends = np.append(0, ends)[split.offsets.to_numpy()[1:]]
        lengths = np.diff(text_ends, prepend=0)
        if end is not None:
            flat = np.insert(flat, text_ends, end)
            lengths = lengths + 1
        return flat, lengths


def pack(doc_ids: np.ndarray, lengths: np.ndarray, tokens: np.ndarray) -> bytes:
    """One shard's file."""
    squeeze = zstandard.ZstdCompressor(level=1).compress
    counts = np.bincount(tokens) if len(tokens) else np.zeros(0, np.int64)
    alphabet = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)].astype(np.uint32)
    rank = np.zeros(len(counts), np.uint16 if len(alphabet) <= 2**16 else np.uint32)
    rank[alphabet] = np.arange(len(alphabet))
    level = rank[tokens] if len(tokens) else rank
    sections = [doc_ids.astype("<i8"), np.cumsum(lengths).astype("<u8"), alphabet.astype("<u4")]
    for bit in range(planes(len(alphabet)) - 1, -1, -1):
        ones = (level & level.dtype.type(1 << bit)) != 0
        packed = np.packbits(ones, bitorder="little")
        packed = np.concatenate([packed, np.zeros(-len(packed) % (BLOCK // 8), np.uint8)])
        filled = np.bitwise_count(packed.view("<u8")).reshape(-1, BLOCK // 64).sum(axis=1)
        sections += [packed, (np.cumsum(filled) - filled).astype("<u4")]
        level = np.concatenate([level[~ones], level[ones]])
    frames = [squeeze(s.tobytes()) for s in sections]
    return b"".join([MAGIC, struct.pack("<I", len(frames)), *(x for f in frames for x in (struct.pack("<Q", len(f)), f))])


def planes(symbols: int) -> int:
    return max(0, symbols - 1).bit_length()


class WaveletMatrix:
    """Read access to one shard's file."""

    def __init__(self, content: bytes):
        if content[:4] != MAGIC:
            raise ValueError("not a wavelet-matrix file")
        (n,), at, parts = struct.unpack_from("<I", content, 4), 8, []
        for _ in range(n):
            (size,) = struct.unpack_from("<Q", content, at)
            parts.append((at + 8, size))
            at += 8 + size
        self._content, self._parts = content, parts
        self.doc_ids = self._section(0, "<i8")
        self.ends = self._section(1, "<u8").astype(np.int64)
        self.alphabet = self._section(2, "<u4")
        self.n = int(self.ends[-1]) if len(self.ends) else 0
        self.depth = planes(len(self.alphabet))
        self._planes: dict[int, tuple[np.ndarray, np.ndarray, int]] = {}

    def _section(self, k: int, kind: str) -> np.ndarray:
        at, size = self._parts[k]
        return np.frombuffer(zstandard.ZstdDecompressor().decompress(self._content[at:at + size]), kind)

    def _bits(self, level: int) -> np.ndarray:
        return np.unpackbits(self._section(3 + 2 * level, "u1"), count=self.n, bitorder="little").view(bool)

    def _plane(self, level: int) -> tuple[np.ndarray, np.ndarray, int]:
        """Packed bits, ones before each block, and the number of zeros."""
        if level not in self._planes:
            packed, before = self._section(3 + 2 * level, "u1"), self._section(4 + 2 * level, "<u4")
            ones = int(before[-1]) + int(np.bitwise_count(packed[-BLOCK // 8:]).sum()) if len(before) else 0
            self._planes[level] = packed, before, self.n - ones
        return self._planes[level]

    def _ones(self, level: int, i: int) -> int:
        """Ones among the first ``i`` bits of a plane."""
        packed, before, zeros = self._plane(level)
        block, rest = divmod(i, BLOCK)
        if block == len(before):
            return self.n - zeros
        part = packed[block * BLOCK // 8:block * BLOCK // 8 + (rest + 7) // 8].copy()
        if rest % 8:
            part[-1] &= (1 << rest % 8) - 1
        return int(before[block]) + int(np.bitwise_count(part).sum())

    def access(self, i: int) -> int:
        """The token at position ``i``."""
        symbol = 0
        for level in range(self.depth):
            ones, zeros = self._ones(level, i), self._plane(level)[2]
            bit = self._ones(level, i + 1) - ones
            symbol = symbol << 1 | bit
            i = zeros + ones if bit else i - ones
        return int(self.alphabet[symbol])

    def _range(self, token: int, stop: int) -> tuple[int, int, int] | None:
        found = np.flatnonzero(self.alphabet == token)
        if not len(found):
            return None
        symbol, lo, hi = int(found[0]), 0, stop
        for level in range(self.depth):
            a, b, zeros = self._ones(level, lo), self._ones(level, hi), self._plane(level)[2]
            lo, hi = (zeros + a, zeros + b) if symbol >> (self.depth - 1 - level) & 1 else (lo - a, hi - b)
        return symbol, lo, hi

    def count(self, token: int, stop: int | None = None) -> int:
        """Occurrences of ``token`` before position ``stop`` (default: anywhere)."""
        found = self._range(token, self.n if stop is None else stop)
        return found[2] - found[1] if found else 0

    def occurrences(self, token: int) -> np.ndarray:
        """Positions of ``token``, ascending: its places in the last plane, followed back up by select."""
        found = self._range(token, self.n)
        if not found:
            return np.zeros(0, np.int64)
        symbol, lo, hi = found
        at = np.arange(lo, hi)
        for level in range(self.depth - 1, -1, -1):
            bits = self._bits(level)
            if symbol >> (self.depth - 1 - level) & 1:
                at = np.flatnonzero(bits)[at - self._plane(level)[2]]
            else:
                at = np.flatnonzero(~bits)[at]
        return at

    def tokens(self) -> np.ndarray:
        """The whole token sequence: the planes' stable partitions undone from the lowest up."""
        kind = np.uint16 if len(self.alphabet) <= 2**16 else np.uint32
        level = np.zeros(self.n, kind)
        for k in range(self.depth - 1, -1, -1):
            ones = self._bits(k)
            zeros = self.n - int(np.count_nonzero(ones))
            up = np.empty_like(level)
            up[~ones] = level[:zeros]
            up[ones] = level[zeros:] | kind(1 << (self.depth - 1 - k))
            level = up
        return self.alphabet[level] if self.n else np.zeros(0, np.uint32)


def write_tokens(docs: DataFrame, folder: str, tokenizer: str, end_id: int | None = 2,
                 shard_tokens: int = 4_000_000) -> None:
    """Encode ``docs`` (``doc_id``, ``text``) into wavelet-matrix files in the new ``folder``.

    ``tokenizer`` is the path of a tokenizer file that every executor can read.
    A null text is empty. Null ids come first and are stored as the lowest
    int64; repeated ids are kept as separate documents, ordered by text. Other
    columns are ignored. A document is never split, so one longer than
    ``shard_tokens`` makes a larger shard. An empty table leaves no shard.
    """
    docs = docs.select("doc_id", "text")
    starts = range_starts(docs, "doc_id", partitions(docs.sparkSession))
    ordered = in_id_ranges(docs, "doc_id", starts).select("_key", "text")

    def encode(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = encoder_for(tokenizer)
        ids, lengths, tokens, held = [], [], [], 0
        for frame in slices(frames, 4_000_000):
            flat, sizes = encoder.encode(frame["text"].fillna(""), end_id)
            ids.append(frame["_key"].to_numpy())
            lengths.append(sizes)
            tokens.append(flat)
            held += len(flat)
            if held >= shard_tokens:
                yield pd.DataFrame({"content": [pack(*map(np.concatenate, (ids, lengths, tokens)))]})
                ids, lengths, tokens, held = [], [], [], 0
        encoder.release()  # the worker lives on and may serve other jobs
        if ids:
            yield pd.DataFrame({"content": [pack(*map(np.concatenate, (ids, lengths, tokens)))]})

    # One shard a record and one record a file; the text writer stores the bytes as they are and adds a line end.
    (ordered.mapInPandas(encode, "content binary").select(F.col("content").cast("string"))
     .write.option("maxRecordsPerFile", 1).text(folder))


_ENCODERS: dict[str, WordEncoder] = {}


def encoder_for(path: str) -> WordEncoder:
    """One encoder for each Python worker, so that later tasks need not read the file."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    if path not in _ENCODERS:
        _ENCODERS[path] = WordEncoder(path)
    return _ENCODERS[path]


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, decoded from the files: ``doc_id``, ``start``, ``n_tokens``, ``ids_crc32``.

    ``start`` is the number of ids of all documents before it; the checksum is
    over the ids as little-endian unsigned 32-bit integers.
    """
    def decode(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for path, content in zip(frame["path"], frame["content"]):
                shard = WaveletMatrix(content)
                data = memoryview(shard.tokens().astype("<u4")).cast("B")
                begins = np.concatenate([[0], shard.ends[:-1]])
                yield pd.DataFrame({
                    "first_id": shard.doc_ids[0], "place": np.arange(len(shard.ends)), "doc_id": shard.doc_ids,
                    "start": begins, "n_tokens": shard.ends - begins,
                    "ids_crc32": [zlib.crc32(data[4 * a:4 * b]) for a, b in zip(begins.tolist(), shard.ends.tolist())],
                    "path": path})

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder)
    docs = settle(files.select("path", "content").mapInPandas(
        decode, "path string, first_id long, place long, doc_id long, start long, n_tokens long, ids_crc32 long"))
    shards = docs.groupBy("first_id", "path").agg(F.sum("n_tokens").alias("n")).selectExpr(
        "path", "sum(n) OVER (ORDER BY first_id, path ROWS UNBOUNDED PRECEDING) - n AS before")
    return docs.join(shards, "path").select(
        F.expr(f"nullif(doc_id, {LOWEST_ID})").alias("doc_id"),
        (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids_crc32")
