"""Token ids on disk as wavelet matrices.

Ids are written in document order, cut into shards. A shard is a wavelet matrix:
one plane of bits per bit of an id, most significant first, where each plane is
ordered by the bits above it. With a count of ones at every 512th bit, one
compressed file answers which id stands at a position, how often an id occurs
before it, and where its next occurrences are, without being unpacked.

Spark writes and reads the shards as Parquet, one file per partition, so they work
on any file system it knows and a failed task leaves nothing behind.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import accumulate, chain, compress, filterfalse, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from eventlake.llm.common import text_slices

DEFAULT_TOKENIZER = "word_bpe_49k.json"
_BLOCK = 512
_CACHED = 1_100_000
_MARK = "\x01"
_LATIN = "abcdefghijklmnopqrstuvwxyzßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ"
_PUNCTUATION = "!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~'"
_LATIN_WORD = re.compile(f"([{_LATIN}]+)([{re.escape(_PUNCTUATION)}]*)")
SHARD_SCHEMA = "partition int, part int, bits int, n_tokens long, doc_ids array<long>, doc_ends array<long>, zeros array<long>, ranks binary, planes binary"


class WaveletMatrix:
    """Access, rank and select over a sequence of ids held as bit planes."""

    def __init__(self, n: int, zeros: list[int], ranks: np.ndarray, planes: np.ndarray):
        self.n, self.zeros, self.ranks, self.planes = n, zeros, ranks, planes

    @classmethod
    def build(cls, ids: np.ndarray, bits: int) -> WaveletMatrix:
        zeros, planes, ranks = [], [], []
        for level in reversed(range(bits)):
            ones = (ids >> ids.dtype.type(level)) & ids.dtype.type(1) != 0
            plane = np.packbits(np.pad(ones, (0, -len(ids) % _BLOCK)))
            in_block = np.bitwise_count(plane).reshape(-1, _BLOCK // 8).sum(axis=1, dtype=np.uint32)
            planes.append(plane)
            ranks.append(np.cumsum(np.r_[np.uint32(0), in_block], dtype=np.uint32))
            ids = np.concatenate([ids[~ones], ids[ones]])
            zeros.append(int(len(ids) - np.count_nonzero(ones)))
        return cls(len(ids), zeros, np.array(ranks), np.array(planes))

    @classmethod
    def load(cls, n: int, zeros: list[int], ranks: bytes, planes: bytes) -> WaveletMatrix:
        rows = len(zeros)
        return cls(n, zeros, np.frombuffer(ranks, np.uint32).reshape(rows, -1), np.frombuffer(planes, np.uint8).reshape(rows, -1))

    def _ones(self, level: int, at: int) -> int:
        """Ones among the first ``at`` bits of a plane."""
        block, plane = at // _BLOCK, self.planes[level]
        start = block * _BLOCK // 8
        whole = int(np.bitwise_count(plane[start : at // 8]).sum())
        part = int(plane[at // 8]) >> (8 - at % 8) if at % 8 else 0
        return int(self.ranks[level, block]) + whole + part.bit_count()

    def access(self, at: int) -> int:
        """The id at position ``at``."""
        value = 0
        for level, zeros in enumerate(self.zeros):
            one = self.planes[level, at // 8] >> (7 - at % 8) & 1
            ones = self._ones(level, at)
            at, value = (zeros + ones if one else at - ones), value << 1 | int(one)
        return value

    def _range(self, value: int, end: int) -> tuple[int, int]:
        """Where the occurrences of ``value`` before ``end`` lie below the last plane."""
        start = 0
        for level, zeros in enumerate(self.zeros):
            a, b = self._ones(level, start), self._ones(level, end)
            one = value >> (len(self.zeros) - 1 - level) & 1
            start, end = (zeros + a, zeros + b) if one else (start - a, end - b)
        return start, end

    def rank(self, value: int, end: int | None = None) -> int:
        """How often ``value`` occurs before position ``end``."""
        if value >> len(self.zeros):
            return 0
        start, stop = self._range(value, self.n if end is None else end)
        return stop - start

    def select(self, value: int, number: int) -> int:
        """The position of occurrence ``number`` (from 0) of ``value``."""
        if not 0 <= number < self.rank(value):
            raise IndexError(number)
        at = self._range(value, 0)[0] + number
        for level in reversed(range(len(self.zeros))):
            one = value >> (len(self.zeros) - 1 - level) & 1
            at = self._find(level, at - self.zeros[level] if one else at, one)
        return at

    def _find(self, level: int, number: int, one: int) -> int:
        """The position of the bit ``one`` that ``number`` equal bits precede."""
        counts = self.ranks[level].astype(np.int64)
        counts = counts if one else np.arange(len(counts)) * _BLOCK - counts
        block = int(np.searchsorted(counts, number, side="right")) - 1
        bits = np.unpackbits(self.planes[level, block * _BLOCK // 8 : (block + 1) * _BLOCK // 8])
        return block * _BLOCK + int(np.flatnonzero(bits == one)[number - counts[block]])

    def decode(self) -> np.ndarray:
        """All ids in order."""
        ids = np.zeros(self.n, np.uint32)
        for level in reversed(range(len(self.zeros))):
            ones = np.unpackbits(self.planes[level], count=self.n).view(bool)
            below, zeros = ids, self.zeros[level]
            ids = np.empty_like(below)
            ids[~ones] = below[:zeros]
            ids[ones] = below[zeros:] | np.uint32(1 << (len(self.zeros) - 1 - level))
        return ids


class WordEncoder:
    """A tokenizer that ignores case and white space, applied once per distinct word.

    New words are encoded many at a time, a mark of one known id between them. Most
    words are Latin letters, perhaps with punctuation behind them. If the tokenizer
    cuts these between the two and nowhere else, their letters go straight to
    its model, once for all words that differ in punctuation only.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.bits = max(1, (self.tokenizer.get_vocab_size() - 1).bit_length())
        self.mark_id, = self._ids([_MARK])[0]
        self.cache: dict[bytes, bytes] = {}
        cut = self.tokenizer.pre_tokenizer.pre_tokenize_str if self.tokenizer.pre_tokenizer else lambda text: [(text, None)]
        self.written = {ord(c): cut(c)[0][0] for c in _LATIN}
        whole = [piece for piece, _ in cut(_LATIN + _PUNCTUATION)] == ["".join(self.written.values()), _PUNCTUATION]
        added = (token.content.lower() for token in self.tokenizer.get_added_tokens_decoder().values())
        self.by_letters = whole and not any(map(re.compile(f"[{_LATIN}]*[{re.escape(_PUNCTUATION)}]*").fullmatch, added))

    def _ids(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def encode(self, texts: list[bytes | None]) -> list[bytes]:
        """The ids of each text, four little-endian bytes each."""
        split = [_words(t) if t else [] for t in texts]
        if len(self.cache) > _CACHED:
            self.cache = {}
        new = list(set(filterfalse(self.cache.__contains__, chain.from_iterable(split))))
        odd = [w for w in new if _MARK.encode() in w]
        for word, ids in zip(odd, self._ids([w.decode() for w in odd])):
            self.cache[word] = np.array(ids, "<u4").tobytes()
        new = [w for w in new if w not in self.cache]
        if self.by_letters and new:
            new = self._encode_latin(new)
        groups = [new[i : i + 256] for i in range(0, len(new), 256)]
        for words, ids in zip(groups, self._ids([f" {_MARK} ".join(b"\n".join(g).decode().split("\n")) for g in groups])):
            ids = np.array(ids, "<u4")
            packed, ends = ids.tobytes(), (4 * np.flatnonzero(ids == self.mark_id)).tolist()
            self.cache.update(zip(words, (packed[a:b] for a, b in zip([0, *(e + 4 for e in ends)], [*ends, len(packed)]))))
        return [b"".join(map(self.cache.__getitem__, words)) for words in split]

    def _encode_latin(self, words: list[bytes]) -> list[bytes]:
        """Encode the words that are Latin letters and punctuation behind them; return the others."""
        found = list(map(_LATIN_WORD.fullmatch, b"\n".join(words).decode().lower().split("\n")))
        parts = [match.groups() for match in found if match]
        letters, tails = list({p[0] for p in parts}), list({p[1] for p in parts})
        tokens = [self.tokenizer.model.tokenize(text.translate(self.written)) for text in letters]
        packed = np.fromiter((token.id for some in tokens for token in some), "<u4").tobytes()
        ends = accumulate((4 * len(some) for some in tokens), initial=0)
        ids = dict(zip(letters, (packed[a:b] for a, b in pairwise(ends))))
        ids |= zip(tails, (np.array(tail, "<u4").tobytes() for tail in self._ids(tails)))
        self.cache.update(zip(compress(words, found), (ids[a] + ids[b] for a, b in parts)))
        return [word for word, match in zip(words, found) if not match]


def _words(text: bytes) -> list[bytes]:
    """The words of a text in lower case; a text that may hold special tokens stays as it is."""
    return text.split() if b"<|" in text else text.lower().split()


@lru_cache(maxsize=2)
def load_encoder(path: str) -> WordEncoder:
    return WordEncoder(path)


def write_tokens(docs: DataFrame, path: str, tokenizer: str | None = None, end_id: int = 1, shard_tokens: int = 4_000_000,
                 chars_per_partition: int = 16_000_000, doc_id: str = "doc_id", text: str = "text") -> None:
    """Write the ids of all texts to ``path``, in ascending ``doc_id`` order, each text ended by ``end_id``.

    ``tokenizer`` is a ``tokenizers`` file that drops case and white space; by
    default ``word_bpe_49k.json`` in the folder TOKENIZER_DIR names. A null text
    counts as empty. Rows without a doc_id come last; rows that share one follow
    the hash of their text. A shard ends with the text that fills it.
    """
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("binary").alias("text"))
    chars = rows.agg(F.sum(F.length("text"))).first()[0] or 0
    order = [F.col("doc_id").asc_nulls_last(), F.xxhash64("text")]

    def shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encoder = load_encoder(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
        end, held, names, size, part = np.array([end_id], "<u4").tobytes(), [], [], 0, 0

        def shard() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(held), "<u4")
            bits = max(encoder.bits, end_id.bit_length())
            matrix = WaveletMatrix.build(ids.astype(np.uint16) if bits <= 16 else ids, bits)
            row = {
                "partition": TaskContext.get().partitionId(), "part": part, "bits": bits, "n_tokens": len(ids), "doc_ids": names,
                "doc_ends": np.cumsum([len(h) // 4 for h in held]), "zeros": matrix.zeros, "ranks": matrix.ranks.tobytes(), "planes": matrix.planes.tobytes(),
            }
            return pa.RecordBatch.from_pylist([row], schema)

        for piece in text_slices(batches):
            for name, ids in zip(piece.column("doc_id").to_pylist(), encoder.encode(piece.column("text").to_pylist())):
                held.append(ids + end)
                names.append(name)
                size += len(ids) // 4 + 1
                if size >= shard_tokens:
                    yield shard()
                    held, names, size, part = [], [], 0, part + 1
        if held:
            yield shard()

    schema = pa.schema([
        ("partition", pa.int32()), ("part", pa.int32()), ("bits", pa.int32()), ("n_tokens", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
        ("doc_ends", pa.list_(pa.int64())), ("zeros", pa.list_(pa.int64())), ("ranks", pa.binary()), ("planes", pa.binary()),
    ])
    dealt = rows.repartitionByRange(max(1, int(chars // chars_per_partition) + 1), *order).sortWithinPartitions(*order)
    dealt.mapInArrow(shards, SHARD_SCHEMA).write.option("compression", "zstd").parquet(path)


def _matrix(row: dict) -> WaveletMatrix:
    return WaveletMatrix.load(row["n_tokens"], row["zeros"], row["ranks"], row["planes"])


def _shards(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for i in range(batch.num_rows):
            yield batch.slice(i, 1).to_pylist()[0]


def _starts(shards: DataFrame) -> DataFrame:
    """The number of ids before each shard, from one small row per shard."""
    before = Window.orderBy("partition", "part").rowsBetween(Window.unboundedPreceding, -1)
    return shards.select("partition", "part", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("_before"))


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of each document in the files at ``path``."""

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _shards(batches):
            data, ends = memoryview(_matrix(row).decode().astype("<u4").tobytes()), [0, *row["doc_ends"]]
            sums = [zlib.crc32(data[4 * a : 4 * b]) for a, b in zip(ends, ends[1:])]
            same = [pa.array([row[c]] * len(sums), pa.int32()) for c in ("partition", "part")]
            yield pa.RecordBatch.from_arrays(
                [*same, *(pa.array(x, pa.int64()) for x in (row["doc_ids"], ends[:-1], np.diff(ends), sums))], names
            )

    names = ["partition", "part", "doc_id", "at", "n_tokens", "ids_crc32"]
    stored = spark.read.schema(SHARD_SCHEMA).parquet(path)
    docs = stored.mapInArrow(scan, "partition int, part int, doc_id long, at long, n_tokens long, ids_crc32 long")
    return docs.join(_starts(stored), ["partition", "part"]).select("doc_id", (F.col("_before") + F.col("at")).alias("start"), "n_tokens", "ids_crc32")


def occurrences(spark: SparkSession, path: str, token: int) -> DataFrame:
    """``position`` of every occurrence of ``token`` in the files at ``path``, found by rank and select."""

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _shards(batches):
            matrix = _matrix(row)
            at = [matrix.select(token, i) for i in range(matrix.rank(token))]
            same = [pa.array([row[c]] * len(at), pa.int32()) for c in ("partition", "part")]
            yield pa.RecordBatch.from_arrays([*same, pa.array(at, pa.int64())], ["partition", "part", "at"])

    stored = spark.read.schema(SHARD_SCHEMA).parquet(path)
    found = stored.mapInArrow(scan, "partition int, part int, at long")
    return found.join(_starts(stored), ["partition", "part"]).select((F.col("_before") + F.col("at")).alias("position"))
