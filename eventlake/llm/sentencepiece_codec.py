"""Encoding texts with a SentencePiece model, many words at a time in numpy.

Texts are cut into chunks that no piece can span (a word with the spaces before
it). Chunks of equal length form the rows of one matrix and advance together:
hashes of their substrings are looked up among the sorted hashes of the model's
pieces, and the best step of every row is taken at once.

* Unigram models: Viterbi. For each end position the best-scoring piece is
  kept as a back-pointer; the pointers give the segmentation.
* BPE models: the scores are merge priorities, not log-probabilities, and the
  path of the best sum differs from the tokenizer's own output. So each row
  merges its best adjacent pair until none is left.

Both give the ids that the SentencePiece library gives.
"""

from __future__ import annotations

import heapq
import os
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain, filterfalse

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from eventlake.llm.common import other_columns, text_slices, unused_name

SPACE = "▁"
DEFAULT_MODEL = "piece_bpe_32k.model"
_BASE = np.uint64(0x9E3779B97F4A7C15)
_UNIGRAM = 1
_LONG = 200
_CACHED = 500_000
_SLICE = 1 << 20
_ROWS = 1000


class Codec:
    """A SentencePiece model as sorted arrays. ``encode`` and ``decode`` are exact inverses for models that keep all white space."""

    def __init__(self, path: str):
        model = sentencepiece_model_pb2.ModelProto.FromString(SentencePieceProcessor(model_file=path).serialized_model_proto())
        rules, pieces = model.normalizer_spec, model.pieces
        if rules.precompiled_charsmap or rules.remove_extra_whitespaces or not rules.escape_whitespaces:
            raise ValueError("only models without text normalisation are supported")
        self.prefix = SPACE if rules.add_dummy_prefix else ""
        self.unigram = model.trainer_spec.model_type == _UNIGRAM
        kinds = type(pieces[0])
        text = {i: p.piece for i, p in enumerate(pieces) if p.type in (kinds.NORMAL, kinds.USER_DEFINED)}
        self.ids = {t: i for i, t in text.items()}
        self.scores = np.array([p.score for p in pieces])
        self.unknown = next(i for i, p in enumerate(pieces) if p.type == kinds.UNKNOWN)
        self.octets = {int(p.piece[1:-1], 16): i for i, p in enumerate(pieces) if p.type == kinds.BYTE}
        self.texts = [b""] * len(pieces)
        self.texts[self.unknown] = model.trainer_spec.unk_surface.encode()
        for i, t in text.items():
            self.texts[i] = t.replace(SPACE, " ").encode()
        for octet, i in self.octets.items():
            self.texts[i] = bytes([octet])
        hashes = np.array([_hash(t) for t in text.values()], np.uint64)
        order = np.argsort(hashes)
        self.keys, self.key_ids = hashes[order], np.array(list(text))[order]
        self.longest = max(map(len, text.values()))
        self.inner = any(SPACE in t.lstrip(SPACE) for t in text.values())
        joined = {c for t in text.values() if len(t) > 1 for c in t}
        self.alone = "".join(c for c in "\n\t\r" if c not in joined)
        self.cache: dict[str, bytes] = {"": b""}

    def cut(self, text: str) -> list[str]:
        """``text`` cut where no piece can span the cut; some chunks may be empty."""
        text = self.prefix + text.replace(" ", SPACE) if text else ""
        if self.inner or "\0" in text:
            return [text]
        text = text.replace(SPACE, f"\0{SPACE}")
        while f"{SPACE}\0{SPACE}" in text:
            text = text.replace(f"{SPACE}\0{SPACE}", SPACE * 2)
        for c in self.alone:
            text = text.replace(c, f"\0{c}\0")
        return text.split("\0")

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """The piece id of each substring hash, or -1."""
        at = np.minimum(np.searchsorted(self.keys, hashes), len(self.keys) - 1)
        return np.where(self.keys[at] == hashes, self.key_ids[at], -1)

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The piece ids of each text."""
        cut = [self.cut(t) for t in texts]
        if len(self.cache) > _CACHED:
            self.cache = {"": b""}
        sizes: dict[int, list[str]] = {}
        for chunk in set(filterfalse(self.cache.__contains__, chain.from_iterable(cut))):
            sizes.setdefault(len(chunk), []).append(chunk)
        for size, same in sizes.items():
            step = max(1, 100_000 // size)
            for start in range(0, len(same), step):
                self._segment(same[start : start + step], size)
        ids = [np.frombuffer(b"".join(map(self.cache.__getitem__, chunks)), "<i4") for chunks in cut]
        return ids if self.octets else [x[np.r_[True, (x[1:] != self.unknown) | (x[:-1] != self.unknown)][: len(x)]] for x in ids]

    def decode(self, ids: Iterable[int]) -> str:
        texts = self.texts
        text = b"".join([texts[i] for i in ids]).decode(errors="replace")
        return text[1:] if self.prefix and text.startswith(" ") else text

    def _segment(self, chunks: list[str], size: int) -> None:
        """Add the ids of equally long chunks to the cache, as bytes."""
        if not self.unigram and size <= _LONG:
            self._merge(chunks, _codes(chunks, size))
            return
        ends = self._viterbi(_codes(chunks, size)) if self.unigram else [_merge_one(c, self.ids, self.scores) for c in chunks]
        for chunk, cuts in zip(chunks, ends):
            self._keep(chunk, cuts)

    def _keep(self, chunk: str, cuts: list[int]) -> None:
        """Cache the ids of the pieces that end at ``cuts``; characters outside the model become bytes."""
        ids: list[int] = []
        for piece in (chunk[a:b] for a, b in zip([0, *cuts], cuts)):
            found = self.ids.get(piece)
            ids += [found] if found is not None else [self.octets[o] for o in piece.encode()] if self.octets else [self.unknown]
        self.cache[chunk] = np.array(ids, "<i4").tobytes()

    def _viterbi(self, codes: np.ndarray) -> list[list[int]]:
        rows, size = codes.shape
        unknown = self.scores[list(self.ids.values())].min() - 10
        best, back = np.zeros((size + 1, rows)), np.zeros((size + 1, rows), np.int64)
        for end in range(1, size + 1):
            hashes, power, options = np.zeros(rows, np.uint64), np.ones(1, np.uint64), []
            for start in range(end - 1, max(-1, end - 1 - self.longest), -1):
                hashes, power = hashes + codes[:, start] * power, power * _BASE
                ids = self.find(hashes)
                missing = unknown if start == end - 1 else -np.inf
                options.append(best[start] + np.where(ids >= 0, self.scores[ids], missing))
            back[end] = end - 1 - np.argmax(options, axis=0)
            best[end] = np.max(options, axis=0)
        out = []
        for row in range(rows):
            cuts = [size]
            while back[cuts[-1], row]:
                cuts.append(int(back[cuts[-1], row]))
            out.append(cuts[::-1])
        return out

    def _merge(self, chunks: list[str], hashes: np.ndarray) -> None:
        """Merge the best adjacent pair of every row until no pair is a piece."""
        size = len(chunks[0])
        powers = np.cumprod(np.r_[np.uint64(1), np.full(size, _BASE)], dtype=np.uint64)
        row, length = np.arange(len(chunks)), np.ones(hashes.shape, np.int16)
        score = self._pair_scores(hashes[:, :-1], hashes[:, 1:], length[:, 1:], powers)
        for width in range(size - 1, -1, -1):
            done = score.max(axis=1) == -np.inf if width else np.ones(len(row), bool)
            if done.any():
                self._finish([chunks[r] for r in row[done].tolist()], hashes[done], length[done])
                row, hashes, length, score = (x[~done] for x in (row, hashes, length, score))
            if not len(row):
                return
            at, every = np.argmax(score, axis=1), np.arange(len(row))
            added = length[every, at + 1]
            hashes[every, at] = hashes[every, at] * powers[added] + hashes[every, at + 1]
            length[every, at] += added
            keep = np.arange(width + 1) != (at + 1)[:, None]
            hashes, length = hashes[keep].reshape(len(row), width), length[keep].reshape(len(row), width)
            score = score[keep[:, 1:]].reshape(len(row), width - 1)
            for left in (at - 1, at):
                new = np.flatnonzero((left >= 0) & (left < width - 1))
                c = left[new]
                score[new, c] = self._pair_scores(hashes[new, c], hashes[new, c + 1], length[new, c + 1], powers)

    def _finish(self, chunks: list[str], hashes: np.ndarray, length: np.ndarray) -> None:
        ids = self.find(hashes)
        packed, step = ids.astype("<i4").tobytes(), 4 * ids.shape[1]
        for i, (chunk, whole) in enumerate(zip(chunks, (ids >= 0).all(axis=1).tolist())):
            if whole:
                self.cache[chunk] = packed[i * step : (i + 1) * step]
            else:
                self._keep(chunk, np.cumsum(length[i]).tolist())

    def _pair_scores(self, left: np.ndarray, right: np.ndarray, right_length: np.ndarray, powers: np.ndarray) -> np.ndarray:
        ids = self.find(left * powers[right_length] + right)
        return np.where(ids >= 0, self.scores[ids], -np.inf)


def _hash(text: str) -> int:
    value = 0
    for c in text:
        value = (value * int(_BASE) + ord(c) + 1) % 2**64
    return value


def _codes(chunks: list[str], size: int) -> np.ndarray:
    """A row of code points (plus one) for each of the equally long chunks."""
    return np.frombuffer("".join(chunks).encode("utf-32-le"), "<u4").reshape(-1, size).astype(np.uint64) + np.uint64(1)


def _merge_one(chunk: str, ids: dict[str, int], scores: np.ndarray) -> list[int]:
    """End positions of the pieces of one long chunk, by a heap of adjacent pairs."""
    end, before = list(range(1, len(chunk) + 1)), list(range(-1, len(chunk)))
    heap: list[tuple[float, int, int]] = []

    def offer(start: int) -> None:
        if start >= 0 and end[start] < len(chunk):
            stop = end[end[start]]
            found = ids.get(chunk[start:stop])
            if found is not None:
                heapq.heappush(heap, (-scores[found], start, stop))

    for start in range(len(chunk) - 1):
        offer(start)
    while heap:
        _, start, stop = heapq.heappop(heap)
        middle = end[start]
        if middle <= start or middle >= stop or end[middle] != stop:
            continue
        end[start], end[middle] = stop, -1
        before[stop] = start
        offer(before[start])
        offer(start)
    cuts = [end[0]]
    while cuts[-1] < len(chunk):
        cuts.append(end[cuts[-1]])
    return cuts


@lru_cache(maxsize=2)
def load(path: str) -> Codec:
    """The codec of a model file, loaded once per process."""
    return Codec(path)


def _model_path(path: str | None) -> str:
    return path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)


def encoded(docs: DataFrame, model: str | None = None, text: str = "text", drop_text: bool = False, decoded: str | None = None) -> DataFrame:
    """``docs`` with ``token_ids``, the SentencePiece ids of ``text``; one row per input row.

    ``model`` is a file that every executor can open; by default
    ``piece_bpe_32k.model`` in the folder that TOKENIZER_DIR names there. Null
    and empty texts have no ids. An input column ``token_ids`` is replaced.
    ``decoded`` names a column for the text that the ids stand for, which shows what
    a model loses; it is written by the same task.
    """
    source = unused_name(docs, "_text")
    added = ["token_ids", *([decoded] if decoded else [])]
    columns = [c for c in other_columns(docs, *added) if not (drop_text and c == text)]
    types = [StructField("token_ids", ArrayType(IntegerType(), False), False), StructField(decoded or "", StringType())]
    schema = StructType([docs.schema[c] for c in columns] + types[: len(added)])

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = load(_model_path(model))
        for part in text_slices(batches, source, _SLICE):
            ids = codec.encode([t or "" for t in part.column(source).to_pylist()])
            offsets = np.cumsum([0, *map(len, ids)]).astype(np.int32)
            lists = [pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(ids)))]
            if decoded:
                lists.append(pa.array([codec.decode(x.tolist()) for x in ids], pa.string()))
            yield pa.RecordBatch.from_arrays([*part.columns[:-1], *lists], schema.names)

    return docs.select(*columns, F.col(text).alias(source)).mapInArrow(scan, schema)


def decoded(rows: DataFrame, model: str | None = None, ids: str = "token_ids", name: str = "decoded") -> DataFrame:
    """``rows`` with the text that ``ids`` stand for in the column ``name``; null ids give null."""
    columns, source = other_columns(rows, name), unused_name(rows, "_ids")
    schema = StructType([rows.schema[c] for c in columns] + [StructField(name, StringType())])

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = load(_model_path(model))
        for batch in batches:
            for start in range(0, batch.num_rows, _ROWS):
                part = batch.slice(start, _ROWS)
                texts = [codec.decode(x.values.to_numpy().tolist()) if x.is_valid else None for x in part.column(source)]
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], pa.array(texts, pa.string())], schema.names)

    return rows.select(*columns, F.col(ids).alias(source)).mapInArrow(scan, schema)
