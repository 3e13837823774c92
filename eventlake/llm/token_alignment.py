"""Which tokens of one tokenizer stand for which tokens of another.

Both tokenizers cut the same bytes. Wherever a token of each ends at the same
offset, everything before is settled; the offsets that both share cut the two id
lists into groups, and within a group every token of one is linked to every
token of the other. In how many documents a pair of ids is linked tells which
counterpart an id usually has.

Words repeat, so each distinct word (with the white space before it) is encoded
and cut into groups once, then looked up. No token spans the start of such a word.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType
from sentencepiece import SentencePieceProcessor
from tiktoken import Encoding

from eventlake.llm.common import other_columns, text_slices
from eventlake.plans.workspace import checkpointed, work_folder

BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"
SPACE = "▁"
# How byte-level vocabularies cut a text before they merge bytes.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
_CACHED = 500_000
_SLICE = 2 << 20

_LINK = StructType([StructField(c, IntegerType()) for c in ("a", "b", "n")])
ADDED = [StructField(c, LongType()) for c in ("n_a", "n_b", "n_groups")] + [StructField("groups", StringType()), StructField("links", ArrayType(_LINK))]


def byte_letters() -> dict[str, int]:
    """The byte that each letter of a byte-level vocabulary stands for.

    Printable Latin-1 characters stand for themselves; the other bytes, in
    order, are written as the characters from U+0100 on.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def byte_tokens(path: str) -> list[bytes]:
    """The bytes of each id of a byte-level file of the tokenizers library, without special tokens."""
    with open(path, encoding="utf-8") as file:
        described = json.load(file)
    vocabulary, letters = described["model"]["vocab"], byte_letters()
    special = {t["content"] for t in described["added_tokens"]}
    tokens = sorted((i, bytes(letters[c] for c in t)) for t, i in vocabulary.items() if t not in special)
    pairs = [m if isinstance(m, list) else m.split(" ") for m in described["model"]["merges"]]
    merged = [vocabulary["".join(pair)] for pair in pairs]
    if merged != sorted(merged) or [i for i, _ in tokens] != list(range(len(tokens))):
        raise ValueError("the ids of this vocabulary do not follow its merges")
    return [token for _, token in tokens]


def common_groups(a_sizes: list[int], b_sizes: list[int]) -> np.ndarray:
    """How many tokens of each list lie between the offsets at which a token of both ends, a row per group."""
    a_index, b_index = ({end: i for i, end in enumerate(accumulate(s), 1)} for s in (a_sizes, b_sizes))
    shared = sorted(a_index.keys() & b_index.keys())
    cuts = [[index[end] for end in shared] for index in (a_index, b_index)]
    return np.diff(np.array(cuts, np.int32).T, axis=0, prepend=np.int32(0))


def written_groups(a: list[str], b: list[str], groups: list[list[int]]) -> list[str]:
    """Each group as text, such as ``1,2|7``."""
    out, i, j = [], 0, 0
    for m, n in groups:
        out.append(f"{a[i]}|{b[j]}" if m == n == 1 else f"{','.join(a[i : i + m])}|{','.join(b[j : j + n])}")
        i, j = i + m, j + n
    return out


class Lists:
    """Many short lists in one array."""

    def __init__(self, values: np.ndarray):
        self.values, self.offsets = values, np.zeros(1, np.int64)

    def add(self, values: np.ndarray, sizes: list[int] | np.ndarray) -> None:
        self.values = np.concatenate([self.values, values])
        self.offsets = np.concatenate([self.offsets, self.offsets[-1] + np.cumsum(sizes)])

    def take(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The values of the lists ``rows``, one after the other, and how many each has."""
        start, sizes = self.offsets[rows], self.offsets[rows + 1] - self.offsets[rows]
        ends = np.cumsum(sizes)
        return self.values[np.arange(sizes.sum()) + np.repeat(start - ends + sizes, sizes)], sizes


class Aligner:
    """Two tokenizers, and the ids and groups of the words met so far."""

    def __init__(self, byte_tokenizer: str, piece_model: str):
        self.a_bytes = byte_tokens(byte_tokenizer)
        ranks = {token: i for i, token in enumerate(self.a_bytes)}
        self.a = Encoding("bytes", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})
        self.b = SentencePieceProcessor(model_file=piece_model)
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.b_bytes = [
            bytes([int(p[1:-1], 16)]) if self.b.is_byte(i) else p.replace(SPACE, " ").encode() for i, p in enumerate(pieces)
        ]
        # White space that no piece holds behind another character may start a word.
        starts = [c for c in " \n\t" if not any(re.search(rf"\S{c}", p.replace(SPACE, " ")) for p in pieces)]
        if " " not in starts:
            raise ValueError("the pieces of this model span words")
        self.word = re.compile(rf"\s*\S+(?:[^\S{''.join(starts)}]\s*\S*)*|\s+")
        self.forget()

    def forget(self) -> None:
        self.words: dict[str, int] = {}
        self.changed: set[int] = set()
        self.texts: list[str] = []
        self.a_ids, self.b_ids, self.groups = Lists(np.zeros(0, np.int32)), Lists(np.zeros(0, np.int32)), Lists(np.zeros((0, 2), np.int32))

    def cut(self, texts: list[str | None]) -> list[list[int]]:
        """The numbers of each text's words; none for a text that a tokenizer does not give back unchanged."""
        cut = [self.word.findall(f" {t}") if t else [] for t in texts]
        if len(self.words) > _CACHED:
            self.forget()
        new = list(set(chain.from_iterable(cut)) - self.words.keys())
        for start in range(0, len(new), 10_000):
            self._add(new[start : start + 10_000])
        found = [[*map(self.words.__getitem__, words)] for words in cut]
        return [[] if self.changed and not self.changed.isdisjoint(words) else words for words in found]

    def _add(self, words: list[str]) -> None:
        """Encode words, and cut them into groups as if they formed one text."""
        a = [*map(self.a.encode_ordinary, words)]
        # The letter before each word keeps the model from adding a space of its own.
        b = [ids[1:] for ids in self.b.encode([f"a{w}" for w in words], num_threads=1)]
        number, content = len(self.words), [w.encode() for w in words]
        self.words |= zip(words, range(number, number + len(words)))
        if not self._gives_back(content, a, self.a_bytes) or not self._gives_back(content, b, self.b_bytes):
            for i, word in enumerate(content):
                if not self._gives_back([word], [a[i]], self.a_bytes) or not self._gives_back([word], [b[i]], self.b_bytes):
                    self.changed.add(number + i)
                    a[i], b[i] = [], []
        token_sizes, n_tokens, names = [], [], []
        for known, ids, octets in ((self.a_ids, a, self.a_bytes), (self.b_ids, b, self.b_bytes)):
            flat = [*chain.from_iterable(ids)]
            n_tokens.append([*map(len, ids)])
            known.add(np.array(flat, np.int32), n_tokens[-1])
            token_sizes.append([len(octets[t]) for t in flat])
            names.append([*map(str, flat)])
        groups = common_groups(*token_sizes)
        last = np.searchsorted(np.cumsum(groups[:, 0]), np.cumsum(n_tokens[0]), "right")
        self.groups.add(groups, np.diff(last, prepend=0))
        texts = written_groups(*names, groups.tolist())
        self.texts += [";".join(texts[start:end]) for start, end in zip([0, *last.tolist()], last.tolist())]

    @staticmethod
    def _gives_back(content: list[bytes], ids: list[list[int]], octets: list[bytes]) -> bool:
        """Whether the tokens of each word spell the word."""
        parts = [b"".join([octets[t] for t in x]) for x in ids]
        return parts == content


@lru_cache(maxsize=1)
def _load(byte_tokenizer: str | None, piece_model: str | None) -> Aligner:
    """The aligner of two files, kept for the life of a worker."""
    folder = os.environ.get("TOKENIZER_DIR", "")
    return Aligner(byte_tokenizer or os.path.join(folder, BYTE_TOKENIZER), piece_model or os.path.join(folder, PIECE_MODEL))


def _offsets(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)


def _links(a: np.ndarray, b: np.ndarray, groups: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, ...]:
    """The distinct id pairs that share a group of a text: text, a, b and how often."""
    per_group = groups[:, 0].astype(np.int64) * groups[:, 1]
    group = np.repeat(np.arange(len(groups)), per_group)
    at, width = np.arange(len(group)) - np.repeat(np.cumsum(per_group) - per_group, per_group), groups[group, 1]
    left = a[_offsets(groups[:, 0])[group] + at // width].astype(np.int64)
    keys, n = np.unique((text[group] << 42) | (left << 21) | b[_offsets(groups[:, 1])[group] + at % width], return_counts=True)
    low = (1 << 21) - 1
    return keys >> 42, (keys >> 21) & low, keys & low, n


def aligned(docs: DataFrame, byte_tokenizer: str | None = None, piece_model: str | None = None, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """The columns ``keep`` of ``docs`` (default: all), and how the two tokenizers cut each text.

    ``n_a``, ``n_b`` and ``n_groups`` count tokens and groups. ``groups`` lists the ids
    of each group in text order: ``1,2|7;3|8,9`` stands for two. ``links`` holds each
    id pair ``a, b`` that shares a group, with ``n``, how often it does.

    Tokenizer a is a byte-level file of the tokenizers library, whose ids must follow
    its merges, and reads the text behind one space; tokenizer b is a SentencePiece
    file, which adds that space itself. Names of special tokens inside a text are
    plain text. Both files must be readable on every executor; by default they are
    looked up in the folder that TOKENIZER_DIR names there.

    Null and empty texts have no tokens, nor have texts whose bytes one of the
    tokenizers changes: zeros, an empty text and no links. Every input row gives one
    row; columns of ``docs`` named like an added one are replaced.
    """
    columns = [c for c in other_columns(docs, *(f.name for f in ADDED)) if keep is None or c in keep]
    schema = StructType([docs.schema[c] for c in columns] + ADDED)

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _load(byte_tokenizer, piece_model)
        for part in text_slices(batches, "_text", _SLICE):
            cut = aligner.cut(part.column("_text").to_pylist())
            words = np.fromiter(chain.from_iterable(cut), np.int64)
            (a, a_per_word), (b, b_per_word), (sizes, per_word) = (known.take(words) for known in (aligner.a_ids, aligner.b_ids, aligner.groups))
            ends = _offsets([*map(len, cut)])
            n_a, n_b, n_groups = (np.diff(_offsets(counts)[ends]) for counts in (a_per_word, b_per_word, per_word))
            groups = [";".join([aligner.texts[w] for w in row]) for row in cut]
            row, *link = _links(a, b, sizes, np.repeat(np.arange(len(cut)), n_groups))
            cells = pa.StructArray.from_arrays([pa.array(x.astype(np.int32)) for x in link], ["a", "b", "n"])
            links = pa.ListArray.from_arrays(pa.array(_offsets(np.bincount(row, minlength=len(cut)))), cells)
            counts = [pa.array(x.astype(np.int64)) for x in (n_a, n_b, n_groups)]
            yield pa.RecordBatch.from_arrays([*part.columns[:-1], *counts, pa.array(groups, pa.string()), links], schema.names)

    return docs.select(*columns, F.col(text).alias("_text")).mapInArrow(scan, schema)


def pair_counts(links: DataFrame) -> DataFrame:
    """``n_docs`` of each id pair ``a, b``, and whether no other counterpart of ``a`` has more (``best``)."""
    counts = checkpointed(links.groupBy("a", "b").agg(F.count(F.lit(1)).alias("n_docs")))
    highest = counts.groupBy("a").agg(F.max("n_docs").alias("highest"))
    return counts.join(highest, "a").select("a", "b", "n_docs", (F.col("n_docs") == F.col("highest")).alias("best"))


def with_usual_links(rows: DataFrame, shared_pairs: int = 500_000) -> DataFrame:
    """``rows`` of :func:`aligned` with ``n_links``, ``n_best`` and ``count_sum`` in place of ``links``.

    ``n_best`` counts the links to a usual counterpart of their ``a`` id: one that
    is linked to it in more documents of ``rows`` than any other, or in as
    many. ``count_sum`` adds up the numbers of documents over all links. All are 0
    for a row without links. Repeated rows count as documents of their own.

    Pairs in at least one ``shared_pairs``-th of all document links are sent to every
    task: there can be no more than ``shared_pairs`` of them. The others are joined.
    """
    added = ("n_links", "n_best", "count_sum")
    path = work_folder(rows.sparkSession, "links")
    rows.withColumn("_row", F.monotonically_increasing_id()).write.parquet(path)
    rows = rows.sparkSession.read.parquet(path)
    links = rows.select("_row", F.inline("links"))
    counts = checkpointed(pair_counts(links))
    least = (counts.agg(F.sum("n_docs")).first()[0] or 0) / shared_pairs
    frequent = F.broadcast(counts.where(F.col("n_docs") >= least))

    sums = [F.sum("n").alias("n_links"), F.sum(F.when(F.col("best"), F.col("n")).otherwise(0)).alias("n_best"), F.sum(F.col("n") * F.col("n_docs")).alias("count_sum")]
    common = links.join(frequent, ["a", "b"]).groupBy("_row").agg(*sums)
    rare = links.join(frequent, ["a", "b"], "left_anti").join(counts.where(F.col("n_docs") < least), ["a", "b"]).groupBy("_row").agg(*sums)
    totals = common.unionByName(rare).groupBy("_row").agg(*(F.sum(c).alias(f"_{c}") for c in added))
    kept = other_columns(rows, "links", "_row", *added)
    return rows.drop("links").join(totals, "_row", "left").select(*kept, *(F.coalesce(f"_{c}", F.lit(0)).alias(c) for c in added))
