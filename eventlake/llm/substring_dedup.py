"""Removing word passages that already occur in an earlier document.

Every window of ``window`` consecutive words has a Rabin-Karp hash. A document
loses each word covered by a window that also starts in a document with a
smaller id; overlapping windows merge into maximal intervals.

Counting the hash of every window of a large corpus would shuffle several
times its size. Each window therefore also has an anchor: the smallest hash
among the short word groups inside it. Equal windows have equal anchors, and
neighbouring windows mostly share theirs, so anchors are some twenty times
fewer. They are counted first, and the windows are counted only where the
anchor occurs in two documents. No repeated window can escape this.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField, StructType

from eventlake.llm.common import WORD, numbered, other_columns, rolling_hashes, text_slices, word_hashes

_NO_ID = 2**63 - 1
_SPANS = ArrayType(StructType([StructField("first", IntegerType()), StructField("last", IntegerType())]))
_WORDS = re.compile(WORD.encode("ascii"))
_TEXT_KEY = ["_hash", "_hash32"]


def _sliding_minimum(values: np.ndarray, size: int) -> np.ndarray:
    width = 1
    while 2 * width <= size:
        values = np.minimum(values[:-width], values[width:])
        width *= 2
    return np.minimum(values[: len(values) - (size - width)], values[size - width :])


def window_hashes(text: bytes | None, window: int, group: int) -> tuple[np.ndarray, np.ndarray]:
    """Anchor and hash of each window of ``text``; empty when it has too few words."""
    words = word_hashes(text.split()) if text else np.zeros(0, np.uint64)
    if len(words) < window:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    short = rolling_hashes(words, group)
    short = (short ^ (short >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    anchors = _sliding_minimum(short ^ (short >> np.uint64(32)), window - group + 1)
    return anchors.view(np.int64), (rolling_hashes(words, window) ^ anchors).view(np.int64)


def _cut(text: bytes | None, copied: bool, starts: pa.Array | None, window: int) -> tuple[bytes | None, int, int, list[dict]]:
    """The text without the words under the windows at ``starts``, and what went."""
    n = len(text.split()) if text else 0
    if copied and n >= window:
        return b"", n, n, [{"first": 0, "last": n - 1}]
    if copied or starts is None:
        return text, n, 0, []
    at = np.sort(starts.to_numpy())
    gap = np.flatnonzero(np.diff(at) > window)
    first, after = at[np.r_[0, gap + 1]].tolist(), (at[np.r_[gap, len(at) - 1]] + window).tolist()
    spots = [m.span() for m in _WORDS.finditer(text)]
    kept = [text[spots[a][0] : spots[b - 1][1]] for a, b in zip([0, *after], [*first, n]) if b > a]
    spans = [{"first": a, "last": b - 1} for a, b in zip(first, after)]
    return b"\n".join(kept), n, sum(after) - sum(first), spans


def remove_repeated_passages(docs: DataFrame, window: int = 50, group: int = 8, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with repeated passages cut out of ``text``, one row per input row.

    The columns of ``docs`` are followed by ``n_words``, ``n_removed`` and
    ``removed_spans`` (word positions ``first`` to ``last``, both included);
    input columns of these names are replaced. The kept words keep the white
    space between them; pieces around a removed passage are joined by a newline.
    ``group`` is the length of the word groups that anchors come from; it
    changes the speed, never the result.

    Windows are compared as they stand in the input. A null text has no words
    and stays null; a text shorter than a window stays whole. Repeated rows and
    rows that share a doc_id never remove words from each other. Rows without a
    doc_id count as later than all others. A copy of an earlier text needs no
    windows: all of them start in that text too.
    """
    if not 1 <= group <= window:
        raise ValueError("group must be between 1 and window")
    columns = other_columns(docs, "n_words", "n_removed", "removed_spans")
    kept = StructType([docs.schema[c] for c in columns])
    out = StructType(kept.fields + [StructField("n_words", LongType()), StructField("n_removed", LongType()), StructField("removed_spans", _SPANS)])
    inner, at = numbered(columns), columns.index(text)
    rows = docs.select(*[F.col(c).alias(n) for c, n in inner.items()], F.xxhash64(text).alias("_hash"), F.hash(text).alias("_hash32"))
    doc_id, text = inner[doc_id], inner[text]
    doc = F.coalesce(F.col(doc_id).cast("long"), F.lit(_NO_ID)).alias("_doc")

    def anchors(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            found = [np.unique(window_hashes(t, window, group)[0]) for t in part.column("text").to_pylist()]
            sizes = [len(f) for f in found]
            keys = [pa.array(np.repeat(part.column(c).to_numpy(), sizes)) for c in _TEXT_KEY]
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(found)), *keys], ["anchor", *_TEXT_KEY])

    def windows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            found, starts = [], []
            for t, shared in zip(part.column("text").to_pylist(), part.column("anchors")):
                anchor, hashes = window_hashes(t, window, group)
                starts.append(np.flatnonzero(np.isin(anchor, shared.values.to_numpy())).astype(np.int32))
                found.append(hashes[starts[-1]])
            sizes = [len(f) for f in found]
            keys = [pa.array(np.repeat(part.column(c).to_numpy(), sizes)) for c in ("_doc", *_TEXT_KEY)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(found)), pa.array(np.concatenate(starts)), *keys], ["window", "start", "_doc", *_TEXT_KEY]
            )

    # Texts, each with the smallest doc_id that holds it.
    first = rows.select(doc, *_TEXT_KEY).groupBy(*_TEXT_KEY).agg(F.min("_doc").alias("_first")).hint("rebalance")
    found = rows.select(*_TEXT_KEY, F.col(text).cast("binary").alias("text")).mapInArrow(anchors, "anchor long, _hash long, _hash32 int")
    shared = found.groupBy("anchor").agg(F.min("_hash").alias("low"), F.max("_hash").alias("high")).where("low < high").select("anchor")
    per_text = found.join(shared.hint("rebalance"), "anchor").groupBy(*_TEXT_KEY).agg(F.collect_set("anchor").alias("anchors"))
    sought = first.join(per_text, _TEXT_KEY).hint("rebalance")

    texts = rows.join(sought, _TEXT_KEY).select(doc, "_first", *_TEXT_KEY, F.col(text).cast("binary").alias("text"), "anchors")
    # "<=" rather than "=": an equality would become a join key, and Spark could not use
    # the shuffle of these texts again for the last join.
    placed = texts.where("_doc <= _first").drop("_first").mapInArrow(windows, "window long, start int, _doc long, _hash long, _hash32 int")
    owners = placed.groupBy("window").agg(F.min("_doc").alias("owner"), F.max("_doc").alias("high")).where("owner < high")
    repeated = placed.join(owners.select("window", "owner").hint("rebalance"), "window").where("owner < _doc")
    starts = repeated.groupBy(*_TEXT_KEY).agg(F.collect_set("start").alias("_starts"))
    known = first.join(starts, _TEXT_KEY, "left").hint("rebalance")

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, text):
            cells = zip(part.column(text).to_pylist(), part.column("_copied").to_pylist(), part.column("_starts"))
            texts, n_words, n_removed, spans = zip(*(_cut(t, copied, s.values, window) for t, copied, s in cells))
            arrays = part.columns[: len(columns)]
            arrays[at] = pa.array(texts, pa.binary()).cast(pa.string())
            spans = pa.array(spans, pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())])))
            arrays += [pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), spans]
            yield pa.RecordBatch.from_arrays(arrays, out.names)

    joined = rows.join(known, _TEXT_KEY).select(*inner.values(), (doc > F.col("_first")).alias("_copied"), "_starts")
    return joined.withColumn(text, F.col(text).cast("binary")).mapInArrow(cut, out)
