"""Small helpers shared by the text operators: words, Arrow slices, local unions."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A word is a run of characters other than space and U+0009 to U+000D; this is
# also how bytes.split() cuts UTF-8 text.
WORD = r"[^\x20\x09-\x0D]+"

SLICE_BYTES = 8 << 20
_BASE = 0x9E3779B97F4A7C15


def text_slices(batches: Iterable[pa.RecordBatch], text: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that each piece holds about ``limit`` bytes of text.

    A single longer text forms a piece of its own; nothing is shortened.
    """
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
        piece = np.cumsum(sizes, dtype=np.int64) // limit
        cuts = [0, *(np.flatnonzero(np.diff(piece)) + 1).tolist(), batch.num_rows]
        for start, end in zip(cuts, cuts[1:]):
            if end > start:
                yield batch.slice(start, end - start)


def word_hashes(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash per word, the same in every process."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def rolling_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Polynomial hash of each run of ``size`` word hashes, modulo 2**64.

    Hashes of long runs are joined from those of shorter ones, so the cost
    grows with the logarithm of ``size``.
    """
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out, done, piece, width = np.zeros(n, np.uint64), 0, words, 1
    while width <= size:
        if size & width:
            out = out * np.uint64(pow(_BASE, width, 2**64)) + piece[done : done + n]
            done += width
        piece = piece[:-width] * np.uint64(pow(_BASE, width, 2**64)) + piece[width:]
        width *= 2
    return out


def lowered(text: Column) -> Column:
    """``text`` with only the letters A to Z lower-cased."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def other_columns(df: DataFrame, *names: str) -> list[str]:
    """The columns of ``df`` but for ``names``, whatever their letter case."""
    dropped = {name.lower() for name in names}
    return [c for c in df.columns if c.lower() not in dropped]


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` is called so."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def numbered(columns: list[str]) -> dict[str, str]:
    """Names ``in0``, ``in1`` and so on for ``columns``, under which they cannot clash with helper columns."""
    return {c: f"in{i}" for i, c in enumerate(columns)}


def local_roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest index each of ``n`` items reaches over the links ``a[i] - b[i]``."""
    root = np.arange(n)
    while len(a):
        ra, rb = root[a], root[b]
        live = ra != rb
        a, b, low, high = a[live], b[live], np.minimum(ra, rb)[live], np.maximum(ra, rb)[live]
        np.minimum.at(root, high, low)
        while not np.array_equal(jumped := root[root], root):
            root = jumped
    return root
