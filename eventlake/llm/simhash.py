"""Near-duplicate documents by SimHash fingerprints and an index on their bytes.

Two 64-bit fingerprints that differ in at most ``k`` bits agree in at least
``8 - k`` of their eight bytes. The inverted index therefore has one posting
list per set of ``8 - k`` byte positions and the bytes found there: two
fingerprints meet in a list exactly when their tally of shared positional bytes
reaches the guaranteed minimum, and no pair below it is ever formed. What is
left to verify are the ``k`` remaining bytes, so a list holds at most
``256 ** k`` different fingerprints, however large the corpus is.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from eventlake.llm.common import local_roots, text_slices
from eventlake.llm.components import connected_components
from eventlake.plans.workspace import checkpointed

SEED = 42


def fingerprint(text: bytes | None, shingle: int = 3) -> int:
    """The unsigned SimHash of a text's word shingles, repeats included.

    Letters A to Z are lower-cased. A text with fewer words than a shingle
    counts as one shingle; without words (or null) the fingerprint is zero.
    """
    words = text.lower().split() if text else []
    if not words:
        return 0
    grams = map(b" ".join, zip(*(words[i:] for i in range(shingle)))) if len(words) >= shingle else [b" ".join(words)]
    n = max(1, len(words) - shingle + 1)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, grams, repeat(SEED)), np.dtype("<u8"), n)
    counts = np.zeros(64, np.int64)
    for start in range(0, n, 1 << 16):
        bits = np.unpackbits(hashes[start : start + (1 << 16)].view(np.uint8), bitorder="little")
        counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint32)
    return int(np.packbits(2 * counts > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 3) -> DataFrame:
    """``doc_id, fingerprint`` (as a signed long) for each row of ``docs``."""

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            found = np.array([fingerprint(t, shingle) for t in part.column("text").to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(found.view(np.int64))], ["doc_id", "fingerprint"])

    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("binary").alias("text"))
    return rows.mapInArrow(scan, StructType([rows.schema["doc_id"], StructField("fingerprint", LongType())]))


def _postings(values: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Posting key and remaining bytes of each fingerprint, one set of positions at a time."""
    octets = values.view(np.uint8).reshape(-1, 8).astype(np.int64)
    for number, rest in enumerate(combinations(range(8), max_bits)):
        key = np.full(len(values), number, np.int64)
        for position in range(8):
            if position not in rest:
                key = (key << 8) | octets[:, position]
        left = np.zeros(len(values), np.int64)
        for position in rest:
            left = (left << 8) | octets[:, position]
        yield key, left


def _verified(keys: np.ndarray, left: np.ndarray, nodes: np.ndarray, masks: np.ndarray, bits: int) -> pa.RecordBatch:
    """Star links that join all fingerprints of a list within the distance.

    ``keys`` are sorted. Each remaining value is looked up under every
    difference of one to ``max_bits`` bits, so the work grows with the length of
    a list, not with its square.
    """
    run = np.cumsum(np.r_[True, keys[1:] != keys[:-1]]) - 1
    lone = np.bincount(run)[run] == 1
    run, left, nodes = run[~lone], left[~lone], nodes[~lone]
    place = (run << bits) | left
    order = np.argsort(place)
    place, nodes = place[order], nodes[order]
    a, b = [], []
    for mask in masks if len(place) else []:
        other = place ^ mask
        at = np.minimum(np.searchsorted(place, other), len(place) - 1)
        hit = np.flatnonzero((place[at] == other) & (other > place))
        a.append(hit)
        b.append(at[hit])
    a, b = (np.concatenate(x) if x else np.zeros(0, np.int64) for x in (a, b))
    root = local_roots(len(place), a, b)
    linked = np.flatnonzero(root != np.arange(len(place)))
    return pa.RecordBatch.from_arrays([pa.array(nodes[linked]), pa.array(nodes[root[linked]])], ["a", "b"])


def fingerprint_links(distinct: DataFrame, max_bits: int = 2) -> DataFrame:
    """Links ``a, b`` that connect different fingerprints within ``max_bits`` bits.

    The links span the same components as all such pairs would; they are not
    the list of all pairs.
    """
    if not 1 <= max_bits <= 3:
        raise ValueError("max_bits must be 1, 2 or 3")
    masks = np.array([sum(1 << i for i in c) for k in range(1, max_bits + 1) for c in combinations(range(8 * max_bits), k)])

    def index(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes = batch.column(0).to_numpy()
            for key, left in _postings(np.ascontiguousarray(nodes), max_bits):
                yield pa.RecordBatch.from_arrays([pa.array(key), pa.array(left.astype(np.int32)), batch.column(0)], ["key", "rest", "node"])

    def verify(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = [np.zeros(0, np.int64)] * 3
        for batch in batches:
            rows = [np.concatenate([h, c.to_numpy().astype(np.int64)]) for h, c in zip(held, batch.columns)]
            last = int(np.searchsorted(rows[0], rows[0][-1])) if len(rows[0]) else 0
            held = [r[last:] for r in rows]
            if last:
                yield _verified(*(r[:last] for r in rows), masks, 8 * max_bits)
        if len(held[0]):
            yield _verified(*held, masks, 8 * max_bits)

    lists = distinct.select("fingerprint").mapInArrow(index, "key long, rest int, node long")
    return lists.repartition("key").sortWithinPartitions("key").mapInArrow(verify, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for each row of ``docs``.

    Documents whose fingerprints differ in at most ``max_bits`` bits are linked;
    ``component_id`` is the smallest doc_id reachable over links, the
    document itself included. ``fingerprint`` is 16 lower-case hex digits.

    Equal fingerprints collapse into one before the index is built, so a group
    of any number of copies costs one entry. Repeated rows are returned as
    often as they occur. Rows without a doc_id are returned and do link others;
    they never name a component, unless all of its members lack an id (then
    null). Ids are of any orderable type. Other columns of ``docs`` are ignored.
    """
    prints = checkpointed(fingerprints(docs, doc_id, text, shingle))
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    parts = connected_components(fingerprint_links(distinct, max_bits))
    placed = distinct.join(parts, F.col("fingerprint") == F.col("node"), "left").select("fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("root"))
    names = placed.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = placed.join(names, "root").select("fingerprint", "component_id").hint("rebalance")
    out = prints.join(named, "fingerprint")
    return out.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
