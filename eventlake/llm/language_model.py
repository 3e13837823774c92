"""Scoring texts with prediction by partial matching (PPM) over bytes.

Training counts every byte with its preceding bytes over the whole corpus, in
Spark. Contexts of up to ``order`` bytes form a trie; a byte that a context has
never been followed by escapes to the next shorter one (method D), where the bytes
already ruled out are excluded from the counts.

A byte's cost depends only on the string of ``order + 1`` bytes that ends there.
The costs of strings that make up at least ``share`` of all training bytes are
sent to every task, at most ``1 / share`` of them whatever the corpus. The costs
of all other strings are joined, so every string counts, however rare.

Beside it stands the usual baseline, word counts with add-one smoothing. The
frequent words travel with the tasks in the same way, the others are joined.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlake.llm.common import text_slices, word_hashes
from eventlake.plans.workspace import checkpointed

END_OF_TEXT = b"\x00"
_END_WORD = word_hashes([END_OF_TEXT]).view(np.int64)
_HELD = 1_000_000
# Each byte of a slice needs some twenty times its size in temporary arrays.
_SLICE = 2 << 20


class HashTable:
    """Positions of sorted unsigned keys, found by open addressing."""

    def __init__(self, keys: np.ndarray):
        self.bits = max(4, int(len(keys) * 3).bit_length())
        self.keys, self.at = np.zeros(1 << self.bits, np.uint64), np.full(1 << self.bits, -1, np.int32)
        left, slot = np.arange(len(keys), dtype=np.int32), self._slots(keys)
        while len(left):
            free = np.flatnonzero(self.at[slot] < 0)
            _, first = np.unique(slot[free], return_index=True)
            chosen = free[first]
            self.keys[slot[chosen]], self.at[slot[chosen]] = keys[left[chosen]], left[chosen]
            rest = np.ones(len(left), bool)
            rest[chosen] = False
            left, slot = left[rest], (slot[rest] + 1) & ((1 << self.bits) - 1)

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return ((keys * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.bits)).astype(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The position of each key, or -1."""
        slot = self._slots(keys)
        out = self.at[slot]
        open_ = np.flatnonzero((out >= 0) & (self.keys[slot] != keys))
        while len(open_):
            slot[open_] = (slot[open_] + 1) & ((1 << self.bits) - 1)
            found = self.at[slot[open_]]
            out[open_] = found
            open_ = open_[(found >= 0) & (self.keys[slot[open_]] != keys[open_])]
        return out


def packed(data: np.ndarray, length: int) -> np.ndarray:
    """For each position the ``length`` bytes that end there, after a leading 1 bit."""
    out = np.full(len(data), 1 << (8 * length), np.uint64)
    for back in range(length):
        out[back:] |= data[: len(data) - back].astype(np.uint64) << np.uint64(8 * back)
    return out


class Trie:
    """The model: costs in log10 for every string, seen as a context and as context plus byte.

    ``grams`` are all strings of the training texts; or some of them, with what
    :func:`followers` says of each as the rows of ``follow``. Then the strings that can
    be scored are those whose endings, and the endings of their contexts, are among
    ``grams`` wherever they occur in training. All single bytes must be there.
    """

    def __init__(self, grams: np.ndarray, counts: np.ndarray, order: int, follow: np.ndarray | None = None):
        sort = np.argsort(grams)
        self.order, self.table = order, HashTable(grams := grams[sort].astype(np.uint64))
        counts, n = counts[sort].astype(np.float64), len(grams)
        length = (np.floor(np.log2(grams.astype(np.float64) + 0.5)).astype(np.int64)) // 8
        context = np.where(length > 1, self.table.find(grams >> np.uint64(8)), n)
        low = (np.uint64(1) << (np.uint64(8) * (length - 1).astype(np.uint64)))
        shorter = np.where(length > 1, self.table.find(low | (grams & (low - np.uint64(1)))), n)
        # Node n is the empty context.
        total, kinds, known = (np.zeros(n + 1) for _ in range(3))
        summed = length == 1 if follow is not None else length > 0
        np.add.at(total, context[summed], counts[summed])
        np.add.at(kinds, context[summed], 1)
        if follow is None:
            np.add.at(known, context[length > 1], counts[shorter[length > 1]])
        else:
            total[:n], kinds[:n], known[:n] = follow[:, sort]
        self.is_context = kinds > 0
        suffix = np.r_[shorter, n]
        with np.errstate(divide="ignore", invalid="ignore"):
            self.escape = np.where(kinds > 0, np.log10(kinds / 2 / total), 0.0)
            self.count = np.log10(np.r_[counts, 1] - 0.5)
            self.direct = self.count - np.log10(total)[np.r_[context, n]]
            new_kinds = kinds[suffix] - kinds
            self.rest = np.log10(total[suffix] - known)
            step = np.where(new_kinds > 0, np.log10(new_kinds / 2) - self.rest, 0.0)
        self.escapes = np.zeros(n + 1)
        for size in range(1, order + 1):
            at = np.flatnonzero(length == size)
            self.escapes[at] = step[at] + self.escapes[suffix[at]]
        self.unseen = -np.log10(max(1.0, 256 - kinds[n]))
        self.root = n

    def costs(self, data: np.ndarray) -> np.ndarray:
        """log10 probability of each byte given the bytes before it."""
        return self.string_costs(packed(data, self.order + 1))

    def string_costs(self, strings: np.ndarray) -> np.ndarray:
        """log10 probability of the last byte of each packed string of ``order + 1`` bytes."""
        grams = self.table.find(strings)
        out = self.direct[grams]
        lost = np.flatnonzero(grams < 0)
        if len(lost):
            out[lost] = self._shorter(strings[lost])
        return out

    def _shorter(self, strings: np.ndarray) -> np.ndarray:
        """The same for strings that are not in the trie."""
        strings = strings ^ np.uint64(1 << (8 * (self.order + 1)))
        found, size = np.full(len(strings), -1, np.int64), np.zeros(len(strings), np.int64)
        context, context_size = np.full(len(strings), self.root, np.int64), np.zeros(len(strings), np.int64)
        before = strings >> np.uint64(8)
        for length in range(self.order, 0, -1):
            mark = np.uint64(1 << (8 * length))
            for values, node, node_size in ((strings, found, size), (before, context, context_size)):
                open_ = np.flatnonzero(node_size == 0)
                hit = self.table.find(mark | (values[open_] & (mark - np.uint64(1))))
                good = hit >= 0
                if node is context:
                    good &= self.is_context[hit]
                node[open_[good]], node_size[open_[good]] = hit[good], length
        out = self.escape[context] + self.escapes[context]
        direct = size == context_size + 1
        out[direct] = self.direct[found[direct]]
        out[size == 0] += self.unseen
        rest = np.flatnonzero((size > 0) & ~direct)
        mark = np.uint64(1) << (np.uint64(8) * size[rest].astype(np.uint64))
        below = self.table.find(mark | (before[rest] & (mark - np.uint64(1))))
        out[rest] += self.count[found[rest]] - self.escapes[below] - self.rest[below]
        return out


def _joined(texts: list[bytes | None], order: int) -> tuple[np.ndarray, np.ndarray]:
    """The texts as one array, each after ``order`` marks and before one, and where each starts."""
    framed = [END_OF_TEXT * order + (t or b"").lower() + END_OF_TEXT for t in texts]
    return np.frombuffer(b"".join(framed), np.uint8), np.cumsum([0, *map(len, framed)])


def _tally(found: Iterable[tuple[np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
    """Add up key counts in bounded memory; a key may be given out more than once."""
    held: list[tuple[np.ndarray, np.ndarray]] = []

    def merged() -> tuple[np.ndarray, np.ndarray]:
        keys, counts = (np.concatenate(x) for x in zip(*held))
        order = np.argsort(keys, kind="stable")
        keys, counts = keys[order], counts[order]
        first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
        return keys[first], np.add.reduceat(counts, first)

    for pair in found:
        if len(pair[0]):
            held.append(pair)
        if sum(len(k) for k, _ in held) > 2 * _HELD:
            held = [merged()]
            if len(held[0][0]) > _HELD:
                yield pa.RecordBatch.from_arrays([pa.array(a) for a in held.pop()], ["key", "n"])
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(a) for a in merged()], ["key", "n"])


def _counted(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    keys = np.sort(keys)
    first = np.flatnonzero(np.r_[len(keys) > 0, keys[1:] != keys[:-1]])
    return keys[first], np.diff(np.r_[first, len(keys)])


def byte_strings(texts: DataFrame, order: int) -> DataFrame:
    """``key, n``: how often each string of 1 to ``order + 1`` bytes ends at a byte of ``texts``."""

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def each() -> Iterator[tuple[np.ndarray, np.ndarray]]:
            for part in text_slices(batches, limit=_SLICE):
                data, starts = _joined(part.column("text").to_pylist(), order)
                real = np.ones(len(data), bool)
                real[(starts[:-1, None] + np.arange(order - 1)).ravel()] = False
                yield _counted(packed(data, order + 1)[real].view(np.int64))

        return _tally(each())

    longest = texts.mapInArrow(scan, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))
    every = F.explode(F.array(*(_ending(F.col("key"), size) for size in range(1, order + 2))))
    return longest.select(every.alias("key"), "n").groupBy("key").agg(F.sum("n").alias("n"))


def _ending(key: Column, size: int) -> Column:
    """The last ``size`` bytes of a packed string."""
    mark = 1 << (8 * size)
    return key.bitwiseAND(F.lit(mark - 1)).bitwiseOR(F.lit(mark))


def followers(strings: DataFrame, order: int) -> DataFrame:
    """``key, total, kinds, known`` for each of the ``strings`` that a byte follows.

    ``total`` is how often one does, ``kinds`` the number of different ones, and
    ``known`` how often these follow the string without its first byte.
    """
    key = F.col("key")
    shorter = F.coalesce(*(F.when(key >= 1 << (8 * size), _ending(key, size - 1)) for size in range(order + 1, 1, -1)))
    longer = strings.select("key", "n", shorter.alias("_shorter")).where("_shorter is not null")
    pairs = longer.join(strings.select(key.alias("_shorter"), F.col("n").alias("_n")), "_shorter")
    return pairs.groupBy(F.shiftright("key", 8).alias("key")).agg(F.sum("n").alias("total"), F.count("n").alias("kinds"), F.sum("_n").alias("known"))


def unseen_costs(unseen: DataFrame, nodes: DataFrame, order: int) -> DataFrame:
    """``key, cost`` for distinct strings of ``order + 1`` bytes that do not occur in training.

    ``nodes`` are the strings that do, with their :func:`followers`. Those of one or two
    bytes go to every task; the longer endings of a string and of its context are joined.
    """
    few = nodes.where(F.col("key") < 1 << 24).toPandas().to_numpy(np.int64)
    short = nodes.sparkSession.sparkContext.broadcast(few)

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = batch.column("found").flatten().flatten()
            rows = np.concatenate([short.value, np.stack([c.to_numpy() for c in found], axis=1)])
            rows = rows[np.unique(rows[:, 0], return_index=True)[1]]
            model = Trie(rows[:, 0].astype(np.uint64), rows[:, 1], order, rows[:, 2:].T)
            costs = model.string_costs(batch.column("key").to_numpy().astype(np.uint64))
            yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(costs)], ["key", "cost"])

    key = F.col("key")
    endings = [_ending(k, size) for size in range(3, order + 1) for k in (key, F.shiftright(key, 8))]
    asked = unseen.select(key.alias("_of"), F.explode(F.array_distinct(F.array(key, *endings))).alias("key"))
    joined = asked.join(nodes.hint("rebalance"), "key", "left")
    found = F.collect_list(F.when(F.col("n").isNotNull(), F.struct(*nodes.columns))).alias("found")
    return joined.groupBy(F.col("_of").alias("key")).agg(found).mapInArrow(scan, "key long, cost double")


def word_counts(texts: DataFrame) -> DataFrame:
    """``key, n``: the number of times each word occurs, by its 64-bit hash, and the ends of texts."""

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def each() -> Iterator[tuple[np.ndarray, np.ndarray]]:
            for part in text_slices(batches, limit=_SLICE):
                texts = part.column("text").to_pylist()
                words = b" ".join(t.lower() for t in texts if t).split()
                yield _counted(word_hashes(words).view(np.int64))
                yield _END_WORD, np.array([len(texts)])

        return _tally(each())

    return texts.mapInArrow(scan, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))


def scored(docs: DataFrame, held_out: Column, order: int = 5, share: float = 2e-7, word_share: float = 2e-6, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """A language-model score for each row of ``docs``, learned from the rows that are not ``held_out``.

    Returns ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score,
    score``. Scores are log10 probabilities of the text with A to Z lower-cased.
    ``score`` is the byte model's and covers every byte and the end. Words and
    one end are the tokens of ``base_score``; ``n_known`` of them occur in training.

    A null text counts as empty; a null ``held_out`` as false. Rows are scored one
    by one, so repeated rows and ids are fine. Without training rows all bytes
    are equally likely. Other columns are ignored.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(held_out, F.lit(False)).alias("held_out"), F.col(text).cast("binary").alias("text"))
    training = rows.where("not held_out").select("text")

    strings = checkpointed(byte_strings(training, order))
    n_bytes = strings.where(F.col("key") < 512).agg(F.sum("n")).first()[0] or 0
    nodes = checkpointed(strings.join(followers(strings, order), "key", "left").fillna(0))
    contexts = nodes.select(F.col("key").alias("_context"), "total")
    longest = strings.where(F.col("key") >= 1 << (8 * (order + 1))).join(contexts, F.shiftright("key", 8) == F.col("_context"))
    seen = checkpointed(longest.select("key", "n", (F.log10(F.col("n") - 0.5) - F.log10("total")).alias("cost")))
    often = seen.where(F.col("n") >= max(1.0, share * n_bytes)).select("key", "cost").toPandas()
    words = checkpointed(word_counts(training))
    total, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("n")).first()
    common = words.where(F.col("n") >= max(1.0, word_share * total)).toPandas()
    context = docs.sparkSession.sparkContext
    usual = context.broadcast((often["key"].to_numpy(np.uint64), often["cost"].to_numpy()))
    frequent = context.broadcast((common["key"].to_numpy(np.int64), common["n"].to_numpy()))
    made: list = []

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not made:
            keys, counts = frequent.value
            made.extend([HashTable(usual.value[0]), np.r_[usual.value[1], 0.0], HashTable(keys.view(np.uint64)), np.log10(counts + 1.0)])
        strings_table, string_costs, table, logs = made
        for part in text_slices(batches, limit=_SLICE):
            texts = part.column("text").to_pylist()
            data, starts = _joined(texts, order)
            grams = packed(data, order + 1)
            string_at = strings_table.find(grams)
            costs, other = string_costs[string_at], string_at < 0
            before = (starts[:-1, None] + np.arange(order)).ravel()
            costs[before], other[before] = 0, False
            other_cuts = np.r_[0, np.cumsum(np.add.reduceat(other.astype(np.int64), starts[:-1]))].astype(np.int32)
            other_lists = pa.ListArray.from_arrays(pa.array(other_cuts), pa.array(grams[other].view(np.int64)))
            split = [[*(t or b"").lower().split(), END_OF_TEXT] for t in texts]
            ends = np.cumsum([0, *map(len, split)])
            hashes = word_hashes([w for words in split for w in words])
            at = table.find(hashes)
            known = np.add.reduceat((at >= 0).astype(np.int64), ends[:-1])
            base = np.add.reduceat(np.where(at >= 0, np.r_[logs, 0.0][at], 0.0), ends[:-1])
            rare = hashes[at < 0].view(np.int64)
            cuts = np.r_[0, np.cumsum(np.diff(ends) - known)].astype(np.int32)
            arrays = [np.diff(ends), known, base, np.add.reduceat(costs, starts[:-1])]
            rare_lists = pa.ListArray.from_arrays(pa.array(cuts), pa.array(rare))
            yield pa.RecordBatch.from_arrays([*part.columns[:2], *map(pa.array, arrays), rare_lists, other_lists], names)

    names = ["doc_id", "held_out", "n_tokens", "n_known", "base", "usual", "rare", "strings"]
    first = checkpointed(
        rows.mapInArrow(scan, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, held_out boolean, n_tokens long, n_known long, base double, usual double, rare array<long>, strings array<long>")
        .withColumn("_row", F.monotonically_increasing_id())
    )
    rare = first.select("_row", F.explode("rare").alias("key")).join(words.hint("rebalance"), "key")
    more = rare.groupBy("_row").agg(F.count("n").alias("_known"), F.sum(F.log10(F.col("n") + 1)).alias("_logs")).hint("rebalance")
    base = F.col("base") + F.coalesce("_logs", F.lit(0.0)) - F.col("n_tokens") * F.log10(F.lit(float(total + distinct + 1)))

    unseen = first.where("held_out").select(F.explode("strings").alias("key")).distinct().join(seen, "key", "left_anti")
    costs = seen.select("key", "cost").unionByName(unseen_costs(unseen, nodes, order))
    others = first.select("_row", F.explode("strings").alias("key")).join(costs.hint("rebalance"), "key")
    others = others.groupBy("_row").agg(F.sum("cost").alias("_cost")).hint("rebalance")
    score = F.col("usual") + F.coalesce("_cost", F.lit(0.0))
    return first.drop("rare", "strings").join(more, "_row", "left").join(others, "_row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("n_known") + F.coalesce("_known", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"), base.alias("base_score"), score.alias("score"),
    )
