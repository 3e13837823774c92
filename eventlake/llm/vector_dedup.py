"""Near-duplicate vectors by product quantisation and an exact check.

Vectors of length one are dealt to inverted lists by their nearest coarse
centroid; what is left is cut into subspaces, each coded by its nearest codebook
entry. A query looks up its distances to all codebook entries once and adds them
per code, which gives a distance to every listed vector without touching it.

Nothing within the threshold is lost. A list is probed unless the query lies
further from the border to it than two linked vectors can be apart, and a coded
vector is skipped only if it would be too far even after the known error
of its code. What remains is compared exactly, in double precision.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.llm.components import connected_components
from eventlake.plans.workspace import checkpointed

_SLACK = 1e-6
_QUERIES = 512


def k_means(points: np.ndarray, k: int, rounds: int, rng: np.random.Generator) -> np.ndarray:
    """At most ``k`` centroids of ``points``."""
    centres = points[rng.permutation(len(points))[:k]].copy()
    for _ in range(rounds):
        near = np.argmax(points @ centres.T - (centres**2).sum(axis=1) / 2, axis=1)
        count = np.bincount(near, minlength=len(centres))
        sums = np.zeros_like(centres)
        np.add.at(sums, near, points)
        centres[count > 0] = sums[count > 0] / count[count > 0, None]
    return centres


@dataclass
class Index:
    """Coarse centroids and one codebook per subspace, for vectors of one length."""

    centres: np.ndarray
    books: list[np.ndarray]

    @classmethod
    def fit(cls, sample: np.ndarray, lists: int, subspaces: int, codes: int, seed: int = 0) -> Index:
        rng = np.random.default_rng(seed)
        centres = k_means(sample, lists, 10, rng)
        left = sample - centres[cls(centres, []).nearest(sample)]
        parts = np.array_split(np.arange(sample.shape[1]), min(subspaces, sample.shape[1]))
        return cls(centres, [k_means(np.ascontiguousarray(left[:, p]), codes, 8, rng) for p in parts])

    def _gaps(self, vectors: np.ndarray) -> np.ndarray:
        """Squared distances to the centroids, up to a constant per vector."""
        return (self.centres**2).sum(axis=1) - 2 * vectors @ self.centres.T

    def nearest(self, vectors: np.ndarray) -> np.ndarray:
        return np.argmin(self._gaps(vectors), axis=1)

    def probes(self, vectors: np.ndarray, radius: float) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (vector, list) of all lists that may hold a vector within ``radius``."""
        gaps, near = self._gaps(vectors), self.nearest(vectors)
        apart = np.sqrt(((self.centres[:, None] - self.centres[None]) ** 2).sum(axis=2))[near]
        return np.nonzero(gaps - gaps[np.arange(len(near)), near][:, None] <= 2 * radius * apart + _SLACK)

    def _parts(self, vectors: np.ndarray) -> list[np.ndarray]:
        return np.split(vectors, np.cumsum([b.shape[1] for b in self.books])[:-1], axis=1)

    def encode(self, vectors: np.ndarray, number: int) -> tuple[np.ndarray, np.ndarray]:
        """Codes of vectors in list ``number``, and how far each vector lies from what its code stands for."""
        codes, error = [], np.zeros(len(vectors))
        for part, book in zip(self._parts(vectors - self.centres[number]), self.books):
            code = np.argmin((book**2).sum(axis=1) - 2 * part @ book.T, axis=1)
            error += ((part - book[code]) ** 2).sum(axis=1)
            codes.append(code)
        return np.array(codes), np.sqrt(error)

    def distances(self, queries: np.ndarray, number: int, codes: np.ndarray) -> np.ndarray:
        """Distances from each query to each coded vector of a list, by table lookup."""
        total = np.zeros((len(queries), codes.shape[1]))
        for part, book, code in zip(self._parts(queries - self.centres[number]), self.books, codes):
            table = (part**2).sum(axis=1)[:, None] + (book**2).sum(axis=1) - 2 * part @ book.T
            total += table[:, code]
        return np.sqrt(np.maximum(total, 0))


def _units(column: pa.ListArray) -> np.ndarray:
    vectors = column.flatten().to_numpy().reshape(len(column), -1).astype(np.float64)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _linked(members: list[pa.RecordBatch], queries: pa.RecordBatch, index: Index, number: int, cosine: float, coded: dict) -> tuple[np.ndarray, np.ndarray]:
    """Ids of the pairs (query, member) of one list block whose cosine reaches the threshold."""
    if "codes" not in coded:
        coded["ids"] = np.concatenate([m.column("node").to_numpy() for m in members])
        coded["units"] = np.vstack([_units(m.column("embedding")) for m in members])
        coded["codes"], coded["error"] = index.encode(coded["units"], number)
    units, names, radius = _units(queries.column("embedding")), queries.column("node").to_numpy(), np.sqrt(2 - 2 * cosine)
    a, b = [], []
    for start in range(0, len(units), _QUERIES):
        some = units[start : start + _QUERIES]
        near = index.distances(some, number, coded["codes"]) - coded["error"] <= radius + _SLACK
        q, m = np.nonzero(near)
        exact = np.einsum("ij,ij->i", some[q], coded["units"][m]) >= cosine
        a.append(names[start + q[exact]])
        b.append(coded["ids"][m[exact]])
    return np.concatenate(a), np.concatenate(b)


def vector_links(vectors: DataFrame, cosine: float, index: dict[int, Index], block: int = 4096) -> DataFrame:
    """``a, b`` (``a < b``): all pairs of different vectors with one label and a cosine of at least ``cosine``.

    ``vectors`` has ``node, label, embedding``. Lists longer than ``block`` are
    dealt over several tasks, each of which sees all queries of the list.
    """
    radius = float(np.sqrt(2 - 2 * cosine))

    def deal(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.diff(batch.column("embedding").offsets.to_numpy())
            for size in np.unique(sizes):
                rows = batch.filter(pa.array(sizes == size))
                units = _units(rows.column("embedding"))
                at, probed = index[int(size)].probes(units, radius)
                own = index[int(size)].nearest(units)[at] == probed
                taken = rows.take(pa.array(at))
                extra = [pa.array(np.full(len(at), size, np.int32)), pa.array(probed.astype(np.int32)), pa.array(own)]
                yield pa.RecordBatch.from_arrays([*taken.columns, *extra], names)

    names = ["node", "label", "embedding", "size", "list", "own"]
    dealt = vectors.select("node", "label", "embedding").mapInArrow(deal, "node long, label long, embedding array<float>, size int, list int, own boolean")
    group = ["label", "size", "list"]
    blocks = checkpointed(dealt.where("own").groupBy(*group).agg(F.ceil(F.count(F.lit(1)) / block).cast("int").alias("blocks")))
    placed = dealt.join(blocks.hint("rebalance"), group)
    one = F.pmod(F.xxhash64("node"), "blocks").cast("int")
    members = placed.where("own").withColumn("block", one).withColumn("query", F.lit(False))
    queries = placed.withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).withColumn("query", F.lit(True))

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, members, coded = None, [], {}
        for batch in batches:
            keys = np.array([batch.column(c).to_numpy(zero_copy_only=False) for c in ("label", "size", "list", "block", "query")], np.int64)
            cuts = np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1
            for start, end in zip([0, *cuts], [*cuts, batch.num_rows]):
                rows, here = batch.slice(start, end - start), tuple(keys[:4, start])
                if here != key:
                    key, members, coded = here, [], {}
                if not keys[4, start]:
                    members.append(rows)
                elif members:
                    a, b = _linked(members, rows, index[here[1]], here[2], cosine, coded)
                    yield pa.RecordBatch.from_arrays([pa.array(x[a != b]) for x in (np.minimum(a, b), np.maximum(a, b))], ["a", "b"])

    order = [*group, "block", "query"]
    both = members.unionByName(queries).select(*order, "node", "embedding")
    return both.repartition(*order[:-1]).sortWithinPartitions(*order).mapInArrow(search, "a long, b long").distinct()


def near_duplicates(vectors: DataFrame, cosine: float = 0.98, lists: int = 64, subspaces: int = 8, codes: int = 64, sample: int = 16384,
                    vec_id: str = "vec_id", embedding: str = "embedding", label: str = "label") -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for each row of ``vectors``.

    Two vectors are linked when their labels are equal and not null and their
    cosine is at least ``cosine``. ``n_links`` counts the vectors linked directly,
    ``component_id`` is the smallest vec_id reachable over links, itself included,
    and ``kept`` marks the vector of that id.

    Vectors that are null, empty, zero or hold null or non-finite values, and those
    without a label, link with nothing. Only vectors of equal length are compared.
    Equal vectors of a label are indexed once, however many there are. Repeated
    rows are rows of their own. A null vec_id never names a component while
    another member has an id.

    The index (``lists`` centroids, ``codes`` entries for each of ``subspaces``
    parts) is fitted on at most ``sample`` vectors of each length.
    """
    rows = vectors.select(F.col(vec_id).cast("long").alias("vec_id"), F.col(label).cast("long").alias("label"), F.col(embedding).cast("array<float>").alias("embedding"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists("embedding", lambda x: x != 0)
    usable = F.coalesce(finite & F.col("label").isNotNull(), F.lit(False))
    rows = rows.withColumn("_hash", F.when(usable, F.xxhash64("label", "embedding")))
    same = rows.where("_hash is not null").groupBy("label", "embedding").agg(F.min("vec_id").alias("first_id"), F.count(F.lit(1)).alias("copies"))
    same = checkpointed(same.withColumn("node", F.xxhash64("label", "embedding")))

    index = {}
    for size in sorted(r[0] for r in same.select(F.size("embedding")).distinct().collect()):
        chosen = same.where(F.size("embedding") == size).orderBy("node").limit(sample).select("embedding").toArrow()
        index[size] = Index.fit(_units(chosen.column(0).combine_chunks()), lists, subspaces, codes)
    links = checkpointed(vector_links(same, cosine, index))
    ends = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    slim = same.select("node", "first_id", "copies").hint("rebalance")
    around = ends.join(slim, F.col("b") == F.col("node")).groupBy("a").agg(F.sum("copies").alias("near")).hint("rebalance")
    parts = connected_components(links).withColumnRenamed("node", "_node")
    known = slim.join(around, F.col("node") == F.col("a"), "left").join(parts, F.col("node") == F.col("_node"), "left")
    known = known.select("node", "first_id", F.coalesce("component", "node").alias("root"), (F.col("copies") - 1 + F.coalesce("near", F.lit(0))).alias("n"))
    names = known.groupBy("root").agg(F.min("first_id").alias("_component")).hint("rebalance")
    known = known.join(names, "root").select("node", "n", "_component").hint("rebalance")
    out = rows.join(known, F.col("_hash") == F.col("node"), "left")
    component = F.coalesce("_component", "vec_id")
    return out.select("vec_id", F.coalesce("n", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), (F.col("vec_id") == component).alias("kept"))
