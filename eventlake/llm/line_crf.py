"""Document quality from a linear-chain conditional random field over lines.

Every line of a document is good or bad. A line's features are its own shape and
that of the lines before and after it; neighbouring labels are linked by
transition weights. The forward-backward algorithm gives each line its
probability of being good, and the document's score is their mean by line length.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlake.llm.common import text_slices

_UPPER = bytes(range(65, 91))
_DIGITS = b"0123456789"
_MARKS = b"#*$%&|<>!=_~^{}[]\\@+"
_STOPS = b".,;:?\"'()-"


def line_shapes(text: bytes | None) -> tuple[np.ndarray, np.ndarray]:
    """A row of numbers for each line of ``text`` that has a word, and the lines' lengths."""
    rows, sizes, seen = [], [], set()
    for line in (text or b"").split(b"\n"):
        words = line.split()
        if not words:
            continue
        n, size = len(words), len(line)
        stops, marks = (size - len(line.translate(None, chars)) for chars in (_STOPS, _MARKS))
        upper, digits = (size - len(line.translate(None, chars)) for chars in (_UPPER, _DIGITS))
        rows.append((np.log1p(n), size / n, marks / n, upper / size, digits / size, stops / n, len(set(words)) / n, n / (n + 20) * len(set(words)) / n, line in seen, len(words[-1]) / size))
        sizes.append(size)
        seen.add(line)
    return np.array(rows, np.float64).reshape(-1, 10), np.array(sizes, np.float64)


def with_neighbours(shapes: np.ndarray) -> np.ndarray:
    """Each line's numbers, those of the lines around it, and whether it is the first or last."""
    blank = np.zeros((1, shapes.shape[1]))
    edges = np.zeros((len(shapes), 2))
    edges[:1, 0], edges[-1:, 1] = 1, 1
    return np.hstack([shapes, np.vstack([blank, shapes[:-1]])[: len(shapes)], np.vstack([shapes[1:], blank])[: len(shapes)], edges])


def _log_add(a: np.ndarray, axis: int) -> np.ndarray:
    top = a.max(axis=axis, keepdims=True)
    return np.squeeze(top, axis) + np.log(np.exp(a - top).sum(axis=axis))


@dataclass
class Model:
    """Weights of a label-1 ("good") line, transitions between labels, and the score of a text without lines."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    links: np.ndarray
    empty: float

    def emissions(self, features: np.ndarray) -> np.ndarray:
        good = ((features - self.mean) / self.scale) @ self.weights[:-1] + self.weights[-1]
        return np.stack([np.zeros_like(good), good], axis=-1)

    def marginals(self, emissions: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Forward-backward over many documents at once.

        ``emissions`` holds the documents' lines one after the other, longest
        document first; ``sizes`` are their line counts. Returns the probability
        of each label per line, and of each pair of labels summed over all lines.
        """
        starts = np.cumsum(sizes) - sizes
        forward, backward, pairs = emissions.copy(), np.zeros_like(emissions), np.zeros((2, 2))
        active = [int(np.searchsorted(-sizes, -t)) for t in range(int(sizes.max(initial=0)))]
        for t in range(1, len(active)):
            now = starts[: active[t]] + t
            forward[now] += _log_add(forward[now - 1][:, :, None] + self.links, 1)
        for t in range(len(active) - 1, 0, -1):
            now = starts[: active[t]] + t
            backward[now - 1] = _log_add(self.links + (emissions[now] + backward[now])[:, None, :], 2)
        whole = _log_add(forward + backward, 1)
        after = np.ones(len(emissions), bool)
        after[starts] = False
        after = np.flatnonzero(after)
        joint = forward[after - 1][:, :, None] + self.links + (emissions[after] + backward[after])[:, None, :]
        pairs = np.exp(joint - whole[after][:, None, None]).sum(axis=0)
        return np.exp(forward + backward - whole[:, None]), pairs

    def score(self, texts: list[bytes | None]) -> np.ndarray:
        """The quality of each text, from 0 to 1."""
        found = [line_shapes(t) for t in texts]
        counts = np.array([len(s) for _, s in found], np.int64)
        out = np.full(len(texts), self.empty)
        order = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]
        if len(order):
            features = np.vstack([with_neighbours(found[i][0]) for i in order])
            lengths, starts = np.concatenate([found[i][1] for i in order]), np.cumsum(counts[order]) - counts[order]
            good = self.marginals(self.emissions(features), counts[order])[0][:, 1]
            out[order] = np.add.reduceat(good * lengths, starts) / np.add.reduceat(lengths, starts)
        return np.clip(out, 0.0, 1.0)


def fit(documents: list[np.ndarray], labels: np.ndarray, steps: int = 300, rate: float = 0.05, decay: float = 1e-4) -> Model:
    """Fit the field to documents' lines; every line takes its document's label.

    Both labels weigh the same in total. Without documents of both labels the
    score is the share of label 1 (one half without any).
    """
    share = float(labels.mean()) if len(labels) else 0.5
    width = with_neighbours(np.zeros((1, 10))).shape[1]
    model = Model(np.zeros(width), np.ones(width), np.zeros(width + 1), np.zeros((2, 2)), share)
    order = sorted((i for i, d in enumerate(documents) if len(d)), key=lambda i: -len(documents[i]))
    labels = labels[order].astype(np.int64)
    if len(set(labels.tolist())) < 2:
        model.weights[-1] = np.log((share + 1e-6) / (1 - share + 1e-6))
        return model
    features, sizes = np.vstack([with_neighbours(documents[i]) for i in order]), np.array([len(documents[i]) for i in order])
    model.mean, model.scale = features.mean(axis=0), features.std(axis=0) + 1e-6
    inputs = np.hstack([(features - model.mean) / model.scale, np.ones((len(features), 1))])
    truth = np.repeat(labels, sizes)
    weight = 1 / np.bincount(truth)[truth] / 2
    pairs = np.diag([(sizes[labels == k] - 1).sum() for k in (0, 1)])
    state = np.zeros((2, width + 5))
    for step in range(1, steps + 1):
        chances, expected = model.marginals(model.emissions(features), sizes)
        slope = np.r_[inputs.T @ (weight * (truth - chances[:, 1])), ((pairs - expected) / len(truth)).ravel()]
        slope -= decay * np.r_[model.weights, model.links.ravel()]
        state[0], state[1] = 0.9 * state[0] + 0.1 * slope, 0.99 * state[1] + 0.01 * slope**2
        move = rate * (state[0] / (1 - 0.9**step)) / (np.sqrt(state[1] / (1 - 0.99**step)) + 1e-8)
        model.weights += move[: width + 1]
        model.links += move[width + 1 :].reshape(2, 2)
    return model


def train(docs: DataFrame, label: str, sample: int = 4000, doc_id: str = "doc_id", text: str = "text") -> Model:
    """Fit a model to at most ``sample`` rows of ``docs`` with a ``label`` of 0 or 1, chosen by a hash of their id."""

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            shapes = [line_shapes(t)[0].ravel() for t in part.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([part.column("label"), pa.array(shapes, pa.list_(pa.float64()))], ["label", "shapes"])

    chosen = docs.where(F.col(label).isin(0, 1)).orderBy(F.xxhash64(doc_id), doc_id).limit(sample)
    rows = chosen.select(F.col(label).cast("int").alias("label"), F.col(text).cast("binary").alias("text"))
    found = rows.mapInArrow(scan, "label int, shapes array<double>").toArrow()
    shapes = [s.values.to_numpy().reshape(-1, 10) for s in found.column("shapes")] if found.num_rows else []
    return fit(shapes, found.column("label").to_numpy())


def scored(docs: DataFrame, labels: DataFrame, held_out: Column, sample: int = 4000, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, held_out, score, predicted`` for each row of ``docs``.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad; others are ignored).
    Only labelled documents that are not ``held_out`` train the model, at most
    ``sample`` of them. The score sees nothing but the text.

    Null and empty texts have no lines and get the share of good documents in
    the sample. Null ``held_out`` counts as false. Repeated rows are scored
    alike; a doc_id with several labels trains with each of them.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(held_out, F.lit(False)).alias("held_out"), F.col(text).alias("text"))
    known = labels.select(F.col("doc_id").alias("_id"), F.col("quality").alias("_label")).where(F.col("_label").isin(0, 1))
    # The sample is chosen before texts are joined, so texts of other rows are not moved.
    picked = rows.where("not held_out").select("doc_id").join(known, F.col("doc_id") == F.col("_id"), "left_semi").distinct()
    picked = picked.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    labelled = known.join(F.broadcast(picked), F.col("_id") == F.col("doc_id"), "left_semi")
    model = train(rows.where("not held_out").join(F.broadcast(labelled.limit(2 * sample)), F.col("doc_id") == F.col("_id")), "_label", sample)

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            score = model.score(part.column("text").to_pylist())
            arrays = [*part.columns[:2], pa.array(score), pa.array((score >= 0.5).astype(np.int32))]
            yield pa.RecordBatch.from_arrays(arrays, ["doc_id", "held_out", "score", "predicted"])

    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.withColumn("text", F.col("text").cast("binary")).mapInArrow(scan, f"doc_id {kind}, held_out boolean, score double, predicted int")
