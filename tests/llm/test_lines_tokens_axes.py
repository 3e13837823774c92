"""Common lines, aligned tokens and whitened vectors against plain restatements."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from eventlake.llm import common_lines, queries, token_alignment, whitening

# Made-up texts with shared lines, odd white space and characters, and unusual lengths.
TEXTS = ["Menu \nHome\nfirst text", "\tMENU\r\nhome\n\nsecond text", "menu\n\n\nÄ Menu", "", None, "\n", "Home", "x" * 5000 + "\nhome\x0b", "ä\nÄ", " menu", "menu\nmenu\nmenu"]


def test_common_lines(spark):
    rows = [(i if i % 4 else None, t, "x", 1) for i, t in enumerate([*TEXTS, TEXTS[0], TEXTS[0]])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, N_LINES string, dropped int").repartition(3)

    def key(line):
        return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(" \t\n\x0b\f\r"))

    lines = [(t or "").split("\n") for _, t, *_ in rows]
    holders = Counter(k for found in lines for k in {key(x) for x in found})
    for min_docs, min_chars, batches in ((3, 1, 4), (2, 5, 1), (1, 1, 3), (99, 1, 2)):
        gone = {k for k, n in holders.items() if n >= min_docs and len(k) >= min_chars}
        want = []
        for (doc, *_), found in zip(rows, lines):
            kept = [x for x in found if key(x) not in gone]
            want.append((doc, "\n".join(kept), 1, len(found), len(found) - len(kept)))
        out = common_lines.without_common_lines(docs, min_docs, min_chars, batches)
        assert out.columns == ["doc_id", "text", "dropped", "n_lines", "n_dropped"]
        assert sorted(map(tuple, out.collect()), key=str) == sorted(want, key=str)
    assert common_lines.without_common_lines(docs.limit(0)).count() == 0


def test_common_lines_equal_their_sql(spark, small_dir):
    db = duckdb.connect()
    db.sql(f"CREATE VIEW documents AS FROM '{small_dir}/documents.parquet'")
    want = db.sql(common_lines.REFERENCE_SQL).fetchall()
    assert sorted(map(tuple, queries.common_lines_removed(spark, small_dir).collect())) == sorted(want)


def test_line_runs_grow_over_sessions(spark, scratch):
    rng = np.random.default_rng(3)
    total = Counter()
    for number in range(7):
        runs = common_lines.LineRuns(spark, scratch, min_docs=20, fanout=2)
        batch = Counter(rng.integers(0, 40, 60).tolist())
        total += batch
        for _ in range(2):  # the second call finds the batch in the log
            runs.add(str(number), spark.createDataFrame(list(batch.items()), "line long, n_docs long"))
        assert len(set(runs.levels.values())) == len(runs.levels)
    common = common_lines.LineRuns(spark, scratch, min_docs=20).common()
    assert sorted(r[0] for r in common.collect()) == sorted(k for k, n in total.items() if n >= 20)


def _groups(text, a_tokens, b_tokens, a_ids, b_ids):
    """Groups of both id lists by walking along the bytes of the text."""
    want, groups, a_group, b_group = f" {text}".encode(), [], [], []
    if not text or b"".join(a_tokens) != want or b"".join(b_tokens) != want:
        return []
    i = j = a_at = b_at = 0
    while i < len(a_ids) or j < len(b_ids):
        if a_at <= b_at and i < len(a_ids):
            a_group.append(a_ids[i])
            a_at, i = a_at + len(a_tokens[i]), i + 1
        else:
            b_group.append(b_ids[j])
            b_at, j = b_at + len(b_tokens[j]), j + 1
        if a_at == b_at:
            groups.append((a_group, b_group))
            a_group, b_group = [], []
    return groups


def test_aligned_tokens(spark):
    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(os.path.join(folder, token_alignment.BYTE_TOKENIZER))
    a.encode_special_tokens = True
    b = SentencePieceProcessor(model_file=os.path.join(folder, token_alignment.PIECE_MODEL))
    octets = token_alignment.byte_tokens(os.path.join(folder, token_alignment.BYTE_TOKENIZER))
    texts = [*TEXTS, "The quick  brown fox\n\n\tjumps;\r\n over  ", "日本語テキスト　の 例 " * 40, "a😀b\x00c", "<s> <|endoftext|> hi", "▁a b", " ", "word " * 3000, "Ünï©ode it's 123456", "The quick"]
    all_groups = []
    for text in texts:
        a_ids, b_ids = a.encode(f" {text}", add_special_tokens=False).ids, b.encode(text or "")
        pieces = [bytes([int(b.id_to_piece(i)[1:-1], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in b_ids]
        all_groups.append(_groups(text, [octets[i] for i in a_ids], pieces, a_ids, b_ids))
    links = [[(x, y) for left, right in groups for x in left for y in right] for groups in all_groups]
    n_docs, best = Counter(pair for found in links for pair in set(found)), defaultdict(int)
    for (x, _), n in n_docs.items():
        best[x] = max(best[x], n)
    want = []
    for i, (groups, found) in enumerate(zip(all_groups, links)):
        text = ";".join(f"{','.join(map(str, x))}|{','.join(map(str, y))}" for x, y in groups)
        counts = [sum(len(g[side]) for g in groups) for side in (0, 1)]
        want.append((i, "kept", *counts, len(groups), text, len(found), sum(n_docs[p] == best[p[0]] for p in found), sum(n_docs[p] for p in found)))
    assert sum(not groups for groups in all_groups) == 3  # two without text, one with the letter that stands for a space

    docs = spark.createDataFrame([(i, t, "kept", "lost") for i, t in enumerate(texts)], "doc_id long, text string, other string, Links string")
    rows = token_alignment.aligned(docs).drop("text").repartition(2)
    for shared_pairs in (1, 40, 500_000):
        out = token_alignment.with_usual_links(rows, shared_pairs)
        assert out.columns == ["doc_id", "other", "n_a", "n_b", "n_groups", "groups", "n_links", "n_best", "count_sum"]
        assert sorted(map(tuple, out.collect())) == want
    assert token_alignment.with_usual_links(token_alignment.aligned(docs.limit(0))).count() == 0


@pytest.mark.parametrize("size, rank", [(1, 1), (2, 2), (7, 7), (9, 4), (64, 64), (5, 0)])
def test_axes_of_a_scatter_matrix(size, rank):
    rng = np.random.default_rng(size)
    rows = rng.normal(size=(200, rank)) @ rng.normal(size=(rank, size))
    matrix = rows.T @ rows
    factor = whitening.pivoted_cholesky(matrix)
    assert factor.shape == (size, rank) and np.allclose(factor @ factor.T, matrix)
    axes, values = whitening.jacobi_axes(factor)
    assert np.allclose(values, np.linalg.eigvalsh(matrix)[::-1][:rank]) and np.allclose(axes.T @ axes, np.eye(rank), atol=1e-12)
    assert np.allclose(matrix @ axes, axes * values)


def test_whitened_vectors(spark):
    rng = np.random.default_rng(8)
    good = (rng.normal(size=(300, 6)) @ rng.normal(size=(6, 6)) + [0, 5, -3, 900_000, 0, 1]).tolist()
    good[1] = good[0]
    bad = [None, [], [1.0] * 5, [None] + [1.0] * 5, [float("nan")] * 6, [float("inf")] + [0.0] * 5, [1e300] * 6]
    rows = [(i, v, "x", 7) for i, v in enumerate(good + bad)] + [(None, good[2], None, None)]
    vectors = spark.createDataFrame(rows, "vec_id long, v array<double>, other string, Whitened int").repartition(4)
    out = whitening.whitened(vectors, "v", components=4)
    assert out.columns == ["vec_id", "other", "component", "n", "deviation", "whitened", "explained", "identity_error"]

    fitted = good + [good[2]]
    x = np.array([[int(np.floor(1024 * c)) + 100_000 for c in v] for v in fitted], object)
    sums, n = x.sum(axis=0), len(x)
    deviation = ((n * x - sums) ** 2).sum(axis=1)
    away = (x - sums / n).astype(float)
    values, axes = np.linalg.eigh(away.T @ away / n)
    want = away @ axes[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    got = sorted(out.collect(), key=lambda r: (r.vec_id is None, r.vec_id, r.component))
    assert len(got) == 4 * n
    found = np.array([r.whitened for r in got]).reshape(n, 4)
    for k in range(4):
        assert min(np.abs(found[:, k] - want[:, k]).max(), np.abs(found[:, k] + want[:, k]).max()) < 1e-6
    assert [int(r.deviation) for r in got[::4]] == deviation.tolist() and {r.n for r in got} == {n}
    assert np.allclose([r.explained for r in got[:4]], values[::-1][:4] / values.sum()) and got[0].identity_error < 1e-6

    same = vectors.where(F.col("vec_id") < 2)
    assert whitening.whitened(same, "v").count() == 0 and whitening.whitened(vectors.limit(0), "v").count() == 0
