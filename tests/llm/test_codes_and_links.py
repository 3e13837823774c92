"""Token codecs, token files, address rules, vectors and components."""

from __future__ import annotations

import os
import random
import zlib
from urllib.parse import urljoin

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2
from tokenizers import Tokenizer

from eventlake.llm import sentencepiece_codec, token_store, url_filter, vector_dedup
from eventlake.llm.components import connected_components

# Made-up texts with odd characters, runs of white space and unusual lengths.
TEXTS = ["The quick  brown fox\n\n\tjumps", "", None, "   a  b ", "ab" * 300, "日本語テキスト" * 60, "a😀b\x00c ", "<s> hi </s>", "a" * 27, "x" * 300, "Ünï ©", " "]


def test_merged_pieces_equal_the_library():
    path = os.path.join(os.environ["TOKENIZER_DIR"], sentencepiece_codec.DEFAULT_MODEL)
    codec, library = sentencepiece_codec.Codec(path), SentencePieceProcessor(model_file=path)
    texts = [t or "" for t in TEXTS]
    ids = [x.tolist() for x in codec.encode(texts)]
    assert ids == library.encode(texts)
    assert [codec.decode(x) for x in ids] == texts


def test_viterbi_equals_the_library(tmp_path):
    rng = random.Random(1)
    model = sentencepiece_model_pb2.ModelProto()
    model.pieces.add(piece="<unk>", score=0, type=2)
    for piece in ["a", "b", "c", "ab", "bc", "abc", "▁", "▁a", "▁ab", "ca", "cab", "▁b"]:
        model.pieces.add(piece=piece, score=-1 - 5 * rng.random(), type=1)
    model.trainer_spec.model_type = 1
    model.normalizer_spec.name = "identity"
    model.normalizer_spec.remove_extra_whitespaces = False
    path = tmp_path / "small.model"
    path.write_bytes(model.SerializeToString())
    texts = ["".join(rng.choice("abc  z") for _ in range(30)) for _ in range(200)]
    got = [x.tolist() for x in sentencepiece_codec.Codec(str(path)).encode(texts)]
    assert got == SentencePieceProcessor(model_file=str(path)).encode(texts)


def test_encoded_documents_decode_to_their_text(spark):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, token_ids string")
    out = sentencepiece_codec.decoded(sentencepiece_codec.encoded(docs)).collect()
    assert [(r.doc_id, r.decoded) for r in sorted(out)] == [(i, t or "") for i, t in enumerate(TEXTS)]


@pytest.mark.parametrize("n", [1, 7, 512, 513, 5000])
def test_wavelet_matrix(n):
    ids = np.random.default_rng(n).integers(0, 300, n).astype(np.uint16)
    built = token_store.WaveletMatrix.build(ids, 9)
    matrix = token_store.WaveletMatrix.load(n, built.zeros, built.ranks.tobytes(), built.planes.tobytes())
    assert (matrix.decode() == ids).all()
    assert [matrix.access(i) for i in range(0, n, 37)] == ids[::37].tolist()
    for value in (int(ids[0]), 5, 299, 600):
        at = np.flatnonzero(ids == value).tolist()
        assert matrix.rank(value) == len(at) and [matrix.select(value, i) for i in range(len(at))] == at
        assert matrix.rank(value, n // 2) == sum(i < n // 2 for i in at)


def test_token_files(spark, scratch):
    docs = spark.createDataFrame([(100 - i, t) for i, t in enumerate(TEXTS)] + [(None, "last one")], "doc_id long, text string")
    path = os.path.join(scratch, "tokens")
    token_store.write_tokens(docs, path, shard_tokens=40, chars_per_partition=300)
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], token_store.DEFAULT_TOKENIZER))
    want, every = [], []
    for doc, text in [*sorted((100 - i, t) for i, t in enumerate(TEXTS)), (None, "last one")]:
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 1]
        want.append((doc, len(every), len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        every += ids
    assert sorted(map(tuple, token_store.read_documents(spark, path).collect()), key=lambda r: r[1]) == want
    token = every[0]
    assert sorted(r[0] for r in token_store.occurrences(spark, path, token).collect()) == [i for i, x in enumerate(every) if x == token]


def test_address_rules_and_aliases(spark):
    rules = spark.createDataFrame([("net", "/", "block"), ("ok.net", "/en/", "allow"), ("b.org", "/x", "block")], "host string, path string, action string")
    urls = ["https://A.ok.NET/en/1?q#f", "http://ok.net/de", "http://notnet/", "http://net", None, "no address", "http://c.com/1", "http://c.com/2", "http://d.com/?b=1", "http://b.org/x1", "http://e.com/1"]
    pages = spark.createDataFrame([(i, u, "") for i, u in enumerate([*urls, urls[0]])], "page_id long, url string, verdict string")
    links = [("http://c.com/1", "http://b.org/x1"), ("http://c.com/2", "http://c.com/1"), ("http://e.com/1", "http://b.org/x9"), ("http://e.com/1", "http://ok.net/en/"), (None, "http://c.com/1")]
    out = url_filter.judged(pages, rules, spark.createDataFrame(links, "source string, target string"))
    got = [tuple(r)[1:] for r in sorted(out.collect())]
    assert got[:6] == [("a.ok.net", "/en/1", "ok.net/en/", "allow"), ("ok.net", "/de", "net/", "block"), ("notnet", "/", None, "allow"), ("net", "", None, "allow"), ("", "", None, "allow"), ("", "", None, "allow")]
    assert [g[3] for g in got[6:]] == ["block", "block", "allow", "block", "allow", "allow"]


def test_links_declared_in_pages(spark):
    html = '<link href="http://a.com/c" rel="canonical"><meta http-equiv="refresh" content="0; url=http://a.com/r">'
    pages = spark.createDataFrame([("https://a.com/p/?utm_source=x&b=2&ref=y#top", html), ("http://a.com/q", None), (None, html)], "url string, html string")
    assert sorted(r.target for r in url_filter.declared_links(pages).collect()) == ["http://a.com/c", "http://a.com/p?b=2", "http://a.com/r"]


def test_relative_targets_are_resolved_against_the_page(spark):
    bases = ["https://a.com/b/c/d?q=1", "http://a.com", "http://a.com/x"]
    targets = ["/de/x", "//b.org/x?y#z", "e", "./e/", "../e?f=/../g", "../../../e", "..", "/a/./b/../c/.", "?y=2", "#top", "https://c.net/../x"]
    pages = spark.createDataFrame([(b, f'<link rel="canonical" href="{t}">', t) for b in bases for t in targets], "url string, html string, t string")
    got = {(r.url, r.t): r.to for r in pages.withColumn("to", url_filter.resolved(F.col("t"), F.col("url"))).collect()}
    assert got == {(b, t): t if "://" in t else urljoin(b, t) for b in bases for t in targets}
    links = url_filter.declared_links(pages.where("t in ('/de/x', '//b.org/x?y#z')"))
    assert {"https://a.com/de/x", "http://b.org/x?y#z"} <= {r.target for r in links.collect()}


def test_components_equal_a_union_of_links(spark):
    rng = np.random.default_rng(4)
    links = [(int(a), int(b)) for a, b in rng.integers(0, 300, (220, 2))] + [(i, i + 1) for i in range(1000, 1060)] + [(2000, 2000 + i) for i in range(50)]
    label = {x: x for link in links for x in link}
    for _ in range(70):
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
    frame = spark.createDataFrame([*links, (None, 1), (5, None), (7, 7)], "a long, b long")
    assert {r.node: r.component for r in connected_components(frame).collect()} == {a: b for a, b in label.items() if a != b}
    assert connected_components(frame.limit(0)).count() == 0


def test_vector_links_equal_all_pairs(spark):
    rng = np.random.default_rng(6)
    centres = rng.normal(size=(40, 24))
    rows = [(centres[i % 40] * rng.uniform(0.5, 2) + rng.normal(size=24) * 0.13 * (i % 3), i % 4) for i in range(900)]
    made = [(i, [float(x) for x in v], k) for i, (v, k) in enumerate(rows)] + [(2000 + i, [float(x) for x in centres[0]], 0) for i in range(30)]
    made += [(3000, None, 1), (3001, [0.0] * 24, 1), (3002, [None] * 24, 1), (3003, [float("nan")] * 24, 1), (3004, made[0][1], None), (3005, made[0][1][:5], 0), (3006, [], 0), made[0]]
    frame = spark.createDataFrame(made, "vec_id long, embedding array<float>, label int").withColumn("n_links", F.lit("x"))
    usable = [e is not None and len(e) > 0 and None not in e and np.isfinite(e).all() and any(e) and k is not None for _, e, k in made]
    n, near = len(made), np.zeros((len(made), len(made)), bool)
    for i in range(n):
        for j in range(i):
            if usable[i] and usable[j] and made[i][2] == made[j][2] and len(made[i][1]) == len(made[j][1]):
                a, b = (np.array(made[x][1], np.float32).astype(float) for x in (i, j))
                near[i, j] = near[j, i] = a @ b / np.sqrt(a @ a * (b @ b)) >= 0.98
    ids = [r[0] for r in made]
    label = list(ids)
    for _ in range(20):
        label = [min([label[i], *(label[j] for j in np.flatnonzero(near[i]))]) for i in range(n)]
    want = sorted((v, int(near[i].sum()), label[i], v == label[i]) for i, v in enumerate(ids))
    assert sum(w[1] > 0 for w in want) > 300
    assert sorted(map(tuple, vector_dedup.near_duplicates(frame, lists=16).collect())) == want
    assert vector_dedup.near_duplicates(frame.limit(0)).count() == 0


def test_words_by_letters_equal_the_library():
    encoder = token_store.WordEncoder(os.path.join(os.environ["TOKENIZER_DIR"], token_store.DEFAULT_TOKENIZER))
    assert encoder.by_letters
    stems = ["a", "Hello", "STRASSE", "straße", "ÀÉÎÕÜ", "ÿþ", "été", "KK", "İx", "ſo", "don't", "we'll", "l'", "x1", "日本", "b́"]
    tails = ["", ".", ",", "'", "'s", "...***", "_", "\"'", "<|", "|>", "-b", "1", "—", "\x01"]
    texts = [f"{a}{b} {b}{a}" for a in stems for b in tails] + [" ".join(a + b for a in stems for b in tails)]
    want = [encoder.tokenizer.encode(t, add_special_tokens=False).ids for t in texts]
    for _ in range(2):  # the second time from the cache
        assert [np.frombuffer(ids, "<u4").tolist() for ids in encoder.encode([t.encode() for t in texts])] == want
