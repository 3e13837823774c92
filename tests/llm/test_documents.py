"""Text operators against plain restatements, on small made-up documents."""

from __future__ import annotations

import math
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from eventlake.llm import language_model, line_crf, mixing, quality_rules, sentencepiece_codec, simhash, substring_dedup

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, fingerprint string, n_words int, epoch string"


def words(rng, n, vocabulary=4000):
    return " ".join(f"w{i}" for i in rng.integers(0, vocabulary, n))


@pytest.fixture(scope="module")
def rows():
    """Made-up documents: shared passages, copies, nulls, empty and long texts, repeated rows and ids."""
    rng = np.random.default_rng(5)
    passage, base = words(rng, 60), words(rng, 300)
    texts = {i: words(rng, int(rng.integers(1, 200))) for i in range(20, 60)}
    for i in range(20, 30):
        texts[i] += f" \n{passage}\t" + words(rng, 5)
    texts |= {1: base, 2: base, 3: base.replace(" ", "  ", 1), 4: base.replace("w", "W", 3), 5: "", 6: None, 7: " \n\t ", 8: "one", 9: "Ünï "}
    texts |= {10: words(rng, 20000), 11: " ".join(["be"] * 200), 12: " ".join(base.split()[:49]), 13: " ".join(base.split()[10:60])}
    out = [(i, t, "en" if i % 2 else None, f"s{i % 3}" if i % 5 else None, 1, "x", 2, "y") for i, t in texts.items()]
    return [*out, out[0], (25, "another text under a used id " * 3, "en", "s1", 1, "x", 2, "y"), (None, base, None, None, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5).cache()


def test_repeated_passages_equal_a_scan_in_id_order(spark, rows, docs):
    size, first, want = 50, {}, []
    for doc, text in ((r[0], r[1]) for r in rows):
        w = (text or "").split()
        for i in range(len(w) - size + 1):
            key = tuple(w[i : i + size])
            first[key] = min(first.get(key, math.inf), math.inf if doc is None else doc)
    for doc, text in ((r[0], r[1]) for r in rows):
        w, gone = (text or "").split(), set()
        for i in range(len(w) - size + 1):
            if first[tuple(w[i : i + size])] < (math.inf if doc is None else doc):
                gone |= set(range(i, i + size))
        want.append((doc, len(w), len(gone), None if text is None else [x for i, x in enumerate(w) if i not in gone]))
    out = substring_dedup.remove_repeated_passages(docs, window=size)
    assert out.columns == [c for c in docs.columns if c != "n_words"] + ["n_words", "n_removed", "removed_spans"]
    got = [(r.doc_id, r.n_words, r.n_removed, None if r.text is None else r.text.split()) for r in out.collect()]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_near_duplicates_equal_all_pairs(spark, rows, docs):
    prints = []
    for r in rows:
        w = (r[1] or "").encode().lower().split()
        grams = [b" ".join(w[i : i + 3]) for i in range(max(1, len(w) - 2))] if w else []
        hashes = [xxhash.xxh64_intdigest(g, 42) for g in grams]
        prints.append(sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)))
    label = list(range(len(rows)))
    for _ in rows:
        label = [min(label[j] for j, q in enumerate(prints) if (p ^ q).bit_count() <= 2) for p in prints]
    ids = {k: min((r[0] for r, x in zip(rows, label) if x == k and r[0] is not None), default=None) for k in set(label)}
    want = [(r[0], f"{p:016x}", ids[k]) for r, p, k in zip(rows, prints, label)]
    assert sorted(map(tuple, simhash.near_duplicates(docs).collect()), key=str) == sorted(want, key=str)


@pytest.mark.parametrize("max_bits", [1, 2, 3])
def test_fingerprint_links_join_what_all_pairs_join(spark, max_bits):
    rng = np.random.default_rng(max_bits)
    centre = rng.integers(0, 1 << 63, 6)
    near = {int(c) ^ sum(1 << int(b) for b in rng.integers(0, 63, k)) for c in centre for k in rng.integers(0, 7, 60)}
    values = sorted(near)

    def roots(pairs):
        label = {v: v for v in values}
        for _ in values:
            for a, b in pairs:
                label[a] = label[b] = min(label[a], label[b])
        return label

    found = simhash.fingerprint_links(spark.createDataFrame([(v,) for v in values], "fingerprint long"), max_bits).collect()
    assert all((r.a ^ r.b).bit_count() <= 64 for r in found)
    every = [(a, b) for a in values for b in values if a < b and (a ^ b).bit_count() <= max_bits]
    assert roots([(r.a, r.b) for r in found]) == roots(every)


def test_quality_measures_and_adaptive_bounds(spark, docs):
    text = "a b c d e f g h\n\na b c d e f g h\n x # é&\n"
    assert quality_rules.measure_text(text.encode()) == (19, 20, 2, 1, 16)
    assert quality_rules.measure_text(None) == (0, 0, 0, 0, 0)
    rng = np.random.default_rng(1)
    # Source "code" is full of symbols; the same share is odd in source "prose".
    made = [(i, words(rng, 100) + " #" * (40 if i % 2 or i == 0 else 0), "en", "code" if i % 2 else "prose") for i in range(500)]
    out = {r.doc_id: r.kept for r in quality_rules.judged(spark.createDataFrame(made, "doc_id long, text string, lang string, source string")).collect()}
    assert [i for i, kept in out.items() if not kept] == [0]
    judged = quality_rules.judged(docs)
    assert judged.count() == docs.count() and judged.where("kept is null or base_failed is null").count() == 0
    assert judged.where("text is null and kept").count() == 0


@pytest.mark.parametrize("n_code", [3, 150, 250])
def test_small_sources_have_their_own_bounds(spark, n_code):
    rng = np.random.default_rng(2)
    made = [(i, words(rng, 71) + " #" * 29 if i < n_code else words(rng, 100), "en", "code" if i < n_code else "prose") for i in range(n_code + 1000)]
    judged = quality_rules.judged(spark.createDataFrame(made, "doc_id long, text string, lang string, source string"))
    assert judged.where("not kept").count() == 0


def test_an_odd_document_alone_in_its_source_is_rejected(spark):
    rng = np.random.default_rng(4)
    made = [(i, words(rng, 60) + " #" * 40 if i == 0 else words(rng, 100), "en", f"site{i}" if i < 300 else "prose") for i in range(600)]
    judged = quality_rules.judged(spark.createDataFrame(made, "doc_id long, text string, lang string, source string"))
    assert [r.doc_id for r in judged.where("not kept").collect()] == [0]


CLASHES = ("_hash", "_doc", "_first", "anchors", "_leaf", "_base", "_copies", "_lang", "_source", "_l", "N_WORDS", "Kept", "_text", "_ids", "Epoch", "in0", "Removed_Spans")


@pytest.mark.parametrize("name", ["passages", "mixing", "rules", "codec"])
def test_extra_columns_may_have_any_name(spark, name):
    rng = np.random.default_rng(6)
    made = [(i, words(rng, 80), "en", "s", *(f"{c}{i}" for c in CLASHES)) for i in range(6)]
    docs = spark.createDataFrame(made, "doc_id long, text string, lang string, source string, " + ", ".join(f"{c} string" for c in CLASHES))
    plain = docs.select("doc_id", "text", "lang", "source")
    run = {
        "passages": substring_dedup.remove_repeated_passages,
        "mixing": lambda d: mixing.mixed(d, [mixing.Level("source", F.col("source"))]),
        "rules": quality_rules.judged,
        "codec": lambda d: sentencepiece_codec.decoded(sentencepiece_codec.encoded(d)),
    }[name]
    want, got = run(plain), run(docs)
    names = [c.lower() for c in got.columns]
    assert len(names) == len(set(names))
    assert sorted(got.select(want.columns).collect(), key=str) == sorted(want.collect(), key=str)
    added = {c.lower() for c in want.columns}
    extra = [c for c in CLASHES if c.lower() not in added]
    assert all(r[c] == f"{c}{r['doc_id']}" for r in got.collect() for c in extra)
    assert run(docs.where("false")).count() == 0


@pytest.mark.parametrize("rule", quality_rules.RULES, ids=lambda r: r.name)
def test_every_rule_can_reject(spark, rule):
    # Made-up extremes that the fixed limits let through.
    rng = np.random.default_rng(3)
    odd = {"symbols": words(rng, 100).replace(" ", "# "), "word_length": " ".join(f"{i:030d}" for i in range(100))}
    made = [(i, words(rng, 100) if i else odd[rule.name]) for i in range(300)]
    frame = spark.createDataFrame(made, "doc_id long, text string").withColumns({"lang": F.lit("en"), "source": F.lit("s")})
    assert [r.doc_id for r in quality_rules.judged(frame, rules=(rule,)).where("not kept and not base_failed").collect()] == [0]


def test_shortages_go_to_siblings_before_ancestors():
    tokens = {("a", "x"): 10, ("a", "y"): 100, ("b", "x"): 100}
    levels = [mixing.Level("top", F.lit(1)), mixing.Level("leaf", F.lit(1))]
    assert mixing.leaf_budgets(levels, tokens, 100, 1) == {("a", "x"): 10, ("a", "y"): 40, ("b", "x"): 50}
    assert mixing.leaf_budgets(levels, {("a", "x"): 10, ("b", "x"): 100}, 100, 1) == {("a", "x"): 10, ("b", "x"): 90}


def test_mixture_fills_leaves_in_seeded_epochs(spark, docs):
    rng = np.random.default_rng(2)
    made = [(i, words(rng, 10), "big" if i % 4 else "small") for i in range(4000)]
    frame = spark.createDataFrame(made, "doc_id long, text string, source string")
    level = mixing.Level("source", F.col("source"), {"big": 0.6, "small": 0.4})
    out = mixing.mixed(frame, [level], epochs=2, seed=1)
    n = {(r.source, r.epoch): r["count"] for r in out.groupBy("source", "epoch").count().collect()}
    assert n == {("big", 0): 2400, ("small", 0): 1000, ("small", 1): 600}
    assert sorted(out.collect()) == sorted(mixing.mixed(frame.repartition(3), [level], epochs=2, seed=1).collect())
    whole = mixing.mixed(docs, [mixing.Level("lang", F.col("lang"))], epochs=1)
    assert whole.count() == docs.count() and dict(whole.dtypes)["epoch"] == "int"


def test_language_model_scores(spark, rows, docs):
    held_out = F.col("doc_id") % 5 == 0
    tokens = [(r[1] or "").encode().lower().split() + [None] for r in rows]
    held = [r[0] is not None and r[0] % 5 == 0 for r in rows]
    counts = Counter(t for ts, h in zip(tokens, held) if not h for t in ts)
    total = sum(counts.values())
    for share in (2e-6, 1e-2):
        out = language_model.scored(docs, held_out, word_share=share).collect()
        got = sorted((str(r.doc_id), r.held_out, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 3)) for r in out)
        base = [sum(math.log10((counts[t] + 1) / (total + len(counts) + 1)) for t in ts) for ts in tokens]
        assert got == sorted((str(r[0]), h, len(ts), sum(t in counts for t in ts), total, round(b, 3)) for r, h, ts, b in zip(rows, held, tokens, base))
        assert all(math.isfinite(r.score) and r.score < 0 for r in out)


@pytest.mark.parametrize("share", [1e-9, 1e-3, 1.0])
def test_rare_strings_count_like_frequent_ones(spark, rows, docs, share):
    order, counts = 5, Counter()
    framed = [b"\0" * order + (r[1] or "").encode().lower() + b"\0" for r in rows]
    for text, doc in zip(framed, (r[0] for r in rows)):
        if doc is None or doc % 5:
            for end in range(order, len(text) + 1):
                window = (b"\0" + text)[end - order : end + 1]
                counts.update(int.from_bytes(b"\1" + window[len(window) - n :]) for n in range(1, order + 2))
    model = language_model.Trie(np.array(list(counts), np.uint64), np.array(list(counts.values())), order)
    want = [(str(r[0]), round(float(model.costs(np.frombuffer(t, np.uint8))[order:].sum()), 3)) for r, t in zip(rows, framed)]
    out = language_model.scored(docs, F.col("doc_id") % 5 == 0, share=share).collect()
    assert sorted((str(r.doc_id), round(r.score, 3)) for r in out) == sorted(want)


def test_without_training_rows_all_bytes_are_equally_likely(spark):
    out = language_model.scored(spark.createDataFrame([(1, "abc")], "doc_id long, text string"), F.lit(True)).first()
    assert math.isclose(out.score, -4 * math.log10(256))


def test_next_byte_probabilities_sum_to_one():
    order, texts = 3, [b"the cat sat on the mat", b"a hat", b""]
    counts = Counter()
    for t in texts:
        framed = b"\0" * order + t + b"\0"
        for end in range(order, len(framed) + 1):
            window = (b"\0" + framed)[end - order : end + 1]
            counts.update(int.from_bytes(b"\1" + window[len(window) - n :]) for n in range(1, order + 2))
    model = language_model.Trie(np.array(list(counts), np.uint64), np.array(list(counts.values())), order)
    for before in (b"\0\0\0", b"the", b"zzz", b"zat", b"at "):
        data = np.frombuffer(b"".join(before + bytes([b]) for b in range(256)), np.uint8)
        assert abs((10 ** model.costs(data)[order :: order + 1]).sum() - 1) < 1e-9


def test_line_field_marginals_equal_enumeration():
    rng = np.random.default_rng(0)
    model = line_crf.Model(np.zeros(1), np.ones(1), np.zeros(2), rng.normal(size=(2, 2)), 0.5)
    sizes, emissions = np.array([4, 2, 1]), rng.normal(size=(7, 2))
    got, _ = model.marginals(emissions, sizes)
    for start, size in zip((0, 4, 6), sizes):
        weight = np.zeros((size, 2))
        for path in np.ndindex(*[2] * size):
            score = sum(emissions[start + i, y] for i, y in enumerate(path)) + sum(model.links[a, b] for a, b in zip(path, path[1:]))
            for i, y in enumerate(path):
                weight[i, y] += math.exp(score)
        assert np.allclose(got[start : start + size], weight / weight.sum(axis=1, keepdims=True))


def test_quality_scores_on_held_out_documents(spark, docs):
    rng = np.random.default_rng(3)
    made = [(i, "\n".join((words(rng, 12) + ".") if i % 3 else " | ".join(words(rng, 12).upper().split()) for _ in range(1 + i % 6)), int(i % 3 > 0)) for i in range(600)]
    frame = spark.createDataFrame(made, "doc_id long, text string, quality int")
    out = line_crf.scored(frame.drop("quality"), frame.select("doc_id", "quality"), F.col("doc_id") % 2 == 1, sample=200)
    right = [r.predicted == int(r.doc_id % 3 > 0) for r in out.collect() if r.held_out]
    assert len(right) == 300 and sum(right) > 285
    odd = line_crf.scored(docs, frame.select("doc_id", "quality").limit(0), F.lit(None).cast("boolean"))
    assert odd.where("score between 0 and 1").count() == docs.count()


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    assert substring_dedup.remove_repeated_passages(none).count() == 0
    assert simhash.near_duplicates(none).count() == 0
    assert quality_rules.judged(none).count() == 0
    assert mixing.mixed(none, [mixing.Level("lang", F.col("lang"))]).count() == 0
    assert language_model.scored(none, F.lit(False)).count() == 0


def test_held_out_share_uses_the_id_as_text(spark):
    assert spark.range(1).select(F.crc32(F.lit(17).cast("string"))).first()[0] == zlib.crc32(b"17")
