"""The corpus pipeline over the test tables."""

from __future__ import annotations

import corpus_pipeline


def test_copies_without_ids_leave_one_document(spark):
    texts = [" ".join(f"{name}{i}" for i in range(80)) for name in "abc"]
    rows = [(None, texts[0]), (None, texts[0]), (None, texts[0].upper()), (None, texts[1]), (7, texts[1]), (9, texts[1]), (None, texts[2])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [(r.doc_id, r.text.lower()) for r in corpus_pipeline.keep_one_of_each_group(spark, docs, "").collect()]
    assert sorted(kept, key=lambda r: r[1]) == [(None, texts[0]), (7, texts[1]), (None, texts[2])]


def test_stages_return_document_columns(spark, odd_dir, scratch):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    columns, before = docs.columns, docs.count()
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, odd_dir).write.parquet(f"{scratch}/{number}")
        docs = spark.read.parquet(f"{scratch}/{number}")
        if number < len(corpus_pipeline.STAGES) - 1:
            assert docs.columns == columns
    assert 0.5 * before < docs.count() < 1.5 * before
    assert "token_ids" in docs.columns
