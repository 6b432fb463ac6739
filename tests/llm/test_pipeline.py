"""The corpus pipeline on a small table set."""

from __future__ import annotations

import hashlib

import corpus_pipeline


def test_stages_keep_the_documents_columns_and_take_effect(spark, small_dir, tmp_path):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    columns, counts = docs.columns, [docs.count()]
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, small_dir).write.parquet(f"{tmp_path}/{number}")
        docs = spark.read.parquet(f"{tmp_path}/{number}")
        if number < len(corpus_pipeline.STAGES) - 1:
            assert docs.columns == columns
            counts.append(docs.count())
            texts = docs
    assert counts[0] > counts[1] > counts[2] >= counts[3] == counts[4] > 0
    assert texts.where(texts.text.rlike("AKIA[0-9A-Z]{16}") | texts.text.rlike("token = \"[0-9a-f]{40}")).count() == 0
    assert docs.select("doc_id").distinct().count() == counts[-1]


def test_strings_made_of_words_of_other_texts_are_not_masked(spark, tmp_path):
    # The keys are made up for the test.
    keys = [f'token = "{hashlib.sha1(str(i).encode()).hexdigest()}"' for i in range(30)]
    names = [f"see harvest{i}lantern now" for i in range(10, 40)]
    texts = [*keys, *names, "the harvest and a lantern", "a harvest and a lantern too"]
    docs = spark.createDataFrame([(i, t, len(t)) for i, t in enumerate(texts)], "doc_id long, text string, n_chars long")
    masked = {r.doc_id: r.text for r in corpus_pipeline.mask_secrets(spark, docs, str(tmp_path)).collect()}
    assert masked == {i: 'token = "[SECRET]"' if i < 30 else t for i, t in enumerate(texts)}
