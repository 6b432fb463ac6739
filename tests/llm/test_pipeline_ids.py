"""Stages on documents without ids and with repeated ones, made up for the test."""

from __future__ import annotations

import corpus_pipeline


def test_one_of_each_group_stays_whatever_its_id(spark, tmp_path):
    copy = "these seven words stand in every copy"
    rows = [(None, copy), (None, copy), (1, copy), (2, "another text with seven words in it"), (2, "one more text that has the same id"), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    docs.write.parquet(f"{tmp_path}/docs")
    kept = corpus_pipeline.keep_one_of_each_group(spark, spark.read.parquet(f"{tmp_path}/docs"), "")
    assert kept.columns == ["doc_id", "text"]
    assert sorted(r["text"] or "" for r in kept.collect()) == sorted({r[1] or "" for r in rows})


def test_only_contaminated_texts_go_whatever_their_id(spark, tmp_path):
    passage = "how many sheep are left when nine of the twenty one sheep have run away"
    rows = [(None, passage), (None, "a clean text without an id"), (1, passage), (1, "a clean text with the same id"), (2, None)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/docs")
    spark.createDataFrame([(7, passage)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    kept = corpus_pipeline.drop_contaminated(spark, spark.read.parquet(f"{tmp_path}/docs"), str(tmp_path))
    assert kept.columns == ["doc_id", "text"]
    assert sorted(r["text"] or "" for r in kept.collect()) == sorted(t or "" for _, t in rows if t != passage)
